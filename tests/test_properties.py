"""Random inputs against plain-Python statements of the decoding and tokenizing rules."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowtally import schemas
from flowtally.operators import messages as msg
from flowtally.operators import text as tx
from tests.test_small_cases import csv_row, topic_rows

FAST = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Made-up field values of every JSON type, biased towards the edge cases of the rules.
json_values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(1 << 70), max_value=1 << 70),
    st.floats(allow_nan=False, allow_infinity=False),
    st.sampled_from(["123", "-7", "007", " 5", "1e3", "1.0", "", "buy", "Buy", "ｂｕｙ", "null",
                     "2025-06-02 00:00:07", "2025-06-02 00:00:07.12", "2025-06-02T00:00:07Z",
                     "2025-02-30 00:00:00", "2025-06-02 00:00:07.1234"]),
    st.text(max_size=6),
    st.lists(st.integers(), max_size=2),
    st.dictionaries(st.text(max_size=3), st.integers(), max_size=2),
)
FIELDS = list(schemas.BEHAVIOR_FIELDS)
objects = st.dictionaries(st.sampled_from(FIELDS + ["note", "USER_ID"]), json_values, max_size=6)


def expected_fields(obj: dict) -> tuple:
    def as_int(v):
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v if -(1 << 63) <= v < (1 << 63) else None
        if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
            n = int(v)
            return n if -(1 << 63) <= n < (1 << 63) else None
        return None

    def as_text(v):
        return v if isinstance(v, str) else None

    def as_ts(v):
        if isinstance(v, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?", v):
            try:
                return dt.datetime.fromisoformat(v + ("" if "." in v else ".0"))
            except ValueError:
                return None
        return None

    return (as_int(obj.get("user_id")), as_int(obj.get("item_id")), as_text(obj.get("category_id")),
            as_text(obj.get("behavior")), as_ts(obj.get("ts")))


@FAST
@given(st.lists(objects, min_size=1, max_size=60))
def test_json_typing_rules(spark, bodies):
    got = {r["offset"]: tuple(r[f] for f in FIELDS)
           for r in msg.decode_behavior(topic_rows(spark, [json.dumps(b) for b in bodies])).collect()}
    assert got == {i: expected_fields(b) for i, b in enumerate(bodies)}


@FAST
@given(st.lists(st.text(alphabet='0123456789-,"ab x', max_size=12), min_size=1, max_size=80))
def test_csv_rules(spark, bodies):
    messages = topic_rows(spark, bodies)
    rows = {r["offset"]: (r["user_id"], r["item_id"], r["behavior"]) for r in msg.decode_csv_behavior(messages).collect()}
    errors = {r["offset"] for r in msg.csv_message_errors(messages).collect()}
    for i, body in enumerate(bodies):
        want = csv_row(body)
        if want is not None and (any(x is not None and not -(1 << 63) <= x < (1 << 63) for x in want[:2])):
            continue  # digits beyond 64 bits: valid text, but no bigint value
        assert (rows.get(i) == want) if want is not None else (i in errors and i not in rows), body


@FAST
@given(st.lists(st.text(max_size=20), min_size=1, max_size=60))
def test_tokenizer(spark, lines):
    df = spark.createDataFrame([("f", i + 1, v, dt.datetime(2025, 6, 2)) for i, v in enumerate(lines)],
                               schemas.TEXT_LINES)
    got = sorted((r["line_no"], r["pos"], r["word"]) for r in tx.tokenize(df).collect())
    want = sorted((i + 1, j + 1, w) for i, v in enumerate(lines)
                  for j, w in enumerate(p for p in re.split(r"[^A-Za-z0-9_]+", v.lower()) if p))
    assert got == want
