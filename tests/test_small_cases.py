"""Small hand-made inputs with known results, and brute-force checks in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from flowtally import schemas
from flowtally.functions.fold import word_fold
from flowtally.operators import clickstream as cs
from flowtally.operators import messages as msg
from flowtally.operators import text as tx
from flowtally.plans import tables as t
from flowtally.sources.topics import read_topic_table
from tests.compare import diff, rows_of_spark

UTC = dt.timezone.utc
BASE = dt.datetime(2025, 6, 2, 0, 0, 0)


def topic_rows(spark, bodies, key=None, start=None):
    """Made-up topic messages: one per body, offsets 0.., one second apart."""
    start = start or BASE
    rows = [
        (key, None if b is None else (b if isinstance(b, bytes) else b.encode("utf-8")), "user_behavior", 0, i,
         start + dt.timedelta(seconds=i), 0)
        for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, schemas.TOPIC)


def behavior_body(user, item, category, behavior, ts):
    return json.dumps({"user_id": user, "item_id": item, "category_id": category, "behavior": behavior, "ts": ts})


def same(actual, expected_rows):
    extra, missing = diff(rows_of_spark(actual), [tuple(r) for r in expected_rows])
    assert not extra and not missing, f"extra {dict(extra)} missing {dict(missing)}"


# --- Words ------------------------------------------------------------------------------

TEA_LINES = ["green tea", "oolong tea with milk", "milk tea"]


def lines_df(spark, lines):
    return spark.createDataFrame(
        [("f.txt", i + 1, v, BASE) for i, v in enumerate(lines)], schemas.TEXT_LINES
    )


def test_tokenize_splits_at_non_ascii_word_characters(spark):
    words = tx.tokenize(lines_df(spark, [" Don't stop_me, CAFÉ 42", "", "?!", "ＡＢ KelvinK"]))
    same(words.select("line_no", "pos", "word"),
         [(1, 1, "don"), (1, 2, "t"), (1, 3, "stop_me"), (1, 4, "caf"), (1, 5, "42"), (4, 1, "kelvink")])


def test_tokenize_matches_python(spark, odd):
    lines = t.text_lines(spark, odd)
    expected = []
    for path, line_no, value in lines.select("file_path", "line_no", "value").collect():
        pieces = [p for p in re.split(r"[^A-Za-z0-9_]+", value.lower()) if p]
        expected += [(path, line_no, i + 1, w) for i, w in enumerate(pieces)]
    same(tx.tokenize(lines), expected)


def test_word_count_and_running_counts(spark):
    words = tx.tokenize(lines_df(spark, TEA_LINES))
    same(tx.word_count(words), [("green", 1), ("tea", 3), ("oolong", 1), ("with", 1), ("milk", 2)])
    same(tx.file_word_count_lines(words).select("line"),
         [(f"({w},{k})",) for w, n in [("green", 1), ("tea", 3), ("oolong", 1), ("with", 1), ("milk", 2)] for k in range(1, n + 1)])
    weighted = tx.weighted_running_counts(words).where("word = 'tea'").select("message")
    same(weighted, [("tea====1",), ("tea====3",), ("tea====5",)])


def test_running_counts_split_large_counts(spark, monkeypatch):
    monkeypatch.setattr(tx, "EXPANSION_CHUNK", 3)
    words = spark.createDataFrame([("x",)] * 10 + [("y",)] * 4, "word string").repartition(3)
    same(tx.running_counts(words), [("x", k) for k in range(1, 11)] + [("y", k) for k in range(1, 5)])


def fold_by_hand(count):
    acc = 100
    for _ in range(count):
        acc = (acc * 100 + 10) & 0xFFFFFFFF
    r = (2 * acc) & 0xFFFFFFFF
    return r - (1 << 32) if r >= 1 << 31 else r


def test_word_fold_wraps_like_32_bit_integers(spark):
    counts = spark.createDataFrame([(n,) for n in range(1, 41)], "cnt long")
    got = {r[0]: r[1] for r in counts.select("cnt", word_fold(F.col("cnt"))).collect()}
    assert [got[n] for n in range(1, 6)] == [20020, 2002020, 200202020, -1454634460, 565442084]
    assert all(got[n] == 216917540 for n in range(15, 41))
    assert all(got[n] == fold_by_hand(n) for n in range(1, 41))


# --- Decoding ------------------------------------------------------------------------------

def test_decode_typing_rules(spark):
    bodies = [
        '{"user_id": 1}',
        '{"user_id": "123", "item_id": 1.5, "category_id": 7, "behavior": "Buy", "ts": "2025-06-02T01:41:45Z"}',
        '  {"user_id": -4, "item_id": "0042", "category_id": " shoes", "behavior": "buy", "ts": "2025-06-02 00:00:07.1"}  ',
        '{"user_id": 99999999999999999999, "item_id": true, "ts": "2025-06-02 00:00:07.1234"}',
        '{"user_id": 1, "user_id": 2, "ts": "2025-06-02 00:00:07"}',
        '{"user_id": " 5", "item_id": "1e3", "behavior": null, "ts": "2025-13-02 00:00:07"}',
        '{"USER_ID": 5, "Behavior": "buy", "user_id": {"a": 1}, "item_id": [1], "category_id": {"x": "y"}, "ts": 5}',
        '{"user_id": 1.0, "item_id": 0.0}',
    ]
    got = msg.decode_behavior(topic_rows(spark, bodies)).orderBy("offset")
    def ts(text):
        return dt.datetime.fromisoformat(text)

    same(got.drop("partition", "msg_time"), [
        (0, 1, None, None, None, None),
        (1, 123, None, None, "Buy", None),
        (2, -4, 42, " shoes", "buy", ts("2025-06-02 00:00:07.100")),
        (3, None, None, None, None, None),
        (4, 2, None, None, None, ts("2025-06-02 00:00:07")),
        (5, None, None, None, None, None),
        (6, None, None, None, None, None),
        (7, None, None, None, None, None),
    ])


def test_error_reasons(spark):
    bodies = ['{"user_id": 1}', "{oops", "null", "[]", '"buy"', "12", None, b"\xff\xfe{}", "ping", ""]
    got = msg.json_message_errors(topic_rows(spark, bodies)).select("offset", "reason")
    same(got, [(1, "malformed"), (2, "not_object"), (3, "not_object"), (4, "not_object"), (5, "not_object"),
               (6, "null"), (7, "malformed"), (8, "malformed"), (9, "malformed")])


def test_decoded_and_errors_cover_every_message(spark, odd):
    messages = read_topic_table(spark, t.table_path(odd, t.BEHAVIOR_TOPIC))
    ids = messages.select("partition", "offset").distinct()
    covered = msg.decode_behavior(messages).select("partition", "offset").unionAll(
        msg.json_message_errors(messages).select("partition", "offset"))
    assert covered.count() == ids.count() == covered.distinct().count()


def test_encode_round_trip(spark, odd):
    decoded = msg.decode_behavior(read_topic_table(spark, t.table_path(odd, t.BEHAVIOR_TOPIC)))
    encoded = msg.encode_behavior(decoded)
    as_topic = encoded.select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("user_behavior").alias("topic"), "partition", "offset",
        F.lit(BASE).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))
    fields = list(schemas.BEHAVIOR_FIELDS)
    again = msg.decode_behavior(as_topic).select("partition", "offset", *fields)
    same(again, rows_of_spark(decoded.select("partition", "offset", *fields)))
    keys = [list(json.loads(v).keys()) for (v,) in encoded.select("value").limit(50).collect()]
    assert all(k == fields for k in keys)


# --- CSV ----------------------------------------------------------------------------------

def csv_fields(body):
    fields, cur, quoted = [], [], False
    for ch in body:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def csv_row(body):
    f = csv_fields(body)
    ok = len(f) == 3 and all(re.fullmatch(r"(-?[0-9]+)?", x) for x in f[:2])
    if not ok:
        return None
    return (int(f[0]) if f[0] else None), (int(f[1]) if f[1] else None), f[2] or None


CSV_BODIES = [
    "1,2,buy", "1,2", "1,2,buy,extra", ",,", '"1","2","b,uy"', '1,2,"say ""hi"""', ' 1,2,buy', "-3,4,BUY",
    '1,"2,buy', "a,2,buy", '{"user_id": 1}', "1,2,", "+1,2,buy", '"",2,x',
]


def test_csv_rules_match_python(spark, odd):
    messages = topic_rows(spark, CSV_BODIES).unionByName(
        read_topic_table(spark, t.table_path(odd, t.BEHAVIOR_CSV_TOPIC)))
    distinct = msg.distinct_messages(messages).where(F.col("value").isNotNull())
    expected_rows, expected_errors = [], []
    for p, o, ts, v in distinct.select("partition", "offset", "timestamp", F.col("value").cast("string")).collect():
        row = csv_row(v)
        if row is None:
            expected_errors.append((p, o, v))
        else:
            expected_rows.append((p, o, *row, ts))
    same(msg.decode_csv_behavior(messages), expected_rows)
    same(msg.csv_message_errors(messages), expected_errors)


def test_latest_message_per_key(spark):
    rows = [
        (b"k1", b"a", 0, 0, BASE), (b"k1", b"b", 0, 1, BASE + dt.timedelta(seconds=1)),
        (b"k2", b"c", 0, 2, BASE), (b"k2", None, 0, 3, BASE + dt.timedelta(seconds=1)),
        (b"k3", b"d", 1, 0, BASE), (b"k3", b"e", 0, 4, BASE), (None, b"x", 0, 5, BASE),
    ]
    df = spark.createDataFrame([(k, v, "t", p, o, ts, 0) for k, v, p, o, ts in rows], schemas.TOPIC)
    same(msg.latest_per_key(df), [("k1", 0, 1, "b"), ("k3", 1, 0, "d")])


# --- Clickstream ----------------------------------------------------------------------------

def test_buys_per_second_label_repeats(spark):
    bodies = [behavior_body(1, 1, "c", "buy", s) for s in
              ["2025-06-02 00:00:07.100", "2025-06-02 00:00:07.999", "2025-06-02 00:00:08.000", "2025-06-02 00:01:07.000"]]
    bodies.append(behavior_body(1, 1, "c", "click", "2025-06-02 00:00:09.000"))
    got = cs.buy_cnt_per_second(msg.decode_behavior(topic_rows(spark, bodies))).select("second_of_minute", "buy_cnt")
    same(got, [(7, 2), (8, 1), (7, 1)])


def test_cumulative_uv_keeps_middle_bucket(spark):
    bodies = [behavior_body(u, 1, "c", "click", f"2025-06-02 00:00:{s}") for u, s in
              [(1, "00.5"), (2, "01"), (1, "10"), (3, "20")]]
    same(cs.cumulative_uv(msg.decode_behavior(topic_rows(spark, bodies))),
         [("2025-06-02", "00:00:00", 2), ("2025-06-02", "00:00:10", 2), ("2025-06-02", "00:00:20", 3)])


def test_category_counter_small(spark):
    bodies = [behavior_body(u, 1, c, b, "2025-06-02 00:00:01") for u, c, b in
              [(1, "shoes", "buy"), (2, "shoes", "click"), (3, "skirt", "buy"), (4, "shoes", "buy")]]
    got = cs.category_buy_counter(msg.decode_behavior(topic_rows(spark, bodies))).select("message", "first_user_id")
    same(got, [("shoes 0", 1), ("skirt 0", 3), ("shoes 1", 1)])


def test_late_buys_match_python(spark, odd):
    decoded = msg.decode_behavior(read_topic_table(spark, t.table_path(odd, t.BEHAVIOR_TOPIC)))
    rows = sorted(decoded.where("ts IS NOT NULL").select("msg_time", "partition", "offset", "ts", "behavior").collect())
    expected, high = [], None
    for m, p, o, ts, b in rows:
        if high is not None:
            wm = high - dt.timedelta(seconds=5)
            end = ts.replace(microsecond=0) + dt.timedelta(seconds=1)
            if b == "buy" and end <= wm:
                expected.append((p, o, ts, wm))
        high = ts if high is None else max(high, ts)
    same(cs.late_buys(decoded), expected)


# --- Order-dependent scans -------------------------------------------------------------------

@pytest.fixture
def many_partitions(spark):
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)


def test_head_is_first_distinct_messages(spark):
    bodies = [f"m{i}" for i in range(30)]
    df = topic_rows(spark, bodies)
    copies = df.unionByName(df.where("offset < 12")).unionByName(df.where("offset < 5"))
    got = msg.head(copies, 10).select("rank", "offset", "value")
    same(got, [(i + 1, i, f"m{i}") for i in range(10)])


def test_head_collects_no_copies(spark, monkeypatch):
    df = topic_rows(spark, [f"m{i}" for i in range(30)])
    copies = df.unionByName(df.where("offset = 0").crossJoin(spark.range(2000)).drop("id"))
    collected, collect = [], type(df).collect
    monkeypatch.setattr(type(df), "collect", lambda self: collected.append(collect(self)) or collected[-1])
    got = msg.head(copies, 10)
    assert max(map(len, collected)) == 10
    same(got.select("rank", "offset", "value"), [(i + 1, i, f"m{i}") for i in range(10)])


def test_profile_matches_python(spark, odd):
    import numpy as np

    decoded = msg.decode_behavior(read_topic_table(spark, t.table_path(odd, t.BEHAVIOR_TOPIC)))
    got = {r["column_name"]: r for r in msg.profile(decoded, ["user_id", "item_id"]).collect()}
    for c in ["user_id", "item_id"]:
        vals = np.array([r[0] for r in decoded.select(c).collect() if r[0] is not None], dtype="float64")
        row = got[c]
        assert row["count"] == len(vals)
        for name, want in [("mean", vals.mean()), ("stddev", vals.std(ddof=1)), ("min", vals.min()),
                           ("q25", np.percentile(vals, 25)), ("q50", np.percentile(vals, 50)),
                           ("q75", np.percentile(vals, 75)), ("max", vals.max())]:
            assert row[name] == pytest.approx(want, rel=1e-9), (c, name)


@pytest.mark.parametrize("values", [[5], [1, 2], [3, 1, 2, 2], [7] * 400 + [1, 9], [0, *range(100, 1000), 10**9], [-(i * i) for i in range(257)]])
def test_profile_quartiles_of_few_many_and_equal_values(spark, values):
    import numpy as np

    df = spark.createDataFrame([(v, None if v % 2 else v) for v in values], "x long, even long")
    for accuracy in (10_000, 20):  # a coarse sketch only widens the brackets
        rows = {r["column_name"]: r for r in msg.profile(df, ["x", "even"], accuracy=accuracy).collect()}
        for name, kept in [("x", values), ("even", [v for v in values if v % 2 == 0])]:
            want = np.percentile(kept, [25, 50, 75]) if kept else [None] * 3
            assert [rows[name][q] for q in ("q25", "q50", "q75")] == pytest.approx(list(want)), (name, accuracy)


def test_ranks_outside_their_bracket_are_not_guessed(spark):
    df = spark.createDataFrame([("x", float(v)) for v in range(10)], "column_name string, value double")
    got = msg._values_at_ranks(df, {"x": {0, 1, 3, 4, 6, 8, 9}}, {"x": [(4.0, 5.0)]})
    assert got == {("x", 0): 0.0, ("x", 3): 3.0, ("x", 4): 4.0, ("x", 6): 6.0, ("x", 9): 9.0}


def test_profile_of_all_null_column(spark):
    df = spark.createDataFrame([(0, 1, None), (0, 2, None)], "partition int, offset long, x long")
    row = msg.profile(df, ["x"]).first()
    assert row["count"] == 0 and row["mean"] is None and row["q50"] is None and row["max"] is None


def test_approx_uv_within_tolerance(spark, sf001):
    decoded = t.behavior(spark, sf001)
    exact = {r[0]: r[2] for r in cs.daily_uv(decoded).collect()}
    approx = {r[0]: r[1] for r in cs.approx_daily_uv(decoded).collect()}
    assert exact.keys() == approx.keys()
    for day, uv in exact.items():
        assert abs(approx[day] - uv) <= max(2, 0.05 * uv)


def test_processing_time_is_now(spark, odd):
    start = dt.datetime.now(UTC).replace(tzinfo=None)
    rows = msg.decode_behavior(read_topic_table(spark, t.table_path(odd, t.BEHAVIOR_TOPIC))).select(
        F.current_timestamp().alias("proctime")).collect()
    end = dt.datetime.now(UTC).replace(tzinfo=None)
    assert rows and all(start - dt.timedelta(seconds=1) <= r[0] <= end + dt.timedelta(seconds=1) for r in rows)


def test_whole_files_law(spark, odd):
    from flowtally.sources.files import whole_files

    lines = t.text_lines(spark, odd)
    per_file = {}
    for path, n, v in lines.select("file_path", "line_no", "value").collect():
        per_file.setdefault(path, []).append((n, v))
    got = {r[0]: r[1] for r in whole_files(lines).collect()}
    assert got.keys() == per_file.keys()
    for path, value in got.items():
        assert value.split("\n") == [v for _, v in sorted(per_file[path])]


def test_arrival_lag_profile_matches_exact_figures(spark, sf001):
    import numpy as np

    from flowtally.plans import behavior as plans

    got = {r["day"]: r for r in plans.arrival_lag_profile(spark, sf001).collect()}
    rows = t.behavior(spark, sf001, ["msg_time", "ts"]).where("ts IS NOT NULL").collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r["msg_time"].date(), []).append((r["msg_time"] - r["ts"]).total_seconds())
    assert got.keys() == by_day.keys()
    for day, lags in by_day.items():
        lags = np.sort(np.array(lags))
        row = got[day]
        assert row["events"] == len(lags)
        assert row["lag_max"] == pytest.approx(lags.max())
        assert row["share_later_than_5s"] == pytest.approx((lags > 5).mean())
        for name, p in [("lag_p50", 0.5), ("lag_p95", 0.95)]:
            # The sketch returns a value whose rank is within 1/accuracy of p.
            rank = np.searchsorted(lags, row[name], side="right") / len(lags)
            assert abs(rank - p) <= 0.01 + 1 / len(lags)


def test_keyed_reduce_matches_python_when_keys_span_tasks(spark, many_partitions):
    import random

    from flowtally.operators.aggregate import first_buy_counter, keyed_reduce, weighted_sum_reduce

    rnd = random.Random(11)
    # Made-up rows: one hot key, a few cold ones, user ids sometimes missing.
    rows = [("hot" if rnd.random() < 0.8 else rnd.choice(["a", "b"]), i, rnd.choice([None, 5, 6])) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, o long, user_id long")
    assert df.orderBy("k", "o").rdd.getNumPartitions() > 1
    fns = first_buy_counter()
    got = keyed_reduce(df, ["k"], ["o"], fns["reduce"], fns["combine"], fns["value_schema"], lift=fns["lift"])
    words = weighted_sum_reduce(2)
    got_w = keyed_reduce(df.select("k", "o"), ["k"], ["o"], words["reduce"], words["combine"], words["value_schema"],
                         lift=words["lift"])
    expected, expected_w, state = [], [], {}
    for k, o, u in sorted(rows, key=lambda r: r[1]):
        first, n = state.get(k, (u, -1))
        n += 1
        state[k] = (first, n)
        expected.append((k, o, first, n))
        expected_w.append((k, o, 1 + 2 * n))
    same(got, expected)
    same(got_w, expected_w)


def test_keyed_reduce_keeps_null_keys_together_and_large_ids_exact(spark):
    from flowtally.operators.aggregate import first_buy_counter, keyed_reduce

    large = (1 << 53) + 1
    df = spark.createDataFrame([(None, 1, large), (None, 2, None), (None, 3, 7), (large, 1, None)], "k long, o long, user_id long")
    fns = first_buy_counter()
    got = keyed_reduce(df, ["k"], ["o"], fns["reduce"], fns["combine"], fns["value_schema"], lift=fns["lift"])
    same(got, [(None, 1, large, 0), (None, 2, large, 1), (None, 3, large, 2), (large, 1, None, 0)])


def test_profile_mean_keeps_fractions(spark):
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate((0.2, 0.3, 0.4))], "partition int, offset long, x double")
    assert abs(msg.profile(df, ["x"]).first()["mean"] - 0.3) < 1e-12


def test_custom_aggregate_matches_python(spark, odd):
    from flowtally.operators.aggregate import count_aggregate, custom_aggregate

    decoded = msg.decode_behavior(read_topic_table(spark, t.table_path(odd, t.BEHAVIOR_TOPIC)))
    buys = cs.buys(decoded).where("category_id IS NOT NULL")
    fns = count_aggregate()
    got = custom_aggregate(buys, ["category_id"], fns["create"], fns["add"], fns["merge"], fns["result"],
                           fns["result_schema"], time_column="msg_time", window="1 second")
    counts = {}
    for c, m in buys.select("category_id", "msg_time").collect():
        key = (c, m.replace(microsecond=0))
        counts[key] = counts.get(key, 0) + 1
    same(got.select("window_start", "category_id", "label", "cnt"),
         [(w, c, "category_sum", n) for (c, w), n in counts.items()])


def test_approx_region_uv_within_tolerance(spark, sf001):
    views = t.pageviews(spark, sf001, ["user_id", "user_region"])
    exact = {r[0]: (r[1], r[2]) for r in cs.pageviews_per_region(views).collect()}
    approx = {r[0]: (r[1], r[2]) for r in cs.approx_region_uv(views).collect()}
    assert exact.keys() == approx.keys()
    for region, (pv, uv) in exact.items():
        assert approx[region][0] == pv
        assert abs(approx[region][1] - uv) <= max(2, 0.05 * uv)


def test_decode_can_fail_on_malformed_message(spark):
    good = topic_rows(spark, ['{"user_id": 1}'])
    assert msg.decode_behavior(good, on_error="fail").first()["user_id"] == 1
    bad = topic_rows(spark, ['{"user_id": 1}', "{oops"])
    with pytest.raises(Exception, match="undecodable message at partition 0 offset 1"):
        msg.decode_behavior(bad, on_error="fail").collect()


def test_record_renderings(spark):
    from flowtally.functions import records

    df = spark.createDataFrame([(1, 2, "c", "buy", dt.datetime(2025, 6, 2, 0, 0, 1, 500000), "w", 3),
                                (None, 2, None, None, None, "x", 1)],
                               "user_id long, item_id long, category_id string, behavior string, ts timestamp, "
                               "word string, cnt long")
    got = df.select(records.behavior_debug(), records.pair_line(), records.weighted_message(),
                    records.category_message("category_id", "cnt")).collect()
    assert tuple(got[0]) == ("UserBehavior{user_id=1, item_id=2, category_id=c, behavior='buy', "
                             "ts='2025-06-02 00:00:01.500'}", "(w,3)", "w====3", "c 3")
    assert got[1][0] == "UserBehavior{user_id=null, item_id=2, category_id=null, behavior='null', ts='null'}"
