"""Decoding topic messages, quarantining the undecodable ones and describing topics."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally import schemas
from flowtally.functions import csv as csvf
from flowtally.functions import json as jsonf
from flowtally.operators.enrich import fits_broadcast
from flowtally.sources.topics import MESSAGE_ID, distinct_messages

_PARSED = "_body_variant"


def _with_parsed_body(messages: DataFrame) -> DataFrame:
    # The body is parsed inside a one-element explode: filters on the parsed value
    # then stay above it, so the optimizer cannot copy the parse into them.
    return messages.select(
        "partition", "offset", F.col("timestamp").alias("msg_time"), "value",
        F.explode(F.array(jsonf.parse_body(F.col("value")))).alias(_PARSED),
    )


def decode_json_messages(messages: DataFrame, fields: dict[str, str], dedup: bool = True,
                         columns: list[str] | None = None, on_error: str = "skip") -> DataFrame:
    """Typed rows of the messages whose body is a JSON object, one per message.

    ``fields`` maps field names to kinds (see :data:`flowtally.schemas.BEHAVIOR_FIELDS`).
    Missing, null or ill-typed fields give NULL; unknown fields are ignored.
    ``columns`` limits the output to partition, offset and those columns.
    ``on_error`` is "skip" (leave undecodable messages out; see
    :func:`json_message_errors`) or "fail" (stop the query at the first one).

    Each body is parsed once and its fields read in one pass; the step runs inside a
    one-element explode so that no filter can be moved before it and repeat it.

    With ``dedup``, re-delivered copies of a (partition, offset) count once.  Copies
    are identical rows, so a DISTINCT over the kept columns removes exactly them; as
    every column is a grouping key, later filters (such as behavior = 'buy') run
    before the shuffle.  Streaming jobs pass ``dedup=False`` and drop copies with
    their own state.
    """
    wanted = {name: kind for name, kind in fields.items() if columns is None or name in columns}
    keep = ["partition", "offset"] + (["msg_time"] if columns is None or "msg_time" in columns else [])
    struct = jsonf.fields_struct(jsonf.parse_body(F.col("value")), list(wanted) or [next(iter(fields))])
    if on_error == "fail":
        struct = F.when(struct.isNotNull(), struct).otherwise(
            F.raise_error(F.format_string("undecodable message at partition %d offset %d", "partition", "offset"))
        )
    elif on_error != "skip":
        raise ValueError(f"on_error must be 'skip' or 'fail', not {on_error!r}")
    objects = messages.select(
        "partition", "offset", F.col("timestamp").alias("msg_time"), F.explode(F.array(struct)).alias("_fields")
    ).where(F.col("_fields").isNotNull())
    decoded = objects.select(*keep, *jsonf.decode_fields(F.col("_fields"), wanted))
    return decoded.distinct() if dedup else decoded


def decode_behavior(messages: DataFrame, dedup: bool = True, columns: list[str] | None = None,
                    on_error: str = "skip") -> DataFrame:
    """Decoded behavior rows: partition, offset, msg_time, user_id, item_id, category_id,
    behavior, ts (or partition, offset and ``columns``)."""
    return decode_json_messages(messages, schemas.BEHAVIOR_FIELDS, dedup, columns, on_error)


def decode_pageviews(messages: DataFrame, dedup: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Decoded pageview rows: partition, offset, msg_time, user_id, page_id, viewtime,
    user_region (or partition, offset and ``columns``)."""
    return decode_json_messages(messages, schemas.PAGEVIEW_FIELDS, dedup, columns)


def json_message_errors(messages: DataFrame, dedup: bool = True) -> DataFrame:
    """Messages whose body is NULL or not a JSON object, with the raw body and reason."""
    parsed = _with_parsed_body(messages)
    errors = parsed.select(
        "partition", "offset", "msg_time",
        jsonf.body_text(F.col("value")).alias("body"),
        jsonf.error_reason(F.col("value"), F.col(_PARSED)).alias("reason"),
    ).where(F.col("reason").isNotNull())
    return errors.distinct() if dedup else errors


def encode_behavior(decoded: DataFrame) -> DataFrame:
    """JSON messages that decode back to the same five behavior fields."""
    return decoded.select(
        "partition", "offset",
        jsonf.encode_object(list(schemas.BEHAVIOR_FIELDS), timestamp_columns=("ts",)).alias("value"),
    )


def with_event_date(decoded: DataFrame, ts: str = "ts") -> DataFrame:
    """Adds event_date, the UTC date of ``ts`` (NULL when ``ts`` is NULL)."""
    return decoded.withColumn("event_date", F.to_date(F.col(ts)))


# --- CSV topic ------------------------------------------------------------------

def _csv_parsed(messages: DataFrame) -> DataFrame:
    body = jsonf.body_text(F.col("value"))
    return messages.where(F.col("value").isNotNull()).select(
        "partition", "offset", F.col("timestamp").alias("ts"), body.alias("body"),
        csvf.split_fields(body).alias("_fields"),
    ).withColumn(
        "_valid",
        (F.size("_fields") == 3)
        & F.get(F.col("_fields"), 0).rlike(csvf.INT_OR_EMPTY)
        & F.get(F.col("_fields"), 1).rlike(csvf.INT_OR_EMPTY),
    )


def decode_csv_behavior(messages: DataFrame, dedup: bool = True) -> DataFrame:
    """Rows of CSV bodies 'user_id,item_id,behavior'; event time is the message time.

    NULL bodies (deletion markers) and invalid bodies give no row.
    """
    fields = F.col("_fields")
    rows = _csv_parsed(messages).where("_valid").select(
        "partition", "offset",
        F.nullif(F.get(fields, 0), F.lit("")).try_cast("bigint").alias("user_id"),
        F.nullif(F.get(fields, 1), F.lit("")).try_cast("bigint").alias("item_id"),
        F.nullif(F.get(fields, 2), F.lit("")).alias("behavior"),
        "ts",
    )
    return distinct_messages(rows) if dedup else rows


def csv_message_errors(messages: DataFrame, dedup: bool = True) -> DataFrame:
    """Non-NULL CSV bodies that are not valid 'user_id,item_id,behavior' rows."""
    errors = _csv_parsed(messages).where(~F.col("_valid")).select("partition", "offset", "body")
    return distinct_messages(errors) if dedup else errors


# --- Whole topics ---------------------------------------------------------------

def latest_per_key(messages: DataFrame) -> DataFrame:
    """The topic as an upsert table: per key, its latest message by (timestamp,
    partition, offset); keys whose latest body is NULL (a deletion marker) vanish.

    Keys are grouped as bytes; the aggregation combines map-side, so a hot key costs
    one partial result per task.
    """
    order = F.struct("timestamp", "partition", "offset")
    latest = (
        messages.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max_by(F.struct("value", "partition", "offset"), order).alias("m"))
    )
    return latest.where(F.col("m.value").isNotNull()).select(
        F.col("key").cast("string").alias("key"),
        F.col("m.partition").alias("partition"),
        F.col("m.offset").alias("offset"),
        jsonf.body_text(F.col("m.value")).alias("value"),
    )


def redelivered(messages: DataFrame) -> DataFrame:
    """(topic, partition, offset) landed more than once, with the number of copies."""
    return (
        messages.groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def end_offsets(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): first offset, next offset and number of distinct offsets."""
    return (
        messages.select("topic", "partition", "offset")
        .dropDuplicates(["topic", "partition", "offset"])
        .groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("first_offset"),
            (F.max("offset") + 1).alias("end_offset"),
            F.count(F.lit(1)).alias("messages"),
        )
    )


def head(messages: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` distinct messages by (timestamp, partition, offset), ranked 1..n.

    Copies of a message are equal rows and are combined before the shuffle, so only ``n``
    keys are collected however often a message was delivered.  Then only the rows up to
    the last of these keys are read.
    """
    order = ["timestamp", "partition", "offset"]
    top = messages.select(*order).distinct().orderBy(*order).limit(n).collect()
    bound = top[-1] if top else None
    if bound is None:
        return messages.sparkSession.createDataFrame(
            [], "rank int, partition int, offset bigint, timestamp timestamp, value string"
        )
    ts, part, off = bound
    key = F.struct(*order)
    upto = messages.where(F.col("timestamp") <= F.lit(ts)).where(
        key <= F.struct(F.lit(ts).alias("timestamp"), F.lit(part).alias("partition"), F.lit(off).alias("offset"))
    )
    first = distinct_messages(upto).orderBy(*order).limit(n)
    return first.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "partition", "offset", "timestamp", jsonf.body_text(F.col("value")).alias("value"),
    )


_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def field_report(messages: DataFrame, declared: list[str]) -> DataFrame:
    """Which top-level fields, of which JSON types, the messages carry, and since when.

    Columns: topic, field, json_type (string, number, boolean, null, object or array), declared (whether
    the field is one of ``declared``), messages, first_seen, last_seen.  Bodies that aren't JSON objects are
    left out.
    """
    objects = messages.select("topic", "partition", "offset", "timestamp", "value").distinct().select(
        "topic", "timestamp", F.explode(F.array(jsonf.parse_body(F.col("value")))).alias("body")).where(jsonf.is_object(F.col("body")))
    fields = objects.lateralJoin(messages.sparkSession.tvf.variant_explode(F.col("body").outer()))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    names = F.create_map(*[F.lit(x) for pair in _JSON_TYPES.items() for x in pair])
    return fields.groupBy("topic", F.col("key").alias("field"), F.coalesce(names[kind], F.lit("number")).alias("json_type")).agg(
        F.first(F.col("key").isin(declared)).alias("declared"), F.count("*").alias("messages"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))


def without_forgotten(decoded: DataFrame, keyed_messages: DataFrame) -> DataFrame:
    """The rows that no deletion marker of the keyed topic erases.

    A marker (a key without a body) erases the rows that arrived up to its time of the user whose id,
    written in decimal, is its key.  Rows without a user stay.
    """
    markers = keyed_messages.where(F.col("key").isNotNull() & F.col("value").isNull())
    named = F.col("key").cast("string")
    last = markers.select(named.try_cast("bigint").alias("user_id"), "timestamp").where(
        F.col("user_id").cast("string") == named).groupBy("user_id").agg(F.max("timestamp").alias("forget_until"))
    if fits_broadcast(last):
        last = F.broadcast(last)
    joined = decoded.join(last, "user_id", "left").where(F.col("forget_until").isNull() | (F.col("msg_time") > F.col("forget_until")))
    return joined.select(*decoded.columns)


# --- Profiles -------------------------------------------------------------------

def _values_at_ranks(values: DataFrame, wanted: dict[str, set[int]],
                     brackets: dict[str, list[tuple[float, float]]]) -> dict[tuple[str, int], float]:
    """The values of ``values`` (column_name, value) at ranks from 0, where the brackets reach that far.

    Only values within a bracket are told apart; what lies between two brackets is one group with its
    count, least and greatest value.  So few rows are put in order, and equal values are one row.
    """
    from flowtally.operators.scan import Running, ordered_scan

    v = F.col("value")
    near = F.lit(False)
    gap = F.lit(0)
    for name, bounds in brackets.items():
        for low, high in bounds:
            here = F.col("column_name") == name
            near = near | (here & v.between(low, high))
            gap = gap + F.when(here & (v > high), 1).otherwise(0)
    groups = values.groupBy("column_name", F.when(near, v).alias("near"), F.when(~near, gap).alias("gap")).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    # Few rows, kept so that ordering them does not read the input again for its sample.
    groups = groups.select("column_name", "n", "low", "high").checkpoint()
    ranked = ordered_scan(groups, ["column_name"], ["low"], [Running("upto", "sum", "n")])
    ranks = values.sparkSession.createDataFrame([(c, r) for c, rs in wanted.items() for r in rs], "name string, rank long")
    first = F.col("upto") - F.col("n")
    hits = ranked.join(F.broadcast(ranks), (F.col("column_name") == F.col("name")) & (F.col("rank") >= first) & (F.col("rank") < F.col("upto")))
    value = F.when(F.col("rank") == first, F.col("low")).when((F.col("rank") == F.col("upto") - 1) | (F.col("low") == F.col("high")), F.col("high"))
    return {(r["name"], r["rank"]): r["value"] for r in hits.select("name", "rank", value.alias("value")).dropna().collect()}


def profile(df: DataFrame, columns: list[str], quantiles: tuple[float, ...] = (0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max of each column.

    Quartiles are exact and interpolate linearly between the values at ranks floor(p (n - 1)) and
    ceil(p (n - 1)) (from 0), as pandas does.  A first pass brackets each quartile between two approximate
    ones; a second pass counts what lies outside and puts only the values inside in order, about
    4 / ``accuracy`` of them for each quartile.  A column without values gets count 0 and NULL elsewhere.
    """
    def doubles(name: str) -> Column:
        return F.col(name).cast("double")

    slack = 2 / accuracy  # an approximate quantile is at most 1 / accuracy away from its rank
    points = [x for p in quantiles for x in (max(0.0, p - slack), min(1.0, p + slack))]
    stats = df.agg(*[F.struct(
        F.count(doubles(c)).alias("count"), F.avg(doubles(c)).alias("mean"), F.stddev_samp(doubles(c)).alias("stddev"),
        F.min(doubles(c)).alias("min"), F.max(doubles(c)).alias("max"), F.percentile_approx(doubles(c), points, accuracy).alias("near"),
    ).alias(f"stats{i}") for i, c in enumerate(columns)]).first()
    stats = dict(zip(columns, stats))
    places = {c: [p * (s["count"] - 1) for p in quantiles] for c, s in stats.items() if s["count"]}
    wanted = {c: {r for x in at for r in (math.floor(x), math.ceil(x))} for c, at in places.items()}
    found: dict[tuple[str, int], float] = {}
    if wanted:
        values = df.select(*[doubles(c).alias(c) for c in wanted]).unpivot([], list(wanted), "column_name", "value").dropna()
        found = _values_at_ranks(values, wanted, {c: list(zip(stats[c]["near"][::2], stats[c]["near"][1::2])) for c in wanted})
        missed = {c: left for c, ranks in wanted.items() if (left := {r for r in ranks if (c, r) not in found})}
        if missed:  # a bracket was off: all values of these columns are put in order
            found |= _values_at_ranks(values.where(F.col("column_name").isin(list(missed))), missed,
                                      {c: [(-math.inf, math.nan)] for c in missed})
    rows = []
    for c, s in stats.items():
        ends = [(found[c, math.floor(x)], found[c, math.ceil(x)], x % 1) for x in places.get(c, [])]
        quarts = [low + part * (high - low) for low, high, part in ends] or [None] * len(quantiles)
        rows.append((c, s["count"], s["mean"], s["stddev"], s["min"], *quarts, s["max"]))
    names = ", ".join(f"q{int(p * 100)} double" for p in quantiles)
    return df.sparkSession.createDataFrame(rows, f"column_name string, count long, mean double, stddev double, min double, {names}, max double")
