"""Queries over the user_behavior topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.operators import clickstream as cs
from flowtally.operators import documents, enrich
from flowtally.operators import messages as msg
from flowtally.plans import tables as t


def decode_behavior_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed behavior rows, one per distinct message whose body is a JSON object."""
    return t.behavior(spark, tables_dir)


def behavior_message_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with a NULL, malformed or non-object body, with the reason."""
    return msg.json_message_errors(t.topic(spark, tables_dir, t.BEHAVIOR_TOPIC))


def encode_behavior_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded rows rendered back into JSON messages."""
    return msg.encode_behavior(t.behavior(spark, tables_dir))


def ingest_behavior_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed behavior table: decoded rows plus event_date (the table's partition
    column).  :func:`flowtally.streaming.jobs.ingest_behavior_topic_job` lands it."""
    return msg.with_event_date(t.behavior(spark, tables_dir))


def processing_time_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decoded row with the wall-clock time at which it is processed."""
    return t.behavior(spark, tables_dir, []).select("partition", "offset", F.current_timestamp().alias("proctime"))


def buy_cnt_per_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buys per 1 s event-time window, labelled with the second of the minute."""
    return cs.buy_cnt_per_second(t.behavior(spark, tables_dir, ["behavior", "ts"]))


def buy_cnt_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buys per 1 h event-time window, labelled with the hour of the day."""
    return cs.buy_cnt_per_hour(t.behavior(spark, tables_dir, ["behavior", "ts"]))


def buy_cnt_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buys per item over the whole topic (NULL item is a group)."""
    return cs.buy_cnt_per_item(t.behavior(spark, tables_dir, ["item_id", "behavior"]))


def top_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buys per raw category id, in category_name (no ranking, no lookup)."""
    return cs.top_category(t.behavior(spark, tables_dir, ["category_id", "behavior"]))


def top_categories_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten categories with most buys, ranked 1..10 (ties by id, byte order)."""
    return cs.ranked_categories(t.behavior(spark, tables_dir, ["category_id", "behavior"]), 10)


def category_behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per (category_id, behavior), both compared exactly."""
    return cs.category_behavior_counts(t.behavior(spark, tables_dir, ["category_id", "behavior"]))


def user_behavior_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per user, any behavior (NULL user is a group)."""
    return cs.user_behavior_count(t.behavior(spark, tables_dir, ["user_id"]))


def category_buy_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buy in arrival order: earlier buys of its category, its first buyer and 'category n' text."""
    return cs.category_buy_counter(t.behavior(spark, tables_dir, ["msg_time", "user_id", "category_id", "behavior"]))


def category_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buys per category and 1 s window of message time, labelled category_sum."""
    return cs.category_window_count(t.behavior(spark, tables_dir, ["msg_time", "category_id", "behavior"]))


def late_buys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buys that a 5 s event-time watermark would drop from the per-second count."""
    return cs.late_buys(t.behavior(spark, tables_dir, ["msg_time", "behavior", "ts"]))


def daily_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: the latest 10 s bucket seen and the exact number of distinct users."""
    return cs.daily_uv(t.behavior(spark, tables_dir, ["user_id", "ts"]))


def approx_daily_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: an approximate number of distinct users (HyperLogLog++)."""
    return cs.approx_daily_uv(t.behavior(spark, tables_dir, ["user_id", "ts"]))


def uv_update_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (day, latest bucket, distinct users) state reached, applying events in arrival order."""
    return cs.uv_update_log(t.behavior(spark, tables_dir, ["msg_time", "user_id", "ts"]))


def cumulative_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users since midnight at each occupied 10 s bucket of event time."""
    return cs.cumulative_uv(t.behavior(spark, tables_dir, ["user_id", "ts"]))


def enrich_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with the parent category of its id (left join; two parents give two rows)."""
    columns = ["user_id", "item_id", "category_id", "behavior"]
    return enrich.enrich_behavior(t.behavior(spark, tables_dir, columns), t.category_dim(spark, tables_dir))


def top_parent_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buys per parent category; unmatched buys and NULL parents form the NULL group."""
    decoded = t.behavior(spark, tables_dir, ["category_id", "behavior"])
    return enrich.parent_category_buys(enrich.lookup_join(decoded, t.category_dim(spark, tables_dir)))


def load_category_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension as the source returns it: every row, values unchanged."""
    return t.category_dim(spark, tables_dir)


def top_category_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buys per raw category as index documents keyed by category_name."""
    return documents.index_documents(top_category(spark, tables_dir), ["category_name"], ["category_name", "buy_cnt"])


def topic_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten distinct messages of the behavior topic by (timestamp, partition, offset)."""
    return msg.head(t.topic(spark, tables_dir, t.BEHAVIOR_TOPIC), 10)


def topic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the numeric fields user_id and item_id."""
    return msg.profile(t.behavior(spark, tables_dir, ["user_id", "item_id"]), ["user_id", "item_id"])


# --- DuckDB statements of the results ---------------------------------------------

DECODE_BEHAVIOR_JSON_SQL = t.DECODED_BEHAVIOR_SQL
BEHAVIOR_MESSAGE_ERRORS_SQL = t.BEHAVIOR_ERRORS_SQL
INGEST_BEHAVIOR_TOPIC_SQL = f"SELECT *, CAST(ts AS DATE) AS event_date FROM ({t.DECODED_BEHAVIOR_SQL})"
_BUYS = f"SELECT * FROM ({t.DECODED_BEHAVIOR_SQL}) WHERE behavior = 'buy'"
BUY_CNT_PER_SECOND_SQL = (
    "SELECT w AS window_start, CAST(second(w) AS BIGINT) AS second_of_minute, count(*) AS buy_cnt "
    f"FROM (SELECT date_trunc('second', ts) AS w FROM ({_BUYS}) WHERE ts IS NOT NULL) GROUP BY w"
)
BUY_CNT_PER_HOUR_SQL = (
    "SELECT w AS window_start, CAST(hour(w) AS BIGINT) AS hour_of_day, count(*) AS buy_cnt "
    f"FROM (SELECT date_trunc('hour', ts) AS w FROM ({_BUYS}) WHERE ts IS NOT NULL) GROUP BY w"
)
BUY_CNT_PER_ITEM_SQL = f"SELECT item_id AS item, count(*) AS buy_cnt FROM ({_BUYS}) GROUP BY item_id"
TOP_CATEGORY_SQL = f"SELECT category_id AS category_name, count(*) AS buy_cnt FROM ({_BUYS}) GROUP BY category_id"
TOP_CATEGORIES_RANKED_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY buy_cnt DESC, category_id) AS INTEGER) AS rank, category_id, buy_cnt "
    f"FROM (SELECT category_id, count(*) AS buy_cnt FROM ({_BUYS}) WHERE category_id IS NOT NULL GROUP BY 1) "
    "ORDER BY buy_cnt DESC, category_id LIMIT 10"
)
CATEGORY_BEHAVIOR_COUNTS_SQL = (
    f"SELECT category_id, behavior, count(*) AS cnt FROM ({t.DECODED_BEHAVIOR_SQL}) GROUP BY 1, 2"
)
USER_BEHAVIOR_COUNT_SQL = f"SELECT user_id, count(*) AS behavior_count FROM ({t.DECODED_BEHAVIOR_SQL}) GROUP BY 1"
CATEGORY_BUY_COUNTER_SQL = (
    'SELECT "partition", "offset", category_id, first_value(user_id) OVER w AS first_user_id, '
    "row_number() OVER w - 1 AS total_agg, category_id || ' ' || CAST(row_number() OVER w - 1 AS VARCHAR) AS message "
    f"FROM ({_BUYS}) WHERE category_id IS NOT NULL "
    'WINDOW w AS (PARTITION BY category_id ORDER BY msg_time, "partition", "offset")'
)
KEYED_REDUCE_SQL = (
    'SELECT "partition", "offset", category_id, first_value(user_id) OVER w AS first_user_id, '
    "row_number() OVER w - 1 AS total_agg "
    f"FROM ({_BUYS}) WHERE category_id IS NOT NULL "
    'WINDOW w AS (PARTITION BY category_id ORDER BY msg_time, "partition", "offset")'
)
CATEGORY_WINDOW_COUNT_SQL = (
    "SELECT date_trunc('second', msg_time) AS window_start, category_id, 'category_sum' AS label, count(*) AS cnt "
    f"FROM ({_BUYS}) WHERE category_id IS NOT NULL GROUP BY 1, 2"
)
LATE_BUYS_SQL = (
    'SELECT "partition", "offset", ts, watermark FROM ('
    'SELECT *, max(ts) OVER (ORDER BY msg_time, "partition", "offset" '
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark "
    f"FROM ({t.DECODED_BEHAVIOR_SQL}) WHERE ts IS NOT NULL) "
    "WHERE behavior = 'buy' AND watermark IS NOT NULL AND date_trunc('second', ts) + INTERVAL 1 SECOND <= watermark"
)
DAILY_UV_SQL = (
    f"SELECT date_str, max(time_str) AS time_str, count(DISTINCT user_id) AS uv FROM ({t.VISITS_SQL}) GROUP BY 1"
)
UV_UPDATE_LOG_SQL = (
    "SELECT DISTINCT date_str, max(time_str) OVER w AS time_str, count(DISTINCT user_id) OVER w AS uv "
    f"FROM ({t.VISITS_SQL}) "
    'WINDOW w AS (PARTITION BY date_str ORDER BY msg_time, "partition", "offset" '
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)
CUMULATIVE_UV_SQL = (
    "SELECT b.date_str, b.time_str, count(DISTINCT v.user_id) AS uv "
    f"FROM (SELECT DISTINCT date_str, time_str FROM ({t.VISITS_SQL}) WHERE ts IS NOT NULL) b "
    f"JOIN (SELECT * FROM ({t.VISITS_SQL}) WHERE ts IS NOT NULL) v "
    "ON v.date_str = b.date_str AND v.time_str <= b.time_str GROUP BY 1, 2"
)
ENRICH_BEHAVIOR_SQL = (
    'SELECT e."partition", e."offset", e.user_id, e.item_id, e.behavior, d.parent_category_name AS category_name '
    f"FROM ({t.DECODED_BEHAVIOR_SQL}) e LEFT JOIN category_dim d ON e.category_id = d.sub_category_id"
)
TOP_PARENT_CATEGORY_SQL = (
    f"SELECT category_name, count(*) AS buy_cnt FROM ({ENRICH_BEHAVIOR_SQL}) WHERE behavior = 'buy' GROUP BY 1"
)
LOAD_CATEGORY_DIM_SQL = "SELECT sub_category_id, parent_category_name FROM category_dim"
TOP_CATEGORY_DOCUMENTS_SQL = (
    "SELECT to_json([category_name]::VARCHAR[]) AS doc_id, category_name, "
    "json_object('category_name', category_name, 'buy_cnt', buy_cnt)::VARCHAR AS source "
    f"FROM ({TOP_CATEGORY_SQL})"
)
HOURLY_TOP_ITEMS_SQL = (
    "SELECT * FROM (SELECT w AS window_start, CAST(row_number() OVER (PARTITION BY w ORDER BY count(*) DESC, item_id) AS INTEGER) AS rank, "
    f"item_id, count(*) AS buy_cnt FROM (SELECT date_trunc('hour', ts) AS w, item_id FROM ({_BUYS}) "
    "WHERE ts IS NOT NULL AND item_id IS NOT NULL) GROUP BY w, item_id) WHERE rank <= 10"
)
WITHOUT_FORGOTTEN_USERS_SQL = (
    f"SELECT * FROM ({t.DECODED_BEHAVIOR_SQL}) b WHERE NOT EXISTS (SELECT 1 FROM behavior_csv_msgs m WHERE m.value IS NULL "
    "AND try(decode(m.key)) = CAST(b.user_id AS VARCHAR) AND timezone('UTC', m.timestamp) >= b.msg_time)"
)
TOPIC_HEAD_SQL = (
    'SELECT CAST(row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS INTEGER) AS rank, '
    '"partition", "offset", "timestamp", value FROM ('
    'SELECT DISTINCT ON ("partition", "offset") "partition", "offset", timezone(\'UTC\', "timestamp") AS "timestamp", '
    f'try(decode(value)) AS value FROM {t.BEHAVIOR_TOPIC}) ORDER BY "timestamp", "partition", "offset" LIMIT 10'
)
TOPIC_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c})::DOUBLE AS mean, stddev_samp({c})::DOUBLE AS stddev, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25)::DOUBLE AS q25, quantile_cont({c}, 0.5)::DOUBLE AS q50, "
    f"quantile_cont({c}, 0.75)::DOUBLE AS q75, max({c})::DOUBLE AS max FROM ({t.DECODED_BEHAVIOR_SQL})"
    for c in ("user_id", "item_id")
)


def keyed_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category counter run through the generic keyed reduce: per buy, in arrival
    order, the first buyer of its category and the number of earlier buys."""
    from flowtally.operators.aggregate import first_buy_counter, keyed_reduce as reduce_by_key

    fns = first_buy_counter()
    columns = ["msg_time", "user_id", "category_id", "behavior"]
    rows = cs.buys(t.behavior(spark, tables_dir, columns)).where(F.col("category_id").isNotNull())
    return reduce_by_key(
        rows.select("category_id", "user_id", *cs.ARRIVAL), ["category_id"], cs.ARRIVAL,
        fns["reduce"], fns["combine"], fns["value_schema"], lift=fns["lift"],
    ).select("partition", "offset", "category_id", "first_user_id", "total_agg")


def custom_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window job's counting aggregate, run through the generic create/add/merge/
    result path: buys per category and 1 s window of message time."""
    from flowtally.operators.aggregate import count_aggregate, custom_aggregate as aggregate

    fns = count_aggregate()
    columns = ["msg_time", "category_id", "behavior"]
    rows = cs.buys(t.behavior(spark, tables_dir, columns)).where(F.col("category_id").isNotNull())
    return aggregate(
        rows.select("category_id", "msg_time"), ["category_id"], fns["create"], fns["add"], fns["merge"],
        fns["result"], fns["result_schema"], time_column="msg_time", window="1 second",
    )


def lookup_join_ttl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behavior rows enriched from a dimension snapshot that may be ten seconds old;
    the streaming form is :func:`flowtally.streaming.jobs.lookup_join_ttl_job`."""
    snapshot = enrich.TtlSnapshot(lambda s: t.category_dim(s, tables_dir), ttl_seconds=10.0)
    columns = ["user_id", "item_id", "category_id", "behavior"]
    return enrich.enrich_with_snapshot(t.behavior(spark, tables_dir, columns), snapshot)


def hourly_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten items with most buys of each hour of event time."""
    return cs.ranked_items(cs.hourly_item_buys(t.behavior(spark, tables_dir, ["item_id", "behavior", "ts"])))


def without_forgotten_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behavior rows that no user's deletion marker on the keyed topic erases."""
    return msg.without_forgotten(t.behavior(spark, tables_dir), t.topic(spark, tables_dir, t.BEHAVIOR_CSV_TOPIC))


def arrival_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how far event time lags message time: the basis for watermark delays."""
    return cs.arrival_lag_profile(t.behavior(spark, tables_dir, ["msg_time", "ts"]))
