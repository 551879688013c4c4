"""Shop clickstream aggregates over decoded behavior and pageview rows.

Counts group on their key with map-side partial aggregation, so a hot key (the
crawler account, a popular category) costs one partial row per task, not one task.
Exact distinct counts go through Spark's two-level plan (group on key and user first),
which spreads a hot key's users over the whole cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions import time as timef
from flowtally.operators.scan import Running, ordered_scan

BUY = "buy"
ARRIVAL = ["msg_time", "partition", "offset"]


def is_behavior(behavior: str = BUY) -> Column:
    """Rows whose behavior is exactly ``behavior`` (case and spaces matter; NULL is not)."""
    return F.coalesce(F.col("behavior") == behavior, F.lit(False))


def buys(decoded: DataFrame, behavior: str = BUY) -> DataFrame:
    return decoded.where(is_behavior(behavior))


def count_by(df: DataFrame, keys: list[str], name: str = "cnt") -> DataFrame:
    """Rows per key; NULL forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def user_behavior_count(decoded: DataFrame) -> DataFrame:
    """Events per user, any behavior."""
    return count_by(decoded, ["user_id"], "behavior_count")


def top_category(decoded: DataFrame) -> DataFrame:
    """Buys per raw category id, landing in category_name (no ranking, no lookup)."""
    return count_by(buys(decoded), ["category_id"], "buy_cnt").withColumnRenamed("category_id", "category_name")


def buy_cnt_per_item(decoded: DataFrame) -> DataFrame:
    return count_by(buys(decoded), ["item_id"], "buy_cnt").withColumnRenamed("item_id", "item")


def category_behavior_counts(decoded: DataFrame) -> DataFrame:
    return count_by(decoded, ["category_id", "behavior"], "cnt")


def ranked_categories(decoded: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with most buys; ties by category id in UTF-8 byte order."""
    counts = count_by(buys(decoded).where(F.col("category_id").isNotNull()), ["category_id"], "buy_cnt")
    top = counts.orderBy(F.desc("buy_cnt"), F.asc("category_id")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("buy_cnt"), F.asc("category_id"))).cast("int").alias("rank"),
        "category_id", "buy_cnt",
    )


def windowed_buys(
    decoded: DataFrame,
    size: str = "1 second",
    time_column: str = "ts",
    keys: tuple[str, ...] = (),
    watermark: str | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Buys (meeting ``condition``, if given) per tumbling window of ``time_column``
    (and ``keys``); empty windows give no row.

    On a stream, buys are counted with ``count_if`` rather than filtered first, as the
    watermark must advance with every event, not only with buys.  ``watermark``, when
    given, is the allowed lateness of a stream.
    """
    rows = decoded.where(F.col(time_column).isNotNull())
    if watermark is not None:
        rows = rows.withWatermark(time_column, watermark)
    wanted = is_behavior() if condition is None else is_behavior() & F.coalesce(condition, F.lit(False))
    if not decoded.isStreaming:
        rows = rows.where(wanted)
    counts = rows.groupBy(F.window(time_column, size).alias("window"), *keys).agg(
        F.count_if(wanted).alias("buy_cnt")
    )
    return counts.where(F.col("buy_cnt") > 0).select(F.col("window.start").alias("window_start"), *keys, "buy_cnt")


def buy_cnt_per_second(decoded: DataFrame, watermark: str | None = None) -> DataFrame:
    counts = windowed_buys(decoded, "1 second", watermark=watermark)
    return counts.select("window_start", timef.second_of_minute(F.col("window_start")).alias("second_of_minute"), "buy_cnt")


def buy_cnt_per_hour(decoded: DataFrame, watermark: str | None = None) -> DataFrame:
    counts = windowed_buys(decoded, "1 hour", watermark=watermark)
    return counts.select("window_start", timef.hour_of_day(F.col("window_start")).alias("hour_of_day"), "buy_cnt")


def category_window_count(decoded: DataFrame, size: str = "1 second", watermark: str | None = None) -> DataFrame:
    """Buys per category and tumbling window of message time, labelled 'category_sum'."""
    counts = windowed_buys(decoded, size, "msg_time", ("category_id",), watermark, F.col("category_id").isNotNull())
    return counts.select("window_start", "category_id", F.lit("category_sum").alias("label"), F.col("buy_cnt").alias("cnt"))


def hourly_item_buys(decoded: DataFrame, watermark: str | None = None) -> DataFrame:
    """Buys per item and hour of event time."""
    return windowed_buys(decoded, "1 hour", keys=("item_id",), watermark=watermark, condition=F.col("item_id").isNotNull())


def ranked_items(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` items with most buys of each window, ranked 1..n; ties by item id.

    Spark keeps only each task's first ``n`` rows of a window before it shuffles them.
    """
    window = Window.partitionBy("window_start").orderBy(F.desc("buy_cnt"), "item_id")
    return counts.withColumn("rank", F.row_number().over(window).cast("int")).where(F.col("rank") <= n).select(
        "window_start", "rank", "item_id", "buy_cnt")


# --- Unique visitors ---------------------------------------------------------------

def ten_second_bucket_of(column: str) -> Column:
    return timef.ten_second_bucket(F.col(column))


def with_visit_labels(decoded: DataFrame) -> DataFrame:
    """Adds date_str ('yyyy-MM-dd') and time_str (the 10 s bucket 'HH:mm:s0') of ts."""
    return decoded.withColumn("date_str", timef.date_str(F.col("ts"))).withColumn(
        "time_str", timef.ten_second_bucket(F.col("ts"))
    )


def daily_uv(decoded: DataFrame) -> DataFrame:
    """Per day: the latest 10 s bucket seen and the exact number of distinct users."""
    days = decoded.groupBy(timef.date_str(F.col("ts")).alias("date_str")).agg(
        F.max("ts").alias("last"), F.count_distinct("user_id").alias("uv")
    )
    return days.select("date_str", ten_second_bucket_of("last").alias("time_str"), "uv")


def approx_daily_uv(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day, a HyperLogLog++ estimate of distinct users (relative error ``rsd``)."""
    return with_visit_labels(decoded).groupBy("date_str").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_estimate")
    )


def first_visits(visits: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first row of each (``keys``, user) by ``order``; NULL users are no visitors.

    Grouping on (key, user) combines map-side, so a user with millions of events
    costs one partial row per task.
    """
    return (
        visits.where(F.col("user_id").isNotNull())
        .groupBy(*keys, "user_id")
        .agg(F.min(F.struct(*order)).alias("first"))
        .select(*keys, "user_id", "first.*")
    )


def cumulative_uv(decoded: DataFrame) -> DataFrame:
    """Distinct users since midnight at each occupied 10 s bucket of event time.

    A user counts from the first bucket in which they appear; the running sum over a
    day's buckets is a window over at most 8,640 rows per day.
    """
    visits = with_visit_labels(decoded.where(F.col("ts").isNotNull()))
    buckets = visits.select("date_str", "time_str").distinct()
    # The bucket of a user's earliest ts is their earliest bucket; min over a
    # timestamp aggregates by hash, unlike min over text.
    firsts = (
        visits.where(F.col("user_id").isNotNull())
        .groupBy("date_str", "user_id").agg(F.min("ts").alias("first_ts"))
        .groupBy("date_str", ten_second_bucket_of("first_ts").alias("time_str"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    day = Window.partitionBy("date_str").orderBy("time_str").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        buckets.join(firsts, ["date_str", "time_str"], "left")
        .select("date_str", "time_str", F.sum(F.coalesce("new_users", F.lit(0))).over(day).alias("uv"))
    )


def uv_update_log(decoded: DataFrame, order: list[str] = ARRIVAL) -> DataFrame:
    """Every distinct (date_str, time_str, uv) state a day passes through when rows are
    applied one at a time in arrival ``order``: the greatest bucket so far and the
    number of distinct users so far.

    A row raises uv exactly when it is its user's first of the day.  First visits are
    found by aggregation (combined map-side, so a busy user costs one row per task)
    and enter the same range-partitioned scan as marker rows placed just before the
    visit they mark; the running sum of markers is then the number of distinct users.
    No join of the events is needed, and :func:`ordered_scan` splits a busy day over
    many tasks.
    """
    visits = with_visit_labels(decoded).select("date_str", "time_str", "user_id", *order)
    markers = first_visits(visits, ["date_str"], order).select(
        "date_str", F.lit(None).cast("string").alias("time_str"), *order,
        F.lit(1).alias("_new_user"), F.lit(0).alias("_row_kind"),
    )
    rows = visits.select(
        "date_str", "time_str", *order, F.lit(0).alias("_new_user"), F.lit(1).alias("_row_kind")
    ).unionByName(markers)
    states = ordered_scan(
        rows, ["date_str"], [*order, "_row_kind"],
        [Running("_time", "max", "time_str"), Running("_uv", "sum", "_new_user")],
    )
    return states.where(F.col("_row_kind") == 1).select(
        "date_str", F.col("_time").alias("time_str"), F.col("_uv").cast("bigint").alias("uv")
    ).distinct()


def pageviews_per_region(pageviews: DataFrame) -> DataFrame:
    """Views and exact distinct users per region (compared exactly; NULL is a group)."""
    return pageviews.groupBy("user_region").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv")
    )


def region_window_views(pageviews: DataFrame, watermark: str | None = None, size: str = "1 minute") -> DataFrame:
    """Views and exact distinct users per region in tumbling windows of view time.

    Users are counted in two steps, first by themselves, which spreads a busy region and works on
    streams too.  NULL users are views without a visitor.
    """
    rows = pageviews.where(F.col("viewtime").isNotNull())
    if watermark is not None:
        rows = rows.withWatermark("viewtime", watermark)
    per_user = rows.groupBy(F.window("viewtime", size).alias("window"), "user_region", "user_id").agg(F.count("*").alias("views"))
    return per_user.groupBy("window", "user_region").agg(F.sum("views").alias("pv"), F.count("user_id").alias("uv")).select(
        F.col("window.start").alias("window_start"), "user_region", "pv", "uv")


def approx_region_uv(pageviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    return pageviews.groupBy("user_region").agg(
        F.count(F.lit(1)).alias("pv"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_estimate"),
    )


# --- Arrival-order operators --------------------------------------------------------

def category_buy_counter(decoded: DataFrame, order: list[str] = ARRIVAL) -> DataFrame:
    """Per buy: how many buys of its category arrived before it, the user of the
    category's first buy, and the text 'category count'."""
    rows = buys(decoded).where(F.col("category_id").isNotNull()).select("category_id", "user_id", *order)
    scanned = ordered_scan(
        rows, ["category_id"], order,
        [Running("_rank", "count"), Running("first_user_id", "first", "user_id")],
    )
    total = (F.col("_rank") - 1).cast("bigint")
    return scanned.select(
        "partition", "offset", "category_id", "first_user_id", total.alias("total_agg"),
        F.concat_ws(" ", F.col("category_id"), total.cast("string")).alias("message"),
    )


def late_buys(decoded: DataFrame, delay_seconds: int = 5, window_seconds: int = 1, order: list[str] = ARRIVAL) -> DataFrame:
    """Buys that a watermark of ``delay_seconds`` would drop from a per-window count."""
    return late_rows(decoded.select("ts", *order, is_behavior().alias("counts")), "ts", delay_seconds, window_seconds, order)


def late_views(pageviews: DataFrame, delay_seconds: int = 2, window_seconds: int = 60) -> DataFrame:
    """Page views that a watermark of ``delay_seconds`` would drop from a per-window count."""
    return late_rows(pageviews.select("viewtime", *ARRIVAL, F.lit(True).alias("counts")), "viewtime", delay_seconds, window_seconds)


def late_rows(rows: DataFrame, time_column: str, delay_seconds: int, window_seconds: int, order: list[str] = ARRIVAL) -> DataFrame:
    """Rows with a true ``counts`` whose window of ``time_column`` a watermark has closed before they arrive.

    A row's watermark is the greatest time of all rows that arrived strictly before it,
    minus the delay; a row is late when its window ends at or before that watermark.
    """
    rows = rows.where(F.col(time_column).isNotNull())
    scanned = ordered_scan(rows, [], order, [Running("_max_before", "max", time_column)], include_current=False)
    watermark = F.timestamp_micros(F.unix_micros("_max_before") - delay_seconds * 1_000_000)
    width = window_seconds * 1_000_000
    window_end = F.timestamp_micros((F.floor(F.unix_micros(time_column) / width) + 1) * width)
    return scanned.where(F.col("counts") & F.col("_max_before").isNotNull()).select(
        "partition", "offset", time_column, watermark.alias("watermark"), window_end.alias("_end")
    ).where(F.col("_end") <= F.col("watermark")).drop("_end")


LAG_PERCENTILES = {"lag_p50": 0.5, "lag_p95": 0.95, "lag_p99": 0.99, "lag_p999": 0.999}


def arrival_lag_profile(decoded: DataFrame, delays: tuple[int, ...] = (2, 5), accuracy: int = 10000) -> DataFrame:
    """How late events arrive, per UTC day of message time: rows with an event time,
    approximate lag percentiles (message time minus event time, in seconds) and the
    share of rows later than each of ``delays`` seconds.

    The shares say how much a watermark of that delay would hold back; events ahead
    of arrival (skewed clocks) show as negative lags.  Percentiles come from Spark's
    mergeable quantile sketch (rank error about 1 / ``accuracy``).
    """
    lag = (F.unix_micros("msg_time") - F.unix_micros("ts")) / 1e6
    rows = decoded.where(F.col("ts").isNotNull()).select(F.to_date("msg_time").alias("day"), lag.alias("lag"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.percentile_approx("lag", p, accuracy).alias(name) for name, p in LAG_PERCENTILES.items()],
        F.max("lag").alias("lag_max"),
        *[F.avg((F.col("lag") > d).cast("double")).alias(f"share_later_than_{d}s") for d in delays],
    )
