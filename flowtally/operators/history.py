"""Values that held at a moment: dimension rows by validity interval, and a buyer's region by latest page view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtally.operators.enrich import fits_broadcast
from flowtally.operators.scan import Running, ordered_scan

COPIES = 32  # of a dimension too large to broadcast, so that events of one key meet it in as many tasks


def versions(changes: DataFrame) -> DataFrame:
    """The changes that count, each with the time until which it holds.

    Of changes to one row at one moment only that with the greatest change_no counts.  Changes may
    come in any order, and once more: folding new ones into earlier versions is
    ``versions(earlier.unionByName(new))``.  Columns: those of the change log, and valid_to.
    """
    columns = ["change_no", "row_id", "sub_category_id", "parent_category_name", "deleted", "effective_at"]
    last = changes.groupBy("row_id", "effective_at").agg(F.max_by(F.struct(*columns), "change_no").alias("change")).select("change.*")
    row = Window.partitionBy("row_id").orderBy("effective_at")
    return last.withColumn("valid_to", F.lead("effective_at").over(row))


def category_history(changes: DataFrame) -> DataFrame:
    """Which version of each dimension row held when: row_id, sub_category_id, parent_category_name, valid_from and
    valid_to (NULL for the current version).  Deletions only end the version before them."""
    return versions(changes).where(~F.col("deleted")).select(
        "row_id", "sub_category_id", "parent_category_name", F.col("effective_at").alias("valid_from"), "valid_to")


def with_categories_then(events: DataFrame, history: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Adds ``categories``: the parents (as structs with one field, parent) of all versions of the event's category_id
    that held at its msg_time; NULL or empty without any.

    The versions of an id come as one row, so each event meets one row at most.  They are broadcast if
    their size allows it (``broadcast`` None); else every id's row is copied ``COPIES`` times and events are
    dealt over the copies, which spreads a busy category.
    """
    held = F.struct("valid_from", "valid_to", F.col("parent_category_name").alias("parent"))
    by_id = history.where(F.col("sub_category_id").isNotNull()).groupBy(F.col("sub_category_id").alias("category_id")).agg(
        F.collect_list(held).alias("versions"))
    if fits_broadcast(history) if broadcast is None else broadcast:
        joined = events.join(F.broadcast(by_id), "category_id", "left")
    else:
        copies = by_id.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
        dealt = events.withColumn("copy", F.pmod(F.xxhash64("partition", "offset"), F.lit(COPIES)).cast("int"))
        joined = dealt.join(copies, ["category_id", "copy"], "left").drop("copy")
    then = F.filter("versions", lambda v: (v["valid_from"] <= F.col("msg_time")) & (v["valid_to"].isNull() | (v["valid_to"] > F.col("msg_time"))))
    return joined.withColumn("categories", F.transform(then, lambda v: F.struct(v["parent"].alias("parent")))).drop("versions")


def enrich_behavior_then(decoded: DataFrame, history: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Each event with the parent category that held when its message arrived; two versions at that moment give two rows."""
    return with_categories_then(decoded, history, broadcast).withColumn("held", F.explode_outer("categories")).select(
        "partition", "offset", "user_id", "item_id", "behavior", F.col("held.parent").alias("category_name"))


def buys_with_region(buys: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Each buy with user_region, that of its user's latest page view at or before it.

    Of views at one time the greatest (partition, offset) counts.  Buys without such a view, user or
    ts get NULL.  Views and buys go through one ordered scan, which spreads a busy user over tasks.
    """
    order = ["time", "is_buy", "partition", "offset"]
    views = pageviews.where(F.col("user_id").isNotNull() & F.col("viewtime").isNotNull()).select(
        "user_id", F.col("viewtime").alias("time"), F.lit(False).alias("is_buy"), "partition", "offset",
        F.struct("viewtime", "partition", "offset", "user_region").alias("view"))
    kept = F.struct(*buys.columns).alias("buy")
    rows = views.unionByName(buys.select("user_id", F.col("ts").alias("time"), F.lit(True).alias("is_buy"), "partition", "offset", kept),
                             allowMissingColumns=True)
    scanned = ordered_scan(rows, ["user_id"], order, [Running("latest", "max", "view")])
    return scanned.where("is_buy").select("buy.*", F.col("latest.user_region").alias("user_region"))


def buys_per_region(buys: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Buys and distinct buyers by region (NULL is a group)."""
    return buys_with_region(buys, pageviews).groupBy("user_region").agg(
        F.count("*").alias("buy_cnt"), F.count_distinct("user_id").alias("buyers"))


def sales_summary(buys: DataFrame, pageviews: DataFrame, history: DataFrame) -> DataFrame:
    """Buys and distinct buyers by day, region and parent category, with every subtotal.

    by_day, by_region and by_category say which of the three a row is broken down by; the others are
    NULL.  A buy with several categories counts once in each, and once where they play no part.
    """
    placed = with_categories_then(buys_with_region(buys, pageviews), history)
    # One row for each different category of a buy; the first stands for the buy.
    rows = placed.select(F.to_date("ts").alias("day"), "user_region", "user_id", F.posexplode_outer(F.array_distinct("categories")))
    rows = rows.select("day", "user_region", "user_id", F.col("col.parent").alias("category_name"),
                       (F.coalesce("pos", F.lit(0)) == 0).alias("is_first"))
    by = {"by_day": "day", "by_region": "user_region", "by_category": "category_name"}
    cube = rows.cube(*by.values()).agg(
        *[(F.grouping(column) == 0).alias(flag) for flag, column in by.items()],
        F.count("*").alias("rows"), F.count_if("is_first").alias("buys"), F.count_distinct("user_id").alias("buyers"))
    count = F.when(F.col("by_category"), F.col("rows")).otherwise(F.col("buys"))
    return cube.where("rows > 0").select(*by, *by.values(), count.alias("buy_cnt"), "buyers")
