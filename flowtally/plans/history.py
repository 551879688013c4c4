"""Queries over the dimension's change log and over what held at the time of an event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtally.operators import clickstream as cs
from flowtally.operators import history
from flowtally.plans import tables as t


def _buys(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return cs.buys(t.behavior(spark, tables_dir, ["user_id", "behavior", "ts", *columns])).drop("behavior")


def _views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.pageviews(spark, tables_dir, ["user_id", "viewtime", "user_region"])


def category_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which version of each category row held when."""
    return history.category_history(t.category_changes(spark, tables_dir))


def enrich_behavior_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with the parent category that held when its message arrived."""
    events = t.behavior(spark, tables_dir, ["msg_time", "user_id", "item_id", "category_id", "behavior"])
    return history.enrich_behavior_then(events, category_history(spark, tables_dir))


def buys_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buys and buyers by the region of the buyer's latest page view before the buy."""
    return history.buys_per_region(_buys(spark, tables_dir, []), _views(spark, tables_dir))


def sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buys and distinct buyers by day, region and parent category, with every subtotal."""
    buys = _buys(spark, tables_dir, ["msg_time", "category_id"])
    return history.sales_summary(buys, _views(spark, tables_dir), category_history(spark, tables_dir))


# --- DuckDB statements of the results ---------------------------------------------

CATEGORY_HISTORY_SQL = """
SELECT row_id, sub_category_id, parent_category_name, timezone('UTC', effective_at) AS valid_from, timezone('UTC', next) AS valid_to
FROM (SELECT *, lead(effective_at) OVER (PARTITION BY row_id ORDER BY effective_at) AS next
      FROM (SELECT DISTINCT ON (row_id, effective_at) * FROM category_dim_changes ORDER BY row_id, effective_at, change_no DESC))
WHERE NOT deleted"""
ENRICH_BEHAVIOR_HISTORY_SQL = f"""
SELECT e."partition", e."offset", e.user_id, e.item_id, e.behavior, h.parent_category_name AS category_name
FROM ({t.DECODED_BEHAVIOR_SQL}) e LEFT JOIN ({CATEGORY_HISTORY_SQL}) h
ON e.category_id = h.sub_category_id AND h.valid_from <= e.msg_time AND (h.valid_to IS NULL OR h.valid_to > e.msg_time)"""
_BUYS_WITH_REGION = f"""
SELECT b.*, v.view.region AS user_region FROM (SELECT * FROM ({t.DECODED_BEHAVIOR_SQL}) WHERE behavior = 'buy') b
ASOF LEFT JOIN (SELECT user_id, viewtime, max({{'p': "partition", 'o': "offset", 'region': user_region}}) AS view
                FROM ({t.DECODED_PAGEVIEWS_SQL}) WHERE user_id IS NOT NULL AND viewtime IS NOT NULL GROUP BY ALL) v
ON b.user_id = v.user_id AND b.ts >= v.viewtime"""
BUYS_PER_REGION_SQL = f"""
SELECT user_region, count(*) AS buy_cnt, count(DISTINCT user_id) AS buyers FROM ({_BUYS_WITH_REGION}) GROUP BY user_region"""
SALES_SUMMARY_SQL = f"""
SELECT grouping(day) = 0 AS by_day, grouping(user_region) = 0 AS by_region, grouping(category_name) = 0 AS by_category,
       day, user_region, category_name, count(DISTINCT ("partition", "offset")) AS buy_cnt, count(DISTINCT user_id) AS buyers
FROM (SELECT CAST(b.ts AS DATE) AS day, b.user_region, e.category_name, b."partition", b."offset", b.user_id
      FROM ({_BUYS_WITH_REGION}) b JOIN ({ENRICH_BEHAVIOR_HISTORY_SQL}) e ON e."partition" = b."partition" AND e."offset" = b."offset")
GROUP BY CUBE (day, user_region, category_name) HAVING count(*) > 0"""
