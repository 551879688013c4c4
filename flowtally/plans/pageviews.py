"""Queries over the pageviews topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtally.operators import clickstream as cs
from flowtally.operators import messages as msg
from flowtally.plans import tables as t


def ingest_pageview_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded pageview rows, one per distinct message whose body is a JSON object."""
    return t.pageviews(spark, tables_dir)


def pageview_message_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pageview messages with a NULL, malformed or non-object body, with the reason."""
    return msg.json_message_errors(t.topic(spark, tables_dir, t.PAGEVIEW_TOPIC))


def pageviews_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and exact distinct users per region (compared exactly; NULL is a group)."""
    return cs.pageviews_per_region(t.pageviews(spark, tables_dir, ["user_id", "user_region"]))


def approx_region_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and an approximate number of distinct users per region."""
    return cs.approx_region_uv(t.pageviews(spark, tables_dir, ["user_id", "user_region"]))


def region_window_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and exact distinct users per region and minute of view time."""
    return cs.region_window_views(t.pageviews(spark, tables_dir, ["user_id", "viewtime", "user_region"]))


def late_pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views that a 2 s watermark on view time would drop from the count per minute."""
    return cs.late_views(t.pageviews(spark, tables_dir, ["msg_time", "viewtime"]))


# --- DuckDB statements of the results ---------------------------------------------

INGEST_PAGEVIEW_TOPIC_SQL = t.DECODED_PAGEVIEWS_SQL
PAGEVIEW_MESSAGE_ERRORS_SQL = t.PAGEVIEW_ERRORS_SQL
REGION_WINDOW_VIEWS_SQL = (
    "SELECT date_trunc('minute', viewtime) AS window_start, user_region, count(*) AS pv, count(DISTINCT user_id) AS uv "
    f"FROM ({t.DECODED_PAGEVIEWS_SQL}) WHERE viewtime IS NOT NULL GROUP BY 1, 2"
)
LATE_PAGEVIEWS_SQL = (
    'SELECT "partition", "offset", viewtime, watermark FROM ('
    'SELECT *, max(viewtime) OVER (ORDER BY msg_time, "partition", "offset" '
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 SECOND AS watermark "
    f"FROM ({t.DECODED_PAGEVIEWS_SQL}) WHERE viewtime IS NOT NULL) "
    "WHERE date_trunc('minute', viewtime) + INTERVAL 1 MINUTE <= watermark"
)
PAGEVIEWS_PER_REGION_SQL = (
    "SELECT user_region, count(*) AS pv, count(DISTINCT user_id) AS uv "
    f"FROM ({t.DECODED_PAGEVIEWS_SQL}) GROUP BY 1"
)
