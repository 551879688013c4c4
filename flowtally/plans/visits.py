"""Queries over what users do in time: sessions, returns, conversions and paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtally.operators import visits
from flowtally.plans import tables as t


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's sessions, which end after 30 minutes without an event."""
    return visits.user_sessions(t.behavior(spark, tables_dir, ["user_id", "behavior", "ts"]))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen on each day, how many were active again on each later day."""
    return visits.user_retention(t.behavior(spark, tables_dir, ["user_id", "ts"]))


def item_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who clicked each item, and those of them who bought it within 24 hours after a click."""
    return visits.item_conversions(t.behavior(spark, tables_dir, ["user_id", "item_id", "behavior", "ts"]))


def page_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves from page to page within visits, with the pages where visits begin and end."""
    return visits.page_moves(t.pageviews(spark, tables_dir, ["user_id", "page_id", "viewtime"]))


# --- DuckDB statements of the results ---------------------------------------------

USER_SESSIONS_SQL = f"""
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events, count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts, "partition", "offset") AS session
      FROM (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, "partition", "offset") <= INTERVAL 30 MINUTE
                           THEN 0 ELSE 1 END AS begins
            FROM ({t.DECODED_BEHAVIOR_SQL}) WHERE user_id IS NOT NULL AND ts IS NOT NULL))
GROUP BY user_id, session"""
USER_RETENTION_SQL = f"""
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_since, count(*) AS users,
       count(*) / max(count(*)) OVER (PARTITION BY first_day) AS share
FROM (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day
      FROM (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM ({t.DECODED_BEHAVIOR_SQL}) WHERE user_id IS NOT NULL AND ts IS NOT NULL))
GROUP BY 1, 2"""
ITEM_CONVERSIONS_SQL = f"""
WITH e AS (SELECT * FROM ({t.DECODED_BEHAVIOR_SQL}) WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL)
SELECT c.item_id, count(DISTINCT c.user_id) AS clickers, count(DISTINCT b.user_id) AS buyers
FROM (SELECT * FROM e WHERE behavior = 'click') c LEFT JOIN (SELECT * FROM e WHERE behavior = 'buy') b
ON c.user_id = b.user_id AND c.item_id = b.item_id AND b.ts >= c.ts AND b.ts <= c.ts + INTERVAL 24 HOUR
GROUP BY c.item_id"""
PAGE_PATHS_SQL = f"""
WITH v AS (SELECT user_id, page_id, lag(page_id) OVER w AS before, lead(page_id) OVER w AS after,
                  viewtime - lag(viewtime) OVER w <= INTERVAL 30 MINUTE AS came, lead(viewtime) OVER w - viewtime <= INTERVAL 30 MINUTE AS goes
           FROM ({t.DECODED_PAGEVIEWS_SQL}) WHERE user_id IS NOT NULL AND page_id IS NOT NULL AND viewtime IS NOT NULL
           WINDOW w AS (PARTITION BY user_id ORDER BY viewtime, "partition", "offset"))
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT user_id) AS users
FROM (SELECT user_id, CASE WHEN came THEN before END AS from_page, page_id AS to_page FROM v
      UNION ALL SELECT user_id, page_id, NULL FROM v WHERE goes IS NOT TRUE)
GROUP BY ALL"""
