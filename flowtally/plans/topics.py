"""Delivery checks across all topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from flowtally import schemas
from flowtally.operators import messages as msg
from flowtally.plans import tables as t

_DECLARED = {t.BEHAVIOR_TOPIC: schemas.BEHAVIOR_FIELDS, t.PAGEVIEW_TOPIC: schemas.PAGEVIEW_FIELDS}


def _per_topic(spark: SparkSession, tables_dir: str, op) -> DataFrame:
    parts = [op(t.topic(spark, tables_dir, name)) for name in t.ALL_TOPICS]
    return reduce(DataFrame.unionByName, parts)


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages landed more than once, per topic, with the number of copies."""
    return _per_topic(spark, tables_dir, msg.redelivered)


def topic_end_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: first offset, next offset and number of distinct messages."""
    return _per_topic(spark, tables_dir, msg.end_offsets)


def topic_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields, of which JSON types, the messages of the JSON topics carry."""
    return reduce(DataFrame.unionByName, [
        msg.field_report(t.topic(spark, tables_dir, name), list(fields)) for name, fields in _DECLARED.items()])


# --- DuckDB statements of the results ---------------------------------------------

REDELIVERY_REPORT_SQL = " UNION ALL ".join(
    f'SELECT topic, "partition", "offset", count(*) AS copies FROM {name} GROUP BY 1, 2, 3 HAVING count(*) > 1'
    for name in t.ALL_TOPICS
)
TOPIC_END_OFFSETS_SQL = " UNION ALL ".join(
    f'SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset, '
    f'count(DISTINCT "offset") AS messages FROM {name} GROUP BY 1, 2'
    for name in t.ALL_TOPICS
)
TOPIC_SCHEMA_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT topic, field, json_type, field IN ({', '.join(f"'{f}'" for f in fields)}) AS declared, count(*) AS messages,
               timezone('UTC', min(timestamp)) AS first_seen, timezone('UTC', max(timestamp)) AS last_seen
        FROM (SELECT topic, timestamp, f.key AS field, CASE f.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                     WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
              FROM (SELECT DISTINCT ON ("partition", "offset") topic, timestamp, try(decode(value)) AS body FROM {name}) m,
                   json_each(CASE WHEN json_valid(m.body) AND json_type(m.body) = 'OBJECT' THEN m.body END) f)
        GROUP BY topic, field, json_type"""
    for name, fields in _DECLARED.items()
)
