"""Queries over the keyed CSV behavior topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtally.operators import messages as msg
from flowtally.plans import tables as t


def read_csv_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid 'user_id,item_id,behavior' rows of the CSV topic, with the message time as ts."""
    return msg.decode_csv_behavior(t.topic(spark, tables_dir, t.BEHAVIOR_CSV_TOPIC))


def csv_message_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV messages that are not valid 'user_id,item_id,behavior' rows."""
    return msg.csv_message_errors(t.topic(spark, tables_dir, t.BEHAVIOR_CSV_TOPIC))


def latest_message_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV topic as an upsert table: latest message per key; deletion markers remove keys."""
    return msg.latest_per_key(t.topic(spark, tables_dir, t.BEHAVIOR_CSV_TOPIC))


# --- DuckDB statements of the results ---------------------------------------------

LATEST_MESSAGE_PER_KEY_SQL = (
    'SELECT decode(key) AS key, "partition", "offset", try(decode(value)) AS value FROM ('
    'SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn '
    f'FROM (SELECT DISTINCT ON ("partition", "offset") * FROM {t.BEHAVIOR_CSV_TOPIC}) WHERE key IS NOT NULL) '
    "WHERE rn = 1 AND value IS NOT NULL"
)
