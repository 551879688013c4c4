"""Locating and reading the input tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtally import schemas
from flowtally import session as sess
from flowtally.operators import messages as msg
from flowtally.sources import files, jdbc, topics

BEHAVIOR_TOPIC = "behavior_msgs"
BEHAVIOR_CSV_TOPIC = "behavior_csv_msgs"
PAGEVIEW_TOPIC = "pageview_msgs"
TEXT_TOPIC = "text_msgs"
TEXT_LINES = "text_lines"
CATEGORY_DIM = "category_dim"
CATEGORY_CHANGES = "category_dim_changes"
ALL_TOPICS = (BEHAVIOR_TOPIC, BEHAVIOR_CSV_TOPIC, PAGEVIEW_TOPIC, TEXT_TOPIC)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A topic table."""
    return topics.read_topic_table(spark, table_path(tables_dir, name))


def behavior(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Decoded behavior rows, one per distinct message, with partition, offset and
    ``columns`` (all columns by default)."""
    return msg.decode_behavior(topic(spark, tables_dir, BEHAVIOR_TOPIC), columns=columns)


def pageviews(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return msg.decode_pageviews(topic(spark, tables_dir, PAGEVIEW_TOPIC), columns=columns)


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess.prepare(spark)
    return files.read_text_lines_table(spark, table_path(tables_dir, TEXT_LINES))


def category_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess.prepare(spark)
    return jdbc.read_dimension_table(spark, table_path(tables_dir, CATEGORY_DIM))


def category_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log of the category dimension."""
    sess.prepare(spark)
    return spark.read.schema(schemas.CATEGORY_CHANGES_DDL).parquet(table_path(tables_dir, CATEGORY_CHANGES))


# --- DuckDB statements of the results ---------------------------------------------
# The statements below restate, for DuckDB over the same tables registered as views
# under their names, what the queries of this package return.  Tests compare each
# query with its statement.

def _distinct_messages_sql(topic_table: str) -> str:
    return (
        f'SELECT DISTINCT ON ("partition", "offset") "partition", "offset", '
        f'timezone(\'UTC\', "timestamp") AS msg_time, value, try(decode(value)) AS body FROM {topic_table}'
    )


def _int_field_sql(name: str) -> str:
    path = f"'$.{name}'"
    text = f"json_extract_string(body, {path})"
    return (
        f"CASE WHEN json_type(body, {path}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS BIGINT) "
        f"WHEN json_type(body, {path}) = 'VARCHAR' AND regexp_full_match({text}, '-?[0-9]+') "
        f"THEN TRY_CAST({text} AS BIGINT) END AS {name}"
    )


def _string_field_sql(name: str) -> str:
    path = f"'$.{name}'"
    return f"CASE WHEN json_type(body, {path}) = 'VARCHAR' THEN json_extract_string(body, {path}) END AS {name}"


def _timestamp_field_sql(name: str) -> str:
    path = f"'$.{name}'"
    text = f"json_extract_string(body, {path})"
    return (
        f"CASE WHEN json_type(body, {path}) = 'VARCHAR' AND regexp_full_match({text}, "
        f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,3}})?') "
        f"THEN TRY_CAST({text} AS TIMESTAMP) END AS {name}"
    )


_FIELD_SQL = {"int": _int_field_sql, "string": _string_field_sql, "timestamp": _timestamp_field_sql}


def decoded_messages_sql(topic_table: str, fields: dict[str, str]) -> str:
    cols = ", ".join(_FIELD_SQL[kind](name) for name, kind in fields.items())
    return (
        f'SELECT "partition", "offset", msg_time, {cols} FROM ({_distinct_messages_sql(topic_table)}) '
        f"WHERE json_valid(body) AND json_type(body) = 'OBJECT'"
    )


def message_errors_sql(topic_table: str) -> str:
    return (
        f'SELECT "partition", "offset", msg_time, body, '
        f"CASE WHEN value IS NULL THEN 'null' WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed' "
        f"ELSE 'not_object' END AS reason FROM ({_distinct_messages_sql(topic_table)}) "
        f"WHERE value IS NULL OR body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'"
    )


DECODED_BEHAVIOR_SQL = decoded_messages_sql(BEHAVIOR_TOPIC, schemas.BEHAVIOR_FIELDS)
DECODED_PAGEVIEWS_SQL = decoded_messages_sql(PAGEVIEW_TOPIC, schemas.PAGEVIEW_FIELDS)
BEHAVIOR_ERRORS_SQL = message_errors_sql(BEHAVIOR_TOPIC)
PAGEVIEW_ERRORS_SQL = message_errors_sql(PAGEVIEW_TOPIC)
VISITS_SQL = (
    "SELECT *, strftime(ts, '%Y-%m-%d') AS date_str, substr(strftime(ts, '%H:%M:%S'), 1, 7) || '0' AS time_str "
    f"FROM ({DECODED_BEHAVIOR_SQL})"
)
