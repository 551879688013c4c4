"""Word counts over the text folder and the text topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtally.operators import text as tx
from flowtally.plans import tables as t
from flowtally.sources import files


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased words of every text line with their position, one row per occurrence."""
    return tx.tokenize(t.text_lines(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word over all text lines."""
    return tx.word_count(tokenize_lines(spark, tables_dir))


def file_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For a word seen n times, the rows (word, k, '(word,k)') for k = 1..n."""
    return tx.file_word_count_lines(tokenize_lines(spark, tables_dir))


def _message_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.message_words(t.topic(spark, tables_dir, t.TEXT_TOPIC))


def kafka_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For a word seen n times in text messages, the weighted counts 1, 3, ..., 2n - 1 as 'word====k'."""
    return tx.weighted_running_counts(_message_words(spark, tables_dir))


def weighted_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word of the text messages: its count n and the final weighted count 2n - 1."""
    return tx.weighted_word_count(_message_words(spark, tables_dir))


def word_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain and weighted word counts per 1 s window of message time."""
    return tx.word_window_count(_message_words(spark, tables_dir))


def word_window_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32-bit word fold per 1 s window of message time, labelled 'word'."""
    return tx.word_window_fold(_message_words(spark, tables_dir))


def publish_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text file whole, its lines joined by newlines, one row per file."""
    return files.whole_files(t.text_lines(spark, tables_dir))


# --- DuckDB statements of the results ---------------------------------------------

_SEPARATORS = "'[^A-Za-z0-9_]+'"
TOKENIZE_LINES_SQL = (
    "SELECT file_path, line_no, CAST(pos AS INTEGER) AS pos, word FROM ("
    "SELECT file_path, line_no, unnest(w) AS word, generate_subscripts(w, 1) AS pos FROM ("
    f"SELECT file_path, line_no, list_filter(regexp_split_to_array(lower(value), {_SEPARATORS}), lambda x: x <> '') AS w "
    f"FROM {t.TEXT_LINES}))"
)
WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM ({TOKENIZE_LINES_SQL}) GROUP BY 1"
FILE_WORD_COUNT_SQL = (
    "SELECT word, cnt, '(' || word || ',' || CAST(cnt AS VARCHAR) || ')' AS line FROM ("
    f"SELECT word, row_number() OVER (PARTITION BY word) AS cnt FROM ({TOKENIZE_LINES_SQL}))"
)
_MESSAGE_WORDS = (
    "SELECT msg_time, word FROM (SELECT msg_time, "
    f"unnest(list_filter(regexp_split_to_array(lower(body), {_SEPARATORS}), lambda x: x <> '')) AS word "
    f"FROM ({t._distinct_messages_sql(t.TEXT_TOPIC)}) WHERE body IS NOT NULL)"
)
KAFKA_WORD_COUNT_SQL = (
    "SELECT word, cnt, word || '====' || CAST(cnt AS VARCHAR) AS message FROM ("
    f"SELECT word, 2 * row_number() OVER (PARTITION BY word) - 1 AS cnt FROM ({_MESSAGE_WORDS}))"
)
WEIGHTED_WORD_COUNT_SQL = f"SELECT word, count(*) AS n, 2 * count(*) - 1 AS cnt FROM ({_MESSAGE_WORDS}) GROUP BY 1"
PUBLISH_TEXT_FILES_SQL = (
    f"SELECT file_path, string_agg(value, chr(10) ORDER BY line_no) AS value FROM {t.TEXT_LINES} GROUP BY 1"
)
WORD_WINDOW_COUNT_SQL = (
    "SELECT date_trunc('second', msg_time) AS window_start, word, count(*) AS cnt, 2 * count(*) - 1 AS weighted "
    f"FROM ({_MESSAGE_WORDS}) GROUP BY 1, 2"
)
WORD_WINDOW_FOLD_SQL = (
    "SELECT window_start, word, 'word' AS label, CAST(CASE WHEN r >= 2147483648 THEN r - 4294967296 ELSE r END AS INTEGER) "
    "AS result FROM (SELECT window_start, word, "
    "(2 * list_reduce(range(least(cnt, 16)), lambda acc, x: (acc * 100 + 10) % 4294967296, 100::BIGINT)) % 4294967296 AS r "
    f"FROM ({WORD_WINDOW_COUNT_SQL}))"
)
