"""Word counts over text lines and text messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions import json as jsonf
from flowtally.functions import records
from flowtally.functions.fold import word_fold
from flowtally.functions.text import WORD_SEPARATORS, split_words
from flowtally.sources.topics import distinct_messages

# Largest run of counts one output row of the expansion covers before it is split.
EXPANSION_CHUNK = 1 << 20


def tokenize(lines: DataFrame, column: str = "value", keep: tuple[str, ...] = ("file_path", "line_no"),
             separators: str = WORD_SEPARATORS) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, pos (1-based) and word."""
    return lines.select(*keep, F.posexplode(split_words(F.col(column), separators)).alias("pos", "word")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def message_words(messages: DataFrame, dedup: bool = True) -> DataFrame:
    """Words of text messages, each with its message time; NULL bodies give none."""
    msgs = messages.select("partition", "offset", "timestamp", "value")
    msgs = distinct_messages(msgs) if dedup else msgs
    return msgs.where(F.col("value").isNotNull()).select(
        F.col("timestamp").alias("msg_time"),
        F.explode(split_words(jsonf.body_text(F.col("value")))).alias("word"),
    )


def word_count(words: DataFrame) -> DataFrame:
    """Occurrences per word (map-side combined, so frequent words cost nothing extra)."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_counts(words: DataFrame, first: int = 1, step: int = 1) -> DataFrame:
    """For a word occurring n times: the n rows (word, first + step * (k - 1)), k = 1..n.

    This is the running count a keyed sum emits per occurrence, whatever the order in
    which occurrences arrive.  Occurrences are counted per (word, input partition),
    so the shuffle carries one row per word and partition instead of every
    occurrence; each of those rows then expands into its own share of 1..n, offset
    by the counts of earlier partitions.  A frequent word's rows are generated by as
    many tasks as read it.
    """
    from pyspark.sql import Window

    # Spread the expansion over the cluster's shuffle width: AQE does not merge an
    # explicit count, and the shuffle carries only one small row per (word, task).
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_part = words.select("word", F.spark_partition_id().alias("_part")).groupBy("word", "_part").agg(
        F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("word").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = per_part.select("word", "_part", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    # A fixed partition count keeps the expansion spread out: adaptive execution would
    # otherwise merge these small rows into a few tasks that then emit every row.
    chunks = ranges.select(
        "word", "_base", "_n",
        F.explode(F.sequence(F.lit(0), ((F.col("_n") - 1) / EXPANSION_CHUNK).cast("bigint"))).alias("_chunk"),
    ).repartition(parts, "word", "_base", "_chunk")
    lo = F.col("_base") + F.col("_chunk") * EXPANSION_CHUNK + 1
    hi = F.least(F.col("_base") + F.col("_n"), lo + EXPANSION_CHUNK - 1)
    k = F.explode(F.sequence(lo, hi))
    return chunks.select("word", k.alias("_k")).select(
        "word", (F.lit(first) + F.lit(step) * (F.col("_k") - 1)).cast("bigint").alias("cnt")
    )


def file_word_count_lines(words: DataFrame) -> DataFrame:
    """Running counts rendered as the text lines '(word,cnt)'."""
    return running_counts(words).select("word", "cnt", records.pair_line().alias("line"))


def weighted_running_counts(words: DataFrame, weight: int = 2) -> DataFrame:
    """The weighted running count 1, 1 + w, 1 + 2w, ... as 'word====n' messages."""
    return running_counts(words, first=1, step=weight).select("word", "cnt", records.weighted_message().alias("message"))


def weighted_word_count(words: DataFrame, weight: int = 2) -> DataFrame:
    """The last weighted running count per word: n occurrences give 1 + w (n - 1)."""
    return word_count(words).select(
        "word", F.col("cnt").alias("n"), (F.lit(1) + F.lit(weight) * (F.col("cnt") - 1)).alias("cnt")
    )


def word_window_count(words: DataFrame, size: str = "1 second", time_column: str = "msg_time",
                      watermark: str | None = None) -> DataFrame:
    """Plain and weighted (2 cnt - 1) word counts per tumbling window."""
    rows = words if watermark is None else words.withWatermark(time_column, watermark)
    counts = rows.groupBy(F.window(time_column, size).alias("window"), "word").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(
        F.col("window.start").alias("window_start"), "word", "cnt", (2 * F.col("cnt") - 1).alias("weighted")
    )


def word_window_fold(words: DataFrame, size: str = "1 second", time_column: str = "msg_time",
                     watermark: str | None = None) -> DataFrame:
    """The 32-bit fold of each (window, word) group's occurrences, labelled 'word'."""
    counts = word_window_count(words, size, time_column, watermark)
    return counts.select("window_start", "word", F.lit("word").alias("label"), word_fold(F.col("cnt")).alias("result"))
