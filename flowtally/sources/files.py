"""Folders of text files, read line by line or whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally import schemas


def read_text_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed text lines (file_path, line_no, value, file_mtime) as a table."""
    return spark.read.schema(schemas.TEXT_LINES).parquet(path)


def read_text_folder(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """The lines of every text file in ``folder``, with the path of their file.

    As a stream, each new file is picked up once.  Line numbers are not kept: Spark's
    line reader splits large files, so only the text and its file are known.
    """
    reader = spark.readStream if stream else spark.read
    return reader.text(folder).select(F.col("_metadata.file_path").alias("file_path"), "value")


def whole_files(lines: DataFrame) -> DataFrame:
    """Each file's lines joined by '\\n' in line order, one row per file.

    Works on text-lines tables; the lines of one file travel together through one
    shuffle keyed by file_path, so a file is never split across tasks.
    """
    return (
        lines.groupBy("file_path")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "value"))).alias("lines"))
        .select("file_path", F.array_join(F.col("lines.value"), "\n").alias("value"))
    )


def read_whole_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each file of a folder as one row (file_path, value), without a final line break."""
    # The keyword, not .option(): text() would reset the option to its own default.
    whole = spark.read.text(folder, wholetext=True)
    return whole.select(F.col("_metadata.file_path").alias("file_path"), F.regexp_replace("value", r"\r?\n\z", "").alias("value"))
