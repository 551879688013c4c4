"""Kafka topics, read live from a broker or from landed topic tables.

Both forms have the Kafka source's columns (:data:`flowtally.schemas.TOPIC`), so every
operator downstream is the same whichever way the messages arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtally import schemas

MESSAGE_ID = ["partition", "offset"]


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """A landed topic (Parquet with the Kafka source's columns) as a table."""
    return spark.read.schema(schemas.TOPIC).parquet(path)


def read_topic_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of landed topic files as a stream; each new file is read once."""
    reader = spark.readStream.schema(schemas.TOPIC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    group_id: str | None = None,
    stream: bool = True,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A topic from a Kafka broker (needs the spark-sql-kafka package on the cluster).

    ``starting_offsets`` is 'latest' or 'earliest'; ``group_id`` names the consumer
    group; ``max_offsets_per_trigger`` bounds the messages of one micro-batch, which
    bounds the work per batch of the jobs that order a batch per key.  The result has
    the same columns as :func:`read_topic_table`.
    """
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if stream and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message, (partition, offset); re-delivered copies are dropped.

    Copies of a message are identical rows, so a DISTINCT over whatever columns the
    frame keeps (they must include partition and offset) removes exactly the copies.
    Unlike keeping the first row per id, it is a plain hash aggregation, and filters
    applied afterwards are moved before its shuffle.
    """
    return messages.distinct()
