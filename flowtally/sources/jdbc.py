"""The category dimension, read from a database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowtally import schemas


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    custom_schema: str = schemas.CATEGORY_DIM_DDL,
) -> DataFrame:
    """A table from a database; ``custom_schema`` declares the columns (as text here).

    Values come back unchanged: no trimming, no case folding, duplicates kept.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_dimension_table(spark: SparkSession, path: str) -> DataFrame:
    """A dimension already landed as Parquet, with the declared text columns."""
    return spark.read.schema(schemas.CATEGORY_DIM).parquet(path)


def write_snapshot(dim: DataFrame, folder: str) -> int:
    """Store ``dim`` as the new snapshot in ``folder``; returns its version.

    Each load is written once as a new version and becomes visible as a whole when it
    is committed; :func:`read_snapshot` returns the newest, so a new load replaces
    the earlier snapshot for every reader without touching its files.
    """
    import time

    from flowtally.streaming.sinks import CommittedFolder

    version = time.time_ns() // 1000
    CommittedFolder(folder, "version").write(dim, version)
    return version


def read_snapshot(spark: SparkSession, folder: str, schema: StructType | str = schemas.CATEGORY_DIM) -> DataFrame:
    """The newest committed snapshot in ``folder``."""
    from flowtally.streaming.sinks import CommittedFolder

    versions = CommittedFolder(folder, "version")
    newest = versions.latest_before(spark, versions.next_number(spark), StructType.fromDDL(schema) if isinstance(schema, str) else schema)
    if newest is None:
        raise FileNotFoundError(f"no snapshot in {folder}")
    return newest
