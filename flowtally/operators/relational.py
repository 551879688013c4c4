"""SQL over named frames, and fitting rows to a sink's columns by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], statement: str) -> DataFrame:
    """Run ``statement`` with each frame (table or stream) visible under its name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def insert_by_position(df: DataFrame, sink_schema: StructType | str) -> DataFrame:
    """Columns renamed and cast to the sink's schema by position, as INSERT INTO ...
    SELECT does."""
    schema = StructType.fromDDL(sink_schema) if isinstance(sink_schema, str) else sink_schema
    if len(schema.fields) != len(df.columns):
        raise ValueError(f"{len(df.columns)} columns do not fit a sink of {len(schema.fields)}")
    return df.toDF(*schema.fieldNames()).to(schema)
