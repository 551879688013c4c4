"""A local session for the training-data operators."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from flowtally.llm.storage import prepare


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    return prepare(session)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with NULLs, an empty and a long text, repeated rows and a column whose name an operator uses itself."""
    long = " ".join(f"word{i % 997}" for i in range(30_000))
    rows = [(1, "the quick brown fox jumps over the lazy dog near the river bank", "a"), (2, None, "b"), (3, "", None), (4, long, "d"),
            (5, "one", "e"), (5, "one", "e"), (None, "a text without an id", "g"), (7, "the quick brown fox jumps over the lazy dog near the river bank", "h")]
    return spark.createDataFrame(rows, "doc_id long, text string, part string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
