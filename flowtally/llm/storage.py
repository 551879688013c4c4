"""Where operators keep intermediate tables and the files they write.

Everything lies below ``spark.checkpoint.dir``, which all executors and the driver of a
cluster share, so a lost executor costs a retry of its tasks and nothing more.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Python workers hold one Arrow batch of texts at a time; bounding it by bytes keeps
# their memory flat however long the documents are.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Bound Arrow batches and make sure the session has a shared folder."""
    for key, value in BATCH_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    shared_root(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a temporary one where it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:  # a local session without the cluster setting
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flowtally-shared-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses."""
    return f"{shared_root(spark)}/flowtally-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps start there."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filesystem(uri: str):
    """The Arrow file system of ``uri`` and the path within it; works in Python workers too."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri if ":/" in uri else f"file://{uri}")
