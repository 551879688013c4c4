"""Helpers that replay a topic table as a stream of files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_by_time(messages: DataFrame, folder: str, parts: int) -> list[str]:
    """Write ``messages`` into ``parts`` files ordered by message time, so that every
    message of file i arrived before those of file i + 1.  Returns the file folders."""
    os.makedirs(folder, exist_ok=True)
    ranked = messages.withColumn("_part", F.ntile(parts).over(Window.orderBy("timestamp", "partition", "offset")))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(paths: list[str], stream_folder: str, upto: int) -> None:
    """Make the first ``upto`` files visible in ``stream_folder`` (by symlink)."""
    os.makedirs(stream_folder, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                link = os.path.join(stream_folder, f"{i:03d}-{name}")
                if not os.path.exists(link):
                    os.symlink(os.path.join(path, name), link)
