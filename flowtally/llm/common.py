"""Choosing the commonest rows of a table of counts, for tasks to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TALLIED = 100_000  # counts above are tallied as this one


def least_held(counts: DataFrame, n_col: str, most: int) -> int:
    """The count from which on at most ``most`` rows remain; rows with equal counts stay or go together."""
    kept = 0
    least = _TALLIED + 1
    tally = counts.groupBy(F.least(n_col, F.lit(_TALLIED)).alias("n")).agg(F.count("*").alias("rows"))
    for row in sorted(tally.collect(), reverse=True):  # a row per count
        if kept + row["rows"] > most:
            break
        kept, least = kept + row["rows"], row["n"]
    return least
