"""Tables dealt into parts that follow the order of an id column.

Every part holds a range of ids and all ranges together follow each other, so a task can
work through its part in order and a small table of the parts says what came before.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_points(df: DataFrame, id_col: str, parts: int) -> list[int]:
    """Ids that cut the table into about ``parts`` ranges of like numbers of rows."""
    shares = [i / parts for i in range(1, parts)]
    if not shares:
        return []
    return sorted(set(map(int, df.select(F.col(id_col).cast("double")).approxQuantile(id_col, shares, 0.2 / parts))))


def part_of(id_col: str, points: list[int]) -> Column:
    """The number of split points at or below the id, found in two short steps; 0 for a NULL id."""
    if not points:
        return F.lit(0)
    width = math.isqrt(len(points) - 1) + 1
    groups = [points[i:i + width] for i in range(0, len(points), width)]
    id_value = F.col(id_col)
    below = lambda values: F.size(F.filter(values, lambda x: x <= id_value))
    group = F.greatest(below(F.array(*[F.lit(g[0]) for g in groups])) - 1, F.lit(0))
    inner = F.element_at(F.array(*[F.array(*[F.lit(x) for x in g]) for g in groups]), group + 1)
    return F.when(id_value.isNull(), 0).otherwise(group * width + below(inner)).cast("int")


def default_parts(df: DataFrame) -> int:
    """As many parts as the session gives a shuffle."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def in_parts(df: DataFrame, id_col: str, parts: int | None = None, with_next: bool = False) -> tuple[DataFrame, int]:
    """``df`` with an int column ``part``, one part per task, sorted by part, id and the row's own hash.

    ``with_next`` adds the rows of the next part's first id (after the last part: the
    first part's) behind each part, marked by a true ``borrowed``.  Returns the number of
    parts too.
    """
    points = split_points(df, id_col, parts or default_parts(df))
    count = len(points) + 1
    dealt = df.withColumn("part", part_of(id_col, points)).withColumn("borrowed", F.lit(False))
    if with_next:
        firsts = {r["part"]: r["first"] for r in dealt.groupBy("part").agg(F.min(id_col).alias("first")).collect()}
        filled = sorted(firsts)
        before = {p: filled[i - 1] for i, p in enumerate(filled)}  # the first part's rows follow the last part
        if filled and dealt.where(F.col(id_col).isNull()).limit(1).count():
            firsts[0] = None  # NULL ids come before all others
        leads = F.array(*[F.struct(F.lit(p).alias("part"), F.lit(firsts[p]).cast("long").alias("first"),
                                   F.lit(before[p]).alias("before")) for p in filled]) if filled else None
        if leads is not None:
            lead = F.element_at(leads, F.array_position(F.array(*map(F.lit, filled)), F.col("part")).cast("int"))
            places = F.when(lead["first"].eqNullSafe(F.col(id_col)),
                            F.array(F.struct(F.col("part"), F.lit(False).alias("borrowed")),
                                    F.struct(lead["before"].alias("part"), F.lit(True).alias("borrowed"))))
            places = places.otherwise(F.array(F.struct(F.col("part"), F.lit(False).alias("borrowed"))))
            dealt = (dealt.withColumn("place", F.explode(places))
                     .withColumns({"part": F.col("place.part"), "borrowed": F.col("place.borrowed")}).drop("place"))
    others = [c for c in df.columns if c != id_col]
    dealt = dealt.repartitionById(count, F.col("part"))
    return dealt.sortWithinPartitions("part", "borrowed", id_col, F.xxhash64(*others) if others else id_col), count
