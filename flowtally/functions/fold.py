"""The word-window fold: start at 100, apply acc = 100 * acc + 10 per occurrence,
return 2 * acc, all in 32-bit two's complement arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLD_START = 100
FOLD_MULTIPLIER = 100
FOLD_INCREMENT = 10
FOLD_RESULT_FACTOR = 2
_MODULUS = 1 << 32
# Multiplying by 100 = 4 * 25 shifts two zero bits in per step, so after 16 steps the
# start value no longer matters and the fold has reached its fixed point.
_STEPS_TO_FIXED_POINT = 16


def to_int32(value: Column) -> Column:
    """A value in [0, 2^32) read as a signed 32-bit integer."""
    return F.when(value >= (1 << 31), value - _MODULUS).otherwise(value).cast("int")


def word_fold(count: Column) -> Column:
    """The fold's result after ``count`` occurrences, wrapping like Java ``int``."""
    steps = F.sequence(F.lit(1), F.least(count, F.lit(_STEPS_TO_FIXED_POINT)).cast("int"))
    acc = F.aggregate(
        steps,
        F.lit(FOLD_START).cast("bigint"),
        lambda acc, _: F.pmod(acc * FOLD_MULTIPLIER + FOLD_INCREMENT, F.lit(_MODULUS)),
    )
    return to_int32(F.pmod(acc * FOLD_RESULT_FACTOR, F.lit(_MODULUS)))
