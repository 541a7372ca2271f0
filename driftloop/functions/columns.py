"""Column expressions shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that yields null instead of raising on a zero denominator (ANSI mode)."""
    return F.try_divide(col_or(num), col_or(den))


def series_key(*parts: str | Column) -> Column:
    """Dot-joined key; null when any part is null (``concat`` propagates nulls)."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("."))
        pieces.append(col_or(p))
    return F.concat(*pieces)


def binarize(c: str | Column, positive: str) -> Column:
    """1 when the trimmed text equals ``positive`` exactly, else 0 (null gives 0)."""
    return F.when(F.trim(col_or(c)) == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("int")


def nan_to_null(c: str | Column) -> Column:
    c = col_or(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_missing(c: str | Column, is_double: bool) -> Column:
    c = col_or(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def hash_unit(*cols: str | Column, seed: int = 0) -> Column:
    """Deterministic uniform number in [0, 1) from the given columns and a seed.

    Depends only on the values, never on partitioning or task order, so reruns and
    recomputed partitions agree.
    """
    h = F.xxhash64(F.lit(seed), *[col_or(c) for c in cols])
    return (h.bitwiseAND(F.lit(_MASK53)).cast("double") / F.lit(float(1 << 53)))


def round_half_even(c: str | Column, places: int) -> Column:
    return F.bround(col_or(c), places)
