"""Exact ordered running sums that scale past one task per group.

A window ``partitionBy(group).orderBy(value)`` sends a whole group (say, every value of
one feature) to one task. Instead, values are first cut into buckets at approximate
quantiles (``approxQuantile`` plus MLlib's ``Bucketizer``, a binary search in the JVM);
each bucket holds about ``1/n_buckets`` of the rows, whatever the distribution, and a
single hot value collapses to one row once values are aggregated. Bucket totals form a
small table whose running sums give each bucket's offset; a window within
``(group, bucket)`` then finishes the job. The result is exact: buckets only decide
where the work is split, never what is computed.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantile_splits(df: DataFrame, cols: list[str], n_buckets: int) -> list[list[float]]:
    """Strictly increasing split points per column, from one approximate-quantile pass.

    Returns ``n_columns`` lists of at most ``n_buckets + 1`` numbers: a bounded column
    profile, the only thing collected.
    """
    if n_buckets <= 1 or not cols:
        return [[-math.inf, 0.0, math.inf] for _ in cols]
    probs = [i / n_buckets for i in range(1, n_buckets)]
    quantiles = df.approxQuantile(cols, probs, 1.0 / (4 * n_buckets))
    out = []
    for q in quantiles:
        inner = sorted({float(x) for x in q if x == x and math.isfinite(float(x))})
        if not inner:
            inner = [0.0]
        out.append([-math.inf, *inner, math.inf])
    return out


def add_value_buckets(df: DataFrame, cols: list[str], n_buckets: int,
                      suffix: str = "__bucket") -> DataFrame:
    """Add an integer bucket column per numeric column, monotone in the value.

    Null and NaN values land in an extra bucket; callers drop them first.
    """
    if not cols:
        return df
    casted = df.withColumns({c: F.col(c).cast("double") for c in cols})
    if n_buckets <= 1:
        return casted.withColumns({c + suffix: F.lit(0) for c in cols})
    splits = quantile_splits(casted, cols, n_buckets)
    bucketizer = Bucketizer(splitsArray=splits, inputCols=cols,
                            outputCols=[c + suffix for c in cols], handleInvalid="keep")
    out = bucketizer.transform(casted)
    return out.withColumns({c + suffix: F.col(c + suffix).cast("int") for c in cols})


def ordered_prefix(dist: DataFrame, by: list[str], value: str, weights: list[str],
                   bucket: str | None = None) -> DataFrame:
    """Running sums over distinct ordered values, exact across buckets.

    ``dist`` holds one row per distinct ``(by, value)`` with numeric ``weights`` (and a
    ``bucket`` column monotone in ``value`` within ``by``, if given). Adds:

    * ``rank``: zero-based position of the value among the group's distinct values;
    * ``cum_<w>``: sum of ``w`` over values ``<=`` this one;
    * ``next_value``: the next larger distinct value of the group, null for the last;
    * ``n_distinct`` and ``total_<w>``: group totals.
    """
    if bucket is None:
        keyed = dist.withColumn("_bucket", F.lit(0))
        bucket = "_bucket"
    else:
        keyed = dist
    per_bucket = keyed.groupBy(*by, bucket).agg(
        F.count(F.lit(1)).alias("_nd"),
        F.min(value).alias("_bmin"),
        *[F.sum(w).alias(f"_t_{w}") for w in weights],
    )
    wb = Window.partitionBy(*by).orderBy(bucket) if by else Window.orderBy(bucket)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by) if by else Window.partitionBy()
    offsets = per_bucket.select(
        *by, bucket,
        F.coalesce(F.sum("_nd").over(before), F.lit(0)).alias("_off_rank"),
        F.lead("_bmin").over(wb).alias("_next_bmin"),
        F.sum("_nd").over(whole).alias("n_distinct"),
        *[F.coalesce(F.sum(f"_t_{w}").over(before), F.lit(0)).alias(f"_off_{w}") for w in weights],
        *[F.sum(f"_t_{w}").over(whole).alias(f"total_{w}") for w in weights],
    )
    joined = keyed.join(offsets, on=[*by, bucket], how="inner")
    wv = Window.partitionBy(*by, bucket).orderBy(value)
    running = wv.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    extra: list[Column] = [
        (F.row_number().over(wv) - 1 + F.col("_off_rank")).cast("long").alias("rank"),
        F.coalesce(F.lead(value).over(wv), F.col("_next_bmin")).alias("next_value"),
        *[(F.col(f"_off_{w}") + F.sum(w).over(running)).alias(f"cum_{w}") for w in weights],
    ]
    keep = [c for c in dist.columns if c != "_bucket"]
    return joined.select(*keep, *extra, "n_distinct", *[f"total_{w}" for w in weights])
