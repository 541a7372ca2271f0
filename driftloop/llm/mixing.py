"""Mix sources to target weights by repeating each document a Poisson number of times.

Every source has a mean repetition rate: its target share over its present share. The
number of copies of one document is the Poisson distribution with that mean, inverted at a
number drawn from a hash of seed and id, so a rerun or a recomputed task makes the same
copies. Means and shares hold over the whole corpus without any exchange of documents but
the last, which deals the copies out in random order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftloop.functions.columns import hash_unit

SMALL = 10_000
SALTS = 32


def poisson_steps(rate: float) -> tuple[int, list[float]]:
    """The first count of any weight, and from there on the chance of at most that count."""
    if rate <= 0:
        return 0, [1.0]
    reach = 12 * math.sqrt(rate)
    first, last = max(0, math.floor(rate - reach)), math.ceil(rate + reach) + 40
    steps, total = [], 0.0
    for k in range(first, last + 1):
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        steps.append(min(total, 1.0))
    return first, steps


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, size: float = 1.0) -> DataFrame:
    """Each ``source`` with its number of documents ``n`` and its mean repetition ``rate``.

    The rates give every source its weight's share of ``size`` times the documents there are.
    Sources that ``weights`` does not name have weight 1; without weights all shares are equal.
    """
    named = F.lit(1.0)
    for source, weight in (weights or {}).items():
        named = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(weight))).otherwise(named)
    sizes = docs.groupBy("source").agg(F.count("*").alias("n")).withColumn("weight", named)
    whole = sizes.agg(F.sum("n").alias("all"), F.sum("weight").alias("weights"))
    return sizes.join(F.broadcast(whole)).select(
        "source", "n", (F.lit(size) * F.try_divide(F.col("weight"), F.col("weights")) * F.col("all") / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, size: float = 1.0, seed: int = 7,
                copy: str = "copy") -> DataFrame:
    """Repeat documents so that sources reach their target shares, in random order.

    ``docs`` needs ``doc_id`` and ``source``. Returns its columns and ``copy``, the number of
    the repetition from 1 (a column of that name in ``docs`` is replaced); documents drawn
    zero times are gone. Null is a source like any other. Repeated rows, and rows without
    id, share one draw. An empty table gives an empty one.
    """
    @F.udf("struct<first:int,steps:array<double>>")
    def steps(rate):
        return poisson_steps(rate or 0.0)

    rates = repetition_rates(docs, weights, size).select(
        F.col("source").alias("_of"), steps("rate").alias("_steps"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_with"))
    if docs.select("source").distinct().limit(SMALL + 1).count() <= SMALL:
        rates = F.broadcast(rates)
    salted = docs.drop(copy).withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    drawn = salted.join(rates, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_salt") == F.col("_with")))
    chance = hash_unit("doc_id", seed=seed)
    count = F.col("_steps.first") + F.size(F.filter("_steps.steps", lambda step: step <= chance))
    copies = drawn.withColumn("_count", count).where("_count > 0").withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("_count"))))
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col(copy))
    return copies.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order").drop(
        "_order", "_count", "_salt", "_of", "_with", "_steps")
