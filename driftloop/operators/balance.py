"""Splitting and class balancing.

Draws are seeded hashes of row values, never ``rand()``: the same rows land on the same
side whatever the partitioning, and recomputed partitions (after a lost executor) agree
with the first attempt.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftloop.functions.columns import hash_unit
from driftloop.operators.ordered import add_value_buckets, ordered_prefix
from driftloop.session import cut_lineage


def random_split(df: DataFrame, id_col: str, seed: int = 0, train_size: float = 0.8,
                 out: str = "split") -> DataFrame:
    """'train' or 'validation' from a hash of the row id and the seed (not stratified)."""
    u = hash_unit(id_col, seed=seed)
    return df.withColumn(out, F.when(u < F.lit(train_size), F.lit("train")).otherwise(F.lit("validation")))


def class_counts(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))


def undersample(df: DataFrame, label: str, id_col: str, seed: int = 0, n_buckets: int = 64) -> DataFrame:
    """Cut every label down to the minority count, without replacement.

    Rows of a label are ordered by a seeded hash of their id and the first ``m`` are kept.
    Copies of one id share a hash, so rows are first aggregated to ``(label, hash, id)``
    with a copy count (a hot id becomes one row), ranked with exact bucketed running sums,
    and the kept copies are re-emitted with ``explode(sequence)``. Returns the kept rows
    with the id and the label, one row per kept input row.
    """
    keyed = df.select(id_col, label).withColumn(
        "_h", F.xxhash64(F.lit(seed), F.col(id_col)).cast("double"))
    grouped = keyed.groupBy(label, "_h", id_col).agg(F.count(F.lit(1)).alias("_copies"))
    counts = class_counts(df, label).collect()
    if not counts:
        return df.select(id_col, label).where(F.lit(False))
    m = min(r["n_rows"] for r in counts)
    # order within a label by (hash, id): the hash is the value, ids break rare ties
    bucketed = add_value_buckets(grouped, ["_h"], n_buckets, suffix="_b")
    ordered = bucketed.withColumn("_order", F.struct("_h", id_col))
    prefix = ordered_prefix(ordered.select(label, "_order", "_copies", F.col("_h_b").alias("_bucket")),
                            [label], "_order", ["_copies"], bucket="_bucket")
    before = F.col("cum__copies") - F.col("_copies")
    take = F.least(F.col("_copies"), F.lit(m) - before)
    kept = prefix.where(before < F.lit(m)).select(
        F.col("_order").getField(id_col).alias(id_col), label, take.alias("_take"))
    return kept.select(id_col, label, F.explode(F.sequence(F.lit(1), F.col("_take"))).alias("_k")).drop("_k")


def _field(name: str):
    return lambda s: s[name]


def _one_hot(column: str, weight: float):
    return lambda i: F.when(F.col(column) == i, F.lit(weight)).otherwise(F.lit(0.0))


def _mode(values):
    """Most frequent element of an array column, ties to the smallest."""
    counts = F.transform(values, lambda a: F.size(F.filter(values, lambda z: z == a)))
    pairs = F.zip_with(values, counts, lambda v, n: F.struct(v.alias("v"), n.alias("n")))
    top = F.array_max(counts)
    return F.array_min(F.transform(F.filter(pairs, lambda p: p["n"] == top), lambda p: p["v"]))


def _row_keys(df: DataFrame, id_col: str) -> DataFrame:
    """A unique text key per row, copies of an id included.

    The rows are materialised first, so the generated part of the key is stable when a
    task is recomputed; no window groups the copies of an id into one task.
    """
    fixed = cut_lineage(df, "balance-minority")
    return fixed.withColumn("_key", F.concat_ws("#", F.col(id_col).cast("string"),
                                               F.monotonically_increasing_id().cast("string")))


def smote(df: DataFrame, label: str, id_col: str, numeric: list[str], categorical: list[str] | None = None,
          k: int = 5, seed: int = 0, n_buckets: int = 64) -> DataFrame:
    """Grow the minority label to the majority count with synthetic rows ``x + u * (y - x)``,
    ``y`` one of the ``k`` nearest other minority rows of ``x``.

    With ``categorical`` features (SMOTE-NC) the distance adds ``med^2`` per mismatching
    category, ``med`` the median of the numeric features' standard deviations within the
    minority, and a synthetic row takes each category's most frequent value among the
    neighbours (ties to the smallest code). Categorical values must be integer codes.

    Neighbours come from the exact blocked top-N search; synthetic rows are generated
    with array expressions from a seeded hash of (row, draw), so the output does not
    depend on partitioning. Returns every input row (``origin`` 'original') plus the
    synthetic rows (``origin`` 'synthetic', null id).
    """
    from driftloop.operators.recommend import dense_index, top_n_by_dot

    categorical = categorical or []
    feats = [*numeric, *categorical]
    counts = {r[label]: r["n_rows"] for r in class_counts(df, label).collect()}
    original = df.select(id_col, F.lit("original").alias("origin"), label, *feats)
    if len(counts) < 2:
        return original
    minority = min(counts, key=lambda c: (counts[c], c))
    m, big = counts[minority], max(counts.values())
    deficit = big - m
    if deficit == 0:
        return original

    rows = _row_keys(df.where(F.col(label) == F.lit(minority)), id_col).persist(StorageLevel.MEMORY_AND_DISK)
    index = dense_index(rows.select("_key"), "_key", 1, n_buckets)
    rows = rows.join(index, on="_key", how="inner").withColumnRenamed("idx", "_i").persist(
        StorageLevel.MEMORY_AND_DISK)

    # distance vectors: numeric features, plus scaled one-hot blocks for categories
    parts = [F.array(*[F.col(c).cast("double") for c in numeric])] if numeric else []
    if categorical:
        stds = rows.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in numeric]).first()
        devs = sorted(float(stds[c]) for c in numeric if stds[c] is not None)
        med = float(np.median(devs)) if devs else 1.0
        cards = rows.agg(*[F.max(c).alias(c) for c in categorical]).first()
        w = med / math.sqrt(2.0)
        for c in categorical:
            card = int(cards[c]) + 1 if cards[c] is not None else 1
            parts.append(F.transform(F.sequence(F.lit(0), F.lit(card - 1)), _one_hot(c, w)))
    vec = F.concat(*parts) if len(parts) > 1 else parts[0]
    with_vec = rows.withColumn("_v", vec).persist(StorageLevel.MEMORY_AND_DISK)
    half_norm = F.aggregate(F.col("_v"), F.lit(0.0), lambda acc, x: acc + x * x) / F.lit(-2.0)
    queries = with_vec.select(F.col("_i").alias("id"), F.concat(F.col("_v"), F.array(F.lit(1.0))).alias("vec"))
    items = with_vec.select(F.col("_i").alias("id"), F.concat(F.col("_v"), F.array(half_norm)).alias("vec"))
    near = top_n_by_dot(queries, items, k, exclude_same_id=True).select(
        F.col("qid").alias("_i"), F.col("cid").alias("_j")).persist(StorageLevel.MEMORY_AND_DISK)

    feat_struct = F.struct(*[F.col(c).cast("double").alias(c) for c in feats])
    by_idx = with_vec.select(F.col("_i").alias("_j"), feat_struct.alias("_y"))
    neigh = near.join(by_idx, on="_j", how="inner").groupBy("_i").agg(
        F.array_sort(F.collect_list(F.struct("_j", "_y"))).alias("_nb"))

    per_row, rem = divmod(deficit, m)
    base = with_vec.join(neigh, on="_i", how="left").select(
        "_i", "_key", feat_struct.alias("_x"),
        F.coalesce(F.transform("_nb", lambda s: s["_y"]), F.array(feat_struct)).alias("_ys"),
        (F.lit(per_row) + F.when(F.col("_i") <= rem, 1).otherwise(0)).alias("_g"))
    draws = base.where(F.col("_g") > 0).select("*", F.explode(F.sequence(F.lit(1), F.col("_g"))).alias("_d"))
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col("_key"), F.col("_d")), F.size("_ys")) + 1
    u = hash_unit(F.col("_key"), F.col("_d"), F.lit("u"), seed=seed)
    chosen = draws.select("_x", "_ys", F.element_at("_ys", pick.cast("int")).alias("_y"), u.alias("_u"))
    out_cols = [(F.col(f"_x.{c}") + F.col("_u") * (F.col(f"_y.{c}") - F.col(f"_x.{c}"))).alias(c)
                for c in numeric]
    for c in categorical:
        out_cols.append(_mode(F.transform("_ys", _field(c))).cast(df.schema[c].dataType).alias(c))
    synthetic = chosen.select(F.lit(None).cast(df.schema[id_col].dataType).alias(id_col),
                              F.lit("synthetic").alias("origin"),
                              F.lit(minority).cast(df.schema[label].dataType).alias(label), *out_cols)
    synthetic = synthetic.select(id_col, "origin", label,
                                 *[F.col(c).cast(df.schema[c].dataType) if c in categorical else F.col(c)
                                   for c in feats])
    return original.unionByName(synthetic)
