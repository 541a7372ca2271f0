"""Data quality and distribution drift between a current (P) and a previous (Q) dataset.

Everything is one Spark plan over the two sides. Features are unpivoted once as text
(for category shares and distinct counts) and once as numbers (for the earth mover's
distance), then aggregated to distinct values with per-side counts, so a hot value
costs one row. Ordered statistics use the bucketed running sums of
:mod:`driftloop.operators.ordered`. Every function accepts ``by`` columns: the same plan
then scores each group (for example each series) separately, with no loop.

Conventions: ``P`` is the current side, ``Q`` the previous one; an empty ``Q`` means a
cold start. ``retrain`` is true when the model should be retrained.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftloop.functions.columns import is_missing
from driftloop.operators.ordered import add_value_buckets, ordered_prefix

SIDE = "_side"
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
TIME_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


@dataclass(frozen=True)
class DriftThresholds:
    """Drift and importance thresholds per feature kind; both tests are ``>=``."""

    numerical_drift: float = 0.01
    numerical_importance: float = 0.4
    categorical_drift: float = 0.5
    categorical_importance: float = 0.5


@dataclass(frozen=True)
class DriftSpec:
    """What to score and how."""

    features: list[str]
    thresholds: DriftThresholds = field(default_factory=DriftThresholds)
    category_threshold: int = 50
    by: list[str] = field(default_factory=list)
    n_buckets: int = 64


def drift_pair(p: DataFrame, q: DataFrame, columns: list[str]) -> DataFrame:
    """Both sides in one frame with a ``_side`` column ('P' or 'Q')."""
    return (p.select(*columns).withColumn(SIDE, F.lit("P"))
            .unionByName(q.select(*columns).withColumn(SIDE, F.lit("Q"))))


def _is_p() -> Column:
    return F.col(SIDE) == F.lit("P")


def _is_q() -> Column:
    return F.col(SIDE) == F.lit("Q")


# ---------------------------------------------------------------- quality (D1, D2)

def row_count_check(pair: DataFrame, delta: float, by: list[str] | None = None) -> DataFrame:
    """Row-count gap in percent between the sides; fails when the gap exceeds ``delta``."""
    by = by or []
    counts = (pair.groupBy(*by) if by else pair.groupBy()).agg(
        F.count_if(_is_p()).alias("rows_p"), F.count_if(_is_q()).alias("rows_q"))
    lo = F.least("rows_p", "rows_q").cast("double")
    hi = F.greatest("rows_p", "rows_q").cast("double")
    gap = F.when(hi == 0, F.lit(0.0)).otherwise(F.lit(100.0) - F.lit(100.0) * lo / hi)
    return counts.select(*by, "rows_p", "rows_q", gap.alias("gap"),
                         (~(gap > F.lit(float(delta)))).alias("passed"))


def null_check(pair: DataFrame, columns: list[str]) -> DataFrame:
    """Nulls (and NaN for floating columns) per side and column, in one aggregate."""
    types = {f.name: f.dataType for f in pair.schema.fields}
    aggs = []
    for c in columns:
        miss = is_missing(c, isinstance(types[c], (T.DoubleType, T.FloatType)))
        aggs.append(F.count_if(_is_p() & miss).alias(f"P\u0001{c}"))
        aggs.append(F.count_if(_is_q() & miss).alias(f"Q\u0001{c}"))
    wide = pair.agg(*aggs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(side).alias("side"), F.lit(c).alias("column_name"),
                 F.col(f"`{side}\u0001{c}`").alias("null_count"))
        for side in ("P", "Q") for c in columns]))
    long = wide.select(cells.alias("_c")).select("_c.*")
    side_w = Window.partitionBy("side")
    return long.select(
        "side", "column_name", "null_count",
        (F.col("null_count") > 0).alias("has_nulls"),
        F.max((F.col("null_count") > 0).cast("int")).over(side_w).cast("boolean").alias("side_failed"))


# ---------------------------------------------------------------- value counts

def _feature_types(df: DataFrame, features: list[str]) -> tuple[list[str], list[str]]:
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in features if isinstance(types[c], NUMERIC_TYPES + TIME_TYPES)]
    text = [c for c in features if c not in numeric]
    return numeric, text


def _as_number(c: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(c)).cast("double") * F.lit(86400.0)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(c).cast("timestamp")).cast("double") / F.lit(1e6)
    return F.col(c).cast("double")


def _render(value: Column, dtype: T.DataType) -> Column:
    """Text of a numeric value as its own type prints it (integers without a fraction)."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return value.cast("long").cast("string")
    return value.cast("string")


class DriftInputs:
    """The per-value aggregates every drift statistic is computed from.

    ``text_dist`` holds one row per (group, text feature, value) and ``num_dist`` one row
    per (group, numeric feature, bucket, value), each with per-side counts. Both are
    persisted: every statistic reads them, and they are far smaller than the input.
    """

    def __init__(self, pair: DataFrame, spec: DriftSpec):
        self.spec = spec
        self.by = list(spec.by)
        self.keys = [*self.by, "feature"]
        self.numeric, self.text = _feature_types(pair, spec.features)
        self.types = {f.name: f.dataType for f in pair.schema.fields}
        self.pair = pair.select(*self.by, SIDE, *spec.features)
        self._text_dist: DataFrame | None = None
        self._num_dist: DataFrame | None = None
        self._kinds: DataFrame | None = None

    @property
    def text_dist(self) -> DataFrame | None:
        if not self.text:
            return None
        if self._text_dist is None:
            cells = F.explode(F.array(*[
                F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
                for c in self.text]))
            long = (self.pair.select(*self.by, SIDE, cells.alias("_c"))
                    .select(*self.by, SIDE, "_c.feature", "_c.value")
                    .where(F.col("value").isNotNull()))
            self._text_dist = long.groupBy(*self.keys, "value").agg(
                F.count_if(_is_p()).alias("n_p"), F.count_if(_is_q()).alias("n_q")
            ).persist(StorageLevel.MEMORY_AND_DISK)
        return self._text_dist

    @property
    def num_dist(self) -> DataFrame | None:
        if not self.numeric:
            return None
        if self._num_dist is None:
            numbers = self.pair.select(*self.by, SIDE, *[_as_number(c, self.types[c]).alias(c)
                                                         for c in self.numeric])
            numbers = numbers.withColumns({c: F.when(F.isnan(c), F.lit(None)).otherwise(F.col(c))
                                           for c in self.numeric})
            bucketed = add_value_buckets(numbers, self.numeric, self.spec.n_buckets)
            cells = F.explode(F.array(*[
                F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"),
                         F.col(c + "__bucket").alias("bucket"))
                for c in self.numeric]))
            long = (bucketed.select(*self.by, SIDE, cells.alias("_c"))
                    .select(*self.by, SIDE, "_c.feature", "_c.value", "_c.bucket")
                    .where(F.col("value").isNotNull()))
            self._num_dist = long.groupBy(*self.keys, "bucket", "value").agg(
                F.count_if(_is_p()).alias("n_p"), F.count_if(_is_q()).alias("n_q")
            ).persist(StorageLevel.MEMORY_AND_DISK)
        return self._num_dist

    def value_counts(self) -> DataFrame:
        """Every feature's distinct values as text with per-side counts."""
        parts = []
        if self.text_dist is not None:
            parts.append(self.text_dist.select(*self.keys, "value", "n_p", "n_q"))
        if self.num_dist is not None:
            rendered = F.coalesce(*[F.when(F.col("feature") == c, _render(F.col("value"), self.types[c]))
                                    for c in self.numeric])
            parts.append(self.num_dist.select(*self.keys, rendered.alias("value"), "n_p", "n_q"))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def feature_grid(self) -> DataFrame:
        """One row per (group, feature) to report on."""
        names = F.explode(F.array(*[F.lit(c) for c in self.spec.features])).alias("feature")
        if self.by:
            groups = self.pair.select(*self.by).distinct()
            return groups.select(*self.by, names)
        spark = self.pair.sparkSession
        return spark.createDataFrame([(c,) for c in self.spec.features], "feature string")


# ---------------------------------------------------------------- kinds (D3)

def feature_kinds(inputs: DriftInputs) -> DataFrame:
    """Categorical if either side has fewer distinct values than the threshold, or text.

    Without ``by`` columns the result (one row per feature) is collected once and handed
    back as a local table, so later joins against it are broadcasts that recompute nothing.
    """
    if inputs._kinds is not None:
        return inputs._kinds
    thr = inputs.spec.category_threshold
    counts = inputs.value_counts().groupBy(*inputs.keys).agg(
        F.count_if(F.col("n_p") > 0).alias("distinct_p"),
        F.count_if(F.col("n_q") > 0).alias("distinct_q"))
    grid = inputs.feature_grid()
    is_text = F.col("feature").isin(*inputs.text) if inputs.text else F.lit(False)
    out = grid.join(counts, on=inputs.keys, how="left").select(
        *inputs.keys,
        F.coalesce("distinct_p", F.lit(0)).cast("long").alias("distinct_p"),
        F.coalesce("distinct_q", F.lit(0)).cast("long").alias("distinct_q"))
    kind = F.when((F.col("distinct_p") < thr) | (F.col("distinct_q") < thr) | is_text,
                  F.lit("categorical")).otherwise(F.lit("numerical"))
    out = out.withColumn("kind", kind)
    if not inputs.by:
        spark = inputs.pair.sparkSession
        out = spark.createDataFrame(out.collect(), out.schema)
    else:
        out = out.persist(StorageLevel.MEMORY_AND_DISK)
    inputs._kinds = out
    return out


# ---------------------------------------------------------------- categorical (D4, D5)

def category_distribution(inputs: DriftInputs, kinds: DataFrame) -> DataFrame:
    """Share of each value on each side, over the union of both sides' values."""
    cat = kinds.where(F.col("kind") == "categorical").select(*inputs.keys)
    dist = inputs.value_counts().join(cat, on=inputs.keys, how="left_semi")
    totals = dist.groupBy(*inputs.keys).agg(F.sum("n_p").alias("_tp"), F.sum("n_q").alias("_tq"))
    shares = dist.join(totals, on=inputs.keys, how="inner")
    return shares.select(
        *inputs.keys, "value",
        F.coalesce(F.try_divide(F.col("n_p").cast("double"), F.col("_tp")), F.lit(0.0)).alias("share_p"),
        F.coalesce(F.try_divide(F.col("n_q").cast("double"), F.col("_tq")), F.lit(0.0)).alias("share_q"),
        "_tp", "_tq")


def hellinger(inputs: DriftInputs, distribution: DataFrame, kinds: DataFrame) -> DataFrame:
    """Hellinger distance per categorical feature, rounded to 6 places; null if a side is empty."""
    sq = F.pow(F.sqrt("share_p") - F.sqrt("share_q"), 2)
    per = distribution.groupBy(*inputs.keys).agg(
        F.sum(sq).alias("_s"), F.max("_tp").alias("_tp"), F.max("_tq").alias("_tq"))
    h = F.when((F.col("_tp") > 0) & (F.col("_tq") > 0),
               F.round(F.sqrt("_s") / F.sqrt(F.lit(2.0)), 6))
    cat = kinds.where(F.col("kind") == "categorical").select(*inputs.keys)
    return cat.join(per.select(*inputs.keys, h.alias("hellinger")), on=inputs.keys, how="left")


# ---------------------------------------------------------------- numerical (D6, D7, D8)

def numeric_prefix(inputs: DriftInputs, kinds: DataFrame) -> DataFrame | None:
    """Ranks and running per-side counts over the distinct values of numerical features."""
    if inputs.num_dist is None:
        return None
    num = kinds.where(F.col("kind") == "numerical").select(*inputs.keys)
    dist = inputs.num_dist.join(num, on=inputs.keys, how="left_semi")
    return ordered_prefix(dist, inputs.keys, "value", ["n_p", "n_q"], bucket="bucket").persist(
        StorageLevel.MEMORY_AND_DISK)


def trimmed_bounds(inputs: DriftInputs, kinds: DataFrame, prefix: DataFrame | None,
                   lower: float = 0.03, upper: float = 0.97) -> DataFrame:
    """``lo = u[floor(lower * n)]`` and ``hi = u[floor(upper * n)]`` over the sorted distinct
    values ``u`` of both sides together, with the running counts at both bounds."""
    num = kinds.where(F.col("kind") == "numerical").select(*inputs.keys)
    schema_cols = ["n_distinct", "lo", "hi", "below_p", "below_q", "upto_p", "upto_q"]
    if prefix is None:
        return num.select(*inputs.keys, *[F.lit(None).cast("double").alias(c) for c in schema_cols])
    k_lo = F.floor(F.lit(lower) * F.col("n_distinct"))
    k_hi = F.floor(F.lit(upper) * F.col("n_distinct"))
    at_lo = F.col("rank") == k_lo
    at_hi = F.col("rank") == k_hi
    picked = prefix.where(at_lo | at_hi).groupBy(*inputs.keys).agg(
        F.max("n_distinct").alias("n_distinct"),
        F.max(F.when(at_lo, F.col("value"))).alias("lo"),
        F.max(F.when(at_hi, F.col("value"))).alias("hi"),
        F.max(F.when(at_lo, F.col("cum_n_p") - F.col("n_p"))).alias("below_p"),
        F.max(F.when(at_lo, F.col("cum_n_q") - F.col("n_q"))).alias("below_q"),
        F.max(F.when(at_hi, F.col("cum_n_p"))).alias("upto_p"),
        F.max(F.when(at_hi, F.col("cum_n_q"))).alias("upto_q"))
    return num.join(picked, on=inputs.keys, how="left")


def emd(inputs: DriftInputs, kinds: DataFrame, prefix: DataFrame | None,
        bounds: DataFrame) -> DataFrame:
    """Normalised earth mover's distance per numerical feature.

    1 if the raw ranges are disjoint; 0 if the trimming bounds coincide; else values
    outside the bounds are dropped, scaled to [0, 1], and the Wasserstein-1 distance
    between the two empirical distributions (each over its own surviving count) is
    ``sum(|F_p - F_q| * (next - v)) / (hi - lo)``. Rounded to 6 places; null when a side
    is empty before or after trimming.
    """
    num = kinds.where(F.col("kind") == "numerical").select(*inputs.keys)
    if prefix is None:
        return num.withColumn("emd", F.lit(None).cast("double"))
    ranges = inputs.num_dist.groupBy(*inputs.keys).agg(
        F.min(F.when(F.col("n_p") > 0, F.col("value"))).alias("min_p"),
        F.max(F.when(F.col("n_p") > 0, F.col("value"))).alias("max_p"),
        F.min(F.when(F.col("n_q") > 0, F.col("value"))).alias("min_q"),
        F.max(F.when(F.col("n_q") > 0, F.col("value"))).alias("max_q"))
    b = bounds.select(*inputs.keys, "lo", "hi", "below_p", "below_q", "upto_p", "upto_q")
    b_join = F.broadcast(b) if not inputs.by else b
    sp = F.col("upto_p") - F.col("below_p")
    sq = F.col("upto_q") - F.col("below_q")
    fp = (F.col("cum_n_p") - F.col("below_p")).cast("double") / sp
    fq = (F.col("cum_n_q") - F.col("below_q")).cast("double") / sq
    inside = (F.col("value") >= F.col("lo")) & (F.col("value") < F.col("hi")) & (sp > 0) & (sq > 0)
    area = (prefix.join(b_join, on=inputs.keys, how="inner").where(inside)
            .groupBy(*inputs.keys)
            .agg(F.sum(F.abs(fp - fq) * (F.col("next_value") - F.col("value"))).alias("_area")))
    scored = num.join(ranges, on=inputs.keys, how="left").join(b, on=inputs.keys, how="left") \
        .join(area, on=inputs.keys, how="left")
    value = (
        F.when(F.col("min_p").isNull() | F.col("min_q").isNull(), F.lit(None).cast("double"))
        .when((F.col("max_p") < F.col("min_q")) | (F.col("max_q") < F.col("min_p")), F.lit(1.0))
        .when(F.col("lo") == F.col("hi"), F.lit(0.0))
        .when((sp <= 0) | (sq <= 0), F.lit(None).cast("double"))
        .otherwise(F.round(F.coalesce(F.col("_area"), F.lit(0.0)) / (F.col("hi") - F.col("lo")), 6)))
    return scored.select(*inputs.keys, value.alias("emd"))


def drift_histogram(inputs: DriftInputs, kinds: DataFrame, bounds: DataFrame,
                    n_bins: int = 100) -> DataFrame:
    """Equal-width bins per side within the trimming bounds; each side spans its own range."""
    num = kinds.where(F.col("kind") == "numerical").select(*inputs.keys)
    out_schema = [*inputs.keys, "side", "bin", "bin_lo", "bin_hi", "n"]
    if inputs.num_dist is None:
        return num.select(*inputs.keys, F.lit(None).cast("string").alias("side"),
                          F.lit(None).cast("int").alias("bin"), F.lit(None).cast("double").alias("bin_lo"),
                          F.lit(None).cast("double").alias("bin_hi"),
                          F.lit(None).cast("long").alias("n")).where(F.lit(False))
    b = bounds.select(*inputs.keys, "lo", "hi")
    sides = F.explode(F.array(
        F.struct(F.lit("P").alias("side"), F.col("n_p").alias("cnt")),
        F.struct(F.lit("Q").alias("side"), F.col("n_q").alias("cnt"))))
    kept = (inputs.num_dist.join(F.broadcast(b) if not inputs.by else b, on=inputs.keys, how="inner")
            .where((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
            .select(*inputs.keys, "value", sides.alias("_s"))
            .select(*inputs.keys, "value", "_s.side", "_s.cnt").where(F.col("cnt") > 0))
    span = kept.groupBy(*inputs.keys, "side").agg(F.min("value").alias("a"), F.max("value").alias("b"))
    lo_edge = F.when(F.col("a") == F.col("b"), F.col("a") - 0.5).otherwise(F.col("a"))
    width = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(F.col("b") - F.col("a"))
    span = span.select(*inputs.keys, "side", lo_edge.alias("_e"), width.alias("_w"), "b")

    def edge(k: Column) -> Column:
        return F.col("_e") + k * F.col("_w") / F.lit(float(n_bins))

    raw = F.floor((F.col("value") - F.col("_e")) / F.col("_w") * F.lit(float(n_bins))).cast("int")
    raw = F.least(F.greatest(raw, F.lit(0)), F.lit(n_bins - 1))
    fixed = (F.when(F.col("value") < edge(raw), raw - 1)
             .when((F.col("value") >= edge(raw + 1)) & (raw < n_bins - 1), raw + 1)
             .otherwise(raw))
    fixed = F.least(F.greatest(fixed, F.lit(0)), F.lit(n_bins - 1))
    counts = (kept.join(span, on=[*inputs.keys, "side"], how="inner")
              .groupBy(*inputs.keys, "side", fixed.alias("bin")).agg(F.sum("cnt").alias("n")))
    grid = span.select(*inputs.keys, "side", "_e", "_w",
                       F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    grid = grid.select(*inputs.keys, "side", "bin",
                       edge(F.col("bin")).alias("bin_lo"), edge(F.col("bin") + 1).alias("bin_hi"))
    return (grid.join(counts, on=[*inputs.keys, "side", "bin"], how="left")
            .select(*out_schema[:-1], F.coalesce("n", F.lit(0)).cast("long").alias("n")))


# ---------------------------------------------------------------- importance (D9)

def normalize_importance(spark: SparkSession, weights: DataFrame, usecase: str,
                         features: list[str]) -> DataFrame:
    """Configured weights as drift importances.

    No weights for the use case: every feature gets 1. Otherwise, if any weight is above
    1, weights are divided by their L2 norm (over every listed weight of the use case);
    unlisted features get 0.
    """
    listed = weights.where(F.col("usecase") == usecase).select("feature", "weight")
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    every = names.join(listed, on="feature", how="full_outer")
    whole = Window.partitionBy()
    stats = every.select(
        "feature", "weight",
        F.count("weight").over(whole).alias("_n"),
        F.max("weight").over(whole).alias("_max"),
        F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(whole)).alias("_norm"))
    importance = (F.when(F.col("_n") == 0, F.lit(1.0))
                  .when(F.col("weight").isNull(), F.lit(0.0))
                  .when(F.col("_max") > 1, F.col("weight") / F.col("_norm"))
                  .otherwise(F.col("weight")))
    return (stats.join(names, on="feature", how="left_semi")
            .select("feature", F.col("weight").cast("double"), importance.cast("double").alias("importance")))


# ---------------------------------------------------------------- verdicts (D10-D13)

def drift_scores(inputs: DriftInputs, kinds: DataFrame, hell: DataFrame, emd_df: DataFrame) -> DataFrame:
    """``drift_score`` per feature: Hellinger for categorical, EMD for numerical."""
    return (kinds.join(hell, on=inputs.keys, how="left").join(emd_df, on=inputs.keys, how="left")
            .select(*inputs.keys, "kind",
                    F.when(F.col("kind") == "categorical", F.col("hellinger"))
                    .otherwise(F.col("emd")).alias("drift_score")))


def drift_quadrants(scores: DataFrame, importance: DataFrame, thresholds: DriftThresholds,
                    keys: list[str]) -> DataFrame:
    """Q1 drifted and important, Q2 drifted only, Q3 neither, Q4 important only."""
    is_num = F.col("kind") == "numerical"
    d_thr = F.when(is_num, F.lit(thresholds.numerical_drift)).otherwise(F.lit(thresholds.categorical_drift))
    i_thr = F.when(is_num, F.lit(thresholds.numerical_importance)).otherwise(
        F.lit(thresholds.categorical_importance))
    drifted = F.col("drift_score") >= d_thr
    important = F.col("importance") >= i_thr
    quadrant = (F.when(F.col("drift_score").isNull(), F.lit(None).cast("string"))
                .when(drifted & important, F.lit("Q1"))
                .when(drifted, F.lit("Q2"))
                .when(important, F.lit("Q4"))
                .otherwise(F.lit("Q3")))
    joined = scores.join(importance.select("feature", "importance"), on="feature", how="left")
    return joined.select(*keys, "kind", "drift_score",
                         F.coalesce("importance", F.lit(0.0)).alias("importance"),
                         quadrant.alias("quadrant"))


def drift_summary(quadrants: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean drift and total importance per kind over scored features; 0 for an absent kind."""
    by = by or []
    scored = F.col("drift_score").isNotNull()
    per = {}
    for kind in ("categorical", "numerical"):
        sel = scored & (F.col("kind") == kind)
        per[kind] = [
            F.count_if(sel).alias(f"{kind}\u0001n"),
            F.coalesce(F.avg(F.when(sel, F.col("drift_score"))), F.lit(0.0)).alias(f"{kind}\u0001mean"),
            F.coalesce(F.sum(F.when(sel, F.col("importance"))), F.lit(0.0)).alias(f"{kind}\u0001imp"),
        ]
    grouped = quadrants.groupBy(*by) if by else quadrants.groupBy()
    wide = grouped.agg(*per["categorical"], *per["numerical"])
    cells = F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(f"`{k}\u0001n`").alias("n_features"),
                 F.col(f"`{k}\u0001mean`").alias("mean_drift"),
                 F.col(f"`{k}\u0001imp`").alias("total_importance"))
        for k in ("categorical", "numerical")]))
    return wide.select(*by, cells.alias("_c")).select(*by, "_c.*")


def retrain_decision(quadrants: DataFrame, counts: DataFrame, thresholds: DriftThresholds,
                     by: list[str] | None = None) -> DataFrame:
    """Retrain on cold start, or if both kinds drift, or the drifting kind is at least as
    important as the other, or any feature is in Q1. Lists the reasons in that order."""
    by = by or []
    scored = F.col("drift_score").isNotNull()
    grouped = quadrants.groupBy(*by) if by else quadrants.groupBy()
    agg = grouped.agg(
        F.coalesce(F.avg(F.when(scored & (F.col("kind") == "numerical"), F.col("drift_score"))),
                   F.lit(0.0)).alias("_num_mean"),
        F.coalesce(F.avg(F.when(scored & (F.col("kind") == "categorical"), F.col("drift_score"))),
                   F.lit(0.0)).alias("_cat_mean"),
        F.coalesce(F.sum(F.when(scored & (F.col("kind") == "numerical"), F.col("importance"))),
                   F.lit(0.0)).alias("_num_imp"),
        F.coalesce(F.sum(F.when(scored & (F.col("kind") == "categorical"), F.col("importance"))),
                   F.lit(0.0)).alias("_cat_imp"),
        F.coalesce(F.max((F.col("quadrant") == "Q1").cast("int")), F.lit(0)).alias("_q1"))
    if by:
        joined = agg.join(counts.select(*by, "rows_q"), on=by, how="inner")
    else:
        rows_q = counts.select("rows_q").first()
        joined = agg.withColumn("rows_q", F.lit(rows_q["rows_q"] if rows_q else 0).cast("long"))
    cold = F.col("rows_q") == 0
    num_d = F.col("_num_mean") >= F.lit(thresholds.numerical_drift)
    cat_d = F.col("_cat_mean") >= F.lit(thresholds.categorical_drift)
    reasons = F.when(cold, F.array(F.lit("cold_start"))).otherwise(F.array_compact(F.array(
        F.when(num_d & cat_d, F.lit("both_kinds")),
        F.when(num_d & (F.col("_num_imp") >= F.col("_cat_imp")), F.lit("numerical")),
        F.when(cat_d & (F.col("_cat_imp") >= F.col("_num_imp")), F.lit("categorical")),
        F.when(F.col("_q1") == 1, F.lit("quadrant_1")))))
    return joined.select(*by, cold.alias("cold_start"), (F.size(reasons) > 0).alias("retrain"),
                         reasons.alias("reasons"))


def drift_report(quadrants: DataFrame, decision: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Every feature with kind, score, importance and quadrant, highest drift first."""
    by = by or []
    order = Window.partitionBy(*by).orderBy(F.col("drift_score").desc_nulls_last(), F.col("feature").asc()) \
        if by else Window.orderBy(F.col("drift_score").desc_nulls_last(), F.col("feature").asc())
    reason = F.when(F.col("drift_score").isNull(), F.lit("not scored")).otherwise(F.lit(None).cast("string"))
    ranked = quadrants.select(*by, "feature", "kind", "drift_score", "importance", "quadrant",
                              reason.alias("reason"), F.row_number().over(order).alias("rank"))
    if by:
        joined = ranked.join(decision.select(*by, "retrain"), on=by, how="left")
    else:
        verdict = decision.select("retrain").first()
        joined = ranked.withColumn("retrain", F.lit(verdict["retrain"] if verdict else None).cast("boolean"))
    return joined.select(*by, "feature", "kind", "drift_score", "importance", "quadrant", "reason",
                         "rank", "retrain")


class DriftCheck:
    """All drift tables for one pair, built from shared, persisted aggregates.

    Without ``by`` columns, per-feature results (kinds, bounds, the verdict) are tiny and
    are collected once, so later steps join local tables instead of recomputing them.
    """

    def __init__(self, p: DataFrame, q: DataFrame, spec: DriftSpec, importance: DataFrame,
                 delta: float = 1000.0):
        self.spec = spec
        self.by = list(spec.by)
        self.keys = [*self.by, "feature"]
        self.pair = drift_pair(p, q, [*self.by, *spec.features])
        self.inputs = DriftInputs(self.pair, spec)
        self.delta = delta
        self.importance = importance
        self._memo: dict[str, DataFrame | None] = {}

    def _once(self, name: str, build, small: bool = False):
        if name not in self._memo:
            df = build()
            if small and df is not None:
                if self.by:
                    df = df.persist(StorageLevel.MEMORY_AND_DISK)
                else:
                    df = self.pair.sparkSession.createDataFrame(df.collect(), df.schema)
            self._memo[name] = df
        return self._memo[name]

    def row_counts(self) -> DataFrame:
        return self._once("rows", lambda: row_count_check(self.pair, self.delta, self.by), small=True)

    def kinds(self) -> DataFrame:
        return feature_kinds(self.inputs)

    def distribution(self) -> DataFrame:
        return self._once("dist", lambda: category_distribution(self.inputs, self.kinds()))

    def hellinger(self) -> DataFrame:
        return self._once("hell", lambda: hellinger(self.inputs, self.distribution(), self.kinds()))

    def prefix(self) -> DataFrame | None:
        return self._once("prefix", lambda: numeric_prefix(self.inputs, self.kinds()))

    def bounds(self) -> DataFrame:
        return self._once("bounds", lambda: trimmed_bounds(self.inputs, self.kinds(), self.prefix()),
                          small=True)

    def emd(self) -> DataFrame:
        return self._once("emd", lambda: emd(self.inputs, self.kinds(), self.prefix(), self.bounds()))

    def histogram(self, n_bins: int = 100) -> DataFrame:
        return drift_histogram(self.inputs, self.kinds(), self.bounds(), n_bins)

    def scores(self) -> DataFrame:
        return self._once("scores", lambda: drift_scores(self.inputs, self.kinds(), self.hellinger(),
                                                         self.emd()), small=True)

    def quadrants(self) -> DataFrame:
        return self._once("quad", lambda: drift_quadrants(self.scores(), self.importance,
                                                          self.spec.thresholds, self.keys), small=True)

    def summary(self) -> DataFrame:
        return drift_summary(self.quadrants(), self.by)

    def decision(self) -> DataFrame:
        return self._once("decision", lambda: retrain_decision(self.quadrants(), self.row_counts(),
                                                               self.spec.thresholds, self.by), small=True)

    def report(self) -> DataFrame:
        return drift_report(self.quadrants(), self.decision(), self.by)
