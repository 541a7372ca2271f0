"""Binary classification metrics and the champion/challenger comparison.

Metrics are aggregates over ``(group, score, label)`` rows, so every model (or every
model tag) is scored in one plan. The ROC AUC is exact: rows are first aggregated to
distinct scores per group, and negatives below each score come from the bucketed
running sums of :mod:`driftloop.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftloop.operators.ordered import add_value_buckets, ordered_prefix

METRICS = ("precision", "recall", "auc", "gini")


def precision_recall(scored: DataFrame, group: list[str], score: str = "pred_score",
                     label: str = "label", threshold: float = 0.9) -> DataFrame:
    """Counts, precision and recall with positives at ``score >= threshold``; 0 on an empty
    denominator."""
    pos_pred = F.col(score) >= F.lit(threshold)
    is_pos = F.col(label) == 1
    agg = scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(pos_pred & is_pos).alias("tp"),
        F.count_if(pos_pred & ~is_pos).alias("fp"),
        F.count_if(~pos_pred & is_pos).alias("fn"))
    return agg.select(
        *group, "n_rows", "tp", "fp", "fn",
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")), F.lit(0.0)).alias("recall"))


def roc_auc(scored: DataFrame, group: list[str], score: str = "pred_score", label: str = "label",
            n_buckets: int = 64) -> DataFrame:
    """Area under the ROC curve with tied scores as one step (the Mann-Whitney statistic,
    ties counting one half) and ``gini = 2 * auc - 1``; null without both classes."""
    dist = scored.groupBy(*group, F.col(score).cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    bucketed = add_value_buckets(dist, ["_s"], n_buckets, suffix="_b")
    prefix = ordered_prefix(bucketed.withColumnRenamed("_s_b", "_bucket"), group, "_s", ["_pos", "_neg"],
                            bucket="_bucket")
    below = F.col("cum__neg") - F.col("_neg")
    wins = F.col("_pos").cast("double") * (below.cast("double") + F.lit(0.5) * F.col("_neg"))
    per = prefix.groupBy(*group).agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"), F.sum(wins).alias("_wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")))
    return per.select(*group, F.col("positives").cast("long").alias("positives"),
                      F.col("negatives").cast("long").alias("negatives"),
                      auc.alias("auc"), (F.lit(2.0) * auc - F.lit(1.0)).alias("gini"))


def binary_metrics(scored: DataFrame, group: list[str], score: str = "pred_score", label: str = "label",
                   threshold: float = 0.9) -> DataFrame:
    """Precision, recall, auc and gini per group, as ``(group..., metric, value, n_rows)``."""
    pr = precision_recall(scored, group, score, label, threshold)
    auc = roc_auc(scored, group, score, label)
    wide = pr.join(auc, on=group, how="full_outer") if group else pr.join(auc, how="inner")
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                for m in METRICS]))
    return wide.select(*group, "n_rows", cells.alias("_c")).select(*group, "_c.metric", "_c.value", "n_rows")


def champion_challenger(metrics: DataFrame, role: str = "role", strict: bool = True) -> DataFrame:
    """Compare roles 'champion' and 'challenger' metric by metric.

    A missing metric (or a missing champion) counts as 0. ``better`` is ``>`` when
    ``strict`` (classification: ties keep the champion) and ``>=`` otherwise (retrieval:
    ties promote the challenger); ``promote`` holds on every row only if every metric is
    better.
    """
    wide = metrics.groupBy("metric").agg(
        F.max(F.when(F.col(role) == "champion", F.col("value"))).alias("champion_value"),
        F.max(F.when(F.col(role) == "challenger", F.col("value"))).alias("challenger_value"),
        F.max("n_rows").alias("n_rows"))
    champ = F.coalesce("champion_value", F.lit(0.0))
    chall = F.coalesce("challenger_value", F.lit(0.0))
    better = (chall > champ) if strict else (chall >= champ)
    out = wide.select("metric", F.col("n_rows").cast("long").alias("n_rows"),
                      champ.alias("champion_value"), chall.alias("challenger_value"), better.alias("better"))
    return out.withColumn("promote", F.min("better").over(Window.partitionBy(F.lit(0))))
