"""Fraud classification: metrics of the served champion and shadow challenger models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloop.operators.balance import random_split as split_rows
from driftloop.operators.balance import smote as oversample
from driftloop.operators.classify import binary_metrics, champion_challenger as compare
from driftloop.operators.classify import precision_recall as pr_metrics
from driftloop.operators.classify import roc_auc
from driftloop.operators.models import BoostingParams, score, train_boosted_trees
from driftloop.operators.models import feature_importance as model_importance
from driftloop.operators.drift import DriftCheck, DriftSpec
from driftloop.plans.registry import run_home
from driftloop.plans.usecases import FRAUD
from driftloop.session import ordered_buckets
from driftloop.sources.registry import path_exists
from driftloop.sources.tables import SCHEMAS, read_table, table_path
from driftloop.streaming.scoring import start_scoring

THRESHOLD = 0.9


def transaction_labels(spark: SparkSession, base: str) -> DataFrame:
    """One known label per transaction (copies of a transaction are identical)."""
    card = read_table(spark, base, "card_transactions")
    return (card.where(F.col("Class").isNotNull()).groupBy("txn_id")
            .agg(F.max("Class").cast("int").alias("label")))


def served_scores(spark: SparkSession, base: str) -> DataFrame:
    """The final score per (transaction, model tag): the latest log row, ties by larger
    log id, joined to the transaction's known label."""
    log = read_table(spark, base, "score_log").where(F.col("pred_score").isNotNull())
    latest = log.groupBy("txn_id", "model_tag").agg(
        F.max_by("pred_score", F.struct("scored_at", "log_id")).alias("pred_score"))
    return latest.join(transaction_labels(spark, base), on="txn_id", how="inner")


def precision_recall(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall at 0.9 per served model tag."""
    return pr_metrics(served_scores(spark, base), ["model_tag"], threshold=THRESHOLD)


def roc_auc_gini(spark: SparkSession, base: str) -> DataFrame:
    """ROC AUC and Gini per served model tag."""
    return roc_auc(served_scores(spark, base), ["model_tag"])


def champion_challenger(spark: SparkSession, base: str) -> DataFrame:
    """Both models on the transactions they both scored; the challenger must be strictly
    better on all four metrics."""
    scored = served_scores(spark, base)
    both = (scored.groupBy("txn_id").agg(F.count_distinct("model_tag").alias("_n"))
            .where(F.col("_n") == 2).select("txn_id"))
    shared = scored.join(both, on="txn_id", how="left_semi").withColumnRenamed("model_tag", "role")
    metrics = binary_metrics(shared, ["role"], threshold=THRESHOLD)
    return compare(metrics, "role", strict=True).select(
        "metric", "n_rows", "champion_value", "challenger_value", "better", "promote")


def fraud_monitor_job(spark: SparkSession, base: str) -> DataFrame:
    """Weekly health of the served models: payments scored, quality on the labelled ones, and the
    drift of all scores against the calendar week before."""
    card = read_table(spark, base, "card_transactions")
    week = F.date_trunc("week", "dt").cast("date").alias("week")
    paid = card.groupBy("txn_id").agg(F.min("dt").alias("dt"), F.max("Class").cast("int").alias("label")).select("txn_id", week, "label")
    scores = (read_table(spark, base, "score_log").where(F.col("pred_score").isNotNull()).groupBy("txn_id", "model_tag")
              .agg(F.max_by("pred_score", F.struct("scored_at", "log_id")).alias("pred_score")).join(paid, "txn_id"))
    keys = ["week", "model_tag"]
    labelled = scores.where(F.col("label").isNotNull())
    next_week = scores.withColumn("week", F.date_add("week", 7))
    spec = DriftSpec(features=["pred_score"], thresholds=FRAUD.thresholds, category_threshold=0, by=keys,
                     n_buckets=ordered_buckets(spark))
    drift = DriftCheck(scores, next_week, spec, None, FRAUD.delta).emd().select(*keys, F.col("emd").alias("score_drift"))
    tags = F.explode(F.array(F.lit("champion"), F.lit("challenger"))).alias("model_tag")
    n = scores.groupBy(*keys).agg(F.count("*").alias("n_scored"), F.count("label").alias("n_labelled"))
    rows = paid.groupBy("week").agg(F.count("*").alias("n_transactions")).select("week", tags, "n_transactions")
    for part in (n, pr_metrics(labelled, keys, threshold=THRESHOLD).select(*keys, "precision", "recall"),
                 roc_auc(labelled, keys).select(*keys, "auc", "gini"), drift):
        rows = rows.join(part, keys, "left")
    return rows.select(*keys, "n_transactions", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("n_scored", "n_labelled")],
                       *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("precision", "recall")], "auc", "gini", "score_drift")


# ------------------------------------------------------------------ the fraud model

TRAIN_START, TRAIN_END, SCORE_DAY = "2024-03-01", "2024-04-28", "2024-04-29"
# few positives: shallow trees generalise and rank the informative features first
FRAUD_BOOSTING = BoostingParams(max_rounds=300, max_depth=3, column_sample=1.0, seed=FRAUD.seed)


def training_rows(spark: SparkSession, base: str) -> DataFrame:
    """Labelled card payments of the training window, with an 80/20 validation indicator."""
    card = read_table(spark, base, "card_transactions")
    rows = card.where(F.col("dt").between(F.lit(TRAIN_START).cast("date"), F.lit(TRAIN_END).cast("date")) &
                      F.col("Class").isNotNull())
    return split_rows(rows, "txn_id", FRAUD.seed, FRAUD.train_size).withColumn(
        "is_validation", F.col("split") == "validation").withColumn("label", F.col("Class"))


def fraud_model(spark: SparkSession, base: str) -> PipelineModel:
    """The boosted-tree fraud model of the training window, trained once and stored under the
    lake (later calls load it)."""
    path = f"{run_home(spark, base)}/models/{FRAUD.usecase}/{TRAIN_START}_{TRAIN_END}"
    if not path_exists(spark, f"{path}/stages"):
        train_boosted_trees(training_rows(spark, base), FRAUD.features, "label", "is_validation", FRAUD_BOOSTING).write().overwrite().save(path)
    return PipelineModel.load(path)


def batch_score(spark: SparkSession, base: str) -> DataFrame:
    """Every payment of the scoring day with the model's fraud probability."""
    model = fraud_model(spark, base)
    day = read_table(spark, base, "card_transactions").where(F.col("dt") == F.lit(SCORE_DAY).cast("date"))
    return score(model, day, FRAUD.features).select("txn_id", "dt", "Class", "pred_score")


def fraud_score_stream(spark: SparkSession, base: str) -> DataFrame:
    """Payments from the scoring day on, read as a stream: each scored once, with the model of ``batch_score``.

    A later call goes on where the last one ended, and scores what has landed since.
    """
    home = f"{run_home(spark, base)}/streams/{FRAUD.usecase}"
    # In braces, because a stream reads a table that is a single file only through a pattern.
    query = start_scoring(spark, table_path(base, "{card_transactions}"), SCHEMAS["card_transactions"], F.col("dt") >= F.lit(SCORE_DAY).cast("date"),
                          fraud_model(spark, base), FRAUD.features, "txn_id", ["txn_id", "dt", "event_time"], f"{home}/scores",
                          f"{home}/checkpoint", available_now=True)
    query.awaitTermination()
    return spark.read.schema("txn_id bigint, dt date, event_time timestamp_ntz, pred_score double").parquet(f"{home}/scores")


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Fraud model importances, highest first, summing to 1."""
    pairs = model_importance(fraud_model(spark, base), FRAUD.features)
    ranked = sorted(pairs, key=lambda p: (-p[1], p[0]))
    return spark.createDataFrame([(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


def smote(spark: SparkSession, base: str) -> DataFrame:
    """Fraud rows of the training window grown to the majority count with synthetic rows."""
    card = read_table(spark, base, "card_transactions")
    rows = card.where(F.col("dt").between(F.lit(TRAIN_START).cast("date"), F.lit(TRAIN_END).cast("date")) &
                      F.col("Class").isNotNull())
    complete = F.lit(True)
    for c in FRAUD.features:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    one_per_txn = rows.where(complete).dropDuplicates(["txn_id"])
    out = oversample(one_per_txn, "Class", "txn_id", FRAUD.features, None, k=5, seed=FRAUD.seed,
                     n_buckets=ordered_buckets(spark))
    return out.select("txn_id", "origin", "Class", *FRAUD.features)


# Reference SQL (DuckDB) for the served-model metrics, compared with the Spark results in tests.
SERVED_SCORES_SQL = """
WITH latest AS (
  SELECT txn_id, model_tag, arg_max(pred_score, (scored_at, log_id)) AS pred_score
  FROM score_log WHERE pred_score IS NOT NULL GROUP BY txn_id, model_tag),
labels AS (SELECT txn_id, max("Class") AS label FROM card_transactions WHERE "Class" IS NOT NULL GROUP BY txn_id)
SELECT latest.*, labels.label FROM latest JOIN labels USING (txn_id)
"""

PRECISION_RECALL_SQL = f"""
WITH s AS ({SERVED_SCORES_SQL})
SELECT model_tag, count(*) AS n_rows,
  count(*) FILTER (WHERE pred_score >= 0.9 AND label = 1) AS tp,
  count(*) FILTER (WHERE pred_score >= 0.9 AND label = 0) AS fp,
  count(*) FILTER (WHERE pred_score < 0.9 AND label = 1) AS fn,
  coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
  coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall
FROM s GROUP BY model_tag
"""

ROC_AUC_SQL = f"""
WITH s AS ({SERVED_SCORES_SQL}),
p AS (SELECT model_tag, pred_score FROM s WHERE label = 1),
n AS (SELECT model_tag, pred_score FROM s WHERE label = 0),
pairs AS (
  SELECT p.model_tag, sum(CASE WHEN p.pred_score > n.pred_score THEN 1.0
                               WHEN p.pred_score = n.pred_score THEN 0.5 ELSE 0 END) AS wins
  FROM p JOIN n USING (model_tag) GROUP BY p.model_tag),
c AS (SELECT model_tag, count(*) FILTER (WHERE label = 1) AS positives,
             count(*) FILTER (WHERE label = 0) AS negatives FROM s GROUP BY model_tag)
SELECT c.model_tag, positives, negatives,
  CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives * negatives) END AS auc,
  CASE WHEN positives > 0 AND negatives > 0 THEN 2 * wins / (positives * negatives) - 1 END AS gini
FROM c LEFT JOIN pairs USING (model_tag)
"""
