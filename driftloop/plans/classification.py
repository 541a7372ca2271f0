"""Drift and quality checks of the classification workloads (income and fraud).

The drift pair is P = the training day (run date minus one day) and Q = the day before
the production model's run date, the snapshot it was trained on. The production row is
looked up first (one registry row reaches the driver) so that both sides are plain
partition filters that reach the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloop.operators.drift import DriftCheck, DriftSpec, normalize_importance, null_check, drift_pair
from driftloop.plans.registry import production_row, registry, snapshot_day
from driftloop.plans.usecases import FRAUD, INCOME, ClassificationCase
from driftloop.session import ordered_buckets
from driftloop.sources.scans import scan_daily_partition, training_day
from driftloop.sources.tables import read_table


def previous_day(spark: SparkSession, base: str, usecase: str) -> _dt.date | None:
    """The training day behind the production model of the given registry."""
    return snapshot_day(production_row(registry(spark, base), usecase))


def drift_pair_of_days(spark: SparkSession, base: str, case: ClassificationCase, day: _dt.date,
                       previous: _dt.date | None) -> tuple[DataFrame, DataFrame]:
    """P (the rows of ``day``) and Q (those of the ``previous`` day, none without one)."""
    table = read_table(spark, base, case.table)
    p = scan_daily_partition(table, day, case.excluded, case.date_col)
    if previous is None:
        return p, p.where(F.lit(False))
    return p, scan_daily_partition(table, previous, case.excluded, case.date_col)


def drift_sides(spark: SparkSession, base: str, case: ClassificationCase) -> tuple[DataFrame, DataFrame]:
    """P (the run's training day) and Q (the production model's training day, else empty)."""
    return drift_pair_of_days(spark, base, case, training_day(case.run_date), previous_day(spark, base, case.usecase))


def check_pair(spark: SparkSession, base: str, case: ClassificationCase, p: DataFrame, q: DataFrame) -> DriftCheck:
    spec = DriftSpec(features=case.features, thresholds=case.thresholds,
                     category_threshold=case.category_threshold, n_buckets=ordered_buckets(spark))
    importance = normalize_importance(spark, read_table(spark, base, "feature_weights"),
                                      case.usecase, case.features)
    return DriftCheck(p, q, spec, importance, case.delta)


def drift_check(spark: SparkSession, base: str, case: ClassificationCase) -> DriftCheck:
    return check_pair(spark, base, case, *drift_sides(spark, base, case))


# ----------------------------------------------------------------- income queries

def dq_row_count(spark: SparkSession, base: str) -> DataFrame:
    """Row-count gap between the income training day and the production snapshot."""
    return drift_check(spark, base, INCOME).row_counts()


def dq_nulls(spark: SparkSession, base: str) -> DataFrame:
    """Null counts per side and imported column of the income drift pair."""
    p, q = drift_sides(spark, base, INCOME)
    return null_check(drift_pair(p, q, p.columns), p.columns)


def drift_feature_kinds(spark: SparkSession, base: str) -> DataFrame:
    """Categorical or numerical kind of each income feature for drift scoring."""
    return drift_check(spark, base, INCOME).kinds()


def category_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Per-side shares of every category of the categorical income features."""
    return drift_check(spark, base, INCOME).distribution().drop("_tp", "_tq")


def hellinger_drift(spark: SparkSession, base: str) -> DataFrame:
    """Hellinger distance per categorical income feature."""
    return drift_check(spark, base, INCOME).hellinger()


def trimmed_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Trimming bounds of each numerical income feature."""
    return drift_check(spark, base, INCOME).bounds().select(
        "feature", F.col("n_distinct").cast("long").alias("n_distinct"), "lo", "hi")


def emd_drift(spark: SparkSession, base: str) -> DataFrame:
    """Normalised earth mover's distance per numerical income feature."""
    return drift_check(spark, base, INCOME).emd()


def drift_histogram(spark: SparkSession, base: str) -> DataFrame:
    """100-bin histograms per numerical income feature and side."""
    return drift_check(spark, base, INCOME).histogram(100)


def drift_histogram_fraud(spark: SparkSession, base: str) -> DataFrame:
    """100-bin histograms per numerical card-payment feature and side."""
    return drift_check(spark, base, FRAUD).histogram(100)


def normalize_importance_fraud(spark: SparkSession, base: str) -> DataFrame:
    """Drift importances of the fraud features from the configured weights."""
    return normalize_importance(spark, read_table(spark, base, "feature_weights"), FRAUD.usecase,
                                FRAUD.features)


def drift_quadrants(spark: SparkSession, base: str) -> DataFrame:
    """Drift quadrant of each income feature."""
    return drift_check(spark, base, INCOME).quadrants()


def drift_summary(spark: SparkSession, base: str) -> DataFrame:
    """Mean drift and total importance per feature kind (income)."""
    return drift_check(spark, base, INCOME).summary()


def retrain_decision(spark: SparkSession, base: str) -> DataFrame:
    """Retrain verdict and its reasons for the income model."""
    return drift_check(spark, base, INCOME).decision()


def drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Full income drift report, highest drift first, with the verdict."""
    return drift_check(spark, base, INCOME).report()


def fraud_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Full drift report of the card payments against the fraud model's training day."""
    return drift_check(spark, base, FRAUD).report()


# Reference SQL (DuckDB) for the income drift kinds and Hellinger distances, compared in
# tests. P is the training day; Q the day before the production model's run date.
INCOME_PAIR_SQL = """
WITH prod AS (
  SELECT CAST(max(src_run_dt) AS DATE) - INTERVAL 1 DAY AS q_day
  FROM model_league WHERE usecase = 'income' AND tag = 'production'),
pair AS (
  SELECT 'P' AS side, * FROM income_records WHERE dt = DATE '2024-04-29'
  UNION ALL
  SELECT 'Q' AS side, i.* FROM income_records i, prod WHERE i.dt = prod.q_day),
cells AS (
  SELECT side, feature, value FROM pair
  UNPIVOT (value FOR feature IN (
    CAST(age AS VARCHAR) AS age, workclass, CAST(education_num AS VARCHAR) AS education_num, marital_status,
    occupation, relationship, race, sex, CAST(hours_per_week AS VARCHAR) AS hours_per_week, native_country)))
SELECT * FROM cells WHERE value IS NOT NULL
"""

INCOME_FEATURE_KINDS_SQL = f"""
WITH c AS ({INCOME_PAIR_SQL})
SELECT feature, count(DISTINCT value) FILTER (WHERE side = 'P') AS distinct_p,
  count(DISTINCT value) FILTER (WHERE side = 'Q') AS distinct_q,
  CASE WHEN distinct_p < 50 OR distinct_q < 50
         OR feature IN ('workclass', 'marital_status', 'occupation', 'relationship', 'race', 'sex',
                        'native_country') THEN 'categorical' ELSE 'numerical' END AS kind
FROM c GROUP BY feature
"""

INCOME_HELLINGER_SQL = f"""
WITH c AS ({INCOME_PAIR_SQL}),
counts AS (SELECT feature, value, count(*) FILTER (WHERE side = 'P') AS np,
                  count(*) FILTER (WHERE side = 'Q') AS nq FROM c GROUP BY feature, value),
tot AS (SELECT feature, sum(np) AS tp, sum(nq) AS tq FROM counts GROUP BY feature),
kinds AS ({INCOME_FEATURE_KINDS_SQL})
SELECT feature,
  CASE WHEN tp > 0 AND tq > 0 THEN round(sqrt(sum(power(sqrt(np / tp) - sqrt(nq / tq), 2))) / sqrt(2), 6) END
    AS hellinger
FROM counts JOIN tot USING (feature) JOIN kinds USING (feature)
WHERE kind = 'categorical'
GROUP BY feature, tp, tq
"""
