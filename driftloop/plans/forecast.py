"""Forecasting of warehouse table row counts: one Spark plan over every series.

The series key is ``project_id.dataset_id.table_id``. The window is the twelve months up
to the run date, daily. Per-series work is a shuffle by key, never a loop over keys.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloop.operators import series as S
from driftloop.operators.drift import DriftCheck, DriftSpec, normalize_importance
from driftloop.operators.league import PRODUCTION, apply_series_runs
from driftloop.operators.league import league_retention as keep_newest
from driftloop.plans.registry import record_series_runs, run_home
from driftloop.plans.usecases import SERIES
from driftloop.session import cut_lineage, lake_root
from driftloop.sources.scans import add_months, as_date
from driftloop.sources.scans import scan_series_window as scan_window
from driftloop.sources.tables import read_table

NAIVE_MODELS = ["naive_last", "naive_mean"]
UPSERT_RUN = _dt.datetime(2024, 7, 1, 2, 0, 0)


def window_bounds(run_date: str = SERIES.run_date, months: int = SERIES.training_months):
    end = as_date(run_date)
    return add_months(end, -months), end


def normalize_series(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot rows of the window in series form: key, midnight timestamp, double count."""
    start, end = window_bounds()
    return S.normalize_series(read_table(spark, base, "table_snapshots"), start, end)


def scan_series_window(spark: SparkSession, base: str) -> DataFrame:
    """The last twelve months of row counts keyed by the three-part table name."""
    return scan_window(read_table(spark, base, "table_snapshots"), SERIES.run_date, SERIES.training_months)


def series_keys(spark: SparkSession, base: str) -> DataFrame:
    """Distinct series keys of the window with their row counts and the number of keys."""
    return S.series_keys(normalize_series(spark, base))


def dedupe_series(spark: SparkSession, base: str) -> DataFrame:
    """One value per series and day: the latest load wins."""
    return S.dedupe_series(normalize_series(spark, base))


def regularize_series(spark: SparkSession, base: str) -> DataFrame:
    """Each series on a daily grid from its first day to the window end."""
    _, end = window_bounds()
    return S.regularize_series(dedupe_series(spark, base), end)


def interpolate_series(spark: SparkSession, base: str) -> DataFrame:
    """Gaps filled linearly in time; trailing gaps keep the last value."""
    return S.interpolate_series(regularize_series(spark, base))


def filled_series(snapshots: DataFrame, run_date: str = SERIES.run_date) -> DataFrame:
    """The daily series of the window up to ``run_date`` from raw snapshot rows, gaps filled."""
    start, end = window_bounds(run_date)
    return S.interpolate_series(S.regularize_series(S.dedupe_series(S.normalize_series(snapshots, start, end)), end))


def interpolate_series_by_step(spark: SparkSession, base: str) -> DataFrame:
    """Each series on a weekly and on a monthly grid, its gaps filled linearly in time."""
    _, end = window_bounds()
    values = dedupe_series(spark, base)
    weekly, monthly = (S.interpolate_series(S.regularize_series(values, end, step)).select(F.lit(step).alias("step"), "sku", "ts", "value")
                       for step in ("week", "month"))
    return weekly.unionByName(monthly)


def temporal_split(spark: SparkSession, base: str) -> DataFrame:
    """First 80% of each series' points train, the rest validate."""
    return S.temporal_split(interpolate_series(spark, base), SERIES.train_size)


def scale_series(spark: SparkSession, base: str) -> DataFrame:
    """Min-max scaled series with the bounds needed to invert them."""
    return S.scale_series(interpolate_series(spark, base))


def extend_horizon(spark: SparkSession, base: str) -> DataFrame:
    """Each series plus its 180 future days, value empty."""
    return S.extend_horizon(interpolate_series(spark, base), SERIES.horizon_days)


def naive_board(split: DataFrame) -> DataFrame:
    """Accuracy of the two stand-in models for every series (null errors where undefined)."""
    forecasts = S.naive_forecasts(split, tuple(NAIVE_MODELS))
    errors = S.error_measures(forecasts, ["sku", "model"])
    keys = split.select("sku").distinct()
    models = keys.select("sku", F.explode(F.array(*[F.lit(m) for m in NAIVE_MODELS])).alias("model"))
    return models.join(errors, on=["sku", "model"], how="left").select(
        "sku", "model", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"), "MAPE", "wMAPE")


def mape(spark: SparkSession, base: str) -> DataFrame:
    """MAPE of the last-value forecast per series (forecast as denominator)."""
    board = naive_board(temporal_split(spark, base))
    return board.where(F.col("model") == "naive_last").select("sku", "n_points", F.col("MAPE").alias("mape"))


def wmape(spark: SparkSession, base: str) -> DataFrame:
    """Actual-weighted error of the last-value forecast per series."""
    board = naive_board(temporal_split(spark, base))
    return board.where(F.col("model") == "naive_last").select("sku", F.col("wMAPE").alias("wmape"))


def accuracy_board(spark: SparkSession, base: str) -> DataFrame:
    """MAPE and wMAPE per series and stand-in model."""
    return naive_board(temporal_split(spark, base)).select("sku", "model", "MAPE", "wMAPE")


def best_model_per_series(spark: SparkSession, base: str) -> DataFrame:
    """Each series' stand-in model with the lowest MAPE (ties by list order)."""
    return S.best_model(accuracy_board(spark, base), NAIVE_MODELS).select("sku", "model", "MAPE", "wMAPE")


# ------------------------------------------------------------------ drift per series

def daily_values(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Deduplicated daily values of every series, optionally within a window."""
    return S.dedupe_series(S.normalize_series(read_table(spark, base, "table_snapshots"), start, end))


def production_runs(league: DataFrame) -> DataFrame:
    """Each series' production row (latest run if several): sku, run time and day, model, errors."""
    prod = league.where(F.col("tag") == PRODUCTION).groupBy("sku").agg(
        F.max_by(F.struct("src_run_dt", "model", "MAPE", "wMAPE"), "src_run_dt").alias("_p"))
    return prod.select("sku", "_p.src_run_dt", F.to_date("_p.src_run_dt").alias("run_day"), "_p.model", "_p.MAPE", "_p.wMAPE")


def previous_windows(league: DataFrame, snapshots: DataFrame, prepare: Callable[[DataFrame], DataFrame],
                     months: int = SERIES.training_months) -> DataFrame:
    """Per series with a production run, its values from ``months`` before the run day to
    the run day, both included. Each key uses its own production row.

    ``prepare`` brings the raw snapshot rows into series form. Only days that lie in the window of
    some series are read.
    """
    runs = production_runs(league).select("sku", "run_day")
    span = runs.agg(F.add_months(F.min("run_day"), -months).alias("first"), F.max("run_day").alias("last")).first()
    needed = snapshots.where(F.col("snapshot_date").between(F.lit(span["first"]), F.lit(span["last"])) if span["first"] else F.lit(False))
    day = F.to_date("ts")
    return (prepare(needed).join(runs, on="sku", how="inner")
            .where((day >= F.add_months("run_day", -months)) & (day <= F.col("run_day")))
            .drop("run_day"))


def series_drift(spark: SparkSession, base: str, run_date: str = SERIES.run_date, league: DataFrame | None = None) -> DriftCheck:
    """Compare the window up to ``run_date`` with the windows behind the production rows of ``league``."""
    league = read_table(spark, base, "series_league") if league is None else league
    p = daily_values(spark, base, *window_bounds(run_date)).withColumnRenamed("value", "row_count")
    q = previous_windows(league, read_table(spark, base, "table_snapshots"),
                         lambda rows: S.dedupe_series(S.normalize_series(rows, None, None))).withColumnRenamed("value", "row_count")
    # one value per series and day: a series' values are bounded by the calendar, so the
    # ordered statistics need no value buckets within a series
    spec = DriftSpec(features=["row_count"], thresholds=SERIES.thresholds,
                     category_threshold=SERIES.category_threshold, by=["sku"], n_buckets=1)
    importance = normalize_importance(spark, read_table(spark, base, "feature_weights"), SERIES.usecase,
                                      ["row_count"])
    return DriftCheck(p, q, spec, importance, SERIES.delta)


def drift_by_series(spark: SparkSession, base: str, run_date: str = SERIES.run_date, league: DataFrame | None = None) -> DataFrame:
    """Drift of each series against its production training window, with a verdict."""
    check = series_drift(spark, base, run_date, league)
    scores = check.scores().select("sku", "drift_score")
    decision = check.decision().select("sku", "cold_start", "retrain")
    present = check.pair.where(F.col("_side") == "P").select("sku").distinct()
    return present.join(scores, on="sku", how="left").join(decision, on="sku", how="left")


def previous_series_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows of the window each production forecast was trained on (repeats kept)."""
    windows = previous_windows(read_table(spark, base, "series_league"), read_table(spark, base, "table_snapshots"),
                               lambda rows: S.normalize_series(rows, None, None, extra=()))
    return windows.select("sku", "ts", "row_count")


def reuse_stable_series(spark: SparkSession, base: str) -> DataFrame:
    """Series without drift keep their production model and errors; others take the new
    board's best model."""
    drift = cut_lineage(drift_by_series(spark, base), "drift").select("sku", "retrain")
    prod = production_runs(read_table(spark, base, "series_league")).select("sku", "model", "MAPE", "wMAPE")
    best = best_model_per_series(spark, base)
    reused = (drift.where(~F.col("retrain")).join(prod, on="sku", how="inner")
              .select("sku", F.lit("reused").alias("source"), "model", "MAPE", "wMAPE"))
    fresh = (drift.where(F.col("retrain")).join(best, on="sku", how="inner")
             .select("sku", F.lit("new").alias("source"), "model", "MAPE", "wMAPE"))
    return reused.unionByName(fresh)


def league_upsert_series(spark: SparkSession, base: str) -> DataFrame:
    """Registry after making each retrained series' best model production.

    The new rows are stored as a change of their own, which later runs read."""
    drifted = drift_by_series(spark, base).where(F.col("retrain")).select("sku")
    board = best_model_per_series(spark, base).join(drifted, on="sku", how="left_semi")
    run_col = F.lit(UPSERT_RUN.isoformat(" ")).cast("timestamp_ntz")
    changes = record_series_runs(board.select(run_col.alias("src_run_dt"), "sku", "model", "MAPE", "wMAPE"),
                                 run_home(spark, base), "board", UPSERT_RUN.strftime("%Y%m%d%H%M%S"))
    updated = apply_series_runs(read_table(spark, base, "series_league"), changes)
    return updated.select("src_run_dt", "sku", "tag", "model", "MAPE", "wMAPE")


def league_retention(spark: SparkSession, base: str) -> DataFrame:
    """The newest seven runs of each series in the registry."""
    league = read_table(spark, base, "series_league")
    return keep_newest(league, SERIES.tracking_cutoff, "sku").select("src_run_dt", "sku", "tag", "model")


def build_datamodel(spark: SparkSession, base: str) -> DataFrame:
    """The series source table rebuilt from raw snapshot loads: distinct rows, partitioned by
    day. A rebuild replaces the table."""
    path = f"{lake_root(spark)}/datamodel/table_snapshots"
    rows = read_table(spark, base, "table_snapshots").distinct()
    (rows.sortWithinPartitions("snapshot_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("snapshot_date").parquet(path))
    stored = spark.read.parquet(path)
    return stored.select("snapshot_date", "project_id", "dataset_id", "table_id", "row_count", "loaded_at")


def collect_shards(spark: SparkSession, base: str) -> DataFrame:
    """A run's per-model forecast shards, each with its own forecast column, gathered into
    one table (missing columns are null)."""
    root = f"{lake_root(spark)}/runs/{window_bounds()[1].strftime('%Y%m%d')}/shards"
    forecasts = S.naive_forecasts(temporal_split(spark, base), tuple(NAIVE_MODELS))
    for model in NAIVE_MODELS:
        shard = forecasts.where(F.col("model") == model).select("sku", "ts", "actual",
                                                                F.col("forecast").alias(model))
        shard.write.mode("overwrite").parquet(f"{root}/model={model}")
    return spark.read.option("mergeSchema", "true").parquet(root)


# Reference SQL (DuckDB, source tables as views) for the deterministic series queries;
# the test suite compares the Spark results with these.
DEDUPED_SERIES_SQL = """
WITH rows AS (
  SELECT project_id || '.' || dataset_id || '.' || table_id AS sku,
         CAST(snapshot_date AS TIMESTAMP) AS ts, CAST(row_count AS DOUBLE) AS row_count, loaded_at
  FROM table_snapshots
  WHERE snapshot_date BETWEEN DATE '2023-06-30' AND DATE '2024-06-30')
SELECT sku, ts, arg_max(row_count, (loaded_at, row_count)) AS value
FROM rows WHERE sku IS NOT NULL AND sku <> '' AND row_count IS NOT NULL
GROUP BY sku, ts
"""

INTERPOLATED_SERIES_SQL = f"""
WITH d AS ({DEDUPED_SERIES_SQL}),
grid AS (
  SELECT sku, UNNEST(generate_series(min(ts), TIMESTAMP '2024-06-30', INTERVAL 1 DAY)) AS ts FROM d GROUP BY sku),
g AS (SELECT grid.sku, grid.ts, d.value FROM grid LEFT JOIN d USING (sku, ts)),
m AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN ts END IGNORE NULLS) OVER w_f AS a,
    last_value(value IGNORE NULLS) OVER w_f AS va,
    last_value(CASE WHEN value IS NOT NULL THEN ts END IGNORE NULLS) OVER w_b AS b,
    last_value(value IGNORE NULLS) OVER w_b AS vb
  FROM g
  WINDOW w_f AS (PARTITION BY sku ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_b AS (PARTITION BY sku ORDER BY ts DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT sku, ts,
  CASE WHEN value IS NOT NULL THEN value
       WHEN a IS NOT NULL AND b IS NOT NULL
         THEN va + (vb - va) * date_diff('day', a, ts) / date_diff('day', a, b)
       ELSE coalesce(va, vb) END AS value
FROM m
"""

LAST_VALUE_MAPE_SQL = f"""
WITH s AS ({INTERPOLATED_SERIES_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY ts) AS rn,
             count(*) OVER (PARTITION BY sku) AS n FROM s),
t AS (SELECT sku, arg_max(value, ts) AS f FROM n WHERE rn <= floor(0.8 * n) GROUP BY sku),
v AS (SELECT n.sku, n.value AS a, t.f FROM n LEFT JOIN t USING (sku) WHERE rn > floor(0.8 * n))
SELECT k.sku, count(v.a) AS n_points,
  CASE WHEN count(v.a) > 0 AND count(v.f) = count(v.a) AND min(v.f) > 0
       THEN round(100 * avg(abs(v.a - v.f) / v.f), 2) END AS mape
FROM (SELECT DISTINCT sku FROM s) k LEFT JOIN v USING (sku)
GROUP BY k.sku
"""

RETENTION_SQL = """
SELECT src_run_dt, sku, tag, model FROM (
  SELECT *, row_number() OVER (PARTITION BY sku ORDER BY src_run_dt DESC) AS rn FROM series_league)
WHERE rn <= 7
"""
