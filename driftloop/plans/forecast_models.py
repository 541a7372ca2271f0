"""Forecasting models over every series: backtests, winner refits and the monthly run."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import driftloop
from driftloop.operators import series as S
from driftloop.operators.forecasters import PER_SERIES, Forecaster, forecasts_or_reasons, per_series_forecasts, repeat_last
from driftloop.operators.windows import fit_pooled, roll_forward, scaled_train, trend_season_basis
from driftloop.plans import forecast as P
from driftloop.plans.registry import record_series_runs, run_home, series_registry
from driftloop.plans.usecases import SERIES
from driftloop.session import cut_lineage
from driftloop.sources.tables import read_table

FORECAST_SCHEMA = "sku string, model string, ts timestamp_ntz, actual double, forecast double, info string"
WINDOW_MODELS = {
    # name: (days in, days out, pooled rates as extra inputs, trend-and-season output basis)
    "window_basis": (30, 7, False, True),
    "window_multirate": (14, 7, True, False),
}
RUN_HOUR = _dt.time(2)
KNOWN_MODELS = (*PER_SERIES, "arima", *WINDOW_MODELS)


def split_series(spark: SparkSession, base: str) -> DataFrame:
    return P.temporal_split(spark, base).persist(StorageLevel.MEMORY_AND_DISK)


def per_series(split: DataFrame, models: list[str], horizon_col: str = "split",
               future_value="validation") -> DataFrame:
    body = per_series_forecasts(models, horizon_col, future_value)
    cols = ["sku", "ts", "value", horizon_col]
    return split.select(*cols).groupBy("sku").applyInPandas(body, FORECAST_SCHEMA)


def window_model(split: DataFrame, name: str, horizon_col: str = "split", future_value="validation",
                 wanted: Column | None = None) -> DataFrame:
    """One model over all series of ``split``; it forecasts those for which ``wanted`` holds."""
    n_in, n_out, multirate, basis = WINDOW_MODELS[name]
    spark = split.sparkSession
    train_view = split.withColumn("split", F.when(F.col(horizon_col) == F.lit(future_value), F.lit("validation"))
                                  .otherwise(F.lit("train")))
    coefs = fit_pooled(scaled_train(train_view), n_in, n_out, multirate)
    shared = spark.sparkContext.broadcast(coefs)
    project = trend_season_basis(n_out) if basis else None
    body = roll_forward(shared, n_in, n_out, multirate, project, horizon_col, future_value, name)
    rows = split if wanted is None else split.where(wanted)
    return rows.select("sku", "ts", "value", horizon_col).groupBy("sku").applyInPandas(body, FORECAST_SCHEMA)


def _validation_rows(out: DataFrame) -> DataFrame:
    return out.select("sku", "ts", "actual", "forecast")


def forecast_holt_winters(spark: SparkSession, base: str) -> DataFrame:
    """Additive Holt-Winters (weekly season) forecast of each series' validation part."""
    return _validation_rows(per_series(split_series(spark, base), ["holt_winters"]))


def forecast_theta(spark: SparkSession, base: str) -> DataFrame:
    """Theta-method forecast of each series' validation part."""
    return _validation_rows(per_series(split_series(spark, base), ["theta"]))


def forecast_four_theta(spark: SparkSession, base: str) -> DataFrame:
    """Four-Theta forecast (linear trend, multiplicative season, additive combination)."""
    return _validation_rows(per_series(split_series(spark, base), ["four_theta"]))


def forecast_trend_seasonal(spark: SparkSession, base: str) -> DataFrame:
    """Piecewise-linear trend plus weekly and yearly Fourier terms per series."""
    return _validation_rows(per_series(split_series(spark, base), ["trend_seasonal"]))


def forecast_arima(spark: SparkSession, base: str) -> DataFrame:
    """Seasonal ARIMA per series with a stepwise AIC order search."""
    out = per_series(split_series(spark, base), ["arima"])
    return out.select("sku", "ts", "actual", "forecast", F.col("info").alias("arima_order"))


def forecast_window_basis(spark: SparkSession, base: str) -> DataFrame:
    """Pooled 30-in/7-out window model with a trend-and-season output basis."""
    return _validation_rows(window_model(split_series(spark, base), "window_basis"))


def forecast_window_multirate(spark: SparkSession, base: str) -> DataFrame:
    """Pooled 14-in/7-out window model with inputs pooled at several rates."""
    return _validation_rows(window_model(split_series(spark, base), "window_multirate"))


def check_models(models) -> list[str]:
    unknown = [m for m in models if m not in KNOWN_MODELS]
    if unknown:
        raise ValueError(f"unknown forecasting models: {unknown}")
    return list(models)


def run_models(split: DataFrame, models: list[str], horizon_col: str = "split", future_value="validation"):
    plain = [m for m in models if m not in WINDOW_MODELS]
    parts = [per_series(split, plain, horizon_col, future_value)] if plain else []
    parts += [window_model(split, m, horizon_col, future_value) for m in models if m in WINDOW_MODELS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def backtest_rows(spark: SparkSession, base: str, models=SERIES.allowed_models) -> DataFrame:
    models = check_models(models)
    return run_models(split_series(spark, base), models)


def backtest(spark: SparkSession, base: str) -> DataFrame:
    """Every allowed model fitted on each series' train part, forecasting its validation part."""
    return backtest_rows(spark, base).select("sku", "model", "ts", "actual", "forecast")


def backtest_board(forecasts: DataFrame) -> DataFrame:
    return S.error_measures(forecasts, ["sku", "model"]).select("sku", "model", "MAPE", "wMAPE")


def backtest_own_models(spark: SparkSession, base: str, own: dict[str, Forecaster] | None = None,
                        built_in: tuple[str, ...] = ("naive_last",)) -> DataFrame:
    """Backtest the caller's forecasters beside built-in ones, and mark each series' best.

    ``own`` maps names to forecasters, by default two that repeat the last week and the last half
    year. Where one fails, only that series lacks it; the reasons are kept under the lake in
    ``backtests/failures``.
    """
    known = {"naive_last": repeat_last(1), **PER_SERIES}
    if unknown := [name for name in built_in if name not in known]:
        raise ValueError(f"unknown forecasting models: {unknown}")
    own = {"last_week": repeat_last(7), "last_half_year": repeat_last(182)} if own is None else own
    models = {name: known[name] for name in built_in} | own
    tried = cut_lineage(P.temporal_split(spark, base).select("sku", "ts", "value", "split").groupBy("sku").applyInPandas(
        forecasts_or_reasons(models), FORECAST_SCHEMA), "own-backtest")
    tried.where("ts is null").select("sku", "model", F.col("info").alias("reason")).write.mode("overwrite").parquet(f"{run_home(spark, base)}/backtests/failures")
    done = tried.where("ts is not null")
    best = S.best_model(backtest_board(done), list(models)).select("sku", F.col("model").alias("best"))
    return done.join(best, "sku").select("sku", "model", "ts", "actual", "forecast", (F.col("model") == F.col("best")).alias("is_best"))


def best_or_naive(keys: DataFrame, board: DataFrame) -> DataFrame:
    """The board's best model for each key; the last value repeated where none could be fitted."""
    best = S.best_model(board, list(SERIES.allowed_models)).select("sku", "model", "MAPE", "wMAPE")
    return keys.select("sku").join(best, "sku", "left").withColumn("model", F.coalesce("model", F.lit("naive_last")))


def chosen_models(drift: DataFrame, board: DataFrame, league: DataFrame) -> DataFrame:
    """Per series: the production model when it has not drifted, else the board's best."""
    prod = P.production_runs(league).select("sku", "model", "MAPE", "wMAPE")
    reused = (drift.where(~F.col("retrain")).join(prod, on="sku", how="inner")
              .select("sku", F.lit("reused").alias("source"), "model", "MAPE", "wMAPE"))
    fresh = best_or_naive(drift.where("retrain"), board).select("sku", F.lit("new").alias("source"), "model", "MAPE", "wMAPE")
    return reused.unionByName(fresh)


def _repeat_last(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ts")
    hist = pdf.loc[~pdf["is_future"], "value"].dropna()
    ahead = pdf.loc[pdf["is_future"]]
    last = float(hist.iloc[-1]) if len(hist) else 0.0
    return pd.DataFrame({"sku": ahead["sku"].to_numpy(), "model": ahead["winner"].to_numpy(), "ts": ahead["ts"].to_numpy(),
                         "actual": np.nan, "forecast": last, "info": None})


def refit_forecasts(history: DataFrame, winners: DataFrame, days: int) -> DataFrame:
    """Each series' winner refitted on its whole history, forecasting the next ``days`` days.

    Window models learn from all series. A series whose winner can't be fitted this time keeps
    its last value, under the winner's name. Every model is fitted once.
    """
    extended = S.extend_horizon(history, days).join(winners.select("sku", F.col("model").alias("winner")), on="sku", how="inner").persist(
        StorageLevel.MEMORY_AND_DISK)
    parts = []
    for name in sorted(r["winner"] for r in extended.select("winner").distinct().collect()):
        wanted = F.col("winner") == name
        if name in WINDOW_MODELS:
            parts.append(window_model(extended, name, "is_future", True, wanted))
        elif name in PER_SERIES or name == "arima":
            parts.append(per_series(extended.where(wanted), [name], "is_future", True))
    none = extended.where("false").groupBy("sku").applyInPandas(_repeat_last, FORECAST_SCHEMA)
    fitted = cut_lineage(reduce(DataFrame.unionByName, parts, none), "refitted")
    missing = extended.join(fitted.select("sku").distinct(), on="sku", how="left_anti")
    kept = cut_lineage(missing.select("sku", "ts", "value", "is_future", "winner").groupBy("sku").applyInPandas(_repeat_last, FORECAST_SCHEMA), "repeated")
    extended.unpersist()
    return fitted.unionByName(kept)


def forecast_rows(history: DataFrame, winners: DataFrame, days: int = SERIES.horizon_days) -> DataFrame:
    """Each series' history followed by the forecasts of its chosen model."""
    past = history.join(winners.select("sku", "model"), on="sku", how="inner").select(
        "sku", "ts", F.col("value").alias("interpolated"), F.lit(None).cast("double").alias("forecast"), "model")
    ahead = refit_forecasts(history, winners, days)
    return past.unionByName(ahead.select("sku", "ts", F.lit(None).cast("double").alias("interpolated"), "forecast", "model"))


def forecast_best(spark: SparkSession, base: str) -> DataFrame:
    """History plus 180 forecast days per series from its chosen model refitted on all of it."""
    board = cut_lineage(backtest_board(backtest_rows(spark, base)), "board")
    drift = cut_lineage(P.drift_by_series(spark, base), "drift")
    winners = cut_lineage(chosen_models(drift, board, read_table(spark, base, "series_league")), "winners")
    return forecast_rows(P.interpolate_series(spark, base), winners)


def run_forecasts(spark: SparkSession, base: str, run_date: str, run_time: _dt.datetime, home: str) -> tuple[DataFrame, DataFrame]:
    """One forecasting run over the twelve months up to ``run_date``.

    It starts from the registry that older runs left under ``home`` and adds a production row for
    each drifted series. Everything it makes is kept under ``home`` by run date. Returns the
    stored forecasts and drift report.
    """
    stamp, run = run_date.replace("-", ""), run_time.strftime("%Y%m%d%H%M%S")
    folder = f"runs/forecast/run_id={stamp}"

    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{home}/{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{home}/{folder}/{name}")

    league = series_registry(spark, base, home, run)
    history = store(P.filled_series(read_table(spark, base, "table_snapshots"), run_date), "interpolated")
    split = S.temporal_split(history, SERIES.train_size)
    for part in ("train", "validation"):
        store(split.where(F.col("split") == part), part)
    drift = store(P.drift_by_series(spark, base, run_date, league), "drift_report")
    drifted = split.join(drift.where("retrain").select("sku"), on="sku", how="left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    board = store(backtest_board(run_models(drifted, check_models(SERIES.allowed_models))), "accuracy_board")
    drifted.unpersist()
    winners = cut_lineage(chosen_models(drift, board, league), "winners")
    stored = store(forecast_rows(history, winners), "forecasts")
    paths = {"train_bq_path": "train", "val_bq_path": "validation", "prediction_bq_path": "forecasts"}
    record_series_runs(winners.where("source = 'new'").select(
        F.lit(run_time.isoformat(" ")).cast("timestamp_ntz").alias("src_run_dt"), "sku", "model", "MAPE", "wMAPE",
        *[F.lit(f"{folder}/{name}").alias(column) for column, name in paths.items()],
        F.lit(f"forecast-{stamp}").alias("job_id"), F.lit(driftloop.__version__).alias("commit_short_sha")), home, "forecast", run)
    return stored, drift


def forecast_job(spark: SparkSession, base: str, run_date: str = SERIES.run_date) -> DataFrame:
    """Monthly forecasting run: clean and fill series, check drift per series, backtest the
    drifted ones, forecast every series and update the registry, which the next run reads."""
    after = _dt.datetime.combine(_dt.date.fromisoformat(run_date) + _dt.timedelta(days=1), RUN_HOUR)
    return run_forecasts(spark, base, run_date, after, run_home(spark, base))[0].select("sku", "ts", "interpolated", "forecast", "model")


def forecast_backfill_job(spark: SparkSession, base: str, run_dates: tuple[str, ...] = ("2024-04-30", "2024-05-31", "2024-06-30")) -> DataFrame:
    """Replay forecasting runs in order: which series changed their production model, and to which.

    The replay keeps its registry in a place of its own, named by its first date.
    """
    home, results = f"{run_home(spark, base)}/forecast_replays/{run_dates[0]}", []
    for run_date in run_dates:
        now = _dt.datetime.combine(_dt.date.fromisoformat(run_date), RUN_HOUR)
        run = now.strftime("%Y%m%d%H%M%S")
        before = P.production_runs(series_registry(spark, base, home, run)).select("sku", F.col("src_run_dt").alias("champion_before"))
        drift = run_forecasts(spark, base, run_date, now, home)[1]
        after = P.production_runs(series_registry(spark, base, home, run + "z")).select("sku", F.col("src_run_dt").alias("champion_after"), "model")
        rows = drift.select(F.lit(run_date).cast("date").alias("run_date"), "sku", "retrain").join(before, "sku", "left").join(after, "sku", "left")
        results.append(cut_lineage(rows.select("run_date", "sku", "champion_before", "retrain", "champion_after", "model"), "replayed"))
    return reduce(DataFrame.unionByName, results)


def forecast_follow_up_job(spark: SparkSession, base: str, run_date: str = "2024-03-31", known_at: str = "2024-04-01 06:00:00",
                           days: int = 91) -> DataFrame:
    """Repeat a forecasting run with what was known then, and set its forecasts against what came.

    The run sees only row counts loaded before ``known_at``. Later loads change ``actual`` alone.
    """
    snapshots = read_table(spark, base, "table_snapshots")
    known = snapshots.where(F.col("loaded_at") < F.lit(known_at).cast("timestamp_ntz"))
    history = cut_lineage(P.filled_series(known, run_date), "known-history")
    board = cut_lineage(backtest_board(run_models(S.temporal_split(history, SERIES.train_size), check_models(SERIES.allowed_models))), "board")
    winners = cut_lineage(best_or_naive(history.select("sku").distinct(), board), "winners")
    first = _dt.date.fromisoformat(run_date) + _dt.timedelta(days=1)
    came = S.dedupe_series(S.normalize_series(snapshots, first, first + _dt.timedelta(days=days - 1)))
    return refit_forecasts(history, winners, days).join(came, ["sku", "ts"]).select("sku", "ts", F.col("value").alias("actual"), "forecast", "model")
