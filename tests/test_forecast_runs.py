"""Forecasting runs build on each other, see only what was known, and take the caller's models."""

import datetime as dt
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftloop.plans import forecast as P
from driftloop.plans import forecast_models as M
from driftloop.plans.registry import record_series_runs, series_registry
from driftloop.sources.tables import SCHEMAS, read_table

FIRST = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up row counts of three tables over 200 days, with a registry that knows one of them."""
    base = str(tmp_path_factory.mktemp("series"))
    rows = [(FIRST + dt.timedelta(days=i), "p", "d", name, int(100 + slope * i + 10 * (i % 7)), dt.datetime.combine(FIRST + dt.timedelta(days=i), dt.time(5)))
            for name, slope, first in (("grown", 2, 0), ("flat", 0, 0), ("new", 1, 85)) for i in range(first, 200)]
    spark.createDataFrame(rows, SCHEMAS["table_snapshots"]).write.parquet(f"{base}/table_snapshots.parquet")
    old = (dt.datetime(2024, 3, 1, 2), "p.d.flat", "production", "sha", "theta", "", "", "", "job", 1.0, 1.0)
    spark.createDataFrame([old], SCHEMAS["series_league"]).write.parquet(f"{base}/series_league.parquet")
    spark.createDataFrame([("series", "row_count", 1.0)], SCHEMAS["feature_weights"]).write.parquet(f"{base}/feature_weights.parquet")
    return base


def test_later_loads_change_only_what_came(spark, tables, tmp_path):
    run = dict(run_date="2024-03-31", known_at="2024-04-01 06:00:00", days=30)
    before = {(r["sku"], r["ts"]): r for r in M.forecast_follow_up_job(spark, tables, **run).collect()}
    assert {sku for sku, _ in before} == {"p.d.grown", "p.d.flat", "p.d.new"} and len(before) == 90
    # a correction of every count, loaded long after the run
    snapshots = read_table(spark, tables, "table_snapshots")
    late = snapshots.withColumn("row_count", F.col("row_count") + 1000).withColumn("loaded_at", F.lit("2024-12-01 00:00:00").cast("timestamp_ntz"))
    snapshots.unionByName(late).write.parquet(f"{tmp_path}/table_snapshots.parquet")
    after = {(r["sku"], r["ts"]): r for r in M.forecast_follow_up_job(spark, str(tmp_path), **run).collect()}
    assert after.keys() == before.keys()
    for key, row in after.items():
        assert (row["forecast"], row["model"]) == (before[key]["forecast"], before[key]["model"])
        assert row["actual"] == before[key]["actual"] + 1000
    error = [abs(r["actual"] - r["forecast"]) / r["actual"] for (sku, _), r in before.items() if sku == "p.d.grown"]
    assert np.mean(error) < 0.05


def test_runs_start_from_the_registry_of_the_run_before(spark, tables):
    first = M.forecast_backfill_job(spark, tables, ("2024-04-30",)).collect()
    both = M.forecast_backfill_job(spark, tables, ("2024-04-30", "2024-05-31")).collect()
    assert sorted(map(tuple, first), key=str) == sorted((tuple(r) for r in both if r["run_date"] == dt.date(2024, 4, 30)), key=str)
    runs = {(r["sku"], r["run_date"].month): r for r in both}
    for sku in ("p.d.grown", "p.d.flat", "p.d.new"):
        april, may = runs[sku, 4], runs[sku, 5]
        assert may["champion_before"] == april["champion_after"]
        for row in (april, may):
            assert row["champion_after"] == (dt.datetime.combine(row["run_date"], dt.time(2)) if row["retrain"] else row["champion_before"])
    assert runs["p.d.flat", 4]["champion_before"] == dt.datetime(2024, 3, 1, 2) and runs["p.d.new", 4]["retrain"]


def test_runs_of_one_time_keep_each_others_series(spark, tables, tmp_path):
    new = spark.createDataFrame([(dt.datetime(2024, 7, 1, 2), "p.d.flat", "m1"), (dt.datetime(2024, 7, 1, 2), "p.d.grown", "m1")],
                                "src_run_dt timestamp_ntz, sku string, model string")
    record_series_runs(new.where("sku = 'p.d.flat'"), str(tmp_path), "board", "20240701020000")
    for _ in range(2):
        record_series_runs(new.where("sku = 'p.d.grown'"), str(tmp_path), "forecast", "20240701020000")
    tags = lambda before: {(r["sku"], r["src_run_dt"].month): r["tag"] for r in series_registry(spark, tables, str(tmp_path), before).collect()}
    assert tags("20240701020000") == {("p.d.flat", 3): "production"}
    assert tags("20240801020000") == {("p.d.flat", 3): "archived", ("p.d.flat", 7): "production", ("p.d.grown", 7): "production"}


def test_only_needed_days_are_scanned(spark, tables):
    plan = P.previous_series_snapshot(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"snapshot_date#\d+ >= 2023-03-01", plan) and re.search(r"snapshot_date#\d+ <= 2024-03-01", plan)


def test_own_forecaster_fails_for_its_series_only(spark, tables):
    def picky(train, days):
        if len(train) < 100:
            raise RuntimeError("too short")
        return np.full(days, train.mean())

    rows = M.backtest_own_models(spark, tables, {"picky": picky, "week": M.repeat_last(7)}).collect()
    models = {sku: {r["model"] for r in rows if r["sku"] == sku} for sku in ("p.d.grown", "p.d.new")}
    assert models == {"p.d.grown": {"naive_last", "picky", "week"}, "p.d.new": {"naive_last", "week"}}
    assert {r["model"] for r in rows if r["sku"] == "p.d.flat" and r["is_best"]} == {"week"}
    failed = spark.read.parquet(f"{M.run_home(spark, tables)}/backtests/failures").collect()
    assert [tuple(r) for r in failed] == [("p.d.new", "picky", "RuntimeError: too short")]
    assert M.repeat_last(7)(np.arange(1.0, 11), 9).tolist() == [4, 5, 6, 7, 8, 9, 10, 4, 5]
    with pytest.raises(ValueError, match="unknown"):
        M.backtest_own_models(spark, tables, built_in=("no_such_model",))
