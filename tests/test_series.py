"""Series cleaning, gap filling and error measures on small hand-made series."""

import datetime as dt
import itertools
import timeit

import numpy as np
import pytest

from driftloop.operators import series as S


def ts(day):
    return dt.datetime(2024, 1, day)


def test_interpolation_worked_case(spark):
    known = spark.createDataFrame([("k", ts(1), 10.0), ("k", ts(4), 40.0)], "sku string, ts timestamp_ntz, value double")
    grid = S.regularize_series(known, dt.date(2024, 1, 5))
    out = [r["value"] for r in S.interpolate_series(grid).orderBy("ts").collect()]
    assert out == pytest.approx([10, 20, 30, 40, 40])


def test_dedupe_keeps_latest_load_then_larger_value(spark):
    rows = [("k", ts(1), 5.0, ts(2)), ("k", ts(1), 7.0, ts(3)), ("k", ts(1), 9.0, ts(3)),
            ("k", ts(2), None, ts(9)), ("k", ts(2), 1.0, ts(3))]
    df = spark.createDataFrame(rows, "sku string, ts timestamp_ntz, row_count double, loaded_at timestamp_ntz")
    got = {r["ts"]: r["value"] for r in S.dedupe_series(df).collect()}
    assert got == {ts(1): 9.0, ts(2): 1.0}


def test_error_measures_worked_case(spark):
    rows = [("k", "m", ts(1), 100.0, 110.0), ("k", "m", ts(2), 200.0, 150.0)]
    df = spark.createDataFrame(rows, "sku string, model string, ts timestamp_ntz, actual double, forecast double")
    r = S.error_measures(df, ["sku", "model"]).first()
    assert (r["MAPE"], r["wMAPE"]) == (21.21, 22.0)
    r = S.error_measures(df, ["sku", "model"], denominator="actual").first()
    assert r["MAPE"] == 17.5


def test_error_measures_nulls(spark):
    rows = [("k", "m", ts(1), 100.0, 0.0), ("z", "m", ts(1), 0.0, 1.0)]
    df = spark.createDataFrame(rows, "sku string, model string, ts timestamp_ntz, actual double, forecast double")
    got = {r["sku"]: (r["MAPE"], r["wMAPE"]) for r in S.error_measures(df, ["sku", "model"]).collect()}
    assert got["k"][0] is None and got["z"][1] is None


def test_split_scale_and_horizon(spark):
    rows = [("k", ts(d), float(d)) for d in range(1, 11)] + [("flat", ts(1), 3.0), ("flat", ts(2), 3.0)]
    df = spark.createDataFrame(rows, "sku string, ts timestamp_ntz, value double")
    split = {(r["sku"], r["ts"]): r["split"] for r in S.temporal_split(df, 0.8).collect()}
    assert sum(v == "train" for (k, _), v in split.items() if k == "k") == 8
    assert sum(v == "train" for (k, _), v in split.items() if k == "flat") == 1
    scaled = S.scale_series(df).collect()
    for r in scaled:
        assert r["lo"] + r["scaled"] * (r["hi"] - r["lo"]) == pytest.approx(r["value"])
    ext = S.extend_horizon(df, 3).where("is_future").orderBy("sku", "ts").collect()
    assert len(ext) == 6 and ext[0]["ts"] == ts(3)


def test_best_model_ties_and_nulls(spark):
    rows = [("a", "m1", 5.0, 1.0), ("a", "m2", 5.0, 0.5), ("b", "m1", None, None), ("b", "m2", 3.0, 1.0),
            ("c", "m1", None, None), ("c", "m2", None, None)]
    board = spark.createDataFrame(rows, "sku string, model string, MAPE double, wMAPE double")
    got = {r["sku"]: r["model"] for r in S.best_model(board, ["m1", "m2"]).collect()}
    assert got == {"a": "m1", "b": "m2", "c": "m1"}


def test_monthly_grid_ignores_other_days(spark):
    day = lambda month, number: dt.datetime(2024, month, number)
    rows = spark.createDataFrame([("s", day(1, 1), 0.0), ("s", day(1, 20), 500.0), ("s", day(3, 1), 60.0)],
                                 "sku string, ts timestamp_ntz, value double")
    got = S.interpolate_series(S.regularize_series(rows, dt.date(2024, 4, 2), "month")).orderBy("ts").collect()
    assert [(r["ts"].month, r["value"]) for r in got] == [(1, 0.0), (2, 31.0), (3, 60.0), (4, 60.0)]


def _smoothed(y, alpha, beta, gamma, horizon, m=7):
    """One pass of additive smoothing: its squared errors and forecasts."""
    level, trend, season, sse = y[:m].mean(), (y[m:2 * m].mean() - y[:m].mean()) / m, list(y[:m] - y[:m].mean()), 0.0
    for t, value in enumerate(y):
        error = value - (level + trend + season[t % m])
        sse += error * error
        new = alpha * (value - season[t % m]) + (1 - alpha) * (level + trend)
        trend = beta * (new - level) + (1 - beta) * trend
        season[t % m] = gamma * (value - new) + (1 - gamma) * season[t % m]
        level = new
    return sse, [level + (h + 1) * trend + season[(len(y) + h) % m] for h in range(horizon)]
