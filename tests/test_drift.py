"""Drift statistics on small hand-made pairs: worked cases and properties."""

import math

import pytest
from pyspark.sql import functions as F

from driftloop.operators.drift import DriftCheck, DriftSpec, DriftThresholds, normalize_importance


def _check(spark, p_vals, q_vals, kind="double", features=("x",), buckets=4, cat_threshold=1, by=None):
    schema = f"x {kind}"
    p = spark.createDataFrame([(v,) for v in p_vals], schema)
    q = spark.createDataFrame([(v,) for v in q_vals], schema)
    spec = DriftSpec(features=list(features), category_threshold=cat_threshold, n_buckets=buckets)
    importance = spark.createDataFrame([("x", None, 1.0)], "feature string, weight double, importance double")
    return DriftCheck(p, q, spec, importance)


@pytest.mark.parametrize("p, q, expected", [
    (["a", "a", "b", "b"], ["a", "a", "c", "c"], 0.707107),
    (["a"] * 3 + ["b"], ["a"] * 9 + ["b"], 0.142486),
])
def test_hellinger_worked_cases(spark, p, q, expected):
    row = _check(spark, p, q, "string").hellinger().first()
    assert row["hellinger"] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("p, q, lo, hi, expected", [
    (list(range(0, 4)), list(range(1, 5)), 0, 4, 0.25),
    (list(range(0, 100)), list(range(10, 110)), 3, 106, 0.067961),
    ([1, 2], [3, 4], None, None, 1.0),
])
@pytest.mark.parametrize("buckets", [1, 4, 16])
def test_emd_and_bounds_worked_cases(spark, p, q, lo, hi, expected, buckets):
    check = _check(spark, [float(v) for v in p], [float(v) for v in q], buckets=buckets)
    assert check.emd().first()["emd"] == pytest.approx(expected, abs=1e-6)
    if lo is not None:
        b = check.bounds().first()
        assert (b["lo"], b["hi"]) == (lo, hi)


def test_emd_is_symmetric_and_zero_on_equal_inputs(spark):
    import random
    rnd = random.Random(7)
    a = [rnd.gauss(0, 1) for _ in range(300)]
    b = [rnd.gauss(0.3, 1.2) for _ in range(250)]
    ab = _check(spark, a, b, buckets=8).emd().first()["emd"]
    ba = _check(spark, b, a, buckets=3).emd().first()["emd"]
    assert ab == pytest.approx(ba, abs=1e-6)
    assert 0 <= ab <= 1
    assert _check(spark, a, a).emd().first()["emd"] == 0.0


def test_emd_matches_brute_force(spark):
    import random
    rnd = random.Random(3)
    a = [round(rnd.expovariate(1.0), 2) for _ in range(200)] + [5.0] * 60   # a hot value
    b = [round(rnd.expovariate(0.8), 2) for _ in range(180)]
    u = sorted(set(a) | set(b))
    n = len(u)
    lo, hi = u[int(0.03 * n)], u[int(0.97 * n)]
    ta = sorted((v - lo) / (hi - lo) for v in a if lo <= v <= hi)
    tb = sorted((v - lo) / (hi - lo) for v in b if lo <= v <= hi)
    grid = sorted(set(ta) | set(tb))
    area = 0.0
    for x, nxt in zip(grid, grid[1:]):
        fa = sum(v <= x for v in ta) / len(ta)
        fb = sum(v <= x for v in tb) / len(tb)
        area += abs(fa - fb) * (nxt - x)
    got = _check(spark, a, b, buckets=6).emd().first()["emd"]
    assert got == pytest.approx(round(area, 6), abs=1e-6)


def test_nulls_are_left_out_and_empty_side_gives_null(spark):
    check = _check(spark, [1.0, None, float("nan"), 2.0], [])
    kinds = check.kinds().first()
    assert (kinds["distinct_p"], kinds["distinct_q"], kinds["kind"]) == (2, 0, "categorical")
    assert check.emd().count() == 0                        # no numerical feature to score
    assert check.scores().first()["drift_score"] is None   # one side has no value
    assert check.decision().first()["reasons"] == ["cold_start"]


def test_row_count_gap(spark):
    check = _check(spark, [1.0] * 80, [1.0] * 100)
    row = check.row_counts().first()
    assert row["gap"] == pytest.approx(20.0)
    assert DriftCheck(check.pair.where(F.lit(False)).drop("_side"), check.pair.where(F.lit(False)).drop("_side"),
                      check.spec, check.importance, 10).row_counts().first()["gap"] == 0.0


def test_normalize_importance_worked_case(spark):
    weights = spark.createDataFrame([("u", "x", 3.0), ("u", "y", 4.0)], "usecase string, feature string, weight double")
    rows = {r["feature"]: r["importance"] for r in normalize_importance(spark, weights, "u", ["x", "y", "z"]).collect()}
    assert rows == pytest.approx({"x": 0.6, "y": 0.8, "z": 0.0})
    none = {r["feature"]: r["importance"] for r in normalize_importance(spark, weights, "other", ["x"]).collect()}
    assert none == {"x": 1.0}


def test_quadrants_and_decision(spark):
    check = _check(spark, [1.0, 2.0, 3.0] * 20, [2.0, 3.0, 4.0, 9.0] * 20, buckets=2)
    quad = check.quadrants().first()
    assert quad["kind"] == "numerical"      # the threshold of 1 makes any non-empty side numerical
    assert quad["quadrant"] in {"Q1", "Q2", "Q3", "Q4"}
    report = check.report().first()
    assert report["rank"] == 1 and report["retrain"] is not None
    assert math.isfinite(report["drift_score"])


def test_drift_by_group_equals_separate_checks(spark):
    rows_p = [("g1", float(v)) for v in range(20)] + [("g2", float(v)) for v in range(5, 40)]
    rows_q = [("g1", float(v)) for v in range(3, 25)] + [("g2", float(v)) for v in range(0, 30)]
    p = spark.createDataFrame(rows_p, "g string, x double")
    q = spark.createDataFrame(rows_q, "g string, x double")
    imp = spark.createDataFrame([("x", None, 1.0)], "feature string, weight double, importance double")
    grouped = DriftCheck(p, q, DriftSpec(["x"], DriftThresholds(), 1, ["g"], 4), imp).emd()
    got = {r["g"]: r["emd"] for r in grouped.collect()}
    for g in ("g1", "g2"):
        single = _check(spark, [v for k, v in rows_p if k == g], [v for k, v in rows_q if k == g]).emd().first()
        assert got[g] == pytest.approx(single["emd"], abs=1e-9)
