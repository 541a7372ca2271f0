"""Binary metrics and the champion/challenger comparison."""

import random

import pytest

from driftloop.operators.classify import binary_metrics, champion_challenger, precision_recall, roc_auc


def test_metrics_worked_case(spark):
    df = spark.createDataFrame([("m", 0.95, 1), ("m", 0.92, 0), ("m", 0.6, 1), ("m", 0.3, 0)],
                               "g string, pred_score double, label int")
    pr = precision_recall(df, ["g"]).first()
    assert (pr["precision"], pr["recall"]) == (0.5, 0.5)
    auc = roc_auc(df, ["g"]).first()
    assert (auc["auc"], auc["gini"]) == (0.75, 0.5)


def test_auc_matches_pair_counting_with_ties(spark):
    rnd = random.Random(11)
    rows = [("a" if i % 3 else "b", round(rnd.random(), 1), int(rnd.random() < 0.3)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, pred_score double, label int")
    got = {r["g"]: r["auc"] for r in roc_auc(df, ["g"], n_buckets=4).collect()}
    for g in ("a", "b"):
        pos = [s for k, s, y in rows if k == g and y == 1]
        neg = [s for k, s, y in rows if k == g and y == 0]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert got[g] == pytest.approx(wins / (len(pos) * len(neg)))


def test_auc_null_without_both_classes_and_empty_precision(spark):
    df = spark.createDataFrame([("m", 0.2, 1), ("m", 0.1, 1)], "g string, pred_score double, label int")
    assert roc_auc(df, ["g"]).first()["auc"] is None
    assert precision_recall(df, ["g"]).first()["precision"] == 0.0


def test_champion_challenger_ties(spark):
    rows = [(r, m, 0.5, 10) for r in ("champion", "challenger") for m in ("precision", "recall", "auc", "gini")]
    metrics = spark.createDataFrame(rows, "role string, metric string, value double, n_rows long")
    assert champion_challenger(metrics, strict=True).first()["promote"] is False
    assert champion_challenger(metrics, strict=False).first()["promote"] is True


def test_missing_champion_counts_as_zero(spark):
    df = spark.createDataFrame([("challenger", 0.95, 1), ("challenger", 0.2, 0), ("challenger", 0.91, 1)],
                               "role string, pred_score double, label int")
    out = champion_challenger(binary_metrics(df, ["role"]), strict=True).collect()
    assert all(r["champion_value"] == 0.0 for r in out)
    assert all(r["promote"] for r in out)
