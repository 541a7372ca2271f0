"""Registered queries at sf0.01 against their reference SQL run by DuckDB."""

import math

import pytest

from driftloop.plans import classification, forecast, fraud, recommend


def _rows(df_rows, keys):
    return {tuple(r[k] for k in keys): r for r in df_rows}


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _compare(spark_rows, duck_rel, keys, cols):
    expected = duck_rel.fetchdf().to_dict("records")
    exp = {tuple(e[k] for k in keys): e for e in expected}
    got = _rows([r.asDict() for r in spark_rows], keys)
    assert set(got) == set(exp)
    for key, row in got.items():
        for c in cols:
            e = exp[key][c]
            e = None if isinstance(e, float) and math.isnan(e) else e
            assert _same(row[c], e), (key, c, row[c], e)


def test_dedupe_series(spark, sf001, duck):
    rows = forecast.dedupe_series(spark, sf001).collect()
    _compare(rows, duck.sql(forecast.DEDUPED_SERIES_SQL), ["sku", "ts"], ["value"])


def test_interpolate_series(spark, sf001, duck):
    rows = forecast.interpolate_series(spark, sf001).collect()
    _compare(rows, duck.sql(forecast.INTERPOLATED_SERIES_SQL), ["sku", "ts"], ["value"])


def test_mape(spark, sf001, duck):
    rows = forecast.mape(spark, sf001).collect()
    _compare(rows, duck.sql(forecast.LAST_VALUE_MAPE_SQL), ["sku"], ["n_points", "mape"])


def test_league_retention(spark, sf001, duck):
    rows = forecast.league_retention(spark, sf001).collect()
    _compare(rows, duck.sql(forecast.RETENTION_SQL), ["sku", "src_run_dt"], ["tag", "model"])


def test_precision_recall(spark, sf001, duck):
    rows = fraud.precision_recall(spark, sf001).collect()
    _compare(rows, duck.sql(fraud.PRECISION_RECALL_SQL), ["model_tag"],
             ["n_rows", "tp", "fp", "fn", "precision", "recall"])


def test_roc_auc_gini(spark, sf001, duck):
    rows = fraud.roc_auc_gini(spark, sf001).collect()
    _compare(rows, duck.sql(fraud.ROC_AUC_SQL), ["model_tag"], ["positives", "negatives", "auc", "gini"])


def test_retrieval_topk_accuracy(spark, sf001, duck):
    rows = recommend.retrieval_topk_accuracy(spark, sf001).collect()
    _compare(rows, duck.sql(recommend.POPULARITY_ACCURACY_SQL), ["k"], ["n_test", "accuracy"])


def test_ranker_rmse(spark, sf001, duck):
    rows = recommend.ranker_rmse(spark, sf001).collect()
    expected = duck.sql(recommend.MOVIE_MEAN_RMSE_SQL).fetchall()[0]
    assert rows[0]["n_test"] == expected[0]
    assert rows[0]["rmse"] == pytest.approx(expected[1])


def test_active_users(spark, sf001, duck):
    got = {r["user_id"] for r in recommend.active_users(spark, sf001).collect()}
    assert got == {r[0] for r in duck.sql(recommend.ACTIVE_USERS_SQL).fetchall()}


def test_income_kinds_and_hellinger(spark, sf001, duck):
    _compare(classification.drift_feature_kinds(spark, sf001).collect(),
             duck.sql(classification.INCOME_FEATURE_KINDS_SQL), ["feature"], ["distinct_p", "distinct_q", "kind"])
    _compare(classification.hellinger_drift(spark, sf001).collect(),
             duck.sql(classification.INCOME_HELLINGER_SQL), ["feature"], ["hellinger"])
