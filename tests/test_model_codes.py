"""Models are scored with the category codes they were trained on."""

import numpy as np
from driftloop.operators.windows import fit_pooled
from driftloop.plans import classification_jobs as jobs
from driftloop.plans.usecases import INCOME


def test_predictions_do_not_change_after_a_training_run(spark, sf001):
    before = sorted(map(tuple, jobs.income_predict_job(spark, sf001).collect()), key=str)
    jobs.income_train_job(spark, sf001).collect()
    assert sorted(map(tuple, jobs.income_predict_job(spark, sf001).collect()), key=str) == before


def test_new_values_follow_the_codes_of_the_model(spark):
    codes = spark.createDataFrame([("workclass", "b", 0), ("workclass", "a", 1)], "column_name string, value string, code int")
    rows = spark.createDataFrame([("a", "x"), ("c", "x")], "workclass string, other string")
    case = type("Case", (), {"categorical": ["workclass"]})
    got = {(r["value"], r["code"]) for r in jobs.own_codes(case, rows, codes).collect()}
    assert got == {("b", 0), ("a", 1), ("c", 2)}
    assert jobs.own_codes(INCOME, rows, None) is None


def test_no_window_gives_no_model(spark):
    short = spark.createDataFrame([("s", 1, 0.5)], "sku string, ts int, scaled double")
    assert fit_pooled(short, 14, 7, multirate=True) is None
