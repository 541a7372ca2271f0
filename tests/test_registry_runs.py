"""Runs add to the registry without erasing each other, and later runs build on them."""

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from driftloop.operators.classify import roc_auc
from driftloop.plans import classification_jobs as jobs
from driftloop.plans.income import prepare_with_user_step, tidy_records
from driftloop.plans.registry import LEAGUE, production_row, record_change, registry
from driftloop.plans.usecases import FRAUD, INCOME


def rows_of(league):
    return sorted(map(tuple, league.collect()), key=str)


def test_runs_of_one_time_keep_each_others_changes(spark, sf001, tmp_path):
    home, now, later = str(tmp_path), dt.datetime(2024, 4, 30, 2), "20240501020000"
    given = registry(spark, sf001)
    for case, wins in ((INCOME, True), (FRAUD, False)):
        jobs.add_training_run(spark, given, case, now, wins, home)
    old_champion = production_row(given, "income")
    marked = given.where(F.col("src_run_dt") == F.lit(str(old_champion["src_run_dt"])).cast("timestamp_ntz"))
    marked = marked.withColumns({"pred_bq_path": F.lit("p"), "pred_job_id": F.lit("j")})
    record_change(marked, home, "income", "predict", "20240430020000")

    seen = registry(spark, sf001, home, later)
    assert production_row(seen, "income")["src_run_dt"] == now
    assert seen.where("usecase = 'income' and tag = 'production'").count() == 1
    assert production_row(seen, "fraud")["src_run_dt"] == production_row(given, "fraud")["src_run_dt"]
    assert seen.count() == given.count() + 2
    assert seen.where("array_contains(pred_bq_paths, 'p') and pred_job_id = 'j'").count() == 1

    before = rows_of(seen)
    jobs.add_training_run(spark, registry(spark, sf001, home, "20240430020000"), INCOME, now, True, home)
    assert rows_of(registry(spark, sf001, home, later)) == before
    assert rows_of(registry(spark, sf001, home, "20240430020000")) == rows_of(given)


def test_registry_may_be_absent(spark, tmp_path):
    assert registry(spark, str(tmp_path)).schema == LEAGUE
    assert production_row(registry(spark, str(tmp_path)), "income") is None


def test_missing_champion_is_fitted_with_the_configured_rounds(spark, sf001, tmp_path, monkeypatch):
    asked = []

    def fit(rows, features, label, validation, params):
        asked.append(params)
        return PipelineModel([])

    monkeypatch.setattr(jobs, "train_boosted_trees", fit)
    for case in (INCOME, FRAUD):
        jobs.champion_model(spark, sf001, case, production_row(registry(spark, sf001), case.usecase), str(tmp_path))
    assert asked == [jobs.params_for(INCOME), jobs.params_for(FRAUD)]


def test_cleaning_step_runs_before_the_label(spark, sf001):
    # made-up records for the test
    rows = spark.createDataFrame([(1, " a  b ", " >50K."), (1, " a  b ", " >50K."), (2, "?", "<=50K"), (3, "x", " ? ")],
                                 "record_id long, workclass string, income_bracket string")
    assert rows_of(tidy_records(rows)) == [(1, "a  b", ">50K"), (2, None, "<=50K")]
    none = prepare_with_user_step(spark, sf001, lambda day: day.where("false"))
    assert none.columns == ["record_id", *INCOME.features, "label"] and none.count() == 0
