"""Queries over the small copy of the tables with nulls, repeated rows and repeated keys."""

import pytest
from pyspark.sql import functions as F

from driftloop.plans import classification, forecast, fraud, income, recommend


@pytest.mark.parametrize("query", [
    classification.drift_report, classification.dq_nulls, classification.fraud_drift_report,
    forecast.interpolate_series, forecast.drift_by_series, forecast.accuracy_board,
    fraud.roc_auc_gini, fraud.champion_challenger, income.category_dictionary, income.undersample,
    recommend.id_vocabulary, recommend.rerank, recommend.top_n_candidates, recommend.top_n_candidates_approx,
])
def test_runs_on_odd_rows(spark, odd, query):
    rows = query(spark, odd).collect()
    assert isinstance(rows, list)


def test_interpolated_series_has_one_row_per_day_and_no_gaps(spark, odd):
    df = forecast.interpolate_series(spark, odd)
    assert df.where(F.col("value").isNull()).count() == 0
    assert df.groupBy("sku", "ts").count().where("count > 1").count() == 0


def test_undersample_is_balanced_on_odd_rows(spark, odd):
    counts = {r["label"]: r["count"] for r in income.undersample(spark, odd).groupBy("label").count().collect()}
    assert len(set(counts.values())) <= 1


def test_vectors_without_values_are_left_out(spark, odd):
    rows = recommend.top_n_candidates(spark, odd)
    missing = spark.read.parquet(f"{odd}/embeddings.parquet").where(F.col("embedding").isNull()).select("vec_id")
    assert rows.join(missing, "vec_id", "left_semi").count() == 0
    assert rows.join(missing.withColumnRenamed("vec_id", "cand_id"), "cand_id", "left_semi").count() == 0
