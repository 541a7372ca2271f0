"""Preparation, dictionaries, splitting and balancing."""

import pytest
from pyspark.sql import functions as F

from driftloop.operators.balance import random_split, smote, undersample
from driftloop.operators.prep import category_dictionary, encode_categories, standardize
from driftloop.operators.recommend import dense_index


def test_dictionary_keeps_codes_and_appends(spark):
    first = spark.createDataFrame([("a",), ("b",)], "c string")
    stored = category_dictionary(first, ["c"]).select("column_name", "value", "code")
    second = spark.createDataFrame([("c",), ("a",), ("d",), (None,)], "c string")
    got = {r["value"]: (r["code"], r["first_run"]) for r in category_dictionary(second, ["c"], stored).collect()}
    assert got == {"a": (0, True), "b": (1, True), "c": (2, False), "d": (3, False), None: (4, False)}
    encoded = encode_categories(second, category_dictionary(second, ["c"], stored), ["c"])
    assert sorted(r["c"] for r in encoded.collect()) == [0, 2, 3, 4]


def test_standardize_worked_case(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "t long")
    out = sorted(r["t_z"] for r in standardize(df, ["t"]).collect())
    assert out == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    flat = spark.createDataFrame([(5,), (5,)], "t long")
    assert {r["t_z"] for r in standardize(flat, ["t"]).collect()} == {0.0}


def test_random_split_is_stable_across_partitionings(spark):
    df = spark.range(5000).withColumnRenamed("id", "rid")
    a = {r["rid"]: r["split"] for r in random_split(df, "rid", 0).collect()}
    b = {r["rid"]: r["split"] for r in random_split(df.repartition(7), "rid", 0).collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert abs(share - 0.8) <= 0.01 + 3 / len(a) ** 0.5


def test_undersample_laws(spark):
    # repeated ids (copies) and a hot id, made up for the test
    rows = [(i, int(i % 4 == 0)) for i in range(200)] + [(7, 0)] * 30
    df = spark.createDataFrame(rows, "rid long, label int")
    out = undersample(df, "label", "rid", seed=1, n_buckets=4).collect()
    counts = {0: 0, 1: 0}
    for r in out:
        counts[r["label"]] += 1
    assert counts[0] == counts[1] == 50
    from collections import Counter
    used = Counter((r["rid"], r["label"]) for r in out)
    available = Counter(rows)
    assert all(used[k] <= available[k] for k in used)


def test_dense_index_has_no_gaps(spark):
    ids = spark.createDataFrame([(f"u{i % 37}",) for i in range(300)] + [(None,)], "u string")
    idx = sorted(r["idx"] for r in dense_index(ids, "u", 1, 5).collect())
    assert idx == list(range(1, 38))


def test_smote_grows_minority_between_neighbours(spark):
    rows = [(i, 0, float(i), float(i % 5)) for i in range(60)] + [(100 + i, 1, 100.0 + i, 1.0) for i in range(8)]
    df = spark.createDataFrame(rows, "rid long, label int, a double, b double")
    out = smote(df, "label", "rid", ["a", "b"], k=3, seed=5, n_buckets=2)
    counts = {r["label"]: r["n"] for r in out.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {0: 60, 1: 60}
    synth = out.where(F.col("origin") == "synthetic").collect()
    assert all(r["rid"] is None and 100.0 <= r["a"] <= 107.0 and r["b"] == 1.0 for r in synth)
    again = out.where(F.col("origin") == "synthetic").orderBy("a").collect()
    assert sorted(r["a"] for r in synth) == [r["a"] for r in again]


def test_smote_nc_takes_neighbour_mode(spark):
    rows = [(i, 0, float(i), i % 3) for i in range(30)] + [(100 + i, 1, 50.0 + i, 2) for i in range(5)]
    df = spark.createDataFrame(rows, "rid long, label int, a double, c int")
    out = smote(df, "label", "rid", ["a"], ["c"], k=5, seed=0, n_buckets=2)
    synth = out.where(F.col("origin") == "synthetic").collect()
    assert len(synth) == 25 and all(r["c"] == 2 for r in synth)
