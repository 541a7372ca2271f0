"""Registry updates and top-N retrieval."""

import datetime as dt
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from driftloop.operators import recommend
from driftloop.operators.league import apply_series_runs, league_promote, league_record_prediction, league_retention
from driftloop.operators.recommend import approx_top_n_by_dot, top_n_by_dot

SCHEMA = "usecase string, src_run_dt timestamp_ntz, tag string, pred_bq_path string, pred_job_id string, " \
         "pred_bq_paths array<string>, pred_job_ids array<string>"


def _league(spark, tags):
    rows = [("u", dt.datetime(2024, 1, i + 1), t, None, None, [], []) for i, t in enumerate(tags)]
    return spark.createDataFrame(rows, SCHEMA)


def _new(spark, verdict):
    return spark.createDataFrame([("u", dt.datetime(2024, 2, 1), None, None, None, [], [], verdict)],
                                 SCHEMA + ", promote boolean")


def test_promote_winner_loser_and_cold_start(spark):
    league = _league(spark, ["archived", "production"])
    won = {r["src_run_dt"].month: r["tag"] for r in league_promote(league, _new(spark, True)).collect()}
    assert list(won.values()).count("production") == 1 and won[2] == "production"
    lost = league_promote(league, _new(spark, False)).collect()
    assert [r["tag"] for r in lost if r["src_run_dt"].month == 2] == ["archived"]
    assert sum(r["tag"] == "production" for r in lost) == 1
    cold = league_promote(_league(spark, ["archived"]), _new(spark, False)).collect()
    assert [r["tag"] for r in cold if r["src_run_dt"].month == 2] == ["production"]
    twice = league_promote(league_promote(league, _new(spark, True)), _new(spark, True)).collect()
    assert len(twice) == 3


def test_record_prediction_is_idempotent(spark):
    league = _league(spark, ["archived", "production"])
    once = league_record_prediction(league, "u", "p1", "j1")
    twice = league_record_prediction(once, "u", "p1", "j1")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    prod = [r for r in twice.collect() if r["tag"] == "production"][0]
    assert prod["pred_bq_paths"] == ["p1"] and prod["pred_bq_path"] == "p1"


def test_retention_keeps_newest(spark):
    rows = [(dt.datetime(2024, 1, i + 1), "s", "archived", "m") for i in range(8)]
    league = spark.createDataFrame(rows, "src_run_dt timestamp_ntz, sku string, tag string, model string")
    kept = sorted(r["src_run_dt"].day for r in league_retention(league, 7).collect())
    assert kept == list(range(2, 9))


def test_upsert_series_touches_only_board_keys(spark):
    league = spark.createDataFrame([(dt.datetime(2024, 1, 1), "a", "production", "m1"),
                                    (dt.datetime(2024, 1, 1), "b", "production", "m1")],
                                   "src_run_dt timestamp_ntz, sku string, tag string, model string")
    new = spark.createDataFrame([(dt.datetime(2024, 2, 1), "a", "m2", "forecast")], "src_run_dt timestamp_ntz, sku string, model string, kind string")
    got = {(r["sku"], r["src_run_dt"].month): r["tag"] for r in apply_series_runs(league, new).collect()}
    assert got == {("a", 1): "archived", ("a", 2): "production", ("b", 1): "production"}


@pytest.mark.parametrize("clusters", [None, 7])
def test_top_n_matches_numpy(spark, clusters):
    rnd = np.random.default_rng(0)
    vecs = rnd.normal(size=(120, 8)).round(1)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "id bigint, vec array<double>")
    got = {}
    for r in top_n_by_dot(df, df, 3, exclude_same_id=True, n_clusters=clusters).collect():
        got.setdefault(r["qid"], []).append((r["rank"], r["cid"]))
    scores = vecs @ vecs.T
    for q in range(len(vecs)):
        order = sorted((c for c in range(len(vecs)) if c != q), key=lambda c: (-scores[q, c], c))[:3]
        assert [c for _, c in sorted(got[q])] == order


def test_one_large_cluster_spreads_over_cells(spark, monkeypatch):
    monkeypatch.setattr(recommend, "BLOCK_ROWS", 4)
    monkeypatch.setattr(recommend, "CELL_BLOCKS", 2)
    rnd = np.random.default_rng(2)

    def rows(n):
        return spark.createDataFrame([(i, rnd.normal(size=3).tolist(), 0) for i in range(n)], "id bigint, vec array<double>, cluster int")

    most = []
    for n in (60, 240):
        cells = {}
        for r in recommend._block_pairs(rows(50), rows(n)).collect():
            cells.setdefault((r["_across"], r["_down"]), []).extend((q, i) for q in r["qids"] for i in r["ids"])
        pairs = [pair for cell in cells.values() for pair in cell]
        assert sorted(pairs) == [(q, i) for q in range(50) for i in range(n)]
        most.append(max(map(len, cells.values())))
    assert most[1] < 2 * most[0]


def test_top_n_is_exact_when_all_items_are_alike(spark, monkeypatch):
    monkeypatch.setattr(recommend, "BLOCK_ROWS", 8)
    monkeypatch.setattr(recommend, "CELL_BLOCKS", 2)
    vecs = 5 + np.random.default_rng(3).normal(size=(150, 4)).round(2) / 100
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "id bigint, vec array<double>")
    got = {(r["qid"], r["rank"]): r["score"] for r in top_n_by_dot(df, df, 4).collect()}
    best = -np.sort(-(vecs @ vecs.T), axis=1)[:, :4]
    assert len(got) == 600
    assert all(abs(got[q, k + 1] - best[q, k]) < 1e-9 for q in range(150) for k in range(4))


def test_visits_leave_in_small_tables(monkeypatch):
    monkeypatch.setattr(recommend, "VISITS_TOGETHER", 10)
    rnd = np.random.default_rng(4)
    shared = SimpleNamespace(value=(np.arange(9), rnd.normal(size=(9, 3)), np.ones(9)))
    rows = pd.DataFrame({"id": range(20), "vec": list(rnd.normal(size=(20, 3))), "least": np.nan})
    tables = list(recommend._visits(shared, False, 9)(iter([rows])))
    assert max(map(len, tables)) <= 10
    assert len(pd.concat(tables)[["id", "cluster"]].drop_duplicates()) == 20 * 8


def test_approx_top_n_recall(spark):
    rnd = np.random.default_rng(1)
    vecs = rnd.normal(size=(200, 16))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "id bigint, vec array<double>")
    exact = {(r["qid"], r["cid"]) for r in top_n_by_dot(df, df, 5, True).collect()}
    approx = {(r["qid"], r["cid"]) for r in approx_top_n_by_dot(df, df, 5, True).collect()}
    assert len(exact & approx) / len(exact) >= 0.9


def test_search_task_keeps_the_best_of_all_its_blocks():
    rnd = np.random.default_rng(5)
    queries, items = rnd.normal(size=(6, 3)), rnd.normal(size=(200, 3)).round(1)
    rows = [{"qids": list(range(6)), "qvecs": queries.ravel().tolist(), "least": [-np.inf] * 6,
             "ids": list(range(at, at + 20)), "vecs": items[at:at + 20].ravel().tolist()} for at in range(0, 200, 20)]
    found = pa.Table.from_batches(recommend._best_per_query(4, False)(iter(pa.Table.from_pylist(rows).to_batches(3)))).to_pandas()
    assert len(found) == 6 * 4
    for q, of_query in found.groupby("qid"):
        scores = items @ queries[q]
        assert list(of_query["cid"]) == sorted(range(200), key=lambda i: (-scores[i], i))[:4]
