"""Two-stage recommendation: vocabularies, retrieval by dot product, accuracy, re-ranking.

Top-N retrieval is a blocked matrix product: blocks of queries are joined with the blocks of
the item clusters they visit, and each pair of blocks is scored with NumPy and keeps a local
top N. Items stay on the executors, and no pair of ids is ever materialised as a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftloop.operators.ordered import add_value_buckets, ordered_prefix
from driftloop.session import cut_lineage

BLOCK_ROWS = 512
CELL_BLOCKS = 64
FIT_ROWS = 100_000
# Queries are sent to every cluster they visit, so their copies must not grow with the items.
MOST_CLUSTERS = 32
VISITS_TOGETHER = 20_000


def dense_index(ids: DataFrame, id_col: str, start: int = 1, n_buckets: int = 64) -> DataFrame:
    """Number the distinct ids ``start..start+n-1`` without gaps, without a global window.

    Ids are ordered by a hash (ties by the id itself) and ranked with the exact bucketed
    running counts, so the work spreads over all tasks whatever the number of ids.
    """
    distinct = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    hashed = distinct.withColumn("_h", F.xxhash64(F.col(id_col)).cast("double"))
    bucketed = add_value_buckets(hashed, ["_h"], n_buckets, suffix="_b")
    keyed = bucketed.select(F.struct("_h", id_col).alias("_order"), F.lit(1).alias("_one"),
                            F.col("_h_b").alias("_bucket"))
    ranked = ordered_prefix(keyed, [], "_order", ["_one"], bucket="_bucket")
    return ranked.select(F.col("_order").getField(id_col).alias(id_col),
                         (F.col("rank") + F.lit(start)).cast("long").alias("idx"))


def popularity(train: DataFrame, titles: DataFrame, k: int, title_col: str = "movie_title") -> DataFrame:
    """The ``k`` catalog titles carried by the most training rows, ties by title; ``(title, rank)``.

    A distributed top-k (per-partition top-k, then a merge); the limit is the feature.
    """
    counts = train.groupBy(title_col).agg(F.count(F.lit(1)).alias("_n"))
    catalog = titles.select(title_col).where(F.col(title_col).isNotNull()).distinct()
    scored = catalog.join(counts, on=title_col, how="left").select(
        title_col, F.coalesce("_n", F.lit(0)).alias("_n"))
    top = scored.orderBy(F.col("_n").desc(), F.col(title_col).asc()).limit(k).collect()
    spark = train.sparkSession
    return spark.createDataFrame([(r[title_col], i + 1) for i, r in enumerate(top)],
                                 f"{title_col} string, rank int")


def hit_rates(test: DataFrame, ranks: DataFrame, ks: tuple[int, ...], by: list[str] | None = None,
              title_col: str = "movie_title") -> DataFrame:
    """Share of test rows whose title ranks within the first k, for every k.

    ``ranks`` holds ``(by..., title, rank)``: one list for everyone when ``by`` is empty,
    else one list per key (for example per user).
    """
    by = by or []
    joined = test.join(ranks, on=[*by, title_col], how="left")
    agg = joined.agg(F.count(F.lit(1)).alias("n_test"),
                     *[F.count_if(F.col("rank") <= k).alias(f"h{k}") for k in ks])
    cells = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"h{k}").alias("hits")) for k in ks]))
    long = agg.select("n_test", cells.alias("_c")).select(F.col("_c.k").cast("int").alias("k"), "n_test",
                                                          "_c.hits")
    return long.select("k", F.col("n_test").cast("long").alias("n_test"),
                       F.when(F.col("n_test") > 0, F.col("hits") / F.col("n_test")).alias("accuracy"))


class _Best:
    """The best ``n`` items of each query in a block, over the blocks of items seen so far."""

    def __init__(self, qids: np.ndarray, vecs: np.ndarray, least: np.ndarray, n: int):
        self.qids, self.vecs, self.n = qids, vecs.reshape(len(qids), -1).astype(np.float64), n
        self.least = least.copy()
        self.found, self.waiting = [], 0

    def meet(self, ids: np.ndarray, vecs: np.ndarray, exclude_same: bool) -> None:
        scores = self.vecs @ vecs.reshape(len(ids), -1).astype(np.float64).T
        scores[~np.isfinite(scores)] = -np.inf
        if exclude_same:
            scores[self.qids[:, None] == ids[None, :]] = -np.inf
        if not self.found and self.n < len(ids):
            self.least = np.maximum(self.least, np.partition(scores, -self.n, axis=1)[:, -self.n])
        q, i = np.nonzero((scores >= self.least[:, None]) & (scores > -np.inf))
        self.found.append((q, ids[i], scores[q, i]))
        self.waiting += len(q)
        if self.waiting > self.n * len(self.qids):
            self.reduce()

    def reduce(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        q, ids, scores = map(np.concatenate, zip(*self.found))
        order = np.lexsort((ids, -scores, q))
        place = np.arange(len(q)) - np.searchsorted(q[order], q[order])
        last = order[place == self.n - 1]
        self.least[q[last]] = scores[last]
        order = order[place < self.n]
        self.found, self.waiting = [(q[order], ids[order], scores[order])], 0
        return self.found[0]


def _best_per_query(n: int, exclude_same: bool):
    """A mapInArrow body: blocks of queries against blocks of items, the best ``n`` per query.

    A task meets a block of queries with many blocks of items. It keeps the best of all of them, so that
    what leaves it doesn't grow with the items.
    """
    together = CELL_BLOCKS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[bytes, _Best] = {}

        def leave() -> Iterator[pa.RecordBatch]:
            for block in kept.values():
                q, ids, scores = block.reduce()
                yield pa.RecordBatch.from_arrays([pa.array(block.qids[q]), pa.array(ids), pa.array(scores)], ["qid", "cid", "score"])
            kept.clear()

        for batch in batches:
            blocks = [batch.column(name) for name in ("qids", "qvecs", "least", "ids", "vecs")]
            for row in range(batch.num_rows):
                qids, qvecs, least, ids, vecs = (np.asarray(block[row].values) for block in blocks)
                key = qids.tobytes() + qvecs.tobytes()
                if key not in kept:
                    if len(kept) == together:
                        yield from leave()
                    kept[key] = _Best(qids, qvecs, least, n)
                kept[key].meet(ids, vecs, exclude_same)
        yield from leave()

    return run


def _block_pairs(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Every block of queries beside every block of items in its cluster.

    Blocks hold about ``BLOCK_ROWS`` vectors. The pairs of a cluster form a grid, which is cut
    into cells of ``CELL_BLOCKS`` blocks a side. The cell is the join key, so a cluster spreads
    over more tasks the larger it is, and no task gets more than a few cells. Other columns of the
    queries travel along as lists.
    """
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))

    # One row per cluster; their centres are held by every task as well.
    grid = F.broadcast(blocks(queries, "_across").join(blocks(items, "_down"), "cluster"))

    def dealt(rows: DataFrame, own: str, other: str, ids: str, vecs: str, *more: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id", "vec"), F.col(own)).alias("_block")
        packed = (rows.join(grid, "cluster").groupBy("cluster", other, block)
                  .agg(F.collect_list("id").alias(ids), F.flatten(F.collect_list("vec")).alias(vecs), *[F.collect_list(c).alias(c) for c in more]))
        cells = F.sequence(F.lit(0), F.ceil(F.col(other) / CELL_BLOCKS).cast("int") - 1)
        return packed.select("cluster", F.floor(F.col("_block") / CELL_BLOCKS).cast("int").alias(own),
                             F.explode(cells).alias(other), ids, vecs, *more)

    more = [c for c in queries.columns if c not in ("id", "vec", "cluster")]
    return dealt(queries, "_across", "_down", "qids", "qvecs", *more).join(
        dealt(items, "_down", "_across", "ids", "vecs"), ["cluster", "_across", "_down"])


def _visits(shared, first: bool, most: int):
    """A mapInPandas body: the clusters that a query visits.

    The ``first`` visit goes to the cluster of the highest bound. The others are those, up to
    ``most``, whose bound reaches the query's n-th score so far (``least``). They leave in tables of
    at most ``VISITS_TOGETHER`` rows, however many clusters there are.
    """
    together = VISITS_TOGETHER

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, centres, radii = shared.value
        for rows in batches:
            if rows.empty:
                continue
            q = np.stack(rows["vec"].to_numpy()).astype(np.float64)
            bound = q @ centres.T + np.linalg.norm(q, axis=1)[:, None] * radii
            order = np.argsort(-bound, axis=1, kind="stable")
            if first:
                yield rows[["id", "vec"]].assign(least=-np.inf, cluster=numbers[order[:, 0]])
                continue
            slack = 1e-9 * (1 + np.abs(bound))
            rows = rows.fillna({"least": -np.inf})
            open_ = bound + slack >= rows["least"].to_numpy()[:, None]
            place = np.argsort(order, axis=1)
            at, cluster = np.nonzero(open_ & (place > 0) & (place < most))
            for some in range(0, len(at), together):
                yield rows[["id", "vec", "least"]].iloc[at[some:some + together]].assign(cluster=numbers[cluster[some:some + together]])

    return run


def _clustered(items: DataFrame, k: int, seed: int) -> DataFrame:
    """Items with the nearest of ``k`` centres, which are fitted on at most about ``FIT_ROWS`` of them."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    if k == 1:
        return items.withColumn("cluster", F.lit(0))
    featured = items.withColumn("features", array_to_vector("vec"))
    sample = featured.sample(min(1.0, FIT_ROWS / max(1, items.count())), seed)
    return KMeans(k=k, seed=seed, predictionCol="cluster").fit(sample).transform(featured).drop("features")


def top_n_by_dot(queries: DataFrame, items: DataFrame, n: int, exclude_same_id: bool = False,
                 n_clusters: int | None = None, max_probe_share: float = 1.0, seed: int = 0) -> DataFrame:
    """Exact top ``n`` items per query by dot product in double precision.

    ``queries`` and ``items`` are ``(id bigint, vec array<float|double>)``; rows without a
    vector neither ask nor answer. Returns ``(qid, rank, cid, score)``, rank 1 for the highest
    score, ties by the smaller item id.

    Items lie in clusters, and queries meet them in a join of blocks. Every query first
    searches the cluster of the highest bound ``q . centre + |q| * radius``, then only those
    whose bound reaches its n-th score. Just the centres (by default about the square root of
    the number of item blocks, at most ``MOST_CLUSTERS``) are held by every task. ``max_probe_share`` under 1 limits the
    share of clusters visited, trading recall for speed.
    """
    spark = queries.sparkSession
    # Vectors travel as they are, floats in half the space of doubles, and are widened for the product.
    kinds = ["array<float>" if side.schema["vec"].dataType.simpleString() == "array<float>" else "array<double>" for side in (queries, items)]
    queries, items = (side.where(F.col("vec").isNotNull()).select(F.col("id").cast("bigint").alias("id"), F.col("vec").cast(kind).alias("vec"))
                      for side, kind in zip((queries, items), kinds))
    if n_clusters is None:
        n_clusters = min(MOST_CLUSTERS, max(1, math.isqrt(items.count() // BLOCK_ROWS)))
    items = cut_lineage(_clustered(items, n_clusters, seed), "top-n-items")
    place = F.posexplode("vec").alias("pos", "x")
    centres = (items.select("cluster", place).groupBy("cluster", "pos").agg(F.avg("x").alias("x"))
               .groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("pos", "x")))["x"].alias("centre")))
    apart = F.aggregate(F.zip_with("vec", "centre", lambda x, c: (x - c) * (x - c)), F.lit(0.0), lambda total, d: total + d)
    found = items.join(centres, "cluster").groupBy("cluster").agg(F.first("centre").alias("centre"), F.sqrt(F.max(apart)).alias("radius")).collect()
    if not found:
        return spark.createDataFrame([], "qid bigint, rank int, cid bigint, score double")
    shared = spark.sparkContext.broadcast((np.array([r["cluster"] for r in found]), np.array([r["centre"] for r in found]),
                                           np.array([r["radius"] for r in found])))
    order = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("cid").asc())

    def search(visits: DataFrame) -> DataFrame:
        pairs = _block_pairs(visits, items).select("qids", "qvecs", "least", "ids", "vecs")
        return pairs.mapInArrow(_best_per_query(n, exclude_same_id), "qid bigint, cid bigint, score double")

    def best(scored: DataFrame) -> DataFrame:
        return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    routed = f"id bigint, vec {kinds[0]}, least double, cluster int"
    near = best(search(queries.mapInPandas(_visits(shared, True, 1), routed)))
    if len(found) > 1:
        # One row per query takes a third of the space of one per item.
        near = cut_lineage(near.groupBy("qid").agg(F.collect_list("cid").alias("cid"), F.collect_list("score").alias("score")), "top-n-near")
        least = near.where(F.size("cid") == n).select(F.col("qid").alias("id"), F.array_min("score").alias("least"))
        most = max(1, math.ceil(max_probe_share * len(found)))
        others = queries.join(least, "id", "left").mapInPandas(_visits(shared, False, most), routed)
        near = near.select("qid", F.explode(F.arrays_zip("cid", "score")).alias("_found")).select("qid", "_found.*")
        near = best(near.unionByName(search(others)))
    return near.select("qid", F.col("rank").cast("int").alias("rank"), "cid", "score")


def approx_top_n_by_dot(queries: DataFrame, items: DataFrame, n: int, exclude_same_id: bool = False,
                        max_probe_share: float = 0.75, seed: int = 0) -> DataFrame:
    """Top ``n`` by dot product as a nearest-neighbour index returns them: scores are exact, but each
    query visits at most ``max_probe_share`` of about ``sqrt(items) / 2`` clusters (``MOST_CLUSTERS`` at
    most), the most promising first."""
    clusters = min(MOST_CLUSTERS, max(1, math.isqrt(items.count()) // 2))
    return top_n_by_dot(queries, items, n, exclude_same_id, clusters, max_probe_share, seed)
