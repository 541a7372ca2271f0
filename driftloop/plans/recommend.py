"""Movie recommendation: imports, the retrain gate, vocabularies, retrieval and re-ranking.

Ratings before the split time train; later ratings with a title test. Popularity and
per-title mean ratings are the stand-in retriever and ranker that learned models must
beat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftloop.operators.classify import champion_challenger as compare
from driftloop.operators.drift import DriftCheck, DriftSpec, normalize_importance
from driftloop.operators.prep import standardize as zscore
from driftloop.operators.recommend import approx_top_n_by_dot, dense_index, hit_rates, popularity, top_n_by_dot
from driftloop.plans.registry import production_row, registry, run_home
from driftloop.plans.usecases import MOVIES
from driftloop.session import ordered_buckets
from driftloop.sources.scans import active_users as distinct_users
from driftloop.sources.scans import catalog_titles, scan_interactions as scan_range
from driftloop.sources.tables import read_table

STANDARDIZE_START = "2024-06-01"


def ratings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "movie_ratings")


def train_part(spark: SparkSession, base: str) -> DataFrame:
    """Ratings before the split time."""
    return ratings(spark, base).where(F.col("timestamp") < F.lit(MOVIES.split_ts))


def test_part(spark: SparkSession, base: str) -> DataFrame:
    """Ratings from the split time on that carry a title."""
    return ratings(spark, base).where((F.col("timestamp") >= F.lit(MOVIES.split_ts)) &
                                      F.col("movie_title").isNotNull())


def scan_interactions(spark: SparkSession, base: str) -> DataFrame:
    """Ratings of the import range (the run date by default); the catalog titles are imported beside them."""
    catalog(spark, base).write.mode("overwrite").parquet(f"{run_home(spark, base)}/imports/movies/catalog/day={MOVIES.run_date}")
    return scan_range(ratings(spark, base), MOVIES.run_date)


def catalog(spark: SparkSession, base: str) -> DataFrame:
    return catalog_titles(read_table(spark, base, "movie_catalog"))


def active_users(spark: SparkSession, base: str) -> DataFrame:
    """Distinct users who rated in the import range."""
    return distinct_users(scan_interactions(spark, base))


def standardize(spark: SparkSession, base: str) -> DataFrame:
    """Rating timestamps z-scored over the imported rating window."""
    window = scan_range(ratings(spark, base), STANDARDIZE_START, MOVIES.run_date,
                        columns=("user_id", "movie_id", "timestamp"))
    return zscore(window, ["timestamp"], suffix="_z")


def id_vocabulary(spark: SparkSession, base: str, train: DataFrame | None = None) -> DataFrame:
    """Dense indices 1..n for catalog titles and training users; 0 is the unknown slot."""
    train = train if train is not None else train_part(spark, base)
    buckets = ordered_buckets(spark)
    items = dense_index(catalog(spark, base), "movie_title", 1, buckets).select(
        F.lit("item").alias("kind"), F.col("movie_title").alias("id"), "idx")
    users = dense_index(train.select("user_id"), "user_id", 1, buckets).select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), "idx")
    return items.unionByName(users)


def _accuracy_by_k(spark: SparkSession, base: str, train: DataFrame) -> DataFrame:
    ranks = popularity(train, catalog(spark, base), max(MOVIES.ks))
    return hit_rates(test_part(spark, base).select("movie_title"), ranks, MOVIES.ks)


def retrieval_topk_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Top-k hit rate of the popularity retriever on the test ratings."""
    return _accuracy_by_k(spark, base, train_part(spark, base))


def retrieval_promotion(spark: SparkSession, base: str) -> DataFrame:
    """Champion (popularity over all training) against challenger (recent popularity);
    the challenger is promoted when it is at least as accurate at every k."""
    train = train_part(spark, base)
    champ = _accuracy_by_k(spark, base, train).select("k", F.col("accuracy").alias("champion"))
    recent = train.where(F.col("timestamp") >= F.lit(MOVIES.challenger_ts))
    chall = _accuracy_by_k(spark, base, recent).select("k", F.col("accuracy").alias("challenger"))
    both = champ.join(chall, on="k", how="full_outer")
    long = both.select(F.col("k").cast("string").alias("metric"),
                       F.explode(F.array(
                           F.struct(F.lit("champion").alias("role"), F.col("champion").alias("value")),
                           F.struct(F.lit("challenger").alias("role"), F.col("challenger").alias("value")))
                       ).alias("_c")).select("metric", "_c.role", "_c.value", F.lit(0).alias("n_rows"))
    verdict = compare(long, "role", strict=False)
    return (both.join(verdict.select(F.col("metric").cast("int").alias("k"), "better", "promote"), on="k")
            .select(F.col("k").cast("int").alias("k"), "champion", "challenger",
                    F.col("better").alias("not_worse"), "promote",
                    F.when(F.col("promote"), F.lit("challenger")).otherwise(F.lit("champion")).alias("chosen")))


def candidates_long(spark: SparkSession, base: str) -> DataFrame:
    """Top five titles of the popularity retriever for every active user, one row per slot."""
    top = popularity(train_part(spark, base), catalog(spark, base), MOVIES.top_n).collect()
    slots = F.explode(F.array(*[F.struct(F.lit(f"product_{r['rank']}").alias("variable"),
                                         F.lit(r["rank"]).alias("slot"),
                                         F.lit(r["movie_title"]).alias("movie_title")) for r in top]))
    users = active_users(spark, base)
    return users.select("user_id", slots.alias("_c")).select("user_id", "_c.variable",
                                                              F.col("_c.slot").cast("int").alias("slot"),
                                                              "_c.movie_title")


def _rated(df: DataFrame) -> DataFrame:
    return df.where(F.col("user_rating").isNotNull())


def ranker_rmse(spark: SparkSession, base: str) -> DataFrame:
    """RMSE of the per-movie mean rating (global mean as fallback) on the test ratings."""
    train = _rated(train_part(spark, base))
    test = _rated(test_part(spark, base))
    means = train.groupBy("movie_id").agg(F.avg("user_rating").alias("_m"))
    glob = train.agg(F.avg("user_rating").alias("g")).first()["g"]
    pred = F.coalesce(F.col("_m"), F.lit(glob).cast("double"))
    scored = test.join(means, on="movie_id", how="left").select((F.col("user_rating") - pred).alias("_e"))
    return scored.agg(F.count(F.lit(1)).cast("long").alias("n_test"),
                      F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"))


def rank_candidates(candidates: DataFrame, scores: DataFrame, title_col: str = "movie_title") -> DataFrame:
    """Order each user's candidates by ``r_score`` descending, ties by title."""
    order = Window.partitionBy("user_id").orderBy(F.col("r_score").desc(), F.col(title_col).asc())
    return (candidates.join(scores, on=title_col, how="left")
            .select("user_id", title_col, F.col("r_score").cast("float").alias("r_score"))
            .withColumn("rank", F.row_number().over(order).cast("int")))


def rerank(spark: SparkSession, base: str) -> DataFrame:
    """Candidates scored by the per-title mean training rating and ordered per user."""
    train = _rated(train_part(spark, base))
    glob = train.agg(F.avg("user_rating").alias("g")).first()["g"]
    cands = candidates_long(spark, base).select("user_id", "movie_title")
    means = train.groupBy("movie_title").agg(F.avg("user_rating").alias("_m"))
    scores = (cands.select("movie_title").distinct().join(means, on="movie_title", how="left")
              .select("movie_title", F.coalesce("_m", F.lit(glob).cast("double")).alias("r_score")))
    return rank_candidates(cands, scores)


def _set_check(spark: SparkSession, base: str, p: DataFrame, q: DataFrame, column: str) -> DriftCheck:
    spec = DriftSpec(features=[column], thresholds=MOVIES.thresholds,
                     category_threshold=MOVIES.category_threshold)
    importance = spark.createDataFrame([(column, None, 1.0)], "feature string, weight double, importance double")
    return DriftCheck(p, q, spec, importance, MOVIES.delta)


def drift_gate_multi(spark: SparkSession, base: str) -> DataFrame:
    """Retrain unless both the active-user set and the catalog pass their drift checks."""
    return drift_gate(spark, base, production_row(registry(spark, base), MOVIES.usecase))


def drift_gate(spark: SparkSession, base: str, prod: dict | None) -> DataFrame:
    """The drift checks of users and catalog against the run behind a production row."""
    r = ratings(spark, base)
    p_users = r.where(F.col("date") == F.lit(MOVIES.run_date).cast("date")).select("user_id").distinct()
    if prod is None:
        q_users = p_users.where(F.lit(False))
    else:
        q_users = r.where(F.col("date") == F.lit(prod["src_run_dt"].date())).select("user_id").distinct()
    titles = catalog(spark, base).where(F.col("movie_title").isNotNull()).distinct()
    rows = []
    for name, check in (("users", _set_check(spark, base, p_users, q_users, "user_id")),
                        ("catalog", _set_check(spark, base, titles, titles, "movie_title"))):
        score = check.scores().select("drift_score").first()
        decision = check.decision().first()
        rows.append((name, score["drift_score"] if score else None, not decision["retrain"]))
    retrain = not all(passed for _, _, passed in rows)
    return spark.createDataFrame([(n, s, p, retrain) for n, s, p in rows],
                                 "check string, drift_score double, passed boolean, retrain boolean")


def embedding_vectors(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "embeddings").select(F.col("vec_id").alias("id"),
                                                        F.col("embedding").alias("vec"))


def top_n_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Exact five best other vectors per vector by dot product."""
    vecs = embedding_vectors(spark, base)
    found = top_n_by_dot(vecs, vecs, MOVIES.top_n, exclude_same_id=True)
    return found.select(F.col("qid").alias("vec_id"), "rank", F.col("cid").alias("cand_id"), "score")


def top_n_candidates_approx(spark: SparkSession, base: str) -> DataFrame:
    """Five best other vectors per vector from an inverted-file index (exact scores)."""
    vecs = embedding_vectors(spark, base)
    found = approx_top_n_by_dot(vecs, vecs, MOVIES.top_n, exclude_same_id=True)
    return found.select(F.col("qid").alias("vec_id"), "rank", F.col("cid").alias("cand_id"), "score")


def movie_weights(spark: SparkSession, base: str, features: list[str]) -> DataFrame:
    return normalize_importance(spark, read_table(spark, base, "feature_weights"), MOVIES.usecase, features)


# Reference SQL (DuckDB) for the stand-in retriever and ranker, compared in tests.
POPULARITY_ACCURACY_SQL = """
WITH train AS (SELECT * FROM movie_ratings WHERE "timestamp" < 1717200000),
test AS (SELECT * FROM movie_ratings WHERE "timestamp" >= 1717200000 AND movie_title IS NOT NULL),
cat AS (SELECT DISTINCT movie_title FROM movie_catalog WHERE movie_title IS NOT NULL),
pop AS (
  SELECT cat.movie_title, row_number() OVER (ORDER BY count(train.movie_title) DESC, cat.movie_title) AS rnk
  FROM cat LEFT JOIN train USING (movie_title) GROUP BY cat.movie_title),
ks AS (SELECT UNNEST([1, 5, 10, 50, 100]) AS k)
SELECT k, (SELECT count(*) FROM test) AS n_test,
  (SELECT count(*) FROM test JOIN pop USING (movie_title) WHERE rnk <= k) / nullif((SELECT count(*) FROM test), 0)
    AS accuracy
FROM ks
"""

MOVIE_MEAN_RMSE_SQL = """
WITH train AS (SELECT * FROM movie_ratings WHERE "timestamp" < 1717200000 AND user_rating IS NOT NULL),
test AS (SELECT * FROM movie_ratings
         WHERE "timestamp" >= 1717200000 AND movie_title IS NOT NULL AND user_rating IS NOT NULL),
means AS (SELECT movie_id, avg(user_rating) AS m FROM train GROUP BY movie_id)
SELECT count(*) AS n_test,
  sqrt(avg(power(user_rating - coalesce(m, (SELECT avg(user_rating) FROM train)), 2))) AS rmse
FROM test LEFT JOIN means USING (movie_id)
"""

ACTIVE_USERS_SQL = "SELECT DISTINCT user_id FROM movie_ratings WHERE date = DATE '2024-06-30'"
