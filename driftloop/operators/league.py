"""The model league: a registry whose ``tag`` is 'production' or 'archived'.

All updates are keyed: ``key`` is the use case (one model per project) or the series,
so one plan updates every model at once. Updates return the new registry as a
DataFrame, which the caller stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRODUCTION = "production"
ARCHIVED = "archived"


def league_champion(league: DataFrame, keys: DataFrame, key: str = "usecase",
                    fields: tuple[str, ...] = ("src_run_dt", "model_path", "train_bq_path")) -> DataFrame:
    """The production row of each key (latest ``src_run_dt`` if several); a key with none is a
    cold start and gets nulls."""
    prod = (league.where(F.col("tag") == PRODUCTION)
            .groupBy(key).agg(F.max_by(F.struct(*fields), F.col("src_run_dt")).alias("_p")))
    joined = keys.select(key).join(prod, on=key, how="left")
    return joined.select(key, F.col("_p").isNull().alias("cold_start"),
                         *[F.col(f"_p.{f}").alias(f) for f in fields])


def league_promote(league: DataFrame, new_rows: DataFrame, key: str = "usecase",
                   verdict: str = "promote") -> DataFrame:
    """Add one run per key. A winner becomes the only production row of its key and every
    older row is archived; a loser is archived and older tags stay, unless the key had no
    production row (cold start), when it becomes production.

    ``new_rows`` has the league's columns (``tag`` may be missing) plus a boolean
    ``verdict`` column. A row already stored for the same (key, src_run_dt) is replaced,
    so recording a run twice gives the same registry.
    """
    cols = league.columns
    old = league.join(new_rows.select(key, "src_run_dt"), on=[key, "src_run_dt"], how="left_anti")
    had_prod = old.groupBy(key).agg(F.max((F.col("tag") == PRODUCTION).cast("int")).alias("_had"))
    new = (new_rows.join(had_prod, on=key, how="left")
           .withColumn("tag", F.when(F.col(verdict) | (F.coalesce(F.col("_had"), F.lit(0)) == 0),
                                     F.lit(PRODUCTION)).otherwise(F.lit(ARCHIVED))))
    winners = new.where(F.col(verdict)).select(key).distinct()
    archived = (old.join(winners.withColumn("_wins", F.lit(True)), on=key, how="left")
                .withColumn("tag", F.when(F.col("_wins"), F.lit(ARCHIVED)).otherwise(F.col("tag"))))
    return archived.select(*cols).unionByName(new.select(*cols))


def apply_changes(league: DataFrame, changes: DataFrame, key: str = "usecase") -> DataFrame:
    """The registry after the stored changes of many runs, in one plan however many there are.

    ``changes`` has the league's columns, ``kind`` and ``run``. Kind 'predict' adds prediction
    paths and jobs to the row it names. Any other kind is a training run's new row, tagged
    with its outcome: the latest winner becomes the only production row of its key.
    """
    cols = league.columns
    at = [key, "src_run_dt"]
    trained = (changes.where("kind <> 'predict'").groupBy(*at)
               .agg(F.max_by(F.struct(*[c for c in cols if c not in at]), F.struct("run", "kind")).alias("_new"))
               .select(*at, "_new.*").select(*cols))
    winner = trained.where(F.col("tag") == PRODUCTION).groupBy(key).agg(F.max("src_run_dt").alias("_winner"))
    predicted = changes.where("kind = 'predict'").groupBy(*at).agg(
        F.max_by(F.struct("pred_bq_path", "pred_job_id"), "run").alias("_last"),
        F.collect_set("pred_bq_path").alias("_paths"), F.collect_set("pred_job_id").alias("_jobs"))
    rows = (league.join(trained.select(*at), at, "left_anti").unionByName(trained)
            .join(winner, key, "left").join(predicted, at, "left"))

    def history(old: str, new: str):
        none = F.array().cast("array<string>")
        merged = F.array_sort(F.array_distinct(F.concat(F.coalesce(old, none), new)))
        return F.when(F.col(new).isNull(), F.col(old)).otherwise(merged).alias(old)

    changed = {
        "tag": F.when(F.col("_winner").isNull(), F.col("tag")).when(F.col("src_run_dt") == F.col("_winner"), PRODUCTION)
                .otherwise(ARCHIVED).alias("tag"),
        "pred_bq_path": F.coalesce("_last.pred_bq_path", "pred_bq_path").alias("pred_bq_path"),
        "pred_job_id": F.coalesce("_last.pred_job_id", "pred_job_id").alias("pred_job_id"),
        "pred_bq_paths": history("pred_bq_paths", "_paths"), "pred_job_ids": history("pred_job_ids", "_jobs")}
    return rows.select(*[changed.get(c, F.col(c)) for c in cols])


def league_record_prediction(league: DataFrame, key_value: str, pred_path: str, job_id: str,
                             key: str = "usecase") -> DataFrame:
    """Set the latest prediction path and job on the production row of ``key_value`` and add
    them to its sorted, de-duplicated histories. Idempotent."""
    on_prod = (F.col(key) == F.lit(key_value)) & (F.col("tag") == PRODUCTION)

    def history(col: str, value: str):
        merged = F.array_sort(F.array_distinct(F.concat(
            F.coalesce(F.col(col), F.array().cast("array<string>")), F.array(F.lit(value)))))
        return F.when(on_prod, merged).otherwise(F.col(col))

    return league.select(*[
        F.when(on_prod, F.lit(pred_path)).otherwise(F.col(c)).alias(c) if c == "pred_bq_path" else
        F.when(on_prod, F.lit(job_id)).otherwise(F.col(c)).alias(c) if c == "pred_job_id" else
        history(c, pred_path).alias(c) if c == "pred_bq_paths" else
        history(c, job_id).alias(c) if c == "pred_job_ids" else F.col(c)
        for c in league.columns])


def apply_series_runs(league: DataFrame, runs: DataFrame, key: str = "sku") -> DataFrame:
    """The registry after stored runs, in one plan however many there are.

    ``runs`` holds new rows with ``key``, ``src_run_dt``, some of the league's other columns, and
    ``kind``. The newest run of a key is its only production row, its other rows are archived;
    rows of other keys keep every value. A row stored for the same key and run time is replaced;
    of several kinds of run at one time, the last in alphabetical order counts.
    """
    at, known = [key, "src_run_dt"], set(runs.columns)
    new = runs.select(*at, "kind", *[F.col(c) if c in known else F.lit(None).cast(league.schema[c].dataType).alias(c)
                                     for c in league.columns if c not in at])
    new = new.groupBy(*at).agg(F.max_by(F.struct(*[c for c in league.columns if c not in at]), "kind").alias("_new")).select(*at, "_new.*")
    latest = new.groupBy(key).agg(F.max("src_run_dt").alias("_latest"))
    rows = league.join(new.select(*at), at, "left_anti").unionByName(new).join(latest, key, "left")
    tag = F.when(F.col("_latest").isNull(), F.col("tag")).when(F.col("src_run_dt") == F.col("_latest"), PRODUCTION).otherwise(ARCHIVED)
    return rows.select(*[tag.alias(c) if c == "tag" else F.col(c) for c in league.columns])


def league_retention(league: DataFrame, cutoff: int = 7, key: str = "sku") -> DataFrame:
    """Keep the newest ``cutoff`` runs of each key, ordered by run time."""
    newest = Window.partitionBy(key).orderBy(F.col("src_run_dt").desc())
    return (league.withColumn("_n", F.row_number().over(newest))
            .where(F.col("_n") <= cutoff).drop("_n"))
