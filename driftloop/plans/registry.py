"""The model registry as a run finds it, and what each run adds to it.

A run never rewrites the registry. It stores its own change under its use case, kind and
run stamp, so runs of the same time keep each other's changes and a rerun replaces only its
own. A later run reads the given ``model_league`` table with all older changes applied.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftloop.operators.league import apply_changes, apply_series_runs, league_champion, league_retention
from driftloop.plans.usecases import SERIES
from driftloop.session import lake_root
from driftloop.sources.registry import path_exists
from driftloop.sources.scans import training_day
from driftloop.sources.tables import SCHEMAS, read_table, table_path

LEAGUE = SCHEMAS["model_league"]
CHANGES = T.StructType([*LEAGUE.fields, T.StructField("kind", T.StringType()), T.StructField("run", T.StringType())])


def run_home(spark: SparkSession, base: str) -> str:
    """Where runs over the tables under ``base`` keep models, snapshots and registry changes."""
    return f"{lake_root(spark)}/{hashlib.md5(base.rstrip('/').encode()).hexdigest()[:10]}"


def registry(spark: SparkSession, base: str, home: str | None = None, before: str | None = None) -> DataFrame:
    """The given registry; with ``home``, after the changes stored there by runs older than ``before``."""
    given = table_path(base, "model_league")
    league = read_table(spark, base, "model_league") if path_exists(spark, given) else spark.createDataFrame([], LEAGUE)
    if home is None or not path_exists(spark, f"{home}/registry"):
        return league
    changes = spark.read.schema(CHANGES).parquet(f"{home}/registry")
    return apply_changes(league, changes.where(F.col("run") < F.lit(before)) if before else changes)


def record_change(rows: DataFrame, home: str, usecase: str, kind: str, run: str) -> None:
    """Store the registry rows that a run adds (``kind`` 'train') or marks ('predict')."""
    (rows.where(F.col("usecase") == usecase).select(*[c for c in LEAGUE.names if c != "usecase"])
     .coalesce(1).write.mode("overwrite").parquet(f"{home}/registry/usecase={usecase}/kind={kind}/run={run}"))


def record_series_runs(rows: DataFrame, home: str, kind: str, run: str) -> DataFrame:
    """Store the registry rows that a forecasting run adds, and return them with their ``kind``."""
    path = f"{home}/series_runs/kind={kind}/run={run}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).withColumn("kind", F.lit(kind))


def series_registry(spark: SparkSession, base: str, home: str, before: str) -> DataFrame:
    """The given series registry after the runs older than ``before`` that are stored under ``home``.

    Each series keeps its newest rows once a run is stored.
    """
    league = read_table(spark, base, "series_league")
    if not path_exists(spark, f"{home}/series_runs"):
        return league
    fields = [f for f in league.schema.fields if f.name != "tag"]
    schema = T.StructType([*fields, T.StructField("kind", T.StringType()), T.StructField("run", T.StringType())])
    runs = spark.read.schema(schema).parquet(f"{home}/series_runs").where(F.col("run") < before)
    return league if runs.isEmpty() else league_retention(apply_series_runs(league, runs.drop("run")), SERIES.tracking_cutoff)


def production_row(league: DataFrame, usecase: str) -> dict | None:
    """The production row of a use case, or None on cold start."""
    keys = league.sparkSession.createDataFrame([(usecase,)], "usecase string")
    fields = tuple(c for c in ("src_run_dt", "model_path", "train_bq_path", "embedding_dimension") if c in league.columns)
    row = league_champion(league, keys, "usecase", fields).first()
    return None if row is None or row["cold_start"] else row.asDict()


def snapshot_day(champion: dict | None) -> _dt.date | None:
    """The training day behind a production row: its run date minus one day."""
    return None if champion is None else training_day(champion["src_run_dt"].date())
