"""Daily classification runs (income and fraud) and the registry queries they rely on.

A training run imports the training day, prepares and balances it, checks quality and
drift against the production model's snapshot, retrains only on drift, compares the
challenger with the champion on the same validation rows and adds itself to the
registry. A scoring run scores the run day with the production model, reports drift and
records the prediction in the registry. Every output is written under the run's stamp,
so rerunning a run replaces its own output and changes nothing else.

Both kinds of run take a cleaning ``step`` of the caller's: a function of the imported rows that may
change values and drop rows. Category codes and labels are formed after it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

import driftloop
from driftloop.operators.balance import random_split as split_rows
from driftloop.operators.balance import smote
from driftloop.operators.classify import binary_metrics, champion_challenger
from driftloop.operators.drift import drift_pair, null_check
from driftloop.operators.league import league_champion as champion_rows
from driftloop.operators.league import league_promote as promote_rows
from driftloop.operators.league import league_record_prediction as record_prediction
from driftloop.operators.models import BoostingParams, score, train_boosted_trees
from driftloop.operators.prep import binarize_label, category_dictionary, encode_categories
from driftloop.plans import fraud as fraud_plans
from driftloop.plans.classification import check_pair, drift_pair_of_days
from driftloop.plans.income import clean_records
from driftloop.plans.registry import production_row, record_change, registry, run_home, snapshot_day
from driftloop.plans.usecases import FRAUD, INCOME, ClassificationCase
from driftloop.session import lake_root, ordered_buckets
from driftloop.sources.registry import list_versions, path_exists, write_version
from driftloop.sources.scans import scan_daily_partition, training_day
from driftloop.sources.snapshots import publish_snapshot as publish
from driftloop.sources.snapshots import query_to_dataset as run_import
from driftloop.sources.tables import SCHEMAS, read_table, table_path

USECASES = ("income", "fraud", "movies")
Step = Callable[[DataFrame], DataFrame]
RUN_HOUR = _dt.time(2, 0, 0)
PRED_PATH = "lake.income.pred_20240430020000"
PRED_JOB = "income-pred-20240430020000"


def run_time(run_date: str) -> _dt.datetime:
    return _dt.datetime.combine(_dt.date.fromisoformat(run_date), RUN_HOUR)


def stamp(ts: _dt.datetime) -> str:
    return ts.strftime("%Y%m%d%H%M%S")


def league_champion(spark: SparkSession, base: str) -> DataFrame:
    """The production model of each use case, or a cold start."""
    keys = spark.createDataFrame([(u,) for u in USECASES], "usecase string")
    return champion_rows(registry(spark, base), keys, "usecase")


def new_registry_row(spark: SparkSession, case: ClassificationCase, ts: _dt.datetime, verdict: bool) -> DataFrame:
    s = stamp(ts)
    row = (case.usecase, ts, None, driftloop.__version__, f"models/{case.usecase}/{s}/model",
           f"lake.{case.usecase}.train_{s}", f"{case.usecase}-train-{s}", None, None, [], [], None, verdict)
    schema = T.StructType([*SCHEMAS["model_league"].fields, T.StructField("promote", T.BooleanType())])
    return spark.createDataFrame([row], schema)


def add_training_run(spark: SparkSession, league: DataFrame, case: ClassificationCase, ts: _dt.datetime, wins: bool,
                     home: str) -> DataFrame:
    """Store a run's new registry row; returns the rows of its use case after the run."""
    updated = promote_rows(league, new_registry_row(spark, case, ts, wins)).where(F.col("usecase") == case.usecase)
    record_change(updated.where(F.col("src_run_dt") == F.lit(ts.isoformat(" ")).cast("timestamp_ntz")), home, case.usecase, "train", stamp(ts))
    return updated


def league_promote(spark: SparkSession, base: str) -> DataFrame:
    """The fraud rows after adding the run of 2024-04-30 02:00 with the champion/challenger
    verdict; stored as a registry change of its own."""
    ts = run_time(FRAUD.run_date)
    verdict = fraud_plans.champion_challenger(spark, base).select("promote").first()
    home = f"{run_home(spark, base)}/served"
    updated = add_training_run(spark, registry(spark, base, home, stamp(ts)), FRAUD, ts, bool(verdict and verdict["promote"]), home)
    return updated.select("usecase", "src_run_dt", "tag")


def league_record_prediction(spark: SparkSession, base: str) -> DataFrame:
    """The income rows after recording a prediction run on the production row."""
    league = registry(spark, base)
    updated = record_prediction(league, INCOME.usecase, PRED_PATH, PRED_JOB)
    return updated.where(F.col("usecase") == INCOME.usecase).select(
        "usecase", "src_run_dt", "tag", "pred_bq_path", "pred_job_id", "pred_bq_paths", "pred_job_ids")


def query_to_dataset(spark: SparkSession, base: str) -> DataFrame:
    """The fraud import query of the training day, kept as a run dataset with its text."""
    read_table(spark, base, "card_transactions").createOrReplaceTempView("card_transactions")
    query = "SELECT * FROM card_transactions WHERE dt = :day"
    ts = run_time(FRAUD.run_date)
    return run_import(spark, query, f"{lake_root(spark)}/datasets/fraud_import", stamp(ts),
                      {"day": training_day(FRAUD.run_date)})


def publish_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The prepared income training day published under run 20240430020000."""
    from driftloop.plans.income import select_features

    ts = run_time(INCOME.run_date)
    return publish(spark, select_features(spark, base), f"{lake_root(spark)}/snapshots/income/features",
                   stamp(ts))


# ------------------------------------------------------------------ preparation

def fill_medians(df: DataFrame, columns: list[str], source: DataFrame | None = None) -> DataFrame:
    """Replace missing numeric values by medians fitted on ``source`` (default ``df``)."""
    if not columns:
        return df
    fitted = (source or df).approxQuantile(columns, [0.5], 0.001)
    fills = {c: (q[0] if q else 0.0) for c, q in zip(columns, fitted)}
    return df.withColumns({c: F.coalesce(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")),
                                         F.lit(fills[c])) for c in columns})


def stored_dictionary(spark: SparkSession, root: str, before: str) -> DataFrame | None:
    versions = [v for v in list_versions(spark, root) if v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{root}/version={versions[-1]}").select("column_name", "value", "code")


def prepare(case: ClassificationCase, day: DataFrame, dictionary: DataFrame | None) -> DataFrame:
    """Model features and the 0/1 label: categories encoded, the income label binarised."""
    rows = day
    if case.categorical:
        rows = encode_categories(rows, dictionary, case.categorical)
    if case.positive is not None:
        rows = binarize_label(rows, case.label_col, case.positive)
    else:
        rows = rows.withColumn("label", F.col(case.label_col).cast("int"))
    return rows


def balance(spark: SparkSession, case: ClassificationCase, train: DataFrame) -> DataFrame:
    """Oversample the minority label of the training part (SMOTE-NC with categories)."""
    numeric = [c for c in case.features if c not in case.categorical]
    filled = fill_medians(train, numeric)
    out = smote(filled.withColumn("label", F.col("label").cast("int")), "label", case.id_col, numeric,
                case.categorical, k=5, seed=case.seed, n_buckets=ordered_buckets(spark))
    return out


def params_for(case: ClassificationCase) -> BoostingParams:
    return fraud_plans.FRAUD_BOOSTING if case.usecase == FRAUD.usecase else BoostingParams(seed=case.seed)


def save_model(spark: SparkSession, model: PipelineModel, dictionary: DataFrame | None, path: str) -> None:
    """Store a model with the category codes it was trained on, the model last."""
    if dictionary is not None:
        dictionary.select("column_name", "value", "code").write.mode("overwrite").parquet(f"{path}-categories")
    model.write().overwrite().save(path)


def champion_model(spark: SparkSession, base: str, case: ClassificationCase, prod: dict | None,
                   home: str, step: Step | None = None) -> tuple[PipelineModel, DataFrame | None] | None:
    """The model of a production row and the category codes it was trained on.

    Loaded from where the run that made it keeps its models, else refitted from its recorded training window (every labelled
    day up to its training day) and stored for later runs.
    """
    if prod is None:
        return None
    path = f"{home}/{prod['model_path']}"
    if not (path_exists(spark, path) and (not case.categorical or path_exists(spark, f"{path}-categories"))):
        table = read_table(spark, base, case.table)
        last_day = training_day(prod["src_run_dt"].date())
        rows = table.where(F.col(case.date_col) <= F.lit(last_day)).drop(*case.excluded)
        rows = step(rows) if step else rows
        dictionary = None
        if case.categorical:
            dictionary = category_dictionary(rows, case.categorical).select("column_name", "value", "code")
        prepared = prepare(case, rows, dictionary).where(F.col("label").isNotNull())
        prepared = split_rows(prepared, case.id_col, case.seed, case.train_size).withColumn(
            "is_validation", F.col("split") == "validation")
        model = train_boosted_trees(prepared, case.features, "label", "is_validation", params_for(case))
        save_model(spark, model, dictionary, path)
    return PipelineModel.load(path), spark.read.parquet(f"{path}-categories") if case.categorical else None


def fit_and_save(spark: SparkSession, case: ClassificationCase, balanced: DataFrame, validation: DataFrame,
                 dictionary: DataFrame | None, path: str) -> PipelineModel:
    """Train on balanced rows, stopping by the validation rows, and store the model with its category codes."""
    fit_rows = (balanced.select(*case.features, "label", F.lit(False).alias("is_validation"))
                .unionByName(validation.select(*case.features, "label", F.lit(True).alias("is_validation"))))
    model = train_boosted_trees(fit_rows, case.features, "label", "is_validation", params_for(case))
    save_model(spark, model, dictionary, path)
    return model


def own_codes(case: ClassificationCase, rows: DataFrame, dictionary: DataFrame | None) -> DataFrame | None:
    """A model's category codes, followed by new codes for values it has not seen."""
    if dictionary is None:
        return None
    return category_dictionary(rows, case.categorical, dictionary).select("column_name", "value", "code")


def write_reports(spark: SparkSession, base: str, case: ClassificationCase, day: _dt.date, champion: dict | None,
                  s: str, home: str) -> DataFrame:
    """Drift of ``day`` against the champion's training day and quality checks, under the run's stamp."""
    p, q = drift_pair_of_days(spark, base, case, day, snapshot_day(champion))
    check = check_pair(spark, base, case, p, q)
    root = f"{home}/reports/{case.usecase}"
    check.report().write.mode("overwrite").parquet(f"{root}/drift_report/run_id={s}")
    check.row_counts().write.mode("overwrite").parquet(f"{root}/dq_row_count/run_id={s}")
    null_check(drift_pair(p, q, p.columns), p.columns).write.mode("overwrite").parquet(
        f"{root}/dq_nulls/run_id={s}")
    return spark.read.parquet(f"{root}/drift_report/run_id={s}")


# ------------------------------------------------------------------ jobs

def classification_train_job(spark: SparkSession, base: str, case: ClassificationCase,
                             run_date: str | None = None, home: str | None = None,
                             step: Step | None = None) -> DataFrame:
    """Train on drift, compare with the champion, update the registry.

    The run sees the registry and models that older runs left under ``home``.
    """
    run_date, home = run_date or case.run_date, home or run_home(spark, base)
    ts = run_time(run_date)
    s = stamp(ts)
    schema = SCHEMAS[case.table]
    table = spark.read.schema(schema).parquet(table_path(base, case.table))
    day = scan_daily_partition(table, training_day(run_date), case.excluded, case.date_col)
    day = step(day) if step else day
    if case.usecase == FRAUD.usecase:
        day = day.where(F.col("Class").isNotNull())

    dictionary = None
    if case.categorical:
        root = f"{home}/dictionaries/{case.usecase}"
        stored = stored_dictionary(spark, root, s)
        dictionary = category_dictionary(day, case.categorical, stored)
        write_version(spark, dictionary, root, s)
        dictionary = dictionary.select("column_name", "value", "code")
    prepared = split_rows(prepare(case, day, dictionary), case.id_col, case.seed, case.train_size).persist(StorageLevel.MEMORY_AND_DISK)
    train = prepared.where(F.col("split") == "train")
    validation = prepared.where(F.col("split") == "validation")
    snap = f"{home}/snapshots/{case.usecase}"
    train = publish(spark, train, f"{snap}/train", s)
    validation = publish(spark, validation, f"{snap}/validation", s)
    prepared.unpersist()
    balanced = publish(spark, balance(spark, case, train), f"{snap}/balanced", s)

    league = registry(spark, base, home, s)
    prod = production_row(league, case.usecase)
    report = write_reports(spark, base, case, training_day(run_date), prod, s, home)
    verdict = report.select("retrain").first()
    if not (verdict and verdict["retrain"]):
        return league.where(F.col("usecase") == case.usecase).select(
            "usecase", "src_run_dt", "tag", "model_path", "train_bq_path")

    model = fit_and_save(spark, case, balanced, validation, dictionary, f"{home}/models/{case.usecase}/{s}/model")
    champion = champion_model(spark, base, case, prod, home, step)
    scored = score(model, validation, case.features).select(F.lit("challenger").alias("role"), "pred_score",
                                                             "label")
    if champion is not None:
        champion, codes = champion
        same_rows = split_rows(prepare(case, day, own_codes(case, day, codes)), case.id_col, case.seed, case.train_size)
        scored = scored.unionByName(score(champion, same_rows.where(F.col("split") == "validation"), case.features).select(
            F.lit("champion").alias("role"), "pred_score", "label"))
    root = f"{home}/scores/{case.usecase}/run_id={s}"
    scored.write.mode("overwrite").parquet(root)
    scored = spark.read.parquet(root)
    verdict = champion_challenger(binary_metrics(scored, ["role"]), "role", strict=True).select("promote").first()
    updated = add_training_run(spark, league, case, ts, bool(verdict and verdict["promote"]), home)
    return updated.select(
        "usecase", "src_run_dt", "tag", "model_path", "train_bq_path")


def classification_predict_job(spark: SparkSession, base: str, case: ClassificationCase,
                               run_date: str | None = None, home: str | None = None,
                               step: Step | None = None) -> DataFrame:
    """Score the run day with the production model; drift is reported, never gating."""
    run_date, home = run_date or case.run_date, home or run_home(spark, base)
    ts = run_time(run_date)
    s = stamp(ts)
    table = spark.read.schema(SCHEMAS[case.table]).parquet(table_path(base, case.table))
    day = scan_daily_partition(table, _dt.date.fromisoformat(run_date), case.excluded, case.date_col)
    day = step(day) if step else day
    league = registry(spark, base, home, s)
    prod = production_row(league, case.usecase)
    champion = champion_model(spark, base, case, prod, home, step)
    if champion is None:
        raise ValueError(f"no production model for {case.usecase}")
    model, codes = champion
    rows = encode_categories(day, own_codes(case, day, codes), case.categorical) if case.categorical else day
    write_reports(spark, base, case, _dt.date.fromisoformat(run_date), prod, s, home)
    scored = score(model, rows, case.features).select(case.id_col, case.date_col, "pred_score")
    published = publish(spark, scored, f"{home}/predictions/{case.usecase}", s)
    pred_path = f"lake.{case.usecase}.pred_{s}"
    marked = record_prediction(league, case.usecase, pred_path, f"{case.usecase}-pred-{s}")
    record_change(marked.where(F.col("tag") == "production"), home, case.usecase, "predict", s)
    return published.select(case.id_col, case.date_col, "pred_score")


def income_backfill_job(spark: SparkSession, base: str, first: str = "2024-04-24", last: str = INCOME.run_date) -> DataFrame:
    """Replay the daily income training run over a range of dates: what each run decided.

    Every run starts from the registry and models that the runs before it left. They lie in a
    place of their own, so a replay neither sees nor changes what the daily runs stored.
    """
    home = f"{run_home(spark, base)}/replays/{first}"
    day, rows = _dt.date.fromisoformat(first), []
    while day <= _dt.date.fromisoformat(last):
        s = stamp(run_time(day.isoformat()))
        before = production_row(registry(spark, base, home, s), INCOME.usecase)
        after = production_row(classification_train_job(spark, base, INCOME, day.isoformat(), home), INCOME.usecase)
        report = spark.read.parquet(f"{home}/reports/{INCOME.usecase}/drift_report/run_id={s}").select("retrain").first()
        champions = [row and row["src_run_dt"] for row in (before, after)]
        rows.append((day, champions[0], bool(report and report["retrain"]), champions[0] != champions[1], champions[1]))
        day += _dt.timedelta(days=1)
    return spark.createDataFrame(rows, "run_date date, champion_before timestamp_ntz, retrain boolean, promoted boolean, "
                                       "champion_after timestamp_ntz")


def income_own_step_job(spark: SparkSession, base: str, step: Step = clean_records, run_date: str = INCOME.run_date) -> DataFrame:
    """Train the income classifier and score the next day's records, both cleaned by the caller's ``step``.

    Trains whether or not the data drifted and leaves the registry alone, to try out a step before the daily
    runs take it. The model is stored with its category codes, and scoring reads both from there. A scored
    record without a bracket has no label.
    """
    s, home = stamp(run_time(run_date)), f"{run_home(spark, base)}/own-step"
    table = read_table(spark, base, INCOME.table)
    train_day, day = (step(scan_daily_partition(table, date, INCOME.excluded, INCOME.date_col))
                      for date in (training_day(run_date), _dt.date.fromisoformat(run_date)))
    dictionary = category_dictionary(train_day, INCOME.categorical)
    write_version(spark, dictionary, f"{home}/dictionaries", s)
    dictionary = spark.read.parquet(f"{home}/dictionaries/version={s}").select("column_name", "value", "code")
    prepared = publish(spark, split_rows(prepare(INCOME, train_day, dictionary), INCOME.id_col, INCOME.seed, INCOME.train_size),
                       f"{home}/prepared", s)
    balanced = publish(spark, balance(spark, INCOME, prepared.where(F.col("split") == "train")), f"{home}/balanced", s)
    path = f"{home}/models/{s}"
    fit_and_save(spark, INCOME, balanced, prepared.where(F.col("split") == "validation"), dictionary, path)

    model, codes = PipelineModel.load(path), spark.read.parquet(f"{path}-categories")
    rows = prepare(INCOME, day, own_codes(INCOME, day, codes))
    label = F.when(F.col(INCOME.label_col).isNotNull(), F.col("label")).cast("int").alias("label")
    return score(model, rows, INCOME.features).select(INCOME.id_col, label, "pred_score")


def income_train_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily income training run; returns the income registry rows after the run."""
    return classification_train_job(spark, base, INCOME)


def fraud_train_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily fraud training run; returns the fraud registry rows after the run."""
    return classification_train_job(spark, base, FRAUD)


def income_predict_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily income scoring run."""
    return classification_predict_job(spark, base, INCOME)


def fraud_predict_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily fraud scoring run."""
    return classification_predict_job(spark, base, FRAUD)


def drift_monitor_job(spark: SparkSession, base: str, run_date: str = INCOME.run_date) -> DataFrame:
    """Daily income drift monitoring: the drift report of the day, stamped by run date,
    with the quality checks beside it. Only reports."""
    return write_reports(spark, base, INCOME, training_day(run_date), production_row(registry(spark, base), INCOME.usecase),
                         run_date.replace("-", ""), run_home(spark, base))
