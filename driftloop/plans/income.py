"""Income classification: imports, preparation, splitting and balancing of the training day."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloop.operators.balance import class_counts, random_split as split_rows, undersample as undersample_rows
from driftloop.operators.prep import binarize_label as add_label
from driftloop.operators.prep import category_dictionary as build_dictionary
from driftloop.operators.prep import encode_categories as encode
from driftloop.operators.prep import infer_column_kinds as column_kinds
from driftloop.operators.prep import select_features as pick_features
from driftloop.plans.classification import previous_day
from driftloop.plans.usecases import INCOME
from driftloop.session import ordered_buckets
from driftloop.sources.scans import scan_daily_partition as scan_day
from driftloop.sources.scans import training_day
from driftloop.sources.tables import read_table

DICTIONARY_FIRST_DAY = "2024-03-15"


def income_day(spark: SparkSession, base: str, day=None) -> DataFrame:
    records = read_table(spark, base, INCOME.table)
    return scan_day(records, day or training_day(INCOME.run_date), INCOME.excluded, INCOME.date_col)


def scan_daily_partition(spark: SparkSession, base: str) -> DataFrame:
    """The income training day: the run date minus one day, without the excluded columns."""
    return income_day(spark, base)


def previous_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The training day behind the production income model; no rows on cold start."""
    day = previous_day(spark, base, INCOME.usecase)
    if day is None:
        return income_day(spark, base).where(F.lit(False))
    return income_day(spark, base, day)


def select_features(spark: SparkSession, base: str) -> DataFrame:
    """Row id, the ten model features and the target of the training day."""
    return pick_features(income_day(spark, base), INCOME.id_col, INCOME.features, INCOME.label_col)


def infer_column_kinds(spark: SparkSession, base: str) -> DataFrame:
    """Categorical or numerical kind of each prepared income column."""
    return column_kinds(select_features(spark, base), INCOME.features, INCOME.category_threshold)


def binarize_label(spark: SparkSession, base: str) -> DataFrame:
    """The income bracket as a 0/1 label."""
    day = income_day(spark, base)
    return add_label(day, INCOME.label_col, INCOME.positive).select(INCOME.id_col, INCOME.label_col, "label")


def income_dictionary(spark: SparkSession, base: str, first_day: str = DICTIONARY_FIRST_DAY,
                      second_day=None) -> DataFrame:
    """Codes from a first run on ``first_day``, extended by a second run on the training day."""
    first = build_dictionary(income_day(spark, base, first_day), INCOME.categorical)
    stored = first.select("column_name", "value", "code").persist(StorageLevel.MEMORY_AND_DISK)
    return build_dictionary(income_day(spark, base, second_day), INCOME.categorical, stored).persist(
        StorageLevel.MEMORY_AND_DISK)


def category_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Stable category codes after two runs; older codes never change."""
    return income_dictionary(spark, base)


def encode_categories(spark: SparkSession, base: str) -> DataFrame:
    """The training day's text features replaced by their dictionary codes."""
    dictionary = income_dictionary(spark, base)
    day = income_day(spark, base).select(INCOME.id_col, *INCOME.categorical)
    return encode(day, dictionary, INCOME.categorical).select(INCOME.id_col, *INCOME.categorical)


def labelled_day(spark: SparkSession, base: str) -> DataFrame:
    return add_label(income_day(spark, base), INCOME.label_col, INCOME.positive)


def random_split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded 80/20 train/validation split of the training day."""
    return split_rows(income_day(spark, base), INCOME.id_col, INCOME.seed, INCOME.train_size).select(
        INCOME.id_col, "split")


def undersample(spark: SparkSession, base: str) -> DataFrame:
    """Each label cut to the minority count, without replacement."""
    return undersample_rows(labelled_day(spark, base), "label", INCOME.id_col, INCOME.seed,
                            ordered_buckets(spark))


def class_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Rows per label before balancing and after over- and undersampling.

    Oversampling grows the minority to the majority count and undersampling cuts the
    majority to the minority count, so both follow from the raw counts.
    """
    raw = class_counts(labelled_day(spark, base), "label").select(
        F.lit("raw").alias("stage"), F.col("label").cast("int").alias("label"), "n_rows")
    bounds = raw.agg(F.max("n_rows").alias("hi"), F.min("n_rows").alias("lo"), F.count(F.lit(1)).alias("k"))
    row = bounds.first()
    spark_rows = []
    if row and row["k"]:
        for lab in (0, 1):
            spark_rows.append(("oversampled", lab, row["hi"]))
            spark_rows.append(("undersampled", lab, row["lo"]))
    labels_present = {r["label"] for r in raw.select("label").collect()}
    spark_rows = [r for r in spark_rows if r[1] in labels_present]
    balanced = spark.createDataFrame(spark_rows, "stage string, label int, n_rows bigint")
    return raw.unionByName(balanced)


def clean_records(rows: DataFrame) -> DataFrame:
    """A cleaning step for income records: spaces and the final '.' of the bracket go, '?' is
    missing, and one row is kept per record."""
    texts = [name for name, kind in rows.dtypes if kind == "string"]
    trimmed = rows.withColumns({c: F.nullif(F.trim(c), F.lit("?")) for c in texts})
    bracket = F.regexp_replace(INCOME.label_col, r"\.\z", "")
    return trimmed.withColumn(INCOME.label_col, bracket).dropDuplicates([INCOME.id_col])


def tidy_records(rows: DataFrame) -> DataFrame:
    """The records with a bracket after ``clean_records``."""
    return clean_records(rows).where(F.col(INCOME.label_col).isNotNull())


def prepare_with_user_step(spark: SparkSession, base: str,
                           step: Callable[[DataFrame], DataFrame] = tidy_records) -> DataFrame:
    """The training day's features after the caller's cleaning ``step``, with the 0/1 label formed last."""
    labelled = add_label(step(select_features(spark, base)), INCOME.label_col, INCOME.positive)
    return labelled.select(INCOME.id_col, *INCOME.features, "label")


def prepared_day(spark: SparkSession, base: str, day=None, dictionary: DataFrame | None = None) -> DataFrame:
    """A day (default the training day) encoded with the two-run dictionary, labelled and split."""
    dictionary = income_dictionary(spark, base, second_day=day) if dictionary is None else dictionary
    encoded = encode(income_day(spark, base, day), dictionary, INCOME.categorical)
    labelled = add_label(encoded, INCOME.label_col, INCOME.positive)
    return split_rows(labelled, INCOME.id_col, INCOME.seed, INCOME.train_size).persist(
        StorageLevel.MEMORY_AND_DISK)


def smote_nc(spark: SparkSession, base: str) -> DataFrame:
    """The training part of the day with the minority label grown by SMOTE-NC."""
    from driftloop.plans.classification_jobs import balance

    train = prepared_day(spark, base).where(F.col("split") == "train")
    return balance(spark, INCOME, train).select(INCOME.id_col, "origin", "label", *INCOME.features)


def fit_classifier(spark: SparkSession, base: str, day=None):
    """The income classifier of a day (default the training day): fitted on the SMOTE-NC balanced
    training part, stopping with patience on the validation part. Returns the model, the
    validation rows, the validation AUC of each round and the best round."""
    from driftloop.operators.models import BoostingParams, boost_with_patience
    from driftloop.plans.classification_jobs import balance

    prepared = prepared_day(spark, base, day)
    validation = prepared.where(F.col("split") == "validation")
    balanced = balance(spark, INCOME, prepared.where(F.col("split") == "train"))
    fit_rows = (balanced.select(*INCOME.features, "label", F.lit(False).alias("is_validation"))
                .unionByName(validation.select(*INCOME.features, "label", F.lit(True).alias("is_validation"))))
    model, scores, best = boost_with_patience(fit_rows, INCOME.features, "label", "is_validation",
                                              BoostingParams(seed=INCOME.seed))
    return model, validation, scores, best


def training_rounds(spark: SparkSession, base: str) -> DataFrame:
    """Validation AUC after every boosting round of the income classifier, and which round was kept."""
    _, _, scores, best = fit_classifier(spark, base)
    return spark.createDataFrame([(i, auc, i == best) for i, auc in enumerate(scores, 1)],
                                 "round int, val_auc double, is_best boolean")


def income_evaluation_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of the income champion and of a new model on the same validation rows, and whether
    the new model wins. The champion is refitted on its own day and keeps its own category codes.
    Both score tables are kept under the run's stamp."""
    from driftloop.operators.classify import binary_metrics, champion_challenger
    from driftloop.operators.models import score
    from driftloop.plans.classification_jobs import own_codes, run_time, stamp
    from driftloop.plans.registry import run_home

    model, validation, _, _ = fit_classifier(spark, base)
    sides = {"challenger": score(model, validation, INCOME.features)}
    before = previous_day(spark, base, INCOME.usecase)
    if before is not None:
        champion = fit_classifier(spark, base, before)[0]
        codes = own_codes(INCOME, income_day(spark, base), income_dictionary(spark, base, second_day=before))
        same_rows = prepared_day(spark, base, dictionary=codes).where(F.col("split") == "validation")
        sides["champion"] = score(champion, same_rows, INCOME.features)
    root = f"{run_home(spark, base)}/evaluation/{INCOME.usecase}/run_id={stamp(run_time(INCOME.run_date))}"
    for role in ("champion", "challenger"):
        rows = sides.get(role, sides["challenger"].where(F.lit(False)))
        rows.select(INCOME.id_col, "label", "pred_score").write.mode("overwrite").parquet(f"{root}/role={role}")
    scored = spark.read.schema(f"{INCOME.id_col} bigint, label int, pred_score double, role string").parquet(root)
    verdict = champion_challenger(binary_metrics(scored, ["role"]), "role").select("promote").first()
    return scored.select("role", INCOME.id_col, "label", "pred_score", F.lit(bool(verdict and verdict["promote"])).alias("promote"))


def train_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Boosted trees trained on the balanced training part; validation metrics."""
    from driftloop.operators.classify import binary_metrics
    from driftloop.operators.models import score

    model, validation, _, _ = fit_classifier(spark, base)
    scored = score(model, validation, INCOME.features)
    return binary_metrics(scored, []).select("metric", "value", F.col("n_rows").cast("long").alias("n_rows"))


def shap_values(spark: SparkSession, base: str) -> DataFrame:
    """Per-row, per-feature contributions of the income classifier on the validation rows,
    with each feature's mean absolute contribution."""
    import uuid

    from driftloop.operators.shap import shap_values as contributions
    from driftloop.session import lake_root

    model, validation, _, _ = fit_classifier(spark, base)
    path = f"{lake_root(spark)}/models/income/explained/{uuid.uuid4().hex}"
    model.write().overwrite().save(path)
    return contributions(spark, model, path, validation, INCOME.features, INCOME.id_col)
