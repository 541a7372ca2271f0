"""Reading the source tables with declared schemas.

Each source is one Parquet dataset ``<base>/<name>.parquet`` (a file or a folder of
files). Reads declare their schema so that a drifting upstream type fails loudly
instead of silently changing a feature's kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _I, _TS, _DT = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                            T.TimestampNTZType(), T.DateType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


V_COLUMNS = [f"V{i}" for i in range(1, 29)]

SCHEMAS: dict[str, T.StructType] = {
    "income_records": _schema(
        ("record_id", _L), ("dt", _DT), ("ingested_at", _TS), ("age", _L), ("workclass", _S),
        ("functional_weight", _L), ("education", _S), ("education_num", _L),
        ("marital_status", _S), ("occupation", _S), ("relationship", _S), ("race", _S),
        ("sex", _S), ("capital_gain", _L), ("capital_loss", _L), ("hours_per_week", _L),
        ("native_country", _S), ("income_bracket", _S)),
    "card_transactions": _schema(
        ("txn_id", _L), ("dt", _DT), ("event_time", _TS), *[(c, _D) for c in V_COLUMNS],
        ("Amount", _D), ("Class", _I)),
    "score_log": _schema(
        ("log_id", _L), ("txn_id", _L), ("model_tag", _S), ("model_version", _S),
        ("scored_at", _TS), ("pred_score", _D)),
    "table_snapshots": _schema(
        ("snapshot_date", _DT), ("project_id", _S), ("dataset_id", _S), ("table_id", _S),
        ("row_count", _L), ("loaded_at", _TS)),
    "series_league": _schema(
        ("src_run_dt", _TS), ("sku", _S), ("tag", _S), ("commit_short_sha", _S), ("model", _S),
        ("train_bq_path", _S), ("val_bq_path", _S), ("prediction_bq_path", _S), ("job_id", _S),
        ("MAPE", _D), ("wMAPE", _D)),
    "movie_catalog": _schema(
        ("movie_id", _S), ("movie_title", _S), ("genres", _S), ("release_year", _I)),
    "movie_ratings": _schema(
        ("user_id", _S), ("movie_id", _S), ("movie_title", _S), ("user_rating", _D),
        ("timestamp", _L), ("date", _DT)),
    "model_league": _schema(
        ("usecase", _S), ("src_run_dt", _TS), ("tag", _S), ("commit_short_sha", _S),
        ("model_path", _S), ("train_bq_path", _S), ("train_job_id", _S), ("pred_bq_path", _S),
        ("pred_job_id", _S), ("pred_bq_paths", T.ArrayType(_S)), ("pred_job_ids", T.ArrayType(_S)),
        ("embedding_dimension", _I)),
    "feature_weights": _schema(("usecase", _S), ("feature", _S), ("weight", _D)),
    "embeddings": _schema(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read source table ``name`` under ``base``, with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))
