"""Feature preparation: selection, kinds, labels, category dictionaries, scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftloop.functions.columns import binarize


def select_features(df: DataFrame, id_col: str, features: list[str], target: str) -> DataFrame:
    """Keep the row id, the model features and the target, in that order."""
    return df.select(id_col, *features, target)


def infer_column_kinds(df: DataFrame, columns: list[str], threshold: int) -> DataFrame:
    """Categorical when a column has at most ``threshold`` distinct non-null values (compared
    as text), else numerical, whatever its type. One unpivot and one aggregation for all
    columns."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).cast("string").alias("value")) for c in columns]))
    long = df.select(cells.alias("_c")).select("_c.*").where(F.col("value").isNotNull())
    counts = long.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(counts, on="column_name", how="left").select(
        "column_name", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))
    return out.withColumn("kind", F.when(F.col("n_distinct") <= threshold, F.lit("categorical"))
                          .otherwise(F.lit("numerical")))


def binarize_label(df: DataFrame, label_col: str, positive: str, out: str = "label") -> DataFrame:
    """0/1 label: 1 when the trimmed text equals ``positive`` exactly."""
    return df.withColumn(out, binarize(label_col, positive))


def _distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).cast("string").alias("value")) for c in columns]))
    return df.select(cells.alias("_c")).select("_c.*").distinct()


def category_dictionary(df: DataFrame, columns: list[str], stored: DataFrame | None = None) -> DataFrame:
    """Stable integer codes per (column, value); null is a value of its own.

    New values get the next codes after the stored ones, in ascending binary text order
    with null last; stored codes never change. Returns the whole dictionary
    ``(column_name, value, code, first_run)`` where ``first_run`` marks codes that were
    already stored. Category columns are low-cardinality by definition, so numbering
    the new values of one column in one window is bounded.
    """
    seen = _distinct_values(df, columns)
    if stored is None:
        spark = df.sparkSession
        stored = spark.createDataFrame([], "column_name string, value string, code int")
    stored = stored.select("column_name", "value", F.col("code").cast("int"))
    fresh = seen.join(stored, on=[seen.column_name == stored.column_name,
                                  seen.value.eqNullSafe(stored.value)], how="left_anti")
    sizes = stored.groupBy("column_name").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy("column_name").orderBy(F.col("value").asc_nulls_last())
    added = (fresh.join(sizes, on="column_name", how="left")
             .select("column_name", "value",
                     (F.coalesce("_n", F.lit(0)) + F.row_number().over(order) - 1).cast("int").alias("code"),
                     F.lit(False).alias("first_run")))
    return stored.withColumn("first_run", F.lit(True)).unionByName(added)


def encode_categories(df: DataFrame, dictionary: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each category column by its code (null values take the code of null).

    One null-safe equi-join per column against that column's slice of the dictionary;
    the slices are small, so the planner (or AQE at run time) broadcasts them and the
    joins run in one stage without shuffling the data.
    """
    out = df
    for c in columns:
        entries = (dictionary.where(F.col("column_name") == c)
                   .select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}")))
        out = (out.join(entries, on=out[c].cast("string").eqNullSafe(entries[f"_v_{c}"]), how="left")
               .drop(c, f"_v_{c}").withColumnRenamed(f"_code_{c}", c))
    return out


def standardize(df: DataFrame, columns: list[str], suffix: str = "_z") -> DataFrame:
    """Z-score with the population deviation; a constant column gives 0.

    The fitted parameters (a mean and a deviation per column) come from one global
    aggregate and are applied as literals, as a fitted scaler would.
    """
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)]
                   ).first()
    scaled = []
    for i, c in enumerate(columns):
        mean, dev = stats[f"m{i}"], stats[f"s{i}"]
        if mean is None or dev is None or dev == 0:
            scaled.append(F.lit(0.0).alias(c + suffix))
        else:
            scaled.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(dev)).alias(c + suffix))
    return df.select(*df.columns, *scaled)
