"""Daily series: cleaning, regular grids, gap filling, splits, scaling and error measures.

Every operator works on a long table ``(sku, ts, value)`` for all series at once. Windows
are partitioned by series and a series holds at most one row per day of a bounded
window, so no task ever holds more than one series' calendar. Backward-looking gap
fills use running frames in both directions (linear time), never frames that end at
``unboundedFollowing``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftloop.functions.columns import series_key


def _days(n: int) -> Column:
    return F.make_dt_interval(F.lit(n))


def normalize_series(snapshots: DataFrame, start: _dt.date | None, end: _dt.date | None,
                     parts: tuple[str, str, str] = ("project_id", "dataset_id", "table_id"),
                     date_col: str = "snapshot_date", value_col: str = "row_count",
                     extra: tuple[str, ...] = ("loaded_at",)) -> DataFrame:
    """Series form: text key (dot-joined, null if a part is null), midnight timestamp and a
    double value. Rows with a null or empty key are dropped."""
    rows = snapshots
    if start is not None and end is not None:
        rows = rows.where(F.col(date_col).between(F.lit(start), F.lit(end)))
    key = series_key(*parts)
    return (rows.select(key.alias("sku"), F.col(date_col).cast("timestamp_ntz").alias("ts"),
                        F.col(value_col).cast("double").alias(value_col), *extra)
            .where(F.col("sku").isNotNull() & (F.col("sku") != "")))


def series_keys(series: DataFrame) -> DataFrame:
    """Distinct keys with their row counts; the number of keys repeated on every row."""
    per = series.groupBy("sku").agg(F.count(F.lit(1)).alias("n_rows"))
    n_keys = per.count()
    return per.withColumn("n_keys", F.lit(n_keys).cast("long"))


def dedupe_series(series: DataFrame, value_col: str = "row_count", order_col: str = "loaded_at") -> DataFrame:
    """One value per (sku, ts): the row loaded last wins, ties by the larger value; rows with a
    null value are dropped first. An aggregate, so copies combine before the shuffle."""
    return (series.where(F.col(value_col).isNotNull())
            .groupBy("sku", "ts")
            .agg(F.max_by(F.col(value_col), F.struct(order_col, value_col)).alias("value")))


GRID_DAYS = {"day": "true", "week": "dayofweek(ts) = 1", "month": "day(ts) = 1"}


def regularize_series(series: DataFrame, end: _dt.date, step: str = "day") -> DataFrame:
    """A grid per series from its first observed day to ``end``; grid days without a value are null.

    The grid holds every day, the Sundays ('week') or the first days of months ('month'); values
    of other days are ignored.
    """
    end_ts = F.lit(f"{end.isoformat()} 00:00:00").cast("timestamp_ntz")  # text: no time zone involved
    first = series.groupBy("sku").agg(F.min("ts").alias("_first"))
    grid = first.select("sku", F.explode(F.sequence(F.col("_first"), end_ts, _days(1))).alias("ts")).where(GRID_DAYS[step])
    return grid.join(series.select("sku", "ts", "value"), on=["sku", "ts"], how="left")


def _day_gap(a: Column, b: Column) -> Column:
    return F.datediff(F.to_date(a), F.to_date(b)).cast("double")


def interpolate_series(series: DataFrame) -> DataFrame:
    """Linear interpolation in time between known days; after the last known day the last
    value is kept; before the first known day the first value is used."""
    fwd = Window.partitionBy("sku").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bwd = Window.partitionBy("sku").orderBy(F.col("ts").desc()).rowsBetween(Window.unboundedPreceding,
                                                                              Window.currentRow)
    known_ts = F.when(F.col("value").isNotNull(), F.col("ts"))
    marked = series.select(
        "sku", "ts", "value",
        F.last(known_ts, ignorenulls=True).over(fwd).alias("_a"),
        F.last(F.col("value"), ignorenulls=True).over(fwd).alias("_va"),
        F.last(known_ts, ignorenulls=True).over(bwd).alias("_b"),
        F.last(F.col("value"), ignorenulls=True).over(bwd).alias("_vb"))
    between = F.col("_va") + (F.col("_vb") - F.col("_va")) * _day_gap(F.col("ts"), F.col("_a")) / \
        _day_gap(F.col("_b"), F.col("_a"))
    filled = (F.when(F.col("value").isNotNull(), F.col("value"))
              .when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), between)
              .otherwise(F.coalesce(F.col("_va"), F.col("_vb"))))
    return marked.select("sku", "ts", filled.alias("value"))


def temporal_split(series: DataFrame, train_size: float = 0.8) -> DataFrame:
    """The first ``floor(train_size * n)`` points of each series train, the rest validate."""
    by_key = Window.partitionBy("sku")
    ordered = by_key.orderBy("ts")
    n = F.count(F.lit(1)).over(by_key)
    rn = F.row_number().over(ordered)
    return series.select(
        "*", F.when(rn <= F.floor(F.lit(train_size) * n), F.lit("train")).otherwise(F.lit("validation"))
        .alias("split"), n.cast("long").alias("n"))


def scale_series(series: DataFrame) -> DataFrame:
    """Min-max scaling per series; ``lo + scaled * (hi - lo)`` inverts it (0 when flat)."""
    by_key = Window.partitionBy("sku")
    lo = F.min("value").over(by_key)
    hi = F.max("value").over(by_key)
    with_bounds = series.select("*", lo.alias("lo"), hi.alias("hi"))
    scaled = F.when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise(
        (F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return with_bounds.select("sku", "ts", "value", scaled.alias("scaled"), "lo", "hi")


def extend_horizon(series: DataFrame, horizon_days: int) -> DataFrame:
    """Append ``horizon_days`` future days after each series' last day, value null."""
    last = series.groupBy("sku").agg(F.max("ts").alias("_last"))
    future = last.select("sku", F.explode(F.sequence(F.col("_last") + _days(1),
                                                     F.col("_last") + _days(horizon_days),
                                                     _days(1))).alias("ts"))
    return (series.select("sku", "ts", "value", F.lit(False).alias("is_future"))
            .unionByName(future.select("sku", "ts", F.lit(None).cast("double").alias("value"),
                                       F.lit(True).alias("is_future"))))


def naive_forecasts(split: DataFrame, models: tuple[str, ...] = ("naive_last", "naive_mean")) -> DataFrame:
    """Stand-in forecasts of every validation point: the last train value ('naive_last') or
    the train mean ('naive_mean'). Rows: (sku, model, ts, actual, forecast)."""
    train = split.where(F.col("split") == "train").groupBy("sku").agg(
        F.max_by("value", "ts").alias("naive_last"), F.avg("value").alias("naive_mean"))
    val = split.where(F.col("split") == "validation").select("sku", "ts", F.col("value").alias("actual"))
    joined = val.join(train, on="sku", how="left")
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("forecast")) for m in models]))
    return joined.select("sku", "ts", "actual", cells.alias("_c")).select("sku", "_c.model", "ts", "actual",
                                                                            "_c.forecast")


def error_measures(forecasts: DataFrame, group: list[str], denominator: str = "forecast") -> DataFrame:
    """MAPE and wMAPE in percent, rounded to 2 places.

    ``MAPE = 100 * avg(|a - f| / d)`` with ``d`` the forecast (default) or the actual;
    null when a point is missing a forecast or any denominator is 0 or below.
    ``wMAPE = 100 * sum(|a| * |a - f|) / sum(a^2)`` (actual-weighted), null when the sum of
    squares is 0 or there is no point.
    """
    den = F.col(denominator)
    bad = F.col("forecast").isNull() | (den <= 0)
    agg = forecasts.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(bad).alias("_bad"),
        F.avg(F.abs(F.col("actual") - F.col("forecast")) / F.when(den > 0, den)).alias("_mape"),
        F.sum(F.abs(F.col("actual")) * F.abs(F.col("actual") - F.col("forecast"))).alias("_wnum"),
        F.sum(F.col("actual") * F.col("actual")).alias("_wden"),
        F.count_if(F.col("forecast").isNull()).alias("_nof"))
    mape = F.when((F.col("_bad") == 0) & (F.col("n_points") > 0), F.round(F.lit(100.0) * F.col("_mape"), 2))
    wmape = F.when((F.col("_wden") > 0) & (F.col("_nof") == 0),
                   F.round(F.lit(100.0) * F.col("_wnum") / F.col("_wden"), 2))
    return agg.select(*group, F.col("n_points").cast("long").alias("n_points"), mape.alias("MAPE"),
                      wmape.alias("wMAPE"))


def best_model(board: DataFrame, models: list[str], metric: str = "MAPE") -> DataFrame:
    """Each key's model with the lowest ``metric``; null loses, ties go to the first listed."""
    position = F.coalesce(*[F.when(F.col("model") == m, F.lit(i)) for i, m in enumerate(models)],
                          F.lit(len(models)))
    order = Window.partitionBy("sku").orderBy(F.col(metric).asc_nulls_last(), position)
    return (board.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1).drop("_r"))
