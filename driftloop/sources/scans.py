"""Date-window imports of the source tables.

Filters are plain column predicates on the partition/date columns, so Catalyst pushes
them into the Parquet scan (and prunes partitions when the table is partitioned).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftloop.functions.columns import series_key


def as_date(value: str | _dt.date) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def training_day(run_date: str | _dt.date, offset_days: int = 1) -> _dt.date:
    """Training runs use the partition of the run date minus one day."""
    return as_date(run_date) - _dt.timedelta(days=offset_days)


def add_months(day: _dt.date, months: int) -> _dt.date:
    """Calendar month offset, clamped to the month's last day (as SQL ``add_months``)."""
    y, m = divmod(day.month - 1 + months, 12)
    year, month = day.year + y, m + 1
    for d in (day.day, 30, 29, 28):
        try:
            return _dt.date(year, month, d)
        except ValueError:
            continue
    raise ValueError(day)


def scan_daily_partition(df: DataFrame, day: str | _dt.date, exclude: list[str] | None = None,
                         date_col: str = "dt") -> DataFrame:
    """Rows of one daily partition, without the excluded columns."""
    out = df.where(F.col(date_col) == F.lit(as_date(day)))
    return out.drop(*(exclude or []))


def scan_daily_partition_at(df: DataFrame, day: Column, exclude: list[str] | None = None,
                            date_col: str = "dt") -> DataFrame:
    """As :func:`scan_daily_partition`, for a day given as a column of a one-row frame."""
    return df.where(F.col(date_col) == day).drop(*(exclude or []))


def scan_series_window(snapshots: DataFrame, run_date: str | _dt.date, training_months: int = 12,
                       key_parts: tuple[str, str, str] = ("project_id", "dataset_id", "table_id"),
                       date_col: str = "snapshot_date", key_name: str = "table_name",
                       value_col: str = "row_count", keep: list[str] | None = None) -> DataFrame:
    """Rows of the last ``training_months`` months (both ends included), keyed by the
    dot-joined three-part name (null when any part is null)."""
    end = as_date(run_date)
    start = add_months(end, -training_months)
    window = snapshots.where(F.col(date_col).between(F.lit(start), F.lit(end)))
    return window.select(F.col(date_col), series_key(*key_parts).alias(key_name), F.col(value_col),
                         *(keep or []))


def scan_interactions(ratings: DataFrame, start: str | _dt.date, end: str | _dt.date | None = None,
                      columns: tuple[str, ...] = ("user_id", "movie_id", "movie_title", "user_rating",
                                                  "timestamp"),
                      date_col: str = "date") -> DataFrame:
    """Rating events whose load day lies in ``[start, end]`` (one day by default)."""
    lo = as_date(start)
    hi = as_date(end) if end is not None else lo
    return ratings.where(F.col(date_col).between(F.lit(lo), F.lit(hi))).select(*columns)


def catalog_titles(catalog: DataFrame, title_col: str = "movie_title") -> DataFrame:
    """The catalog side import: every title."""
    return catalog.select(title_col)


def active_users(interactions: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Distinct users with at least one event in the imported range."""
    return interactions.select(user_col).distinct()
