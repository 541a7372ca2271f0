"""Window forecasters pooled over all series.

Each series is min-max scaled by its own training values. One linear map per output step is
fitted over the training windows (``n_in`` past values mapped to the ``n_out`` next ones) of every
series, by normal equations: each task sums the products of its windows' values, so the windows
themselves are never stored or sent. The coefficients (``n_out`` rows of at
most a few dozen numbers) are broadcast, and each series is rolled forward ``n_out``
days at a time in a grouped pandas function, feeding forecasts back as inputs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RATES = (2, 7, 14)


def window_features(values: np.ndarray, multirate: bool) -> np.ndarray:
    """Input features of one window (oldest value first): the values, plus averages and
    maxima over the last 2, 7 and 14 values when ``multirate``."""
    feats = [values]
    if multirate:
        feats.append(np.array([values[-r:].mean() for r in RATES] + [values[-r:].max() for r in RATES]))
    return np.concatenate(feats)


def trend_season_basis(n_out: int, season: int = 7) -> np.ndarray:
    """Projection onto a quadratic trend plus one weekly harmonic pair over the output days."""
    t = np.arange(n_out, dtype=float)
    basis = np.column_stack([np.ones(n_out), t, t * t, np.sin(2 * np.pi * t / season), np.cos(2 * np.pi * t / season)])
    basis = basis[:, :min(basis.shape[1], n_out)]
    return basis @ np.linalg.pinv(basis)


def scaled_train(split: DataFrame) -> DataFrame:
    """Training rows scaled by each series' own training min and max (0 when flat)."""
    train = split.where(F.col("split") == "train")
    by_key = Window.partitionBy("sku")
    lo = F.min("value").over(by_key)
    hi = F.max("value").over(by_key)
    rows = train.select("sku", "ts", "value", lo.alias("lo"), hi.alias("hi"))
    scaled = F.when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise(
        (F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return rows.withColumn("scaled", scaled)


def window_sums(n_in: int, n_out: int, multirate: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A mapInArrow body: products of all pairs of columns, summed over the windows of a task's series.

    The columns are a one, the inputs and the outputs. Windows with a missing value are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            lists = batch.column(0)
            flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
            for values in np.split(flat.astype(float), ends[:-1]):
                if len(values) < n_in + n_out:
                    continue
                windows = np.lib.stride_tricks.sliding_window_view(values, n_in + n_out)
                windows = windows[np.isfinite(windows).all(axis=1)]
                past = windows[:, :n_in]
                more = [part(past[:, -r:], axis=1)[:, None] for part in (np.mean, np.max) for r in RATES] if multirate else []
                table = np.hstack([np.ones((len(windows), 1)), past, *more, windows[:, n_in:]])
                total = table.T @ table + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["sums"])

    return run


def fit_pooled(scaled: DataFrame, n_in: int, n_out: int, multirate: bool, reg: float = 1e-3) -> np.ndarray | None:
    """Coefficients ``(n_out, 1 + n_features)``: intercept first, one row per output step.

    None if no series has a full window to learn from; such a model forecasts nothing. One pass over
    the series serves all output steps. The penalty ``reg`` is relative to the spread of an output,
    as in MLlib's linear regression.
    """
    series = scaled.groupBy("sku").agg(F.sort_array(F.collect_list(F.struct("ts", "scaled"))).alias("points")).select("points.scaled")
    sums = [np.array(r["sums"]) for r in series.mapInArrow(window_sums(n_in, n_out, multirate), "sums array<double>").collect()]
    total = sum(sums) if sums else np.zeros(1)
    if total[0] == 0:
        return None
    size = math.isqrt(len(total))
    moments = total.reshape(size, size) / total[0]
    means = moments[0, 1:]
    spread = moments[1:, 1:] - np.outer(means, means)
    n = size - 1 - n_out
    coefs = np.zeros((n_out, 1 + n))
    for j, output in enumerate(range(n, n + n_out)):
        deviation = math.sqrt(max(spread[output, output], 0.0))
        if deviation > 1e-9:
            coefs[j, 1:] = np.linalg.solve(spread[:n, :n] + reg / deviation * np.eye(n), spread[:n, output])
        coefs[j, 0] = means[output] - coefs[j, 1:] @ means[:n]
    return coefs


def roll_forward(shared, n_in: int, n_out: int, multirate: bool, project: np.ndarray | None,
                 horizon_col: str = "split", future_value: str = "validation",
                 model: str = "window") -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Grouped-map body: forecast a series' horizon rows ``n_out`` days at a time."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        coefs = shared.value
        pdf = pdf.sort_values("ts")
        train = pdf.loc[pdf[horizon_col] != future_value, "value"].to_numpy(dtype=float)
        ahead = pdf.loc[pdf[horizon_col] == future_value]
        empty = pd.DataFrame(columns=["sku", "model", "ts", "actual", "forecast", "info"])
        if coefs is None or len(ahead) == 0 or len(train) < n_in + n_out:
            return empty
        lo, hi = train.min(), train.max()
        span = hi - lo
        hist = list((train - lo) / span) if span > 0 else [0.0] * len(train)
        out: list[float] = []
        while len(out) < len(ahead):
            x = window_features(np.array(hist[-n_in:]), multirate)
            step = coefs[:, 0] + coefs[:, 1:] @ x
            if project is not None:
                step = project @ step
            hist.extend(step.tolist())
            out.extend(step.tolist())
        fc = np.array(out[:len(ahead)]) * (span if span > 0 else 0.0) + lo
        if not np.isfinite(fc).all():
            return empty
        return pd.DataFrame({"sku": ahead["sku"].to_numpy(), "model": model, "ts": ahead["ts"].to_numpy(),
                             "actual": ahead["value"].to_numpy(dtype=float), "forecast": fc, "info": None})

    return run
