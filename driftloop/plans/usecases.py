"""Configuration of the three workloads: columns, labels, thresholds and run dates."""

from __future__ import annotations

from dataclasses import dataclass, field

from driftloop.operators.drift import DriftThresholds
from driftloop.sources.tables import V_COLUMNS


@dataclass(frozen=True)
class ClassificationCase:
    usecase: str
    table: str
    id_col: str
    label_col: str
    features: list[str]
    categorical: list[str]
    excluded: list[str] = field(default_factory=list)
    positive: str | None = None
    date_col: str = "dt"
    thresholds: DriftThresholds = field(default_factory=DriftThresholds)
    category_threshold: int = 50
    delta: float = 1000.0
    run_date: str = "2024-04-30"
    seed: int = 0
    train_size: float = 0.8


INCOME = ClassificationCase(
    usecase="income",
    table="income_records",
    id_col="record_id",
    label_col="income_bracket",
    positive=">50K",
    features=["age", "workclass", "education_num", "marital_status", "occupation", "relationship",
              "race", "sex", "hours_per_week", "native_country"],
    categorical=["workclass", "marital_status", "occupation", "relationship", "race", "sex",
                 "native_country"],
    excluded=["functional_weight", "capital_gain", "capital_loss", "education"],
    thresholds=DriftThresholds(0.01, 0.4, 0.5, 0.5),
    category_threshold=50,
)

FRAUD = ClassificationCase(
    usecase="fraud",
    table="card_transactions",
    id_col="txn_id",
    label_col="Class",
    features=[*V_COLUMNS, "Amount"],
    categorical=[],
    thresholds=DriftThresholds(0.01, 0.4, 0.5, 0.5),
    category_threshold=5,
)


@dataclass(frozen=True)
class ForecastCase:
    usecase: str = "series"
    run_date: str = "2024-06-30"
    training_months: int = 12
    horizon_days: int = 180
    train_size: float = 0.8
    season: int = 7
    thresholds: DriftThresholds = field(default_factory=lambda: DriftThresholds(0.00001, 0.5, 0.5, 0.5))
    category_threshold: int = 1
    delta: float = 1000.0
    allowed_models: tuple[str, ...] = ("trend_seasonal", "holt_winters", "window_multirate",
                                       "window_basis")
    tracking_cutoff: int = 7


SERIES = ForecastCase()


@dataclass(frozen=True)
class RecommendationCase:
    usecase: str = "movies"
    run_date: str = "2024-06-30"
    split_ts: int = 1717200000
    challenger_ts: int = 1714780800
    embedding_dimension: int = 32
    top_n: int = 5
    ks: tuple[int, ...] = (1, 5, 10, 50, 100)
    thresholds: DriftThresholds = field(default_factory=lambda: DriftThresholds(0.5, 0.5, 0.1, 0.5))
    category_threshold: int = 5
    delta: float = 100.0


MOVIES = RecommendationCase()
