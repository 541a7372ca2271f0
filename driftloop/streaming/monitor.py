"""Drift monitoring of daily partitions as they land, with Structured Streaming.

New files of a table arrive in a landing folder. Each micro-batch names the days it brings
rows of; every such day is read from the folder as a whole, scored against the snapshot
behind the production model, and its drift report is written under ``<reports>/dt=<day>`` with overwrite semantics. A replayed
micro-batch (after a failure, from the checkpoint) rewrites the same partitions, so the
sink is idempotent. Only the days of a batch reach the driver; the scoring is the same
Spark plan as the batch monitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftloop.operators.drift import DriftCheck, DriftSpec, normalize_importance
from driftloop.plans.classification import previous_day
from driftloop.plans.usecases import INCOME, ClassificationCase
from driftloop.session import ordered_buckets
from driftloop.sources.scans import scan_daily_partition
from driftloop.sources.tables import SCHEMAS, read_table


def score_batch(spark: SparkSession, base: str, case: ClassificationCase, batch: DataFrame,
                landing: str, reports: str) -> None:
    """Write the drift report of every day present in ``batch``, over all its landed rows."""
    days = [r[case.date_col] for r in batch.select(case.date_col).distinct().collect()]
    if not days:
        return
    table = read_table(spark, base, case.table)
    q_day = previous_day(spark, base, case.usecase)
    importance = normalize_importance(spark, read_table(spark, base, "feature_weights"), case.usecase,
                                      case.features)
    spec = DriftSpec(features=case.features, thresholds=case.thresholds,
                     category_threshold=case.category_threshold, n_buckets=ordered_buckets(spark))
    landed = spark.read.schema(SCHEMAS[case.table]).parquet(landing)
    for day in sorted(days):
        p = landed.where(F.col(case.date_col) == F.lit(day)).drop(*case.excluded)
        q = (scan_daily_partition(table, q_day, case.excluded, case.date_col) if q_day is not None
             else p.where(F.lit(False)))
        report = DriftCheck(p, q, spec, importance, case.delta).report()
        report.write.mode("overwrite").parquet(f"{reports.rstrip('/')}/dt={day.isoformat()}")


def start_drift_monitor(spark: SparkSession, base: str, landing: str, reports: str, checkpoint: str,
                        case: ClassificationCase = INCOME, available_now: bool = False) -> StreamingQuery:
    """Start the monitor: landing folder in, one drift report per landed day out."""
    stream = spark.readStream.schema(SCHEMAS[case.table]).parquet(landing)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _epoch: score_batch(spark, base, case, batch, landing, reports)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
