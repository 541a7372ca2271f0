"""The streaming drift monitor over a landing folder of daily partitions."""

import tempfile

from pyspark.sql import functions as F
from driftloop.streaming.monitor import start_drift_monitor


def test_monitor_writes_one_report_per_landed_day(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="driftloop-stream-")
    records = spark.read.parquet(f"{sf001}/income_records.parquet")
    days = records.where(F.col("dt").isin("2024-04-28", "2024-04-29"))
    days.write.mode("overwrite").parquet(f"{scratch}/landing")
    query = start_drift_monitor(spark, sf001, f"{scratch}/landing", f"{scratch}/reports",
                                f"{scratch}/checkpoint", available_now=True)
    query.awaitTermination(600)
    reports = spark.read.parquet(f"{scratch}/reports")
    per_day = {r["dt"].isoformat(): r["count"] for r in reports.groupBy("dt").count().collect()}
    assert per_day == {"2024-04-28": 10, "2024-04-29": 10}
