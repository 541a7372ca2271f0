"""Scoring of payments as they land, each payment once, with Structured Streaming.

The ids of scored payments are the query's keyed state: a payment that lands again, in any later
file or after a restart, is dropped. State, read files and written files advance together in the
checkpoint, so a restart neither loses nor repeats a payment. The state grows with the payments,
because a repeat may come at any time; it lies in RocksDB on the executors' disks, not in memory.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from driftloop.operators.models import score

STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_scoring(spark: SparkSession, landing: str, schema: T.StructType, wanted: Column, model: PipelineModel, features: list[str],
                  key: str, columns: list[str], scores: str, checkpoint: str, available_now: bool = False,
                  files_at_once: int = 1000) -> StreamingQuery:
    """Score the landed rows for which ``wanted`` holds; ``columns`` and ``pred_score`` go to ``scores``.

    ``landing`` is a Parquet folder that gains files. Rows with one ``key`` are taken to be equal. With
    ``available_now`` the query ends once it has read what is there.
    """
    before = spark.conf.get(STORE, None)
    spark.conf.set(STORE, ROCKSDB)
    try:
        landed = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_at_once).parquet(landing)
        scored = score(model, landed.where(wanted).dropDuplicates([key]), features).select(*columns, "pred_score")
        writer = scored.writeStream.format("parquet").option("path", scores).option("checkpointLocation", checkpoint).outputMode("append")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    finally:
        # A started query keeps the setting it began with.
        if before is None:
            spark.conf.unset(STORE)
        else:
            spark.conf.set(STORE, before)
