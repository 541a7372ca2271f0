"""Session settings and the storage roots jobs write to.

Jobs write snapshots, reports, models and registry versions under a *lake root*. It is
read from the session so that a cluster points every job at shared storage:

1. ``spark.driftloop.lake`` if set;
2. else ``<spark.checkpoint.dir>/driftloop-lake``;
3. else ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

LAKE_CONF = "spark.driftloop.lake"
BUCKETS_CONF = "spark.driftloop.orderedBuckets"


def build_session(master: str = "local[*]", app: str = "driftloop", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, Arrow, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.ui.retainedExecutions", "50")
        .config("spark.ui.retainedJobs", "200")
        .config("spark.ui.retainedStages", "200")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    return _conf(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()


def lake_root(spark: SparkSession) -> str:
    """Root folder for everything the jobs write."""
    root = _conf(spark, LAKE_CONF)
    if root:
        return root.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/driftloop-lake"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set (tests)."""
    ckpt = checkpoint_dir(spark)
    if not ckpt:
        spark.sparkContext.setCheckpointDir(fallback)
        ckpt = spark.sparkContext.getCheckpointDir()
    return ckpt


def ordered_buckets(spark: SparkSession, default: int = 256) -> int:
    """Number of value buckets used by exact ordered running sums (see operators.ordered)."""
    value = _conf(spark, BUCKETS_CONF)
    return int(value) if value else default


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` and return a frame that reads the materialised rows.

    Uses a reliable ``checkpoint`` when the session names a checkpoint folder, else writes
    a table under the lake root (shared storage on a cluster) and reads it back. Either
    survives the loss of an executor, unlike cached blocks.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    path = f"{lake_root(spark)}/_lineage/{name}-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
