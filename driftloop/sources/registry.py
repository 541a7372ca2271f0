"""Versioned tables on plain Parquet: registries, dictionaries and published snapshots.

A job never overwrites the path it reads. Each update writes a new version folder
``<root>/version=<stamp>``; readers take the newest complete one (Spark writes
``_SUCCESS`` last). Writing the same stamp again replaces that version only, so rerunning
a run is idempotent. One writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names."""
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def list_versions(spark: SparkSession, root: str) -> list[str]:
    """Stamps of the complete versions under ``root``, oldest first."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(name.split("=", 1)[1])
    return sorted(out)


def write_version(spark: SparkSession, df: DataFrame, root: str, stamp: str) -> DataFrame:
    """Write ``df`` as version ``stamp`` of the table at ``root`` and read it back."""
    path = f"{root.rstrip('/')}/version={stamp}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_latest(spark: SparkSession, root: str, schema: T.StructType, before: str | None = None,
                create: bool = True) -> DataFrame:
    """The newest complete version (optionally strictly older than ``before``).

    When no version exists and ``create`` is set, an empty version ``0`` with the declared
    schema is written first, so readers always find a table.
    """
    versions = [v for v in list_versions(spark, root) if before is None or v < before]
    if not versions:
        empty = spark.createDataFrame([], schema)
        if create:
            return write_version(spark, empty, root, "0")
        return empty
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/version={versions[-1]}")
