"""From raw documents to a training corpus, in five stages.

Each stage takes ``(spark, docs, base)``, works on all rows its predecessor kept and returns
the documents it keeps; ``run`` writes every stage's result before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloop.llm.decontaminate import find_benchmark_passages
from driftloop.llm.language_id import UNKNOWN, fit_languages, identify_languages
from driftloop.llm.mixing import mix_sources
from driftloop.llm.queries import held_out
from driftloop.llm.simhash import near_duplicates
from driftloop.llm.substring_dedup import drop_repeated_passages
from driftloop.session import lake_root
from driftloop.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop texts that are in no language, and fill in the language where none is given.

    If no document to learn from has a language, only texts that are null or have no letter are
    dropped, and languages stay as given.
    """
    model = fit_languages(docs.where(~held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    return found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the least id.

    Rows without id are compared like others and come after those with one. Rows repeated
    with the same id and text count as one.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("_key"), "component_id")
    ids = keyed.select("_key", "doc_id").distinct()
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_key")
    first = groups.distinct().join(ids, "_key").groupBy("component_id").agg(F.min(rank).alias("first")).select("first._key")
    return keyed.dropDuplicates(["_key"]).join(first, "_key", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; drop documents of which nothing is left."""
    rest = drop_repeated_passages(docs).where("n_removed = 0 or kept_text <> ''")
    cut = {"text": F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")),
           "n_chars": F.when(F.col("n_removed") > 0, F.length("kept_text").cast("bigint")).otherwise(F.col("n_chars"))}
    return rest.withColumns(cut).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; each row is judged by its own text."""
    found = find_benchmark_passages(docs, read_table(spark, base, "benchmark"), carry=True)
    return found.where("size(spans) = 0").select("row.*")


def mix_sources_evenly(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat documents so that all sources have equal shares, in random order."""
    return mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources_evenly),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base`` and return the training corpus.

    Results between stages lie in the storage that the executors share, so a lost executor
    costs no more than its part of one stage.
    """
    docs = read_table(spark, base, "documents")
    folder = f"{lake_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, base)
        if number < len(STAGES) - 1:
            docs.write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    return docs
