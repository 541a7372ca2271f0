"""The operators applied, with production settings, to the whole tables under a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloop.llm.byte_pairs import decode_ids, encode_texts
from driftloop.llm.decontaminate import find_benchmark_passages
from driftloop.llm.html_text import extract_text
from driftloop.llm.language_id import fit_languages, identify_languages
from driftloop.llm.license_scan import find_licences
from driftloop.llm.mixing import mix_sources
from driftloop.llm.quality_rules import MEASURES, apply_quality_rules
from driftloop.llm.simhash import near_duplicates
from driftloop.llm.source_divergence import audit_sources
from driftloop.llm.substring_dedup import drop_repeated_passages
from driftloop.llm.suffix_dedup import drop_repeated_bytes
from driftloop.llm.token_counts import count_tokens
from driftloop.sources.tables import read_table


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document once passages of 20 words that stand earlier are gone."""
    done = drop_repeated_passages(read_table(spark, base, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Which benchmark items each document holds passages of, and how many of its words they cover."""
    found = find_benchmark_passages(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, span: n + span["last"] - span["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """The documents repeated and shuffled so that all sources have equal shares."""
    return mix_sources(read_table(spark, base, "documents"))


def held_out() -> Column:
    """The quarter of the documents that no language model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))


def languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of each document, by a model trained on the documents that are not held out."""
    docs = read_table(spark, base, "documents")
    found = identify_languages(docs.select("doc_id", "text"), fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of each document and the group of near-duplicates it belongs to."""
    done = near_duplicates(read_table(spark, base, "documents"))
    return done.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures of each document and whether the rules keep it."""
    done = apply_quality_rules(read_table(spark, base, "documents").select("doc_id", "text"))
    return done.select("doc_id", *MEASURES, "base_failed", "kept")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The visible text of each web page."""
    return extract_text(read_table(spark, base, "pages"))


def token_counts(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens.

    ``vocabulary`` defaults to the 50,257-token byte-level file in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, base, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def licence_notices(spark: SparkSession, base: str) -> DataFrame:
    """The licence notices in the documents, with their family."""
    return find_licences(read_table(spark, base, "documents"))


def repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document once strings of 100 bytes that stand earlier are gone."""
    done = drop_repeated_bytes(read_table(spark, base, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the words each favours."""
    return audit_sources(read_table(spark, base, "documents"))


def token_round_trip(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of each document, and the text that they decode to, as digests.

    ``vocabulary`` defaults to the byte-level file for many languages in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    done = decode_ids(encode_texts(read_table(spark, base, "documents"), path), path)
    return done.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
