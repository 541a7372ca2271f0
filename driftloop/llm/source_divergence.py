"""How the sources of each language differ in the words they use.

The terms that enough documents of a language hold become a minimal acyclic transducer. All
texts are streamed through it once more to count the kept terms of every source. Shares are
whole billionths, smoothed so that an absent term has a share too; two sources differ by the
sum of the differences of their shares over all kept terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftloop.llm.term_transducer import TermTransducer, compile_terms
from driftloop.session import cut_lineage

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
# Terms that one transducer holds; a larger vocabulary takes several, one after the other.
BLOCK = 500_000
# Parts into which the terms of each language are dealt.
SPREAD = 64
# Bytes of text that are streamed side by side.
TOGETHER = 1 << 20
# ASCII letters in lower case and all bytes of other characters; the rest separates terms.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))


def _key(lang: Column) -> Column:
    """The beginning of a language's keys: no key of one language begins another's."""
    return F.concat(F.hex(lang), F.lit(":"))


def _documents_with_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each language every term stands."""
    for batch in batches:
        seen: dict[str, Counter] = defaultdict(Counter)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            seen[lang].update(set(text.as_py().translate(LETTERS).split()))
        langs = [lang for lang, terms in seen.items() for _ in range(len(terms))]
        terms = pa.array([term for terms in seen.values() for term in terms], pa.binary())
        counts = pa.array([n for terms in seen.values() for n in terms.values()], pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), terms, counts], ["lang", "term", "n"])


def kept_terms(texts: DataFrame, least: int) -> DataFrame:
    """``lang``, ``term``, ``key`` and ``ordinal``: the place of each kept term in the order of all keys."""
    counts = texts.mapInArrow(_documents_with_term, "lang string, term binary, n bigint")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    kept = kept.select("lang", F.col("term").cast("string").alias("term")).withColumn("key", F.concat(_key(F.col("lang")), "term"))
    kept = cut_lineage(kept.orderBy("key").withColumn("place", F.monotonically_increasing_id()), "terms")
    # The id holds the partition in its upper and the row in its lower bits.
    sizes = kept.groupBy(F.shiftright("place", 33).cast("int").alias("part")).count().orderBy("part").collect()
    first, offsets = 0, [0]
    for row in sizes:
        offsets += [first] * (row["part"] + 1 - len(offsets)) if row["part"] >= len(offsets) else []
        offsets[row["part"]] = first
        first += row["count"]
    start = F.element_at(F.array(*map(F.lit, offsets)), F.shiftright("place", 33).cast("int") + 1)
    return kept.select("lang", "term", "key", (start + F.col("place").bitwiseAND((1 << 33) - 1)).cast("bigint").alias("ordinal"))


def _recount(held, first: int):
    """Counts of the terms of one transducer in each source's texts."""
    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = TermTransducer(*held.value)
        entries: dict[str, tuple[int, int]] = {}
        for batch in batches:
            groups: dict[tuple[str, str], int] = {}
            group = np.array([groups.setdefault(pair, len(groups)) for pair in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())])
            for lang, _ in groups:
                if lang not in entries:
                    entries[lang] = vocabulary.enter(lang.encode().hex().upper().encode() + b":")
            entry = np.array([entries[lang] for lang, _ in groups]).reshape(-1, 2)
            sizes = pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64)
            run = np.cumsum(sizes) // TOGETHER
            found = []
            for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(run)) + 1):
                if not len(rows):
                    continue
                data = np.frombuffer((b" ".join(batch.column("text").slice(rows[0], len(rows)).to_pylist()) + b" ").translate(LETTERS), np.uint8)
                full = data != 32
                starts = np.flatnonzero(full & ~np.r_[False, full[:-1]])
                owner = group[rows[np.searchsorted(np.cumsum(sizes[rows] + 1), starts, "right")]]
                ordinal = vocabulary.ordinals(data, starts, entry[owner, 0], entry[owner, 1])
                known = ordinal >= 0
                found.append(ordinal[known] * len(groups) + owner[known])
            keys, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
            names, at = list(groups), pa.array(keys % max(1, len(groups)))
            columns = [pa.array([pair[i] for pair in names], pa.string()).take(at) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(first + keys // max(1, len(groups))), pa.array(counts, pa.int64())], ["lang", "source", "ordinal", "n"])
    return recount


def count_terms(texts: DataFrame, terms: DataFrame, block: int = BLOCK) -> DataFrame:
    """``lang``, ``source``, ``ordinal`` and ``n`` for every kept term that a source uses."""
    spark, total, out = texts.sparkSession, terms.count(), None
    for first in range(0, max(1, total), block):
        rows = terms.where(F.col("ordinal").between(first, first + block - 1)).orderBy("ordinal").select("key").toLocalIterator(prefetchPartitions=True)
        held = spark.sparkContext.broadcast(compile_terms(row["key"].encode() for row in rows))
        part = texts.mapInArrow(_recount(held, first), "lang string, source string, ordinal bigint, n bigint")
        out = part if out is None else out.unionByName(part)
    return cut_lineage(out.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")), "counts")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 (count + 5) / (total + 5 terms)), in decimals, which are exact."""
    above = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 5).cast("decimal(19,0)")
    return F.lit(1).cast("bigint") + F.call_function("div", above, (total + 5 * terms).cast("decimal(19,0)")).cast("bigint")


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over a batch of terms of the differences between all sources' shares."""
    schema = pa.schema([("lang", pa.string()), ("i", pa.int32()), ("j", pa.int32()), ("value", pa.int64())])
    for batch in batches:
        for lang in batch.column("lang").unique():
            shares = batch.filter(pc.equal(batch.column("lang"), lang)).column("shares")
            table = shares.flatten().to_numpy().reshape(len(shares), -1)
            size = table.shape[1]
            value = np.concatenate([np.abs(table - table[:, i:i + 1]).sum(0) for i in range(size)])
            i, j = np.divmod(np.arange(size * size, dtype=np.int32), np.int32(size))
            yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(i), pa.string()), pa.array(i), pa.array(j), pa.array(value)], schema=schema)


def audit_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, block: int = BLOCK) -> DataFrame:
    """Distances between the sources of each language, and the terms each source favours.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls are empty, other columns are left out,
    repeated rows count as often as they stand there. Terms are runs of ASCII letters (in lower
    case) and characters beyond ASCII; a language keeps those in at least ``least`` documents.
    Rows with ``part`` = ``pair`` compare ``source`` with each ``item`` of the same language, the
    most distant first. Rows with ``part`` = ``term`` list the up to ``top`` terms whose share in
    the source exceeds that in the language most. Equal values are ranked by item. A language
    without kept terms has distances of 0. The sources of one language are held together, once
    for each term: the result has a row for each pair of them, so they are few.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
                        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    terms = kept_terms(texts, least)
    counts = count_terms(texts, terms, block)
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = texts.select("lang", "source", F.lit(0).cast("bigint").alias("n")).unionByName(counts.drop("ordinal")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources")).join(kept, "lang", "left")
    sources = cut_lineage(sources, "sources")

    used = counts.groupBy("lang", "ordinal").agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("uses"), F.sum("n").alias("n"))
    # Most terms may be of one language: its sources are repeated, so that its terms meet them in many tasks.
    repeated = sources.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SPREAD - 1).cast("bigint"))))
    used = used.withColumn("part", F.col("ordinal") % SPREAD).join(repeated, ["lang", "part"])
    all_words = F.aggregate("sources", F.lit(0).cast("bigint"), lambda total, s: total + s["total"])
    used = used.select("lang", "ordinal", "sources", "uses", _share(F.col("n"), all_words, F.col("terms")).alias("common"), F.transform(
        "sources", lambda s: _share(F.coalesce(F.element_at("uses", s["source"]), F.lit(0).cast("bigint")), s["total"], F.col("terms"))).alias("shares"))

    sums = used.select("lang", "shares").mapInArrow(_distances, "lang string, i int, j int, value bigint").groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))
    pairs = sources.select("lang", "sources", F.posexplode("sources").alias("i", "one")).select("lang", "i", "one", F.posexplode("sources").alias("j", "other"))
    pairs = pairs.where("i <> j").join(sums, ["lang", "i", "j"], "left").select(
        "lang", F.col("one.source").alias("source"), F.col("other.source").alias("item"), F.coalesce("value", F.lit(0).cast("bigint")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))

    favoured = used.select("lang", "ordinal", "uses", "common", F.explode(F.arrays_zip("sources", "shares")).alias("s")).select(
        "lang", F.col("s.sources.source").alias("source"), "ordinal", (F.col("s.shares") - F.col("common")).alias("value"),
        F.map_contains_key("uses", F.col("s.sources.source")).alias("used")).where("used and value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal"))
    favoured = favoured.withColumn("rank", rank).where(F.col("rank") <= top).join(terms.select("ordinal", F.col("term").alias("item")), "ordinal")
    return pairs.unionByName(favoured.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))
