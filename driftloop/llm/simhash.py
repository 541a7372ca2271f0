"""Near-duplicate documents by SimHash: fingerprints that differ in few bits.

A fingerprint is cut into fewer segments than would be needed for one to be equal, so that
in any pair within the distance one segment differs by at most one bit. Each segment is
indexed once for each of its bits, with that bit left out; a pair then shares such a
variant, an equality join finds it, and the number of differing bits is verified there.

Documents of one fingerprint are a single row in all of this. Where very many fingerprints
share a variant, as around a text with thousands of small changes, the variant is not
compared pair by pair: its rows get variants of their remaining bits as well, and only rows
that share both are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftloop.llm.components import components
from driftloop.session import cut_lineage

BITS = 64
SEED = 42
CROWD = 1000


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) > shingle:
        parts = zip(*(words[i:] for i in range(shingle)))
        hashes = np.array([digest(b" ".join(part), SEED) for part in parts], "<u8")
    else:
        hashes = np.array([digest(b" ".join(words), SEED)], "<u8")
    votes = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        some = hashes[first:first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(some, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long), one row for each row given."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            bits = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        look, "doc_id bigint, bits bigint")


def _variants(width: int, within: str = "bits") -> Column:
    """For each segment of ``width`` bits and each bit in it, the segment without that bit.

    The parts are the place of the segment, the place of the bit and the remaining bits.
    """
    mask = (1 << width) - 1
    parts = []
    for low in range(0, BITS, width):
        segment = F.shiftrightunsigned(within, low).bitwiseAND(F.lit(mask).cast("bigint"))
        parts += [F.struct(F.lit(low + i).alias("bit"), segment.bitwiseAND(F.lit(mask & ~(1 << i)).cast("bigint")).alias("rest"))
                  for i in range(width)]
    return F.array(*parts)


def _pairs(rows: DataFrame, keys: list[str], distance: int) -> DataFrame:
    """Pairs of fingerprints that share all keys and differ in ``distance`` bits at most.

    Both sides are sorted and merged: sizes are estimated before the variants are made, so one side
    would seem small enough to pass through the driver.
    """
    one, two = rows.select(*keys, F.col("bits").alias("one")), rows.select(*keys, F.col("bits").alias("two"))
    return one.hint("merge").join(two, keys).where(F.col("one") < F.col("two")).where(
        F.bit_count(F.col("one").bitwiseXOR(F.col("two"))) <= distance).select("one", "two")


def near_pairs(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs of different ``bits`` within ``distance``: columns ``one`` and ``two``, each pair once.

    ``prints`` holds each fingerprint once. With ``distance`` d the bits are cut into
    the fewest segments, a power of two, of which one must differ by at most one bit.
    """
    segments = 1
    while 2 * segments <= distance:
        segments *= 2
    width = BITS // segments
    # Each fingerprint becomes BITS rows, so even a few megabytes of them are dealt to all tasks.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = prints.select("bits").repartition(tasks).select("bits", F.explode(_variants(width)).alias("v")).select("bits", "v.bit", "v.rest")
    crowds = cut_lineage(rows.groupBy("bit", "rest").count().where(F.col("count") > CROWD).select("bit", "rest"), "crowds")
    if crowds.isEmpty():
        return _pairs(rows, ["bit", "rest"], distance).distinct()
    alone = _pairs(rows.join(crowds, ["bit", "rest"], "left_anti"), ["bit", "rest"], distance)
    finer = rows.join(crowds, ["bit", "rest"]).select("bit", "rest", "bits", F.explode(_variants(width // 2)).alias("v"))
    finer = finer.where(F.floor(F.col("v.bit") / width) != F.floor(F.col("bit") / width)).select(
        "bits", "bit", "rest", F.col("v.bit").alias("bit2"), F.col("v.rest").alias("rest2"))
    return alone.union(_pairs(finer, ["bit", "rest", "bit2", "rest2"], distance)).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Fingerprint every document and group those linked by near fingerprints.

    ASCII letters are lower-cased; words are stretches without ASCII white space; repeated
    shingles count each time, and a text shorter than one shingle is one. ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``bits`` and
    ``component_id``: the least id reachable over links, a document's own if it has none.

    Documents without words (or null text) have fingerprint zero and are linked like any
    other. Rows without id get a fingerprint and, if no row with an id is near, a null
    component. Repeated rows share their component.
    """
    prints = cut_lineage(fingerprints(docs, shingle), "fingerprints")
    groups = prints.groupBy("bits").agg(F.min("doc_id").alias("least"))
    links = near_pairs(groups.select("bits"), distance)
    roots = components(links, "one", "two")
    named = groups.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))
    heads = named.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = named.join(heads, "root").select("bits", "component_id")
    return prints.join(classes, "bits").select("doc_id", "bits", "component_id")
