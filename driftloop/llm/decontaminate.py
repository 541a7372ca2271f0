"""Find benchmark passages inside documents by a prefix-filtered join.

The words of every benchmark window are ordered by how few documents hold them. A document
can only contain a window if it holds the window's rarest word, so that one word is the
prefix to join on. Each place where it stands fixes where the window would begin; the
bounds of the text rule out most places, and the words there are compared one by one.

The benchmark is the small side. It is held on the executors in blocks of a set number of
windows, one block at a time, so its size is no limit.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftloop.session import cut_lineage

WINDOW = 10
BLOCK = 500_000
_STATE = "doc_id bigint, n_words bigint, spans array<struct<first:int,last:int>>, items array<string>"


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters (in lower case), digits and all characters beyond ASCII."""
    table = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
    return (text or b"").translate(table).split()


def _windows(items: DataFrame, size: int) -> DataFrame:
    """Every window of the items once, as text, with the ids of the items that hold it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, windows = [], []
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist()):
                words = words_of(text)
                for i in range(max(1, len(words) - size + 1) if words else 0):
                    ids.append(item)
                    windows.append(b" ".join(words[i:i + size]).decode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(windows, pa.string())], ["item", "passage"])

    rows = items.where("item_id is not null").select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(cut, "item string, passage string").groupBy("passage").agg(F.collect_set("item").alias("items"))


def _holders(docs: DataFrame, wanted: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each wanted word stands."""
    held = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(held.value.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    held.unpersist()
    return {bytes(r["word"]): r["n"] for r in rows}


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _search(held, with_text: bool):
    """Add the windows of one block to what is known of each document."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = held.value
        prefixes = frozenset(index)
        for batch in batches:
            sizes, all_spans, all_items = [], [], []
            for text, spans, items in zip(batch.column("text"), batch.column("spans"), batch.column("items")):
                words = words_of(text.as_py())
                n = len(words)
                sizes.append(n)
                spans, items = [(s["first"], s["last"]) for s in spans.as_py()], set(items.as_py())
                if not prefixes.isdisjoint(words):
                    for at in [i for i, word in enumerate(words) if word in prefixes]:
                        for offset, window, holders in index[words[at]]:
                            first, last = at - offset, at - offset + len(window)
                            if first >= 0 and last <= n and words[first:last] == window:
                                spans.append((first, last))
                                items.update(holders)
                all_spans.append([{"first": a, "last": b} for a, b in _merged(spans)])
                all_items.append(sorted(items))
            span = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(all_spans, span), pa.array(all_items, pa.list_(pa.string()))]
            names = ["doc_id", "n_words", "spans", "items"]
            if with_text:
                columns, names = [*columns, batch.column("text")], [*names, "text"]
            if "row" in batch.schema.names:
                columns, names = [*columns, batch.column("row")], [*names, "row"]
            yield pa.RecordBatch.from_arrays(columns, names)
    return search


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, block: int = BLOCK,
                            carry: bool = False) -> DataFrame:
    """The benchmark items that each document holds windows of, and where.

    Words are compared in ASCII lower case without punctuation. A window is ``window``
    consecutive words of an item; an item with fewer words is one window, one without words
    has none. ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``. Returns one row for each row of ``docs``: ``doc_id``, ``n_words``, ``spans``
    (disjoint runs of words inside found windows; ``last`` is the word after the run) and
    ``items`` (ids as text, sorted); with ``carry`` also ``row``, the given row as a struct. Null texts hold nothing; items without id are left out.
    """
    spark = docs.sparkSession
    windows = cut_lineage(_windows(items, window), "windows")
    blocks = max(1, -(-windows.count() // block))
    given = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")] if carry else []
    base = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"), *given)
    state = base.select("*", F.expr("cast(array() as array<struct<first:int,last:int>>)").alias("spans"), F.expr("cast(array() as array<string>)").alias("items"))
    for number in range(blocks):
        rows = [(r["passage"].encode().split(), r["items"])
                for r in windows.where(F.pmod(F.xxhash64("passage"), F.lit(blocks)) == number).collect()]
        holders = _holders(base, frozenset(word for words, _ in rows for word in words))
        index: dict[bytes, list] = defaultdict(list)
        for words, ids in rows:
            rarest = min(words, key=lambda word: (holders.get(word, 0), word))
            if rarest in holders:
                index[rarest].append((words.index(rarest), words, ids))
        held, more = spark.sparkContext.broadcast(dict(index)), number < blocks - 1
        schema = T.StructType([*T.DataType.fromDDL(_STATE + (", text binary" if more else "")), *base.schema.fields[2:]])
        state = state.mapInArrow(_search(held, more), schema)
        if more:
            state = cut_lineage(state, "found")
            held.unpersist()
    return state
