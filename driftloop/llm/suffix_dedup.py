"""Remove byte strings that already stand earlier in the corpus.

Windows of a set length are sought by *anchors*: the hash of a short string that is least in
a window, so that equal windows have equal anchors. Neighbouring windows with one anchor form
a piece. Four exchanges of hashes settle them, each on what the last one left open:

1. anchors that stand once in the corpus: none of their windows repeats;
2. pieces that are equal as a whole: all windows of the later ones repeat;
3. the same for pieces around longer anchors, which are little shorter than a window: around
   a changed byte, most of these either stand once or are equal as a whole;
4. single windows of pieces that still share their anchor with other pieces. Each task sorts
   the suffixes that begin at these windows. Hashes of prefixes and a binary search find how far
   two suffixes agree, so a comparison takes a logarithmic number of steps; suffixes that
   seem to agree over a whole window are compared byte by byte. Only the first of each set of equal windows is
   sent on.

Every exchange sums up what a task has seen first, so a string in a third of all texts is one
row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftloop.llm.arrays import RollingHash, covered, mixed, sliding, text_runs


def common_length(roll: RollingHash, prefix: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many symbols from ``a`` and from ``b`` on are equal, up to ``most``, by binary search."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), most)
    for _ in range(most.bit_length()):
        middle = (low + high + 1) // 2
        same = (prefix[a + middle] - prefix[a]) * roll.inverses[a] == (prefix[b + middle] - prefix[b]) * roll.inverses[b]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _number(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Eight bytes from each start on, as a number of the same order."""
    number = np.zeros(len(starts), np.uint64)
    for i in range(8):
        number = (number << np.uint64(8)) | data[starts + i]
    return number


def suffix_order(roll: RollingHash, data: np.ndarray, prefix: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Sort suffixes of ``data`` by their first ``length`` bytes; equal ones keep their order.

    The first bytes are sorted as numbers; suffixes that agree in them go on to a merge sort.
    """
    order, open_ = np.arange(len(starts)), np.arange(len(starts))
    for size in (8, 24):
        rest = np.sort(order[open_])
        heads = [_number(data, starts[rest] + i) for i in range(0, min(size, length - 7), 8)]
        if not heads:
            break
        sorted_ = np.lexsort(heads[::-1]) if len(heads) > 1 else np.argsort(heads[0])
        order[open_] = rest[sorted_]
        tie = np.ones(max(0, len(rest) - 1), bool)
        for head in heads:
            tie &= head[sorted_[1:]] == head[sorted_[:-1]]
        open_ = open_[(np.r_[tie, False] | np.r_[False, tie])[:len(rest)]]
    # Suffixes of one hash are sorted as one: repetitive texts have very many of them.
    rest = np.sort(order[open_])
    _, first, group = np.unique(roll.stretches(prefix, starts[rest], starts[rest] + length), return_index=True, return_inverse=True)
    place = np.empty_like(first)
    place[_merge_sorted(roll, data, prefix, starts[rest[first]], np.arange(len(first)), length)] = np.arange(len(first))
    order[open_] = rest[np.argsort(place[group], kind="stable")]
    return order


def _merge_sorted(roll: RollingHash, data: np.ndarray, prefix: np.ndarray, starts: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Merge all neighbouring runs at once: each suffix finds its place in the other run by binary search."""
    n, width = len(order), 1
    places = np.arange(n)
    while width < n:
        run = places // width
        left = run % 2 == 0
        low = np.minimum(np.where(left, run + 1, run - 1) * width, n)
        begin, high = low.copy(), np.minimum(low + width, n)
        for _ in range(width.bit_length()):
            open_ = np.flatnonzero(low < high)
            middle = (low[open_] + high[open_]) // 2
            a, b = starts[order[middle]], starts[order[open_]]
            same = common_length(roll, prefix, a, b, length)
            ends = same == length
            before = np.where(ends, ~left[open_], data[a + same - ends] < data[b + same - ends])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        merged = np.empty_like(order)
        merged[np.where(left, places, places - width) + low - begin] = order
        order, width = merged, width * 2
    return order


class _Bytes:
    """A run of texts, with running sums for the hashes of its strings."""

    def __init__(self, roll: RollingHash, data: np.ndarray, bounds: np.ndarray, length: int):
        self.roll, self.data, self.bounds, self.length = roll, data, bounds, length
        self.prefix = roll.prefix(roll.letters[data])

    def marked(self, starts: np.ndarray) -> np.ndarray:
        marks = np.zeros(len(self.data) + 1, bool)
        marks[starts] = True
        return marks


class _Run(_Bytes):
    """Anchors, pieces and windows of a run of texts; ``only`` marks the windows to look at."""

    def __init__(self, roll: RollingHash, data: np.ndarray, bounds: np.ndarray, length: int, short: int = 0,
                 only: np.ndarray | None = None):
        super().__init__(roll, data, bounds, length)
        short = short or length // 2
        n = max(0, len(data) - length + 1)
        whole = np.ones(n + 1, bool) if only is None else only[:n + 1].copy()
        for end in bounds[1:]:
            whole[max(0, end - length + 1):end] = False
        whole = whole[:n]
        at = np.arange(max(0, len(data) - short + 1))
        hashes = roll.stretches(self.prefix, at, at + short)
        reach = length - short
        least = sliding(np.minimum, hashes, reach + 1)[:n]
        change = np.r_[True, least[1:] != least[:-1]] if n else whole
        self.first = np.flatnonzero(whole & (change | ~np.r_[False, whole[:-1]]))
        self.last = np.flatnonzero(whole & (np.r_[change[1:], True] | ~np.r_[whole[1:], False])) + 1
        self.anchor = least[self.first]
        self.owner = np.searchsorted(bounds, self.first, "right") - 1
        wide = np.zeros(n + 2 * reach, np.uint64)
        wide[reach:reach + n] = np.where(whole, least, 0)
        self.anchors = np.flatnonzero(sliding(np.maximum, wide, reach + 1)[:len(hashes)] == hashes)
        self.hashes = hashes[self.anchors]

    def windows(self, pieces: np.ndarray) -> np.ndarray:
        """Starts of all windows of some pieces."""
        return _spread(self.first[pieces], (self.last - self.first)[pieces])

    def table(self, pieces: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        """Pieces by a hash of all bytes that their windows cover."""
        first, last, owner = self.first[pieces], self.last[pieces], self.owner[pieces]
        whole = self.roll.stretches(self.prefix, first, last + self.length - 1)
        values, counts = np.unique(self.hashes, return_counts=True)
        # An anchor that stands twice may belong to equal windows of one piece.
        twice = counts[np.searchsorted(values, self.anchor[pieces])] > 1 if len(pieces) else pieces.astype(bool)
        return _table(piece=mixed(whole + (last - first).astype(np.uint64)), anchor=self.anchor[pieces], doc_id=ids[owner],
                      start=(first - self.bounds[owner]).astype(np.int32), size=(last - first).astype(np.int32), twice=twice)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of stretches."""
    return np.repeat(starts - np.r_[0, np.cumsum(sizes)[:-1]][:len(sizes)], sizes) + np.arange(sizes.sum())


class _Lists:
    """What earlier levels found out, for the texts of one run."""

    def __init__(self, batch: pa.RecordBatch, first: int, last: int):
        self.rows = batch.slice(first, last - first)
        self.leads = self.rows.column("leads").fill_null(False).to_numpy(zero_copy_only=False)
        self.ids = self.rows.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)

    def flat(self, name: str, field: str | None = None) -> np.ndarray:
        values = self.rows.column(name).flatten()
        return (values.field(field) if field else values).to_numpy(zero_copy_only=False).astype(np.int64)

    def starts(self, name: str, bounds: np.ndarray, field: str | None = None) -> np.ndarray:
        """Byte positions in the run, from positions in each text."""
        sizes = self.rows.column(name).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        return np.repeat(bounds[:-1], sizes) + self.flat(name, field)

    def open_pieces(self, run: _Run) -> np.ndarray:
        return np.flatnonzero(self.leads[run.owner] & ~np.isin(run.anchor, self.flat("singles").view(np.uint64)))

    def windows(self, name: str, bounds: np.ndarray) -> np.ndarray:
        """Starts of all windows of listed pieces."""
        return _spread(self.starts(name, bounds, "start"), self.flat(name, "size"))


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns.values()], list(columns))


def _anchors(run: _Run, lists: _Lists) -> pa.RecordBatch:
    owner = np.searchsorted(run.bounds, run.anchors, "right") - 1
    at = np.flatnonzero(lists.leads[owner])
    anchor, index, n = np.unique(run.hashes[at], return_index=True, return_counts=True)
    return _table(anchor=anchor, doc_id=lists.ids[owner[at[index]]], n=n.astype(np.int64))


def _pieces(run: _Run, lists: _Lists) -> pa.RecordBatch:
    return run.table(lists.open_pieces(run), lists.ids)


def _finer_pieces(run: _Bytes, lists: _Lists) -> pa.RecordBatch:
    only = run.marked(lists.windows("firsts", run.bounds))
    only[lists.windows("settled", run.bounds)] = False
    finer = _Run(run.roll, run.data, run.bounds, run.length, run.length - run.length // 12, only)
    return finer.table(np.arange(len(finer.first)), lists.ids)


def _windows(run: _Bytes, lists: _Lists) -> pa.RecordBatch:
    left = run.marked(lists.windows("finer_firsts", run.bounds))
    left[lists.windows("finer_settled", run.bounds)] = False
    starts = np.flatnonzero(left)
    owner = np.searchsorted(run.bounds, starts, "right") - 1
    earliest = np.lexsort((starts, lists.ids[owner]))
    starts, owner = starts[earliest], owner[earliest]
    order = suffix_order(run.roll, run.data, run.prefix, starts, run.length)
    starts, owner = starts[order], owner[order]
    strings = run.roll.stretches(run.prefix, starts, starts + run.length)
    again = np.flatnonzero(strings[1:] == strings[:-1]) + 1
    for i in range(run.length):
        again = again[run.data[starts[again] + i] == run.data[starts[again - 1] + i]]
    lead = np.delete(np.arange(len(starts)), again)
    return _table(string=strings[lead], doc_id=lists.ids[owner[lead]], start=(starts - run.bounds[owner])[lead].astype(np.int32))


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(np.diff(np.r_[0, np.cumsum(marks)][bounds]).astype(np.int64))


def _cut(run: _Run, lists: _Lists) -> pa.RecordBatch:
    at = lists.open_pieces(run)
    repeat = run.marked(run.windows(at))
    for settled in ("settled", "finer_settled"):
        repeat[lists.windows(settled, run.bounds)] = False
    repeat[lists.starts("new", run.bounds)] = False
    gone = covered(np.flatnonzero(repeat), run.length, len(run.data))
    known, sizes = lists.rows.column("doc_id").is_valid().to_numpy(zero_copy_only=False), np.diff(run.bounds)
    gone |= np.repeat(known & ~lists.leads & (sizes >= run.length), sizes)
    begins = gone & ~np.r_[False, gone[:-1]][:len(gone)]
    inner = run.bounds[:-1][sizes > 0]
    begins[inner] = gone[inner]
    texts = [run.data[a:b][~gone[a:b]].tobytes() for a, b in zip(run.bounds[:-1], run.bounds[1:])]
    return pa.RecordBatch.from_arrays(
        [lists.rows.column("doc_id"), pa.array(sizes), _per_text(gone, run.bounds), _per_text(begins, run.bounds), pa.array(texts, pa.binary())],
        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text, for the exchange that brings it to what is found out about it."""
    pack = zstandard.ZstdCompressor().compress
    for batch in batches:
        texts = pa.array([pack(text.as_buffer()) for text in batch.column("text")], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], ["doc_id", "text"])


def _unpacked(texts: pa.Array) -> pa.Array:
    unpack = zstandard.ZstdDecompressor().decompress
    return pa.array([unpack(text.as_buffer()) for text in texts], pa.binary())


def _listed(name: str) -> Column:
    return F.collect_list(F.struct("at.start", "at.size")).alias(name)


def drop_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove each byte that lies in a ``length``-byte string which also starts earlier.

    Earlier means in a document of smaller ``doc_id``, or before it in the same document;
    overlaps count, and strings are judged on the texts as given. ``docs`` needs ``doc_id``
    and ``text``; other columns are ignored. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the remaining bytes), one row for each
    row given.

    A null text is empty. A row without id is kept whole and hides nothing in others; rows
    that share an id count as one document. Between tasks, strings are told apart by 64-bit hashes.
    """
    def level(find: Callable[[_Run, _Lists], pa.RecordBatch], form: type[_Bytes] = _Run):
        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            roll = RollingHash()
            for batch in batches:
                for first, last, data, bounds in text_runs(_unpacked(batch.column("text"))):
                    yield find(form(roll, data, bounds, length), _Lists(batch, first, last))
        return look

    base = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    leads = (base.where("doc_id is not null").groupBy(F.unhex(F.md5("text")).alias("copy")).agg(F.min("doc_id").alias("doc_id"))
             .select("doc_id").distinct().withColumn("leads", F.lit(True)))
    texts = base.mapInArrow(_packed, "doc_id bigint, text binary").join(leads, "doc_id", "left")

    singles = (texts.mapInArrow(level(_anchors), "anchor bigint, doc_id bigint, n bigint")
               .groupBy("anchor").agg(F.sum("n").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
               .groupBy("doc_id").agg(F.collect_list("anchor").alias("singles")))
    texts = texts.join(singles, "doc_id", "left")

    for find, form, name in ((_pieces, _Run, ""), (_finer_pieces, _Bytes, "finer_")):
        pieces = (texts.mapInArrow(level(find, form), "piece bigint, anchor bigint, doc_id bigint, start int, size int, twice boolean")
                  .groupBy("anchor", "piece").agg(F.min(F.struct("doc_id", "start", "size")).alias("at"), F.max("twice").alias("twice")))
        # Both lists read all columns of the pieces, so that they share one exchange.
        firsts = pieces.where("twice is not null").groupBy("at.doc_id").agg(_listed(f"{name}firsts"))
        settled = (pieces.groupBy("anchor").agg(F.count("*").alias("n"), F.max("twice").alias("twice"), F.min("at").alias("at"))
                   .where("n = 1 and not twice").groupBy("at.doc_id").agg(_listed(f"{name}settled")))
        texts = texts.join(firsts, "doc_id", "left").join(settled, "doc_id", "left")

    new = (texts.mapInArrow(level(_windows, _Bytes), "string bigint, doc_id bigint, start int")
           .groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("at"))
           .groupBy("at.doc_id").agg(F.collect_list("at.start").alias("new")))
    return texts.join(new, "doc_id", "left").mapInArrow(
        level(_cut), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
