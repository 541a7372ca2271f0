"""Remove passages that already stand earlier in the corpus, down to the word.

Windows are examined level by level, each twice as long as the last. Of every full window
only its *anchor* is looked up on the first level: the half-length window with the least
hash inside it. Equal windows have equal anchors, so a window can only repeat if its anchor
does, and one position in six is enough to find every repeat. Windows whose anchor is
repeated alone are extended to twice the length and looked up whole.

Shuffles carry hashes, never texts, and each task first merges what it has seen, so a
passage that stands in a third of all documents is one row per task. The texts are dealt
out by id once, and all passes read that same exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftloop.llm.arrays import RollingHash, covered, sliding, text_runs, word_bounds
_MARKS = ("_leads", "_singles", "_firsts")
_RESULTS = T.StructType().add("n_words", "long").add("n_removed", "long").add("kept_text", "string")


class _Run:
    """The windows of a run of texts."""

    def __init__(self, roll: RollingHash, data: np.ndarray, bounds: np.ndarray, window: int):
        self.starts, self.ends, self.first_word = word_bounds(data, bounds)
        self.words = roll.stretches(roll.prefix(roll.letters[data]), self.starts, self.ends)
        half = window // 2
        self.owner = np.repeat(np.arange(len(bounds) - 1), np.diff(self.first_word))
        n = max(0, len(self.words) - window + 1)
        self.whole = self.owner[:n] == self.owner[window - 1:window - 1 + n]
        self.halves = roll.windows(self.words, half)
        self.anchor = sliding(np.minimum, self.halves, window - half + 1)

    def anchors(self, window: int) -> np.ndarray:
        """Positions of half windows that are the least of some window inside one text."""
        reach = window - window // 2
        least = np.zeros(len(self.anchor) + 2 * reach, np.uint64)
        least[reach:reach + len(self.anchor)] = np.where(self.whole, self.anchor, 0)
        return np.flatnonzero(sliding(np.maximum, least, reach + 1)[:len(self.halves)] == self.halves)


def _flat(column: pa.Array, first: int, last: int) -> np.ndarray:
    return column.slice(first, last - first).flatten().to_numpy(zero_copy_only=False)


def _first_level(window: int):
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll = RollingHash()
        for batch in batches:
            ids, use = batch.column("doc_id").to_numpy(zero_copy_only=False), _flags(batch)
            for first, last, data, bounds in text_runs(batch.column("text")):
                run = _Run(roll, data, bounds, window)
                at = run.anchors(window)
                at = at[use[first:last][run.owner[at]]]
                hashes, index, count = np.unique(run.halves[at], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(ids[first:last][run.owner[at[index]]].astype(np.int64)),
                     pa.array(count.astype(np.int64))], ["anchor", "doc_id", "n"])
    return look


def _flags(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("_leads").fill_null(False).to_numpy(zero_copy_only=False)


def _candidates(run: _Run, singles: np.ndarray) -> np.ndarray:
    """Starts of the windows whose anchor is not the only one of its kind."""
    return np.flatnonzero(run.whole & ~np.isin(run.anchor, singles.astype(np.int64).view(np.uint64)))


def _second_level(window: int):
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll = RollingHash()
        for batch in batches:
            ids, use = batch.column("doc_id").to_numpy(zero_copy_only=False), _flags(batch)
            for first, last, data, bounds in text_runs(batch.column("text")):
                run = _Run(roll, data, bounds, window)
                at = _candidates(run, _flat(batch.column("_singles"), first, last))
                at = at[use[first:last][run.owner[at]]]
                if not len(at):
                    continue
                hashes = roll.windows(run.words, window)[at]
                doc, start = ids[first:last][run.owner[at]].astype(np.int64), at - run.first_word[run.owner[at]]
                order = np.lexsort((start, doc, hashes))
                order = order[np.r_[True, np.diff(hashes[order]) != 0]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[order].view(np.int64)), pa.array(doc[order]), pa.array(start[order].astype(np.int32))],
                    ["passage", "doc_id", "start"])
    return look


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll = RollingHash()
        for batch in batches:
            ids, use = batch.column("doc_id"), _flags(batch)
            known, lists = ids.is_valid().to_numpy(zero_copy_only=False), batch.column("_firsts")
            for first, last, data, bounds in text_runs(batch.column("text")):
                run = _Run(roll, data, bounds, window)
                at = _candidates(run, _flat(batch.column("_singles"), first, last))
                sizes = lists.slice(first, last - first).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                keep = np.repeat(run.first_word[:-1], sizes) + _flat(lists, first, last)
                repeat = np.zeros(len(run.whole), bool)
                repeat[at] = True
                repeat[keep.astype(np.int64)] = False
                lead = use[first:last]
                repeat &= lead[run.owner[:len(repeat)]]
                gone = covered(np.flatnonzero(repeat), window, len(run.words))
                sizes = np.diff(run.first_word)
                gone |= (~lead & known[first:last] & (sizes >= window))[run.owner]
                yield _kept(batch.slice(first, last - first), data.tobytes(), bounds, run, gone)
    return cut


def _kept(rows: pa.RecordBatch, data: bytes, bounds: np.ndarray, run: _Run, gone: np.ndarray) -> pa.RecordBatch:
    """The remaining words of each text, joined by one space."""
    removed = np.diff(np.r_[0, np.cumsum(gone)][run.first_word])
    texts = []
    for i, lost in enumerate(removed):
        words = data[bounds[i]:bounds[i + 1]].split()
        if lost:
            stay = ~gone[run.first_word[i]:run.first_word[i + 1]]
            words = [words[j] for j in np.flatnonzero(stay)]
        texts.append(b" ".join(words))
    given = [name for name in rows.schema.names if name not in _MARKS]
    return pa.RecordBatch.from_arrays(
        [*map(rows.column, given), pa.array(np.diff(run.first_word).astype(np.int64)), pa.array(removed.astype(np.int64)),
         pa.array(texts, pa.binary()).cast(pa.string())], [*given, *_RESULTS.names])


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove each word that lies in a ``window``-word passage which also starts earlier.

    Earlier means in a document of smaller ``doc_id``, or before it in the same document.
    Passages are judged on the texts as given. ``docs`` needs ``doc_id`` (an integer) and
    ``text``. Returns its rows and columns with ``n_words``, ``n_removed`` and ``kept_text``
    (the remaining words joined by one space), which replace earlier columns of these names.
    All columns travel with the text, so select the needed ones first.

    A null text has no words. A row without id is kept whole and hides nothing in others.
    Rows that share an id count as one document: repeated rows get the same result. Texts
    shorter than a window lose nothing. Windows are told apart by 64-bit hashes.
    """
    base = docs.drop(*_MARKS, *_RESULTS.names).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    leads = (base.where("doc_id is not null").groupBy(F.unhex(F.md5("text")).alias("copy")).agg(F.min("doc_id").alias("doc_id"))
             .select("doc_id").distinct().withColumn("_leads", F.lit(True)))
    texts = base.join(leads, "doc_id", "left")

    singles = (texts.mapInArrow(_first_level(window), "anchor bigint, doc_id bigint, n bigint")
               .groupBy("anchor").agg(F.sum("n").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
               .groupBy("doc_id").agg(F.collect_list("anchor").alias("_singles")))
    narrowed = texts.join(singles, "doc_id", "left")

    firsts = (narrowed.mapInArrow(_second_level(window), "passage bigint, doc_id bigint, start int")
              .groupBy("passage").agg(F.min(F.struct("doc_id", "start")).alias("at"))
              .groupBy("at.doc_id").agg(F.collect_list("at.start").alias("_firsts")))
    return narrowed.join(firsts, "doc_id", "left").mapInArrow(_cut(window), T.StructType([*base.schema, *_RESULTS]))
