"""Count the tokens of a byte-pair vocabulary in whole texts, many at a time.

Texts are split at single spaces, where a pre-token always begins, and the distinct words are
split further as the vocabulary's pattern does. The distinct new pre-tokens of many texts
become one ragged array of symbols. In each round every sequence merges all places of
its lowest-ranked pair at once; a merge can only make pairs of higher rank, so this gives the
same symbols as merging one by one. What is left when no pair has a rank are the tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for texts in ASCII, in classes that the faster standard library knows.
ASCII_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"
KNOWN = 1_000_000
# Texts are counted together up to this number of characters.
TOGETHER = 4_000_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for the letters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return [chr(b) if b in plain else chr(256 + rest.index(b)) for b in range(256)]


def read_vocabulary(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, int, list[str]]:
    """Merges and special tokens of a byte-level vocabulary in the JSON format of ``tokenizers``.

    Returns the symbol of each byte, the known pairs as sorted keys, rank and merged symbol of
    each pair (two columns), the factor of a pair's first symbol in its key, and the special
    tokens.
    """
    with open(path, encoding="utf-8") as file:
        given = json.load(file)
    ids = given["model"]["vocab"]
    width = max(ids.values()) + 1
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in given["model"]["merges"]]
    keys = np.array([ids[a] * width + ids[b] for a, b in pairs], np.int64)
    results = np.array([[rank, ids[a + b]] for rank, (a, b) in enumerate(pairs)], np.int64)
    order = np.argsort(keys)
    letters = np.array([ids[letter] for letter in byte_letters()], np.int64)
    return letters, keys[order], results[order], width, [t["content"] for t in given["added_tokens"]]


def merged_sizes(tokens: list[bytes], letters: np.ndarray, keys: np.ndarray, results: np.ndarray, width: int) -> np.ndarray:
    """How many symbols are left of each byte string once no pair can be merged."""
    sizes = np.array([len(t) for t in tokens], np.int64)
    final = sizes.copy()
    symbols = letters[np.frombuffer(b"".join(tokens), np.uint8)]
    owner = np.repeat(np.arange(len(tokens)), sizes)
    never = len(keys)
    # For each symbol, the place in the vocabulary and the rank of its pair with the next one.
    pair, rank = np.zeros(len(symbols), np.int64), np.full(len(symbols), never)
    new = np.arange(len(symbols) - 1)
    while len(symbols) > 1:
        key = symbols[new] * width + symbols[new + 1]
        pair[new] = at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        rank[new] = np.where((keys[at] == key) & (owner[new] == owner[new + 1]), results[at, 0], never)
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        least = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(owner)]))
        here = np.flatnonzero((rank == least) & (rank < never))
        if not len(here):
            break
        # Of neighbouring places, as in a run of one letter, only every second can merge.
        start = np.r_[True, (np.diff(here) > 1) | (np.diff(rank[here]) != 0)]
        run = np.flatnonzero(start)
        here = here[(np.arange(len(here)) - np.repeat(run, np.diff(np.r_[run, len(here)]))) % 2 == 0]
        symbols[here] = results[pair[here], 1]
        stay = least < never
        final -= np.bincount(owner[here], minlength=len(tokens))
        stay[here + 1] = False
        changed = np.zeros(len(symbols), bool)
        changed[here] = changed[np.maximum(here - 1, 0)] = True
        symbols, owner, pair, rank, changed = symbols[stay], owner[stay], pair[stay], rank[stay], changed[stay]
        rank[-1:] = never
        new = np.flatnonzero(changed[:-1])
    return final


class _Counter:
    """Counts tokens and remembers the counts of words and pre-tokens it has seen."""

    def __init__(self, letters: np.ndarray, keys: np.ndarray, results: np.ndarray, width: int, special: list[str]):
        self.merges = letters, keys, results, width
        self.find, self.find_ascii = regex.compile(PATTERN).findall, re.compile(ASCII_PATTERN).findall
        self.parts = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.wide = re.compile(r"\s\s").search
        self.words: dict[str, int] = {}
        self.tokens: dict[str, int] = {}

    def split(self, text: str) -> list[str]:
        return (self.find_ascii if text.isascii() else self.find)(text)

    def learn(self, words: set[str]) -> None:
        """Count the tokens of new words, all at once."""
        if len(self.words) + len(self.tokens) > KNOWN:
            self.words, self.tokens = {}, {}
        split = {word: self.split(word) for word in words.difference(self.words)}
        new = list(set().union(*split.values()).difference(self.tokens))
        if new:
            self.tokens.update(zip(new, merged_sizes([t.encode() for t in new], *self.merges).tolist()))
        self.words.update((word, sum(map(self.tokens.__getitem__, tokens))) for word, tokens in split.items())

    def totals(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        cut = [[self.cut(piece) for piece in self.parts.split(text)] for text in texts]
        self.learn(set().union(*(words for pieces in cut for words in pieces)))
        return [sum(sum(map(self.words.__getitem__, words)) for words in pieces) + len(pieces) - 1 for pieces in cut]

    def cut(self, text: str) -> list[str]:
        """Stretches of a text that can be split into pre-tokens on their own."""
        if self.wide(text) or text != text.strip():
            return self.split(text)
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)]


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of each text, without added begin or end tokens.

    ``vocabulary`` is the path of a byte-level JSON vocabulary. Its special tokens count as one
    where they stand in a text. A null text is empty; texts are never cut.
    """
    held = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(*held.value)
        for batch in batches:
            texts, totals, first, size = batch.column("text").fill_null(""), [], 0, 0
            lengths = pc.utf8_length(texts).to_pylist()
            for last, length in enumerate(lengths, 1):
                size += length
                if size >= TOGETHER or last == len(lengths):
                    totals += counter.totals(texts.slice(first, last - first).to_pylist())
                    first, size = last, 0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(totals, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
