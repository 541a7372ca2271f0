"""Byte-pair encoding and decoding of whole texts by a transducer that is built as it is used.

A text's tokens up to some byte depend on what follows, but only for a few bytes. The encoder
reads a pre-token byte by byte and keeps the borders at which a token may have begun that is
not complete yet. These open borders are one state of a deterministic transducer; its steps are
worked out from the merges when they are first taken, and kept. Once no earlier border is open,
all tokens up to there are decided and go out.

Two tokens may stand side by side if no merge across their border comes before the merges that
formed them. A row of tokens in which this holds for all neighbours is the encoding, so exactly
one token can end at each byte.

The decoder turns ids back into bytes piece by piece and feeds them to an incremental UTF-8
decoder, which holds back the bytes of a character that the next piece completes.
"""

from __future__ import annotations

import base64
import codecs
import re
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftloop.llm.token_counts import ASCII_PATTERN, PATTERN

# Steps, and words with their tokens, that a worker keeps before it starts anew.
KNOWN = 1_000_000
# Ids that are decoded at once.
PIECE = 65_536
START = (-1, 0)


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Encoder:
    """Token ids of texts. What it has learnt stays with it, also from one task to the next.

    ``states`` holds, for each state, its open borders as a flat row: the token that ends at the
    border, then the place in the tree of all tokens that the bytes since then lead to.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.bytes_of = ranks, {rank: token for token, rank in ranks.items()}
        self.tree: dict[int, int] = {}
        self.token_at: dict[int, int] = {}
        for token, rank in ranks.items():
            place = 0
            for byte in token:
                place = self.tree.setdefault(place << 8 | byte, len(self.tree) + 1)
            self.token_at[place] = rank
        self.inner = {key >> 8 for key in self.tree}
        self.halves: dict[int, tuple[int, int]] = {}
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, bytes] = {}
        self.tokens: dict[str, bytes] = {}
        self.states, self.numbers = [START], {START: 0}
        self.steps: dict[int, tuple[int, int, bool]] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}

    def split(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes ``token``."""
        if token not in self.halves:
            text = self.bytes_of[token]
            cuts = [(self.ranks[text[:i]], self.ranks[text[i:]]) for i in range(1, len(text)) if text[:i] in self.ranks and text[i:] in self.ranks]
            self.halves[token] = next((a, b) for a, b in cuts if max(a, b) < token and self.may_meet(a, b, token))
        return self.halves[token]

    def may_meet(self, a: int, b: int, before: float = float("inf")) -> bool:
        """Whether no merge ranked under ``before`` joins the end of token ``a`` to the start of ``b``.

        The merges that formed both are undone from the last to the first. At every stage the two
        symbols at the border must not have a merge that comes before the one just undone.
        """
        texts, ranks = self.bytes_of, self.ranks
        while True:
            left, right = texts[a], texts[b]
            if ranks.get(left + right, before) < before:
                return False
            if len(left) == len(right) == 1:
                return True
            # Of equal merges the left one comes first.
            if len(right) == 1 or (len(left) > 1 and a > b):
                before, a = a, self.split(a)[1]
            else:
                before, b = b + 1, self.split(b)[0]

    def step(self, state: int, byte: int) -> tuple[int, int, bool]:
        """The state after one more byte, the token that ends there, and whether all before it is decided."""
        after, ended, borders = [], -1, iter(self.states[state])
        for last, place in zip(borders, borders):
            place = self.tree.get(place << 8 | byte)
            if place is None:
                continue
            if place in self.inner:
                after += last, place
            token = self.token_at.get(place)
            if token is not None and ended < 0:
                pair = last, token
                fits = self.neighbours.get(pair)
                if fits is None:
                    fits = self.neighbours[pair] = last < 0 or self.may_meet(last, token)
                if fits:
                    ended = token
        found = (*after, ended, 0)
        number = self.numbers.setdefault(found, len(self.states))
        if number == len(self.states):
            self.states.append(found)
        return number, ended, not after

    def pre_token(self, text: str) -> tuple[int, ...]:
        """The ids of one pre-token, by a walk over its bytes."""
        state, out, ended, steps = 0, [], [], self.steps
        for byte in text.encode():
            key = state << 8 | byte
            step = steps.get(key)
            if step is None:
                step = steps[key] = self.step(state, byte)
            state, token, decided = step
            ended.append(token)
            if decided:
                out += self.row(ended)
                ended = []
        return *out, *self.row(ended)

    def row(self, ended: list[int]) -> list[int]:
        """The tokens up to the last byte, from the token that ends at each byte."""
        at, out = len(ended), []
        while at:
            out.append(ended[at - 1])
            at -= len(self.bytes_of[out[-1]])
        return out[::-1]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, four bytes each."""
        if len(self.words) + len(self.steps) > KNOWN:
            self.forget()
        words, tokens = stretches(text), self.tokens
        for word in set(words).difference(self.words):
            parts = pre_tokens(word)
            for part in parts:
                if part not in tokens:
                    tokens[part] = array("i", self.pre_token(part)).tobytes()
            self.words[word] = tokens[parts[0]] if len(parts) == 1 else b"".join(map(tokens.__getitem__, parts))
        return b"".join(map(self.words.__getitem__, words))


pre_tokens_of_any = regex.compile(PATTERN).findall
pre_tokens_of_ascii = re.compile(ASCII_PATTERN).findall
wide = re.compile(r"\s\s").search


def pre_tokens(text: str) -> list[str]:
    return (pre_tokens_of_ascii if text.isascii() else pre_tokens_of_any)(text)


def stretches(text: str) -> list[str]:
    """Stretches of a text whose pre-tokens don't depend on each other.

    A single space always begins a pre-token, which lets most texts be cut without a pattern.
    """
    if wide(text) or text != text.strip():
        return pre_tokens(text)
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)] if text else []


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` of each text, without special tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. ``vocabulary`` is the path
    of a ``.tiktoken`` file. A null or empty text has no ids; texts are never cut, and a row's
    result depends on its own text alone.
    """
    held = docs.sparkSession.sparkContext.broadcast({"ranks": read_ranks(vocabulary)})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The encoder stays in the worker's copy of the ranks, so that later tasks find it there.
        kept = held.value
        encoder = kept["encoder"] = kept.get("encoder") or Encoder(kept["ranks"])
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") for text in batch.column("text")]
            bounds = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        encode, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` as given, and the ``text`` that the ids stand for.

    Null ids are an empty text. Bytes that form no character, and ids that the vocabulary doesn't
    know, become U+FFFD.
    """
    held = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in read_ranks(vocabulary).items()})

    def text_of(ids: np.ndarray) -> str:
        decoder, tokens, parts = codecs.getincrementaldecoder("utf-8")("replace"), held.value, []
        rest = iter(ids.tolist())
        while piece := list(islice(rest, PIECE)):
            parts.append(decoder.decode(b"".join([tokens.get(i, b"\xff") for i in piece])))
        return "".join([*parts, decoder.decode(b"", final=True)])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            texts = [text_of(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else "" for row in ids]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, text string")
