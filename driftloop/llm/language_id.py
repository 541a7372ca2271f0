"""Identify the language of whole texts by their character n-grams.

A text is a sparse vector: counts of its hashed 1- to 3-grams, weighted by inverse document
frequency and scaled to length one. Document frequencies come from every labelled text. The
weights are a multinomial logistic regression, trained by follow-the-regularised-leader with
elastic-net penalties on a bounded sample of each language; a temperature fitted on texts kept out of
that training turns its scores into calibrated chances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 16
ORDERS = 3
UNKNOWN = "und"


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that the text's n-grams fall into, and how many fall into each."""
    letters = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    mix = np.zeros(len(letters), np.uint32)
    for order in range(1, min(ORDERS, len(letters)) + 1):
        mix = (mix[:len(letters) - order + 1] + letters[order - 1:] + np.uint32(order)) * np.uint32(0x9E3779B1)
        mix ^= mix >> np.uint32(15)
        counts += np.bincount(mix & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    at = np.flatnonzero(counts)
    return at.astype(np.int32), counts[at]


def _vector(at: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    values = counts * rarity[at]
    return values / np.sqrt((values * values).sum())


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def train(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, passes: int = 5,
          rate: float = 1.0, l1: float = 0.002, l2: float = 0.01) -> np.ndarray:
    """Follow-the-regularised-leader weights, one row for each bucket and one for the bias."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at: np.ndarray) -> np.ndarray:
        some = z[at]
        return np.where(np.abs(some) <= l1, 0.0, (np.sign(some) * l1 - some) / ((1 + np.sqrt(n[at])) / rate + l2))

    for turn in range(passes):
        for i in np.random.default_rng(turn).permutation(len(vectors)):
            at, values = np.append(vectors[i][0], BUCKETS), np.append(vectors[i][1], 1.0)
            now = weights(at)
            miss = _softmax(values @ now)
            miss[labels[i]] -= 1
            slope = values[:, None] * miss
            grown = n[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / rate * now
            n[at] = grown
    return weights(np.arange(BUCKETS + 1))


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are most likely.

    As if two more texts had been seen, one of them wrong, so that a model without a miss
    on few texts is not taken to be certain.
    """
    def loss(t: float) -> float:
        logs = np.log(np.maximum(_softmax(scores / t), 1e-12))
        right = logs[np.arange(len(labels)), labels]
        miss = 1 / (len(labels) + 2)
        return -((1 - miss) * right + miss * (logs.sum(1) - right) / max(1, logs.shape[1] - 1)).mean()

    return min(np.geomspace(0.02, 20, 120), key=loss) if len(labels) else 1.0


class LanguageModel:
    """Languages, weights and temperature; scores any text."""

    def __init__(self, languages: list[str], rarity: np.ndarray, weights: np.ndarray, divisor: float):
        self.languages, self.rarity, self.weights, self.divisor = languages, rarity, weights, divisor

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        at, counts = ngrams(text)
        chances = _softmax((_vector(at, counts, self.rarity) @ self.weights[at] + self.weights[-1]) / self.divisor)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """How many texts hold each bucket, and how many texts there are."""
    part = 4096

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(BUCKETS + part, np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                held[ngrams(text.as_py())[0]] += 1
                n += 1
        held[BUCKETS] = n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS // part + 1)), pa.array(list(held.reshape(-1, part)))], ["part", "held"])

    rows = texts.select("text").mapInArrow(count, "part bigint, held array<bigint>")
    sums = rows.select("part", F.posexplode("held")).groupBy("part", "pos").agg(F.sum("col").alias("n")).where("n > 0").collect()
    held = np.zeros(BUCKETS + part, np.int64)
    for r in sums:
        held[r["part"] * part + r["pos"]] = r["n"]
    return held[:BUCKETS], int(held[BUCKETS])


def fit_languages(labelled: DataFrame, sample: int = 400) -> LanguageModel:
    """Learn to tell the languages of ``labelled`` apart from its ``text`` and ``lang``.

    About ``sample`` different texts of each language train the weights, chosen by a hash of the
    text, however often texts repeat; every labelled text counts towards document frequencies. Rows without language or without
    a letter in their text are left out.
    """
    usable = labelled.select("text", "lang").where("lang is not null and text is not null").where(F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS + 1, 0)), 1.0)
    held, n = _document_frequencies(usable)
    rarity = np.log((1 + n) / (1 + held)) + 1

    share: Column = F.lit(0)
    for language, size in sizes.items():
        share = F.when(F.col("lang") == language, F.lit(min(1_000_000, 1_000_000 * sample // max(1, size) + 1))).otherwise(share)
    chosen = usable.withColumn("key", F.xxhash64("text")).where(F.pmod("key", F.lit(1_000_000)) < share).dropDuplicates(["lang", "key"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngrams(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("key"), pa.array([at for at, _ in found], pa.list_(pa.int32())),
                 pa.array([counts for _, counts in found], pa.list_(pa.int64()))], ["lang", "key", "at", "counts"])

    rows = chosen.select("lang", "key", "text").mapInArrow(
        vectors, "lang string, key bigint, at array<int>, counts array<bigint>").toArrow().sort_by([("key", "ascending"), ("lang", "ascending")])
    found = []
    for at, counts in zip(rows.column("at"), rows.column("counts")):
        at = at.values.to_numpy(zero_copy_only=False)
        found.append((at, _vector(at, counts.values.to_numpy(zero_copy_only=False), rarity)))
    labels = np.array([languages.index(lang) for lang in rows.column("lang").to_pylist()], np.int64)
    tests = np.arange(len(found)) % 5 == 4
    weights = train([v for v, test in zip(found, tests) if not test], labels[~tests], len(languages))
    scores = np.array([found[i][1] @ weights[found[i][0]] + weights[-1] for i in np.flatnonzero(tests)]).reshape(-1, len(languages))
    return LanguageModel(languages, rarity.astype(np.float32), weights.astype(np.float32), temperature(scores, labels[tests]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the calibrated chance) to each row of ``docs``.

    Only ``text`` is looked at; earlier columns of the two names are replaced. A text that is
    null or has no letter is ``und`` with score 0, as is every text if the model has learned
    no language.
    """
    held = docs.sparkSession.sparkContext.broadcast((model.languages, model.rarity, model.weights, model.divisor))
    docs = docs.drop("lang_pred", "score")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*held.value)
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(look, T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
