"""Removal of repeated passages and byte strings, against plain scans of small corpora."""

import random

import numpy as np
import pytest

from driftloop.llm.arrays import RollingHash
from driftloop.llm.substring_dedup import drop_repeated_passages
from driftloop.llm.suffix_dedup import drop_repeated_bytes, suffix_order


def scan(rows, size, split):
    """What is left of each text once units covered by an earlier window are gone."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        units = split((text or "").encode())
        gone = [False] * len(units)
        for i in range(len(units) - size + 1):
            window = tuple(units[i:i + size])
            if window in seen:
                gone[i:i + size] = [True] * size
            seen.add(window)
        out[doc_id] = (len(units), sum(gone), [u for u, g in zip(units, gone) if not g])
    return out


@pytest.fixture(scope="module")
def corpus():
    """Made up for the test: random words with shared passages, copies, runs and odd texts."""
    draw = random.Random(5)
    passages = [" ".join(draw.choice(["ab", "c", "dé", "ef", "g"]) + str(draw.randrange(9)) for _ in range(draw.randrange(5, 60))) for _ in range(12)]
    rows = [(i, draw.choice(" \n\t").join(draw.choices(passages, k=draw.randrange(1, 6)))) for i in range(60)]
    return [*rows, (100, None), (101, ""), (102, "a " * 300), (103, "a" * 500), (104, rows[3][1]), (105, rows[3][1]), (-4, rows[3][1] + " end"), (106, " \n ")]


@pytest.mark.parametrize("window", [4, 20])
def test_passages_equal_a_plain_scan(texts, corpus, window):
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in drop_repeated_passages(texts(corpus), window).collect()}
    want = {i: (n, gone, b" ".join(kept).decode()) for i, (n, gone, kept) in scan(corpus, window, bytes.split).items()}
    assert got == want
    assert sum(gone for _, gone, _ in want.values()) > 100


@pytest.mark.parametrize("length", [12, 100])
def test_bytes_equal_a_plain_scan(texts, corpus, length):
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], list(r["kept"])) for r in drop_repeated_bytes(texts(corpus), length).collect()}
    assert got == scan(corpus, length, list)


def test_rows_without_id_and_repeated_rows(texts):
    text = " ".join(map(str, range(30)))
    for operator, size in ((drop_repeated_passages, 20), (drop_repeated_bytes, 50)):
        removed = [(r["doc_id"], r["n_removed"]) for r in operator(texts([(None, text), (1, text), (1, text), (2, text)]), size).collect()]
        assert sorted(removed, key=str) == sorted([(None, 0), (1, 0), (1, 0), (2, 30 if size == 20 else len(text))], key=str)
        assert operator(texts([]), size).collect() == []


def test_suffix_order_sorts_by_bytes():
    text = b"banana bandana banana bananas " * 4
    data, roll = np.frombuffer(text, np.uint8), RollingHash()
    starts = np.arange(len(text) - 20)
    order = suffix_order(roll, data, roll.prefix(roll.letters[data]), starts, 20)
    assert order.tolist() == sorted(starts.tolist(), key=lambda i: text[i:i + 20])
