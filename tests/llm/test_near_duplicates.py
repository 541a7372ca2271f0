import random

import pytest

from driftloop.llm import simhash
from driftloop.llm.components import components


def reference_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    hashes = [simhash.xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def closest(nodes, linked):
    """The least node each one reaches."""
    roots = {}
    for start in sorted(nodes):
        todo = [start] if start not in roots else []
        while todo:
            node = todo.pop()
            if node not in roots:
                roots[node] = start
                todo += [other for other in nodes if linked(node, other)]
    return roots


@pytest.mark.parametrize("crowd", [1000, 2])
def test_groups_equal_all_comparisons(texts, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    draw = random.Random(1)
    base = [str(draw.randrange(500)) for _ in range(200)]
    rows = [(i, " ".join(w if draw.random() > 0.01 else "X" for w in base)) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "Two words"), (53, "two WORDS"), (54, "É"), (55, "é")]
    prints = {i: reference_fingerprint(t) for i, t in rows}
    roots = closest(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r["doc_id"]: (r["bits"] % (1 << 64), r["component_id"]) for r in simhash.near_duplicates(texts(rows)).collect()}
    assert got == {i: (prints[i], roots[i]) for i in prints}
    assert 1 < len(set(roots.values())) < len(rows)


def test_variants_do_not_pass_through_the_driver(spark):
    pairs = simhash.near_pairs(spark.createDataFrame([(0,), (1,), (255,)], "bits bigint"))
    assert [tuple(r) for r in pairs.collect()] == [(0, 1)]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_empty_table(texts):
    assert simhash.near_duplicates(texts([])).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(i, 7) for i in range(1000, 1100)] + [(5, 5), (None, 3)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()}
    assert {got[i] for i in range(101, 161)} == {100}
    assert {got[i] for i in range(1000, 1100)} == {7}
    assert 3 not in got and 5 not in got
