"""Token round trips, source divergence and shared beginnings against plain versions of them."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import tiktoken

from driftloop.llm.byte_pairs import decode_ids, encode_texts, read_ranks
from driftloop.llm.conversation_trie import conversation_turns, shared_beginnings
from driftloop.llm.parentheses import closing, least_between
from driftloop.llm.source_divergence import audit_sources
from driftloop.llm.term_transducer import TermTransducer, compile_terms
from driftloop.llm.token_counts import PATTERN


def test_byte_pairs_equal_the_library_and_decode_to_the_text(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    draw = random.Random(3)
    noise = ["".join(chr(draw.choice([97, 98, 32, draw.randrange(33, 127), draw.randrange(0x400, 0x500), draw.randrange(0x4e00, 0x4f00)])) for _ in range(80)) for _ in range(40)]
    rows = ["", None, "a" * 5000, "  x  y ", "don't DON'T\n\n  a\t", "漢字かな交じり文" * 300, "🙂🙂 é ½", "<|endoftext|>", " ", *noise]
    done = {r["doc_id"]: (r["ids"], r["text"]) for r in decode_ids(encode_texts(texts(list(enumerate(rows))), path), path).collect()}
    assert done == {i: (library.encode_ordinary(text or ""), text or "") for i, text in enumerate(rows)}
    assert encode_texts(texts([]), path).collect() == []


def test_decoding_joins_split_characters_and_marks_unknown_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = read_ranks(path)
    halves = [ranks[bytes([b])] for b in "é".encode()]
    rows = spark.createDataFrame([(1, halves * 40_000), (2, halves[:1]), (3, [10**8]), (4, None)], "doc_id bigint, ids array<int>")
    assert {r["doc_id"]: r["text"] for r in decode_ids(rows, path).collect()} == {1: "é" * 40_000, 2: "�", 3: "�", 4: ""}


def test_transducer_gives_the_place_of_each_term():
    draw = random.Random(1)
    terms = sorted({"".join(draw.choices(["en", "er", "é", "a", "tion"], k=draw.randrange(1, 6))).encode() for _ in range(800)})
    vocabulary = TermTransducer(*compile_terms(terms))
    words = [*terms, b"x", b"ent", b"a" * 500, terms[5] + b"q"]
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    starts = np.cumsum([0, *(len(w) + 1 for w in words[:-1])])
    state, first = vocabulary.enter(b"")
    got = vocabulary.ordinals(data, starts, np.full(len(words), state), np.full(len(words), first))
    assert got.tolist() == [terms.index(w) if w in terms else -1 for w in words]
    empty = TermTransducer(*compile_terms([]))
    assert empty.ordinals(data, starts, np.full(len(words), empty.enter(b"a")[0]), starts).tolist() == [-1] * len(words)


def plain_audit(rows, least, top):
    """The same table from whole counts in memory."""
    found, used, sources, out = defaultdict(Counter), defaultdict(Counter), defaultdict(set), set()
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        found[lang or ""].update(set(terms))
        used[lang or "", source or ""].update(terms)
        sources[lang or ""].add(source or "")
    for lang, names in sources.items():
        kept = [t for t, n in found[lang].items() if n >= least]

        def shares(counts):
            return {t: 1 + 10**9 * (counts[t] + 5) // (sum(counts[k] for k in kept) + 5 * len(kept)) for t in kept}

        own, common = {s: shares(used[lang, s]) for s in names}, shares(sum((used[lang, s] for s in names), Counter()))
        for s in names:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in names - {s})
            terms = sorted((common[t] - own[s][t], t) for t in kept if used[lang, s][t] and own[s][t] > common[t])[:top]
            out |= {(lang, s, part, item, -value, i) for part, ranked in (("pair", pairs), ("term", terms)) for i, (value, item) in enumerate(ranked, 1)}
    return out


def test_source_divergence_equals_plain_counts(spark):
    draw = random.Random(2)
    words = [*"abcdefgh", "Été", "ÉTÉ", "x1y", "the", "The"]
    rows = [(" ".join(draw.choices(words, k=draw.randrange(30))), draw.choice(["en", "de", None, "x:"]), draw.choice(["s1", "s2", None, "é"])) for _ in range(150)]
    rows += [(None, "en", "s9"), ("", "fr", "s1"), ("only here", "fr", "s2"), ("a " * 20_000, "en", "s1"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "text string, lang string, source string, n int, ordinal int")
    for block in (500_000, 7):
        got = audit_sources(docs, least=5, top=4, block=block).collect()
        assert {tuple(r) for r in got} == plain_audit(rows, 5, 4) and len(got) == len(plain_audit(rows, 5, 4))
    assert audit_sources(docs.where("false")).collect() == []


def test_parentheses():
    steps = np.array([{"(": 1, ")": -1}[c] for c in "(()((())())())"])
    opens, stack, want = np.flatnonzero(steps > 0), [], {}
    for i, step in enumerate(steps):
        if step > 0:
            stack.append(i)
        else:
            want[stack.pop()] = i
    assert closing(steps, opens).tolist() == [want[i] for i in opens]
    values = np.array([5, 3, 8, 1, 9, 2])
    starts, ends = np.array([(i, j) for i in range(6) for j in range(i + 1, 7)]).T
    assert least_between(values, starts, ends).tolist() == [values[i:j].min() for i, j in zip(starts, ends)]


def plain_tree(conversations):
    """The same rows from all beginnings held in memory."""
    members, below = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for start in members:
        if start:
            below[start[:-1]].append(start)
    leaves, saved, out = {}, {}, set()
    for start in sorted(members, key=len, reverse=True):
        ids = members[start]
        leaves[start] = sum(leaves[b] for b in below[start]) or 1
        saved[start] = sum(saved[b] for b in below[start]) + (len(ids) - 1) * (len(start[-1][1].split()) if start else 0)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(start))
        out.add((ids[0], len(start), members[start[:-1]][0] if start else None, len(ids), len(below[start]), leaves[start], saved[start], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_shared_beginnings_equal_a_plain_tree(spark):
    # Made-up chat turns; with many shards every border between them is tested.
    draw = random.Random(4)
    conversations = {i: tuple((draw.choice(["user", "bot"]), draw.choice(["a b", "c", ""])) for _ in range(draw.randrange(1, 6))) for i in range(-3, 200)}
    conversations |= {i: conversations[1] for i in range(70_000, 70_040)} | {500: (("user", "deep"),) * 300}
    rows = [(i, None if n == 0 else n, role, text or None, 1) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id bigint, turn int, role string, text string, n int")
    turns = conversation_turns(table)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = shared_beginnings(turns).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = plain_tree(conversations)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    silent = spark.createDataFrame([(7, [])], turns.schema)
    assert [tuple(r)[:7] for r in shared_beginnings(silent).collect()] == [(7, 0, None, 1, 0, 1, 0)]
    assert shared_beginnings(turns.where("false")).collect() == []
