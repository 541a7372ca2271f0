"""Decontamination, mixing, languages, quality rules and licences on small tables."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from driftloop.llm import license_scan
from driftloop.llm.decontaminate import find_benchmark_passages
from driftloop.llm.language_id import fit_languages, identify_languages
from driftloop.llm.license_scan import find_licences
from driftloop.llm.mixing import mix_sources, poisson_steps, repetition_rates
from driftloop.llm.quality_rules import apply_quality_rules


@pytest.mark.parametrize("block", [500_000, 3])
def test_benchmark_passages(spark, texts, block):
    long = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(7, long), (8, "Short, item"), (9, None), (10, "..."), (None, "alpha"), (8, "Short, item")], "item_id bigint, text string")
    docs = texts([(1, f"Start {long.upper()}! end"), (2, long[4:]), (3, "two three four five six seven eight nine ten"),
                  (4, "a SHORT-item; and short item"), (5, None), (6, ""), (7, "alpha Ésix")])
    got = {r["doc_id"]: (r["n_words"], [tuple(s) for s in r["spans"]], r["items"]) for r in find_benchmark_passages(docs, items, 10, block).collect()}
    assert got == {1: (14, [(1, 13)], ["7"]), 2: (11, [(0, 11)], ["7"]), 3: (9, [], []), 4: (6, [(1, 3), (4, 6)], ["8"]),
                   5: (0, [], []), 6: (0, [], []), 7: (2, [], [])}
    assert find_benchmark_passages(texts([]), items).collect() == []
    assert find_benchmark_passages(docs, items.limit(0)).where("size(spans) > 0").count() == 0


def test_poisson_steps_follow_the_distribution():
    for rate in (0.3, 4.0, 900.0):
        first, steps = poisson_steps(rate)
        chances = [steps[0], *(b - a for a, b in zip(steps, steps[1:]))]
        assert math.isclose(sum((first + i) * p for i, p in enumerate(chances)), rate, rel_tol=1e-6)
        assert math.isclose(steps[-1], 1.0, abs_tol=1e-9)
    assert poisson_steps(0.0) == (0, [1.0])


def test_sources_reach_their_shares(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.expr("case when id % 10 < 8 then 'a' when id % 10 < 9 then 'b' end").alias("source"), F.lit(1).alias("copy"))
    rates = {r["source"]: r["rate"] for r in repetition_rates(docs, {"a": 2.0}).collect()}
    assert rates == pytest.approx({"a": 0.625, "b": 2.5, None: 2.5})
    mixed = mix_sources(docs, {"a": 2.0})
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sizes["a"] == pytest.approx(10_000, rel=0.05) and sizes["b"] == pytest.approx(5_000, rel=0.05) and sizes[None] == pytest.approx(5_000, rel=0.05)
    rows = [tuple(r) for r in mixed.collect()]
    assert Counter(rows) == Counter(tuple(r) for r in mix_sources(docs.repartition(7), {"a": 2.0}).collect())
    assert len(set(rows)) == len(rows)
    assert mix_sources(docs.limit(0)).collect() == []


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = fit_languages(docs.where("doc_id % 4 <> 1"), sample=60)
    tests = identify_languages(docs.where("doc_id % 4 = 1").withColumn("score", F.lit("old")), model)
    assert tests.where("lang = lang_pred").count() >= 0.98 * tests.count()
    assert tests.where("score < 0 or score > 1").count() == 0


def test_texts_without_language(texts):
    odd = texts([(1, None), (2, ""), (3, "12 %"), (4, "word"), (None, "word")])
    got = [(r["doc_id"], r["lang_pred"]) for r in identify_languages(odd, fit_languages(odd)).collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "und"), (None, "und")]


def measures(text):
    text = text or ""
    words, lines = re.findall(r"[^ \t-\r]+", text), [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


def test_quality_measures_and_verdict(texts):
    good = "the house of the old man is by the river and " + " ".join(f"word{i} in" for i in range(40))
    rows = [(1, None), (2, ""), (3, "a b c a b c a"), (4, "x\nx\n \ny\nx"), (5, "## é | <b> k"), (6, good), (7, good.replace(" ", "$$ ")), (8, "a b " * 60), (9, "a b")]
    found = {r["doc_id"]: r for r in apply_quality_rules(texts(rows)).collect()}
    for i, text in rows:
        assert tuple(found[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == measures(text)
    assert [i for i in found if found[i]["kept"]] == [6]
    assert [found[i]["base_failed"] for i in (6, 7, 8, 9)] == [False, False, True, True]


def test_licence_notices(texts):
    plain = [(i, f"The committee met on day {i} to talk of the new road.\nNo version of the plan was under way, and work is at rest.") for i in range(60)]
    notices = [(100, "Text.\nReleased under the MIT License."), (101, "Licensed under the Apache License, Version 2.0."),
               (102, "This work is licensed under the GNU General Public License, version 3."), (103, None), (104, "")]
    got = {(r["doc_id"], r["paragraph"], r["family"]) for r in find_licences(texts(plain + notices)).collect()}
    assert got == {(100, 1, "MIT"), (101, 0, "Apache-2.0"), (102, 0, "GPL")}
    assert find_licences(texts([])).collect() == []


def test_wrapped_licence_notices(texts):
    plain = [(i, f"The committee met on day {i} to talk of the new road.\nNo version of the plan was under way, and work is at rest.") for i in range(60)]
    mit = """Copyright (c) 2020 The Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    bsd = """# Copyright 2020 The Authors.
# All rights reserved.
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are
# met:
#
# * Redistributions of source code must retain the above copyright notice."""
    gpl = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */"""
    parted = "Permission is hereby granted, free of charge, to any person\n\nobtaining a copy of this software and associated documentation files"
    docs = texts(plain + [(100, mit), (101, bsd), (102, gpl), (103, parted), (None, mit)])
    got = sorted(((r["doc_id"] or 0, r["paragraph"], r["family"]) for r in find_licences(docs).collect()))
    assert got == [(0, 2, "MIT"), (100, 2, "MIT"), (101, 2, "BSD"), (102, 1, "GPL")]


def test_one_ordinary_line_like_a_licence_moves_no_bar(texts):
    plain = [(i, f"The committee met on day {i} to talk of the new road.") for i in range(300)]
    like = [(1000 + i, f"modification, are permitted provided that the following conditions of rule {i}") for i in range(6)]
    notices = [(2000, "Released under the MIT License."), (2001, "Licensed under CC BY 4.0"), (2002, "Use of this source code is governed by a BSD-style license")]
    for rows in (plain + notices, plain + like + notices):
        assert {(r["doc_id"], r["family"]) for r in find_licences(texts(rows)).collect()} == {(2000, "MIT"), (2001, "CC-BY"), (2002, "BSD")}


def test_needed_score_withstands_an_outlier(spark, monkeypatch):
    monkeypatch.setattr(license_scan, "_scored", lambda model, rows: rows.withColumnRenamed("words", "score"))
    notices, plain = spark.createDataFrame([(0.9,)] * 5, "words double"), [(0.1,)] * 9
    for ordinary in (plain, plain + [(0.99,)]):
        assert license_scan.least_score(None, notices, spark.createDataFrame(ordinary, "words double")) == pytest.approx(0.5)
