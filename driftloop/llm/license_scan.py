"""Find licence notices in text: a trained paragraph classifier, confirmed by templates.

A notice is a line, or a sentence wrapped over several, that holds most words of a template. It is a sparse vector of the
words and word pairs it shares with the templates. A multinomial logistic regression with
elastic-net penalty tells licence families apart from ordinary text. The chance a prediction
needs is set on rows the training did not see, and the notice must match the family it predicts. All of it runs as built-in
expressions and JVM transformers.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NONE = "none"
FEATURES = 1 << 13
SAMPLE = 4000

# Family: sentences by which licences and notices of it are recognised.
TEMPLATES: dict[str, list[str]] = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "SPDX-License-Identifier: Apache-2.0"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD 3-Clause License", "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0"],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Licensed under CC BY-NC 4.0"],
    "CC-BY-SA": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "Licensed under CC BY-SA 4.0"],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0-or-later"],
    "LGPL": [
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "Licensed under the GNU Lesser General Public License, version 3", "SPDX-License-Identifier: LGPL-3.0-or-later"],
    "MIT": [
        "Released under the MIT License", "Licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
}
FAMILIES = [NONE, *TEMPLATES]


def _terms(text: str) -> set[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return {*words, *map(" ".join, zip(words, words[1:]))}


TERMS = sorted(set().union(*(_terms(text) for texts in TEMPLATES.values() for text in texts)))


LONGEST = max(len(re.findall(r"[^\W_]+", text)) for texts in TEMPLATES.values() for text in texts)
LINES = 8
WORD, NO_WORD = r"[\p{L}\p{N}]", r"[^\p{L}\p{N}]+"
# Words of the templates that ordinary text is full of; they are the last ones to search for.
COMMON = set("""0 2 3 4 a and any as at by can charge code conditions copy except file files following form forms free general in international
is it may met not of or person provided public published source subject terms that the this to under use v version with work you""".split())


def _words(text: str | Column) -> Column:
    return F.array_remove(F.split(F.lower(text), NO_WORD), "")


def lines_with_words(docs: DataFrame) -> DataFrame:
    """The lines of each text that hold a word: ``line`` and ``words``."""
    return docs.select(F.explode(F.split("text", "\n")).alias("line")).where(F.col("line").rlike(WORD)).withColumn("words", _words("line"))


def _telling(overlap: float) -> str:
    """A pattern that matches every lower-case text with ``overlap`` of a template's words.

    Such a text lacks few of them, so one more than these, the least common ones, are enough to look for.
    """
    found: set[str] = set()
    for parts in (set(re.findall(r"[^\W_]+", text.lower())) for texts in TEMPLATES.values() for text in texts):
        lacking = len(parts) - max(1, math.ceil(overlap * len(parts) - 1e-9))
        found.update(sorted(parts, key=lambda word: (word in COMMON, -len(word), word))[:lacking + 1])
    return "|".join(sorted(found))


def _share(template: Column, words: Column) -> Column:
    return F.size(F.array_intersect(template["words"], words)) / F.size(template["words"])


def notices(docs: DataFrame, overlap: float) -> DataFrame:
    """Lines in which a sentence of a template starts: ``doc_id``, ``paragraph``, ``words`` and ``held``.

    A sentence may be wrapped over up to ``LINES`` lines that no line without words parts; comment marks do not
    count. It is looked for in a line alone, then in the line and as many words after it as the template has.
    Of neighbouring lines from which the same sentence is found, the one counts from which most of it is, and
    the last of equals. ``held`` has the ``family`` and ``share`` of each template found.
    """
    telling = _telling(overlap)
    texts = docs.where(F.lower("text").rlike(telling)).select(F.col("doc_id").cast("bigint").alias("doc_id"), F.split("text", "\n").alias("lines"))
    # inline() keeps the two arrays from being made again for each line
    marked = texts.select("doc_id", F.inline(F.array(F.struct("lines", F.transform("lines", lambda x: F.lower(x).rlike(telling)).alias("told")))))
    starts = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.exists(F.slice("told", i + 1, F.lit(LINES)), lambda x: x))
    near = F.transform(starts, lambda i: F.struct(
        i.alias("paragraph"), F.when(i > 0, F.get("lines", i - 1)).otherwise("").alias("before"), F.get("lines", i).alias("line"),
        F.slice("lines", i + 2, F.lit(LINES - 1)).alias("rest")))
    rows = marked.select("doc_id", F.inline(near)).where(F.col("line").rlike(WORD))
    end = F.array_position(F.transform("rest", lambda x: x.rlike(WORD)), F.lit(False)).cast("int")
    rows = rows.withColumn("rest", F.when(end > 0, F.slice("rest", F.lit(1), end - 1)).otherwise(F.col("rest")))

    known = F.array(*(F.struct(F.lit(family).alias("family"), F.array(*map(F.lit, sorted(set(words)))).alias("words"), F.lit(len(words)).alias("n"))
                      for family, texts in TEMPLATES.items() for words in (re.findall(r"[^\W_]+", text.lower()) for text in texts)))
    first = F.slice(F.array_remove(F.split(F.lower(F.array_join("rest", "\n")), NO_WORD, LONGEST + 2), ""), 1, LONGEST)
    rows = rows.withColumns({"own": _words("line"), "after": first})
    reach = lambda own, after, template: F.concat(own, F.slice(after, F.lit(1), template["n"] - 1))
    rows = rows.withColumn("held", F.filter(known, lambda t: _share(t, reach(F.col("own"), F.col("after"), t)) >= overlap)).where(F.size("held") > 0)

    rows = rows.withColumns({"above": _words("before"), "next": _words(F.coalesce(F.get("rest", F.lit(0)), F.lit(""))),
                             "later": _words(F.array_join(F.slice("rest", 2, LINES), "\n"))})
    alone = F.filter("held", lambda t: _share(t, F.col("own")) >= overlap)

    def starts_here(t: Column) -> Column:
        here = _share(t, reach(F.col("own"), F.col("after"), t))
        earlier = F.when(F.size("above") > 0, _share(t, reach(F.col("above"), F.concat("own", "after"), t))).otherwise(0.0)
        return (here >= earlier) & (here > _share(t, reach(F.col("next"), F.col("later"), t))) & (_share(t, F.col("next")) < overlap)

    rows = rows.withColumn("alone", alone).withColumn("held", F.when(F.size("alone") > 0, F.col("alone")).otherwise(F.filter("held", starts_here)))
    rows = rows.where(F.size("held") > 0)
    most = F.array_max(F.transform("held", lambda t: t["n"]))
    words = F.when(F.size("alone") > 0, F.col("own")).otherwise(F.concat("own", F.slice("after", F.lit(1), most - 1)))
    rows = rows.withColumn("words", words)
    return rows.select("doc_id", "paragraph", "words", F.transform("held", lambda t: F.struct(
        t["family"].alias("family"), _share(t, F.col("words")).alias("share"))).alias("held"))


def _vectors(rows: DataFrame) -> DataFrame:
    """Mark which ``TERMS`` are words or neighbouring pairs of ``words``, in hashed ``features``."""
    n = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("words", F.lit(1), n), F.slice("words", F.lit(2), n), lambda a, b: F.concat(a, F.lit(" "), b))
    terms = rows.withColumn("terms", F.filter(F.concat("words", pairs), lambda term: term.isin(TERMS)))
    return HashingTF(numFeatures=FEATURES, inputCol="terms", outputCol="features", binary=True).transform(terms).drop("terms")


def _overlap(family: str) -> Column:
    """The greatest share of the words of one of the family's templates that ``words`` holds."""
    shares = []
    for text in TEMPLATES[family]:
        parts = sorted(set(re.findall(r"[^\W_]+", text.lower())))
        shares.append(F.size(F.array_intersect(F.array(*map(F.lit, parts)), "words")) / len(parts))
    return F.array_max(F.array(*shares))


def _templates(docs: DataFrame) -> DataFrame:
    """One row for each template: ``family`` and ``words``."""
    rows = [F.struct(F.lit(family).alias("family"), F.lit(text).alias("text")) for family, texts in TEMPLATES.items() for text in texts]
    return docs.sparkSession.range(1).select(F.inline(F.array(*rows))).select("family", _words("text").alias("words"))


def _training_rows(docs: DataFrame, ordinary: DataFrame) -> DataFrame:
    """``label`` and ``words``: templates whole, in parts and between other words, and ordinary paragraphs."""
    known = _templates(docs)
    cut = known.withColumn("from", F.explode(F.sequence(F.lit(0), F.lit(3)))).select(
        "family", F.when(F.size("words") < 9, F.col("words")).otherwise(
            F.slice("words", F.col("from") * F.floor(F.size("words") / 6).cast("int") + 1, F.size("words"))).alias("words"))
    before = F.split(F.lit("copyright 2020 the authors all rights reserved"), " ")
    licences = cut.union(cut.select("family", F.concat(before, "words")))
    numbered = F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")) - 1
    return licences.select(numbered.cast("double").alias("label"), "words").union(ordinary.select(F.lit(0.0), "words"))


def _scored(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Add the most likely licence ``family`` and its ``score``."""
    chances = F.slice(vector_to_array("probability"), 2, len(FAMILIES))
    scored = model.transform(_vectors(rows)).withColumn("_chances", chances).withColumn("score", F.array_max("_chances"))
    family = F.element_at(F.array(*map(F.lit, FAMILIES[1:])), F.array_position("_chances", F.col("score")).cast("int"))
    return scored.withColumn("family", family).drop("_chances", "features", "rawPrediction", "probability", "prediction")


def _unseen_notices(docs: DataFrame) -> DataFrame:
    """``words`` of notices as the training does not have them: templates without their end, before other words."""
    after = F.split(F.lit("see the file for details"), " ")
    cut = _templates(docs).withColumn("less", F.explode(F.sequence(F.lit(0), F.lit(1))))
    return cut.select(F.concat(F.slice("words", F.lit(1), F.size("words") - F.col("less") * F.floor(F.size("words") / 6).cast("int")), after).alias("words"))


def least_score(model: LogisticRegressionModel, notices: DataFrame, ordinary: DataFrame) -> float:
    """The score from which a paragraph is of a known family: halfway between the medians of both kinds.

    Single rows of either kind hardly move it, however many there are. Without ordinary rows their median counts as 0.
    """
    middle = [_scored(model, rows.select("words")).agg(F.median("score")).first()[0] or 0.0 for rows in (notices, ordinary)]
    return sum(middle) / 2


def find_licences(docs: DataFrame, overlap: float = 0.75) -> DataFrame:
    """The licence notices in ``text``: ``doc_id``, ``paragraph``, ``family``, ``score`` and ``overlap``.

    ``docs`` needs ``doc_id`` and ``text``. ``paragraph`` is the line, from 0, in which the notice starts; it may be
    wrapped over several. About ``SAMPLE`` lines without the words of a template teach the model ordinary text, and
    as many others (half of all lines in a small table) help to set the score that a notice needs. ``overlap``, above 0,
    is the least share of a template's words that the notice must hold. Null and empty texts have no notices;
    rows without id are searched like others.
    """
    many = docs.select(F.sum(F.size(F.split("text", "\n")))).first()[0] or 1
    part = F.pmod(F.xxhash64("line"), F.lit(1_000_000_000)) / 1e9 * F.lit(max(2.0, many / SAMPLE))
    ordinary = F.greatest(*map(_overlap, TEMPLATES)) < 0.5
    sample = lines_with_words(docs).where(part < 2).dropDuplicates(["line"]).where(ordinary).withColumn("part", part).cache()
    model = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.3, maxIter=40).fit(
        _vectors(_training_rows(docs, sample.where("part < 1"))).coalesce(2))
    least = least_score(model, _unseen_notices(docs), sample.where("part >= 1"))
    sample.unpersist()

    found = _scored(model, notices(docs, overlap)).where(F.col("score") > least)
    shares = F.transform(F.filter("held", lambda t: t["family"] == F.col("family")), lambda t: t["share"])
    return found.withColumn("overlap", F.array_max(shares)).where(F.col("overlap") >= overlap).select(
        "doc_id", "paragraph", "family", "score", "overlap")
