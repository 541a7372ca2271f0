"""Stages of the corpus pipeline on tables with missing ids, languages and repeated rows."""

from corpus_pipeline import drop_benchmark_leaks, keep_known_languages, keep_one_of_near_duplicates
from driftloop.llm import language_id


def test_one_row_of_each_group_stays(spark, texts):
    one, two, three = (" ".join(f"{name}{i}" for i in range(50)) for name in "abc")
    docs = texts([(1, one), (1, one), (2, one), (None, one), (3, two), (3, two), (None, three), (None, three), (3, "another text")])
    kept = [(r["doc_id"], r["text"]) for r in keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (3, two), (None, three), (3, "another text")], key=str)


def test_texts_stay_if_no_language_is_given(spark, texts):
    docs = texts([(i, f"clean text {i}") for i in range(8)] + [(8, None), (9, ""), (10, "12 %"), (None, "\u00e9t\u00e9")])
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["lang"]) for r in kept.collect()} == {(i, None) for i in [*range(8), None]}


def test_leaks_are_judged_row_by_row(spark, texts, tmp_path):
    passage = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = texts([(None, passage), (7, f"so {passage}"), (7, "clean text under the same id"), (None, None), (8, "clean")])
    kept = drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.schema == docs.schema
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == [(7, "clean text under the same id"), (8, "clean"), (None, None)]


def test_repeated_texts_do_not_enlarge_the_language_sample(spark, monkeypatch):
    seen, real = [], language_id.train
    monkeypatch.setattr(language_id, "train", lambda vectors, labels, n: seen.append(len(vectors)) or real(vectors, labels, n))
    rows = spark.range(6000).selectExpr("if(id < 5000, 'the same words over and over', concat('text number ', id)) as text", "if(id % 2 = 0, 'en', 'de') as lang")
    language_id.fit_languages(rows, sample=50)
    assert 40 < seen[0] < 160
