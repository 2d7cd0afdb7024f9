"""Stages of the corpus pipeline, and text operators on odd input, on small rows
made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import language, mixing, packing, quality, rules, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    return " ".join(f"w{rng.randrange(4000)}" for _ in range(n))


def rows_of(texts):
    return [(i, text, "en", "a" if i % 4 else "b", len(text or "")) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Good prose and bad texts with labels, a copy, a near copy, shared
    passages and texts without words."""
    rng = random.Random(9)
    texts = [prose(rng, 120) if i % 3 else "BUY!! " * 100 + str(i) for i in range(300)]
    texts[100] = texts[1]
    texts[101] = " ".join(texts[2].split()[:-1] + ["changed"])
    shared = prose(rng, 60)
    texts[103], texts[104] = prose(rng, 90) + " " + shared, shared + " " + prose(rng, 90)
    texts += [None, "", " \n"]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows_of(texts), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(0, 300, 2)], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet")
    return folder


def kept(stage, spark, docs, root):
    found = stage(spark, docs, root)
    assert found.columns == docs.columns
    return {r["doc_id"]: r for r in found.collect()}


def test_good_documents_stay(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = kept(corpus_pipeline.keep_good_documents, spark, docs, root)
    assert {i for i in found if i < 300} == {i for i in range(300) if i % 3}


def test_one_of_each_group_stays(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").where("doc_id % 3 <> 0 or doc_id >= 300")
    found = kept(corpus_pipeline.keep_one_of_each_group, spark, docs, root)
    assert set(range(303)) - set(found) == {i for i in range(300) if i % 3 == 0} | {100, 101}


def test_passages_are_cut_once(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").where("doc_id in (4, 5, 103, 104, 300, 301)")
    found = kept(corpus_pipeline.cut_repeated_passages, spark, docs, root)
    assert set(found) == {4, 5, 103, 104, 300, 301}
    assert len(found[103]["text"].split()) == 150 and len(found[104]["text"].split()) == 90
    assert found[104]["n_chars"] == len(found[104]["text"]) and found[300]["text"] is None


def test_mix_repeats_documents(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").where("doc_id % 3 <> 0")
    found = corpus_pipeline.mix_by_source(spark, docs, root)
    taken = mixing.mix_sources(docs).select("doc_id", "copies").where("copies > 0")
    assert found.columns == docs.columns
    assert found.groupBy("doc_id").count().exceptAll(taken.select("doc_id", F.col("copies").cast("long"))).isEmpty()


def test_all_stages_in_turn(spark, root):
    pieces = corpus_pipeline.run(spark, root).toPandas()
    assert len(corpus_pipeline.STAGES) == 5 and set(pieces["doc_id"]) <= {i for i in range(303) if i % 3 or i >= 300} - {100, 101}
    assert pieces.groupby("sequence_id")["length"].sum().max() <= packing.SEQUENCE_TOKENS


def test_stages_take_empty_tables(spark, root, tmp_path):
    spark.read.parquet(f"{root}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{root}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert quality.classify_quality(spark, str(tmp_path)).count() == 0
    assert language.identify_languages(spark, str(tmp_path)).count() == 0


def test_scores_do_not_depend_on_neighbours(spark, root):
    texts = [" " * 5000 + "w1 w2", "one two  ", None, "\n\nthree", "", prose(random.Random(1), 70_000)] * 3
    docs = spark.createDataFrame(rows_of(texts), SCHEMA).union(spark.read.parquet(f"{root}/documents.parquet"))
    model = quality.fit_quality(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
    score = quality.quality_score(F.col("text"), model)
    one, two = (docs.repartition(n, "text", "doc_id").select("text", "doc_id", score.alias("score")).toPandas()
                .sort_values(["doc_id", "text"], na_position="first")["score"].to_numpy() for n in (1, 7))
    assert np.allclose(one, two, atol=1e-6)


def test_languages_need_letters(spark):
    texts = {"½ ²": "und", "①": "und", "1_2": "und", "ß": "de", "ый": "de"}
    model = language.train([(np.array([1]), np.array([1.0]))], ["de"])
    docs = spark.createDataFrame([(t, 1.0) for t in texts], "text string, score double").withColumn("doc_id", F.col("text"))
    assert {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, model).collect()} == texts
    nothing = language.identify(docs, language.train([], []))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_few_distinct_words_hold_at_any_length():
    rng = random.Random(2)
    for n in (200, 4000, 60_000):
        few, many = int(0.9 * (2 * n) ** 0.5), int(1.2 * (2 * n) ** 0.5)
        for size, expected in ((few, True), (many, False)):
            words = [f"w{i}" for i in range(size)] + [f"w{rng.randrange(size)}" for _ in range(n - size)]
            assert rules.few_distinct_words({}, 0, " ".join(words).encode()) == expected


def test_long_url_lists_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_LISTED", 30)
    listed = [(f"h{i}.org", "/", "block" if i % 2 else "allow") for i in range(150)]
    pages = spark.createDataFrame([(i, f"http://h{i}.org/x", "a", "b") for i in range(300)],
                                  "page_id long, url string, path string, rule string")
    got = url_filter.judge_urls(pages, url_filter.rule_table(spark, listed), default="none").collect()
    assert {r["page_id"]: r["verdict"] for r in got} == {i: listed[i][2] if i < 150 else "none" for i in range(300)}
