"""Language identification on held-out documents, and the pipeline's stages one after another."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from hexsite.llm.language import identify_languages, train_model


def test_held_out_texts_and_wrong_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = [(r.lang, r.text) for r in docs.collect()]
    model = train_model(rows[::2])
    scores = model.scores(pa.array([t for _, t in rows[1::2]]))
    right = [model.languages[k] == lang for k, (lang, _) in zip(scores.argmax(axis=1), rows[1::2])]
    assert sum(right) / len(right) > 0.98


def test_evidence_beside_the_text(spark):
    """Invented pages: the text decides where there is enough, otherwise what the source says."""
    rng = random.Random(2)
    sounds = {"en": ["the", "and", "tion", "ing"], "de": ["sch", "ung", "der", "keit"]}
    rows = [(k, " ".join(rng.choices(sounds[x], k=40)), f"{x}-XX", f"https://www.site.{'de' if x == 'de' else 'com'}/{k}")
            for k, x in enumerate(["en", "de"] * 60)]
    rows += [(1000, " ".join(sounds["de"] * 10), "en", "http://www.site.com/"), (1001, "ab", "de", "http://new.de"),
             (1002, "ab", None, "http://other.de:80/x"), (1003, None, "de", None), (1004, "#~^|" * 200, None, None), (None, "the and tion", None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tag string, url string")
    found = {r.doc_id: r.language for r in identify_languages(docs, "tag", "url").collect()}
    assert len(found) == len(rows)
    assert all(found[k] == x for k, x in enumerate(["en", "de"] * 60))
    assert [found[k] for k in (1000, 1001, 1002, 1003, 1004, None)] == ["de", "de", "de", None, "und", "en"]
    assert {r.language for r in identify_languages(docs, None, None).collect()} == {None}
    assert identify_languages(docs.limit(0), "tag", "url").collect() == []


def test_rare_languages_are_known(spark, monkeypatch):
    """Invented pages: one language has a single page among many, another only pages longer than what is learned from."""
    monkeypatch.setattr("hexsite.llm.language.TRAINING_DOCS", 5)
    monkeypatch.setattr("hexsite.llm.language.TRAINING_CHARS", 2000)
    rng = random.Random(6)
    sounds = {"en": ["the", "and", "tion", "ing"], "fi": ["yksi", "kaksi", "hyvää", "talo"], "cy": ["llan", "ddwr", "wyth", "ffordd"]}
    languages = ["en"] * 600 + ["fi"] + ["cy"] * 3
    rows = [(k, " ".join(rng.choices(sounds[x], k=9000 if x == "cy" else 60)), x) for k, x in enumerate(languages)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.language for r in identify_languages(docs, address=None).collect()}
    assert [found[k] for k in range(len(rows))] == languages


def test_documents_stay_where_no_language_is_declared(spark):
    rows = [(1, "the first page", None), (2, "the second page", None), (3, None, None), (4, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("source", F.lit("site.com"))
    assert sorted(r.doc_id for r in corpus_pipeline.known_languages(spark, docs, "").collect()) == [1, 2]


def test_pipeline_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        docs = docs.checkpoint()
        assert 0 < docs.count() <= n
        n = docs.count()
    assert corpus_pipeline.run(spark, folder).count() == n


def test_pipeline_stages_on_odd_documents(spark, data_root, odd_docs, no_docs):
    folder = f"{data_root}/sf0.001"
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, folder).checkpoint()
    assert docs.columns[0] == "doc_id"


def test_one_row_of_each_group_stays(spark):
    """Invented copies with clashing, missing and repeated ids."""
    copy = "one two three four five six seven eight nine ten"
    rows = [(1, copy, "a"), (2, copy, "b"), (2, "another text that shares its id", "c"), (None, copy, "d"), (None, "text without an id", "e"),
            (3, "the same row twice", "f"), (3, "the same row twice", "f"), (4, None, "g"), (4, None, "g"), (5, " ", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string")
    found = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(str(r.text) for r in found.collect()) == sorted(
        [" ", "None", "None", "another text that shares its id", copy, "text without an id", "the same row twice"])
