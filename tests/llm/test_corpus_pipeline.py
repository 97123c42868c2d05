"""The pipeline on the odd tables: filters keep columns and rows, the end has tokens."""

import random

import corpus_pipeline
from flowpanel.llm import queries
from flowpanel.sources.sinks import write_table


def test_stages(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    docs = queries.read_table(spark, folder, "documents")
    n = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        kept = write_table(kept, f"{scratch}/{name}")
        assert kept.exceptAll(docs).count() == 0
        assert 0.7 * n < kept.count() <= n, name
        docs, n = kept, kept.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == n


def test_texts_in_unknown_languages_go(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = queries.read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    # Made-up sentences in languages that no document has, and random letters.
    letters = random.Random(3)
    noise = " ".join("".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(500))
    foreign = [
        "Rząd postanowił wczoraj obniżyć podatki od pracy w przyszłym roku, aby ludzie mieli więcej pieniędzy.",
        "Hallitus päätti eilen alentaa työn verotusta ensi vuonna, jotta ihmisille jäisi enemmän rahaa käteen.",
        "Правительство вчера решило снизить налоги на труд в следующем году, чтобы у людей было больше денег.",
        noise,
    ]
    added = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(foreign)], docs.schema)
    kept = corpus_pipeline.drop_unknown_language(spark, docs.unionAll(added), folder)
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() == docs.where(r"text rlike '\\p{L}'").count()


def test_texts_stay_if_no_language_is_named(spark):
    rows = [(1, "some words", None), (2, "ein paar Worte", None), (3, "123 ...", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_unknown_language(spark, docs, "")
    assert sorted(row.doc_id for row in kept.collect()) == [1, 2]
