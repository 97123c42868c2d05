"""Turns raw documents into tokens for training a language model.

The stages run one after the other. Each works on all documents its
predecessor kept, is written as Parquet and read again by the next, so a lost
executor costs no finished stage. The filters return the columns of the
documents they were given; the last stage returns one row of token digests per
document that is left.

Rows without an id pass the stages that compare documents, since nothing can
be recorded against them, and rows that repeat an id share its fate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpanel.llm import bpe, decontamination, language_id, near_duplicates, queries, toxicity
from flowpanel.session import join_path, new_run_folder
from flowpanel.sources.sinks import write_table

TOXIC_FROM = 0.5


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not in ``ids``.

    The ids are stored first: Spark then knows their size when it plans the
    join, and moves no text if they are few.
    """
    ids = write_table(ids.distinct(), new_run_folder(docs.sparkSession, "removed"))
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity below one half, by a model of the folder's labels."""
    model = queries.fit_toxicity(docs, queries.read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < TOXIC_FROM)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages learned from them.

    Texts in other languages, letter noise and texts without a letter go. If
    no document names its language, none is learned and all texts with a
    letter stay.
    """
    predicted = language_id.predicted_language(queries.fit_languages(docs), F.col("text"))
    return docs.where(predicted["accepted"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the least id."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return _without(docs, groups.where("id <> component_id").select(F.col("id").alias("doc_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    leaks = decontamination.leaked_items(docs, queries.read_table(spark, data_dir, "benchmark"))
    return _without(docs, leaks.select("doc_id"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its tokens and the text they decode to."""
    digests = queries.token_digests(F.col("text"), bpe.read_ranks()).alias("d")
    return docs.select("doc_id", digests).select("doc_id", "d.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the stored result of the last."""
    docs = queries.read_table(spark, data_dir, "documents")
    folder = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), join_path(folder, name.replace(" ", "-")))
    return docs
