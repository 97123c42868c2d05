"""The operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``, runs one operator over the whole
``documents`` or ``pages`` table and returns one row per text, with digests
in place of long outputs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpanel.llm import (
    bpe,
    centroids,
    decontamination,
    language_id,
    near_duplicates,
    quality_rules,
    repeated_text,
    sharding,
    toxicity,
    warc,
    whitening,
)
from flowpanel.session import join_path, new_run_folder
from flowpanel.sources.sinks import write_table

SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def _fold(key: str, folds: int) -> Column:
    """Fold (0 to folds - 1) of a row by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and quality verdict of every document."""
    documents = read_table(spark, data_dir, "documents")
    measures = quality_rules.repetition_measures(F.col("text")).alias("m")
    return documents.select("doc_id", measures).select("doc_id", "m.*")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot in a uniform shuffle with even row counts."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return sharding.shuffle_into_shards(documents, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_digests(text: Column, ranks: bytes) -> Column:
    """Struct of token count and digests of the token ids and of the bytes they decode to."""

    def digest(rows: pd.Series) -> pd.DataFrame:
        out = []
        for ids in rows:
            ids = np.asarray(ids)
            out.append((
                len(ids),
                hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                hashlib.sha256(bpe.decode(ranks, ids)).hexdigest(),
            ))
        return pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return F.pandas_udf(digest, schema)(bpe.encoded(text, ranks))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's tokens, encoded and decoded again."""
    documents = read_table(spark, data_dir, "documents")
    digests = token_digests(F.col("text"), bpe.read_ranks()).alias("d")
    return documents.select("doc_id", digests).select("doc_id", "d.*")


TOXICITY_FOLDS, TOXICITY_HELD_OUT = 5, 0


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A toxicity model of labelled documents, trained outside the held-out fold."""
    labels = labels.select("doc_id", "toxic").where(_fold("doc_id", TOXICITY_FOLDS) != TOXICITY_HELD_OUT)
    return toxicity.fit(documents, labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of toxicity of every document, and whether the model could have seen it."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.select(
        "doc_id",
        (_fold("doc_id", TOXICITY_FOLDS) == TOXICITY_HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2


def fit_languages(documents: DataFrame) -> language_id.LanguageProfiles:
    """Language profiles of labelled documents, learned outside the held-out fold."""
    return language_id.fit(documents.where(_fold("doc_id", LANGUAGE_FOLDS) != LANGUAGE_HELD_OUT))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether the profiles could have seen it."""
    documents = read_table(spark, data_dir, "documents")
    predicted = language_id.predicted_language(fit_languages(documents), F.col("text")).alias("p")
    return documents.select("doc_id", predicted).select(
        "doc_id",
        (_fold("doc_id", LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT).alias("held_out"),
        F.col("p.language").alias("lang_pred"),
        F.col("p.score").alias("score"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by three-word shingles and a similarity of 0.85."""
    groups = near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, percent=85
    )
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the place."""
    return decontamination.leaked_items(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its archive record tells it, after writing and reading all archives."""
    manifest = warc.write_archives(read_table(spark, data_dir, "pages"), new_run_folder(spark, "archives"))
    return warc.read_archives(manifest).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur more than once."""
    found = repeated_text.remove_repeated_text(read_table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.octet_length("data").cast("long").alias("n_bytes"),
        (F.octet_length("data") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened leading components of every embedding vector, one row per vector and component."""
    vectors = whitening.whole_vectors(read_table(spark, data_dir, "embeddings"))
    model, distinct = whitening.fit_whitening(vectors)
    error = whitening.identity_error(model, distinct)
    explained = F.lit((model.eigenvalues / (model.total_variance or 1)).tolist()).cast("array<double>")
    components = whitening.whitened_components(vectors, model, "vec_id").select(
        "vec_id", "deviation", F.posexplode("whitened").alias("position", "whitened")
    )
    return components.select(
        "vec_id",
        (F.col("position") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("position")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding vector, with the spread of the clusters and digests of their centroids."""
    clustered, found = centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    clustered = write_table(clustered, new_run_folder(spark, "clusters"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.tolist()]
    spread = dict(clustered.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per cluster
    per_cluster = F.lit([spread.get(c, 0) for c in range(len(found))]).cast("array<long>")
    return clustered.select(
        "vec_id",
        "cluster",
        "distance",
        F.get(per_cluster, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("long").alias("inertia"),
        F.get(F.lit(digests).cast("array<string>"), F.col("cluster")).alias("centroid_sha256"),
    )
