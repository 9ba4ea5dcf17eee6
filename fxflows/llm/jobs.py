"""Whole-table jobs of the corpus operators, as functions of (spark, data_dir).

``data_dir`` holds ``documents.parquet``, ``benchmark.parquet`` and
``embeddings.parquet``.  Each job runs its operator over every row; where only
comparing matters, it returns counts and digests instead of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxflows.llm import (
    decontamination, embeddings, fertility, language_model, languages, licenses, lines, pieces, ranking, simhash, substrings,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(folds: int) -> Column:
    """One document in ``folds``, chosen by its id, is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    docs = _table(spark, data_dir, "documents")
    model = language_model.train(docs.where(~_held_out(7)))
    return language_model.score(docs, model).select(
        "doc_id", _held_out(7).alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("bigint").alias("train_tokens"), "base_score", "score"
    )


def lines_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and digest of what is left of every document without repeated runs of lines."""
    kept = lines.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return kept.select(
        "doc_id", F.size(F.split("text", "\n", -1)).cast("bigint").alias("n_lines"), F.sha2("text", 256).alias("kept_sha256")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    hits = decontamination.benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.near_vectors(_table(spark, data_dir, "embeddings"), least=0.9)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the near-duplicate group it belongs to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, max_bits=4)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = languages.train(docs.where(~_held_out(4)))
    found = languages.identify(docs, model)
    return found.select("doc_id", _held_out(4).alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document with its four best segmentations."""
    return pieces.encode(_table(spark, data_dir, "documents"), pieces.default_model(), n_best=4)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.license_notices(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that recur in the corpus."""
    kept = substrings.remove_repeats(_table(spark, data_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranking.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), top=20)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and token statistics of every document, and whether they are those of ordinary prose."""
    return fertility.judge(_table(spark, data_dir, "documents"), fertility.default_model())
