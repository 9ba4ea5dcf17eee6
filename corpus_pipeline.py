"""Turn raw documents into token ids for training, in five stages.

Each stage takes (spark, docs, data_dir), works on all documents that the one
before it kept, and returns their columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxflows.llm import decontamination, languages, lines, pieces, simhash
from fxflows.llm.storage import row_key, stored

#: Share of a text's letters that its main language must have.
LEAST_SHARE = 0.3


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(row_key("doc_id", "text").alias("doc_key"), "text")


def _without(docs: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """``docs`` but for the rows whose key is in ``keys`` (``doc_key``)."""
    gone = stored(keys.select("doc_key").distinct(), name)
    return docs.join(gone, row_key("doc_id", "text") == gone.doc_key, "left_anti")


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts in which no language prevails."""
    model = languages.train(docs)
    found = languages.identify(_keyed(docs), model, id_col="doc_key")
    return _without(docs, found.where((F.col("lang_pred") == "und") | (F.col("score") < LEAST_SHARE)), "other-languages")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove runs of lines that stand in an earlier document."""
    kept = lines.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = stored(simhash.near_duplicates(_keyed(docs), id_col="doc_key", shingle=4, max_bits=4), "near-duplicates")
    left = _without(docs, groups.where("doc_key <> component_id"), "dropped-duplicates")
    # Rows repeated in full share a key, so of these more than one is left.
    twice = stored(groups.where("doc_key = component_id").groupBy("doc_key").count().where("count > 1"), "repeated-rows")
    once = left.join(twice, row_key("doc_id", "text") == twice.doc_key, "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(left, twice, "single-rows").unionByName(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    hits = decontamination.benchmark_hits(docs, items)
    return _without(docs, hits.where("n_hit > 0").withColumnRenamed("row_key", "doc_key"), "contaminated")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document, with its four best segmentations."""
    return pieces.encode(docs, pieces.default_model(), n_best=4)


STAGES = [
    ("language ID", keep_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
