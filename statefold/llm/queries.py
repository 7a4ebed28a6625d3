"""Each operator applied to a whole table of a data folder, with its production parameters."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statefold.llm import decontamination, language_id, language_model, line_dedup, mixing, near_duplicates, nearest_vectors, quality, sharding, warc
from statefold.operators.materialize import ensure_checkpoint_dir
from statefold.tables import table


def _fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id written as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds; the fourth is marked ``held_out``."""
    docs = table(spark, data_dir, "documents")
    known = language_id.learn_languages(docs.where(_fold(4) != 2).select("text", "lang"))
    return language_id.predict_languages(docs.select("doc_id", (_fold(4) == 2).alias("held_out"), "text"), known)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with the shard's documents and bytes."""
    return sharding.with_shards(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by the document of the group that stays."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mixing.mixed_copies(table(spark, data_dir, "documents")).drop("copies")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages."""
    return decontamination.benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth embedding."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_vectors.top_matches(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives say of every page after all pages were written to them and read back."""
    pages = warc.with_revisits(table(spark, data_dir, "pages"))
    ensure_checkpoint_dir(pages)
    folder = f"{spark.sparkContext.getCheckpointDir()}/warc-{uuid.uuid4()}"
    records = warc.read_archives(warc.write_archives(pages, folder)).where("record_type != 'gap'")
    return records.select(
        warc.page_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_of("refers_to").alias("refers_to"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of two of three folds; the third is ``held_out``."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(_fold(3) != 1).select("doc_id", "quality")
    model = quality.learn_quality(docs.join(labels, "doc_id"))
    return quality.score_quality(docs.select("doc_id", (_fold(3) == 1).alias("held_out"), "text"), model)


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document's text, learned from six of seven folds; the seventh is ``held_out``."""
    docs = table(spark, data_dir, "documents").select("doc_id", (_fold(7) == 2).alias("held_out"), "text")
    return language_model.score_texts(docs, docs.where("NOT held_out"))


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document has and loses to others, and a digest of the text that stays."""
    kept = line_dedup.without_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
