"""From raw documents to sharded training data.

Each stage takes the documents that the one before it kept and returns those
that it keeps itself; the last one adds the shard of each document.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from statefold.llm.decontamination import without_contaminated
from statefold.llm.language_id import in_known_language
from statefold.llm.mixing import mixed
from statefold.llm.near_duplicates import without_near_duplicates
from statefold.llm.sharding import with_shards
from statefold.operators.materialize import ensure_checkpoint_dir
from statefold.tables import table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages the corpus names."""
    return in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    return without_contaminated(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring every source to its share of the words, by leaving out or repeating documents."""
    return mixed(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of each document, with the shard's documents and bytes."""
    return with_shards(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to the shared checkpoint folder and read again."""
    docs = table(spark, data_dir, "documents")
    ensure_checkpoint_dir(docs)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
