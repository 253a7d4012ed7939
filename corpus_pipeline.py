"""From raw documents to training tokens: filter, deduplicate, mix, encode.

Every stage takes ``(spark, docs, folder)``, works on all documents the one before it kept, and
returns a table that is written as Parquet before the next stage reads it. ``folder`` holds the
``documents`` and the ``labels`` that name trusted ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashwx.llm import byte_bpe, jobs, mixing, near_duplicates, quality, repeated_text
from crashwx.operators.sizing import stage
from crashwx.sources.tables import load_table

#: Passages of 50 words and more are about this long; shorter matches are chance or common phrases.
PASSAGE_BYTES = 200


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.drop_low_quality(docs, jobs.trusted_documents(spark, folder))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out of the texts that occur more than once in the corpus."""
    return repeated_text.drop_repeats(docs, min_bytes=PASSAGE_BYTES)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that the sources reach their target shares."""
    return mixing.mixed_documents(docs, jobs.SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed for training shards."""
    return byte_bpe.encode_documents(docs, jobs.rank_file()).withColumnRenamed("id", "doc_id")


STAGES = [("quality_rules", keep_good), ("near_duplicates", keep_distinct), ("repeated_text", cut_repeats),
          ("source_mix", mix_sources), ("byte_bpe", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing what each one returns."""
    docs = load_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name)
    return docs
