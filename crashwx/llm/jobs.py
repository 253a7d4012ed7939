"""Ready-made jobs over a folder of Parquet tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashwx.llm import (byte_bpe, collocations, jaccard_join, language_id, mixing, near_duplicates, quality,
                         repeated_text, sharding, vector_search)
from crashwx.sources.tables import load_table

#: Sources weigh 3, 1, 2, 3, 1, 2, ... in the order of their names.
SOURCE_WEIGHTS = (3, 1, 2)
SHARDS = tuple(f"shard-{i:04d}" for i in range(256))
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def rank_file() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that reviewers labelled good and not toxic."""
    return load_table(spark, folder, "labels").filter("quality = 1 AND toxic = 0").select("doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of 1.5 times the corpus takes from each document."""
    taken = mixing.words_taken(mixing.mix(load_table(spark, folder, "documents"), SOURCE_WEIGHTS))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the bytes decoded from them."""
    encoded = byte_bpe.encode_and_decode(load_table(spark, folder, "documents"), rank_file())
    return encoded.select(F.col("id").alias("doc_id"), "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, by shingles of four words."""
    groups = near_duplicates.duplicate_groups(load_table(spark, folder, "documents"), shingle_words=4)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         (F.col("id") == F.col("component_id")).alias("kept"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    weights = quality.gram_weights(docs, trusted_documents(spark, folder))
    return docs.select("doc_id", quality.verdict(F.col("text"), weights).alias("verdict")).select("doc_id", "verdict.*")


def repeated_text_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    docs = load_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_text.repeated_spans(repeated_text.repeat_groups(docs)).withColumnRenamed("id", "doc_id")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return docs.join(spans, "doc_id", "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2(repeated_text.without_spans(F.col("text"), F.col("spans")), 256).alias("kept_sha256"),
        repeated_text.readable_rest(F.col("text"), F.col("spans")).alias("text"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The output shard of every document, out of 256."""
    docs = load_table(spark, folder, "documents").select("doc_id", "source", "n_chars")
    return sharding.assign_shards(docs, SHARDS).select("doc_id", "source", "n_chars", "slot", "shard")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled two thirds that are not held out."""
    def held_out(id_column: str) -> Column:
        return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1

    docs = load_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.filter(~held_out("doc_id")))
    return language_id.predict(docs, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"),
        F.col("language").alias("lang_pred"), "score", "accepted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest inner product."""
    return vector_search.top_inner_products(load_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document by links of 85 % common shingles of four words."""
    groups = jaccard_join.similar_groups(load_table(spark, folder, "documents"), shingle_words=4, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    best = collocations.top_collocations(load_table(spark, folder, "documents"))
    return best.withColumnRenamed("language", "lang")
