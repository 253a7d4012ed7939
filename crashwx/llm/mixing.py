"""Mixing the documents of several sources to target weights.

1. The words of each source are laid end to end and packed into blocks of fixed length.
2. Every source gets a target size by weight. A source repeats at most ``max_repeats`` times; what it
   cannot supply is shared among the others by their weights.
3. Every output shard draws from a multinomial how many blocks it takes from each source. The
   draws are scaled so that a source's blocks add up to its target exactly.
4. A source's slots run through its blocks in pseudorandom order, a new one for each pass, by an index
   permutation that needs no table. Slots and blocks meet in a join on (source, block number).

Everything is seeded: a rerun gives the same mix. The list of sources, a row each, is held by the
driver; documents never are. A null source is a source of its own, sorted last; null and blank texts
have no words and are never drawn; rows that share an id are laid out as separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from crashwx.llm.row_keys import number_rows, unused_name
from crashwx.operators.sizing import stage

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 512
SHARD_BLOCKS = 4096
#: Parts that each source's running word count is computed in.
LANES = 512


@dataclass(frozen=True)
class Mix:
    """``documents``: id, row, source, size, source_size, target, and ``start``, the place of its first
    word in its source. ``pieces``: the parts of documents in every slot of every shard."""

    documents: DataFrame
    pieces: DataFrame


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: float = 2) -> list[float]:
    """Share ``total`` by weight, no source above ``max_repeats`` times its size."""
    result = [0.0] * len(sizes)
    free = {i for i, size in enumerate(sizes) if size > 0}
    while free:
        level = (total - sum(result[i] for i in range(len(sizes)) if i not in free)) / sum(weights[i] for i in free)
        full = {i for i in free if level * weights[i] > max_repeats * sizes[i]}
        for i in full or free:
            result[i] = max_repeats * sizes[i] if full else level * weights[i]
        free = free - full if full else set()
    return result


def permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each ``index`` in [0, count) one-to-one into [0, count), in an order given by ``key``.

    A four-round Feistel network permutes the next power of four; results outside are mapped again.
    """
    result = index.astype(np.uint64)
    half = np.maximum(np.ceil(np.log2(np.maximum(count, 2)) / 2), 1).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    todo = np.arange(len(index))
    while len(todo):
        x, h, m, k = result[todo], half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = x >> h, x & m
        for turn in range(1, 5):
            mixed = (right + k * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)) * np.uint64(0xD6E8FEB86659FD93)
            mixed ^= mixed >> np.uint64(32)
            mixed *= np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(29)) & m)
        result[todo] = (left << h) | right
        todo = todo[result[todo] >= count[todo].astype(np.uint64)]
    return result.astype(np.int64)


@F.pandas_udf(LongType())
def _permuted(index: pd.Series, count: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy(), count.to_numpy(), key.to_numpy()))


def _laid_out(docs: DataFrame, id_column: str, text_column: str, source_column: str, row: Column) -> DataFrame:
    """``docs`` without texts, each with the number of words before it in its source."""
    sized = stage(docs.select(
        F.col(id_column).alias("id"), row.alias("row"), F.col(source_column).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("lane", F.pmod(F.xxhash64("id"), F.lit(LANES)).cast("int")), "document-sizes")
    # The running sum goes lane by lane, so that a large source is not summed by one task.
    lanes = sized.groupBy("source", "lane").agg(F.sum("size").alias("lane_size"))
    before = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = stage(lanes.select("source", "lane", F.coalesce(F.sum("lane_size").over(before), F.lit(0))
                               .alias("lane_start")), "lane-starts").alias("l")
    within = Window.partitionBy("source", "lane").orderBy("id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (sized.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("d")
            .join(lanes, F.col("d.source").eqNullSafe(F.col("l.source")) & (F.col("d.lane") == F.col("l.lane")))
            .select("d.id", "d.row", "d.source", "d.size", (F.col("lane_start") + F.col("offset")).alias("start")))


def _draw(batches: Iterator[pd.DataFrame], shares: np.ndarray, seed: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for shard in batch["id"]:
            counts = np.random.default_rng([seed, shard]).multinomial(SHARD_BLOCKS, shares)
            yield pd.DataFrame({"shard": shard, "number": np.arange(len(shares)), "drawn": counts})


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.5, max_repeats: int = 2,
        id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
        block_words: int = BLOCK_WORDS, seed: int = 0, row_column: str | None = None) -> Mix:
    """Mix ``docs`` to ``share`` times their size; ``weights`` repeat over the sorted sources.

    ``row_column`` names a column that tells rows with equal ids apart; the result carries it as ``row``.
    """
    spark = docs.sparkSession
    laid = stage(_laid_out(docs, id_column, text_column, source_column,
                           F.col(row_column) if row_column else F.lit(None).cast("long")), "laid-out")
    rows = laid.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in rows]
    goal = targets(sizes, [weights[i % len(weights)] for i in range(len(rows))], share * sum(sizes), max_repeats)
    # Whole passes, then the words of one more pass, block after block.
    blocks = [-(-size // block_words) for size in sizes]
    slots = [(round(t) // s) * b + -(-(round(t) % s) // block_words) if s else 0
             for t, s, b in zip(goal, sizes, blocks)]
    sources = spark.createDataFrame(
        [(i, r["source"], r["size"], float(t), b, n) for i, (r, t, b, n) in enumerate(zip(rows, goal, blocks, slots))],
        "number int, source string, source_size long, target double, blocks long, slots long")
    documents = (laid.alias("d").join(F.broadcast(sources.alias("s")), F.col("d.source").eqNullSafe(F.col("s.source")))
                 .select("id", "row", "d.source", "number", "size", "source_size", "target", "start"))

    shares = np.array(slots) / max(1, sum(slots))
    drawn = spark.range(-(-sum(slots) // SHARD_BLOCKS)).mapInPandas(
        lambda batches: _draw(batches, shares, seed), "shard long, number int, drawn double")
    whole = Window.partitionBy("number")
    # The small constant lets a source that no shard happened to draw still reach its target.
    upto = F.sum(F.col("drawn") + 1e-6).over(whole.orderBy("shard")) / F.sum(F.col("drawn") + 1e-6).over(whole)
    ends = drawn.join(F.broadcast(sources.drop("source")), "number").withColumn("end", F.round(upto * F.col("slots")).cast("long"))
    ends = ends.withColumn("begin", F.coalesce(F.lag("end").over(whole.orderBy("shard")), F.lit(0)))
    filled = (ends.filter("end > begin").withColumn("slot", F.explode(F.sequence("begin", F.col("end") - 1)))
              .withColumn("round", F.floor(F.col("slot") / F.col("blocks")))
              .withColumn("place", F.col("slot") % F.col("blocks")))
    # A source's last block is shorter and closes each pass; the others change their order.
    last = F.col("blocks") - 1
    order = _permuted(F.greatest(F.least("place", last - 1), F.lit(0)), F.greatest(last, F.lit(1)),
                      F.col("number") + F.col("round") * 1_000_003 + seed)
    filled = filled.select(
        "shard", "slot", "number", "round", F.when(F.col("place") == last, last).otherwise(order).alias("block"),
        F.least(F.lit(block_words), F.round("target").cast("long") - F.col("round") * F.col("source_size")
                - F.col("place") * block_words).alias("words"))
    first = F.floor(F.col("start") / block_words)
    parts = (documents.filter("size > 0").select("id", "number", "size", "start", F.explode(
        F.sequence(first, F.floor((F.col("start") + F.col("size") - 1) / block_words))).alias("block"))
        .withColumn("from", F.greatest("start", F.col("block") * block_words)))
    stop = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("words"))
    pieces = (parts.join(filled, ["number", "block"]).withColumn("n_words", stop - F.col("from")).filter("n_words > 0")
              .select("shard", "slot", "number", "block", "round", "id", "start",
                      (F.col("from") - F.col("start")).alias("first_word"), "n_words"))
    return Mix(documents, pieces)


def words_taken(mixed: Mix) -> DataFrame:
    """The documents with ``taken``: how many of their words the mix holds, repeats counted."""
    taken = mixed.pieces.groupBy("number", "start", "id").agg(F.sum("n_words").alias("taken"))
    return (mixed.documents.alias("d").join(taken.alias("t"), (F.col("d.number") == F.col("t.number"))
                                            & (F.col("d.start") == F.col("t.start")) & (F.col("d.size") > 0)
                                            & F.col("d.id").eqNullSafe(F.col("t.id")), "left")
            .select("d.id", "d.source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def _cut(text: Column, parts: Column) -> Column:
    """The words of ``text`` in the sorted ``parts`` (first_word, n_words), with the blanks before them."""
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    return F.array_join(F.flatten(F.transform(parts, lambda p: F.slice(
        words, (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")))), "")


def mixed_documents(docs: DataFrame, weights: Sequence[float], id_column: str = "doc_id",
                    text_column: str = "text", **options) -> DataFrame:
    """The mix as documents: a row for each pass that took words of a document, columns as in ``docs``.

    Documents taken whole keep their text; of others the row holds the taken words. The rows are numbered
    once, in a stored copy, so that rows with a common or null id each yield their own words.
    """
    row, draw = unused_name("row", docs), unused_name("draw", docs)
    docs_by_row = number_rows(docs, row)
    mixed = mix(docs_by_row, weights, id_column=id_column, text_column=text_column, row_column=row, **options)
    draws = (mixed.pieces.groupBy("number", "start", "round")
             .agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("parts"), F.sum("n_words").alias("n"))
             .join(mixed.documents.filter("size > 0").select("number", "start", "size", "row"), ["number", "start"])
             .select(F.col("row").alias(row), F.struct("parts", (F.col("n") == F.col("size")).alias("whole")).alias(draw)))
    own = F.col(draw)
    text = F.when(own["whole"], F.col(text_column)).otherwise(_cut(F.col(text_column), own["parts"]))
    return docs_by_row.join(draws, row).withColumn(text_column, text).select(*docs.columns)
