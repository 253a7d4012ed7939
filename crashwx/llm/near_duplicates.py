"""Near-duplicate documents: MinHash candidates, exact confirmation, connected groups.

1. Every document becomes its set of word shingles. One permutation hashing takes the smallest
   hash in each of 128 bins; an empty bin copies a filled one chosen by that bin's own fixed random
   order of bins (optimal densification). Four bins make a band, 32 bands make a document's buckets.
   Two documents with similarity 0.8 share no bucket with probability below one in ten million.
2. Documents with equal sets are one representative from then on, so thousands of copies cost one.
3. A bucket links its members to one centre, not to each other, and each link is confirmed on
   the full shingle sets. Where a bucket's members then still lie in several groups, they are
   compared with each other inside tasks, in cells of bounded size, so no link is lost to a centre.
   A cell returns only the links that join its groups, never its pairs.
4. Confirmed links are merged into groups named after their smallest document id.

Nulls and odd rows: a null or blank text has no shingles and is linked with nothing; a text with
fewer words than a shingle counts as one shingle of all its words; rows with a null id are linked
with nothing; rows that share an id belong to the same group. Further columns are ignored here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashwx.llm.text_arrays import mix, shingle_hashes, small_slices
from crashwx.operators.sizing import stage

BINS = 128
BAND_ROWS = 4
#: Shingles that documents compared in one task may have, each document counting as MEMBER_COST more.
CELL_COST = 500_000
MEMBER_COST = 500
_EMPTY = np.uint64(2**64 - 1)


def _donor_order() -> np.ndarray:
    """For every bin, the order in which it looks for a filled bin to copy."""
    return np.random.default_rng(2017).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def signature(shingles: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """Densified one-permutation MinHash of sorted distinct shingle hashes (one at least)."""
    smallest = np.full(BINS, _EMPTY)
    # Written from the largest hash to the smallest: the last write to a bin is its minimum.
    smallest[(shingles % np.uint64(BINS)).astype(np.int64)[::-1]] = (shingles // np.uint64(BINS))[::-1]
    filled = smallest != _EMPTY
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = donors[empty]
        smallest[empty] = smallest[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return smallest


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    donors = _donor_order()
    steps = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    bands = np.arange(BINS // BAND_ROWS, dtype=np.uint64)
    for batch in batches:
        for part in small_slices(batch, "text"):
            hashes, bounds = shingle_hashes(part.column("text"), width)
            sizes, sums, folds, mins = [], [], [], []
            for start, end in zip(bounds[:-1], bounds[1:]):
                own = np.unique(hashes[start:end])
                sizes.append(len(own))
                sums.append(own.sum(dtype=np.uint64))
                folds.append(mix(own).sum(dtype=np.uint64))
                if len(own):
                    mins.append(signature(own, donors))
            buckets = np.zeros((len(sizes), len(bands)), dtype=np.uint64)
            if mins:
                rows = np.stack(mins).reshape(len(mins), len(bands), BAND_ROWS)
                buckets[np.array(sizes) > 0] = mix((rows * steps).sum(axis=2, dtype=np.uint64) + bands)
            yield pa.record_batch({
                "id": part.column("id"),
                "n_shingles": pa.array(sizes, pa.int64()),
                "set_sum": pa.array(np.array(sums, dtype=np.uint64).view(np.int64)),
                "set_fold": pa.array(np.array(folds, dtype=np.uint64).view(np.int64)),
                "buckets": pa.FixedSizeListArray.from_arrays(
                    pa.array(buckets.ravel().view(np.int64)), len(bands)).cast(pa.list_(pa.int64())),
            })


def _shingle_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_slices(batch, "text"):
            hashes, bounds = shingle_hashes(part.column("text"), width)
            sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch({"id": part.column("id"),
                                   "shingles": pa.array(sets, pa.list_(pa.int64()))})


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets reach the similarity, stored as a table."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right")).cast("long")
    either = F.size("left") + F.size("right") - F.col("shared")
    return stage(pairs.join(right, "b").join(left, "a").withColumn("shared", shared)
                 .filter(100 * F.col("shared") >= percent * either).select("a", "b"), "links")


def _cells(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of buckets that still hold several groups, dealt into cells of bounded size.

    A bucket over ``CELL_COST`` is cut into parts, and every two parts share a cell, so that each pair
    of its members meets in a cell. Buckets of two documents were settled by their link to the centre.
    """
    grouped = (members.join(groups, "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    split = (grouped.groupBy("bucket")
             .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"),
                  F.ceil(F.sum(F.col("n_shingles") + MEMBER_COST) / CELL_COST).alias("parts"))
             .filter("low != high AND n > 2").select("bucket", "parts"))
    part = F.pmod(F.xxhash64("id"), "parts")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                      lambda other: (other != F.col("part")) | (F.col("parts") == 1))
    return (grouped.join(split, "bucket").withColumn("part", part).withColumn("other", F.explode(others))
            .select("bucket", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"),
                    "id", "component"))


def _links_across(cell: pa.Table, percent: int) -> pa.Table:
    """Links that join the groups of a cell: at most one fewer than it has groups."""
    cell = cell.combine_chunks()
    ids, groups = (cell.column(name).to_numpy().copy() for name in ("id", "component"))
    shingles = cell.column("shingles")
    sizes = pc.list_value_length(shingles).to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    distinct, codes = np.unique(pc.list_flatten(shingles).to_numpy(), return_inverse=True)
    held = np.zeros(len(distinct), dtype=np.uint8)
    links = []
    for i, (start, size) in enumerate(zip(starts, sizes)):
        own = codes[start:start + size]
        held[own] = 1
        shared = np.add.reduceat(held[codes], starts, dtype=np.int64)
        held[own] = 0
        near = np.flatnonzero((100 * shared >= percent * (size + sizes - shared)) & (groups != groups[i]))
        if len(near):
            joined, first = np.unique(groups[near], return_index=True)
            links += [(ids[i], ids[j]) for j in near[first]]
            groups[np.isin(groups, joined)] = groups[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                     "b": pa.array([b for _, b in links], pa.int64())})


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` in common, directly or in steps.

    Returns a row for each row of ``docs`` with an id: ``id``, ``n_shingles`` (size of its set) and
    ``component_id`` (the smallest id of its group; its own id without duplicates).
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter("id IS NOT NULL")
    sketches = stage(texts.mapInArrow(
        lambda batches: _sketches(batches, shingle_words),
        "id long, n_shingles long, set_sum long, set_fold long, buckets array<long>"), "sketches")
    same_set = ["set_sum", "set_fold", "n_shingles"]
    firsts = stage(sketches.filter("n_shingles > 0").groupBy(*same_set)
                   .agg(F.min("id").alias("first"), F.any_value("buckets").alias("buckets")), "distinct-sets")
    rows = firsts.select(F.col("first").alias("id"), "n_shingles", F.explode("buckets").alias("bucket"))
    centres = rows.groupBy("bucket").agg(F.min("id").alias("centre"), F.max("id").alias("last")).filter("centre != last")
    members = stage(rows.join(stage(centres.select("bucket", "centre"), "centres"), "bucket"), "bucket-members")
    sets = stage(texts.join(members.select("id").distinct(), "id", "left_semi")
                 .mapInArrow(lambda batches: _shingle_sets(batches, shingle_words),
                             "id long, shingles array<long>"), "shingle-sets")
    stars = members.filter("id != centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    links = _confirmed(stars, sets, percent)
    groups = connected(links)
    cells = _cells(members, groups).join(sets, "id")
    more = stage(cells.groupBy("bucket", "one", "two").applyInArrow(
        lambda cell: _links_across(cell, percent), "a long, b long"), "links")
    if more.take(1):
        groups = connected(groups.toDF("a", "b").union(more))
    named = stage(firsts.select(*same_set, "first").join(groups.withColumnRenamed("id", "first"), "first", "left")
                  .select(*same_set, F.coalesce("component", "first").alias("component_id")), "named-sets")
    return (sketches.select("id", *same_set).join(named, same_set, "left")
            .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group, the one with the smallest id; columns stay as they are."""
    groups = duplicate_groups(docs, id_column, text_column, shingle_words, percent)
    surplus = groups.filter("id != component_id").select(F.col("id").alias(id_column)).distinct()
    return docs.join(surplus, id_column, "left_anti")


def connected(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id that has a link: rows (id, component).

    Alternates two contractions until nothing changes: every id hands its larger neighbours, then
    its smaller ones, to the smallest id it knows. Each step is an aggregation and a join, so no
    neighbour list is ever collected, and the number of steps grows with the logarithm of the size.
    """
    edges = stage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .filter("u != v").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        edges = stage(both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                      .filter("u != v").distinct(), "edges")
        lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
        edges = stage(edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                      .union(lowest.select("u", "low")).filter("u != v").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = now
