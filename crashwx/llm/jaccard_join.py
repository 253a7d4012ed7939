"""Exact similarity join of documents by word n-grams, through a token-group matrix.

Comparing every two documents is out of reach, and so is a list of all documents that hold a shingle. The join
therefore works with groups of similar documents and opens a group only where it can hold a partner:

1. Documents with equal shingle sets are one from then on. Two sets with ``percent`` in common share some of
   their rarest shingles: at 85, more than 5 % of a set are both among the rarest 20 % of one and the rarest 13 % of
   the other. How rare a shingle is follows from counts over all documents.
2. Every document joins the one with which it shares most rare shingles. These groups of similar documents are cut
   into parts that fit a task, and members are compared inside their part.
3. The matrix says which groups hold a rare shingle. A document is sent to the groups with which it shares enough
   of them. There, the union of the group's shingles bounds what any member can share with it; only where that
   bound reaches ``percent`` are the members compared, on full sets.

First one document of every linked group looks for partners elsewhere, then all others whose group is still apart,
so that thousands of near copies aren't compared with each other. A task returns links that join groups, never
all pairs; no link between different sets is lost, since no step is approximate beyond 64-bit hashes.

Nulls and odd rows: a null or blank text has no shingles and is linked with nothing; a text with fewer words than
a shingle counts as one shingle of all its words; rows with a null id are left out; rows that share an id count as
one document for links; ids are whole numbers; further columns are ignored; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashwx.llm.near_duplicates import connected
from crashwx.llm.running import join_weighted
from crashwx.llm.text_arrays import mix, shingle_hashes, small_slices
from crashwx.operators.sizing import stage

#: Shingles of the documents that one task compares, each document counting as DOCUMENT_COST more.
CELL_COST = 400_000
DOCUMENT_COST = 400
#: Counters for how many documents hold a shingle, stored and summed in blocks.
COUNTERS = 1 << 21
COUNTER_BLOCK = 1 << 14
#: Groups in which the counters of many tasks are summed first.
LANES = 1000


def _sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    hashes, bounds = shingle_hashes(texts, width)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Size and digest of every set; then, under a null id, how many sets hold the shingles of each counter."""
    totals = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        for part in small_slices(batch, "text"):
            sets = _sets(part.column("text"), width)
            np.add.at(totals, _counters(np.concatenate(sets)), 1)
            yield _sketch_rows(part.column("id"), sets)
    for block, counts in enumerate(totals.reshape(-1, COUNTER_BLOCK)):
        yield _sketch_rows(pa.array([None], pa.int64()), [np.zeros(0, dtype=np.uint64)], block, counts)


def _counters(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTERS)).astype(np.int64)


def _sketch_rows(ids: pa.Array, sets: list[np.ndarray], block: int | None = None,
                 counts: np.ndarray | None = None) -> pa.RecordBatch:
    def column(values):
        return pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    return pa.record_batch({
        "id": ids, "n_shingles": column([len(s) for s in sets]),
        "set_sum": column([s.sum(dtype=np.uint64) for s in sets]),
        "set_fold": column([mix(s).sum(dtype=np.uint64) for s in sets]),
        "block": pa.array([block] * len(sets), pa.int64()),
        "counts": pa.array([counts] * len(sets), pa.list_(pa.int64()))})


def _summed(blocks: pa.Table) -> pa.Table:
    counts = blocks.column("counts").combine_chunks().flatten().to_numpy().reshape(-1, COUNTER_BLOCK).sum(axis=0)
    return pa.table({"block": blocks.column("block").slice(0, 1), "counts": pa.array([counts], pa.list_(pa.int64()))})


def _frequency_classes(sketches: DataFrame) -> np.ndarray:
    """For every counter, the binary magnitude of its excess over the usual count; 0 within the usual spread."""
    blocks = (sketches.filter("id IS NULL").groupBy("block", F.pmod(F.xxhash64("counts"), F.lit(LANES)))
              .applyInArrow(_summed, "block long, counts array<long>")
              .groupBy("block").applyInArrow(_summed, "block long, counts array<long>").toArrow())
    totals = np.zeros((COUNTERS // COUNTER_BLOCK, COUNTER_BLOCK), dtype=np.int64)
    for block, counts in zip(blocks.column("block").to_pylist(), blocks.column("counts")):
        totals[block] = counts.values.to_numpy()
    low, usual = np.percentile(totals, (16, 50))
    excess = totals.ravel() - usual
    return np.where(excess > 3 * (usual - low), np.log2(np.maximum(excess, 1)) + 1, 0).astype(np.uint8)


def _rarest(batches: Iterator[pa.RecordBatch], width: int, percent: int, classes: np.ndarray
            ) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of every set, enough to meet any partner; the first ``indexed`` of them go in the matrix."""
    for batch in batches:
        for part in small_slices(batch, "text"):
            chosen, indexed = [], []
            for own in _sets(part.column("text"), width):
                n = len(own)
                extra = n * (100 - percent) // 300
                by_rarity = own[np.argsort(classes[_counters(own)], kind="stable")]
                chosen.append(by_rarity[:n + 1 + (-percent * n) // 100 + extra].view(np.int64))
                indexed.append(n + 1 + (-2 * percent * n) // (100 + percent) + extra)
            yield pa.record_batch({"id": part.column("id"), "tokens": pa.array(chosen, pa.list_(pa.int64())),
                                   "indexed": pa.array(indexed, pa.int64())})


def _shingle_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_slices(batch, "text"):
            yield pa.record_batch({"id": part.column("id"), "shingles": pa.array(
                [own.view(np.int64) for own in _sets(part.column("text"), width)], pa.list_(pa.int64()))})


def _links(cell: pa.Table, percent: int) -> pa.Table:
    """Links between the ``asking`` documents of a cell and its ``member`` documents that join their groups."""
    cell = cell.combine_chunks()
    ids, groups = (cell.column(name).to_numpy().copy() for name in ("id", "component"))
    asking, member = (np.flatnonzero(cell.column(name).to_numpy(zero_copy_only=False)) for name in ("asks", "member"))
    shingles = cell.column("shingles").combine_chunks()
    sizes = pc.list_value_length(shingles).to_numpy().astype(np.int64)
    ends = np.cumsum(sizes)
    values = shingles.flatten().to_numpy()
    own = [values[end - size:end] for end, size in zip(ends, sizes)]
    held = np.concatenate([own[i] for i in member])
    order = np.argsort(held, kind="stable")
    holders = np.repeat(np.arange(len(member)), sizes[member])[order]
    union, first = np.unique(held[order], return_index=True)
    last = np.concatenate((first[1:], [len(held)]))
    links = []
    for i in asking:
        others = groups[member] != groups[i]
        if not others.any():
            continue
        at = np.minimum(np.searchsorted(union, own[i]), len(union) - 1)
        at = at[union[at] == own[i]]
        # No member can share more with this document than the whole group does.
        if 100 * len(at) < percent * sizes[i]:
            continue
        lengths = last[at] - first[at]
        places = np.arange(lengths.sum()) + np.repeat(first[at] - (np.cumsum(lengths) - lengths), lengths)
        shared = np.bincount(holders[places], minlength=len(member))
        near = member[others & (100 * shared >= percent * (sizes[i] + sizes[member] - shared))]
        if len(near):
            joined, one = np.unique(groups[near], return_index=True)
            links += [(ids[i], ids[j]) for j in near[one]]
            groups[np.isin(groups, joined)] = groups[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                     "b": pa.array([b for _, b in links], pa.int64())})


def _compare(cells: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links found in ``cells`` (part, chunk, id, asks, member), stored as a table."""
    filled = (cells.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
              .join(sets, "id"))
    return stage(filled.groupBy("part", "chunk").applyInArrow(lambda cell: _links(cell, percent), "a long, b long"),
                 "links")


def _load(of: str = "n_shingles") -> Column:
    """How many cells the documents of a group fill."""
    return F.ceil(F.sum(F.col(of) + DOCUMENT_COST) / CELL_COST)


def _enough(shared: str, n: Column, percent: int) -> Column:
    """Whether two sets share as many of their rare shingles as partners of ``n`` shingles do."""
    return F.col(shared) > F.floor(n * (100 - percent) / 300)


def _grouped(entries: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Partition similar documents: each joins the one with which it shares most rare shingles.

    For every shingle only the document with the smallest id can be joined, so nothing here grows faster than the
    entries. Most shingles have one holder, so the entries are by far the largest table: they move once, to the task of
    their shingle, and only shared ones are stored. Returns the entries whose shingle some other document holds, and the groups, both with their ``part``.
    """
    holders = Window.partitionBy("token")
    entries = stage(entries.select(
        "*", F.min(F.when(F.col("in_matrix"), F.col("id"))).over(holders).alias("centre"),
        F.min("id").over(holders).alias("low"), F.max("id").over(holders).alias("high"))
        .filter("centre IS NOT NULL AND low != high").drop("low", "high"), "shared-shingles")
    nearest = (entries.groupBy("id", "n_shingles", "centre").agg(F.count("*").alias("shared"))
               .withColumn("centre", F.when(_enough("shared", F.col("n_shingles"), percent), F.col("centre")))
               .groupBy("id", "n_shingles").agg(F.max_by("centre", F.when(F.col("centre").isNotNull(), F.struct(
                   "shared", -F.col("centre")))).alias("centre"))
               .withColumn("centre", F.coalesce("centre", "id")))
    nearest = stage(nearest, "nearest")
    sizes = nearest.groupBy("centre").agg(F.count("*").alias("size"), _load().alias("parts"))
    groups = stage(join_weighted(nearest, sizes, ["centre"], "size").select(
        "id", "n_shingles", F.xxhash64("centre", F.pmod(F.xxhash64("id"), "parts")).alias("part"), "size"), "groups")
    return stage(entries.drop("centre").join(groups.select("id", "part"), "id"), "grouped-shingles"), groups


def _partner_groups(entries: DataFrame, components: DataFrame, percent: int, asks: Column) -> DataFrame:
    """Pairs of a document and a group that share enough rare shingles, fit in size and aren't linked yet.

    A partner of n shingles shares more than n (100 - percent) / 300 of those looked up and entered.
    """
    named = entries.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    matrix = named.filter("in_matrix").groupBy("token", "part").agg(
        F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest"),
        F.min("component").alias("low"), F.max("component").alias("high"))
    apart = (F.col("low") != F.col("high")) | (F.col("low") != F.col("component"))
    fits = (F.col("smallest") <= F.col("n_shingles")) & (100 * F.col("largest") >= percent * F.col("n_shingles"))
    least_partner = F.greatest("smallest", F.ceil(percent * F.col("n_shingles") / 100))
    return (named.filter(asks).select("token", "id", "n_shingles", "component", F.col("part").alias("own"))
            .join(matrix, "token").filter((F.col("part") != F.col("own")) & apart & fits)
            .groupBy("id", "n_shingles", "part").agg(F.count("*").alias("shared"), F.min(least_partner).alias("partner"))
            .filter(_enough("shared", F.col("partner"), percent)).select("id", "n_shingles", "part"))


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4,
                   percent: int = 85) -> DataFrame:
    """Group documents whose sets of word n-grams have at least ``percent`` in common, directly or in steps.

    Returns a row for each row of ``docs`` with an id: ``id``, ``n_shingles`` (size of its set) and
    ``component_id`` (the smallest id reachable by links; its own id without links).
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter("id IS NOT NULL")
    sketches = stage(texts.mapInArrow(
        lambda batches: _sketches(batches, shingle_words), "id long, n_shingles long, set_sum long, set_fold long, "
        "block long, counts array<long>"), "sketches")
    classes = _frequency_classes(sketches)
    sketches = sketches.filter("id IS NOT NULL").drop("block", "counts")
    same_set = ["set_sum", "set_fold", "n_shingles"]
    firsts = stage(sketches.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("id")), "distinct-sets")
    rare = texts.mapInArrow(lambda batches: _rarest(batches, shingle_words, percent, classes),
                            "id long, tokens array<long>, indexed long")
    entries = (rare.join(firsts.select("id", "n_shingles"), "id")
               .select("id", "n_shingles", F.posexplode("tokens").alias("place", "token"), "indexed")
               .select("id", "n_shingles", "token", (F.col("place") < F.col("indexed")).alias("in_matrix")))
    entries, groups = _grouped(entries, percent)

    def sets_of(ids: DataFrame) -> DataFrame:
        needed = stage(ids.select("id").distinct(), "needed-sets")
        return stage(texts.join(needed, "id", "left_semi").mapInArrow(
            lambda batches: _shingle_sets(batches, shingle_words), "id long, shingles array<long>"), "shingle-sets")

    shared = groups.filter("size > 1")
    cells = shared.select("part", F.lit(0).alias("chunk"), "id", F.lit(True).alias("asks"), F.lit(True).alias("member"))
    none = firsts.select("id", F.col("id").alias("component")).limit(0)
    links = _compare(cells, none, sets_of(shared), percent)
    components = connected(links)

    leaders = entries.select("id").distinct().join(components, "id", "left").filter("component IS NULL OR id = component")
    entries = entries.join(stage(leaders.select("id", F.lit(True).alias("leads")), "leaders"), "id", "left")
    for asks in (F.col("leads").isNotNull(), F.col("leads").isNull()):
        pairs = stage(_partner_groups(entries, components, percent, asks), "partner-groups")
        load = stage(pairs.groupBy("part").agg(_load().alias("chunks")), "partner-load")
        asking = pairs.join(load, "part").select("part", F.pmod(F.xxhash64("id"), "chunks").cast("int").alias("chunk"),
                                                 "id", F.lit(True).alias("asks"), F.lit(False).alias("member"))
        members = groups.join(load, "part").select(
            "part", F.explode(F.sequence(F.lit(0), (F.col("chunks") - 1).cast("int"))).alias("chunk"), "id",
            F.lit(False).alias("asks"), F.lit(True).alias("member"))
        cells = stage(asking.union(members), "cells")
        more = _compare(cells, components, sets_of(cells), percent)
        if more.take(1):
            components = connected(components.toDF("a", "b").union(more))
    named = (firsts.join(components, "id", "left")
             .select(*same_set, F.coalesce("component", "id").alias("component_id")))
    return (sketches.select("id", *same_set).join(named, same_set, "left")
            .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
