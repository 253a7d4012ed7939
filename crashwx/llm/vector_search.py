"""Exact top-k search by integer inner product, pruned with MaxScore.

Each vector component is a query term, and every partition of the vectors is searched as an index shard of its own.
For a query, a term can add at most its bound: the best product of the query's component with the shard's
range of values. Terms are split by these bounds. The smaller ones together cannot lift a vector over
the query's k-th best score, so they are non-essential: the essential terms are summed for all
vectors, and the others only for vectors that stay competitive with every bound added (or, where many do,
for the whole block in one product). The k-th best score starts from a comparison with a few hundred
vectors and rises as the shard is read. The shards' best rows are merged at the end. Pruning never drops
a result.

Queries are broadcast in passes of bounded size. Vectors that are null, empty or hold null or
non-finite components take no part; shorter vectors count as zero in the components they lack. Ties
go to the smaller id; a query is never its own result; rows that share an id are all ranked, but ask
only once (with the smallest of their vectors).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_PASS = 20_000
SEEDS = 512
_BLOCK_CELLS = 1_000_000
#: Competitive vectors whose remaining terms are gathered at once.
_PROBES = 50_000
#: From this share of competitive vectors on, one matrix product over all is cheaper than gathering their terms.
_CROWDED = 1 / 32


def _matrix(lists: pa.ListArray, width: int, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down, as whole numbers in doubles."""
    lengths = np.diff(lists.offsets.to_numpy())
    values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    result = np.zeros((len(lists), max(width, int(lengths.max(initial=0)))))
    row = np.repeat(np.arange(len(lists)), lengths)
    result[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return result[:, :width]


def essential_terms(bounds: np.ndarray, least: np.ndarray, floors: np.ndarray) -> np.ndarray:
    """For each query, which terms are essential.

    ``bounds`` and ``least`` are the most and the least that every term can add. The non-essential
    terms are the longest run, from the smallest range up, that cannot reach the floor alone.
    """
    ranges = bounds - least
    order = np.argsort(ranges, axis=1)
    reach = least.sum(axis=1, keepdims=True) + np.cumsum(np.take_along_axis(ranges, order, 1), axis=1)
    result = np.empty(bounds.shape, dtype=bool)
    np.put_along_axis(result, order, reach >= floors[:, None], 1)
    return result


def best_in_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                  floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All (query number, vector number, score) of a block with a score of at least the query's floor."""
    ends = queries * vectors.max(axis=0), queries * vectors.min(axis=0)
    most, least = np.maximum(*ends), np.minimum(*ends)
    essential = essential_terms(most, least, floors)
    partial = (queries * essential) @ vectors.T
    rest = np.where(essential, 0, most).sum(axis=1)
    competitive = partial + rest[:, None] >= floors[:, None]
    others = np.where(essential, 0, queries)
    if np.count_nonzero(competitive) > _CROWDED * competitive.size:
        partial += others @ vectors.T
        query, vector = np.nonzero(competitive & (partial >= floors[:, None]))
        scores = partial[query, vector]
    else:
        query, vector = np.nonzero(competitive)
        scores = partial[query, vector]
        for start in range(0, len(query), _PROBES):
            own = slice(start, start + _PROBES)
            scores[own] += np.einsum("ij,ij->i", others[query[own]], vectors[vector[own]])
    keep = (scores >= floors[query]) & (ids[vector] != query_ids[query])
    return query[keep], vector[keep], scores[keep]


def _top(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's best ``k`` rows, best first."""
    order = np.lexsort((ids, -scores, query))
    own = query[order]
    first = np.searchsorted(own, own)
    return order[np.arange(len(own)) - first < k]


def _search(batches: Iterator[pa.RecordBatch], queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray,
            k: int, scale: int) -> Iterator[pa.RecordBatch]:
    floors = floors.copy()
    found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    rows = max(1, _BLOCK_CELLS // max(1, len(query_ids)))
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            vectors = _matrix(part.column("vector"), queries.shape[1], scale)
            ids = part.column("id").to_numpy()
            query, vector, scores = best_in_block(vectors, ids, queries, query_ids, floors)
            found = [np.concatenate(x) for x in zip(found, (query, ids[vector], scores))]
            keep = _top(*found, k)
            found = [x[keep] for x in found]
            counts = np.bincount(found[0], minlength=len(floors))
            full = np.flatnonzero(counts >= k)
            floors[full] = np.maximum(floors[full], found[2][np.cumsum(counts)[full] - 1])
    if len(found[0]):
        yield pa.record_batch({"query_id": pa.array(query_ids[found[0]]), "vec_id": pa.array(found[1]),
                               "score": pa.array(found[2].astype(np.int64))})


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_column: str = "vec_id",
                       vector_column: str = "embedding", queries_per_pass: int = QUERIES_PER_PASS) -> DataFrame:
    """For every row where ``is_query`` holds, its ``k`` best other rows: (query_id, rank, vec_id, score).

    Components are multiplied by ``scale`` and rounded down; the products must stay below 2**53.
    """
    usable = F.forall(F.col(vector_column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.filter(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & usable)
            .select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("asks")))
    # A repeated query asks once; otherwise its copies would raise its floor and fill its ranks twice.
    asking = rows.filter("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    size = asking.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    passes = max(1, -(-size["n"] // queries_per_pass))
    results = []
    for turn in range(passes):
        # Each pass holds about queries_per_pass queries, drawn by hash.
        own = asking.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == turn).toArrow().combine_chunks()
        if not own.num_rows:
            continue
        ids = own.column("id").to_numpy()
        queries = _matrix(own.column("vector").chunk(0), size["width"], scale)
        floors = np.full(len(ids), -np.inf)
        seeds = queries[:SEEDS] @ queries.T
        seeds[np.arange(len(seeds)), np.arange(len(seeds))] = -np.inf
        if len(seeds) > k:
            # The k-th best of some real rows: the final k-th best is no lower.
            floors = np.partition(seeds, -k, axis=0)[-k]
        shared = vectors.sparkSession.sparkContext.broadcast((queries, ids, floors))
        results.append(rows.select("id", "vector").mapInArrow(
            lambda batches, shared=shared: _search(batches, *shared.value, k, scale), "query_id long, vec_id long, score long"))
    if not results:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.union, results).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
