"""The trie of conversation beginnings: which turns many conversations share, and what sharing them saves.

A node is a sequence of first turns; its members are the conversations that begin with it. It is named after
its smallest member and its depth. Totals over subtrees are rolled up by centroid decomposition, so that the
number of passes grows with the logarithm of the number of conversations, however long or nested they are:

1. Turns become running fingerprints, and equal ones become nodes with their members counted. Nodes in a line
   with the same members are joined into one *chain*.
2. Every component of the forest of parent edges picks its centroid: the deepest chain that still holds half
   of the component's members. The totals of the component below the centroid are added up once, and added to
   every chain on the path from the centroid to the component's top.
3. The centroid is taken out. What was below it splits into one component for each of its children, the rest
   stays together, and all components go on side by side until none is left.

Whether a chain lies below or above a centroid is looked up by conversation and depth, since every chain's
smallest member passes through all chains above it. Roles and texts that are null count as empty; turns are
ordered by their number, null first, then by content; repeated rows are repeated turns; rows without a
conversation id are left out; further columns are ignored; without conversations there are no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashwx.llm.running import SUM, XOR, join_weighted, running
from crashwx.operators.sizing import stage

WORD = r"[^\x20\x09-\x0D]+"


def numbered_turns(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                   then_by: tuple[str, ...] = ("role", "text")) -> DataFrame:
    """Add ``position``: the place of each turn in its conversation, from 1; ties are ordered by ``then_by``."""
    return running(turns, [id_column], [turn_column, *then_by], {"position": (SUM, F.lit(1))})


def _prefixes(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """A row for each turn: ``conv``, ``depth`` and the fingerprint of all turns up to it, in two halves."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in (role_column, text_column))
    small = turns.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("conv"), F.col(turn_column).cast("long").alias("turn"),
        F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit("other"), role, text).alias("two"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    placed = (numbered_turns(small, "conv", "turn", ("one", "two")).withColumnRenamed("position", "depth")
              .withColumn("one", F.xxhash64("depth", "one")).withColumn("two", F.xxhash64("depth", "two")))
    return stage(running(placed, ["conv"], ["depth"], {"p1": (XOR, F.col("one")), "p2": (XOR, F.col("two"))})
                 .select("conv", "depth", "p1", "p2", "words", F.col("p1").bitwiseXOR(F.col("one")).alias("q1"),
                         F.col("p2").bitwiseXOR(F.col("two")).alias("q2")), "prefixes")


def _nodes(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """All nodes with their smallest member, number of members, parent and own saving."""
    root = conversations.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("p1"), F.lit(0).cast("long").alias("p2"),
        "conv", "n_convs", F.lit(None).cast("long").alias("q1"), F.lit(None).cast("long").alias("q2"),
        F.lit(0).cast("long").alias("words"))
    nodes = stage(root.union(prefixes.groupBy("depth", "p1", "p2").agg(
        F.min("conv"), F.count("*"), F.min("q1"), F.min("q2"), F.min("words"))), "nodes")
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("q1").alias("p1"), F.col("q2").alias("p2")).agg(
        F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["depth", "p1", "p2"], "left").fillna(0, ["n_children"])
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("p1").alias("q1"), F.col("p2").alias("q2"),
                           F.struct("conv", "n_convs").alias("parent"), "n_children").filter("n_children > 0")
    kept = nodes.withColumnRenamed("n_children", "children")
    below = join_weighted(kept.filter("depth > 0"), parents, ["depth", "q1", "q2"], "n_children").drop("n_children")
    top = kept.filter("depth = 0").withColumn("parent", F.lit(None).cast("struct<conv:long,n_convs:long>"))
    return stage(below.unionByName(top).withColumnRenamed("children", "n_children")
                 .withColumn("own", (F.col("n_convs") - 1) * F.col("words"))
                 .withColumn("chain", F.struct("conv", "n_convs")), "linked-nodes")


def _half(weight: Column, total: Column) -> Column:
    return 2 * weight >= total


def subtree_totals(chains: DataFrame, steps: DataFrame) -> DataFrame:
    """Totals of ``leaves`` and ``saved`` over the subtree of every chain, by centroid decomposition.

    ``chains`` holds ``chain``, its ``top`` and ``bottom`` depth, its ``weight`` (members) and its own values.
    ``steps`` says for the members of chains which ``chain`` begins at a depth (``conv``, ``top``), and its ``parent``.
    """
    # Components are named after their top chain; the first one has a name that no chain can have.
    zero = F.lit(0).cast("long")
    alive = stage(chains.withColumn("part", F.struct(zero.alias("conv"), zero.alias("n_convs"))), "components")
    found = []
    while alive.take(1):
        totals = alive.groupBy("part").agg(F.max("weight").alias("total"), F.count("*").alias("size"))
        centres = stage(join_weighted(alive, totals, ["part"], "size").filter(_half(F.col("weight"), F.col("total")))
                        .groupBy("part").agg(F.max(F.struct("top", "bottom", "chain", "weight")).alias("centre"),
                                             F.max("size").alias("size")), "centroids")
        placed = join_weighted(alive, centres, ["part"], "size").drop("size")
        under = steps.select("conv", F.col("top").alias("next"), F.col("chain").alias("branch"),
                             F.col("parent").alias("branch_parent"))
        placed = (placed.withColumn("conv", F.col("chain.conv")).withColumn("next", F.col("centre.bottom") + 1)
                  .join(under, ["conv", "next"], "left").drop("conv", "next"))
        over = steps.select("conv", "top", F.col("chain").alias("passed"))
        placed = placed.withColumn("conv", F.col("centre.chain.conv")).join(over, ["conv", "top"], "left").drop("conv")
        is_centre = F.col("chain") == F.col("centre.chain")
        below = (F.col("top") > F.col("centre.bottom")) & (F.col("branch_parent") == F.col("centre.chain"))
        above = ((F.col("top") < F.col("centre.top"))
                 & ((F.col("top") == 0) | (F.col("passed") == F.col("chain"))))
        placed = stage(placed.select(
            *chains.columns, "part", "centre", "branch",
            F.when(is_centre, "centre").when(below, "below").when(above, "above").otherwise("beside").alias("side")),
            "split-components")
        sums = (placed.filter("side IN ('centre', 'below')").groupBy("part")
                .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))
        path = placed.filter("side IN ('centre', 'above')").select("part", "chain")
        sizes = path.groupBy("part").agg(F.count("*").alias("size"))
        found.append(stage(join_weighted(path, sums.join(sizes, "part"), ["part"], "size")
                           .select("chain", "leaves", "saved"), "path-totals"))
        alive = stage(placed.filter("side != 'centre'").select(
            *[c for c in chains.columns if c != "weight"],
            F.when(F.col("side") == "above", F.col("weight") - F.col("centre.weight")).otherwise(F.col("weight"))
            .alias("weight"),
            F.when(F.col("side") == "below", F.col("branch")).otherwise(F.col("part")).alias("part")), "components")
    if not found:
        return chains.select("chain", "leaves", "saved")
    return reduce(DataFrame.union, found).groupBy("chain").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id",
                turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
                ) -> tuple[DataFrame, DataFrame]:
    """Build the trie of a table with a row for each turn.

    ``conversations`` may list all conversation ids, to count those without turns as members of the root.
    Returns the nodes and the ends. Nodes: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in the subtree), and ``saved_tokens`` (words that members need not
    repeat, over the subtree). Ends: the node (``conv_id``, ``depth``) where each conversation ``member`` stops.
    """
    prefixes = _prefixes(turns, id_column, turn_column, role_column, text_column)
    listed = prefixes.select("conv")
    if conversations is not None:
        listed = listed.union(conversations.select(F.col(id_column).cast("long")).filter(F.col(id_column).isNotNull()))
    listed = stage(listed.distinct(), "conversations")
    nodes = _nodes(prefixes, listed)
    lines = stage(nodes.groupBy("chain").agg(
        F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.sum("own").alias("saved"),
        F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"),
        F.min(F.struct("depth", "parent")).getField("parent").alias("parent")), "chains")
    tops = nodes.filter("parent IS NULL OR parent != chain").select("depth", "p1", "p2", "chain", "parent", "n_convs")
    steps = stage(join_weighted(prefixes.select("conv", "depth", "p1", "p2"), tops, ["depth", "p1", "p2"], "n_convs")
                  .select("conv", F.col("depth").alias("top"), "chain", "parent"), "steps")
    totals = subtree_totals(lines.select("chain", "top", "bottom", F.col("chain.n_convs").alias("weight"), "leaves",
                                         "saved"), steps)
    passed = running(nodes, ["chain"], ["depth"], {"upto": (SUM, F.col("own"))})
    result = passed.join(totals, "chain").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent.conv").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), (F.col("saved") - F.col("upto") + F.col("own")).alias("saved_tokens"))
    last = prefixes.groupBy("conv").agg(F.max(F.struct("depth", "p1", "p2")).alias("last"))
    last = listed.join(last, "conv", "left").select(F.col("conv").alias("member"), *[
        F.coalesce(f"last.{name}", F.lit(0)).alias(name) for name in ("depth", "p1", "p2")])
    ends = join_weighted(last, nodes.select("depth", "p1", "p2", "conv", "n_convs"), ["depth", "p1", "p2"], "n_convs")
    return stage(result, "trie"), stage(ends.select(F.col("conv").alias("conv_id"), "depth", "member"), "ends")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined members; rows come sorted, and only the open digest is held."""
    node, digest = None, sha256()
    for batch in batches:
        convs, depths, members = (batch.column(name).to_numpy() for name in ("conv_id", "depth", "member"))
        cuts = np.flatnonzero((np.diff(convs) != 0) | (np.diff(depths) != 0)) + 1
        done = []
        for a, b in zip([0, *cuts], [*cuts, len(convs)]):
            if a == b:
                continue
            here = (int(convs[a]), int(depths[a]))
            if here == node:
                digest.update(b",")
            else:
                done += [(*node, digest.hexdigest())] if node else []
                node, digest = here, sha256()
            digest.update(",".join(map(str, members[a:b].tolist())).encode())
        yield _digest_rows(done)
    yield _digest_rows([(*node, digest.hexdigest())] if node else [])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    convs, depths, digests = zip(*rows) if rows else ((), (), ())
    return pa.record_batch({"conv_id": pa.array(convs, pa.int64()), "depth": pa.array(depths, pa.int64()),
                            "ends_sha256": pa.array(digests, pa.string())})


def with_end_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Add ``ends_sha256`` to the nodes: a digest of the ids that end there, in ascending order, comma-joined.

    It tells whether two runs agree on a node's ends without comparing lists. A node's ids pass through one
    task, since such a digest has to read them in order, but are not held in memory.
    """
    digests = (ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
               .mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string"))
    return nodes.join(digests, ["conv_id", "depth"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(sha256().hexdigest())))
