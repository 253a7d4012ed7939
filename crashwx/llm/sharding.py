"""Stable placement of documents on shards through a permutation-filled lookup table.

Every shard orders the slots of a prime-sized table by its own permutation (an offset and a step
derived from its name). The shards take turns, each claiming its next free slot, until the table is
full. So shards hold almost equal numbers of slots, and a shard that leaves or joins moves
few keys besides its own. A key's slot is its hash modulo the table size; the table has a
fixed size, so it is broadcast and each row is placed in constant time.

A null key is placed by the hash of the whole row, so that such rows spread too. Equal keys always go
to the same shard. Columns named ``slot`` or ``shard`` are replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard number that owns each slot; ``size`` must be prime and above the shard count."""
    if not 0 < len(set(shards)) == len(shards) < size:
        raise ValueError("shards must be distinct, at least one, and fewer than the slots")
    digests = [hashlib.blake2b(name.encode(), digest_size=16).digest() for name in shards]
    place = [int.from_bytes(d[:8], "little") % size for d in digests]
    step = [int.from_bytes(d[8:], "little") % (size - 1) + 1 for d in digests]
    owner = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while owner[place[shard]] >= 0:
            place[shard] = (place[shard] + step[shard]) % size
        owner[place[shard]] = shard
    return owner


def assign_shards(docs: DataFrame, shards: Sequence[str], key_column: str = "doc_id",
                  size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` (a name out of ``shards``) to every row."""
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, size))], "slot int, shard string")
    key = F.when(F.col(key_column).isNull(), F.xxhash64(*docs.columns)).otherwise(F.xxhash64(key_column))
    placed = docs.withColumn("slot", F.pmod(key, F.lit(size)).cast("int")).drop("shard")
    return placed.join(F.broadcast(table), "slot")
