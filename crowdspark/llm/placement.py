"""Assign rows to shards through a lookup table that shards fill by turns.

Every shard has its own order of preference over the slots of a prime-sized
table.  The shards take turns, each claiming its most preferred free slot, until
the table is full.  Shards so own equally many slots (within one), and adding or
removing a shard moves few of the other shards' slots.  A row's key hashes to a
slot, and a broadcast of the table gives the shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Prime, and over a hundred slots a shard for up to 655 shards.
TABLE_SIZE = 65_537


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the shard that owns each slot.

    ``size`` must be a prime of at least the number of shards, so that every
    step length visits all slots.  Shard names must differ.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct names, one at least")
    if size < max(2, len(shards)) or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime, not below the number of shards")
    position, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        position.append(int.from_bytes(digest[:8], "big") % size)
        step.append(int.from_bytes(digest[8:16], "big") % (size - 1) + 1)
    owner = [-1] * size
    free = size
    while free:
        for shard in range(min(len(shards), free)):
            while owner[position[shard]] >= 0:
                position[shard] = (position[shard] + step[shard]) % size
            owner[position[shard]] = shard
            free -= 1
    return owner


def place(df: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """One row (``key``, ``slot`` int, ``shard`` string) for every row of ``df``.

    Equal keys share a shard; null keys all go to one.  Other columns are not
    read, so their names do not matter.  The broadcast table has ``size`` rows.
    """
    rows = [(slot, shards[owner]) for slot, owner in enumerate(fill_table(shards, size))]
    table = df.sparkSession.createDataFrame(rows, "slot int, shard string")
    placed = df.select(F.col(key).alias("key"), F.pmod(F.xxhash64(key), F.lit(size)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select(F.col("key").alias(key), "slot", "shard")
