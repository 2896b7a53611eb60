"""Placing documents on shards through a lookup table that shards fill in turn.

Every shard has its own order of preference over the slots of a table of prime
size.  The shards take turns, each claiming the first slot of its order that is
still free, so all get the same number of slots but for one, and a shard that
comes or goes moves little more than its own share of the documents.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime, and so every step between preferences visits each slot once.
SLOTS = 65_537


def fill_slots(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The number of the shard that owns each slot; ``slots`` must be a prime above ``len(shards)``."""
    if not 0 < len(set(shards)) == len(shards) < slots:
        raise ValueError("shard names must be distinct, at least one, and fewer than the slots")
    seeds = [hashlib.sha256(s.encode()).digest() for s in shards]
    at = [int.from_bytes(s[:8], "little") % slots for s in seeds]
    step = [int.from_bytes(s[8:16], "little") % (slots - 1) + 1 for s in seeds]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
            if not free:
                break
    return np.array(owner, np.int32)


def slot_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """slot and shard: ``slots`` rows, whatever the data."""
    return spark.createDataFrame([(i, shards[s]) for i, s in enumerate(fill_slots(shards, slots).tolist())], "slot int, shard string")


def assign_shards(docs: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``docs`` with the columns slot and shard, from the hash of ``key``.

    Rows with equal keys share a shard; a null key has a hash like any other.
    Columns named slot or shard are replaced.  The slot table has a fixed
    size, so it is broadcast.
    """
    placed = docs.drop("shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(slot_table(docs.sparkSession, shards, slots)), "slot")
