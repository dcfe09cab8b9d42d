"""Even, stable placement of rows on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size. Shards take turns, each claiming the first slot of its order that is still
free, until the table is full; so shares differ by at most one slot, and adding
or removing a shard moves few slots. A row's slot is a hash of its key, and its
shard one lookup in the table, which has a fixed size and is broadcast.

A row whose keys are all NULL is placed in slot 0. Equal keys share a shard.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the position in ``shards`` of its owner. ``size`` must be prime."""
    if not shards or len(shards) > size:
        raise ValueError("give at least one shard and no more than the table has slots")
    orders = []
    for name in shards:
        digest = md5(name.encode()).digest()
        orders.append([int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:], "big") % (size - 1) + 1])
    owner = [-1] * size
    left = size
    while left:
        for shard, order in enumerate(orders[:left]):
            slot, step = order
            while owner[slot] >= 0:
                slot = (slot + step) % size
            owner[slot] = shard
            order[0] = (slot + step) % size
        left -= min(len(orders), left)
    return owner


def slot_of(*keys: Column | str, size: int = TABLE_SIZE) -> Column:
    """Slot of a row: the hash of the first of ``keys`` that is not NULL."""
    hashes = [F.when(F.col(k).isNotNull(), F.xxhash64(k)) if isinstance(k, str) else
              F.when(k.isNotNull(), F.xxhash64(k)) for k in keys]
    return F.pmod(F.coalesce(*hashes, F.lit(0)), F.lit(size)).cast("int")


def place(docs: DataFrame, shards: list[str], *keys: str, size: int = TABLE_SIZE) -> DataFrame:
    """Struct ``doc`` (the row), its ``slot`` and the name of its ``shard``."""
    spark = docs.sparkSession
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = spark.range(1).select(
        F.posexplode(F.split(F.lit(" ".join(map(str, fill_table(shards, size)))), " ")).alias("slot", "owner"))
    table = table.select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), slot_of(*keys, size=size).alias("slot"))
    return rows.join(F.broadcast(table), "slot").select("doc", "slot", "shard")
