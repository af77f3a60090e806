"""Spread rows over named shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a table of prime
size. Shards take turns, each claiming its next free slot, so all hold equal
shares to within one slot, and adding or removing a shard moves few slots. A
row's key picks a slot by hash; the table has a fixed size and is broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot the position of the shard that holds it; ``size`` is a prime above the number of shards."""
    if not shards or len(set(shards)) < len(shards) or size <= len(shards):
        raise ValueError("shards must be distinct, at least one, and fewer than the slots")
    if size < 2 or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError(f"the table size must be prime, not {size}")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % size for d in digests]
    skip = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    table, free = [-1] * size, size
    while True:
        for shard, step in enumerate(skip):
            slot = place[shard]
            while table[slot] >= 0:
                slot = (slot + step) % size
            table[slot] = shard
            place[shard] = (slot + step) % size
            free -= 1
            if not free:
                return table


def assign_shards(rows: DataFrame, shards: Sequence[str], key_cols: Sequence[str], size: int = TABLE_SIZE,
                  shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """Add each row's ``slot`` and ``shard``; existing columns of these names are replaced.

    Equal keys share a shard. A row whose key columns are all NULL is placed by
    a hash of its other columns, so missing keys do not pile up in one shard.
    """
    rows = rows.drop(shard_col, slot_col)
    missing = F.lit(True)
    for c in key_cols:
        missing = missing & F.col(c).isNull()
    others = [F.to_json(F.struct(F.col(c))) if t.startswith(("map", "variant")) else F.col(c)
              for c, t in rows.dtypes if c not in key_cols] or [F.lit(0)]
    hashed = F.when(missing, F.xxhash64(*others)).otherwise(F.xxhash64(*key_cols))
    holders = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    names = F.array(*[F.lit(name) for name in shards])
    # one row per slot: the size is a parameter, so the broadcast never grows with the data
    table = rows.sparkSession.range(1).select(F.posexplode(holders).alias(slot_col, "holder")).select(
        slot_col, F.element_at(names, F.col("holder").cast("int") + 1).alias(shard_col))
    return rows.withColumn(slot_col, F.pmod(hashed, F.lit(size)).cast("int")).join(F.broadcast(table), slot_col).select(
        *rows.columns, slot_col, shard_col)
