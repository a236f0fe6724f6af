"""Placement of documents on shards through a lookup table that the shards fill in turns.

Every shard has its own preference order over the slots of a prime-sized table (a start and a
stride taken from a digest of its name).  The shards take turns, each claiming the first slot of
its order that is still free, until the table is full.  Slots are then shared out almost evenly, and
adding or removing a shard moves few of them.  A document finds its shard by hashing its key to a
slot: one probe of a broadcast table whose size is a setting, whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.llm.tables import read_table

SHARDS = 64
#: A prime, about a hundred slots a shard: shares then differ by about one part in a hundred.
TABLE_SIZE = 6521


def lookup_table(names: Sequence[str], size: int) -> list[int]:
    """The position in ``names`` of the shard that owns each slot."""
    if not 0 < len(names) <= size or size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime, not below the number of shards")
    digests = [hashlib.sha256(name.encode()).digest() for name in names]
    start = [int.from_bytes(d[:8], "big") % size for d in digests]
    stride = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    owner, free = [-1] * size, size
    for shard in cycle(range(len(names))):
        while owner[start[shard]] >= 0:
            start[shard] = (start[shard] + stride[shard]) % size
        owner[start[shard]] = shard
        free -= 1
        if not free:
            return owner


def place(
    docs: DataFrame, key: str = "doc_id", shards: int = SHARDS, table_size: int = TABLE_SIZE
) -> DataFrame:
    """``docs`` with the column ``shard`` (0 to ``shards - 1``); an earlier ``shard`` column is replaced.

    Rows with equal keys share a shard, repeated rows included.  Rows with a null key are placed by all
    their columns, so that they spread.  An empty table gives an empty table.
    """
    owners = lookup_table([f"shard-{i}" for i in range(shards)], table_size)
    slots = docs.sparkSession.range(table_size).select(
        F.col("id").alias("slot"),
        F.element_at(F.from_json(F.lit(str(owners)), "array<int>"), F.col("id").cast("int") + 1).alias("shard"),
    )
    hashed = F.when(docs[key].isNull(), F.xxhash64(*docs.columns)).otherwise(F.xxhash64(docs[key]))
    kept = [c for c in docs.columns if c.lower() != "shard"]
    slotted = docs.select(F.struct(*kept).alias("row"), F.pmod(hashed, F.lit(table_size)).alias("slot"))
    return slotted.join(F.broadcast(slots), "slot").select("row.*", "shard")


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """All ``documents`` with the shard that each belongs to."""
    return place(read_table(spark, table_dir, "documents"))
