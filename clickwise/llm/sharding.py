"""Dividing documents into shards of near-equal bytes, copies kept together.

Documents with equal texts form a group that stays in one shard.  Groups are
packed by best-fit-decreasing: in order of size, each goes into the shard with
the least room that still holds it; shards are kept in a balanced tree by their
room.  The capacity is the smallest one for which the wanted number of shards
suffices.

Only a bounded number of items is packed, whatever the size of the corpus:
groups of more than ``1 / (ITEMS_PER_SHARD * shards)`` of all bytes one by one,
all smaller ones in bundles dealt by hash.  Bundles get ever smaller, so that
the last ones fill the gaps.

The texts are then written, one folder for each shard.  Within a shard, a row's
slot is its place in the order of a hash range and then of the id.  NULL texts
count as empty and stay NULL.  Repeated rows get slots each.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.storage import fresh_dir

ITEMS_PER_SHARD = 400
#: Bytes stored with each text beside its own.
OVERHEAD = 8


class _Room:
    """Shards by remaining room: a treap, balanced by pseudo-random priorities."""

    def __init__(self) -> None:
        self.root: list | None = None

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        """Nodes are ``[key, priority, left, right]``; returns those below ``key`` and the rest."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], rest = self._split(node[3], key)
            return node, rest
        below, node[2] = self._split(node[2], key)
        return below, node

    def _merge(self, low: list | None, high: list | None) -> list | None:
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high

    def add(self, room: int, shard: int) -> None:
        below, above = self._split(self.root, (room, shard))
        node = [(room, shard), zlib.crc32(f"{room} {shard}".encode()), None, None]
        self.root = self._merge(self._merge(below, node), above)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of at least ``size``."""
        below, above = self._split(self.root, (size, -1))
        best = above
        while best is not None and best[2] is not None:
            best = best[2]
        if best is None:
            self.root = below
            return None
        _, above = self._split(above, (best[0][0], best[0][1] + 1))
        self.root = self._merge(below, above)
        return best[0]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """The shard of each item, shards numbered from 0; no shard holds more than ``capacity``."""
    shards, room, opened = [0] * len(sizes), _Room(), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        left, shards[i] = room.take_tightest(sizes[i]) or (capacity, opened)
        opened = max(opened, shards[i] + 1)
        room.add(left - sizes[i], shards[i])
    return shards


def pack(sizes: Sequence[int], n_shards: int) -> list[int]:
    """Best-fit-decreasing at the smallest capacity, to 1 in 5,000, that needs at most ``n_shards``."""
    if not sizes:
        return []
    least = max(-(-sum(sizes) // n_shards), max(sizes))
    most, packed = 2 * least, best_fit_decreasing(sizes, 2 * least)
    while most - least > max(1, most // 5000):
        middle = (least + most) // 2
        tried = best_fit_decreasing(sizes, middle)
        if max(tried) < n_shards:
            most, packed = middle, tried
        else:
            least = middle
    return packed


def stored_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """``docs`` with ``shard``; documents with equal ``text`` get the same one."""
    spark = docs.sparkSession
    n_bundles = ITEMS_PER_SHARD * n_shards
    group = F.md5(F.coalesce("text", F.lit("")))
    uniform = F.conv(F.substring("_group", 1, 8), 16, 10).cast("double") / float(1 << 32)
    bundle = F.floor(uniform * uniform * n_bundles).cast("string")

    path = fresh_dir(spark, "group-sizes")
    sizes = docs.select(group.alias("_group"), stored_size(F.col("text")).alias("_size"))
    sizes.groupBy("_group").agg(F.sum("_size").alias("_size")).write.parquet(path)
    groups = spark.read.parquet(path)
    total = groups.agg(F.sum("_size")).first()[0] or 0
    item = F.when(F.col("_size") * n_bundles > total, F.col("_group")).otherwise(bundle)
    # At most n_bundles groups are over the limit, and there are n_bundles bundles.
    items = groups.groupBy(item.alias("_item")).agg(F.sum("_size").alias("_size")).orderBy("_item").collect()
    packed = pack([r["_size"] for r in items], n_shards)
    shard_of = spark.createDataFrame([(r["_item"], s) for r, s in zip(items, packed)], "_item string, shard int")

    large = F.broadcast(shard_of.select(F.col("_item").alias("_group"), F.col("shard").alias("_alone")))
    small = F.broadcast(shard_of.select(F.col("_item").alias("_bundle"), F.col("shard").alias("_shared")))
    return (
        docs.drop("shard")
        .withColumn("_group", group)
        .withColumn("_bundle", bundle)
        .join(large, "_group", "left")
        .join(small, "_bundle", "left")
        .withColumn("shard", F.coalesce("_alone", "_shared"))
        .drop("_group", "_bundle", "_alone", "_shared")
    )


def write_shards(docs: DataFrame, n_shards: int, path: str) -> DataFrame:
    """Write ``docs`` below ``path``, a folder for each shard, and return them with ``shard`` and ``slot``.

    A shard is cut into about as many parts as a part has rows, so that neither
    numbering a part nor summing the parts' counts grows to the size of a shard.
    """
    spark = docs.sparkSession
    parts = max(1, int(docs.select("doc_id").count() ** 0.5 / 4))
    placed = assign_shards(docs.drop("slot"), n_shards).withColumn(
        "_part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")
    )
    order = Window.partitionBy("shard", "_part").orderBy("doc_id")
    placed.withColumn("_place", F.row_number().over(order) - 1).write.partitionBy("shard").parquet(path)
    stored = spark.read.schema(placed.withColumn("_place", F.lit(0)).schema).parquet(path)
    ahead = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        stored.groupBy("shard", "_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("shard", "_part", F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_start"))
    )
    # There are about as many starts as the root of the rows: small enough to send to every task, so that no text moves.
    return (
        stored.join(F.broadcast(starts), ["shard", "_part"])
        .withColumn("slot", F.col("_start") + F.col("_place"))
        .drop("_part", "_place", "_start")
    )


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """``write_shards`` into a new folder below the checkpoint folder."""
    return write_shards(docs, n_shards, fresh_dir(docs.sparkSession, "shards"))
