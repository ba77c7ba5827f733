"""How conversations share their first turns: a trie over all of them, one row per node.

A node stands for a sequence of first turns, the root for no turn at all.  Equal
conversations are counted and continue as one.  The different ones are sorted by
their turns and cut into shards, so that a shard holds neighbours, whatever turn
many of them begin with.  Each shard packs a double-array trie: its turns get dense
ids, and the child of node ``s`` by turn ``t`` lies at ``base[s] + t``, where
``check`` names ``s``.  Following its conversations through the two arrays gives
the shard's nodes and their sums.

Only nodes on the path of a shard's first or last conversation can continue in
another shard.  These few are merged by their turns, and their subtrees' sums are
added up along such paths.

A turn is its role and text; NULL counts as empty text.  Turns are ordered by
``turn``, NULL first; equal turns come in an order that is the same in every run.
Repeated rows are turns of their own.  Rows without a ``conv_id`` belong to no
conversation.  Other columns are ignored.  One conversation has to fit into a
task: about 40 bytes for each of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.dimensions import broadcast_if_small
from clickwise.storage import fresh_dir

TURNS_PER_SHARD = 100_000
#: Free places that are tried for a node's children before they go behind all others.
TRIES = 32
FREE = -1
SUMS = ("n_convs", "n_children", "n_leaves", "saved_bytes")


class DoubleArray:
    """A trie over turns given as small integers; node 0 is the root."""

    def __init__(self) -> None:
        self.base, self.check, self.free = [0], [0], 1

    def add_children(self, parent: int, turns: Sequence[int]) -> None:
        """Place the children of ``parent``, one for each of its ``turns``, which ascend."""
        check, slot = self.check, self.free
        for attempt in range(TRIES + 1):
            if attempt == TRIES:
                slot = len(check)
            while slot < len(check) and check[slot] != FREE:
                slot += 1
            base = slot - turns[0]
            if all(base + t >= len(check) or check[base + t] == FREE for t in turns):
                break
            slot += 1
        more = base + turns[-1] + 1 - len(check)
        if more > 0:
            check += [FREE] * more
            self.base += [0] * more
        self.base[parent] = base
        for t in turns:
            check[base + t] = parent
        while self.free < len(check) and check[self.free] != FREE:
            self.free += 1


class Shard:
    """Different conversations in the order of their turns, as a trie with the sums of its nodes.

    ``turns`` holds the turns of all conversations one after another, ``lengths`` how many each has.
    """

    def __init__(self, turns: np.ndarray, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self.starts = np.cumsum(lengths) - lengths
        row = np.repeat(np.arange(len(lengths)), lengths)
        by_depth = np.lexsort((row, np.arange(len(turns)) - self.starts[row]))
        # Turns are numbered as they come up level by level, so that sisters get near ids.
        _, seen, which = np.unique(turns[by_depth], return_index=True, return_inverse=True)
        self.ids = np.empty(len(turns), np.int64)
        self.ids[by_depth] = np.argsort(np.argsort(seen))[which]
        self._pack()

    def _pack(self) -> None:
        trie = DoubleArray()
        at = np.zeros(len(self.lengths), np.int64)
        for depth in range(self.lengths.max(initial=0)):
            rows = np.flatnonzero(self.lengths > depth)
            parents, ids = at[rows], self.ids[self.starts[rows] + depth]
            order = np.lexsort((ids, parents))
            pairs = np.stack((parents[order], ids[order]))
            pairs = pairs[:, np.concatenate(([True], (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)))]
            cuts = np.flatnonzero(np.diff(pairs[0])) + 1
            for parent, children in zip(pairs[0][np.concatenate(([0], cuts))].tolist(), np.split(pairs[1], cuts)):
                trie.add_children(parent, children.tolist())
            at[rows] = [trie.base[p] + i for p, i in zip(parents.tolist(), ids.tolist())]
        self.base, self.check = np.array(trie.base), np.array(trie.check)

    def paths(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Level by level, the conversations that have a turn there and their nodes."""
        at = np.zeros(len(self.lengths), np.int64)
        for depth in range(self.lengths.max(initial=0)):
            rows = np.flatnonzero(self.lengths > depth)
            at[rows] = self.base[at[rows]] + self.ids[self.starts[rows] + depth]
            yield rows, at[rows]

    def nodes(self, convs: np.ndarray, copies: np.ndarray, sizes: np.ndarray) -> tuple[pd.DataFrame, list[np.ndarray]]:
        """The nodes by their place, and the places on the paths of the first and of the last conversation.

        Nodes on these two paths sum up only the subtrees that leave the paths.
        """
        n = len(self.check)
        first, end = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
        size, depths = np.zeros(n, np.int64), np.full(n, -1)
        count, children, leaves, saved = (np.zeros(n, np.int64) for _ in SUMS)
        count[0], first[0], depths[0] = copies.sum(), convs.min(), 0
        end[0] = next(iter(np.flatnonzero(self.lengths == 0)), -1)
        levels, edges = [], [[0], [0]]
        for depth, (rows, at) in enumerate(self.paths(), 1):
            np.add.at(count, at, copies[rows])
            np.minimum.at(first, at, convs[rows])
            size[at], depths[at] = sizes[self.starts[rows] + depth - 1], depth
            last = self.lengths[rows] == depth
            end[at[last]] = rows[last]
            levels.append(np.unique(at))
            for edge, row in zip(edges, (0, len(self.lengths) - 1)):
                edge += at[rows == row].tolist()
        on_edge = np.zeros(n, bool)
        on_edge[edges[0] + edges[1]] = True
        for level in reversed(levels):
            inner = level[~on_edge[level]]
            leaves[inner] += children[inner] == 0
            saved[inner] += (count[inner] - 1) * size[inner]
            above = self.check[inner]
            for total, part in ((children, 1), (leaves, leaves[inner]), (saved, saved[inner])):
                np.add.at(total, above, part)
        columns = {"conv_id": first, "depth": depths, "parent": self.check, "size": size, "end": end, "on_edge": on_edge}
        return pd.DataFrame(columns | dict(zip(SUMS, (count, children, leaves, saved)))), [np.array(e) for e in edges]


NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, end_conv_id long"
SHARD_NODE = f"{NODE}, size long, node binary, parent_node binary, path string"


def _path_names(turns: np.ndarray) -> list[bytes]:
    """A name for the root and each sequence of first turns."""
    state = hashlib.blake2b(digest_size=16)
    names = [state.digest()]
    for turn in turns:
        state.update(turn.tobytes())
        names.append(state.digest())
    return names


def _shard_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of one shard; those that may continue elsewhere come with names, once for each of the two paths."""
    rows = pd.concat([b for b in batches if len(b)] or [pd.DataFrame()], ignore_index=True)
    if not len(rows):
        return
    turns = np.concatenate([np.zeros(0, np.int64), *rows["turns"]]).astype(np.int64)
    sizes = np.concatenate([np.zeros(0, np.int64), *rows["sizes"]]).astype(np.int64)
    convs = rows["conv_id"].to_numpy()
    shard = Shard(turns, rows["turns"].map(len).to_numpy())
    nodes, edges = shard.nodes(convs, rows["copies"].to_numpy(), sizes)
    nodes["end_conv_id"] = pd.Series(convs, dtype="Int64").reindex(nodes["end"]).to_numpy(dtype=object, na_value=None)
    name = pd.Series(None, index=nodes.index, dtype=object)
    paths = []
    for edge, row in zip(edges, (0, -1)):
        start = shard.starts[row]
        name.iloc[edge] = names = _path_names(turns[start : start + len(edge) - 1])
        path = nodes.iloc[edge].assign(node=names, parent_node=[None, *names[:-1]], path=f"{convs[0]} {row}")
        if row:
            seen = np.isin(edge, edges[0])
            path.loc[seen, list(SUMS)] = 0
        paths.append(path.assign(parent_conv_id=None))
    inner = nodes[(nodes["depth"] > 0) & ~nodes["on_edge"]]
    parent = nodes.iloc[inner["parent"]]
    inner = inner.assign(
        node=None,
        path=None,
        parent_node=name.iloc[inner["parent"]].to_numpy(),
        parent_conv_id=np.where(parent["on_edge"], None, parent["conv_id"].astype(object)),
    )
    columns = [field.split()[0] for field in SHARD_NODE.split(", ")]
    for part in (*paths, inner):
        yield part[columns]


def _merged_paths(nodes: DataFrame) -> DataFrame:
    """The nodes that have a name, each once, with the sums over all shards."""
    named = nodes.where("node is not null")
    merged = named.groupBy("node").agg(
        *[F.max(c).alias(c) for c in ("depth", "parent_node", "size", "end_conv_id")],
        F.min("conv_id").alias("conv_id"),
        F.min("path").alias("path"),
        *[F.sum(c).alias(c) for c in SUMS],
    )
    below = merged.groupBy(F.col("parent_node").alias("node")).agg(F.count(F.lit(1)).alias("_named"))
    children = F.col("n_children") + F.coalesce("_named", F.lit(0))
    merged = merged.join(below.where("node is not null"), "node", "left").withColumns(
        {
            "n_children": children,
            "n_leaves": F.col("n_leaves") + (children == 0).cast("long"),
            "saved_bytes": F.col("saved_bytes") + (F.col("n_convs") - 1) * F.col("size"),
        }
    )
    # Each node adds its own sums to all nodes above it, along one of the paths through it.
    upwards = Window.partitionBy("path").orderBy(F.desc("depth"))
    own = merged.select("node", F.col("path").alias("_own"), "n_leaves", "saved_bytes")
    counts = F.col("_own") == F.col("path")
    sums = (
        named.select("node", "path", "depth")
        .join(own, "node")
        .select("node", *[F.sum(F.when(counts, F.col(c)).otherwise(0)).over(upwards).alias(c) for c in ("n_leaves", "saved_bytes")])
        .groupBy("node")
        .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes"))
    )
    return merged.drop("n_leaves", "saved_bytes", "path", "size").join(sums, "node")


def _conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Store and return each conversation with hashes and sizes of its turns in order, and two hashes over all."""
    text = F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(F.coalesce("role", F.lit("")), text).alias("key"), F.octet_length(text).alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None)))
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turn"))
    path = fresh_dir(turns.sparkSession, "conversations")
    ordered.select("conv_id", F.col("turn.key").alias("turns"), F.col("turn.size").alias("sizes")).select(
        "*", F.xxhash64("turns").alias("a"), F.xxhash64(F.lit(1), "turns").alias("b")
    ).write.parquet(path)
    return turns.sparkSession.read.parquet(path)


def _joined_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The ids of each group as one text for each batch that it reaches into."""
    for batch in batches:
        keys, ids = batch[["a", "b"]].to_numpy(), list(map(str, batch["conv_id"]))
        starts = np.flatnonzero(np.concatenate(([len(batch) > 0], (keys[1:] != keys[:-1]).any(axis=1))))
        ends = [*starts[1:], len(batch)]
        firsts = batch.iloc[starts].rename(columns={"conv_id": "first"})
        yield firsts.assign(ids=[",".join(ids[i:j]) for i, j in zip(starts, ends)])


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One SHA-256 over the lists of each group, which follow one another."""
    key, state, conv = None, None, None
    for batch in batches:
        done = []
        for a, b, first, ids in batch.itertuples(index=False):
            if (a, b) == key:
                state.update(b"," + ids.encode())
                continue
            if key is not None:
                done.append((conv, state.hexdigest()))
            key, conv, state = (a, b), first, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["end_conv_id", "ends_sha256"])
    if key is not None:
        yield pd.DataFrame([(conv, state.hexdigest())], columns=["end_conv_id", "ends_sha256"])


def _id_digests(conversations: DataFrame) -> DataFrame:
    """For the smallest of each group of equal conversations, the SHA-256 of the group's ids in order.

    The ids are sorted and joined to lists in parallel, also within a group; only hashing a group's lists is one task's work.
    """
    order = ("a", "b", "conv_id")
    lists = conversations.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    lists = lists.mapInPandas(_joined_ids, "a long, b long, first long, ids string")
    lists = lists.repartition("a", "b").sortWithinPartitions("a", "b", "first")
    return lists.mapInPandas(_digests, "end_conv_id long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per sequence of first turns that some conversation has.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may
    list ids (``conv_id``) that need not have turns.  A node is named by ``conv_id``,
    its smallest conversation, and ``depth``.  ``saved_bytes`` is the text that a
    cache of shared turns saves in its subtree: the bytes of each node's last text
    for all conversations but one.  ``ends_sha256`` is the SHA-256 of the ids of the
    conversations that end there, ascending and joined by commas.  Without
    conversations there are no rows.
    """
    spark = turns.sparkSession
    stored = _conversations(turns, conversations)
    equal = stored.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    total = stored.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = stored.join(equal.select("conv_id", "copies"), "conv_id").select("conv_id", "copies", "turns", "sizes")
    shards = shards.repartitionByRange(int(total // TURNS_PER_SHARD) + 1, "turns").sortWithinPartitions("turns")
    path = fresh_dir(spark, "trie-nodes")
    shards.mapInPandas(_shard_nodes, SHARD_NODE).write.parquet(path)
    nodes = spark.read.parquet(path)

    path = fresh_dir(spark, "shared-trie-nodes")
    _merged_paths(nodes).write.parquet(path)
    merged = spark.read.parquet(path)
    names = broadcast_if_small(merged.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id")))
    columns = [field.split()[0] for field in NODE.split(", ")]
    inner = nodes.where("node is null")
    hanging = inner.where("parent_node is not null").drop("parent_conv_id").join(names, "parent_node")
    found = (
        inner.where("parent_node is null")
        .select(*columns)
        .union(hanging.select(*columns))
        .union(merged.join(names, "parent_node", "left").select(*columns))
    )
    nobody = found.where("end_conv_id is null").withColumn("ends_sha256", F.sha2(F.lit(""), 256))
    return nobody.unionByName(found.where("end_conv_id is not null").join(_id_digests(stored), "end_conv_id")).drop("end_conv_id")
