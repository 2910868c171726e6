"""The tree of shared beginnings of conversations, and what sharing them saves.

A node stands for a distinct sequence of first turns, the root for none. Its
members are the conversations that begin with it, and a model that keeps what it
computed for a node need not read the node's last turn again for the others.

Conversations are sorted by their turns and cut into shards at splitters, paths
picked from a sample. Conversations that share a beginning lie side by side, so a
node spans several shards only where a splitter runs through it: the splitters'
paths form the skeleton of the tree. Every task holds the skeleton and finishes all
other nodes of its shard. For nodes of the skeleton it returns partial figures,
which are then summed. A node counts as new only in the first shard that has it, so
all figures of a subtree, too, are sums over shards.

Only digests of turns move, 16 bytes each. A conversation's digests form one value.
Equal conversations are told apart by their ids, so a large group of copies is
split like any other. Null roles and texts count as empty. Turns are ordered by
number, null first; turns that share a number, repeated rows included, all count,
in the order of their digests. Turns without a conversation id are left out. No
conversations give no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import stored

DIGEST = 16
#: Bytes of digests in a shard, about, and conversations sampled for each shard.
SHARD_BYTES = 8 << 20
SAMPLED = 8
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NODE = ("shard int, node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its turns' digests as one ``path``, and their ``sizes`` in characters.

    ``conversations`` may name ids that have no turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", said.alias("said"), F.length(text).alias("size"))
    paths = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t")).select(
        "conv_id", F.unhex(F.array_join("t.said", "")).alias("path"), F.col("t.size").alias("sizes"))
    if conversations is not None:
        paths = conversations.select("conv_id").distinct().join(paths, "conv_id", "left")
    return paths.select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"),
                        F.coalesce("sizes", F.array().cast("array<int>")).alias("sizes"))


def pick_splitters(paths: DataFrame, shard_bytes: int = SHARD_BYTES) -> list[tuple[bytes, int]]:
    """Keys (path, conversation) that end a shard, in order; they belong to the shard they end."""
    n, size = paths.agg(F.count("*"), F.sum(F.length("path") + DIGEST)).first()
    shards = max(math.ceil((size or 0) / shard_bytes), int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    share = min(1.0, SAMPLED * shards / max(1, n))
    keys = sorted((bytes(r["path"]), r["conv_id"]) for r in paths.select("path", "conv_id").sample(share, seed=5).collect())
    return sorted({keys[len(keys) * i // shards] for i in range(1, shards)}) if keys else []


def common_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        half = (low + high + 1) // 2
        if a[low * DIGEST:half * DIGEST] == b[low * DIGEST:half * DIGEST]:
            low = half
        else:
            high = half - 1
    return low


class ShardTree:
    """The nodes of one shard, parents before children, as parallel lists."""

    def __init__(self, before: bytes | None):
        """``before`` is the splitter that ends the shard before, whose path is known there already."""
        self.up, self.depth, self.size, self.new = [], [], [], []
        #: Whether a node has a child by now; children, and first children, that this shard adds; conversations that end here.
        self.parted, self.kids, self.inner, self.ends = [], [], [], []
        self.last = before or b""
        self.stack: list[int] = []
        for d in range(len(self.last) // DIGEST + 1):
            self.stack.append(self._node(self.stack[-1] if d else -1, -1 if d else 0, before is None))
            if d:
                self.parted[d - 1] = True
        self.skeleton = set(self.stack) if before is not None else set()

    def _node(self, up: int, size: int, new: bool) -> int:
        for values, value in ((self.up, up), (self.depth, self.depth[up] + 1 if up >= 0 else 0), (self.size, size),
                              (self.new, int(new)), (self.parted, False), (self.kids, 0), (self.inner, 0), (self.ends, [])):
            values.append(value)
        return len(self.up) - 1

    def add(self, path: bytes, conv: int, sizes: list[int]) -> None:
        shared = common_turns(self.last, path)
        del self.stack[shared + 1:]
        for node, size in zip(self.stack[1:], sizes):
            self.size[node] = size
        for size in sizes[shared:]:
            up = self.stack[-1]
            self.kids[up] += 1
            self.inner[up] += not self.parted[up]
            self.parted[up] = True
            self.stack.append(self._node(up, size, True))
        self.ends[self.stack[-1]].append(conv)
        self.last = path

    def rows(self, shard: int, is_last: bool, before: bytes | None) -> Iterator[tuple]:
        """Finished nodes, and the partial figures of those in the skeleton, whose ``node`` is set."""
        if not is_last:
            self.skeleton.update(self.stack)
        ids = {}
        for path, nodes in ((before or b"", range(len(before or b"") // DIGEST + 1)), (self.last, self.stack)):
            ids |= {n: hashlib.md5(path[:d * DIGEST]).digest() for d, n in enumerate(nodes) if n in self.skeleton}
        members, first = [len(e) for e in self.ends], [e[0] if e else None for e in self.ends]
        # A node without children is a leaf: nodes less those that ever got a first child.
        leaves = [a - b for a, b in zip(self.new, self.inner)]
        saved = [0] * len(members)
        for n in range(len(members) - 1, -1, -1):
            saved[n] += (members[n] - self.new[n]) * self.size[n] if members[n] else 0
            up = self.up[n]
            if up >= 0 and members[n]:
                members[up] += members[n]
                leaves[up] += leaves[n]
                saved[up] += saved[n]
                first[up] = first[n] if first[up] is None else min(first[up], first[n])
        for n, count in enumerate(members):
            if count:
                up, ends = self.up[n], ",".join(map(str, self.ends[n]))
                node, parent = ids.get(n), ids.get(up)
                yield (shard, node, parent, first[n], self.depth[n], first[up] if up >= 0 and parent is None else None, count,
                       self.kids[n], leaves[n], saved[n], ends if node else hashlib.sha256(ends.encode()).hexdigest())


def _walk(splitters: list[tuple[bytes, int]]):
    names = [c.split(" ")[0] for c in NODE.split(", ")]
    kinds = [pa.int32(), pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string()]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("shard", "path", "conv_id", "sizes"))))
        for shard, own in groupby(rows, key=lambda row: row[0]):
            before = splitters[shard - 1][0] if shard else None
            tree = ShardTree(before)
            for _, path, conv, sizes in own:
                tree.add(path, conv, sizes)
            out = list(tree.rows(shard, shard == len(splitters), before))
            for at in range(0, len(out), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out[at:at + (1 << 16)]), kinds)], names)
    return walk


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which come in order and are never held together."""
    rows = (row for batch in batches for row in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()))
    for node, parts in groupby(rows, key=lambda row: row[0]):
        digest, comma = hashlib.sha256(), b""
        for _, ends in parts:
            if ends:
                digest.update(comma + ends.encode())
                comma = b","
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per node: its smallest member ``conv_id`` and ``depth``, which name it; its
    parent's smallest member; members, children, and leaves below it; characters that its
    subtree saves when shared turns are read once; and a hash of the members that end in it.
    """
    paths = stored(conversation_paths(turns, conversations), "paths")
    splitters = pick_splitters(paths, shard_bytes)

    @F.pandas_udf("int")
    def shard(path: pd.Series, conv: pd.Series) -> pd.Series:
        return pd.Series([bisect_left(splitters, (bytes(p), c)) for p, c in zip(path, conv)], dtype="int32")

    nodes = (paths.withColumn("shard", shard("path", "conv_id")).repartition("shard")
             .sortWithinPartitions("shard", "path", "conv_id").mapInArrow(_walk(splitters), NODE))
    nodes = stored(nodes, "nodes")
    partial, done = nodes.where("node is not null"), nodes.where("node is null").withColumnRenamed("ends", "ends_sha256")
    hashes = (partial.select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
              .select("node", "ends").mapInArrow(_hash_ends, "node binary, ends_sha256 string"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    skeleton = partial.groupBy("node").agg(F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
                                           F.first("depth").alias("depth"), *sums)
    skeleton = stored(skeleton.join(hashes, "node"), "skeleton")
    least = skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # A shard asks for its own part of the skeleton, so a node with very many children is no hot key.
    own = partial.select("shard", F.col("node").alias("parent")).join(least, "parent")
    below = done.where("parent is not null").drop("parent_conv_id").join(own, ["shard", "parent"])
    return (done.where("parent is null").select(COLUMNS).unionByName(below.select(COLUMNS))
            .unionByName(skeleton.join(least, "parent", "left").select(COLUMNS)))
