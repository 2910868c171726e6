"""Groups of documents linked by the Jaccard similarity of their word shingles.

Two texts are linked when they share at least 75 of 100 of all their distinct
five-word shingles, and a group is all that links connect.

1. Texts with equal shingle sets become one member.
2. Members that may be similar are gathered in families: MinHash values of
   three shingle orders form a key, and members with one of 40 keys in common
   belong to a family. A linked pair shares none with a chance below 1 in 10^9.
3. A signature tree joins each family with itself. Its leaves are the members'
   shingle bitmaps, its nodes hold the OR of the bitmaps below and the range of
   set sizes. Two nodes are visited together only if the bits they share allow
   the overlap that a link needs, and not when one group already holds all
   their members. What remains is compared exactly.

A family of any size is cut into parts of bounded size. Every part is joined
together with the family's first member; whatever is not connected with that
member then meets every other part.

Texts with fewer than five words have their whole word sequence as one shingle.
Null texts and texts without words have none and are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .texts import mix, read_corpus, shingle_hashes, stored, text_runs, word_hashes

#: A link needs this share of all shingles, in hundredths.
SIMILARITY = 75
KEYS, ORDERS = 40, 3
PART = 2000
WORDS, FANOUT = 32, 8  # 2048-bit bitmaps
#: About this many shingles of other members are compared with one member's at once.
COMPARED = 1 << 18
_FACTORS = np.random.default_rng(23).integers(0, 2**32, KEYS * ORDERS, dtype=np.uint32) | np.uint32(1)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, sorted distinct shingle hashes of each text) for runs of rows."""
    for first, data, bounds in text_runs(column):
        shingles, at = shingle_hashes(*word_hashes(data, bounds))
        yield first, [np.unique(shingles[a:b]) for a, b in zip(at.tolist(), at[1:].tolist())]


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name of a shingle set."""
    return int((mix(shingles).sum(dtype=np.uint64) ^ mix(np.array([len(shingles)], np.uint64))[0]).view(np.int64))


def family_keys(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash keys of each non-empty set."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((len(sets), KEYS), np.uint64)
    for i, factor in enumerate(_FACTORS):
        keys[:, i // ORDERS] = keys[:, i // ORDERS] * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(flat * factor, starts)
    return mix(keys + np.arange(KEYS, dtype=np.uint64)).view(np.int64)


class SignatureTree:
    """Joins a family of shingle sets with itself."""

    def __init__(self, sets: list[np.ndarray]):
        order = np.argsort([len(s) for s in sets], kind="stable")
        self.sets, self.order = [sets[i] for i in order], order
        self.group = np.arange(len(sets))
        bits = np.zeros((len(sets), WORDS * 64), np.uint8)
        for i, s in enumerate(self.sets):
            bits[i, (s & np.uint64(WORDS * 64 - 1)).astype(np.int64)] = 1
        sizes = np.array([len(s) for s in self.sets])
        level = np.packbits(bits, axis=1).view(np.uint64), sizes, sizes, sizes - bits.sum(1)
        self.levels = [level]  # bitmaps, least size, greatest size, most shingles that share a bit with another
        while len(level[0]) > 1:
            at = np.arange(0, len(level[0]), FANOUT)
            level = (np.bitwise_or.reduceat(level[0], at), np.minimum.reduceat(level[1], at),
                     np.maximum.reduceat(level[2], at), np.maximum.reduceat(level[3], at))
            self.levels.append(level)

    def possible(self, level: int, a: int, others: np.ndarray) -> np.ndarray:
        """Which nodes may hold a set linked with one under node ``a``, by greatest overlap and sizes."""
        bitmap, least, most, extra = self.levels[level]
        overlap = np.bitwise_count(bitmap[a] & bitmap[others]).sum(1) + np.minimum(extra[a], extra[others])
        overlap = np.minimum(overlap, np.minimum(most[a], most[others]))
        return ((100 + SIMILARITY) * overlap >= SIMILARITY * (least[a] + least[others])) & (
            100 * most[a] >= SIMILARITY * least[others]) & (100 * most[others] >= SIMILARITY * least[a])

    def connect(self, a: int, others: np.ndarray) -> None:
        """Merge the group of member ``a`` with those of the other members whose sets are similar enough."""
        x = self.sets[a]
        step = max(1, min(64, COMPARED // len(x)))
        while len(others := others[self.group[others] != self.group[a]]):
            some, others = others[:step], others[step:]
            sizes = self.levels[0][1][some]
            y = np.concatenate([self.sets[b] for b in some.tolist()])
            same = x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y
            shared = np.add.reduceat(same, np.cumsum(sizes) - sizes, dtype=np.int64)
            for b in some[100 * shared >= SIMILARITY * (len(x) + sizes - shared)].tolist():
                low, high = sorted((self.group[a], self.group[b]))
                self.group[self.group == high] = low

    def join(self) -> np.ndarray:
        """Per set, in the order given, the number of its group."""
        for i in range(len(self.sets) - 1):
            self.connect(i, np.array([i + 1]))
        stack = [(len(self.levels) - 1, 0, np.zeros(1, np.int64))]
        while stack:
            level, a, others = stack.pop()
            others = others[self.possible(level, a, others)]
            if not level:
                self.connect(a, others)
                continue
            width, size = FANOUT ** level, len(self.levels[level - 1][0])
            below = np.concatenate([np.arange(b * FANOUT, min(size, (b + 1) * FANOUT)) for b in others]) if len(others) else others
            for child in range(a * FANOUT, min(size, (a + 1) * FANOUT)):
                rest = below[below >= child]
                step = width // FANOUT
                own = self.group[child * step:(child + 1) * step]
                if (own == own[0]).all():
                    nodes = np.arange(0, len(self.group), step)
                    least, most = np.minimum.reduceat(self.group, nodes), np.maximum.reduceat(self.group, nodes)
                    rest = rest[(least[rest] != own[0]) | (most[rest] != own[0])]
                if len(rest):
                    stack.append((level - 1, child, rest))
        out = np.empty(len(self.sets), np.int64)
        out[self.order] = self.group
        return out


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: its key, shingle count and set name, and the family keys of sets not yet seen in the batch."""
    for batch in batches:
        seen: set[int] = set()
        for first, sets in shingle_sets(batch["text"]):
            names = [set_name(s) if len(s) else None for s in sets]
            new = [i for i, name in enumerate(names) if name is not None and not (name in seen or seen.add(name))]
            keys: list = [None] * len(sets)
            for i, own in zip(new, family_keys([sets[i] for i in new]) if new else []):
                keys[i] = own
            yield pa.RecordBatch.from_arrays([batch["key"].slice(first, len(sets)), batch["row"].slice(first, len(sets)), pa.array(list(map(len, sets)), pa.int64()),
                                              pa.array(names, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                                             ["key", "row", "n_shingles", "member", "keys"])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the rows of each part (consecutive rows with one ``part``): member and smallest member of its group."""
    held: list[pa.RecordBatch] = []

    def join(rows: pa.Table) -> pa.RecordBatch:
        members: dict[int, np.ndarray] = {}
        wanted = set(rows["member"].to_pylist())
        for _, sets in shingle_sets(rows["text"]):
            members |= {n: s for n, s in ((set_name(s), s) for s in sets if len(s)) if n in wanted}
        names = np.array(sorted(members), np.int64)
        if not len(names):
            return pa.RecordBatch.from_pydict({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        group = SignatureTree([members[n] for n in names.tolist()]).join()
        _, first, of = np.unique(group, return_index=True, return_inverse=True)
        return pa.RecordBatch.from_arrays([pa.array(names), pa.array(names[first[of]])], ["a", "b"])

    for batch in batches:
        parts = batch["part"].to_numpy()
        cuts = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1).tolist(), len(parts)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                if held and held[-1]["part"][0].as_py() != parts[a]:
                    yield join(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(a, b - a))
    if held:
        yield join(pa.Table.from_batches(held))


def _join_parts(rows: DataFrame) -> DataFrame:
    return (rows.select("part", "member", "text").repartition("part").sortWithinPartitions("part")
            .mapInArrow(_joined, "a long, b long"))


def link_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", part: int = PART) -> DataFrame:
    """One row per document: its key, ``n_shingles`` and ``component_id``, the
    smallest key among the documents it is connected with, itself included.

    Rows without a key link others too; ``component_id`` is null where all are without one.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row"))
    kind = docs.schema["key"].dataType.simpleString()
    known = stored(docs.mapInArrow(_members, f"key {kind}, row long, n_shingles long, member long, keys array<long>"), "members")
    keys = known.where("keys is not null").select("member", F.explode("keys").alias("at"))
    shared = keys.groupBy("at").agg(F.min("member").alias("first"), F.max("member").alias("last")).where("first < last")
    pairs = keys.join(shared, "at").select(F.col("member").alias("a"), F.col("first").alias("b"))
    family = connected_components(pairs).withColumnsRenamed({"node": "member", "root": "family"})

    sizes = family.groupBy("family").agg(F.ceil(F.count("*") / part).cast("int").alias("parts"))
    place = (known.where("member is not null").groupBy("member").agg(F.min("row").alias("row"))
             .join(family, "member").join(sizes, "family"))
    texts = stored(docs.join(place, "row"), "families")
    own = F.pmod(F.xxhash64("member"), F.col("parts")).cast("int")
    # The family's first member takes part everywhere.
    spread = F.when(F.col("member") == F.col("family"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))
    inner = stored(_join_parts(texts.withColumn("i", F.explode(spread)).withColumn("part", F.xxhash64("family", "i"))), "links")

    apart = (texts.where("parts > 1").select("family", "member", "text", "parts", own.alias("own"))
             .join(inner.groupBy(F.col("a").alias("member")).agg(F.min("b").alias("root")), "member")
             .withColumn("loose", F.col("root") != F.col("family")))
    loose = apart.where("loose").groupBy("family").agg(F.ceil(F.count("*") / part).cast("int").alias("loose_parts"))
    apart = apart.join(loose, "family")
    home = apart.select("family", "member", "text", F.col("own").alias("i"), F.explode(F.sequence(F.lit(0), F.col("loose_parts") - 1)).alias("j"))
    guests = (apart.where("loose").select("family", "member", "text", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("i"),
                                          F.pmod(F.xxhash64("member"), F.col("loose_parts")).cast("int").alias("j")))
    outer = _join_parts(home.unionByName(guests).withColumn("part", F.xxhash64("family", "i", "j")))

    linked = connected_components(inner.unionByName(outer)).withColumnRenamed("node", "member")
    rows = known.select("key", "n_shingles", "member").join(linked, "member", "left").withColumn("root", F.coalesce("root", "member"))
    smallest = rows.where("root is not null").groupBy("root").agg(F.min("key").alias("smallest"))
    return (rows.join(smallest, "root", "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("smallest", "key").alias("component_id")))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return link_documents(read_corpus(spark, base_dir, "documents"))
