"""Deals rows out to shards: one uniform shuffle with exact shard sizes.

Rows lie in blocks, one for each partition they are read in. How many rows a
block gives to each shard is drawn first: the matrix of these numbers has the
sizes of the blocks and of the shards as its margins, and is distributed as in a
shuffle of all rows. Each block then permutes its rows, which says who goes
where; the rows are exchanged; and each shard permutes what it got. Every order
of all rows is equally likely, and no row is moved or sorted more than once.

The matrix is never held anywhere. Halving the blocks again and again, one draw
says how many places of each shard go to the first half, so a block finds its own
row of the matrix with a draw for each halving. Draws depend on the seed and the
blocks alone, and a task that runs again finds the same ones.

A shard is permuted in stretches that hold a few thousand rows each, so its size
does not matter to a task. Every row is dealt by itself, whatever it holds:
nulls, repeated rows and very long texts change nothing. No rows give no rows.
Columns of the input named ``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .texts import read_corpus, stored

SHARDS = 24
#: Rows of a shard that are permuted together, about.
STRETCH_ROWS = 4096
#: Above so many rows numpy has no hypergeometric draws.
LARGEST_DRAW = 10**9
TRIES = 1 << 16


def draw_good(rng: np.random.Generator, good: int, bad: int, drawn: int, largest: int = LARGEST_DRAW) -> int:
    """How many of ``drawn`` rows are good, out of ``good`` and ``bad`` ones."""
    rows = good + bad
    if not rows:
        return 0
    if rows < largest:
        return int(rng.hypergeometric(good, bad, drawn))
    # Two binomial numbers have this distribution where they add up to all good rows.
    while True:
        inside, outside = (rng.binomial(n, good / rows, TRIES) for n in (drawn, rows - drawn))
        hits = np.flatnonzero(inside + outside == good)
        if len(hits):
            return int(inside[hits[0]])


def draw_places(rng: np.random.Generator, room: np.ndarray, drawn: int) -> np.ndarray:
    """How many places of each shard ``drawn`` rows take, when ``room`` is what is free."""
    out, left = np.zeros_like(room), int(room.sum())
    for shard, places in enumerate(room.tolist()):
        left -= places
        out[shard] = draw_good(rng, places, left, drawn)
        drawn -= int(out[shard])
    return out


class Deal:
    """Where the rows of every block go."""

    def __init__(self, blocks: np.ndarray, shards: int, seed: int):
        self.starts = np.concatenate(([0], np.cumsum(blocks)))
        self.shards, self.seed = shards, seed

    def sizes(self) -> np.ndarray:
        """Rows in each shard, at most one apart."""
        each, more = divmod(int(self.starts[-1]), self.shards)
        return each + (np.arange(self.shards) < more).astype(np.int64)

    def counts(self, block: int) -> np.ndarray:
        """How many rows the block gives to each shard."""
        room, low, high = self.sizes(), 0, len(self.starts) - 1
        while high - low > 1:
            half = (low + high) // 2
            first = draw_places(np.random.default_rng((self.seed, low, high)), room, int(self.starts[half] - self.starts[low]))
            room, low, high = (first, low, half) if block < half else (room - first, half, high)
        return room

    @lru_cache(2)
    def rows(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """For each row of the block its shard, and a random number to permute the shard by."""
        rng = np.random.default_rng((self.seed, block))
        shard = rng.permutation(np.repeat(np.arange(self.shards, dtype=np.int32), self.counts(block)))
        return shard, rng.integers(0, 2**63, len(shard))


def shuffle_into_shards(df: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """All rows of ``df`` with their ``shard`` and their place in it, ``slot``, from 0 without gaps.

    The rows are written once, so that blocks stay what they were when counted.
    Of the blocks, only their sizes reach the driver, one number per partition.
    """
    columns = [F.col(f"`{c}`") for c in df.columns if c not in ("shard", "slot")]
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    rows = stored(df.select(F.struct(*columns).alias("row"), F.spark_partition_id().alias("part"), place.alias("place")), "blocks")
    parts = sorted(map(tuple, rows.groupBy("part").count().collect()))
    block_of = {part: block for block, (part, _) in enumerate(parts)}
    deal = Deal(np.array([n for _, n in parts], np.int64), shards, seed)

    @F.pandas_udf("shard int, key long")
    def destination(part: pd.Series, place: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"shard": np.zeros(len(part), np.int32), "key": np.zeros(len(part), np.int64)})
        for one in part.unique():
            here = (part == one).to_numpy()
            shard, key = deal.rows(block_of[one])
            out.loc[here, "shard"], out.loc[here, "key"] = shard[place[here]], key[place[here]]
        return out

    bits = max(0, math.ceil(math.log2(max(1, int(deal.starts[-1])) / shards / STRETCH_ROWS)))
    dealt = (rows.withColumn("to", destination("part", "place"))
             .select("row", "part", "place", "to.shard", "to.key", F.shiftright("to.key", 63 - bits).alias("stretch")))
    before = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "stretch").agg(F.count("*").alias("n")).select(
        "shard", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("shard", "stretch").orderBy("key", "part", "place")
    return (dealt.withColumn("at", F.row_number().over(order)).join(starts, ["shard", "stretch"])
            .select("row.*", "shard", (F.col("start") + F.col("at") - 1).alias("slot")))


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write one folder per shard; each file holds a run of its rows in the order of their slots."""
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(read_corpus(spark, base_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
