"""Approximate nearest neighbours by multiprobe p-stable hashing.

Every table hashes a vector to a bucket by a few random projections cut into
slots of equal width. A query also visits the buckets next to its own, in the
order of how likely they are to hold near vectors: a bucket's cost is the
squared distance from the query to the slot borders that must be crossed. The
candidates of all tables are merged and ranked by exact Euclidean distance. A
query whose buckets hold too few rows, such as one much longer than the others,
is then compared with all rows.

Queries are hashed in blocks of bounded size, and each block meets every row of
the indexed table where that row lies: the vectors are never shuffled, a bucket
that holds a third of all rows costs no more than the others, and each task
returns at most k rows per query.

Vectors that are null, zero, or hold a null or non-finite component take no
part, neither do rows without an id. Vectors are compared with those of equal
length. An id that occurs several times counts once, with its nearest vector.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .texts import read_corpus, stored

QUERIES_PER_BLOCK = 4096
ROWS_AT_ONCE = 2048


@dataclass(frozen=True)
class Hashing:
    """Width is in units of the vectors' root mean square projection."""

    tables: int = 40
    projections: int = 10
    width: float = 2.0
    probes: int = 48
    seed: int = 17

    def slots(self, table: int, x: np.ndarray, scale: float) -> np.ndarray:
        rng = np.random.default_rng((self.seed, table, x.shape[1]))
        a, b = rng.normal(size=(x.shape[1], self.projections)), rng.uniform(0, 1, self.projections)
        return x @ a / (self.width * scale) + b

    def keys(self, buckets: np.ndarray) -> np.ndarray:
        """One 64-bit key per bucket (a row of slot numbers)."""
        with np.errstate(over="ignore"):
            return (buckets.astype(np.int64) * np.array([0x9E3779B97F4A7C15 ** (i + 1) % 2**62 | 1 for i in
                                                         range(self.projections)], np.int64)).sum(1)

    def steps(self) -> np.ndarray:
        """Ways to leave a bucket: up to four slots changed by one."""
        out = []
        for n in range(min(4, self.projections) + 1):
            for at in itertools.combinations(range(self.projections), n):
                for sign in itertools.product((-1, 1), repeat=n):
                    row = np.zeros(self.projections, np.int8)
                    row[list(at)] = sign
                    out.append(row)
        return np.array(out)

    def probe_keys(self, table: int, queries: np.ndarray, scale: float) -> np.ndarray:
        """Per query, the keys of the buckets to visit: its own, then the likeliest."""
        steps = self.steps()
        slots = self.slots(table, queries, scale)
        own = np.floor(slots)
        up, down = (1 - (slots - own)) ** 2, (slots - own) ** 2
        out = np.empty((len(queries), min(self.probes, len(steps))), np.int64)
        for at in range(0, len(queries), 256):
            cost = up[at:at + 256] @ (steps > 0).T + down[at:at + 256] @ (steps < 0).T
            best = np.argpartition(cost, out.shape[1] - 1, axis=1)[:, :out.shape[1]]
            buckets = own[at:at + 256, None] + steps[best]
            out[at:at + 256] = self.keys(buckets.reshape(-1, self.projections)).reshape(len(best), -1)
        return out


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows (id, x) whose vector can be compared, components in double precision."""
    x = F.col(vector).cast("array<double>")
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.select(F.col(key).cast("long").alias("id"), x.alias("x"))
            .where(F.col("id").isNotNull() & F.col("x").isNotNull() & finite & F.exists("x", lambda v: v != 0)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _nearest(x: np.ndarray, ids: np.ndarray, block: tuple, k: int, hashing: Hashing) -> np.ndarray:
    """Rows (query, id, distance) of the k nearest candidates of each query among ``x``.

    Without probes in the block, all rows are candidates.
    """
    queries, query_ids, probes, scale = block
    candidate = np.full((len(queries), len(x)), probes is None)
    for table in range(hashing.tables if probes is not None else 0):
        keys, at = np.unique(hashing.keys(np.floor(hashing.slots(table, x, scale))), return_inverse=True)
        found = np.minimum(np.searchsorted(keys, probes[table]), len(keys) - 1)
        visited = np.zeros((len(queries), len(keys)), bool)
        q, p = np.nonzero(keys[found] == probes[table])
        visited[q, found[q, p]] = True
        candidate |= visited[:, at]
    candidate &= query_ids[:, None] != ids
    squares, out = (x * x).sum(1), []
    enough = 4 * k * int(np.unique(ids, return_counts=True)[1].max())  # so many rows hold 4k ids at least
    for q in range(len(queries)):
        rows = np.flatnonzero(candidate[q])
        if len(rows) > enough:
            rough = squares[rows] - 2 * (x[rows] @ queries[q])
            limit = np.partition(rough, enough - 1)[enough - 1]
            rows = rows[rough <= limit + 1e-9 * (1 + squares[rows] + abs(limit))]
        distance = np.sqrt(((x[rows] - queries[q]) ** 2).sum(1))
        best = np.lexsort((ids[rows], distance))
        best = best[np.sort(np.unique(ids[rows][best], return_index=True)[1])[:k]]
        out.append(np.column_stack((np.full(len(best), q), rows[best], distance[best])))
    return np.concatenate(out) if out else np.zeros((0, 3))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id",
                       vector: str = "embedding", hashing: Hashing = Hashing()) -> DataFrame:
    """The k nearest rows found for each query: query_id, rank, the row's id and ``score``, its distance.

    A query's own id is not among its neighbours; equal distances go by id.
    """
    rows = usable(vectors, key, vector)
    asked = usable(queries, key, vector).dropDuplicates(["id"])
    n_blocks = max(1, math.ceil(asked.count() / QUERIES_PER_BLOCK * 1.1))
    found = []
    for number in range(n_blocks):
        # One block at a time passes through the driver: a few thousand vectors.
        got = asked.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == number).toArrow().combine_chunks()
        blocks = {}
        for size in set(map(len, got["x"].to_pylist())):
            part = got.filter(pc.equal(pc.list_value_length(got["x"]), size)).combine_chunks()
            if len(part):
                x = _matrix(part["x"].combine_chunks())
                scale = float(np.sqrt((x * x).sum(1).mean()))
                blocks[size] = (x, part["id"].to_numpy(), [hashing.probe_keys(t, x, scale) for t in range(hashing.tables)],
                                scale)

        def search(batches: Iterator[pa.RecordBatch], blocks: dict) -> Iterator[pa.RecordBatch]:
            best: dict[tuple[int, int], list[tuple[float, int]]] = {}
            for batch in batches:
                sizes = pc.list_value_length(batch["x"]).to_numpy(zero_copy_only=False)
                for size in set(sizes.tolist()) & set(blocks):
                    part = batch.filter(pa.array(sizes == size))
                    for at in range(0, len(part), ROWS_AT_ONCE):
                        some = part.slice(at, ROWS_AT_ONCE)
                        ids = some["id"].to_numpy()
                        for q, row, distance in _nearest(_matrix(some["x"]), ids, blocks[size], k, hashing).tolist():
                            best.setdefault((size, int(q)), []).append((distance, int(ids[int(row)])))
                for q, near in best.items():
                    if len(near) > 8 * k:
                        best[q] = _first(near, k)
            flat = [(int(blocks[size][1][q]), i, d) for (size, q), near in best.items() for d, i in _first(near, k)]
            yield pa.RecordBatch.from_pydict({
                "query_id": pa.array([r[0] for r in flat], pa.int64()), key: pa.array([r[1] for r in flat], pa.int64()),
                "score": pa.array([r[2] for r in flat], pa.float64())})

        schema = f"query_id long, `{key}` long, score double"
        near = stored(rows.mapInArrow(partial(search, blocks=blocks), schema), "neighbours")
        found.append(near)
        enough = near.groupBy("query_id").agg(F.count_distinct(key).alias("n")).where(F.col("n") >= k).select("query_id").toArrow()
        enough = enough["query_id"].to_numpy()
        short = {size: (x[own], ids[own], None, scale) for size, (x, ids, _, scale) in blocks.items()
                 if (own := ~np.isin(ids, enough)).any()}
        if short:
            found.append(rows.mapInArrow(partial(search, blocks=short), schema))
    merged = reduce(DataFrame.union, found).groupBy("query_id", key).agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", key))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", key, "score")


def _first(near: list[tuple[float, int]], k: int) -> list[tuple[float, int]]:
    """The k nearest, each id once."""
    seen: dict[int, float] = {}
    for distance, i in sorted(near):
        if i not in seen:
            seen[i] = distance
            if len(seen) == k:
                break
    return [(d, i) for i, d in seen.items()]


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_corpus(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
