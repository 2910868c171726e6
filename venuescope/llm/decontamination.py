"""Finds benchmark items inside documents, exact or slightly altered.

Every run of words as long as an item is a window. A window's SimHash
fingerprint is compared with those of the items of its size through an index of
8-bit blocks: fingerprints of 256 bits that differ in at most 63 have a block
with at most one differing bit, so looking up every block and its one-bit
neighbours misses none within that radius. Candidates are then verified by
their exact similarity: shared over all five-word shingles, counted as often as
they occur.

Windows without any shingle of a benchmark item have similarity 0 and get no
fingerprint. Items and documents with fewer than five words are compared by
their whole word sequence. Null and empty texts hold and match nothing. Items
come in blocks of bounded size, each held by the tasks that scan the documents;
the documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import mix, read_corpus, shingle_hashes, text_runs, word_hashes

SHINGLE = 5
SIMILARITY = 0.75
RADIUS = 63
#: Characters of benchmark text that a task holds at a time.
BLOCK_CHARS = 500_000


def _bits(shingles: np.ndarray) -> np.ndarray:
    """256 pseudo-random signs (+1 or -1) per shingle."""
    lanes = np.stack([mix(shingles + np.uint64(0x9E3779B97F4A7C15 * (i + 1) % 2**64)) for i in range(4)], axis=1)
    return np.unpackbits(lanes.view(np.uint8), axis=1).astype(np.int16) * 2 - 1


def fingerprints(shingles: np.ndarray, size: int, starts: np.ndarray) -> np.ndarray:
    """SimHash (32 bytes) of the windows of ``size`` shingles at ``starts``, by running sums."""
    total = np.zeros((len(shingles) + 1, 256), np.int32)
    np.cumsum(_bits(shingles), axis=0, out=total[1:])
    return np.packbits(total[np.minimum(starts + size, len(shingles))] - total[starts] > 0, axis=1)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over all shingles of two windows, with their counts."""
    keys, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = np.bincount(at[:len(a)], minlength=len(keys)), np.bincount(at[len(a):], minlength=len(keys))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class ItemIndex:
    """The benchmark items of one block whose shingles have the same number of words."""

    def __init__(self, ids: list[int], items: list[np.ndarray]):
        self.ids, self.items = ids, items
        owner = np.repeat(np.arange(len(items)), list(map(len, items)))
        flat = np.concatenate(items)
        order = np.argsort(flat, kind="stable")
        self.shingles, self.owner = flat[order], owner[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(flat >> np.uint64(44)).astype(np.int64)] = True
        self.prints = np.stack([fingerprints(x, len(x), np.zeros(1, np.int64))[0] for x in items])
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        sizes, values = np.array(list(map(len, items))), np.arange(256, dtype=np.uint8)
        for size in set(sizes.tolist()):
            own = np.flatnonzero(sizes == size)
            # For each of the 32 blocks and each value a window may have there: the items within one bit of it.
            apart = np.bitwise_count(self.prints[own].T[:, None, :] ^ values[None, :, None])
            self.by_size[size] = own, apart <= 1

    def hits(self, shingles: np.ndarray) -> np.ndarray:
        """Positions of shingles that some item has."""
        maybe = np.flatnonzero(self.seen[(shingles >> np.uint64(44)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.shingles, shingles[maybe]), len(self.shingles) - 1)
        return maybe[self.shingles[at] == shingles[maybe]]

    def near(self, prints: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (window, item of that size) whose fingerprints differ in at most RADIUS bits."""
        items, index = self.by_size[size]
        found = np.zeros((len(prints), len(items)), bool)
        for block in range(prints.shape[1]):
            found |= index[block, prints[:, block]]
        window, item = np.nonzero(found)
        close = np.bitwise_count(prints[window] ^ self.prints[items[item]]).sum(1) <= RADIUS
        return window[close], items[item[close]]

    def find(self, shingles: np.ndarray, hits: np.ndarray) -> dict[int, tuple[float, int]]:
        """Item number -> (best similarity, start of that window) in one document."""
        out: dict[int, tuple[float, int]] = {}
        first = np.searchsorted(self.shingles, shingles[hits], "left")
        last = np.searchsorted(self.shingles, shingles[hits], "right")
        owners = {int(i) for a, b in set(zip(first.tolist(), last.tolist())) for i in self.owner[a:b]}
        for size in {len(self.items[i]) for i in owners}:
            starts = np.unique(np.concatenate([hits - d for d in range(min(size, len(shingles)))]))
            starts = starts[(starts >= 0) & (starts <= max(0, len(shingles) - size))]
            for at in range(0, len(starts), 4096):
                some = starts[at:at + 4096]
                low, high = int(some[0]), min(len(shingles), int(some[-1]) + size)
                windows, items = self.near(fingerprints(shingles[low:high], size, some - low), size)
                for w, i in zip(some[windows].tolist(), items.tolist()):
                    s = similarity(shingles[w:w + size], self.items[i])
                    if s >= SIMILARITY and s > out.get(i, (0.0, 0))[0]:
                        out[i] = (s, w)
        return out


def item_blocks(benchmark: DataFrame, text: str = "text", key: str = "item_id") -> Iterator[dict[int, ItemIndex]]:
    """Indexes of the benchmark, block by block; keyed by the words in a shingle."""
    items = benchmark.select(F.col(key).alias("id"), F.col(text).alias("text")).where("text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = math.ceil(chars / BLOCK_CHARS)
    for number in range(n):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == number).toArrow()
        by_words: dict[int, tuple[list, list]] = {}
        ids = block["id"].to_pylist()
        for first, data, bounds in text_runs(block["text"]):
            words, begin = word_hashes(data, bounds)
            for i, (a, b) in enumerate(zip(begin, begin[1:])):
                if b > a:
                    size = int(min(SHINGLE, b - a))
                    own, _ = shingle_hashes(words[a:b], np.array([0, b - a]), size)
                    known = by_words.setdefault(size, ([], []))
                    known[0].append(ids[first + i])
                    known[1].append(own)
        if by_words:
            yield {size: ItemIndex(*known) for size, known in by_words.items()}


def _leaks(column: pa.Array, block: dict[int, ItemIndex]) -> Iterator[tuple[int, object, float, int]]:
    """(row, item id, similarity, first word) of each item found in a text column."""
    for first, data, bounds in text_runs(column):
        words, begin = word_hashes(data, bounds)
        for size, index in block.items():
            shingles, at = shingle_hashes(words, begin, size)
            hits = index.hits(shingles)
            rows = np.searchsorted(at, hits, "right") - 1
            for row in np.unique(rows).tolist():
                found = index.find(shingles[at[row]:at[row + 1]], hits[rows == row] - at[row])
                for i, (s, w) in found.items():
                    yield first + row, index.ids[i], s, w


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
               item_key: str = "item_id") -> DataFrame:
    """One row per document and benchmark item found in it: their ids, the
    similarity of the best window and the number of the word it begins at."""
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kinds = docs.schema["key"].dataType.simpleString(), benchmark.schema[item_key].dataType.simpleString()
    schema = f"`{key}` {kinds[0]}, `{item_key}` {kinds[1]}, similarity double, first_word long"
    found = [docs.limit(0).selectExpr("key", f"cast(null as {kinds[1]})", "0D", "0L")
             .toDF(key, item_key, "similarity", "first_word")]
    for block in item_blocks(benchmark, key=item_key):
        def scan(batches: Iterator[pa.RecordBatch], block: dict = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                got = list(_leaks(batch["text"], block))
                rows, items, scores, words = zip(*got) if got else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(rows, pa.int64())), pa.array(items, benchmark_type),
                     pa.array(scores, pa.float64()), pa.array(words, pa.int64())],
                    [key, item_key, "similarity", "first_word"])

        benchmark_type = pa.string() if kinds[1] == "string" else pa.int64() if kinds[1] == "bigint" else pa.int32()
        found.append(docs.mapInArrow(scan, schema))
    return reduce(DataFrame.union, found[1:] or found)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id") -> DataFrame:
    """The documents, whole rows, that hold no benchmark item."""
    at = docs.columns.index(text)
    for block in item_blocks(benchmark, key=item_key):
        def keep(batches: Iterator[pa.RecordBatch], block: dict = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[row for row, *_ in _leaks(batch.column(at), block)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in the documents."""
    return find_leaks(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
