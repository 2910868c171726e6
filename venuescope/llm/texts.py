"""Shared helpers for operators that read whole texts in Arrow batches.

Texts are handled as one flat UTF-8 byte array per run of rows, so hashing
words or shingles is a handful of numpy passes, whatever the text lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir

#: Bytes that separate words: space, tab, newline, vertical tab, form feed, carriage return.
BLANKS = (9, 10, 11, 12, 13, 32)
RUN_BYTES = 1 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor`` (a null id counts as empty text)."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def text_runs(column: pa.Array, limit: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``limit`` bytes.

    Yields (first row, bytes, bounds): row ``first + i`` holds
    ``bytes[bounds[i]:bounds[i + 1]]``. A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if not n:
        return
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, flat[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def each_text(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each row of a text column."""
    for _, data, bounds in text_runs(column):
        for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
            yield data[a:b]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * RUN_BYTES)
        up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up), np.cumprod(down)
    return _powers


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def word_hashes(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray | None = None
                ) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of each text and, per text, where its words begin."""
    return located_words(data, bounds, is_word)[:2]


def located_words(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Hashes of the words of each text, A-Z lower-cased; per text, where its
    words begin; and the first byte and end of every word.

    ``is_word`` is a table of 256 flags; by default every byte but a blank is
    part of a word.
    """
    if is_word is None:
        is_word = np.ones(256, bool)
        is_word[list(BLANKS)] = False
    if not len(data):
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), np.zeros(len(bounds), np.int64), none, none
    inside = is_word[data]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    before = np.concatenate(([False], inside[:-1]))
    before[cuts] = False
    after = np.concatenate((inside[1:], [False]))
    after[cuts - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[lower_ascii(data)] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), np.searchsorted(starts, bounds), starts, ends


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each text.

    A text with fewer words has its whole word sequence as one shingle, and a
    text without words has none. Returns the hashes and where each text's begin.
    """
    counts = np.diff(first)
    each = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate(([0], np.cumsum(each)))
    if not len(words):
        return np.zeros(0, np.uint64), bounds
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    at = np.repeat(first[:-1] - bounds[:-1], each) + np.arange(bounds[-1])
    out = np.zeros(len(at), np.uint64)
    short = np.repeat(np.minimum(counts, size), each)
    for k in range(size):
        out = out * np.uint64(_BASE) + np.where(short > k, padded[at + k], np.uint64(k + 1))
    return mix(out), bounds


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    The result is computed once, whatever reads it, and outlives lost executors.
    The shuffle files of its computation are removed when it is written.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
