"""Token-id files for training: one id array per shard and compact document ends.

A shard is three files. ``.ids`` holds the ids of its documents one after the
other, as little-endian 16-bit integers if the vocabulary allows, else 32-bit.
``.ends`` holds where each document ends, as an Elias-Fano sequence: about two
bits plus the logarithm of the mean document length each. ``.keys`` holds the
documents' ids. Shards follow each other in ascending document id, and each is
written by one task to files of its own; only those that a finished task
reports belong to the result, so a lost executor leaves nothing half-written
in it.

A null text counts as empty and has the end id alone; null ids come first.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from .bpe import _batches, default_tokenizer, encoder
from .texts import read_corpus

NO_KEY = -(2**63)
SHARD_BYTES = 32 << 20


class EliasFano:
    """A non-decreasing sequence of offsets in near-minimal space, with random access.

    The low bits of each value are packed; its high part is a one in a bit
    array at position high + index. Every 256th one's position is kept, so a
    value is found by counting ones from the nearest kept position.
    """

    STEP = 256

    def __init__(self, n: int, width: int, low: np.ndarray, high: np.ndarray):
        self.n, self.width, self.low, self.high = n, width, low, high
        ones = np.cumsum(np.bitwise_count(high), dtype=np.uint32)
        self.near = np.searchsorted(ones, np.arange(0, n, self.STEP, dtype=np.uint32), "right").astype(np.uint32)
        self.before = np.where(self.near > 0, ones[np.maximum(self.near, 1) - 1], 0).astype(np.uint32) if n else self.near

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        width = max(0, int(math.log2(max(1, values[-1] / n)))) if n else 0
        bits = (values[:, None] >> np.arange(width)) & 1
        high = np.zeros((int(values[-1]) >> width) + n + 1 if n else 0, np.uint8)
        high[(values >> width) + np.arange(n)] = 1
        return cls(n, width, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"), np.packbits(high, bitorder="little"))

    def __len__(self) -> int:
        return self.n

    def select(self, i: int) -> int:
        """The i-th value."""
        at, seen = int(self.near[i // self.STEP]), int(self.before[i // self.STEP])
        while seen + int(self.high[at]).bit_count() <= i:
            seen += int(self.high[at]).bit_count()
            at += 1
        bit = np.flatnonzero(np.unpackbits(self.high[at:at + 1], bitorder="little"))[i - seen]
        first = i * self.width
        packed = np.unpackbits(self.low[first // 8:(first + self.width) // 8 + 1], bitorder="little")[first % 8:][:self.width]
        return ((at * 8 + int(bit) - i) << self.width) + int(packed.astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64)))

    def values(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n] - np.arange(self.n)
        bits = np.unpackbits(self.low, bitorder="little")[:self.n * self.width].reshape(self.n, self.width)
        return (high << self.width) + bits.astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))

    def to_bytes(self) -> bytes:
        return np.array([self.n, self.width, len(self.low)], "<i8").tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, width, size = np.frombuffer(data, "<i8", 3).tolist()
        body = np.frombuffer(data, np.uint8, offset=24)
        return cls(n, width, body[:size], body[size:])


class TokenShard:
    """Reads one shard; a document's ids are read without the rest of the file."""

    def __init__(self, path: str, id_bytes: int):
        self.store, self.path = fs.FileSystem.from_uri(path)
        self.id_bytes = id_bytes
        self.ends = EliasFano.from_bytes(self._read("ends"))
        self.keys = np.frombuffer(self._read("keys"), "<i8")

    def _read(self, part: str) -> bytes:
        with self.store.open_input_stream(f"{self.path}.{part}") as f:
            return f.read()

    def document(self, i: int) -> np.ndarray:
        start, end = self.ends.select(i - 1) if i else 0, self.ends.select(i)
        with self.store.open_input_file(f"{self.path}.ids") as f:
            return np.frombuffer(f.read_at((end - start) * self.id_bytes, start * self.id_bytes), f"<u{self.id_bytes}")

    def documents(self) -> Iterator[np.ndarray]:
        with self.store.open_input_stream(f"{self.path}.ids") as f:
            for size in np.diff(self.ends.values(), prepend=0).tolist():
                yield np.frombuffer(f.read(size * self.id_bytes), f"<u{self.id_bytes}")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, text: str = "text",
                      key: str = "doc_id", shards: int | None = None) -> DataFrame:
    """Encode every text and write it to shards under the new folder ``path``.

    Returns one row per shard, in order: ``path``, ``id_bytes``, ``n_docs``,
    ``n_tokens`` and ``start``, the ids in all shards before it.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    if shards is None:
        size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
        shards = max(1, math.ceil(size / SHARD_BYTES))
    store, folder = fs.FileSystem.from_uri(path)
    store.create_dir(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, ends, keys, total = f"{path}/{uuid.uuid4().hex}", [], [], 0
        made = encoder(tokenizer)
        kind = "<u2" if made.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        end = np.array([end_id], "<u4").tobytes()
        out_store, out = fs.FileSystem.from_uri(name)
        with out_store.open_output_stream(f"{out}.ids") as f:
            for batch in batches:
                keys.append(batch["key"].fill_null(NO_KEY).to_numpy(zero_copy_only=False))
                for texts in _batches(batch["text"]):
                    ids = made.encode(texts)
                    ends.append(total + np.cumsum([len(x) // 4 + 1 for x in ids]))
                    total = int(ends[-1][-1])
                    f.write(np.frombuffer(b"".join(y for x in ids for y in (x, end)), "<u4").astype(kind).tobytes())
        if not total:
            return
        all_keys, all_ends = np.concatenate(keys), np.concatenate(ends)
        for part, data in (("ends", EliasFano.build(all_ends).to_bytes()), ("keys", all_keys.astype("<i8").tobytes())):
            with out_store.open_output_stream(f"{out}.{part}") as f:
                f.write(data)
        yield pa.RecordBatch.from_pydict({"first": [int(all_keys[0])], "path": [name], "id_bytes": [int(kind[-1])],
                                          "n_docs": [len(all_keys)], "n_tokens": [total]})

    schema = "first long, path string, id_bytes long, n_docs long, n_tokens long"
    rows = (docs.repartitionByRange(shards, "key").sortWithinPartitions("key", F.xxhash64("text"))
            .mapInArrow(write, schema).collect())  # one small row per shard
    start, listed = 0, []
    for r in sorted(rows):
        listed.append((r["path"], r["id_bytes"], r["n_docs"], r["n_tokens"], start))
        start += r["n_tokens"]
    return spark.createDataFrame(listed, "path string, id_bytes long, n_docs long, n_tokens long, start long")


def read_token_files(shards: DataFrame) -> DataFrame:
    """One row per document, read back from the files: its id, where its ids start
    among those of all shards, how many there are, and their checksum."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = TokenShard(row["path"], row["id_bytes"])
                sizes = np.diff(shard.ends.values(), prepend=0)
                yield pa.RecordBatch.from_arrays([
                    pa.array(shard.keys, mask=shard.keys == NO_KEY), pa.array(row["start"] + np.cumsum(sizes) - sizes),
                    pa.array(sizes), pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in shard.documents()], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (shards.repartition(max(1, shards.count()), "path")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def tokenized_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids to files and report what the files hold."""
    shards = write_token_files(read_corpus(spark, base_dir, "documents"), new_run_dir(spark, "tokens"),
                               tokenizer or default_tokenizer())
    return read_token_files(shards)
