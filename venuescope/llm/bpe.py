"""Byte-level BPE encoding and decoding of whole texts, however long.

Texts are cut wherever one space stands between two visible characters: a token
never crosses such a point, so the units between them are encoded once and
remembered. Long texts are encoded by tree concatenation: their pieces are
encoded on different executors, and pieces are then joined pairwise. Around
each join a window of tokens is encoded again, and grows until its first and
last tokens are those that the two sides already had. Every pair of
neighbouring tokens is then one that the tokenizer itself produces, which makes
the joined sequence the encoding of the joined text. Long units without any
cut point are halved and joined in the same way.

A null text counts as empty and has no tokens. Rows may repeat. Columns other
than the key and the text are ignored.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import read_corpus

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Texts of more characters than this are encoded in pieces by several tasks.
PIECE_CHARS = 50_000
#: Units of more characters than this are halved.
UNIT_CHARS = 2_000
#: Tokens on each side of a join that are encoded again at first: more than any special token's text has.
WINDOW = 16
#: When so many units are remembered, those not met since the last time this happened are forgotten.
CACHED_UNITS = 400_000
#: New units are encoded in texts of about this many.
JOINED_UNITS = 1_000
#: What the pattern below takes for white space, but for the space itself.
OTHER_BLANKS = [c for c in map(chr, range(1, 0x3001)) if c != " " and c.isspace()]
_CUT = re.compile(r"(?<=\S)(?= \S)")


def _crowded(text: str) -> bool:
    """Whether a space stands next to white space, or the text holds the character that marks cuts."""
    return "  " in text or "\0" in text or any(
        c in text and (c + " " in text or " " + c in text) for c in OTHER_BLANKS)


def default_tokenizer() -> str:
    """Path of the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Encoder:
    """Encodes texts to little-endian 32-bit ids with a tokenizers file."""

    def __init__(self, path: str, unit_chars: int = UNIT_CHARS):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.unit_chars = unit_chars
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        special = self.tokenizer.get_added_tokens_decoder()
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)  # bytes of each token; a plain one has a character for each
        for token, i in self.tokenizer.get_vocab().items():
            self.sizes[i] = len(token.encode()) if i in special else len(token)

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.tokenizer.decode_batch([np.frombuffer(x, np.uint32).tolist() for x in ids], skip_special_tokens=False)

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [_CUT.split(t) if _crowded(t) else t.replace(" ", "\0 ").split("\0") for t in texts]
        found = self.encode_units(set().union(*cut))
        return [b"".join(map(found.__getitem__, units)) for units in cut]

    def encode_units(self, units: set[str]) -> dict[str, bytes]:
        """The ids of texts that are encoded on their own, among others that are still remembered."""
        if len(self.known) > CACHED_UNITS:
            self.known, self.older = {}, self.known
        new = units.difference(self.known)
        met = new.intersection(self.older)
        self.known.update(zip(met, map(self.older.__getitem__, met)))
        new -= met
        words, rest, long = [], [], []
        for u in new:
            # Where one of the words follows another, one space stands between two visible characters.
            (long if len(u) > self.unit_chars else words if u[:1] == " " and u[1:2].strip() and u[-1].strip() else rest).append(u)
        for at in range(0, len(words), JOINED_UNITS):
            some = words[at:at + JOINED_UNITS]
            self.known.update(zip(some, self._together(some)))
        self.known.update(zip(rest, self._plain(rest)))
        return self.known if not long else self.known | {u: self.encode_unsplit(u) for u in long}

    def forget(self) -> None:
        """Free the memory of remembered units."""
        self.known, self.older = {}, {}

    def _together(self, units: list[str]) -> list[bytes]:
        """The ids of units whose joined text has a cut point wherever two of them meet."""
        joined = self._plain(["".join(units)])[0]
        ends = np.cumsum(self.sizes[np.frombuffer(joined, np.uint32)])
        wanted = np.cumsum([len(u.encode()) for u in units])
        at = np.searchsorted(ends, wanted)
        if at[-1] != len(ends) - 1 or (ends[at] != wanted).any():  # the tokenizer changes the text
            return self._plain(units)
        cuts = (4 * (at + 1)).tolist()
        return [joined[a:b] for a, b in zip([0, *cuts], cuts)]

    def encode_unsplit(self, text: str) -> bytes:
        """Encode a long text without cut points: leaves first, then joins up the tree."""
        n = -(-len(text) // self.unit_chars)
        at = [len(text) * i // n for i in range(n + 1)]
        return self.join_all(self._plain([text[a:b] for a, b in zip(at, at[1:])]))

    def join_all(self, parts: list[bytes]) -> bytes:
        while len(parts) > 1:
            joined = [self.join(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = joined + parts[len(joined) * 2:]
        return parts[0] if parts else b""

    def join(self, left: bytes, right: bytes) -> bytes:
        """The ids of two neighbouring texts' joined text, from the ids of each."""
        size = WINDOW
        while left and right:
            a, b = left[-4 * size:], right[:4 * size]
            whole_left, whole_right = len(a) == len(left), len(b) == len(right)
            window = self.decode([a + b])[0]
            if whole_left and whole_right:
                return self._plain([window])[0]
            if (whole_left or not self._inside_character(left, len(left) - len(a))) and (
                    whole_right or not self._inside_character(right, len(b))):
                again = self._plain([window])[0]
                if (whole_left or again[:8] == a[:8]) and (whole_right or again[-8:] == b[-8:]):
                    return left[:len(left) - len(a)] + again + right[len(b):]
            size *= 2
        return left + right

    def _inside_character(self, ids: bytes, at: int) -> bool:
        """Whether the token boundary before byte ``at`` of ``ids`` splits a character."""
        return "�" in self.decode([ids[at:at + 16]])[0][:1] or "�" in self.decode([ids[max(0, at - 16):at]])[0][-1:]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per file and Python worker, so its cache serves all batches."""
    return Encoder(path)


def _batches(column: pa.Array, rows: int = 500) -> Iterator[list]:
    for at in range(0, len(column), rows):
        yield column.slice(at, rows).to_pylist()


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id",
                 piece_chars: int = PIECE_CHARS) -> DataFrame:
    """One row per text: the key and ``ids``, its token ids as little-endian 32-bit integers."""
    docs = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = docs.schema["key"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x for texts in _batches(batch["text"]) for x in encoder(tokenizer).encode(texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids, pa.binary())],
                                             [*batch.schema.names[:-1], "ids"])

    def join(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("piece")
        return pa.table({"key": parts["key"][:1], "ids": pa.array([encoder(tokenizer).join_all(parts["ids"].to_pylist())],
                                                                  pa.binary())})

    long = F.length("text") > piece_chars
    whole = docs.where(~long).mapInArrow(encode, f"key {kind}, ids binary")
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(piece_chars))
    pieces = (docs.where(long).withColumn("row", F.monotonically_increasing_id())
              .select("key", "row", "text", F.posexplode(starts).alias("piece", "start"))
              .select("key", "row", "piece", F.substring("text", F.col("start"), F.lit(piece_chars)).alias("text"))
              .repartition("row", "piece")
              .mapInArrow(encode, f"key {kind}, row long, piece int, ids binary"))
    joined = pieces.groupBy("row").applyInArrow(join, f"key {kind}, ids binary")
    return whole.unionByName(joined).withColumnRenamed("key", key)


def decode_batches(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """The batches with texts in place of their last column, the ids.

    A Python worker that encoded before frees what it remembers: others encode at the same time.
    """
    encoder(tokenizer).forget()
    for batch in batches:
        texts = [t for some in _batches(batch["ids"]) for t in encoder(tokenizer).decode([x or b"" for x in some])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                         [*batch.schema.names[:-1], "text"])


def decode_ids(encoded: DataFrame, tokenizer: str, ids: str = "ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``text``, decoded with special tokens spelled out."""
    slim = encoded.select(*keep, F.col(ids).alias("ids"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in slim.schema.fields[:-1])
    return slim.mapInArrow(lambda batches: decode_batches(batches, tokenizer), f"{schema}, text string")


def encoded_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Fingerprints of every document's token ids and of the text they decode to."""
    tokenizer = tokenizer or default_tokenizer()
    encoded = encode_texts(read_corpus(spark, base_dir, "documents"), tokenizer)
    digests = encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                             F.sha2("ids", 256).alias("ids_sha256"), "ids")
    decoded = decode_ids(digests, tokenizer, keep=("doc_id", "n_tokens", "ids_sha256"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
