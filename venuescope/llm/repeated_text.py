"""Removes every passage of 100 bytes or more that occurred earlier in the corpus.

The suffixes of all texts fall into buckets of equal beginnings, whose length
doubles: the bucket of a suffix's first 2h bytes follows from the buckets of its
first h bytes and of the suffix h bytes on. Bucket identifiers are 64-bit hashes of
these two, where a suffix array in memory would sort by them for ranks: hashes
mean the same on every executor without a shuffle.

Sorting every suffix would move many times the corpus. Of the 64 buckets of 37
bytes inside each 100-byte string, the smallest identifier is its anchor: equal
strings have equal anchors wherever they stand. Neighbouring strings with one
anchor form a stretch, about one for every 32 bytes, and only stretches are
sorted, by anchor, content and place:

* a stretch whose content was seen earlier is repeated as a whole;
* a stretch whose anchor occurs in no other content is new as a whole;
* the rest, at the edges of repeated passages, is sorted again in shorter
  stretches, with anchors of 93 bytes, and what is then left string by string.

The sort is by range with the place as last key, so the copies of one passage
spread over many tasks however many there are. Stretches at the border of two
tasks count as edges, which keeps the result exact.

Null texts are empty. Rows without an id come first. Rows that share an id are
one document each; an exact second copy of such a row is not an earlier text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import _BYTE_CODES, each_text, mix, read_corpus, stored, text_runs

LENGTH = 100
#: Buckets compared for an anchor; each of them covers LENGTH + 1 less these bytes.
COARSE, FINE = 64, 8
#: Small runs keep numpy's arrays in the processor's cache.
CACHE_BYTES = 1 << 16
NO_KEY = -(2**63)


def _refine(buckets: np.ndarray, later: int) -> np.ndarray:
    """Buckets of longer beginnings, from each suffix's bucket and that of the suffix ``later`` bytes on."""
    out = buckets[:-later] * np.uint64(0x9E3779B97F4A7C15)
    out ^= buckets[later:]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out


def suffix_buckets(data: np.ndarray, inside: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each 100-byte string: its bucket, its anchor, and whether the anchor occurs in it twice."""
    buckets = _BYTE_CODES[data]
    for length in (1, 2, 4, 8, 16):
        buckets = _refine(buckets, length)  # now of 2 * length bytes
    longer = _refine(buckets, 32)
    gram = LENGTH + 1 - inside
    least = _refine(buckets, gram - 32) if gram < 64 else _refine(longer, gram - 64)
    whole = _refine(longer, LENGTH - 64)
    twice = np.zeros(len(least), bool)
    width = 1
    while width < inside:
        a, b = least[:-width], least[width:]
        twice = np.where(a < b, twice[:-width], twice[width:] | (a == b))
        least = np.minimum(a, b)
        width *= 2
    return whole, least, twice


def stretches(data: np.ndarray, bounds: np.ndarray, inside: int = COARSE) -> tuple[np.ndarray, ...]:
    """Text number, first string, further strings, anchor, content and self-repetition of each stretch."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    whole, anchor, twice = suffix_buckets(data, inside)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    within = text[:len(whole)] == text[LENGTH - 1:]
    new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:len(whole)] != text[:len(whole) - 1])))
    new[1:] |= within[1:] != within[:-1]
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(whole)))
    if size.max() > inside:  # long runs of one anchor, in periodic text, are cut
        pieces = -(-size // inside)
        at = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        size = np.minimum(np.repeat(size, pieces) - at * inside, inside)
        first = np.repeat(first, pieces) + at * inside
    repeats = np.logical_or.reduceat(twice, first)
    first, size, repeats = (x[within[first]] for x in (first, size, repeats))
    last = first + size - 1
    content = mix(whole[first] * np.uint64(3) + whole[last] * np.uint64(0x9E3779B97F4A7C15) + size.astype(np.uint64))
    return text[first], first - bounds[text[first]], size - 1, anchor[first], content, repeats


def _places(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each row's place in the order of documents: its id and a tag telling rows with one id apart."""
    return docs.select("*", F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("_doc"),
                       F.xxhash64(F.coalesce(text, F.lit(""))).alias("_tag"))


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of whole texts, or of the edges that ``marks`` names in them; repeated rows count once."""
    seen: set[tuple[int, int]] = set()
    for batch in batches:
        places = zip(batch["_doc"].to_pylist(), batch["_tag"].to_pylist())
        new = [not (place in seen or seen.add(place)) for place in places]
        if not all(new):
            batch = batch.filter(pa.array(new, pa.bool_()))
        doc, tag = batch["_doc"].to_numpy(), batch["_tag"].to_numpy()
        out = []
        if "marks" in batch.schema.names:
            runs = ((row, start, *stretches(data, bounds, FINE)) for row, start, data, bounds in _edges(batch))
        else:
            runs = ((np.arange(row, row + len(bounds) - 1), np.zeros(len(bounds) - 1, np.int64), *stretches(data, bounds))
                    for row, data, bounds in text_runs(batch["_text"], CACHE_BYTES))
        for row, start, part, first, more, anchor, content, repeats in runs:
            row = row[part]
            out.append((anchor.view(np.int64), content.view(np.int64), doc[row], tag[row], (start[part] + first).astype(np.int32),
                        (more << 1 | repeats).astype(np.int8)))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                             ["anchor", "content", "doc", "tag", "first", "tail"])


def _edges(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of the passages marked as edges: row and first byte of each, their bytes, and where each begins."""
    marks = batch["marks"]
    size = np.diff(marks.offsets.to_numpy())
    for row, data, bounds in text_runs(batch["_text"], CACHE_BYTES):
        own = marks.slice(row, len(bounds) - 1)
        flat = own.flatten().to_numpy()
        text = np.repeat(np.arange(len(own)), size[row:row + len(own)])[flat & 1 == 1]
        first, more = _spans(flat[flat & 1 == 1])
        length = more + LENGTH
        begin = np.concatenate(([0], np.cumsum(length)))
        at = np.repeat(bounds[text] + first - begin[:-1], length) + np.arange(begin[-1])
        yield row + text, first, data[at], begin


def _sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted stretches, report the repeated ones and those to be compared string by string."""
    held: np.ndarray | None = None  # the last new content: what follows it is not known yet
    before = None  # the last row
    lone = False  # whether the held row's predecessor has another anchor

    def marks(rows: np.ndarray, edge: bool) -> pa.RecordBatch:
        mark = rows[:, 4] << 8 | (rows[:, 5] >> 1) << 1 | int(edge)
        return pa.RecordBatch.from_arrays([pa.array(rows[:, 2]), pa.array(rows[:, 3]), pa.array(mark)], ["_doc", "_tag", "mark"])

    for batch in batches:
        if not len(batch):
            continue
        rows = np.column_stack([c.to_numpy().astype(np.int64) for c in batch.columns])
        previous = np.vstack((rows[:1] if before is None else before, rows[:-1]))
        other = (rows != previous).any(1)  # equal rows are one stretch of a row that another task holds again
        other[0] |= before is None
        fresh = (rows[:, :2] != previous[:, :2]).any(1)
        fresh[0] |= before is None
        before = rows[-1:]
        rows, fresh = rows[other], fresh[other]
        yield marks(rows[~fresh], False)
        new = rows[fresh]
        if not len(new):
            continue
        if held is not None:
            new = np.vstack((held, new))
        alone = np.append(lone if held is not None else False, new[1:, 0] != new[:-1, 0])
        edge = ~(alone[:-1] & alone[1:]) | (new[:-1, 5] & 1 == 1)
        yield marks(new[:-1][edge], True)
        held, lone = new[-1:], bool(alone[-1])
    if held is not None:
        yield marks(held, True)


def _edge_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single strings of the stretches marked as edges."""
    for batch in batches:
        out = []
        for row, start, data, begin in _edges(batch):
            if len(row):
                whole, anchor, _ = suffix_buckets(data, FINE)
                more = np.diff(begin) - LENGTH + 1
                number = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)
                at = np.repeat(begin[:-1], more) + number
                out.append((anchor[at], whole[at], np.repeat(start, more) + number, np.repeat(row, more)))
        if out:
            anchor, whole, at, row = map(np.concatenate, zip(*out))
            yield pa.RecordBatch.from_arrays([
                pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), batch["_doc"].take(pa.array(row)),
                pa.array(at.astype(np.int32)), batch["_tag"].take(pa.array(row))], ["anchor", "whole", "_doc", "at", "_tag"])


def _spans(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return marks >> 8, marks >> 1 & 63


def repeated_bytes(size: int, marks: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Flags of the bytes covered by a repeated string."""
    change = np.zeros(size + 1, np.int32)
    first, more = _spans(marks[marks & 1 == 0])
    np.add.at(change, first, 1)
    np.add.at(change, first + more + LENGTH, -1)
    first, more = _spans(marks[marks & 1 == 1])
    at = np.repeat(first - np.cumsum(more + 1) + more + 1, more + 1) + np.arange((more + 1).sum())
    at = np.setdiff1d(at, new)
    np.add.at(change, at, 1)
    np.add.at(change, at + LENGTH, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", as_text: bool = False) -> DataFrame:
    """All rows and columns, with ``kept`` (the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (removed runs) added.

    Columns that have these names already are replaced. With ``as_text``,
    ``kept`` is a string, without characters cut in half.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    placed = _places(docs, key, text)
    texts = placed.select(F.col(text).alias("_text"), "_doc", "_tag")
    place = ["_doc", "_tag"]

    def sorted_out(rows: DataFrame, label: str) -> DataFrame:
        order = ["anchor", "content", "doc", "tag", "first"]
        found = (rows.mapInArrow(_stretch_rows, "anchor long, content long, doc long, tag long, first int, tail byte")
                 .repartitionByRange(*order).sortWithinPartitions(*order))
        return stored(found.mapInArrow(_sort_out, "_doc long, _tag long, mark long")
                      .groupBy(place).agg(F.collect_set("mark").alias("marks")), label)

    def with_edges(marks: DataFrame) -> DataFrame:
        return texts.join(marks.where(F.exists("marks", lambda m: m % 2 == 1)), place)

    coarse = sorted_out(texts, "stretches")
    fine = sorted_out(with_edges(coarse), "edges")
    new = stored(with_edges(fine).mapInArrow(_edge_strings, "anchor long, whole long, _doc long, at int, _tag long")
                 .groupBy("anchor", "whole").agg(F.min(F.struct("_doc", "_tag", "at")).alias("first"))
                 .groupBy(F.col("first._doc").alias("_doc"), F.col("first._tag").alias("_tag"))
                 .agg(F.collect_list("first.at").alias("_new")), "new")
    repeated = coarse.select(*place, F.filter("marks", lambda m: m % 2 == 0).alias("marks"))
    marks = (repeated.unionByName(fine).groupBy(place).agg(F.flatten(F.collect_list("marks")).alias("_marks")))
    joined = placed.join(marks, place, "left").join(new, place, "left")
    names = docs.columns
    at = {c: i for i, c in enumerate(joined.columns)}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        for batch in batches:
            kept, sizes, removed, spans = [], [], [], []
            all_marks, all_new = batch.column(at["_marks"]), batch.column(at["_new"])
            for i, data in enumerate(each_text(batch.column(at[text]))):
                gone = np.zeros(len(data), bool)
                if all_marks[i].is_valid:
                    gone = repeated_bytes(len(data), all_marks[i].values.to_numpy(),
                                          all_new[i].values.to_numpy() if all_new[i].is_valid else none)
                kept.append(data[~gone].tobytes().decode(errors="ignore") if as_text else data[~gone].tobytes())
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(at[c]) for c in names], pa.array(kept, pa.string() if as_text else pa.binary()), *[pa.array(x, pa.int64()) for x in (sizes, removed, spans)]],
                [*names, "kept", "n_bytes", "n_removed", "n_spans"])

    schema = docs.select("*").schema.add("kept", "string" if as_text else "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return joined.mapInArrow(cut, schema)


def deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a fingerprint of the rest."""
    out = remove_repeats(read_corpus(spark, base_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
