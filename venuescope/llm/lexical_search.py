"""Ranked search by words, over an index in strata of documents of equal length class.

A document's score sums, over the words of a query, the word's weight times its
impact: ``10**9 * tf div (1000 * tf + 12 * m)``, where ``tf`` is how often the
document holds the word and ``m`` its normaliser, ``75 + 25 * n * N div L`` for a
document of ``n`` words among ``N`` with ``L`` words in all. A word in ``df``
documents weighs ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``.

Documents with the same ``m`` form a stratum, in which an impact depends on ``tf``
alone. So the index keeps, per stratum and word, lists of documents by ``tf``, and
an impact is computed once per ``tf``. The highest ``tf`` of each word bounds what
any document of the stratum can score: strata are visited from the highest bound
down, and only for queries whose last hit so far scores no more than their bound.

Words are the longest runs of ASCII letters, digits and characters beyond ASCII, A-Z
lower-cased; they are known by 64-bit hashes. Null and empty texts have none:
such documents don't count and are never found, such queries find nothing.
Repeated documents are documents of their own; repeated queries are one. Ids are
whole numbers; documents without one come last among equal scores.

Large strata are cut into pieces with about as many words each, so long documents
weigh no more than short ones on a task. Queries are
held by the tasks that read the index, in blocks of bounded size, and each task
returns only the best hits of its strata.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .texts import read_corpus, stored, text_runs, word_hashes

HITS = 20
#: Words of documents that one piece of a stratum holds, about.
PIECE = 1 << 18
#: Characters of query text that a task holds at a time.
BLOCK_CHARS = 500_000
NO_ID = 2**63 - 1
BAG = "id long, n long, terms binary, counts binary"
STRATUM = "m long, docs binary, terms binary, tfs binary, ends binary, members binary"
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a batch have how many words, if any."""
    for batch in batches:
        sizes = [np.diff(word_hashes(data, bounds, _IS_WORD)[1]) for _, data, bounds in text_runs(batch["text"])]
        n, docs = np.unique(np.concatenate(sizes or [np.zeros(0, np.int64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(n[n > 0]), pa.array(docs[n > 0])], ["n", "docs"])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each text with their counts, for texts that have any."""
    for batch in batches:
        rows, sizes, terms, counts = [], [], [], []
        for first, data, bounds in text_runs(batch["text"]):
            words, begin = word_hashes(data, bounds, _IS_WORD)
            for row in np.flatnonzero(np.diff(begin)).tolist():
                own, often = np.unique(words[begin[row]:begin[row + 1]], return_counts=True)
                rows.append(first + row)
                sizes.append(begin[row + 1] - begin[row])
                terms.append(own.tobytes())
                counts.append(often.astype(np.uint32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["id"].take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()),
             pa.array(terms, pa.binary()), pa.array(counts, pa.binary())], ["id", "n", "terms", "counts"])


def _invert(m: int, bags: list[tuple[int, pa.Buffer, pa.Buffer]]) -> tuple:
    """One piece of a stratum: its documents listed by word and number of occurrences."""
    terms = [np.frombuffer(t, np.uint64) for _, t, _ in bags]
    tfs = np.concatenate([np.frombuffer(c, np.uint32) for *_, c in bags])
    members = np.repeat(np.arange(len(bags), dtype=np.uint32), list(map(len, terms)))
    terms = np.concatenate(terms)
    order = np.lexsort((tfs, terms))
    terms, tfs = terms[order], tfs[order]
    last = np.flatnonzero(np.append((terms[1:] != terms[:-1]) | (tfs[1:] != tfs[:-1]), True))
    docs = np.array([d for d, *_ in bags], np.int64)
    return m, *(a.tobytes() for a in (docs, terms[last], tfs[last], (last + 1).astype(np.uint32), members[order]))


def _strata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of strata from bags that come piece by piece."""
    names = [c.split(" ")[0] for c in STRATUM.split(", ")]
    kinds = [pa.int64()] + [pa.binary()] * 5

    def piece() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(_invert(at, held), kinds)], names)

    at, part, held = None, None, []
    for batch in batches:
        columns = [batch[c] for c in ("id", "terms", "counts")]
        for row, key in enumerate(zip(batch["m"].to_pylist(), batch["part"].to_pylist())):
            if held and key != (at, part):
                yield piece()
                held = []
            at, part = key
            doc, terms, counts = (c[row] for c in columns)
            held.append((doc.as_py() if doc.is_valid else NO_ID, terms.as_buffer(), counts.as_buffer()))
    if held:
        yield piece()


@dataclass(frozen=True)
class WordIndex:
    """A stored index: its strata, the number of documents with words, and all their words."""

    strata: DataFrame
    n_docs: int
    n_words: int


def build_index(docs: DataFrame, text: str = "text", key: str = "doc_id") -> WordIndex:
    """Index every document, each whole."""
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    # Small tables, whose size Spark knows once they are written: documents by length, and pieces by stratum.
    lengths = stored(texts.select("text").mapInArrow(_lengths, "n long, docs long").groupBy("n").agg(F.sum("docs").alias("docs")), "lengths")
    n_docs, n_words = lengths.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in (F.col("docs"), F.col("docs") * F.col("n")))).first()
    m = F.expr(f"75L + (25L * n * {n_docs}L) div {max(1, n_words)}L").alias("m")
    pieces = stored(lengths.groupBy(m).agg(F.ceil(F.sum(F.col("docs") * F.col("n")) / PIECE).alias("parts")), "pieces")
    dealt = (texts.mapInArrow(_bags, BAG).select(m, "id", "terms", "counts").join(pieces, "m")
             .withColumn("part", F.pmod(F.xxhash64("id", "terms"), F.col("parts"))).select("m", "part", "id", "terms", "counts"))
    strata = dealt.repartition("m", "part").sortWithinPartitions("m", "part").mapInArrow(_strata, STRATUM)
    return WordIndex(stored(strata, "strata"), n_docs, n_words)


class QueryBlock:
    """Queries as runs of distinct words: which (``at``, into the sorted ``terms``) and how often."""

    def __init__(self, ids: list, texts: pa.Array):
        self.ids, runs, often = [], [], []
        for first, data, bounds in text_runs(texts):
            words, begin = word_hashes(data, bounds, _IS_WORD)
            for row in np.flatnonzero(np.diff(begin)).tolist():
                own, counts = np.unique(words[begin[row]:begin[row + 1]], return_counts=True)
                self.ids.append(ids[first + row])
                runs.append(own)
                often.append(counts)
        self.starts = np.concatenate(([0], np.cumsum(list(map(len, runs)), dtype=np.int64))).astype(np.int64)
        flat = np.concatenate(runs) if runs else np.zeros(0, np.uint64)
        self.terms, self.at = np.unique(flat, return_inverse=True)
        self.weights = np.concatenate(often) if often else np.zeros(0, np.int64)

    def weigh(self, df: dict[int, int], n_docs: int) -> None:
        each = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df.get(t, 0) + 1))) for t in self.terms.view(np.int64).tolist()]
        self.weights = self.weights * np.array(each, np.int64)[self.at]


class Piece:
    """A piece of a stratum as the words of a query block see it."""

    def __init__(self, batch: pa.RecordBatch, row: int, terms: np.ndarray):
        self.batch, self.row = batch, row
        own = self.read("terms", np.uint64)
        self.low, self.high = np.searchsorted(own, terms, "left"), np.searchsorted(own, terms, "right")

    def read(self, column: str, kind: type) -> np.ndarray:
        return np.frombuffer(self.batch[column][self.row].as_buffer(), kind)

    def ends(self) -> np.ndarray:
        """Where the lists end, after a leading 0."""
        return np.concatenate((np.zeros(1, np.uint32), self.read("ends", np.uint32)))

    def impacts(self, tfs: np.ndarray) -> np.ndarray:
        tfs = tfs.astype(np.int64)
        return 10**9 * tfs // (1000 * tfs + 12 * self.batch["m"][self.row].as_py())

    def best(self) -> np.ndarray:
        """The highest impact of every queried word, that of its highest ``tf``."""
        return np.where(self.high > self.low, self.impacts(self.read("tfs", np.uint32)[self.high - 1]), 0)

    def open(self) -> None:
        """Read the documents and give each occurrence its impact, computed once per ``tf``."""
        tfs, which = np.unique(self.read("tfs", np.uint32), return_inverse=True)
        ends = self.ends()
        self.occurrences = np.repeat(self.impacts(tfs)[which], np.diff(ends))
        self.first, self.last = ends[self.low], ends[self.high]
        self.docs, self.members = self.read("docs", np.int64), self.read("members", np.uint32)

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The score of every document of the piece."""
        out = np.zeros(len(self.docs), np.int64)
        held = self.high[terms] > self.low[terms]
        terms = terms[held]
        for first, last, weight in zip(self.first[terms].tolist(), self.last[terms].tolist(), weights[held].tolist()):
            out[self.members[first:last]] += weight * self.occurrences[first:last]
        return out


def _best(scores: np.ndarray, docs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        scores, docs = scores[scores >= least], docs[scores >= least]
    order = np.lexsort((docs, -scores))[:k]
    return scores[order], docs[order]


def _document_counts(index: WordIndex, block: QueryBlock) -> dict[int, int]:
    """How many documents hold each word of the block."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(block.terms), np.int64)
        for batch in batches:
            for row in range(len(batch)):
                piece = Piece(batch, row, block.terms)
                ends = piece.ends().astype(np.int64)
                total += ends[piece.high] - ends[piece.low]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(block.terms[some].view(np.int64)), pa.array(total[some])], ["term", "df"])

    found = index.strata.select("terms", "ends").mapInArrow(count, "term long, df long")
    return dict(map(tuple, found.groupBy("term").agg(F.sum("df")).collect()))


def _search_block(index: WordIndex, block: QueryBlock, number: int, k: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        top = [(none, none)] * len(block.ids)
        for batch in batches:
            # The most that any document of a piece can score, per piece and query.
            bounds = np.zeros((len(batch), len(block.ids)), np.int64)
            for row in range(len(batch)):
                bounds[row] = np.add.reduceat(Piece(batch, row, block.terms).best()[block.at] * block.weights, block.starts[:-1])
            # One piece is open at a time, those that promise most come first.
            for row in np.argsort(-bounds.max(1, initial=0), kind="stable").tolist():
                least = np.array([s[-1] if len(s) == k else 1 for s, _ in top])
                wanted = np.flatnonzero(bounds[row] >= least).tolist()
                if wanted:
                    piece = Piece(batch, row, block.terms)
                    piece.open()
                for query in wanted:
                    own = slice(block.starts[query], block.starts[query + 1])
                    got = piece.scores(block.at[own], block.weights[own])
                    kept = got >= least[query]
                    top[query] = _best(*(np.concatenate(pair) for pair in zip(top[query], (got[kept], piece.docs[kept]))), k)
        sizes = [len(s) for s, _ in top]
        query = np.repeat(np.arange(len(top)), sizes)
        scores, docs = (np.concatenate([none, *(t[i] for t in top)]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array([block.ids[q] for q in query.tolist()], pa.int64()),
             pa.array(docs, mask=docs == NO_ID), pa.array(scores)], ["query", "item_id", "doc_id", "score"])

    hits = index.strata.mapInArrow(search, "query long, item_id long, doc_id long, score long")
    return hits.withColumn("block", F.lit(number))


def search(index: WordIndex, queries: DataFrame, text: str = "text", key: str = "item_id", k: int = HITS) -> DataFrame:
    """The k best documents of each query with a score above 0: item_id, rank, doc_id, score."""
    items = queries.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("text is not null").distinct()
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    found = [index.strata.limit(0).selectExpr("0L as query", "0L as item_id", "0L as doc_id", "0L as score", "0 as block")]
    for number in range(blocks):
        some = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == number).toArrow()
        block = QueryBlock(some["id"].to_pylist(), some["text"])
        if block.ids:
            block.weigh(_document_counts(index, block), index.n_docs)
            found.append(_search_block(index, block, number, k))
    best = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.unionByName, found[1:] or found).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(build_index(read_corpus(spark, base_dir, "documents")), read_corpus(spark, base_dir, "benchmark"))
