"""Log probability of texts under a language model learned from the corpus.

A text is its lower-cased words and an end. A word's probability mixes two
estimates of the attention model: the chance of the class that the word opens
with, times the word's share of all training words of that class, and the
chance of its subwords one after the other. The last subword of a word is
marked, so no word's subwords begin another's and the chances of all words add
up to at most one. The share of words seen only once estimates how often a new
word comes up, and weighs the two.

Texts are dealt by id into batches of bounded size and encoded once. Each batch
sends its distinct words, packed by range of their hashes, gets back their counts
over the corpus in the same order, and is then scored. However frequent a word is,
it adds one number per batch to its range. All of the model covers every training
text: the counts of words and subwords are sums over all batches, and so are the
surroundings from which the classes follow. The attention weights are fitted to one batch, then from there to
each of the others on its own, and the mean of these weights is the model's.

Null texts are empty and consist of the end alone. Rows may repeat.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .attention_model import COUNTED, AttentionModel, count_surroundings, train, untrained
from .bpe import default_tokenizer, encoder
from .texts import id_remainder, located_words, lower_ascii, read_corpus, stored, text_runs

BATCH_CHARS = 2_500_000
#: So many batches share a task on average.
BATCHES_A_TASK = 10
#: Batches' distinct words in a range of hashes, on average.
RANGE_WORDS = 1_000_000
#: Weights are summed in so many slices.
SLICES = 32
END = np.uint64(0x656E64)  # stands for the end among word hashes


def _subwords(data: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, tokenizer: str
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the subwords of all words: flat, how many each word has, and the distinct words' positions."""
    made = encoder(tokenizer)
    size = made.tokenizer.get_vocab_size()
    _, first, of = np.unique(words, return_index=True, return_inverse=True)
    raw = lower_ascii(data).tobytes()
    texts = [" " + raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    known = made.encode_units(set(texts))
    parts = [known[t] for t in texts]
    flat = np.frombuffer(b"".join(parts), np.uint32).astype(np.int64)
    n = np.array(list(map(len, parts)), np.int64) // 4
    last = np.cumsum(n)
    flat[last - 1] += size
    begin, count = (last - n)[of], n[of]
    at = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
    return flat[at], count, of


def sequences(column: pa.Array, tokenizer: str) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts as (first row, word hashes with ends, where each text's begin, subword ids, subwords per word)."""
    end = 2 * encoder(tokenizer).tokenizer.get_vocab_size()
    for row, data, bounds in text_runs(column):
        words, begin, starts, ends = located_words(data, bounds)
        if len(words):
            ids, count, _ = _subwords(data, words, starts, ends, tokenizer)
        else:
            ids, count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        after = np.concatenate(([0], np.cumsum(count)))[begin[1:]]
        yield (row, np.insert(words, begin[1:], END), begin + np.arange(len(begin)),
               np.insert(ids, after, end), np.insert(count, begin[1:], 1))


def _packed(numbers: np.ndarray, size: int = 4) -> bytes:
    """Non-negative numbers in ``size`` bytes each, ordered by rank: the upper ones are mostly 0 and compress well."""
    return np.ascontiguousarray(numbers.astype(f"<u{size}").view(np.uint8).reshape(-1, size).T).tobytes()


def _unpacked(data: bytes, size: int = 4) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(f"<u{size}").ravel().astype(np.int64)


def _training_ids(batches: Iterator[pa.RecordBatch], end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The subword ids of each batch's training texts, and where each text begins."""
    for batch in batches:
        for packed, learn in zip(batch["ids"], batch["learn"]):
            ids, learn = _unpacked(packed.as_py()), np.frombuffer(learn.as_py(), bool)
            ids = ids[np.repeat(learn, np.diff(np.flatnonzero(ids == end), prepend=-1))]
            if len(ids):
                yield ids, np.append(0, np.flatnonzero(ids == end) + 1)


def fit_attention(texts: DataFrame, end: int) -> AttentionModel | None:
    """Fit the attention model to all training texts of encoded batches."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((end + 1, COUNTED), np.int32)
        for ids, _ in _training_ids(batches, end):
            count_surroundings(counts, ids)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cell": cells.astype(np.int32), "n": counts.reshape(-1)[cells].astype(np.int64)})

    got = texts.select("ids", "learn").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    if not len(got):
        return None
    counts = np.zeros((end + 1, COUNTED))
    counts.reshape(-1)[got["cell"].to_numpy()] = got["n"].to_numpy()
    model = untrained(counts)
    first = texts.agg(F.min("batch")).first()[0]
    alone = texts.where(F.col("batch") != first).isEmpty()
    for some, settings in ((F.col("batch") == first, (3 if alone else 2, 128, 0.015)), (F.col("batch") != first, (1, 256, 0.006))):
        model.weights = _mean_weights(texts.where(some), end, model, settings) or model.weights
    return model


def _mean_weights(texts: DataFrame, end: int, start: AttentionModel, settings: tuple[int, int, float]) -> dict[str, np.ndarray] | None:
    """The mean of the weights fitted to each batch, by number of subwords."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0.0, 0
        for ids, bounds in _training_ids(batches, end):
            weights = train(start, ids, bounds, *settings).weights
            total = total + len(ids) * np.concatenate([weights[k].ravel() for k in start.weights]).astype(np.float64)
            n += len(ids)
        if n:
            yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), pa.int32()), "n": pa.array([n] * SLICES, pa.int64()),
                                              "total": [x.tobytes() for x in np.array_split(total, SLICES)]})

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py()) for x in rows["total"])
        return pa.table({"slice": rows["slice"][:1], "mean": [(total / sum(rows["n"].to_pylist())).tobytes()]})

    sums = texts.select("ids", "learn").mapInArrow(fit, "slice int, n long, total binary")
    means = dict(map(tuple, sums.groupBy("slice").applyInArrow(add, "slice int, mean binary").collect()))
    if not means:
        return None
    flat = np.frombuffer(b"".join(means[i] for i in range(SLICES))).astype(np.float32)
    cuts = np.cumsum([w.size for w in start.weights.values()])
    return {k: x.reshape(w.shape) for (k, w), x in zip(start.weights.items(), np.split(flat, cuts[:-1]))}


def count_words(batches: DataFrame) -> DataFrame:
    """Add up the word counts of all batches (columns ``batch``, ``n_names``, ``names``: ascending hashes, ``n``: their counts).

    Returns rows of ``range``, ``batch`` and ``counts``: the sums for the
    batch's words in this range of hashes. Rows without a batch hold the
    range's ``total`` of all counts, how many words have a count (``known``)
    and how many a count of 1 (``new``).
    """
    ranges = max(1, math.ceil((batches.agg(F.sum("n_names")).first()[0] or 0) / RANGE_WORDS))

    def send(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, names, n in ((b["batch"][i], b["names"][i], b["n"][i]) for b in rows for i in range(len(b))):
            names, n = np.frombuffer(names.as_py(), np.uint64), _unpacked(n.as_py())
            at = ((names >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
            first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
            cuts = list(zip(first.tolist(), [*first[1:].tolist(), len(at)]))
            yield pa.RecordBatch.from_pydict({
                "range": pa.array(at[first], pa.int64()), "batch": pa.array([batch.as_py()] * len(first), pa.int32()),
                "names": [names[a:b].tobytes() for a, b in cuts], "n": [_packed(n[a:b]) for a, b in cuts]})

    def add(rows: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_py(), np.uint64) for x in rows["names"]]
        names, of = np.unique(np.concatenate(parts), return_inverse=True)
        sums = np.zeros(len(names), np.int64)
        np.add.at(sums, of, np.concatenate([_unpacked(x.as_py()) for x in rows["n"]]))
        cuts = np.cumsum([len(x) for x in parts])[:-1]
        none = [None] * len(parts)
        return pa.table({
            "range": pa.array([rows["range"][0].as_py()] * (len(parts) + 1), pa.int64()),
            "batch": pa.array([*rows["batch"].to_pylist(), None], pa.int32()),
            "counts": pa.array([*(_packed(sums[x], 8) for x in np.split(of, cuts)), None], pa.binary()),
            "total": pa.array([*none, int(sums.sum())], pa.int64()), "known": pa.array([*none, int((sums > 0).sum())], pa.int64()),
            "new": pa.array([*none, int((sums == 1).sum())], pa.int64())})

    sent = batches.select("batch", "names", "n").mapInArrow(send, "range long, batch int, names binary, n binary")
    return sent.groupBy("range").applyInArrow(add, "range long, batch int, counts binary, total long, known long, new long")


def score_texts(docs: DataFrame, learn: Column, tokenizer: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row its key, ``n_tokens``, ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word shares) and ``score`` (by the whole model).

    ``learn`` says which rows are training texts.
    """
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    n_batches = max(1, math.ceil(chars / BATCH_CHARS))
    rows = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"), F.xxhash64(key, text).alias("at"))
            .withColumn("batch", F.pmod("at", F.lit(n_batches)).cast("int")))
    kind = rows.schema["key"].dataType.simpleString()
    end = 2 * encoder(tokenizer).tokenizer.get_vocab_size()

    def encode(texts: pa.Table) -> pa.Table:
        """One row with all texts of a batch, its distinct words and their counts in training texts."""
        texts = texts.take(np.argsort(texts["at"].to_numpy(), kind="stable"))
        _, found, begin, ids, _ = zip(*sequences(texts["text"], tokenizer))
        encoder(tokenizer).forget()  # later steps use the same Python workers and need no encoder
        learn = texts["learn"].to_numpy()
        names, of = np.unique(np.concatenate(found), return_inverse=True)
        n = np.bincount(of, np.repeat(learn, np.concatenate([np.diff(b) for b in begin])), len(names)).astype(np.int64)
        return pa.table({
            "batch": texts["batch"][:1], "keys": pa.array([texts["key"].to_pylist()], pa.list_(texts["key"].type)),
            "learn": [learn.tobytes()], "ids": [_packed(np.concatenate(ids))], "words": [_packed(of)],
            "n_names": [len(names)], "names": [names.tobytes()], "n": [_packed(n)]})

    n_tasks = math.ceil(n_batches / BATCHES_A_TASK)
    texts = stored(rows.repartition(n_tasks, "batch").groupBy("batch").applyInArrow(
        encode, f"batch int, keys array<{kind}>, learn binary, ids binary, words binary, n_names long, names binary, n binary"), "encoded")
    model = fit_attention(texts, end)
    counted = stored(count_words(texts), "words")
    total = counted.where("batch is null").agg(F.sum("total").alias("n"), F.sum("known").alias("v"), F.sum("new").alias("new")).first()
    n, v, new = (x or 0 for x in total)
    known_share = min(0.98, max(0.5, 1 - new / n)) if n else 0.0

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        c = np.concatenate([_unpacked(x.as_py(), 8) for x in counts.sort_by("range")["counts"]])
        own, ids = c[_unpacked(texts["words"][0].as_py())], _unpacked(texts["ids"][0].as_py())
        last = np.flatnonzero(ids >= end // 2)  # subwords that end a word
        starts = np.append(0, last[:-1] + 1)
        begin = np.append(0, np.flatnonzero(ids[last] == end) + 1)
        fit, chance = np.ones(len(own)), np.zeros(len(own))
        if model is not None:
            subwords, classes = model.score(ids, np.append(starts, len(ids))[begin])
            fit = np.exp(classes[starts] - model.opening[model.classes[ids[starts]]])
            chance = np.exp(np.add.reduceat(subwords, starts))
        mixed = np.log10(np.maximum(known_share * fit * own / max(n, 1) + (1 - known_share) * chance, 1e-300))
        base = np.log10((own + 1) / (n + v + 1))
        known, base, mixed = (np.add.reduceat(x, begin[:-1]) for x in ((own > 0).astype(np.int64), base, mixed))
        return pa.table({"key": texts["keys"].combine_chunks().flatten(), "n_tokens": np.diff(begin), "n_known": known,
                         "train_tokens": np.full(len(known), n), "base_score": base, "score": mixed})

    return (texts.select("batch", "keys", "ids", "words").groupBy("batch").cogroup(counted.where("batch is not null").select("batch", "range", "counts").groupBy("batch"))
            .applyInArrow(score, f"key {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
            .withColumnRenamed("key", key))


def document_scores(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Score every document by a model learned from six sevenths of them (``held_out`` marks the rest)."""
    held_out = id_remainder("doc_id", 7) == 2
    scored = score_texts(read_corpus(spark, base_dir, "documents"), ~held_out, tokenizer or default_tokenizer())
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
