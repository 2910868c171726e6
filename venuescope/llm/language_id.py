"""Language identification by averaged hashed subword embeddings.

A text's byte bigrams and trigrams are hashed into buckets, each bucket has a
learned vector, and a linear softmax reads the mean vector. The model is
trained in numpy by stochastic gradient descent on a bounded sample of
labelled texts, and its scores are calibrated on texts kept out of training:
a temperature makes them probabilities, and texts scoring below nearly every
correctly recognised one are rejected.

Null or letterless texts are ``und`` with score 0. Without any labelled text
every row is ``und``. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import id_remainder, lower_ascii, read_corpus, text_runs

BUCKETS = 4096
#: At most this many labelled texts, taken in hash order of their ids, train the model.
TRAINING_TEXTS = 3000
UNKNOWN = "und"
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # buckets x languages: embeddings times softmax weights
    bias: np.ndarray
    temperature: float
    reject_below: float


def subword_shares(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the share of its byte bigrams and trigrams in each bucket."""
    n = len(bounds) - 1
    out = np.zeros(n * BUCKETS)
    if len(data) > 1:
        text = np.repeat(np.arange(n, dtype=np.int64), np.diff(bounds)) * BUCKETS
        low = lower_ascii(data).astype(np.uint32)
        pairs = low[:-1] * np.uint32(257) + low[1:]
        for codes, size in ((pairs, 2), (pairs[:-1] * np.uint32(263) + low[2:] + np.uint32(1 << 20), 3)):
            bucket = (codes * np.uint32(2654435761)) >> np.uint32(20)
            whole = text[:len(codes)] == text[size - 1:]
            out += np.bincount((text[:len(codes)] + bucket)[whole], minlength=n * BUCKETS)
    out = out.reshape(n, BUCKETS).astype(np.float32)
    return out / np.maximum(out.sum(1, keepdims=True), 1)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train(shares: np.ndarray, labels: list[str], width: int = 16, epochs: int = 40, seed: int = 5) -> LanguageModel:
    """Fit embeddings and softmax on four fifths of the rows; calibrate on the rest."""
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    rng = np.random.default_rng(seed)
    held = np.arange(len(y)) % 5 == 4
    if len(y) < 50:
        held[:] = False
    fit = np.flatnonzero(~held)
    vectors = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    out, bias = np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        for rows in np.array_split(rng.permutation(fit), max(1, len(fit) // 32)):
            x = shares[rows]
            mean = x @ vectors
            error = _softmax(mean @ out + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            slope = x.T @ (error @ out.T)
            out -= 2 * rate * (mean.T @ error)
            bias -= 0.1 * rate * error.sum(0)
            vectors -= 200 * rate * slope
    weights = vectors @ out
    check = np.flatnonzero(held) if held.any() else fit
    logits, rows = shares[check] @ weights + bias, np.arange(len(check))
    grid = np.geomspace(0.2, 5, 41)
    loss = [-np.log(_softmax(logits / t)[rows, y[check]] + 1e-12).mean() for t in grid]
    temperature = float(grid[int(np.argmin(loss))])
    p = _softmax(logits / temperature)
    right = p.argmax(1) == y[check]
    floor = float(np.quantile(p.max(1)[right], 0.001)) if right.any() else 0.0
    return LanguageModel(languages, weights, bias, temperature, min(0.5, 0.9 * floor))


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  max_texts: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Train on at most ``max_texts`` rows with a text and a language; None if there are none.

    The rows are chosen by hashes before any text moves, so the chosen texts alone do,
    and no task gathers them. Repeated rows are one.
    """
    order = ["at", "lang", "hash"]
    rows = (labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
            .select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"),
                    F.xxhash64(F.col(key).cast("string")).alias("at"), F.xxhash64(text).alias("hash")))
    chosen = rows.select(order).orderBy(order).limit(max_texts).distinct()
    rows = rows.join(F.broadcast(chosen), order).dropDuplicates(order)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_runs(batch["text"]):
                shares = subword_shares(data, bounds)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(first, len(shares)) for c in order), pa.array([x.tobytes() for x in shares], pa.binary())],
                    [*order, "shares"])

    got = rows.mapInArrow(features, "at long, lang string, hash long, shares binary").toArrow().sort_by([(c, "ascending") for c in order])
    if not len(got):
        return None
    shares = np.frombuffer(b"".join(got["shares"].to_pylist()), np.float32).reshape(-1, BUCKETS)
    return train(shares, got["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text",
                       keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``lang_pred``, ``score`` (0 to 1) and ``rejected``."""
    slim = docs.select(*keep, *[text] * (text not in keep))
    at, kept = slim.columns.index(text), len(keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in slim.schema.fields[:kept])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores, rejected = [], [], []
            for first, data, bounds in text_runs(batch.column(at)):
                n = len(bounds) - 1
                letters = np.concatenate(([0], np.cumsum(_ASCII_LETTER[data])))
                known = np.diff(letters[bounds]) > 0
                for i in np.flatnonzero(~known & (np.diff(bounds) > 0)):
                    known[i] = any(map(str.isalpha, data[bounds[i]:bounds[i + 1]].tobytes().decode()))
                if model is None:
                    known[:] = False
                    best, score = np.zeros(n, int), np.zeros(n)
                else:
                    p = _softmax((subword_shares(data, bounds) @ model.weights + model.bias) / model.temperature)
                    best, score = p.argmax(1), p.max(1).astype(float)
                langs += [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                scores.append(np.where(known, score, 0.0))
                rejected.append(~known | (score < (model.reject_below if model else 1)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:kept], pa.array(langs, pa.string()),
                 pa.array(np.concatenate(scores) if scores else [], pa.float64()),
                 pa.array(np.concatenate(rejected) if rejected else [], pa.bool_())],
                [*batch.schema.names[:kept], "lang_pred", "score", "rejected"])

    return slim.mapInArrow(predict, f"{schema}, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them (``held_out`` marks the rest)."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder("doc_id", 3) == 1
    model = fit_languages(docs.where(~held_out))
    return (identify_languages(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"))
