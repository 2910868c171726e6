"""Toxicity by a classifier chain over word features.

Label columns are predicted one after the other by linear (logistic) models.
Each later model also reads the probabilities of the earlier labels; in
training these come from models that did not see the row (out-of-fold), so the
chain learns from probabilities of the kind it meets later.

A text's features say which telling words it holds, anywhere in the text.
Null and empty texts hold none and get the base rate. Rows whose label is null
do not train that label; without any labelled text the probabilities are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import read_corpus, text_runs, word_hashes

#: At most this many labelled texts, taken in hash order of their ids, train the chain.
TRAINING_TEXTS = 12000
TELLING_WORDS = 256
FOLDS = 4
#: Words of letters: punctuation and digits separate them.
_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True


@dataclass(frozen=True)
class Link:
    """One label's model: its telling words (sorted hashes), weights and bias.
    The last weights belong to the earlier labels' probabilities."""

    label: str
    words: np.ndarray
    weights: np.ndarray
    bias: float
    threshold: float  # the probability that best separates the label in rows unseen in training


def _telling(rows: np.ndarray, words: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The words whose presence says most about the label (by a G-test on documents)."""
    vocabulary, at = np.unique(words, return_inverse=True)
    n1, n0 = max(y.sum(), 1), max((1 - y).sum(), 1)
    with_1 = np.bincount(at, y[rows], len(vocabulary))
    with_0 = np.bincount(at, 1 - y[rows], len(vocabulary))
    p1, p0, p = (with_1 + .1) / (n1 + .2), (with_0 + .1) / (n0 + .2), (with_1 + with_0 + .2) / (n1 + n0 + .4)
    gain = n1 * (p1 * np.log(p1 / p) + (1 - p1) * np.log((1 - p1) / (1 - p)))
    gain += n0 * (p0 * np.log(p0 / p) + (1 - p0) * np.log((1 - p0) / (1 - p)))
    enough = np.flatnonzero((gain > 12) & (with_1 + with_0 >= 5))
    return np.sort(vocabulary[enough[np.argsort(-gain[enough])[:TELLING_WORDS]]])


def presence(rows: np.ndarray, words: np.ndarray, n: int, telling: np.ndarray) -> np.ndarray:
    """A 0/1 matrix: which of the telling words each of the ``n`` texts holds."""
    out = np.zeros((n, len(telling)))
    if len(telling) and len(words):
        at = np.minimum(np.searchsorted(telling, words), len(telling) - 1)
        hit = telling[at] == words
        out[rows[hit], at[hit]] = 1
    return out


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 25, ridge: float = 0.1) -> np.ndarray:
    """Newton steps of ridge logistic regression; the last weight is the bias."""
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(penalty), slope)
        w -= step * min(1, 4 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return w


def _apply(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def _best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """Where calling higher probabilities positive gives the highest F1 score (0.5 if no row is positive)."""
    order = np.argsort(-p, kind="stable")
    p, hits = p[order], np.cumsum(y[order])
    if not len(p) or not hits[-1]:
        return 0.5
    f1 = np.where(np.append(p[1:] < p[:-1], True), 2 * hits / (np.arange(1, len(p) + 1) + hits[-1]), 0)
    best = int(np.argmax(f1))
    return float((p[best] + (p[best + 1] if best + 1 < len(p) else 0)) / 2)


def fit_chain(labelled: DataFrame, labels: list[str], text: str = "text", key: str = "doc_id",
              max_texts: int = TRAINING_TEXTS) -> list[Link]:
    """Train the chain in the order of ``labels`` (0/1 columns) on at most ``max_texts`` rows."""
    rows = (labelled.where(F.coalesce(*labels).isNotNull())
            .select(F.col(text).alias("text"), *[F.col(c).cast("double").alias(f"y{i}") for i, c in enumerate(labels)],
                    F.xxhash64(F.col(key).cast("string")).alias("at"))
            .orderBy("at", F.xxhash64("text")).limit(max_texts))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_runs(batch["text"]):
                words, at = word_hashes(data, bounds, _LETTERS)
                sets = [np.unique(words[a:b]).tobytes() for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*[batch[f"y{i}"].slice(first, len(sets)) for i in range(len(labels))], pa.array(sets, pa.binary())],
                    [*[f"y{i}" for i in range(len(labels))], "words"])

    schema = ", ".join([f"y{i} double" for i in range(len(labels))] + ["words binary"])
    got = rows.mapInArrow(features, schema).toArrow()
    if not len(got):
        return []
    sets = [np.frombuffer(x, np.uint64) for x in got["words"].to_pylist()]
    words, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))
    fold = np.arange(len(sets)) % FOLDS
    earlier, links = np.zeros((len(sets), 0)), []
    for i, label in enumerate(labels):
        y = got[f"y{i}"].to_numpy(zero_copy_only=False).astype(float)
        known = ~np.isnan(y)
        if not known.any():
            continue
        use = known[row]
        telling = _telling(row[use], words[use], np.where(known, y, 0))
        x = np.column_stack((presence(row, words, len(sets), telling), earlier))
        unseen = np.zeros(len(sets))
        for k in range(FOLDS):
            train = known & (fold != k)
            unseen[fold == k] = _apply(x[fold == k], _logistic(x[train], y[train])) if train.any() else y[known].mean()
        w = _logistic(x[known], y[known])
        links.append(Link(label, telling, w[:-1], float(w[-1]), _best_threshold(unseen[known], y[known])))
        earlier = np.column_stack((earlier, unseen))
    return links


def training_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", max_texts: int = TRAINING_TEXTS) -> DataFrame:
    """The texts of the first ``max_texts`` labelled ids, in hash order, with their labels (one row per id).

    The ids are chosen before any text moves, so only that many rows are broadcast.
    """
    chosen = (labels.join(docs.select(key), key, "left_semi")
              .orderBy(F.xxhash64(F.col(key).cast("string")), key).limit(max_texts))
    return docs.join(F.broadcast(chosen), key)


def score_chain(docs: DataFrame, chain: list[Link], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row, its key and the probability ``p_<label>`` of every label of the chain."""
    slim = docs.select(key, F.col(text).alias("_text"))
    kind = slim.schema[0].dataType.simpleString()
    if not chain:
        return docs.select(key)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_runs(batch.column(1)):
                n = len(bounds) - 1
                words, at = word_hashes(data, bounds, _LETTERS)
                row = np.repeat(np.arange(n), np.diff(at))
                earlier = np.zeros((n, 0))
                for link in chain:
                    x = np.column_stack((presence(row, words, n, link.words), earlier))
                    earlier = np.column_stack((earlier, _apply(x, np.append(link.weights, link.bias))))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), *[pa.array(c) for c in earlier.T]],
                                                 [key, *[f"p_{x.label}" for x in chain]])

    return slim.mapInArrow(predict, f"`{key}` {kind}, " + ", ".join(f"p_{x.label} double" for x in chain))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its probability of being toxic and the decision.

    The chain first predicts the quality label, then toxicity.
    """
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    labels = (read_corpus(spark, base_dir, "labels").where("doc_id is not null").groupBy("doc_id")
              .agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic")))
    chain = fit_chain(training_texts(docs, labels), ["quality", "toxic"])
    threshold = next((x.threshold for x in chain if x.label == "toxic"), 1.0)
    out = score_chain(docs, chain)
    for label in ("quality", "toxic"):
        if f"p_{label}" not in out.columns:
            out = out.withColumn(f"p_{label}", F.lit(None).cast("double"))
    return out.select("doc_id", F.coalesce(F.col("p_toxic") >= threshold, F.lit(False)).alias("toxic"),
                      F.col("p_toxic").alias("score"), F.col("p_quality").alias("quality_score"))
