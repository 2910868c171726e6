"""A small causal self-attention model over subword ids, in numpy.

One attention layer reads the last subwords and predicts the class of the next
one; within its class a subword has its share of the training counts. Classes
gather subwords that occur in similar surroundings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WIDTH, CLASSES, BUCKETS = 16, 64, 8192
#: Hash codes of neighbouring subwords, and the numbers counted for each subword.
CODES = 64
COUNTED = 2 * CODES + 2
#: Subwords in a window, and how many of them are context that the window before has scored.
WINDOW, CONTEXT = 32, 8
#: Scores are held within these bounds, whose exponentials fit single precision.
LIMIT = 60
_MASK = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)


def windows(bounds: np.ndarray, context: int = CONTEXT) -> tuple[np.ndarray, np.ndarray]:
    """Cut sequences into windows that overlap by ``context`` positions.

    Returns each window's positions (-1 past the end) and which of them it
    scores, so that every position is scored once.
    """
    step = WINDOW - context
    size = np.diff(bounds)
    n = np.where(size > 0, 1 + np.maximum(0, -(-(size - WINDOW) // step)), 0)
    number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    at = (np.repeat(bounds[:-1], n) + number * step).astype(np.int32)[:, None] + np.arange(WINDOW, dtype=np.int32)
    inside = at < np.repeat(bounds[1:], n).astype(np.int32)[:, None]
    at[~inside] = -1
    return at, inside & ((number == 0)[:, None] | (np.arange(WINDOW) >= context))


def count_surroundings(counts: np.ndarray, ids: np.ndarray) -> None:
    """Add a sequence to a table with one row of ``COUNTED`` numbers per subword.

    A row counts the ids before and after the subword by hash code, its
    occurrences, and how many of them begin a word.
    """
    code, row = ((ids * 2654435761 >> 7) % CODES).astype(np.int32), ids.astype(np.int32) * COUNTED
    begins = np.append(True, ids[:-1] >= len(counts) // 2)  # the ids of a word's last subword are in the upper half
    for cells in (row[1:] + code[:-1], row[:-1] + CODES + code[1:], row + 2 * CODES, row[begins] + 2 * CODES + 1):
        cells.sort()
        first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])[:len(cells)])
        counts.reshape(-1)[cells[first]] += np.diff(np.append(first, len(cells))).astype(counts.dtype)


def subword_classes(counts: np.ndarray, around: np.ndarray, seed: int = 3) -> np.ndarray:
    """Cluster subwords by the ids that precede and follow them."""
    around = np.sqrt(around, dtype=np.float32)
    around /= np.maximum(np.linalg.norm(around, axis=1, keepdims=True), 1e-6)
    common = np.flatnonzero(counts >= min(10, counts.max()))
    rng = np.random.default_rng(seed)
    centres = around[rng.choice(common, CLASSES, p=counts[common] / counts[common].sum())]
    centres = centres + rng.normal(0, 0.01, centres.shape).astype(np.float32)
    for _ in range(15):
        own = (around[common] @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, around[common] * np.sqrt(counts[common])[:, None])
        filled = np.linalg.norm(sums, axis=1) > 0
        centres[filled] = sums[filled] / np.linalg.norm(sums[filled], axis=1, keepdims=True)
    classes = (around @ centres.T).argmax(1)
    rare = np.bincount(classes[counts == 1], minlength=CLASSES).argmax()
    return np.where(counts > 0, classes, rare)


def _times(x: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (x.reshape(-1, x.shape[-1]) @ matrix).reshape(*x.shape[:-1], -1)


def _exponentials(scores: np.ndarray, mask: np.ndarray | None = None, total: float = 1) -> None:
    """Turn scores into shares of ``total``, in place."""
    np.clip(scores, -LIMIT, LIMIT, out=scores)
    if mask is not None:
        scores += mask
    np.exp(scores, out=scores)
    scores *= np.float32(total) / _times(scores, np.ones((scores.shape[-1], 1), np.float32))


@dataclass
class AttentionModel:
    classes: np.ndarray  # of each subword
    share: np.ndarray  # log probability of each subword within its class
    opening: np.ndarray  # log probability of each class at the beginning of a word
    weights: dict[str, np.ndarray]

    def _forward(self, inputs: np.ndarray, scored: np.ndarray) -> tuple[np.ndarray, ...]:
        """All layers for windows of inputs; the last two only at the positions ``scored`` of the flat windows."""
        w = self.weights
        x = w["embed"].take(inputs, 0) + w["place"]
        # Products with one matrix take all windows as one tall matrix, which is several times faster.
        q, k, v = np.split(_times(x, w["qkv"]), 3, axis=2)
        a = q @ k.transpose(0, 2, 1)
        _exponentials(a, _MASK)
        mixed = a @ v
        hidden = (x + _times(mixed, w["out"])).reshape(-1, WIDTH)[scored]
        logits = hidden @ w["to_class"] + w["bias"]
        return x, q, k, v, a, mixed, hidden, logits

    @staticmethod
    def inputs(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The subword before each position, as an embedding bucket; bucket 0 stands before a text and past the end (-1)."""
        before = np.zeros(len(ids) + 1, np.int16)
        before[1:-1] = ids[:-1] % (BUCKETS - 1) + 1
        before[bounds[:-1]] = 0
        return before

    def score(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of every subword, given those before it in its text, and that of its class."""
        out = np.zeros(len(ids))
        at, own = windows(bounds)
        before, wanted = self.inputs(ids, bounds), self.classes[ids]
        ones = np.ones((CLASSES, 1), np.float32)
        for i in range(0, len(at), 128):
            some, scored = at[i:i + 128], np.flatnonzero(own[i:i + 128])
            logits = self._forward(before.take(some, mode="wrap"), scored)[-1]
            np.clip(logits, -LIMIT, LIMIT, out=logits)
            target = some.ravel()[scored]
            chosen = logits[np.arange(len(target)), wanted[target]]
            out[target] = chosen - np.log(np.exp(logits, out=logits) @ ones)[:, 0]
        return out + self.share[ids], out


def untrained(counts: np.ndarray, seed: int = 9) -> AttentionModel:
    """A model with the classes and shares that the table of ``count_surroundings`` gives, and random weights."""
    rng = np.random.default_rng(seed)
    times = counts[:, 2 * CODES]
    classes = subword_classes(times, counts[:, :2 * CODES])
    share = np.log((times + 0.05) / np.bincount(classes, times + 0.05, CLASSES)[classes])
    opening = np.bincount(classes, counts[:, 2 * CODES + 1], CLASSES) + 1.0
    normal = lambda *shape, scale=0.2: rng.normal(0, scale, shape).astype(np.float32)
    w = {"embed": normal(BUCKETS, WIDTH), "place": normal(WINDOW, WIDTH, scale=0.02), "qkv": normal(WIDTH, 3 * WIDTH),
         "out": normal(WIDTH, WIDTH), "to_class": normal(WIDTH, CLASSES), "bias": np.zeros(CLASSES, np.float32)}
    return AttentionModel(classes, share, np.log(opening / opening.sum()), w)


def train(start: AttentionModel, ids: np.ndarray, bounds: np.ndarray, epochs: int, at_once: int, rate: float, seed: int = 9
          ) -> AttentionModel:
    """Fit a model's weights to sequences of subword ids by Adam with hand-written gradients.

    Every step takes ``at_once`` windows; the learning rate falls from ``rate`` to 0.
    """
    rng = np.random.default_rng(seed)
    w = {k: v.copy() for k, v in start.weights.items()}
    model = AttentionModel(start.classes, start.share, start.opening, w)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in w.items()}
    at, own = windows(bounds, context=0)
    before, target = model.inputs(ids, bounds), start.classes[ids]
    flat = lambda m: m.reshape(-1, m.shape[-1])
    ones = np.ones((WINDOW, 1), np.float32)
    step, total = 0, epochs * -(-len(at) // at_once)
    for _ in range(epochs):
        order = rng.permutation(len(at))
        for i in range(0, len(order), at_once):
            some, scored = at[order[i:i + at_once]], np.flatnonzero(own[order[i:i + at_once]])
            tokens = before.take(some, mode="wrap")
            x, q, k, v, a, mixed, hidden, error = model._forward(tokens, scored)
            _exponentials(error, total=1 / len(scored))
            error[np.arange(len(scored)), target[some.ravel()[scored]]] -= np.float32(1 / len(scored))
            d_hidden = np.zeros(x.shape, np.float32)
            flat(d_hidden)[scored] = error @ w["to_class"].T
            d_mixed = _times(d_hidden, w["out"].T)
            d_a = d_mixed @ v.transpose(0, 2, 1)
            d_a -= _times(a * d_a, ones)
            d_a *= a
            d_qkv = np.concatenate((d_a @ k, d_a.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ d_mixed), axis=2)
            d_x = d_hidden + _times(d_qkv, w["qkv"].T)
            # Only the embeddings that the windows hold are changed.
            sort = np.argsort(tokens.ravel(), kind="stable")
            held = tokens.ravel()[sort]
            begin = np.flatnonzero(np.append(True, held[1:] != held[:-1]))
            slopes = {"embed": np.add.reduceat(flat(d_x)[sort], begin), "place": d_x.sum(0), "qkv": flat(x).T @ flat(d_qkv),
                      "out": flat(mixed).T @ flat(d_hidden), "to_class": hidden.T @ error, "bias": error.sum(0)}
            step += 1
            now = rate * (1 - step / (total + 1))
            for name, slope in slopes.items():
                rows = held[begin] if name == "embed" else slice(None)
                m, s = (x[rows] for x in moments[name])
                m = m + 0.1 * (slope - m)
                s = s + 0.01 * (slope * slope - s)
                moments[name][0][rows], moments[name][1][rows] = m, s
                w[name][rows] -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return model
