"""Lexicon scorers and the blend against a plain Python walk of the rules,
on every analysed text of the small crawl."""

import math
import unicodedata

import pytest

from venuescope import jobs


def normalise(text):
    """Lower case; each run of characters that are not letters, digits or
    '_' becomes one space; trimmed."""
    out, run = [], False
    for ch in (text or "").lower():
        if ch == "_" or unicodedata.category(ch)[0] in "LN":
            out.append(ch)
            run = False
        elif not run:
            out.append(" ")
            run = True
    return "".join(out).strip(" ")


def valence(tokens, lex, boosters, negations):
    vals, unknown = [], 0
    for i, tok in enumerate(tokens):
        if tok not in lex:
            unknown += 1
            continue
        v = lex[tok]
        if i >= 1 and tokens[i - 1] in boosters:
            v += 0.293 * (1 if v > 0 else -1 if v < 0 else 0)
        if any(tokens[j] in negations for j in range(max(0, i - 3), i)):
            v *= -0.74
        vals.append(v)
    if not tokens:
        return 0.0, 0.0, 0.0, 0.0
    s = sum(vals)
    mass = sum(abs(v) for v in vals) + unknown
    compound = s / math.sqrt(s * s + 15)
    if mass == 0:
        return compound, 0.0, 0.0, 0.0
    return (compound, sum(v for v in vals if v > 0) / mass, sum(-v for v in vals if v < 0) / mass,
            unknown / mass)


def polarity(tokens, lex, negations):
    contributions = []
    for i, tok in enumerate(tokens):
        if tok in lex:
            c = lex[tok] / 4
            if i >= 1 and tokens[i - 1] in negations:
                c = -c
            contributions.append(c)
    return sum(contributions) / len(contributions) if contributions else 0.0


@pytest.fixture(scope="module")
def walked(spark, small_dir):
    vocab = jobs.vocabulary(spark, small_dir)
    lex = dict(vocab.lexicon)
    boosters, negations = set(vocab.terms("booster")), set(vocab.terms("negation"))
    texts = jobs.flatten_threads(spark, small_dir).select("text_id", "text").collect()
    out = {}
    for r in texts:
        toks = [t for t in normalise(r["text"]).split(" ") if t]
        out[r["text_id"]] = (r["text"], valence(toks, lex, boosters, negations), polarity(toks, lex, negations))
    return out


def test_normalise_agrees(spark, small_dir, walked):
    got = {r["text_id"]: r["norm"] for r in jobs.normalize_text(spark, small_dir).collect()}
    same = sum(got[k] == normalise(v[0]) for k, v in walked.items())
    assert same == len(walked)


def test_valence_and_polarity(spark, small_dir, walked):
    val = {r["text_id"]: r for r in jobs.valence_scores(spark, small_dir).collect()}
    pol = {r["text_id"]: r["polarity"] for r in jobs.polarity_scores(spark, small_dir).collect()}
    for text_id, (_, v, p) in walked.items():
        row = val[text_id]
        assert (row["compound"], row["pos"], row["neg"], row["neu"]) == pytest.approx(v, abs=1e-9)
        assert pol[text_id] == pytest.approx(p, abs=1e-9)


def test_analysis_blend(spark, small_dir, walked):
    got = {r["text_id"]: r for r in jobs.analyze_sentiment(spark, small_dir).collect()}
    for text_id, (text, v, p) in walked.items():
        row = got[text_id]
        if text is None or not text.strip():
            assert (row["score"], row["confidence"], row["sentiment_label"]) == (0.0, 0.0, "neutral")
            assert row["model_scores"] == {}
            continue
        score = (0.3 * v[0] + 0.2 * p) / 0.5
        mean = (v[0] + p) / 2
        sigma = math.sqrt(((v[0] - mean) ** 2 + (p - mean) ** 2) / 2)
        assert row["score"] == pytest.approx(score, abs=1e-9)
        assert row["confidence"] == pytest.approx(max(0.0, 1 - sigma / 2), abs=1e-9)
        label = "positive" if score > 0.1 else "negative" if score < -0.1 else "neutral"
        assert row["sentiment_label"] == label
