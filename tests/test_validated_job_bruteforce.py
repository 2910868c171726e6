"""The validated job against a plain Python walk of its rules on the small crawl."""

import datetime as dt
import math
import os
import re
import unicodedata

import pytest

from venuescope import jobs

from .conftest import data_dir
from .test_scoring_bruteforce import normalise, polarity, valence

ID = re.compile(r"[a-z0-9]{1,10}")
WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
EARLIEST = dt.datetime(2005, 6, 23, tzinfo=dt.timezone.utc).timestamp()
AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc).timestamp()


def bad_comment(c):
    if c is None:
        return True
    body, t = c["body"], c["created_utc"]
    return (c["id"] is None or not ID.fullmatch(c["id"]) or body is None or not 1 <= len(body) <= 10000
            or body.strip(WS).lower() in ("[deleted]", "[removed]", "")
            or t is None or math.isnan(t) or t <= 0)


def thread_errors(p):
    t = p["created_utc"]
    return [name for name, bad in [
        ("bad_id", p["id"] is None or not ID.fullmatch(p["id"])),
        ("bad_title", p["title"] is None or not 1 <= len(p["title"]) <= 500),
        ("bad_body", len(p["selftext"] or "") > 40000),
        ("bad_time", t is None or math.isnan(t) or t < EARLIEST or t > AS_OF),
        ("bad_url", p["url"] is None or not (p["url"].startswith("http://") or p["url"].startswith("https://"))),
    ] if bad]


def gate(text, vocab):
    text = text or ""
    low = text.lower()
    n = len(text)
    if not 10 <= n <= 10000:
        return "length"
    hits = sum(term in low for term in set(vocab.terms("spam")))
    uppers = sum(1 for ch in text if unicodedata.category(ch) == "Lu")
    if hits >= 2 or (n > 10 and uppers / n > 0.5):
        return "spam"
    words = len(text.split())
    kw = sum(term in low for term in set(vocab.terms("relevance")))
    names = sum(e.lower_name in low for e in vocab.entities)
    rel = 0.0 if words == 0 else min(1.0, (kw + 2 * names) / words)
    return "relevance" if rel < 0.1 else ""


def domain_label(text, vocab):
    lex = dict(vocab.lexicon)
    toks = [t for t in normalise(text).split(" ") if t]
    v = valence(toks, lex, set(vocab.terms("booster")), set(vocab.terms("negation")))[0]
    p = polarity(toks, lex, set(vocab.terms("negation")))
    base = 0.0 if text is None or not text.strip(WS) else (0.3 * v + 0.2 * p) / 0.5

    def label(x):
        return "positive" if x > 0.1 else "negative" if x < -0.1 else "neutral"

    low = (text or "").lower()
    pos = sum(t in low for t in set(vocab.terms("positive")))
    neg = sum(t in low for t in set(vocab.terms("negative")))
    adjusted = max(-1.0, min(1.0, base + 0.1 * (pos - neg)))
    return label(adjusted) if abs(adjusted - base) > 0.15 else label(base)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_validated_job(spark, folder):
    small_dir = os.path.join(os.path.dirname(data_dir("sf0.001")), folder)
    vocab = jobs.vocabulary(spark, small_dir)
    posts, replies = jobs.crawl(spark, small_dir)
    rows = [r.asDict(recursive=True) for r in posts.collect()]
    kept = {}
    for p in sorted(rows, key=lambda p: (p["fetched_at"], len(p["comments"] or []), p["score"] or -1,
                                         p["selftext"] or ""), reverse=True):
        kept.setdefault(p["id"], p)
    copies = []
    for p in kept.values():
        for c in p["comments"] or []:
            if c is not None and c["id"] is not None:
                copies.append(dict(c, post_id=p["id"], fetched_at=p["fetched_at"]))
    for r in replies.collect():
        copies.append(r.asDict())
    latest = {}
    # The copy fetched last wins; among copies fetched together, the greater
    # body, then a known time, then the later time and higher score.
    for c in sorted(copies, key=lambda c: (c["fetched_at"], c["body"] or "", c["created_utc"] is not None,
                                           c["created_utc"] or 0.0, c["score"] or 0)):
        latest[c["id"]] = c
    surviving = {pid: p for pid, p in kept.items()
                 if not thread_errors(p)
                 and gate((p["title"] or "") + " " + (p["selftext"] or ""), vocab) == ""}

    def entities(text):
        norm = normalise(text)
        return {e.entity for e in vocab.entities if e.key and e.key in norm}

    expected = {}
    for pid, p in surviving.items():
        text = (p["title"] or "") + " " + (p["selftext"] or "")
        names = entities(text)
        for e in names:
            expected[(pid, e)] = domain_label(text, vocab)
        if not names:
            continue
        for c in latest.values():
            if c["post_id"] == pid and not bad_comment(c):
                for e in entities(c["body"]):
                    expected[(c["id"], e)] = domain_label(c["body"], vocab)
    expected = {k: v for k, v in expected.items() if len(k[0]) <= 10
                and (k[0] not in surviving or len((surviving[k[0]]["title"] or "") + " "
                                                   + (surviving[k[0]]["selftext"] or "")) <= 40000)}
    got = {(r["post_id"], r["entity"]): r["sentiment_label"] for r in jobs.stored_mentions(spark, small_dir).collect()}
    assert set(got) == set(expected)
    assert got == expected
    assert len(got) > 0
