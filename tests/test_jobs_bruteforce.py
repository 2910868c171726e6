"""The basic job and the two-batch load against plain Python walks."""

import pytest

from venuescope import jobs
from venuescope.schemas import MENTION_COLUMNS

from .test_scoring_bruteforce import normalise, polarity


def test_basic_job(spark, small_dir):
    vocab = jobs.vocabulary(spark, small_dir)
    lex = dict(vocab.lexicon)
    negations = set(vocab.terms("negation"))
    items = sorted(set(vocab.terms("food")) | set(vocab.terms("drink")))
    texts = [r.asDict() for r in jobs.flatten_threads(spark, small_dir).collect()]

    def matches(text):
        norm = normalise(text)
        return {e.entity for e in vocab.entities if e.key and e.key in norm}

    with_venue = {t["text_id"] for t in texts if not t["is_comment"] and matches(t["text"])}
    expected = {}
    for t in texts:
        if t["is_comment"] and t["thread_id"] not in with_venue:
            continue
        norm = normalise(t["text"])
        toks = [x for x in norm.split(" ") if x]
        for e in matches(t["text"]):
            expected[(t["text_id"], e)] = (polarity(toks, lex, negations), [i for i in items if i in norm])
    got = {(r["post_id"], r["entity"]): (r["sentiment"], r["items"])
           for r in jobs.extract_mentions(spark, small_dir).collect()}
    assert set(got) == set(expected)
    for k, (s, its) in expected.items():
        assert got[k][0] == pytest.approx(s, abs=1e-9)
        assert got[k][1] == its


def test_two_batch_merge(spark, small_dir):
    first, _ = jobs.stored_run(spark, small_dir, jobs.BATCH_CUTOFF, jobs.BATCH_CUTOFF)
    second, _ = jobs.stored_run(spark, small_dir)
    a = {(r["post_id"], r["entity"]): r.asDict() for r in first.collect()}
    b = {(r["post_id"], r["entity"]): r.asDict() for r in second.collect()}
    scores = ["sentiment_score", "sentiment_confidence", "sentiment_label", "model_scores", "emotion_scores"]
    expected = {}
    for k in set(a) | set(b):
        if k in b:
            row = dict(a.get(k, b[k]))
            row.update({c: b[k][c] for c in scores})
        else:
            row = a[k]
        expected[k] = tuple(repr(row[c]) for c in MENTION_COLUMNS)
    got = {(r["post_id"], r["entity"]): tuple(repr(r[c]) for c in MENTION_COLUMNS)
           for r in jobs.upsert_mentions(spark, small_dir).collect()}
    assert got == expected
    venues = {r["entity"]: r["first_mention"] for r in jobs.upsert_entities(spark, small_dir).collect()}
    for e, first_seen in venues.items():
        times = [r["created_at"] for r in list(a.values()) + list(b.values())
                 if r["entity"] == e and r["created_at"] is not None]
        assert first_seen == (min(times) if times else None)


def test_two_batch_daily_rollup(spark, small_dir):
    import datetime as dt
    first, _ = jobs.stored_run(spark, small_dir, jobs.BATCH_CUTOFF, jobs.BATCH_CUTOFF)
    merged = jobs.upsert_mentions(spark, small_dir).collect()
    batch_one = first.collect()

    def daily(rows, since):
        out = {}
        for r in rows:
            if r["created_at"] is None or r["created_at"].date() < since:
                continue
            key = (r["created_at"].date(), r["entity"])
            out.setdefault(key, []).append(r)
        return {k: (len(v), sum(x["sentiment_score"] for x in v) / len(v)) for k, v in out.items()}

    expected = daily(batch_one, dt.date(2025, 12, 25))
    expected = {k: v for k, v in expected.items() if k[0] < dt.date(2026, 6, 24)}
    expected.update(daily(merged, dt.date(2026, 6, 24)))
    got = {(r["date"], r["entity"]): (r["mention_count"], r["avg_sentiment"])
           for r in jobs.upsert_daily(spark, small_dir).collect()}
    assert set(got) == set(expected)
    for k, (n, avg) in expected.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(avg, abs=1e-9)


def test_two_batch_venue_statistics(spark, small_dir):
    merged = jobs.upsert_mentions(spark, small_dir).collect()
    firsts = {r["entity"]: r["first_mention"] for r in jobs.upsert_entities(spark, small_dir).collect()}
    got = {r["entity"]: r for r in jobs.refresh_entities(spark, small_dir).collect()}
    assert set(got) == set(firsts)
    for entity, row in got.items():
        rows = [m for m in merged if m["entity"] == entity]
        assert row["mention_count"] == len(rows)
        assert row["avg_sentiment"] == pytest.approx(sum(m["sentiment_score"] for m in rows) / len(rows), abs=1e-9)
        assert row["negative_count"] == sum(m["sentiment_label"] == "negative" for m in rows)
        assert row["first_mention"] == firsts[entity]
        assert row["last_mention"] == max(m["created_at"] for m in rows)
