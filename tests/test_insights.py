"""Reports that join mentions with threads, terms and labels, on hand-worked rows."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from venuescope import schemas
from venuescope.operators import analytics as A
from venuescope.operators import eventlog

from .fixtures import vocabulary

DAY = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def mentions(spark, rows):
    """Rows of (post_id, thread_id, venue, text, score, hour)."""
    return spark.createDataFrame(
        [(p, t, e, x, s, DAY + dt.timedelta(hours=h)) for p, t, e, x, s, h in rows],
        "post_id string, thread_id string, entity string, post_text string, sentiment_score double, created_at timestamp")


def test_run_report_on_crawl_log(spark, small_dir):
    """The report equals a walk over the log, event by event."""
    log = spark.read.parquet(f"{small_dir}/app_log.parquet")
    runs = defaultdict(lambda: {"n": 0, "open": {}, "spent": Counter(), "errors": Counter(), "all_errors": 0,
                                "posts": 0.0, "ts": []})
    for e in sorted(log.collect(), key=lambda e: (e["ts"], e["event_id"])):
        r = runs[e["run_id"]]
        r["ts"].append(e["ts"])
        if e["kind"] == "timer_start":
            r["open"][e["name"]] = e["ts"]
        elif e["kind"] == "timer_end" and e["name"] in r["open"]:
            r["spent"][e["name"]] += (e["ts"] - r["open"].pop(e["name"])).total_seconds()
        elif e["kind"] == "counter" and e["name"] == "posts_processed":
            r["posts"] += e["value"] or 0.0
        elif e["kind"] == "error":
            r["all_errors"] += 1
            r["errors"][e["name"]] += 1
    got = {r["run_id"]: r for r in eventlog.run_report(log).collect()}
    assert set(got) == set(runs)
    for run_id, want in runs.items():
        row = got[run_id]
        assert row["seconds"] == pytest.approx((max(want["ts"]) - min(want["ts"])).total_seconds())
        assert row["posts_processed"] == pytest.approx(want["posts"]) and row["errors"] == want["all_errors"]
        assert row["operation_seconds"] == pytest.approx({k: v for k, v in want["spent"].items() if k is not None})
        assert row["unfinished"] == sorted(k for k in want["open"] if k is not None)
        named = {k: v for k, v in want["errors"].items() if k is not None}
        assert row["top_error"] == (min(named, key=lambda k: (-named[k], k)) if named else None)


def test_pages_hold_every_match_once(spark):
    rows = spark.createDataFrame([(i, "A" if i % 3 else "B", f"p{i}", "title", f"a long Wait {i}" if i % 2 else "quick",
                                   DAY + dt.timedelta(hours=i // 4), 0.1, 0.9, "negative", {}, None, [], "", False, DAY)
                                  for i in range(40)], schemas.MENTIONS)
    pages = [A.search_mentions(rows, "wait", ["A"], "negative", DAY, None, 5, o).collect() for o in range(0, 25, 5)]
    got = [r["post_id"] for page in pages for r in page]
    want = [f"p{i}" for i in range(40) if i % 2 and i % 3]
    assert sorted(got) == sorted(want) and all(r["total"] == len(want) for page in pages for r in page)
    assert A.search_mentions(rows, None, limit=500).count() == 40
