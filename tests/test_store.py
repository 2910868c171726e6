"""Loads into the stored tables: merge rules and idempotent replays."""

import datetime as dt

from pyspark.sql import functions as F

from venuescope import schemas
from venuescope.plans import store as S

UTC = dt.timezone.utc
T1 = dt.datetime(2025, 5, 1, tzinfo=UTC)
T2 = dt.datetime(2025, 5, 2, tzinfo=UTC)


def mention(post_id, entity, text, score, label, created=T1, items=("beer",)):
    return (1, entity, post_id, "title", text, created, score, 0.9, label, {"vader": score}, None,
            list(items), "https://x.example", False, created)


def test_merge_replaces_only_scores(spark):
    stored = spark.createDataFrame([mention("p1", "A", "old text", 0.5, "positive"),
                                    mention("p2", "B", "keep", 0.0, "neutral")], schemas.MENTIONS)
    batch = spark.createDataFrame([mention("p1", "A", "new text", -0.5, "negative", T2, ()),
                                   mention("p3", "C", "fresh", 0.2, "positive", T2)], schemas.MENTIONS)
    merged = {(r["post_id"], r["entity"]): r for r in S.merge_mentions(stored, batch).collect()}
    assert set(merged) == {("p1", "A"), ("p2", "B"), ("p3", "C")}
    p1 = merged[("p1", "A")]
    assert p1["post_text"] == "old text" and p1["items"] == ["beer"] and p1["created_at"] == T1.replace(tzinfo=None)
    assert p1["sentiment_score"] == -0.5 and p1["sentiment_label"] == "negative"
    assert merged[("p3", "C")]["post_text"] == "fresh"


def test_new_null_score_wins(spark):
    stored = spark.createDataFrame([mention("p1", "A", "t", 0.5, "positive")], schemas.MENTIONS)
    row = list(mention("p1", "A", "t", 0.5, "positive"))
    row[6] = None
    batch = spark.createDataFrame([tuple(row)], schemas.MENTIONS)
    assert S.merge_mentions(stored, batch).first()["sentiment_score"] is None


def test_load_twice_changes_nothing(spark, tmp_path):
    store = S.TableStore(spark, str(tmp_path / "store"))
    batch = spark.createDataFrame([mention("p1", "A", "t", 0.5, "positive"),
                                   mention("p2", "A", "u", -0.5, "negative", T2)], schemas.MENTIONS)
    report = spark.createDataFrame([(2, 2, 0, 0, 0, 2, 1, 0.9, 0.97)],
                                   "total long, valid long, invalid long, spam long, duplicates long, "
                                   "mentions long, unique_entities long, avg_confidence double, quality_score double")
    first = S.load_batch(store, batch, report, "run-1", T2).first()
    assert (first["mentions_loaded"], first["new_entities"]) == (2, 1)
    snapshot = {n: sorted(map(str, store.read(n).collect())) for n in ("mentions", "venues", "daily_sentiment")}
    S.load_batch(store, batch, report, "run-1", T2)
    again = {n: sorted(map(str, store.read(n).collect())) for n in ("mentions", "venues", "daily_sentiment")}
    assert snapshot == again
    assert store.read("quality_runs").count() == 1
    venue = store.read("venues").first()
    assert venue["mention_count"] == 2 and venue["first_mention"] == T1.replace(tzinfo=None)
    assert store.read("venues").where(F.col("entity") == "A").count() == 1

    # A later process opens the same folder, repeats the load and then adds to it.
    reopened = S.TableStore(spark, store.root)
    S.load_batch(reopened, batch, report, "run-1", T2)
    assert {n: sorted(map(str, reopened.read(n).collect())) for n in snapshot} == snapshot
    assert reopened.read("quality_runs").count() == reopened.read("snapshots").count() == 1
    S.load_batch(reopened, spark.createDataFrame([mention("p3", "B", "v", 0.1, "neutral")], schemas.MENTIONS),
                 report, "run-2", T2)
    assert S.TableStore(spark, store.root).read("mentions").count() == 3


def test_full_refresh_keeps_tables_on_empty_input(spark, tmp_path):
    store = S.TableStore(spark, str(tmp_path / "store"))
    basic = spark.createDataFrame([("A", "p1", "t", "x", T1, 0.5, ["beer"], "u")], schemas.BASIC_MENTIONS)
    out = S.load_full_refresh(store, basic)
    assert out.count() == 1
    before = store.current["mentions_basic"]
    assert S.load_full_refresh(store, basic.limit(0)).count() == 0
    assert store.current["mentions_basic"] == before


def test_merge_replaces_scores_and_keeps_texts(spark):
    stored = spark.createDataFrame([mention(f"p{i}", "A", f"old {i}", 0.1, "neutral") for i in range(30)],
                                   schemas.MENTIONS)
    batch = spark.createDataFrame([mention(f"p{i}", "A", f"new {i}", -0.9, "negative", T2) for i in range(20, 40)],
                                  schemas.MENTIONS)
    got = {r["post_id"]: (r["post_text"], r["sentiment_label"]) for r in S.merge_mentions(stored, batch).collect()}
    assert got == {f"p{i}": (f"old {i}" if i < 30 else f"new {i}", "neutral" if i < 20 else "negative") for i in range(40)}
