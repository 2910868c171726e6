"""Upkeep of the stored tables against full recomputation, on made-up threads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from venuescope import schemas
from venuescope.functions.text import normalize
from venuescope.operators import analytics as A
from venuescope.operators import scoring
from venuescope.plans import store as S
from venuescope.plans import upkeep
from venuescope.plans.mention_jobs import fetched_before, process_posts

from .fixtures import epoch, three_posts, vocabulary
from .test_store import T2, mention

UTC = dt.timezone.utc


def rows(df, *columns):
    """Rows with rounded numbers, in order."""
    df = df.select(*(columns or df.columns))
    return sorted(str([round(v, 9) if isinstance(v, float) else v for v in r]) for r in df.collect())


def check_statistics(store):
    """Venues with mentions and the rollup equal their definition over the mention table."""
    mentions = store.read("mentions", schemas.MENTIONS)
    stats = A.entity_stats(mentions)
    assert rows(store.read("venues").where("mention_count > 0"), *stats.columns) == rows(stats)
    daily = A.daily_sentiment(mentions)
    assert rows(store.read("daily_sentiment", S.DAILY), *daily.columns) == rows(daily)


def test_a_load_rewrites_only_buckets_of_its_texts(spark, tmp_path):
    store = S.TableStore(spark, str(tmp_path / "store"), buckets=16)
    batch = spark.createDataFrame([mention(f"p{i}", "AB"[i % 2], "t", i / 100, "neutral") for i in range(200)], schemas.MENTIONS)
    upkeep.load_mentions(store, batch)
    before = dict(store.parts["mentions"])
    assert len(before) == 16
    small = spark.createDataFrame([mention("p7", "A", "new", 0.9, "positive", T2), mention("p7", "B", "u", 0.8, "positive", T2)], schemas.MENTIONS)
    upkeep.load_mentions(store, small)
    changed = {b for b, path in store.parts["mentions"].items() if path != before[b]}
    written = {f.parent.name for f in (tmp_path / "store" / "mentions").glob("part=*/bucket=*/*.parquet")
               if not any(str(p) in str(f) for p in before.values())}
    assert changed == set(S.touched_buckets(store, small)) and written == {f"bucket={b}" for b in changed} and len(changed) == 1
    assert store.read("mentions").count() == 201
    check_statistics(store)
    reopened = S.TableStore(spark, store.root)
    assert reopened.buckets == 16 and rows(reopened.read("mentions")) == rows(store.read("mentions"))


@pytest.fixture()
def crawl(spark):
    """Three threads seen in three quarters, with replies; k1 changes its tone later."""
    day = lambda *a: dt.datetime(*a, tzinfo=UTC)
    posts = three_posts(spark)
    later = posts.where("id = 'k1'").withColumns({"fetched_at": F.lit(day(2024, 4, 9)).cast("timestamp"),
                                                  "selftext": F.lit("Gloomy taproom, sour porter, dreadful pie and dumplings.")})
    last = posts.where("id = 'k3'").withColumns({"fetched_at": F.lit(day(2025, 1, 2)).cast("timestamp"), "selftext": F.lit(" [Removed] ")})
    replies = spark.createDataFrame([
        ("r1", "k2", "Marrow Hall was dreadful", epoch(2024, 2, 5), 1, day(2024, 2, 7)),
        ("r1", "k2", "[deleted] ", epoch(2024, 2, 5), 1, day(2025, 1, 3)),
        ("r2", "k1", "The kiln is superb", epoch(2024, 2, 7), 1, day(2024, 4, 30)),
        ("r3", "k1", "The kiln is snug", epoch(2024, 2, 7), 1, day(2025, 1, 5)),
        ("r5", "k2", "Lantern was snug", epoch(2024, 2, 7), 1, day(2024, 12, 31)),
        ("r4", "gone", "The kiln is snug", epoch(2024, 2, 7), 1, day(2025, 7, 5))], schemas.REPLIES)
    return posts.unionByName(later).unionByName(last), replies


def test_backfill_goes_on_in_a_new_process(spark, tmp_path, crawl):
    vocab = vocabulary(spark)
    whole = upkeep.backfill(spark, str(tmp_path / "whole"), *crawl, vocab)
    loads = {str(r["quarter"]): tuple(r)[1:] for r in whole.collect()}
    # In turn: k1, its comment, k2, r1 and k3 (two venues); then k1 relabelled and r2; then r5,
    # with k2 and r1; then r3, while k3 loses its text and is neutral for both venues (a title still names them), and r1 is deleted.
    assert loads == {"2024-01-01": (6, 6, 0, 6), "2024-04-01": (3, 1, 1, 7), "2024-10-01": (3, 1, 0, 8),
                     "2025-01-01": (8, 1, 2, 9), "2025-07-01": (0, 0, 0, 9)}
    store = S.TableStore(spark, str(tmp_path / "whole"))
    check_statistics(store)

    root = str(tmp_path / "parts")
    assert upkeep.backfill(spark, root, *crawl, vocab, most=1).count() == 1
    upkeep.backfill(spark, root, *crawl, vocab, most=1)
    parts = upkeep.backfill(spark, root, *crawl, vocab)
    tables = ("mentions", "venues", "daily_sentiment", "loads")
    assert rows(parts) == rows(whole)
    assert all(rows(S.TableStore(spark, root).read(t)) == rows(store.read(t)) for t in tables)

    before = {t: rows(store.read(t)) for t in tables}
    upkeep.load_quarter(store, dt.date(2025, 7, 1), *crawl, vocab)
    assert {t: rows(store.read(t)) for t in tables} == before


def test_a_quarter_takes_its_threads_and_those_sharing_comments(spark, tmp_path, crawl, monkeypatch):
    """Only k1 is seen in the second quarter. A comment (made up) stood in k1 before a newer copy put it in k2."""
    day = lambda *a: dt.datetime(*a, tzinfo=UTC)
    moved = spark.createDataFrame([("m1", "k1", "The kiln is superb", epoch(2024, 2, 7), 1, day(2024, 2, 8)),
                                   ("m1", "k2", "The kiln is superb", epoch(2024, 2, 7), 1, day(2024, 3, 1))], schemas.REPLIES)
    posts, replies = crawl[0], crawl[1].unionByName(moved)
    vocab, taken = vocabulary(spark), []

    def process(some, *rest, **options):
        taken.append(sorted({r["id"] for r in some.select("id").collect()}))
        return process_posts(some, *rest, **options)

    monkeypatch.setattr(upkeep, "process_posts", process)
    store = S.TableStore(spark, str(tmp_path / "store"))
    upkeep.load_quarter(store, dt.date(2024, 4, 1), posts, replies, vocab)
    end = day(2024, 7, 1)
    whole = process_posts(fetched_before(posts, end), fetched_before(replies, end), vocab, end,
                          only=spark.createDataFrame([("k1",)], "id string")).mentions
    assert taken == [["k1", "k2"]]
    assert rows(store.read("mentions")) == rows(whole) and store.read("mentions").where("post_id = 'm1'").isEmpty()


def test_deleted_texts_leave_tables_and_statistics(spark, tmp_path, crawl):
    vocab = vocabulary(spark)
    store = S.TableStore(spark, str(tmp_path / "store"))
    first = three_posts(spark), crawl[1].where("fetched_at < '2024-03-01'")
    upkeep.load_mentions(store, upkeep.process_posts(*first, vocab).mentions)
    before = store.read("mentions").count()
    removed = upkeep.purge_deleted(store, *crawl)
    got = {(r["post_id"], r["entity"], r["is_comment"], str(r["deleted_at"])) for r in removed.collect()}
    assert got == {("r1", "Marrow Hall", True, "2025-01-03 00:00:00"), ("k3", "Marrow Hall", False, "2025-01-02 00:00:00"),
                   ("k3", "The Old Kiln", False, "2025-01-02 00:00:00")}
    assert store.read("mentions").count() == before - 3
    check_statistics(store)
    empty = store.read("venues").where("entity = 'Marrow Hall'").first()
    assert (empty["mention_count"], empty["positive_count"], empty["avg_sentiment"], empty["last_mention"]) == (0, 0, None, None)
    tables = {t: rows(store.read(t)) for t in ("mentions", "venues", "daily_sentiment")}
    assert upkeep.purge_deleted(store, *crawl).count() == 0
    assert {t: rows(store.read(t)) for t in tables} == tables


def test_a_revised_lexicon_changes_only_scores(spark, tmp_path, crawl):
    vocab = vocabulary(spark)
    store = S.TableStore(spark, str(tmp_path / "store"))
    upkeep.load_mentions(store, upkeep.process_posts(*crawl, vocab).mentions)
    before = {tuple(r)[1:3]: r for r in store.read("mentions").collect()}
    revision = {"kiln": -3.5}, ("gloomy",)
    changed = upkeep.rescore_mentions(store, vocab, *revision).collect()
    texts = store.read("mentions").select("post_id", "entity", F.col("post_text").alias("text")).withColumn("norm", normalize("text"))
    want = {(r["entity"], r["post_id"]): r["sentiment_score"] for r in scoring.score_texts(texts, upkeep.revise(vocab, *revision)).collect()}
    after = {tuple(r)[1:3]: r for r in store.read("mentions").collect()}
    assert {k: r["sentiment_score"] for k, r in after.items()} == want
    assert {(r["entity"], r["post_id"]) for r in changed} == {k for k, r in before.items() if {"kiln", "gloomy"} & set(
        "".join(c if c.isalnum() else " " for c in r["post_text"].lower()).split())}
    assert all((r["old_score"], r["new_score"]) == (before[r["entity"], r["post_id"]]["sentiment_score"], want[r["entity"], r["post_id"]]) for r in changed)
    others = [c for c in schemas.MENTION_COLUMNS if c not in S.SCORE_COLUMNS]
    assert all(before[k][c] == after[k][c] for k in before for c in others)
    check_statistics(store)
    again = upkeep.rescore_mentions(store, vocab, *revision).collect()
    assert len(again) == len(changed) and all(r["old_score"] == r["new_score"] for r in again)
    assert upkeep.rescore_mentions(store, vocab, {}).count() == 0
