"""The mention jobs on a hand-built crawl, and their laws."""

import datetime as dt

from pyspark.sql import functions as F

from venuescope import schemas
from venuescope.plans import mention_jobs as M
from venuescope.session import lazy

from .fixtures import FETCHED, epoch, no_replies, three_posts, vocabulary


def pairs(df):
    return sorted((r["post_id"], r["entity"]) for r in df.select("post_id", "entity").collect())


FIVE = [("k1", "Lantern & Eel"), ("k1c", "Lantern & Eel"), ("k2", "The Old Kiln"),
        ("k3", "Marrow Hall"), ("k3", "The Old Kiln")]


def test_basic_job_finds_five_mentions(spark):
    rows = M.extract_mentions(three_posts(spark), no_replies(spark), vocabulary(spark))
    assert pairs(rows) == FIVE
    by_id = {r["post_id"]: r for r in rows.collect()}
    assert by_id["k3"]["items"] == ["porter", "smoked porter"]
    assert by_id["k1"]["items"] == ["dumplings", "porter"]
    assert by_id["k1c"]["post_title"] == "Comment on: Quiz evening in the Lantern, a report"
    # every venue of one text shares its score and items
    shared = rows.groupBy("post_id").agg(F.countDistinct("sentiment", "items").alias("n"))
    assert all(r["n"] == 1 for r in shared.collect())


def test_validated_job_and_report(spark):
    batch = M.process_posts(three_posts(spark), no_replies(spark), vocabulary(spark))
    assert pairs(batch.mentions) == FIVE
    report = batch.report().first()
    assert (report["total"], report["valid"], report["invalid"], report["spam"]) == (3, 3, 0, 0)
    assert report["mentions"] == 5 and report["unique_entities"] == 3
    assert report["valid"] + report["invalid"] == report["total"]
    labels = {r["sentiment_label"] for r in batch.mentions.collect()}
    assert labels <= {"positive", "negative", "neutral"}
    for r in batch.mentions.collect():
        assert -1 <= r["sentiment_score"] <= 1 and 0 <= r["sentiment_confidence"] <= 1
        assert set(r["model_scores"]) == {"vader", "textblob"}


def test_comment_needs_its_own_venue(spark):
    posts = spark.createDataFrame([(
        "p1", "Nothing to see here at all", "Just a long walk on the pier today.", epoch(2023, 1, 1), 1,
        "https://x.example/p1", [("c1", "Marrow Hall is superb", epoch(2023, 1, 2), 1)], "new", 1, FETCHED)],
        schemas.POSTS)
    rows = M.extract_mentions(posts, no_replies(spark), vocabulary(spark))
    assert rows.count() == 0


def test_bad_input_is_counted_not_fatal(spark):
    posts = three_posts(spark).unionByName(spark.createDataFrame([
        ("bad1", None, "text", float("nan"), None, "https://x.example", None, "new", 9, FETCHED)],
        schemas.POSTS))
    batch = M.process_posts(posts, no_replies(spark), vocabulary(spark))
    report = batch.report().first()
    assert report["total"] == 4 and report["invalid"] == 1
    assert pairs(batch.mentions) == FIVE


def test_empty_crawl(spark):
    empty = spark.createDataFrame([], schemas.POSTS)
    batch = M.process_posts(empty, no_replies(spark), vocabulary(spark), cut=lazy)
    assert batch.mentions.count() == 0
    report = batch.report().first()
    assert report["total"] == 0 and report["quality_score"] == 0.0


def test_replies_join_their_thread(spark):
    replies = spark.createDataFrame([
        ("r1", "k2", "The kiln was warmer later", epoch(2024, 2, 4, 20), 1, FETCHED - dt.timedelta(hours=1)),
        ("r1", "k2", "The kiln was warm", epoch(2024, 2, 4, 20), 1, FETCHED - dt.timedelta(days=1)),
        # The newest copy of r1 points at a thread that was never crawled.
        ("r1", "nothread", "The kiln", epoch(2024, 2, 4, 20), 1, FETCHED),
        ("r2", "nothread", "The kiln", epoch(2024, 2, 4, 20), 1, FETCHED)], schemas.REPLIES)
    rows = M.extract_mentions(three_posts(spark), replies, vocabulary(spark))
    got = {r["post_id"]: r["post_text"] for r in rows.collect()}
    assert got["r1"] == "The kiln was warmer later"
    assert "r2" not in got
