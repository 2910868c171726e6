"""Texts are matched and scored in even tasks, however hot their thread is."""

import datetime as dt

from pyspark.sql import functions as F

from tests.fixtures import FETCHED, epoch, vocabulary
from venuescope import schemas
from venuescope.operators import threads as T
from venuescope.plans import mention_jobs as M
from venuescope.session import lazy


def hot_crawl(spark):
    """A made-up thread with 800 replies, one without an id, and one with none."""
    when = epoch(2024, 2, 3, 20)
    nested = [("n1", "Snug corner at the kiln", when, 1)]
    posts = spark.createDataFrame([
        ("hot", "Supper near the kiln", "Superb porter and a snug corner.", when, 3, "https://forum.example.net/t/hot", nested, "new", 1, FETCHED),
        (None, "No id", "The lantern.", when, 3, None, [("n2", "Lost comment", when, 1)], "new", 2, FETCHED),
        ("calm", "Quiet", None, when, 3, None, None, "new", 3, FETCHED)], schemas.POSTS)
    replies = spark.createDataFrame(
        [(f"r{i}", "hot", f"Superb pie at the kiln, evening {i}", when + i, 1, FETCHED + dt.timedelta(days=1)) for i in range(800)]
        + [("r-away", "unknown", "A reply to a thread that was not crawled", when, 1, FETCHED)],
        "id string, post_id string, body string, created_utc double, score long, fetched_at timestamp")
    return posts, replies.select(*schemas.REPLIES.fieldNames())


def test_comments_of_a_hot_thread_are_matched_in_many_tasks(spark):
    posts, replies = hot_crawl(spark)
    rows = M.gated_texts(posts, replies, vocabulary(spark), lazy).where("is_comment")
    placed = rows.withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()
    assert sum(r["count"] for r in placed) == 801
    assert max(r["count"] for r in placed) < 801 / 3


def test_known_texts_are_those_of_the_flattened_threads(spark):
    posts, replies = hot_crawl(spark)
    threads = T.dedupe_posts(posts)
    got = T.known_texts(threads, replies)
    want = T.flatten_threads(threads, replies).select(*got.columns)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    assert got.count() == 3 + 801
