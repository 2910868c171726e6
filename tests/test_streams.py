"""Stream jobs equal their batch definitions and survive restarts."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from venuescope import schemas
from venuescope.plans import mention_jobs as M
from venuescope.plans import store as S
from venuescope.streaming.mentions import (VERSION_ROWS, FileStream, MentionStream, StreamStore, daily_on_time,
                                           dedupe_replies_stream)

from .fixtures import FETCHED, epoch, three_posts, vocabulary

UTC = dt.timezone.utc


def write(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def table(df):
    return sorted(map(str, df.collect()))


def test_first_files_need_no_search_for_what_is_stored(spark, tmp_path, monkeypatch):
    vocab = vocabulary(spark)
    posts = three_posts(spark)
    reply = spark.createDataFrame([("r9", "k1", "Marrow Hall was superb", epoch(2024, 2, 7), 1, FETCHED + dt.timedelta(days=3)),
                                   ("r8", "gone", "Marrow Hall was snug", epoch(2024, 2, 7), 1, FETCHED)], schemas.REPLIES)
    write(posts, str(tmp_path), "posts")
    write(reply, str(tmp_path), "replies")
    searched = []
    touched = S.touched_buckets
    monkeypatch.setattr(S, "touched_buckets", lambda *args: searched.append(args) or touched(*args))
    stream = MentionStream(spark, FileStream(f"{tmp_path}/post[s]"), FileStream(f"{tmp_path}/replie[s]"), str(tmp_path / "state"), vocab)
    stream.run()
    want = M.fold_versions(M.process_versions(posts, reply, vocab))
    assert not searched and table(stream.mentions().select(want.columns)) == table(want)


def test_mention_stream_equals_batch_and_restarts(spark, tmp_path):
    vocab = vocabulary(spark)
    posts = three_posts(spark)
    later = posts.where(F.col("id") == "k2").withColumn(
        "fetched_at", F.lit(FETCHED + dt.timedelta(days=2)).cast("timestamp")).withColumn(
        "selftext", F.lit("A superb room and a generous pie this time."))
    inbox, replies_dir = tmp_path / "inbox", tmp_path / "replies"
    write(spark.createDataFrame([], schemas.REPLIES), str(replies_dir), "part")
    write(posts, str(inbox), "posts-1")
    state = str(tmp_path / "state")

    def run():
        stream = MentionStream(spark, FileStream(f"{inbox}/*"), FileStream(f"{replies_dir}/*"),
                               state, vocab)
        stream.run()
        return stream

    run()
    write(later, str(inbox), "posts-2")
    # A made-up reply that arrives after every thread copy.
    reply = spark.createDataFrame([("r9", "k1", "Marrow Hall next door was superb", epoch(2024, 2, 7), 1,
                                    FETCHED + dt.timedelta(days=3))], schemas.REPLIES)
    write(reply, str(replies_dir), "part-2")
    stream = run()
    first = table(stream.mentions())
    again = run()
    assert table(again.mentions()) == first

    all_replies = spark.read.parquet(str(replies_dir / "part")).unionByName(reply)
    batch = M.fold_versions(M.process_versions(posts.unionByName(later), all_replies, vocab))
    assert table(stream.mentions()) == table(batch.select(*schemas.MENTION_COLUMNS))
    k2 = stream.mentions().where(F.col("post_id") == "k2").first()
    assert k2["post_text"].startswith("Supper near")
    assert k2["sentiment_label"] == "positive"
    stats = {r["entity"]: r["mention_count"] for r in stream.entity_stats().collect()}
    assert stats == {"The Old Kiln": 2, "Lantern & Eel": 2, "Marrow Hall": 2}
    assert stream.mentions().where(F.col("post_id") == "r9").count() == 1
    assert stream.daily().agg(F.sum("mention_count")).first()[0] == 6


def test_file_order_does_not_matter(spark, tmp_path):
    """Thread copies and replies that arrive in any order, one file at a time,
    give the table of their fetch order; an old copy never wins."""
    vocab = vocabulary(spark)
    day = dt.timedelta(days=1)
    posts = three_posts(spark).where(F.col("id") == "k1")
    newer = posts.withColumn("fetched_at", F.lit(FETCHED + 4 * day).cast("timestamp")).withColumn(
        "selftext", F.lit("Gloomy taproom, sour porter, dreadful pie and dumplings."))
    # Made-up replies: one older than the thread's first copy, one between its copies, one edited later.
    replies = [("r1", "k1", "Marrow Hall was dreadful", epoch(2024, 2, 4), 1, FETCHED - day),
               ("r2", "k1", "The kiln is superb", epoch(2024, 2, 7), 1, FETCHED + 2 * day),
               ("r2", "k1", "The kiln is dreadful", epoch(2024, 2, 7), 1, FETCHED + 6 * day)]
    pieces = {"old": posts, "new": newer} | {
        str(i): spark.createDataFrame([r], schemas.REPLIES) for i, r in enumerate(replies)}
    want = table(M.fold_versions(M.process_versions(
        posts.unionByName(newer), spark.createDataFrame(replies, schemas.REPLIES), vocab)))
    for n, order in enumerate((["0", "old", "1", "new", "2"], ["2", "new", "1", "old", "0"])):
        root = tmp_path / f"order-{n}"
        for kind, schema in (("posts", schemas.POSTS), ("replies", schemas.REPLIES)):
            write(spark.createDataFrame([], schema), str(root / kind), "none")
        for name in order:
            write(pieces[name], str(root / ("posts" if name in ("old", "new") else "replies")), name)
            stream = MentionStream(spark, FileStream(f"{root}/posts/*"), FileStream(f"{root}/replies/*"),
                                   str(root / "state"), vocab)
            stream.run()
        assert table(stream.mentions()) == want
        got = {r["post_id"]: (r["post_text"], r["sentiment_label"]) for r in stream.mentions().collect()}
        assert got["k1"][1] == "negative" and "Superb dumplings" in got["k1"][0]
        assert got["r2"] == ("The kiln is superb", "negative") and "r1" in got


def test_unreadable_manifest_is_an_error(spark, tmp_path):
    store = StreamStore(spark, str(tmp_path))
    assert not store.applied(1)
    store.record({"epochs": {1: None}})
    assert StreamStore(spark, str(tmp_path)).applied(1)
    for f in (tmp_path / "versions").glob("*.parquet"):
        f.write_bytes(b"deliberately damaged for this test")
    with pytest.raises(Exception):
        StreamStore(spark, str(tmp_path))


def test_a_small_batch_leaves_other_buckets_alone(spark, tmp_path):
    """One late reply to one of many made-up threads."""
    vocab = vocabulary(spark)
    posts = three_posts(spark).where("id = 'k3'").withColumn("id", F.explode(F.array(*[F.lit(f"m{i}") for i in range(60)])))
    write(posts, str(tmp_path / "posts"), "1")
    write(spark.createDataFrame([], schemas.REPLIES), str(tmp_path / "replies"), "0")

    def run():
        stream = MentionStream(spark, FileStream(f"{tmp_path}/posts/*"), FileStream(f"{tmp_path}/replies/*"), str(tmp_path / "state"), vocab)
        stream.run()
        return stream

    before = run().tables.parts
    reply = [("r1", "m7", "The kiln is superb", epoch(2024, 2, 7), 1, FETCHED + dt.timedelta(days=3))]
    write(spark.createDataFrame(reply, schemas.REPLIES), str(tmp_path / "replies"), "1")
    stream = run()
    for table_name in ("version_rows", "mentions", "mention_sums"):
        after = stream.tables.parts[table_name]
        assert sum(after[b] != before[table_name].get(b) for b in after) == 1
    assert stream.mentions().count() == 121
    stats = {r["entity"]: r["mention_count"] for r in stream.entity_stats().collect()}
    assert stats == {"The Old Kiln": 61, "Marrow Hall": 60}


def test_late_mentions_are_ignored(spark):
    """Made-up version rows: day of fetching, text, day of creation; a mention is late if it
    is over seven days older than the newest one fetched before."""
    base = dt.datetime(2025, 3, 1, tzinfo=UTC)
    cases = [(10, "a", 9.0, 0.5), (10, "b", 1.0, 0.1),  # fetched together: neither is late
             (11, "c", 2.0, 0.3),  # exactly seven days before a: counts
             (12, "d", 1.9, 0.9),  # late
             (13, "b", 1.0, 0.7),  # b counted already, with its first version
             (14, "e", 20.0, 0.2), (15, "f", 12.9, 0.4), (15, "g", None, 0.6), (16, "d", 13.5, 0.8)]
    rows = [(1, "Marrow Hall", text, "t", "x", None if made is None else base + dt.timedelta(days=made), score, 1.0, "neutral",
             None, None, [], "", False, base, base + dt.timedelta(days=fetched), "k") for fetched, text, made, score in cases]
    out = daily_on_time(spark.createDataFrame(rows, VERSION_ROWS)).collect()
    assert {(r["date"].isoformat(), r["mention_count"], round(r["avg_sentiment"], 6)) for r in out} == {
        ("2025-03-10", 1, 0.5), ("2025-03-02", 1, 0.1), ("2025-03-03", 1, 0.3), ("2025-03-21", 1, 0.2), ("2025-03-14", 1, 0.8)}


def test_reply_files_may_come_in_any_order(spark, tmp_path):
    base = dt.datetime(2025, 3, 1, tzinfo=UTC)
    files = {"a": [("r1", "p", "a", 1.0, 1, base), ("r1", "p", "d", 1.0, 1, base + dt.timedelta(days=30))],
             "b": [("r2", "p", "late", 1.0, 1, base + dt.timedelta(days=1)), ("r1", "p", "b", 1.0, 1, base + dt.timedelta(days=25))],
             "c": [("r1", "p", "c", 1.0, 1, base + dt.timedelta(days=8)), ("r1", "p", "a", 1.0, 1, base)]}
    for order in ("abc", "cba", "bca"):
        inbox = tmp_path / order
        for name in order:
            write(spark.createDataFrame(files[name], schemas.REPLIES), str(inbox), name)
            kept = dedupe_replies_stream(spark, FileStream(f"{inbox}/*"), str(tmp_path / f"state-{order}"))
        # The copy of day 30 falls within seven days of that of day 25.
        assert sorted((r["id"], r["body"]) for r in kept.collect()) == [("r1", "a"), ("r1", "b"), ("r1", "c"), ("r2", "late")]


def test_reply_dedupe_stream_matches_rule(spark, tmp_path):
    base = dt.datetime(2025, 3, 1, tzinfo=UTC)
    rows = [("r1", "p", "a", 1.0, 1, base), ("r1", "p", "a", 1.0, 1, base),
            ("r1", "p", "b", 1.0, 1, base + dt.timedelta(days=7)),
            ("r1", "p", "c", 1.0, 1, base + dt.timedelta(days=7, seconds=1)),
            ("r2", "p", "x", 1.0, 1, base + dt.timedelta(days=1)),
            ("r2", "p", "y", 1.0, 1, base + dt.timedelta(days=30))]
    inbox = tmp_path / "replies"
    write(spark.createDataFrame(rows, schemas.REPLIES), str(inbox), "part-1")
    kept = dedupe_replies_stream(spark, FileStream(f"{inbox}/*"), str(tmp_path / "state"))
    got = sorted((r["id"], r["body"]) for r in kept.collect())
    assert got == [("r1", "a"), ("r1", "c"), ("r2", "x"), ("r2", "y")]


def reply_rule(pdf: pd.DataFrame) -> set:
    """The de-duplication rule walked row by row."""
    kept, last = set(), {}
    for r in pdf.sort_values(["fetched_at", "post_id", "body"], kind="mergesort").itertuples():
        t = r.fetched_at
        if r.id not in last or t - last[r.id] > pd.Timedelta(days=7):
            kept.add((r.id, t))
            last[r.id] = t
    return kept


def test_reply_dedupe_on_crawl(spark, tmp_path, small_dir):
    src = spark.read.parquet(os.path.join(small_dir, "replies.parquet"))
    inbox = tmp_path / "replies"
    write(src, str(inbox), "part-1")
    kept = dedupe_replies_stream(spark, FileStream(f"{inbox}/*"), str(tmp_path / "state"))
    got = {(r["id"], pd.Timestamp(r["fetched_at"])) for r in kept.collect()}
    assert got == reply_rule(src.toPandas())


def test_crawl_streams_read_one_file_and_folders(spark, tmp_path):
    from venuescope.streaming.mentions import crawl_streams
    rows = spark.createDataFrame([(f"r{i}", "p", "a", 1.0, 1, dt.datetime(2025, 3, 1, tzinfo=UTC)) for i in range(20)],
                                 schemas.REPLIES)
    rows.repartition(4).write.parquet(str(tmp_path / "parts" / "replies.parquet"))
    (tmp_path / "single").mkdir()
    rows.toPandas().to_parquet(tmp_path / "single" / "replies.parquet", coerce_timestamps="us")
    for layout in ("parts", "single"):
        _, replies = crawl_streams(str(tmp_path / layout))
        kept = dedupe_replies_stream(spark, replies, str(tmp_path / f"state-{layout}"))
        assert kept.count() == 20
