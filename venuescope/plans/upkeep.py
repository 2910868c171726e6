"""Upkeep of the stored tables: building them from the crawl's history, removing
what the forum deleted, and scoring stored mentions anew.

Each job rewrites only the buckets of the mention table that hold changed rows.
Venue statistics and the daily rollup then follow from the sums of all buckets, on
every date. Everything that a step writes becomes current with one record, so
a job that stops half-way has changed nothing, and a new process goes on from there.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..config import Vocabulary
from ..functions.sentiment import tokens
from ..functions.text import normalize, strip_ws
from ..operators import scoring, threads as T
from ..session import checkpointed
from . import store as S
from .mention_jobs import fetched_before, process_posts, ts_literal

LOADS = "quarter date, batch_mentions bigint, new_mentions bigint, relabelled bigint, stored_mentions bigint"
PURGED = "post_id string, entity string, is_comment boolean, created_at timestamp, sentiment_label string, deleted_at timestamp"
#: What the forum shows in place of a deleted text.
DELETED = ("[deleted]", "[removed]")
KEY = S.MENTION_KEY


def with_statistics(store: S.TableStore, changes: dict[str, S.Parts]) -> dict[str, S.Parts]:
    """The changes and, to go with them, venues and rollup of all mentions. A
    venue without mentions keeps its row, with zero counts."""
    sums = store.read("mention_sums", S.SUMS, staged=changes.get("mention_sums"))
    venues = store.read("venues", S.VENUES).select("entity").join(S.venue_stats(sums), "entity", "full_outer")
    names = [c.split(" ")[0] for c in S.VENUES.split(", ")]
    venues = venues.fillna(0, [c for c in names if c.endswith("_count")]).select(names)
    return changes | {"venues": store.stage("venues", venues), "daily_sentiment": store.stage("daily_sentiment", S.daily_rollup(sums))}


def load_mentions(store: S.TableStore, batch: DataFrame) -> None:
    """Merge a batch of mentions; venues and rollup then describe all stored ones."""
    store.record(with_statistics(store, S.stage_merge(store, batch)))


# ---------------------------------------------------------------------------
# History


def crawl_quarters(posts: DataFrame, replies: DataFrame) -> list[dt.date]:
    """First days of the quarters in which anything was fetched, in order."""
    fetched = posts.select("fetched_at").unionByName(replies.select("fetched_at")).where("fetched_at is not null")
    return sorted(r[0] for r in fetched.select(F.trunc("fetched_at", "quarter")).distinct().collect())


def load_quarter(store: S.TableStore, quarter: dt.date, posts: DataFrame, replies: DataFrame, vocab: Vocabulary,
                 sharing: DataFrame | None = None) -> None:
    """Load the threads that the crawl saw in a quarter, with all it knew by its end.

    Of the history before, it takes these threads and those ``sharing`` comments with others
    (found anew if not given), since the newest copy decides which thread such a comment is in.
    A quarter loaded before is merged again, which changes nothing where it is
    the latest one; the figures of its first load stay.
    """
    start = dt.datetime(quarter.year, quarter.month, 1, tzinfo=dt.timezone.utc)
    end = (start + dt.timedelta(days=93)).replace(day=1)
    posts, replies = fetched_before(posts, end), fetched_before(replies, end)
    seen = posts.select("id", "fetched_at").unionByName(replies.select(F.col("post_id").alias("id"), "fetched_at"))
    seen = seen.where(F.col("fetched_at") >= ts_literal(start)).select("id").distinct()
    needed = checkpointed(seen.union(T.threads_sharing_comments(posts, replies) if sharing is None else sharing).distinct())
    posts, replies = posts.join(needed, "id", "left_semi"), replies.join(needed.toDF("post_id"), "post_id", "left_semi")
    batch = process_posts(posts, replies, vocab, end, only=seen).mentions
    batch = store.read("batches", schemas.MENTIONS, staged=store.stage("batches", batch))

    changes = S.stage_merge(store, batch)
    before = store.read("mentions", schemas.MENTIONS, changes["mentions"]).select(
        *KEY, F.col("sentiment_label").alias("_label"), F.lit(True).alias("_stored"))
    row = batch.select(*KEY, "sentiment_label").join(before, KEY, "left").agg(
        F.lit(quarter).alias("quarter"), F.count("*").alias("batch_mentions"), F.count_if(F.col("_stored").isNull()).alias("new_mentions"),
        F.count_if(F.col("_stored") & ~F.col("_label").eqNullSafe(F.col("sentiment_label"))).alias("relabelled"))
    stored = store.read("mention_sums", S.SUMS, staged=changes["mention_sums"]).agg(F.coalesce(F.sum("mentions"), F.lit(0))).first()[0]
    loads = store.read("loads", LOADS)
    first = loads.where(F.col("quarter") == F.lit(quarter))
    added = row.withColumn("stored_mentions", F.lit(stored)).join(first.select("quarter"), "quarter", "left_anti")
    changes["loads"] = store.stage("loads", loads.unionByName(added).coalesce(1))
    store.record(with_statistics(store, changes))


def backfill(spark: SparkSession, root: str, posts: DataFrame, replies: DataFrame, vocab: Vocabulary,
             most: int | None = None) -> DataFrame:
    """Load every quarter that the store under ``root`` lacks (``most`` of them), each
    with a store opened anew; returns one row per load."""
    done = {r["quarter"] for r in S.TableStore(spark, root).read("loads", LOADS).collect()}
    missing = [q for q in crawl_quarters(posts, replies) if q not in done][:most]
    sharing = checkpointed(T.threads_sharing_comments(posts, replies)) if missing else None
    for quarter in missing:
        load_quarter(S.TableStore(spark, root), quarter, posts, replies, vocab, sharing)
    return S.TableStore(spark, root).read("loads", LOADS)


# ---------------------------------------------------------------------------
# Deletion


def deleted_texts(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Threads and comments whose latest copy shows that they were deleted, and when that copy was fetched."""
    threads = T.dedupe_posts(posts)
    comments = T.known_comments(threads, replies)
    return (threads.select(F.col("id").alias("post_id"), F.lit(False).alias("is_comment"), F.col("selftext").alias("text"), "fetched_at")
            .unionByName(comments.select(F.col("id").alias("post_id"), F.lit(True).alias("is_comment"), F.col("body").alias("text"), "fetched_at"))
            .where(strip_ws(F.lower("text")).isin(*DELETED))
            .select("post_id", "is_comment", F.col("fetched_at").alias("deleted_at")))


def purge_deleted(store: S.TableStore, posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Remove the stored mentions of deleted texts; returns them."""
    gone = deleted_texts(posts, replies)
    gone = store.read("deleted_texts", gone.schema, staged=store.stage("deleted_texts", gone))
    removed = (store.read("mentions", schemas.MENTIONS, S.touched_buckets(store, gone)).join(gone, ["post_id", "is_comment"])
               .select(*[c.split(" ")[0] for c in PURGED.split(", ")]))
    removed = store.read("purged", PURGED, staged=store.stage("purged", removed))
    touched = S.touched_buckets(store, removed)
    if touched:
        kept = store.read("mentions", schemas.MENTIONS, touched).join(removed.select(KEY), KEY, "left_anti")
        store.record(with_statistics(store, S.stage_mentions(store, kept, touched)))
    return removed


# ---------------------------------------------------------------------------
# Revised lexicon


def revise(vocab: Vocabulary, changed: Mapping[str, float], removed: Collection[str] = ()) -> Vocabulary:
    """The vocabulary with terms of its lexicon added, changed or removed."""
    lexicon = {t: v for t, v in vocab.lexicon if t not in removed} | dict(changed)
    return dataclasses.replace(vocab, lexicon=tuple(sorted(lexicon.items())))


def rescore_mentions(store: S.TableStore, vocab: Vocabulary, changed: Mapping[str, float],
                     removed: Collection[str] = ()) -> DataFrame:
    """Score the stored mentions under a revised lexicon. Returns those whose text has
    a revised term, with their scores before and after; no others can change."""
    terms = sorted({*changed, *removed})
    mentions = store.read("mentions", schemas.MENTIONS)
    norm = mentions.withColumn("norm", normalize("post_text"))
    held = norm.where(F.arrays_overlap(tokens(F.col("norm")), F.array(*map(F.lit, terms)).cast("array<string>")))
    others = [c for c in schemas.MENTION_COLUMNS if c not in S.SCORE_COLUMNS]
    texts = held.select(*others, F.col("sentiment_score").alias("old_score"), F.col("sentiment_label").alias("old_label"),
                        F.col("post_text").alias("text"), "norm")
    scored = scoring.score_texts(texts, revise(vocab, changed, removed)).select(*schemas.MENTION_COLUMNS, "old_score", "old_label")
    scored = store.read("rescored", scored.schema, staged=store.stage("rescored", scored))
    touched = S.touched_buckets(store, scored)
    if touched:
        merged = S.merge_mentions(store.read("mentions", schemas.MENTIONS, touched), scored)
        store.record(with_statistics(store, S.stage_mentions(store, merged, touched)))
    return scored.select("post_id", "entity", "old_score", F.col("sentiment_score").alias("new_score"),
                         "old_label", F.col("sentiment_label").alias("new_label"))
