"""Thread-level operators: deduplication, comment nesting and flattening.

A crawl delivers each thread one to three times and replies both nested in
their thread and as a flat feed. These operators reduce that to one copy per
thread and one copy per comment, and turn both into analysed text rows.

Shuffle plan: threads are deduplicated by thread id; comments by comment id,
which spreads evenly even when one megathread holds a large share of all
replies; comments then meet their thread on the thread id, where adaptive
execution splits the hot thread's partition (skew join) instead of sending
it to one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import any_term_present

COMMENT_FIELDS = ["id", "body", "created_utc", "score"]


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds (double) to a UTC timestamp rounded to the microsecond.

    NULL, NaN and infinite values give NULL.
    """
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    bad = s.isNull() | F.isnan(s) | (F.abs(s) == float("inf"))
    micros = F.round(s * F.lit(1_000_000.0)).try_cast("long")
    return F.when(bad, F.lit(None).cast("timestamp")).otherwise(F.timestamp_micros(micros))


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def spread(texts: DataFrame, *keys: str) -> DataFrame:
    """The same rows, dealt out by text into as many tasks as a shuffle has partitions.

    Matching and scoring take far longer than moving a text. So it pays to part the comments
    of a hot thread, which a join with threads gathers in one task, and not to let adaptive
    execution merge partitions that are small in bytes only.
    """
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # By two columns: rows that lie by text_id already would stay in their merged partitions.
    return texts.repartition(partitions, *(keys or ("text_id", "is_comment")))


def dedupe_posts(posts: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """One copy per thread id (or per ``keys``): the latest fetched, then the
    one with more comments, then the higher score, then the greater body; the
    other columns settle what is left."""
    return latest_per_key(posts, list(keys), [
        F.col("fetched_at").desc_nulls_last(),
        F.coalesce(F.size("comments"), F.lit(0)).desc(),
        *[F.col(c).desc_nulls_last() for c in ("score", "selftext", "title", "created_utc", "url")],
    ])


def duplicate_count(posts: DataFrame) -> DataFrame:
    """One row: rows of the crawl minus distinct thread ids."""
    per_id = posts.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    return per_id.agg(
        (F.coalesce(F.sum("copies"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicates_dropped"))


def nested_comment_rows(threads: DataFrame) -> DataFrame:
    """The nested comments of each kept thread copy, one row each, tagged
    with the copy's fetch time. NULL elements are not comments and are
    skipped."""
    return (threads
            .select(F.col("id").alias("post_id"), "fetched_at", F.explode("comments").alias("c"))
            .where(F.col("c").isNotNull())
            .select("post_id", *[F.col(f"c.{f}").alias(f) for f in COMMENT_FIELDS], "fetched_at"))


def reply_rows(replies: DataFrame) -> DataFrame:
    return replies.select("post_id", *COMMENT_FIELDS, "fetched_at")


def latest_comments(threads: DataFrame, replies: DataFrame) -> DataFrame:
    """Nested comments of the kept thread copies plus the reply feed, one
    copy per comment id: the one fetched last. Shuffled by comment id, which
    spreads evenly however hot a thread is. A comment without an id cannot
    be told apart from others and is left out. Replies to threads that were
    not crawled are dropped first, so a newer copy of a comment that points at
    such a thread does not displace the one that is known.
    Columns: post_id, id, body, created_utc, score, fetched_at.
    """
    crawled = threads.select(F.col("id").alias("post_id")).distinct()
    answers = reply_rows(replies).join(crawled, "post_id", "left_semi")
    candidates = (nested_comment_rows(threads).unionByName(answers)
                  .where(F.col("id").isNotNull()))
    return latest_per_key(candidates, ["id"], [
        F.col("fetched_at").desc_nulls_last(), F.col("post_id"), F.col("body").desc_nulls_last(),
        F.col("created_utc").desc_nulls_last(), F.col("score").desc_nulls_last()])


def known_comments(threads: DataFrame, replies: DataFrame) -> DataFrame:
    """Every comment known for a kept thread: nested or from the reply feed,
    one copy per comment id (the one fetched last)."""
    thread_ids = threads.select(F.col("id").alias("post_id"))
    return latest_comments(threads, replies).join(thread_ids, "post_id", "left_semi")


def threads_sharing_comments(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Ids (column ``id``) of the threads with a comment that some copy shows under another thread."""
    under = posts.select(F.col("id").alias("post_id"), F.explode("comments.id").alias("id")).unionByName(replies.select("post_id", "id"))
    shared = under.groupBy("id").agg(F.min("post_id").alias("_least"), F.max("post_id").alias("_most")).where("_least < _most")
    return under.join(shared, "id", "left_semi").select(F.col("post_id").alias("id")).distinct()


def orphan_replies(threads: DataFrame, replies: DataFrame) -> DataFrame:
    """One row: replies whose thread id matches no crawled thread."""
    thread_ids = threads.select(F.col("id").alias("post_id")).distinct()
    return (replies.select("post_id").join(thread_ids, "post_id", "left_anti")
            .agg(F.count(F.lit(1)).cast("long").alias("orphan_replies")))


@dataclass
class NestedThreads:
    threads: DataFrame
    orphans: DataFrame


def nest_comments(threads: DataFrame, replies: DataFrame) -> NestedThreads:
    """Each kept thread with all its known comments as one ordered list.

    The list is ordered by creation time (NULL first), then id; a thread
    without comments gets []. The comments are aggregated per thread with a
    map-side partial aggregate, so a hot thread is combined before the
    shuffle; its list is still one value, as the output requires.
    """
    comments = known_comments(threads, replies)
    packed = comments.groupBy("post_id").agg(
        F.collect_list(F.struct("created_utc", "id", "body", "score")).alias("_c"))
    ordered = F.transform(F.array_sort(F.col("_c")),
                          lambda c: F.struct(*[c[f].alias(f) for f in COMMENT_FIELDS]))
    out = (threads.select(F.col("id").alias("post_id"))
           .join(packed, "post_id", "left")
           .select("post_id", F.coalesce(ordered, F.array().cast(
               "array<struct<id:string,body:string,created_utc:double,score:bigint>>")).alias("comments")))
    return NestedThreads(out, orphan_replies(threads, replies))


def thread_text(title: Column | str = "title", selftext: Column | str = "selftext") -> Column:
    t = F.col(title) if isinstance(title, str) else title
    b = F.col(selftext) if isinstance(selftext, str) else selftext
    return F.concat(F.coalesce(t, F.lit("")), F.lit(" "), F.coalesce(b, F.lit("")))


TEXT_COLUMNS = ["text_id", "thread_id", "is_comment", "title", "text", "created_at", "url"]


def thread_text_rows(threads: DataFrame, *extra: str) -> DataFrame:
    """Analysed text rows of threads: title + ' ' + body."""
    return threads.select(
        F.col("id").alias("text_id"),
        F.col("id").alias("thread_id"),
        F.lit(False).alias("is_comment"),
        F.col("title"),
        thread_text().alias("text"),
        epoch_to_timestamp("created_utc").alias("created_at"),
        F.col("url"),
        *extra,
    )


def comment_text_rows(comments: DataFrame, thread_info: DataFrame, *extra: str) -> DataFrame:
    """Analysed text rows of comments, titled after their thread.

    ``thread_info`` holds one row per thread: thread_id, title, url and any
    thread-level flags to carry along.
    """
    joined = comments.join(thread_info, comments["post_id"] == thread_info["thread_id"], "inner")
    return joined.select(
        F.col("id").alias("text_id"),
        F.col("thread_id"),
        F.lit(True).alias("is_comment"),
        F.concat(F.lit("Comment on: "), F.col("title")).alias("title"),
        F.col("body").alias("text"),
        epoch_to_timestamp(F.col("created_utc")).alias("created_at"),
        F.col("url"),
        *extra,
    )


def flatten_threads(threads: DataFrame, replies: DataFrame) -> DataFrame:
    """One analysed text row per kept thread and per known comment."""
    comments = latest_comments(threads, replies)
    info = threads.select(F.col("id").alias("thread_id"), "title", "url")
    return thread_text_rows(threads).unionByName(comment_text_rows(comments, info))


def known_texts(threads: DataFrame, replies: DataFrame) -> DataFrame:
    """text_id, is_comment and text of the rows of ``flatten_threads``.

    Nothing of its thread is asked of a comment, so no join gathers those of a hot thread.
    """
    comments = latest_comments(threads, replies).where(F.col("post_id").isNotNull())
    return (threads.select(F.col("id").alias("text_id"), F.lit(False).alias("is_comment"), thread_text().alias("text"))
            .unionByName(comments.select(F.col("id").alias("text_id"), F.lit(True).alias("is_comment"),
                                         F.col("body").alias("text"))))


def topic_filter(posts: DataFrame, topic_terms) -> DataFrame:
    """Threads whose lower-cased title + ' ' + body contains a topic term."""
    return posts.where(any_term_present(F.lower(thread_text()), topic_terms))


def sample_listings(posts: DataFrame, topic_terms, limit: int = 999,
                    listings: tuple[str, ...] = ("hot", "new", "top")) -> DataFrame:
    """The best-ranked ``limit // 3`` threads of each listing, topical ones
    only (tested after the cut), unioned with one row per thread id.

    A thread in several listings keeps the row of the first listing in
    ``listings`` order, then the lowest rank. This is a top-k per listing:
    the window keeps only the top rows, and Spark plans it as a per-partition
    top-k before the shuffle.
    """
    per_listing = limit // 3
    order = F.array_position(F.array(*[F.lit(x) for x in listings]), F.col("listing"))
    w = Window.partitionBy("listing").orderBy(
        F.col("listing_rank").asc_nulls_last(), F.col("id"), F.col("fetched_at").desc_nulls_last())
    top = (posts.where(F.col("listing").isin(list(listings)))
           .withColumn("_pos", F.row_number().over(w))
           .where(F.col("_pos") <= per_listing))
    topical = top.where(any_term_present(F.lower(thread_text()), topic_terms))
    return (latest_per_key(topical.withColumn("_order", order), ["id"],
                           [F.col("_order"), F.col("listing_rank").asc_nulls_last()])
            .select("id", "listing", "listing_rank"))
