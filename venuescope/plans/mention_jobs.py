"""The two mention jobs: basic extraction and the validated, scored job.

Both follow the same plan:

1. one copy per thread (shuffle by thread id);
2. thread texts are normalised, matched and checked in place;
3. one copy per comment (shuffle by comment id);
4. comments meet their thread's title, url and flags (shuffle by thread id;
   adaptive execution splits a hot thread);
5. comments are dealt out by their own ids again, and every text is tagged and
   scored once, then fanned out to its venues.

Thread-level flags travel with the thread to its comments, so gating comments
on their thread needs no extra join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..session import Stager, checkpointed
from ..config import DEFAULT_AS_OF, GateConfig, Vocabulary
from ..functions.frames import computed_once, stack_one_row_aggregates
from ..functions.text import normalize
from ..operators import content, matching, scoring, threads as T, validation as V
from ..operators.threads import spread


def ts_literal(when: dt.datetime) -> Column:
    """A timestamp literal, independent of the session and process zones."""
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (when - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def fetched_before(df: DataFrame, cutoff: dt.datetime | None) -> DataFrame:
    """Rows fetched strictly before ``cutoff`` (all rows when None)."""
    if cutoff is None:
        return df
    return df.where(F.col("fetched_at") < ts_literal(cutoff))


def with_matches(texts: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Adds ``norm``, the sorted venue names it matches (``entities``) and
    ``has_match``, whether there are any."""
    staged = computed_once(texts, norm=normalize(F.col("text")))
    matched = computed_once(staged, entities=matching.matched_entities(F.col("norm"), vocab))
    return matched.withColumn("has_match", F.size("entities") > 0)


def flatten(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Analysed text rows of a crawl: each kept thread and each known comment."""
    return T.flatten_threads(T.dedupe_posts(posts), replies)


# ---------------------------------------------------------------------------
# Basic job


def gated_texts(posts: DataFrame, replies: DataFrame, vocab: Vocabulary,
                cut: Stager = checkpointed) -> DataFrame:
    """Texts with matches: every thread, and the comments of threads that
    mention some venue. Columns of ``flatten`` plus norm and entities."""
    threads = cut(T.dedupe_posts(posts))
    thread_rows = cut(with_matches(spread(T.thread_text_rows(threads)), vocab))
    info = thread_rows.where(F.col("has_match")).select("thread_id", "title", "url")
    comments = T.latest_comments(threads, replies)
    comment_rows = with_matches(spread(T.comment_text_rows(comments, info)), vocab)
    return thread_rows.unionByName(comment_rows)


def gate_comments(posts: DataFrame, replies: DataFrame, vocab: Vocabulary,
                  cut: Stager = checkpointed) -> DataFrame:
    """Every thread text, and every comment whose thread mentions a venue."""
    return gated_texts(posts, replies, vocab, cut).select("text_id", "thread_id", "is_comment")


def extract_mentions(posts: DataFrame, replies: DataFrame, vocab: Vocabulary,
                     cut: Stager = checkpointed) -> DataFrame:
    """Basic job: one row per (text, venue) with the text's plain polarity
    and items, shared by all venues of the text."""
    texts = gated_texts(posts, replies, vocab, cut).where(F.col("has_match"))
    scored = scoring.polarity_scores(texts, vocab).withColumnRenamed("polarity", "sentiment")
    scored = scored.withColumn("items", matching.item_tags(F.col("norm"), vocab))
    return scored.select(
        F.explode("entities").alias("entity"),
        F.col("text_id").alias("post_id"),
        F.col("title").alias("post_title"),
        F.col("text").alias("post_text"),
        "created_at", "sentiment", "items", "url",
    )


# ---------------------------------------------------------------------------
# Validated job


@dataclass
class ProcessedBatch:
    """Outputs of one validated run, all lazy."""

    mentions: DataFrame        # accepted mention rows (full mention schema)
    rejected_mentions: DataFrame
    thread_checks: DataFrame   # one row per kept thread: errors, reason, passes
    posts: DataFrame           # the crawl rows this run read
    as_of: dt.datetime

    @property
    def rejected_threads(self) -> DataFrame:
        return self.thread_checks.where(~F.col("passes"))

    def report(self) -> DataFrame:
        return quality_report(self)


def mention_id(post_id: Column, entity: Column) -> Column:
    """Stable 64-bit surrogate of the natural key (post_id, entity)."""
    return F.xxhash64(post_id, entity)


def process_posts(posts: DataFrame, replies: DataFrame, vocab: Vocabulary,
                  as_of: dt.datetime = DEFAULT_AS_OF, gate: GateConfig = GateConfig(),
                  cut: Stager = checkpointed, only: DataFrame | None = None) -> ProcessedBatch:
    """Validated job: validate, gate, match, tag and score threads and their
    comments into mention rows, with rejects and a quality report.

    ``cut`` materialises the deduplicated threads, the checked threads and
    the scored texts. Each is reused by several branches, and cutting there
    keeps filters on derived columns from being re-evaluated below them.
    ``only`` limits the run to threads with these ids (column ``id``).
    """
    threads = cut(T.dedupe_posts(posts))
    chosen = threads if only is None else threads.join(only, "id", "left_semi")
    checked = with_matches(spread(T.thread_text_rows(
        chosen, *[F.col(c) for c in ("id", "selftext", "created_utc")])), vocab)
    checked = checked.withColumn(
        "errors", V.error_codes(*V.post_rules(as_of, check_comments=False)))
    checked = content.with_gate(checked, vocab, gate).drop("gate_passes", "relevance")
    checked = cut(checked.withColumn(
        "passes", (F.size("errors") == 0) & (F.col("gate_reason") == "")))

    thread_checks = checked.select(
        F.col("thread_id").alias("id"), "errors", "gate_reason", "passes",
        "has_match")

    surviving = checked.where(F.col("passes"))
    info = surviving.where(F.col("has_match")).select("thread_id", "title", "url")
    comments = T.latest_comments(threads, replies)
    valid_comments = comments.where(~V.comment_fails(F.struct(*[F.col(f) for f in T.COMMENT_FIELDS])))
    comment_rows = with_matches(spread(T.comment_text_rows(valid_comments, info)), vocab)

    texts = (surviving.select(*T.TEXT_COLUMNS, "norm", "entities", "has_match")
             .unionByName(comment_rows.select(*T.TEXT_COLUMNS, "norm", "entities", "has_match"))
             .where(F.col("has_match")))
    texts = texts.withColumn("items", matching.item_tags(F.col("norm"), vocab))
    scored = cut(scoring.score_texts(texts, vocab))

    mentions = scored.select(
        F.explode("entities").alias("entity"),
        F.col("text_id").alias("post_id"),
        F.col("title").alias("post_title"),
        F.col("text").alias("post_text"),
        "created_at", "sentiment_score", "sentiment_confidence", "sentiment_label",
        "model_scores", "emotion_scores", "items", "url", "is_comment",
        ts_literal(as_of).alias("loaded_at"),
    )
    mentions = mentions.withColumn("items", V.clean_items(F.col("items")))
    mentions = mentions.withColumn("id", mention_id(F.col("post_id"), F.col("entity")))
    checked_mentions = V.validate_mentions(mentions.select(*schemas.MENTION_COLUMNS))
    accepted = checked_mentions.where(F.size("errors") == 0).drop("errors")
    rejected = checked_mentions.where(F.size("errors") > 0)
    return ProcessedBatch(accepted, rejected, thread_checks, posts, as_of)


def quality_report(batch: ProcessedBatch) -> DataFrame:
    """One row of run counters.

    total = distinct thread ids; valid = threads with no rule errors that
    pass the content filter; spam = threads with no rule errors rejected as
    spam; duplicates = crawl rows minus distinct ids; then the mention count,
    distinct venues and mean confidence, and the quality score. The three
    sources are one-row aggregates stacked into one row.
    """
    th = batch.thread_checks.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("passes")).alias("valid"),
        F.count_if((F.size("errors") == 0) & (F.col("gate_reason") == "spam")).alias("spam"),
    )
    rows = batch.posts.agg(F.count(F.lit(1)).alias("crawl_rows"))
    me = batch.mentions.agg(
        F.count(F.lit(1)).alias("mentions"),
        F.countDistinct("entity").alias("unique_entities"),
        F.coalesce(F.avg("sentiment_confidence"), F.lit(0.0)).alias("avg_confidence"),
    )
    merged = stack_one_row_aggregates(th, rows, me)
    total = F.col("total")
    valid = F.col("valid")
    score = F.when(total == 0, F.lit(0.0)).otherwise(
        F.lit(0.7) * F.try_divide(valid.cast("double"), total) + F.lit(0.3) * F.col("avg_confidence"))
    return merged.select(
        total.cast("long").alias("total"),
        valid.cast("long").alias("valid"),
        (total - valid).cast("long").alias("invalid"),
        F.col("spam").cast("long").alias("spam"),
        (F.col("crawl_rows") - total).cast("long").alias("duplicates"),
        F.col("mentions").cast("long").alias("mentions"),
        F.col("unique_entities").cast("long").alias("unique_entities"),
        F.col("avg_confidence").cast("double").alias("avg_confidence"),
        score.alias("quality_score"),
    )


# ---------------------------------------------------------------------------
# Fetched versions


VERSION_KEY = ("id", "fetched_at")
Scope = Callable[[DataFrame], DataFrame]


def every_comment(comments: DataFrame) -> DataFrame:
    return comments


def check_versions(posts: DataFrame, vocab: Vocabulary, as_of: dt.datetime = DEFAULT_AS_OF,
                   gate: GateConfig = GateConfig()) -> DataFrame:
    """Every fetched thread version (one per (id, fetched_at), re-deliveries
    counted once) with its text row, matches and verdict: text columns,
    ``vtime`` (the fetch time), its nested comments, norm, entities, has_match,
    errors, passes."""
    versions = T.dedupe_posts(posts, VERSION_KEY)
    checked = with_matches(T.thread_text_rows(
        versions, *[F.col(c) for c in ("id", "selftext", "created_utc", "comments")],
        F.col("fetched_at").alias("vtime")), vocab)
    checked = checked.withColumn("errors", V.error_codes(*V.post_rules(as_of, check_comments=False)))
    checked = content.with_gate(checked, vocab, gate).drop("relevance")
    return checked.withColumn("passes", (F.size("errors") == 0) & F.col("gate_passes"))


def _comment_text_rows(comments: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Valid comments (post_id, vtime, comment fields, title, url) as
    matched text rows."""
    valid = comments.where(~V.comment_fails(F.struct(*[F.col(f) for f in T.COMMENT_FIELDS])))
    return with_matches(valid.select(
        F.col("id").alias("text_id"), F.col("post_id").alias("thread_id"), F.lit(True).alias("is_comment"),
        F.concat(F.lit("Comment on: "), F.col("title")).alias("title"), F.col("body").alias("text"),
        T.epoch_to_timestamp(F.col("created_utc")).alias("created_at"), "url", "vtime"), vocab)


def newest_copy() -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in ("fetched_at", "body", "created_utc", "score")]


def version_comment_rows(checked: DataFrame, replies: DataFrame, vocab: Vocabulary,
                         scope: Scope = every_comment) -> DataFrame:
    """Comments carried by each surviving thread version that mentions a
    venue: its nested comments and the replies fetched by then, one copy
    per comment id (the latest by then). ``scope`` selects comments by their
    post_id and id."""
    surviving = checked.where(F.col("passes") & F.col("has_match"))
    info = surviving.select(F.col("thread_id").alias("post_id"), "vtime", "title", "url")
    nested = (surviving.select(F.col("thread_id").alias("post_id"), "vtime", F.explode("comments").alias("c"))
              .where(F.col("c").isNotNull())
              .select("post_id", "vtime", *[F.col(f"c.{f}").alias(f) for f in T.COMMENT_FIELDS],
                      F.col("vtime").alias("fetched_at")))
    known = (replies.select("post_id", *T.COMMENT_FIELDS, "fetched_at").join(info.select("post_id", "vtime"), "post_id", "inner")
             .where(F.col("fetched_at") <= F.col("vtime")))
    candidates = nested.unionByName(known.select(*nested.columns)).where(F.col("id").isNotNull())
    comments = T.latest_per_key(scope(candidates), ["post_id", "vtime", "id"], newest_copy())
    return _comment_text_rows(spread(comments.join(info, ["post_id", "vtime"], "inner"), "id", "vtime"), vocab)


def arrival_comment_rows(arrivals: DataFrame, checked: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Each arriving reply copy, processed at its own fetch time as a comment
    of the latest thread version fetched by then, when that version survives
    and mentions a venue. A thread has few fetched versions, so the as-of
    lookup joins each reply to at most a handful of rows."""
    versions = checked.select(F.col("thread_id").alias("post_id"), F.col("vtime").alias("thread_vtime"),
                              "title", "url", "passes", "has_match")
    replies = T.latest_per_key(arrivals.where(F.col("id").isNotNull()), ["post_id", "id", "fetched_at"],
                               newest_copy()).select("post_id", *T.COMMENT_FIELDS, "fetched_at")
    paired = (replies.join(versions, "post_id", "inner")
              .where(F.col("thread_vtime") <= F.col("fetched_at")))
    latest = T.latest_per_key(spread(paired, "post_id", "id", "fetched_at"), ["post_id", "id", "fetched_at"],
                              [F.col("thread_vtime").desc()])
    usable = latest.where(F.col("passes") & F.col("has_match")).withColumn("vtime", F.col("fetched_at"))
    return _comment_text_rows(usable, vocab)


def version_mentions(texts: DataFrame, vocab: Vocabulary, as_of: dt.datetime = DEFAULT_AS_OF,
                     cut: Stager = checkpointed) -> DataFrame:
    """Valid mention rows of matched text rows, tagged with ``vtime`` and their thread."""
    texts = texts.where(F.col("has_match")).withColumn("items", matching.item_tags(F.col("norm"), vocab))
    scored = cut(scoring.score_texts(texts, vocab))
    mentions = scored.select(
        F.explode("entities").alias("entity"),
        F.col("text_id").alias("post_id"),
        F.col("title").alias("post_title"),
        F.col("text").alias("post_text"),
        "created_at", "sentiment_score", "sentiment_confidence", "sentiment_label",
        "model_scores", "emotion_scores", V.clean_items(F.col("items")).alias("items"), "url",
        "is_comment", ts_literal(as_of).alias("loaded_at"), "vtime", "thread_id",
    ).withColumn("id", mention_id(F.col("post_id"), F.col("entity")))
    checked_rows = V.validate_mentions(mentions.select(*schemas.MENTION_COLUMNS, "vtime", "thread_id"))
    return checked_rows.where(F.size("errors") == 0).drop("errors")


TEXT_AND_MATCH = [*T.TEXT_COLUMNS, "vtime", "norm", "entities", "has_match"]


def process_versions(posts: DataFrame, replies: DataFrame, vocab: Vocabulary,
                     as_of: dt.datetime = DEFAULT_AS_OF, gate: GateConfig = GateConfig(),
                     cut: Stager = checkpointed, scope: Scope = every_comment) -> DataFrame:
    """Mention rows of a crawl processed version by version, each tagged
    with the fetch time it was produced at (``vtime``).

    Every fetched thread version goes through the validated job's rules with
    the comments known at its fetch time, and every reply copy is processed
    at its own fetch time, as a comment of the latest thread version fetched
    by then. A reply older than its thread's first version comes with that
    version. ``scope`` limits the comments to those it selects.
    """
    checked = cut(check_versions(posts, vocab, as_of, gate))
    threads = checked.where(F.col("passes")).select(*TEXT_AND_MATCH)
    texts = (threads
             .unionByName(version_comment_rows(checked, replies, vocab, scope).select(*TEXT_AND_MATCH))
             .unionByName(arrival_comment_rows(scope(replies), checked, vocab).select(*TEXT_AND_MATCH)))
    return version_mentions(texts, vocab, as_of, cut)


SCORE_COLUMNS = ["sentiment_score", "sentiment_confidence", "sentiment_label", "model_scores",
                 "emotion_scores"]


def version_order() -> Column:
    """Orders the versions of a mention; rows of one fetch time differ in text or thread only."""
    return F.struct("vtime", "thread_id", "created_at", "post_text", "post_title")


def fold_versions(rows: DataFrame) -> DataFrame:
    """One row per (post_id, entity) from its producing versions: scores of
    the latest version, every other column of the earliest. A key has at
    most one row per fetched copy, so each group is small."""
    keys = ["post_id", "entity"]
    others = [c for c in schemas.MENTION_COLUMNS if c not in keys and c not in SCORE_COLUMNS]
    folded = rows.groupBy(*keys).agg(
        F.min_by(F.struct(*others), version_order()).alias("_first"),
        F.max_by(F.struct(*SCORE_COLUMNS), version_order()).alias("_last"),
    )
    return folded.select(*keys, "_first.*", "_last.*").select(*schemas.MENTION_COLUMNS)
