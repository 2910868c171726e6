"""Runnable jobs: each takes a session and the folder holding the crawl tables.

These are the entry points a scheduler or notebook calls. Each reads the
tables it needs from ``base_dir``, runs one job of the library and returns
its result as a DataFrame. Parameters default to the values of a standard
dashboard run and can be overridden by keyword.

The mention table is the hub of most reports. It is produced once per
session, crawl folder and cut-off by the validated job, written to the
shared work folder, and read back by every report, just as a stored table is
read by the reports of a deployed system.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import DEFAULT_AS_OF, Vocabulary, load_vocabulary
from .config import entity_match_keys as gazetteer_keys
from .functions.text import normalize
from .operators import analytics as A
from .operators import content, eventlog, insights, matching, models, runs, scoring
from .operators import threads as T
from .operators import validation as V
from .plans import mention_jobs as M
from .plans import store as S
from .plans import upkeep
from .session import ensure_utc, new_run_dir
from .sources.tables import open_tables

UTC = dt.timezone.utc
# Dates of a standard dashboard run.
SECOND_HALF_START = dt.date(2026, 1, 1)
QUARTER_START = dt.date(2026, 4, 1)
HALF_END = dt.date(2026, 6, 30)
# Venues the standard comparison and lookup reports ask about.
COMPARED_VENUES = ("Harbourlight Taproom", "The Wren", "Spot 42", "Über Keller")
RESTRICTED_VENUES = ("Harbourlight Taproom", "The Wren", "Spot 42")
PIVOT_VENUES = ("Harbourlight Taproom", "The Wren")
LOOKUP_VENUE = "Harbourlight Taproom"
RANKED_METRICS = ("mentions", "sentiment", "confidence", "negative_count", "avg_sentiment", "bogus")
# The standard revision of the sentiment lexicon.
REVISED_TERMS = {"waited": -1.5, "recommended": 2.5}
REMOVED_TERMS = ("cold",)
BATCH_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=UTC)

log = logging.getLogger(__name__)
_lock = Lock()
_vocab_memo: dict[tuple, Vocabulary] = {}
_mention_memo: dict[tuple, tuple[str, str]] = {}
_basic_memo: dict[tuple, str] = {}


def input_version(spark: SparkSession, base_dir: str) -> tuple:
    """Number of files behind the mention table and a hash of their names,
    sizes and times: it changes whenever new data arrives."""
    tables = [f"{base_dir}/{t}.parquet" for t in ("posts", "replies", "gazetteer", "term_lists", "lexicon")]
    files = spark.read.format("binaryFile").load(tables).select("path", "length", "modificationTime")
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first())


def _key(spark: SparkSession, *parts) -> tuple:
    return (spark.sparkContext.applicationId, *parts)


def vocabulary(spark: SparkSession, base_dir: str) -> Vocabulary:
    ensure_utc(spark)
    key = _key(spark, base_dir, input_version(spark, base_dir))
    with _lock:
        if key not in _vocab_memo:
            t = open_tables(spark, base_dir)
            _vocab_memo[key] = load_vocabulary(t.term_lists, t.lexicon, t.gazetteer)
        return _vocab_memo[key]


def crawl(spark: SparkSession, base_dir: str, fetched_before: dt.datetime | None = None):
    t = open_tables(spark, base_dir)
    return (M.fetched_before(t.posts, fetched_before), M.fetched_before(t.replies, fetched_before))


def texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """text_id, is_comment and text of every thread and comment of the crawl."""
    posts, replies = crawl(spark, base_dir)
    return T.spread(T.known_texts(T.dedupe_posts(posts), replies))


def processed(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
              fetched_before: dt.datetime | None = None) -> M.ProcessedBatch:
    posts, replies = crawl(spark, base_dir, fetched_before)
    return M.process_posts(posts, replies, vocabulary(spark, base_dir), as_of)


def time_ordered(mentions: DataFrame) -> DataFrame:
    """Rows sorted by creation time within each output file, so the Parquet
    row-group statistics let time-window reports skip most of the table."""
    return mentions.sortWithinPartitions("created_at")


def stored_run(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
               fetched_before: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """The validated job's mention table and quality report, produced once
    per session and read back."""
    key = _key(spark, base_dir, input_version(spark, base_dir), as_of, fetched_before)
    with _lock:
        paths = _mention_memo.get(key)
    if paths is None:
        root = new_run_dir(spark, "validated")
        batch = processed(spark, base_dir, as_of, fetched_before)
        time_ordered(batch.mentions).write.mode("errorifexists").parquet(f"{root}/mentions")
        written = replace(batch, mentions=spark.read.parquet(f"{root}/mentions"))
        written.report().write.mode("errorifexists").parquet(f"{root}/quality_report")
        paths = (f"{root}/mentions", f"{root}/quality_report")
        with _lock:
            _mention_memo[key] = paths
    return spark.read.parquet(paths[0]), spark.read.parquet(paths[1])


def stored_mentions(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    fetched_before: dt.datetime | None = None) -> DataFrame:
    """The validated job's mention table, produced once and read back."""
    return stored_run(spark, base_dir, as_of, fetched_before)[0]


# ---------------------------------------------------------------------------
# Crawl and text jobs


def ingest_posts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    from .sources.ingest import ingest_posts as ingest
    return ingest(spark, base_dir, out_dir)


def write_report(spark: SparkSession, label: str, report: DataFrame) -> DataFrame:
    """Store a small side report of a job in the work folder, log it and
    return it as stored."""
    path = new_run_dir(spark, label)
    report.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    log.info("%s: %s", label, [r.asDict() for r in stored.limit(20).collect()])
    return stored


def dedupe_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One copy per thread; the number of dropped copies is reported."""
    posts, _ = crawl(spark, base_dir)
    write_report(spark, "duplicates_dropped", T.duplicate_count(posts))
    return T.dedupe_posts(posts)


def nest_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each thread with its comments; replies without a thread are counted."""
    posts, replies = crawl(spark, base_dir)
    nested = T.nest_comments(T.dedupe_posts(posts), replies)
    write_report(spark, "orphan_replies", nested.orphans)
    return nested.threads


def flatten_threads(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.flatten(*crawl(spark, base_dir)).select(*T.TEXT_COLUMNS)


def topic_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    posts, _ = crawl(spark, base_dir)
    return T.topic_filter(posts, vocabulary(spark, base_dir).terms("topic"))


def sample_listings(spark: SparkSession, base_dir: str, limit: int = 999) -> DataFrame:
    posts, _ = crawl(spark, base_dir)
    return T.sample_listings(posts, vocabulary(spark, base_dir).terms("topic"), limit)


def normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return texts(spark, base_dir).select("text_id", normalize(F.col("text")).alias("norm"))


def entity_match_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return gazetteer_keys(open_tables(spark, base_dir).gazetteer)


def match_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return matching.match_entities(texts(spark, base_dir), vocabulary(spark, base_dir))


def tag_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return matching.tag_items(texts(spark, base_dir), vocabulary(spark, base_dir))


def gate_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    posts, replies = crawl(spark, base_dir)
    return M.gate_comments(posts, replies, vocabulary(spark, base_dir))


def length_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.length_filter(texts(spark, base_dir))


def spam_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.spam_flag(texts(spark, base_dir), vocabulary(spark, base_dir))


def relevance_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.relevance_score(texts(spark, base_dir), vocabulary(spark, base_dir))


def content_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.content_gate(texts(spark, base_dir), vocabulary(spark, base_dir))


def validate_posts(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    posts, _ = crawl(spark, base_dir)
    return V.validate_posts(posts, as_of)


def validate_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    posts, replies = crawl(spark, base_dir)
    return V.validate_comments(posts, replies)


# ---------------------------------------------------------------------------
# Scoring jobs


def _normed_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return texts(spark, base_dir).select("text_id", "text", normalize(F.col("text")).alias("norm"))


def valence_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    out = scoring.valence_scores(_normed_texts(spark, base_dir), vocabulary(spark, base_dir))
    return out.select("text_id", "compound", "pos", "neg", "neu")


def polarity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    out = scoring.polarity_scores(_normed_texts(spark, base_dir), vocabulary(spark, base_dir))
    return out.select("text_id", "polarity")


def analyze_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    out = scoring.analyze(_normed_texts(spark, base_dir), vocabulary(spark, base_dir))
    return out.select("text_id", "score", "confidence", "model_scores", "sentiment_label", "emotion_scores")


def domain_adjust(spark: SparkSession, base_dir: str) -> DataFrame:
    out = scoring.score_texts(_normed_texts(spark, base_dir), vocabulary(spark, base_dir))
    return out.select("text_id", F.col("base_score").alias("base"), "pos", "neg",
                      F.col("sentiment_score").alias("adjusted"))


def domain_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    out = scoring.score_texts(_normed_texts(spark, base_dir), vocabulary(spark, base_dir))
    return out.select("text_id", "sentiment_score", "sentiment_confidence", "sentiment_label",
                      "model_scores", "emotion_scores")


# ---------------------------------------------------------------------------
# Mention jobs


def extract_mentions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Basic job; writes the basic mention table and returns it."""
    posts, replies = crawl(spark, base_dir)
    rows = M.extract_mentions(posts, replies, vocabulary(spark, base_dir))
    path = out_dir or new_run_dir(spark, "mentions_basic")
    rows.write.mode("errorifexists").parquet(path)
    with _lock:
        _basic_memo[_key(spark, base_dir, input_version(spark, base_dir), "basic")] = path
    return spark.read.parquet(path)


def _basic_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The basic job's mention table, produced once per session and read back."""
    key = _key(spark, base_dir, input_version(spark, base_dir), "basic")
    with _lock:
        path = _basic_memo.get(key)
    if path is None:
        posts, replies = crawl(spark, base_dir)
        path = new_run_dir(spark, "mentions_basic")
        M.extract_mentions(posts, replies, vocabulary(spark, base_dir)).write.mode("errorifexists").parquet(path)
        with _lock:
            _basic_memo[key] = path
    return spark.read.parquet(path)


def process_posts(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  out_dir: str | None = None) -> DataFrame:
    """Validated job: writes the mention table, the quarantined threads and
    mention rows with their reasons, and the run's quality report; returns
    the mention table."""
    batch = processed(spark, base_dir, as_of)
    path = out_dir or new_run_dir(spark, "process_posts")
    time_ordered(batch.mentions).write.mode("errorifexists").parquet(f"{path}/mentions")
    written = replace(batch, mentions=spark.read.parquet(f"{path}/mentions"))
    batch.rejected_threads.write.mode("errorifexists").parquet(f"{path}/rejected_threads")
    batch.rejected_mentions.write.mode("errorifexists").parquet(f"{path}/rejected_mentions")
    written.report().write.mode("errorifexists").parquet(f"{path}/quality_report")
    with _lock:
        _mention_memo[_key(spark, base_dir, input_version(spark, base_dir), as_of, None)] = (f"{path}/mentions", f"{path}/quality_report")
    return written.mentions


def quality_report(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return stored_run(spark, base_dir, as_of)[1]


def clean_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _basic_mentions(spark, base_dir).withColumnRenamed("entity", "entity_raw")
    cleaned = V.clean_mentions(rows.withColumn("entity", F.col("entity_raw")))
    return cleaned.select("post_id", "entity_raw", "entity", "items")


def conform_mentions(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return S.conform_mentions(_basic_mentions(spark, base_dir), as_of)


def validate_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.validate_mentions(conform_mentions(spark, base_dir)).select("post_id", "entity", "errors")


def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.check_constraints(conform_mentions(spark, base_dir), open_tables(spark, base_dir).gazetteer)


def restrict_entities(spark: SparkSession, base_dir: str,
                      entities: Sequence[str] = RESTRICTED_VENUES) -> DataFrame:
    return A.restrict_entities(_basic_mentions(spark, base_dir), entities).select(
        "post_id", "entity", "sentiment")


def entity_stats_basic(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.entity_stats_basic(_basic_mentions(spark, base_dir))


# ---------------------------------------------------------------------------
# Reports over the mention table


def entity_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.entity_stats(stored_mentions(spark, base_dir))


def daily_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.daily_sentiment(stored_mentions(spark, base_dir))


def sentiment_trends(spark: SparkSession, base_dir: str, days: int = 30, granularity: str = "daily",
                     entities: Sequence[str] = (), as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return A.sentiment_trends(stored_mentions(spark, base_dir, as_of), as_of, days, granularity, entities)


def trend_summary(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    return A.trend_summary(sentiment_trends(spark, base_dir, days), days)


def compare_entities(spark: SparkSession, base_dir: str, entities: Sequence[str] = COMPARED_VENUES,
                     days: int = 30, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return A.compare_entities(stored_mentions(spark, base_dir, as_of), entities, days, as_of)


def rank_entities(spark: SparkSession, base_dir: str, metrics: Sequence[str] = RANKED_METRICS) -> DataFrame:
    return A.rank_entities(compare_entities(spark, base_dir), metrics)


def period_summary(spark: SparkSession, base_dir: str, start: dt.date | None = QUARTER_START,
                   end: dt.date | None = HALF_END) -> DataFrame:
    return A.period_summary(stored_mentions(spark, base_dir), start, end)


def label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.label_counts(stored_mentions(spark, base_dir))


def label_distribution(spark: SparkSession, base_dir: str, start: dt.date | None = SECOND_HALF_START,
                       end: dt.date | None = HALF_END) -> DataFrame:
    return A.label_distribution(stored_mentions(spark, base_dir), start, end)


def top_entities_items(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    return A.top_entities_items(stored_mentions(spark, base_dir), k)


def trending_items(spark: SparkSession, base_dir: str, days: int = 30, k: int = 20,
                   as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return A.trending_items(stored_mentions(spark, base_dir, as_of), as_of, days, k)


def trend_pivot(spark: SparkSession, base_dir: str, entities: Sequence[str] = PIVOT_VENUES,
                start: dt.date = dt.date(2026, 6, 1), end: dt.date = HALF_END) -> DataFrame:
    return A.trend_pivot(A.daily_sentiment(stored_mentions(spark, base_dir)), entities, start, end)


def filter_mentions(spark: SparkSession, base_dir: str, entity: str | None = LOOKUP_VENUE,
                    label: str | None = "negative",
                    start: dt.datetime | None = dt.datetime(2026, 1, 1, tzinfo=UTC),
                    end: dt.datetime | None = dt.datetime(2026, 3, 31, 23, 59, 59, 999999, tzinfo=UTC)) -> DataFrame:
    return A.filter_mentions(stored_mentions(spark, base_dir), entity, label, start, end)


def page_mentions(spark: SparkSession, base_dir: str, offset: int = 50, limit: int = 50,
                  entity: str | None = None, label: str | None = None,
                  start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    return A.page_mentions(stored_mentions(spark, base_dir), offset, limit, entity, label, start, end)


def search_mentions(spark: SparkSession, base_dir: str, q: str = "chowder",
                    entities: Sequence[str] = (), limit: int = 50, label: str | None = None,
                    start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    return A.search_mentions(stored_mentions(spark, base_dir), q, entities, label, start, end, limit)


def browse_mentions(spark: SparkSession, base_dir: str, q: str | None = "wait",
                    entities: Sequence[str] = ("Harbourlight Taproom", "The Hub"), label: str | None = "negative",
                    start: dt.datetime | None = dt.datetime(2025, 3, 1, tzinfo=UTC),
                    end: dt.datetime | None = dt.datetime(2026, 5, 31, 23, 59, 59, 999999, tzinfo=UTC),
                    limit: int = 20, offset: int = 20) -> DataFrame:
    """One page of the mentions that meet every given condition."""
    return A.search_mentions(stored_mentions(spark, base_dir), q, entities, label, start, end, limit, offset)


def venue_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Venues discussed in the same threads, and which comes off better there."""
    return insights.venue_pairs(insights.mention_threads(stored_mentions(spark, base_dir), *crawl(spark, base_dir)))


def venue_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each venue is praised and criticised for."""
    return insights.venue_reasons(stored_mentions(spark, base_dir), vocabulary(spark, base_dir))


def learn_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that go with praise or complaint in human-labelled threads."""
    t = open_tables(spark, base_dir)
    return insights.learn_lexicon(t.posts, t.annotations, t.lexicon)


def entity_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.entity_leaderboard(stored_mentions(spark, base_dir))


def entity_lookup(spark: SparkSession, base_dir: str, name: str = LOOKUP_VENUE) -> DataFrame:
    return A.entity_lookup(stored_mentions(spark, base_dir), open_tables(spark, base_dir).gazetteer, name)


def attach_specialties(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.attach_specialties(open_tables(spark, base_dir).gazetteer)


def data_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    t = open_tables(spark, base_dir)
    return A.data_freshness(t.posts, t.replies, stored_mentions(spark, base_dir))


def analytics_snapshot(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                       store: S.TableStore | None = None) -> DataFrame:
    """One summary row of the mention table, appended to the snapshot table
    of ``store`` (a new store in the work folder when none is given)."""
    row = A.analytics_snapshot(stored_mentions(spark, base_dir, as_of),
                               open_tables(spark, base_dir).quality_runs, as_of)
    path = new_run_dir(spark, "snapshot")
    row.write.mode("errorifexists").parquet(path)
    row = spark.read.parquet(path)
    store = store or S.TableStore(spark, new_run_dir(spark, "store"))
    stored = row.select(
        "analysis_date", "total_mentions", F.col("active_entities").alias("unique_entities"),
        F.col("avg_sentiment").alias("avg_sentiment_score"), F.col("distribution").alias("sentiment_distribution"),
        "top_entities", "trending_items", "data_quality_score", M.ts_literal(as_of).alias("created_at"))
    store.append("snapshots", stored, "created_at")
    return row


def top_emotions(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    return A.top_emotions(stored_mentions(spark, base_dir), k)


# ---------------------------------------------------------------------------
# Run and log reports


def quality_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.quality_score(open_tables(spark, base_dir).quality_runs)


def quality_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.quality_bands(open_tables(spark, base_dir).quality_runs)


def recent_quality_avg(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return A.recent_quality_avg(open_tables(spark, base_dir).quality_runs, as_of)


def recent_quality_runs(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return runs.recent_quality_runs(open_tables(spark, base_dir).quality_runs, n)


def run_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.run_totals(open_tables(spark, base_dir).quality_runs)


def validate_quality_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.validate_quality_runs(open_tables(spark, base_dir).quality_runs)


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.latest_snapshot(open_tables(spark, base_dir).snapshots)


def error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return eventlog.error_summary(open_tables(spark, base_dir).app_log)


def error_alerts(spark: SparkSession, base_dir: str, threshold: int = 10) -> DataFrame:
    return eventlog.error_alerts(open_tables(spark, base_dir).app_log, threshold)


def running_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    return eventlog.running_counters(open_tables(spark, base_dir).app_log)


def operation_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return eventlog.operation_durations(open_tables(spark, base_dir).app_log)


def run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return eventlog.run_report(open_tables(spark, base_dir).app_log)


# ---------------------------------------------------------------------------
# Loads into the stored tables


def two_batch_load(spark: SparkSession, base_dir: str, replay: bool = False):
    """Load the crawl in two batches into an empty store: rows fetched before
    the cut-off (as of the cut-off), then all rows. Returns the store and
    the second load's result row (after a replay of it when asked)."""
    store = S.TableStore(spark, new_run_dir(spark, "store"))
    first, first_report = stored_run(spark, base_dir, BATCH_CUTOFF, BATCH_CUTOFF)
    second, second_report = stored_run(spark, base_dir, DEFAULT_AS_OF)
    S.load_batch(store, first, first_report, "batch-1", BATCH_CUTOFF)
    result = S.load_batch(store, second, second_report, "batch-2", DEFAULT_AS_OF)
    if replay:
        result = S.load_batch(store, second, second_report, "batch-2", DEFAULT_AS_OF)
    return store, result


def load_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return two_batch_load(spark, base_dir)[1]


def upsert_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    return two_batch_load(spark, base_dir)[0].read("mentions")


def upsert_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return two_batch_load(spark, base_dir)[0].read("venues").select("entity", "first_mention")


def refresh_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return two_batch_load(spark, base_dir)[0].read("venues")


def upsert_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return two_batch_load(spark, base_dir)[0].read("daily_sentiment")


def append_quality_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return two_batch_load(spark, base_dir)[0].read("quality_runs").where(F.col("run_id") == "batch-2")


def load_full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    store = S.TableStore(spark, new_run_dir(spark, "store"))
    return S.load_full_refresh(store, _basic_mentions(spark, base_dir))


def backfill_store(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Build the stored tables quarter by quarter; goes on where an earlier run under ``root`` stopped."""
    return upkeep.backfill(spark, root or new_run_dir(spark, "backfill"), *crawl(spark, base_dir), vocabulary(spark, base_dir))


def purge_deleted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the streamed mentions, then remove those of texts since deleted on the forum."""
    store = S.TableStore(spark, new_run_dir(spark, "store"))
    upkeep.load_mentions(store, stream_mentions(spark, base_dir))
    return upkeep.purge_deleted(store, *crawl(spark, base_dir))


def rescore_mentions(spark: SparkSession, base_dir: str, changed: Mapping[str, float] = REVISED_TERMS,
                     removed: Sequence[str] = REMOVED_TERMS) -> DataFrame:
    """Score the stored mentions anew after a revision of the lexicon, and report what changed."""
    store = S.TableStore(spark, new_run_dir(spark, "store"))
    upkeep.load_mentions(store, stored_mentions(spark, base_dir))
    return upkeep.rescore_mentions(store, vocabulary(spark, base_dir), changed, removed)


# ---------------------------------------------------------------------------
# Human labels and the blended score


def probs_to_polarity(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.probs_to_polarity(open_tables(spark, base_dir).annotations)


def _ensembled(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = scoring.model_scores(_normed_texts(spark, base_dir), vocabulary(spark, base_dir))
    probs = models.probs_to_polarity(open_tables(spark, base_dir).annotations)
    return models.with_ensemble(scored, probs)


def ensemble_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ensembled(spark, base_dir).select("text_id", "models", "score")


def ensemble_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ensembled(spark, base_dir).select("text_id", "models", "confidence")


def sentiment_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.sentiment_labels(_ensembled(spark, base_dir))


def sentiment_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion of human majority labels against the job's thread labels."""
    human = models.majority_labels(open_tables(spark, base_dir).annotations)
    threads = texts(spark, base_dir).where(~F.col("is_comment")).select("text_id", "text")
    labelled = threads.join(human.select("text_id"), "text_id", "left_semi")
    normed = labelled.withColumn("norm", normalize(F.col("text")))
    predicted = scoring.score_texts(normed, vocabulary(spark, base_dir)).select(
        "text_id", F.col("sentiment_label").alias("label"))
    return models.confusion(human, predicted)


# ---------------------------------------------------------------------------
# Streams


def _mention_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None):
    from .streaming.mentions import MentionStream, crawl_streams
    posts, replies = crawl_streams(base_dir)
    stream = MentionStream(spark, posts, replies, state_dir or new_run_dir(spark, "stream"),
                           vocabulary(spark, base_dir), DEFAULT_AS_OF)
    stream.run()
    return stream


def stream_mentions(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    return _mention_stream(spark, base_dir, state_dir).mentions()


def stream_entity_stats(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    return _mention_stream(spark, base_dir, state_dir).entity_stats()


def stream_daily_sentiment(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    return _mention_stream(spark, base_dir, state_dir).daily()


def stream_dedupe(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    from .streaming.mentions import crawl_streams, dedupe_replies_stream
    return dedupe_replies_stream(spark, crawl_streams(base_dir)[1], state_dir or new_run_dir(spark, "dedupe"))


def classify_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class probabilities for every thread from a model trained on all
    human-labelled threads."""
    from .operators import classifier
    posts, _ = crawl(spark, base_dir)
    features = M.checkpointed(classifier.thread_features(T.dedupe_posts(posts), vocabulary(spark, base_dir)))
    model = classifier.train_classifier(features, open_tables(spark, base_dir).annotations)
    return classifier.classify(model, features)


def item_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.item_sentiment(stored_mentions(spark, base_dir))


def entity_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.entity_momentum(stored_mentions(spark, base_dir))
