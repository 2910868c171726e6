"""Stored tables and the load jobs that maintain them.

Tables live as Parquet under a store root. Parquet has no transactional MERGE,
so a change writes new folders next to the old ones and then makes them current
with one record; a version being read is never overwritten. Replaying a batch
produces the same tables, which keeps the loads idempotent. Run-log tables are
appended, keyed by run id, so a replayed run appends nothing.

The mention table lies in hash buckets of its text ids, each with a version of
its own: a load reads and rewrites only the buckets that hold texts of its batch.
Next to them lie sums per bucket, day and venue. Venue statistics and the daily
rollup are added up from these, so neither needs the mention table, and removed or
changed mentions count no longer as soon as their bucket is summed again.

Merges are equi-joins on the natural key with presence flags rather than
``coalesce``, since a new NULL score must replace an old value.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..config import DEFAULT_AS_OF
from ..operators import analytics as A
from ..session import read_or_empty
from .mention_jobs import mention_id, ts_literal

SCORE_COLUMNS = ["sentiment_score", "sentiment_confidence", "sentiment_label", "model_scores",
                 "emotion_scores"]
MENTION_KEY = ["post_id", "entity"]

VENUES = ("entity string, mention_count bigint, avg_sentiment double, avg_confidence double, "
          "positive_count bigint, negative_count bigint, neutral_count bigint, "
          "first_mention timestamp, last_mention timestamp")
DAILY = ("date date, entity string, mention_count bigint, avg_sentiment double, avg_confidence double, "
         "positive_count bigint, negative_count bigint, neutral_count bigint")


SUMS = ("date date, entity string, mentions bigint, scored bigint, score_sum double, confidence_sum double, "
        "positive_count bigint, negative_count bigint, neutral_count bigint, "
        "first_mention timestamp, last_mention timestamp")
VERSIONS = "table string, number long, path string, bucket int, buckets int"

#: Folder of each changed bucket of a table (None where it holds no rows); a table that is not in buckets has the one bucket None.
Parts = dict[int | None, str | None]


@dataclass
class TableStore:
    """Versioned Parquet tables under ``root``. Every folder is written once and
    then recorded in a list beside the tables, from which a later process takes
    the current ones. A store has one writer at a time, and keeps the number of
    ``buckets`` it began with: enough that one holds some hundred megabytes."""

    spark: SparkSession
    root: str
    buckets: int = 16
    parts: dict[str, Parts] = field(default_factory=dict)

    def __post_init__(self) -> None:
        # One row per table and bucket reaches the driver.
        rows = (read_or_empty(self.spark, f"{self.root}/versions", VERSIONS).groupBy("table", "bucket")
                .agg(F.max_by("path", "number").alias("path"), F.max("number").alias("number"),
                     F.max("buckets").alias("buckets")).collect())
        for r in rows:
            self.parts.setdefault(r["table"], {})[r["bucket"]] = r["path"]
            self.buckets = r["buckets"] or self.buckets
        self._recorded = max((r["number"] for r in rows), default=0)

    @property
    def current(self) -> dict[str, str]:
        """Folders of the tables that are not in buckets."""
        return {name: f"{self.root}/{p[None]}" for name, p in self.parts.items() if None in p}

    def record(self, changes: dict[str, Parts]) -> None:
        """Make written folders current, all at once."""
        self._recorded += 1
        rows = [(name, self._recorded, path, bucket, self.buckets) for name, p in changes.items() for bucket, path in p.items()]
        self.spark.createDataFrame(rows, VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        for name, parts in changes.items():
            self.parts[name] = self.parts.get(name, {}) | parts

    def stage(self, name: str, df: DataFrame) -> Parts:
        """Write the next version of a whole table without making it current."""
        folder = f"{name}/v-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        return {None: folder}

    def stage_folder(self, name: str, df: DataFrame) -> str:
        """Write rows with a ``bucket`` to a new folder, with one folder per bucket in it."""
        folder = f"{name}/part=v-{uuid.uuid4().hex[:12]}"
        df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self.root}/{folder}")
        return folder

    def files(self, folder: str, schema) -> list[str]:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{folder}").inputFiles()

    def read_part(self, folder: str | None, schema) -> DataFrame:
        """The rows of one written folder, none if there is none."""
        if folder is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{folder}")

    def stage_buckets(self, name: str, df: DataFrame, touched: Iterable[int]) -> Parts:
        """Write the next version of the ``touched`` buckets from rows with a ``bucket``, without making it current."""
        if not touched:
            return {}
        folder = self.stage_folder(name, df)
        held = {int(b) for f in self.files(folder, df.schema) for b in re.findall(r"/bucket=(\d+)/", f)}
        return {b: f"{folder}/bucket={b}" if b in held else None for b in touched}

    def read(self, name: str, schema=None, only: Iterable[int] | None = None, staged: Parts | None = None) -> DataFrame:
        """A table, or ``only`` some buckets of it, as it would be with the ``staged`` parts."""
        parts = self.parts.get(name, {}) | (staged or {})
        paths = [f"{self.root}/{p}" for b, p in parts.items() if p and (only is None or b in only)]
        if not paths:
            if schema is None:
                raise KeyError(name)
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(*paths)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and make it current."""
        self.record({name: self.stage(name, df)})
        return self.read(name)

    def append(self, name: str, rows: DataFrame, key: str) -> DataFrame:
        """Append rows whose ``key`` is not stored yet (a replay appends nothing,
        even if the first attempt stopped before its folder was recorded)."""
        path = f"{self.root}/{name}/log"
        stored = read_or_empty(self.spark, path, rows.schema)
        rows.join(stored.select(key).distinct(), key, "left_anti").select(*rows.columns) \
            .write.mode("append").parquet(path)
        if name not in self.parts:
            self.record({name: {None: f"{name}/log"}})
        return self.read(name)


def conform_mentions(basic: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Basic mention rows in the full mention schema with the stored defaults:
    score from sentiment (else 0), confidence 0, label 'neutral', empty maps,
    items [] when NULL, is_comment guessed from the title (NULL with no title)."""
    empty_map = F.create_map().cast("map<string,double>")
    return basic.select(
        mention_id(F.col("post_id"), F.col("entity")).alias("id"),
        "entity", "post_id", "post_title", "post_text", "created_at",
        F.coalesce(F.col("sentiment"), F.lit(0.0)).alias("sentiment_score"),
        F.lit(0.0).alias("sentiment_confidence"),
        F.lit("neutral").alias("sentiment_label"),
        empty_map.alias("model_scores"),
        empty_map.alias("emotion_scores"),
        F.coalesce(F.col("items"), F.array().cast("array<string>")).alias("items"),
        "url",
        F.col("post_title").contains("Comment on:").alias("is_comment"),
        ts_literal(as_of).alias("loaded_at"),
    )


def one_per_key(batch: DataFrame) -> DataFrame:
    """A batch repeating a key keeps one row, chosen by a fixed order."""
    from ..operators.threads import latest_per_key
    return latest_per_key(batch, MENTION_KEY, [F.col("loaded_at").desc_nulls_last(),
                                              F.col("created_at").asc_nulls_last(),
                                              F.col("post_text").asc_nulls_last()])


def merge_mentions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Next mention table: on a key conflict only the scoring columns are
    replaced (NULLs included); text, time, items, url and load time keep
    their stored values. Keys are never deleted.

    Both sides meet in one full outer join on the key; Spark picks the join
    strategy by their measured sizes.
    """
    s = stored.select(*schemas.MENTION_COLUMNS)
    b = one_per_key(batch.select(*schemas.MENTION_COLUMNS))
    return _merge_rows(s, b)


def _merge_rows(s: DataFrame, b: DataFrame) -> DataFrame:
    s = s.withColumn("_s", F.lit(True))
    b = b.withColumn("_b", F.lit(True))
    s_cols = [F.col(c).alias(f"s_{c}") for c in schemas.MENTION_COLUMNS if c not in MENTION_KEY]
    b_cols = [F.col(c).alias(f"b_{c}") for c in schemas.MENTION_COLUMNS if c not in MENTION_KEY]
    joined = s.select(*MENTION_KEY, "_s", *s_cols).join(
        b.select(*MENTION_KEY, "_b", *b_cols), MENTION_KEY, "full_outer")
    in_batch = F.coalesce(F.col("_b"), F.lit(False))
    in_store = F.coalesce(F.col("_s"), F.lit(False))

    def pick(c: str) -> Column:
        if c in MENTION_KEY:
            return F.col(c)
        if c in SCORE_COLUMNS:
            return F.when(in_batch, F.col(f"b_{c}")).otherwise(F.col(f"s_{c}")).alias(c)
        return F.when(in_store, F.col(f"s_{c}")).otherwise(F.col(f"b_{c}")).alias(c)

    return joined.select(*[pick(c) for c in schemas.MENTION_COLUMNS])


def merge_entities(venues: DataFrame, batch: DataFrame) -> DataFrame:
    """Adds unseen venues; first_mention becomes the lesser of the stored
    value and the batch minimum, NULLs ignored."""
    firsts = batch.groupBy("entity").agg(F.min("created_at").alias("_batch_first"))
    joined = venues.join(firsts, "entity", "full_outer")
    return joined.select(
        "entity", *[c for c in venues.columns if c not in ("entity", "first_mention")],
        F.least("first_mention", "_batch_first").alias("first_mention"),
    ).select(*[c.split(" ")[0] for c in VENUES.split(", ")])


def refresh_entities(venues: DataFrame, stats: DataFrame) -> DataFrame:
    """Statistics of every venue with stored mentions; other venues keep their
    values. first_mention stays as maintained by ``merge_entities``."""
    stats = stats.withColumnRenamed("first_mention", "_first") \
        .withColumn("_has", F.lit(True))
    joined = venues.join(stats.select("entity", "_has", *[F.col(c).alias(f"n_{c}") for c in stats.columns
                                                           if c not in ("entity", "_has")]),
                         "entity", "left")
    has = F.coalesce(F.col("_has"), F.lit(False))
    measured = ["mention_count", "avg_sentiment", "avg_confidence", "positive_count",
                "negative_count", "neutral_count", "last_mention"]
    return joined.select(
        "entity",
        *[F.when(has, F.col(f"n_{c}")).otherwise(F.col(c)).alias(c) for c in measured[:-1]],
        "first_mention",
        F.when(has, F.col("n_last_mention")).otherwise(F.col("last_mention")).alias("last_mention"),
    )


def recompute_daily(daily: DataFrame, rollup: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                    days: int = 7) -> DataFrame:
    """Rows dated from as_of's date minus ``days`` are taken from the ``rollup``
    of all stored mentions; older rows stay."""
    cutoff = A.midnight(as_of).date() - dt.timedelta(days=days)
    recent = rollup.where(F.col("date") >= A.date_lit(cutoff))
    kept = daily.where(F.col("date") < A.date_lit(cutoff))
    return kept.unionByName(recent.select(*kept.columns))


def in_buckets(rows: DataFrame, buckets: int, key: str = "post_id") -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))


def touched_buckets(store: TableStore, keys: DataFrame, key: str = "post_id") -> list[int]:
    """Buckets that hold rows with the keys."""
    return sorted(r["bucket"] for r in in_buckets(keys.select(key), store.buckets, key).select("bucket").distinct().collect())


def mention_sums(mentions: DataFrame) -> DataFrame:
    """What the statistics of the rows' buckets add up from, per day and venue."""
    label = F.col("sentiment_label")
    return mentions.groupBy("bucket", F.to_date("created_at").alias("date"), "entity").agg(
        F.count(F.lit(1)).alias("mentions"), F.count("sentiment_score").alias("scored"),
        F.sum("sentiment_score").alias("score_sum"), F.sum(F.coalesce("sentiment_confidence", F.lit(0.0))).alias("confidence_sum"),
        *[F.count_if(label == name).alias(f"{name}_count") for name in ("positive", "negative", "neutral")],
        F.min("created_at").alias("first_mention"), F.max("created_at").alias("last_mention"))


def _measures() -> list[Column]:
    """The standard measures of a group of sums."""
    return [F.sum("mentions").alias("mention_count"), F.try_divide(F.sum("score_sum"), F.sum("scored")).alias("avg_sentiment"),
            (F.sum("confidence_sum") / F.sum("mentions")).alias("avg_confidence"),
            *[F.sum(f"{name}_count").alias(f"{name}_count") for name in ("positive", "negative", "neutral")]]


def venue_stats(sums: DataFrame) -> DataFrame:
    """``entity_stats`` of the mentions behind the sums."""
    return sums.groupBy("entity").agg(*_measures(), F.min("first_mention").alias("first_mention"),
                                      F.max("last_mention").alias("last_mention"))


def daily_rollup(sums: DataFrame) -> DataFrame:
    """``daily_sentiment`` of the mentions behind the sums."""
    return sums.where("date is not null").groupBy("date", "entity").agg(*_measures())


def stage_mentions(store: TableStore, rows: DataFrame, touched: Iterable[int]) -> dict[str, Parts]:
    """Write the touched buckets of the mention table anew, and their sums."""
    parts = store.stage_buckets("mentions", in_buckets(rows.select(*schemas.MENTION_COLUMNS), store.buckets), touched)
    written = store.read("mentions", schemas.MENTIONS, touched, parts)
    return {"mentions": parts,
            "mention_sums": store.stage_buckets("mention_sums", mention_sums(in_buckets(written, store.buckets)), touched)}


def stage_merge(store: TableStore, batch: DataFrame) -> dict[str, Parts]:
    """Merge a batch into the buckets of the mention table that hold its texts."""
    touched = touched_buckets(store, batch)
    return stage_mentions(store, merge_mentions(store.read("mentions", schemas.MENTIONS, touched), batch), touched)


def quality_run_row(report: DataFrame, batch: DataFrame, run_id: str,
                    processed_at: dt.datetime) -> DataFrame:
    """One run-log row from a quality report and the batch's mentions."""
    from ..functions.frames import stack_one_row_aggregates
    counts = batch.agg(F.count(F.lit(1)).alias("_mentions"), F.countDistinct("entity").alias("_entities"))
    rep = report.select(*[F.col(c).alias(f"r_{c}") for c in report.columns],
                        F.to_json(F.struct(*report.columns)).alias("_json"))
    row = stack_one_row_aggregates(rep, counts)
    return row.select(
        F.lit(run_id).alias("run_id"),
        ts_literal(processed_at).alias("processing_date"),
        F.coalesce("r_total", F.lit(0)).cast("long").alias("total_posts_processed"),
        F.coalesce("r_valid", F.lit(0)).cast("long").alias("valid_posts"),
        F.coalesce("r_invalid", F.lit(0)).cast("long").alias("invalid_posts"),
        F.coalesce("r_spam", F.lit(0)).cast("long").alias("spam_filtered"),
        F.coalesce("r_duplicates", F.lit(0)).cast("long").alias("duplicates_filtered"),
        F.coalesce("_mentions", F.lit(0)).cast("long").alias("mentions_found"),
        F.coalesce("_entities", F.lit(0)).cast("long").alias("unique_entities"),
        F.col("r_avg_confidence").cast("double").alias("average_confidence"),
        F.col("r_quality_score").cast("double").alias("data_quality_score"),
        F.col("_json").alias("metrics_details"),
    )


def snapshot_row(mentions: DataFrame, runs: DataFrame, as_of: dt.datetime, created_at: dt.datetime) -> DataFrame:
    snap = A.analytics_snapshot(mentions, runs, as_of)
    return snap.select(
        "analysis_date", "total_mentions", F.col("active_entities").alias("unique_entities"),
        F.col("avg_sentiment").alias("avg_sentiment_score"),
        F.col("distribution").alias("sentiment_distribution"),
        "top_entities", "trending_items", "data_quality_score",
        ts_literal(created_at).alias("created_at"),
    )


def load_batch(store: TableStore, batch: DataFrame, report: DataFrame, run_id: str,
               as_of: dt.datetime = DEFAULT_AS_OF, processed_at: dt.datetime | None = None) -> DataFrame:
    """Load one processed batch: upsert venues, mentions and the daily
    rollup, refresh venue statistics, append the run and a snapshot.
    Returns one row: mentions_loaded, quality_score, new_entities."""
    processed_at = processed_at or as_of
    spark = store.spark
    batch = spark.createDataFrame([], schemas.MENTIONS).unionByName(batch.select(*schemas.MENTION_COLUMNS))
    changes = stage_merge(store, batch)
    sums = store.read("mention_sums", SUMS, staged=changes["mention_sums"])
    venues = refresh_entities(merge_entities(store.read("venues", VENUES), batch), venue_stats(sums))
    changes["venues"] = store.stage("venues", venues)
    daily = recompute_daily(store.read("daily_sentiment", DAILY), daily_rollup(sums), as_of)
    changes["daily_sentiment"] = store.stage("daily_sentiment", daily)
    store.record(changes)
    mentions = store.read("mentions", schemas.MENTIONS)
    runs_row = quality_run_row(report, batch, run_id, processed_at)
    runs = store.append("quality_runs", runs_row, "run_id")
    snap = snapshot_row(mentions, runs, as_of, processed_at)
    store.append("snapshots", snap, "created_at")
    from ..functions.frames import stack_one_row_aggregates
    counts = batch.agg(F.count(F.lit(1)).alias("mentions_loaded"),
                       F.countDistinct("entity").alias("new_entities"))
    return stack_one_row_aggregates(counts, report.select(F.col("quality_score"))).select(
        F.col("mentions_loaded").cast("long"), F.col("quality_score").cast("double"),
        F.col("new_entities").cast("long"))


def load_full_refresh(store: TableStore, basic: DataFrame) -> DataFrame:
    """Replace the basic mention table and the venue list with a new batch
    and report per-venue counts. An empty batch leaves both tables as they
    were and reports nothing."""
    if basic.isEmpty():
        return A.entity_stats_basic(basic.limit(0))
    rows = store.publish("mentions_basic", basic.select(*schemas.BASIC_MENTION_COLUMNS))
    store.publish("venue_names", rows.select("entity").distinct())
    return A.entity_stats_basic(rows)
