"""Stream jobs: the mention table, venue statistics and daily rollup kept
current from crawled files as they arrive, and reply de-duplication.

Thread copies and replies stream in as files, in any order. Each micro-batch
is handled in ``foreachBatch``: its rows join two append-only logs, and the
texts that they bear on are processed again from the logs, version by
version. That is the whole thread for a new thread copy, and the one comment
for a new reply. The stored version rows of those texts are replaced, and the
mention table, the venue statistics and the rollup follow from them, so the
result depends on what has arrived, not on when.

All state lies in hash buckets: the logs by thread, everything else by text. A
micro-batch reads and writes only the buckets of the threads and texts that it
touches, and statistics are added up from sums that are stored per bucket.

A batch writes new folders and then records them, with its epoch, at once. A
batch whose epoch is already recorded is skipped, and what an unfinished batch
wrote is never read, so replays after a failure or restart change nothing;
progress through the input is tracked by the stream's checkpoint.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from .. import schemas
from ..config import DEFAULT_AS_OF, Vocabulary
from ..operators import analytics as A
from ..operators.eventlog import running_total
from ..operators.threads import latest_per_key
from ..plans import store as S
from ..plans.mention_jobs import fold_versions, process_versions, version_order

LATE_AFTER = "INTERVAL 7 DAYS"
VERSION_ROWS = StructType([*schemas.MENTIONS.fields, StructField("vtime", TimestampType()),
                           StructField("thread_id", StringType())])


@dataclass
class StreamStore(S.TableStore):
    """Tables of one stream, and logs with one part per micro-batch."""

    def applied(self, epoch: int) -> bool:
        return epoch in self.parts.get("epochs", {})

    def log(self, name: str, rows: DataFrame, epoch: int, key: str) -> S.Parts:
        """Write the rows of a micro-batch to a log, by buckets of ``key``."""
        folder = self.stage_folder(name, S.in_buckets(rows, self.buckets, key))
        return {epoch: folder if self.files(folder, rows.schema) else None}

    def read_log(self, name: str, schema: StructType, staged: S.Parts, key: str, threads: DataFrame) -> DataFrame:
        """Logged rows of some threads, from the buckets that hold them."""
        only = S.touched_buckets(self, threads.withColumnRenamed(threads.columns[0], key), key)
        paths = [f"{self.root}/{p}" for p in (self.parts.get(name, {}) | staged).values() if p]
        if not paths:
            return self.spark.createDataFrame([], schema)
        in_parts = StructType([*schema.fields, StructField("bucket", IntegerType())])
        rows = (self.spark.read.schema(in_parts).option("basePath", f"{self.root}/{name}").parquet(*paths)
                .where(F.col("bucket").isin(only)))
        return rows.join(threads.toDF(key), key, "left_semi").select(*schema.fieldNames())


def late_rule(rows: DataFrame) -> DataFrame:
    """Version rows with their lateness threshold: the largest created_at
    among mentions of versions fetched strictly earlier, minus seven days.
    The prefix maximum over versions is skew-safe (see ``running_total``)."""
    per_version = rows.groupBy("vtime").agg(F.max("created_at").alias("vmax"))
    prior = running_total(per_version, [], ["vtime"], F.col("vmax"), "before", how="max", inclusive=False)
    return rows.join(prior.select("vtime", (F.col("before") - F.expr(LATE_AFTER)).alias("threshold")), "vtime", "left")


def daily_on_time(rows: DataFrame) -> DataFrame:
    """Daily rollup of version rows: late ones are ignored, and each mention
    counts once, with its first version on time."""
    on_time = late_rule(rows).where(F.col("threshold").isNull() | (F.col("created_at") >= F.col("threshold")))
    firsts = on_time.groupBy("post_id", "entity").agg(F.min_by(
        F.struct("created_at", "sentiment_score", "sentiment_confidence", "sentiment_label"),
        version_order()).alias("r"))
    return A.daily_sentiment(firsts.select("post_id", "entity", "r.*"))


class MentionStream:
    """Keeps the mention table current from the streams of crawled thread
    copies and replies, which are read as one stream of events."""

    def __init__(self, spark: SparkSession, posts: "FileStream", replies: "FileStream", state_dir: str,
                 vocab: Vocabulary, as_of: dt.datetime = DEFAULT_AS_OF):
        self.spark = spark
        self.posts = posts
        self.replies = replies
        self.state_dir = state_dir
        self.vocab = vocab
        self.as_of = as_of
        self.tables = StreamStore(spark, f"{state_dir}/tables")

    def apply(self, batch: DataFrame, epoch: int) -> None:
        t = self.tables
        if t.applied(epoch) or batch.isEmpty():
            return
        logs = {"posts": t.log("posts", batch.where(F.col("kind") == "post").select("post.*"), epoch, "id"),
                "replies": t.log("replies", batch.where(F.col("kind") == "reply").select("reply.*"), epoch, "post_id")}
        new_posts, new_replies = (t.read_part(logs[n][epoch], s) for n, s in (("posts", schemas.POSTS), ("replies", schemas.REPLIES)))
        columns = VERSION_ROWS.fieldNames()
        if t.parts.get("epochs"):
            rows, touched = self._renewed_rows(logs, new_posts, new_replies)
        else:
            # Nothing came before: every text is new, and no stored row has to be found or kept.
            rows, touched = process_versions(new_posts, new_replies, self.vocab, self.as_of), range(t.buckets)
        versions = t.stage_buckets("version_rows", S.in_buckets(rows.select(*columns), t.buckets), touched)
        mentions = fold_versions(t.read("version_rows", VERSION_ROWS, touched, versions))
        t.record(logs | S.stage_mentions(t, mentions, touched) | {"version_rows": versions, "epochs": {epoch: None}})

    def _renewed_rows(self, logs: dict[str, S.Parts], new_posts: DataFrame, new_replies: DataFrame) -> tuple[DataFrame, list[int]]:
        """The version rows of all buckets that hold texts which new copies bear on, and these buckets."""
        t = self.tables
        renewed = new_posts.select(F.col("id").alias("post_id")).distinct()
        answered = new_replies.select("post_id", "id").distinct()

        def affected(comments: DataFrame) -> DataFrame:
            """Comments of renewed threads and comments with a new copy."""
            return comments.join(renewed, "post_id", "left_semi").unionByName(
                comments.join(renewed, "post_id", "left_anti").join(answered, ["post_id", "id"], "left_semi"))

        threads = renewed.union(answered.select("post_id")).distinct()
        posts = t.read_log("posts", schemas.POSTS, logs["posts"], "id", threads)
        replies = affected(t.read_log("replies", schemas.REPLIES, logs["replies"], "post_id", threads))
        whole = renewed.withColumnRenamed("post_id", "thread_id")
        # Threads that only have new replies yield the rows that are stored already.
        rows = process_versions(posts, replies, self.vocab, self.as_of, scope=affected)
        rows = rows.where(F.col("is_comment")).unionByName(
            rows.where(~F.col("is_comment")).join(whole, "thread_id", "left_semi"))

        # The logs name every text that these threads ever had.
        own = posts.join(renewed.toDF("id"), "id", "left_semi")
        texts = own.select("id").union(own.select(F.explode("comments.id"))).union(replies.select("id")).toDF("post_id")
        touched = S.touched_buckets(t, texts)
        columns = VERSION_ROWS.fieldNames()
        single = answered.select(F.col("post_id").alias("thread_id"), F.col("id").alias("post_id"))
        kept = (t.read("version_rows", VERSION_ROWS, touched).join(whole, "thread_id", "left_anti")
                .join(single, ["thread_id", "post_id"], "left_anti"))
        return kept.select(*columns).unionByName(rows.select(*columns)), touched

    def events(self) -> DataFrame:
        """Thread copies and replies as one stream of tagged events."""
        posts = self.posts.read(self.spark, schemas.POSTS)
        replies = self.replies.read(self.spark, schemas.REPLIES)
        post_events = posts.select(F.lit("post").alias("kind"), F.struct(*posts.columns).alias("post"),
                                   F.lit(None).cast(schemas.REPLIES).alias("reply"))
        reply_events = replies.select(F.lit("reply").alias("kind"), F.lit(None).cast(schemas.POSTS).alias("post"),
                                      F.struct(*replies.columns).alias("reply"))
        return post_events.unionByName(reply_events)

    def run(self) -> None:
        """Process every file available now, then stop."""
        query = (self.events().writeStream.foreachBatch(self.apply)
                 .option("checkpointLocation", f"{self.state_dir}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def mentions(self) -> DataFrame:
        return self.tables.read("mentions", schemas.MENTIONS)

    def entity_stats(self) -> DataFrame:
        return S.venue_stats(self.tables.read("mention_sums", S.SUMS))

    def daily(self) -> DataFrame:
        return daily_on_time(self.tables.read("version_rows", VERSION_ROWS))


def one_per_fetch(replies: DataFrame) -> DataFrame:
    """Of the copies of a reply with the same fetch time, one, whatever their order."""
    return latest_per_key(replies, ["id", "fetched_at"], [F.asc_nulls_first(c) for c in ("post_id", "body", "created_utc", "score")])


def new_copies(copies: DataFrame) -> DataFrame:
    """Copies that count: each later than the one that counted before it by more
    than the horizon. ``copies`` holds all fetch times of its replies."""
    def add(kept, time):
        last = F.try_element_at(kept, F.lit(-1))
        return F.when(last.isNull() | (time > last + F.expr(LATE_AFTER)), F.concat(kept, F.array(time))).otherwise(kept)

    times = F.aggregate(F.sort_array(F.collect_list("fetched_at")), F.array().cast("array<timestamp>"), add)
    kept = copies.groupBy(F.col("id").alias("_id")).agg(times.alias("_times")).select("_id", F.explode("_times").alias("_time"))
    return copies.join(kept, F.col("id").eqNullSafe(F.col("_id")) & (F.col("fetched_at") == F.col("_time")), "left_semi")


def dedupe_replies_stream(spark: SparkSession, replies: "FileStream", state_dir: str) -> DataFrame:
    """The replies without copies fetched again within seven days.

    Files may come in any order: an older copy that arrives late counts, and then
    others may not. So the copies seen are stored in buckets of their ids, and a
    micro-batch decides anew for the buckets that hold its replies.
    """
    store = StreamStore(spark, f"{state_dir}/tables")

    def apply(batch: DataFrame, epoch: int) -> None:
        if store.applied(epoch) or batch.isEmpty():
            return
        touched = S.touched_buckets(store, batch, "id")
        known = one_per_fetch(store.read("copies", schemas.REPLIES, touched).unionByName(batch))
        copies = store.stage_buckets("copies", S.in_buckets(known, store.buckets, "id"), touched)
        kept = new_copies(store.read("copies", schemas.REPLIES, touched, copies))
        store.record({"copies": copies, "kept": store.stage_buckets("kept", S.in_buckets(kept, store.buckets, "id"), touched),
                      "epochs": {epoch: None}})

    query = (replies.read(spark, schemas.REPLIES).writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return store.read("kept", schemas.REPLIES)


@dataclass(frozen=True)
class FileStream:
    """Parquet files arriving under ``path``, which may be a glob pattern, at
    most ``max_files`` of them in one micro-batch (all that are there if None)."""

    path: str
    max_files: int | None = None

    def read(self, spark: SparkSession, schema) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(self.path)


def crawl_streams(base_dir: str) -> tuple[FileStream, FileStream]:
    """The thread and reply streams of a crawl folder.

    The patterns match one file as well as a folder of part files.
    """
    return FileStream(f"{base_dir}/posts.parque[t]"), FileStream(f"{base_dir}/replies.parque[t]")
