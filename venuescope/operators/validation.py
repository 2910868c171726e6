"""Record validators.

Each validator returns its input plus an ``errors`` array holding the codes
of the failed rules, in a fixed order, so one pass yields both the accepted
and the quarantined rows. Rules are column expressions; nothing leaves the
JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF
from ..functions.text import collapse_ws, strip_ws

ID_PATTERN = r"^[a-z0-9]{1,10}\z"
# Earliest accepted thread time: 2005-06-23 00:00 UTC.
EARLIEST_POST = dt.datetime(2005, 6, 23, tzinfo=dt.timezone.utc)
REMOVED_BODIES = ["[deleted]", "[removed]", ""]
MODEL_NAMES = ["vader", "textblob", "roberta"]
LABEL_DOMAIN = ["positive", "negative", "neutral"]


def error_codes(*rules: tuple[str, Column]) -> Column:
    """The codes whose rule holds, in the given order (NULL counts as false)."""
    return F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in rules]))


def bad_id(c: Column) -> Column:
    return c.isNull() | ~c.rlike(ID_PATTERN)


def _len_outside(c: Column, lo: int, hi: int) -> Column:
    n = F.length(c)
    return (n < lo) | (n > hi)


def comment_rules(c: Column) -> list[tuple[str, Column]]:
    """Rules for one comment struct (id, body, created_utc, score)."""
    body = c["body"]
    cleaned = F.lower(strip_ws(body))
    t = c["created_utc"]
    return [
        ("bad_id", c.isNull() | bad_id(c["id"])),
        ("bad_body", c.isNull() | body.isNull() | _len_outside(body, 1, 10_000)
         | cleaned.isin(REMOVED_BODIES)),
        ("bad_time", c.isNull() | t.isNull() | F.isnan(t) | (t <= 0)),
    ]


def comment_fails(c: Column) -> Column:
    out = F.lit(False)
    for _, cond in comment_rules(c):
        out = out | F.coalesce(cond, F.lit(False))
    return out


def validate_comments(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per nested comment element and per reply, with its errors."""
    nested = (posts.select(F.col("id").alias("post_id"), "fetched_at",
                           F.explode("comments").alias("c"))
              .select(F.lit("nested").alias("source"), "post_id", F.col("c.id").alias("id"),
                      "fetched_at", error_codes(*comment_rules(F.col("c"))).alias("errors")))
    flat = replies.select(F.lit("reply").alias("source"), "post_id", "id", "fetched_at",
                          error_codes(*comment_rules(F.struct(*[F.col(f) for f in (
                              "id", "body", "created_utc", "score")]))).alias("errors"))
    return nested.unionByName(flat)


def post_rules(as_of: dt.datetime = DEFAULT_AS_OF, check_comments: bool = True) -> list[tuple[str, Column]]:
    t = F.col("created_utc")
    title = F.col("title")
    url = F.col("url")
    rules = [
        ("bad_id", bad_id(F.col("id"))),
        ("bad_title", title.isNull() | _len_outside(title, 1, 500)),
        ("bad_body", F.length(F.coalesce(F.col("selftext"), F.lit(""))) > 40_000),
        ("bad_time", t.isNull() | F.isnan(t) | (t < F.lit(EARLIEST_POST.timestamp()))
         | (t > F.lit(as_of.timestamp()))),
        ("bad_url", url.isNull() | ~(url.startswith("http://") | url.startswith("https://"))),
    ]
    if check_comments:
        rules.append(("bad_comment", F.coalesce(F.exists("comments", comment_fails), F.lit(False))))
    return rules


def validate_posts(posts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every crawled thread row with the codes of the thread rules it fails."""
    return posts.withColumn("errors", error_codes(*post_rules(as_of)))


def mention_rules() -> list[tuple[str, Column]]:
    entity = F.col("entity")
    title = F.col("post_title")
    bare_title = F.regexp_replace(title, r"^Comment on: ", "")
    score = F.col("sentiment_score")
    conf = F.col("sentiment_confidence")
    models = F.col("model_scores")
    return [
        ("bad_entity", entity.isNull() | (F.length(entity) > 255) | (F.length(collapse_ws(entity)) < 2)),
        ("bad_post_id", F.col("post_id").isNull() | _len_outside(F.col("post_id"), 1, 10)),
        ("bad_title", title.isNull() | _len_outside(bare_title, 1, 500)),
        ("bad_text", F.length(F.col("post_text")) > 40_000),
        ("missing_time", F.col("created_at").isNull()),
        ("missing_url", F.col("url").isNull()),
        ("bad_score", F.isnan(score) | (score < -1) | (score > 1)),
        ("bad_confidence", F.isnan(conf) | (conf < 0) | (conf > 1)),
        ("bad_label", F.col("sentiment_label").isNull() | ~F.col("sentiment_label").isin(LABEL_DOMAIN)),
        ("bad_models", F.exists(F.map_keys(models), lambda k: ~k.isin(MODEL_NAMES))
         | F.exists(F.map_values(models), lambda v: v.isNull() | F.isnan(v) | (v < -1) | (v > 1))),
    ]


def validate_mentions(mentions: DataFrame) -> DataFrame:
    """Conformed mention rows with the codes of the mention rules they fail."""
    return mentions.withColumn("errors", error_codes(*mention_rules()))


def quality_run_rules() -> list[tuple[str, Column]]:
    counters = ["total_posts_processed", "valid_posts", "invalid_posts", "spam_filtered",
                "duplicates_filtered", "mentions_found", "unique_entities"]
    negative = F.lit(False)
    for c in counters:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    conf = F.col("average_confidence")
    return [
        ("negative_count", negative),
        ("valid_exceeds_total", F.col("valid_posts") > F.col("total_posts_processed")),
        ("invalid_exceeds_total", F.col("invalid_posts") > F.col("total_posts_processed")),
        ("bad_confidence", conf.isNotNull() & (F.isnan(conf) | (conf < 0) | (conf > 1))),
    ]


def validate_quality_runs(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", "processing_date", error_codes(*quality_run_rules()).alias("errors"))


def clean_items(items: Column) -> Column:
    """Items stripped, lower-cased, without blanks, deduplicated and sorted."""
    return F.array_sort(F.array_distinct(F.filter(
        F.transform(F.coalesce(items, F.array().cast("array<string>")),
                    lambda x: F.lower(strip_ws(x))),
        lambda x: x.isNotNull() & (x != ""))))


def clean_mentions(mentions: DataFrame) -> DataFrame:
    """Venue names with white space collapsed and items cleaned.
    Cleaning twice changes nothing."""
    return (mentions.withColumn("entity", collapse_ws(F.col("entity")))
            .withColumn("items", clean_items(F.col("items"))))


def check_constraints(mentions: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Violations per integrity rule of the mention table, all rules listed.

    One aggregate pass counts every rule. The venue foreign key is a left
    join against the gazetteer, a fixed small dimension that Spark
    broadcasts by its size estimate.
    """
    score = F.col("sentiment_score")
    conf = F.col("sentiment_confidence")
    label = F.col("sentiment_label")
    known = (gazetteer.select("entity").where(F.col("entity").isNotNull()).distinct()
             .withColumn("_known", F.lit(True)))
    flagged = mentions.join(known, "entity", "left")
    counts = flagged.agg(
        F.count_if(F.col("entity").isNull()).alias("entity_not_null"),
        F.count_if(F.col("post_id").isNull()).alias("post_id_not_null"),
        F.count_if(F.col("created_at").isNull()).alias("created_at_not_null"),
        F.count_if(score.isNotNull() & ((score < -1) | (score > 1) | F.isnan(score))).alias("score_range"),
        F.count_if(conf.isNotNull() & ((conf < 0) | (conf > 1) | F.isnan(conf))).alias("confidence_range"),
        F.count_if(label.isNotNull() & ~label.isin(LABEL_DOMAIN)).alias("label_domain"),
        (F.count(F.lit(1)) - F.countDistinct(F.struct("post_id", "entity"))).alias("unique_key"),
        F.count_if(F.col("entity").isNotNull() & F.col("_known").isNull()).alias("entity_known"),
    )
    names = ["entity_not_null", "post_id_not_null", "created_at_not_null", "score_range",
             "confidence_range", "label_domain", "unique_key", "entity_known"]
    return (counts.select(*[F.col(n).cast("long") for n in names])
            .unpivot([], names, "rule", "violations"))
