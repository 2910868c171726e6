"""Declared schemas of the crawl inputs and of the tables the jobs maintain.

Every input is read with its declared schema, so nothing is inferred from the
data and a dump with a drifting layout fails loudly instead of silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

COMMENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("score", T.LongType()),
])

POSTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("score", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("comments", T.ArrayType(COMMENT)),
    T.StructField("listing", T.StringType()),
    T.StructField("listing_rank", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

REPLIES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("score", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

GAZETTEER = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("specialties", T.ArrayType(T.StringType())),
])

TERM_LISTS = T.StructType([
    T.StructField("list", T.StringType()),
    T.StructField("term", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

ANNOTATIONS = T.StructType([
    T.StructField("annotation_id", T.LongType()),
    T.StructField("text_id", T.StringType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("annotated_at", T.TimestampType()),
])

APP_LOG = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("level", T.StringType()),
    T.StructField("logger", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("message", T.StringType()),
    T.StructField("run_id", T.StringType()),
])

QUALITY_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("processing_date", T.TimestampType()),
    T.StructField("total_posts_processed", T.LongType()),
    T.StructField("valid_posts", T.LongType()),
    T.StructField("invalid_posts", T.LongType()),
    T.StructField("spam_filtered", T.LongType()),
    T.StructField("duplicates_filtered", T.LongType()),
    T.StructField("mentions_found", T.LongType()),
    T.StructField("unique_entities", T.LongType()),
    T.StructField("average_confidence", T.DoubleType()),
    T.StructField("data_quality_score", T.DoubleType()),
    T.StructField("metrics_details", T.StringType()),
])

TOP_ENTITY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("mentions", T.LongType()),
    T.StructField("sentiment", T.DoubleType()),
])

TRENDING_ITEM = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("count", T.LongType()),
])

SNAPSHOTS = T.StructType([
    T.StructField("analysis_date", T.DateType()),
    T.StructField("total_mentions", T.LongType()),
    T.StructField("unique_entities", T.LongType()),
    T.StructField("avg_sentiment_score", T.DoubleType()),
    T.StructField("sentiment_distribution", T.MapType(T.StringType(), T.LongType())),
    T.StructField("top_entities", T.ArrayType(TOP_ENTITY)),
    T.StructField("trending_items", T.ArrayType(TRENDING_ITEM)),
    T.StructField("data_quality_score", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

SCORE_MAP = T.MapType(T.StringType(), T.DoubleType())

# The full mention table: one row per (post_id, entity).
MENTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("post_title", T.StringType()),
    T.StructField("post_text", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("sentiment_confidence", T.DoubleType()),
    T.StructField("sentiment_label", T.StringType()),
    T.StructField("model_scores", SCORE_MAP),
    T.StructField("emotion_scores", SCORE_MAP),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("url", T.StringType()),
    T.StructField("is_comment", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampType()),
])

MENTION_COLUMNS = [f.name for f in MENTIONS.fields]

# The basic job's mention rows, before conforming.
BASIC_MENTIONS = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("post_title", T.StringType()),
    T.StructField("post_text", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("sentiment", T.DoubleType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("url", T.StringType()),
])

BASIC_MENTION_COLUMNS = [f.name for f in BASIC_MENTIONS.fields]

# Columns a display of mentions shows.
MENTION_VIEW_COLUMNS = [
    "post_id", "entity", "post_title", "post_text", "created_at", "sentiment_score",
    "sentiment_confidence", "sentiment_label", "items", "url", "is_comment",
]

STANDARD_MEASURES = [
    "mention_count", "avg_sentiment", "avg_confidence",
    "positive_count", "negative_count", "neutral_count",
]
