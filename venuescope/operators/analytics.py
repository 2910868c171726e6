"""Analytic queries over the mention table.

Every aggregate is a ``groupBy`` with partial (map-side) aggregation, so the
shuffle carries one partial row per key and map task, however skewed the
venues are. Top-k reports sort only the aggregated rows, which are bounded by
the number of venues, items or labels.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, LABELS
from ..functions.frames import stack_one_row_aggregates
from ..functions.sentiment import display_label, sentiment_label

GRANULARITY_UNITS = {"daily": "day", "weekly": "week", "monthly": "month"}


def ts_lit(when: dt.datetime) -> Column:
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((when - epoch) // dt.timedelta(microseconds=1)))


def date_lit(day: dt.date) -> Column:
    return F.make_date(F.lit(day.year), F.lit(day.month), F.lit(day.day))


def midnight(when: dt.datetime) -> dt.datetime:
    when = when.astimezone(dt.timezone.utc)
    return dt.datetime(when.year, when.month, when.day, tzinfo=dt.timezone.utc)


def standard_measures() -> list[Column]:
    """Count, mean score, mean confidence (NULL as 0) and label counts."""
    label = F.col("sentiment_label")
    return [
        F.count(F.lit(1)).alias("mention_count"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.avg(F.coalesce(F.col("sentiment_confidence"), F.lit(0.0))).alias("avg_confidence"),
        F.count_if(label == "positive").alias("positive_count"),
        F.count_if(label == "negative").alias("negative_count"),
        F.count_if(label == "neutral").alias("neutral_count"),
    ]


def entity_stats(mentions: DataFrame) -> DataFrame:
    """Standard measures plus first and last mention time per venue."""
    return mentions.groupBy("entity").agg(
        *standard_measures(),
        F.min("created_at").alias("first_mention"),
        F.max("created_at").alias("last_mention"),
    )


def entity_stats_basic(basic_mentions: DataFrame) -> DataFrame:
    """Mention count and mean sentiment per venue of the basic job."""
    return basic_mentions.groupBy("entity").agg(
        F.count(F.lit(1)).alias("mention_count"), F.avg("sentiment").alias("avg_sentiment"))


def daily_sentiment(mentions: DataFrame) -> DataFrame:
    """Standard measures per UTC day and venue."""
    return (mentions.where(F.col("created_at").isNotNull())
            .groupBy(F.to_date("created_at").alias("date"), "entity")
            .agg(*standard_measures()))


def restrict_entities(mentions: DataFrame, entities: Sequence[str] = ()) -> DataFrame:
    """Mentions of the listed venues (exact names); an empty list keeps all."""
    if not entities:
        return mentions
    return mentions.where(F.col("entity").isin(list(entities)))


def in_window(as_of: dt.datetime, days: int) -> Column:
    start = as_of - dt.timedelta(days=days)
    return F.col("created_at").between(ts_lit(start), ts_lit(as_of))


def sentiment_trends(mentions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30,
                     granularity: str = "daily", entities: Sequence[str] = ()) -> DataFrame:
    """Standard measures per (time bucket, venue) over [as_of - days, as_of]."""
    if not 1 <= days <= 365:
        raise ValueError("days must be within 1..365")
    if granularity not in GRANULARITY_UNITS:
        raise ValueError(f"granularity must be one of {sorted(GRANULARITY_UNITS)}")
    rows = restrict_entities(mentions, entities).where(in_window(as_of, days))
    bucket = F.date_trunc(GRANULARITY_UNITS[granularity], F.col("created_at"))
    return (rows.groupBy(bucket.alias("bucket"), "entity").agg(*standard_measures())
            .orderBy(F.col("bucket").desc(), F.col("mention_count").desc(), F.col("entity")))


def trend_summary(trends: DataFrame, days: int) -> DataFrame:
    """Total mentions, mention-weighted mean sentiment, period and venues."""
    total = F.sum("mention_count")
    weighted = F.sum(F.col("mention_count") * F.col("avg_sentiment"))
    return trends.agg(
        F.coalesce(total, F.lit(0)).cast("long").alias("total_mentions"),
        F.try_divide(weighted, total).alias("avg_sentiment"),
        F.lit(days).cast("long").alias("period_days"),
        F.countDistinct("entity").cast("long").alias("entities_analyzed"),
    )


def compare_entities(mentions: DataFrame, entities: Sequence[str], days: int = 30,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Standard measures for 2 to 10 listed venues over the trailing window."""
    if not 2 <= len(entities) <= 10:
        raise ValueError("compare 2 to 10 venues")
    if not 1 <= days <= 365:
        raise ValueError("days must be within 1..365")
    rows = mentions.where(F.col("entity").isin(list(entities)) & in_window(as_of, days))
    return rows.groupBy("entity").agg(*standard_measures())


# Requested metric name -> compared column. Aliases accept the names callers use.
RANK_METRICS = {
    "mentions": "mention_count",
    "total_mentions": "mention_count",
    "sentiment": "avg_sentiment",
    "avg_sentiment": "avg_sentiment",
    "confidence": "avg_confidence",
    "avg_confidence": "avg_confidence",
    "positive_count": "positive_count",
    "negative_count": "negative_count",
    "neutral_count": "neutral_count",
}


def rank_entities(compared: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Rank of each compared venue on each requested metric (unknown ones skipped)."""
    wanted = [m for m in dict.fromkeys(metrics) if m in RANK_METRICS]
    if not wanted:
        return compared.select(
            F.lit(None).cast("string").alias("metric"), F.col("entity"),
            F.lit(None).cast("double").alias("value"), F.lit(None).cast("long").alias("rank")).limit(0)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(RANK_METRICS[m]).cast("double").alias("value"))
        for m in wanted]))
    long = compared.select("entity", pairs.alias("p")).select("p.metric", "entity", "p.value")
    w = Window.partitionBy("metric").orderBy(F.col("value").desc_nulls_last(), F.col("entity"))
    return long.withColumn("rank", F.row_number().over(w).cast("long"))


def period_summary(mentions: DataFrame, start: dt.date | None = None,
                   end: dt.date | None = None) -> DataFrame:
    """Headline summary for a date range, or all time when the range is empty.

    Period and all-time aggregates come from one pass; ``fallback`` says
    which one is reported.
    """
    day = F.to_date("created_at")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (day >= date_lit(start))
    if end is not None:
        cond = cond & (day <= date_lit(end))
    both = mentions.agg(
        F.count_if(cond).alias("p_n"),
        F.countDistinct(F.when(cond, F.col("entity"))).alias("p_entities"),
        F.avg(F.when(cond, F.col("sentiment_score"))).alias("p_avg"),
        F.avg(F.when(cond, F.col("sentiment_confidence"))).alias("p_conf"),
        F.count(F.lit(1)).alias("a_n"),
        F.countDistinct("entity").alias("a_entities"),
        F.avg("sentiment_score").alias("a_avg"),
        F.avg("sentiment_confidence").alias("a_conf"),
    )
    fallback = F.col("p_n") == 0

    def pick(p: str, a: str) -> Column:
        return F.when(fallback, F.col(a)).otherwise(F.col(p))

    avg = pick("p_avg", "a_avg")
    return both.select(
        pick("p_entities", "a_entities").cast("long").alias("unique_entities"),
        pick("p_n", "a_n").cast("long").alias("total_mentions"),
        avg.alias("avg_sentiment"),
        sentiment_label(avg).alias("avg_label"),
        pick("p_conf", "a_conf").alias("avg_confidence"),
        fallback.alias("fallback"),
    )


def label_counts(mentions: DataFrame) -> DataFrame:
    """Mentions per sentiment label, all three labels, zeros included."""
    counts = mentions.agg(*[F.count_if(F.col("sentiment_label") == lab).alias(lab) for lab in LABELS])
    return counts.unpivot([], list(LABELS), "label", "mentions").select(
        "label", F.col("mentions").cast("long"))


def label_distribution(mentions: DataFrame, start: dt.date | None = None,
                       end: dt.date | None = None) -> DataFrame:
    """Count and share (percent, one decimal, halves away from zero) per label."""
    day = F.to_date("created_at")
    rows = mentions
    if start is not None:
        rows = rows.where(day >= date_lit(start))
    if end is not None:
        rows = rows.where(day <= date_lit(end))
    per_label = rows.groupBy(F.col("sentiment_label").alias("label")).agg(
        F.count(F.lit(1)).alias("mentions"))
    # The aggregated rows are one per label, so the total over them is tiny.
    total = F.sum("mentions").over(Window.partitionBy())
    tenths = F.floor((F.col("mentions") * 2000 + total) / (total * 2))
    return (per_label.withColumn("pct", tenths.cast("double") / 10.0)
            .orderBy(F.col("mentions").desc(), F.col("label")))


def shorten(item: Column, width: int = 25, keep: int = 22) -> Column:
    return F.when(F.length(item) > width, F.concat(F.substring(item, 1, keep), F.lit("..."))).otherwise(item)


def entity_items(mentions: DataFrame, per_entity: int = 3) -> DataFrame:
    """First ``per_entity`` of the sorted distinct items of each venue.

    Items are deduplicated per venue before ranking, so each venue keeps at
    most one row per known item term.
    """
    pairs = (mentions.select("entity", F.explode("items").alias("item"))
             .where(F.col("item").isNotNull()).distinct())
    w = Window.partitionBy("entity").orderBy("item")
    firsts = pairs.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= per_entity)
    return firsts.groupBy("entity").agg(
        F.array_sort(F.collect_list(F.struct("_pos", "item"))).alias("_items")
    ).select("entity", F.transform("_items", lambda s: s["item"]).alias("items"))


def top_entities_items(mentions: DataFrame, k: int = 15, per_entity: int = 3) -> DataFrame:
    stats = mentions.groupBy("entity").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.avg("sentiment_confidence").alias("avg_confidence"),
    )
    top = stats.orderBy(F.col("mentions").desc(), F.col("entity")).limit(k)
    items = entity_items(mentions.join(top.select("entity"), "entity", "left_semi"), per_entity)
    shown = F.transform(F.col("items"), lambda x: shorten(x))
    joined = top.join(items, "entity", "left").select(
        "entity", "mentions", "avg_sentiment", "avg_confidence",
        F.when(F.coalesce(F.size("items"), F.lit(0)) <= 0, F.lit("N/A"))
        .otherwise(F.array_join(shown, ", ")).alias("items"))
    w = Window.orderBy(F.col("mentions").desc(), F.col("entity"))
    return joined.select(F.row_number().over(w).cast("long").alias("rank"), "*")


def trending_items(mentions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30,
                   k: int = 20) -> DataFrame:
    """Top items by mention rows since midnight ``days`` before as_of."""
    since = midnight(as_of) - dt.timedelta(days=days)
    counts = (mentions.where(F.col("created_at") >= ts_lit(since))
              .select(F.explode("items").alias("item"))
              .groupBy("item").agg(F.count(F.lit(1)).alias("count")))
    top = counts.orderBy(F.col("count").desc(), F.col("item")).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("item"))
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "item",
                      F.col("count").cast("long"))


def column_stem(name: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", name.lower()).strip("_")


def trend_pivot(daily: DataFrame, entities: Sequence[str], start: dt.date, end: dt.date) -> DataFrame:
    """One row per date with a sentiment and a count column per listed venue."""
    rows = daily.where(F.col("date").between(date_lit(start), date_lit(end))
                       & F.col("entity").isin(list(entities)))
    pivoted = rows.groupBy("date").pivot("entity", list(entities)).agg(
        F.first("avg_sentiment").alias("sentiment"), F.first("mention_count").alias("count"))
    cols = [F.col("date")]
    for e in entities:
        stem = column_stem(e)
        cols.append(F.col(f"`{e}_sentiment`").cast("double").alias(f"{stem}_sentiment"))
        cols.append(F.col(f"`{e}_count`").cast("long").alias(f"{stem}_count"))
    return pivoted.select(*cols).orderBy("date")


def top_emotions(mentions: DataFrame, k: int = 3) -> DataFrame:
    """Per venue, the ``k`` emotions of highest mean probability as a map."""
    pairs = mentions.select("entity", F.explode("emotion_scores").alias("emotion", "p"))
    means = pairs.groupBy("entity", "emotion").agg(F.avg("p").alias("score"))
    w = Window.partitionBy("entity").orderBy(F.col("score").desc(), F.col("emotion"))
    top = means.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= k)
    return top.groupBy("entity").agg(
        F.map_from_entries(F.collect_list(F.struct("emotion", "score"))).alias("top_emotions"))


def mention_view(mentions: DataFrame) -> DataFrame:
    """Display defaults: NULL text '', confidence 0, items [], is_comment false."""
    return mentions.select(
        "post_id", "entity", "post_title",
        F.coalesce(F.col("post_text"), F.lit("")).alias("post_text"),
        "created_at", "sentiment_score",
        F.coalesce(F.col("sentiment_confidence"), F.lit(0.0)).alias("sentiment_confidence"),
        "sentiment_label",
        F.coalesce(F.col("items"), F.array().cast("array<string>")).alias("items"),
        "url",
        F.coalesce(F.col("is_comment"), F.lit(False)).alias("is_comment"),
    )


def filter_mentions(mentions: DataFrame, entity: str | None = None, label: str | None = None,
                    start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Mentions meeting every given condition (bounds inclusive)."""
    rows = mentions
    if entity is not None:
        rows = rows.where(F.col("entity") == entity)
    if label is not None:
        rows = rows.where(F.col("sentiment_label") == label)
    if start is not None:
        rows = rows.where(F.col("created_at") >= ts_lit(start))
    if end is not None:
        rows = rows.where(F.col("created_at") <= ts_lit(end))
    return mention_view(rows)


def newest_first() -> list[Column]:
    return [F.col("created_at").desc_nulls_last(), F.col("post_id"), F.col("entity")]


def page_mentions(mentions: DataFrame, offset: int = 0, limit: int = 50, entity: str | None = None,
                  label: str | None = None, start: dt.datetime | None = None,
                  end: dt.datetime | None = None) -> DataFrame:
    """One page of the mentions meeting every given condition, newest first.
    Spark keeps only the top offset + limit rows of each partition before merging."""
    return filter_mentions(mentions, entity, label, start, end).orderBy(*newest_first()).offset(offset).limit(limit)


def like_pattern(q: str) -> str:
    """'%q%' for ILIKE; '%' and '_' in q stay wildcards, backslashes are literal."""
    return "%" + q.replace("\\", "\\\\") + "%"


def search_matches(mentions: DataFrame, q: str | None, entities: Sequence[str] = (),
                   label: str | None = None, start: dt.datetime | None = None,
                   end: dt.datetime | None = None) -> DataFrame:
    rows = restrict_entities(mentions, entities)
    if q is not None:
        if not 1 <= len(q) <= 200:
            raise ValueError("query must have 1 to 200 characters")
        pattern = like_pattern(q)
        rows = rows.where(F.col("post_title").ilike(pattern) | F.col("post_text").ilike(pattern))
    if label is not None:
        rows = rows.where(F.col("sentiment_label") == label)
    if start is not None:
        rows = rows.where(F.col("created_at") >= ts_lit(start))
    if end is not None:
        rows = rows.where(F.col("created_at") <= ts_lit(end))
    return rows


def search_mentions(mentions: DataFrame, q: str | None, entities: Sequence[str] = (),
                    label: str | None = None, start: dt.datetime | None = None,
                    end: dt.datetime | None = None, limit: int = 50, offset: int = 0) -> DataFrame:
    """The newest ``limit`` matches of a case-insensitive search after the
    first ``offset``, each with the number of all matches. The total is a one-row aggregate computed
    first; the page is a bounded top-k."""
    if not 1 <= limit <= 500:
        raise ValueError("limit must be within 1..500")
    matches = search_matches(mentions, q, entities, label, start, end)
    total = matches.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    page = mention_view(matches).orderBy(*newest_first()).offset(offset).limit(limit)
    return page.withColumn("total", F.lit(total).cast("long"))


def entity_leaderboard(mentions: DataFrame) -> DataFrame:
    """Venues with mentions, by count, with position and display label."""
    stats = mentions.groupBy("entity").agg(
        F.count(F.lit(1)).alias("mention_count"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.avg(F.coalesce(F.col("sentiment_confidence"), F.lit(0.0))).alias("avg_confidence"),
    )
    # One row per venue: ranking them needs no partitioning.
    w = Window.orderBy(F.col("mention_count").desc(), F.col("entity"))
    return stats.select(
        F.row_number().over(w).cast("long").alias("position"), "entity", "mention_count",
        "avg_sentiment", "avg_confidence", display_label(F.col("avg_sentiment")).alias("display"))


def attach_specialties(gazetteer: DataFrame, shown: int = 3) -> DataFrame:
    spec = F.coalesce(F.col("specialties"), F.array().cast("array<string>"))
    return gazetteer.select("entity", spec.alias("specialties"), F.slice(spec, 1, shown).alias("shown"))


def entity_lookup(mentions: DataFrame, gazetteer: DataFrame, name: str) -> DataFrame:
    """One venue by exact name with its statistics; zeros when unmentioned."""
    venue = attach_specialties(gazetteer.where(F.col("entity") == name)).select("entity", "specialties")
    stats = entity_stats(mentions.where(F.col("entity") == name))
    joined = venue.join(stats, "entity", "left")
    return joined.select(
        "entity",
        F.coalesce("mention_count", F.lit(0)).cast("long").alias("mention_count"),
        F.coalesce("avg_sentiment", F.lit(0.0)).alias("avg_sentiment"),
        F.coalesce("avg_confidence", F.lit(0.0)).alias("avg_confidence"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("positive_count", "negative_count", "neutral_count")],
        "first_mention", "last_mention", "specialties",
    )


def recent_quality_avg(runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    since = midnight(as_of) - dt.timedelta(days=days)
    recent = distinct_runs(runs.where(F.col("processing_date") >= ts_lit(since)))
    return recent.agg(F.avg("data_quality_score").alias("avg_quality"),
                      F.count(F.lit(1)).cast("long").alias("runs"))


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run id: repeated rows of a run are identical copies."""
    return runs.dropDuplicates(["run_id"])


def analytics_snapshot(mentions: DataFrame, runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                       top_k: int = 10) -> DataFrame:
    """One summary row of the whole mention table.

    Headline counts, the label distribution, the top venues and trending
    items (each a bounded top-k folded into an ordered list) and the recent
    quality average, stacked from one-row aggregates.
    """
    head = mentions.agg(
        F.count(F.lit(1)).alias("total_mentions"),
        F.countDistinct("entity").alias("active_entities"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        *[F.count_if(F.col("sentiment_label") == lab).alias(f"_{lab}") for lab in LABELS],
    )
    stats = mentions.groupBy("entity").agg(F.count(F.lit(1)).alias("mentions"),
                                           F.avg("sentiment_score").alias("sentiment"))
    top = stats.orderBy(F.col("mentions").desc(), F.col("entity")).limit(top_k)
    top_list = top.agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("mentions")).alias("_k"), F.col("entity").alias("name"),
        F.col("mentions").cast("long").alias("mentions"), "sentiment"))).alias("_top"))
    trend = trending_items(mentions, as_of)
    trend_list = trend.agg(F.sort_array(F.collect_list(F.struct("rank", "item", "count"))).alias("_trend"))
    quality = recent_quality_avg(runs, as_of).select(F.col("avg_quality").alias("data_quality_score"))
    row = stack_one_row_aggregates(head, top_list, trend_list, quality)
    return row.select(
        F.lit(midnight(as_of).date()).cast("date").alias("analysis_date"),
        F.col("total_mentions").cast("long"),
        F.col("active_entities").cast("long"),
        "avg_sentiment",
        F.create_map(*[x for lab in LABELS for x in (F.lit(lab), F.col(f"_{lab}").cast("long"))])
        .alias("distribution"),
        F.coalesce(F.transform("_top", lambda s: F.struct(s["name"].alias("name"), s["mentions"].alias("mentions"),
                                                          s["sentiment"].alias("sentiment"))),
                   F.array().cast("array<struct<name:string,mentions:bigint,sentiment:double>>")).alias("top_entities"),
        F.coalesce(F.transform("_trend", lambda s: F.struct(s["item"].alias("item"), s["count"].alias("count"))),
                   F.array().cast("array<struct<item:string,count:bigint>>")).alias("trending_items"),
        "data_quality_score",
    )


def data_freshness(posts: DataFrame, replies: DataFrame, mentions: DataFrame) -> DataFrame:
    last_post = posts.agg(F.max("fetched_at").alias("_p"))
    last_reply = replies.agg(F.max("fetched_at").alias("_r"))
    total = mentions.agg(F.count(F.lit(1)).alias("total_mentions"))
    row = stack_one_row_aggregates(last_post, last_reply, total)
    return row.select(F.greatest("_p", "_r").alias("last_fetch"),
                      F.coalesce(F.col("total_mentions"), F.lit(0)).cast("long").alias("total_mentions"))



def item_sentiment(mentions: DataFrame) -> DataFrame:
    """Per food or drink item: mention rows naming it, venues it was named
    with, mean sentiment and label counts. Which dishes and drinks are talked
    about favourably, and where."""
    label = F.col("sentiment_label")
    per_item = mentions.select(F.explode("items").alias("item"), "entity", "sentiment_score", "sentiment_label")
    return per_item.groupBy("item").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.countDistinct("entity").alias("venues"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.count_if(label == "positive").alias("positive_count"),
        F.count_if(label == "negative").alias("negative_count"),
        F.count_if(label == "neutral").alias("neutral_count"),
    )


def entity_momentum(mentions: DataFrame) -> DataFrame:
    """Per venue and Monday-starting week with mentions: the week's mention
    count and mean sentiment, and their change from the venue's previous
    week with mentions (NULL for its first week). One window partition per
    venue holds one row per week, so it is bounded by the span of weeks."""
    weekly = (mentions.where(F.col("created_at").isNotNull())
              .groupBy("entity", F.date_trunc("week", "created_at").alias("week"))
              .agg(F.count(F.lit(1)).alias("mention_count"), F.avg("sentiment_score").alias("avg_sentiment")))
    w = Window.partitionBy("entity").orderBy("week")
    return weekly.select(
        "entity", "week", "mention_count", "avg_sentiment",
        (F.col("mention_count") - F.lag("mention_count").over(w)).alias("count_change"),
        (F.col("avg_sentiment") - F.lag("avg_sentiment").over(w)).alias("sentiment_change"),
    )
