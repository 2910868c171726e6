"""Reports over a hand-built mention table, against pandas walks."""

import datetime as dt

import pandas as pd
import pytest

from venuescope import schemas
from venuescope.operators import analytics as A

UTC = dt.timezone.utc


def mention(post_id, entity, score, label, day, items=()):
    created = dt.datetime(2026, 6, day, 12, tzinfo=UTC)
    return (1, entity, post_id, "t", "x", created, score, 0.5, label, {}, None,
            None if items is None else list(items), "u", False, created)


ROWS = [mention("a", "V1", 0.5, "positive", 1, ["ipa", "wings"]), mention("b", "V1", -0.5, "negative", 2, ["ipa"]),
        mention("c", "V2", 0.0, "neutral", 9, []), mention("d", "V1", 0.2, "positive", 10, ["wings"]),
        mention("e", "V2", 0.4, "positive", 10, ["ipa"]), mention("f", "V1", None, "neutral", 20, None)]


@pytest.fixture()
def mentions(spark):
    return spark.createDataFrame(ROWS, schemas.MENTIONS)


def test_item_sentiment(mentions):
    got = {r["item"]: r for r in A.item_sentiment(mentions).collect()}
    assert got["ipa"]["mentions"] == 3 and got["ipa"]["venues"] == 2
    assert got["ipa"]["avg_sentiment"] == pytest.approx((0.5 - 0.5 + 0.4) / 3)
    assert got["wings"]["positive_count"] == 2


def test_entity_momentum(mentions):
    got = A.entity_momentum(mentions).toPandas().sort_values(["entity", "week"])
    pdf = pd.DataFrame(ROWS, columns=[f.name for f in schemas.MENTIONS.fields])
    pdf["week"] = pd.to_datetime(pdf["created_at"]).dt.tz_localize(None).dt.to_period("W-SUN").dt.start_time
    weekly = pdf.groupby(["entity", "week"]).agg(mention_count=("post_id", "size"),
                                                 avg_sentiment=("sentiment_score", "mean")).reset_index()
    weekly["count_change"] = weekly.groupby("entity")["mention_count"].diff()
    assert list(got["mention_count"]) == list(weekly["mention_count"])
    assert [None if pd.isna(x) else x for x in got["count_change"]] == \
        [None if pd.isna(x) else x for x in weekly["count_change"]]


def test_label_distribution_rounds_half_up(spark):
    rows = [mention(str(i), "V", 0.5, "positive", 1) for i in range(1)] + \
        [mention(f"n{i}", "V", -0.5, "negative", 1) for i in range(7)]
    got = {r["label"]: r["pct"] for r in A.label_distribution(spark.createDataFrame(rows, schemas.MENTIONS)).collect()}
    assert got == {"positive": 12.5, "negative": 87.5}


def test_rank_entities_skips_unknown_metrics(spark):
    compared = spark.createDataFrame([("A", 3, 0.1, 0.5, 1, 2, 0), ("B", 5, -0.2, 0.7, 0, 4, 1)],
                                     "entity string, mention_count long, avg_sentiment double, avg_confidence double, "
                                     "positive_count long, negative_count long, neutral_count long")
    got = {(r["metric"], r["entity"]): r["rank"] for r in A.rank_entities(compared, ["mentions", "bogus", "sentiment"]).collect()}
    assert got == {("mentions", "B"): 1, ("mentions", "A"): 2, ("sentiment", "A"): 1, ("sentiment", "B"): 2}


def test_period_summary_falls_back(mentions):
    empty = A.period_summary(mentions, dt.date(2020, 1, 1), dt.date(2020, 1, 2)).first()
    assert empty["fallback"] is True and empty["total_mentions"] == 6
    june = A.period_summary(mentions, dt.date(2026, 6, 1), dt.date(2026, 6, 9)).first()
    assert june["fallback"] is False and june["total_mentions"] == 3 and june["unique_entities"] == 2
