"""Property checks: normalisation laws, score ranges, label counts that add
up, and results that do not depend on partitioning."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from venuescope import jobs, schemas
from venuescope.functions.text import normalize
from venuescope.operators import analytics as A
from venuescope.operators import scoring

from .fixtures import vocabulary

ALPHABET = string.ascii_letters + string.digits + " \t\n.,!?'-_" + "ÉéÜüßçñ½😀İ"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=60), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_normalize_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(normalize(F.col("t")).alias("n")).select("n", normalize(F.col("n")).alias("nn")).collect()
    for r in rows:
        assert r["n"] == r["nn"]
        assert "  " not in r["n"] and r["n"] == r["n"].strip()
        assert not any(ch.isupper() for ch in r["n"] if ch.lower() != ch)


@settings(max_examples=10, deadline=None)
@given(texts)
def test_scores_stay_in_range(spark, values):
    vocab = vocabulary(spark)
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "text_id string, text string")
    scored = scoring.score_texts(df.withColumn("norm", normalize(F.col("text"))), vocab).collect()
    for r in scored:
        assert -1 <= r["sentiment_score"] <= 1
        assert 0 <= r["sentiment_confidence"] <= 1
        assert r["sentiment_label"] in ("positive", "negative", "neutral")


def test_label_counts_add_up(spark, small_dir):
    mentions = jobs.stored_mentions(spark, small_dir)
    counts = {r["label"]: r["mentions"] for r in A.label_counts(mentions).collect()}
    assert set(counts) == {"positive", "negative", "neutral"}
    assert sum(counts.values()) == mentions.count()


def test_partitioning_does_not_change_results(spark, small_dir):
    mentions = jobs.stored_mentions(spark, small_dir)
    one = sorted(map(tuple, A.entity_stats(mentions.coalesce(1)).collect()))
    many = sorted(map(tuple, A.entity_stats(mentions.repartition(13, "post_id")).collect()))
    assert len(one) == len(many)
    for a, b in zip(one, many):
        assert a[0] == b[0] and a[1] == b[1] and a[4:] == b[4:]
        assert abs(a[2] - b[2]) < 1e-9 and abs(a[3] - b[3]) < 1e-9


def test_schema_of_mention_table(spark, small_dir):
    mentions = jobs.stored_mentions(spark, small_dir)
    assert [f.name for f in mentions.schema.fields] == schemas.MENTION_COLUMNS
