"""Exact cases for the column rules: text, validation, gate and scoring."""

import pytest
from pyspark.sql import functions as F

from venuescope import schemas
from venuescope.config import EnsembleConfig, GateConfig, entity_match_keys
from venuescope.functions import sentiment as S
from venuescope.functions.text import normalize, word_count
from venuescope.operators import content, runs, validation as V

from .fixtures import vocabulary


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_entity_keys(spark):
    # Made-up names: a long first word is the key, else the last word.
    expected = {"The Gull": "gull", "Pier 9": "pier", "Old Rope Loft": "loft", "Eel & Ember": "ember",
                "Marta's Cellar": "marta", "Abe's Inn": "inn", "3 Herons Malthouse": "malthouse",
                "Quayside": "quayside", "Brüder Öl": "brüder"}
    gaz = spark.createDataFrame([(n, None) for n in expected], schemas.GAZETTEER)
    assert {r["entity"]: r["key"] for r in entity_match_keys(gaz).collect()} == expected


def test_normalize_laws(spark):
    texts = ["Hello,   WORLD!!", "  Tabs\tand\nnew lines ", "Über-Keller: crème brûlée ½ 😀 snake_case",
             None, "", "ÀÉÎ 42"]
    df = one_col(spark, texts).select("v", normalize(F.col("v")).alias("n"))
    df = df.select("v", "n", normalize(F.col("n")).alias("nn"))
    got = {r["v"]: (r["n"], r["nn"]) for r in df.collect()}
    assert got["Hello,   WORLD!!"][0] == "hello world"
    assert got["  Tabs\tand\nnew lines "][0] == "tabs and new lines"
    assert got["Über-Keller: crème brûlée ½ 😀 snake_case"][0] == "über keller crème brûlée ½ snake_case"
    assert got[None][0] == ""
    for n, nn in got.values():
        assert n == nn
        assert n == n.lower() and "  " not in n


def test_post_rules(spark):
    good = ("abc123", "A title", "body", 1.7e9, 1, "https://x.example/a", [], "new", 1, None)
    rows = [good,
            ("ABC123!",) + good[1:],
            good[:5] + ("not-a-url",) + good[6:],
            good[:3] + (946684800.0,) + good[4:],
            good[:1] + ("",) + good[2:],
            ("abc123\n",) + good[1:],
            good[:6] + ([("c1", "[deleted]", 1.0, 0)],) + good[7:]]
    df = spark.createDataFrame(rows, schemas.POSTS)
    errs = [r["errors"] for r in V.validate_posts(df).collect()]
    assert errs == [[], ["bad_id"], ["bad_url"], ["bad_time"], ["bad_title"], ["bad_id"], ["bad_comment"]]


def test_comment_rules(spark):
    posts = spark.createDataFrame([("p1", "t", "b", 1.0, 0, "https://x", [
        ("c1", "[deleted]", 1.0, 0), ("c2", " [Removed] ", 1.0, 0), ("c3", "fine", 1.0, 0),
        ("C4", "fine", 0.0, 0), None], "new", 1, None)], schemas.POSTS)
    replies = spark.createDataFrame([], schemas.REPLIES)
    errs = [r["errors"] for r in V.validate_comments(posts, replies).collect()]
    assert errs == [["bad_body"], ["bad_body"], [], ["bad_id", "bad_time"], ["bad_id", "bad_body", "bad_time"]]


def test_clean_items(spark):
    df = spark.createDataFrame([(["  Pie  ", "PERRY", "pie", ""],)], "items array<string>")
    once = df.select(V.clean_items(F.col("items")).alias("items"))
    assert once.first()["items"] == ["perry", "pie"]
    assert once.select(V.clean_items(F.col("items"))).first()[0] == ["perry", "pie"]


def test_length_bounds(spark):
    cfg = GateConfig(min_length=5, max_length=100)
    df = one_col(spark, ["ab", "x" * 21, "y" * 101])
    got = [r["passes"] for r in df.select(content.length_columns(F.col("v"), cfg)["passes"].alias("passes")).collect()]
    assert got == [False, True, False]


def test_spam_and_relevance(spark):
    vocab = vocabulary(spark)
    df = one_col(spark, ["Order today with this voucher, a free coupon", "", "We painted the fence at noon",
                         "Marrow Hall pours porter"])
    spam = content.spam_columns(F.col("v"), vocab.terms("spam"))
    rel = content.relevance_columns(F.col("v"), vocab)
    rows = df.select(spam["is_spam"].alias("s"), rel["relevance"].alias("r")).collect()
    assert rows[0]["s"] is True
    assert rows[1]["r"] == 0.0
    gated = content.with_gate(df.withColumnRenamed("v", "text"), vocab).collect()
    assert [g["gate_reason"] for g in gated] == ["spam", "length", "relevance", ""]


def test_caps_spam(spark):
    df = one_col(spark, ["THIS IS LOUD TEXT", "SHORT", "Mostly lower Text"])
    got = [r[0] for r in df.select(content.spam_columns(F.col("v"), [])["is_spam"]).collect()]
    assert got == [True, False, False]


def test_probs_to_polarity(spark):
    df = spark.createDataFrame([(0.1, 0.1, 0.8), (None, None, 1.0)], "n double, u double, p double")
    got = [r[0] for r in df.select(S.probs_to_polarity(F.col("n"), F.col("u"), F.col("p"))).collect()]
    assert got[0] == pytest.approx(0.63)
    assert got[1] == 1.0


def test_ensemble(spark):
    df = spark.createDataFrame([(None, 0.5, None), (None, None, None), (0.3, 0.5, 0.4)],
                               "vader double, textblob double, roberta double")
    blend = S.ensemble({n: F.col(n) for n in ("vader", "textblob", "roberta")})
    rows = df.select(blend["score"].alias("s"), blend["confidence"].alias("c"), blend["models"].alias("m")).collect()
    assert (rows[0]["s"], rows[0]["c"], rows[0]["m"]) == (0.5, 0.7, 1)
    assert (rows[1]["s"], rows[1]["c"], rows[1]["m"]) == (0.0, 0.0, 0)
    assert rows[2]["s"] == pytest.approx(0.39)
    assert rows[2]["c"] == pytest.approx(0.959175, abs=1e-6)


def test_labels(spark):
    df = one_col(spark, [0.1, -0.1, 0.11, -0.2, None], "double")
    rows = df.select(S.sentiment_label(F.col("v")), S.display_label(F.col("v"))).collect()
    assert [r[0] for r in rows] == ["neutral", "neutral", "positive", "negative", "neutral"]
    assert [r[1] for r in rows] == ["Neutral", "Neutral", "Positive", "Negative", "Unknown"]
    assert EnsembleConfig().positive_above == 0.1


def test_domain_adjustment(spark):
    vocab = vocabulary(spark)
    df = spark.createDataFrame([("superb snug generous", 0.3), ("sour gloomy queue", -0.3),
                                ("snug", 0.05), (None, 0.0)], "text string, base double")
    pos, neg = S.domain_counts(F.col("text"), vocab.terms("positive"), vocab.terms("negative"))
    rows = df.select(S.domain_adjust(F.col("base"), pos, neg).alias("a")).collect()
    assert rows[0]["a"] == pytest.approx(0.6)
    assert rows[1]["a"] == pytest.approx(-0.6)
    assert rows[2]["a"] == pytest.approx(0.15)
    assert rows[3]["a"] == 0.0


def test_overlapping_terms_count_twice(spark):
    vocab = vocabulary(spark)
    df = one_col(spark, ["we were queueing"]).withColumnRenamed("v", "text")
    pos, neg = S.domain_counts(F.col("text"), vocab.terms("positive"), vocab.terms("negative"))
    assert df.select(neg).first()[0] == 2


def test_quality_score(spark):
    df = spark.createDataFrame([("r1", None, 100, 80, 20, 0, 0, 0, 0, 0.9, None, None),
                                ("r2", None, 0, 0, 0, 0, 0, 0, 0, 0.9, None, None)], schemas.QUALITY_RUNS)
    got = {r["run_id"]: r["score"] for r in runs.quality_score(df).collect()}
    assert got["r1"] == pytest.approx(0.83)
    assert got["r2"] == 0.0


def test_quality_run_rules(spark):
    df = spark.createDataFrame([("r1", None, 100, 120, 0, 0, 0, 0, 0, 0.5, None, None),
                                ("r2", None, 10, 5, 5, -1, 0, 0, 0, 1.5, None, None),
                                ("r3", None, 10, 5, 5, 0, 0, 0, 0, None, None, None)], schemas.QUALITY_RUNS)
    got = [r["errors"] for r in V.validate_quality_runs(df).collect()]
    assert got == [["valid_exceeds_total"], ["negative_count", "bad_confidence"], []]


def test_matching_with_many_venues(spark):
    from venuescope.config import load_vocabulary
    from venuescope.operators import matching
    # Made-up names and texts covering overlaps, short keys and empty text.
    names = ["The Gull", "Pier 9", "Q Inn", "X"] + [f"venue{i} hall" for i in range(2500)]
    vocab = load_vocabulary(gazetteer=spark.createDataFrame([(n, None) for n in names], schemas.GAZETTEER),
                            lexicon=spark.createDataFrame([(f"term{i}", 1.0) for i in range(10_000)], schemas.LEXICON))
    texts = spark.createDataFrame([("t1", "Seagulls on the pier"), ("t2", "venue2499 and VENUE17"), ("t3", ""),
                                   ("t4", None), ("t5", "inn x")], "text_id string, text string")
    got = {}
    for r in matching.match_entities(texts, vocab).collect():
        got.setdefault(r["text_id"], set()).add(r["entity"])
    want = {}
    for r in texts.collect():
        low = (r["text"] or "").lower()
        hits = {e.entity for e in vocab.entities if e.key in low}
        if hits:
            want[r["text_id"]] = hits
    assert got == want
    assert {"The Gull", "Pier 9"} <= got["t1"] and "venue2499 hall" in got["t2"]


def test_json_dump_quarantines_broken_lines(spark, tmp_path):
    from venuescope.sources.ingest import check_threads, read_posts
    # Made-up dump lines; the second is cut off mid-record.
    path = tmp_path / "dump.json"
    path.write_text('{"id": "abc1", "title": "t", "created_utc": 1700000000.5, "comments": [{"id": "c1"}]}\n'
                    '{"id": "abc2", "title": \n')
    rows = check_threads(read_posts(spark, str(path), fmt="json")).collect()
    assert len(rows) == 2
    good = [r for r in rows if r["id"] == "abc1"][0]
    bad = [r for r in rows if r["id"] != "abc1"][0]
    assert good["ingest_errors"] == []
    assert bad["ingest_errors"] == ["missing_id", "bad_created"] and bad["_corrupt_record"]


def test_words_part_at_every_white_space_and_only_there(spark):
    chars = [chr(c) for c in range(1, 0x10000) if not 0xD800 <= c < 0xE000]
    df = spark.createDataFrame([(c, f"a{c}é") for c in chars], "c string, t string")
    parted = {r["c"] for r in df.where(word_count("t") == 2).collect()}
    assert parted == {c for c in chars if c.isspace()}


def test_relevance_counts_words_once(spark):
    made = content.relevance_columns(F.col("t"), vocabulary(spark))["relevance"]
    df = spark.createDataFrame([("",), (" \u3000",), ("pie",), ("a pie for the four of us there",)], "t string").select(made.alias("r"))
    assert [r["r"] for r in df.collect()] == [0.0, 0.0, 1.0, 0.125]
    assert str(made).count("regexp_count") == 1
