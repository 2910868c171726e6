"""Searching texts for many terms at once, against plain substring tests."""

import itertools

from pyspark.sql import functions as F

from venuescope.config import EntityKey, Vocabulary
from venuescope.functions.terms import SHORT_LIST, constant_table
from venuescope.functions.text import any_term_present, count_terms_present, terms_present
from venuescope.operators.matching import matched_entities

TEXTS = ["", " ", "a", "tea", "steam team", "teams at the tea bar", "aaaa", "fish & chips (2.50)", "a.b a+b a\\b", "crème brûlée",
         "two 🍺🍺 please", "x\ny\0z", "\\Qpint\\E|[ale]", "ab" * 3000 + "needle", None]
TERMS = ["tea", "team", "teams", "eam", "a", "aa", "aaa", "& chips", "(2.50)", "a.b", "a+b", "a\\b", "brûlée", "🍺", "🍺🍺", "\n", "\0z",
         "\\E|[", "needle", "absent", "te", "b"]


def check(spark, texts, terms):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = rows.select("i", terms_present("t", terms).alias("found"), count_terms_present("t", terms).alias("n"),
                      any_term_present("t", terms).alias("some")).collect()
    assert len(got) == len(texts)
    for r in got:
        expected = sorted({x for x in terms if x in (texts[r["i"]] or "")})
        assert (r["found"], r["n"], r["some"]) == (expected, len(expected), bool(expected)), (texts[r["i"]], r)


def test_terms_that_nest_overlap_or_hold_special_characters(spark):
    check(spark, TEXTS, TERMS)
    check(spark, TEXTS, [])
    check(spark, TEXTS, ["", "tea"])


def test_long_lists_find_the_same_as_short_ones(spark):
    assert len(TERMS) < SHORT_LIST
    check(spark, TEXTS, TERMS + [f"absent{i}" for i in range(SHORT_LIST)])


def test_ten_thousand_terms(spark):
    terms = ["".join(x) for x in itertools.product("abcdefghij", repeat=4)]
    check(spark, ["abcdefghij", "jjjjj x aaaa", "nothing", None], terms + ["abcde", "bc"])


def test_venues_that_share_a_key(spark):
    venues = [("The Wren", "wren"), ("Wren & Co", "wren"), ("Old Tap", "tap"), ("Tapas", "tapas"), ("Nameless", "")]
    vocab = Vocabulary(entities=tuple(EntityKey(name, name.lower(), key, name.lower()) for name, key in venues))
    rows = spark.createDataFrame([("wrens and tapas",), ("tap",), ("none",)], "t string")
    assert [r[0] for r in rows.select(matched_entities(F.col("t"), vocab)).collect()] == [
        ["Old Tap", "Tapas", "The Wren", "Wren & Co"], ["Old Tap"], []]


def test_lookup_of_constants(spark):
    table = constant_table({"a": 1.5, "ü": 2.0, "": 3.0}, "double")
    rows = spark.createDataFrame([("a",), ("ü",), ("",), ("b",), (None,)], "k string")
    assert [r[0] for r in rows.select(table.get(F.col("k"))).collect()] == [1.5, 2.0, 3.0, None, None]
    assert [r[0] for r in rows.where(table.has(F.col("k"))).collect()] == ["a", "ü", ""]
