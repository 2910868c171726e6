"""Small hand-built inputs shared by the tests."""

import datetime as dt

from venuescope import schemas
from venuescope.config import load_vocabulary

# Made-up venues and word lists: each list has the few terms that the tests need.
ENTITIES = ["Lantern & Eel", "The Old Kiln", "Marrow Hall"]
LISTS = {
    "topic": ["taproom", "quiz night"],
    "food": ["dumplings", "pie", "smoked pie"],
    "drink": ["perry", "porter", "smoked porter"],
    "positive": ["superb", "snug", "generous"],
    "negative": ["sour", "gloomy", "queue", "queueing"],
    "spam": ["voucher", "free coupon", "order today"],
    "relevance": ["taproom", "porter", "supper", "landlord", "pie", "dumplings", "snug"],
    "negation": ["not", "never"],
    "booster": ["truly"],
}
LEXICON = [("superb", 3.0), ("snug", 1.5), ("generous", 2.5), ("gloomy", -2.0), ("sour", -1.5), ("dreadful", -3.0)]


def vocabulary(spark):
    terms = spark.createDataFrame([(k, t) for k, v in LISTS.items() for t in v], schemas.TERM_LISTS)
    lex = spark.createDataFrame(LEXICON, schemas.LEXICON)
    gaz = spark.createDataFrame([(e, None) for e in ENTITIES], schemas.GAZETTEER)
    return load_vocabulary(terms, lex, gaz)


def epoch(*args) -> float:
    return dt.datetime(*args, tzinfo=dt.timezone.utc).timestamp()


FETCHED = dt.datetime(2024, 2, 6, tzinfo=dt.timezone.utc)


def three_posts(spark):
    """Three made-up threads with one comment, as crawled."""
    rows = [
        ("k1", "Quiz evening in the Lantern, a report",
         "Superb dumplings with a dark porter, and a snug corner until closing.",
         epoch(2024, 2, 3, 20), 14, "https://forum.example.net/t/k1",
         [("k1c", "The lantern does generous dumplings, truly.", epoch(2024, 2, 3, 21), 2)], "new", 1, FETCHED),
        ("k2", "Supper near the kiln", "Gloomy room, sour perry, dreadful pie.",
         epoch(2024, 2, 4, 18), 1, "https://forum.example.net/t/k2", [], "new", 2, FETCHED),
        ("k3", "Marrow hall and the kiln compared", "Both landlords pour a smoked porter. Superb evening.",
         epoch(2024, 2, 5, 19), 5, "https://forum.example.net/t/k3", None, "new", 3, FETCHED),
    ]
    return spark.createDataFrame(rows, schemas.POSTS)


def no_replies(spark):
    return spark.createDataFrame([], schemas.REPLIES)
