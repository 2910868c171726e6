"""URL allow and block rules answered by a cascade of Bloom filters.

A rule is a host and the start of a path (``example.com/en/``) and fits that
host and all its subdomains. Every URL has a few candidate keys: the last k
labels of its host followed by the first l characters of its path, for each
label count k and path length l among the rules.

The first filter holds the rules' keys. Some of the corpus's other keys pass it
by chance, so the second filter holds exactly those, the third holds the rules'
keys that pass the second, and so on until none is left. Going down the levels
until one says no gives exact membership for every key of the corpus, without a
join: the filters are small bit arrays inside the query's own expressions.

Long rule lists are split into several cascades, each of which tells its own rules
from all other keys; a key is listed if one of them says so.

Null URLs, or URLs without ``://``, have an empty host and path and fit no rule.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import read_corpus, stored

HASHES = 3
#: Rules that one cascade holds at most; each needs about 6 bytes of the query's expressions.
CASCADE_RULES = 200_000


@dataclass(frozen=True)
class Level:
    words: list[int]  # the bits, 64 to a word
    seed: int


def _positions(key: Column, n_words: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed * HASHES + i)), F.lit(n_words * 64)) for i in range(HASHES)]


def _passes(key: Column, level: Level) -> Column:
    words = F.lit(level.words)
    hit = F.lit(True)
    for at in _positions(key, len(level.words), level.seed):
        word = F.get(words, F.shiftright(at, 6).cast("int"))
        hit = hit & (F.getbit(word, F.pmod(at, F.lit(64)).cast("int")) == 1)
    return hit


def _build(keys: DataFrame, n_keys: int, bits_per_key: float, seed: int) -> Level:
    """Set the keys' bits: one row per 64-bit word, OR-combined before the shuffle."""
    n_words = max(1, math.ceil(n_keys * bits_per_key / 64))
    at = keys.select(F.explode(F.array(*_positions(F.col("key"), n_words, seed))).alias("at"))
    rows = (at.groupBy(F.shiftright("at", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits")).collect())
    words = [0] * n_words
    for r in rows:
        words[r["word"]] = r["bits"]
    return Level(words, seed)


def member(key: Column, cascade: list[Level]) -> Column:
    """Whether a key of the universe is listed: the first level that says no decides."""
    answer = F.lit(len(cascade) % 2 == 1)
    for i in range(len(cascade) - 1, -1, -1):
        answer = F.when(_passes(key, cascade[i]), answer).otherwise(F.lit(i % 2 == 1))
    return answer


def build_cascades(listed: DataFrame, universe: DataFrame) -> list[list[Level]]:
    """Cascades that together tell the ``key`` values of ``listed`` from all others of ``universe``."""
    listed = listed.where("key is not null").distinct()
    parts = math.ceil(listed.count() / CASCADE_RULES)
    if not parts:
        return []
    # Read by every level, so the corpus is read once.
    universe = stored(universe.where("key is not null").distinct(), "url-keys")
    part = F.pmod(F.xxhash64("key"), F.lit(parts))
    return [build_cascade(listed.where(part == i), universe) for i in range(parts)]


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters for distinct keys: which of the ``universe`` are ``listed``."""
    n = listed.count()
    others = universe.join(F.broadcast(listed), "key", "left_anti")
    rest = others.count()
    cascade: list[Level] = []
    inside, outside = listed, others
    while n:
        # The first level is sized so that about as many other keys pass as there are listed ones.
        bits = 1.5 * math.log2(2 + rest / n) + 4 if not cascade else 6
        level = _build(inside, n, bits, len(cascade))
        cascade.append(level)
        passed = outside.where(_passes(F.col("key"), level))
        inside, outside = passed, inside
        n = inside.count()
    return cascade


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(url.contains("://"), F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lowered, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", key: str = "page_id",
               default: str = "allow") -> DataFrame:
    """Per row: key, host, path, the longest fitting rule (or null) and its verdict.

    ``rules`` maps ``host/path...`` to a verdict; URLs that fit no rule get ``default``.
    """
    spark = pages.sparkSession
    labels = sorted({r.split("/")[0].count(".") + 1 for r in rules})
    lengths = sorted({len(r) - r.index("/") for r in rules})
    host, path = url_parts(F.col(url))
    parts = pages.select(key, host.alias("host"), path.alias("path"))
    candidates = F.array_distinct(F.array(*[
        F.when(F.length("path") >= n, F.concat(F.substring_index("host", ".", -k), F.substring("path", 1, n)))
        for k in labels for n in lengths])) if rules else F.array().cast("array<string>")
    universe = parts.select(F.explode(candidates).alias("key"))
    listed = spark.createDataFrame([(r,) for r in rules], "key string")
    cascades = build_cascades(listed, universe)
    if not cascades:
        return parts.select(key, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    fitting = F.filter(candidates, lambda k: k.isNotNull() & reduce(Column.__or__, [member(k, c) for c in cascades]))
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("n"), k.alias("rule"))))["rule"]
    verdicts = F.create_map(*[F.lit(x) for pair in sorted(rules.items()) for x in pair])
    return (parts.withColumn("rule", longest)
            .withColumn("verdict", F.coalesce(verdicts[F.col("rule")], F.lit(default))))


#: Which sections of the example hosts to keep.
PAGE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by the rules for its host and path."""
    return judge_urls(read_corpus(spark, base_dir, "pages"), PAGE_RULES)
