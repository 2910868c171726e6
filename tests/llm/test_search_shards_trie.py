"""Ranked search, sharding and the tree of conversations against plain
definitions, on small made-up rows."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from venuescope.llm import lexical_search, prefix_trie, sharding

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in WORD.findall(text or "")]


def ranked(docs, queries, k=20):
    bags = [(i, terms_of(t)) for i, t in docs]
    bags = [(i, collections.Counter(b), len(b)) for i, b in bags if b]
    n_docs, n_words = len(bags), sum(n for *_, n in bags)
    df = collections.Counter(t for _, b, _ in bags for t in b)
    out = []
    for item, text in set(queries):
        scores = []
        for doc, bag, n in bags:
            m = 75 + 25 * n * n_docs // n_words
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                    for t in terms_of(text) if bag[t])
            if s > 0:
                scores.append((-s, doc))
        out += [(item, r + 1, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.fixture()
def corpus():
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.4)) % 3000}" for _ in range(4000)] + ["Über", "É", "日本", "a-b", "X_y"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 20, 20, 90, 700])))) for i in range(700)]
    docs += [(700 + i, docs[i % 7][1]) for i in range(60)]  # copies: equal scores
    docs += [(800, None), (801, ""), (802, " -!"), (803, "w1 " * 5000)]
    queries = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(40)]
    return docs, queries + [(0, queries[0][1]), (90, None), (91, ""), (92, "nowhere"), (93, "w1 W1 w1")]


@pytest.mark.parametrize("piece, block", [(lexical_search.PIECE, lexical_search.BLOCK_CHARS), (900, 700)])
def test_search_equals_scoring_every_document(spark, corpus, monkeypatch, piece, block):
    monkeypatch.setattr(lexical_search, "PIECE", piece)
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block)
    docs, queries = corpus
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"m": F.lit("x"), "score": F.lit(1)})
    index = lexical_search.build_index(table.repartition(5))
    found = lexical_search.search(index, spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == ranked(docs, queries)


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(None, "one"), (2, "one"), (2, "one")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(docs), queries).count() == 0
    assert lexical_search.search(lexical_search.build_index(some), queries.limit(0)).count() == 0
    # Every document holds the word; those without an id come last.
    found = lexical_search.search(lexical_search.build_index(some), queries).orderBy("rank").collect()
    assert [r["doc_id"] for r in found] == [2, 2, None]


@pytest.mark.parametrize("stretch", [sharding.STRETCH_ROWS, 10])
def test_shards_are_exact_and_hold_every_row(spark, monkeypatch, stretch):
    monkeypatch.setattr(sharding, "STRETCH_ROWS", stretch)
    rows = [(i % 50 or None, None if i % 7 == 0 else "x" * (i % 11), i) for i in range(1003)]
    df = spark.createDataFrame(rows, "doc_id long, text string, slot int").withColumn("a.b", F.lit(1)).repartition(7)
    out = sharding.shuffle_into_shards(df, 8).collect()
    assert collections.Counter((r["doc_id"], r["text"]) for r in out) == collections.Counter(r[:2] for r in rows)
    slots = collections.defaultdict(list)
    for r in out:
        slots[r["shard"]].append(r["slot"])
    assert sorted(map(len, slots.values())) == [125] * 5 + [126] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffle_into_shards(df.limit(0), 8).count() == 0
    assert sharding.shuffle_into_shards(df.limit(3), 8).count() == 3


def test_shards_in_files(spark, tmp_path):
    rows = spark.range(500).repartition(3)
    sharding.write_shards(sharding.shuffle_into_shards(rows, 4), str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == 500 and len(list((tmp_path / "out").glob("shard=*"))) == 4


def test_matrix_has_the_margins_and_means_of_a_shuffle():
    blocks, shards = np.array([5, 40, 1, 0, 54]), 3
    total = np.zeros((5, shards))
    for seed in range(3000):
        deal = sharding.Deal(blocks, shards, seed)
        matrix = np.array([deal.counts(b) for b in range(5)])
        assert (matrix.sum(1) == blocks).all() and (matrix.sum(0) == deal.sizes()).all()
        total += matrix
    want = np.outer(blocks, [34, 33, 33]) / 100
    assert np.abs(total / 3000 - want).max() < 0.25


def test_draws_beyond_the_range_of_numpy():
    rng = np.random.default_rng(1)
    large = [sharding.draw_good(rng, 300, 700, 100, largest=10) for _ in range(2000)]
    plain = rng.hypergeometric(300, 700, 100, 2000)
    assert abs(np.mean(large) - 30) < 0.5 and abs(np.std(large) - np.std(plain)) < 0.3
    assert 0 < sharding.draw_good(rng, 2 * 10**9, 3 * 10**9, 10**9) < 10**9


def tree(talks):
    """Nodes by their definition; ``talks``: conversation id -> list of (role, text)."""
    members = collections.defaultdict(list)
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    below = collections.defaultdict(list)
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]].append(node)
    kids = collections.Counter(node[:-1] for node in members if node)
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        yield (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), kids[node],
               sum(not kids[b] for b in below[node]), sum((len(members[b]) - 1) * len(b[-1][1]) for b in below[node] if b),
               hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("shard_bytes, partitions", [(prefix_trie.SHARD_BYTES, 1), (60, 8), (1, 40)])
def test_tree_equals_its_definition(spark, shard_bytes, partitions):
    rng = random.Random(partitions)  # made-up conversations
    talks = {c: [(rng.choice("ua"), rng.choice(["é", "no", ""])) for _ in range(rng.choice([0, 1, 2, 3, 6]))] for c in range(-5, 150)}
    talks |= {c: [("u", "hi"), ("a", "hello"), ("u", "bye")] for c in range(200, 300)}
    talks[300] = [("u", "hi")] * 200
    rows = [(c, t, r or None, x or None, "z") for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        out = prefix_trie.prefix_trie(df, ids, shard_bytes)
        assert out.columns == prefix_trie.COLUMNS
        assert sorted(map(str, map(tuple, out.collect()))) == sorted(map(str, tree(talks)))
        assert prefix_trie.prefix_trie(df.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
