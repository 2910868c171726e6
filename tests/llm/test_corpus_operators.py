"""The corpus operators against plain definitions, on small made-up rows that
hold nulls, empty texts, repeated rows and columns named like results."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from venuescope.llm import (attention_model, bpe, decontamination, language_id, neighbours, repeated_text, shingle_join, text_scores,
                            token_files, toxicity, url_filter)

SCHEMA = "doc_id long, text string, marks string, score int, kept string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words_of(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in re.split("[ \t-\r]+", low) if w]


def made_up(seed, n=120):
    """Texts that share passages, exact and near copies, with odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(800)] + ["é", "日本"]
    passages = [" ".join(rng.choices(words, k=rng.randint(30, 90))) for _ in range(8)]
    rows = []
    for i in range(n):
        if i % 3 == 0 and rows:
            parts = (rng.choice(rows)[1] or "").split(" ")
            parts[rng.randrange(len(parts))] = rng.choice(words)
            text = " ".join(parts)
        else:
            text = "\n".join([rng.choice(passages), " ".join(rng.choices(words, k=40)), "ab" * rng.randint(0, 90)])
        rows.append((i, text, "x", 1, "y"))
    return rows + [(n, None, None, None, None), (n + 1, "", "x", 1, "y"), (n + 2, "One", "x", 1, "y"), (n + 3, " \n", "x", 1, "y")]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_repeated_passages(spark):
    rows = made_up(1)
    seen, want = {}, set()
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if seen.setdefault(data[p:p + 100], (i, p)) != (i, p):
                gone[p:p + 100] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want.add((i, len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()))
    out = repeated_text.remove_repeats(frame(spark, rows)).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept", "marks")
    assert {(*r[:4], bytes(r[4])) for r in out.collect()} == want
    assert repeated_text.remove_repeats(frame(spark, [])).count() == 0


def test_repeated_rows_keep_their_text(spark):
    rng = random.Random(11)
    a, b = (" ".join(f"w{rng.randrange(999)}" for _ in range(90)) for _ in range(2))  # made up
    rows = [(1, a, "", 0, ""), (1, a, "", 0, ""), (2, a + b, "", 0, ""), (2, a + b, "", 0, "")]
    for n in (1, 4):
        out = repeated_text.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(n), as_text=True)
        assert sorted((r["doc_id"], r["kept"]) for r in out.collect()) == [(1, a), (1, a), (2, b), (2, b)]


def test_many_texts_without_an_id(spark):
    """Enough made-up texts that 24 bits could not tell them apart."""
    rows = spark.range(30_000).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.sha2(F.col("id").cast("string"), 256), F.lit("-"),
                                      F.sha2((-F.col("id") - 1).cast("string"), 256)).alias("text"))
    places = repeated_text._places(rows, "doc_id", "text")
    assert places.select("_doc", "_tag").distinct().count() == 30_000
    assert repeated_text.remove_repeats(rows).where("n_removed > 0").isEmpty()


def test_groups_of_similar_documents(spark):
    rows = made_up(2)
    sets = []
    for _, text, *_ in rows:
        w = words_of(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    want = {(r[0], len(s), rows[g][0]) for r, s, g in zip(rows, sets, group)}
    for part in (2000, 5):
        assert set(map(tuple, shingle_join.link_documents(frame(spark, rows), part=part).collect())) == want


def test_groups_linked_by_a_text_without_an_id(spark):
    text = lambda a: " ".join(f"w{i}" for i in range(a, a + 100))  # made up
    rows = [(1, text(0), "", 0, ""), (None, text(12), "", 0, ""), (2, text(24), "", 0, ""), (None, "on its own", "", 0, "")]
    groups = [(r["doc_id"], r["component_id"]) for r in shingle_join.link_documents(frame(spark, rows)).collect()]
    assert collections.Counter(groups) == collections.Counter([(1, 1), (None, 1), (2, 1), (None, None)])


def test_decoding_frees_remembered_units(tokenizer):
    ids = bpe.encoder(tokenizer).encode(["some words to remember"])
    assert bpe.encoder(tokenizer).known
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "ids": pa.array(ids, pa.binary())})
    assert [b.to_pylist() for b in bpe.decode_batches(iter([batch]), tokenizer)] == [[{"doc_id": 1, "text": "some words to remember"}]]
    assert not bpe.encoder(tokenizer).known and not bpe.encoder(tokenizer).older


def test_encoding_round_trip(spark, tokenizer):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer)
    rng = random.Random(3)
    rows = made_up(3, 20) + [(100 + i, "".join(rng.choices(k, k=900)), None, None, None) for i, k in enumerate(
        ["a", "aé日🎉", [" ", "  ", "b"], ["!", "'", "s", "x"], ["<|endoftext|>", "t", " "]])]
    want = {r[0]: plain.encode(r[1] or "", add_special_tokens=False).ids for r in rows}
    encoded = bpe.encode_texts(frame(spark, rows), tokenizer, piece_chars=200)
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in encoded.collect()} == want
    assert {r["doc_id"]: r["text"] for r in bpe.decode_ids(encoded, tokenizer).collect()} == {r[0]: r[1] or "" for r in rows}
    halves = bpe.Encoder(tokenizer, unit_chars=30)
    for r in rows:
        if r[1]:
            assert np.frombuffer(halves.encode_unsplit(r[1]), "<u4").tolist() == want[r[0]]


def test_token_files(spark, tokenizer, tmp_path):
    rows = made_up(4, 30) + [(None, "no id", None, None, None)]
    shards = token_files.write_token_files(frame(spark, rows), str(tmp_path / "tokens"), tokenizer, shards=3)
    got = sorted(token_files.read_token_files(shards).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [None, *sorted(r[0] for r in rows[:-1])]
    encoder, at, texts = bpe.Encoder(tokenizer), 0, {r[0]: r[1] or "" for r in rows}
    for r in got:
        ids = encoder.encode([texts[r["doc_id"]]])[0] + bytes(4)
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(ids) // 4, zlib.crc32(ids))
        at += r["n_tokens"]
    first = shards.orderBy("start").first()
    shard = token_files.TokenShard(first["path"], first["id_bytes"])
    assert [len(shard.document(i)) for i in range(len(shard.keys))] == [r["n_tokens"] for r in got[:len(shard.keys)]]
    ends = np.sort(np.random.default_rng(1).integers(0, 10**6, 2000))
    packed = token_files.EliasFano.from_bytes(token_files.EliasFano.build(ends).to_bytes())
    assert (packed.values() == ends).all() and all(packed.select(i) == ends[i] for i in range(0, 2000, 7))


@pytest.mark.parametrize("most", [url_filter.CASCADE_RULES, 1])
def test_url_rules(spark, monkeypatch, most):
    monkeypatch.setattr(url_filter, "CASCADE_RULES", most)
    rules = {"org/": "allow", "shop.org/de/": "block", "www.shop.org/de/": "allow", "net/x/": "block"}
    urls = ["https://shop.org/de/1", "https://WWW.Shop.org/de/1?q", "http://a.b.shop.org/de", "http://myshop.org/de/", "ftp://q.net/x/#a",
            "net/x/", None, "", "http://net", "http://org/#/de/", "http://shop.org?/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("taken"))
    for r in url_filter.judge_urls(pages, rules).collect():
        host, path = re.match(r"([^/?#]*)([^?#]*)", (urls[r["page_id"]] or "").partition("://")[2]).groups()
        host = host.lower()
        fit = [k for k in rules if (host == k.split("/")[0] or host.endswith("." + k.split("/")[0])) and path.startswith(k[k.index("/"):])]
        rule = max(fit, key=len, default=None)
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, rules.get(rule, "allow"))


def test_neighbours(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 16))
    x[50:250] = x[50]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (1000, [0.0] * 16), (1001, [float("nan")] * 16), (1100, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        assert r["score"] == pytest.approx(np.linalg.norm(x[r["query_id"]] - x[r["vec_id"]]), abs=1e-12)
        found[r["query_id"]].append(r["vec_id"])
    hits = 0
    for q in range(0, 600, 50):
        d = np.linalg.norm(x - x[q], axis=1)
        hits += len(set(found[q]) & set([i for i in np.lexsort((np.arange(600), d)).tolist() if i != q][:10]))
    assert set(found) == set(range(0, 600, 50)) and hits >= 0.9 * 120
    assert found[50] == list(range(51, 61))


def test_long_vectors_find_neighbours(spark):
    rng = np.random.default_rng(12)
    x = rng.normal(size=(500, 64))
    x[:200:20] *= 8
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    assert {q: len(n) for q, n in found.items()} == dict.fromkeys(range(0, 500, 10), 10)
    few = neighbours.nearest_neighbours(vectors.where("vec_id < 4"), vectors.where("vec_id = 0"))
    assert few.count() == 3


def test_neighbours_among_repeated_rows():
    ids = np.array([1] * 20 + [2, 3])
    block = np.ones((1, 2)), np.array([0]), None, 1.0
    near = neighbours._nearest(np.column_stack((ids, ids)).astype(float), ids, block, 2, neighbours.Hashing())
    assert ids[near[:, 1].astype(int)].tolist() == [1, 2]


def test_benchmark_items(spark):
    rng = random.Random(6)
    words = [f"v{i}" for i in range(500)]
    items = [" ".join(rng.choices(words, k=k)) for k in (3, 12, 30, 50)]
    pad = lambda: " ".join(rng.choices([f"u{i}" for i in range(500)], k=60))
    changed = items[3].split(" ")
    changed[0] = "other"
    docs = [(1, f"{pad()} {items[2]} {pad()}", "", 0, ""), (2, f"{pad()} {' '.join(changed)} {pad()}", "", 0, ""), (3, pad(), "", 0, ""),
            (4, items[1].upper(), "", 0, ""), (5, None, "", 0, ""), (6, "", "", 0, ""), (7, pad() + items[0] + " " + items[0], "", 0, "")]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(frame(spark, docs), benchmark).collect()}
    assert found == {(1, 2), (2, 3), (4, 1), (7, 0)}
    assert {r["doc_id"] for r in decontamination.drop_leaks(frame(spark, docs), benchmark).collect()} == {3, 5, 6}


def test_languages(spark):
    rng = random.Random(7)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ei", "ung", "fr"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[k], k=3)) for _ in range(20)), k) for i in range(200) for k in syllables]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 -- 7", None)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id < 100"))
    out = language_id.identify_languages(docs.where("doc_id >= 100"), model, keep=("doc_id", "lang")).collect()
    assert all(r["lang_pred"] == ("und" if r["doc_id"] >= 900 else r["lang"]) and 0 <= r["score"] <= 1 for r in out)
    assert language_id.fit_languages(docs.limit(0)) is None
    # Repeated rows and other partitions give the same model.
    again = language_id.fit_languages(docs.where("doc_id < 100").unionByName(docs.where("doc_id < 30")).repartition(5))
    assert again.languages == model.languages and np.array_equal(again.weights, model.weights)


def test_toxicity(spark):
    rng = random.Random(8)
    plain = [f"p{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]
    rows = []
    for i in range(800):
        bad = i % 5 == 0
        text = rng.choices(plain, k=60) + (["grubnog", "snivelwort"][:rng.randint(1, 2)] if bad else [])  # made-up insults
        rng.shuffle(text)
        rows.append((i, " ".join(text), 0 if i % 7 == 1 else 1, int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    chain = toxicity.fit_chain(docs.where("doc_id < 500"), ["quality", "toxic"])
    scored = toxicity.score_chain(docs.where("doc_id >= 500").unionByName(docs.limit(1).withColumn("text", F.lit(None).cast("string"))), chain)
    threshold = chain[-1].threshold
    assert all((r["p_toxic"] >= threshold) == (r["doc_id"] % 5 == 0) for r in scored.collect() if r["doc_id"] >= 500)


def test_training_texts_are_chosen_by_id(spark):
    docs = spark.createDataFrame([(i % 40, f"t{i}") for i in range(50)] + [(None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 80, 2)], "doc_id long, toxic int")
    every = toxicity.training_texts(docs, labels).collect()
    assert sorted(r["text"] for r in every) == sorted(f"t{i}" for i in range(50) if i % 40 % 2 == 0)
    some = {r["doc_id"] for r in toxicity.training_texts(docs, labels, max_texts=5).collect()}
    assert len(some) == 5 and some <= {r["doc_id"] for r in every}


def test_text_scores(spark, tokenizer):
    rows = made_up(9, 60)
    learn = {r[0]: r[0] % 4 != 0 for r in rows}
    counts = collections.Counter(w for r in rows if learn[r[0]] for w in words_of(r[1]) + [None])
    n, v = sum(counts.values()), len(counts)
    for r in text_scores.score_texts(frame(spark, rows), F.col("doc_id") % 4 != 0, tokenizer).collect():
        tokens = words_of(dict((x[0], x[1]) for x in rows)[r["doc_id"]]) + [None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
        assert math.isfinite(r["score"]) and r["score"] < 0


def test_the_whole_model_learns_from_every_text(spark, tokenizer, monkeypatch):
    """Made-up texts: 900 copies of one, and a few hundred that share other words."""
    rng = random.Random(10)
    words = [f"{a}{b}" for a in ("stone", "river", "cloud", "lamp") for b in ("ly", "ness", "ful", "ing", "ed")]
    rows = [(i, "one copied line", "x", 1, "y") for i in range(900)]
    rows += [(900 + i, " ".join(rng.choices(words, k=20)), "x", 1, "y") for i in range(300)]
    models, fit = [], text_scores.fit_attention
    monkeypatch.setattr(text_scores, "fit_attention", lambda *a: models.append(fit(*a)) or models[-1])
    monkeypatch.setattr(text_scores, "BATCH_CHARS", 20_000)
    out = text_scores.score_texts(frame(spark, rows), F.lit(True), tokenizer).collect()
    assert sorted(r["doc_id"] for r in out) == list(range(1200))
    _, _, _, ids, _ = zip(*text_scores.sequences(pa.array([r[1] for r in rows]), tokenizer))
    counts = np.bincount(np.concatenate(ids), minlength=len(models[0].share)) + 0.05
    classes = models[0].classes
    assert np.allclose(models[0].share, np.log(counts / np.bincount(classes, counts)[classes]))


def test_scores_beat_word_shares_on_texts_not_learned_from(spark, tokenizer):
    """Made-up texts in which each word has four possible followers; all words of the last texts are known."""
    rng = random.Random(12)
    words = [a + b for a in ("stone", "river", "cloud", "lamp", "field", "glass") for b in ("ly", "ness", "ful", "ing", "ed", "er")]
    follow = {w: rng.sample(words, 4) for w in words}
    rows = []
    for i in range(1500):
        text = [rng.choice(words)]
        while len(text) < 60:
            text.append(rng.choice(follow[text[-1]]))
        rows.append((i, " ".join(text), "x", 1, "y"))
    out = text_scores.score_texts(frame(spark, rows), F.col("doc_id") < 1300, tokenizer).where("doc_id >= 1300").collect()
    assert len(out) == 200 and all(r["n_known"] == r["n_tokens"] == 61 for r in out)
    assert sum(r["score"] for r in out) > sum(r["base_score"] for r in out) + 0.02 * 61 * 200


def test_word_counts_add_up_over_batches_and_ranges(spark, monkeypatch):
    monkeypatch.setattr(text_scores, "RANGE_WORDS", 50)
    rng, total, batches = np.random.default_rng(5), collections.Counter(), {}
    pool = rng.integers(0, 2**64, 300, dtype=np.uint64)
    for b in range(7):
        names = np.unique(np.append(rng.choice(pool, 60), pool[0]))
        n = rng.integers(0, 3, len(names))
        batches[b] = names
        total.update(dict(zip(names.tolist(), n.tolist())))
        batches[b, "n"] = n
    rows = [(b, len(batches[b]), batches[b].tobytes(), text_scores._packed(batches[b, "n"])) for b in range(7)]
    out = text_scores.count_words(spark.createDataFrame(rows, "batch int, n_names long, names binary, n binary")).orderBy("range").collect()
    for b in range(7):
        got = np.concatenate([text_scores._unpacked(bytes(r["counts"]), 8) for r in out if r["batch"] == b])
        assert got.tolist() == [total[w] for w in batches[b].tolist()]
    sums = [sum(r[k] for r in out if r["batch"] is None) for k in ("total", "known", "new")]
    assert sums == [sum(total.values()), sum(x > 0 for x in total.values()), sum(x == 1 for x in total.values())]


def test_windows_score_like_one_subword_at_a_time():
    """Every subword's class is predicted from the window's beginning up to the subword before it."""
    rng = np.random.default_rng(6)
    counts = np.zeros((400, attention_model.COUNTED))
    bounds = np.array([0, 1, 40, 140])
    ids = rng.integers(0, 400, bounds[-1])
    attention_model.count_surroundings(counts, ids)
    model = attention_model.train(attention_model.untrained(counts), ids, bounds, 2, 4, 0.01)
    got, w = model.score(ids, bounds)[1], model.weights
    at, own = attention_model.windows(bounds)
    for row, scored in zip(at, own):
        for t in np.flatnonzero(scored):
            before = [0 if p in bounds else ids[p - 1] % (attention_model.BUCKETS - 1) + 1 for p in row[:t + 1]]
            x = (w["embed"][before] + w["place"][:t + 1]).astype(float)
            q, k, v = np.split(x @ w["qkv"], 3, axis=1)
            seen = np.exp(k @ q[-1])
            logits = (x[-1] + seen / seen.sum() @ v @ w["out"]) @ w["to_class"] + w["bias"]
            assert got[row[t]] == pytest.approx(logits[model.classes[ids[row[t]]]] - np.log(np.exp(logits).sum()), abs=1e-3)
