"""Ranked search against scores of every document in plain Python."""

import math
import random
import re
from collections import Counter, defaultdict

from newslens.llm import search


def plain_terms(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranking(docs, query, k):
    counts = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    scores = []
    for doc_id, c in counts:
        m = 100 - 25 + (25 * sum(c.values()) * n_docs) // n_terms
        score = 0
        for t in plain_terms(query):
            if c[t]:
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 12 * m))
        if score > 0:
            scores.append((-score, doc_id is None, doc_id))
    return [(doc_id, -score) for score, _, doc_id in sorted(scores)[:k]]


def ranked(result):
    found = defaultdict(list)
    for r in sorted(result.collect(), key=lambda r: r["rank"]):
        found[r["item_id"]].append((r["doc_id"], r["score"]))
        assert r["rank"] == len(found[r["item_id"]])
    return found


def test_rankings_match_plain_python(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BLOCK_BYTES", 60)  # so that there are several blocks of queries
    rng = random.Random(3)
    words = ["Storm", "river-bank", "élan", "É", "x1", "the", "the", "the", "market", "日本 語", "o'neil", "a_b"] + [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 40)))) for i in range(300)]
    docs += [(1000 + i, "storm market") for i in range(30)] + [(7, docs[7][1]), (None, "storm market"), (400, None), (401, " ..."), (402, "storm " * 30000)]
    queries = [(1, "STORM market, storm!"), (2, "the river bank o'neil"), (3, None), (4, ""), (5, "nowhere"), (6, "É élan 日本 w3 w4 w5"), (None, "w9 the"), (1, "STORM market, storm!")]
    rows = spark.createDataFrame([(i, t, 1.0) for i, t in docs], "doc_id long, text string, score double").repartition(5)
    items = spark.createDataFrame([(i, t, 3) for i, t in queries], "item_id long, text string, rank int")
    found = ranked(search.search(rows, items, k=20, places=16))  # terms share places, so bounds are loose
    expected = {i: plain_ranking(docs, t, 20) for i, t in queries}
    assert found == {i: hits for i, hits in expected.items() if hits}


def test_texts_of_one_item_are_one_query(spark):
    docs = [(1, "a b"), (2, "b c"), (3, "d"), (4, "e")]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "c b")], "item_id long, text string")
    assert ranked(search.search(rows, items)) == {1: plain_ranking(docs, "a c b", 20)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0


def test_bounds_are_never_too_low():
    rng = random.Random(4)
    corpus = search.Corpus(100, 5000)
    counts = [Counter({b"t%d" % rng.randrange(500): rng.randint(1, 9) for _ in range(50)}) for _ in range(40)]
    norms = [corpus.length_norm(sum(c.values())) for c in counts]
    queries = [[(b"t%d" % rng.randrange(500), rng.randint(1, 9000)) for _ in range(12)] for _ in range(30)]
    bounds = search.QueryBlock(queries, corpus, 5, places=64).bounds(counts, norms)
    for c, norm, row in zip(counts, norms, bounds):
        for query, bound in zip(queries, row):
            assert sum(w * search.impact(c[t], norm) for t, w in query if t in c) <= bound
