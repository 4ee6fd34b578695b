"""Word counts and base scores against plain Python; the model against the base on unseen text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from newslens.llm import lm_scoring


def plain_tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    return [w for w in lowered.split(" ") if w] + ["\n"]


@pytest.mark.parametrize("filter_pairs", [10_000, 100])
def test_scores(spark, monkeypatch, filter_pairs):
    monkeypatch.setattr(lm_scoring, "WORD_SHARE", 2e-3)  # so that some words are rare here
    monkeypatch.setattr(lm_scoring, "FILTER_PAIRS", filter_pairs)  # the smaller one makes several filters
    monkeypatch.setattr(lm_scoring, "SLOT_PAIRS", 30)
    rng = random.Random(5)
    follow = {w: rng.sample("abcdefghijklmnop", 3) for w in "abcdefghijklmnop"}

    def text(n):
        words = ["a"]
        for _ in range(n):
            words.append(rng.choice(follow[words[-1][0]]) if rng.random() < 0.9 else f"a{rng.randrange(300)}É")
        return " ".join(words).title()

    texts = [text(rng.randint(1, 80)) for _ in range(300)] + [None, "", "\t Unseen\x0bWORDS only  ", text(60_000)]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    model, counts = lm_scoring.fit(docs.where("doc_id < 250"))
    learned = [plain_tokens(t) for t in texts[:250]]
    seen = Counter(w for tokens in learned for w in tokens)
    pairs = Counter(p for tokens in learned for p in zip(["\n", *tokens], tokens))
    pairs = {p: n for p, n in pairs.items() if n >= 2}
    followed = Counter()
    for (first, _), n in pairs.items():
        followed[first] += n
    total, kinds = sum(seen.values()), len(seen)
    assert (model.tokens, model.kinds) == (total, kinds) and kinds > len(model.frequent)
    assert (model.filters > 1) == (filter_pairs < len(pairs))

    def probability(first, word):
        often = seen[first] >= math.ceil(2e-3 * total)
        left = 1 - 0.8 * (followed[first] / seen[first] if often else 1)
        return 0.8 * pairs.get((first, word), 0) / max(seen[first], 1) + left * (seen[word] + 1) / (total + kinds + 1)

    got = lm_scoring.score(docs.union(docs.where("doc_id in (7, 301)")), model, counts).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        tokens = plain_tokens(texts[r["doc_id"]])
        base = sum(math.log10((seen[w] + 1) / (total + kinds + 1)) for w in tokens)
        exact = sum(math.log10(min(probability(*p), 1)) for p in zip(["\n", *tokens], tokens))
        assert r["n_tokens"] == len(tokens) and r["n_known"] == sum(w in seen for w in tokens)
        # Counts are held in steps of half a doubling, so a word can be off by a quarter of one.
        assert r["base_score"] == pytest.approx(base) and abs(r["score"] - exact) <= 0.08 * len(tokens) + 0.5
    unseen = [r for r in got if 250 <= r["doc_id"] < 300]
    assert sum(r["score"] for r in unseen) > 0.9 * sum(r["base_score"] for r in unseen)


def test_filter_returns_logarithmic_counts():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**63, 20_000, dtype=np.uint64)
    counts = np.floor(2 * rng.pareto(1, 20_000) + 2)
    held = lm_scoring.CountFilter({i: lm_scoring.filled_slot(keys[keys % 7 == i], counts[keys % 7 == i]) for i in range(7)}, 7)
    found = held.counts(keys)
    assert np.mean(np.abs(np.log2(found / counts)) <= 0.26) > 0.97 and np.mean(found[counts < 4] == counts[counts < 4]) > 0.97
    assert np.mean(held.counts(rng.integers(0, 2**63, 20_000, dtype=np.uint64)) > 0) < 0.02


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lm_scoring.score(docs, *lm_scoring.fit(docs)).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lm_scoring.score(one, *lm_scoring.fit(docs)).first()["n_known"] == 0
