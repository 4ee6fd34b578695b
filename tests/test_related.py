"""Related archive articles against a plain Python computation over all pairs."""

import math
import os
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newslens.functions.text import non_empty_tokens
from newslens.operators import related
from newslens.operators.related import related_articles
from newslens.plans import ingest, models
from newslens.sources.tables import read_archive


def _word_sets(rows):
    sets = defaultdict(set)
    for name, tokens in rows:
        if name is not None:
            sets[name].update(tokens or [])
    return sets


def _by_brute_force(new, archive, n=5):
    urls, links = _word_sets(new), _word_sets(archive)
    df = Counter(w for words in links.values() for w in words)
    square = lambda w: math.log((len(links) + 1) / (df[w] + 1)) ** 2
    length = lambda words: math.sqrt(sum(map(square, words)))
    lengths = {link: length(words) for link, words in links.items()}
    out = {}
    for url, words in urls.items():
        scores = []
        for link, others in links.items():
            dot = sum(map(square, words & others))
            if dot > 0 and (score := round(dot / (length(words) * lengths[link]), 6)) > 0:
                scores.append((-score, link))
        out |= {(url, i + 1): (link, -score) for i, (score, link) in enumerate(sorted(scores)[:n])}
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_related_archive_articles(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r["url"], r["rank"]): r for r in models.related_archive_articles(spark, folder).collect()}
    new = ingest.feed_snapshot_from_responses(spark, folder).select("url", non_empty_tokens("title")).collect()
    archive = read_archive(spark, folder).select("link", non_empty_tokens("headline")).collect()
    expected = _by_brute_force(new, archive)
    assert got.keys() == expected.keys()
    for key, (_, score) in expected.items():
        assert got[key]["score"] == pytest.approx(score, abs=2e-6)
    assert sum(got[key]["link"] == link for key, (link, _) in expected.items()) >= 0.99 * len(expected)


def test_ties_repeats_and_words_that_all_articles_have(spark):
    # Made-up headlines; "x" is in every archive article and so weighs nothing.
    archive = [("b", ["x", "sun"]), ("a", ["x", "sun"]), ("a", ["sun"]), ("c", ["x"]), (None, ["sun"])]
    new = [("u", ["sun"]), ("u", ["sun"]), ("v", ["x"]), ("w", None), (None, ["sun"])]
    frames = [spark.createDataFrame(rows, f"{name} string, tokens array<string>") for rows, name in ((new, "url"), (archive, "link"))]
    assert [(r["url"], r["rank"], r["link"], r["score"]) for r in related_articles(*frames).orderBy(F.col("rank")).collect()] == [("u", 1, "a", 1.0), ("u", 2, "b", 1.0)]
    assert related_articles(frames[0], frames[1].limit(0)).count() == 0


def test_small_blocks_keep_only_the_best_matches(spark, monkeypatch):
    # Made-up headlines: every article shares a common word with every other, and many scores are equal.
    monkeypatch.setattr(related, "BLOCK_LINKS", 7)
    rng = random.Random(3)
    headline = lambda: ["common"] * (rng.random() < 0.9) + rng.sample("abcdefgh", 2)
    archive, new = ([(f"{name}{i}", headline()) for i in range(n)] for name, n in (("l", 120), ("u", 9)))
    frames = [spark.createDataFrame(rows, f"{name} string, tokens array<string>") for rows, name in ((new, "url"), (archive, "link"))]
    got = {(r["url"], r["rank"]): (r["link"], r["score"]) for r in related_articles(*frames, n=3).collect()}
    assert got == {key: (link, pytest.approx(score, abs=2e-6)) for key, (link, score) in _by_brute_force(new, archive, 3).items()}

    words = lambda squares: [{"word_id": word, "square": square} for word, square in squares]
    links = pa.table({"id": range(500), "link_length": [2.0] * 500, "words": [words([(1, 1.0)])] * 500})
    articles = pa.table({"url": ["u", "v"], "url_length": [1.0, 1.0], "words": [words([(1, 1.0)]), words([(2, 1.0)])]})
    monkeypatch.setattr(related, "PAIRS_AT_ONCE", 64)
    assert related.best_matches(links, articles, 2).to_pylist() == [{"url": "u", "id": i, "score": 0.5} for i in range(2)]
