"""Archive jobs checked against plain-Python readings of the archive."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter

import pandas as pd
import pytest

from newslens.plans import archive, categories, headlines
from tests.conftest import bag

DATE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ]|$)")
# The Unicode White_Space characters: the set the library strips from labels and bylines.
WS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _year(s):
    if not isinstance(s, str):
        return None
    m = DATE.match(s)
    if not m or (m.end() == len(s) - 1 and s.endswith("\n")):
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3))).year
    except ValueError:
        return None


def _archive(folder):
    return pd.read_parquet(f"{folder}/news_archive.parquet").astype(object).where(lambda d: d.notna(), None)


def _folders():
    return [os.path.join(os.environ["TEST_DATA_DIR"], s) for s in ("sf0.01", "odd")]


@pytest.mark.parametrize("folder", _folders())
def test_archive_validation(spark, folder):
    want = []
    for r in _archive(folder).itertuples(index=False):
        checks = [
            ("null_link", r.link is None),
            ("blank_headline", r.headline is None or r.headline.strip(WS) == ""),
            ("bad_date", _year(r.date) is None),
            ("bad_category", r.category is None or r.category != r.category.strip(WS).upper()),
        ]
        want += [(r.link, r.headline, r.date, r.category, name) for name, bad in checks if bad]
    assert bag(archive.archive_validation(spark, folder).collect()) == bag(want)


@pytest.mark.parametrize("folder", _folders())
def test_spelling_variants_and_bylines(spark, folder):
    a = _archive(folder)
    raw = Counter(c for c in a.category if c is not None)
    groups = {}
    for c in raw:
        groups.setdefault(c.strip(WS).upper(), []).append(c)
    want = [(c, n, raw[c]) for n, cs in groups.items() if len(cs) >= 2 for c in cs]
    assert bag(categories.category_spelling_variants(spark, folder).collect()) == bag(want)
    by = {}
    for r in a.itertuples(index=False):
        b = r.authors.strip(WS) if r.authors is not None else None
        if b:
            by.setdefault(b, []).append(_year(r.date))
    want = [
        (b, len(ys), min((y for y in ys if y), default=None), max((y for y in ys if y), default=None))
        for b, ys in by.items()
    ]
    assert bag(archive.author_article_counts(spark, folder).collect()) == bag(want)
    exact = {}
    for b, ys in by.items():
        for y in ys:
            if y is not None:
                exact.setdefault(y, set()).add(b)
    got = {r.publication_year: r.distinct_bylines for r in archive.approx_distinct_authors_per_year(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[y] - len(exact[y])) <= 0.05 * len(exact[y]) for y in exact)


def test_length_quantiles_rank_error(spark, sf001):
    a = _archive(sf001)
    lengths = {}
    for r in a.itertuples(index=False):
        if r.headline is not None:
            lengths.setdefault(r.category, []).append(len(r.headline))
    for row in archive.headline_length_quantiles(spark, sf001).collect():
        xs = sorted(lengths[row.category])
        n = len(xs)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in xs
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_stratified_sample(spark, sf001):
    a = _archive(sf001)
    units = {tuple(r) for r in a.itertuples(index=False)}
    per_cat = Counter(u[0] for u in units)
    rows = archive.stratified_headline_sample(spark, sf001).collect()
    got = Counter(r.category for r in rows)
    assert got == Counter({c: min(100, n) for c, n in per_cat.items()})
    keys = {(u[0], u[3], u[1]) for u in units}
    assert all((r.category, r.link, r.headline) in keys for r in rows)


def test_partitioned_table(spark, sf001):
    a = _archive(sf001)
    want = Counter(_year(d) for d in a.date)
    first = {r.publication_year: r.rows for r in archive.archive_to_partitioned_table(spark, sf001).collect()}
    again = {r.publication_year: r.rows for r in archive.archive_to_partitioned_table(spark, sf001).collect()}
    assert first == dict(want) == again


def test_category_words_and_keywords(spark, sf001):
    rows = headlines.archive_category_word_counts(spark, sf001).collect()
    counts = {(r.category, r.word): r.word_count for r in rows}
    by_cat = {}
    for (c, w), n in counts.items():
        by_cat.setdefault(c, []).append((w, n))
    top = headlines.top_words_per_category(spark, sf001).collect()
    want = [
        (c, i + 1, w, n)
        for c, ws in by_cat.items()
        for i, (w, n) in enumerate(sorted(ws, key=lambda x: (-x[1], x[0]))[:10])
    ]
    assert bag(top) == bag(want)
    cats = [c for c in by_cat if c is not None]
    df = Counter(w for c in cats for w, _ in by_cat[c])
    scored = {}
    for c in cats:
        s = [(w, n * math.log(len(cats) / df[w])) for w, n in by_cat[c]]
        s = sorted([x for x in s if x[1] > 0], key=lambda x: (-x[1], x[0]))[:10]
        scored[c] = s
    got = headlines.tfidf_keywords_per_category(spark, sf001).collect()
    assert {(r.category, r.rank, r.word) for r in got} == {
        (c, i + 1, w) for c, s in scored.items() for i, (w, _) in enumerate(s)
    }


def test_category_month_counts(spark, sf001):
    a = _archive(sf001)
    want = Counter()
    for r in a.itertuples(index=False):
        y = _year(r.date)
        if y is not None:
            want[(r.category, y, int(r.date[5:7]))] += 1
    got = categories.category_month_counts(spark, sf001).collect()
    assert bag(got) == bag([(*k, v) for k, v in want.items()])
