"""Bursts, level shifts, story leaders, briefings and name variants against plain Python."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from newslens.operators import names, series, stories
from newslens.operators.search_index import HeadlineIndex
from newslens.plans import archive, categories, models


def test_bursts_have_the_least_cost():
    rng = random.Random(1)
    for _ in range(60):
        totals = [rng.randint(5, 40) for _ in range(8)]
        hits = [min(rng.choice([0, 0, 1, 5]), d // 2) for d in totals]
        p = sum(hits) / sum(totals)
        if not 0 < p < 0.5:
            continue

        def cost(states):
            total = 0.0
            for i, (r, d, s) in enumerate(zip(hits, totals, states)):
                q = 2 * p if s else p
                total -= r * math.log(q) + (d - r) * math.log(1 - q)
                total += math.log(8) if s and not (i and states[i - 1]) else 0
            return round(total, 9), sum(states)

        best = min(itertools.product([False, True], repeat=8), key=cost)
        found, gain = series.bursting_periods(np.array([hits]), np.array(totals))
        assert cost(found[0].tolist()) == cost(best)
        calm = [-(r * math.log(p) + (d - r) * math.log(1 - p)) for r, d in zip(hits, totals)]
        burst = [-(r * math.log(2 * p) + (d - r) * math.log(1 - 2 * p)) for r, d in zip(hits, totals)]
        assert gain[0] == pytest.approx(np.array(calm) - np.array(burst))


def test_word_bursts_of_the_archive(spark, tmp_path):
    # Made-up headlines: one subject flares up in two months of twelve.
    rows = []
    for month in range(1, 13):
        for i in range(40):
            rows.append((f"storm over coast {i}" if month in (6, 7) and i < 30 or i == 0 else "quiet market town", f"2020-{month:02d}-{i % 28 + 1:02d}"))
    rows += [("storm storm", "n/a"), (None, "2020-06-01")]
    spark.createDataFrame(rows, "headline string, date string").write.parquet(f"{tmp_path}/news_archive.parquet")
    got = {r["word"]: r for r in archive.word_bursts(spark, str(tmp_path)).collect()}
    assert set(got) == {"storm", "coast"}
    assert (got["storm"].start_month, got["storm"].end_month, got["storm"].headlines) == (date(2020, 6, 1), date(2020, 7, 1), 60)


def test_levels_have_the_least_cost():
    rng = np.random.default_rng(3)
    for trial in range(40):
        n, least = int(rng.integers(6, 14)), 3
        values = rng.integers(0, 3, n) + np.where(np.arange(n) >= n // 2, 6 * (trial % 3), 0)
        penalty = 2 * math.log(n) * np.mean(np.diff(values) ** 2) / 2

        def cost(cuts):
            parts = np.split(values, cuts)
            return round(sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(cuts), 8), len(cuts), cuts

        options = [c for k in range(5) for c in itertools.combinations(range(n), k)]
        valid = [c for c in options if all(b - a >= least for a, b in zip((0, *c), (*c, n)))]
        assert tuple(series.level_shifts(values, least)) == min(map(cost, valid))[2]
    assert series.level_shifts(np.full(100, 4), 28) == [] == series.level_shifts(np.arange(20), 28)


def test_volume_shifts_per_publisher(spark):
    # Made-up output: one publisher doubles on day 60, the other has a few busy days.
    start, rows = date(2024, 1, 1), []
    for day in range(120):
        rows.append(("doubles", start + timedelta(day), (10 if day < 60 else 20) + day % 2))
        rows.append(("busy days", start + timedelta(day), 13 if 50 <= day < 53 else 10 + day % 2))
    got = series.lasting_shifts(spark.createDataFrame(rows, "source_id string, pub_date date, articles long")).collect()
    assert [tuple(r) for r in got] == [("doubles", start + timedelta(60), 10.5, 20.5)]


def test_leaders_solve_the_equations(spark, sf001):
    members = models.story_articles(spark, sf001).collect()
    times = {r["url"]: r["t"] for r in spark.createDataFrame([(m["url"], m["publishedAt"]) for m in members], "url string, p string").select("url", models.parse_instant("p").alias("t")).collect()}
    entered = defaultdict(dict)
    for m in members:
        if m["source_name"] is not None and times[m["url"]] is not None:
            story = entered[m["story_id"]]
            story[m["source_name"]] = min(times[m["url"]], story.get(m["source_name"], times[m["url"]]))
    publishers = sorted({p for story in entered.values() for p in story})
    n, w = len(publishers), np.zeros((len(publishers), len(publishers)))
    for story in entered.values():
        for a, b in itertools.permutations(story, 2):
            w[publishers.index(a), publishers.index(b)] += story[b] < story[a]
    spread = np.where(w.sum(axis=1, keepdims=True) > 0, w / np.maximum(w.sum(axis=1, keepdims=True), 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * spread.T, np.full(n, 0.15 / n))
    got = {r["source_name"]: r for r in models.story_leaders(spark, sf001).collect()}
    assert sorted(got) == publishers and n > 5
    for name, score in zip(publishers, scores):
        own = [story for story in entered.values() if name in story]
        led = sum(min(s.values()) == s[name] < max(s.values()) for s in own)
        assert got[name]["score"] == pytest.approx(score, rel=1e-9) and (got[name]["stories"], got[name]["led"]) == (len(own), led)


def test_leaders_without_stories(spark):
    none = spark.createDataFrame([], "story_id string, source_name string, published_at timestamp")
    assert stories.story_leaders(none).count() == 0


def test_briefing(spark, sf001):
    days = defaultdict(lambda: defaultdict(list))
    first = {}
    for m in models.story_articles(spark, sf001).collect():
        days[m["first_fetched_at"].date()][m["story_id"]].append(m)
        key = (m["first_fetched_at"], m["url"])
        first[m["story_id"]] = min(first.get(m["story_id"], (*key, m["title"])), (*key, m["title"]))
    expected = []
    for day, found in days.items():
        size = lambda s: (-len({m["source_name"] for m in found[s]} - {None}), -len(found[s]), s)
        for rank, s in enumerate(sorted(found, key=size)[:10], 1):
            at, url, title = first[s]
            expected.append((day, rank, s, -size(s)[0], len(found[s]), url, title, (day - at.date()).days))
    assert sorted(tuple(r) for r in models.daily_briefing(spark, sf001).collect()) == sorted(expected)


def one_slip(a, b):
    if len(a) == len(b):
        differing = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(differing) == 2 and differing[1] == differing[0] + 1 and a[differing[0]] == b[differing[1]] and a[differing[1]] == b[differing[0]]
        return len(differing) == 1 or swapped
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_names_one_slip_apart(spark):
    rng = random.Random(2)
    made_up = {"".join(rng.choices("aé b", k=rng.randint(1, 6))) for _ in range(250)}
    got = {tuple(r) for r in names.one_slip_apart(spark.createDataFrame([(n,) for n in made_up], "name string")).collect()}
    assert got == {(a, b) for a in made_up for b in made_up if a < b and one_slip(a, b)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_byline_variants(spark, sf001, scale):
    folder = sf001.replace("sf0.01", scale)
    links = defaultdict(set)
    for link, authors in pd.read_parquet(f"{folder}/news_archive.parquet", columns=["link", "authors"]).itertuples(index=False):
        if isinstance(link, str) and isinstance(authors, str):
            for part in re.sub(r"\s+", " ", authors.lower()).split(","):
                for name in re.split(r"(?:^| )and(?= |$)", part):
                    if " " in name.strip(" "):
                        links[name.strip(" ")].add(link)
    expected = set()
    for a, b in itertools.combinations(sorted(links), 2):
        if abs(len(a) - len(b)) < 2 and len(set(a) ^ set(b)) < 3 and one_slip(a, b):
            first, second = sorted((a, b), key=lambda n: (-len(links[n]), n))
            expected.add((first, second, len(links[first]), len(links[second])))
    assert {tuple(r) for r in archive.byline_variants(spark, folder).collect()} == expected and expected


def test_index_follows_its_documents(spark, tmp_path):
    # Made-up headlines: one is new, one changes, one goes, one has no words.
    index = HeadlineIndex(spark, str(tmp_path / "index"))
    documents = lambda rows: spark.createDataFrame(rows, "origin string, url string, headline string")
    assert index.search(["storm"]).count() == 0
    before = [("feed", "a", "Storm hits coast"), ("feed", "b", "Storm storm"), ("archive", "a", None), ("archive", "c", "Quiet day")]
    after = [("feed", "a", "Storm leaves coast"), ("archive", "a", None), ("archive", "c", "Quiet day"), ("feed", "d", "After the storm")]
    assert [index.update(documents(rows)) for rows in (before, before, after)] == [4, 0, 3]
    fresh = HeadlineIndex(spark, str(tmp_path / "fresh"))
    fresh.update(documents(after))
    searches = ["storm coast", "quiet", "the", "hits"]
    found = sorted(tuple(r) for r in index.search(searches).collect())
    assert found == sorted(tuple(r) for r in fresh.search(searches).collect())
    assert [(s, rank, url) for s, rank, _, url, *_ in found] == [("quiet", 1, "c"), ("storm coast", 1, "a"), ("storm coast", 2, "d")]


def test_forecasts_use_earlier_months_only(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001.replace('sf0.01', 'sf0.1')}/news_archive.parquet")
    got = {(r["category"], r["month"]): r for r in categories.category_forecast(spark, sf001.replace("sf0.01", "sf0.1")).collect()}
    months = sorted({month for _, month in got})
    names = {category for category, _ in got}
    assert len(months) == 24 and len(got) == 24 * len(names) and all(n == n.strip().upper() for n in names)
    counts = {(r["c"], r["m"]): r["count"] for r in rows.selectExpr("upper(trim(category)) c", "trunc(try_cast(substr(date, 1, 10) as date), 'month') m").groupBy("c", "m").count().collect()}
    error = naive = 0
    for (category, month), r in got.items():
        assert r["forecast"] >= 0 and (r["actual"] is None) == (month in months[12:])
        if r["actual"] is not None:
            assert r["actual"] == counts.get((category, month), 0)
            error += (r["forecast"] - r["actual"]) ** 2
            naive += (counts.get((category, month.replace(year=month.year - 1)), 0) - r["actual"]) ** 2
    assert error <= naive
    # What happens in the held-out months doesn't change their forecasts.
    rows.where(f"not (try_cast(substr(date, 1, 10) as date) >= '{months[0]}' and crc32(link) % 2 = 0)").write.parquet(f"{tmp_path}/news_archive.parquet")
    for r in categories.category_forecast(spark, str(tmp_path)).where(f"month < '{months[12]}'").collect():
        assert r["forecast"] == got[r["category"], r["month"]]["forecast"]
