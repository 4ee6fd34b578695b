"""Word reports, sketches, sinks and models against brute-force readings."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest

from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from newslens.functions.text import non_empty_tokens
from newslens.operators.feed import latest_articles, latest_headlines
from newslens.operators.models import with_topics
from newslens.operators.similarity import candidate_pairs, near_duplicate_groups, similar_set_pairs
from newslens.operators.topics import TopicModel, exp_digamma, fit_topics, topic_weights
from newslens.operators.words import bigram_counts, cooccurring_pairs
from newslens.plans import agencies, headlines, models
from newslens.session import materialize, output_root
from newslens.sources.tables import WIRE, read_archive, read_dataset, read_feed
from tests.conftest import bag


def _archive_tokens(spark, folder):
    rows = read_archive(spark, folder).select("link", non_empty_tokens("headline").alias("t")).collect()
    return [(r.link, r.t) for r in rows]


def test_bigrams_and_cooccurrence(spark, sf0001):
    titled = read_archive(spark, sf0001).select(F.col("headline").alias("title"))
    toks = [r[0] for r in titled.select(non_empty_tokens("title")).collect() if r[0] is not None]
    want = Counter(p for t in toks for p in zip(t, t[1:]))
    got = {(r.first_word, r.second_word): r.pair_count for r in bigram_counts(titled).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale,min_count", [("sf0.001", 3), ("sf0.01", 5), ("odd", 2)])
def test_cooccurrence_brute_force(spark, scale, min_count):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    titled = read_archive(spark, folder).select(F.col("headline").alias("title"))
    toks = [r[0] for r in titled.select(non_empty_tokens("title")).collect() if r[0] is not None]
    pairs = Counter(
        p for t in toks for p in itertools.combinations(sorted(set(t)), 2)
    )
    want = {p: c for p, c in pairs.items() if c >= min_count}
    got = {
        (r.word_a, r.word_b): r.headlines
        for r in cooccurring_pairs(read_archive(spark, folder), min_count).collect()
    }
    assert got == want


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def _near_duplicates_by_brute_force(spark, folder):
    sets = {}
    for link, t in _archive_tokens(spark, folder):
        if link is not None and t is not None:
            sets.setdefault(link, set()).update(t)
    return _similar_groups(sets)


def _similar_groups(sets):
    sets = {k: v for k, v in sets.items() if len(v) >= 3}
    links = sorted(sets)
    edges = [
        (a, b)
        for a, b in itertools.combinations(links, 2)
        if len(sets[a] & sets[b]) * 5 >= 4 * len(sets[a] | sets[b])
    ]
    comp = _components(links, edges)
    members = Counter(comp.values())
    return [(l, min(x for x in links if comp[x] == comp[l]), members[comp[l]]) for l in links if members[comp[l]] >= 2]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("hot_postings", [0, 2])
def test_near_duplicates_through_hot_tokens(spark, scale, hot_postings):
    # With a low bound every (or nearly every) prefix token is hot, so pairs
    # are found only through the two-token keys; the groups must not change.
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    archive = read_archive(spark, folder).where(F.col("link").isNotNull())
    tokens = archive.select("link", F.explode(non_empty_tokens("headline")).alias("t"))
    per_link = tokens.groupBy("link").agg(F.collect_set("t").alias("tokens"))
    got = near_duplicate_groups(per_link, hot_postings=hot_postings).collect()
    assert bag(got) == bag(_near_duplicates_by_brute_force(spark, folder))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_near_duplicates_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = models.near_duplicate_headlines(spark, folder).collect()
    assert bag(got) == bag(_near_duplicates_by_brute_force(spark, folder))


def test_sets_sharing_few_rare_words_are_not_compared(spark):
    # Made-up headlines: all have the same two rare words and six others from a common vocabulary.
    rng = random.Random(5)
    common = [f"w{i}" for i in range(60)]
    sets = [(i, ["rare1", "rare2", *rng.sample(common, 6)]) for i in range(400)]
    sets += [(1000 + i, [*rng.sample(common, 8)]) for i in range(4000)]
    sets += [(9000, [f"x{i}" for i in range(8)]), (9001, [f"x{i}" for i in range(9)])]
    df = spark.createDataFrame(sets, "node long, tokens array<string>")
    pairs = {(r.a, r.b) for r in candidate_pairs(df, 0.8).collect()}
    assert (9000, 9001) in pairs
    assert sum(b < 1000 for _, b in pairs) < 400 * 399 / 2 / 4


@pytest.mark.parametrize("hot_postings", [0, 3, 5000])
def test_similar_sets_of_all_lengths_meet(spark, hot_postings):
    # Made-up sets around and beyond the length from which keys grow token by token.
    rng = random.Random(6)
    sets = {}
    for size in [3, 4, 5, 8, 18, 19, 20, 23, 24, 25, 26, 29, 30, 31, 40, 60] * 4:
        first = rng.sample(range(90), size)
        for change in range(4):
            kept = first[change * size // 12 :] + [100 + change] * (change % 2)
            if len(kept) >= 3:
                sets[len(sets)] = {f"w{t}" for t in kept}
    df = spark.createDataFrame([(n, sorted(t)) for n, t in sets.items()], "node long, tokens array<string>")
    want = {(a, b) for a, b in itertools.combinations(sets, 2) if len(sets[a] & sets[b]) * 5 >= 4 * len(sets[a] | sets[b])}
    assert {(r.a, r.b) for r in similar_set_pairs(df, 0.8, hot_postings).collect()} == want


def test_near_duplicate_chains(spark):
    # Made-up headlines: a-b and b-c are similar, a-c is not; a chain joins all three.
    rows = [
        ("a", ["w1", "w2", "w3", "w4", "w5"]),
        ("b", ["w1", "w2", "w3", "w4", "w5", "w6"]),
        ("c", ["w1", "w2", "w3", "w4", "w5", "w6", "w7"]),
        ("d", ["x1", "x2", "x3"]),
        ("e", ["x1", "x2", "x3"]),
        ("f", ["y1", "y2"]),
    ]
    df = spark.createDataFrame(rows, "link string, tokens array<string>")
    got = {r.link: (r.group_id, r.group_size) for r in near_duplicate_groups(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2)}


def test_long_chain_settles_to_smallest_node(spark):
    from newslens.operators.similarity import connected_components

    # A made-up path graph 0-1-2-...-199 with labels arriving from both ends.
    n = 200
    edges = spark.createDataFrame([(i, i + 1) for i in range(n - 1)], "a long, b long")
    nodes = spark.range(n).withColumnRenamed("id", "node")
    got = connected_components(edges, nodes, max_rounds=20).collect()
    assert len(got) == n and {r.component for r in got} == {0}


def test_approx_top_words_bounds(spark, sf001):
    tokens = headlines.token_rows(spark, sf001).where("cleaned_title_tokens != ''")
    n = tokens.count()
    exact = {r.word: r.word_count for r in headlines.word_frequency(spark, sf001).collect()}
    est = {r.word: r.est_count for r in headlines.approx_top_words(spark, sf001).collect()}
    assert {w for w, c in exact.items() if c >= 0.005 * n} <= set(est)
    assert all(exact[w] >= 0.0025 * n for w in est)
    assert all(abs(est[w] - exact[w]) <= 0.001 * n for w in est)


def test_approx_distinct_words(spark, sf001):
    tokens = headlines.token_rows(spark, sf001).where("cleaned_title_tokens != ''")
    exact = {
        r[0]: r[1]
        for r in tokens.groupBy("source_name").agg(F.count_distinct("cleaned_title_tokens")).collect()
    }
    got = {r.source_name: r.distinct_words for r in headlines.approx_distinct_words_by_source(spark, sf001).collect()}
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_token_csv_round_trip(spark, sf001):
    got = headlines.token_csv_round_trip(spark, sf001)
    assert got.columns == ["source_name", "cleaned_title_tokens"]
    assert bag(got.collect()) == bag(headlines.token_rows(spark, sf001).collect())


def test_csv_keeps_awkward_values(spark, tmp_path):
    from newslens.sinks.files import write_csv_with_manifest
    from newslens.sources.csv_manifest import read_csv_manifest

    rows = [("a,b", ""), (None, ' "q" '), ("line\nbreak", "\\N?"), ("  x", "y  ")]
    df = spark.createDataFrame(rows, "source_name string, cleaned_title_tokens string")
    manifest = write_csv_with_manifest(df, str(tmp_path / "csv"))
    back = read_csv_manifest(spark, manifest, "source_name STRING, cleaned_title_tokens STRING")
    assert bag(back.collect()) == bag(rows)


def test_refresh_is_idempotent(spark, sf001):
    first = bag(agencies.refresh_outputs(spark, sf001).collect())
    second = bag(agencies.refresh_outputs(spark, sf001).collect())
    assert first == second
    counts = {r.output: r.row_count for r in agencies.refresh_outputs(spark, sf001).collect()}
    assert counts["agency_counts"] == agencies.agency_report(spark, sf001).count()
    assert counts["headline_tokens"] == headlines.token_rows(spark, sf001).count()
    table = spark.table("news_database.combined_news_table")
    assert bag(table.collect()) == bag(agencies.agency_report(spark, sf001).collect())


def test_register_inputs_describes_files(spark, sf001):
    rows = agencies.register_news_inputs(spark, sf001).collect()
    feed = {(r.column_name, r.position, r.data_type) for r in rows if r.table_name == "feed_articles_parquet"}
    assert ("urlToImage", 7, "string") in feed and ("fetched_at", 10, "timestamp") in feed
    assert {r.table_name for r in rows} == {
        "news_archive_parquet",
        "feed_articles_parquet",
        "api_responses_parquet",
        "news_sources_parquet",
    }


def test_classifier_quality(spark, sf001):
    got = models.headline_category_classifier(spark, sf001)
    rows = got.collect()
    assert rows and all(r.link.endswith("0") for r in rows)
    hits = sum(r.category == r.predicted_category for r in rows)
    assert hits / len(rows) >= 0.6


def test_saved_queries_by_name(spark, sf001):
    agencies.saved_agency_counts(spark, sf001)
    counts = agencies.run_saved_query(spark, "agency_counts").collect()
    assert counts == agencies.agency_report(spark, sf001).collect()
    yearly = agencies.run_saved_query(spark, "yearly_category_counts", sf001).collect()
    from newslens.plans import categories

    assert yearly == categories.category_report(spark, sf001).collect()
    with pytest.raises(KeyError):
        agencies.run_saved_query(spark, "no_such_query")


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_syndicated_stories_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = read_feed(spark, folder).unionByName(read_dataset(spark, folder, WIRE))
    articles = {r.url: (r.source_name, r.title) for r in latest_articles(rows).collect()}
    titles = []
    for url, (name, title) in articles.items():
        if name is not None and title is not None and title.endswith(" - " + name):
            title = title[: -len(name) - 3]
        titles.append((url, title))
    words = spark.createDataFrame(titles, "url string, title string").select("url", non_empty_tokens("title")).collect()
    groups = {}
    for url, story, size in _similar_groups({url: set(t) for url, t in words if t is not None}):
        groups.setdefault(story, []).append((url, size))
    want = []
    for story, members in groups.items():
        publishers = len({articles[url][0] for url, _ in members} - {None})
        if publishers >= 2:
            want += [(url, articles[url][0], story, size, publishers) for url, size in members]
    assert want and bag(models.syndicated_stories(spark, folder).collect()) == bag(want)


def test_topic_weights_and_words(spark, sf0001):
    topics = models.headline_topics(spark, sf0001).collect()
    assert all(abs(sum(r.topic_weights) - 1) < 1e-6 for r in topics)
    assert all(r.topic_weights[r.top_topic - 1] == max(r.topic_weights) for r in topics)
    mix = models.headline_topic_mix_by_source(spark, sf0001).collect()
    per_source = Counter()
    for r in mix:
        per_source[r.source_name] += r.mean_weight
    assert all(abs(total - 1) < 1e-6 for total in per_source.values())
    assert sum(r.articles for r in mix if r.topic == 1) == len(topics)
    words = models.headline_topic_words(spark, sf0001).collect()
    assert sorted((r.topic, r["rank"]) for r in words) == [(t, n) for t in range(1, 11) for n in range(1, 11)]
    # A leading word is more frequent in its topic than elsewhere.
    assert all(r.lift > 1 for r in words if r["rank"] == 1)


def _made_up_texts(n):
    """Word numbers of made-up texts of 6 to 8 words, most of them from one of three groups of twenty words."""
    rng = random.Random(3)
    return [[20 * (i % 3) + rng.randrange(20) for _ in range(6)] + [rng.randrange(60) for _ in range(i % 5 // 2)] for i in range(n)]


def test_topics_are_fitted_by_many_tasks_even_if_rows_come_in_one_piece(spark):
    rows = spark.createDataFrame([(i, [f"w{w}" for w in t]) for i, t in enumerate(_made_up_texts(900))], "i int, tokens array<string>")
    sc, passes = spark.sparkContext, 3
    sc.setJobGroup("topics", "fit of topics")
    one = with_topics(rows.coalesce(1), k=3, max_iter=passes)
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("topics") for s in tracker.getJobInfo(job).stageIds}
    assert sum(tracker.getStageInfo(s).numTasks > 1 for s in stages) >= passes
    weights = [{r.i: r.topic_weights for r in found.collect()} for found in (one, with_topics(rows.repartition(5), k=3, max_iter=passes))]
    assert len(weights[0]) == len(weights[1]) == 900
    assert max(abs(a - b) for i in weights[0] for a, b in zip(weights[0][i], weights[1][i])) < 0.01


def test_headlines_are_cut_into_words_by_many_tasks_even_if_a_table_is_one_piece(spark, tmp_path):
    # Made-up headlines; a few have no word or are null.
    archive = [(f"l/{i}", f"word{i % 7} other{i % 5} third{i % 3}") for i in range(800)] + [("l/none", None), ("l/digits", "12 - 7"), ("l/blank", "")]
    spark.createDataFrame(archive, "link string, headline string").coalesce(1).write.parquet(f"{tmp_path}/news_archive.parquet")
    names = ("url", "title", "source_id", "source_name", "author", "description", "urlToImage", "publishedAt", "content")
    feed = spark.createDataFrame([("u/1", "word1 other1", *[None] * 7)], ", ".join(f"{n} string" for n in names))
    feed.withColumn("fetched_at", F.timestamp_seconds(F.lit(0))).write.parquet(f"{tmp_path}/feed_articles.parquet")
    topics = models.headline_topics(spark, str(tmp_path), k=3)
    assert {r.article for r in topics.collect()} == {"u/1", *(f"l/{i}" for i in range(800))}
    # Each task stores its headlines in a file of its own.
    pieces = [r["count"] for r in topics.groupBy(F.input_file_name()).count().collect()]
    assert sum(pieces) == 801 and max(pieces) < 400


def test_exponential_of_digamma():
    x = np.geomspace(0.01, 1e6, 2000)
    assert np.isclose(exp_digamma(np.array([1.0])), np.exp(-np.euler_gamma), rtol=1e-6)
    assert np.allclose(exp_digamma(x + 1), exp_digamma(x) * np.exp(1 / x), rtol=1e-6)
    assert np.allclose(exp_digamma(x[x > 100]), x[x > 100] - 0.5, rtol=1e-5)


def test_topic_weights_agree_with_the_estimator_of_spark(spark):
    texts = [*_made_up_texts(900), [7] * 150 + [27] * 50]
    vectors = [(i, Vectors.sparse(60, dict(Counter(t)))) for i, t in enumerate(texts)]
    lda = LDA(k=3, maxIter=10, seed=7, optimizer="online", subsamplingRate=1.0)
    theirs = lda.fit(spark.createDataFrame(vectors, ["i", "features"]))
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, words array<int>")
    ours = fit_topics(rows, "words", 60, k=3, passes=10, seed=7)
    assert np.allclose(ours.topics, theirs.estimatedDocConcentration(), rtol=0.05)
    same = TopicModel(theirs.topicsMatrix().toArray(), np.array(theirs.estimatedDocConcentration()))
    want = {r.i: r.topicDistribution.toArray() for r in theirs.transform(spark.createDataFrame(vectors, ["i", "features"])).collect()}
    got = {r.i: r.t for r in rows.select("i", topic_weights(same, F.col("words")).alias("t")).collect()}
    # A text between two topics may settle on either, so a few may differ.
    assert len(got) == len(want) and sum(np.abs(want[i] - got[i]).max() > 0.01 for i in want) <= 9
    assert np.abs(want[900] - got[900]).max() < 0.001


def test_backfill_replaces_stored_runs(spark, sf0001):
    first = bag(agencies.agency_report_backfill(spark, sf0001).collect())
    assert bag(agencies.agency_report_backfill(spark, sf0001).collect()) == first


def test_feed_articles_get_the_category_of_similar_headlines(spark, tmp_path):
    # Made-up headlines of two sections with their own words.
    words = {"SPORTS": "match goal team coach league final cup striker".split(), "POLITICS": "senate vote law minister party election budget treaty".split()}
    title = lambda section, i: " ".join(words[section][(i * k + k) % 8] for k in (1, 3, 5, 7))
    archive = [(s, title(s, i), f"l/{s}/{i}1") for s in words for i in range(60)]
    spark.createDataFrame(archive, "category string, headline string, link string").write.parquet(f"{tmp_path}/news_archive.parquet")
    feed = spark.createDataFrame([(f"u/{s}/{i}", title(s, i + 3), "Post") for s in words for i in range(20)] + [("u/none", None, "Post")], "url string, title string, source_name string")
    missing = [F.lit(None).cast("string").alias(c) for c in ("source_id", "author", "description", "urlToImage", "publishedAt", "content")]
    feed.select("*", *missing, F.timestamp_seconds(F.lit(0)).alias("fetched_at")).write.parquet(f"{tmp_path}/feed_articles.parquet")
    tagged = models.feed_category_tagging(spark, str(tmp_path)).collect()
    assert len(tagged) == 40 and all(r["predicted_category"] == r["url"].split("/")[1] and 0.5 < r["confidence"] <= 1 for r in tagged)


def _bytes_below(folder):
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)


def test_grouping_headlines_stores_little(spark):
    # Made-up headlines; every tenth repeats the one before it with another last word.
    rng = random.Random(5)
    heads = [[f"word{rng.randrange(600)}" for _ in range(12)] for _ in range(6000)]
    for i in range(10, 6000, 10):
        heads[i] = [*heads[i - 1][:-1], "again"]
    df = materialize(spark.createDataFrame(list(enumerate(heads)), "link long, tokens array<string>"))
    folders = [spark.sparkContext.getCheckpointDir().removeprefix("file:"), output_root(spark)]
    before = sum(map(_bytes_below, folders))
    found = near_duplicate_groups(df).count()
    assert found >= 1100
    assert sum(map(_bytes_below, folders)) - before < 1.5 * sum(len(" ".join(h)) for h in heads)


def test_latest_headlines_follow_the_newest_version(spark):
    # Made-up rows: at one fetch, only the long fields say which of two versions counts.
    at = [dt.datetime(2024, 1, d, 12) for d in (1, 2)]
    options = [("T", None), ("c", "d", None), ("x", None), ("a", "b"), ("p", "q", None), (None, "i")]
    rng = random.Random(8)
    rows = []
    for _ in range(600):
        title, content, description, author, name, image = (rng.choice(o) for o in options)
        rows.append(("id", name, author, title, description, f"u{rng.randrange(150)}", image, rng.choice(["2024", None]), content, rng.choice(at)))
    rows.append((*rows[0][:5], None, *rows[0][6:]))
    schema = "source_id string, source_name string, author string, title string, description string, url string, urlToImage string, publishedAt string, content string, fetched_at timestamp"
    feed = spark.createDataFrame(rows, schema)
    columns = ["url", "source_name", "title", "publishedAt", "first_fetched_at"]
    assert bag(latest_headlines(feed).select(columns).collect()) == bag(latest_articles(feed).select(columns).collect())
