"""Invariants: results do not depend on partitioning, and counts add up."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from newslens.operators.feed import current_snapshot
from newslens.plans import agencies, archive, feed, headlines, models
from newslens.sources.tables import read_archive, read_feed
from tests.conftest import bag

JOBS = [
    agencies.agency_report,
    headlines.word_frequency_by_source,
    headlines.top_words_per_source,
    feed.publish_to_fetch_latency,
    feed.latest_feed_articles_all_at_once,
    feed.publisher_activity_gaps,
    archive.stratified_headline_sample,
    models.near_duplicate_headlines,
]


@contextmanager
def settings(spark, **conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_under_other_partitioning(spark, job):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    base = bag(job(spark, folder).collect())
    with settings(
        spark,
        **{
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        other = bag(job(spark, folder).collect())
    assert base == other


def test_agency_counts_add_up(spark, sf001):
    counts = agencies.agency_report(spark, sf001).agg(F.sum("article_count")).first()[0]
    rows = read_archive(spark, sf001).count() + current_snapshot(read_feed(spark, sf001)).count()
    assert counts == rows


def test_word_counts_add_up(spark, sf001):
    tokens = headlines.token_rows(spark, sf001).where("cleaned_title_tokens != ''").count()
    assert headlines.word_frequency(spark, sf001).agg(F.sum("word_count")).first()[0] == tokens


def test_single_file_is_one_file_in_report_order(spark, sf001):
    import json
    from urllib.parse import urlparse

    from newslens.session import output_path
    from newslens.sinks.files import data_files

    agencies.agency_report(spark, sf001, single_file=True)
    files = data_files(spark, output_path(spark, "agency_counts_single"), ".json")
    assert len(files) == 1
    with open(urlparse(files[0]).path, encoding="utf-8") as handle:
        rows = [json.loads(line) for line in handle if line.strip()]
    keys = [(r["publication_year"] is None, -(r["publication_year"] or 0), r["source_name"] or "") for r in rows]
    assert keys == sorted(keys)
    assert sum(r["article_count"] for r in rows) == agencies.agency_report(spark, sf001).agg(
        F.sum("article_count")
    ).first()[0]
