"""What the jobs leave in their output folders and tables, read back."""

from __future__ import annotations

import csv
import glob
import json

from newslens.plans import agencies, archive, headlines
from newslens.session import output_path
from newslens.sources.catalog import declare_agency_table, insert_into
from newslens.sources.tables import read_archive, read_feed
from tests.conftest import bag


def test_agency_counts_as_json(spark, sf0001):
    report = agencies.agency_report(spark, sf0001).collect()
    lines = [line for f in glob.glob(output_path(spark, "agency_counts_json") + "/part-*") for line in open(f, encoding="utf-8")]
    rows = [json.loads(line) for line in lines]
    assert all(list(r) == ["source_name", "publication_year", "article_count"] for r in rows)  # null years are written too
    assert bag(tuple(r.values()) for r in rows) == bag(report)


def test_saved_query_result_as_csv(spark, sf0001):
    result = agencies.run_saved_query(spark, "yearly_category_counts", sf0001)
    (file,) = glob.glob(output_path(spark, "query_results", "yearly_category_counts") + "/part-*.csv")
    header, *rows = csv.reader(open(file, encoding="utf-8", newline=""))
    assert header == result.columns
    expected = [["\\N" if v is None else str(v) for v in r] for r in result.collect()]
    assert rows == expected  # in report order


def test_counts_are_appended_on_request(spark, sf0001):
    counts = agencies.compute_agency_counts(spark, sf0001)
    table = declare_agency_table(spark)
    insert_into(counts, table, overwrite=True)
    once = spark.table(table).count()
    insert_into(counts, table, overwrite=False)
    insert_into(counts, table, overwrite=False)
    assert once == counts.count() > 0 and bag(spark.table(table).collect()) == bag(counts.collect() * 3)


def test_headline_tokens_are_stored_per_input(spark, sf0001, sf001):
    small = headlines.headline_tokens(spark, sf0001)
    large = headlines.headline_tokens(spark, sf001)
    assert small.inputFiles() and not set(small.inputFiles()) & set(large.inputFiles())
    assert bag(small.collect()) == bag(headlines.token_rows(spark, sf0001).collect())


def test_rows_are_clean_or_quarantined(spark, sf001):
    for job, rows, name in ((archive.archive_validation, read_archive, "archive"), (archive.feed_validation, read_feed, "feed")):
        failures = job(spark, sf001)
        clean, quarantine = (spark.read.parquet(output_path(spark, f"{name}_{part}")) for part in ("clean", "quarantine"))
        assert bag(quarantine.select(*failures.columns).collect()) == bag(failures.collect())
        original = rows(spark, sf001)
        failed = set(bag(quarantine.select(*original.columns).collect()))
        assert failed and bag(clean.select(*original.columns).collect()) == [r for r in bag(original.collect()) if r not in failed]
