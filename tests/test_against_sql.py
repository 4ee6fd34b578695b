"""Queries compared with independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from newslens.plans import agencies, archive, categories, feed, headlines, ingest, search
from tests.conftest import bag, duck

CASES = [
    (categories.category_report, categories.YEARLY_CATEGORY_COUNTS_SQL),
    (categories.top_categories_per_year, categories.TOP_CATEGORIES_PER_YEAR_SQL),
    (categories.top_categories_per_year_with_ties, categories.TOP_CATEGORIES_WITH_TIES_SQL),
    (categories.top_categories_trend, categories.TOP_CATEGORIES_TREND_SQL),
    (categories.category_share_by_year, categories.CATEGORY_SHARE_SQL),
    (categories.category_yoy_growth, categories.CATEGORY_YOY_SQL),
    (categories.category_rank_changes, categories.CATEGORY_RANK_CHANGES_SQL),
    (archive.headline_length_by_category, archive.HEADLINE_LENGTH_BY_CATEGORY_SQL),
    (agencies.agency_report, agencies.AGENCY_COUNTS_SQL),
    (agencies.agency_report_rollup, agencies.AGENCY_ROLLUP_SQL),
    (ingest.source_listing, ingest.SOURCE_LISTING_SQL),
    (ingest.daily_quota_usage, ingest.DAILY_QUOTA_USAGE_SQL),
    (ingest.fetch_failure_summary, ingest.FETCH_FAILURE_SUMMARY_SQL),
    (ingest.sources_by_country, ingest.SOURCES_BY_COUNTRY_SQL),
    (feed.removed_articles_per_fetch, feed.REMOVED_ARTICLES_PER_FETCH_SQL),
    (feed.feed_month_counts, feed.FEED_MONTH_COUNTS_SQL),
    (feed.unlisted_feed_sources, feed.UNLISTED_FEED_SOURCES_SQL),
    (feed.english_feed_articles, feed.ENGLISH_FEED_ARTICLES_SQL),
    (archive.archive_duplicate_links, archive.ARCHIVE_DUPLICATE_LINKS_SQL),
    (archive.author_article_counts, archive.AUTHOR_ARTICLE_COUNTS_SQL),
    (archive.archive_to_partitioned_table, archive.ARCHIVE_BY_YEAR_SQL),
    (categories.category_month_counts, categories.CATEGORY_MONTH_COUNTS_SQL),
    (agencies.agency_report_history, feed.AGENCY_REPORT_HISTORY_SQL),
    (feed.articles_by_source_country, feed.ARTICLES_BY_SOURCE_COUNTRY_SQL),
    (feed.source_name_variants, feed.SOURCE_NAME_VARIANTS_SQL),
    (feed.feed_snapshot_diff, feed.FEED_SNAPSHOT_DIFF_SQL),
    (feed.late_articles, feed.LATE_ARTICLES_SQL),
    (feed.publish_to_fetch_latency, feed.PUBLISH_TO_FETCH_LATENCY_SQL),
    (feed.articles_per_publisher_day, feed.ARTICLES_PER_PUBLISHER_DAY_SQL),
    (feed.publisher_hour_of_day, feed.PUBLISHER_HOUR_OF_DAY_SQL),
    (feed.publisher_rolling_7day, feed.PUBLISHER_ROLLING_7DAY_SQL),
    (feed.latest_feed_articles, feed.LATEST_FEED_ARTICLES_SQL),
    (ingest.source_batches, ingest.SOURCE_BATCHES_SQL),
    (ingest.failed_batches, ingest.FAILED_BATCHES_SQL),
    (ingest.ingest_status, ingest.INGEST_STATUS_SQL),
    (ingest.pages_to_fetch, ingest.PAGES_TO_FETCH_SQL),
    (ingest.pagination_gap, ingest.PAGINATION_GAP_SQL),
    (ingest.source_directory_changes, ingest.SOURCE_DIRECTORY_CHANGES_SQL),
    (ingest.flatten_responses, ingest.FLATTEN_RESPONSES_SQL),
    (ingest.publisher_failed_requests, ingest.PUBLISHER_FAILED_REQUESTS_SQL),
    (ingest.retry_plan, ingest.RETRY_PLAN_SQL),
    (feed.publisher_details_at_fetch, feed.PUBLISHER_DETAILS_AT_FETCH_SQL),
    (search.headline_search, search.HEADLINE_SEARCH_SQL),
    (feed.publisher_activity_gaps, feed.PUBLISHER_ACTIVITY_GAPS_SQL),
    (feed.article_fetch_lifetime, feed.ARTICLE_FETCH_LIFETIME_SQL),
    (feed.feed_title_edits, feed.FEED_TITLE_EDITS_SQL),
    (archive.archive_validation, archive.ARCHIVE_VALIDATION_SQL),
    (archive.feed_validation, archive.FEED_VALIDATION_SQL),
    (categories.category_spelling_variants, categories.CATEGORY_SPELLING_VARIANTS_SQL),
    (ingest.feed_snapshot_from_responses, ingest.FEED_SNAPSHOT_FROM_RESPONSES_SQL),
    (headlines.headline_tokens, headlines.HEADLINE_TOKENS_SQL),
    (headlines.word_frequency, headlines.WORD_FREQUENCY_SQL),
    (headlines.word_frequency_by_source, headlines.WORD_FREQUENCY_BY_SOURCE_SQL),
    (headlines.top_words, headlines.TOP_WORDS_SQL),
    (headlines.top_words_per_source, headlines.TOP_WORDS_PER_SOURCE_SQL),
    (headlines.word_frequency_by_year, headlines.WORD_FREQUENCY_BY_YEAR_SQL),
    (headlines.top_words_per_category, headlines.TOP_WORDS_PER_CATEGORY_SQL),
    (headlines.tfidf_keywords_per_category, headlines.TFIDF_KEYWORDS_PER_CATEGORY_SQL),
    (headlines.headline_bigrams, headlines.HEADLINE_BIGRAMS_SQL),
    (headlines.word_pair_cooccurrence, headlines.WORD_PAIR_COOCCURRENCE_SQL),
    (headlines.token_csv_round_trip, headlines.HEADLINE_TOKENS_SQL),
    (headlines.feed_words_by_month, headlines.FEED_WORDS_BY_MONTH_SQL),
    (headlines.headline_sentiment_by_category, headlines.HEADLINE_SENTIMENT_BY_CATEGORY_SQL),
    (agencies.agency_report_backfill, agencies.AGENCY_REPORT_BACKFILL_SQL),
    (agencies.agency_counts_table, agencies.AGENCY_COUNTS_SQL),
    (agencies.saved_agency_counts, agencies.AGENCY_COUNTS_SQL),
    (agencies.refresh_outputs, agencies.REFRESH_ROW_COUNTS_SQL),
    (agencies.register_news_inputs, agencies.REGISTERED_COLUMNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, job, sql, scale):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = job(spark, folder).collect()
    want = duck(folder).execute(sql).fetchall()
    assert bag(got) == bag(want)


def test_report_order(spark, sf001):
    rows = categories.category_report(spark, sf001).collect()
    keys = [(-r.publication_year, -r.article_count, r.category is None, r.category or "") for r in rows]
    assert keys == sorted(keys)
    rows = agencies.agency_report(spark, sf001).collect()
    keys = [(r.publication_year is None, -(r.publication_year or 0), r.source_name or "") for r in rows]
    assert keys == sorted(keys)
