"""Jobs over the archive: data checks, duplicates, bylines, lengths, samples, storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.functions.dates import leading_date, parse_instant, year_as_written
from newslens.functions.text import UNICODE_WHITESPACE, is_blank, non_empty_tokens, normalize_label, strip_whitespace
from newslens.operators import series
from newslens.operators.names import byline_names, one_slip_apart
from newslens.plans.feed import PUBLISHED_INSTANT_CTE
from newslens.session import broadcast_if_small, dataset_key, materialize, output_path
from newslens.sources.tables import read_archive, read_feed, read_sources

# Runs of characters other than space, tab, line feed, vertical tab, form feed, carriage return.
WORD_RUN = r"[^ \t\n\x0B\f\r]+"

ARCHIVE_DUPLICATE_LINKS_SQL = r"""
SELECT link, COUNT(*) AS copies,
       COUNT(DISTINCT (category, headline, authors, link, short_description, date)) AS versions
FROM news_archive WHERE link IS NOT NULL GROUP BY link HAVING COUNT(*) >= 2
"""

AUTHOR_ARTICLE_COUNTS_SQL = r"""
WITH a AS (
  SELECT regexp_replace(authors, '^\s+|\s+$', '', 'g') AS byline,
         CAST(year(try_strptime(nullif(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})(T| |$)', 1), ''), '%Y-%m-%d')) AS INTEGER) AS y
  FROM news_archive)
SELECT byline, COUNT(*) AS articles, min(y) AS first_year, max(y) AS last_year
FROM a WHERE byline IS NOT NULL AND byline <> '' GROUP BY byline
"""

HEADLINE_LENGTH_BY_CATEGORY_SQL = r"""
WITH a AS (
  SELECT category, headline,
         CAST(year(try_strptime(nullif(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})(T| |$)', 1), ''), '%Y-%m-%d')) AS INTEGER) AS publication_year
  FROM news_archive)
SELECT category, publication_year, COUNT(*) AS articles, avg(length(headline)) AS avg_chars,
       avg(len(regexp_extract_all(headline, '[^ \t\n\x0B\f\r]+'))) AS avg_words
FROM a WHERE headline IS NOT NULL AND publication_year IS NOT NULL GROUP BY ALL
"""

ARCHIVE_BY_YEAR_SQL = r"""
SELECT CAST(year(try_strptime(nullif(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})(T| |$)', 1), ''), '%Y-%m-%d')) AS INTEGER) AS publication_year,
       COUNT(*) AS rows
FROM news_archive GROUP BY ALL
"""


# DuckDB form of the Unicode white space set trimmed from headlines and labels.
WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)

ARCHIVE_VALIDATION_SQL = r"""
WITH a AS (
  SELECT link, headline, date, category,
         try_strptime(nullif(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})(T| |$)', 1), ''), '%Y-%m-%d') AS d
  FROM news_archive)
SELECT link, headline, date, category, 'null_link' AS reason FROM a WHERE link IS NULL
UNION ALL
SELECT link, headline, date, category, 'blank_headline' FROM a
WHERE headline IS NULL OR trim(headline, """ + WHITESPACE_SQL + r""") = ''
UNION ALL
SELECT link, headline, date, category, 'bad_date' FROM a WHERE d IS NULL
UNION ALL
SELECT link, headline, date, category, 'bad_category' FROM a
WHERE category IS NULL OR category <> upper(trim(category, """ + WHITESPACE_SQL + r"""))
"""

FEED_VALIDATION_SQL = PUBLISHED_INSTANT_CTE + r"""
SELECT url, fetched_utc AS fetched_at, source_id, 'null_url' AS reason FROM timed WHERE url IS NULL
UNION ALL
SELECT url, fetched_utc, source_id, 'removed' FROM timed WHERE title = '[Removed]'
UNION ALL
SELECT url, fetched_utc, source_id, 'bad_published_at' FROM timed WHERE published_at IS NULL
UNION ALL
SELECT url, fetched_utc, source_id, 'future_published_at' FROM timed WHERE published_at > fetched_utc
UNION ALL
SELECT url, fetched_utc, source_id, 'unknown_source' FROM timed
WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT id FROM news_sources)
"""

def _checked(rows: DataFrame, checks: list[tuple[str, F.Column]], keep: list[str]) -> DataFrame:
    """One row per (input row, failed check) with ``keep`` columns and the check as reason."""
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull()
    )
    return rows.select(*keep, F.explode(reasons).alias("reason"))


def archive_checks() -> list[tuple[str, F.Column]]:
    category = F.col("category")
    return [
        ("null_link", F.col("link").isNull()),
        ("blank_headline", is_blank("headline")),
        ("bad_date", year_as_written("date").isNull()),
        ("bad_category", category.isNull() | (category != normalize_label(category))),
    ]


def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every failed check per archive row; quarantine failures, store the clean rows.

    Rows failing any check go to the quarantine folder with their reasons; rows
    passing all checks go to the clean archive table. Both writes overwrite.
    """
    archive = read_archive(spark, data_dir)
    checks = archive_checks()
    keep = ["link", "headline", "date", "category"]
    any_failed = F.lit(False)
    for _, cond in checks:
        any_failed = any_failed | F.coalesce(cond, F.lit(False))
    flagged = archive.withColumn("_failed", any_failed)
    quarantine = _checked(flagged.where("_failed").drop("_failed"), checks, archive.columns)
    quarantine.write.mode("overwrite").parquet(output_path(spark, "archive_quarantine"))
    flagged.where(~F.col("_failed")).drop("_failed").write.mode("overwrite").parquet(
        output_path(spark, "archive_clean")
    )
    return _checked(archive, checks, keep)


def feed_checks(known: F.Column) -> list[tuple[str, F.Column]]:
    ts = parse_instant("publishedAt")
    return [
        ("null_url", F.col("url").isNull()),
        ("removed", F.col("title") == "[Removed]"),
        ("bad_published_at", ts.isNull()),
        ("future_published_at", ts.isNotNull() & (ts > F.col("fetched_at"))),
        ("unknown_source", F.col("source_id").isNotNull() & ~known),
    ]


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every failed check per feed row; quarantine failures and pass the rest on."""
    feed = read_feed(spark, data_dir)
    ids = broadcast_if_small(read_sources(spark, data_dir).select(F.col("id").alias("_known_id")))
    tagged = feed.join(ids, feed["source_id"] == ids["_known_id"], "left")
    checks = feed_checks(F.col("_known_id").isNotNull())
    any_failed = F.lit(False)
    for _, cond in checks:
        any_failed = any_failed | F.coalesce(cond, F.lit(False))
    flagged = tagged.withColumn("_failed", any_failed)
    _checked(flagged.where("_failed"), checks, feed.columns).write.mode("overwrite").parquet(
        output_path(spark, "feed_quarantine")
    )
    flagged.where(~F.col("_failed")).select(*feed.columns).write.mode("overwrite").parquet(
        output_path(spark, "feed_clean")
    )
    return _checked(tagged, checks, ["url", "fetched_at", "source_id"])


def archive_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = read_archive(spark, data_dir)
    row = F.struct(*[F.col(c) for c in archive.columns])
    return (
        archive.where(F.col("link").isNotNull())
        .groupBy("link")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(row).alias("versions"))
        .where(F.col("copies") >= 2)
    )


def bylines(archive: DataFrame) -> DataFrame:
    b = strip_whitespace("authors")
    return archive.select(b.alias("byline"), year_as_written("date").alias("y")).where(
        F.col("byline").isNotNull() & (F.col("byline") != "")
    )


def author_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bylines(read_archive(spark, data_dir)).groupBy("byline").agg(
        F.count(F.lit(1)).alias("articles"),
        F.min("y").alias("first_year"),
        F.max("y").alias("last_year"),
    )


def approx_distinct_authors_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate (1% relative standard deviation) of bylines per year."""
    return (
        bylines(read_archive(spark, data_dir))
        .where(F.col("y").isNotNull())
        .groupBy(F.col("y").alias("publication_year"))
        .agg(F.approx_count_distinct("byline", rsd=0.01).alias("distinct_bylines"))
    )


def headline_length_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = read_archive(spark, data_dir).select(
        "category", "headline", year_as_written("date").alias("publication_year")
    ).where(F.col("headline").isNotNull() & F.col("publication_year").isNotNull())
    return archive.groupBy("category", "publication_year").agg(
        F.count(F.lit(1)).alias("articles"),
        F.avg(F.length("headline")).alias("avg_chars"),
        F.avg(F.regexp_count("headline", F.lit(WORD_RUN))).alias("avg_words"),
    )


def headline_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greenwald-Khanna quantile sketches per category (rank error 1/10000)."""
    archive = read_archive(spark, data_dir).where(F.col("headline").isNotNull())
    q = F.percentile_approx(F.length("headline"), [0.5, 0.9, 0.99], 10000)
    return archive.groupBy("category").agg(q.alias("q")).select(
        "category",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def stratified_headline_sample(
    spark: SparkSession, data_dir: str, k: int = 100, seed: int = 17
) -> DataFrame:
    """Up to ``k`` distinct archive rows per category, uniformly at random.

    Each distinct row draws a pseudo-random key, a seeded 64-bit hash of the
    whole row: unlike ``rand()`` it does not depend on which task sees the row
    or in what order, so a stage retried after a lost executor picks the same
    rows. The ``row_number() <= k`` filter is planned as a partial per-task
    limit before the shuffle, so a large category contributes at most ``k``
    rows per task to the final ranking.
    """
    units = read_archive(spark, data_dir).distinct()
    w = Window.partitionBy("category").orderBy("_r", "link", "headline")
    return (
        units.withColumn("_r", F.xxhash64(F.lit(seed), *[F.col(c) for c in units.columns]))
        .withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= k)
        .select("category", "link", "headline")
    )


def archive_to_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive as Parquet partitioned by publication year; count rows per partition.

    Dynamic partition overwrite replaces only the year partitions this run
    writes and leaves any others in place.
    """
    path = output_path(spark, "archive_by_year", dataset_key(data_dir))
    archive = read_archive(spark, data_dir).withColumn(
        "publication_year", year_as_written("date")
    )
    (
        archive.hint("rebalance", "publication_year")  # a few files of even size per year
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("publication_year")
        .parquet(path)
    )
    stored = spark.read.parquet(path)
    return stored.groupBy(F.col("publication_year").cast("int").alias("publication_year")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def word_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a headline word was unusually frequent in the archive."""
    date = leading_date("date")
    headlines = read_archive(spark, data_dir).where(date.isNotNull() & F.col("headline").isNotNull())
    dated = headlines.select(F.trunc(date, "month").alias("month"), "headline")
    # One row per calendar month.
    by_month = dated.groupBy("month").count().orderBy("month").collect()
    place = broadcast_if_small(spark.createDataFrame([(r["month"], i) for i, r in enumerate(by_month)], "month date, place int"))
    words = dated.select("month", F.explode(F.array_distinct(non_empty_tokens("headline"))).alias("word"))
    hits = words.groupBy("word", "month").agg(F.count(F.lit(1)).alias("hits")).join(place, "month")
    return series.word_bursts(
        hits.select("word", F.col("place").alias("month"), "hits"), [r["month"] for r in by_month], [r["count"] for r in by_month]
    )


def byline_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author names that are probably misspellings of one another, the more frequent one first."""
    archive = read_archive(spark, data_dir).where(F.col("link").isNotNull())
    named = archive.select("link", F.explode(byline_names(F.col("authors"))).alias("name"))
    names = materialize(named.groupBy("name").agg(F.count_distinct("link").alias("articles")))
    a, b = (names.select(F.col("name").alias(side), F.col("articles").alias(f"{side}_articles")) for side in "ab")
    pairs = one_slip_apart(names).join(a, "a").join(b, "b")
    # The names of a pair are in order, so the first one leads unless the other has more articles.
    ahead = F.col("a_articles") >= F.col("b_articles")
    pick = lambda left, right, name: F.when(ahead, F.col(left)).otherwise(F.col(right)).alias(name)
    return pairs.select(
        pick("a", "b", "name"), pick("b", "a", "variant"), pick("a_articles", "b_articles", "name_articles"), pick("b_articles", "a_articles", "variant_articles")
    )
