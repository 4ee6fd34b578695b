"""Jobs over the feed history: article versions, fetch timing and publisher activity.

The feed holds one row per article per daily fetch. Per-article questions are
answered with one hash aggregate on ``url`` (map-side combined, so re-fetched
or placeholder urls never pile up in one task); per-publisher questions then
aggregate those article rows. The publisher directory is small and fixed
(one row per publisher); it is broadcast after a check of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.functions.dates import month_as_written, parse_instant, utc_date, utc_hour, year_as_written
from newslens.operators.feed import first_fetches, latest_articles
from newslens.operators.ingest import listing_bodies
from newslens.operators.series import lasting_shifts
from newslens.session import broadcast_if_small, dataset_key, materialize, output_path
from newslens.sinks.article_table import merge_feed_into
from newslens.sources.tables import read_feed, read_responses, read_sources

HOURS = 3600.0

REMOVED_ARTICLES_PER_FETCH_SQL = r"""
SELECT timezone('UTC', fetched_at) AS fetched_at, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE title = '[Removed]') AS removed,
       COUNT(*) FILTER (WHERE title = '[Removed]') / COUNT(*) AS removed_share
FROM feed_articles GROUP BY fetched_at
"""

FEED_MONTH_COUNTS_SQL = r"""
WITH d AS (SELECT source_name,
  try_strptime(nullif(regexp_extract(publishedAt, '^(\d{4}-\d{2}-\d{2})(T| |$)', 1), ''), '%Y-%m-%d') AS dt
  FROM feed_articles)
SELECT source_name, CAST(year(dt) AS INTEGER) AS publication_year, CAST(month(dt) AS INTEGER) AS publication_month,
       COUNT(*) AS article_count
FROM d GROUP BY ALL
"""

UNLISTED_FEED_SOURCES_SQL = r"""
SELECT source_id, source_name, COUNT(*) AS rows, COUNT(DISTINCT url) AS articles
FROM feed_articles f
WHERE source_id IS NULL OR source_id NOT IN (SELECT id FROM news_sources)
GROUP BY ALL
"""

ENGLISH_FEED_ARTICLES_SQL = r"""
SELECT source_id, source_name, author, title, description, url, urlToImage, publishedAt,
       content, timezone('UTC', fetched_at) AS fetched_at
FROM feed_articles f
WHERE f.source_id IN (SELECT id FROM news_sources WHERE language = 'en' AND country = 'us')
"""

# Newest version per url, ties broken by the version fields in order, nulls lowest.
_LATEST_CTE = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC,
      title DESC NULLS LAST, content DESC NULLS LAST, description DESC NULLS LAST,
      author DESC NULLS LAST, source_name DESC NULLS LAST, source_id DESC NULLS LAST,
      publishedAt DESC NULLS LAST, urlToImage DESC NULLS LAST) AS rn
  FROM feed_articles WHERE url IS NOT NULL),
latest AS (SELECT * FROM ranked WHERE rn = 1)
"""

LATEST_FEED_ARTICLES_SQL = _LATEST_CTE + r"""
, spans AS (SELECT url, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
                   COUNT(DISTINCT fetched_at) AS fetch_count
            FROM feed_articles WHERE url IS NOT NULL GROUP BY url)
SELECT l.url, source_id, source_name, author, title, description, urlToImage, publishedAt, content,
       timezone('UTC', s.first_fetched_at) AS first_fetched_at,
       timezone('UTC', s.last_fetched_at) AS last_fetched_at, s.fetch_count
FROM latest l JOIN spans s USING (url)
"""

ARTICLES_BY_SOURCE_COUNTRY_SQL = _LATEST_CTE + r"""
SELECT s.country, s.category, COUNT(*) AS articles
FROM latest l LEFT JOIN news_sources s ON l.source_id = s.id
GROUP BY ALL
"""

AGENCY_REPORT_HISTORY_SQL = _LATEST_CTE + r"""
, a AS (SELECT max(date) AS date FROM news_archive WHERE link IS NOT NULL GROUP BY link
        UNION ALL SELECT date FROM news_archive WHERE link IS NULL),
u AS (
  SELECT source_name,
         CAST(year(try_strptime(nullif(regexp_extract(publishedAt, '^(\d{4}-\d{2}-\d{2})(T| |$)', 1), ''), '%Y-%m-%d')) AS INTEGER) AS publication_year
  FROM latest
  UNION ALL
  SELECT 'HuffPost',
         CAST(year(try_strptime(nullif(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})(T| |$)', 1), ''), '%Y-%m-%d')) AS INTEGER)
  FROM a)
SELECT source_name, publication_year, COUNT(*) AS article_count FROM u GROUP BY ALL
ORDER BY publication_year DESC NULLS LAST, source_name ASC NULLS LAST
"""

SOURCE_NAME_VARIANTS_SQL = r"""
WITH p AS (SELECT source_id, source_name, COUNT(*) AS rows FROM feed_articles
           WHERE source_id IS NOT NULL GROUP BY ALL),
d AS (SELECT p.*, s.name AS directory_name FROM p LEFT JOIN news_sources s ON p.source_id = s.id),
f AS (SELECT source_id, COUNT(*) AS n,
             bool_or(directory_name IS NULL OR source_name IS DISTINCT FROM directory_name) AS differs
      FROM d GROUP BY source_id)
SELECT d.source_id, d.source_name, d.directory_name, d.rows FROM d JOIN f USING (source_id)
WHERE f.n >= 2 OR f.differs
"""

FEED_SNAPSHOT_DIFF_SQL = r"""
WITH s AS (SELECT DISTINCT fetched_at, url FROM feed_articles WHERE url IS NOT NULL),
r AS (SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS prev
      FROM (SELECT DISTINCT fetched_at FROM feed_articles)),
n AS (SELECT fetched_at, COUNT(*) AS c FROM s GROUP BY fetched_at),
k AS (SELECT r.fetched_at, COUNT(*) AS c FROM r JOIN s a ON a.fetched_at = r.fetched_at
      JOIN s b ON b.fetched_at = r.prev AND b.url = a.url GROUP BY r.fetched_at)
SELECT timezone('UTC', r.fetched_at) AS fetched_at,
       coalesce(n.c, 0) AS articles,
       coalesce(n.c, 0) - coalesce(k.c, 0) AS new_articles,
       coalesce(k.c, 0) AS kept_articles,
       coalesce(pn.c, 0) - coalesce(k.c, 0) AS dropped_articles
FROM r LEFT JOIN n ON n.fetched_at = r.fetched_at
LEFT JOIN k ON k.fetched_at = r.fetched_at
LEFT JOIN n AS pn ON pn.fetched_at = r.prev
"""


# The instant a feed publishedAt denotes, as a UTC timestamp without zone, or
# null: the exact ISO-8601 shape, fraction truncated to microseconds, offset
# subtracted; impossible dates and times give null.
PUBLISHED_INSTANT_CTE = r"""
WITH timed AS (
  SELECT *,
    CASE WHEN regexp_matches(publishedAt,
        '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') THEN
      try_strptime(substr(publishedAt, 1, 19), '%Y-%m-%dT%H:%M:%S')
      + to_microseconds(CAST(rpad(substr(regexp_extract(publishedAt, '\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT))
      - to_minutes(CASE WHEN right(publishedAt, 1) = 'Z' THEN 0
                        ELSE (CASE WHEN substr(publishedAt, -6, 1) = '-' THEN -1 ELSE 1 END)
                             * (CAST(substr(publishedAt, -5, 2) AS INTEGER) * 60
                                + CAST(substr(publishedAt, -2, 2) AS INTEGER)) END)
    END AS published_at,
    timezone('UTC', fetched_at) AS fetched_utc
  FROM feed_articles)
"""

# Each url's first fetch: least fetched_at, ties by greatest publishedAt, then
# greatest source_id (nulls lowest).
_FIRST_FETCH_CTE = PUBLISHED_INSTANT_CTE + r"""
, first AS (
  SELECT url, source_id, published_at, fetched_utc AS first_fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY url
        ORDER BY fetched_at, publishedAt DESC NULLS LAST, source_id DESC NULLS LAST) AS rn
    FROM timed WHERE url IS NOT NULL) WHERE rn = 1)
"""

LATE_ARTICLES_SQL = _FIRST_FETCH_CTE + r"""
SELECT url, source_id, published_at, first_fetched_at,
       (epoch_us(first_fetched_at) - epoch_us(published_at)) / 3600000000.0 AS delay_hours
FROM first
WHERE published_at IS NOT NULL
  AND epoch_us(first_fetched_at) - epoch_us(published_at) > 48 * 3600000000
"""

PUBLISH_TO_FETCH_LATENCY_SQL = _FIRST_FETCH_CTE + r"""
, d AS (
  SELECT source_id,
         CAST(floor((epoch_us(first_fetched_at) - epoch_us(published_at)) / 1000000.0) AS BIGINT) AS d
  FROM first WHERE published_at IS NOT NULL),
r AS (
  SELECT source_id, d, row_number() OVER (PARTITION BY source_id ORDER BY d) AS k,
         COUNT(*) OVER (PARTITION BY source_id) AS n
  FROM d)
SELECT source_id, any_value(n) AS articles,
       max(CASE WHEN k = CAST(ceil(0.5 * n) AS BIGINT) THEN d END) AS p50_delay_s,
       max(CASE WHEN k = CAST(ceil(0.9 * n) AS BIGINT) THEN d END) AS p90_delay_s,
       max(d) AS max_delay_s
FROM r GROUP BY source_id
"""

ARTICLES_PER_PUBLISHER_DAY_SQL = PUBLISHED_INSTANT_CTE + r"""
SELECT source_id, CAST(published_at AS DATE) AS pub_date, COUNT(DISTINCT url) AS articles
FROM timed WHERE url IS NOT NULL AND published_at IS NOT NULL
GROUP BY ALL
"""

PUBLISHER_HOUR_OF_DAY_SQL = PUBLISHED_INSTANT_CTE + r"""
SELECT source_id, CAST(hour(published_at) AS INTEGER) AS hour, COUNT(DISTINCT url) AS articles
FROM timed WHERE url IS NOT NULL AND published_at IS NOT NULL
GROUP BY ALL
"""

PUBLISHER_ROLLING_7DAY_SQL = PUBLISHED_INSTANT_CTE + r"""
, daily AS (
  SELECT source_id, CAST(published_at AS DATE) AS pub_date, COUNT(DISTINCT url) AS articles
  FROM timed WHERE url IS NOT NULL AND published_at IS NOT NULL AND source_id IS NOT NULL
  GROUP BY ALL),
spans AS (SELECT source_id, min(pub_date) AS lo, max(pub_date) AS hi FROM daily GROUP BY source_id),
cal AS (SELECT source_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS pub_date
        FROM spans),
filled AS (SELECT c.source_id, c.pub_date, coalesce(d.articles, 0) AS articles
           FROM cal c LEFT JOIN daily d USING (source_id, pub_date))
SELECT source_id, pub_date, articles,
       SUM(articles) OVER (PARTITION BY source_id ORDER BY pub_date
                           ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM filled
"""


def _directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return broadcast_if_small(read_sources(spark, data_dir))


def latest_feed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every not-yet-applied fetch into the stored article table and return it.

    The table is keyed by url and keeps each article's newest version, its first
    and last fetch and its fetch count. Snapshots already applied are skipped,
    so a rerun changes nothing and an interrupted merge resumes cleanly.
    """
    store = output_path(spark, "articles_by_period", dataset_key(data_dir))
    return merge_feed_into(read_feed(spark, data_dir), store)


def latest_feed_articles_all_at_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_articles(read_feed(spark, data_dir))


def feed_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch: articles, new, kept and dropped against the previous fetch."""
    feed = read_feed(spark, data_dir).select("fetched_at", "url")
    # One row per fetch run (daily), so the window and the broadcast stay small.
    in_order = Window.orderBy("fetched_at")
    runs = materialize(feed.select("fetched_at").distinct().withColumn("run_before", F.lag("fetched_at").over(in_order)))
    fetches = feed.where(F.col("url").isNotNull()).distinct()
    fetched_before = F.lag("fetched_at").over(Window.partitionBy("url").orderBy("fetched_at"))
    seen = fetches.withColumn("fetched_before", fetched_before).join(broadcast_if_small(runs), "fetched_at")
    per_run = seen.groupBy("fetched_at").agg(
        F.count(F.lit(1)).alias("articles"), F.count_if(F.col("fetched_before") == F.col("run_before")).alias("kept")
    )
    counted = runs.join(per_run, "fetched_at", "left").select(
        "fetched_at", F.coalesce("articles", F.lit(0)).alias("articles"), F.coalesce("kept", F.lit(0)).alias("kept_articles")
    )
    return counted.select(
        "fetched_at",
        "articles",
        (F.col("articles") - F.col("kept_articles")).alias("new_articles"),
        "kept_articles",
        (F.lag("articles", 1, 0).over(in_order) - F.col("kept_articles")).alias("dropped_articles"),
    )


def _delay_seconds() -> F.Column:
    return F.floor(
        (F.unix_micros("first_fetched_at") - F.unix_micros("published_at")) / 1_000_000
    ).cast("bigint")


def late_articles(spark: SparkSession, data_dir: str, min_hours: float = 48.0) -> DataFrame:
    first = first_fetches(read_feed(spark, data_dir)).where(F.col("published_at").isNotNull())
    delay_h = (F.unix_micros("first_fetched_at") - F.unix_micros("published_at")) / (HOURS * 1e6)
    return first.select(
        "url", "source_id", "published_at", "first_fetched_at", delay_h.alias("delay_hours")
    ).where(F.col("delay_hours") > min_hours)


def nearest_rank_percentiles(
    values: DataFrame, key: str, value: str, probs: dict[str, float], bucket: int = 3600
) -> DataFrame:
    """Exact nearest-rank percentiles of an integer column per string ``key`` (null a group).

    The value at rank ceil(p * n) is found in two passes over histograms, so
    no window ever spans a group's raw rows: first coarse buckets of width
    ``bucket`` locate the bucket holding each wanted rank, then only the rows
    of those buckets are counted per exact value. Both histograms are
    map-side combined, so a key holding a large share of the rows is
    pre-aggregated on every task.
    """
    # A null key is its own group: join on (is null, value or '') instead.
    keys = ["_kn", "_kv"]
    v = values.select(
        F.col(key).isNull().alias("_kn"),
        F.coalesce(F.col(key), F.lit("")).alias("_kv"),
        F.col(value).alias("v"),
    ).withColumn("b", F.floor(F.col("v") / bucket))
    coarse = v.groupBy(*keys, "b").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*keys).orderBy("b")
    cum = coarse.select(
        *keys,
        "b",
        "c",
        F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("c").over(Window.partitionBy(*keys)).alias("n"),
    )
    targets = None
    for name, p in probs.items():
        k = F.ceil(F.col("n") * p)
        hit = cum.where((F.col("cum") - F.col("c") < k) & (F.col("cum") >= k)).select(
            *keys, F.lit(name).alias("q"), "b", (k - (F.col("cum") - F.col("c"))).alias("r")
        )
        targets = hit if targets is None else targets.unionByName(hit)
    targets = materialize(targets)
    wanted = broadcast_if_small(targets.select(*keys, "b").distinct())
    fine = v.join(wanted, [*keys, "b"], "left_semi")
    fine_hist = fine.groupBy(*keys, "b", "v").agg(F.count(F.lit(1)).alias("c"))
    fw = Window.partitionBy(*keys, "b").orderBy("v")
    fine_cum = fine_hist.withColumn(
        "cum", F.sum("c").over(fw.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    picked = (
        fine_cum.join(targets, [*keys, "b"])
        .where(F.col("cum") >= F.col("r"))
        .groupBy(*keys, "q")
        .agg(F.min("v").alias("v"))
    )
    wide = picked.groupBy(*keys).pivot("q", list(probs)).agg(F.first("v"))
    return wide.select(
        F.when(F.col("_kn"), F.lit(None).cast("string")).otherwise(F.col("_kv")).alias(key),
        *list(probs),
    )


def publish_to_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher: articles, nearest-rank p50 and p90 delay, and the maximum.

    Percentiles are exact (see :func:`nearest_rank_percentiles`); counts and the
    maximum are plain map-side combined aggregates.
    """
    first = materialize(
        first_fetches(read_feed(spark, data_dir))
        .where(F.col("published_at").isNotNull())
        .select("source_id", _delay_seconds().alias("d"))
    )
    stats = first.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("articles"), F.max("d").alias("max_delay_s")
    )
    pct = nearest_rank_percentiles(first, "source_id", "d", {"p50_delay_s": 0.5, "p90_delay_s": 0.9})
    joined = stats.join(pct, stats["source_id"].eqNullSafe(pct["source_id"]), "left").drop(pct["source_id"])
    return joined.select(
        "source_id",
        "articles",
        F.col("p50_delay_s").cast("bigint"),
        F.col("p90_delay_s").cast("bigint"),
        "max_delay_s",
    )


def _timed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_feed(spark, data_dir)
    return feed.select("source_id", "url", parse_instant("publishedAt").alias("ts")).where(
        F.col("url").isNotNull() & F.col("ts").isNotNull()
    )


def articles_per_publisher_day(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _timed_rows(spark, data_dir).select("source_id", utc_date("ts").alias("pub_date"), "url")
    return rows.groupBy("source_id", "pub_date").agg(F.count_distinct("url").alias("articles"))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per listed publisher and day from its first to its last day, gaps as zero."""
    daily = articles_per_publisher_day(spark, data_dir).where(F.col("source_id").isNotNull())
    spans = daily.groupBy("source_id").agg(
        F.min("pub_date").alias("lo"), F.max("pub_date").alias("hi")
    )
    calendar = spans.select(
        "source_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("pub_date")
    )
    return calendar.join(daily, ["source_id", "pub_date"], "left").select(
        "source_id", "pub_date", F.coalesce(F.col("articles"), F.lit(0)).cast("bigint").alias("articles")
    )


def publisher_rolling_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing mean of daily articles per listed publisher, gaps as zero."""
    filled = daily_series(spark, data_dir)
    w = Window.partitionBy("source_id").orderBy("pub_date").rowsBetween(-6, Window.currentRow)
    return filled.withColumn("avg_7d", F.sum("articles").over(w) / 7.0)


def publisher_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _timed_rows(spark, data_dir).select("source_id", utc_hour("ts").alias("hour"), "url")
    return rows.groupBy("source_id", "hour").agg(F.count_distinct("url").alias("articles"))


def feed_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_feed(spark, data_dir)
    return feed.groupBy(
        "source_name",
        year_as_written("publishedAt").alias("publication_year"),
        month_as_written("publishedAt").alias("publication_month"),
    ).agg(F.count(F.lit(1)).alias("article_count"))


def articles_by_source_country(spark: SparkSession, data_dir: str) -> DataFrame:
    articles = latest_articles(read_feed(spark, data_dir)).select("url", "source_id")
    directory = _directory(spark, data_dir).select("id", "country", "category")
    joined = articles.join(directory, articles["source_id"] == directory["id"], "left")
    return joined.groupBy("country", "category").agg(F.count(F.lit(1)).alias("articles"))


def removed_articles_per_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_feed(spark, data_dir)
    removed = F.count_if(F.col("title") == "[Removed]")
    return feed.groupBy("fetched_at").agg(
        F.count(F.lit(1)).alias("rows"), removed.alias("removed")
    ).withColumn("removed_share", F.col("removed") / F.col("rows"))


def unlisted_feed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_feed(spark, data_dir)
    directory = _directory(spark, data_dir).select("id")
    unlisted = feed.join(directory, feed["source_id"] == directory["id"], "left_anti")
    return unlisted.groupBy("source_id", "source_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("url").alias("articles")
    )


def source_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_feed(spark, data_dir).where(F.col("source_id").isNotNull())
    pairs = feed.groupBy("source_id", "source_name").agg(F.count(F.lit(1)).alias("rows"))
    directory = _directory(spark, data_dir).select(
        F.col("id").alias("source_id"), F.col("name").alias("directory_name")
    )
    named = pairs.join(directory, "source_id", "left")
    differs = F.col("directory_name").isNull() | ~F.col("source_name").eqNullSafe(F.col("directory_name"))
    w = Window.partitionBy("source_id")
    flagged = named.select(
        "*",
        F.count(F.lit(1)).over(w).alias("names"),
        F.max(differs.cast("int")).over(w).alias("any_differs"),
    )
    return flagged.where((F.col("names") >= 2) | (F.col("any_differs") == 1)).select(
        "source_id", "source_name", "directory_name", "rows"
    )


def english_feed_articles(
    spark: SparkSession, data_dir: str, language: str = "en", country: str = "us"
) -> DataFrame:
    """Stored feed rows of publishers in ``country`` writing in ``language``."""
    feed = read_feed(spark, data_dir)
    wanted = _directory(spark, data_dir).where(
        (F.col("language") == language) & (F.col("country") == country)
    ).select("id")
    return feed.join(wanted, feed["source_id"] == wanted["id"], "left_semi")


FEED_TITLE_EDITS_SQL = r"""
WITH p AS (SELECT url, fetched_at, max(title) AS title FROM feed_articles
           WHERE url IS NOT NULL GROUP BY ALL),
s AS (SELECT url, fetched_at, title,
             lag(title) OVER (PARTITION BY url ORDER BY fetched_at) AS previous_title,
             lag(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at) AS previous_fetch
      FROM p)
SELECT url, timezone('UTC', fetched_at) AS fetched_at, previous_title, title
FROM s WHERE previous_fetch IS NOT NULL AND title IS DISTINCT FROM previous_title
"""

def feed_title_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches at which an article's title differs from its previous fetch.

    Rows are first reduced to one title per (url, fetch) with a map-side
    combined aggregate, so the per-url window spans at most one row per fetch
    run, even for a url (such as a placeholder) repeated across many rows.
    """
    per_fetch = (
        read_feed(spark, data_dir)
        .where(F.col("url").isNotNull())
        .groupBy("url", "fetched_at")
        .agg(F.max("title").alias("title"))
    )
    w = Window.partitionBy("url").orderBy("fetched_at")
    staged = per_fetch.select(
        "url", "fetched_at", "title", F.lag("title").over(w).alias("previous_title"),
        F.lag("fetched_at").over(w).alias("previous_fetch"),
    )
    return staged.where(
        F.col("previous_fetch").isNotNull() & ~F.col("title").eqNullSafe(F.col("previous_title"))
    ).select("url", "fetched_at", "previous_title", "title")


PUBLISHER_ACTIVITY_GAPS_SQL = r"""
WITH days AS (
  SELECT d, row_number() OVER (ORDER BY d) AS i
  FROM (SELECT DISTINCT CAST(timezone('UTC', fetched_at) AS DATE) AS d FROM feed_articles)),
delivered AS (
  SELECT DISTINCT f.source_id, days.i
  FROM feed_articles f
  JOIN days ON days.d = CAST(timezone('UTC', f.fetched_at) AS DATE)
  WHERE f.source_id IN (SELECT id FROM news_sources)),
steps AS (
  SELECT source_id, i,
         lead(i) OVER (PARTITION BY source_id ORDER BY i) AS next_i
  FROM delivered),
gaps AS (
  SELECT source_id, i + 1 AS lo, coalesce(next_i, (SELECT max(i) FROM days) + 1) - 1 AS hi,
         next_i IS NULL AS open
  FROM steps
  WHERE coalesce(next_i, (SELECT max(i) FROM days) + 1) - i > 1)
SELECT g.source_id, a.d AS gap_start, b.d AS gap_end, g.hi - g.lo + 1 AS missed_fetch_days, g.open
FROM gaps g JOIN days a ON a.i = g.lo JOIN days b ON b.i = g.hi
"""


def publisher_activity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of fetch days on which a listed publisher delivered no articles.

    The calendar is the set of UTC days with a fetch run; from a publisher's
    first delivery on, every maximal run of calendar days without a row from
    it is one gap (``open`` when it reaches the newest fetch day, i.e. the feed
    is still silent). Days without any fetch run are not gaps.

    Only the calendar (one row per fetch day) is ordered as a whole; it is
    checkpointed and broadcast after a size check. Per-publisher windows span
    one row per delivery day, however many articles a publisher sends.
    """
    feed = read_feed(spark, data_dir)
    day = utc_date("fetched_at")
    calendar = materialize(
        feed.select(day.alias("d")).distinct().select(
            "d", F.row_number().over(Window.orderBy("d")).alias("i")
        )
    )
    last_i = calendar.agg(F.max("i")).first()[0]
    if last_i is None:
        return spark.createDataFrame(
            [], "source_id string, gap_start date, gap_end date, missed_fetch_days bigint, open boolean"
        )
    days = broadcast_if_small(calendar)
    listed = _directory(spark, data_dir).select(F.col("id").alias("source_id"))
    delivered = (
        feed.select("source_id", day.alias("d"))
        .distinct()
        .join(listed, "source_id", "left_semi")
        .join(days, "d")
        .select("source_id", "i")
    )
    nxt = F.lead("i").over(Window.partitionBy("source_id").orderBy("i"))
    steps = delivered.select(
        "source_id", "i", F.coalesce(nxt, F.lit(last_i + 1)).alias("next_i"), nxt.isNull().alias("open")
    )
    gaps = steps.where(F.col("next_i") - F.col("i") > 1).select(
        "source_id", (F.col("i") + 1).alias("lo"), (F.col("next_i") - 1).alias("hi"), "open"
    )
    start = days.select(F.col("i").alias("lo"), F.col("d").alias("gap_start"))
    end = days.select(F.col("i").alias("hi"), F.col("d").alias("gap_end"))
    return gaps.join(start, "lo").join(end, "hi").select(
        "source_id",
        "gap_start",
        "gap_end",
        (F.col("hi") - F.col("lo") + 1).cast("bigint").alias("missed_fetch_days"),
        "open",
    )


ARTICLE_FETCH_LIFETIME_SQL = (
    r"""
SELECT source_id, COUNT(*) AS articles, avg(fetch_count) AS mean_fetches,
       max(fetch_count) AS max_fetches,
       COUNT(*) FILTER (WHERE fetch_count = 1) / COUNT(*) AS fetched_once_share,
       avg((epoch_us(last_fetched_at) - epoch_us(first_fetched_at)) / 86400000000.0) AS mean_span_days
FROM ("""
    + LATEST_FEED_ARTICLES_SQL
    + """)
GROUP BY source_id
"""
)


def article_fetch_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each publisher's articles stay in the daily feed.

    Per publisher (the source_id of each url's latest version, null a group):
    articles, mean and greatest number of fetches that returned an article,
    the share returned by one fetch only, and the mean days from its first to
    its last fetch. Long lifetimes mean a daily fetch misses little; short
    ones ask for more frequent fetches. One map-side combined aggregate per
    url, then one per publisher.
    """
    articles = latest_articles(read_feed(spark, data_dir))
    span_days = (
        F.unix_micros("last_fetched_at") - F.unix_micros("first_fetched_at")
    ) / F.lit(86_400 * 1_000_000.0)
    return articles.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("articles"),
        F.avg("fetch_count").alias("mean_fetches"),
        F.max("fetch_count").alias("max_fetches"),
        (F.count_if(F.col("fetch_count") == 1) / F.count(F.lit(1))).alias("fetched_once_share"),
        F.avg(span_days).alias("mean_span_days"),
    )


def volume_shifts(spark: SparkSession, data_dir: str, least_days: int = 28) -> DataFrame:
    """Dates on which a publisher's daily output changed lastingly, for four weeks at least."""
    return lasting_shifts(daily_series(spark, data_dir), least_days)


PUBLISHER_DETAILS_AT_FETCH_SQL = r"""
WITH listings AS (
  SELECT response_id, requested_at, CAST(json_extract(body, '$.sources') AS JSON[]) AS sources FROM api_responses
  WHERE endpoint = 'sources' AND status = 200 AND json_valid(body) AND json_type(json_extract(body, '$.sources')) = 'ARRAY'),
valid AS (
  SELECT f.fetched_at, (SELECT arg_max(l.response_id, (l.requested_at, l.response_id)) FROM listings l WHERE l.requested_at <= f.fetched_at) AS listing_id
  FROM (SELECT DISTINCT fetched_at FROM feed_articles) f),
entries AS (
  SELECT response_id AS listing_id, json_extract_string(s, '$.id') AS id, arg_min(s, pos) AS s FROM (
    SELECT response_id, unnest(sources) AS s, generate_subscripts(sources, 1) AS pos FROM listings)
  WHERE json_extract_string(s, '$.id') IS NOT NULL GROUP BY ALL)
SELECT f.url, f.source_id, f.fetched_at, v.listing_id, CASE WHEN v.listing_id IS NOT NULL THEN e.id IS NOT NULL END AS listed,
       json_extract_string(e.s, '$.name') AS name, json_extract_string(e.s, '$.category') AS category,
       json_extract_string(e.s, '$.language') AS language, json_extract_string(e.s, '$.country') AS country
FROM feed_articles f JOIN valid v USING (fetched_at) LEFT JOIN entries e ON e.listing_id = v.listing_id AND e.id = f.source_id
"""


def publisher_details_at_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with its publisher's details from the listing that was valid when it was fetched.

    Later listing changes don't rewrite history. A publisher missing from the valid listing has no details.
    """
    feed = read_feed(spark, data_dir).select("url", "source_id", "fetched_at")
    listings = listing_bodies(read_responses(spark, data_dir), "response_id")
    # One row per fetch run and per listing, both daily, so the window stays small.
    times = feed.select(F.col("fetched_at").alias("at"), F.lit(None).cast("bigint").alias("listing")).distinct().unionByName(
        listings.select(F.col("requested_at").alias("at"), F.col("response_id").alias("listing"))
    )
    so_far = Window.orderBy("at", F.asc_nulls_last("listing")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = times.withColumn("listing_id", F.last("listing", ignorenulls=True).over(so_far)).where("listing is null")
    entries = (
        listings.select(F.col("response_id").alias("listing_id"), F.posexplode("sources").alias("pos", "s"))
        .groupBy("listing_id", F.col("s.id").alias("source_id"))
        .agg(F.min_by("s", "pos").alias("s"), F.lit(True).alias("found"))
    )
    dated = feed.join(broadcast_if_small(valid.select(F.col("at").alias("fetched_at"), "listing_id")), "fetched_at")
    return dated.join(broadcast_if_small(entries), ["listing_id", "source_id"], "left").select(
        "url", "source_id", "fetched_at", "listing_id",
        F.when(F.col("listing_id").isNotNull(), F.coalesce("found", F.lit(False))).alias("listed"),
        *[F.col(f"s.{c}").alias(c) for c in ("name", "category", "language", "country")],
    )
