"""Searching all headlines through a stored index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators.search_index import HeadlineIndex
from newslens.plans.feed import LATEST_FEED_ARTICLES_SQL, latest_feed_articles
from newslens.plans.headlines import headline_tokens_cte
from newslens.session import dataset_key, output_path
from newslens.sources.tables import read_archive

SEARCHES = ["COVID-19 e-mail", "A.I. in the U.K.", "Café Müller"]

HEADLINE_SEARCH_SQL = headline_tokens_cte(f"""
  SELECT 'archive' AS source_name, max(headline) AS title, link AS k FROM news_archive WHERE link IS NOT NULL GROUP BY link
  UNION ALL SELECT 'feed', title, url FROM ({LATEST_FEED_ARTICLES_SQL})
  UNION ALL SELECT 'search', s, s FROM (VALUES {", ".join(f"('{s}')" for s in SEARCHES)}) v(s)""") + """
, docs AS (SELECT source_name AS origin, k AS url, title AS headline FROM titled WHERE source_name <> 'search'),
words AS (SELECT source_name AS origin, k AS url, tok, COUNT(*) AS tf FROM tokens WHERE tok <> '' AND source_name <> 'search' GROUP BY ALL),
asked AS (SELECT DISTINCT k AS search, tok FROM tokens WHERE tok <> '' AND source_name = 'search'),
lengths AS (SELECT origin, url, SUM(tf) AS l FROM words GROUP BY ALL),
n AS (SELECT (SELECT COUNT(*) FROM docs) AS n, (SELECT SUM(tf) FROM words) / (SELECT COUNT(*) FROM docs) AS a),
df AS (SELECT tok, COUNT(*) AS df FROM words GROUP BY tok),
scored AS (
  SELECT search, origin, url, round(SUM(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * l / a)), 6) AS score
  FROM asked JOIN words USING (tok) JOIN df USING (tok) JOIN lengths USING (origin, url), n GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, url, origin) AS INTEGER) AS rank FROM scored)
SELECT search, rank, origin, url, headline, score FROM ranked JOIN docs USING (origin, url) WHERE rank <= 10
"""


def headline_search(spark: SparkSession, data_dir: str, searches: list[str] = SEARCHES) -> DataFrame:
    """The ten best headlines of the archive and the feed for each search.

    The index is stored per input and brought up to date first: only new articles and changed titles are added.
    """
    index = HeadlineIndex(spark, output_path(spark, "headline_index", dataset_key(data_dir)))
    archive = read_archive(spark, data_dir).where(F.col("link").isNotNull()).groupBy(F.col("link").alias("url"))
    documents = archive.agg(F.max("headline").alias("headline")).withColumn("origin", F.lit("archive"))
    feed = latest_feed_articles(spark, data_dir).select("url", F.col("title").alias("headline"), F.lit("feed").alias("origin"))
    index.update(documents.unionByName(feed))
    return index.search(searches)
