"""Jobs over the archive's categories: the yearly report and its rankings.

Each job takes a data folder holding the stored datasets and returns a
DataFrame. ``category_report`` reads the archive through its catalog table and
stores its result as CSV, as the saved yearly-category query does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.dates import leading_date
from newslens.functions.text import normalize_label
from newslens.operators import categories as cat
from newslens.operators.series import monthly_forecast
from newslens.plans.archive import WHITESPACE_SQL
from newslens.session import dataset_key, materialize, output_path
from newslens.sinks.files import write_csv, write_json
from newslens.sources.catalog import read_catalog_table, register_inputs, table_name_for
from newslens.sources.tables import ARCHIVE, read_archive

# DuckDB form of the yearly category counts, over a view named news_archive.
YEARLY_CATEGORY_COUNTS_SQL = r"""
SELECT CAST(year(try_strptime(nullif(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})(T| |$)', 1), ''), '%Y-%m-%d')) AS INTEGER) AS publication_year,
       category,
       COUNT(*) AS article_count
FROM news_archive
WHERE publication_year IS NOT NULL
GROUP BY ALL
ORDER BY publication_year DESC, article_count DESC, category ASC NULLS LAST
"""

TOP_CATEGORIES_PER_YEAR_SQL = r"""
WITH c AS (
  SELECT CAST(year(try_strptime(nullif(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})(T| |$)', 1), ''), '%Y-%m-%d')) AS INTEGER) AS publication_year,
         category, COUNT(*) AS article_count
  FROM news_archive WHERE publication_year IS NOT NULL GROUP BY ALL)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY publication_year
                 ORDER BY article_count DESC, category ASC NULLS LAST) AS INTEGER) AS rank
  FROM c) WHERE rank <= 5
"""


_COUNTS_CTE = r"""
WITH c AS (
  SELECT CAST(year(try_strptime(nullif(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})(T| |$)', 1), ''), '%Y-%m-%d')) AS INTEGER) AS publication_year,
         category, COUNT(*) AS article_count
  FROM news_archive WHERE publication_year IS NOT NULL GROUP BY ALL)
"""

TOP_CATEGORIES_WITH_TIES_SQL = _COUNTS_CTE + r"""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY publication_year ORDER BY article_count DESC) AS INTEGER) AS rank
  FROM c) WHERE rank <= 5
"""

TOP_CATEGORIES_TREND_SQL = _COUNTS_CTE + r"""
, top AS (SELECT category FROM c GROUP BY category
          ORDER BY sum(article_count) DESC, category ASC NULLS LAST LIMIT 5)
SELECT c.* FROM c WHERE EXISTS (SELECT 1 FROM top WHERE top.category IS NOT DISTINCT FROM c.category)
"""

CATEGORY_SHARE_SQL = _COUNTS_CTE + r"""
SELECT publication_year, category, article_count,
       article_count / sum(article_count) OVER (PARTITION BY publication_year) AS share
FROM c
"""

CATEGORY_YOY_SQL = _COUNTS_CTE + r"""
SELECT c.category, c.publication_year, c.article_count, p.article_count AS prev_count,
       (c.article_count - p.article_count) / p.article_count AS growth
FROM c LEFT JOIN c AS p
  ON p.publication_year = c.publication_year - 1 AND p.category IS NOT DISTINCT FROM c.category
"""

CATEGORY_RANK_CHANGES_SQL = _COUNTS_CTE + r"""
, r AS (SELECT *, CAST(rank() OVER (PARTITION BY publication_year ORDER BY article_count DESC) AS INTEGER) AS rank FROM c)
SELECT r.publication_year, r.category, r.article_count, r.rank, p.rank AS prev_rank,
       CAST(p.rank - r.rank AS INTEGER) AS rank_change
FROM r LEFT JOIN r AS p
  ON p.publication_year = r.publication_year - 1 AND p.category IS NOT DISTINCT FROM r.category
"""

CATEGORY_MONTH_COUNTS_SQL = r"""
WITH d AS (SELECT category,
  try_strptime(nullif(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})(T| |$)', 1), ''), '%Y-%m-%d') AS dt
  FROM news_archive)
SELECT category, CAST(year(dt) AS INTEGER) AS publication_year, CAST(month(dt) AS INTEGER) AS publication_month,
       COUNT(*) AS article_count
FROM d WHERE dt IS NOT NULL GROUP BY ALL
"""


CATEGORY_SPELLING_VARIANTS_SQL = r"""
WITH raw AS (
  SELECT category, upper(trim(category, """ + WHITESPACE_SQL + r""")) AS normalized, COUNT(*) AS rows
  FROM news_archive WHERE category IS NOT NULL GROUP BY category)
SELECT category, normalized, rows FROM raw
WHERE normalized IN (SELECT normalized FROM raw GROUP BY normalized HAVING COUNT(*) >= 2)
"""

def archive_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_counts(read_archive(spark, data_dir))


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article counts per (publication_year, category), every category kept.

    Reads the archive through the catalog, stores the ordered result as CSV
    under its own query-result folder and returns it in report order.
    """
    register_inputs(spark, data_dir, names=(ARCHIVE,))
    archive = read_catalog_table(spark, table_name_for(f"{ARCHIVE}.parquet"))
    counts = materialize(cat.category_counts(archive))
    ordered = cat.order_category_report(counts)
    write_csv(ordered.coalesce(1), output_path(spark, "query_results", "category_report"))
    return ordered


def top_categories_per_year(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return cat.rank_within_year(archive_category_counts(spark, data_dir), n)


def top_categories_per_year_with_ties(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return cat.rank_within_year_with_ties(archive_category_counts(spark, data_dir), n)


def top_categories_trend(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    counts = materialize(archive_category_counts(spark, data_dir))
    return cat.top_categories_overall(counts, n)


def category_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_share(archive_category_counts(spark, data_dir))


def category_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = materialize(archive_category_counts(spark, data_dir))
    return cat.year_over_year(counts)


def category_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = materialize(archive_category_counts(spark, data_dir))
    return cat.rank_changes(counts)


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.spelling_variants(read_archive(spark, data_dir))


def category_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated archive articles per category (as written), year and month: seasonality of sections."""
    from pyspark.sql import functions as F

    from newslens.functions.dates import month_as_written, year_as_written

    archive = read_archive(spark, data_dir).select(
        "category",
        year_as_written("date").alias("publication_year"),
        month_as_written("date").alias("publication_month"),
    ).where(F.col("publication_year").isNotNull())
    return archive.groupBy("category", "publication_year", "publication_month").agg(
        F.count(F.lit(1)).alias("article_count")
    )


def category_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's forecast article count for the last twelve months and the coming twelve.

    The last twelve months are forecast from earlier ones only, to show how good the forecasts are; the squared
    errors of all ways tried are stored as JSON. Spellings of a category that differ in case or blanks count together.
    """
    month = F.trunc(leading_date("date"), "month")
    rows = read_archive(spark, data_dir).select(normalize_label("category").alias("category"), month.alias("month"))
    monthly = materialize(rows.where("month is not null and category <> ''").groupBy("category", "month").count())
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    if first is None:
        return spark.createDataFrame([], "category string, month date, forecast double, actual long")
    months = 12 * (last.year - first.year) + last.month - first.month + 1
    place = (F.months_between("month", F.lit(first)) + 1).cast("int")
    by_place = monthly.groupBy("category").agg(F.map_from_entries(F.collect_list(F.struct(place, "count"))).alias("held"), F.min(place).alias("start"))
    counts = F.transform(F.sequence(F.lit(1), F.lit(months)), lambda i: F.coalesce(F.try_element_at("held", i), F.lit(0).cast("long")))
    known = by_place.where(F.col("start") <= months - 12).select("category", counts.alias("counts"))
    forecasts, errors = monthly_forecast(known, months)
    write_json(errors.coalesce(1), output_path(spark, "category_forecast_errors", dataset_key(data_dir)))
    return forecasts.select("category", F.add_months(F.lit(first), F.col("place") - 1).alias("month"), "forecast", "actual")
