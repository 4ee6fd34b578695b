"""Articles per publisher and year over the archive and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.dates import year_as_written

ARCHIVE_PUBLISHER = "HuffPost"

AGENCY_COLUMNS = ("source_name", "publication_year", "article_count")


def archive_years(archive: DataFrame, publisher: str = ARCHIVE_PUBLISHER) -> DataFrame:
    return archive.select(
        F.lit(publisher).alias("source_name"),
        year_as_written("date").alias("publication_year"),
    )


def feed_years(feed: DataFrame) -> DataFrame:
    return feed.select("source_name", year_as_written("publishedAt").alias("publication_year"))


def count_by_source_year(rows: DataFrame) -> DataFrame:
    """Rows per (source_name, publication_year); null keys form their own groups."""
    return rows.groupBy("source_name", "publication_year").agg(
        F.count(F.lit(1)).alias("article_count")
    )


def agency_counts(
    archive: DataFrame, snapshot: DataFrame, publisher: str = ARCHIVE_PUBLISHER
) -> DataFrame:
    """Counts over the archive plus a feed snapshot, repeats kept (UNION ALL)."""
    return count_by_source_year(feed_years(snapshot).unionByName(archive_years(archive, publisher)))


def order_agency_counts(counts: DataFrame) -> DataFrame:
    return counts.orderBy(F.desc_nulls_last("publication_year"), F.asc_nulls_last("source_name"))


def agency_rollup(counts: DataFrame) -> DataFrame:
    """Counts with per-publisher subtotals (level 1) and a grand total (level 2).

    ``rollup`` keeps a real null year at level 0 apart from the subtotal rows
    through ``grouping_id``.
    """
    return counts.rollup("source_name", "publication_year").agg(
        F.sum("article_count").alias("article_count"),
        F.grouping_id().cast("int").alias("gid"),
    ).select(
        "source_name",
        "publication_year",
        F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).alias("level"),
        F.col("article_count").cast("bigint").alias("article_count"),
    )


def archive_articles_once(archive: DataFrame) -> DataFrame:
    """One row per archive article: distinct links (greatest date wins), null links each."""
    linked = (
        archive.where(F.col("link").isNotNull())
        .groupBy("link")
        .agg(F.max("date").alias("date"))
        .select("date")
    )
    unlinked = archive.where(F.col("link").isNull()).select("date")
    return linked.unionByName(unlinked)
