"""Archive category reports: yearly counts, rankings, shares and trends.

All of these start from one small aggregate, the article count per
(publication_year, category). The archive scan is pruned to ``date`` and
``category`` and aggregated with a map-side partial aggregate, so the shuffle
carries at most (years x categories) rows per map task however skewed the
sections are. Windows then run on that tiny aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.dates import year_as_written
from newslens.functions.text import normalize_label

ARCHIVE_PUBLISHER = "HuffPost"


def category_counts(archive: DataFrame) -> DataFrame:
    """(publication_year, category, article_count) over dated archive rows.

    Category is taken exactly as written; null is its own group.
    """
    dated = archive.select(
        year_as_written("date").alias("publication_year"), F.col("category")
    ).where(F.col("publication_year").isNotNull())
    return dated.groupBy("publication_year", "category").agg(
        F.count(F.lit(1)).alias("article_count")
    )


def order_category_report(counts: DataFrame) -> DataFrame:
    """Year descending, then count descending, then category by code point (null last)."""
    return counts.orderBy(
        F.desc("publication_year"),
        F.desc("article_count"),
        F.asc_nulls_last("category"),
    )


def rank_within_year(counts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest categories of each year, numbered from 1 (ties by name)."""
    w = Window.partitionBy("publication_year").orderBy(
        F.desc("article_count"), F.asc_nulls_last("category")
    )
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("publication_year", "category", "article_count", "rank")
    )


def competition_rank(counts: DataFrame) -> DataFrame:
    """Adds ``rank`` = 1 + number of categories of the year with a strictly greater count."""
    w = Window.partitionBy("publication_year").orderBy(F.desc("article_count"))
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def rank_within_year_with_ties(counts: DataFrame, n: int = 5) -> DataFrame:
    return (
        competition_rank(counts)
        .where(F.col("rank") <= n)
        .select("publication_year", "category", "article_count", "rank")
    )


def top_categories_overall(counts: DataFrame, n: int = 5) -> DataFrame:
    """Yearly counts of the ``n`` categories with the largest totals over all years."""
    totals = counts.groupBy("category").agg(F.sum("article_count").alias("total"))
    # At most n rows: a bounded broadcast side for the semi-join.
    top = totals.orderBy(F.desc("total"), F.asc_nulls_last("category")).limit(n)
    return counts.join(
        F.broadcast(top.select("category")),
        counts["category"].eqNullSafe(top["category"]),
        "left_semi",
    )


def category_share(counts: DataFrame) -> DataFrame:
    w = Window.partitionBy("publication_year")
    return counts.select(
        "publication_year",
        "category",
        "article_count",
        (F.col("article_count") / F.sum("article_count").over(w)).alias("share"),
    )


def year_over_year(counts: DataFrame) -> DataFrame:
    """Previous year's count of the same category (null matches null) and growth."""
    prev = counts.select(
        (F.col("publication_year") + 1).alias("py"),
        F.col("category").alias("pc"),
        F.col("article_count").alias("prev_count"),
    )
    joined = counts.join(
        prev,
        (counts["publication_year"] == prev["py"]) & counts["category"].eqNullSafe(prev["pc"]),
        "left",
    )
    return joined.select(
        "category",
        "publication_year",
        "article_count",
        "prev_count",
        ((F.col("article_count") - F.col("prev_count")) / F.col("prev_count")).alias("growth"),
    )


def rank_changes(counts: DataFrame) -> DataFrame:
    ranked = competition_rank(counts)
    prev = ranked.select(
        (F.col("publication_year") + 1).alias("py"),
        F.col("category").alias("pc"),
        F.col("rank").alias("prev_rank"),
    )
    joined = ranked.join(
        prev,
        (ranked["publication_year"] == prev["py"]) & ranked["category"].eqNullSafe(prev["pc"]),
        "left",
    )
    return joined.select(
        "publication_year",
        "category",
        "article_count",
        "rank",
        "prev_rank",
        (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"),
    )


def spelling_variants(archive: DataFrame) -> DataFrame:
    """Raw category values that collapse to the same trimmed upper-case value."""
    raw = (
        archive.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", normalize_label("category"))
    )
    w = Window.partitionBy("normalized")
    return (
        raw.withColumn("variants", F.count(F.lit(1)).over(w))
        .where(F.col("variants") >= 2)
        .select("category", "normalized", "rows")
    )
