"""Feed history operators: the current snapshot and per-article history.

The feed table holds one row per article per daily fetch. Rows arrive in
``fetched_at`` order, so a literal ``fetched_at`` predicate prunes Parquet row
groups; the snapshot filter is built that way rather than as a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.dates import parse_instant
from newslens.session import broadcast_if_small, materialize

ARTICLE_FIELDS = (
    "source_id",
    "source_name",
    "author",
    "title",
    "description",
    "url",
    "urlToImage",
    "publishedAt",
    "content",
)

# Tie-break order for rows of one url fetched at the same time.
VERSION_ORDER = (
    "title",
    "content",
    "description",
    "author",
    "source_name",
    "source_id",
    "publishedAt",
    "urlToImage",
)


def latest_fetch_micros(feed: DataFrame) -> int | None:
    """Microseconds since the epoch of the newest fetch (one scalar)."""
    return feed.agg(F.unix_micros(F.max("fetched_at"))).first()[0]


def current_snapshot(feed: DataFrame) -> DataFrame:
    """Rows of the newest fetch run: the feed as the last ingest left it."""
    latest = latest_fetch_micros(feed)
    if latest is None:
        return feed.where(F.lit(False))
    return feed.where(F.col("fetched_at") == F.timestamp_micros(F.lit(latest)))


def headline_without_publisher() -> F.Column:
    """``title`` without " - " and the row's own ``source_name`` at its end."""
    ending = F.concat(F.lit(" - "), "source_name")
    bare = F.expr("substring(title, 1, length(title) - length(source_name) - 3)")
    return F.when(F.endswith("title", ending), bare).otherwise(F.col("title"))


def article_versions(feed: DataFrame) -> DataFrame:
    """Per url its newest version ``v`` and the times it was fetched at.

    One aggregate and one shuffle on ``url``: the greatest struct of fetch time
    and version fields is the newest version (null lowest), and it is combined on
    every map task first. The set of fetch times a url carries is bounded by the
    number of fetch runs.
    """
    return feed.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.max(F.struct("fetched_at", *VERSION_ORDER)).alias("v"), F.collect_set("fetched_at").alias("fetches")
    )


def articles_from_versions(versions: DataFrame) -> DataFrame:
    return versions.select(
        "url",
        *[F.col("v")[c].alias(c) for c in ARTICLE_FIELDS if c != "url"],
        F.array_min("fetches").alias("first_fetched_at"),
        F.col("v.fetched_at").alias("last_fetched_at"),
        F.size("fetches").cast("bigint").alias("fetch_count"),
    )


def latest_articles(feed: DataFrame) -> DataFrame:
    """One row per url: its newest version plus first/last fetch and fetch count."""
    return articles_from_versions(article_versions(feed))


def latest_headlines(feed: DataFrame) -> DataFrame:
    """(url, source_name, title, publishedAt, first_fetched_at) as in :func:`latest_articles`, with less text sent.

    The long fields only decide between different rows of one url and fetch. Those
    are found by hash first, and the others leave their long fields behind.
    """
    shown = ("title", "source_name", "publishedAt")
    rows = feed.where(F.col("url").isNotNull()).withColumn("fetch", F.xxhash64("url", "fetched_at"))
    version = F.xxhash64(*[c for name in shown for c in (F.col(name).isNull(), F.col(name))])
    versions = rows.select("fetch", version.alias("version")).groupBy("fetch").agg(F.min("version").alias("a"), F.max("version").alias("b"))
    tied = materialize(versions.where("a != b").select("fetch", F.lit(True).alias("tied")))
    marked = rows.join(broadcast_if_small(tied), "fetch", "left")
    order = [F.col(c) if c in shown else F.when(F.col("tied"), F.col(c)).alias(c) for c in VERSION_ORDER]
    newest = marked.groupBy("url").agg(F.max(F.struct("fetched_at", *order)).alias("v"), F.min("fetched_at").alias("first_fetched_at"))
    return newest.select("url", "v.source_name", "v.title", "v.publishedAt", "first_fetched_at")


def first_fetches(feed: DataFrame) -> DataFrame:
    """Per url, the row with the least fetched_at (ties: greatest publishedAt,
    then greatest source_id, so the choice never depends on row order).

    Returns url, source_id, publishedAt, published_at (parsed instant) and
    first_fetched_at. ``max_by`` over a struct key is a map-side combinable
    aggregate, so a url repeated across many fetches never gathers in one task.
    Struct keys compare field by field with null lowest.
    """
    rows = feed.where(F.col("url").isNotNull())
    key = F.struct(
        (-F.unix_micros(F.col("fetched_at"))).alias("earliest"),
        F.col("publishedAt"),
        F.col("source_id"),
    )
    first = rows.groupBy("url").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max_by(F.struct("source_id", "publishedAt"), key).alias("r"),
    )
    return first.select(
        "url",
        F.col("r.source_id").alias("source_id"),
        F.col("r.publishedAt").alias("publishedAt"),
        parse_instant(F.col("r.publishedAt")).alias("published_at"),
        "first_fetched_at",
    )
