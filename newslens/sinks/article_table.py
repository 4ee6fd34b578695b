"""The article table: feed snapshots upserted into one row per url.

An ordinary Parquet table, partitioned by the 30-day span in which an article came
in. A merge takes the fetches not merged yet, finds the spans that their articles
are stored in, and rewrites those partitions only. Re-fetches are days old, so a daily merge
rewrites the newest spans, not the whole history.

Each row keeps the times at which its article was fetched, so merging a fetch twice changes
nothing: snapshots may come one at a time, in any order or all at once, and a merge that was
stopped is simply run again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators.feed import VERSION_ORDER, articles_from_versions, article_versions
from newslens.session import materialize

PERIOD_DAYS = 30
_PERIOD_MICROS = PERIOD_DAYS * 86_400 * 1_000_000

TABLE_SCHEMA = (
    "url STRING, v STRUCT<fetched_at: TIMESTAMP, " + ", ".join(f"{c}: STRING" for c in VERSION_ORDER) + ">, "
    "fetches ARRAY<TIMESTAMP>, period BIGINT"
)


def _stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # nothing stored yet


def read_article_table(spark: SparkSession, store: str) -> DataFrame:
    """Every article's newest version with its first and last fetch and fetch count."""
    return articles_from_versions(_stored(spark, store, TABLE_SCHEMA))


def merge_feed_into(feed: DataFrame, store: str, upto_micros: int | None = None) -> DataFrame:
    """Merge every fetch not merged yet (up to ``upto_micros``) and return the table."""
    spark, store = feed.sparkSession, store.rstrip("/")
    # One value per fetch run: bounded by the fetch calendar.
    merged_before = {r[0] for r in _stored(spark, f"{store}-fetches", "fetch BIGINT").collect()}
    fetches = {r[0] for r in feed.select(F.unix_micros("fetched_at")).distinct().collect()} - merged_before - {None}
    missing = sorted(f for f in fetches if upto_micros is None or f <= upto_micros)
    if not missing:
        return read_article_table(spark, store)
    pending = feed.where(
        F.col("fetched_at").between(F.timestamp_micros(F.lit(missing[0])), F.timestamp_micros(F.lit(missing[-1])))
        & F.unix_micros("fetched_at").isin(missing)
    )
    table = _stored(spark, store, TABLE_SCHEMA)
    came_in = F.floor(F.unix_micros(F.array_min("fetches")) / F.lit(_PERIOD_MICROS)).cast("bigint")
    places = table.select("url", "period")
    incoming = materialize(article_versions(pending).join(places, "url", "left").withColumn("period", F.coalesce("period", came_in)))
    # One value per 30-day span that the fetches reach: bounded by the calendar.
    touched = [r[0] for r in incoming.select("period").distinct().collect()]
    both = table.where(F.col("period").isin(touched)).unionByName(incoming)
    merged = both.groupBy("url").agg(
        F.max("v").alias("v"), F.array_distinct(F.flatten(F.collect_list("fetches"))).alias("fetches"), F.min("period").alias("period")
    )
    # Checkpointed first, as the partitions read are the ones replaced.
    materialize(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(store)
    spark.createDataFrame([(f,) for f in missing], "fetch BIGINT").coalesce(1).write.mode("append").parquet(f"{store}-fetches")
    return read_article_table(spark, store)
