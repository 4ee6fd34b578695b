"""Jobs counting articles per publisher and year, and the catalog around them.

``agency_report`` is the stored agency table: counts over the archive and the
current feed snapshot, written as JSON and inserted into the typed external
Parquet table. ``refresh_outputs`` is the daily recomputation of every output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.functions.dates import year_as_written
from newslens.operators import agencies as ag
from newslens.operators.categories import category_counts, order_category_report
from newslens.operators.feed import current_snapshot, latest_articles
from newslens.operators.ingest import flatten_articles, ingest_status
from newslens.operators.words import headline_token_rows, titled_rows
from newslens.plans.headlines import HEADLINE_TOKENS_SQL, tokens_folder
from newslens.plans.ingest import FLATTEN_RESPONSES_SQL, INGEST_STATUS_SQL
from newslens.session import dataset_key, materialize, output_path
from newslens.sinks.files import write_csv, write_json, write_single_file
from newslens.sources.catalog import (
    AGENCY_TABLE,
    DATABASE,
    declare_agency_table,
    insert_into,
    read_catalog_table,
    register_inputs,
    table_name_for,
)
from newslens.sources.tables import ARCHIVE, DATASETS, FEED, read_archive, read_feed, read_responses

_YEAR = r"CAST(year(try_strptime(nullif(regexp_extract({c}, '^(\d{{4}}-\d{{2}}-\d{{2}})(T| |$)', 1), ''), '%Y-%m-%d')) AS INTEGER)"

# DuckDB form of the agency counts over views news_archive and feed_articles.
AGENCY_COUNTS_SQL = (
    r"""
WITH snap AS (SELECT * FROM feed_articles WHERE fetched_at = (SELECT max(fetched_at) FROM feed_articles)),
u AS (
  SELECT source_name, {fy} AS publication_year FROM snap
  UNION ALL
  SELECT 'HuffPost' AS source_name, {ay} AS publication_year FROM news_archive)
SELECT source_name, publication_year, COUNT(*) AS article_count FROM u GROUP BY ALL
ORDER BY publication_year DESC NULLS LAST, source_name ASC NULLS LAST
""".replace("{fy}", _YEAR.format(c="publishedAt")).replace("{ay}", _YEAR.format(c="date"))
)

# The refresh's report: rows of the agency counts and of the headline token rows.
REFRESH_ROW_COUNTS_SQL = (
    "SELECT 'agency_counts' AS output, (SELECT COUNT(*) FROM ("
    + AGENCY_COUNTS_SQL
    + ")) AS row_count UNION ALL SELECT 'headline_tokens', (SELECT COUNT(*) FROM ("
    + HEADLINE_TOKENS_SQL
    + "))"
)

# Columns of the four registered news tables as the catalog describes them.
REGISTERED_COLUMNS_SQL = r"""
SELECT table_name || '_parquet' AS table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('news_archive', 'feed_articles', 'api_responses', 'news_sources')
"""

AGENCY_ROLLUP_SQL = (
    r"""
WITH snap AS (SELECT * FROM feed_articles WHERE fetched_at = (SELECT max(fetched_at) FROM feed_articles)),
u AS (
  SELECT source_name, {fy} AS publication_year FROM snap
  UNION ALL
  SELECT 'HuffPost' AS source_name, {ay} AS publication_year FROM news_archive)
SELECT source_name, publication_year,
       CAST(CASE grouping(source_name, publication_year) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       COUNT(*) AS article_count
FROM u GROUP BY ROLLUP (source_name, publication_year)
""".replace("{fy}", _YEAR.format(c="publishedAt")).replace("{ay}", _YEAR.format(c="date"))
)


BACKFILL_SCHEMA = "source_name STRING, publication_year INT, article_count BIGINT, run_id BIGINT"


def compute_agency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = read_archive(spark, data_dir)
    snapshot = current_snapshot(read_feed(spark, data_dir))
    return ag.agency_counts(archive, snapshot)


def store_agency_counts(
    counts: DataFrame, append: bool = False, single_file: bool = False
) -> None:
    """Write counts as JSON and into the external agency table; each sink has its own folder."""
    spark = counts.sparkSession
    write_json(counts, output_path(spark, "agency_counts_json"), append=append)
    table = declare_agency_table(spark)
    insert_into(counts.select(*ag.AGENCY_COLUMNS), table, overwrite=not append)
    if single_file:
        write_single_file(
            counts,
            output_path(spark, "agency_counts_single"),
            [F.desc_nulls_last("publication_year"), F.asc_nulls_last("source_name")],
        )


def agency_report(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """Articles per publisher and year over the archive and the current snapshot.

    The small aggregate is checkpointed once, then written to both sinks and
    returned in report order; a rerun overwrites the same outputs.
    """
    counts = materialize(compute_agency_counts(spark, data_dir))
    store_agency_counts(counts, single_file=single_file)
    return ag.order_agency_counts(counts)


def agency_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the counts through the catalog, then read the table back by name."""
    counts = materialize(compute_agency_counts(spark, data_dir))
    table = declare_agency_table(spark)
    insert_into(counts, table, overwrite=True)
    return materialize(spark.table(table))


def agency_report_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = materialize(compute_agency_counts(spark, data_dir))
    return ag.agency_rollup(counts)


def agency_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over the archive and the whole feed history, each article once."""
    archive = ag.archive_articles_once(read_archive(spark, data_dir))
    feed = latest_articles(read_feed(spark, data_dir))
    rows = ag.feed_years(feed).unionByName(ag.archive_years(archive))
    return ag.order_agency_counts(ag.count_by_source_year(rows))


AGENCY_REPORT_BACKFILL_SQL = f"""
WITH status AS ({INGEST_STATUS_SQL}),
articles AS ({FLATTEN_RESPONSES_SQL}),
runs AS (SELECT run_id, coalesce(min(requested_at) FILTER (endpoint = 'sources'), min(requested_at)) AS started
         FROM api_responses GROUP BY run_id),
held AS (SELECT r.run_id,
                (SELECT arg_max(e.run_id, (e.started, e.run_id)) FROM runs e JOIN status s USING (run_id)
                 WHERE s.status_code IN (200, 201) AND (e.started, e.run_id) <= (r.started, r.run_id)) AS snapshot_run
         FROM runs r),
dated AS (SELECT h.run_id, a.source_name, a."publishedAt" AS d FROM held h JOIN articles a ON a.run_id = h.snapshot_run
          UNION ALL SELECT r.run_id, 'HuffPost', n.date FROM runs r, news_archive n)
SELECT run_id, source_name, {_YEAR.format(c="d")} AS publication_year,
       COUNT(*) AS article_count
FROM dated GROUP BY ALL
"""


def agency_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agency report as it stood after each recorded ingest run.

    Every run is counted over the archive and the snapshot of the newest usable run
    up to it. Counts go to a history table with one partition per run, so replaying
    runs replaces their counts.
    """
    responses = read_responses(spark, data_dir)
    listed = F.min(F.when(F.col("endpoint") == "sources", F.col("requested_at")))
    runs = responses.groupBy("run_id").agg(F.coalesce(listed, F.min("requested_at")).alias("started"))
    usable = ingest_status(responses).select("run_id", F.col("status_code").isin(200, 201).alias("usable"))
    # One row per ingest run, so this window stays small.
    so_far = Window.orderBy("started", "run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest_usable = F.last(F.when(F.col("usable"), F.col("run_id")), ignorenulls=True).over(so_far)
    held = materialize(runs.join(usable, "run_id").select("run_id", newest_usable.alias("snapshot_run")))
    run_ids = [r.run_id for r in held.select("run_id").collect()]

    articles = flatten_articles(responses).select(
        F.col("run_id").alias("snapshot_run"), "source_name", year_as_written("publishedAt").alias("publication_year")
    )
    counted = articles.groupBy(*articles.columns).agg(F.count(F.lit(1)).alias("article_count"))
    snapshots = held.join(counted, "snapshot_run").drop("snapshot_run")
    archive = ag.count_by_source_year(ag.archive_years(read_archive(spark, data_dir))).withColumn(
        "run_id", F.explode(F.lit(run_ids).cast("array<bigint>"))
    )
    keys = ("run_id", "source_name", "publication_year")
    report = snapshots.unionByName(archive).groupBy(*keys).agg(F.sum("article_count").alias("article_count"))

    history = output_path(spark, "agency_report_by_run", dataset_key(data_dir))
    report.repartition("run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "run_id"
    ).parquet(history)
    stored = spark.read.schema(BACKFILL_SCHEMA).parquet(history)
    return stored.where(F.col("run_id").isin(run_ids)).select(*keys, "article_count")


def _stored_agency_counts(spark: SparkSession) -> DataFrame:
    """Every stored agency count, in report order."""
    return spark.sql(f"SELECT * FROM `{DATABASE}`.`{AGENCY_TABLE}`").orderBy(
        F.desc_nulls_last("publication_year"), F.asc_nulls_last("source_name")
    )


def _yearly_category_counts(spark: SparkSession) -> DataFrame:
    """Yearly category counts over the registered archive table, in report order."""
    archive = read_catalog_table(spark, table_name_for(f"{ARCHIVE}.parquet"))
    return order_category_report(category_counts(archive))


# The named queries users run against the catalog.
SAVED_QUERIES = {
    "agency_counts": _stored_agency_counts,
    "yearly_category_counts": _yearly_category_counts,
}


def run_saved_query(
    spark: SparkSession, name: str, data_dir: str | None = None
) -> DataFrame:
    """Run a named query against the catalog and store its result as CSV.

    With ``data_dir`` the input tables are registered first. The result is a
    small aggregate: it is checkpointed once, written as one CSV file under
    ``query_results/<name>`` and returned.
    """
    if name not in SAVED_QUERIES:
        raise KeyError(f"unknown saved query {name!r}; known: {sorted(SAVED_QUERIES)}")
    if data_dir is not None:
        register_inputs(spark, data_dir, names=DATASETS)
    result = materialize(SAVED_QUERIES[name](spark))
    write_csv(result.coalesce(1), output_path(spark, "query_results", name))
    return result


def saved_agency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the agency table from ``data_dir``, then run the stored-counts query."""
    store_agency_counts(materialize(compute_agency_counts(spark, data_dir)))
    return run_saved_query(spark, "agency_counts", data_dir)


REFRESH_SCHEMA = T.StructType(
    [T.StructField("output", T.StringType()), T.StructField("row_count", T.LongType())]
)


def refresh_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily refresh: register inputs, recompute and write every output.

    Row counts are observed while the sinks write, so no output is computed
    twice just to be counted.
    """
    register_inputs(spark, data_dir, names=DATASETS)
    archive = read_catalog_table(spark, table_name_for(f"{ARCHIVE}.parquet"))
    feed = read_catalog_table(spark, table_name_for(f"{FEED}.parquet"))
    snapshot = current_snapshot(feed)

    counts = materialize(ag.agency_counts(archive, snapshot))
    store_agency_counts(counts)
    agency_rows = counts.count()

    observed = Observation("headline_tokens")
    tokens = headline_token_rows(titled_rows(archive, snapshot, ag.ARCHIVE_PUBLISHER)).observe(
        observed, F.count(F.lit(1)).alias("rows")
    )
    write_csv(tokens, tokens_folder(spark, data_dir))
    token_rows = observed.get["rows"]

    return spark.createDataFrame(
        [("agency_counts", agency_rows), ("headline_tokens", token_rows)], REFRESH_SCHEMA
    )


def register_news_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four news datasets of ``data_dir`` and describe their columns."""
    return register_inputs(spark, data_dir, names=DATASETS)
