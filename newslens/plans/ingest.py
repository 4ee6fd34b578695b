"""Jobs over the recorded ingest runs: listings, batches, outcomes and the snapshot."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from newslens.functions.dates import utc_date
from newslens.operators import ingest as ing
from newslens.session import materialize, output_path
from newslens.sinks.snapshot import publish_snapshot, read_snapshot
from newslens.sources.newsapi import fetch_listing, fetch_pages, replay_responses
from newslens.sources.schemas import FEED_FIELDS, RESPONSE_SCHEMA
from newslens.sources.tables import read_responses, read_sources

# DuckDB form of the publisher listing of each run.
SOURCE_LISTING_SQL = r"""
SELECT run_id, CAST(pos - 1 AS INTEGER) AS pos, json_extract_string(s, '$.id') AS source_id
FROM (
  SELECT run_id, unnest(CAST(json_extract(body, '$.sources') AS JSON[])) AS s,
         generate_subscripts(CAST(json_extract(body, '$.sources') AS JSON[]), 1) AS pos
  FROM api_responses
  WHERE endpoint = 'sources' AND status = 200 AND json_valid(body)
    AND json_type(json_extract(body, '$.sources')) = 'ARRAY')
"""

DAILY_QUOTA_USAGE_SQL = r"""
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS request_date, COUNT(*) AS requests,
       COUNT(*) > 100 AS over_quota
FROM api_responses GROUP BY ALL
"""

FETCH_FAILURE_SUMMARY_SQL = r"""
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS request_date, endpoint,
       coalesce(CAST(status AS VARCHAR), 'transport_error') AS outcome, COUNT(*) AS requests
FROM api_responses GROUP BY ALL
"""

SOURCES_BY_COUNTRY_SQL = "SELECT id, name, category, language FROM news_sources WHERE country = 'us'"


# Batches of twenty listed ids per run; a null id joins as an empty string.
_BATCHES_CTE = r"""
WITH listing AS (""" + SOURCE_LISTING_SQL + r"""),
batches AS (
  SELECT run_id, CAST(pos // 20 AS INTEGER) AS batch_id,
         string_agg(coalesce(source_id, ''), ',' ORDER BY pos) AS sources
  FROM listing GROUP BY ALL),
fails AS (
  SELECT run_id, batch_id, page, status,
         row_number() OVER (PARTITION BY run_id, batch_id
                            ORDER BY page NULLS FIRST, status NULLS FIRST) AS rn
  FROM api_responses
  WHERE endpoint = 'everything' AND (status IS NULL OR status <> 200)),
answered AS (SELECT DISTINCT run_id, batch_id FROM api_responses WHERE endpoint = 'everything'),
outcomes AS (
  SELECT b.run_id, b.batch_id, b.sources, f.page AS first_failed_page, f.status,
         (f.run_id IS NOT NULL OR a.run_id IS NULL) AS failed
  FROM batches b
  LEFT JOIN fails f ON f.run_id = b.run_id AND f.batch_id = b.batch_id AND f.rn = 1
  LEFT JOIN answered a ON a.run_id = b.run_id AND a.batch_id = b.batch_id)
"""

SOURCE_BATCHES_SQL = _BATCHES_CTE + "SELECT run_id, batch_id, sources FROM batches"

FAILED_BATCHES_SQL = _BATCHES_CTE + r"""
SELECT run_id, batch_id, sources, CAST(first_failed_page AS INTEGER) AS first_failed_page,
       CAST(status AS INTEGER) AS status
FROM outcomes WHERE failed
"""

# Outcome per run: 500 without a usable listing or without a good batch, 201
# with some failed batches, else 200.
_RUN_STATUS_CTE = _BATCHES_CTE + r"""
, per_run AS (
  SELECT run_id, COUNT(*) FILTER (WHERE NOT failed) AS ok, COUNT(*) FILTER (WHERE failed) AS bad,
         list(sources ORDER BY batch_id) FILTER (WHERE failed) AS failed_list
  FROM outcomes GROUP BY run_id),
listed_runs AS (
  SELECT DISTINCT run_id FROM api_responses
  WHERE endpoint = 'sources' AND status = 200 AND json_valid(body)
    AND json_type(json_extract(body, '$.sources')) = 'ARRAY'),
coded AS (
  SELECT r.run_id, coalesce(p.ok, 0) AS ok_batches, coalesce(p.bad, 0) AS failed_batches,
         CASE WHEN l.run_id IS NULL OR coalesce(p.ok, 0) = 0 THEN 500
              WHEN coalesce(p.bad, 0) > 0 THEN 201 ELSE 200 END AS status_code,
         p.failed_list
  FROM (SELECT DISTINCT run_id FROM api_responses) r
  LEFT JOIN listed_runs l ON l.run_id = r.run_id
  LEFT JOIN per_run p ON p.run_id = r.run_id)
"""

INGEST_STATUS_SQL = _RUN_STATUS_CTE + r"""
SELECT run_id, CAST(status_code AS INTEGER) AS status_code, ok_batches, failed_batches,
       CASE WHEN status_code = 201 THEN failed_list ELSE CAST([] AS VARCHAR[]) END AS failed_sources
FROM coded
"""

PAGES_TO_FETCH_SQL = r"""
WITH firsts AS (
  SELECT run_id, batch_id,
         CASE WHEN json_type(json_extract(body, '$.totalResults')) IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(body, '$.totalResults') AS BIGINT) END AS total
  FROM api_responses
  WHERE endpoint = 'everything' AND page = 1 AND status = 200 AND json_valid(body)),
lasts AS (SELECT run_id, batch_id, least(CAST(ceil(total / 100.0) AS BIGINT), 5) AS last_page
          FROM firsts WHERE total IS NOT NULL)
SELECT run_id, batch_id, CAST(unnest(range(2, last_page + 1)) AS INTEGER) AS page
FROM lasts WHERE last_page >= 2
"""

PAGINATION_GAP_SQL = r"""
WITH ev AS (
  SELECT run_id, batch_id, page, status = 200 AS ok,
         CASE WHEN status = 200 AND json_valid(body) THEN json_extract(body, '$.totalResults') END AS t,
         CASE WHEN status = 200 AND json_valid(body)
                   AND json_type(json_extract(body, '$.articles')) = 'ARRAY'
              THEN json_array_length(json_extract(body, '$.articles')) END AS n
  FROM api_responses WHERE endpoint = 'everything'),
per_batch AS (
  SELECT run_id, batch_id,
         max(CASE WHEN ok AND page = 1 AND json_type(t) IN ('BIGINT', 'UBIGINT')
                  THEN CAST(t AS BIGINT) END) AS total_results,
         COUNT(*) FILTER (WHERE ok) AS pages_ok,
         CAST(coalesce(sum(n), 0) AS BIGINT) AS articles_received
  FROM ev GROUP BY ALL)
SELECT run_id, CAST(batch_id AS INTEGER) AS batch_id, total_results, pages_ok, articles_received,
       total_results - articles_received AS missing
FROM per_batch
"""

SOURCE_DIRECTORY_CHANGES_SQL = r"""
WITH listing AS (""" + SOURCE_LISTING_SQL + r"""),
runs AS (
  SELECT run_id, requested_at FROM api_responses
  WHERE endpoint = 'sources' AND status = 200 AND json_valid(body)
    AND json_type(json_extract(body, '$.sources')) = 'ARRAY'),
chain AS (SELECT run_id, lag(run_id) OVER (ORDER BY requested_at, run_id) AS prev FROM runs),
ids AS (SELECT DISTINCT run_id, source_id FROM listing WHERE source_id IS NOT NULL)
SELECT c.run_id, i.source_id, 'added' AS change
FROM chain c JOIN ids i ON i.run_id = c.run_id
WHERE c.prev IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ids p WHERE p.run_id = c.prev AND p.source_id = i.source_id)
UNION ALL
SELECT c.run_id, p.source_id, 'removed' AS change
FROM chain c JOIN ids p ON p.run_id = c.prev
WHERE NOT EXISTS (SELECT 1 FROM ids i WHERE i.run_id = c.run_id AND i.source_id = p.source_id)
"""

FLATTEN_RESPONSES_SQL = r"""
SELECT response_id, run_id, CAST(pos - 1 AS INTEGER) AS position,
       json_extract_string(a, '$.source.id') AS source_id,
       json_extract_string(a, '$.source.name') AS source_name,
       json_extract_string(a, '$.author') AS author,
       json_extract_string(a, '$.title') AS title,
       json_extract_string(a, '$.description') AS description,
       json_extract_string(a, '$.url') AS url,
       json_extract_string(a, '$.urlToImage') AS urlToImage,
       json_extract_string(a, '$.publishedAt') AS publishedAt,
       json_extract_string(a, '$.content') AS content
FROM (
  SELECT response_id, run_id, unnest(CAST(json_extract(body, '$.articles') AS JSON[])) AS a,
         generate_subscripts(CAST(json_extract(body, '$.articles') AS JSON[]), 1) AS pos
  FROM api_responses
  WHERE endpoint = 'everything' AND status = 200 AND json_valid(body)
    AND json_type(json_extract(body, '$.articles')) = 'ARRAY')
"""


FEED_SNAPSHOT_FROM_RESPONSES_SQL = _RUN_STATUS_CTE + r"""
, chosen AS (
  SELECT c.run_id
  FROM coded c
  JOIN (SELECT run_id, max(requested_at) AS listed_at FROM api_responses
        WHERE endpoint = 'sources' GROUP BY run_id) l USING (run_id)
  WHERE c.status_code IN (200, 201)
  ORDER BY l.listed_at DESC, c.run_id DESC
  LIMIT 1)
SELECT source_id, source_name, author, title, description, url, urlToImage, publishedAt, content
FROM (""" + FLATTEN_RESPONSES_SQL + r""") a
WHERE a.run_id IN (SELECT run_id FROM chosen)
"""

PUBLISHER_FAILED_REQUESTS_SQL = r"""
WITH listing AS (""" + SOURCE_LISTING_SQL + r"""),
failed AS (
  SELECT run_id, batch_id, coalesce(CAST(status AS VARCHAR), 'transport_error') AS outcome
  FROM api_responses
  WHERE endpoint = 'everything' AND (status IS NULL OR status <> 200))
SELECT l.source_id, f.outcome, COUNT(*) AS requests, COUNT(DISTINCT f.run_id) AS runs
FROM listing l JOIN failed f ON f.run_id = l.run_id AND f.batch_id = l.pos // 20
WHERE l.source_id IS NOT NULL
GROUP BY ALL
"""

def source_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.source_listing(read_responses(spark, data_dir))


def source_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.source_batches(ing.source_listing(read_responses(spark, data_dir)))


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.ingest_status(read_responses(spark, data_dir))


def failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.failed_batches(read_responses(spark, data_dir))


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.flatten_articles(read_responses(spark, data_dir))


def pages_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.further_pages(read_responses(spark, data_dir))


def pagination_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.pagination_gap(read_responses(spark, data_dir))


def fetch_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.failure_summary(read_responses(spark, data_dir))


def daily_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.quota_usage(read_responses(spark, data_dir))


def source_directory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.directory_changes(read_responses(spark, data_dir))


def sources_by_country(spark: SparkSession, data_dir: str, country: str = "us") -> DataFrame:
    """The stored form of the listing's country filter."""
    return read_sources(spark, data_dir).where(F.col("country") == country).select(
        "id", "name", "category", "language"
    )


def feed_snapshot_from_responses(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Publish the articles of the newest usable run as the feed snapshot and return it.

    A run counts when its status is 200 or 201. With no such run the store is
    left as it was and the result is empty. The snapshot is staged and then switched in one rename.
    """
    responses = read_responses(spark, data_dir)
    store = store or output_path(spark, "feed_snapshot")
    run_id = ing.latest_usable_run(responses)
    if run_id is None:
        return ing.flatten_articles(responses.where(F.lit(False))).select(*FEED_FIELDS)
    articles = ing.flatten_articles(responses.where(F.col("run_id") == run_id))
    publish_snapshot(articles.select(*FEED_FIELDS), store, version=f"run-{run_id}")
    return read_snapshot(spark, store)


def article_requests(responses: DataFrame) -> DataFrame:
    """Page one for every batch of every successful listing, plus the further pages."""
    batches = ing.source_batches(ing.source_listing(responses))
    first = batches.select("run_id", "batch_id", "sources", F.lit(1).alias("page"))
    more = ing.further_pages(responses).join(batches, ["run_id", "batch_id"])
    return first.unionByName(more.select("run_id", "batch_id", "sources", "page"))


def fetch_article_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every article request of the recorded runs and answer it from the record.

    The same request table goes to :func:`newslens.sources.newsapi.fetch_pages`
    with an ``HttpTransport`` for a live run.
    """
    responses = read_responses(spark, data_dir)
    return replay_responses(article_requests(responses), responses)


RETRY_PLAN_SQL = _BATCHES_CTE + r"""
, made AS (
  SELECT run_id, batch_id, page, bool_or(status IS NOT NULL AND status = 200) AS answered FROM api_responses
  WHERE endpoint = 'everything' AND page IS NOT NULL GROUP BY ALL),
wanted AS (
  SELECT run_id, batch_id, 1 AS page FROM batches
  UNION SELECT run_id, batch_id, page FROM (""" + PAGES_TO_FETCH_SQL + r""")
  UNION SELECT run_id, batch_id, page FROM made),
run_days AS (SELECT run_id, CAST(timezone('UTC', min(requested_at)) AS DATE) AS plan_date FROM api_responses GROUP BY run_id),
sent AS (SELECT CAST(timezone('UTC', requested_at) AS DATE) AS plan_date, COUNT(*) AS n FROM api_responses GROUP BY ALL),
numbered AS (
  SELECT w.run_id, CAST(w.batch_id AS INTEGER) AS batch_id, CAST(w.page AS INTEGER) AS page, b.sources,
         CASE WHEN m.answered IS NULL THEN 'missing' ELSE 'failed' END AS reason, d.plan_date,
         row_number() OVER (PARTITION BY d.plan_date ORDER BY w.page, w.run_id, w.batch_id) AS position
  FROM wanted w JOIN batches b USING (run_id, batch_id) JOIN run_days d USING (run_id)
  LEFT JOIN made m USING (run_id, batch_id, page)
  WHERE NOT coalesce(m.answered, false))
SELECT n.*, n.position <= 100 - coalesce(s.n, 0) AS allowed FROM numbered n LEFT JOIN sent s USING (plan_date)
"""


def retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests to repeat or still to make after each day's runs, and which ones the quota allows."""
    return ing.retry_plan(read_responses(spark, data_dir))


#: Response ids set aside for the pages of one batch, for one round of requests and for a run.
PAGE_IDS, ROUND_IDS, RUN_IDS = 1_000, 1_000_000, 1_000_000_000

RECORD_SCHEMA = StructType([*RESPONSE_SCHEMA.fields, StructField("request_date", DateType())])


class IngestRecord:
    """All responses of live runs, stored by day and run, and each run's outcome beside them.

    A run reads its own partition and the outcomes; the quota looks at one day.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder, self.outcomes_folder = spark, folder.rstrip("/"), f"{folder.rstrip('/')}-outcomes"

    def _read(self, folder: str, schema: StructType | str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)  # nothing recorded yet

    def responses(self) -> DataFrame:
        return self._read(self.folder, RECORD_SCHEMA)

    def of_run(self, run_id: int) -> DataFrame:
        return self.responses().where(F.col("run_id") == run_id).drop("request_date")

    def append(self, fetched: DataFrame, endpoint: str, earlier: DataFrame | None = None) -> None:
        """Adds fetched responses; ``earlier`` counts the ``rounds`` in which a request was sent before."""
        rows = fetched.withColumn("rounds", F.lit(0)) if earlier is None else fetched.join(earlier, ["run_id", "batch_id", "page"], "left")
        place = F.lit(0)
        if endpoint == "everything":
            place = 1 + F.coalesce("rounds", F.lit(0)) * ROUND_IDS + F.col("batch_id").cast("bigint") * PAGE_IDS + F.col("page") - 1
        else:
            rows = rows.withColumns({"batch_id": F.lit(None).cast("int"), "page": F.lit(None).cast("int")})
        named = rows.select(
            (F.col("run_id") * RUN_IDS + place).alias("response_id"), "run_id", "requested_at", F.lit(endpoint).alias("endpoint"),
            "batch_id", "page", "status", "body", "error", utc_date("requested_at").alias("request_date"),
        )
        named.write.mode("append").partitionBy("request_date", "run_id").parquet(self.folder)

    def requests_left(self, quota: int) -> int:
        """How many requests today's quota still allows."""
        today = datetime.now(timezone.utc).date()
        return max(0, quota - self.responses().where(F.col("request_date") == today).count())

    def settle(self, run_id: int, store: str) -> DataFrame:
        """Notes a run's outcome, publishes its articles if no newer run has any, and returns its status row."""
        responses = ing.settled_responses(self.of_run(run_id))
        status = materialize(ing.ingest_status(responses))
        listed = responses.where(F.col("endpoint") == "sources").agg(F.max("requested_at").alias("listed_at"))
        outcome = status.select("run_id", "status_code").join(listed)
        outcome.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(self.outcomes_folder)
        usable = self._read(self.outcomes_folder, "status_code int, listed_at timestamp, run_id long").where(F.col("status_code").isin(200, 201))
        newest = usable.orderBy(F.desc("listed_at"), F.desc("run_id")).first()
        if newest is not None and newest["run_id"] == run_id:
            publish_snapshot(ing.flatten_articles(responses).select(*FEED_FIELDS), store, version=f"run-{run_id}")
        return status


def run_ingest(
    spark: SparkSession,
    run_id: int,
    listing_transport,
    article_transport,
    record_dir: str | None = None,
    store: str | None = None,
    country: str = "us",
    max_pages: int = 1,
    page_size: int = ing.PAGE_SIZE,
    concurrency: int = 4,
    quota: int = ing.DAILY_QUOTA,
) -> DataFrame:
    """One live ingest run: list publishers, fetch article pages, record, report, publish.

    Every response is appended to the record once; each later step reads the
    record, never the network, so rerunning a recorded run repeats no request
    (``resend_open_requests`` does). Page one is fetched for every batch of twenty ids; with ``max_pages``
    above one, the further pages that page one's total asks for follow. Requests beyond
    the day's ``quota`` are not sent; without room for the listing nothing starts. A run whose
    status is 200 or 201 replaces the feed snapshot (staged, then switched),
    unless a newer such run is recorded; a 500 run leaves it as it was. Returns the run's status row.
    """
    record = IngestRecord(spark, record_dir or output_path(spark, "api_responses"))

    def fetch_missing(requests: DataFrame) -> None:
        # Only requests with no recorded response go out, so a run stopped
        # part-way resumes where it stopped and never repeats a request.
        done = record.of_run(run_id).where(F.col("endpoint") == "everything").select("batch_id", "page")
        missing = requests.join(done, ["batch_id", "page"], "left_anti").orderBy("page", "batch_id")
        todo = materialize(missing.limit(record.requests_left(quota)))
        if todo.count():
            record.append(fetch_pages(todo, article_transport, concurrency), "everything")

    if record.of_run(run_id).where(F.col("endpoint") == "sources").limit(1).count() == 0:
        if not record.requests_left(quota):
            raise RuntimeError(f"the quota of {quota} requests a day is used up")
        record.append(fetch_listing(spark, run_id, listing_transport, country), "sources")
    batches = materialize(ing.source_batches(ing.source_listing(record.of_run(run_id))))
    fetch_missing(batches.select("run_id", "batch_id", "sources", F.lit(1).alias("page")))
    if max_pages > 1:
        more = ing.further_pages(record.of_run(run_id), page_size, max_pages).join(batches, ["run_id", "batch_id"])
        fetch_missing(more.select("run_id", "batch_id", "sources", "page"))
    return record.settle(run_id, store or output_path(spark, "feed_snapshot"))


def resend_open_requests(
    spark: SparkSession,
    article_transport,
    record_dir: str | None = None,
    store: str | None = None,
    concurrency: int = 4,
    quota: int = ing.DAILY_QUOTA,
) -> DataFrame:
    """Sends today's failed and missing requests again, as far as the quota allows.

    Follows ``retry_plan`` over the runs of today. The runs concerned get a new outcome, and the
    newest usable one is published. Returns the requests sent, as planned.
    """
    record = IngestRecord(spark, record_dir or output_path(spark, "api_responses"))
    today = record.responses().where(F.col("request_date") == datetime.now(timezone.utc).date()).drop("request_date")
    plan = materialize(ing.retry_plan(today, quota).where("allowed"))
    run_ids = [r["run_id"] for r in plan.select("run_id").distinct().orderBy("run_id").collect()]
    if run_ids:
        earlier = today.where(F.col("endpoint") == "everything").groupBy("run_id", "batch_id", "page").agg(F.count(F.lit(1)).alias("rounds"))
        record.append(fetch_pages(plan, article_transport, concurrency), "everything", materialize(earlier))
    for run_id in run_ids:
        record.settle(run_id, store or output_path(spark, "feed_snapshot"))
    return plan


def publisher_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed publisher and outcome, failed article requests of the batches holding it.

    A publisher sits in batch floor(pos / 20) of each run whose listing named
    it; every article request of that batch that did not get status 200
    counts against it, by status (or ``transport_error``), with the number of
    runs affected. Failures are first counted per (run, batch, outcome), so
    the join on (run, batch) pairs each listed id with a few rows at most.
    """
    responses = read_responses(spark, data_dir)
    listing = ing.source_listing(responses).where(F.col("source_id").isNotNull()).select(
        "run_id", F.floor(F.col("pos") / ing.BATCH_SIZE).cast("int").alias("batch_id"), "source_id"
    )
    failed = responses.where(
        (F.col("endpoint") == "everything") & ~F.col("status").eqNullSafe(200)
    ).select(
        "run_id",
        "batch_id",
        F.coalesce(F.col("status").cast("string"), F.lit("transport_error")).alias("outcome"),
    )
    per_batch = failed.groupBy("run_id", "batch_id", "outcome").agg(F.count(F.lit(1)).alias("n"))
    return (
        listing.join(per_batch, ["run_id", "batch_id"])
        .groupBy("source_id", "outcome")
        .agg(F.sum("n").cast("bigint").alias("requests"), F.count_distinct("run_id").alias("runs"))
    )
