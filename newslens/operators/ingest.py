"""Ingest-run operators over recorded API responses.

An ingest run lists the publishers, cuts the listed ids into batches of twenty,
requests article pages per batch and stores the flattened articles as the feed
snapshot. Every run's raw responses are recorded once; the listing, batches,
run outcome and snapshot are all derived from those records, so rerunning an
analysis never repeats a request.

Bodies are parsed with explicit schemas (``from_json``), and every per-run or
per-batch collection is bounded by the batch size or the listing length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.dates import utc_date
from newslens.sources.schemas import ARTICLES_BODY, FEED_FIELDS, SOURCES_BODY

BATCH_SIZE = 20
PAGE_SIZE = 100
MAX_PAGES = 5
DAILY_QUOTA = 100


def _is_ok(status: Column) -> Column:
    return status.eqNullSafe(200)


def listing_bodies(responses: DataFrame, *keep: str) -> DataFrame:
    """Successful listings: (run_id, requested_at, sources array) and the columns ``keep``."""
    parsed = responses.where(
        (F.col("endpoint") == "sources") & _is_ok(F.col("status"))
    ).select("run_id", "requested_at", *keep, F.from_json("body", SOURCES_BODY).alias("b"))
    return parsed.where(F.col("b.sources").isNotNull()).select(
        "run_id", "requested_at", *keep, F.col("b.sources").alias("sources")
    )


def source_listing(responses: DataFrame) -> DataFrame:
    """(run_id, pos, source_id) for every element of every successful listing."""
    return listing_bodies(responses).select(
        "run_id", F.posexplode("sources").alias("pos", "s")
    ).select("run_id", F.col("pos").cast("int").alias("pos"), F.col("s.id").alias("source_id"))


def source_batches(listing: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """(run_id, batch_id, sources): ids at positions size*b .. size*b+size-1, comma-joined."""
    keyed = listing.select(
        "run_id",
        F.floor(F.col("pos") / size).cast("int").alias("batch_id"),
        F.struct("pos", "source_id").alias("e"),
    )
    return keyed.groupBy("run_id", "batch_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list("e")), lambda e: e["source_id"]), ",", ""
        ).alias("sources")
    )


def batch_responses(responses: DataFrame) -> DataFrame:
    """Per (run_id, batch_id) of article responses: failures and the first failing page."""
    ev = responses.where(F.col("endpoint") == "everything")
    failing = ~_is_ok(F.col("status"))
    return ev.groupBy("run_id", "batch_id").agg(
        F.count_if(failing).alias("bad"),
        F.min(F.when(failing, F.struct("page", "status"))).alias("first_fail"),
    )


def batch_outcomes(responses: DataFrame, batches: DataFrame) -> DataFrame:
    """Batches of successful listings with ``failed`` and the first failing page/status."""
    outcomes = batches.join(batch_responses(responses), ["run_id", "batch_id"], "left")
    return outcomes.select(
        "run_id",
        "batch_id",
        "sources",
        (F.col("bad").isNull() | (F.col("bad") > 0)).alias("failed"),
        F.col("first_fail.page").alias("first_failed_page"),
        F.col("first_fail.status").alias("status"),
    )


def failed_batches(responses: DataFrame) -> DataFrame:
    batches = source_batches(source_listing(responses))
    return batch_outcomes(responses, batches).where("failed").drop("failed")


def ingest_status(responses: DataFrame) -> DataFrame:
    """One row per run: 200 all batches ok, 201 some failed, 500 listing or all failed."""
    runs = responses.select("run_id").distinct()
    listed = listing_bodies(responses).select("run_id").distinct().withColumn("listed", F.lit(True))
    batches = source_batches(source_listing(responses))
    per_run = batch_outcomes(responses, batches).groupBy("run_id").agg(
        F.count_if(~F.col("failed")).alias("ok_batches"),
        F.count_if(F.col("failed")).alias("failed_batches"),
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("failed"), F.struct("batch_id", "sources")))),
            lambda e: e["sources"],
        ).alias("failed_list"),
    )
    joined = runs.join(listed, "run_id", "left").join(per_run, "run_id", "left")
    ok = F.coalesce(F.col("ok_batches"), F.lit(0)).cast("bigint")
    failed = F.coalesce(F.col("failed_batches"), F.lit(0)).cast("bigint")
    code = (
        F.when(F.col("listed").isNull() | (ok == 0), F.lit(500))
        .when(failed > 0, F.lit(201))
        .otherwise(F.lit(200))
    )
    return joined.select(
        "run_id",
        code.alias("status_code"),
        ok.alias("ok_batches"),
        failed.alias("failed_batches"),
        F.when(code == 201, F.col("failed_list"))
        .otherwise(F.array().cast("array<string>"))
        .alias("failed_sources"),
    )


def article_bodies(responses: DataFrame) -> DataFrame:
    """Status-200 article responses parsed: response_id, run_id, batch_id, page, body struct."""
    return responses.where(
        (F.col("endpoint") == "everything") & _is_ok(F.col("status"))
    ).select(
        "response_id", "run_id", "batch_id", "page", F.from_json("body", ARTICLES_BODY).alias("b")
    )


def flatten_articles(responses: DataFrame) -> DataFrame:
    """One feed-shaped row per article of every successful article response."""
    exploded = article_bodies(responses).select(
        "response_id", "run_id", F.posexplode("b.articles").alias("position", "a")
    )
    return exploded.select(
        "response_id",
        "run_id",
        F.col("position").cast("int").alias("position"),
        F.col("a.source.id").alias("source_id"),
        F.col("a.source.name").alias("source_name"),
        *[F.col(f"a.{name}").alias(name) for name in FEED_FIELDS[2:]],
    )


def latest_usable_run(responses: DataFrame, status: DataFrame | None = None) -> int | None:
    """Run id of the newest listing among runs whose status is 200 or 201."""
    status = ingest_status(responses) if status is None else status
    usable = status.where(F.col("status_code").isin(200, 201)).select("run_id")
    listed_at = (
        responses.where(F.col("endpoint") == "sources")
        .groupBy("run_id")
        .agg(F.max("requested_at").alias("listed_at"))
    )
    row = (
        listed_at.join(usable, "run_id", "left_semi")
        .orderBy(F.desc("listed_at"), F.desc("run_id"))
        .select("run_id")
        .first()
    )
    return None if row is None else row[0]


def further_pages(
    responses: DataFrame, page_size: int = PAGE_SIZE, max_pages: int = MAX_PAGES
) -> DataFrame:
    """(run_id, batch_id, page) for pages 2..min(ceil(total/page_size), max_pages)."""
    first = article_bodies(responses).where(F.col("page") == 1).select(
        "run_id", "batch_id", F.col("b.totalResults").alias("total")
    ).where(F.col("total").isNotNull())
    last = F.least(F.ceil(F.col("total") / page_size), F.lit(max_pages)).cast("int")
    return first.where(last >= 2).select(
        "run_id", "batch_id", F.explode(F.sequence(F.lit(2), last)).alias("page")
    )


def settled_responses(responses: DataFrame) -> DataFrame:
    """One response per request: a successful one if there is any, otherwise the last."""
    request = ["run_id", "endpoint", "batch_id", "page"]
    best = Window.partitionBy(*request).orderBy(F.desc(_is_ok(F.col("status"))), F.desc("requested_at"), F.desc("response_id"))
    return responses.withColumn("place", F.row_number().over(best)).where("place = 1").drop("place")


def retry_plan(responses: DataFrame, quota: int = DAILY_QUOTA) -> DataFrame:
    """Article requests without a successful response, in the order to send them.

    Wanted are page one of every listed batch, the further pages its total asks for, and any page
    requested before. The open ones of a day's runs are numbered by page, run and batch;
    ``allowed`` are those that the day's quota has room for after all requests made that day.
    """
    request = ["run_id", "batch_id", "page"]
    batches = source_batches(source_listing(responses))
    made = (
        responses.where((F.col("endpoint") == "everything") & F.col("page").isNotNull())
        .groupBy(*request)
        .agg(F.max(_is_ok(F.col("status"))).alias("answered"))
    )
    wanted = batches.select("run_id", "batch_id", F.lit(1).alias("page")).union(further_pages(responses)).union(made.select(*request))
    still_open = (
        wanted.distinct()
        .join(batches, ["run_id", "batch_id"])
        .join(made, request, "left")
        .where(~F.coalesce("answered", F.lit(False)))
    )
    run_days = responses.groupBy("run_id").agg(utc_date(F.min("requested_at")).alias("plan_date"))
    sent = responses.groupBy(utc_date("requested_at").alias("plan_date")).agg(F.count(F.lit(1)).alias("sent"))
    in_order = Window.partitionBy("plan_date").orderBy("page", "run_id", "batch_id")
    return (
        still_open.join(run_days, "run_id")
        .join(sent, "plan_date", "left")
        .withColumn("position", F.row_number().over(in_order).cast("bigint"))
        .select(
            *request,
            "sources",
            F.when(F.col("answered").isNull(), "missing").otherwise("failed").alias("reason"),
            "plan_date",
            "position",
            (F.col("position") <= quota - F.coalesce("sent", F.lit(0))).alias("allowed"),
        )
    )


def pagination_gap(responses: DataFrame) -> DataFrame:
    """Per batch with article responses: reported total against articles received."""
    ev = responses.where(F.col("endpoint") == "everything").select(
        "run_id",
        "batch_id",
        "page",
        "status",
        F.when(_is_ok(F.col("status")), F.from_json("body", ARTICLES_BODY)).alias("b"),
    )
    ok = _is_ok(F.col("status"))
    agg = ev.groupBy("run_id", "batch_id").agg(
        F.max(F.when(ok & (F.col("page") == 1), F.col("b.totalResults"))).alias("total_results"),
        F.count_if(ok).alias("pages_ok"),
        F.sum(
            F.when(ok & F.col("b.articles").isNotNull(), F.size("b.articles")).otherwise(0)
        ).cast("bigint").alias("articles_received"),
    )
    return agg.select(
        "run_id",
        "batch_id",
        F.col("total_results").cast("bigint").alias("total_results"),
        "pages_ok",
        "articles_received",
        (F.col("total_results") - F.col("articles_received")).cast("bigint").alias("missing"),
    )


def failure_summary(responses: DataFrame) -> DataFrame:
    outcome = F.coalesce(F.col("status").cast("string"), F.lit("transport_error"))
    return responses.groupBy(
        utc_date("requested_at").alias("request_date"), "endpoint", outcome.alias("outcome")
    ).agg(F.count(F.lit(1)).alias("requests"))


def quota_usage(responses: DataFrame, quota: int = DAILY_QUOTA) -> DataFrame:
    daily = responses.groupBy(utc_date("requested_at").alias("request_date")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    return daily.withColumn("over_quota", F.col("requests") > quota)


def directory_changes(responses: DataFrame) -> DataFrame:
    """Ids added to or removed from the listing since the previous successful listing.

    The ordering window runs over one row per successful listing (one per run),
    a table that grows by one row a day; the id comparison is a pair of anti
    joins on (run, id).
    """
    runs = listing_bodies(responses).select("run_id", "requested_at")
    order = Window.orderBy("requested_at", "run_id")
    chain = runs.select("run_id", F.lag("run_id").over(order).alias("prev_run")).where(
        F.col("prev_run").isNotNull()
    )
    ids = source_listing(responses).where(F.col("source_id").isNotNull()).select(
        "run_id", "source_id"
    ).distinct()
    cur = chain.join(ids, "run_id")
    prev = chain.join(
        ids.withColumnRenamed("run_id", "prev_run"), "prev_run"
    )
    added = cur.join(
        ids.withColumnRenamed("run_id", "prev_run"), ["prev_run", "source_id"], "left_anti"
    ).select("run_id", "source_id", F.lit("added").alias("change"))
    removed = prev.join(ids, ["run_id", "source_id"], "left_anti").select(
        "run_id", "source_id", F.lit("removed").alias("change")
    )
    return added.unionByName(removed)
