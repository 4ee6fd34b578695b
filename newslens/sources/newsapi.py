"""Requests to the news API, made from Spark tasks.

A request table (one row per publisher batch and page) is answered by a
*transport*: a picklable callable ``(sources, page) -> (status, body, error)``.
``HttpTransport`` calls the live API; tests inject their own. Requests run in
``mapInPandas`` tasks, so concurrency is capped by the number of partitions
the request table is cut into. The API key is read from the environment on the
worker, so it never enters a query plan.

Fetching inside a lazy plan repeats requests on every action or task retry, so
callers write the responses once and derive everything else from
the recorded table. ``replay_responses`` answers a request table from such a
record instead of the network.
"""

from __future__ import annotations

import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVERYTHING_URL = "https://newsapi.org/v2/everything"
SOURCES_URL = "https://newsapi.org/v2/top-headlines/sources"

Transport = Callable[[str, int], tuple[int | None, str | None, str | None]]

FETCHED_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("sources", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _http_get(url: str, params: dict, api_key_env: str, timeout_s: float):
    request = urllib.request.Request(
        f"{url}?{urllib.parse.urlencode(params)}",
        headers={"X-Api-Key": os.environ.get(api_key_env, "")},
    )
    try:
        with urllib.request.urlopen(request, timeout=timeout_s) as resp:
            return resp.status, resp.read().decode("utf-8"), None
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace"), None
    except Exception as err:  # transport failure: no response at all
        return None, None, str(err) or type(err).__name__


class HttpListingTransport:
    """Publisher listing of one country over HTTPS; ``(country) -> (status, body, error)``."""

    def __init__(self, url: str = SOURCES_URL, api_key_env: str = "NEWS_API_KEY", timeout_s: float = 30.0):
        self.url = url
        self.api_key_env = api_key_env
        self.timeout_s = timeout_s

    def __call__(self, country: str) -> tuple[int | None, str | None, str | None]:
        return _http_get(self.url, {"country": country}, self.api_key_env, self.timeout_s)


class HttpTransport:
    """Article search over HTTPS with the key taken from an environment variable."""

    def __init__(
        self,
        url: str = EVERYTHING_URL,
        api_key_env: str = "NEWS_API_KEY",
        language: str = "en",
        page_size: int = 100,
        timeout_s: float = 30.0,
    ):
        self.url = url
        self.api_key_env = api_key_env
        self.language = language
        self.page_size = page_size
        self.timeout_s = timeout_s

    def __call__(self, sources: str, page: int) -> tuple[int | None, str | None, str | None]:
        params = {"sources": sources, "language": self.language, "pageSize": self.page_size, "page": page}
        return _http_get(self.url, params, self.api_key_env, self.timeout_s)


def fetch_pages(requests: DataFrame, transport: Transport, concurrency: int | None = None) -> DataFrame:
    """Answer each (run_id, batch_id, sources, page) row with one request.

    A failed request is recorded and the rest carry on; nothing is retried.
    """
    if concurrency is not None:
        requests = requests.repartition(concurrency)

    def fetch(batches: Iterator) -> Iterator:
        import pandas as pd

        for pdf in batches:
            statuses, bodies, errors, times = [], [], [], []
            for sources, page in zip(pdf["sources"], pdf["page"]):
                times.append(datetime.now(timezone.utc))
                status, body, error = transport(sources, int(page))
                statuses.append(status)
                bodies.append(body)
                errors.append(error)
            yield pd.DataFrame(
                {
                    "run_id": pdf["run_id"],
                    "batch_id": pdf["batch_id"],
                    "sources": pdf["sources"],
                    "page": pdf["page"],
                    "requested_at": pd.to_datetime(times, utc=True),
                    "status": pd.array(statuses, dtype="Int32"),
                    "body": bodies,
                    "error": errors,
                }
            )

    return requests.select("run_id", "batch_id", "sources", "page").mapInPandas(
        fetch, FETCHED_SCHEMA
    )


LISTING_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def fetch_listing(spark, run_id: int, transport, country: str = "us") -> DataFrame:
    """Request the publisher listing once, from a Spark task, for ingest run ``run_id``."""

    def fetch(batches: Iterator) -> Iterator:
        import pandas as pd

        for pdf in batches:
            for run in pdf["run_id"]:
                at = datetime.now(timezone.utc)
                status, body, error = transport(country)
                yield pd.DataFrame(
                    {
                        "run_id": [int(run)],
                        "requested_at": pd.to_datetime([at], utc=True),
                        "status": pd.array([status], dtype="Int32"),
                        "body": [body],
                        "error": [error],
                    }
                )

    return spark.createDataFrame([(run_id,)], "run_id long").mapInPandas(fetch, LISTING_SCHEMA)


def replay_responses(requests: DataFrame, recorded: DataFrame) -> DataFrame:
    """Answer requests from recorded article responses instead of the network.

    A request with no recorded response comes back as a transport error.
    """
    rec = recorded.where(F.col("endpoint") == "everything").select(
        "run_id", "batch_id", "page", "requested_at", "status", "body", "error"
    )
    answered = requests.join(rec, ["run_id", "batch_id", "page"], "left")
    missing = F.col("requested_at").isNull()
    return answered.select(
        F.col("run_id").cast("bigint"),
        F.col("batch_id").cast("int"),
        "sources",
        F.col("page").cast("int"),
        "requested_at",
        "status",
        "body",
        F.when(missing, F.lit("no recorded response")).otherwise(F.col("error")).alias("error"),
    )
