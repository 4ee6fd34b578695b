"""Explicit schemas for stored data and for the news API's JSON bodies.

JSON keys are matched case-sensitively, so the feed's camel-case keys
(``urlToImage``, ``publishedAt``) are spelled as the API sends them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField(name, _S)
        for name in ("category", "headline", "authors", "link", "short_description", "date")
    ]
)

FEED_FIELDS = (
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

FEED_JSON_SCHEMA = T.StructType([T.StructField(name, _S) for name in FEED_FIELDS])

SOURCE_ENTRY = T.StructType(
    [
        T.StructField(name, _S)
        for name in ("id", "name", "description", "url", "category", "language", "country")
    ]
)

# Body of a publisher listing response.
SOURCES_BODY = T.StructType(
    [T.StructField("status", _S), T.StructField("sources", T.ArrayType(SOURCE_ENTRY))]
)

ARTICLE = T.StructType(
    [
        T.StructField(
            "source", T.StructType([T.StructField("id", _S), T.StructField("name", _S)])
        ),
        *[T.StructField(name, _S) for name in FEED_FIELDS[2:]],
    ]
)

# Body of an article search response.
ARTICLES_BODY = T.StructType(
    [
        T.StructField("status", _S),
        T.StructField("totalResults", T.LongType()),
        T.StructField("articles", T.ArrayType(ARTICLE)),
    ]
)

# Recorded HTTP requests of ingest runs.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("endpoint", _S),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", _S),
        T.StructField("error", _S),
    ]
)
