"""Readers for the stored datasets of the news domain.

Each dataset is a Parquet file or folder named after it under a data folder:
``news_archive``, ``feed_articles``, ``api_responses`` and ``news_sources``; some jobs
also read ``wire_articles`` (further feed rows) and ``sentiment_words`` (a word list).
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ARCHIVE = "news_archive"
FEED = "feed_articles"
RESPONSES = "api_responses"
SOURCES = "news_sources"
WIRE = "wire_articles"
SENTIMENT_WORDS = "sentiment_words"

DATASETS = (ARCHIVE, FEED, RESPONSES, SOURCES)


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, ARCHIVE)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, FEED)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, RESPONSES)


def read_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, SOURCES)
