"""The feed snapshot store: staged writes with an atomic switch.

Each successful ingest writes its articles to a new version folder; only after
that write has committed does a small pointer file switch readers to it. A
failed or partial write therefore never replaces the live snapshot, and a run
that fails leaves the store untouched. Older versions stay in place for audit
and are never deleted by this module.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from newslens.sinks.files import read_text_file, write_json, write_text_file
from newslens.sources.schemas import FEED_FIELDS, FEED_JSON_SCHEMA

POINTER = "_CURRENT"


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def publish_snapshot(articles: DataFrame, store: str, version: str) -> str:
    """Stage ``articles`` as JSON Lines (nine camel-case keys, nulls written), then switch.

    Returns the version folder now being served.
    """
    spark = articles.sparkSession
    folder = f"{store.rstrip('/')}/version={version}-{uuid.uuid4().hex[:8]}"
    write_json(articles.select(*FEED_FIELDS), folder)
    pointer_tmp = f"{store.rstrip('/')}/_pointer-{uuid.uuid4().hex}"
    write_text_file(spark, pointer_tmp, folder)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(pointer_tmp)
    dst = jvm.org.apache.hadoop.fs.Path(f"{store.rstrip('/')}/{POINTER}")
    # Rename over the pointer: readers see either the old or the new version.
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src.toUri(), conf)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    gateway = spark.sparkContext._gateway
    opts = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = overwrite
    fc.rename(src, dst, opts)
    return folder


def current_snapshot_folder(spark: SparkSession, store: str) -> str | None:
    pointer = f"{store.rstrip('/')}/{POINTER}"
    if not _fs_exists(spark, pointer):
        return None
    return read_text_file(spark, pointer).strip() or None


def read_snapshot(spark: SparkSession, store: str) -> DataFrame:
    """The live snapshot with camel-case keys matched exactly; empty if none was published."""
    folder = current_snapshot_folder(spark, store)
    if folder is None:
        return spark.createDataFrame([], FEED_JSON_SCHEMA)
    return spark.read.schema(FEED_JSON_SCHEMA).json(folder)
