"""File sinks: JSON, CSV, single sorted files and the chart manifest.

Sinks overwrite by default so a rerun leaves the same output; append is opt-in.
Every sink gets its own folder. Writes stay parallel (one file per task); a
single file is produced only on request, by collapsing at the sink itself.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

# CSV settings that round-trip any string: quotes escaped by doubling, a null
# marker distinct from the empty string, and no trimming of blanks.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _mode(append: bool) -> str:
    return "append" if append else "overwrite"


def write_json(df: DataFrame, path: str, append: bool = False, keep_nulls: bool = True) -> None:
    """JSON Lines, one object per row; null fields are written unless ``keep_nulls`` is off."""
    (
        df.write.mode(_mode(append))
        .option("ignoreNullFields", "false" if keep_nulls else "true")
        .json(path)
    )


def write_csv(df: DataFrame, path: str, append: bool = False) -> None:
    df.write.mode(_mode(append)).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows that ``write_csv`` left in a folder, nulls and empty strings as they were."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_single_file(df: DataFrame, path: str, order_by: list, fmt: str = "json") -> None:
    """One output file in the given order: collapse at the sink, then sort inside it."""
    single = df.repartition(1).sortWithinPartitions(*order_by)
    if fmt == "csv":
        write_csv(single, path)
    else:
        write_json(single, path)


def data_files(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """URIs of the data files a write left in ``path`` (no markers or hidden files)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uris = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isFile() and name.endswith(suffix) and not name.startswith(("_", ".")):
            uris.append(status.getPath().toUri().toString())
    return sorted(uris)


def csv_manifest(uris: list[str]) -> dict:
    """A chart manifest naming CSV files and how to read them."""
    return {
        "fileLocations": [{"URIs": list(uris)}],
        "globalUploadSettings": {
            "format": "CSV",
            "delimiter": ",",
            "textqualifier": '"',
            "containsHeader": "true",
        },
    }


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text document (such as a manifest) through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hadoop_path, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text document (such as a manifest) through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hadoop_path)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_csv_with_manifest(df: DataFrame, path: str, manifest_name: str = "_manifest.json") -> str:
    """Write ``df`` as CSV under ``path`` and a manifest listing its files next to them."""
    write_csv(df, path)
    spark = df.sparkSession
    manifest = csv_manifest(data_files(spark, path, ".csv"))
    manifest_path = f"{path.rstrip('/')}/{manifest_name}"
    # A leading underscore keeps the manifest out of folder-level reads of the CSV data.
    write_text_file(spark, manifest_path, json.dumps(manifest, indent=2))
    return manifest_path
