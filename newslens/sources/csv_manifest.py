"""Read CSV data through a chart manifest.

A manifest is a small JSON document naming the file URIs and how to parse them
(delimiter, text qualifier, header flag as the string "true"/"false"). The
manifest itself is read on the driver; the listed files are read by Spark.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from newslens.sinks.files import CSV_READ_OPTIONS, read_text_file


def parse_manifest(text: str) -> tuple[list[str], dict[str, str]]:
    doc = json.loads(text)
    uris = [uri for loc in doc.get("fileLocations", []) for uri in loc.get("URIs", [])]
    settings = doc.get("globalUploadSettings", {})
    fmt = str(settings.get("format", "CSV")).upper()
    if fmt != "CSV":
        raise ValueError(f"manifest format {fmt!r} is not CSV")
    options = dict(CSV_READ_OPTIONS)
    options["sep"] = settings.get("delimiter", ",")
    options["quote"] = settings.get("textqualifier", '"')
    options["escape"] = options["quote"]
    options["header"] = "true" if str(settings.get("containsHeader", "false")).lower() == "true" else "false"
    return uris, options


def read_csv_manifest(spark: SparkSession, manifest_path: str, schema: str | None = None) -> DataFrame:
    """Read every file the manifest lists with the manifest's settings."""
    uris, options = parse_manifest(read_text_file(spark, manifest_path))
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    if not uris:
        return spark.createDataFrame([], schema) if schema else spark.createDataFrame([], "value STRING")
    return reader.csv(uris)
