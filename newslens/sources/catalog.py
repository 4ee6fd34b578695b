"""Catalog registration: one table per input dataset, and the typed output table.

Registering is metadata only: each dataset becomes an external table over its
files, so queries by name (``spark.table`` or SQL) get the same pruning and
pushdown as path reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from newslens.session import output_path

DATABASE = "news_database"
AGENCY_TABLE = "combined_news_table"
AGENCY_TABLE_COLUMNS = "source_name STRING, publication_year INT, article_count BIGINT"

_FORMATS = {".parquet": "parquet", ".json": "json", ".jsonl": "json", ".csv": "csv"}

COLUMNS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("data_type", T.StringType()),
    ]
)


def table_name_for(file_name: str) -> str:
    """Catalog name of a dataset file: lower-cased, every '.' replaced by '_'."""
    return file_name.lower().replace(".", "_")


def ensure_database(spark: SparkSession, database: str = DATABASE) -> None:
    location = output_path(spark, "warehouse", f"{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def _list_datasets(spark: SparkSession, folder: str) -> list[tuple[str, str, str]]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        for suffix, fmt in _FORMATS.items():
            if name.endswith(suffix):
                found.append((name, status.getPath().toUri().toString(), fmt))
                break
    return sorted(found)


def register_inputs(
    spark: SparkSession,
    folder: str,
    database: str = DATABASE,
    names: tuple[str, ...] | None = None,
) -> DataFrame:
    """Register one external table per dataset under ``folder``; describe their columns.

    ``names`` optionally restricts discovery to datasets with those base names.
    Returns (table_name, column_name, position, data_type), one row per column
    in file order, as the tables' schemas report them.
    """
    ensure_database(spark, database)
    described = []
    for file_name, uri, fmt in _list_datasets(spark, folder):
        base = file_name.rsplit(".", 1)[0]
        if names is not None and base not in names:
            continue
        table = table_name_for(file_name)
        qualified = f"`{database}`.`{table}`"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"CREATE TABLE {qualified} USING {fmt} LOCATION '{uri}'")
        for pos, field in enumerate(spark.table(qualified).schema.fields, start=1):
            described.append((table, field.name, pos, field.dataType.simpleString()))
    return spark.createDataFrame(described, COLUMNS_SCHEMA)


def read_catalog_table(spark: SparkSession, table: str, database: str = DATABASE) -> DataFrame:
    return spark.table(f"`{database}`.`{table}`")


def declare_agency_table(
    spark: SparkSession, location: str | None = None, database: str = DATABASE
) -> str:
    """Declare the typed external Snappy Parquet table for agency counts; returns its name."""
    ensure_database(spark, database)
    location = location or output_path(spark, "tables", AGENCY_TABLE)
    qualified = f"`{database}`.`{AGENCY_TABLE}`"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} ({AGENCY_TABLE_COLUMNS}) "
        f"USING parquet OPTIONS (compression 'snappy') LOCATION '{location}'"
    )
    return qualified


def insert_into(df: DataFrame, qualified_table: str, overwrite: bool = True) -> None:
    """Insert by position through the catalog; overwrite unless append is asked for."""
    df.write.insertInto(qualified_table, overwrite=overwrite)
