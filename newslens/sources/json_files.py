"""JSON readers for the archive (JSON Lines) and for stored feed snapshots.

Both read raw text first, so every line or object can be checked before it
is parsed with an explicit schema: an all-string schema keeps text exactly as
written (white space, Unicode, empty strings) and JSON nulls as nulls.

Feed snapshots may be stored as compact objects written back to back with no
separator. Spark's JSON reader returns only the first object of such a file
without any error, so the text is instead cut at the record prefix
``{"source_id":`` (which cannot occur inside a JSON string, where the quotes
would be escaped) and each piece is parsed on its own. A piece that is not
exactly one object stops the read with an error rather than losing records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.sources.schemas import ARCHIVE_SCHEMA, FEED_FIELDS, FEED_JSON_SCHEMA

FEED_RECORD_PREFIX = '{"source_id":'


def _is_json_object(text: F.Column) -> F.Column:
    """True when ``text`` is exactly one JSON object, with nothing after it.

    JSON functions stop at the end of the first value and ignore what follows,
    so the text is also parsed as the only element of an array, and as the
    first of two: both lengths only come out right if the object ends where
    the text does.
    """
    exact = (
        F.json_object_keys(text).isNotNull()
        & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
        & (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2)
    )
    return F.coalesce(exact, F.lit(False))  # the lengths are null for broken arrays


def read_archive_json(
    spark: SparkSession, path: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Typed archive rows from JSON Lines; lines that are not JSON objects are quarantined.

    Quarantined lines are written, with their text, to ``quarantine_dir``.
    """
    lines = spark.read.text(path)
    checked = lines.withColumn("_ok", _is_json_object(F.col("value")))
    if quarantine_dir is not None:
        checked.where(~F.col("_ok")).select(F.col("value").alias("line")).write.mode(
            "overwrite"
        ).json(quarantine_dir)
    parsed = checked.where("_ok").select(F.from_json("value", ARCHIVE_SCHEMA).alias("r"))
    return parsed.select(*[F.col(f"r.{f.name}").alias(f.name) for f in ARCHIVE_SCHEMA.fields])


def read_feed_json(spark: SparkSession, path: str, framing: str = "concatenated") -> DataFrame:
    """Feed rows from a stored snapshot, with lower-case column names.

    ``framing`` is ``"concatenated"`` for back-to-back objects (``{..}{..}``)
    or ``"lines"`` for JSON Lines. Keys are matched in camel case, exactly.
    """
    if framing == "lines":
        texts = spark.read.text(path).where(F.col("value") != "").select(F.col("value").alias("t"))
    elif framing == "concatenated":
        pieces = spark.read.option("lineSep", FEED_RECORD_PREFIX).text(path)
        # Each file starts with the prefix, so its first piece is empty.
        texts = pieces.where(F.col("value") != "").select(
            F.concat(F.lit(FEED_RECORD_PREFIX), F.col("value")).alias("t")
        )
    else:
        raise ValueError(f"unknown framing {framing!r}")
    checked = texts.select(
        F.when(_is_json_object(F.col("t")), F.col("t"))
        .otherwise(F.raise_error(F.concat(F.lit("not exactly one JSON object: "), F.substring("t", 1, 200))))
        .alias("t")
    )
    parsed = checked.select(F.from_json("t", FEED_JSON_SCHEMA).alias("r"))
    return parsed.select(*[F.col(f"r.{name}").alias(name.lower()) for name in FEED_FIELDS])
