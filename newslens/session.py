"""Where jobs keep their outputs and lineage cuts.

Every job writes below one shared folder. It is taken from the session:
``spark.newslens.outputRoot`` when set, otherwise the folder named by
``spark.checkpoint.dir`` (which must be shared storage on a cluster). Only a
``local[...]`` session without either setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_ROOT_CONF = "spark.newslens.outputRoot"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from the session settings if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = _conf(spark, CHECKPOINT_CONF)
    if base is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster"
            )
        base = tempfile.mkdtemp(prefix="newslens-checkpoints-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for every sink, catalog location and streaming checkpoint."""
    root = _conf(spark, OUTPUT_ROOT_CONF)
    if root is None:
        base = _conf(spark, CHECKPOINT_CONF) or ensure_checkpoint_dir(spark)
        root = base.rstrip("/") + "/newslens"
        spark.conf.set(OUTPUT_ROOT_CONF, root)
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A folder no earlier run has used, for staging and per-run scratch data."""
    return output_path(spark, *parts, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Reliably checkpoint a (small) result so later actions do not recompute it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, for many rows: kept by column and compressed, and read by column."""
    path = fresh_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dataset_key(data_dir: str) -> str:
    """A short stable name for an input folder, to keep per-input stores apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is
    returned as is and the join shuffles both sides instead.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
