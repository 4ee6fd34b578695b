"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before it kept; results are stored
between stages, so a stopped run loses one stage at most. A row of ``documents`` is told
apart by its id and text: rows equal in both count as copies of one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm import language_id, packing, quality, simhash
from newslens.session import fresh_path
from newslens.sources.tables import read_dataset

KEY, ROW = "_document_key", "_document"


def _with_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those that read like none of the corpus's languages.

    Where no document has a language label, there is nothing to compare with and all with letters stay.
    """
    return language_id.accepted(docs, language_id.fit(docs))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality limits or lie far from their language and source."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(ROW)
    judged = quality.judge(docs.select("doc_id", "text", "lang", "source", whole), keep=[ROW])
    return judged.where("kept").select(f"{ROW}.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    keyed = _with_key(docs)
    groups = simhash.near_duplicates(keyed, shingle_words=3, max_distance=2, keep=[KEY])
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", KEY)
    first = groups.groupBy("component").agg(F.min(order).alias("first")).select(F.col(f"first.{KEY}").alias(KEY))
    return keyed.join(first, KEY, "left_semi").dropDuplicates([KEY]).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences of at most 4096 tokens; ``ids`` holds each piece's tokens."""
    return packing.pack_documents(docs, keep_ids=True)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder and returns the packed pieces."""
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        out = fresh_path(spark, "corpus_pipeline")
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
