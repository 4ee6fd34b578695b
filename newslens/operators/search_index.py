"""A stored index of headlines, searched by words with BM25 scores.

Four ordinary Parquet tables. An update appends what is new or changed under a version of
its own and notes which older entries that replaces; only its last write, a row
in ``updates``, makes the version count, so an update that was stopped leaves no trace.

A search reads the postings of its words only: they are partitioned by a hash of the word.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.functions.text import non_empty_tokens
from newslens.session import broadcast_if_small, materialize

WORD_PARTS = 64
#: How fast repeats stop counting, and how much long headlines are held back.
REPEATS, LENGTH = 1.2, 0.75

SCHEMAS = {
    "documents": "origin STRING, url STRING, headline STRING, words BIGINT, version STRING",
    "postings": "word STRING, origin STRING, url STRING, times BIGINT, words BIGINT, version STRING, part INT",
    "replaced": "origin STRING, url STRING, version STRING, replaced_by STRING",
    "updates": "version STRING, documents BIGINT, words BIGINT",
}


def _part(word: str) -> F.Column:
    return F.pmod(F.hash(word), F.lit(WORD_PARTS))


class HeadlineIndex:
    def __init__(self, spark: SparkSession, store: str) -> None:
        self.spark, self.store = spark, store.rstrip("/")

    def _table(self, name: str) -> DataFrame:
        try:
            return self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.store}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], SCHEMAS[name])  # nothing stored yet

    def _valid(self, rows: DataFrame) -> DataFrame:
        """Without rows of unfinished updates and of documents that a later update replaced."""
        updates = [r["version"] for r in self._table("updates").select("version").collect()]  # one per update
        replaced = self._table("replaced").where(F.col("replaced_by").isin(updates)).drop("replaced_by")
        return rows.where(F.col("version").isin(updates)).join(replaced, ["origin", "url", "version"], "left_anti")

    def update(self, documents: DataFrame) -> int:
        """Makes the index hold exactly ``documents`` (origin, url, headline) and returns how many entries changed."""
        version = uuid.uuid4().hex
        new, old = documents.alias("new"), self._valid(self._table("documents")).alias("old")
        same_place = (F.col("new.origin") == F.col("old.origin")) & (F.col("new.url") == F.col("old.url"))
        unchanged = F.col("new.url").isNotNull() & F.col("old.url").isNotNull() & F.col("new.headline").eqNullSafe(F.col("old.headline"))
        tokens = F.coalesce(non_empty_tokens(F.col("new.headline")), F.array())
        changed = materialize(new.join(old, same_place, "full_outer").where(~unchanged).select(
            F.struct("new.origin", "new.url", "new.headline", tokens.alias("tokens")).alias("new"), F.struct("old.*").alias("old")
        ))
        added, gone = changed.where("new.url is not null").select("new.*"), changed.where("old.url is not null").select("old.*")
        count = changed.count()
        if not count:
            return 0
        sized = added.withColumns({"words": F.size("tokens").cast("bigint"), "version": F.lit(version)})
        sized.drop("tokens").write.mode("append").parquet(f"{self.store}/documents")
        postings = sized.select("origin", "url", "words", "version", F.explode("tokens").alias("word"))
        counted = postings.groupBy("word", "origin", "url", "words", "version").agg(F.count(F.lit(1)).alias("times"))
        placed = counted.withColumn("part", _part("word"))
        placed.repartition("part", F.pmod(F.hash("url"), F.lit(8))).write.mode("append").partitionBy("part").parquet(f"{self.store}/postings")
        gone.select("origin", "url", "version", F.lit(version).alias("replaced_by")).write.mode("append").parquet(f"{self.store}/replaced")
        difference = sized.select(F.lit(1).alias("one"), "words").unionByName(gone.select(F.lit(-1).alias("one"), (-F.col("words")).alias("words")))
        totals = difference.agg(F.sum("one").alias("documents"), F.sum("words").alias("words"))
        totals.select(F.lit(version).alias("version"), "documents", "words").coalesce(1).write.mode("append").parquet(f"{self.store}/updates")
        return count

    def search(self, searches: list[str], n: int = 10) -> DataFrame:
        """(search, rank, origin, url, headline, score): the ``n`` best documents that hold a word of each search."""
        asked = self.spark.createDataFrame([(s,) for s in searches], "search string")
        words = materialize(asked.select("search", F.explode(F.array_distinct(non_empty_tokens("search"))).alias("word"), ).withColumn("part", _part("word")))
        totals = self._table("updates").agg(F.sum("documents").alias("n"), F.sum("words").alias("words")).first()
        if not totals["words"]:
            return self.spark.createDataFrame([], "search string, rank int, origin string, url string, headline string, score double")
        wanted = words.select("part", "word").distinct().collect()  # the words of the searches
        postings = self._table("postings").where(F.col("part").isin([r["part"] for r in wanted]) & F.col("word").isin([r["word"] for r in wanted]))
        found = materialize(self._valid(postings))
        holding = found.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
        rarity = F.log(1 + (totals["n"] - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
        mean_words = totals["words"] / totals["n"]
        length = REPEATS * (1 - LENGTH + LENGTH * F.col("words") / mean_words)
        score = rarity * (REPEATS + 1) * F.col("times") / (F.col("times") + length)
        scored = (
            found.join(F.broadcast(holding), "word")
            .join(F.broadcast(words.select("search", "word")), "word")
            .groupBy("search", "origin", "url", "version")
            .agg(F.round(F.sum(score), 6).alias("score"))
        )
        best = Window.partitionBy("search").orderBy(F.desc("score"), "url", "origin")
        top = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
        headlines = self._table("documents").select("origin", "url", "version", "headline")
        joined = headlines.join(broadcast_if_small(materialize(top)), ["origin", "url", "version"])
        return joined.select("search", "rank", "origin", "url", "headline", "score")
