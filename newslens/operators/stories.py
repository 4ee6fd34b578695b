"""Who leads and who follows on stories that several publishers carry."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAMPING = 0.85


def leader_scores(publishers: int, follower: np.ndarray, leader: np.ndarray, stories: np.ndarray) -> np.ndarray:
    """The share of attention each publisher gets when followers pass theirs on to those they follow.

    Publisher ``follower[i]`` came after ``leader[i]`` on ``stories[i]`` stories. Those who follow nobody share
    theirs out evenly. The scores are positive and sum to 1.
    """
    followed = np.bincount(follower, stories, publishers)
    passed = stories / followed[follower]
    scores = np.full(publishers, 1 / max(publishers, 1))
    for _ in range(1000):
        free = scores[followed == 0].sum()
        new = (1 - DAMPING + DAMPING * free) / publishers + DAMPING * np.bincount(leader, scores[follower] * passed, publishers)
        moved = np.abs(new - scores).sum()
        scores = new
        if moved < 1e-15:
            break
    return scores / scores.sum()


def story_leaders(carried: DataFrame) -> DataFrame:
    """(source_name, score, stories, led) for every publisher of (story_id, source_name, published_at).

    Stories are compared publisher by publisher, so a story's articles are never paired with each
    other. The figures per pair of publishers, which grow with their number only, go through the driver.
    """
    spark = carried.sparkSession
    entries = carried.groupBy("story_id", "source_name").agg(F.min("published_at").alias("entered"))
    story = Window.partitionBy("story_id")
    placed = entries.withColumns({"first": F.min("entered").over(story), "last": F.max("entered").over(story)})
    leads = (F.col("entered") == F.col("first")) & (F.col("first") < F.col("last"))
    counts = placed.groupBy("source_name").agg(F.count(F.lit(1)).alias("stories"), F.count_if(leads).alias("led")).collect()
    later, earlier = entries.alias("a"), entries.alias("b")
    followed = later.join(earlier, (F.col("a.story_id") == F.col("b.story_id")) & (F.col("b.entered") < F.col("a.entered")))
    pairs = followed.groupBy(F.col("a.source_name").alias("a"), F.col("b.source_name").alias("b")).count().collect()

    number = {r["source_name"]: i for i, r in enumerate(counts)}
    edges = np.array([(number[r["a"]], number[r["b"]], r["count"]) for r in pairs], dtype=np.int64).reshape(-1, 3)
    scores = leader_scores(len(counts), edges[:, 0], edges[:, 1], edges[:, 2]) if counts else []
    rows = [(r["source_name"], float(s), r["stories"], r["led"]) for r, s in zip(counts, scores)]
    return spark.createDataFrame(rows, "source_name string, score double, stories long, led long")


def daily_briefing(articles: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stories of each day that most publishers newly carried.

    ``articles`` holds (story_id, url, title, source_name, first_fetched_at, day), the day being that of the first fetch.
    """
    per_day = articles.groupBy("story_id", "day").agg(
        F.count(F.lit(1)).alias("articles"), F.count_distinct("source_name").alias("publishers")
    )
    leads = articles.groupBy("story_id").agg(
        F.min("day").alias("first_day"), F.min(F.struct("first_fetched_at", "url", "title")).alias("lead")
    )
    best = Window.partitionBy("day").orderBy(F.desc("publishers"), F.desc("articles"), "story_id")
    ranked = per_day.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.join(leads, "story_id").select(
        "day", "rank", "story_id", "publishers", "articles", F.col("lead.url").alias("lead_url"), F.col("lead.title").alias("lead_title"),
        F.date_diff("day", "first_day").alias("days_running"),
    )
