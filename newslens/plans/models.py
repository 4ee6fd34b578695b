"""Model jobs: headline category classifier, feed tagging, topics and near-duplicates."""

from __future__ import annotations

import json

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.dates import parse_instant, utc_date
from newslens.functions.text import non_empty_tokens
from newslens.operators import models as m
from newslens.operators import stories
from newslens.operators.agencies import ARCHIVE_PUBLISHER
from newslens.operators.feed import headline_without_publisher, latest_articles, latest_headlines
from newslens.operators.related import related_articles
from newslens.operators.similarity import near_duplicate_groups
from newslens.plans.ingest import feed_snapshot_from_responses
from newslens.session import broadcast_if_small, materialize, output_path, store
from newslens.sinks.files import write_text_file
from newslens.sources.tables import WIRE, read_archive, read_dataset, read_feed


def is_test_link(link: F.Column) -> F.Column:
    """Held-out units: links whose last character is '0'."""
    return link.endswith("0")


def headline_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on links not ending in '0', predict the held-out ones.

    Saves the fitted pipeline and writes the held-out accuracy next to it.
    """
    units = materialize(m.labelled_headlines(read_archive(spark, data_dir)))
    train = units.where(~is_test_link(F.col("link")))
    test = units.where(is_test_link(F.col("link")))
    model = m.fit_category_model(train)
    model_dir = output_path(spark, "models", "headline_category")
    model.write().overwrite().save(model_dir)
    scored = m.predict_categories(model, test, "headline").select(
        "link", "category", "predicted_category"
    )
    scored = materialize(scored)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("category") == F.col("predicted_category")).alias("hits"),
    ).first()
    accuracy = (stats["hits"] / stats["n"]) if stats["n"] else None
    write_text_file(
        spark,
        output_path(spark, "models", "headline_category_metrics.json"),
        json.dumps({"test_rows": stats["n"], "accuracy": accuracy}),
    )
    return scored


def feed_category_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each feed article (latest version per url) with an archive-style category."""
    units = m.labelled_headlines(read_archive(spark, data_dir))
    model = m.fit_category_model(units)
    articles = latest_articles(read_feed(spark, data_dir)).where(F.col("title").isNotNull())
    scored = m.predict_categories(model, articles, "title")
    return scored.select(
        "url",
        "source_name",
        "title",
        "predicted_category",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def _headlines_with_topics(spark: SparkSession, data_dir: str, k: int, *columns: str) -> DataFrame:
    """``columns``, tokens and topic weights of archive rows and feed articles that have a headline word.

    Headlines are dealt over all tasks before they are cut into words, as a table may come in few pieces.
    Those without a word are dropped once words are stored; before that, each headline would be cut twice.
    """
    archive = read_archive(spark, data_dir).select(
        F.lit("archive").alias("origin"),
        F.col("link").alias("article"),
        F.lit(ARCHIVE_PUBLISHER).alias("source_name"),
        F.col("headline").alias("title"),
    )
    feed = latest_articles(read_feed(spark, data_dir)).select(
        F.lit("feed").alias("origin"), F.col("url").alias("article"), "source_name", "title"
    )
    titled = archive.unionByName(feed).where(F.col("title").isNotNull())
    docs = m.with_tokens(titled.repartition(spark.sparkContext.defaultParallelism), "title").select(*columns, "tokens")
    return m.with_topics(docs, k=k).where(F.size("tokens") > 0)


def headline_topics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Fit an LDA topic model on archive and feed headlines; give each its topic mix."""
    weights = F.col("topic_weights")
    return _headlines_with_topics(spark, data_dir, k, "origin", "article", "title").select(
        "origin",
        "article",
        "title",
        F.array_position(weights, F.array_max(weights)).cast("int").alias("top_topic"),
        weights,
    )


def headline_topic_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The leading words of each topic that :func:`headline_topics` numbers."""
    return m.leading_topic_words(_headlines_with_topics(spark, data_dir, k), k)


def near_duplicate_headlines(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Groups of archive links whose headline token sets are near copies (chains joined)."""
    archive = read_archive(spark, data_dir).where(F.col("link").isNotNull())
    per_link = archive.groupBy("link").agg(F.flatten(F.collect_set(non_empty_tokens("headline"))).alias("tokens"))
    return near_duplicate_groups(per_link, threshold)


def story_articles(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """The latest version of every article of a story that several publishers carry, with its ``story_id``.

    Articles whose headlines are near copies, without the publisher's name at the
    end, form one story, chains included.
    """
    rows = read_feed(spark, data_dir).unionByName(read_dataset(spark, data_dir, WIRE))
    articles = store(latest_headlines(rows).withColumn("article", F.monotonically_increasing_id()))
    words = F.array_distinct(non_empty_tokens(headline_without_publisher()))
    tokens = articles.select(F.col("article").alias("link"), words.alias("tokens"))
    groups = store(near_duplicate_groups(tokens, threshold).withColumnsRenamed({"link": "article", "group_size": "articles"}))
    members = store(articles.join(broadcast_if_small(groups), "article").drop("article"))
    shared = (
        members.groupBy("group_id")
        .agg(F.count_distinct("source_name").alias("publishers"), F.min("url").alias("story_id"))
        .where(F.col("publishers") >= 2)
    )
    return members.join(shared, "group_id").drop("group_id")


def syndicated_stories(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Feed articles of stories that several publishers carry; reports can count each ``story_id`` once."""
    return story_articles(spark, data_dir, threshold).select("url", "source_name", "story_id", "articles", "publishers")


def story_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much others follow each publisher on shared stories; followers that lead themselves count for more."""
    carried = story_articles(spark, data_dir).select("story_id", "source_name", parse_instant("publishedAt").alias("published_at"))
    return stories.story_leaders(store(carried.where("source_name is not null and published_at is not null")))


def daily_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fetch day the ten stories that most publishers newly carried, with their first article."""
    articles = story_articles(spark, data_dir).drop("articles", "publishers")
    return stories.daily_briefing(store(articles.withColumn("day", utc_date("first_fetched_at"))))


def headline_topic_mix_by_source(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Average topic weights of each publisher's headlines (archive under its publisher)."""
    mixed = _headlines_with_topics(spark, data_dir, k, "source_name").select(
        "source_name", F.posexplode("topic_weights").alias("topic", "weight")
    )
    return mixed.groupBy("source_name", (F.col("topic") + 1).alias("topic")).agg(
        F.count(F.lit(1)).alias("articles"), F.avg("weight").alias("mean_weight")
    )


def related_archive_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Background reading: the five archive articles most like each article of the newest snapshot."""
    new = feed_snapshot_from_responses(spark, data_dir).select("url", non_empty_tokens("title").alias("tokens"))
    archive = read_archive(spark, data_dir).select("link", non_empty_tokens("headline").alias("tokens"))
    return related_articles(new, archive)
