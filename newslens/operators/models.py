"""Headline models with Spark ML: category classifier and topic model.

Features are the cleaned headline tokens (the same cleaning as the word
reports) hashed into a fixed-width vector, so the feature space does not grow
with the vocabulary and needs no driver-side dictionary. Training and scoring
run as distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.text import is_blank, non_empty_tokens, normalize_label
from newslens.operators.topics import fit_topics, topic_weights
from newslens.session import materialize, store

NUM_FEATURES = 1 << 16
TOPIC_FEATURES = 1 << 14


def labelled_headlines(archive: DataFrame) -> DataFrame:
    """(link, headline, category): one unit per non-null link with a label.

    The label is the trimmed, upper-cased category; a link with several
    labels keeps the smallest (and its headline).
    """
    rows = archive.where(
        F.col("link").isNotNull() & ~is_blank("headline") & F.col("category").isNotNull()
    ).select("link", normalize_label("category").alias("label"), "headline")
    best = rows.groupBy("link").agg(F.min(F.struct("label", "headline")).alias("u"))
    return best.select("link", F.col("u.headline").alias("headline"), F.col("u.label").alias("category"))


def with_tokens(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn("tokens", non_empty_tokens(text_col))


def fit_category_model(train: DataFrame, smoothing: float = 0.5) -> PipelineModel:
    """Fit on (headline, category) rows; the model maps ``tokens`` to ``predicted_category``.

    Labels are indexed once from the training rows; the fitted model holds
    hashing, IDF weighting, multinomial naive Bayes and the index-to-label
    mapping, so scoring needs no label column and only predicts seen labels.
    """
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(train)
    featurize = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
            IDF(inputCol="tf", outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        ]
    )
    fitted = featurize.fit(indexer.transform(with_tokens(train, "headline")))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=indexer.labels)
    return PipelineModel(stages=[*fitted.stages, to_label])


def predict_categories(model: PipelineModel, rows: DataFrame, text_col: str) -> DataFrame:
    """Adds ``predicted_category``, always one of the labels seen in training."""
    return model.transform(with_tokens(rows, text_col))


def with_topics(docs: DataFrame, k: int = 10, max_iter: int = 10, seed: int = 7) -> DataFrame:
    """Fits an LDA topic model on the ``tokens`` of ``docs`` and adds each row's ``topic_weights``.

    Every token is hashed, so each row with a token has word numbers, and every row
    enters every pass of the fit. The passes read only these numbers, dealt evenly
    over the tasks; the text work is done once.
    """
    hashed = HashingTF(inputCol="tokens", outputCol="counts", numFeatures=TOPIC_FEATURES).transform(docs)
    counts = F.unwrap_udt("counts")
    repeated = F.zip_with(counts["indices"], counts["values"], lambda word, n: F.array_repeat(word, n.cast("int")))
    rows = store(hashed.withColumn("word_numbers", F.flatten(repeated)).drop("counts"))
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    model = fit_topics(store(rows.select("word_numbers").repartition(tasks)), "word_numbers", TOPIC_FEATURES, k, max_iter, seed)
    return rows.withColumn("topic_weights", topic_weights(model, F.col("word_numbers"))).drop("word_numbers")


def leading_topic_words(mixed: DataFrame, k: int, n: int = 10) -> DataFrame:
    """(topic, rank, word, weight, lift): the ``n`` words that say most about each topic.

    A word's weight in a topic is the sum of its headlines' shares of that topic, over
    all occurrences; lift compares its share of the topic with its share of all words.
    Words rank by weight times the logarithm of lift, so common words don't lead everywhere.
    """
    shares = [F.sum(F.col("topic_weights")[i]).alias(f"w{i}") for i in range(k)]
    words = materialize(mixed.select("topic_weights", F.explode("tokens").alias("word")).groupBy("word").agg(*shares))
    totals = words.agg(*[F.sum(f"w{i}").alias(f"w{i}") for i in range(k)]).first()
    if totals[0] is None:
        totals = [1.0] * k
    everywhere = sum((F.col(f"w{i}") for i in range(k)), F.lit(0.0)) / sum(totals)
    entries = [
        F.struct(
            F.lit(i + 1).alias("topic"),
            F.col(f"w{i}").alias("weight"),
            (F.col(f"w{i}") / totals[i] / everywhere).alias("lift"),
        )
        for i in range(k)
    ]
    per_topic = words.select("word", F.explode(F.array(*entries)).alias("e")).select("word", "e.*")
    order = Window.partitionBy("topic").orderBy(F.desc(F.col("weight") * F.log("lift")), "word")
    return (
        per_topic.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("topic", "rank", "word", "weight", "lift")
    )
