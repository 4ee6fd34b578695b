"""Headline words: token rows, frequencies, rankings, phrases and keywords.

Token rows are produced by a projection and a ``Generate`` that stay parallel
per input split; every count is a hash aggregate with map-side combine, so a
very common word or a dominant publisher is pre-summed on each map task before
the shuffle. Top-n cuts use a ``row_number`` window with ``rank <= n``, which
Spark turns into a partial ``WindowGroupLimit`` ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.text import (
    clean_tokens,
    is_stop_word,
    non_empty_tokens,
    strip_characters,
    tokenize,
)
from newslens.session import broadcast_if_small


def titled_rows(archive: DataFrame, snapshot: DataFrame, publisher: str) -> DataFrame:
    """(source_name, title) over the archive (under ``publisher``) and a feed snapshot."""
    return snapshot.select("source_name", "title").unionByName(
        archive.select(F.lit(publisher).alias("source_name"), F.col("headline").alias("title"))
    )


def headline_token_rows(titled: DataFrame) -> DataFrame:
    """One row per cleaned, non-stop-word token: (source_name, cleaned_title_tokens).

    Both the title and the publisher name lose the stripped characters; empty
    tokens are kept. The stop-word test runs after the explode as a hashed
    ``IN`` set, which keeps it inside whole-stage codegen.
    """
    exploded = titled.select(
        strip_characters("source_name").alias("source_name"),
        F.explode(tokenize(strip_characters("title"))).alias("cleaned_title_tokens"),
    )
    return exploded.where(~is_stop_word("cleaned_title_tokens"))


def word_counts(tokens: DataFrame, by: tuple[str, ...] = (), token_col: str = "cleaned_title_tokens") -> DataFrame:
    """Occurrences of each non-empty token, overall or per ``by`` columns."""
    return (
        tokens.where(F.col(token_col) != "")
        .groupBy(*by, F.col(token_col).alias("word"))
        .agg(F.count(F.lit(1)).alias("word_count"))
    )


def top_n_words(freq: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most common words, ranked from 1 (ties by word)."""
    top = freq.orderBy(F.desc("word_count"), F.asc("word")).limit(n)
    w = Window.orderBy(F.desc("word_count"), F.asc("word"))
    return top.select(F.row_number().over(w).alias("rank"), "word", "word_count")


def top_n_words_per(freq: DataFrame, group: str, n: int = 10) -> DataFrame:
    """Per ``group`` value (null a group), the ``n`` most common words ranked from 1."""
    w = Window.partitionBy(group).orderBy(F.desc("word_count"), F.asc("word"))
    return (
        freq.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(group, "rank", "word", "word_count")
    )


def archive_word_rows(archive: DataFrame, *keep: str) -> DataFrame:
    """(``keep`` columns..., word) for every non-empty cleaned archive headline token."""
    exploded = archive.select(
        *keep, F.explode(tokenize(strip_characters("headline"))).alias("word")
    )
    return exploded.where((F.col("word") != "") & ~is_stop_word("word"))


def frequent_words(tokens: DataFrame, column: str, support: float = 0.005, error: float = 0.001) -> DataFrame:
    """(word, est_count) of every word whose count is at least ``support`` of all tokens.

    One frequent-items sketch per task, merged to a single one: memory is fixed by
    ``error``, which bounds how far an estimate may be off as a share of all tokens.
    No word below half the support is reported.
    """
    # The sketch keeps three quarters of a power of two of counters and is off by
    # at most 3.5 / that power; more than 2 / support words can't be reported.
    tracked = int(10 / error)
    top = tokens.agg(
        F.expr(f"approx_top_k(`{column}`, {int(2 / support)}, {tracked})").alias("top"), F.count(column).alias("n")
    )
    return (
        top.select("n", F.explode("top").alias("t"))
        .where(F.col("t.count") >= F.col("n") * (support - error / 2))
        .select(F.col("t.item").alias("word"), F.col("t.count").alias("est_count"))
    )


def sentiment_shares(counts: DataFrame, listed: DataFrame, groups: tuple[str, ...]) -> DataFrame:
    """Per group, its word total and the shares of positive and negative words.

    ``counts`` holds (``groups``, word, word_count), ``listed`` a (word, polarity)
    list. Listed words are cleaned like headline words; a word listed under both
    polarities counts as both. The list joins the counts, not the single words.
    """
    cleaned = F.regexp_replace(F.lower(strip_characters("word")), r"^\s+|\s+$", "")
    polarities = listed.groupBy(cleaned.alias("word")).agg(
        F.bool_or(F.col("polarity") == "positive").alias("positive"),
        F.bool_or(F.col("polarity") == "negative").alias("negative"),
    )
    total = F.sum("word_count")
    return (
        counts.join(broadcast_if_small(polarities), "word", "left")
        .groupBy(*groups)
        .agg(
            total.alias("words"),
            (F.sum(F.when(F.col("positive"), F.col("word_count")).otherwise(0)) / total).alias("positive_share"),
            (F.sum(F.when(F.col("negative"), F.col("word_count")).otherwise(0)) / total).alias("negative_share"),
        )
    )


def bigram_counts(titled: DataFrame) -> DataFrame:
    """Adjacent pairs of cleaned, non-empty tokens per title, counted over all titles."""
    tokens = titled.select(non_empty_tokens("title").alias("t"))
    pairs = tokens.select(
        F.explode(
            F.arrays_zip(
                F.slice(F.col("t"), 1, F.greatest(F.size("t") - 1, F.lit(0))).alias("first_word"),
                F.slice(F.col("t"), 2, F.greatest(F.size("t") - 1, F.lit(0))).alias("second_word"),
            )
        ).alias("p")
    )
    return pairs.groupBy(
        F.col("p.first_word").alias("first_word"), F.col("p.second_word").alias("second_word")
    ).agg(F.count(F.lit(1)).alias("pair_count"))


def tfidf_keywords(cat_words: DataFrame, n: int = 10, categories: int | None = None) -> DataFrame:
    """Per category the ``n`` words with the highest tf * ln(C / df), score > 0.

    ``cat_words`` holds (category, word, word_count) for non-null categories;
    ``categories`` is C, the number of categories (by default those in
    ``cat_words``; pass the full count when some categories have no words).
    """
    if categories is None:
        categories = cat_words.select("category").distinct().count()
    df_ = cat_words.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    scored = cat_words.join(df_, "word").select(
        "category",
        "word",
        (F.col("word_count") * F.log(F.lit(float(categories)) / F.col("df"))).alias("score"),
    ).where(F.col("score") > 0)
    w = Window.partitionBy("category").orderBy(F.desc("score"), F.asc("word"))
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("category", "rank", "word", "score")
    )


def cooccurring_pairs(archive: DataFrame, min_count: int = 20) -> DataFrame:
    """Unordered pairs of distinct tokens sharing a headline in >= ``min_count`` headlines.

    Exact, with Apriori pruning: a pair can only reach ``min_count`` headlines if
    each of its words does, so tokens below the threshold are dropped before any
    pair is formed. Headlines are first reduced to their distinct token sets,
    each with the number of headlines that have it (repeats and copies collapse
    into one weighted set, pre-summed on every map task). From there on a 128-bit
    hash stands for the set, so its words don't travel along with each of them.
    Pairs are generated per set from its surviving tokens only and summed with the
    set's weight.
    """
    sets = (
        archive.select(F.array_sort(F.array_distinct(non_empty_tokens("headline"))).alias("t"))
        .where(F.size("t") >= 2)
        .groupBy("t")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    set_id = F.struct(F.xxhash64("t").alias("low"), F.xxhash64(F.lit(1), "t").alias("high"))
    token_rows = sets.select(set_id.alias("set_id"), "weight", F.explode("t").alias("word"))
    frequent = (
        token_rows.groupBy("word")
        .agg(F.sum("weight").alias("n"))
        .where(F.col("n") >= min_count)
        .select("word")
    )
    kept = token_rows.join(frequent, "word", "left_semi")
    per_set = (
        kept.groupBy("set_id", "weight")
        .agg(F.array_sort(F.collect_list("word")).alias("k"))
        .where(F.size("k") >= 2)
    )
    pairs = per_set.select(
        "weight",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.size("k") - 1),
                    lambda i: F.transform(
                        F.slice(F.col("k"), i + 1, F.size("k")),
                        lambda b: F.struct(F.element_at(F.col("k"), i).alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("p"),
    )
    return (
        pairs.groupBy(F.col("p.a").alias("word_a"), F.col("p.b").alias("word_b"))
        .agg(F.sum("weight").cast("bigint").alias("headlines"))
        .where(F.col("headlines") >= min_count)
    )


__all__ = [
    "archive_word_rows",
    "bigram_counts",
    "clean_tokens",
    "cooccurring_pairs",
    "frequent_words",
    "headline_token_rows",
    "sentiment_shares",
    "tfidf_keywords",
    "titled_rows",
    "top_n_words",
    "top_n_words_per",
    "word_counts",
]
