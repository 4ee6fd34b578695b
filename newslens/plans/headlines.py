"""Jobs over headline words: token rows, frequencies, rankings and phrases.

Inputs are the archive (all under the archive's publisher) and the current
feed snapshot. Token work runs per input split in parallel; only the final
counts shuffle, after map-side pre-aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.dates import month_as_written, year_as_written
from newslens.functions.text import ENGLISH_STOP_WORDS, STRIPPED_CHARACTERS
from newslens.operators import words as w
from newslens.operators.agencies import ARCHIVE_PUBLISHER
from newslens.operators.feed import current_snapshot, latest_articles
from newslens.session import dataset_key, output_path
from newslens.sinks.files import read_csv, write_csv, write_csv_with_manifest, write_single_file
from newslens.sources.csv_manifest import read_csv_manifest
from newslens.sources.tables import SENTIMENT_WORDS, read_archive, read_dataset, read_feed


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


# Java's \s as an RE2 class: space, tab, line feed, vertical tab, form feed, carriage return.
_WS_CLASS = r"[ \t\n\x0B\f\r]"
_STOP_LIST = "[" + ", ".join(_sql_text(word) for word in ENGLISH_STOP_WORDS) + "]"


def headline_tokens_cte(titles: str) -> str:
    """DuckDB steps from (source_name, title, k) rows of ``titles`` to cleaned tokens.

    Gives ``tokens(source_name, k, pos, tok)``: every piece after stripping,
    lower-casing and splitting, stop words removed, empty pieces kept.
    """
    strip = _sql_text(STRIPPED_CHARACTERS)
    return f"""
WITH titled AS ({titles}),
cleaned AS (
  SELECT translate(source_name, {strip}, '') AS source_name, k,
         lower(translate(title, {strip}, '')) AS t
  FROM titled),
trimmed AS (SELECT *, regexp_replace(t, '{_WS_CLASS}+$', '') AS r FROM cleaned),
pieces AS (
  SELECT source_name, k,
         CASE WHEN t IS NULL THEN CAST([] AS VARCHAR[])
              WHEN t = '' THEN ['']
              WHEN r = '' THEN CAST([] AS VARCHAR[])
              ELSE regexp_split_to_array(r, '{_WS_CLASS}') END AS toks
  FROM trimmed),
tokens AS (
  SELECT source_name, k, pos, tok FROM (
    SELECT source_name, k, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM pieces)
  WHERE NOT list_contains({_STOP_LIST}, tok))
"""


# Archive headlines under the archive's publisher plus the current feed snapshot.
_TITLES = """
SELECT source_name, title, NULL AS k FROM feed_articles
WHERE fetched_at = (SELECT max(fetched_at) FROM feed_articles)
UNION ALL
SELECT 'HuffPost', headline, NULL FROM news_archive"""

HEADLINE_TOKENS_SQL = headline_tokens_cte(_TITLES) + """
SELECT source_name, tok AS cleaned_title_tokens FROM tokens
"""

WORD_FREQUENCY_SQL = headline_tokens_cte(_TITLES) + """
SELECT tok AS word, COUNT(*) AS word_count FROM tokens WHERE tok <> '' GROUP BY tok
"""

WORD_FREQUENCY_BY_SOURCE_SQL = headline_tokens_cte(_TITLES) + """
SELECT source_name, tok AS word, COUNT(*) AS word_count FROM tokens WHERE tok <> '' GROUP BY ALL
"""

TOP_WORDS_SQL = headline_tokens_cte(_TITLES) + """
, counts AS (SELECT tok AS word, COUNT(*) AS word_count FROM tokens WHERE tok <> '' GROUP BY tok)
SELECT CAST(row_number() OVER (ORDER BY word_count DESC, word) AS INTEGER) AS rank, word, word_count
FROM counts ORDER BY word_count DESC, word LIMIT 20
"""

TOP_WORDS_PER_SOURCE_SQL = headline_tokens_cte(_TITLES) + """
, counts AS (SELECT source_name, tok AS word, COUNT(*) AS word_count FROM tokens
             WHERE tok <> '' GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY word_count DESC, word) AS rank
           FROM counts)
SELECT source_name, CAST(rank AS INTEGER) AS rank, word, word_count FROM ranked WHERE rank <= 10
"""

# Archive headlines with the row's year (as written) in ``k``.
_YEAR_TITLES = r"""
SELECT NULL AS source_name, headline AS title,
       CAST(year(try_strptime(nullif(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})(T| |$)', 1), ''), '%Y-%m-%d')) AS INTEGER) AS k
FROM news_archive"""

WORD_FREQUENCY_BY_YEAR_SQL = headline_tokens_cte(_YEAR_TITLES) + """
SELECT k AS publication_year, tok AS word, COUNT(*) AS word_count FROM tokens
WHERE tok <> '' AND k IS NOT NULL GROUP BY ALL
"""

# Archive headlines with the row's category as written in ``k``.
_CATEGORY_TITLES = """
SELECT NULL AS source_name, headline AS title, category AS k FROM news_archive"""

TOP_WORDS_PER_CATEGORY_SQL = headline_tokens_cte(_CATEGORY_TITLES) + """
, counts AS (SELECT k AS category, tok AS word, COUNT(*) AS word_count FROM tokens
             WHERE tok <> '' GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY word_count DESC, word) AS rank
           FROM counts)
SELECT category, CAST(rank AS INTEGER) AS rank, word, word_count FROM ranked WHERE rank <= 10
"""

TFIDF_KEYWORDS_PER_CATEGORY_SQL = headline_tokens_cte(_CATEGORY_TITLES) + """
, tf AS (SELECT k AS category, tok AS word, COUNT(*) AS tf FROM tokens
         WHERE tok <> '' AND k IS NOT NULL GROUP BY ALL),
df AS (SELECT word, COUNT(*) AS df FROM tf GROUP BY word),
c AS (SELECT COUNT(DISTINCT category) AS c FROM news_archive WHERE category IS NOT NULL),
scored AS (SELECT tf.category, tf.word, tf.tf * ln(c.c / df.df) AS score
           FROM tf JOIN df USING (word) CROSS JOIN c),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY score DESC, word) AS rank
           FROM scored WHERE score > 0)
SELECT category, CAST(rank AS INTEGER) AS rank, word, score FROM ranked WHERE rank <= 10
"""

# Per title (numbered in ``k``) its ordered non-empty tokens, paired with the next one.
_NUMBERED_TITLES = """
SELECT source_name, title, row_number() OVER () AS k FROM (""" + _TITLES + """)"""

HEADLINE_BIGRAMS_SQL = headline_tokens_cte(_NUMBERED_TITLES) + """
, kept AS (SELECT k, pos, tok FROM tokens WHERE tok <> ''),
ordered AS (SELECT k, tok, lead(tok) OVER (PARTITION BY k ORDER BY pos) AS next_tok FROM kept)
SELECT tok AS first_word, next_tok AS second_word, COUNT(*) AS pair_count
FROM ordered WHERE next_tok IS NOT NULL GROUP BY ALL
"""

TOKEN_SCHEMA = "source_name STRING, cleaned_title_tokens STRING"


def titled(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = read_archive(spark, data_dir)
    snapshot = current_snapshot(read_feed(spark, data_dir))
    return w.titled_rows(archive, snapshot, ARCHIVE_PUBLISHER)


def token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return w.headline_token_rows(titled(spark, data_dir))


def tokens_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the token rows of an input are stored."""
    return output_path(spark, "headline_tokens_csv", dataset_key(data_dir))


def headline_tokens(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """Cleaned headline tokens with their publisher, one row per occurrence.

    Writes the rows as CSV (parallel files; one sorted file only on request) to a
    folder of this input and returns what is stored there.
    """
    folder = tokens_folder(spark, data_dir)
    write_csv(token_rows(spark, data_dir), folder)
    tokens = read_csv(spark, folder, TOKEN_SCHEMA)
    if single_file:
        write_single_file(
            tokens,
            output_path(spark, "headline_tokens_single"),
            ["source_name", "cleaned_title_tokens"],
            fmt="csv",
        )
    return tokens


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return w.word_counts(token_rows(spark, data_dir))


def word_frequency_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return w.word_counts(token_rows(spark, data_dir), by=("source_name",))


def top_words(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return w.top_n_words(word_frequency(spark, data_dir), n)


def top_words_per_source(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return w.top_n_words_per(word_frequency_by_source(spark, data_dir), "source_name", n)


def word_frequency_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = read_archive(spark, data_dir).select(
        year_as_written("date").alias("publication_year"), "headline"
    ).where(F.col("publication_year").isNotNull())
    rows = w.archive_word_rows(archive, "publication_year")
    return rows.groupBy("publication_year", "word").agg(F.count(F.lit(1)).alias("word_count"))


def archive_category_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = w.archive_word_rows(read_archive(spark, data_dir), "category")
    return rows.groupBy("category", "word").agg(F.count(F.lit(1)).alias("word_count"))


def top_words_per_category(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return w.top_n_words_per(archive_category_word_counts(spark, data_dir), "category", n)


def tfidf_keywords_per_category(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top tf-idf words per category; C counts every non-null category, even one without words."""
    counts = archive_category_word_counts(spark, data_dir).where(F.col("category").isNotNull())
    categories = (
        read_archive(spark, data_dir).where(F.col("category").isNotNull()).select("category").distinct().count()
    )
    return w.tfidf_keywords(counts, n, categories)


FEED_WORDS_BY_MONTH_SQL = headline_tokens_cte(r"""
SELECT NULL AS source_name, title, try_strptime(
         nullif(regexp_extract(publishedAt, '^(\d{4}-\d{2}-\d{2})(T| |$)', 1), ''), '%Y-%m-%d') AS k
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC,
        title DESC NULLS LAST, content DESC NULLS LAST, description DESC NULLS LAST, author DESC NULLS LAST,
        source_name DESC NULLS LAST, source_id DESC NULLS LAST, publishedAt DESC NULLS LAST) AS version
      FROM feed_articles WHERE url IS NOT NULL)
WHERE version = 1""") + """
SELECT CAST(year(k) AS INTEGER) AS publication_year, CAST(month(k) AS INTEGER) AS publication_month,
       tok AS word, COUNT(*) AS word_count
FROM tokens WHERE tok <> '' AND k IS NOT NULL GROUP BY ALL
"""


def feed_words_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline words per publication month over the whole feed history.

    Each article counts once, with its newest title, however often it was fetched.
    """
    articles = latest_articles(read_feed(spark, data_dir)).select(
        year_as_written("publishedAt").alias("publication_year"),
        month_as_written("publishedAt").alias("publication_month"),
        F.col("title").alias("headline"),
    )
    months = ("publication_year", "publication_month")
    dated = articles.where(F.col("publication_year").isNotNull())
    return w.word_counts(w.archive_word_rows(dated, *months), by=months, token_col="word")


HEADLINE_SENTIMENT_BY_CATEGORY_SQL = headline_tokens_cte(r"""
SELECT NULL AS source_name, headline AS title, {'category': category, 'year': CAST(year(try_strptime(
         nullif(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})(T| |$)', 1), ''), '%Y-%m-%d')) AS INTEGER)} AS k
FROM news_archive""") + f"""
, listed AS (
  SELECT regexp_replace(lower(translate(word, {_sql_text(STRIPPED_CHARACTERS)}, '')),
                        '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g') AS tok,
         bool_or(polarity = 'positive') AS positive, bool_or(polarity = 'negative') AS negative
  FROM sentiment_words GROUP BY 1)
SELECT k.category AS category, k.year AS publication_year, COUNT(*) AS words,
       count_if(coalesce(positive, false)) / COUNT(*) AS positive_share,
       count_if(coalesce(negative, false)) / COUNT(*) AS negative_share
FROM tokens LEFT JOIN listed USING (tok)
WHERE tok <> '' AND k.year IS NOT NULL GROUP BY ALL
"""


def headline_sentiment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of positive and negative words in the headlines of each category and year."""
    archive = read_archive(spark, data_dir).select(
        "category", year_as_written("date").alias("publication_year"), "headline"
    )
    groups = ("category", "publication_year")
    dated = archive.where(F.col("publication_year").isNotNull())
    counts = w.word_counts(w.archive_word_rows(dated, *groups), by=groups, token_col="word")
    return w.sentiment_shares(counts, read_dataset(spark, data_dir, SENTIMENT_WORDS), groups)


def headline_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return w.bigram_counts(titled(spark, data_dir))


def word_pair_cooccurrence(spark: SparkSession, data_dir: str, min_count: int = 20) -> DataFrame:
    return w.cooccurring_pairs(read_archive(spark, data_dir), min_count)


def token_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write headline tokens as CSV with a chart manifest, then read them back through it."""
    folder = output_path(spark, "chart_tokens_csv", dataset_key(data_dir))
    manifest = write_csv_with_manifest(token_rows(spark, data_dir), folder)
    return read_csv_manifest(spark, manifest, schema=TOKEN_SCHEMA)


def _non_empty_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_rows(spark, data_dir).where(F.col("cleaned_title_tokens") != "")


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words making up 0.5% of all tokens or more, with counts from one bounded sketch."""
    return w.frequent_words(_non_empty_token_rows(spark, data_dir), "cleaned_title_tokens")


def approx_distinct_words_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate (1% relative standard deviation) of each publisher's vocabulary."""
    return _non_empty_token_rows(spark, data_dir).groupBy("source_name").agg(
        F.approx_count_distinct("cleaned_title_tokens", rsd=0.01).alias("distinct_words")
    )


WORD_PAIR_COOCCURRENCE_SQL = headline_tokens_cte(_NUMBERED_TITLES.replace(_TITLES, """
SELECT NULL AS source_name, headline AS title, NULL AS k FROM news_archive""")) + """
, sets AS (SELECT k, list_sort(list_distinct(list(tok))) AS s FROM tokens WHERE tok <> '' GROUP BY k),
firsts AS (SELECT s, unnest(s) AS a FROM sets)
SELECT word_a, word_b, COUNT(*) AS headlines FROM (
  SELECT a AS word_a, unnest(list_filter(s, lambda x: x > a)) AS word_b FROM firsts)
GROUP BY ALL HAVING COUNT(*) >= 20
"""
