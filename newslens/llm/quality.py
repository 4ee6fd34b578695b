"""Quality rules for documents: fixed limits, then robust multivariate outliers.

Each document is described by counts over its whole text. Those that break a
fixed limit fail. The others are compared with the bulk of their own language and
source: a minimum-covariance-determinant estimate of the transformed counts
says what is usual there, and documents far from it are rejected. Where a source
has too few documents for an estimate, that of its language serves, then that of all documents.

Everything is built from SQL functions; per document the work grows with the
length of its text only (times its logarithm for sorting).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.session import broadcast_if_small, fresh_path, materialize
from newslens.sources.tables import read_dataset

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3

FEATURES = ("length", "word_length", "symbols", "repeats")
#: Median of the squared distance of four independent standard normal values.
USUAL_DISTANCE = 3.357
#: Spread that each feature has at least, so that uniform groups don't reject small differences.
#: Ordinary prose has next to no symbols, so a share of a few hundredths is far from it already.
LEAST_SPREAD = {"length": 0.1, "word_length": 0.1, "symbols": 0.03, "repeats": 0.1}
BULK_SHARE = 0.75


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_window_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """How many words stand in windows of ``size`` words that a text holds twice or more."""

    def starts_of(windows: Column) -> Column:
        same = lambda w, i, step: F.coalesce(F.get(windows, i + step)["hash"] == w["hash"], F.lit(False))
        repeated = F.filter(windows, lambda w, i: same(w, i, 1) | same(w, i, -1))
        return F.sort_array(F.transform(repeated, lambda w: w["start"]))

    def windows_of(ws: Column) -> Column:
        heads = F.slice(ws, 1, F.greatest(F.size(ws) - (size - 1), F.lit(0)))
        return F.sort_array(
            F.transform(
                heads,
                lambda w, i: F.struct(
                    F.xxhash64(w, *[F.get(ws, i + k) for k in range(1, size)]).alias("hash"), i.alias("start")
                ),
            )
        )

    def covered(starts: Column) -> Column:
        new_words = F.transform(starts, lambda s, i: F.least(F.lit(size), F.coalesce(F.get(starts, i + 1) - s, F.lit(size))))
        return F.aggregate(new_words, F.lit(0).cast("long"), lambda total, n: total + n)

    return let(let(let(words, windows_of), starts_of), covered)


def text_statistics(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) and ``keep``.

    Words are separated by ASCII white space. A null text has none. A duplicate
    line holds a word and equals an earlier line of its text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    without_blanks = F.regexp_replace(text, f"[{BLANKS}]+", "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
    counts = F.struct(
        F.length(without_blanks).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        let(
            F.array_remove(F.split(text, f"[{BLANKS}]+"), ""),
            lambda ws: F.struct(F.size(ws).cast("long").alias("n_words"), repeated_window_words(ws).alias("repeats")),
        ).alias("words"),
    )
    return docs.select(F.col("doc_id").cast("long"), F.col("lang"), F.col("source"), counts.alias("c"), *keep).select(
        "doc_id", "lang", "source", "c.words.n_words", "c.word_chars", "c.n_symbols", "c.n_dup_lines",
        F.col("c.words.repeats").alias("n_repeat_words"), *keep,
    )


def features(stats: DataFrame) -> DataFrame:
    """Adds the transformed statistics, each roughly symmetric around its usual value."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return stats.withColumns(
        {
            "length": F.log1p("n_words"),
            "word_length": F.log(chars / words),
            "symbols": F.sqrt(F.col("n_symbols") / chars),
            "repeats": F.sqrt(F.col("n_repeat_words") / words),
        }
    )


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance of each row from its group's estimate, null without one."""
    joined = rows.join(broadcast_if_small(estimates), "group", "left")
    steps = []
    for i, x in enumerate(FEATURES):
        # Forward substitution: remove what the earlier coordinates explain, then scale.
        explained = sum((F.col(f"l_{i}_{k}") * F.col(f"z_{k}") for k in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"z_{i}", (F.col(x) - F.col(f"mean_{i}") - explained) / F.col(f"l_{i}_{i}"))
        steps.append(F.col(f"z_{i}") * F.col(f"z_{i}"))
    return joined.select(*rows.columns, sum(steps, F.lit(0.0)).alias("distance"))


def _factored(moments: DataFrame) -> DataFrame:
    """Means and the Cholesky factor of covariances, from ``mean_i`` and ``cov_i_k`` (k <= i)."""
    out = moments
    for i, x in enumerate(FEATURES):
        least = LEAST_SPREAD[x] ** 2
        for k in range(i + 1):
            rest = F.coalesce(f"cov_{i}_{k}", F.lit(0.0)) - sum((F.col(f"l_{i}_{j}") * F.col(f"l_{k}_{j}") for j in range(k)), F.lit(0.0))
            out = out.withColumn(f"l_{i}_{k}", F.sqrt(F.greatest(rest + least, F.lit(least))) if i == k else rest / F.col(f"l_{k}_{k}"))
    keep = [f"mean_{i}" for i in range(len(FEATURES))] + [f"l_{i}_{k}" for i in range(len(FEATURES)) for k in range(i + 1)]
    return materialize(out.select("group", *keep))


def usual_documents(rows: DataFrame, rounds: int = 3) -> DataFrame:
    """Per group, location and scatter of its most concentrated three quarters.

    Starts from medians and quartile ranges; each round re-estimates mean and
    covariance from the documents closest to the last estimate, which never
    raises the determinant of the covariance.
    """
    start = [F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, x in enumerate(FEATURES)]
    quartiles = rows.groupBy("group").agg(*start)
    none = {(i, k): F.lit(0.0) for i in range(len(FEATURES)) for k in range(i)}
    spread = {(i, i): F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, 2) for i in range(len(FEATURES))}
    estimates = _factored(
        quartiles.select(
            "group",
            *[F.col(f"q_{i}")[1].alias(f"mean_{i}") for i in range(len(FEATURES))],
            *[c.alias(f"cov_{i}_{k}") for (i, k), c in (none | spread).items()],
        )
    )
    for _ in range(rounds):
        measured = _distance(rows, estimates)
        limits = materialize(
            measured.groupBy("group").agg(F.percentile_approx("distance", BULK_SHARE, 1000).alias("limit"))
        )
        bulk = measured.join(broadcast_if_small(limits), "group").where("distance <= limit")
        estimates = _factored(
            bulk.groupBy("group").agg(
                *[F.avg(x).alias(f"mean_{i}") for i, x in enumerate(FEATURES)],
                *[F.covar_samp(x, FEATURES[k]).alias(f"cov_{i}_{k}") for i, x in enumerate(FEATURES) for k in range(i + 1)],
            )
        )
    return estimates


def comparison_groups(rows: DataFrame, least_documents: int) -> DataFrame:
    """(own, group, enters) for each language and source of ``rows``, named by ``own``.

    ``group`` is what its documents are compared with: themselves, their language or all
    documents, the first that has ``least_documents`` judged ones. ``enters`` are the
    groups whose estimates they are part of; groups that nothing is compared with are left out.
    """
    sizes = materialize(rows.groupBy("own", "language").agg(F.count_if(~F.col("base_failed")).alias("n")))
    languages = materialize(sizes.groupBy("language").agg(F.sum("n").alias("n_language"), F.min("n").alias("n_least")))
    rare_language = F.col("n_language") < least_documents
    all_needed = bool(languages.where(rare_language).head(1))
    enough = F.col("n") >= least_documents
    entered = F.array(
        F.when(enough, F.col("own")),
        F.when(~rare_language & (F.col("n_least") < least_documents), F.col("language")),
        F.when(F.lit(all_needed), F.lit("all")),
    )
    group = F.when(enough, F.col("own")).when(~rare_language, F.col("language")).otherwise("all")
    placed = sizes.join(broadcast_if_small(languages), "language")
    return materialize(placed.select("own", group.alias("group"), F.array_compact(entered).alias("enters")))


def judge(
    docs: DataFrame, cutoff: float = 38.0, least_documents: int = 50, keep: Sequence[str] = ()
) -> DataFrame:
    """The statistics of every row of ``docs`` with base_failed, distance, kept and the columns ``keep``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    windows. The others are kept unless their squared distance from the usual
    documents of their language and source, scaled so that half of those lie
    within the median of a normal distribution, exceeds ``cutoff``. With fewer than
    ``least_documents`` judged documents of a language and source, those of the
    language are the measure, then all; only if these are too few as well is nothing
    rejected by distance (distance null). Null languages and sources are values of their own.
    """
    stored = fresh_path(docs.sparkSession, "text_statistics")
    text_statistics(docs, keep).write.parquet(stored)  # by column, as most steps read a few numbers only
    stats = docs.sparkSession.read.parquet(stored)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    named = features(stats.withColumn("base_failed", failed)).withColumns(
        {
            "own": F.concat(F.lit("source "), F.to_json(F.struct("lang", "source"))),
            "language": F.concat(F.lit("language "), F.to_json(F.struct("lang"))),
        }
    )
    rows = named.join(broadcast_if_small(comparison_groups(named, least_documents)), "own")
    judged = rows.where(~F.col("base_failed")).select(F.explode("enters").alias("group"), *FEATURES)
    estimates = usual_documents(judged)
    scale = (
        _distance(judged, estimates)
        .groupBy("group")
        .agg(F.percentile_approx("distance", 0.5, 1000).alias("middle"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_documents)
        .select("group", F.greatest(F.col("middle") / USUAL_DISTANCE, F.lit(1.0)).alias("scale"))
    )
    measured = _distance(rows, estimates).join(broadcast_if_small(materialize(scale)), "group", "left")
    distance = F.col("distance") / F.col("scale")
    kept = ~F.col("base_failed") & F.coalesce(distance <= cutoff, F.lit(True))
    return measured.select(*stats.columns, "base_failed", distance.alias("distance"), kept.alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge(read_dataset(spark, data_dir, "documents")).drop("lang", "source")
