"""URL filter: allow and block rules first, a model of URL wording for the rest.

Rules name a host with its subdomains and the start of a path; the longest one
that fits decides. The URLs they decide are also the labelled examples from which
gradient-boosted trees learn how allowed and blocked URLs are spelled; the trees
decide URLs that no rule fits.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.session import materialize
from newslens.sources.tables import read_dataset

#: Host and path start, with the verdict.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

LEXICAL = ("url_length", "host_length", "depth", "digit_share", "entropy", "parameters", "hyphens", "host_parts")
#: Parts of a URL described by how often they are blocked.
NAMED_PARTS = ("suffix", "section")


def url_parts(urls: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``; both are empty for a null url or one without ``://``."""
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    return urls.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": F.regexp_extract(rest, r"(?s)^[^/?#]*(/[^?#]*)", 1),
        }
    )


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, else null."""

    def fits(rule: str) -> Column:
        host, _, path = rule.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")

    longest_first = sorted(rules, key=len, reverse=True)
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest_first])


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the numbers in LEXICAL, ``suffix`` (last part of the host) and ``section`` (first folder of the path)."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    count = lambda column, char: F.length(column) - F.length(F.replace(column, F.lit(char), F.lit("")))
    shares = F.transform(
        F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length
    )
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return urls.withColumns(
        {
            "url_length": F.length(url),
            "host_length": F.length("host"),
            "depth": count(F.col("path"), "/"),
            "digit_share": F.length(F.regexp_replace(url, "[^0-9]+", "")) / length,
            "entropy": entropy,
            "parameters": F.when(url.contains("?"), count(url, "&") + 1).otherwise(0),
            "hyphens": count(url, "-"),
            "host_parts": count(F.col("host"), ".") + 1,
            "suffix": F.substring_index("host", ".", -1),
            "section": F.regexp_extract("path", "^/([^/]*)/", 1),
        }
    )


def judge_urls(urls: DataFrame, rules: dict[str, str] = RULES, examples: int = 20_000) -> DataFrame:
    """``urls`` (page_id, url) with host, path, rule, verdict and p_block.

    The trees learn from about ``examples`` URLs that a rule decides, chosen by
    hash. One half of them tells how often each suffix and section is blocked, pulled
    towards the share of all where there are few; the trees learn from the other half,
    so a suffix or section seen once can't give its own verdict away. If that half is
    empty or all alike, URLs without a rule are allowed (p_block 0). Repeated rows are
    judged alike.
    """
    parted = url_parts(urls.select(F.col("page_id").cast("long"), F.col("url").cast("string")))
    blocked = reduce(lambda c, r: c.when(F.col("rule") == r, float(rules[r] == "block")), rules, F.when(F.lit(False), 0.0))
    described = lexical_features(parted.withColumn("rule", fitting_rule(rules)).withColumn("blocked", blocked))
    labelled = described.where("blocked is not null")
    n = labelled.count()
    share = F.pmod(F.xxhash64("page_id", "url"), F.lit(1_000_000)) * (n / 1_000_000)
    half = F.pmod(F.xxhash64("url", F.lit("half")), F.lit(2)).alias("half")
    sample = materialize(labelled.where(share < examples).select(half, "blocked", *NAMED_PARTS, *LEXICAL))
    lessons = sample.where("half = 0")
    usual = lessons.agg(F.avg("blocked").alias("mean")).first()["mean"]
    if usual is None or usual in (0.0, 1.0):
        scored = described.withColumn("p_block", F.lit(0.0))
    else:

        def with_shares(rows: DataFrame) -> DataFrame:
            for part in NAMED_PARTS:
                blocked_share = (F.sum("blocked") + 10 * usual) / (F.count(F.lit(1)) + 10)
                shares = sample.where("half = 1").groupBy(part).agg(blocked_share.alias(f"{part}_blocked"))
                # At most half of ``examples`` rows, however many URLs there are.
                rows = rows.join(F.broadcast(shares), part, "left").fillna(usual, [f"{part}_blocked"])
            return rows

        assembler = VectorAssembler(inputCols=[*LEXICAL, *(f"{part}_blocked" for part in NAMED_PARTS)], outputCol="features")
        trees = GBTClassifier(labelCol="blocked", maxIter=15, maxDepth=4, seed=7)
        model = trees.fit(assembler.transform(with_shares(lessons)))
        scored = model.transform(assembler.transform(with_shares(described))).withColumn(
            "p_block", vector_to_array("probability")[1]
        )
    block = F.coalesce(F.col("blocked") == 1, F.col("p_block") > 0.5)
    return scored.select(
        "page_id", "url", "host", "path", "rule", F.when(block, "block").otherwise("allow").alias("verdict"), "p_block"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge_urls(read_dataset(spark, data_dir, "pages")).drop("url")
