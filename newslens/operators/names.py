"""Author names in bylines, and names that are one slip apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.text import UNICODE_WHITESPACE


def byline_names(authors: Column) -> Column:
    """The distinct full names of a byline in lower case: at least two words each.

    Names are separated by commas or the word "and"; any white space counts as one blank.
    """
    blanks = "[" + "".join(f"\\x{{{ord(c):X}}}" for c in UNICODE_WHITESPACE) + "]+"
    one_line = F.regexp_replace(F.lower(authors), blanks, " ")
    pieces = F.flatten(F.transform(F.split(one_line, ","), lambda piece: F.split(piece, r"(?:^| )and(?= |$)")))
    return F.array_distinct(F.filter(F.transform(pieces, lambda p: F.trim(p)), lambda p: p.contains(" ")))


def _swapped(a: Column, b: Column) -> Column:
    """Whether two equally long texts differ by two neighbouring characters that changed places."""
    differing = F.filter(F.sequence(F.lit(1), F.length(a)), lambda i: F.substring(a, i, F.lit(1)) != F.substring(b, i, F.lit(1)))
    at, after = F.get(differing, F.lit(0)), F.get(differing, F.lit(1))
    return (
        (F.size(differing) == 2)
        & (after == at + 1)
        & (F.substring(a, at, F.lit(1)) == F.substring(b, after, F.lit(1)))
        & (F.substring(a, after, F.lit(1)) == F.substring(b, at, F.lit(1)))
    )


def one_slip_apart(names: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of different names where adding, removing, replacing or swapping one character makes one the other.

    Such names have a text in common that is the name itself or the name without one character, so only
    names that share one are compared.
    """
    shorter = F.transform(
        F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name")))
    )
    keys = names.select("name", F.explode(F.array_distinct(F.array_append(shorter, F.col("name")))).alias("key"))
    left, right = keys.select("key", F.col("name").alias("a")), keys.select("key", F.col("name").alias("b"))
    met = left.join(right, "key").where(F.col("a") < F.col("b")).select("a", "b").distinct()
    same_length = F.length("a") == F.length("b")
    return met.where((F.levenshtein("a", "b", 1) == 1) | (same_length & _swapped(F.col("a"), F.col("b"))))
