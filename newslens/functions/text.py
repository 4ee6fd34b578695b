"""Headline cleaning: character stripping, tokenising and stop-word removal.

The cleaning is defined to match Spark ML's ``Tokenizer`` followed by
``StopWordsRemover`` with its default English list, after a fixed set of
characters has been deleted. It is written with SQL built-ins so the work stays
in the JVM and can be fused with the scan and the aggregation that follow.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 23 characters deleted from headlines and publisher names before tokenising:
# comma, full stop, ampersand, apostrophe, double quote, both round brackets,
# colon, question mark, backslash, vertical bar, hyphen, underscore and the ten digits.
STRIPPED_CHARACTERS = ",.&'\"():?\\|-_0123456789"

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
# A no-break space is not a separator.
WHITESPACE = r"\s"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_characters(c: Column | str) -> Column:
    """Delete every character of :data:`STRIPPED_CHARACTERS`; nothing replaces them."""
    return F.translate(_col(c), STRIPPED_CHARACTERS, "")


def tokenize(c: Column | str) -> Column:
    """Lower-case and split at every single whitespace character.

    Same pieces as ``pyspark.ml.feature.Tokenizer``: trailing empty pieces are
    dropped, leading and interior ones stay, whitespace alone gives no piece and
    the empty string gives one empty piece. Null gives null (no pieces).
    """
    lowered = F.lower(_col(c))
    trimmed = F.regexp_replace(lowered, WHITESPACE + r"+\z", "")
    return (
        F.when(lowered == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WHITESPACE, -1))
    )


# Spark ML's default English stop words (StopWordsRemover.loadDefaultStopWords("english")),
# in the order Spark lists them: 181 lower-case words, 50 of them with an apostrophe.
ENGLISH_STOP_WORDS = (
    'i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours',
    'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself',
    'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which',
    'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be',
    'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an',
    'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by',
    'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before',
    'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over',
    'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why',
    'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no',
    'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will',
    'just', 'don', 'should', 'now', "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", 'cannot', 'could',
    "here's", "how's", "let's", 'ought', "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", 'would',
)


@lru_cache(maxsize=4)
def _stop_words(language: str) -> tuple[str, ...]:
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def stop_words(language: str = "english") -> list[str]:
    """Spark ML's default stop-word list for ``language`` (181 words for English)."""
    if language == "english":
        return list(ENGLISH_STOP_WORDS)
    return list(_stop_words(language))


def is_stop_word(token: Column | str, words: list[str] | None = None) -> Column:
    words = stop_words() if words is None else words
    return _col(token).isin(words)


def remove_stop_words(tokens: Column | str, words: list[str] | None = None) -> Column:
    """Drop stop words from a token array, keeping order and repeats."""
    words = stop_words() if words is None else words
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def clean_tokens(title: Column | str, words: list[str] | None = None) -> Column:
    """Strip, tokenise and drop stop words: the ordered token array of a headline."""
    return remove_stop_words(tokenize(strip_characters(title)), words)


def non_empty_tokens(title: Column | str, words: list[str] | None = None) -> Column:
    """:func:`clean_tokens` without the empty pieces left by stripped digits or dashes."""
    return F.filter(clean_tokens(title, words), lambda t: t != "")


# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad
# through hair space, line separator, paragraph separator, narrow no-break space,
# medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for null or for text made only of Unicode white space."""
    c = _col(c)
    return c.isNull() | (strip_whitespace(c) == "")


def normalize_label(c: Column | str) -> Column:
    """Trimmed, upper-cased form of a category label."""
    return F.upper(strip_whitespace(c))
