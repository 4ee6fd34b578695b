"""Token ids of whole texts from a word-level BPE vocabulary, each spelling encoded once.

The vocabulary drops white space and never joins tokens across it, so a text's
ids are those of its white-space separated parts in order. Most parts recur;
each worker process keeps the ids of those it has met.
"""

from __future__ import annotations

from functools import lru_cache
from unicodedata import normalize

import numpy as np

MEMORY_ENTRIES = 600_000
CLOSING_MARKS = ".,;:!?"


class WordTokens(dict):
    """Maps a part of a text (UTF-8) to its ids as little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer_file: str) -> None:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)

    def __missing__(self, part: bytes) -> bytes:
        word = part.decode("utf-8", "replace")
        bare = word.rstrip(CLOSING_MARKS)
        if bare != word and bare.isalpha() and len(normalize("NFC", bare[-1]).lower()) == 1:
            # Letters and closing marks are separate tokens, so the bare word's ids serve again. Some
            # letters turn into a letter and a mark, though, which joins the marks after it.
            ids = self[bare.encode()] + self[word[len(bare) :].encode()]
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        self[part] = ids
        return ids

    def ids(self, text: bytes) -> bytes:
        if len(self) > MEMORY_ENTRIES:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_tokens(tokenizer_file: str) -> WordTokens:
    """The worker's own copy, kept between tasks."""
    return WordTokens(tokenizer_file)
