"""SentencePiece encoding of merge-type (BPE) vocabularies, and decoding.

A text starts as single characters. An agenda holds all adjacent pairs whose
joined piece is in the vocabulary; the best-scored pair is merged, the leftmost
of equals first, until none is left. Pairs of characters that stand side by side
in no piece of the vocabulary can never be merged across, so texts are encoded in
parts between such places, and each worker process remembers the parts it has met.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.sources.tables import read_dataset

SPACE = "▁"
MEMORY_ENTRIES = 600_000


def merge_pieces(text: str, scores: dict[str, float]) -> list[str]:
    """The pieces of ``text`` after all merges that ``scores`` allow, best score first."""
    pieces = list(text)
    before, after = list(range(-1, len(text) - 1)), list(range(1, len(text) + 1))
    agenda: list[tuple[float, int, int, str]] = []

    def offer(left: int, right: int) -> None:
        if left >= 0 and right < len(pieces) and (score := scores.get(joined := pieces[left] + pieces[right])) is not None:
            heapq.heappush(agenda, (-score, left, right, joined))

    for right in range(1, len(pieces)):
        offer(right - 1, right)
    while agenda:
        _, left, right, joined = heapq.heappop(agenda)
        if not pieces[left] or not pieces[right] or pieces[left] + pieces[right] != joined or after[left] != right:
            continue  # one of the two has been merged meanwhile
        pieces[left], pieces[right] = joined, ""
        after[left] = after[right]
        if after[left] < len(pieces):
            before[after[left]] = left
        offer(before[left], left)
        offer(left, after[left])
    return [p for p in pieces if p]


class PieceEncoder(dict):
    """Maps a space-led part of a text to its ids, written as decimal numbers with commas."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=model_file)
        ids = range(self.library.get_piece_size())
        special = lambda i: self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)
        plain = {self.library.id_to_piece(i): i for i in ids if not special(i)}
        self.scores = {piece: self.library.get_score(i) for piece, i in plain.items()}
        self.id_of = plain
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.neighbours = {piece[i : i + 2] for piece in plain for i in range(len(piece) - 1)}
        if any(pair[0] != SPACE and pair[1] == SPACE for pair in self.neighbours):
            raise ValueError("pieces of this vocabulary reach across words")
        self.parts: dict[str, str] = {}
        self.unchecked: list[str] = []

    def _part(self, part: str) -> str:
        ids = []
        for piece in merge_pieces(part, self.scores):
            known = self.id_of.get(piece)
            ids += [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]
        return ",".join(map(str, ids))

    def _word(self, word: str) -> str:
        """Ids of a stretch of text that starts with its spaces."""
        cuts = [0, *(i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.neighbours), len(word)]
        found = []
        for start, end in zip(cuts, cuts[1:]):
            part = word[start:end]
            ids = self.parts.get(part)
            if ids is None:
                ids = self.parts[part] = self._part(part)
            found.append(ids)
        return ",".join(found)

    def __missing__(self, word: str) -> str:
        ids = self[word] = self._word(SPACE + word)
        self.unchecked.append(word)
        return ids

    def encode(self, text: str) -> str:
        """All ids of a text, as decimal numbers with commas between them."""
        if not text:
            return ""
        if text[0] != " " and "  " not in text and SPACE not in text:
            return ",".join(map(self.__getitem__, text.split(" ")))
        marked = SPACE + text.replace(" ", SPACE)
        return ",".join(self[stretch[1:]] for stretch in re.findall(f"{SPACE}+[^{SPACE}]*", marked))

    def encode_all(self, texts: list[str]) -> list[str]:
        """The ids of each text, after comparing all words not met before with the library's own encoding."""
        encoded = list(map(self.encode, texts))
        return encoded if self.check() else list(map(self.encode, texts))

    def check(self) -> bool:
        """Whether the library encodes the words met since the last check alike; where not, its ids are taken."""
        words = [w for w in self.unchecked if w]
        right = {w: ",".join(map(str, ids)) for w, ids in zip(words, self.library.encode(words, num_threads=1))}
        same = all(self[w] == ids for w, ids in right.items())
        self.update(right)
        self.unchecked.clear()
        return same

    def forget(self) -> None:
        for memory in (self, self.parts):
            if len(memory) > MEMORY_ENTRIES:
                memory.clear()

    def decode(self, ids: str) -> str:
        return self.library.decode(list(map(int, ids.split(",")))) if ids else ""


@lru_cache(maxsize=1)
def piece_encoder(model_file: str) -> PieceEncoder:
    """The worker's own copy, kept between tasks."""
    return PieceEncoder(model_file)


def encode_texts(docs: DataFrame, model_file: str | None = None, digests: bool = False) -> DataFrame:
    """Encodes and decodes the whole text of every row of ``docs``.

    Returns (doc_id, n_tokens, ids array<int>, decoded), or with ``digests`` the
    SHA-256 of both: (doc_id, n_tokens, ids_sha256, decoded_sha256), ids written in
    decimal with commas. A null text is encoded as an empty one, which has no ids.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    results = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    names = ["doc_id", "n_tokens", *(["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        for batch in batches:
            sizes, encoded, decoded = [], [], []
            for ids in encoder.encode_all([text or "" for text in batch["text"].to_pylist()]):
                back = encoder.decode(ids)
                sizes.append(ids.count(",") + 1 if ids else 0)
                encoded.append(sha(ids) if digests else [*map(int, ids.split(","))] if ids else [])
                decoded.append(sha(back) if digests else back)
            encoder.forget()
            kind = pa.string() if digests else pa.list_(pa.int32())
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(encoded, kind), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names)

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInArrow(run, f"doc_id long, n_tokens long, {results}")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    return encode_texts(read_dataset(spark, data_dir, "documents"), digests=True)
