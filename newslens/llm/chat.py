"""Chat formatting: whole conversations as training text with a loss mask.

The control token of the vocabulary stands before each role, before each text and
at the end, so no token spans a role and a text. Texts that contain the control
string themselves are escaped, and can be read back exactly.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = "<|endoftext|>"
TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    """Puts one more backslash into every control string and every escaped one."""
    return re.sub(r"<(\\*)\|endoftext\|>", r"<\1\\|endoftext|>", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|endoftext\|>", r"<\1|endoftext|>", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation and where in it the trained role's texts lie."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = CONTROL + escape(role) + CONTROL, escape(text)
        if role == TRAINED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body]
        at += len(head) + len(body)
    return "".join([*parts, CONTROL]), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    fields = [unescape(part) for part in formatted.split(CONTROL)[1:-1]]
    return list(zip(fields[::2], fields[1::2]))


def loss_tokens(offsets: np.ndarray, spans: list[tuple[int, int]]) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Which tokens lie in the spans, and the stretches of text those tokens cover.

    Both are sorted, so the first and last token of a span are found by binary search.
    """
    mask, covered = np.zeros(len(offsets), dtype=bool), []
    for start, end in spans:
        first = np.searchsorted(offsets[:, 1], start, side="right")
        last = np.searchsorted(offsets[:, 0], end, side="left")
        if first < last and start < end:
            mask[first:last] = True
            covered.append((int(offsets[first, 0]), int(offsets[last - 1, 1])))
    return mask, covered


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer, processors

    tokenizer = Tokenizer.from_file(path)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # blanks belong to their tokens
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """(conv_id, formatted, ids, loss_mask, loss_spans) for every conversation.

    ``turns`` has conv_id, turn, role and text. Rows are ordered by turn, those of
    one turn by role and text; repeated rows are turns of their own; null roles and
    texts are empty. ``loss_spans`` are the stretches of ``formatted`` whose tokens have loss.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    conversations = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", blank("role"), blank("text")))).alias("turns")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for conv_id, listed in zip(batch["conv_id"], batch["turns"]):
                formatted, spans = render([(t["role"], t["text"]) for t in listed.as_py()])
                encoded = tokenizer.encode(formatted, add_special_tokens=False)
                mask, covered = loss_tokens(np.array(encoded.offsets, dtype=np.int64), spans)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([conv_id.as_py()], pa.int64()),
                        pa.array([formatted]),
                        pa.array([encoded.ids], pa.list_(pa.int32())),
                        pa.array([mask.tolist()], pa.list_(pa.bool_())),
                        pa.array([[{"start": a, "end": b} for a, b in covered]], span),
                    ],
                    ["conv_id", "formatted", "ids", "loss_mask", "loss_spans"],
                )

    return conversations.mapInArrow(
        run,
        "conv_id long, formatted string, ids array<int>, loss_mask array<boolean>, "
        "loss_spans array<struct<start:long,end:long>>",
    )


def read_back(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, to compare with the turns they were made from.

    ``turns_sha256`` is over role, newline, text, newline of each turn;
    ``loss_sha256`` and ``loss_chars`` over all text under the loss mask, unescaped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, formatted, spans in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_spans"))):
                turns = read_turns(formatted)
                loss = "".join(unescape(formatted[s["start"] : s["end"]]) for s in spans)
                whole = "".join(f"{role}\n{text}\n" for role, text in turns)
                digests = [hashlib.sha256(t.encode()).hexdigest() for t in (whole, loss)]
                rows.append((conv_id, len(turns), digests[0], len(loss), digests[1], len(formatted)))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 6, kinds)]
            yield pa.RecordBatch.from_arrays(columns, DIGESTS.replace(" long", "").replace(" string", "").split(", "))

    return conversations.select("conv_id", "formatted", "loss_spans").mapInArrow(run, DIGESTS)


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
