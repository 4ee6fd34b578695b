"""Packing tokenised documents into fixed-length training sequences.

Documents are cut only where they are longer than a sequence. The plan is made
from the number of pieces of each length alone, which is at most ``capacity``
numbers however many documents there are; Spark does everything that touches
documents: tokenising, counting, ranking pieces of equal length and looking up
each piece's place.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.llm.tokens import word_tokens
from newslens.session import materialize
from newslens.sources.tables import read_dataset

END_ID = 1
SIZE_GROUPS = 256
SLICE_PIECES = 1000
#: So many documents' tokens are handed back at once.
DOCS_AT_ONCE = 1000


class Run(NamedTuple):
    """Pieces ``first_rank …`` of one length, laid ``per_sequence`` to a sequence from ``sequence`` on."""

    length: int
    first_rank: int
    sequence: int
    per_sequence: int
    offset: int


class _Ranks:
    """Hands out pieces of each length in rank order and notes where they go."""

    def __init__(self) -> None:
        self.next = defaultdict(int)
        self.runs: list[Run] = []

    def place(self, length: int, n: int, sequence: int, per_sequence: int, offset: int) -> None:
        self.runs.append(Run(length, self.next[length], sequence, per_sequence, offset))
        self.next[length] += n


def _fullest(sizes: list[int], left: list[int], first: int, capacity: int) -> dict[int, int]:
    """Size groups, ``first`` among them, that together fill a sequence best."""
    room = capacity - sizes[first]
    reach, steps = 1, []
    everything = (1 << (room + 1)) - 1
    for g in range(first, len(sizes)):
        for _ in range(min(left[g] - (g == first), room // sizes[g])):
            grown = reach | (reach << sizes[g]) & everything
            if grown == reach:
                break
            steps.append((g, reach))
            reach = grown
        if reach >> room & 1:
            break
    total, uses = reach.bit_length() - 1, defaultdict(int, {first: 1})
    for g, before in reversed(steps):
        if not before >> total & 1:
            total -= sizes[g]
            uses[g] += 1
    return uses


def _largest(sizes: list[int], left: list[int], first: int, capacity: int) -> dict[int, int]:
    """Size groups that each in turn are the largest that still fits."""
    room, uses = capacity, {}
    for g in range(first, len(sizes)):
        if k := min(left[g], room // sizes[g]):
            uses[g] = k
            room -= k * sizes[g]
    return uses


def plan_packing(counts: dict[int, int], capacity: int, size_groups: int = SIZE_GROUPS) -> tuple[list[Run], int]:
    """Where the pieces of each length go, and how many sequences that takes.

    Two ways of composing sequences are tried and the one that needs fewer is kept:
    the fullest sequences suit mixed lengths, the largest partners suit a few
    lengths that most pieces have.
    """
    plans = [_plan(counts, capacity, size_groups, compose) for compose in (_fullest, _largest)]
    return min(plans, key=lambda plan: plan[1])


def _plan(counts: dict[int, int], capacity: int, size_groups: int, compose: Callable) -> tuple[list[Run], int]:
    """One plan, its configurations chosen by ``compose``.

    Large pieces (an eighth of a sequence or more) are sorted and cut into groups
    of equal cardinality, each rounded up to its largest length. For the few sizes
    left, sequences are composed one configuration at a time: the largest size
    left with partners chosen for it, as often as its pieces last. Then the
    actual pieces take the places of their group, and the small pieces go, longest
    first, where the least room remains.
    """
    ranks, n_sequences = _Ranks(), 0
    small_below = max(2, capacity // 8)
    large = [(length, counts[length]) for length in sorted(counts, reverse=True) if length >= small_below]
    total = sum(n for _, n in large)
    per_group = max(1, -(-total // size_groups))

    groups: list[list[list[int]]] = []
    room = 0
    for length, n in large:
        while n:
            if not room:
                groups.append([])
                room = per_group
            taken = min(n, room)
            groups[-1].append([length, taken])
            n, room = n - taken, room - taken
    sizes, left = [g[0][0] for g in groups], [sum(n for _, n in g) for g in groups]

    open_at: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> sequences (first, how many)
    first = 0
    while first < len(sizes):
        if not left[first]:
            first += 1
            continue
        uses = compose(sizes, left, first, capacity)
        times = min(left[g] // k for g, k in uses.items())
        parts = [(0, n_sequences, times)]
        n_sequences += times
        for g, k in uses.items():
            left[g] -= k * times
            for _ in range(k):
                filled = []
                for offset, start, n in parts:
                    while n:
                        length, there = groups[g][0]
                        taken = min(n, there)
                        ranks.place(length, taken, start, 1, offset)
                        filled.append((offset + length, start, taken))
                        start, n = start + taken, n - taken
                        groups[g][0][1] -= taken
                        if not groups[g][0][1]:
                            groups[g].pop(0)
                parts = filled
        for offset, start, n in parts:
            open_at[capacity - offset].append((start, n))

    rooms = sorted(open_at)

    def put_back(room: int, start: int, n: int) -> None:
        if n and room:
            if not open_at.get(room):
                insort(rooms, room)
            open_at[room].append((start, n))

    for length in sorted((x for x in counts if x < small_below), reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                start, there = open_at[room].pop()
                if not open_at[room]:
                    rooms.pop(at)
            else:
                room, start, there = capacity, n_sequences, -(-n // (capacity // length))
                n_sequences += there
            each = min(room // length, n)
            used = min(there, n // each)
            ranks.place(length, used * each, start, each, capacity - room)
            n -= used * each
            put_back(room, start + used, there - used)
            put_back(room - each * length, start, used)
    return ranks.runs, n_sequences


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = END_ID, keep_ids: bool = False
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) of every document's token ids.

    A document's ids are those of its whole text and then ``end_id``; a null text counts
    as empty. ``ids`` are little-endian unsigned 32-bit numbers.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_file)
        for batch in (b.slice(at, DOCS_AT_ONCE) for b in batches for at in range(0, b.num_rows, DOCS_AT_ONCE)):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = tokens.ids(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)) + (part,) * keep_ids)
            columns = list(zip(*rows)) or [()] * len(names)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(run, schema)


def _ranked(pieces: DataFrame) -> DataFrame:
    """Adds ``rank``, numbering the pieces of each length from 0.

    Each length is ranked in slices of about ``SLICE_PIECES``, so a length that a third
    of all documents have is spread over tasks; slice offsets come from the slice sizes.
    """
    key = ["doc_id", "piece", "ids_crc32"]
    # One row per length, so never more than a sequence has tokens.
    slices = pieces.groupBy("length").agg(F.ceil(F.count(F.lit(1)) / SLICE_PIECES).alias("slices"))
    sliced = (
        pieces.join(F.broadcast(slices), "length")
        .withColumn("slice", F.pmod(F.xxhash64(*key), F.col("slices")))
        .drop("slices")
    )
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy("length", "slice")
        .count()
        .select("length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    )
    within = F.row_number().over(Window.partitionBy("length", "slice").orderBy(*key)) - 1
    return (
        sliced.withColumn("within", within)
        .join(offsets, ["length", "slice"])
        .withColumn("rank", F.col("within") + F.col("ahead"))
        .drop("slice", "within", "ahead")
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    ``pieces`` is read three times and should be stored. Rows may repeat and keep
    their own places; columns beyond those of ``token_pieces`` are carried along.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = sorted(plan_packing(counts, capacity)[0])
    length, first_rank, sequence, per_sequence, offset = np.array(runs, dtype=np.int64).reshape(-1, 5).T
    keys = (length << 48) + first_rank

    # Only lengths and ranks go to Python; the token ids that pieces may carry stay where they are.
    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, rank = size.to_numpy(np.int64), rank.to_numpy(np.int64)
        at = np.searchsorted(keys, (size << 48) + rank, side="right") - 1
        nth = rank - first_rank[at]
        return pd.DataFrame({"sequence_id": sequence[at] + nth // per_sequence[at], "offset": offset[at] + nth % per_sequence[at] * size})

    placed = _ranked(pieces).withColumn("place", place("length", "rank"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096, keep_ids: bool = False
) -> DataFrame:
    """Every document's pieces with their places in sequences of at most ``capacity`` tokens.

    Null and empty texts are one end token; repeated rows are packed as often as
    they occur; an empty table gives an empty result.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(materialize(token_pieces(docs, path, capacity, keep_ids=keep_ids)), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_dataset(spark, data_dir, "documents"))
