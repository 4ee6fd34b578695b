"""Scoring documents with a word bigram model held in Bloom filters.

A filter holds counts of word pairs on a logarithmic scale: a pair of level q is
entered once for each level up to q, and reading it means probing level after level
until one is missing. Every pair seen at least twice is held, however large the corpus is.
The pairs are dealt by hash to filters of bounded size, which are sent to the workers one
after another; each adds up the score of the words whose pairs it can hold.

How common single words are comes from exact counts: frequent words are looked up on
the spot, rare ones are joined with the table of counts. The plain add-one unigram score comes from the same counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.session import fresh_path, materialize
from newslens.sources.tables import read_dataset

#: Words with at least this share of all tokens are frequent; there can't be more than its inverse.
WORD_SHARE = 2e-7
#: Pairs seen less often are left out.
LEAST_PAIR = 2
#: Weight of what follows the previous word against words in general.
PAIR_WEIGHT = 0.8

LEVELS_PER_DOUBLING = 2
PROBES, BITS_PER_ENTRY = 8, 12
#: About how many pairs each filter holds, and each of the slots that it is built from.
FILTER_PAIRS, SLOT_PAIRS = 20_000_000, 50_000
BLOCK_TOKENS = 500_000

END = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))  # no word holds a line break
ALONE = np.uint64(0xA24BAED4963EE407)  # marks the count of a single word


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def token_hashes(text: bytes | None) -> np.ndarray:
    """Hashes of a text's words (A-Z lower-cased, split at ASCII white space) and of its end."""
    words = (text or b"").lower().split()
    hashes = np.empty(len(words) + 1, dtype=np.uint64)
    hashes[:-1] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    hashes[-1] = END
    return hashes


def _blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts together: number of the first, all tokens, and where each text's tokens start."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(token_hashes(text.as_py()))
        size += len(held[-1])
        if size >= BLOCK_TOKENS or i == len(texts) - 1:
            yield first, np.concatenate(held), np.cumsum([0, *map(len, held[:-1])])
            first, held, size = i + 1, [], 0


def _previous(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The token before each one; texts begin after an end."""
    before = np.roll(tokens, 1)
    before[starts] = END
    return before


def count_levels(counts: np.ndarray) -> np.ndarray:
    """The level of each count from ``LEAST_PAIR`` on, which has level 1."""
    return 1 + np.floor(np.log2(counts / LEAST_PAIR) * LEVELS_PER_DOUBLING + 1e-9).astype(np.int64)


def level_counts(top: int) -> np.ndarray:
    """What the levels up to ``top`` stand for: the middle of the counts that have them, 0 for none."""
    starts = LEAST_PAIR * 2 ** (np.arange(top + 1) / LEVELS_PER_DOUBLING)
    first = np.ceil(starts - 1e-9)
    return np.concatenate([[0], (first[:-1] + np.maximum(first[1:] - 1, first[:-1])) / 2])


def _places(keys: np.ndarray, level: int, sizes: np.ndarray | np.uint64) -> Iterator[np.ndarray]:
    start = _mix(keys + np.uint64(level * 0xD6E8FEB86659FD93 % 2**64))
    step = _mix(start) | np.uint64(1)
    for probe in range(PROBES):
        yield (start + np.uint64(probe) * step) % sizes


def filled_slot(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The bits of a Bloom filter that holds each key once for every level up to its own, after the top level."""
    levels = count_levels(counts)
    bits = np.zeros(max(64, -(-int(levels.sum()) * BITS_PER_ENTRY // 8) * 8), dtype=bool)
    for level in range(1, int(levels.max()) + 1):
        for places in _places(keys[levels >= level], level, np.uint64(len(bits))):
            bits[places] = True
    return bytes([int(levels.max())]) + np.packbits(bits, bitorder="little").tobytes()


class CountFilter:
    """Slots of a Bloom filter together; a key's slot follows from its hash."""

    def __init__(self, slots: dict[int, bytes], number: int) -> None:
        self.number = np.uint64(number)
        parts = [slots.get(i) or b"\0" + bytes(8) for i in range(number)]
        self.values = level_counts(max(part[0] for part in parts))
        sizes = np.array([len(part) - 1 for part in parts], dtype=np.uint64) * np.uint64(8)
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.bits = np.frombuffer(b"".join(part[1:] for part in parts), np.uint8)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The approximate count of each key, 0 for those that are not held."""
        slots = (keys % self.number).astype(np.int64)
        levels, held = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys))
        for level in range(1, len(self.values)):
            there = np.ones(len(held), dtype=bool)
            for places in _places(keys[held], level, self.sizes[slots[held]]):
                at = self.starts[slots[held]] + places
                there &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            held = held[there]
            levels[held] = level
        return self.values[levels]


class WordModel(NamedTuple):
    """What the scores are made of, apart from the pairs."""

    tokens: int
    kinds: int
    frequent: np.ndarray  # sorted hashes of the frequent words, and their exact counts
    exact: np.ndarray
    followed: np.ndarray  # how many of these stand before a word with which they make a held pair
    pairs: DataFrame  # (filter, slot, bits)
    filters: int
    slots: int  # of each filter

    def find(self, words: np.ndarray) -> np.ndarray:
        """Place of each word among the frequent ones, or -1."""
        if not len(self.frequent):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[at] == words, at, -1)


def _word_counts(docs: DataFrame) -> DataFrame:
    """(key, n): how often each word's hash occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, _ in _blocks(batch["text"]):
                found, n = np.unique(tokens, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])

    return _texts(docs).select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _pair_counts(docs: DataFrame) -> DataFrame:
    """(key, first, n) of all pairs of words next to each other that occur often enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, starts in _blocks(batch["text"]):
                before = _previous(tokens, starts)
                found, at, n = np.unique(pair_keys(before, tokens), return_index=True, return_counts=True)
                columns = [pa.array(found.view(np.int64)), pa.array(before[at].view(np.int64)), pa.array(n.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "first", "n"])

    counted = _texts(docs).select("text").mapInArrow(run, "key long, first long, n long").groupBy("key")
    return counted.agg(F.min("first").alias("first"), F.sum("n").alias("n")).where(F.col("n") >= LEAST_PAIR)


def _texts(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("binary")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("digest"))


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written once, by column."""
    path = fresh_path(rows.sparkSession, "word_model")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _arrays(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order and counts, of a table whose size has a fixed bound."""
    table = rows.select("key", "n").toArrow()
    keys = table["key"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["n"].to_numpy().astype(np.int64)[order]


def fit(docs: DataFrame) -> tuple[WordModel, DataFrame]:
    """The model of all texts of ``docs``, and the exact count of every word hash.

    Words and pairs are told apart by 64-bit hashes.
    """
    counts = materialize(_word_counts(docs))
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    is_frequent = F.col("n") >= max(1, math.ceil(WORD_SHARE * total))
    frequent, exact = _arrays(counts.where(is_frequent))
    words = WordModel(total, kinds, frequent, exact, exact, counts, 0, 0)
    sent = docs.sparkSession.sparkContext.broadcast((frequent, exact))

    def with_total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordModel(0, 0, *sent.value, sent.value[1], None, 0, 0)
        for batch in batches:
            at = words.find(batch["first"].to_numpy().view(np.uint64))
            totals = pa.array(words.exact[at] if len(words.exact) else at, mask=at < 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, totals], ["key", "first", "n", "total"])

    pairs = _stored(_pair_counts(docs).mapInArrow(with_total, "key long, first long, n long, total long"))
    led = pairs.where("total is not null").groupBy(F.col("first").alias("key")).agg(F.sum("n").alias("n"))
    leading, sums = _arrays(led)
    followed = np.zeros(len(frequent), dtype=np.int64)
    followed[words.find(leading)] = sums

    # A rare first word is in few pairs, so this join has no hot keys.
    totals = counts.select(F.col("key").alias("first"), F.col("n").alias("total"))
    rare = pairs.where("total is null").drop("total").join(totals, "first")
    held = pairs.count()
    filters = -(-held // FILTER_PAIRS) or 1
    slots = -(-held // (filters * SLOT_PAIRS)) or 1

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A pair, and beside it the count of its first word if that is a rare one.
        for batch in batches:
            keys, n, first, total = (batch[c].to_numpy(zero_copy_only=False) for c in ("key", "n", "first", "total"))
            keys, first = keys.view(np.uint64), _mix(first.view(np.uint64) ^ ALONE)
            part, known = _filter_of(keys, filters), total > 0
            keys, part = np.concatenate([keys, first[known]]), np.concatenate([part, part[known]])
            columns = [part, (keys % np.uint64(slots)).astype(np.int64), keys.view(np.int64), np.concatenate([n, total[known]])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["filter", "slot", "key", "n"])

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        keys, at = np.unique(table["key"].to_numpy().astype(np.int64).view(np.uint64), return_index=True)
        bits = filled_slot(keys, table["n"].to_numpy()[at])
        return pa.table({"filter": [key[0].as_py()], "slot": [key[1].as_py()], "bits": pa.array([bits], pa.binary())})

    frequent_first = pairs.where("total is not null").withColumn("total", F.lit(0).cast("long"))
    entries = frequent_first.unionByName(rare).mapInArrow(dealt, "filter long, slot long, key long, n long")
    grouped = entries.groupBy("filter", "slot")
    bits = materialize(grouped.applyInArrow(fill, "filter long, slot long, bits binary"))
    return WordModel(total, kinds, frequent, exact, followed, bits, filters, slots), counts


def _filter_of(pairs: np.ndarray, filters: int) -> np.ndarray:
    return (_mix(pairs) % np.uint64(filters)).astype(np.int64)


def _scored_part(docs: DataFrame, model: WordModel, part: int) -> DataFrame:
    """What the words whose pairs belong to one filter add to each document's figures.

    ``rare`` has the words whose counts must be looked up: the probability that their pair gives, and the weight of their own.
    """
    slots = {r["slot"]: bytes(r["bits"]) for r in model.pairs.where(F.col("filter") == part).select("slot", "bits").collect()}
    sent = docs.sparkSession.sparkContext.broadcast((model._replace(pairs=None), CountFilter(slots, model.slots)))
    names = ["doc_id", "digest", "n_tokens", "n_known", "base", "score", "rare"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, pairs = sent.value
        kinds, end = model.tokens + model.kinds + 1, model.find(np.array([END]))[0]
        for batch in batches:
            for first, tokens, starts in _blocks(batch["text"]):
                before = _previous(tokens, starts)
                keys = pair_keys(before, tokens)
                here = np.flatnonzero(_filter_of(keys, model.filters) == part)
                owner = np.repeat(np.arange(len(starts)), np.diff([*starts, len(tokens)]))[here]
                distinct, pair = np.unique(keys[here], return_inverse=True)
                together = pairs.counts(distinct)[pair]
                places = model.find(tokens)
                contexts = np.roll(places, 1)
                contexts[starts] = end
                context, word = contexts[here], places[here]
                common, total = word >= 0, np.zeros(len(here))
                left, alone = np.full(len(here), 1 - PAIR_WEIGHT), np.ones(len(here))
                if len(model.frequent):
                    often = context >= 0
                    total[often] = model.exact[context[often]]
                    left[often] = 1 - PAIR_WEIGHT * model.followed[context[often]] / total[often]
                    alone = (model.exact[word] + 1) / kinds
                unclear = np.flatnonzero((together > 0) & (context < 0))
                total[unclear] = pairs.counts(_mix(before[here][unclear] ^ ALONE))
                known = PAIR_WEIGHT * np.minimum(np.where(total > 0, together / np.maximum(total, 1), 0), 1)
                add = lambda values: pa.array(np.bincount(owner, values, len(starts)).astype(float))
                rare = np.flatnonzero(~common)
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner[rare], minlength=len(starts)))]).astype(np.int32)
                rows = pa.StructArray.from_arrays(
                    [pa.array(tokens[here][rare].view(np.int64)), pa.array(known[rare]), pa.array(left[rare])], ["key", "known", "left"]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(starts)),
                        batch["digest"].slice(first, len(starts)),
                        pa.array(np.bincount(owner, minlength=len(starts))),
                        pa.array(np.bincount(owner[common], minlength=len(starts))),
                        add(np.where(common, np.log10(alone), 0)),
                        add(np.where(common, np.log10(np.minimum(known + left * alone, 1)), 0)),
                        pa.ListArray.from_arrays(ends, rows),
                    ],
                    names,
                )

    kinds = "n_tokens long, n_known long, base double, score double, rare array<struct<key: long, known: double, left: double>>"
    return _stored(_texts(docs).mapInArrow(run, f"doc_id long, digest long, {kinds}").withColumn("part", F.lit(part)))


def score(docs: DataFrame, model: WordModel, counts: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for every row of ``docs``.

    ``score`` is the model's log10 probability of the whole text, ``base_score`` that
    of single words with one added to every count. A null text is empty and has
    one token, its end. Repeated rows have equal scores and stay repeated.
    """
    parts = reduce(DataFrame.unionByName, [_scored_part(docs, model, part) for part in range(model.filters)])
    alone = (F.coalesce("n", F.lit(0)) + 1) / F.lit(float(model.tokens + model.kinds + 1))
    rare = parts.select("doc_id", "digest", F.explode("rare").alias("word")).join(counts.withColumnRenamed("key", "word_key"), F.col("word.key") == F.col("word_key"), "left")
    rest = rare.select(
        "doc_id", "digest", F.lit(0).cast("long").alias("n_tokens"), F.col("n").isNotNull().cast("long").alias("n_known"),
        F.log10(alone).alias("base"), F.log10(F.least(F.col("word.known") + F.col("word.left") * alone, F.lit(1.0))).alias("score"), F.lit(-1).alias("part"),
    )
    # Rows equal in id and text were each added up, so the sums are shared out among them again.
    copies = F.count_if(F.col("part") == 0)
    share = lambda name: F.sum(name) / copies
    added = parts.drop("rare").unionByName(rest).groupBy("doc_id", "digest").agg(
        copies.alias("copies"), share("n_tokens").cast("long").alias("n_tokens"), share("n_known").cast("long").alias("n_known"),
        share("base").alias("base_score"), share("score").alias("score"),
    )
    return added.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc_id", "n_tokens", "n_known", "base_score", "score")


def held_out() -> Column:
    """True for the seventh of all documents that the model doesn't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document under a model of six sevenths of them."""
    docs = read_dataset(spark, data_dir, "documents")
    model, counts = fit(docs.where(~held_out()))
    return score(docs, model, counts).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
