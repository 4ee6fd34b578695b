"""Ranked lexical search over all documents with hashed sketches of their largest term impacts.

What a term adds to a document's score is the term's weight, which depends on how
rare it is, times its impact, which depends on the document alone. A document's
sketch has a fixed number of places; each term falls on one of them and the place
keeps the largest impact. Weights times the sketch's impacts are thus an upper
bound of the document's score for any query, and the bounds of many documents for
many queries are one matrix product. Documents are then scored exactly in order
of falling bound until no bound left reaches a query's best scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappush, heapreplace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.sources.tables import read_dataset

#: Between terms stands all of ASCII but letters and digits; A-Z are lower-cased.
PLAIN_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
SKETCH_PLACES = 4096
#: Bytes of query texts that are searched together, and documents that are sketched together.
QUERY_BLOCK_BYTES = 500_000
DOCUMENT_BLOCK = 1024
WITHOUT_ID = 2**63 - 1  # stands for a null document id, which comes last among equals


def terms(text: bytes | None) -> list[bytes]:
    """A text's terms in order, A-Z lower-cased."""
    return (text or b"").translate(PLAIN_BYTES).split()


class Corpus(NamedTuple):
    """What scores need to know about all documents."""

    documents: int  # with at least one term
    terms: int  # of all documents, with repeats

    def length_norm(self, n: int) -> int:
        """100 for a document of average length, more for longer ones."""
        return 75 + 25 * n * self.documents // max(self.terms, 1)

    def weight(self, holding: int) -> int:
        """How much a term counts that so many documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holding + 1)))


def impact(times: int, norm: int) -> int:
    """What a term adds per unit of weight; works on arrays as well."""
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


def measure(docs: DataFrame) -> Corpus:
    """Counts all documents that have a term, and all their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = [len(terms(text.as_py())) for batch in batches for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([pa.array([sum(map(bool, lengths))], pa.int64()), pa.array([sum(lengths)], pa.int64())], ["documents", "terms"])

    counted = _texts(docs).select("text").mapInArrow(run, "documents long, terms long")
    return Corpus(*(n or 0 for n in counted.agg(F.sum("documents"), F.sum("terms")).first()))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def _documents_holding(docs: DataFrame, wanted: frozenset[bytes]) -> dict[bytes, int]:
    """For each wanted term, in how many documents it occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                holding.update(wanted.intersection(terms(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(holding.keys(), pa.binary()), pa.array(holding.values(), pa.int64())], ["term", "n"])

    found = _texts(docs).select("text").mapInArrow(run, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {bytes(r["term"]): r["n"] for r in found.collect()}


def sketch_place(term: bytes, places: int) -> int:
    return xxhash.xxh3_64_intdigest(term) % places


class QueryBlock:
    """Weighted queries that are looked up together in one pass over the documents."""

    def __init__(self, weights: list[list[tuple[bytes, int]]], corpus: Corpus, k: int, places: int) -> None:
        self.weights, self.corpus, self.k, self.places = weights, corpus, k, places
        self.wanted = frozenset(t for q in weights for t, _ in q)
        self.place_of = _Places(places)
        self.lookup = np.zeros((places, len(weights)))
        for i, query in enumerate(weights):
            for term, weight in query:
                self.lookup[self.place_of[term], i] += weight
        #: Per query a heap of its best (score, -doc_id) so far.
        self.best: list[list[tuple[int, int]]] = [[] for _ in weights]

    def bounds(self, counts: list[Counter], norms: list[int]) -> np.ndarray:
        """No less than the score of each document (rows) for each query (columns)."""
        sizes = np.array([len(c) for c in counts])
        n = int(sizes.sum())
        places = np.fromiter((p for c in counts for p in map(self.place_of.__getitem__, c)), np.int64, n)
        times = np.fromiter((t for c in counts for t in c.values()), np.int64, n)
        sketches = np.zeros(len(counts) * self.places)
        np.maximum.at(
            sketches, np.repeat(np.arange(len(counts)), sizes) * self.places + places, impact(times, np.repeat(np.array(norms), sizes))
        )
        return sketches.reshape(len(counts), -1) @ self.lookup * (1 + 1e-9)  # more than rounding can take away

    def add(self, block: pa.RecordBatch) -> None:
        """Lets the documents of ``block`` enter the queries' best ones."""
        words = [terms(text.as_py()) for text in block["text"]]
        rows = [i for i, w in enumerate(words) if w]
        if not rows:
            return
        counts, norms = [Counter(words[i]) for i in rows], [self.corpus.length_norm(len(words[i])) for i in rows]
        ids = [WITHOUT_ID if (doc_id := block["doc_id"][i].as_py()) is None else doc_id for i in rows]
        bounds = self.bounds(counts, norms)
        self.place_of.forget()
        hopeful = bounds >= np.array([b[0][0] if len(b) == self.k else 1 for b in self.best])
        impacts: list[dict[bytes, int] | None] = [None] * len(counts)
        for query in np.flatnonzero(hopeful.any(axis=0)).tolist():
            heap, near = self.best[query], np.flatnonzero(hopeful[:, query])
            for at in near[np.argsort(-bounds[near, query], kind="stable")].tolist():
                if len(heap) == self.k and bounds[at, query] < heap[0][0]:
                    break
                if (held := impacts[at]) is None:
                    held = impacts[at] = {t: impact(counts[at][t], norms[at]) for t in self.wanted.intersection(counts[at])}
                score = sum([w * held[t] for t, w in self.weights[query] if t in held])
                if score > 0 and len(heap) < self.k:
                    heappush(heap, (score, -ids[at]))
                elif score > 0 and (score, -ids[at]) > heap[0]:
                    heapreplace(heap, (score, -ids[at]))


class _Places(dict):
    """Remembers the sketch places of the terms it has met."""

    def __init__(self, places: int) -> None:
        self.places = places

    def __missing__(self, term: bytes) -> int:
        place = self[term] = sketch_place(term, self.places)
        return place

    def forget(self, entries: int = 600_000) -> None:
        if len(self) > entries:
            self.clear()


def _search_block(docs: DataFrame, queries: list, corpus: Corpus, k: int, places: int) -> DataFrame:
    """(item_id, doc_id, score): each task's best documents for each of the queries."""
    asked = [Counter(terms(q["text"])) for q in queries]
    holding = _documents_holding(docs, frozenset(t for q in asked for t in q))
    weights = [[(t, n * corpus.weight(holding[t])) for t, n in q.items() if t in holding] for q in asked]
    sent = docs.sparkSession.sparkContext.broadcast((weights, [q["item_id"] for q in queries]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, names = sent.value
        block = QueryBlock(weights, corpus, k, places)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENT_BLOCK):
                block.add(batch.slice(start, DOCUMENT_BLOCK))
        hits = [(name, None if doc_id == -WITHOUT_ID else -doc_id, score) for name, best in zip(names, block.best) for score, doc_id in best]
        columns = list(zip(*hits)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return _texts(docs).mapInArrow(run, "item_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, places: int = SKETCH_PLACES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest scores for each query.

    ``queries`` holds (item_id, text). A score sums, over the query's terms with repeats, the
    term's weight times its impact on the document. Only scores above 0 count; equal ones
    go by smaller doc_id, a null one last; repeated documents each take a rank. Different
    texts with one item_id are one query of all their terms, repeated rows count once.
    Null and empty texts of either table match nothing. More ``places`` make larger sketches and closer bounds.

    Queries are searched in blocks of about ``QUERY_BLOCK_BYTES`` of text, each in one pass over the documents.
    """
    texts = queries.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    asked = texts.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").cast("binary").alias("text"))
    corpus = measure(docs)
    blocks = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_BLOCK_BYTES + 1
    hits = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        hits.append(_search_block(docs, part.collect(), corpus, k, places))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, hits).withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    return search(read_dataset(spark, data_dir, "documents"), read_dataset(spark, data_dir, "benchmark"), k=20)
