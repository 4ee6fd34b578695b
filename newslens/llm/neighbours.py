"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Vectors are projected on random Gaussian directions and cut into cells. Besides its
own cell, a query looks into neighbouring ones, in the order in which they are
likely to hold its neighbours. Candidates from all tables are merged and ranked
by their exact inner product. More vectors are cut into more cells; how many of them a
query has to look into is measured on a sample of queries whose neighbours are searched exactly.

Hashing finds close vectors, not large products, so vectors are first grouped
by the power of two above their length and given one more coordinate that lifts all of a
group to the same length; the closest are then those with the largest product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.session import broadcast_if_small, materialize
from newslens.sources.tables import read_dataset

CELL_WIDTH = 2.0
#: Lengths this little (in powers of two) above a group's limit still belong to it.
ROUNDING = 1e-4
BITS_PER_CUT = 1.3
#: Vectors wanted in a cell, and about the most vectors or queries of a cell that one task takes.
CELL_ROWS, BLOCK_ROWS = 8_000, 20_000
#: Inner products held at once, and pairs whose components are.
PRODUCTS_AT_ONCE, PAIRS_AT_ONCE = 2_000_000, 50_000
#: Share of the sample's neighbours that the probed cells must hold, and the queries in the sample.
WANTED_RECALL, SAMPLE_QUERIES = 0.95, 200


class Cells:
    """``tables`` hash tables of ``cuts`` projections each, for vectors of one dimension."""

    def __init__(self, dimension: int, cuts: int, tables: int, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.directions = rng.standard_normal((tables, cuts, dimension + 1))
        self.shifts = rng.uniform(0, CELL_WIDTH, (tables, cuts))
        self.weights = rng.integers(1, 2**62, cuts, dtype=np.int64) | 1
        # Each probe changes up to three cuts by one cell.
        self.steps = np.array([s for s in product((0, -1, 1), repeat=cuts) if np.count_nonzero(s) <= 3])

    def _key(self, cells: np.ndarray, bands: np.ndarray) -> np.ndarray:
        return (cells.astype(np.int64) * self.weights).sum(axis=-1) + bands.astype(np.int64) * 1_000_003

    def of_rows(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The cell of each indexed vector."""
        lengths = np.linalg.norm(vectors, axis=1)
        bands = np.ceil(np.log2(lengths) - ROUNDING)
        unit = vectors / np.exp2(bands)[:, None]
        lift = np.sqrt(np.maximum(0, 1 - (lengths / np.exp2(bands)) ** 2))
        places = np.column_stack([unit, lift]) @ self.directions[table].T + self.shifts[table]
        return self._key(np.floor(places / CELL_WIDTH), bands)

    def of_queries(self, vectors: np.ndarray, table: int, bands: list[int], probes: int) -> np.ndarray:
        """Per query the ``probes`` cells of each band most likely to hold its neighbours."""
        unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        places = (unit @ self.directions[table, :, :-1].T + self.shifts[table]) / CELL_WIDTH
        cells = np.floor(places)
        inside = places - cells
        # Squared way to the border that a step crosses, summed over the steps of a probe.
        down, up = inside**2, (1 - inside) ** 2
        costs = down @ (self.steps == -1).T + up @ (self.steps == 1).T
        best = np.argsort(costs, axis=1, kind="stable")[:, :probes]
        probed = cells[:, None, :] + self.steps[best]
        return np.concatenate([self._key(probed, np.full(1, band)) for band in bands], axis=1)

    def probes_for(self, asked: np.ndarray, owner: np.ndarray, near: np.ndarray, recall: float) -> int | None:
        """How many probes find the share ``recall`` of ``near``, the neighbours of ``asked[owner]``; None if all don't."""
        needed = np.full(len(near), len(self.steps))
        bands = np.ceil(np.log2(np.linalg.norm(near, axis=1)) - ROUNDING).astype(np.int64)
        for table in range(len(self.directions)):
            probed = self.of_queries(asked, table, [0], len(self.steps))
            found = probed[owner] == (self.of_rows(near, table) - bands * 1_000_003)[:, None]
            needed = np.minimum(needed, np.where(found.any(axis=1), found.argmax(axis=1), len(self.steps)))
        last = np.sort(needed)[math.ceil(recall * len(near)) - 1]
        return int(last) + 1 if last < len(self.steps) else None


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that can be compared.

    Null and zero vectors and those with null or non-finite components take no
    part, nor do those of another dimension than most.
    """
    single = rows.schema["embedding"].dataType.simpleString() == "array<float>"
    vector = F.col("embedding") if single else F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = rows.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(
        F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )
    usual = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return sound.where(F.size("vector") == (usual[0]["n"] if usual else 0))


def _array(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64)


class Hits(NamedTuple):
    """Inner products found: the place of the asked vector, the id of the other one, the product."""

    asked: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    def best(self, k: int) -> Hits:
        """The ``k`` largest products of each asked vector, equal ones by smaller id."""
        order = np.lexsort((self.vec_id, -self.score, self.asked))
        asked = self.asked[order]
        kept = order[np.arange(len(asked)) - np.searchsorted(asked, asked) < k]
        return Hits(*(column[kept] for column in self))

    @staticmethod
    def joined(parts: list[Hits]) -> Hits:
        none = Hits(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return Hits(*map(np.concatenate, zip(none, *parts)))


def largest_products(asked: np.ndarray, entries: pa.Table | pa.RecordBatch, k: int) -> Hits:
    """The ``k`` largest inner products of each row of ``asked`` with ``entries`` (vector, ids)."""
    if not len(asked) or not entries.num_rows:
        return Hits.joined([])
    vectors = _array(entries["vector"], asked.shape[1])
    ids = entries["ids"].combine_chunks() if isinstance(entries, pa.Table) else entries["ids"]
    copies = ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    ids, first = ids.flatten().to_numpy(zero_copy_only=False), np.cumsum(copies) - copies
    # More than the matrix product can be off by.
    slack = 1e-11 * np.linalg.norm(asked, axis=1) * np.linalg.norm(vectors, axis=1).max()
    rows, last = max(1, PRODUCTS_AT_ONCE // len(vectors)), max(0, len(vectors) - k)
    found = []
    for start in range(0, len(asked), rows):
        products = asked[start : start + rows] @ vectors.T
        least = np.partition(products, last, axis=1)[:, last] - slack[start : start + rows]
        query, entry = np.nonzero(products >= least[:, None])
        query += start
        # Each product is taken again alone, so that it doesn't depend on what else is compared.
        pieces = [slice(i, i + PAIRS_AT_ONCE) for i in range(0, len(query), PAIRS_AT_ONCE)]
        exact = np.concatenate([(asked[query[p]] * vectors[entry[p]]).sum(axis=1) for p in pieces])
        each = copies[entry]
        nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        found.append(Hits(np.repeat(query, each), ids[np.repeat(first[entry], each) + nth], np.repeat(exact, each)).best(k))
    return Hits.joined(found)


def nearest(rows: DataFrame, is_query: Column, k: int = 20, tables: int = 2, probes: int = 2) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products found for each query.

    ``rows`` has vec_id and embedding; ``is_query`` picks the queries by vec_id. A
    query is no neighbour of itself; equal scores are ranked by smaller vec_id; repeated
    rows count once. Equal vectors are searched once, with their k + 1 smallest ids,
    which is all that can appear in a result. ``probes`` is the least number of cells
    looked into per table. Queries with fewer than ``k`` hits look further, at last everywhere.

    Every table holds all vectors, and each look into a cell costs a copy of the query and its best
    hits there. Few tables with large cells therefore move far less data than many with small ones.
    """
    vectors = materialize(usable_vectors(rows).distinct())
    same = Window.partitionBy("vector").orderBy("vec_id")
    entries = materialize(
        vectors.withColumn("nth", F.row_number().over(same))
        .where(F.col("nth") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    queries = vectors.where(is_query)
    searched = materialize(queries.groupBy("vector").agg(F.min("vec_id").alias("query")))
    found_schema = "query long, vec_id long, score double"
    first = entries.select(F.size("vector").alias("n")).first()
    if first is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, numbers = first["n"], entries.schema["vector"].dataType.simpleString()
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    # Lengths of finite doubles span about two thousand powers of two at the very most.
    bands = [r["band"] for r in entries.select(F.ceil(F.log2(length) - ROUNDING).alias("band")).distinct().collect()]
    n_entries = entries.count()
    cuts = min(10, max(1, round(math.log2(max(2, n_entries / CELL_ROWS)) / BITS_PER_CUT)))

    def hits(queries: pa.Array, found: Hits) -> list[pa.Array]:
        return [queries.take(pa.array(found.asked)), pa.array(found.vec_id, pa.int64()), pa.array(found.score)]

    def compare(asked: pa.Table, there: pa.Table) -> pa.Table:
        found = largest_products(_array(asked["vector"], width), there, k + 1)
        return pa.table(hits(asked["query"].combine_chunks(), found), ["query", "vec_id", "score"])

    def best_hits(found: DataFrame) -> DataFrame:
        """(query, found): each query's best k + 1 of all hits, those found several times counted once."""
        order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        return materialize(
            found.repartition("query")
            .groupBy("query", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("nth", F.row_number().over(order))
            .where(F.col("nth") <= k + 1)
            .groupBy("query")
            .agg(F.sort_array(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("found"))
        )

    def search(there: DataFrame, asked: DataFrame) -> DataFrame:
        """The best hits in the cells that each query looks into."""
        # A crowded cell is cut into blocks, and the queries that look into it into slices, before any of them meet.
        cell = ["table", "cell"]
        parts = lambda rows, name: rows.groupBy(cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias(name))
        sizes = broadcast_if_small(materialize(parts(there, "blocks").join(parts(asked, "slices"), cell)))
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
        there = there.join(sizes, cell).select(
            *cell, F.pmod(F.xxhash64("ids"), "blocks").alias("block"), every("slices").alias("slice"), "ids", "vector"
        )
        asked = asked.join(sizes, cell).select(
            *cell, every("blocks").alias("block"), F.pmod(F.xxhash64("query"), "slices").alias("slice"), "query", "vector"
        )
        places = [*cell, "block", "slice"]
        return best_hits(asked.groupBy(places).cogroup(there.groupBy(places)).applyInArrow(compare, found_schema))

    def search_everywhere(some: DataFrame) -> DataFrame:
        parts = math.ceil(n_entries / BLOCK_ROWS)
        part = F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("long")
        everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
        return search(
            entries.select(F.lit(0).alias("table"), part.alias("cell"), "ids", "vector"),
            some.select(F.lit(0).alias("table"), everywhere.alias("cell"), "query", "vector"),
        )

    sample = searched.orderBy(F.xxhash64("query")).limit(SAMPLE_QUERIES).toArrow()
    cells = Cells(width, cuts, tables)
    if sample.num_rows:
        asked, names = _array(sample["vector"], width), sample["query"].combine_chunks()

        def compare_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Hits.joined([])
            for batch in batches:
                best = Hits.joined([best, largest_products(asked, batch, k + 1)]).best(k + 1)
            yield pa.RecordBatch.from_arrays(hits(names, best), ["query", "vec_id", "score"])

        exact = best_hits(entries.mapInArrow(compare_sample, found_schema))
        others = exact.select("query", F.explode("found.vec_id").alias("vec_id")).where("query <> vec_id")
        near = others.join(vectors, "vec_id").select("query", "vector").toArrow()
        if near.num_rows:
            owner = pc.index_in(near["query"], value_set=names).to_numpy()
            near = _array(near["vector"], width)
            while (needed := cells.probes_for(asked, owner, near, WANTED_RECALL)) is None and cuts > 1:
                cuts -= 1
                cells = Cells(width, cuts, tables)
            probes = max(probes, needed or len(cells.steps))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _array(batch["vector"], width)
            for table in range(tables if len(found) else 0):
                keys = pa.array(cells.of_rows(found, table))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), table, np.int32)), keys, batch["ids"], batch["vector"]],
                    ["table", "cell", "ids", "vector"],
                )

    def probing(some: DataFrame, probes: int) -> DataFrame:
        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                asked = _array(batch["vector"], width)
                for table in range(tables if len(asked) else 0):
                    keys = cells.of_queries(asked, table, bands, probes)
                    each = pa.array(np.repeat(np.arange(len(asked)), keys.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(keys.size, table, np.int32)), pa.array(keys.ravel()), batch["query"].take(each), batch["vector"].take(each)],
                        ["table", "cell", "query", "vector"],
                    )

        return some.mapInArrow(probe, f"table int, cell long, query long, vector {numbers}")

    kept = entries.select("ids", "vector").mapInArrow(index, f"table int, cell long, ids array<long>, vector {numbers}")
    best = search(kept, probing(searched, probes))
    for wider in (8 * probes, None):
        full = best.where(F.size("found") > k)
        short = materialize(searched.join(full, "query", "left_anti"))
        if not short.head(1):
            break
        best = full.unionByName(search(kept, probing(short, wider)) if wider else search_everywhere(short))
    answers = queries.join(searched, "vector").select(F.col("vec_id").alias("query_id"), "query").join(best, "query")
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("place", "f")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "f.vec_id", "f.score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read_dataset(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
