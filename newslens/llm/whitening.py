"""Whitening of embeddings through the singular values of a bidiagonal matrix.

Whitened vectors have uncorrelated components of variance one. The covariance
matrix is never formed, so small variances keep their precision:

1. Tasks reduce their centred rows to triangular factors (QR), which are joined
   in rounds until one is left. It is as large as the vectors are long, whatever the number of rows.
2. Householder reflections turn it into a bidiagonal matrix.
3. The dqds algorithm finds that matrix's singular values to full relative accuracy.
4. Twisted factorisations give the direction that belongs to each value.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.session import fresh_path, materialize
from newslens.sources.tables import read_dataset

#: Steps per unit and offset of the whole numbers that vectors are rounded to.
STEPS, OFFSET = 64, 1_000_000
#: Entries beyond this size can't be rounded to such steps and summed without loss.
LARGEST_ENTRY = 1e12
JOINED_FACTORS = 64
EPS = np.finfo(float).eps
#: Singular values this close to the next one, as a share, need their directions made orthogonal.
CLOSE = 1e-3


def triangular_factor(rows: np.ndarray) -> np.ndarray:
    """R of a QR factorisation, square even if there are fewer rows than columns."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of B, and orthogonal V, with ``r = U B V^T``."""
    a, n = r.astype(float), r.shape[1]
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(w)
        return w / size if size else None

    for k in range(n):
        if (w := reflector(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k < n - 2 and (w := reflector(a[k, k + 1 :])) is not None:
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One differential qd step: the new arrays and the pivots, or None if ``shift`` exceeds the smallest value."""
    d, new_q, new_e, pivots = q[0] - shift, [], [], []
    for k in range(len(e)):
        if d < 0:
            return None
        pivots.append(d)
        total = d + e[k]
        share = q[k + 1] / total if total else 0.0
        new_q.append(total)
        new_e.append(e[k] * share)
        d = d * share - shift if total else q[k + 1] - shift
    if d < 0:
        return None
    return new_q + [d], new_e, pivots + [d]


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, in falling order, by dqds.

    Each step subtracts a shift below the smallest value left. The pivots of a step
    without shift bound that value from both sides, so larger shifts are tried
    first and one that is surely small enough last.
    """
    found: list[float] = []
    parts = [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in above], 0.0)]
    while parts:
        q, e, taken = parts.pop()
        while q:
            if len(q) == 1:
                found.append(taken + q[0])
                break
            cut = next((k for k in reversed(range(len(e))) if e[k] <= EPS**2 * (taken + min(q[k], q[k + 1])) or e[k] < 1e-300), None)
            if cut is not None:
                parts.append((q[: cut + 1], e[:cut], taken))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            q, e, pivots = _dqds(q, e, 0.0)
            high = min(pivots)
            low = 1 / sum(1 / d for d in pivots) if high > 0 else 0.0
            for shift in (high * (1 - 1e-9), high - (high - low) / 16, (high + low) / 2, low * (1 - 1e-12), 0.0):
                if (stepped := _dqds(q, e, shift)) is not None:
                    q, e, _ = stepped
                    taken += shift
                    break
    return np.sort(np.maximum(found, 0.0))[::-1]


def _twisted(q: np.ndarray, e: np.ndarray, beside: np.ndarray, value: float) -> np.ndarray:
    """The direction of the squared singular value ``value``: factorised from both ends to where they fit best.

    ``q`` and ``e`` are the squares of the diagonal and of what stands above it, ``beside`` their products.
    """
    n = len(q)
    from_top, from_end = np.empty(n), np.empty(n)
    down, up = np.empty(n), np.empty(n)
    safe = lambda x: x if abs(x) > 1e-300 else 1e-300
    from_top[0], from_end[-1] = -value, q[-1] - value
    for k in range(n - 1):
        down[k] = safe(from_top[k] + q[k])
        from_top[k + 1] = e[k] * (from_top[k] / down[k]) - value
        j = n - 1 - k
        up[j] = safe(from_end[j] + e[j - 1])
        from_end[j - 1] = q[j - 1] * (from_end[j] / up[j]) - value
    meet = int(np.argmin(np.abs(from_top + from_end + value)))
    z = np.zeros(n)
    z[meet] = 1.0
    for k in range(meet - 1, -1, -1):
        z[k] = -beside[k] / down[k] * z[k + 1]
    for k in range(meet + 1, n):
        z[k] = -beside[k - 1] / up[k] * z[k - 1]
    return z / np.linalg.norm(z)


def _inverse_step(q: np.ndarray, e: np.ndarray, value: float, start: np.ndarray) -> np.ndarray:
    """Solves (B^T B - value) z = start by elimination with row exchanges, for directions that lie close."""
    n = len(q)
    rows = np.zeros((n, 3))
    right = start.copy()
    tiny = EPS * max(np.abs(q).max(), 1e-300)
    current = np.array([q[0] - value, e[0] if n > 1 else 0.0, 0.0])
    for k in range(n - 1):
        below = np.array([e[k], q[k + 1] - value, e[k + 1] if k + 2 < n else 0.0])
        if abs(below[0]) > abs(current[0]):
            current, below = below, current
            right[k], right[k + 1] = right[k + 1], right[k]
        rows[k] = current
        factor = below[0] / (current[0] or tiny)
        rest = below - factor * current
        right[k + 1] -= factor * right[k]
        current = np.array([rest[1], rest[2], 0.0])
    rows[-1] = current
    z = np.zeros(n + 2)
    for k in range(n - 1, -1, -1):
        z[k] = (right[k] - rows[k, 1] * z[k + 1] - rows[k, 2] * z[k + 2]) / (rows[k, 0] or tiny)
    return z[:n] / np.linalg.norm(z[:n])


def right_singular_vectors(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray, count: int) -> np.ndarray:
    """Unit directions, a column each, of the ``count`` largest of all ``squares``."""
    beside = diagonal[:-1] * above
    q = diagonal**2
    q[1:] += above**2
    found: list[np.ndarray] = []
    rng = np.random.default_rng(7)
    group = 0
    for i in range(count):
        if i and squares[i - 1] - squares[i] > CLOSE * squares[i - 1]:
            group = i
        z = _twisted(diagonal**2, above**2, beside, squares[i])
        if i > group:  # directions of nearly equal values: keep what is new, then let the matrix settle it
            z = rng.standard_normal(len(q))
            for _ in range(4):
                for other in found[group:] * 2:
                    z = z - (other @ z) * other
                z = _inverse_step(q, beside, squares[i], z / np.linalg.norm(z))
            for other in found[group:] * 2:
                z = z - (other @ z) * other
            z /= np.linalg.norm(z)
        found.append(z)
    return np.array(found).reshape(count, len(q)).T


class Whitening(NamedTuple):
    """What turns vectors of whole numbers into whitened ones."""

    vectors: int  # distinct vectors it was fitted on
    sums: np.ndarray  # of each dimension
    directions: np.ndarray  # a column per component
    deviations: np.ndarray  # the standard deviation along each
    explained: np.ndarray  # the share of all variance along each

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x * self.vectors - self.sums) / self.vectors

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / self.deviations


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0), dtype=np.int64)


def rounded_vectors(vectors: DataFrame, column: str = "embedding", id_column: str = "vec_id") -> DataFrame:
    """(vec_id, x array<long>) of all usable rows, every entry rounded down to a 64th and moved up by a million.

    Left out are null and empty vectors, those with an entry that is null, not finite or
    larger than 1e12, and those of another length than most vectors have.
    """
    entries = F.transform(column, lambda c: c.cast("double"))
    usable = F.coalesce(F.forall(entries, lambda c: F.coalesce(F.abs(c) <= LARGEST_ENTRY, F.lit(False))), F.lit(False))
    # NaN counts as larger than every number here, so it fails the bound too.
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), entries.alias("c")).where(usable & (F.size("c") > 0))
    lengths = rows.groupBy(F.size("c").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head(1)
    same = rows.where(F.size("c") == (lengths[0]["length"] if lengths else 0))
    return same.select("vec_id", F.transform("c", lambda c: F.floor(c * STEPS) + OFFSET).alias("x"))


def _joined_factor(fit_list: DataFrame, sums: np.ndarray, n: int) -> np.ndarray:
    """R of all centred rows, joined from the factors of the tasks in rounds."""
    size = len(sums)

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, size))
        for batch in batches:
            if batch.num_rows:
                r = triangular_factor(np.vstack([r, (_matrix(batch["x"]) * n - sums) / n]))
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([r.reshape(-1)], pa.list_(pa.float64()))], ["r"])

    def of_factors(key, table: pa.Table) -> pa.Table:
        r = triangular_factor(_matrix(table["r"].combine_chunks()).reshape(-1, size))
        return pa.table({"r": pa.array([r.reshape(-1)], pa.list_(pa.float64()))})

    factors = materialize(fit_list.mapInArrow(of_rows, "r array<double>"))
    while (count := factors.count()) > JOINED_FACTORS:
        groups = -(-count // JOINED_FACTORS)
        dealt = factors.select(F.pmod(F.xxhash64("r"), F.lit(groups)).alias("group"), "r")
        factors = materialize(dealt.groupBy("group").applyInArrow(of_factors, "r array<double>"))
    return triangular_factor(np.array([r["r"] for r in factors.collect()]).reshape(-1, size))


def fit(fit_list: DataFrame, components: int) -> Whitening:
    """The whitening of (x array<long>), a row per distinct vector; read twice, so it should be stored.

    Components without variance are left out.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = _matrix(batch["x"]).sum(axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(totals)), pa.int32()), pa.array(totals), pa.array([batch.num_rows] * len(totals), pa.int64())],
                ["dimension", "total", "rows"],
            )

    added = fit_list.mapInArrow(sums, "dimension int, total long, rows long").groupBy("dimension")
    totals = sorted(added.agg(F.sum("total").alias("total"), F.sum("rows").alias("rows")).collect())
    if not totals:
        return Whitening(0, np.zeros(0, dtype=np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    n, total = totals[0]["rows"], np.array([t["total"] for t in totals])
    diagonal, above, v = bidiagonalise(_joined_factor(fit_list, total, n))
    squares = squared_singular_values(diagonal, above)
    count = int(np.sum(squares[:components] > squares[:1] * len(squares) * EPS**1.5))
    return Whitening(
        n, total, v @ right_singular_vectors(diagonal, above, squares, count), np.sqrt(squares[:count] / n), squares[:count] / squares.sum()
    )


def identity_error(fit_list: DataFrame, whitening: Whitening) -> float:
    """How far the whitened fit list's covariance lies from the identity, at its worst entry."""
    count = len(whitening.deviations)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                z = whitening.whiten(_matrix(batch["x"]))
                yield pa.RecordBatch.from_arrays([pa.array(range(count * count), pa.int32()), pa.array((z.T @ z).reshape(-1))], ["entry", "total"])

    if not count:
        return 0.0
    summed = fit_list.mapInArrow(products, "entry int, total double").groupBy("entry").agg(F.sum("total").alias("total"))
    covariance = np.array([r["total"] for r in sorted(summed.collect())]).reshape(count, count) / whitening.vectors
    return float(np.abs(covariance - np.eye(count)).max())


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error), a row per usable vector and component.

    The whitening is fitted on every distinct vector once, so copies don't weigh more;
    ``n`` is their number. ``deviation`` is the sum of ``(n * x - sum)^2`` over the dimensions,
    exact. Components are numbered from 1 by falling variance; ``explained`` is their
    share of it. Repeated rows stay repeated. Unusable vectors (see
    ``rounded_vectors``) have no rows, nor has an empty table or one whose vectors are all equal.
    """
    spark = vectors.sparkSession
    rounded = rounded_vectors(vectors)
    stored = fresh_path(spark, "whitening")
    rounded.select("x").distinct().write.parquet(stored)
    fit_list = spark.read.parquet(stored)
    whitening = fit(fit_list, components)
    error, count = identity_error(fit_list, whitening), len(whitening.deviations)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not count or not batch.num_rows:
                continue
            x, rows = _matrix(batch["x"]), np.repeat(np.arange(batch.num_rows), count)
            apart = x * whitening.vectors - whitening.sums
            if float(np.abs(apart).max()) ** 2 * x.shape[1] >= 2.0**63:
                apart = apart.astype(object)  # whole numbers of any size
            deviation = pa.array((apart * apart).sum(axis=1).tolist(), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                    deviation.take(pa.array(rows)),
                    pa.array(whitening.whiten(x).reshape(-1)),
                    pa.array(np.tile(whitening.explained, batch.num_rows)),
                ],
                ["vec_id", "component", "deviation", "whitened", "explained"],
            )

    found = rounded.mapInArrow(run, "vec_id long, component int, deviation decimal(38,0), whitened double, explained double")
    return found.select(
        "vec_id", "component", F.lit(whitening.vectors).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen leading whitened components of all embeddings; a deviation beyond a long is null."""
    found = whiten(read_dataset(spark, data_dir, "embeddings"), components=16)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
