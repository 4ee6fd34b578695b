"""Whitened components against an eigendecomposition, and the solver against a library's singular values."""

import numpy as np
import pytest

from newslens.llm import whitening


def made_up_vectors(rng, rows, size):
    return rng.standard_normal((rows, size)) @ rng.standard_normal((size, size)) / 8


@pytest.mark.parametrize("kind", ["mixed", "one column", "equal spread", "repeated columns", "falling", "close groups"])
def test_singular_values_and_directions(kind):
    rng = np.random.default_rng(1)
    a = rng.standard_normal((300, 1 if kind == "one column" else 24))
    if kind in ("equal spread", "close groups"):
        a = np.linalg.qr(a)[0] * (np.repeat([5, 3, 2, 1], 6) if kind == "close groups" else 1)
    if kind == "repeated columns":
        a[:, 12:] = a[:, :12]
    if kind == "falling":
        a = a * 10.0 ** -np.arange(24)
    r = whitening.triangular_factor(a)
    diagonal, above, v = whitening.bidiagonalise(r)
    squares = whitening.squared_singular_values(diagonal, above)
    expected = np.linalg.svd(r, compute_uv=False)
    count = min(12, len(squares))
    assert np.sqrt(squares) == pytest.approx(expected, rel=1e-10, abs=1e-14 * expected[0])
    z = v @ whitening.right_singular_vectors(diagonal, above, squares, count)
    assert np.abs(z.T @ z - np.eye(count)).max() < 1e-12
    assert np.abs(r.T @ (r @ z) - z * squares[:count]).max() < 1e-13 * squares[0]


def test_rows_match_plain_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "JOINED_FACTORS", 2)  # so that several rounds are needed
    vectors = made_up_vectors(np.random.default_rng(2), 400, 20)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[3].tolist(), None) for i in range(150)] + [rows[5]] * 2 + [(None, vectors[9].tolist(), "x")]
    odd = [None, [], [1.0] * 19 + [None], [1.0] * 19 + [float("nan")], [float("-inf")] + [0.0] * 19, [1.0] * 3, [1e300] * 20]
    rows += [(5000 + i, v, "x") for i, v in enumerate(odd)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string").repartition(7)
    got = whitening.whiten(docs, components=16).collect()

    x = np.floor(vectors * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (distinct * n - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    assert len(got) == 16 * (400 + 150 + 2 + 1)
    assert {r["identity_error"] for r in got} == {got[0]["identity_error"]} and got[0]["identity_error"] < 1e-9
    signs = {}
    for r in got:
        at = {None: 9}.get(r["vec_id"], 3 if r["vec_id"] is None or r["vec_id"] >= 1000 else r["vec_id"])
        c = r["component"] - 1
        expected = (x[at] - sums / n) @ directions[:, c] / np.sqrt(values[c])
        assert r["n"] == n and int(r["deviation"]) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[at], sums))
        assert r["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-9)
        if abs(expected) > 1e-3:
            assert signs.setdefault(c, np.sign(expected * r["whitened"])) == np.sign(expected * r["whitened"])
        assert abs(r["whitened"]) == pytest.approx(abs(expected), abs=1e-7)


def test_tables_without_variance(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert whitening.whiten(empty).count() == 0
    equal = spark.createDataFrame([(i, [0.5, 0.25]) for i in range(4)], "vec_id long, embedding array<float>")
    assert whitening.whiten(equal).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(4)], "vec_id long, embedding array<float>")
    assert {r["component"] for r in whitening.whiten(line).collect()} == {1}
