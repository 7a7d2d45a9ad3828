"""Whitening against plain exact arithmetic and a double-precision solver."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from douanier.llm import whitening


def matrix(rows: list[list[int]]) -> np.ndarray:
    return np.array(rows, dtype=object)


def symmetric(d: int, seed: int, rank: int | None = None) -> np.ndarray:
    factor = np.random.default_rng(seed).integers(-10 ** 6, 10 ** 6, (rank or d, d)).astype(object)
    return factor.T @ factor


def expected_polynomial(m: np.ndarray) -> list[int]:
    """Faddeev-LeVerrier, in fractions."""
    d, out = len(m), [1]
    part = np.array([[Fraction(0)] * d for _ in range(d)], dtype=object)
    for k in range(1, d + 1):
        part = m @ part + out[-1] * np.array([[Fraction(int(i == j)) for j in range(d)] for i in range(d)], dtype=object)
        out.append(-(m @ part).trace() / k)
    return [int(c) for c in reversed(out)]


def test_polynomial_is_exact(spark):
    # A zero where elimination looks for its pivot, a repeated root and a matrix of low rank.
    cases = [matrix([[2, 0, 1], [0, 3, 0], [1, 0, 2]]), matrix([[7]]), symmetric(9, 1), symmetric(9, 2, rank=3)]
    for m in cases:
        assert whitening.characteristic_polynomial(spark, m) == expected_polynomial(m)


def test_roots_and_components_of_close_and_equal_roots():
    # Roots 5, 5, 3 and 0, which is no component.
    roots, bits = whitening.largest_roots([0, -75, 55, -13, 1], 8)
    assert [round(r / (1 << bits), 12) for r in roots] == [5, 5, 3]
    m = matrix([[10 ** 12, 1, 0], [1, 10 ** 12, 0], [0, 0, 5 * 10 ** 11]])
    roots, bits = whitening.largest_roots(expected_polynomial(m), 3)
    assert [r - (v << bits) for r, v in zip(roots, (10 ** 12 + 1, 10 ** 12 - 1, 5 * 10 ** 11))] <= [1, 1, 1]
    axes = whitening.components(m, roots, bits)
    half = math.sqrt(0.5)
    assert np.allclose(np.abs(axes), [[half, half, 0], [half, half, 0], [0, 0, 1]], atol=1e-15)


def test_whitening_equals_a_solver_on_all_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(600, 12)) * np.geomspace(3, 0.1, 12) @ rng.normal(size=(12, 12)) + 50).tolist()
    odd = [None, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1.0], []]
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd + vectors[:1])],
                               "vec_id long, embedding array<double>, n string").repartition(5)
    rows = whitening.whiten(df).collect()
    x = np.floor(np.array(vectors + vectors[:1]) * 1024).astype(np.int64) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = centred @ axes / np.sqrt(values)
    assert len(rows) == 8 * n and {r.n for r in rows} == {n} and rows[0].identity_error < 1e-9
    sign = {}
    for r in rows:
        i = r.vec_id if r.vec_id < 600 else 0
        k = r.component - 1
        sign.setdefault(k, np.sign(r.whitened * want[i, k]))
        assert abs(r.whitened * sign[k] - want[i, k]) < 1e-8
        assert abs(r.explained - values[k] / values.sum()) < 1e-12
        assert int(r.deviation) == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[i], x.sum(axis=0)))


def test_immense_entries_and_nothing_to_whiten(spark):
    schema = "vec_id long, embedding array<double>"
    large = [(1, [4e12, 1.0]), (2, [-4e12, 2.0]), (3, [1e12, 7.0])]
    rows = whitening.whiten(spark.createDataFrame(large, schema)).collect()
    assert {r.component for r in rows} == {1, 2} and rows[0].identity_error < 1e-4
    assert whitening.whiten(spark.createDataFrame([], schema)).collect() == []
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], schema)).collect() == []
