"""Whitening against numpy's own decompositions, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlens.llm import whitening

RANDOM = np.random.default_rng(11)


@pytest.mark.parametrize("made", [
    RANDOM.normal(size=(40, 40)),
    np.triu(RANDOM.normal(size=(30, 30))) * 10.0 ** -np.arange(30),      # values over thirty orders of magnitude
    RANDOM.normal(size=(20, 5)) @ RANDOM.normal(size=(5, 20)),           # most values zero
    np.diag([3.0, 3, 3, 2, 2, 1, 0, 0]),                                 # repeated values
    np.eye(6), np.zeros((4, 4)), np.array([[2.0]]), np.ones((7, 7)),
])
def test_principal_vectors(made):
    values, vectors = whitening.principal(made, 16)
    whole = np.linalg.svd(made, compute_uv=False) ** 2
    whole = whole[whole > whole[0] * 1e-26][:16] if whole[0] else whole[:0]
    assert len(values) == len(whole)
    np.testing.assert_allclose(values, whole, rtol=1e-9)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    for value, v in zip(values, vectors.T):
        np.testing.assert_allclose(made.T @ (made @ v), value * v, atol=1e-13 * whole[0])


def test_squared_singular_values_of_graded_matrices():
    a, b = 10.0 ** -np.arange(12), 10.0 ** -np.arange(0.5, 11)
    found = np.sort(whitening.dqds(a ** 2, b ** 2))
    bidiagonal = np.diag(a) + np.diag(b, 1)
    assert np.isclose(np.sqrt(found).prod(), a.prod(), rtol=1e-10)  # the determinant, which small values decide
    np.testing.assert_allclose(np.sqrt(found[-4:]), np.linalg.svd(bidiagonal, compute_uv=False)[3::-1], rtol=1e-12)


def test_whitened_vectors(spark):
    mix = RANDOM.normal(size=(20, 20))
    rows = [(i, (RANDOM.normal(size=20) @ mix).tolist()) for i in range(300)]
    rows += [(400 + i, rows[7][1]) for i in range(40)] + [(7, rows[7][1]), (None, rows[8][1])]
    bad = [(500, None), (501, []), (502, [None] * 20), (503, [float("nan")] * 20), (504, [float("inf")] + [0.0] * 19)]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").withColumn("x", F.lit("other"))
    found = whitening.whiten(vectors.repartition(5)).collect()
    x = {i: np.floor(64 * np.array(v)).astype(np.int64) + 1_000_000 for i, v in rows}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 16 * len(rows)
    signs = {}
    for r in found:
        k, own = r["component"] - 1, x[r["vec_id"]]
        assert r["n"] == n == 300 and r["deviation"] == int(((n * own - total) ** 2).sum())
        wanted = (own - total / n) @ axes[:, k] / np.sqrt(values[k])
        sign = signs.setdefault(k, np.sign(wanted * r["whitened"]))
        assert abs(r["whitened"] - sign * wanted) < 1e-8
        assert abs(r["explained"] / (values[k] / values.sum()) - 1) < 1e-9 and r["identity_error"] < 1e-9


def test_vectors_without_variance_give_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    two = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0])], schema)).collect()
    assert sorted((r["vec_id"], r["component"], abs(round(r["whitened"], 9))) for r in two) == [(1, 1, 1.0), (2, 1, 1.0)]
