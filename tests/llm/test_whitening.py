"""Whitened embeddings against numpy, on small vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from faultlens.llm.bidiagonal import right_singular
from faultlens.llm.whitening import Whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"


def rows_of(vectors):
    return [(i, None if v is None else [None if x is None else float(x) for x in v], 7, "own") for i, v in enumerate(vectors)]


@pytest.mark.parametrize(
    "matrix",
    [
        np.triu(np.random.default_rng(1).normal(size=(40, 40))),
        np.eye(12) * 3,
        np.diag([5.0, 2, 2, 1, 1, 1, 0, 0]),
        np.vstack([np.random.default_rng(2).normal(size=(3, 9)), np.zeros((6, 9))]),
        np.diag(10.0 ** -np.arange(12)) @ np.linalg.qr(np.random.default_rng(3).normal(size=(12, 12)))[0],
        np.zeros((3, 3)),
        np.array([[-2.0]]),
    ],
    ids=["random", "all equal", "ties and zeros", "low rank", "graded", "zero", "single"],
)
def test_singular_vectors(matrix):
    values, vectors = right_singular(matrix)
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert np.allclose(np.sqrt(values), np.sqrt(want), rtol=1e-9, atol=1e-13 * max(1, want[0]))
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-12)
    assert np.allclose(matrix.T @ matrix @ vectors, vectors * values, atol=1e-12 * max(1, want[0]))


def test_components_equal_eigenvectors(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(300, 6)) @ np.diag([5, 4, 3, 2, 1, 0.5]) + 100
    usable = [*vectors, *vectors[:50]]
    odd = [None, [], [1, 2, 3, 4, 5, None], [1, 2, 3, 4, 5, float("nan")], [float("inf")] * 6, [1, 2], [1e30] * 6]
    got = whiten(spark.createDataFrame(rows_of([*usable, *odd]), SCHEMA).repartition(5), components=4).toPandas().sort_values("id")
    assert list(got["id"]) == list(range(350))
    grid = np.floor(64 * np.array(usable).astype("float32").astype(float)).astype(int)
    distinct = np.unique(grid, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = (grid - sums / n) @ directions[:, :1:-1] / np.sqrt(values[:1:-1])
    assert np.allclose(np.abs(np.stack(got["whitened"])), np.abs(want), atol=1e-9)
    assert [int(x) for x in got["deviation"]] == ((n * grid - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(got["explained"][0], values[:1:-1] / values.sum())
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9


def test_tables_without_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame(rows_of([None, []]), SCHEMA)).count() == 0
    same = whiten(spark.createDataFrame(rows_of([[1, 2], [1, 2]]), SCHEMA)).collect()
    assert [(r["id"], r["n"], r["deviation"], r["whitened"]) for r in sorted(same)] == [(0, 1, 0, []), (1, 1, 0, [])]


def test_distances_stay_exact_beyond_64_bits():
    grid = np.array([[2**31 - 1, 0], [-(2**31) + 1, 5]])
    fit = Whitening(10**6 + 3, np.array([123456789012, -77]), *[np.empty(0)] * 3)
    want = [sum((fit.n * int(x) - int(s)) ** 2 for x, s in zip(row, fit.sums)) for row in grid]
    assert fit.distances(grid) == want
