"""Whitening against plain numpy and exact integers, on small invented vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from airgrid.llm import whitening

SCHEMA = "id long, vector array<long>, n int, length int"


def rows_of(vectors):
    return [(2**53 + 1 + i if i else None, v, 0, 0) for i, v in enumerate(vectors)]


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(3)
    made = (rng.standard_normal((300, 6)) * [900, 500, 500, 90, 7, 1]).astype(int) + 100_000
    made[:, 5] = made[:, 4]  # one dimension repeats another, so only five components are left
    vectors = made.tolist() + [made[0].tolist(), None, [], [1, None, 3, 4, 5, 6]]
    got = whitening.whiten(spark.createDataFrame(rows_of(vectors), SCHEMA), 8).collect()
    used = np.array(vectors[:301])
    centred = used - used.mean(axis=0)
    spread, directions = np.linalg.eigh(centred.T @ centred / len(used))
    want = (centred @ directions / np.sqrt(np.maximum(spread, 1e-30)))[:, ::-1][:, :5]
    by_id = {r.id: r for r in got}
    assert len(got) == 301 and set(by_id) == {None, *(2**53 + 1 + i for i in range(1, 301))}
    found = np.array([by_id[2**53 + 1 + i if i else None].whitened for i in range(301)])
    assert np.abs(np.abs(found) - np.abs(want)).max() < 1e-9
    assert np.abs(found.T @ found / 301 - np.eye(5)).max() < 1e-9
    sums = used.sum(axis=0).tolist()
    for i in (0, 17):
        exact = sum((301 * x - s) ** 2 for x, s in zip(vectors[i], sums))
        assert int(by_id[2**53 + 1 + i if i else None].deviation) == exact
    assert {r.n for r in got} == {301} and max(r.identity_error for r in got) < 1e-9
    assert got[0].explained == pytest.approx((spread / spread.sum())[::-1][:5])


def test_degenerate_and_large_vectors(spark):
    def run(vectors):
        return whitening.whiten(spark.createDataFrame(rows_of(vectors), SCHEMA)).collect()

    assert run([]) == []
    assert [r.whitened for r in run([[5, 5]] * 3)] == [[]] * 3
    corners = [[0, 0, 0], [2, 0, 0], [0, 2, 0], [0, 0, 2], [2, 2, 0], [2, 0, 2], [0, 2, 2], [2, 2, 2]]  # one variance, three times
    turned = np.array([r.whitened for r in run(corners)])
    assert np.abs(turned.T @ turned / 8 - np.eye(3)).max() < 1e-12
    mixed = run([[1], [3], [1, 2], [3, 5], [4, 4]])
    assert sorted(r.n for r in mixed) == [2, 2, 3, 3, 3] and sorted(len(r.whitened) for r in mixed) == [1, 1, 2, 2, 2]
    far = run([[2**60, 1], [-(2**60), 2], [0, 5]])
    assert np.abs(np.cov(np.array([r.whitened for r in far]).T, bias=True) - np.eye(2)).max() < 1e-9


def test_polynomial_and_roots_are_exact(spark):
    matrix = np.diag([7, 7, 3, 1, 0, 0]).astype(object)
    turn = np.array([[1, 2, 0, 1, 0, 0], [0, 1, 1, 0, 0, 3], [0, 0, 1, 4, 0, 0], [0, 0, 0, 1, 2, 0], [0, 0, 0, 0, 1, 1], [0, 0, 0, 0, 0, 1]])
    inverse = np.rint(np.linalg.inv(turn)).astype(int).astype(object)
    polynomial = whitening.characteristic_polynomial(spark, turn.astype(object) @ matrix @ inverse)
    assert polynomial == [0, 0, 147, -238, 108, -18, 1]  # x^2 (x - 1) (x - 3) (x - 7)^2
    unit = 2**whitening.FRACTION
    assert whitening.largest_roots(polynomial, 19, 8) == [7 * unit, 7 * unit, 3 * unit, unit]


def test_only_finite_vectors_become_whole_numbers(spark):
    made = [([0.5, -0.001],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), ([None, 1.0],), (None,), ([],)]
    whole = spark.createDataFrame(made, "v array<float>").select(whitening.whole_numbers(F.col("v"), 1_024, 100))
    assert [r[0] for r in whole.collect()] == [[612, 98], None, None, None, None, []]
