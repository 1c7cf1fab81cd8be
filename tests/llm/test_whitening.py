"""Whitened embeddings beside NumPy's covariance and eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from orderflow.llm.whitening import whitened_vectors

SCHEMA = "vec_id long, embedding array<double>, block int, first string"


def _rows(spark, vectors):
    table = spark.createDataFrame([(k, v, 1, "x") for k, v in enumerate(vectors)], SCHEMA)
    return sorted(whitened_vectors(table).collect(), key=lambda row: row["vec_id"])


def test_equals_numpy_with_repeats_and_unusable_rows(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(60, 6)) * [5, 3, 2, 1, 1, 1]
    many = [*vectors.tolist(), *[vectors[0].tolist()] * 40]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1e30] * 6, [1.0, 2.0]]
    rows = _rows(spark, many + odd)
    assert [row["vec_id"] for row in rows] == list(range(100))

    x = np.floor(np.array(many) * 256).astype(int)
    fit = x[:60]
    total = fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - total / 60) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    got = np.array([row["whitened"] for row in rows])
    assert np.abs(got) == pytest.approx(np.abs(expected), abs=1e-9)
    assert [int(row["deviation"]) for row in rows] == ((60 * x - total) ** 2).sum(axis=1).tolist()
    assert rows[0]["explained"] == pytest.approx(values[:-5:-1] / values.sum())
    assert {row["n"] for row in rows} == {60} and rows[0]["identity_error"] < 1e-9


def test_large_deviations_stay_exact(spark):
    rows = _rows(spark, [[1e15, 0.0], [-1e15, 1.0], [3.0, 7.0]])
    x = [[256 * 10**15, 0], [-256 * 10**15, 256], [768, 1792]]
    total = [sum(column) for column in zip(*x)]
    assert [int(row["deviation"]) for row in rows] == [sum((3 * a - s) ** 2 for a, s in zip(v, total)) for v in x]


def test_no_variance_gives_no_components(spark):
    rows = _rows(spark, [[1.0, 2.0]] * 3)
    assert [(row["vec_id"], row["whitened"], row["explained"], row["n"], row["deviation"]) for row in rows] == [
        (k, [], [], 1, 0) for k in range(3)
    ]


def test_flat_directions_are_left_out(spark):
    rows = _rows(spark, [[1.0, 1.0, 5.0], [2.0, 2.0, 5.0], [4.0, 4.0, 5.0]])
    assert {len(row["whitened"]) for row in rows} == {1}


@pytest.mark.parametrize("vectors", [[], [None, []]])
def test_tables_without_vectors_give_no_rows(spark, vectors):
    assert _rows(spark, vectors) == []
