"""Whitened embeddings against a direct eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import whitening

ROWS = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("kind", ["plain", "copies", "flat", "few", "far"])
def test_spectrum_equals_direct_decomposition(kind):
    rng = np.random.default_rng(1)
    rows = np.round(rng.normal(size=(6 if kind == "few" else 200, 12)) * 20)
    if kind == "copies":
        rows[20:150] = rows[0]
    if kind == "flat":
        rows[:, 2], rows[:, 5] = 3, rows[:, 4]
    if kind == "far":
        rows += 1_000_000
    parts = [whitening.Spectrum.empty(12) for _ in range(3)]
    for k, row in enumerate(rows):
        parts[k % 3].add(row)
    joined = parts[0]
    for part in [*parts[1:], whitening.Spectrum.empty(12)]:
        joined.join(part)
    away = rows - rows.mean(axis=0)
    want, scale = away.T @ away, (away ** 2).sum()
    assert np.allclose(joined.vectors * joined.values @ joined.vectors.T, want, atol=1e-10 * scale)
    assert np.allclose(joined.vectors.T @ joined.vectors, np.eye(12), atol=1e-12)
    assert np.allclose(joined.values, np.linalg.eigvalsh(want), atol=1e-10 * scale) and joined.n == len(rows)


def test_roots_between_close_poles():
    poles, weights = np.array([1.0, 1.0 + 1e-12, 2.0, 5.0]), np.array([1e-3, 2.0, 1e-18, 4.0])
    apart = whitening.secular_roots(poles, weights)
    roots = poles - np.diagonal(apart)
    assert (roots >= poles).all() and (roots[:-1] <= poles[1:]).all()
    assert np.allclose(roots, np.linalg.eigvalsh(np.diag(poles) + np.outer(weights ** 0.5, weights ** 0.5)))


def test_whitened_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(90, 6)) * [1, 2, 3, 4, 5, 6]
    rows = [(k, row.tolist()) for k, row in enumerate(vectors)]
    odd = [(100, None), (101, []), (102, [1.0] * 5), (103, [float("nan")] * 6), (104, [1.0, None, 1.0, 1.0, 1.0, 1.0]),
           (105, [float("-inf")] * 6)]
    table = spark.createDataFrame(rows + odd, ROWS).repartition(5).withColumns({c: F.lit("x") for c in ("x", "n", "at")})
    got = whitening.whiten(table, components=4).orderBy("vec_id", "component").collect()
    assert [(r["vec_id"], r["component"]) for r in got] == [(k, c) for k in range(90) for c in range(1, 5)]
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in row] for row in vectors.tolist()])
    away = (len(x) * x - x.sum(axis=0)) / len(x)
    values, axes = np.linalg.eigh(away.T @ away / len(x))
    want = (away @ axes / np.sqrt(values))[:, ::-1][:, :4]
    assert np.allclose(np.abs(np.reshape([r["whitened"] for r in got], (90, 4))), np.abs(want), atol=1e-9)
    assert [r["deviation"] for r in got[::4]] == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose([r["explained"] for r in got[:4]], values[::-1][:4] / values.sum())
    assert {r["n"] for r in got} == {90} and 0 <= got[0]["identity_error"] < 1e-9


def test_vectors_without_spread(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (1, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, ROWS)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(None, [1.0, 2.0]), (2, [2.0, 4.0]), (2, [3.0, 6.0])], ROWS)).collect()
    assert len(line) == 3 and all(abs(r["explained"] - 1) < 1e-12 for r in line)
