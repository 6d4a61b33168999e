"""Whitened vectors against plain linear algebra, and refined eigenvectors of hard matrices."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tenantlens.llm.eigen import WIDE, refined_eigenvectors
from tenantlens.llm.whitening import whitened_components

VECTORS = "vec_id long, embedding array<double>, whitened string"


def test_components_equal_plain_linear_algebra(spark):
    make = np.random.default_rng(1)
    values = make.normal(size=(700, 12)) @ make.normal(size=(12, 12)) + 900
    rows = [(k // 2, v.tolist(), "x") for k, v in enumerate(values)]  # every id twice
    odd = [(-1, None, ""), (-2, [], ""), (-3, [1.0, None] * 6, ""), (-4, [math.nan] * 12, ""), (-5, [math.inf] * 12, ""), (-6, [1.0], "")]
    rows += [(None, values[0].tolist(), None)]
    found = whitened_components(spark.createDataFrame(rows + odd, VECTORS), 5).collect()
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in row[1]] for row in rows])
    n, total = len(x), x.sum(0)
    centred = x - total / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = np.abs(centred @ directions[:, ::-1] / np.sqrt(variances[::-1]))[:, :5]
    assert len(found) == 5 * n and {row.n for row in found} == {n} and found[0].identity_error < 1e-9
    by_id = lambda ids, numbers: sorted(zip([-1 if k is None else k for k in ids], np.round(numbers, 6).tolist()))
    for k in range(5):
        own = [row for row in found if row.component == k + 1]
        assert np.allclose(by_id([r.vec_id for r in own], [abs(r.whitened) for r in own]), by_id([r[0] for r in rows], expected[:, k]), atol=2e-6)
        assert own[0].explained == pytest.approx(variances[::-1][k] / variances.sum())
    exact = sorted(sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, total)) for row in x)
    assert sorted(int(row.deviation) for row in found if row.component == 1) == exact


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [1.0, 2.0], "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]])
def test_tables_without_variance_have_no_components(spark, rows):
    assert whitened_components(spark.createDataFrame(rows, VECTORS)).collect() == []


def test_constant_dimensions_have_no_component(spark):
    rows = [(k, [float(k), 7.0, float(k * k % 5)], "") for k in range(20)]
    found = whitened_components(spark.createDataFrame(rows, VECTORS)).collect()
    assert {row.component for row in found} == {1, 2} and found[0].identity_error < 1e-12


@pytest.mark.parametrize("values", [
    np.linspace(1, 50, 40), [1] * 8 + [2] * 8 + [3, 4], [5 + 1e-9 * k for k in range(6)] + [10, 11], [5 + 1e-9 * k for k in range(4)] + [5 + 1e-5, 5 + 2e-5, 9],
    np.exp(-np.arange(40) / 3), [0] * 4 + [1, 2], [0, 0]])
def test_refined_eigenvectors(values):
    size = len(values)
    basis = np.linalg.qr(np.random.default_rng(2).normal(size=(size, size)))[0].astype(WIDE)
    for _ in range(3):
        basis = basis + basis @ (np.eye(size, dtype=WIDE) - basis.T @ basis) / 2
    matrix = (basis * np.array(values, WIDE)) @ basis.T
    found, vectors = refined_eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-16 * max(1, np.max(values))
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-15 * max(1, np.max(values))
