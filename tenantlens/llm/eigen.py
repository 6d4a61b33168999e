"""Eigenvectors of a symmetric matrix, refined beyond double precision.

Single-precision eigenvectors are a cheap first guess. Each step of the refinement by
Ogita and Aishima multiplies them with a correction that comes from four matrix
products in extended precision, and squares their error. The correction divides by the
gap between two eigenvalues, which fails where they lie close together; there the
vectors of the cluster are turned by the eigenvectors of the matrix restricted to them.
"""

from __future__ import annotations

import numpy as np

WIDE = np.longdouble
#: Steps are few since each one squares the error; clusters within clusters take some more.
MOST_STEPS = 20


def _clusters(values: np.ndarray, least_gap: float) -> list[np.ndarray]:
    """Indices of eigenvalues that are linked by gaps of at most ``least_gap``, for two or more of them."""
    order = np.argsort(values)
    ends = np.flatnonzero(np.diff(values[order]) > least_gap) + 1
    return [group for group in np.split(order, ends) if len(group) > 1]


def _turned(matrix: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The basis of a cluster, turned to the eigenvectors of the matrix within its span."""
    part = basis.T @ matrix @ basis
    part -= np.eye(len(part), dtype=WIDE) * (np.trace(part) / len(part))
    width = np.abs(part).max()
    if width < 1e-17:  # equal eigenvalues: any basis will do
        return basis
    return basis @ np.linalg.eigh(((part + part.T) / (2 * width)).astype(float))[1].astype(WIDE)


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors in columns) of a symmetric matrix, by falling eigenvalue."""
    scale = np.abs(matrix).max() or 1
    matrix = matrix.astype(WIDE) / scale
    identity = np.eye(len(matrix), dtype=WIDE)
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(WIDE)
    last = np.inf
    for _ in range(MOST_STEPS):
        skew = identity - vectors.T @ vectors
        seen = vectors.T @ matrix @ vectors
        seen = (seen + seen.T) / 2  # rounding must not differ between the two sides of a small gap
        values = np.diag(seen) / (1 - np.diag(skew))
        error = float(np.linalg.norm((seen - np.diag(values)).astype(float)) + np.linalg.norm(skew.astype(float)))
        if error < 1e-18 * len(matrix) or last < 1e-15 * len(matrix) and error > last / 2:
            break
        last, least_gap = error, 2 * error
        gaps = values[None, :] - values[:, None]
        near = np.abs(gaps) <= least_gap
        change = np.where(near, skew / 2, (seen + values[None, :] * skew) / np.where(near, 1, gaps))
        vectors = vectors + vectors @ change
        for group in _clusters(values, least_gap):
            vectors[:, group] = _turned(matrix, vectors[:, group])
    values = np.diag(vectors.T @ matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, vectors[:, order]
