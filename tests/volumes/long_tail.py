"""Synthetic unit vectors in which a few terms are shared and most are unique to one title."""

from __future__ import annotations

import numpy as np

N_TITLES, N_SHARED, N_TERMS = 30, 10, 12_010
VECTORS_SCHEMA = "title string, term string, weight double"

MATRIX = np.random.default_rng(0).random((N_TITLES, N_TERMS))
MATRIX[:, N_SHARED:] *= (
    np.arange(N_TERMS - N_SHARED) % N_TITLES == np.arange(N_TITLES)[:, None]
)
MATRIX /= np.linalg.norm(MATRIX, axis=1, keepdims=True)
ENTRIES = [(str(i), str(j), float(MATRIX[i, j])) for i, j in np.argwhere(MATRIX)]


def stack_vectors(vectors: dict) -> np.ndarray:
    """Stack vectors into a matrix, ordered by the numeric value of their keys."""
    return np.array([vectors[str(i)] for i in range(len(vectors))])
