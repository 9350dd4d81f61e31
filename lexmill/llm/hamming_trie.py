"""Hamming-distance self-join of the keys within one task, using binary tries."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum node pairs per batch. Batches are processed depth first to bound memory use.
STEP_PAIRS = 2**15


class Tries(NamedTuple):
    """Path-compressed binary tries. Leaves (the keys) are stored first, then internal nodes.

    ``ones`` and ``zeros`` are masks of the bits shared by all keys under a node. ``height`` is
    the node's branching bit index plus one, or 0 for a leaf.
    """

    left: np.ndarray
    right: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray
    height: np.ndarray


def build_tries(keys: np.ndarray, is_first: np.ndarray) -> Tries:
    """Build a trie per group of distinct ascending keys; ``is_first`` marks each group's start.

    Each pair of adjacent keys gets an internal node at their most significant differing bit.
    """
    n_keys = len(keys)
    diff_masks = np.where(is_first[1:], np.uint64(0), keys[1:] ^ keys[:-1])
    for shift in (1, 2, 4, 8, 16, 32):
        diff_masks |= diff_masks >> shift
    split_heights = np.bitwise_count(diff_masks)
    height = np.concatenate([np.zeros(n_keys, np.uint8), split_heights])
    left, right = np.zeros((2, len(height)), np.int64)
    ones = np.resize(keys, len(height))
    zeros = np.resize(~keys, len(height))

    # Track the root and opposite end of the largest subtrie that starts or ends at each key.
    roots = np.arange(n_keys)
    other_end = np.arange(n_keys)
    for level in np.unique(split_heights[split_heights > 0]):
        splits = np.flatnonzero(split_heights == level)
        nodes = n_keys + splits
        low = roots[splits]
        high = roots[splits + 1]
        left[nodes], right[nodes] = low, high
        ones[nodes], zeros[nodes] = ones[low] & ones[high], zeros[low] & zeros[high]
        first = other_end[splits]
        last = other_end[splits + 1]
        roots[first] = roots[last] = nodes
        other_end[first], other_end[last] = last, first
    return Tries(left, right, ones, zeros, height)


def find_close_pairs(
    tries: Tries, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all leaf pairs in the same trie within Hamming distance ``max_distance``.

    Two keys diverge at exactly one node, so traversal starts from the children of every internal
    node. A pair is pruned once its known differing bits exceed ``max_distance``.
    """
    left, right, ones, zeros, height = tries
    internal_nodes = np.flatnonzero(height)
    stack = [(left[internal_nodes], right[internal_nodes])]
    while stack:
        a, b = stack.pop()
        if len(a) > STEP_PAIRS:
            stack += zip(np.array_split(a, 2), np.array_split(b, 2))
            continue
        is_close = (
            np.bitwise_count(ones[a] & zeros[b] | zeros[a] & ones[b]) <= max_distance
        )
        a, b = a[is_close], b[is_close]
        taller = np.where(height[a] >= height[b], a, b)
        other = a + b - taller
        are_leaves = height[taller] == 0
        if are_leaves.any():
            yield taller[are_leaves], other[are_leaves]
        taller = taller[~are_leaves]
        other = other[~are_leaves]
        if len(taller):
            stack.append(
                (np.concatenate([left[taller], right[taller]]), np.tile(other, 2))
            )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[roots] = parents[ancestors]
        roots = parents[roots]
    parents[nodes] = roots
    return roots


def find_spanning_edges(
    keys: np.ndarray, is_first: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a forest with the same connected components as the close pairs."""
    unique_keys, key_ids = np.unique(keys, return_inverse=True)
    parents = np.arange(len(unique_keys))
    for a, b in find_close_pairs(build_tries(keys, is_first), max_distance):
        a, b = key_ids[a], key_ids[b]
        while len(a):
            a = _find_roots(parents, a)
            b = _find_roots(parents, b)
            a, b = a[a != b], b[a != b]
            np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
    roots = unique_keys[_find_roots(parents, np.arange(len(unique_keys)))]
    return unique_keys[roots != unique_keys], roots[roots != unique_keys]
