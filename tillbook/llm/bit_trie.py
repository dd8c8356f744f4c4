"""Hamming distance self-join of 64-bit fingerprints, by traversing pairs of trie nodes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillbook.llm.workers import mark_run_starts

_MAX_FRONTIER = 1 << 16


def find_near_pairs(
    values: np.ndarray, roots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of index pairs in the same trie that are within `max_distance` bits.

    `roots` holds the start index of each trie, whose values must be distinct, unsigned and sorted.
    A node is then an index range, split into children where the next bit changes from 0 to 1.
    Starting from each root paired with itself, each node pair is expanded into its child pairs.
    Pairing opposite branches adds 1 to the distance, and pairs over `max_distance` are pruned.
    """
    zero_prefix_counts = np.zeros((64, len(values) + 1), np.int32)
    for bit in range(64):
        np.cumsum(
            (values >> np.uint64(bit)) & np.uint64(1) == 0,
            out=zero_prefix_counts[bit, 1:],
        )

    ends = np.append(roots[1:], len(values))
    stack = [(63, np.stack([roots, ends, roots, ends, np.zeros_like(roots)]))]
    while stack:
        bit, pairs = stack.pop()
        low_a, high_a, low_b, high_b, distances = pairs
        is_leaf_pair = (high_a - low_a == 1) & (high_b - low_b == 1)
        idx_a = low_a[is_leaf_pair]
        idx_b = low_b[is_leaf_pair]
        is_match = (idx_a != idx_b) & (
            np.bitwise_count(values[idx_a] ^ values[idx_b]) <= max_distance
        )
        if is_match.any():
            yield idx_a[is_match], idx_b[is_match]
        if is_leaf_pair.all():
            continue

        low_a, high_a, low_b, high_b, distances = pairs[:, ~is_leaf_pair]
        zero_counts = zero_prefix_counts[bit]
        mid_a = low_a + zero_counts[high_a] - zero_counts[low_a]
        mid_b = low_b + zero_counts[high_b] - zero_counts[low_b]
        # A node paired with itself produces two mirrored child pairs, so prune one of them.
        mirror_distances = np.where(low_a == low_b, max_distance + 1, distances + 1)
        children = np.concatenate(
            [
                [low_a, mid_a, low_b, mid_b, distances],
                [mid_a, high_a, mid_b, high_b, distances],
                [low_a, mid_a, mid_b, high_b, distances + 1],
                [mid_a, high_a, low_b, mid_b, mirror_distances],
            ],
            axis=1,
        )
        low_a, high_a, low_b, high_b, distances = children
        children = children[
            :, (low_a < high_a) & (low_b < high_b) & (distances <= max_distance)
        ]
        for start in range(0, children.shape[1], _MAX_FRONTIER):
            stack.append((bit - 1, children[:, start : start + _MAX_FRONTIER]))


def find_spanning_edges(
    values: np.ndarray, trie_ids: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges with the same connected components as the near pairs, using union-find.

    There are fewer edges than values. `trie_ids` identifies the trie of each value.
    """
    parent = np.arange(len(values))
    for idx_a, idx_b in find_near_pairs(
        values, np.flatnonzero(mark_run_starts(trie_ids)), max_distance
    ):
        while (needs_union := parent[idx_a] != parent[idx_b]).any():
            root_a = parent[idx_a[needs_union]]
            root_b = parent[idx_b[needs_union]]
            np.minimum.at(
                parent, np.maximum(root_a, root_b), np.minimum(root_a, root_b)
            )
            while (parent != (grandparent := parent[parent])).any():
                parent = grandparent
    non_roots = np.flatnonzero(parent != np.arange(len(values)))
    return non_roots, parent[non_roots]
