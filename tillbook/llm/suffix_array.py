"""Blockwise suffix sorting with a difference cover, for the text within a single task.

See Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting", 2007. Only the suffixes at
sampled positions are ranked up front. For any two positions, a small common shift puts both in the
sample, so a tie of any length is broken by comparing two ranks. The other suffixes can then be
sorted one bucket at a time, without holding the full suffix array in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillbook.llm.workers import mark_run_starts

# Every residue modulo the period is the difference of two members of the cover.
PERIOD = 7
DIFFERENCE_COVER = (1, 2, 4)

WORD_BYTES = 8
MIN_DEPTH = PERIOD - 1 + WORD_BYTES

_COVER_MASK = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
# Lookup tables: whether a shifted residue is in the cover, and the smallest shift that puts two
# residues in the cover.
_SHIFTED_COVER_MASK = _COVER_MASK[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
_SHIFT = (_SHIFTED_COVER_MASK[:, None] & _SHIFTED_COVER_MASK[None, :]).argmax(axis=2)


def pack_words(data: np.ndarray) -> np.ndarray:
    """Pack the 8 bytes at each position into an order-preserving uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(WORD_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def iter_sorted_buckets(
    data: np.ndarray, starts: np.ndarray, depth: int, bucket_size: int = 1 << 16
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array of `starts` in consecutive buckets, sorted on the first `depth` bytes.

    Each bucket comes with a mask of the suffixes that differ from their predecessor within that
    depth. Equal suffixes always share a bucket. At least `depth` bytes must follow every start.
    """
    if not len(starts):
        return
    words = pack_words(data)
    ranks = _rank_cover_sample(words, starts, depth - (PERIOD - 1))

    prefixes = words[starts]
    oversampling = min(64, bucket_size)
    splitters = np.sort(prefixes[:: bucket_size // oversampling])[
        oversampling::oversampling
    ]
    bucket_ids = np.searchsorted(splitters, prefixes)
    for bucket in np.flatnonzero(np.bincount(bucket_ids)):
        order, is_run_start = _sort_by_prefix(words, starts[bucket_ids == bucket])
        _resolve_ties(order, is_run_start, words, ranks, depth)
        yield order, is_run_start


def _sort_by_prefix(
    words: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = positions[np.argsort(words[positions])]
    return order, mark_run_starts(words[order])


def _rank_cover_sample(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Rank the sampled suffixes within one period of a start by their first `depth` bytes.

    The result is indexed by position.
    """
    is_reachable = np.zeros(len(words), bool)
    for shift in range(PERIOD):
        is_reachable[starts + shift] = True
    order, is_run_start = _sort_by_prefix(
        words, np.flatnonzero(is_reachable & np.resize(_COVER_MASK, len(words)))
    )

    for offset in [
        *range(WORD_BYTES, depth - WORD_BYTES, WORD_BYTES),
        depth - WORD_BYTES,
    ]:
        keys = words[order + offset]
        run_ids = np.cumsum(is_run_start) - 1
        needs_split = np.zeros(run_ids[-1] + 1, bool)
        needs_split[run_ids[mark_run_starts(keys) & ~is_run_start]] = True
        unsorted = np.flatnonzero(needs_split[run_ids])
        reordered = unsorted[np.lexsort((keys[unsorted], run_ids[unsorted]))]
        order[unsorted], keys[unsorted] = order[reordered], keys[reordered]
        is_run_start |= mark_run_starts(keys)

    ranks = np.zeros(len(words), np.int32)
    ranks[order] = np.cumsum(is_run_start)
    return ranks


def _resolve_ties(
    order: np.ndarray,
    is_run_start: np.ndarray,
    words: np.ndarray,
    ranks: np.ndarray,
    depth: int,
) -> None:
    """Sort all runs of suffixes with equal prefixes in place, by vectorized three-way quicksort."""
    unsorted = np.flatnonzero(~_singleton_mask(is_run_start))
    while len(unsorted):
        is_boundary = is_run_start[unsorted]
        suffixes = order[unsorted]
        run_starts = np.flatnonzero(is_boundary)
        run_ids = np.cumsum(is_boundary) - 1
        pivots = suffixes[
            run_starts + np.diff(run_starts, append=len(is_boundary)) // 2
        ][run_ids]

        # The prefix covers the bytes before the shift; the tail word covers those past the ranks.
        shift = _SHIFT[suffixes % PERIOD, pivots % PERIOD]
        cmp = np.sign(ranks[suffixes + shift] - ranks[pivots + shift])
        tail = words[suffixes + depth - WORD_BYTES]
        pivot_tail = words[pivots + depth - WORD_BYTES]
        cmp = np.where(
            cmp == 0, (tail > pivot_tail).astype(np.int32) - (tail < pivot_tail), cmp
        )

        permutation = np.argsort(3 * run_ids + cmp, kind="stable")
        cmp = cmp[permutation]
        is_boundary |= mark_run_starts(cmp)
        order[unsorted], is_run_start[unsorted] = suffixes[permutation], is_boundary
        unsorted = unsorted[(cmp != 0) & ~_singleton_mask(is_boundary)]


def _singleton_mask(is_run_start: np.ndarray) -> np.ndarray:
    return is_run_start & np.append(is_run_start[1:], True)
