"""Split texts into pieces so that identical windows always fall in pieces with the same anchor.

A window is a fixed-length byte sequence. Its anchor (minimizer) is a substring of just over half
that length, selected from the window's content alone. Adjacent windows usually share an anchor:
with 50-byte windows, a piece holds about 14 windows. Anchors are selected with the mod-minimizer
scheme of Groot Koerkamp and Pibiri, WABI 2024.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

from tillbook.llm.suffix_array import WORD_BYTES, pack_words
from tillbook.llm.workers import mark_run_starts, sizes_to_offsets, concat_ranges

_CHUNK_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Pieces:
    """Runs of `count` windows, at byte offset `start` in the document and `at` in the buffer."""

    doc_id: np.ndarray
    start: np.ndarray
    count: np.ndarray
    at: np.ndarray
    anchor: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def __getitem__(self, index: np.ndarray | slice) -> Pieces:
        return Pieces(*(getattr(self, column.name)[index] for column in fields(self)))

    def __add__(self, other: Pieces) -> Pieces:
        columns = [column.name for column in fields(self)]
        return Pieces(
            *(np.append(getattr(self, c), getattr(other, c)) for c in columns)
        )

    def windows(self) -> Pieces:
        """Explode into one piece per window."""
        positions = concat_ranges(self.at, self.count)
        doc_id, shift, anchor = (
            np.repeat(values, self.count)
            for values in (self.doc_id, self.start - self.at, self.anchor)
        )
        return Pieces(
            doc_id,
            positions + shift,
            np.ones(len(positions), np.int64),
            positions,
            anchor,
        )

    def joined(self) -> Pieces:
        """Merge contiguous pieces that share a document and an anchor."""
        is_run_start = mark_run_starts(self.doc_id) | mark_run_starts(self.anchor)
        is_run_start[1:] |= self.at[1:] != self.at[:-1] + self.count[:-1]
        run_starts = np.flatnonzero(is_run_start)
        count = np.diff(sizes_to_offsets(self.count)[np.append(run_starts, len(self))])
        head = self[run_starts]
        return Pieces(head.doc_id, head.start, count, head.at, head.anchor)

    def divided(self, max_windows: int) -> Pieces:
        """Split pieces so that each has at most `max_windows` windows."""
        if not (self.count > max_windows).any():
            return self
        num_splits = -(-self.count // max_windows)
        parents = self[np.repeat(np.arange(len(self)), num_splits)]
        offsets = max_windows * concat_ranges(np.zeros_like(num_splits), num_splits)
        count = np.minimum(parents.count - offsets, max_windows)
        return Pieces(
            parents.doc_id,
            parents.start + offsets,
            count,
            parents.at + offsets,
            parents.anchor,
        )

    def compacted(
        self, data: np.ndarray, window_size: int
    ) -> tuple[Pieces, np.ndarray]:
        """Return the pieces with updated offsets and a contiguous buffer of only their bytes."""
        sizes = self.count + window_size - 1
        relocated = Pieces(
            self.doc_id,
            self.start,
            self.count,
            sizes_to_offsets(sizes)[:-1],
            self.anchor,
        )
        return relocated, data[concat_ranges(self.at, sizes)]


def split_into_pieces(
    doc_ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[Pieces, np.ndarray]:
    """Split the documents in a buffer, returning the pieces and their per-document indices."""
    chunks = [
        _find_anchor_changes(
            data[start : start + _CHUNK_SIZE + window_size - 1], start, window_size
        )
        for start in range(0, len(data) - window_size + 1, _CHUNK_SIZE)
    ]
    change_positions = np.concatenate(
        [np.zeros(0, np.int64), *(positions for positions, _ in chunks)]
    )
    anchors = np.concatenate([np.zeros(0, np.int64), *(anchor for _, anchor in chunks)])

    window_ends = offsets[1:] - window_size + 1
    doc_starts = offsets[:-1][offsets[:-1] < window_ends]
    positions = np.sort(np.append(change_positions, doc_starts), kind="stable")
    doc_index = np.searchsorted(offsets, positions, "right") - 1
    count = (
        np.minimum(np.append(positions[1:], len(data)), window_ends[doc_index])
        - positions
    )
    positions, doc_index, count = (
        positions[count > 0],
        doc_index[count > 0],
        count[count > 0],
    )
    anchor = anchors[np.searchsorted(change_positions, positions, "right") - 1]

    # Only periodic text has longer runs. Split them so the piece count still reflects the workload.
    runs = Pieces(
        doc_ids[doc_index], positions - offsets[doc_index], count, positions, anchor
    ).joined()
    pieces = runs.divided(window_size // 2)
    index = np.arange(len(pieces))
    return pieces, index - np.maximum.accumulate(np.where(pieces.start == 0, index, 0))


def hash_bytes(words: np.ndarray, positions: np.ndarray, size: int) -> np.ndarray:
    """Hash the `size` bytes starting at each position."""
    hashes = np.zeros(len(positions), np.uint64)
    for offset in [*range(0, size - WORD_BYTES, WORD_BYTES), size - WORD_BYTES]:
        hashes = (hashes ^ words[positions + offset]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def _find_anchor_changes(
    data: np.ndarray, base_offset: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor changes, and the hash of each new anchor."""
    stride = (window_size - WORD_BYTES + 2) // 2
    seed_size = window_size + 1 - 2 * stride
    words = pack_words(data)
    seeds = words[: len(data) - seed_size + 1] >> np.uint64(
        8 * (WORD_BYTES - seed_size)
    )
    sliding_min = (seeds * _HASH_MULTIPLIER) & ~_LOW_32_BITS_MASK | np.arange(
        len(seeds), dtype=np.uint64
    )
    span = 1
    while span < 2 * stride:
        step = min(span, 2 * stride - span)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        span += step

    anchor_positions = (sliding_min & _LOW_32_BITS_MASK).view(np.int64)
    anchor_positions -= stride * (
        anchor_positions - np.arange(len(anchor_positions)) >= stride
    )
    change_positions = np.flatnonzero(mark_run_starts(anchor_positions))
    anchors = hash_bytes(
        words, anchor_positions[change_positions], window_size - stride + 1
    )
    is_new_anchor = mark_run_starts(anchors)
    return base_offset + change_positions[is_new_anchor], anchors[is_new_anchor]
