"""Vectorized word splitting for batches of texts within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.workers import to_binary_array, flatten_bytes


def split_words(
    texts: pa.Array, separators: bytes = b""
) -> tuple[pa.Array, np.ndarray]:
    """Return all words in order as ASCII-lowercased bytes, along with each word's row index.

    Splits on ASCII whitespace and the given ASCII `separators`. Null text produces no words.
    """
    data, offsets = flatten_bytes(texts)
    table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalized = to_binary_array(
        np.frombuffer(data.tobytes().translate(table), np.uint8), offsets
    )
    word_lists = pc.ascii_split_whitespace(normalized.view(pa.string()))
    words = word_lists.flatten().view(pa.binary())
    row_indices = np.repeat(
        np.arange(len(texts)), word_lists.value_lengths().to_numpy()
    )
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_nonempty), row_indices[is_nonempty]
