"""Document-level text statistics and the derived features used by the quality models."""

from __future__ import annotations

import string
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from tillbook.llm.sampling import labelled_sample
from tillbook.llm.workers import iter_text_bytes
from tillbook.shipping import ship_library

REPEAT_WINDOW = 5

_WHITESPACE_BYTES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class TextStats(NamedTuple):
    """Counts for a single text.

    Words are split on ASCII whitespace and lines on line feeds. Characters are code points.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_distinct_words: int
    n_stutters: int
    n_capitals: int
    n_shouts: int
    n_stops: int


def compute_text_stats(text: bytes) -> TextStats:
    """Compute statistics for a UTF-8 encoded text.

    `n_dup_lines` counts non-blank lines equal to an earlier line. `n_repeat_words` counts words in
    any repeated 5-gram, including its first occurrence. `n_stutters` counts words equal to the
    preceding word.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]

    def count_bytes(byte_set: bytes) -> int:
        return len(text) - len(text.translate(None, byte_set))

    return TextStats(
        n_words=len(words),
        word_chars=len(text)
        - count_bytes(_WHITESPACE_BYTES + _UTF8_CONTINUATION_BYTES),
        n_symbols=count_bytes(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_distinct_words=len(set(words)),
        n_stutters=sum(map(bytes.__eq__, words, words[1:])),
        n_capitals=count_bytes(string.ascii_uppercase.encode()),
        n_shouts=count_bytes(b"!?"),
        n_stops=count_bytes(b".,;:"),
    )


def build_stats_matrix(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one `TextStats` row per text. Null text is treated as empty."""
    rows = [compute_text_stats(text) for text in iter_text_bytes(texts)]
    return np.array(rows, np.int64).reshape(-1, len(TextStats._fields))


def compute_features(stats: np.ndarray) -> dict[str, np.ndarray]:
    """Convert raw counts to rates per word, line or character.

    Additive smoothing shrinks each rate toward its value in typical prose, so that a single
    capital letter or period does not skew the score of a short text.
    """
    counts = TextStats(*stats.T.astype(float))
    smoothed_words = counts.n_words + 10
    smoothed_chars = counts.word_chars + 50
    return {
        "symbol_rate": counts.n_symbols / smoothed_words,
        "shout_rate": counts.n_shouts / smoothed_words,
        "stutter_rate": counts.n_stutters / smoothed_words,
        "repeat_rate": counts.n_repeat_words / smoothed_words,
        "duplicate_line_rate": counts.n_dup_lines / (counts.n_lines + 5),
        "capital_rate": (counts.n_capitals + 1) / smoothed_chars,
        "stop_rate": (counts.n_stops + 1.5) / smoothed_words,
        "word_length": smoothed_chars / smoothed_words,
        "variety": np.log(counts.n_distinct_words + 10) / np.log(smoothed_words),
    }


def collect_training_stats(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the statistics and labels of a bounded sample in deterministic order.

    The statistics are computed on the executors.
    """
    ship_library(docs.sparkSession)

    @arrow_udf("array<long>")
    def stats_udf(texts: pa.Array) -> pa.Array:
        return pa.array(build_stats_matrix(texts).tolist(), pa.list_(pa.int64()))

    sample = labelled_sample(docs, labels, max_rows).select(
        "label", stats_udf("text").alias("stats")
    )
    rows = sample.orderBy(xxhash64("stats"), "label").limit(max_rows).collect()
    stats = np.array([row.stats for row in rows], np.int64).reshape(
        -1, len(TextStats._fields)
    )
    return stats, np.array([row.label for row in rows], np.int64)


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[i:] for i in range(REPEAT_WINDOW))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = (
        np.fromiter(map(counts.__getitem__, ngrams), np.int64, len(ngrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW))))
