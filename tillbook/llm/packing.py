"""Pack documents into training sequences with little padding and no unnecessary truncation.

Uses best-fit decreasing as in Ding et al., "Fewer Truncations Improve Language Modeling", 2024.
Pieces are hash-partitioned into groups of bounded size that are packed independently. All groups
have the same length distribution, so this wastes about one sequence per group. The packer works on
lengths and never receives the token ids.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tillbook.llm.tokens import ID_BYTES
from tillbook.operators.skew import find_hot_keys
from tillbook.shipping import ship_library
from tillbook.sources.scratch import materialize

_SEQUENCE_BITS = 32
_PLACEMENT_SCHEMA = "handle long, sequence_id long, offset long"


class OpenBins:
    """A max segment tree over the remaining capacities of the open bins."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._update(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` and return its id and remaining capacity, or None."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        self._update(remaining)
        return bin_id, remaining

    def _update(self, remaining: int) -> None:
        tree = self._largest
        node = self._leaves + remaining
        value = remaining if self._bins[remaining] else 0
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2


def best_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset in that bin. Equal lengths are placed in input order."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    open_bins, num_bins = OpenBins(capacity), 0
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        bin_id, remaining = open_bins.take_tightest(lengths[item]) or (
            num_bins,
            capacity,
        )
        num_bins += bin_id == num_bins
        bins[item], offsets[item] = bin_id, capacity - remaining
        open_bins.add(bin_id, remaining - lengths[item])
    return bins, offsets


def split_into_pieces(encoded: DataFrame, capacity: int) -> DataFrame:
    """Split the packed `ids` from `tokens.encode` into `piece`s with a `start` and `length`.

    Only documents longer than `capacity` are split, and only the last piece may be shorter than it.
    """
    last_piece = ((col("n_tokens") - 1) / capacity).cast("int")
    start = col("piece").cast("long") * capacity
    return encoded.withColumn("piece", explode(sequence(lit(0), last_piece))).select(
        "doc_id",
        "piece",
        start.alias("start"),
        least(col("n_tokens") - start, lit(capacity)).alias("length"),
        substring("ids", (start * ID_BYTES + 1).cast("int"), capacity * ID_BYTES).alias(
            "ids"
        ),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, group_size: int = 20_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, with no gaps between pieces.

    Requires `doc_id`, `piece` and a `length` from 1 to `capacity`; other columns pass through. Ties
    are broken by id, so with unique ids the result does not depend on partitioning. Duplicate rows
    and null ids each get their own position and are spread across groups to avoid skew. Empty input
    gives empty output. Existing `sequence_id` and `offset` columns are replaced. Long documents
    need no special handling, as they arrive already split.
    """
    ship_library(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    materialized = materialize(
        pieces.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("handle")
        )
    )
    num_groups = max(1, math.ceil(materialized.count() / group_size))

    lengths = materialized.select("handle", "row.doc_id", "row.piece", "row.length")
    [hot_keys] = find_hot_keys(["doc_id", "piece"], lengths)
    key_hash = xxhash64(
        coalesce(when(hot_keys.pieces() == 1, col("doc_id")), "handle"), "piece"
    )
    placements = (
        lengths.withColumn("group", pmod(key_hash, lit(num_groups)))
        .repartition(num_groups, "group")
        .groupBy("group")
        .applyInArrow(lambda group: _pack_group(group, capacity), _PLACEMENT_SCHEMA)
    )
    return materialized.join(placements, "handle").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with its padded `ids` and its pieces' `doc_ids` and `lengths`."""
    parts = col("parts")
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    ids = aggregate(parts["ids"], lit(b""), lambda acc, part: concat(acc, part))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            rpad(ids, capacity * ID_BYTES, padding).alias("ids"),
            parts["doc_id"].alias("doc_ids"),
            parts["length"].alias("lengths"),
        )
    )


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    """Pack one group. The materialized `handle` breaks ties, so task retries are deterministic."""
    group = group.sort_by(
        [(name, "ascending") for name in ("doc_id", "piece", "handle")]
    )
    lengths = group["length"].to_pylist()
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    bins, offsets = best_fit_decreasing(lengths, capacity)
    sequence_ids = bins + (group["group"][0].as_py() << _SEQUENCE_BITS)
    return pa.table(
        {"handle": group["handle"], "sequence_id": sequence_ids, "offset": offsets}
    )
