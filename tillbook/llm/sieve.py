"""A broadcast membership filter for 64-bit hashes, with bounded size regardless of member count.

It prefilters rows before a join, so that only the few candidate matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tillbook.operators.skew import fits_broadcast

MAX_FILTER_BYTES = 64 << 20

_BYTES_PER_SLOT = 64
_BITS_PER_MEMBER = 3
_SLOT = "_slot"
_BITS = "_bits"
_SUSPECT = "_suspect"
_LISTED = "_listed"


@dataclass(frozen=True)
class MembershipFilter:
    """A set of hashes that is exact, with one slot per hash, as long as it fits the size limit.

    Above the limit it becomes a blocked Bloom filter: each hash selects a slot by its low bits and
    sets a few bits in it. False positives grow with the member count; false negatives never occur.
    """

    slots: DataFrame
    slot_mask: int

    @classmethod
    def of(
        cls, members: DataFrame, hash_col: Column, max_bytes: int = MAX_FILTER_BYTES
    ) -> MembershipFilter:
        """Build a filter from materialized rows and the expression that hashes them."""
        max_slots = 1 << max(0, (max_bytes // _BYTES_PER_SLOT).bit_length() - 1)
        mask = -1 if members.count() <= max_slots else max_slots - 1
        slot = hash_col.bitwiseAND(mask).alias(_SLOT)
        return cls(
            members.groupBy(slot).agg(bit_or(_bloom_mask(hash_col)).alias(_BITS)), mask
        )

    def probe(self, df: DataFrame, hash_col: Column, output_col: str) -> DataFrame:
        """Add a boolean column that is false only for non-members. Does not shuffle `df`."""
        join_condition = hash_col.bitwiseAND(self.slot_mask) == col(_SLOT)
        bits, mask = col(_BITS), _bloom_mask(hash_col)
        return (
            df.join(broadcast(self.slots), join_condition, "left")
            .withColumn(output_col, bits.isNotNull() & (bits.bitwiseAND(mask) == mask))
            .drop(_SLOT, _BITS)
        )


def prefiltered_anti_join(
    df: DataFrame, excluded_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left anti join wide rows against distinct keys. Both inputs should be materialized.

    If the keys are too large to broadcast, `df` is scanned twice so that most rows avoid a shuffle.
    """
    if fits_broadcast(excluded_keys):
        return df.join(broadcast(excluded_keys), list(on), "left_anti").select(
            df.columns
        )
    key_hash = xxhash64(*on)
    probed = MembershipFilter.of(excluded_keys, key_hash).probe(df, key_hash, _SUSPECT)
    # Use an outer join, because Spark would push an anti join down below the probe.
    flagged_keys = excluded_keys.select(*on, lit(True).alias(_LISTED))
    candidates = probed.filter(_SUSPECT).join(flagged_keys, list(on), "left")
    false_positives = candidates.filter(col(_LISTED).isNull()).drop(_LISTED)
    return probed.filter(~col(_SUSPECT)).unionByName(false_positives).drop(_SUSPECT)


def _bloom_mask(hash_col: Column) -> Column:
    """Set one bit for each of the hash's top six-bit groups. Shift counts are taken modulo 64."""
    positions = [
        shiftrightunsigned(hash_col, 58 - 6 * n).cast("int")
        for n in range(_BITS_PER_MEMBER)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
