"""Exact similarity self-join for strings within edit distance 2, without comparing all pairs.

Two edits cannot affect all three thirds of a string, so matching strings share at least one third.
An oversized group is split by thirds, the shared third is removed, and the remainder is split again
until every group is small. This applies the partition filter of Li, Deng, Wang and Feng
("Pass-Join", VLDB 2011) recursively, so that a common street prefix cannot keep a group large.

A group's `anchor` entries are those whose remaining text has exactly the group's length. Every
matching pair always shares at least one group in which its shorter string is an anchor.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from tillbook.operators.skew import lookup_join
from tillbook.sources.scratch import IterationCheckpointer, materialize

MAX_EDIT_DISTANCE = 2


def find_similar_pairs(
    df: DataFrame, block_by: Sequence[str], text_col: str, max_anchors: int = 32
) -> DataFrame:
    """Return the string pairs `(first, second)` within edit distance 2 in each block.

    An edit inserts, deletes or replaces a code point. Input rows must be distinct and non-null.
    Each pair is returned once, with `first < second`. An entry is compared with at most
    `max_anchors` others, and larger groups are split further. If more strings than that differ in
    only two positions, they form a clique and only enough pairs to keep it connected are returned.
    """
    entries = df.select(
        struct(*block_by).alias("block"),
        col(text_col).alias("text"),
        xxhash64(*block_by).alias("group"),
        lit(True).alias("anchor"),
        col(text_col).alias("rest"),
        lit(None).cast("int").alias("length"),
    )
    matches = []
    checkpointer = IterationCheckpointer()
    split_fn = _split_by_length
    while True:
        entries = checkpointer.store(_flag_oversized_groups(entries, max_anchors))
        # Strings shorter than three characters cannot be split into thirds.
        is_oversized = col("crowded")
        is_splittable = coalesce(col("length") >= 3, lit(True))
        cliques = _split_by_anchor(entries.filter(is_oversized & ~is_splittable))
        matches.append(
            materialize(
                _match_candidates(entries.filter(~is_oversized)).union(
                    _match_candidates(cliques)
                )
            )
        )
        oversized_df = entries.filter(is_oversized & is_splittable)
        if oversized_df.isEmpty():
            return (
                reduce(DataFrame.unionAll, matches)
                .distinct()
                .select("block.*", "first", "second")
            )
        entries = checkpointer.store(split_fn(oversized_df))
        split_fn = _split_by_third


def _flag_oversized_groups(entries: DataFrame, max_anchors: int) -> DataFrame:
    """Drop groups with no candidate pairs and flag those with more than `max_anchors` anchors."""
    num_anchors = count_if("anchor")
    groups = (
        entries.groupBy("group")
        .agg(
            ((num_anchors > 0) & (count("*") > 1)).alias("useful"),
            (num_anchors > max_anchors).alias("crowded"),
        )
        .filter("useful")
        .drop("useful")
    )
    return lookup_join(entries, groups, ["group"])


def _match_candidates(entries: DataFrame) -> DataFrame:
    anchors = entries.filter("anchor").select(
        "group", "block", col("text").alias("other")
    )
    text, anchor_text = col("text"), col("other")
    pair = least(text, anchor_text).alias("first"), greatest(text, anchor_text).alias(
        "second"
    )
    return (
        entries.join(anchors, ["group", "block"])
        .filter(
            (text != anchor_text)
            & (levenshtein(text, anchor_text, MAX_EDIT_DISTANCE) >= 0)
        )
        .select("block", *pair)
    )


def _split_by_anchor(entries: DataFrame) -> DataFrame:
    """Regroup entries whose anchors have two characters left, with one anchor per new group.

    A string matches an anchor on both, one or neither of those characters. Any anchor with the same
    matched characters is an equally good match, so the smallest is used as their representative.
    """
    chars = [substr("rest", lit(i + 1), lit(1)) for i in range(2 + MAX_EDIT_DISTANCE)]

    def explode_group_keys(
        first_chars: list[Column], second_chars: list[Column]
    ) -> Column:
        pairs = product([lit(""), *first_chars], [lit(""), *second_chars])
        return explode(
            array_distinct(array(*(xxhash64("group", *pair) for pair in pairs)))
        )

    anchors = (
        entries.filter("anchor")
        .select(
            "block", "text", explode_group_keys(chars[:1], chars[1:2]).alias("group")
        )
        .groupBy("block", "group")
        .agg(F.min("text").alias("text"), lit(True).alias("anchor"))
    )
    candidates = entries.select(
        "block", "text", explode_group_keys(chars, chars[1:]).alias("group")
    )
    return anchors.unionByName(candidates.withColumn("anchor", lit(False)))


def _split_by_length(entries: DataFrame) -> DataFrame:
    """Assign each string to groups for its own length and each shorter length it could match."""
    text_length = length("rest")
    return entries.withColumn(
        "length", explode(sequence(text_length - MAX_EDIT_DISTANCE, text_length))
    ).select(
        "block",
        "text",
        xxhash64("group", "length").alias("group"),
        (col("length") == text_length).alias("anchor"),
        "rest",
        "length",
    )


def _split_by_third(entries: DataFrame) -> DataFrame:
    """Regroup strings by their first, last and middle thirds, also shifting the middle by +/-1."""
    remainder = col("rest")
    segment_length = floor(col("length") / 3).cast("int")

    def build_entry(label: str, start: Column, can_anchor: bool = True) -> Column:
        return struct(
            xxhash64(
                "group", lit(label), substr(remainder, start + 1, segment_length)
            ).alias("group"),
            (col("anchor") & lit(can_anchor)).alias("anchor"),
            concat(
                left(remainder, start), substr(remainder, start + segment_length + 1)
            ).alias("rest"),
            (col("length") - segment_length).alias("length"),
        )

    segment_entries = array(
        build_entry("first", lit(0)),
        build_entry("last", length(remainder) - segment_length),
        build_entry("middle", segment_length),
        build_entry("middle", segment_length - 1, can_anchor=False),
        build_entry("middle", segment_length + 1, can_anchor=False),
    )
    return (
        entries.select("block", "text", inline(segment_entries))
        .groupBy("block", "text", "group", "rest", "length")
        .agg(F.max("anchor").alias("anchor"))
    )
