"""Tests for the broadcast membership filter and the anti join that uses it to reduce shuffling."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import xxhash64

from tests.support import collect_rows, count_rows_shuffled
from tillbook.llm.sieve import MembershipFilter, prefiltered_anti_join
from tillbook.sources.scratch import materialize


@pytest.mark.parametrize(
    "max_bytes, strangers", [(1 << 20, range(1)), (1 << 15, range(1, 2_000))]
)
def test_membership_filter_has_no_false_negatives(spark, max_bytes, strangers):
    membership_filter = MembershipFilter.of(
        spark.range(3_000), xxhash64("id"), max_bytes
    )
    matched_df = membership_filter.probe(
        spark.range(50_000), xxhash64("id"), "passes"
    ).filter("passes")
    assert (
        matched_df.filter("id < 3000").count() == 3_000
        and matched_df.count() - 3_000 in strangers
    )
    assert 64 * membership_filter.slots.count() <= max_bytes


def test_prefiltered_anti_join_shuffles_few_rows(spark, as_if_large):
    df = materialize(spark.range(50_000))
    excluded_df = materialize(spark.range(0, 60_000, 100))
    result = prefiltered_anti_join(df, excluded_df, ["id"])
    assert count_rows_shuffled(spark, result.collect) < 3_000
    assert sorted(collect_rows(result)) == [(n,) for n in range(50_000) if n % 100]
