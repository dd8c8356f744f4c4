"""Check the source divergence audit against reference SQL that enumerates every pair and term."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan
from tillbook.llm import queries, source_divergence, sql
from tillbook.llm.source_divergence import audit_sources

ROWS = [
    *((n, prose(n, 60, "en"), "en", f"site{n % 7 if n % 3 else 0}") for n in range(90)),
    *((n, prose(n, 40, "de"), "de", f"site{n % 3}") for n in range(90, 120)),
    *(
        (None, text, *group)
        for text in EDGE_CASE_TEXTS
        for group in [(None, None), ("", "é")]
    ),
    *[(200, "Zoo_zoo9ÄÖ äö Z€z @[`{", None, "")] * 3,
    (201, None, "en", "silent"),
    (202, "only once", "fi", "a"),
    (203, "never again", "fi", "b"),
    (204, prose(1, 60_000, "de"), "de", "long"),
    *((n, "alone here", "xx", "single") for n in range(205, 208)),
]


def expected_divergences(table: pa.Table) -> list[tuple]:
    connection = duckdb.connect().register("documents", table)
    return connection.sql(sql.SOURCE_DIVERGENCES).fetchall()


@pytest.mark.parametrize(
    "groups_per_block, terms_per_block", [(1, 100), (3, 40), (99, 9_999)]
)
def test_divergences_are_independent_of_block_size(
    spark, groups_per_block, terms_per_block
):
    docs = create_documents_df(spark, ROWS, "lang", "source")
    result = audit_sources(
        with_conflicting_columns(docs), 3, 200, groups_per_block, terms_per_block
    )
    assert_same_rows(result, expected_divergences(docs.toArrow()))


def test_divergences_match_hand_computed_example(spark):
    rows = [
        (1, "a a a b", "x", "one"),
        (2, "A b", "x", "two"),
        (3, "a,b b rare", "x", "two"),
    ]
    probs_one = (666_666_667, 333_333_334)
    probs_two = (428_571_429, 571_428_572)
    lang_probs = 545_454_546, 454_545_455

    def chi_squared_term(p: int, q: int) -> int:
        return (p - q) ** 2 // q

    assert_same_rows(
        audit_sources(create_documents_df(spark, rows, "lang", "source")),
        [
            (
                "x",
                "one",
                "pair",
                "two",
                sum(map(chi_squared_term, probs_one, probs_two)),
                1,
            ),
            (
                "x",
                "two",
                "pair",
                "one",
                sum(map(chi_squared_term, probs_two, probs_one)),
                1,
            ),
            ("x", "one", "term", "a", chi_squared_term(probs_one[0], lang_probs[0]), 1),
            ("x", "two", "term", "b", chi_squared_term(probs_two[1], lang_probs[1]), 1),
        ],
    )


def test_query_matches_sql_without_broadcasts(spark, sample_dir, as_if_large):
    result = queries.source_divergences(spark, sample_dir)
    expected_schema = (
        "lang string, source string, part string, item string, value bigint, rank int"
    )
    assert ", ".join(map(" ".join, result.dtypes)) == expected_schema
    expected = expected_divergences(pq.read_table(f"{sample_dir}/documents.parquet"))
    assert max(row[-1] for row in expected) == 200
    assert_same_rows(result, expected)
    assert not any(
        operator in physical_plan(result) for operator in ("Cartesian", "Broadcast")
    )


def test_scaled_probability_is_exact_for_large_counts(spark):
    count = 7 * 10**12 + 1
    total = 9 * 10**13
    num_terms = 10**9 + 7
    df = spark.createDataFrame(
        [(count, total, num_terms)], "count long, total long, terms long"
    )
    [p] = df.select(
        source_divergence._scaled_probability(col("count"), "total")
    ).first()
    assert p == 1 + 10**9 * (count + 1) // (total + num_terms)


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_sources(create_documents_df(spark, [], "lang", "source")).collect() == []
    )
