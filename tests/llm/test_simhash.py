"""Tests for SimHash fingerprints, the trie join and near-duplicate grouping."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillbook.llm.bit_trie import find_near_pairs
from tillbook.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_fingerprints,
    find_near_duplicate_groups,
)


def generate_near_fingerprints(
    count: int, seed: int, bit_positions=range(64)
) -> list[int]:
    """Generate distinct fingerprints by flipping one to four bits of previously generated ones."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64)]
    while len(set(values)) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 4))
        )
        values.append(rng.choice(values) ^ flip_mask)
    return sorted(set(values))


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], "A B", "a b c d", prose(1, 40_000)], ids=len
)
def test_fingerprint_matches_brute_force(text):
    assert fingerprint(text.encode(), 3) % (1 << 64) == brute_force.simhash(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 4])
def test_trie_join_finds_each_pair_within_hamming_distance_once(distance):
    values = generate_near_fingerprints(400, distance)
    chunks = find_near_pairs(np.array(values, np.uint64), np.array([0]), distance)
    pairs = sorted(tuple(sorted(pair)) for chunk in chunks for pair in zip(*chunk))
    all_pairs = combinations(range(len(values)), 2)
    assert pairs == [
        (a, b) for a, b in all_pairs if (values[a] ^ values[b]).bit_count() <= distance
    ]


@pytest.mark.parametrize("distance, max_trie", [(2, 50_000), (2, 40), (3, 50_000)])
def test_groups_match_connected_components_regardless_of_trie_size(
    spark, distance, max_trie
):
    values = generate_near_fingerprints(150, 7) + generate_near_fingerprints(
        100, 8, range(12)
    )
    random.Random(1).shuffle(values)
    fingerprints = dict(enumerate(values + values[:20]))
    signed_rows = [
        (n, value - (value >> 63 << 64)) for n, value in fingerprints.items()
    ]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc_id long, fingerprint long"
    )
    result = collect_by_id(group_fingerprints(fingerprints_df, distance, max_trie))
    expected = brute_force.connected_components(fingerprints, distance)
    assert {n: row.component_id for n, row in result.items()} == expected


def test_deduplication_keeps_one_document_per_group(spark, as_if_large):
    long_text = prose(2, 5_000)
    rows = [(n, long_text.upper()) for n in range(10, 200)] + [
        (5, long_text + " more"),
        (6, prose(3, 500)),
    ]
    rows += [(1, None), (2, ""), (3, " \n"), (None, long_text), (6, prose(3, 500))]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        1,
        5,
        6,
        None,
    ]


def test_deduplication_preserves_distinct_texts_with_duplicate_ids(spark):
    text_a, text_b, text_c = (prose(n, 200) for n in range(3))
    rows = [(1, text_a), (5, text_a), (5, text_b), (7, text_b), (5, text_c)]
    assert_same_rows(drop_near_duplicates(create_documents_df(spark, rows)), rows[::2])


def test_null_ids_are_ungrouped_and_duplicate_rows_are_preserved(spark):
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, [(n, prose(1, 50)) for n in (None, 4, 4, 9)])
    )
    assert_same_rows(
        groups_df.drop("fingerprint"), [(None, None), (4, 4), (4, 4), (9, 4)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0
