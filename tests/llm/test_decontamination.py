"""Tests for benchmark decontamination."""

from __future__ import annotations

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import physical_plan
from tillbook.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)

QUESTION = "Which of these twelve words, if any, was also in the Training data?"
ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, "Über 7"),
    (None, "orphan"),
    (3, None),
    (4, "?!"),
]


def create_benchmark_df(spark, items=ITEMS):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 64])
def test_contamination_matches_brute_force(spark, written_plans, max_broadcast_bytes):
    rng = random.Random(1)
    fragments = [QUESTION, QUESTION.upper(), QUESTION[:49], QUESTION[9:]]
    fragments += ["Über_7", "über 7", "orphan", "x"]
    texts = [
        " - ".join(rng.choices(fragments, k=n % 5)) for n in range(60)
    ] + EDGE_CASE_TEXTS
    texts += [prose(1, 100_000) + " " + QUESTION, (QUESTION + " x ") * 5_000]
    docs = with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    result = find_contamination(
        docs, create_benchmark_df(spark), 10, max_broadcast_bytes
    )
    plan = "".join([*written_plans, physical_plan(result)])
    assert (
        "BroadcastHashJoin" in plan
        and "Python" not in plan
        and "NestedLoop" not in plan
    )

    index = brute_force.build_benchmark_index(ITEMS, 10)
    rows = collect_by_id(result)
    for n, text in enumerate(texts):
        row, expected = rows[n], brute_force.contamination(text, index)
        assert (row.n_words, list(map(tuple, row.spans)), row["items"]) == expected
        assert row.n_hit == sum(end - start for start, end in expected[1])


def test_large_benchmark_scans_corpus_once(spark, tmp_path, as_if_large, written_plans):
    items = [(n, f"{QUESTION} {prose(n, 12)}") for n in range(300)]
    texts = [prose(1_000 + n, 200) + " " + items[n][1][: 30 * n] for n in range(12)]
    create_documents_df(spark, enumerate(texts)).write.parquet(str(tmp_path / "corpus"))
    docs = spark.read.parquet(str(tmp_path / "corpus"))
    rows = collect_by_id(
        find_contamination(
            docs, create_benchmark_df(spark, items), 10, max_broadcast_bytes=4_096
        )
    )

    index = brute_force.build_benchmark_index(items, 10)
    plans = "".join(written_plans)
    for n, text in enumerate(texts):
        actual = rows[n].n_words, list(map(tuple, rows[n].spans)), rows[n]["items"]
        assert actual == brute_force.contamination(text, index)
    assert plans.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1
    assert plans.count("BroadcastExchange") == 1


def test_removes_contaminated_documents_or_spans(spark):
    contaminated = f"(Intro: {QUESTION} Éclair, ÜBER 7 and Über 7"
    rows = [
        (1, contaminated),
        (1, contaminated),
        (1, "clean"),
        (2, None),
        (None, "orphan"),
        (None, "fine"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    filtered = drop_contaminated(docs, create_benchmark_df(spark))
    cleaned = remove_contaminated_spans(docs, create_benchmark_df(spark))
    assert filtered.columns == cleaned.columns == docs.columns
    assert sorted(str(row.text) for row in filtered.collect()) == [
        "None",
        "clean",
        "fine",
    ]
    expected = ["", *["(Intro: Éclair, and "] * 2, "None", "clean", "fine"]
    assert sorted(str(row.text) for row in cleaned.collect()) == expected


def test_detects_short_items_of_varying_length(spark):
    items = [(size, prose(size, size)) for size in range(1, 12)]
    texts = [f"{prose(50, 20_000)} {text} end" for _, text in items[::5]]
    result = collect_by_id(
        find_contamination(
            create_documents_df(spark, enumerate(texts)),
            create_benchmark_df(spark, items),
        )
    )
    index = brute_force.build_benchmark_index(items, 10)
    for n, text in enumerate(texts):
        assert result[n]["items"] == brute_force.contamination(text, index)[2] != []


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark)
        ).count()
        == 0
    )
    result = find_contamination(
        create_documents_df(spark, [(1, "a b")] * 2), create_benchmark_df(spark, [])
    )
    assert list(map(tuple, result.collect())) == [(1, 2, [], 0, [])]
