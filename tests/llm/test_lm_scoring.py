"""Tests for the recurrent language model, using brute force, gradient checks and held-out text."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, settings
from tillbook.llm import lm_scoring, queries, sql
from tillbook.llm.lm_scoring import score_texts, train_corpus_model
from tillbook.llm.model_store import load_corpus_model, save_corpus_model
from tillbook.llm.recurrent_network import (
    EOS_SYMBOL,
    RecurrentNetwork,
    RecurrentSettings,
    Trainer,
    ForwardPass,
)
from tillbook.llm.workers import sizes_to_offsets

SMALL_SETTINGS = RecurrentSettings(
    classes=4, members=5, embedding=3, hidden=6, window=7, lanes=4
)


def tokens(text: str | None) -> list[str]:
    """Return the ASCII-lowercased words, followed by an empty string as the EOS token."""
    lowercased = (text or "").translate(brute_force.ASCII_LOWER)
    return [*re.findall(brute_force.WORD_PATTERN, lowercased), ""]


@pytest.fixture
def network() -> RecurrentNetwork:
    n_weights = len(RecurrentNetwork(SMALL_SETTINGS).weights)
    return RecurrentNetwork(
        SMALL_SETTINGS, np.random.default_rng(1).normal(0, 0.7, n_weights)
    )


def test_batched_windowed_likelihoods_match_brute_force(network):
    rng = np.random.default_rng(2)
    sequences = [
        [*rng.integers(1, 20, size), EOS_SYMBOL]
        for size in (0, 6, 7, 40, 0, 13, 21, 5) * 3
    ]
    offsets = sizes_to_offsets([len(sequence) for sequence in sequences])
    actual = network.log_likelihoods(np.concatenate(sequences), offsets)
    expected = [
        brute_force.sequence_log_likelihood(network, sequence) for sequence in sequences
    ]
    assert actual == pytest.approx(expected)


def test_factored_softmax_sums_to_one(network):
    state = np.tile(
        np.linspace(-1, 1, SMALL_SETTINGS.hidden)[:, None], SMALL_SETTINGS.symbols
    )
    forward_pass = ForwardPass(
        network,
        np.full((1, SMALL_SETTINGS.symbols), 3),
        np.arange(SMALL_SETTINGS.symbols)[None],
        state,
    )
    assert np.exp(forward_pass.log_probabilities()).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(3)
    symbols = rng.integers(0, 20, (8, 3)) * (rng.random((8, 3)) > 0.2)
    state = rng.normal(size=(SMALL_SETTINGS.hidden, 3))
    loss_weights = rng.random((7, 3))

    def run_forward(weights: np.ndarray) -> ForwardPass:
        return ForwardPass(
            RecurrentNetwork(SMALL_SETTINGS, weights), symbols[:-1], symbols[1:], state
        )

    def compute_loss(weights: np.ndarray) -> float:
        return -(run_forward(weights).log_probabilities() * loss_weights).sum()

    weights = network.weights
    steps = 1e-6 * np.eye(len(network.weights))
    expected = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in steps
    ]
    assert run_forward(weights).gradient(loss_weights) == pytest.approx(
        expected, abs=1e-6
    )


def test_training_learns_long_range_dependency():
    # The first symbol repeats after a gap, so its second occurrence should have near-zero loss.
    first_symbols = np.random.default_rng(4).choice([1, 7, 13, 19], 3_000)
    symbols = np.array(
        [[first, 2, 2, 2, first, EOS_SYMBOL] for first in first_symbols], np.uint16
    ).ravel()
    trainer = Trainer(
        RecurrentNetwork.untrained(SMALL_SETTINGS, np.bincount(symbols) + 0.5), 0.02
    )
    trainer.learn(symbols)
    eval_symbols = np.array([7, 2, 2, 2, 7, EOS_SYMBOL, 7, 2, 2, 2, 13, EOS_SYMBOL])
    match_score, mismatch_score = trainer.network.log_likelihoods(
        eval_symbols, np.array([0, 6, 12])
    )
    assert math.log(1 / 8) < match_score and mismatch_score < match_score - 3


@pytest.mark.parametrize("max_frequent_words", [3, 100_000])
def test_edge_case_likelihoods_match_brute_force(
    spark, as_if_large, max_frequent_words
):
    texts = [
        *(prose(n, 30) for n in range(30)),
        *EDGE_CASE_TEXTS,
        "w" * 99,
        "w" * 99,
        "Hot " * 300,
    ]
    model = train_corpus_model(
        with_conflicting_columns(create_documents_df(spark, enumerate(texts))),
        SMALL_SETTINGS,
        2,
        max_frequent_words,
    )
    counts = Counter(token for text in texts for token in tokens(text))
    assert (model.tokens, model.distinct) == (counts.total(), len(counts))

    def encode(token: str) -> int:
        return (
            model.lexicon.look_up(pa.array([token.encode()]))[0][0]
            if token
            else EOS_SYMBOL
        )

    masses = Counter(
        dict.fromkeys(range(model.lexicon.first_ending, SMALL_SETTINGS.symbols), 0.5)
    )
    for token, count in counts.items():
        masses[encode(token)] += count + 0.5
    assert model.masses.tolist() == [masses[n] for n in range(SMALL_SETTINGS.symbols)]

    rows = [
        *enumerate(texts[25:]),
        (50, prose(99, 2_000)),
        (None, "unseen"),
        *[(51, "twice")] * 2,
    ]
    scored = score_texts(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    ).collect()
    assert Counter(row.doc_id for row in scored) == Counter(n for n, _ in rows)
    for row in scored:
        doc_tokens = tokens(dict(rows)[row.doc_id])
        smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
        network_score = brute_force.sequence_log_likelihood(
            model.network, map(encode, doc_tokens)
        )
        emission_score = sum(
            math.log((counts[token] + 0.5) / masses[encode(token)])
            for token in doc_tokens
        )
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        unigram_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in doc_tokens
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-10)
        assert row.score == pytest.approx(
            (network_score + emission_score) / math.log(10), rel=1e-4
        )


def test_weights_are_independent_of_row_order_and_partitioning(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_TOKENS_PER_SHARE", 500)
    rows = list(
        enumerate(
            [*(prose(n, 30) for n in range(80)), *EDGE_CASE_TEXTS, *[prose(1, 9)] * 45]
        )
    )

    def train_weights(docs, n_partitions: int) -> list[float]:
        with settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
            model = train_corpus_model(
                docs.repartition(n_partitions), SMALL_SETTINGS, 2
            )
        return model.network.weights.tolist()

    assert train_weights(create_documents_df(spark, rows), 1) == train_weights(
        create_documents_df(spark, rows[::-1]), 11
    )


def test_sharding_assigns_each_row_once_without_skew_from_duplicates(spark):
    text = when(col("id") % 3 > 0, col("id") % 5_000).otherwise(-1).cast("string")
    encoded = spark.range(12_001).select(text.cast("binary").alias("symbols"))
    sharded, training_rows = (
        lm_scoring._assign_training_shards(encoded, rounds=2, shares=5),
        [],
    )
    for n in range(2):
        partitioned = lm_scoring._partition_for_training(
            sharded.filter(col("round") == n), 5
        )
        training_rows += collect_rows(
            partitioned.select("symbols", spark_partition_id() + 5 * n)
        )
    assert_same_rows(encoded, [row[:1] for row in training_rows])
    shard_sizes = Counter(shard for _, shard in training_rows)
    assert len(shard_sizes) == 10 and max(shard_sizes.values()) < 1_400


def test_loaded_model_scores_match_original_after_overwrite(spark, lake):
    docs = create_documents_df(
        spark, enumerate([*(prose(n, 30) for n in range(20)), *EDGE_CASE_TEXTS])
    )
    model = train_corpus_model(
        docs.filter("doc_id > 3"), SMALL_SETTINGS, 1, max_frequent_words=20
    )
    save_corpus_model(lake, "web", model)
    loaded = load_corpus_model(lake, "web")
    save_corpus_model(
        lake, "web", train_corpus_model(create_documents_df(spark, []), SMALL_SETTINGS)
    )
    assert sorted(collect_rows(score_texts(docs, loaded))) == sorted(
        collect_rows(score_texts(docs, model))
    )
    untrained_scores = score_texts(docs, load_corpus_model(lake, "web"))
    assert {row.n_known for row in untrained_scores.collect()} == {0}


def test_empty_training_set_gives_uniform_distribution(spark):
    model = train_corpus_model(create_documents_df(spark, []), SMALL_SETTINGS)
    [row] = score_texts(create_documents_df(spark, [(1, "a b")]), model).collect()
    assert tuple(row) == (
        1,
        3,
        0,
        pytest.approx(0),
        pytest.approx(-3 * math.log10(SMALL_SETTINGS.symbols)),
    )
    assert score_texts(create_documents_df(spark, []), model).collect() == []


def test_query_matches_sql_and_beats_unigram_baseline_on_held_out_text(
    spark, data_root
):
    sf_dir = data_root / "sf0.01"
    docs = pq.read_table(sf_dir / "documents.parquet")
    held_out = [zlib.crc32(b"%d" % n) % 5 == 1 for n in docs["doc_id"].to_pylist()]
    folds = pa.table({"doc_id": docs["doc_id"], "held_out": held_out})
    connection = duckdb.connect().register("documents", docs).register("folds", folds)

    rows = queries.text_likelihoods(spark, str(sf_dir)).collect()
    assert_same_rows(
        [row[:-1] for row in rows], connection.sql(sql.UNIGRAM_LIKELIHOODS).fetchall()
    )
    assert all(row.score < 0 for row in rows)
    held_out_rows = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out_rows) / sum(
        row.n_tokens for row in held_out_rows
    )
    assert gain > 0.1
