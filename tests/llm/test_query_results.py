"""Check every column of the sharding, token and model queries against reference implementations."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, collect_by_id, junk, prose
from tests.support import assert_same_rows
from tillbook.llm import queries
from tillbook.llm.quality_classifier import extract_features
from tillbook.llm.text_stats import compute_features, build_stats_matrix

# Dummy key for testing. It matches none of the secret detection patterns.
SECRET_KEY = "qZ8vK2xW9jB4mT7yR1cL5nF3hG6d"
LANGUAGES = {n: list(SYLLABLES)[n % 3] for n in range(120) if n % 5}
LABELS = {n: int(n % 5 > 0) for n in range(120)}
TEXTS = {n: prose(n, 40, LANGUAGES[n]) if n % 5 else junk(n, 40) for n in range(120)}
TEXTS |= dict(
    enumerate(
        [*EDGE_CASE_TEXTS, prose(1, 3_000), f"é {SECRET_KEY} token=abcdefgh"], 200
    )
)


def is_held_out(doc_id: int, num_folds: int, test_fold: int) -> bool:
    return zlib.crc32(b"%d" % doc_id) % num_folds == test_fold


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    """Write a corpus with mislabelled held-out rows to expose any leakage into training."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    lang = ["false" if is_held_out(n, 4, 2) else LANGUAGES.get(n) for n in TEXTS]
    quality = [label ^ is_held_out(n, 3, 1) for n, label in LABELS.items()]
    docs = pa.table({"doc_id": list(TEXTS), "text": list(TEXTS.values()), "lang": lang})
    pq.write_table(
        docs.take(np.arange(len(docs))[::-1]), corpus_dir / "documents.parquet"
    )
    labels = pa.table({"doc_id": list(LABELS), "quality": quality})
    pq.write_table(labels, corpus_dir / "labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def token_ids() -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    return {
        n: tokenizer.encode(t or "", add_special_tokens=False).ids
        for n, t in TEXTS.items()
    }


@pytest.fixture
def trained(monkeypatch):
    """Return a helper that patches a query's training function to capture the fitted model."""

    def capture_models(function_name: str) -> list:
        models = []
        train = getattr(queries, function_name)
        monkeypatch.setattr(
            queries,
            function_name,
            lambda *args: models.append(train(*args)) or models[0],
        )
        return models

    return capture_models


def test_document_shards_match_reference_rendezvous_hashing(spark, corpus):
    def select_shard(doc_id: int, num_shards: int) -> int:
        seed = xxhash.xxh64_intdigest(str(doc_id), 42)
        shard_keys = (shard.to_bytes(4, "little") for shard in range(num_shards))
        scores = [
            xxhash.xxh64_intdigest(shard_key, seed) % 2**53 for shard_key in shard_keys
        ]
        return scores.index(max(scores))

    def hash_sort_key(doc_id: int) -> int:
        return xxhash.xxh64_intdigest(str(doc_id), 42) ^ 1 << 63

    expected, shard_sizes = [], defaultdict(int)
    for n in sorted(TEXTS, key=hash_sort_key):
        data, shard = (TEXTS[n] or "").encode(), select_shard(n, 24)
        slot, shard_sizes[shard] = shard_sizes[shard], shard_sizes[shard] + 1
        expected.append(
            (
                n,
                len(data) + 8,
                zlib.crc32(data),
                "key",
                shard,
                slot,
                select_shard(n, 25),
            )
        )
    assert_same_rows(queries.document_shards(spark, corpus), expected)


def test_packed_sequences_preserve_tokens_and_match_best_fit_decreasing(
    spark, corpus, token_ids
):
    expected = []
    for n, ids in token_ids.items():
        for piece, start in enumerate(range(0, len(ids) + 1, 2048)):
            piece_tokens = [*ids, 0][start : start + 2048]
            expected.append(
                (n, piece, start, len(piece_tokens), brute_force.checksum(piece_tokens))
            )
    rows = queries.packed_sequences(spark, corpus).collect()
    assert_same_rows([row[:5] for row in rows], expected)

    free_space: list[int] = []
    for length in sorted((row.length for row in rows), reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        free_space.append(
            (2048 if best_fit is None else free_space.pop(free_space.index(best_fit)))
            - length
        )
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    assert sorted(2048 - sum(lengths) for lengths in sequences.values()) == sorted(
        free_space
    )


def test_stored_token_ids_round_trip_in_order(spark, corpus, token_ids):
    ids_with_eos = {n: [*token_ids[n], 1] for n in sorted(token_ids)}
    starts = dict(
        zip(ids_with_eos, accumulate(map(len, ids_with_eos.values()), initial=0))
    )
    expected = [
        (n, starts[n], len(ids), brute_force.checksum(ids))
        for n, ids in ids_with_eos.items()
    ]
    assert_same_rows(queries.stored_token_ids(spark, corpus), expected)


def test_quality_scores_use_only_training_labels(spark, corpus):
    features = dict(
        zip(TEXTS, extract_features(build_stats_matrix(pa.array(TEXTS.values()))))
    )
    train_ids = [n for n in LABELS if not is_held_out(n, 3, 1)]
    examples, labels = (
        np.array([values_by_id[n] for n in train_ids])
        for values_by_id in (features, LABELS)
    )
    scores = brute_force.discriminant_scores(examples, labels, features.values())
    expected = [
        (n, is_held_out(n, 3, 1), s, int(s >= 0.5)) for n, s in zip(TEXTS, scores)
    ]
    assert_same_rows(queries.quality_scores(spark, corpus), expected)


def test_quality_verdicts_match_reference_counts_and_tree_traversal(
    spark, corpus, trained
):
    forests = trained("train_quality_rules")
    expected = []
    result = queries.quality_verdicts(spark, corpus)
    feature_rows = zip(
        *compute_features(build_stats_matrix(pa.array(TEXTS.values()))).values()
    )
    for (n, text), features in zip(TEXTS.items(), feature_rows):
        counts = brute_force.base_counts(text)
        score = brute_force.forest_score(forests[0], features)
        base_failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        expected.append(
            (n, *counts, base_failed, not base_failed and score >= 0.5, score)
        )
    assert_same_rows(result, expected)


def test_language_predictions_match_reference_forward_pass(spark, corpus, trained):
    models = trained("train_language_model")
    rows = collect_by_id(queries.document_languages(spark, corpus))
    assert models[0].languages == ("de", "en", "fi")
    for n, text in TEXTS.items():
        expected = "und", 0
        if any(map(str.isalpha, text or "")):
            probs = brute_force.language_probabilities(models[0].network, text)
            expected = models[0].languages[probs.argmax()], pytest.approx(
                probs.max(), abs=1e-4
            )
        assert tuple(rows[n]) == (n, is_held_out(n, 4, 2), *expected)


def test_model_detects_secret_missed_by_patterns(spark, corpus):
    spans = {
        n: row.spans
        for n, row in collect_by_id(queries.secret_spans(spark, corpus)).items()
    }
    assert spans == dict.fromkeys(TEXTS, "") | {208: "random:2:30,assign:31:45"}


def test_assignment_span_covers_full_match(spark, tmp_path):
    # Dummy keys for testing.
    texts = [
        "😀 API_key = '" + "0f3a9c" * 6 + "'",
        "token=AKIA" + "Q7X2" * 3,
        "secret=short",
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    rows = collect_by_id(queries.secret_spans(spark, str(tmp_path)))
    for n, expected_spans in enumerate(
        ["assign:2:49,hex:13:49", "assign:0:22,access:6:22", ""]
    ):
        assert rows[n].spans == expected_spans
        assert (
            rows[n].base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        )
