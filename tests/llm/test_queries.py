"""Tests for the corpus queries and pipeline, run on directories of Parquet tables."""

from __future__ import annotations

import hashlib
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    junk,
    prose,
)
from tests.support import assert_same_rows
from tillbook.llm import queries, sql
from tillbook.sources.scratch import materialize

EXPECTED_SCHEMAS = {
    queries.secret_spans: "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
    "spans string, n_random bigint",
    queries.document_shards: "size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
    "grown_shard int",
    queries.repeated_passages: "n_bytes bigint, n_removed bigint, n_spans bigint, "
    "kept_sha256 string",
    queries.near_duplicates: "fingerprint string, component_id bigint",
    queries.packed_sequences: "piece int, start bigint, length bigint, ids_crc32 bigint, "
    "sequence_id bigint, offset bigint",
    queries.quality_scores: "held_out boolean, score double, predicted int",
    queries.document_languages: "held_out boolean, lang_pred string, score double",
    queries.quality_verdicts: "n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, score double",
    queries.stored_token_ids: "start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.benchmark_overlap: "n_words bigint, n_hit bigint, n_items bigint, "
    "items_sha256 string, contaminated boolean",
    queries.text_likelihoods: "held_out boolean, n_tokens bigint, n_known bigint, "
    "train_tokens bigint, base_score double, score double",
}

LEAKED_PASSAGE = prose(1_000, 14)
# Dummy password for testing.
TEXT_WITH_SECRET = prose(1_001, 80) + " password=k3j4h5g6f7 " + prose(1_002, 20)
INJECTED_TEXTS = {
    300: prose(1, 61),
    301: prose(1_003, 9_000),
    302: prose(1_003, 9_000) + " ed",
    303: prose(1_004, 50) + " " + LEAKED_PASSAGE.lower(),
    304: TEXT_WITH_SECRET,
    305: None,
    306: "",
}
TEXTS = {
    n: (junk if n % 5 == 0 else prose)(n, 60 + n) for n in range(200)
} | INJECTED_TEXTS


def write_corpus(corpus_dir, texts: dict, benchmark_items: list) -> str:
    ids = pa.array(texts, pa.int64())
    text = pa.array(texts.values(), pa.string())
    nulls = pa.nulls(len(ids), pa.string())
    lang = pa.array(["en" if n % 9 else None for n in texts], pa.string())
    lengths = pa.array([text and len(text) or 0 for text in texts.values()], pa.int64())
    quality = pa.array([int(n % 5 > 0) if n < 200 else None for n in texts], pa.int32())
    tables = {
        "documents": {"doc_id": ids, "text": text, "lang": lang, "n_chars": lengths}
        | dict.fromkeys(["source", *CONFLICTING_COLUMNS], nulls),
        "labels": {"doc_id": ids, "quality": quality},
        "benchmark": {
            "item_id": ids[: len(benchmark_items)],
            "text": pa.array(benchmark_items, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    texts = TEXTS | dict(enumerate(EDGE_CASE_TEXTS, 400))
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), texts, [LEAKED_PASSAGE, None, "Same SAME"]
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"), {}, [])


def read_texts(corpus_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_query_returns_all_documents_with_expected_schema_and_no_nulls(
    spark, query, odd_corpus, empty_corpus
):
    result = query(spark, odd_corpus)
    assert (
        ", ".join(map(" ".join, result.dtypes))
        == f"doc_id bigint, {EXPECTED_SCHEMAS[query]}"
    )
    rows = result.collect()
    assert {row.doc_id for row in rows} == set(read_texts(odd_corpus))
    assert not any(None in row for row in rows)
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus"])
def test_benchmark_overlap_matches_sql(spark, request, tables):
    corpus_dir = request.getfixturevalue(tables)
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{corpus_dir}/{name}.parquet'"
        )
    expected = connection.sql(sql.BENCHMARK_OVERLAP).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, corpus_dir), expected)


def test_digests_match_brute_force_on_sample_data(spark, sample_dir):
    texts = read_texts(sample_dir)
    passages = brute_force.remove_repeated_passages(texts, 50)
    fingerprints = {n: brute_force.simhash(text) for n, text in texts.items()}
    components = brute_force.connected_components(fingerprints, 2)
    secret_rows, passage_rows, duplicate_rows = (
        collect_by_id(query(spark, sample_dir))
        for query in (
            queries.secret_spans,
            queries.repeated_passages,
            queries.near_duplicates,
        )
    )
    for n, text in texts.items():
        expected_spans = ",".join(
            ":".join(map(str, hit)) for hit in brute_force.find_rule_secrets(text)
        )
        assert (
            secret_rows[n].base_sha256
            == hashlib.sha256(expected_spans.encode()).hexdigest()
        )
        kinds = [kind for kind, _, _ in brute_force.find_rule_secrets(text)]
        assert secret_rows[n][1:4] == tuple(
            map(kinds.count, ("assign", "access", "hex"))
        )
        assert secret_rows[n].spans == expected_spans
        size, (removed_spans, retained_bytes) = len(text.encode()), passages[n]
        assert passage_rows[n][1:4] == (
            size,
            size - len(retained_bytes),
            len(removed_spans),
        )
        assert passage_rows[n].kept_sha256 == hashlib.sha256(passages[n][1]).hexdigest()
        assert tuple(duplicate_rows[n]) == (n, f"{fingerprints[n]:016x}", components[n])


def test_held_out_accuracy_on_sample_data(spark, data_root):
    corpus_dir = str(data_root / "sf0.01")

    def compute_accuracy(
        result,
        table: str,
        label_col: str,
        prediction_col: str,
        num_folds: int,
        test_fold: int,
    ) -> float:
        rows = collect_by_id(result)
        assert all(
            r.held_out == (zlib.crc32(b"%d" % n) % num_folds == test_fold)
            for n, r in rows.items()
        )
        ground_truth = pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()
        test_set = [
            example for example in ground_truth if rows[example["doc_id"]].held_out
        ]
        return sum(
            rows[example["doc_id"]][prediction_col] == example[label_col]
            for example in test_set
        ) / len(test_set)

    scores_df = queries.quality_scores(spark, corpus_dir)
    languages_df = queries.document_languages(spark, corpus_dir)
    assert compute_accuracy(scores_df, "labels", "quality", "predicted", 3, 1) > 0.97
    assert compute_accuracy(languages_df, "documents", "lang", "lang_pred", 4, 2) > 0.98


def test_each_stage_drops_or_redacts_expected_documents(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, TEXTS, [LEAKED_PASSAGE])
    docs = queries.read_corpus_table(spark, corpus_dir, "documents")
    input_dtypes = docs.dtypes
    remaining_ids = set(TEXTS)
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
        rows = collect_by_id(docs)
        dropped_by_stage.append(remaining_ids - set(rows))
        remaining_ids = set(rows)
    assert dropped_by_stage == [set(range(0, 200, 5)), {300, 302, 306}, {303}, set()]
    redacted = TEXTS | {304: TEXT_WITH_SECRET.replace("k3j4h5g6f7", "<SECRET>")}
    for n, row in rows.items():
        assert (row.text, row.n_chars) == (redacted[n], len(redacted[n] or ""))
    assert (
        set(collect_by_id(corpus_pipeline.pack(spark, docs, corpus_dir)))
        == remaining_ids
    )


def test_pipeline_handles_edge_cases_duplicates_and_empty_input(
    spark, tmp_path, empty_corpus
):
    corpus_dir = write_corpus(tmp_path, dict(enumerate(EDGE_CASE_TEXTS, 400)), [])
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    pq.write_table(pa.concat_tables([table, table]), f"{corpus_dir}/documents.parquet")
    output_ids = sorted(
        row.doc_id for row in corpus_pipeline.run_pipeline(spark, corpus_dir).collect()
    )
    assert output_ids == [400, 403, 404, 405, 406]
    assert corpus_pipeline.run_pipeline(spark, empty_corpus).count() == 0


def test_redaction_does_not_require_length_column(spark):
    [row] = corpus_pipeline.redact(
        spark, create_documents_df(spark, [(1, TEXT_WITH_SECRET)]), ""
    ).collect()
    assert tuple(row) == (1, TEXT_WITH_SECRET.replace("k3j4h5g6f7", "<SECRET>"))


def test_cli_writes_fixed_length_sequences(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, {n: prose(n, 700) for n in (201, 202, 203)}, [])
    corpus_pipeline.main([corpus_dir, str(tmp_path / "sequences")])
    sequences = pq.read_table(tmp_path / "sequences").to_pylist()
    assert {n for row in sequences for n in row["doc_ids"]} == {201, 202, 203}
    assert {len(row["ids"]) for row in sequences} == {4 * queries.SEQUENCE_TOKENS}
