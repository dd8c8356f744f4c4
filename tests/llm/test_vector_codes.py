"""Product quantization tests against a brute-force implementation of Lloyd's algorithm."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, physical_plan
from tillbook.llm import queries
from tillbook.llm.model_store import load_codebooks, save_codebooks
from tillbook.llm.vector_codes import (
    Codebooks,
    compress_vectors,
    encode_vectors,
    reassign,
)

RNG = random.Random(5)
# Few distinct component values produce many ties, and negative values exercise floor rounding.
COARSE_VECTORS = [
    (n, [RNG.randint(-3, 2) / 8192 for _ in range(16)]) for n in range(150, -150, -1)
]
INVALID_VECTORS = [
    (-200, None),
    *((-201, [0.5] * 15 + [x]) for x in (None, np.nan, np.inf, -np.inf)),
]
EDGE_CASE_VECTORS = [
    (None, [1.0] * 16),
    (-150, [0.25] * 16),
    (-150, [-0.25] * 16),
    (7, [9_000.5]),
    (8, []),
]


def table(rows: list[tuple]) -> pa.Table:
    return pa.table(
        {
            "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
            "embedding": pa.array(
                [vector for _, vector in rows], pa.list_(pa.float32())
            ),
            "label": pa.array(
                [(vec_id or 0) % 3 or None for vec_id, _ in rows], pa.int32()
            ),
        }
    )


@settings(deadline=None)
@given(st.integers(0, 10_000), st.floats(0, 1))
def test_incremental_reassignment_matches_brute_force(seed, move_probability):
    rng = np.random.default_rng(seed)
    points = rng.integers(-2, 3, (60, 2))
    codebook = rng.integers(-2, 3, (7, 2))

    def find_nearest(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1)

    codes, min_distances = find_nearest(codebook)
    updated = np.where(
        rng.random((7, 1)) < move_probability, rng.integers(-2, 3, (7, 2)), codebook
    )
    moved = (updated != codebook).any(axis=1)
    expected_comparisons = np.where(moved[codes], len(codebook), moved.sum()).sum()
    assert (
        reassign(points, updated, moved, codes, min_distances) == expected_comparisons
    )
    assert np.array_equal((codes, min_distances), find_nearest(updated))


@pytest.mark.parametrize(
    "rows",
    [
        COARSE_VECTORS + INVALID_VECTORS + EDGE_CASE_VECTORS + COARSE_VECTORS[-3:] * 40,
        EDGE_CASE_VECTORS[:3],
        [(1, [0.5] * 11)],
        [(1, [])],
        INVALID_VECTORS,
    ],
    ids=[
        "odd rows",
        "fewer rows than entries",
        "uneven parts",
        "no components",
        "none usable",
    ],
)
def test_codes_and_codebooks_match_brute_force(spark, rows):
    codes_df, codebooks = compress_vectors(
        with_conflicting_columns(spark.createDataFrame(table(rows)).repartition(3))
    )
    expected_codes, expected_codebooks = brute_force.product_quantize(rows)
    assert_same_rows(codes_df, expected_codes)
    assert codebooks.entries.tolist() == expected_codebooks


def test_error_column_equals_squared_reconstruction_error(spark):
    vectors_df = spark.createDataFrame(table(COARSE_VECTORS))
    codes_df, codebooks = compress_vectors(
        vectors_df, parts=2, entries=200, rounds=1, keep=["embedding"]
    )
    for row in codes_df.withColumn("decoded", codebooks.decode(col("code"))).collect():
        original = np.floor(np.array(row.embedding) * 4096)
        decoded = np.array(row.decoded) * 4096
        assert ((original - decoded) ** 2).sum() == row.error


def test_encoding_with_saved_codebooks_matches_brute_force(spark, lake):
    codes_df, fitted = compress_vectors(
        spark.createDataFrame(table(COARSE_VECTORS)), rounds=2
    )
    save_codebooks(lake, "images", fitted)
    codebooks = load_codebooks(lake, "images")
    assert (codebooks.entries.tolist(), codebooks.scale) == (
        fitted.entries.tolist(),
        fitted.scale,
    )

    def brute_force_encode(vector: list[float]) -> tuple[bytes, int]:
        subvectors = np.floor(np.pad(vector, (0, 16 - len(vector))) * 4096).reshape(
            8, 1, 2
        )
        distances = ((subvectors - codebooks.entries) ** 2).sum(axis=2)
        return bytes(distances.argmin(axis=1).tolist()), int(
            distances.min(axis=1).sum()
        )

    new_vectors_df = spark.createDataFrame(
        table(COARSE_VECTORS + INVALID_VECTORS + EDGE_CASE_VECTORS * 2)
    )
    encoded_df = encode_vectors(with_conflicting_columns(new_vectors_df), codebooks)
    assert "Exchange" not in physical_plan(encoded_df)
    assert_same_rows(
        encoded_df,
        [
            *codes_df.collect(),
            *((n, *brute_force_encode(v)) for n, v in EDGE_CASE_VECTORS * 2),
        ],
    )
    assert encode_vectors(new_vectors_df.limit(0), codebooks).collect() == []


def test_encoding_rejects_excess_dimensions_and_empty_codebooks(spark, lake):
    vectors_df = spark.createDataFrame(table([(1, [0.5] * 17), (2, [0.5])]))
    with pytest.raises(Exception, match="more than the codebooks' 16 components"):
        encode_vectors(
            vectors_df, Codebooks(np.zeros((8, 1, 2), np.int64), 4096)
        ).collect()
    save_codebooks(lake, "empty", compress_vectors(vectors_df.limit(0))[1])
    with pytest.raises(ValueError, match="no vector"):
        encode_vectors(vectors_df, load_codebooks(lake, "empty"))


def test_rejects_vector_too_large_for_exact_arithmetic(spark):
    with pytest.raises(Exception, match="too long for exact distances"):
        compress_vectors(
            spark.createDataFrame(table([*COARSE_VECTORS, (999, [1e30] * 16)]))
        )


@pytest.mark.parametrize(
    "rows", [None, COARSE_VECTORS + INVALID_VECTORS, []], ids=["sample", "odd", "empty"]
)
def test_compressed_vectors_query_matches_brute_force(
    spark, sample_dir, tmp_path, as_if_large, rows
):
    vectors = (
        pq.read_table(f"{sample_dir}/embeddings.parquet")
        if rows is None
        else table(rows)
    )
    pq.write_table(vectors, tmp_path / "embeddings.parquet")
    ids, embeddings, labels = (
        vectors[name].to_pylist() for name in table([]).schema.names
    )
    codes, codebooks = brute_force.product_quantize(zip(ids, embeddings))
    label_by_id = dict(zip(ids, labels))
    error_by_label = Counter()
    for vec_id, _, error in codes:
        error_by_label[label_by_id[vec_id]] += error
    serialized = ",".join(
        str(x) for codebook in codebooks for centroid in codebook for x in centroid
    )
    digest = hashlib.sha256(serialized.encode()).hexdigest()

    result_df = queries.compressed_vectors(spark, str(tmp_path))
    expected_schema = "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string"
    assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schema
    expected = [
        (n, code.hex(), error, error_by_label[label_by_id[n]], digest)
        for n, code, error in codes
    ]
    assert_same_rows(result_df, expected)
