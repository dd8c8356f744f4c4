"""Product quantization to one byte per subvector, trained on all vectors with Lloyd's algorithm.

Each subvector is stored with its assigned centroid and its exact distance to it. If that centroid
has not moved, no other unchanged centroid can be closer, so only the moved ones are compared. All
other subvectors get a full search. See Kaukoranta, Fränti and Nevalainen, "A Fast Exact GLA Based
on Code Vector Activity Detection", 2000. The result matches a full search, including ties.

Each iteration reads and writes the vectors once, without shuffling them. Only the codebooks, whose
size is fixed by the parameters, pass through the driver. Components are integers, so sums are exact
in any order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    asc_nulls_last,
    col,
    conv,
    flatten,
    forall,
    from_json,
    lit,
    posexplode,
    size,
    struct,
    substring,
    transform,
)

from tillbook.llm.workers import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    concat_ranges,
    chunk_by_size,
)
from tillbook.shipping import ship_library
from tillbook.sources.scratch import IterationCheckpointer

_COMPONENTS_PER_BATCH = 1 << 21
_MAX_DISTANCE = np.iinfo(np.int64).max
# If two subvectors have squared norms below this, their squared distance fits in 64 bits.
_MAX_SQUARED_LENGTH = 2.0**61


@dataclass(frozen=True)
class Codebooks:
    """Fixed-point centroids in units of `1 / scale`, indexed by subvector, code and dimension."""

    entries: np.ndarray
    scale: int

    def decode(self, code: Column) -> Column:
        """Reconstruct the approximate vector from its code."""

        def get_centroid(codebook: Column, part: Column) -> Column:
            return codebook[
                conv(F.hex(substring(code, part + 1, 1)), 16, 10).cast("int")
            ]

        codebooks_json = lit(str((self.entries / self.scale).tolist()))
        return flatten(
            transform(
                from_json(codebooks_json, "array<array<array<double>>>"), get_centroid
            )
        )


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks on `embedding` and compute a binary `code` and squared `error` per `vec_id`.

    Each component x is quantized to floor(scale * x), and each vector is split into `parts`
    subvectors. Codebooks are initialized from the `entries` rows with the smallest ids, or from all
    rows if there are fewer. Each iteration assigns every subvector to its nearest centroid,
    breaking ties by lowest index, and updates each used centroid to the floor of its cluster mean.
    The codes come from a final assignment. Columns in `keep` are passed through; others are
    ignored.

    Rows whose vector is null or contains a null, NaN or infinity are dropped. Vectors are
    zero-padded to the largest dimension, rounded up to a multiple of `parts`. Null ids sort last,
    equal ids are ordered by vector, and duplicate rows are each counted. Empty input returns an
    empty DataFrame and empty codebooks. A subvector with a norm above 1.5e9 / `scale` fails the
    job, since its distances would not be exact.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError(
            "a code needs at least one part, and a byte names 1 to 256 entries"
        )
    ship_library(vectors.sparkSession)
    state = _init_assignment_state(vectors, parts, keep)
    centroids = _init_codebooks(state, parts, entries, scale)
    has_moved = np.ones(centroids.shape[:2], bool)
    checkpointer = IterationCheckpointer()
    for rounds_left in range(rounds, -1, -1):
        state = checkpointer.store(
            state.mapInArrow(_AssignmentPass(centroids, has_moved, scale), state.schema)
        )
        if not rounds_left:
            break
        new_centroids = _compute_centroids(state, centroids)
        centroids, has_moved = new_centroids, (new_centroids != centroids).any(axis=2)
        if not has_moved.any():
            break
    return _select_codes(state), Codebooks(centroids, scale)


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode vectors with trained codebooks, in a single scan and without a shuffle.

    Columns, ties, invalid rows and padding are handled as in `compress_vectors`. A vector with more
    dimensions than the codebooks cover fails the job. Empty codebooks raise `ValueError`.
    """
    centroids = codebooks.entries
    if not centroids.shape[1]:
        raise ValueError("the codebooks were fitted on no vector")
    ship_library(vectors.sparkSession)
    state = _init_assignment_state(vectors, len(centroids), keep)
    full_search = _AssignmentPass(
        centroids, np.ones(centroids.shape[:2], bool), codebooks.scale
    )
    return _select_codes(state.mapInArrow(full_search, state.schema))


def reassign(
    points: np.ndarray,
    codebook: np.ndarray,
    has_moved: np.ndarray,
    codes: np.ndarray,
    distances: np.ndarray,
) -> int:
    """Update one subspace's `codes` and `distances` in place.

    Returns the number of distances computed.
    """
    stale_rows = np.flatnonzero(has_moved[codes])
    distances[stale_rows] = _MAX_DISTANCE
    num_computed = 0
    for code, centroid in enumerate(codebook):
        rows = slice(None) if has_moved[code] else stale_rows
        diffs = points[rows] - centroid
        new_dist = np.einsum("ij,ij->i", diffs, diffs)
        best_dist = distances[rows]
        best_code = codes[rows]
        is_better = (new_dist < best_dist) | (new_dist == best_dist) & (
            code < best_code
        )
        codes[rows], distances[rows] = np.where(is_better, code, best_code), np.minimum(
            new_dist, best_dist
        )
        num_computed += len(new_dist)
    return num_computed


@dataclass(frozen=True)
class _AssignmentPass:
    """Assigns subvectors to centroids. Each batch's sums and counts are stored in its first row."""

    books: np.ndarray
    moved: np.ndarray
    scale: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_parts, _, sub_dim = self.books.shape
        for batch in batches:
            sizes = np.full(len(batch), num_parts * sub_dim)
            for start, end in chunk_by_size(sizes, _COMPONENTS_PER_BATCH):
                yield self._assigned(batch.slice(start, end - start))

    def _assigned(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        num_parts, num_centroids, sub_dim = self.books.shape
        points = _quantize_vectors(batch["embedding"], num_parts, sub_dim, self.scale)
        codes = flatten_bytes(batch["code"])[0].reshape(-1, num_parts).copy()
        distances = (
            batch["distances"].flatten().to_numpy().reshape(-1, num_parts).copy()
        )
        totals = np.zeros((num_parts, num_centroids, sub_dim + 1), np.int64)
        for part, (codebook, has_moved) in enumerate(zip(self.books, self.moved)):
            subvectors = np.ascontiguousarray(points[:, part])
            reassign(
                subvectors, codebook, has_moved, codes[:, part], distances[:, part]
            )
            np.add.at(totals[part, :, :-1], codes[:, part], subvectors)
            totals[part, :, -1] = np.bincount(codes[:, part], minlength=num_centroids)

        row_offsets = np.arange(len(batch) + 1)
        columns = [
            to_binary_array(codes.ravel(), row_offsets * num_parts),
            to_list_array(distances.ravel(), row_offsets * num_parts),
            to_list_array(totals.ravel(), np.minimum(row_offsets, 1) * totals.size),
        ]
        return pa.record_batch(
            [batch["row"], batch["embedding"], *columns], batch.schema.names
        )


def _init_assignment_state(
    vectors: DataFrame, num_parts: int, keep: Sequence[str]
) -> DataFrame:
    """Drop invalid vectors and add the state columns that the assignment passes populate."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return vectors.filter(is_finite).select(
        struct("vec_id", *keep).alias("row"),
        "embedding",
        lit(bytes(num_parts)).alias("code"),
        array_repeat(lit(0).cast("long"), num_parts).alias("distances"),
        lit(None).cast("array<long>").alias("totals"),
    )


def _select_codes(state: DataFrame) -> DataFrame:
    error = aggregate("distances", lit(0).cast("long"), lambda acc, x: acc + x)
    row = col("row").withField("code", col("code")).withField("error", error)
    return state.select(row.alias("row")).select("row.*")


def _init_codebooks(
    state: DataFrame, parts: int, entries: int, scale: int
) -> np.ndarray:
    max_dim = state.select(F.max(size("embedding"))).first()[0] or 0
    seed_rows = state.orderBy(asc_nulls_last("row.vec_id"), "embedding").limit(entries)
    seeds = [row.embedding for row in seed_rows.select("embedding").collect()]
    sub_dim = -(-max_dim // parts)
    return _quantize_vectors(
        pa.array(seeds, pa.list_(pa.float64())), parts, sub_dim, scale
    ).swapaxes(0, 1)


def _compute_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Compute floored cluster means from the stored totals. Unused centroids are left unchanged."""
    num_parts, num_centroids, sub_dim = centroids.shape
    total_rows = state.select(posexplode("totals")).groupBy("pos").sum("col").collect()
    totals = np.array([total for _, total in sorted(total_rows)], np.int64)
    sums, counts = np.split(
        totals.reshape(num_parts, num_centroids, sub_dim + 1), [sub_dim], axis=2
    )
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)


def _quantize_vectors(
    vectors: pa.Array, parts: int, sub_dim: int, scale: int
) -> np.ndarray:
    """Return zero-padded fixed-point vectors, indexed by row, subvector and dimension."""
    sizes = vectors.value_lengths().to_numpy()
    if (sizes > parts * sub_dim).any():
        raise ValueError(
            f"a vector has more than the codebooks' {parts * sub_dim} components"
        )
    flat_indices = concat_ranges(np.arange(len(vectors)) * parts * sub_dim, sizes)
    points = np.zeros((len(vectors), parts, sub_dim))
    points.ravel()[flat_indices] = np.floor(
        vectors.flatten().to_numpy().astype(np.float64) * scale
    )
    if (np.einsum("ijk,ijk->ij", points, points) >= _MAX_SQUARED_LENGTH).any():
        raise ValueError(
            f"a vector is too long for exact distances at the scale {scale}"
        )
    return points.astype(np.int64)
