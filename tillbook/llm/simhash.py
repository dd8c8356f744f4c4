"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated first, so a large group of duplicates costs one row. The distinct ones
are self-joined using binary tries (`bit_trie.py`). A single trie would not fit in one task, so it
is partitioned using the pigeonhole principle: two fingerprints within distance `d` agree on at
least two of `d + 2` bit blocks. Partitioning on each choice of two blocks therefore gives
independent subtries without missing a pair. A subtrie that is still too large is split again on
its remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.bit_trie import find_spanning_edges
from tillbook.llm.sieve import prefiltered_anti_join
from tillbook.llm.workers import mark_run_starts, iter_text_bytes
from tillbook.operators.components import connected_components
from tillbook.operators.skew import dimension_join, lookup_join
from tillbook.shipping import ship_library
from tillbook.sources.scratch import materialize

SEED = 42
MAX_TRIE_SIZE = 50_000

_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash, a bitwise majority of the word shingles' XXH64 hashes.

    A-Z are lowercased and words are split on ASCII whitespace. A text with fewer than
    `shingle_words` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        batch_words = words[start : start + _SHINGLES_PER_BATCH + width - 1]
        shingles = map(b" ".join, zip(*(batch_words[n:] for n in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_trie_size: int = MAX_TRIE_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's smallest id).

    Null and blank texts have fingerprint 0 and are matched like any other. Rows with a null id are
    excluded from matching and get a null component. Duplicate rows produce duplicate results, other
    columns are ignored, and empty input gives empty output. `max_trie_size` bounds per-task memory
    without affecting the result. Each text is loaded in full, using about ten times its size.
    """
    return group_fingerprints(
        _materialize_fingerprints(docs, shingle_words), max_distance, max_trie_size
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_trie_size: int
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame of `doc_id` and `fingerprint`."""
    nodes = (
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").cast("long").alias("node"))
    )
    components = _assign_components(materialize(nodes), max_distance, max_trie_size)
    component_id = when(col("doc_id").isNotNull(), col("component_id")).alias(
        "component_id"
    )
    joined = lookup_join(fingerprints, components, ["fingerprint"], "left")
    return joined.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns.

    Different texts that share an id are evaluated separately; if they are near duplicates, the one
    with the smaller hash is kept. Rows with a null id are always kept. Representatives are chosen
    from ids and hashes, so only dropped texts and exact duplicate rows may need to be shuffled.
    """
    key_cols = ["doc_id", "text_hash"]
    has_id = col("doc_id").isNotNull()
    text_hash = xxhash64("text").alias("text_hash")
    fingerprints = _materialize_fingerprints(
        docs.filter(has_id), shingle_words, text_hash
    )
    min_keys = fingerprints.groupBy("fingerprint").agg(
        F.min(struct(key_cols)).alias("first")
    )
    nodes = materialize(min_keys.withColumn("node", col("fingerprint")))
    representatives = (
        _assign_components(nodes, max_distance, MAX_TRIE_SIZE)
        .groupBy("component_id")
        .agg(F.min("first").alias("first"))
        .select("first.*", lit(True).alias("survives"))
    )
    key_counts = (
        fingerprints.groupBy(key_cols).count().join(representatives, key_cols, "left")
    )
    duplicate_keys = materialize(
        key_counts.filter(col("survives").isNull() | (col("count") > 1))
    )

    keyed_docs = docs.select("doc_id", text_hash, struct("*").alias("row"))
    deduplicated = prefiltered_anti_join(keyed_docs, duplicate_keys, key_cols)
    keys_to_restore = duplicate_keys.filter("survives")
    if not keys_to_restore.isEmpty():
        exact_duplicates = dimension_join(
            keyed_docs, keys_to_restore, key_cols, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(key_cols)
        )
    return deduplicated.select("row.*")


def _materialize_fingerprints(
    docs: DataFrame, shingle_words: int, *extra_cols: Column
) -> DataFrame:
    ship_library(docs.sparkSession)

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in iter_text_bytes(texts)],
            pa.int64(),
        )

    return materialize(
        docs.select("doc_id", fingerprint_udf("text").alias("fingerprint"), *extra_cols)
    )


def _assign_components(
    nodes: DataFrame, max_distance: int, max_trie_size: int
) -> DataFrame:
    """Add `component_id`, the smallest reachable `node`, to each distinct `fingerprint`."""
    ship_library(nodes.sparkSession)
    edges = (
        _partition_into_subtries(nodes, max_distance, max_trie_size)
        .repartition("mask", "prefix")
        .sortWithinPartitions("mask", "prefix")
        .mapInArrow(
            partial(_find_partition_edges, max_distance=max_distance),
            "one long, other long",
        )
    )
    with_roots = nodes.join(connected_components(edges), "node", "left")
    return with_roots.withColumn("component_id", coalesce("root", "node")).drop(
        "root", "node"
    )


def _partition_into_subtries(
    nodes: DataFrame, max_distance: int, max_trie_size: int
) -> DataFrame:
    """Replicate nodes into subtries keyed by a `mask` of fixed bits and their values (`prefix`)."""
    pending = nodes.select("fingerprint", "node", lit(0).cast("long").alias("mask"))
    masks, finished = [0], []
    while True:
        refined_masks = {mask: _refine_mask(mask, max_distance) for mask in masks}
        mask_lookup = create_map(
            *(
                expr
                for mask in masks
                for expr in (
                    _signed_long_literal(mask),
                    array(*map(_signed_long_literal, refined_masks[mask])),
                )
            )
        )
        pending = pending.withColumn("mask", explode(mask_lookup[col("mask")]))
        pending = pending.withColumn(
            "prefix", col("fingerprint").bitwiseAND(col("mask"))
        )
        # Splitting needs one free bit per block. Subtries with fewer free bits are small anyway.
        is_splittable = 64 - bit_count("mask") >= max_distance + 2
        sizes = pending.filter(is_splittable).groupBy("mask", "prefix").count()
        oversized = materialize(
            sizes.filter(col("count") > max_trie_size).select("mask", "prefix")
        )
        masks = [
            row.mask % (1 << 64)
            for row in oversized.select("mask").distinct().collect()
        ]
        if not masks:
            return reduce(DataFrame.unionByName, finished, pending)
        finished.append(
            lookup_join(pending, oversized, ["mask", "prefix"], "left_anti")
        )
        pending = materialize(
            lookup_join(pending, oversized, ["mask", "prefix"], "left_semi")
        )


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    blocks = [sum(free_bits[n :: max_distance + 2]) for n in range(max_distance + 2)]
    return [mask | block_a | block_b for block_a, block_b in combinations(blocks, 2)]


def _signed_long_literal(bits: int) -> Column:
    return lit(bits - (bits >> 63 << 64)).cast("long")


def _find_partition_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join each subtrie of a sorted partition, buffering any that may span Arrow batches."""

    def find_edges(rows: np.ndarray) -> pa.RecordBatch:
        fingerprints, node_ids, mask, prefix = rows
        trie_ids = np.cumsum(mark_run_starts(mask) | mark_run_starts(prefix))
        order = np.lexsort((fingerprints.view(np.uint64), trie_ids))
        edges = find_spanning_edges(
            fingerprints.view(np.uint64)[order], trie_ids, max_distance
        )
        return pa.record_batch(
            [node_ids[order][side] for side in edges], ["one", "other"]
        )

    buffer = np.zeros((4, 0), np.int64)
    for batch in batches:
        columns = [
            batch[name].to_numpy() for name in ("fingerprint", "node", "mask", "prefix")
        ]
        buffer = np.concatenate([buffer, columns], axis=1)
        last_start = np.flatnonzero(
            mark_run_starts(buffer[2]) | mark_run_starts(buffer[3])
        )[-1]
        if last_start:
            yield find_edges(buffer[:, :last_start])
        buffer = buffer[:, last_start:]
    if buffer.size:
        yield find_edges(buffer)
