"""Deduplicate substrings across documents using blockwise suffix sorting.

Shuffling every suffix would move many times the corpus size, so candidates are pruned losslessly:

1. Split texts into pieces by anchor (`anchors.py`) and shuffle only the anchor hashes. A piece
   whose anchor occurs in no other document cannot be a duplicate or the source of one.
2. Partition the remaining pieces by anchor into bounded blocks, co-locating equal windows.
3. Sort the suffixes of each block (`suffix_array.py`). In a run of equal windows, all except those
   with the smallest `doc_id` are duplicates. Matching compares bytes; hashes only partition.

Both shuffles use a map-side combine, so duplicates within a few megabytes of text are resolved
locally. An anchor with more pieces than fit in a block is a hot key. Its pieces are spread across
all blocks, and an aggregation over each block's first occurrences finds the global first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    bool_or,
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    substring,
    transform,
    xxhash64,
)

from tillbook.llm.anchors import Pieces, split_into_pieces
from tillbook.llm.arrays import total_span_length, span_gaps, merge_spans, span
from tillbook.llm.suffix_array import MIN_DEPTH, iter_sorted_buckets
from tillbook.llm.workers import (
    to_binary_array,
    mark_run_starts,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    chunk_by_size,
    slice_text_batches,
)
from tillbook.operators.ranking import with_global_row_number
from tillbook.operators.skew import lookup_join
from tillbook.shipping import ship_library
from tillbook.sources.scratch import materialize

_ANCHOR_LISTS_SCHEMA = "block int, doc_id array<long>, piece array<int>, anchor array<long>, copies array<int>"
_SHARED_PIECES_SCHEMA = "doc_id long, piece int, hot_class long"
_PIECE_LISTS_SCHEMA = "block int, doc_id array<long>, start array<int>, count array<int>, data binary, hot boolean"
_SPANS_SCHEMA = "doc_id long, start int, end int, window binary"

# Bytes of text a task can handle per piece of block capacity when it only compares anchors.
_TEXT_BYTES_PER_BLOCK_PIECE = 256
_TEXT_BYTES_PER_PARTITION = 64 << 20
_RECORDS_PER_BATCH = 1 << 20
_MAX_SINGLE_DOC_COPIES = 64
# Hot anchors are tracked modulo this value to bound the list sent to tasks. Collisions are safe
# because the hot-key path is exact for any anchor.
_HOT_CLASSES = 1 << 22
_HOT_RUN_BYTES = 1 << 10


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, block_pieces: int = 40_000
) -> DataFrame:
    """Remove every `length`-byte substring that also occurs in a document with a smaller id.

    Returns each row's `doc_id`, `n_bytes`, maximal `removed` byte spans, `n_removed` and `kept`
    bytes. `text` is `kept` decoded, with partially removed characters replaced by U+FFFD. Matches
    never cross document boundaries, and duplicates within a document are retained unless they also
    occur in an earlier one.

    Null text is treated as empty. Rows with a null id are returned intact and excluded from
    matching. Duplicate rows get the same result. Different texts with the same id are treated as
    separate documents, ordered by length and then by hash. Other columns are ignored, and empty
    input returns an empty DataFrame. `block_pieces` controls task memory, at about 3 KB per piece.
    A text over 4 MB needs additional memory of about 30 times its size.
    """
    if length < MIN_DEPTH:
        raise ValueError(f"length must be at least {MIN_DEPTH}")
    ship_library(docs.sparkSession)
    # Both joins below use all of these columns so that they can reuse one shuffle of the texts.
    texts, total_bytes = _assign_unique_doc_ids(docs)
    num_partitions = max(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_bytes / _TEXT_BYTES_PER_PARTITION),
    )
    num_blocks = max(
        num_partitions,
        math.ceil(total_bytes / (_TEXT_BYTES_PER_BLOCK_PIECE * block_pieces)),
    )
    anchor_search = _AnchorSearch(length, num_blocks, block_pieces)

    def find_shared_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return anchor_search.shared_pieces(batches)

    search_results = materialize(
        texts.mapInArrow(anchor_search.deal_anchors, _ANCHOR_LISTS_SCHEMA)
        .repartition(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(find_shared_pieces, _SHARED_PIECES_SCHEMA),
        free_shuffles=True,
    )
    hot_classes = (
        search_results.select("hot_class")
        .dropna()
        .distinct()
        .toArrow()["hot_class"]
        .to_numpy()
    )
    pieces = search_results.dropna(subset="piece")

    block_sort = _BlockSort(
        length,
        max(num_partitions, math.ceil(pieces.count() / block_pieces)),
        hot_classes,
    )
    candidates = pieces.groupBy("doc_id").agg(collect_set("piece").alias("wanted"))
    duplicate_spans = (
        texts.join(candidates, "doc_id", "left")
        .mapInArrow(block_sort.deal_pieces, _PIECE_LISTS_SCHEMA)
        .repartition(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(lambda block: block_sort.repeated_spans(block), _SPANS_SCHEMA)
    )
    if len(hot_classes):
        duplicate_spans = _resolve_cross_block_spans(
            materialize(duplicate_spans, free_shuffles=True)
        )
    span_set = collect_set(span(col("start"), col("end")))
    spans_by_doc = duplicate_spans.groupBy("doc_id").agg(span_set.alias("spans"))

    data, removed = col("data"), col("removed")
    retained_segments = transform(
        span_gaps(removed, F.length(data)),
        lambda gap: substring(data, gap["start"] + 1, gap["end"] - gap["start"]).cast(
            "string"
        ),
    )
    return (
        texts.join(spans_by_doc, "doc_id", "left")
        .withColumn("removed", merge_spans(col("spans")))
        .select(
            col("given_id").alias("doc_id"),
            F.length(data).cast("long").alias("n_bytes"),
            removed,
            total_span_length(removed).alias("n_removed"),
            array_join(retained_segments, "").cast("binary").alias("kept"),
        )
        .withColumn("text", make_valid_utf8(col("kept").cast("string")))
    )


def _assign_unique_doc_ids(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return rows of `data`, `given_id` and a `doc_id` identifying one text, plus the total bytes.

    The input ids are reused unless any of them maps to multiple distinct texts.
    """
    data = coalesce("text", lit("")).cast("binary")
    texts = docs.select(
        col("doc_id").cast("long").alias("given_id"),
        data.alias("data"),
        F.length(data).alias("size"),
        xxhash64(data).alias("digest"),
    )
    texts_with_id = texts.dropna(subset="given_id")
    total_bytes, has_id_conflicts = (
        texts_with_id.groupBy("given_id")
        .agg(
            F.sum("size").alias("size"),
            (F.min("digest") != F.max("digest")).alias("ambiguous"),
        )
        .select(coalesce(F.sum("size"), lit(0)), bool_or("ambiguous"))
        .first()
    )
    if not has_id_conflicts:
        return (
            texts.select("data", "given_id", col("given_id").alias("doc_id")),
            total_bytes,
        )
    key_cols = ["given_id", "size", "digest"]
    ranked = with_global_row_number(
        texts_with_id.select(key_cols).distinct(), [*map(asc, key_cols)]
    )
    doc_id = col("position").cast("long").alias("doc_id")
    return (
        texts.join(ranked, key_cols, "left").select("data", "given_id", doc_id),
        total_bytes,
    )


def _resolve_cross_block_spans(spans: DataFrame) -> DataFrame:
    """Drop spans with a non-null `window` unless an earlier document has the same window."""
    unresolved = spans.dropna(subset="window")
    first_docs = unresolved.groupBy("window").agg(F.min("doc_id").alias("first"))
    duplicates = lookup_join(unresolved, first_docs, ["window"]).filter(
        col("doc_id") > col("first")
    )
    return spans.filter(col("window").isNull()).unionByName(duplicates.drop("first"))


@dataclass(frozen=True)
class _AnchorSearch:
    """Finds the pieces whose anchor occurs in more than one document."""

    length: int
    blocks: int
    hot_from: int

    def deal_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate the anchors of each batch and assign them to blocks.

        Pieces already known to be shared get 0 `copies`; an extra record per anchor has the total.
        """
        for batch in slice_text_batches(batches, "data"):
            pieces, piece_ids, _ = _split_batch(
                batch.filter(pc.is_valid(batch["doc_id"])), self.length
            )
            unit_counts = np.ones(len(pieces), np.int32)
            is_shared, representatives, totals = _aggregate_anchors(
                pieces.anchor, pieces.doc_id, unit_counts
            )
            indices = np.append(np.arange(len(pieces)), representatives)
            doc_id = pieces.doc_id[indices]
            copies = np.append(~is_shared, totals).astype(np.int32)
            anchor = np.where(copies > 0, pieces.anchor[indices], 0)

            block_ids = np.where(copies > 0, anchor, doc_id) % self.blocks
            order, blocks, offsets = _group_by_block(block_ids)
            arrays = (doc_id, piece_ids[indices].astype(np.int32), anchor, copies)
            columns = [
                blocks,
                *(to_list_array(values[order], offsets) for values in arrays),
            ]
            yield pa.record_batch(
                columns, ["block", "doc_id", "piece", "anchor", "copies"]
            )

    def shared_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per shared piece and one row per hot anchor.

        The block is aggregated incrementally, so even the hottest anchor reduces to one record.
        """
        buffer, buffer_limit = [], _RECORDS_PER_BATCH
        for batch in chain(batches, [None]):
            if batch is not None:
                doc_id, piece, anchor, copies = _flatten_columns(
                    batch, "doc_id", "piece", "anchor", "copies"
                )
                yield _build_shared_pieces_batch(
                    doc_id=doc_id[copies == 0], piece=piece[copies == 0]
                )
                buffer.append(
                    np.stack([doc_id, piece, anchor, copies]).compress(copies, axis=1)
                )
            if batch is None or sum(chunk.shape[1] for chunk in buffer) > buffer_limit:
                doc_id, piece, anchor, copies = records = np.concatenate(buffer, axis=1)
                is_shared, representatives, totals = _aggregate_anchors(
                    anchor, doc_id, copies
                )
                newly_shared = np.flatnonzero(is_shared & (copies == 1))
                newly_shared = newly_shared[
                    np.argsort(doc_id[newly_shared], kind="stable")
                ]
                yield _build_shared_pieces_batch(
                    doc_id=doc_id[newly_shared], piece=piece[newly_shared]
                )
                copies[representatives], is_shared[representatives] = totals, False
                buffer = [records.compress(~is_shared, axis=1)]
                buffer_limit = max(buffer_limit, 2 * buffer[0].shape[1])
        yield _build_shared_pieces_batch(
            hot_class=anchor[representatives[totals > self.hot_from]] % _HOT_CLASSES
        )


@dataclass(frozen=True)
class _BlockSort:
    """Co-locates equal windows and finds those that duplicate an earlier document."""

    length: int
    blocks: int
    hot_classes: np.ndarray

    def deal_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Assign candidate pieces to blocks. Rows with null `data` hold confirmed duplicates."""
        for batch in slice_text_batches(batches, "data"):
            batch = batch.filter(pc.is_valid(batch["wanted"]))
            batch = batch.filter(mark_run_starts(batch["doc_id"].to_numpy()))
            pieces, piece_ids, data = _split_batch(batch, self.length)
            duplicates, pieces = self._settle(
                pieces[_is_wanted(batch, pieces, piece_ids)], data
            )
            is_hot = np.isin(pieces.anchor % _HOT_CLASSES, self.hot_classes)
            yield self._lists(_route_by_position(duplicates), None)
            yield self._lists(pieces[~is_hot], data)
            yield self._lists(_route_by_position(pieces[is_hot]), data, hot=True)

    def repeated_spans(self, block: pa.Table) -> pa.Table:
        """Return confirmed duplicate spans, plus unresolved candidates with their `window` set."""
        is_confirmed = pc.is_null(block["data"])
        confirmed = self._pieces(block.filter(is_confirmed))
        pending = block.filter(pc.invert(is_confirmed))
        pieces = self._pieces(pending)
        windows, (data, _) = pieces.windows(), flatten_bytes(
            pending["data"].combine_chunks()
        )
        is_duplicate = _mark_duplicate_windows(data, windows, self.length)
        runs = confirmed + windows[is_duplicate].joined()
        runs = runs[np.argsort(runs.doc_id, kind="stable")]

        is_hot = np.repeat(
            pending["hot"].to_numpy(), pc.list_value_length(pending["count"])
        )
        unresolved = _merge_overlapping_windows(
            data, windows[np.repeat(is_hot, pieces.count) & ~is_duplicate], self.length
        )
        sizes = np.full(len(unresolved), self.length)
        window_bytes = to_binary_array(
            data[concat_ranges(unresolved.at, sizes)], sizes_to_offsets(sizes)
        )
        window_col = pa.concat_arrays([pa.nulls(len(runs), pa.binary()), window_bytes])
        runs += unresolved
        bounds = [runs.start, runs.start + runs.count + self.length - 1]
        columns = [runs.doc_id, *np.array(bounds, np.int32), window_col]
        return pa.table(columns, ["doc_id", "start", "end", "window"])

    def _settle(self, pieces: Pieces, data: np.ndarray) -> tuple[Pieces, Pieces]:
        """Split windows into duplicates of an earlier document in this batch and the rest."""
        _, is_shared = _group_anchors(pieces.anchor, pieces.doc_id)
        duplicates = pieces[:0]
        remaining = pieces[~is_shared]
        by_anchor = np.flatnonzero(is_shared)[
            np.argsort(pieces.anchor[is_shared], kind="stable")
        ]
        for start, end in chunk_by_size(pieces.count[by_anchor], _RECORDS_PER_BATCH):
            windows = pieces[np.sort(by_anchor[start:end])].windows()
            is_duplicate = _mark_duplicate_windows(data, windows, self.length)
            duplicates += replace(windows, anchor=windows.doc_id)[is_duplicate].joined()
            remaining += windows[~is_duplicate].joined().divided(self.length // 2)
        return duplicates[np.argsort(duplicates.at)].joined(), remaining

    def _lists(
        self, pieces: Pieces, data: np.ndarray | None, hot: bool = False
    ) -> pa.RecordBatch:
        order, blocks, offsets = _group_by_block(pieces.anchor % self.blocks)
        pieces = pieces[order]
        payload = pa.nulls(len(blocks), pa.binary())
        if data is not None:
            pieces, data = pieces.compacted(data, self.length)
            payload = to_binary_array(data, np.append(pieces.at, len(data))[offsets])
        arrays = (
            pieces.doc_id,
            pieces.start.astype(np.int32),
            pieces.count.astype(np.int32),
        )
        columns = [
            blocks,
            *(to_list_array(values, offsets) for values in arrays),
            payload,
        ]
        names = ["block", "doc_id", "start", "count", "data", "hot"]
        return pa.record_batch([*columns, np.full(len(blocks), hot)], names)

    def _pieces(self, table: pa.Table) -> Pieces:
        doc_id, start, count = _flatten_columns(table, "doc_id", "start", "count")
        offsets = sizes_to_offsets(count + self.length - 1)[:-1]
        return Pieces(doc_id, start, count, offsets, np.zeros(len(offsets), np.int8))


def _mark_duplicate_windows(
    data: np.ndarray, windows: Pieces, length: int
) -> np.ndarray:
    """Return a mask of the windows that also occur in a document with a smaller id."""
    index_by_offset = np.zeros(len(data), np.int32)
    index_by_offset[windows.at] = np.arange(len(windows))
    is_duplicate = np.zeros(len(windows), bool)
    for suffixes, is_run_start in iter_sorted_buckets(data, windows.at, length):
        indices = index_by_offset[suffixes]
        doc_id = windows.doc_id[indices]
        min_doc_id = np.minimum.reduceat(doc_id, np.flatnonzero(is_run_start))
        is_duplicate[indices] = doc_id > min_doc_id[np.cumsum(is_run_start) - 1]
    return is_duplicate


def _merge_overlapping_windows(
    data: np.ndarray, windows: Pieces, length: int
) -> Pieces:
    """Merge equal windows that overlap, as happens in periodic text.

    Equal windows must belong to the same document. Each result spans from the first merged window
    to the last, and its `at` offset points to the bytes of the first.
    """
    rank_by_offset = np.zeros(len(data), np.int32)
    num_ranked = 0
    for suffixes, is_run_start in iter_sorted_buckets(data, windows.at, length):
        rank_by_offset[suffixes] = num_ranked + np.cumsum(is_run_start)
        num_ranked += len(suffixes)
    windows = windows[np.lexsort((windows.start, rank_by_offset[windows.at]))]
    is_span_start = mark_run_starts(rank_by_offset[windows.at]) | (
        np.diff(windows.start, prepend=0) > length
    )
    first_windows = windows[is_span_start]
    return replace(
        first_windows,
        count=windows.start[np.roll(is_span_start, -1)] - first_windows.start + 1,
    )


def _route_by_position(pieces: Pieces) -> Pieces:
    """Rekey pieces so that they are partitioned by document and position instead of content."""
    position_key = pieces.doc_id * 0x2545F4914F6CDD1D + pieces.start // _HOT_RUN_BYTES
    return replace(pieces, anchor=position_key * 0x2545F4914F6CDD1D >> 32)


def _aggregate_anchors(
    anchor: np.ndarray, doc_id: np.ndarray, copies: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shared-record mask, and each shared anchor's representative index and total copies.

    An anchor that is very frequent within one document also counts as shared, so that it too
    reduces to a single representative.
    """
    group_ids, is_shared = _group_anchors(anchor, doc_id)
    totals = np.bincount(group_ids, copies).astype(np.int64)
    is_shared |= (
        (totals > np.bincount(group_ids)) | (totals > _MAX_SINGLE_DOC_COPIES)
    )[group_ids]
    representatives = np.full(len(totals), -1)
    representatives[group_ids[is_shared]] = np.flatnonzero(is_shared)
    return (
        is_shared,
        representatives[representatives >= 0],
        totals[representatives >= 0],
    )


def _build_shared_pieces_batch(**columns: np.ndarray) -> pa.RecordBatch:
    """Build a batch matching `_SHARED_PIECES_SCHEMA`, filling omitted columns with nulls."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "piece": pa.int32(), "hot_class": pa.int64()}
    )
    nulls = pa.nulls(max(map(len, columns.values())))
    return pa.record_batch(
        {name: columns.get(name, nulls) for name in schema.names}
    ).cast(schema)


def _split_batch(
    batch: pa.RecordBatch, length: int
) -> tuple[Pieces, np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(batch["data"])
    return *split_into_pieces(batch["doc_id"].to_numpy(), data, offsets, length), data


def _is_wanted(
    batch: pa.RecordBatch, pieces: Pieces, piece_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the pieces whose id is in their row's `wanted` list."""
    sizes = pc.binary_length(batch["data"]).to_numpy()
    row_indices = np.searchsorted(sizes_to_offsets(sizes), pieces.at, "right") - 1
    counts = pc.list_value_length(batch["wanted"]).to_numpy()
    wanted_keys = (
        np.repeat(np.arange(len(batch)), counts) << 32
        | batch["wanted"].flatten().to_numpy()
    )
    return np.isin(row_indices << 32 | piece_ids, wanted_keys)


def _group_anchors(
    anchor: np.ndarray, doc_id: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each record's anchor group id and whether its anchor occurs in multiple documents."""
    order = np.argsort(anchor)
    is_run_start = mark_run_starts(anchor[order])
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_run_start) - 1
    is_shared = np.zeros(len(order), bool)
    is_shared[group_ids[order[mark_run_starts(doc_id[order]) & ~is_run_start]]] = True
    return group_ids, is_shared[group_ids]


def _group_by_block(block_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort records by block, the distinct block ids and their offsets."""
    order = np.argsort(block_ids, kind="stable")
    starts = np.flatnonzero(mark_run_starts(block_ids[order]))
    return (
        order,
        block_ids[order[starts]].astype(np.int32),
        np.append(starts, len(order)),
    )


def _flatten_columns(
    table: pa.Table | pa.RecordBatch, *columns: str
) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in columns]
