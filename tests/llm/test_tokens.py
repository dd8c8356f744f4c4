"""Tests for tokenization, sequence packing and token files."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_rows
from tillbook.llm import packing
from tillbook.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    pack_pieces,
)
from tillbook.llm.token_files import TokenLayout, read_token_files, write_token_files
from tillbook.llm.tokens import Vocabulary, encode

TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(1, 60_000, "de"),
    *(prose(n, n * 3, "fi") for n in range(80)),
]
EOS_ID = 7


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("word_bpe_49k.json", by_word=True)


def expected_ids(vocabulary, texts=TEXTS) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [EOS_ID]
        for text in texts
    ]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_token_ids_match_reference_tokenizer(spark, name, by_word):
    vocabulary = Vocabulary.load(f"{name}.json", by_word=by_word)
    result = collect_by_id(
        encode(
            with_conflicting_columns(create_documents_df(spark, enumerate(TEXTS))),
            vocabulary,
            EOS_ID,
        )
    )
    assert [result[n].ids for n in range(len(TEXTS))] == expected_ids(vocabulary)


def test_per_word_encoding_matches_full_text_encoding(spark, vocabulary):
    edge_cases = [
        *"aaaeeeETH'''...,,!!   İΣ語😀\u0301\u2028\u3000\u1100\u1161",
        "'s",
        "'ll",
    ]
    edge_cases += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    alphabets = [edge_cases, [*edge_cases, *map(chr, range(0x2FF))]]
    rng = random.Random(1)
    texts = ["".join(rng.choices(alphabets[n % 2], k=9)) for n in range(20_000)]
    result = collect_by_id(
        encode(create_documents_df(spark, enumerate(texts)), vocabulary, EOS_ID)
    )
    assert [result[n].ids for n in range(len(texts))] == expected_ids(vocabulary, texts)


@pytest.mark.parametrize("capacity", [1, 10, 64, 100])
def test_assigns_each_item_to_best_fit_bin(capacity):
    rng = random.Random(capacity)
    lengths = [rng.randint(1, capacity) for _ in range(500)]
    bins, offsets = best_fit_decreasing(lengths, capacity)
    bin_loads: list[int] = []
    for item in sorted(range(len(lengths)), key=lambda n: -lengths[n]):
        best_fit_load = max(
            (load for load in bin_loads if load + lengths[item] <= capacity), default=0
        )
        bin_loads += [0] * (best_fit_load == 0)
        assert offsets[item] == best_fit_load == bin_loads[bins[item]]
        bin_loads[bins[item]] += lengths[item]


def test_sequences_contain_each_token_once_with_low_padding_overhead(spark, vocabulary):
    capacity = 256
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")]
    pieces_df = split_into_pieces(
        encode(create_documents_df(spark, rows), vocabulary, EOS_ID, packed=True),
        capacity,
    )
    packed_df = pack_pieces(pieces_df, capacity, group_size=300)
    sequences = assemble_sequences(packed_df, capacity, pad_id=9).collect()

    piece_counts = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        ends = list(accumulate(sequence.lengths))
        assert len(ids) == capacity and set(ids[ends[-1] :]) <= {9}
        piece_counts.update(
            zip(sequence.doc_ids, (tuple(ids[a:b]) for a, b in zip([0, *ends], ends)))
        )
    encoded_docs = expected_ids(vocabulary, [text for _, text in rows])
    assert piece_counts == Counter(
        (doc_id, tuple(ids[n : n + capacity]))
        for (doc_id, _), ids in zip(rows, encoded_docs)
        for n in range(0, len(ids), capacity)
    )
    assert len(sequences) <= 1.02 * sum(map(len, encoded_docs)) / capacity


def test_offsets_are_contiguous_and_independent_of_partitioning_and_extra_columns(
    spark,
):
    pieces_df = spark.range(300).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id % 7 * 4 AS length"
    )
    extra_columns_df = (
        with_conflicting_columns(pieces_df)
        .drop("piece", "length")
        .join(pieces_df, "doc_id")
        .repartition(5)
    )
    assignments = [
        sorted(packed_df.select("sequence_id", "offset", "length", "doc_id").collect())
        for packed_df in (
            pack_pieces(pieces_df, 32, 100),
            pack_pieces(extra_columns_df, 32, 100),
        )
    ]
    assert assignments[0] == assignments[1]
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length, _ in assignments[0]:
        assert offset == sequence_lengths[sequence_id] <= 32 - length
        sequence_lengths[sequence_id] += length
    assert pack_pieces(pieces_df.limit(0), 32).count() == 0
    with pytest.raises(Exception, match="length from 1 to 8"):
        pack_pieces(pieces_df, 8).collect()


def test_duplicate_doc_ids_do_not_skew_packing_groups(spark, as_if_large):
    pieces_df = spark.range(1_500).selectExpr(
        "IF(id % 3 = 0, 1, id) doc_id", "0 piece", "4 length"
    )
    packed_rows = pack_pieces(pieces_df, 32, group_size=100).collect()
    assert len({(row.sequence_id, row.offset) for row in packed_rows}) == 1_500
    assert max(Counter(row.sequence_id >> 32 for row in packed_rows).values()) < 200


def test_group_packing_is_independent_of_row_order():
    ids = [None, None, None, 5, 5, 5]
    columns = {"handle": range(6), "doc_id": ids, "piece": [0] * 6, "length": [3] * 6}
    group = pa.table(columns | {"group": [0] * 6})
    assert packing._pack_group(group, 8) == packing._pack_group(
        group.take([5, 4, 3, 2, 1, 0]), 8
    )


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_round_trip_in_doc_id_order(
    spark, vocabulary, tmp_path, encoding, stored_as
):
    rows = [(None, "no id"), (-4, "twice"), (-4, "twice"), *enumerate(TEXTS)]
    layout = TokenLayout(encoding, row_group_bytes=4_096, page_rows=4)
    write_token_files(
        with_conflicting_columns(create_documents_df(spark, rows)),
        str(tmp_path),
        vocabulary,
        EOS_ID,
        layout,
    )

    encoded_docs = expected_ids(vocabulary, [text for _, text in rows])
    starts = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, encoded_docs)
    ]
    assert (
        collect_rows(read_token_files(spark, str(tmp_path)).orderBy("start"))
        == expected
    )

    files = [
        pq.ParquetFile(file) for file in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    assert [n for file in files for n in file.read()["doc_id"].to_pylist()] == [
        n for n, _ in rows
    ]
    row_groups = [
        file.metadata.row_group(n) for file in files for n in range(file.num_row_groups)
    ]
    assert len(row_groups) > len(files)
    assert any(stored_as in group.column(3).encodings for group in row_groups)
    assert all(group.column(0).has_column_index for group in row_groups)
    assert all(group.column(3).has_offset_index for group in row_groups)


def test_read_prunes_token_column_pushes_down_filters_and_handles_empty_input(
    spark, vocabulary, tmp_path
):
    write_token_files(create_documents_df(spark, []), str(tmp_path), vocabulary, EOS_ID)
    lengths_df = (
        read_token_files(spark, str(tmp_path))
        .filter("doc_id = 3")
        .select("start", "n_tokens")
    )
    assert "ids" not in physical_plan(
        lengths_df
    ) and "EqualTo(doc_id,3)" in physical_plan(lengths_df)
    assert read_token_files(spark, str(tmp_path)).count() == 0
