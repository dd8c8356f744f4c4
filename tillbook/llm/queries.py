"""Queries that run the corpus operators with production settings on a directory of tables.

The directory holds `documents` (doc_id, text, lang, source), `labels` (doc_id, quality),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding, label). Large outputs are reported
as digests.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tillbook.llm.decontamination import find_contamination
from tillbook.llm.language_id import identify_languages, train_language_model
from tillbook.llm.lm_scoring import score_texts, train_corpus_model
from tillbook.llm.packing import split_into_pieces, pack_pieces
from tillbook.llm.quality_classifier import (
    THRESHOLD,
    QuadraticDiscriminant,
    score_quality,
    train_quality_classifier,
)
from tillbook.llm.quality_rules import apply_quality_rules, train_quality_rules
from tillbook.llm.sampling import assign_fold
from tillbook.llm.secret_scan import (
    KINDS,
    RANDOM_KIND,
    RULES,
    find_secrets,
    generate_training_tokens,
    train_and_calibrate,
)
from tillbook.llm.sharding import assign_shards, shard_for_key
from tillbook.llm.simhash import find_near_duplicate_groups
from tillbook.llm.source_divergence import audit_sources
from tillbook.llm.substring_dedup import remove_repeated_passages
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.tokens import Vocabulary, encode
from tillbook.llm.vector_codes import compress_vectors
from tillbook.llm.workers import sizes_to_offsets
from tillbook.operators.skew import dimension_join
from tillbook.sources.scratch import materialize, create_temp_folder

NUM_SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
PASSAGE_BYTES = 50
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
BENCHMARK_WINDOW = 10
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_EOS_ID = 0
FILE_EOS_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of pattern matches, and all spans.

    A span covers the full match, so for an assignment it includes the variable name.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    secrets = col("secrets")

    def to_sortable_span(hit: Column) -> Column:
        rank = array_position(lit(list(KINDS)), hit.kind)
        text = concat_ws(":", hit.kind, hit.match_start, hit.end)
        return struct(
            hit.match_start.alias("start"), rank.alias("rank"), text.alias("text")
        )

    def format_spans(hits: Column) -> Column:
        return array_join(sort_array(transform(hits, to_sortable_span))["text"], ",")

    def count_secrets(kind: str) -> Column:
        hits = F.filter(secrets, lambda hit: hit.kind == kind)
        return size(hits).cast("long").alias(f"n_{kind}")

    return find_secrets(
        docs, train_and_calibrate(generate_training_tokens(docs))
    ).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in RULES),
        sha2(
            format_spans(F.filter(secrets, lambda hit: hit.kind != RANDOM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot by id, and report its shard if one more were added."""
    text = coalesce("text", lit(""))
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(records, "doc_id", [1.0] * NUM_SHARDS)
    return sharded.withColumn(
        "grown_shard", shard_for_key("doc_id", [1.0] * (NUM_SHARDS + 1))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the rest."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_passages(docs, PASSAGE_BYTES).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of every document piece."""
    pieces = tokenize_into_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def tokenize_into_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, each with `ids` and their checksum."""
    encoded = encode(docs, _load_vocabulary(), PACKING_EOS_ID, packed=True)
    return split_into_pieces(encoded, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the holdout labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(spark, docs, data_dir)).select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QuadraticDiscriminant:
    """Train the quality classifier, holding out a third of the labels."""
    labels = _read_quality_labels(spark, data_dir).filter(~_is_quality_holdout())
    return train_quality_classifier(docs, labels)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = assign_fold("doc_id", 4) == 2
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    docs = read_corpus_table(spark, data_dir, "documents")
    forest = train_quality_rules(docs, _read_quality_labels(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = apply_quality_rules(docs, forest)
    return results.select("doc_id", *count_cols, "base_failed", "kept", "score")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's position and checksum."""
    output_dir = f"{create_temp_folder(spark, 'tokens')}/corpus"
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, _load_vocabulary(), FILE_EOS_ID)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_token_files(spark, output_dir).mapInArrow(_with_checksums, schema)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, with a digest of matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from others in its language and its overrepresented terms."""
    return audit_sources(read_corpus_table(spark, data_dir, "documents"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood, holding out a fifth of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = assign_fold("doc_id", 5) == 1
    model = train_corpus_model(docs.filter(~is_holdout))
    return score_texts(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's code and error, its label's total error, and a codebook digest."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    codes, codebooks = compress_vectors(vectors, keep=["label"])
    # Wrap the join key in a struct to make the join null-safe.
    codes = codes.withColumn("label", struct("label"))
    label_errors = materialize(
        codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    serialized = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return dimension_join(codes, label_errors, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(serialized.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def _load_vocabulary() -> Vocabulary:
    return Vocabulary.load(TOKENIZER_FILE, by_word=True)


def _read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.select("doc_id", col("quality").alias("label"))


def _is_quality_holdout() -> Column:
    return assign_fold("doc_id", 3) == 1


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"].flatten().to_numpy().astype("<i4", copy=False)
        offsets = sizes_to_offsets(batch["ids"].value_lengths().to_numpy())
        checksums = np.array(
            [zlib.crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:])], np.int64
        )
        yield batch.drop_columns("ids").append_column("ids_crc32", pa.array(checksums))
