"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first, so that a good document is never dropped as a duplicate of a bad one.
Benchmark decontamination runs before secret redaction, so that it matches against the original
text. Each stage's output is checkpointed to shared storage and read back by the next stage, so
losing an executor only requires recomputing part of one stage.

Every stage accepts empty tables and loads whole texts, so a task needs memory of about 30 times the
size of the largest text. Duplicate rows are treated identically until deduplication keeps one of
them, and columns that a stage does not read may contain nulls.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from tillbook.job_log import logged
from tillbook.llm import queries
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.packing import assemble_sequences, pack_pieces
from tillbook.llm.quality_classifier import drop_low_quality
from tillbook.llm.secret_scan import (
    generate_training_tokens,
    redact_secrets,
    train_and_calibrate,
)
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.sources.scratch import IterationCheckpointer, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents. Null text counts as empty; without labels, all rows are kept."""
    return drop_low_quality(docs, queries.train_quality_model(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    benchmark = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, queries.BENCHMARK_WINDOW)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and adjust `n_chars` if present, preserving rows and nulls."""
    model = train_and_calibrate(generate_training_tokens(docs))
    if "n_chars" not in docs.columns:
        return redact_secrets(docs, model)
    text_length = coalesce(length("text"), lit(0))
    redacted = redact_secrets(
        docs.withColumn("n_chars", col("n_chars") - text_length), model
    )
    return redacted.withColumn("n_chars", col("n_chars") + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows into pieces and assign sequence positions. Null text yields only the EOS id."""
    return pack_pieces(queries.tokenize_into_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in `sf_dir`. All but the last stage preserve extra columns."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for name, stage in STAGES:
        with logged(name), scratch_scope():
            docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "input", help="folder of documents, labels and benchmark Parquet tables"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args(argv)
    pieces = run_pipeline(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.input
    )
    sequences = assemble_sequences(
        pieces, queries.SEQUENCE_TOKENS, queries.PACKING_EOS_ID
    )
    sequences.write.parquet(args.output)


if __name__ == "__main__":
    main()
