"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh".split(),
    "de": "sch ung keit ie ch ver pf tz ä ü ein ge".split(),
    "fi": "kk aa ii lla ssa nen vä yy ku jo pu ö".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "İ ΟΔΟΣ Straße ﻿😀 a b c d e\x1cf\x00g",
    "é ́a <|endoftext|> it's 12,5\r\n",
    "same same same same same same same",
]

# Column names that the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row secrets score shard slot cell order offset count data words spans items hash window start "
    "piece length ids handle group file fingerprint node component_id kept n_words lang_pred label "
    "sequence_id text_hash hit_id n_tokens stats priority term value item part rank block word "
    "rare symbols round code error totals distances"
).split()


def prose(seed: int, words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[n : n + 9]).capitalize() + "." for n in range(0, words, 9)
    ]
    return " ".join(sentences)


def junk(seed: int, words: int) -> str:
    """Generate low-quality text with extra symbols, all caps, repeated words or separators."""
    tokens = prose(seed, words).split()
    noisy_variants = [
        [word + "$$$" for word in tokens],
        [word.upper() + "!!" for word in tokens],
        [word for word in tokens[:6] for _ in range(words // 6)],
        [word + " |" for word in tokens],
    ]
    return " ".join(noisy_variants[seed % 4])


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and any extra string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64()} | dict.fromkeys(("text", *extra_cols), pa.string())
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
