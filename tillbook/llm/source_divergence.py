"""Compare the term distributions of each language's sources using chi-squared divergence.

Comparing every pair of sources over every term is a source x source x term computation. Each axis
is split into blocks, and a task processes one (group block, group block, term block) cell at a
time. It receives the two slices of counts that the cell spans, fills in the zeros, and emits one
partial sum per pair. The partial sums are then aggregated along the term axis. No task has to hold
a whole language, source or vocabulary, and no row is ever created per pair and term.

Probabilities are fixed-point integers scaled by 1e9, so sums are exact and order-independent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tillbook.llm.words import split_words
from tillbook.llm.workers import mark_run_starts, slice_text_batches
from tillbook.operators.ranking import top_n_per_group
from tillbook.operators.skew import dimension_join
from tillbook.shipping import ship_library
from tillbook.sources.scratch import materialize

PROBABILITY_SCALE = 1_000_000_000

_GROUP_KEYS = ["lang", "source"]
_CELL_KEYS = ["lang", "low_block", "high_block", "term_block"]
_NON_LETTER_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())
_COUNTS_SCHEMA = "lang string, source string, term binary, count long, documents long"
_PARTIAL_SUMS_SCHEMA = "lang string, source string, item string, value long"


def audit_sources(
    docs: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    groups_per_block: int = 16,
    terms_per_block: int = 8_000,
) -> DataFrame:
    """For each (`lang`, `source`) group, rank the other sources and its own terms by divergence.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's
    vocabulary is the V terms that appear in at least `min_documents` of its rows. A group with N
    occurrences of them gives a term the probability p = 1 + floor(SCALE * (count + 1) / (N + V)),
    whose divergence from another probability q is floor((p - q)^2 / q). Each output row has a
    `part`, an `item`, its `value` and its `rank`:

    - `pair`: every other source in the language, with the divergence summed over the vocabulary.
    - `term`: the `top_terms` most overrepresented terms in the group, relative to its language.

    Ties are broken by the item's UTF-8 bytes. A null text, language or source is treated as an
    empty string. A group with no terms is still compared, and a language with an empty vocabulary
    yields only zeros. Duplicate rows are each counted, other columns are ignored, and empty input
    gives empty output. Texts are loaded in full, at about 15 bytes of memory per input byte. Block
    sizes do not affect the result.
    """
    ship_library(docs.sparkSession)
    docs = docs.select(
        *(coalesce(name, lit("")).alias(name) for name in (*_GROUP_KEYS, "text"))
    )
    counts = materialize(_filtered_term_counts(docs, min_documents), free_shuffles=True)
    group_stats = materialize(
        _compute_group_stats(docs, counts, groups_per_block, terms_per_block)
    )
    term_probs = dimension_join(counts, group_stats, _GROUP_KEYS).withColumns(
        {
            "p": _scaled_probability(col("count"), "total"),
            "q": _scaled_probability(col("lang_count"), "lang_total"),
        }
    )

    order = [desc("value"), asc("item")]
    rank = row_number().over(Window.partitionBy(_GROUP_KEYS).orderBy(order))
    pairs = _compute_pairwise_divergences(term_probs, group_stats).withColumn(
        "rank", rank
    )
    overrepresented = term_probs.filter(col("p") > col("q")).select(
        *_GROUP_KEYS,
        col("term").alias("item"),
        expr("(p - q) * (p - q) DIV q").alias("value"),
    )
    terms = top_n_per_group(overrepresented, _GROUP_KEYS, order, top_terms, "rank")
    result = pairs.withColumn("part", lit("pair")).union(
        terms.withColumn("part", lit("term"))
    )
    return result.select(*_GROUP_KEYS, "part", "item", "value", "rank")


def _filtered_term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """Count vocabulary terms per group.

    `leads` flags one row per language and term, so each term counts once in the vocabulary size.
    """
    term_window = Window.partitionBy("lang", "term")
    return (
        docs.mapInArrow(_count_terms, _COUNTS_SCHEMA)
        .groupBy(*_GROUP_KEYS, col("term").cast("string").alias("term"))
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .withColumns(
            {
                "lang_count": F.sum("count").over(term_window),
                "documents": F.sum("documents").over(term_window),
                "leads": col("source") == F.min("source").over(term_window),
            }
        )
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "text"):
        words, row_ids = split_words(batch["text"], _NON_LETTER_BYTES)
        terms, term_ids = _dictionary_encode(words)
        (_, lang_ids), (_, source_ids) = _dictionary_encode(
            batch["lang"]
        ), _dictionary_encode(batch["source"])
        group_ids = lang_ids * len(batch) + source_ids
        # Order rows by group so that one sort yields both term and document frequencies.
        group_order = np.argsort(group_ids)
        occurrences = np.sort(term_ids << 32 | np.argsort(group_order)[row_ids])
        term_ids, row_ids = occurrences >> 32, group_order[occurrences & 0xFFFFFFFF]
        run_starts = np.flatnonzero(
            mark_run_starts(term_ids) | mark_run_starts(group_ids[row_ids])
        )
        yield pa.record_batch(
            {name: batch[name].take(row_ids[run_starts]) for name in _GROUP_KEYS}
            | {
                "term": terms.take(term_ids[run_starts]),
                "count": np.diff(run_starts, append=len(term_ids)),
                "documents": np.add.reduceat(
                    mark_run_starts(occurrences), run_starts, dtype=np.int64
                ),
            }
        )


def _compute_group_stats(
    docs: DataFrame, counts: DataFrame, groups_per_block: int, terms_per_block: int
) -> DataFrame:
    """Compute each group's totals and block, and its language's group and term block counts."""
    lang_window = Window.partitionBy("lang")
    return (
        docs.select(*_GROUP_KEYS, lit(0).alias("count"), lit(False).alias("leads"))
        .union(counts.select(*_GROUP_KEYS, "count", "leads"))
        .groupBy(_GROUP_KEYS)
        .agg(F.sum("count").alias("total"), count_if("leads").alias("terms"))
        .withColumns(
            {
                "lang_total": F.sum("total").over(lang_window),
                "terms": F.sum("terms").over(lang_window),
                "group_blocks": ceil(F.count("*").over(lang_window) / groups_per_block),
            }
        )
        .withColumns(
            {
                "term_blocks": greatest(ceil(col("terms") / terms_per_block), lit(1)),
                "block": pmod(xxhash64("source"), "group_blocks"),
            }
        )
    )


def _scaled_probability(count: Column, total_col: str) -> Column:
    """Return the add-one smoothed probability as a fixed-point integer.

    Uses decimal arithmetic because a count of ten billion times the scale overflows 64 bits.
    """
    scaled = (count + 1).cast("decimal(20,0)") * PROBABILITY_SCALE
    return 1 + call_function(
        "div", scaled, greatest(col(total_col) + col("terms"), lit(1))
    )


def _compute_pairwise_divergences(
    term_probs: DataFrame, group_stats: DataFrame
) -> DataFrame:
    """Compute the divergence for every ordered pair of sources within a language.

    A slice holds one group's entries for one term block and is replicated to each of the group's
    cells. A cell computes both directions of a pair, so only the upper triangle of cells is needed.
    """
    term_block = pmod(xxhash64("term"), "term_blocks").alias("term_block")
    num_partitions = int(
        group_stats.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    all_slice_keys = group_stats.repartition(num_partitions).withColumn(
        "term_block", _explode_range("term_blocks")
    )
    slices = (
        term_probs.select(*_GROUP_KEYS, term_block, struct("term", "p").alias("entry"))
        .union(all_slice_keys.select(*_GROUP_KEYS, "term_block", lit(None)))
        .repartition(*_GROUP_KEYS, "term_block")
        .groupBy(*_GROUP_KEYS, "term_block")
        .agg(collect_list("entry").alias("entries"))
    )
    return (
        dimension_join(slices, group_stats, _GROUP_KEYS, keyed_like=all_slice_keys)
        .withColumn("other", _explode_range("group_blocks"))
        .select(
            *slices.columns,
            "block",
            "terms",
            _scaled_probability(lit(0), "total").alias("p_if_lacking"),
            least("block", "other").alias("low_block"),
            greatest("block", "other").alias("high_block"),
        )
        .groupBy(_CELL_KEYS)
        .applyInArrow(lambda cell: _compute_partial_sums(cell), _PARTIAL_SUMS_SCHEMA)
        .groupBy(*_GROUP_KEYS, "item")
        .agg(F.sum("value").alias("value"))
    )


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _compute_partial_sums(cell: pa.Table) -> pa.Table:
    """Compute the partial divergence sum for each pair of groups assigned to a cell.

    Terms missing from every group in the cell are not sent to it. To account for them, the first
    cell on the term axis counts the whole vocabulary as missing from both groups, and each cell
    applies a correction for the terms it receives.
    """
    [first_row] = cell.slice(0, 1).drop_columns("entries").to_pylist()
    entries = cell["entries"].combine_chunks()
    block_ids = cell["block"].to_numpy()
    terms, term_ids = _dictionary_encode(entries.flatten().field("term"))

    # One row per group and one column per term. The last column represents the missing terms.
    p = np.repeat(cell["p_if_lacking"].to_numpy()[:, None], len(terms) + 1, axis=1)
    p[entries.value_parent_indices().to_numpy(), term_ids] = (
        entries.flatten().field("p").to_numpy()
    )
    missing_weight = (first_row["terms"] if first_row["term_block"] == 0 else 0) - len(
        terms
    )

    pair_mask = (
        block_ids[:, None] + block_ids
        == first_row["low_block"] + first_row["high_block"]
    )
    np.fill_diagonal(pair_mask, False)
    sums = np.zeros(pair_mask.shape, np.int64)
    for left, right_mask in enumerate(pair_mask):
        divergences = (p[left] - p[right_mask]) ** 2 // p[right_mask]
        sums[left, right_mask] = (
            divergences[:, :-1].sum(axis=1) + missing_weight * divergences[:, -1]
        )

    left, right = np.nonzero(pair_mask)
    columns = [
        *cell.select(_GROUP_KEYS).take(left).columns,
        cell["source"].take(right),
        sums[pair_mask],
    ]
    return pa.table(columns, [*_GROUP_KEYS, "item", "value"])


def _dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values and each input value's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
