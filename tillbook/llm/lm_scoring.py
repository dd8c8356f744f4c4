"""Score full texts with a gated recurrent language model trained on the entire corpus.

The vocabulary is unbounded, but the network needs a fixed-size alphabet. The most frequent words
get dedicated symbols, and all others are hashed into buckets by suffix. The network predicts the
symbol (`recurrent_network.py`), whose probability is split among its words by their corpus counts.

- Word counts stay in a DataFrame. A bounded number of frequent words is sent to the tasks, which
  also removes the hot keys from the join that looks up the remaining counts.
- Training is one epoch, split into rounds. In each round, every task trains a copy of the weights
  on its own shard, and Spark averages the results. Only the weights pass through the driver. Shard
  assignment and order depend only on the texts, so the model is independent of storage layout.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from tillbook.llm.recurrent_network import (
    EOS_SYMBOL,
    RecurrentNetwork,
    RecurrentSettings,
    Trainer,
)
from tillbook.llm.words import split_words
from tillbook.llm.workers import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    slice_text_batches,
)
from tillbook.operators.skew import lookup_join
from tillbook.shipping import ship_library
from tillbook.sources.scratch import materialize, scratch_scope, create_temp_folder

# Additive smoothing, so that out-of-vocabulary words have non-zero probability.
SMOOTHING = 0.5
MAX_FREQUENT_WORD_BYTES = 32

_SYMBOL_DTYPE = np.dtype("<u2")
_TOKENS_PER_BATCH = 1 << 22
_TEXTS_PER_BATCH = 1 << 16
_TOKENS_PER_SHARE = 1 << 20
# Once this limit is reached, shards grow in size instead. Each shard is read as a stream.
_MAX_TRAINING_SHARDS = 1 << 14
# Integer multiples of this sum exactly, in any order, as long as the weights stay below 512.
_FIXED_POINT_UNIT = 2.0**-44
_LEVELS_PER_DOUBLING = 8
_SCORED_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, rare array<binary>, "
    "log_shares double"
)


@dataclass(frozen=True)
class Lexicon:
    """The most frequent `words` in rank order, their `counts`, and the EOS token count (`ends`)."""

    words: pa.Array
    counts: np.ndarray
    ends: int
    symbols: int

    @property
    def first_ending(self) -> int:
        """The symbol of the first suffix bucket. Buckets take up at least half of the alphabet."""
        return min(len(self.words) + 1, self.symbols // 2)

    def shortlist(self) -> Lexicon:
        """Keep only the words with dedicated symbols. Lookups return the same symbols, faster."""
        dedicated = slice(self.first_ending - 1)
        return replace(self, words=self.words[dedicated], counts=self.counts[dedicated])

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and frequency rank. Words not in the lexicon have rank -1."""
        rank = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        data, offsets = flatten_bytes(words)
        penultimate_byte = data[np.maximum(offsets[1:] - 2, offsets[:-1])].astype(
            np.uint32
        )
        suffix_hash = (penultimate_byte << 8 | data[offsets[1:] - 1]) * np.uint32(
            0x9E3779B1
        ) >> 16
        suffix_symbol = self.first_ending + (
            suffix_hash * (self.symbols - self.first_ending) >> 16
        )
        has_dedicated_symbol = (rank >= 0) & (rank + 1 < self.first_ending)
        return (
            np.where(has_dedicated_symbol, rank + 1, suffix_symbol).astype(
                _SYMBOL_DTYPE
            ),
            rank,
        )


@dataclass(frozen=True)
class CorpusModel:
    """A trained language model. `counts` is the materialized table of every `word` and its `count`.

    `tokens` and `distinct` include the EOS token. A symbol's mass is the sum of its words' smoothed
    counts; each suffix bucket also includes one out-of-vocabulary word.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    lexicon: Lexicon
    masses: np.ndarray
    network: RecurrentNetwork


def train_corpus_model(
    docs: DataFrame,
    settings: RecurrentSettings = RecurrentSettings(),
    rounds: int = 4,
    max_frequent_words: int = 250_000,
) -> CorpusModel:
    """Count all tokens in the corpus and train the network for one epoch.

    Texts are split on ASCII whitespace, with A-Z lowercased and one EOS token appended. Null texts
    are treated as empty, duplicate rows are counted each time, and only `text` is read. With empty
    input, all symbols are equally likely. Counts and weights are independent of row order and
    partitioning. `max_frequent_words` limits the broadcast size and does not affect scores once it
    is at least half the alphabet size.
    """
    if not 2 <= settings.symbols <= 1 << 16:
        raise ValueError("the alphabet must have 2 to 65,536 symbols")
    ship_library(docs.sparkSession)
    texts = docs.select("text")
    grouped_counts = texts.mapInArrow(_count_words, "word binary, count long").groupBy(
        "word"
    )
    counts = materialize(
        grouped_counts.agg(F.sum("count").alias("count")), free_shuffles=True
    )
    num_words, vocab_size = counts.select(
        coalesce(F.sum("count"), lit(0)), F.count("*")
    ).first()
    lexicon = Lexicon(
        *_get_most_frequent_words(counts, max_frequent_words),
        texts.count(),
        settings.symbols,
    )

    masses = _sum_partition_vectors(
        counts, partial(_compute_symbol_masses, lexicon.shortlist()), settings.symbols
    )
    masses[EOS_SYMBOL] = lexicon.ends + SMOOTHING
    masses[lexicon.first_ending :] += SMOOTHING
    network = RecurrentNetwork.untrained(settings, masses)
    num_tokens = num_words + lexicon.ends
    vocab_size = vocab_size + bool(lexicon.ends)
    if num_tokens and rounds:
        network = _train(network, texts, lexicon.shortlist(), rounds, num_tokens)
    return CorpusModel(counts, num_tokens, vocab_size, lexicon, masses, network)


def score_texts(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known` and two log10 likelihoods.

    `n_known` counts the tokens seen in training. `score` is the log likelihood of the full text
    under the model, and `base_score` uses only the smoothed unigram counts. A null text is treated
    as empty, leaving just the EOS token. Every row is scored, including duplicates and rows with a
    null id. Other columns are ignored, and empty input gives empty output. A long text is processed
    in full in a single batch slot, using about 15 bytes of memory per input byte.
    """
    ship_library(docs.sparkSession)
    score_fn = partial(_score_batches, model.lexicon, model.masses, model.network)
    scored = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        score_fn, _SCORED_SCHEMA
    )
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    rare_words = scored.select("row", explode("rare").alias("word"))
    # The tasks scored rare words as out-of-vocabulary, so only those seen in training need correcting.
    corrections = (
        lookup_join(rare_words, model.counts, ["word"])
        .groupBy("row")
        .agg(
            F.count("*").alias("more_known"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("more_counts"),
        )
    )
    log_counts = col("log_counts") + coalesce("more_counts", lit(0.0))
    log_total = math.log10(model.tokens + SMOOTHING * (model.distinct + 1))
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("more_known", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_shares")).alias("score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "text"):
        words, _ = split_words(batch["text"])
        yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])


def _get_most_frequent_words(
    counts: DataFrame, limit: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the top `limit` short words and their counts, using a histogram to find the cutoff."""
    short_words = counts.filter(length("word") <= MAX_FREQUENT_WORD_BYTES)
    count_bin = floor(log2("count") * _LEVELS_PER_DOUBLING)
    histogram = dict(
        sorted(short_words.groupBy(count_bin).count().collect(), reverse=True)
    )
    min_bin = next(
        (
            n
            for n, total in zip(histogram, accumulate(histogram.values()))
            if total >= limit
        ),
        0,
    )
    top_words = (
        short_words.filter(count_bin >= min_bin)
        .orderBy(desc("count"), "word")
        .limit(limit)
        .toArrow()
    )
    return (
        top_words["word"].combine_chunks().cast(pa.binary()),
        top_words["count"].to_numpy(),
    )


def _compute_symbol_masses(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    masses = np.zeros(lexicon.symbols)
    for batch in batches:
        symbols, _ = lexicon.look_up(batch["word"])
        masses += np.bincount(
            symbols, batch["count"].to_numpy() + SMOOTHING, len(masses)
        )
    return masses


def _train(
    network: RecurrentNetwork,
    texts: DataFrame,
    lexicon: Lexicon,
    rounds: int,
    tokens: int,
) -> RecurrentNetwork:
    """Train by parameter averaging. Encoded texts are partitioned by round, so they are read once."""
    spark = texts.sparkSession
    num_shards = min(
        math.ceil(tokens / (rounds * _TOKENS_PER_SHARE)), _MAX_TRAINING_SHARDS
    )
    with scratch_scope():
        staging_dir = create_temp_folder(spark, "symbols")
        encoded = texts.mapInArrow(partial(_encode, lexicon), "symbols binary")
        sharded = _assign_training_shards(encoded, rounds, num_shards)
        sharded.write.mode("append").parquet(staging_dir, partitionBy="round")
        staged = spark.read.schema(sharded.schema).parquet(staging_dir)
        for round_idx in range(rounds):
            learning_rate = (
                network.settings.learning_rate * (rounds - round_idx) / rounds
            )
            training_data = _partition_for_training(
                staged.filter(col("round") == round_idx), num_shards
            )
            train_fn = partial(_train_shard, network, learning_rate, tokens)
            sums = _sum_partition_vectors(
                training_data, train_fn, len(network.weights) + 1
            )
            if sums[-1]:
                mean_weights = (sums[:-1] / sums[-1]).astype(network.weights.dtype)
                network = RecurrentNetwork(network.settings, mean_weights)
    return network


def _encode(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "text"):
        words, row_idx = split_words(batch["text"])
        yield pa.record_batch(
            {
                "symbols": _serialize_sequences(
                    lexicon.look_up(words)[0], row_idx, len(batch)
                )
            }
        )


def _assign_training_shards(encoded: DataFrame, rounds: int, shares: int) -> DataFrame:
    """Compute how many `copies` of each text go to each shard (`share`) of each `round`.

    Duplicates are assigned round-robin, starting at a shard chosen by the text's hash. This avoids
    skew from heavily duplicated texts and makes the assignment independent of input partitioning.
    """
    total_shards = rounds * shares
    count = col("count")
    offset = col("turn")
    global_shard_id = (
        pmod(xxhash64("symbols"), lit(total_shards)) + offset
    ) % total_shards
    return (
        encoded.groupBy("symbols")
        .count()
        .withColumn(
            "turn", explode(sequence(lit(0), least(count, lit(total_shards)) - 1))
        )
        .select(
            "symbols",
            ceil((count - offset) / total_shards).alias("copies"),
            (global_shard_id / rounds).cast("int").alias("share"),
            (global_shard_id % rounds).cast("int").alias("round"),
        )
    )


def _partition_for_training(sharded: DataFrame, shares: int) -> DataFrame:
    """Repartition by shard and sort deterministically, interleaving duplicates with other texts."""
    return (
        sharded.repartitionById(shares, "share")
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .sortWithinPartitions(xxhash64("symbols", "copy"), "symbols")
        .select("symbols")
    )


def _train_shard(
    network: RecurrentNetwork,
    learning_rate: float,
    all_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Train on one shard and return its weights scaled by its fraction of all tokens.

    The fraction is appended as the last element. Values are in integer units of `_FIXED_POINT_UNIT`.
    """
    trainer = Trainer(network, learning_rate)
    shard_tokens = 0
    for _, symbols, _ in _coalesce_batches(batches):
        trainer.learn(symbols)
        shard_tokens += len(symbols)
    weights = np.append(trainer.network.weights.astype(np.float64), 1)
    return np.rint(weights * (shard_tokens / all_tokens / _FIXED_POINT_UNIT))


def _score_batches(
    lexicon: Lexicon,
    masses: np.ndarray,
    network: RecurrentNetwork,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score each text. `log_shares` is the sum of log10(probability / mass) over its symbols."""
    tokenized = (
        _look_up_tokens(lexicon, batch) for batch in slice_text_batches(batches, "text")
    )
    for batch, symbols, offsets in _coalesce_batches(tokenized):
        log_masses = np.add.reduceat(np.log(masses)[symbols], offsets[:-1])
        log_ratios = (
            network.log_likelihoods(symbols, offsets) - log_masses
        ) / math.log(10)
        yield batch.drop_columns("symbols").append_column(
            "log_shares", pa.array(log_ratios)
        )


def _look_up_tokens(lexicon: Lexicon, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each text's symbols, frequent-word statistics and `rare` words left to look up."""
    words, row_idx = split_words(batch["text"])
    symbols, rank = lexicon.look_up(words)
    sizes, rare_sizes = (
        np.bincount(indices, minlength=len(batch))
        for indices in (row_idx, row_idx[rank < 0])
    )
    log_counts = np.log10(np.append(lexicon.counts, 0) + SMOOTHING)[rank]
    log_eos_count = math.log10(lexicon.ends + SMOOTHING)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": sizes + 1,
            "n_known": sizes - rare_sizes + bool(lexicon.ends),
            "log_counts": np.bincount(row_idx, log_counts, len(batch)) + log_eos_count,
            "rare": to_list_array(words.filter(rank < 0), sizes_to_offsets(rare_sizes)),
            "symbols": _serialize_sequences(symbols, row_idx, len(batch)),
        }
    )


def _serialize_sequences(
    symbols: np.ndarray, row_idx: np.ndarray, num_rows: int
) -> pa.Array:
    """Serialize each row's symbols, followed by EOS, to bytes."""
    with_eos = np.full(len(symbols) + num_rows, EOS_SYMBOL, _SYMBOL_DTYPE)
    with_eos[np.arange(len(symbols)) + row_idx] = symbols
    offsets = sizes_to_offsets(np.bincount(row_idx, minlength=num_rows) + 1)
    return to_binary_array(with_eos.view(np.uint8), offsets * _SYMBOL_DTYPE.itemsize)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Concatenate batches to fill the network's batch slots, yielding (batch, symbols, offsets)."""

    def flush() -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        batch = pa.concat_batches(buffer)
        buffer.clear()
        data, offsets = flatten_bytes(batch["symbols"])
        return batch, data.view(_SYMBOL_DTYPE), offsets // _SYMBOL_DTYPE.itemsize

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        num_tokens = (
            sum(part["symbols"].nbytes for part in buffer) // _SYMBOL_DTYPE.itemsize
        )
        if num_tokens >= _TOKENS_PER_BATCH or sum(map(len, buffer)) >= _TEXTS_PER_BATCH:
            yield flush()
    if buffer:
        yield flush()


def _sum_partition_vectors(
    df: DataFrame,
    reduce_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Reduce each partition to a vector, then sum the vectors element-wise in Spark."""

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = reduce_partition(batches)
        nonzero_idx = np.flatnonzero(vector)
        yield pa.record_batch({"index": nonzero_idx, "value": vector[nonzero_idx]})

    sums = (
        df.mapInArrow(emit_nonzero_entries, "index long, value double")
        .groupBy("index")
        .sum("value")
    )
    indices, values = (column.to_numpy() for column in sums.toArrow().columns)
    total = np.zeros(size)
    total[indices] = values
    return total
