"""Assign records to shards by weighted rendezvous hashing, using only built-in DataFrame functions.

Each record goes to the shard with the highest score `weight / -ln(u)`, where `u` is a hash of the
record's key and the shard index. A shard's expected share is therefore proportional to its weight,
adding a shard moves records only to that shard, and removing one moves only its own records. See
Thaler and Ravishankar, "Using Name-Based Mappings to Increase Hit Rates", 1998.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    broadcast,
    col,
    floor,
    lit,
    log,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.arrays import evaluate_once
from tillbook.llm.sampling import uniform
from tillbook.operators.skew import find_hot_keys
from tillbook.sources.scratch import materialize

# Maximum number of cells (hash ranges) across all shards. Bounds the broadcast offsets table.
_MAX_CELLS = 1 << 16


def shard_for_key(key: Column | str, weights: Sequence[float]) -> Column:
    """Return the shard index for a key. Null is a valid key, and weight 0 disables a shard."""
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("weights must not be negative, and one must be positive")
    key = (col(key) if isinstance(key, str) else key).cast("string")

    def score_shards(key_str: Column) -> Column:
        shard_weights = lit([float(weight) for weight in weights])
        return transform(
            shard_weights, lambda weight, shard: weight / -log(uniform(key_str, shard))
        )

    best_position = evaluate_once(
        evaluate_once(key, score_shards),
        lambda scores: array_position(scores, array_max(scores)),
    )
    return (best_position - 1).cast("int")


def assign_shards(df: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous zero-based index within that shard.

    Slots are ordered by key hash, so a shard is read in a deterministic pseudorandom order. Rows
    with equal keys, including null, share a shard and get consecutive slots; a hot key gets one
    run of slots per input partition. Empty input gives empty output.

    No single task indexes an entire shard or hot key: shards are split into hash ranges, which are
    counted in a pass over just the key column and then indexed independently. Existing `shard` and
    `slot` columns are overwritten.
    """
    cell_bits = max(1, (_MAX_CELLS // len(weights)).bit_length() - 1)
    [hot_keys] = find_hot_keys([key], df)
    salt = [when(hot_keys.pieces() > 1, spark_partition_id())] if hot_keys else []
    key_hash = xxhash64(col(key).cast("string"), *salt)
    bucketed = df.select(
        struct("*").alias("row"),
        shard_for_key(key, weights).alias("shard"),
        shiftright(key_hash, 64 - cell_bits).cast("int").alias("cell"),
        key_hash.alias("order"),
    )
    if hot_keys:
        # Counting and indexing must see the same salt, even if the input partitioning changes.
        bucketed = materialize(bucketed)
    shard_window = Window.partitionBy("shard").orderBy("cell")
    offsets = (
        bucketed.groupBy("shard", "cell")
        .count()
        .select(
            "shard",
            "cell",
            (F.sum("count").over(shard_window) - col("count")).alias("offset"),
        )
    )
    cell_window = Window.partitionBy("shard", "cell").orderBy("order", col("row")[key])
    slot = col("offset") + row_number().over(cell_window) - 1
    indexed = bucketed.join(broadcast(offsets), ["shard", "cell"]).withColumn(
        "slot", slot
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return indexed.select(row.alias("row")).select("row.*")


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    Each file holds runs of consecutive slots.
    """
    (
        sharded.repartition("shard", floor(col("slot") / rows_per_file))
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .option("maxRecordsPerFile", rows_per_file)
        .parquet(output_dir)
    )
