"""Bounded training samples that do not depend on how the rows are partitioned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

_HASH_RANGE = 1 << 53


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic uniform value in the open interval (0, 1)."""
    return pmod(xxhash64(*keys), lit(_HASH_RANGE)).bitwiseOR(1) / _HASH_RANGE


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by the hash of `key`.

    Rows are filtered before the limit, so the tasks send only about `max_rows` rows in total.
    """
    sample_hash = uniform(lit("sample"), key)
    return (
        df.filter(sample_hash * df.count() < max_rows)
        .orderBy(sample_hash, key)
        .limit(max_rows)
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `max_rows` documents labelled 0 or 1.

    `labels` must have `doc_id` and `label`. Only its sample is broadcast, and no text is shuffled.
    """
    valid_labels = labels.select("doc_id", "label").filter(col("label").isin(0, 1))
    sampled_labels = bounded_sample(valid_labels.dropna(), "doc_id", max_rows)
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")


def assign_fold(key: Column | str, num_folds: int) -> Column:
    """Return each row's fold: the CRC-32 of its key cast to a string, modulo `num_folds`."""
    key = col(key) if isinstance(key, str) else key
    return crc32(key.cast("string")) % num_folds
