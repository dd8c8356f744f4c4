"""Keep task sizes bounded in memory-intensive stages, regardless of input size.

Spark sizes tasks by compressed bytes and caps their count at the session's number of shuffle
partitions. Order headers and line items take over ten times as much space in a hash table or sort
as on disk. Without tuning, memory per task therefore grows with the tables until it spills.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.scratch import session_setting
from tillbook.sources.storage import Storage

# Target file or shuffle bytes per task in a memory-intensive stage.
TASK_BYTES_CONF = "spark.tillbook.task.bytes"

_DEFAULT_TASK_BYTES = 8 << 20
# Approximate ratio of shuffle size to on-disk size.
_SHUFFLE_EXPANSION = 2
# A task that writes to more partitions than this falls back to sorting its remaining rows.
_MAX_CONCURRENT_WRITERS = 16
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers so a task can write several partitions without sorting."""
    return session_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_CONCURRENT_WRITERS)
    )


def get_input_bytes(*tables: DataFrame) -> int:
    """Return the total size in bytes of the tables' input files."""
    files = {file for table in tables for file in table.inputFiles()}
    return sum(map(Storage(tables[0].sparkSession).size, files))


@contextmanager
def small_tasks(*tables: DataFrame) -> Iterator[None]:
    """Scale the number of tasks inside the block to the size of the tables' input files.

    Session settings are restored on exit, so materialize results inside the block.
    """
    with small_tasks_for(tables[0].sparkSession, get_input_bytes(*tables)):
        yield


@contextmanager
def small_tasks_for(spark: SparkSession, size: int) -> Iterator[None]:
    """Like `small_tasks`, for `size` bytes on disk. Existing finer-grained settings are kept."""
    task_bytes = int(spark.conf.get(TASK_BYTES_CONF, str(_DEFAULT_TASK_BYTES)))
    parse_bytes = (
        spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    overrides = {
        key: min(task_bytes, parse_bytes(spark.conf.get(key)))
        for key in _PARTITION_SIZE_CONFS
    }
    num_partitions = math.ceil(_SHUFFLE_EXPANSION * size / task_bytes)
    overrides[_SHUFFLE_PARTITIONS_CONF] = max(
        num_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))
    )
    with ExitStack() as stack:
        for key, value in overrides.items():
            stack.enter_context(session_setting(spark, key, str(value)))
        yield
