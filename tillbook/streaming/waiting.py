"""Buffer rows across micro-batches for a stream-stream join.

Each batch is written once to a numbered slot, optimised for lookups by join key. A small per-batch
manifest lists the slots that hold unexpired rows, along with their latest arrival times. Fully
expired slots are reused. A batch therefore writes only its own rows and reads only their matches,
regardless of buffer size, and expired rows do not accumulate.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook import schemas
from tillbook.operators.skew import materialize_join_keys
from tillbook.sources.lake import Lake
from tillbook.sources.lookups import lookup_write_options, filter_by_keys
from tillbook.sources.scratch import materialize
from tillbook.streaming.job import PROGRESS

# Timestamps by stream name. Some streams may have no entry.
Times = Mapping[str, datetime]


class StreamJoinBuffer:
    """Persisted state for a stream-stream join.

    Rows must have a `source` (stream name), a `received_at` and an integer join key named by `key`.
    A row expires once the other stream advances more than `retention` past it. Each stream's latest
    rows are always retained because they track its progress. Batch IDs must be consecutive from 0.
    """

    def __init__(self, lake: Lake, name: str, key: str, retention: timedelta):
        self._lake = lake
        self._name = name
        self._key = key
        self._reach = retention

    def clocks(self, batch_id: int) -> Times:
        """Return each stream's latest arrival time as of `batch_id`, omitting empty streams."""
        return _latest_arrival_times(self._slots(batch_id))

    def read(self, batch_id: int) -> DataFrame:
        """Return the unexpired rows as of `batch_id`, which must be one of the last two batches."""
        lake, slots = self._lake, self._slots(batch_id)
        reader = lake.spark.read.schema(lake.schema(PROGRESS, self._table(min(slots))))
        buffered_df = reader.parquet(
            *(lake.path(PROGRESS, self._table(slot)) for slot in slots)
        )
        return buffered_df.filter(~arrived_before(self._horizons(slots)))

    def keyed_like(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows from `read` whose join key appears in `keys_df`."""
        return materialize(
            filter_by_keys(
                self.read(batch_id), materialize_join_keys([self._key], keys_df)
            )
        )

    def admit(self, batch_id: int, batch_df: DataFrame) -> None:
        """Buffer a materialized batch idempotently, preserving the state needed to replay it."""
        if self._lake.storage.exists(self._note_file(batch_id)):
            return
        slots = self._slots(batch_id - 1)
        batch_slot = next(slot for slot in count() if slot not in slots)
        slots[batch_slot] = dict(
            batch_df.groupBy("source").agg(F.max("received_at")).dropna().collect()
        )
        watermarks = self._horizons(slots)
        unexpired_df = batch_df.filter(
            ~arrived_before(watermarks)
        ).sortWithinPartitions(self._key)
        self._lake.overwrite(
            unexpired_df,
            PROGRESS,
            self._table(batch_slot),
            options=lookup_write_options(self._key),
        )

        def is_active(max_times: Times) -> bool:
            return any(
                ts >= watermarks.get(source, ts) for source, ts in max_times.items()
            )

        retained_slots = {
            slot: max_times
            for slot, max_times in slots.items()
            if slot == batch_slot or is_active(max_times)
        }
        manifest_json = json.dumps(retained_slots, default=datetime.isoformat)
        self._lake.storage.create_text(self._note_file(batch_id), manifest_json)

    def _horizons(self, slots: Mapping[int, Times]) -> Times:
        """Return each stream's eviction watermark. No rows expire until both streams have data."""
        latest_arrivals = _latest_arrival_times(slots)
        return {
            source: min(
                latest_arrivals[source], latest_arrivals[other_source] - self._reach
            )
            for source in latest_arrivals
            for other_source in latest_arrivals
            if other_source != source
        }

    def _slots(self, batch_id: int) -> dict[int, Times]:
        if batch_id < 0:
            return {}
        manifest = json.loads(self._lake.storage.read_text(self._note_file(batch_id)))
        return {
            int(slot): {
                source: datetime.fromisoformat(ts) for source, ts in max_times.items()
            }
            for slot, max_times in manifest.items()
        }

    def _table(self, slot: int) -> str:
        return f"{self._name}/slot-{slot}"

    def _note_file(self, batch_id: int) -> str:
        return f"{self._lake.path(PROGRESS, self._name)}/_notes/{batch_id}.json"


def arrived_before(cutoffs: Times) -> Column:
    """Build a predicate for rows received before their stream's cutoff (false if it has none)."""
    conditions = (
        (col("source") == source)
        & (col("received_at") < lit(str(cutoff)).cast(schemas.TIMESTAMP))
        for source, cutoff in cutoffs.items()
    )
    return reduce(or_, conditions, lit(False))


def _latest_arrival_times(slots: Mapping[int, Times]) -> Times:
    return dict(
        sorted(entry for max_times in slots.values() for entry in max_times.items())
    )
