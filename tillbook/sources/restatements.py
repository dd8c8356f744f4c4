"""An append-only table that supports replacing rows by key without rewriting any files."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillbook.operators.skew import dimension_join
from tillbook.sources.lake import Lake
from tillbook.sources.scratch import materialize
from tillbook.sources.versions import AppendTable

_ADDED, _RESTATED = "added_in", "restated_in"


class RestatedTable:
    """A merge-on-read table in which each version appends rows and tombstones for restated keys.

    `keys` are integer columns that can be restated independently. They are stored with the rows
    but not returned. The tombstone table grows with the number of changes, not the row count.
    """

    def __init__(self, lake: Lake, layer: str, name: str, keys: Sequence[str]):
        self._keys = list(keys)
        self._rows = AppendTable(lake, layer, name)
        self._restated = AppendTable(lake, layer, f"{name}_restated")

    def has(self, version: int) -> bool:
        return self._rows.has(version)

    def append(
        self,
        version: int,
        df: DataFrame,
        restated_keys: Mapping[str, DataFrame],
        partition_by: Sequence[str] = (),
        compact: Callable[[DataFrame, int], DataFrame] | None = None,
    ) -> None:
        """Append rows and logically delete earlier rows that match any of the `restated_keys`.

        The tombstones take effect only once the rows, which are written last, are committed. With
        `compact`, the version stores all active rows, laid out by `compact(df, size_in_bytes)`.
        """
        version_col = lit(version).cast("long")
        tombstones = df.select(self._keys).limit(0)
        for key_values in restated_keys.values():
            tombstones = tombstones.unionByName(key_values, allowMissingColumns=True)
        if restated_keys or self._restated.latest() is None:
            self._restated.append(
                version, tombstones.withColumn(_RESTATED, version_col)
            )

        df = df.withColumn(_ADDED, version_col)
        if compact and self._rows.latest() is not None:
            existing_df = self._without_restated(self._rows.read(), version)
            combined_df = materialize(df).unionByName(existing_df)
            df = compact(combined_df, self._rows.size())
        self._rows.append(version, df, partition_by, compacts=bool(compact))

    def read(self, as_of: int | None = None) -> DataFrame:
        return self._visible(self._standing(as_of))

    def added_in(self, version: int) -> DataFrame:
        return self._visible(
            self._rows.added_in(version).filter(col(_ADDED) == version)
        )

    def superseded(self) -> list[str]:
        """List the folders replaced by compaction, which a retention job may delete."""
        return self._rows.superseded()

    def withdrawn_in(self, version: int) -> DataFrame:
        """Return the previously active rows that a version deleted, each exactly once."""
        deleted_dfs = [self._rows.added_in(version).limit(0)]
        if (
            self._restated.has(version)
            and self._rows.latest(as_of=version - 1) is not None
        ):
            active_df = self._standing(version - 1)
            tombstones = self._restated.added_in(version)
            for key in self._keys:
                key_values = tombstones.select(key).dropna()
                deleted_dfs.append(
                    dimension_join(active_df, key_values, [key], "left_semi")
                )
                active_df = dimension_join(active_df, key_values, [key], "left_anti")
        return self._visible(reduce(DataFrame.unionByName, deleted_dfs))

    def _standing(self, as_of: int | None) -> DataFrame:
        return self._without_restated(self._rows.read(as_of), self._rows.latest(as_of))

    def _without_restated(self, stored_df: DataFrame, version: int) -> DataFrame:
        df = stored_df
        for key in self._keys:
            latest_tombstones = (
                self._restated.read(version)
                .groupBy(key)
                .agg(F.max(_RESTATED).alias(_RESTATED))
            )
            joined_df = dimension_join(
                df, latest_tombstones, [key], "left", keyed_like=stored_df
            )
            df = joined_df.filter(col(_ADDED) >= coalesce(_RESTATED, _ADDED)).drop(
                _RESTATED
            )
        return df

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.drop(_ADDED, *self._keys)
