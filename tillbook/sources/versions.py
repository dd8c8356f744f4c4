"""Versioned lake tables with atomic, idempotent commits.

Each write goes to its own `version=<n>` folder and modifies no other. A failed write therefore
leaves the table unchanged, and retrying a committed version is a no-op. A table supports only one
writer at a time.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillbook.sources.lake import IncompleteTableError, Lake, rebalance_partitions
from tillbook.sources.lookups import lookup_write_options

ORDERS_PER_SHARD = 100_000

_VERSION_PREFIX = "version="
_SHARD_COLUMN = "shard"
_SHARD_BITS = 10
# An unsharded table has a single shard: the version folder itself.
_WHOLE = ""
_MANIFEST_FILE = "_shards.json"
_SHARD_RULE_FILE = "_shard_rule.sql"


class VersionedTable(ABC):
    """Base class for `AppendTable` and `MergeTable`.

    `shard` is a SQL expression that maps a row to a non-null integer, such as its month. Each
    version has one folder per shard, so an update reads and writes only the shards it needs.
    Shard files are sorted by `sort_by` and optimized for lookups on its first column.
    """

    def __init__(
        self,
        lake: Lake,
        layer: str,
        name: str,
        shard: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self._lake = lake
        self._layer = layer
        self._name = name
        self._root = lake.path(layer, name)
        self._shard = shard
        self._sort_by = sort_by

    def has(self, version: int) -> bool:
        return self._lake.is_complete(self._layer, self._table(version))

    def latest(self, as_of: int | None = None) -> int | None:
        """Return the latest committed version, up to `as_of` if given, or None if there is none."""
        return next(self._newest_first(as_of), None)

    def shards_in(self, version: int) -> list[str]:
        """List the shards written by a version."""
        if self._shard is None:
            return [_WHOLE]
        names = self._lake.storage.children(self._folder(version))
        return [name for name in names if name.startswith(f"{_SHARD_COLUMN}=")]

    def read(
        self, as_of: int | None = None, shards: Collection[str] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one at `as_of`, optionally limited to `shards`."""
        version = self._require_latest(as_of)
        return self._scan(self._folders(version, shards), version)

    def size(self) -> int:
        """Return the size of the latest snapshot in bytes."""
        return sum(
            map(
                self._lake.storage.total_size, self._folders(self._require_latest(None))
            )
        )

    def read_around(self, df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Read only the shards that the rows of `df` map to."""
        if self._shard is None:
            return self.read(as_of)
        shard_ids = df.selectExpr(self._shard).distinct().collect()
        return self.read(
            as_of, {f"{_SHARD_COLUMN}={shard_id}" for (shard_id,) in shard_ids}
        )

    def superseded(self) -> list[str]:
        """List the folders used only by `as_of` reads, which a retention job may delete."""
        shard_versions = self._holders(self._require_latest(None))
        return [
            self._folder(version, shard)
            for version in self._newest_first()
            for shard in self.shards_in(version)
            if version not in shard_versions.get(shard, ())
        ]

    @abstractmethod
    def _holders(self, version: int) -> dict[str, list[int]]:
        """Map each shard to the versions that store its data as of `version`."""

    def _folders(
        self, version: int, shards: Collection[str] | None = None
    ) -> list[str]:
        return [
            self._folder(data_version, shard)
            for shard, data_versions in self._holders(version).items()
            if shards is None or shard in shards
            for data_version in data_versions
        ]

    def _note(self, version: int) -> dict:
        return json.loads(
            self._lake.storage.read_text(f"{self._folder(version)}/{_MANIFEST_FILE}")
        )

    def _newest_first(self, as_of: int | None = None) -> Iterator[int]:
        names = self._lake.storage.children(self._root)
        versions = [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        ]
        candidates = [
            version for version in versions if as_of is None or version <= as_of
        ]
        return filter(self.has, sorted(candidates, reverse=True))

    def _require_latest(self, as_of: int | None) -> int:
        version = self.latest(as_of)
        if version is None:
            raise IncompleteTableError(f"{self._name} has no complete version")
        return version

    def _write(
        self, version: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        latest = self.latest()
        if latest is not None and latest > version:
            raise ValueError(f"{self._name} is already past version {version}")
        if self._shard is not None:
            self._ensure_same_rule()
            df = rebalance_partitions(
                df.withColumn(_SHARD_COLUMN, expr(self._shard)), [_SHARD_COLUMN]
            )
            partition_by = [_SHARD_COLUMN, *partition_by]
            df = df.sortWithinPartitions(*partition_by, *self._sort_by)
        table = self._table(version)
        options = lookup_write_options(self._sort_by[0]) if self._sort_by else None
        self._lake.write_files(
            df, self._layer, table, partition_by, "overwrite", options
        )

    def _ensure_same_rule(self) -> None:
        """Record the shard expression on the first write, and raise if it later changes.

        A different expression would look up existing rows in the wrong shards.
        """
        storage = self._lake.storage
        file = f"{self._root}/{_SHARD_RULE_FILE}"
        if not storage.exists(file):
            storage.create_text(file, self._shard)
        elif (stored_expr := storage.read_text(file)) != self._shard:
            raise ValueError(
                f"{self._name} is sharded by {stored_expr}, not by {self._shard}"
            )

    def _complete(self, version: int, df: DataFrame, manifest: dict) -> None:
        self._lake.storage.create_text(
            f"{self._folder(version)}/{_MANIFEST_FILE}", json.dumps(manifest)
        )
        self._lake.declare(df.schema, self._layer, self._table(version))

    def _scan(self, folders: Sequence[str], schema_version: int) -> DataFrame:
        if not folders:
            return self._lake.read(self._layer, self._table(schema_version)).limit(0)
        schema = self._lake.schema(self._layer, self._table(schema_version))
        reader = self._lake.spark.read.schema(schema).option("basePath", self._root)
        return reader.parquet(*folders).select(schema.names)

    def _table(self, version: int) -> str:
        return f"{self._name}/{_VERSION_PREFIX}{version}"

    def _folder(self, version: int, shard: str = _WHOLE) -> str:
        return f"{self._lake.path(self._layer, self._table(version))}/{shard}".rstrip(
            "/"
        )


class AppendTable(VersionedTable):
    """A table in which each version appends rows.

    Each version's manifest maps every shard to the versions that store its data, so a read opens
    one manifest and only the folders it needs.
    """

    def append(
        self,
        version: int,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compacts: bool = False,
    ) -> None:
        """Append rows. With `compacts`, they replace all existing rows."""
        if self.has(version):
            return
        latest = self.latest()
        manifest = {} if latest is None or compacts else self._note(latest)
        self._write(version, df, partition_by)
        for shard in self.shards_in(version):
            manifest.setdefault(shard, []).append(version)
        self._complete(version, df, manifest)

    def added_in(self, version: int) -> DataFrame:
        folders = [self._folder(version, shard) for shard in self.shards_in(version)]
        return self._scan(folders, version)

    def _holders(self, version: int) -> dict[str, list[int]]:
        return self._note(version)


class MergeTable(VersionedTable):
    """A copy-on-write table in which each version rewrites only the shards it changes.

    Rows are never deleted. Each version's manifest maps every shard to the version that stores it,
    so the cost of a read or a merge does not grow with the table's history.
    """

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table with `df` as version 0, unless it already exists."""
        if self.latest() is None:
            self.merge(0, df, lambda existing, changes: changes)

    def next_version(self) -> int:
        return self._require_latest(None) + 1

    def merge(
        self,
        version: int,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the shards affected by `changes` with `merge_fn(existing, changes)`.

        `changes` must have the table's columns. The first version stores `changes` as is.
        """
        if self.has(version):
            return
        df, manifest, latest = changes, {}, self.latest()
        if latest is not None:
            df = merge_fn(self.read_around(changes), changes).select(changes.columns)
            manifest = self._note(latest)
        self._write(version, df)
        self._complete(
            version, df, manifest | dict.fromkeys(self.shards_in(version), version)
        )

    def _holders(self, version: int) -> dict[str, list[int]]:
        return {
            shard: [data_version] for shard, data_version in self._note(version).items()
        }


def order_number_sharding(orders_per_shard: int) -> dict:
    """Return the `shard` and `sort_by` arguments for a table that is looked up by order ID.

    Each shard covers a range of `orders_per_shard` IDs. IDs increase over time, so a nightly batch
    touches few shards, and those do not grow with the history. Choose about one night's order
    count; the value is fixed by the table's first write. After about a thousand ranges, shards
    widen as the IDs grow, so even arbitrary IDs do not create one folder each.
    """
    range_index = f"(order_id DIV {orders_per_shard})"
    excess_bits = f"greatest(0, length(bin(abs({range_index}))) - {_SHARD_BITS})"
    shard = f"shiftleft(shiftright({range_index}, {excess_bits}), {excess_bits})"
    return {"shard": shard, "sort_by": ["order_id"]}


def arrival_week_shard() -> str:
    """Shard by the week of arrival."""
    return "unix_date(CAST(received_at AS DATE)) DIV 7"


def month_shard(date_col: str) -> str:
    """Shard by the calendar month of a date column."""
    return f"year({date_col}) * 100 + month({date_col})"
