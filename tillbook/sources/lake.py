"""The Parquet lake: one folder per table, at `<layer>/<table>` under the root or a release."""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillbook.functions.text import quoted_col
from tillbook.schemas import ALL_SCHEMAS
from tillbook.sources.releases import ReleaseStore
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.storage import Storage
from tillbook.sources.tables import table_path

SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"

# Written after the data as a completion marker. It also records the type and position of
# partition columns, which partitioned Parquet does not preserve.
SCHEMA_FILE = "_schema.json"

# A create-only write stages data in an attempt folder, then commits its name to the claim file.
_ATTEMPT_PREFIX = "attempt-"
_CLAIM_FILE = "_claim"


class IncompleteTableError(RuntimeError):
    """The table was never written, or its last write did not finish."""


class TableExistsError(RuntimeError):
    """The target of a create-only write already exists."""


class Lake:
    """Tables under one root, which may be a local path or any Hadoop file system URI.

    `inputs` are write-protected locations. If no root is given, the lake uses a new folder in
    the cluster's shared scratch space.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, inputs: Iterable[str] = ()
    ):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "lake")
        self.storage = Storage(spark)
        self.releases = ReleaseStore(self.storage, self.root)
        self._inputs = [str(location) for location in inputs]
        self._pinned: Mapping[str, str] | None = None

    def path(self, layer: str, table: str) -> str:
        """Return the write path for a table that is not part of a release."""
        return f"{self.root}/{layer}/{table}"

    def location(self, layer: str, table: str) -> str:
        """Resolve the folder containing a table's files, for tools that read them directly."""
        folder = self._released().get(f"{layer}/{table}", self.path(layer, table))
        claim = f"{folder}/{_CLAIM_FILE}"
        return (
            f"{folder}/{self.storage.read_text(claim)}"
            if self.storage.exists(claim)
            else folder
        )

    def at(self, release: int | None = None) -> Lake:
        """Return a read snapshot pinned to a release, by default the current one."""
        snapshot = copy.copy(self)
        snapshot._pinned = (
            self._released() if release is None else self.releases.locations(release)
        )
        return snapshot

    def protect(self, inputs: Iterable[str]) -> None:
        """Add write-protected locations."""
        self._inputs.extend(inputs)

    def ensure_writable(self, layer: str, tables: Iterable[str]) -> None:
        self.storage.ensure_apart(
            [self.path(layer, table) for table in tables], self._inputs
        )

    def is_complete(self, layer: str, table: str) -> bool:
        return self.storage.exists(f"{self.location(layer, table)}/{SCHEMA_FILE}")

    def schema(self, layer: str, table: str) -> StructType:
        return self._schema_at(self.location(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a table with the schema it was written with.

        For a table in a release, the DataFrame returns the same rows until that release expires.
        """
        location = self.location(layer, table)
        schema = self._schema_at(location)
        # Spark moves partition columns to the end, and drops their metadata.
        columns = [
            (
                quoted_col(f.name).alias(f.name, metadata=f.metadata)
                if f.metadata
                else quoted_col(f.name)
            )
            for f in schema
        ]
        return self.spark.read.schema(schema).parquet(location).select(columns)

    @contextmanager
    def release(self, based_on: Lake | None = None) -> Iterator[Lake]:
        """Yield a draft lake and atomically publish the tables written to it.

        Readers see the old tables until the block exits successfully, then the new ones, never a
        mix. The draft is deleted on error; drafts of killed jobs are left to `expire`. When
        rewriting tables from a snapshot, pass it as `based_on` to avoid undoing a newer release.
        """
        folder = self.releases.begin()
        draft = copy.copy(self)
        draft.root, draft._pinned = self.releases.path(folder), {}
        try:
            yield draft
        except Exception:
            self.releases.discard(folder)
            raise
        self.releases.publish(folder, based_on._released() if based_on else None)

    def expire(self, keep: int) -> list[str]:
        """Expire all but the latest `keep` releases, along with older unpublished drafts.

        Only data written by this process is deleted. Returns the unreferenced folders from earlier
        runs, which the storage retention job may delete.
        """
        superseded_paths = (
            f"{self.root}/{table}" for table in self.releases.locations()
        )
        return [
            *self.releases.expire(keep),
            *filter(self.storage.exists, superseded_paths),
        ]

    def overwrite(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite a table, including all existing partitions, and return the stored table.

        If the table is in a release, a new release is published. Empty strings in partition columns
        are stored as null. `options` are passed to the Parquet writer.
        """
        if f"{layer}/{table}" in self._released():
            with self.release() as draft:
                return draft.overwrite(df, layer, table, partition_by, options)
        self.write_files(df, layer, table, partition_by, "overwrite", options)
        self.declare(df.schema, layer, table)
        return self.read(layer, table)

    def create(
        self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create a table, failing if the target already holds data, and return the stored table.

        Data is staged first and then committed with a claim file, so a failed or killed create
        can be retried, and exactly one of several concurrent creates succeeds.
        """
        path = self.path(layer, table)
        attempt = f"{_ATTEMPT_PREFIX}{uuid.uuid4().hex}"
        existing = [
            n
            for n in self.storage.children(path)
            if not n.startswith((_ATTEMPT_PREFIX, "."))
        ]
        if existing or self.is_complete(layer, table):
            raise TableExistsError(f"{path} already exists")
        self.ensure_writable(layer, [table])
        remove_attempt = self.storage.make_new_folder(
            f"{path}/{attempt}", temporary=False
        )
        try:
            self.write_files(df, layer, f"{table}/{attempt}", partition_by, "append")
            self.declare(df.schema, layer, f"{table}/{attempt}")
        except Exception:
            remove_attempt()
            raise
        try:
            self.storage.create_text(f"{path}/{_CLAIM_FILE}", attempt)
        except FileExistsError:
            remove_attempt()
            raise TableExistsError(f"{path} was created by another job") from None
        return self.read(layer, table)

    def write_files(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: Sequence[str],
        mode: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Write a table's data files. The table is incomplete until `declare` is called."""
        self.ensure_writable(layer, [table])
        writer = df.write.mode(mode).options(
            partitionOverwriteMode="static", **options or {}
        )
        writer.parquet(self.path(layer, table), partitionBy=list(partition_by) or None)

    def declare(self, schema: StructType, layer: str, table: str) -> None:
        """Mark a table as readable, after a write or before a streaming file sink populates it."""
        if not self.is_complete(layer, table):
            self.storage.create_text(
                f"{self.path(layer, table)}/{SCHEMA_FILE}", schema.json()
            )

    def replace_partition(
        self, df: DataFrame, layer: str, table: str, partition: Mapping[str, int]
    ) -> DataFrame:
        """Overwrite one partition of a table without modifying the files of other partitions.

        Old files are kept until the new ones are complete. Rows of other partitions are ignored.
        """
        if f"{layer}/{table}" in self._released():
            raise ValueError(f"{table} is in a release, whose files never change")
        self.ensure_writable(layer, [table])
        df = df.select(self.schema(layer, table).names)
        for column, value in partition.items():
            df = df.filter(col(column) == value)
        path = self.location(layer, table)
        folder = "/".join(
            [path, *(f"{column}={value}" for column, value in partition.items())]
        )

        old_files = self.storage.children(folder)
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            path, partitionBy=list(partition)
        )
        if old_files and self.storage.children(folder) == old_files:
            # Dynamic overwrite skips partitions that receive no rows, so clear this one explicitly.
            df.drop(*partition).limit(0).write.mode("overwrite").parquet(folder)
        return self.read(layer, table)

    def _released(self) -> Mapping[str, str]:
        return self.releases.locations() if self._pinned is None else self._pinned

    def _schema_at(self, location: str) -> StructType:
        schema_path = f"{location}/{SCHEMA_FILE}"
        if not self.storage.exists(schema_path):
            raise IncompleteTableError(f"no complete table at {location}")
        return StructType.fromJson(json.loads(self.storage.read_text(schema_path)))


def create_lake(spark: SparkSession, data_dir: str, root: str | None = None) -> Lake:
    """Create a lake with the input tables in `data_dir` write-protected."""
    return Lake(spark, root, [table_path(data_dir, schema) for schema in ALL_SCHEMAS])


def rebalance_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns before a write to avoid small files.

    Unlike `repartition`, this lets adaptive query execution split skewed partitions.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df
