"""Ingest the nightly files as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tillbook import schemas
from tillbook.sources import drops
from tillbook.sources.inbox import list_empty_uploads
from tillbook.sources.lake import QUARANTINE, SILVER, Lake
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.sources.versions import AppendTable
from tillbook.streaming.job import StreamJob
from tillbook.threads import run_concurrently


class DropIngestionJob(StreamJob):
    """Append valid records to a typed table per record kind, and quarantine invalid ones.

    If the stream reads an upload directory, pass it as `uploads` to also quarantine empty files.
    """

    name = "streamed_drops"
    reads = (schemas.DROP_FILES,)

    def __init__(self, lake: Lake, uploads: str | None = None):
        super().__init__(lake)
        self.uploads = uploads
        self.records = {
            kind: AppendTable(lake, SILVER, f"streamed_{kind}_records")
            for kind in drops.SCHEMAS_BY_KIND
        }
        self.rejections = AppendTable(lake, QUARANTINE, "streamed_rejections")

    def writer(self, files: DataFrame) -> DataStreamWriter:
        return files.writeStream.foreachBatch(self.land)

    def land(self, files: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            validated = materialize(
                drops.validate_lines(self._with_empty_uploads(files))
            )
            append_tasks = {
                table: partial(
                    table.append, batch_id, drops.parse_valid_records(validated, kind)
                )
                for kind, table in self.records.items()
            }
            rejected = drops.rejections(validated)
            append_tasks[self.rejections] = partial(
                self.rejections.append, batch_id, rejected
            )
            run_concurrently(files.sparkSession, append_tasks)

    def read(self) -> DataFrame:
        """Return the ingested order lines, each with the ID of the branch that sent it."""
        fields = [field.name for field in schemas.ITEMS.source_fields]
        branch_id = col("sender_id").alias("branch_id")
        lines = self.records[drops.ITEM].read()
        return lines.select("file_id", "file_line", branch_id, "received_at", *fields)

    def _with_empty_uploads(self, files: DataFrame) -> DataFrame:
        if self.uploads is None:
            return files
        empty_files = list_empty_uploads(files.sparkSession, self.uploads)
        if self.rejections.latest() is not None:
            quarantined = self.rejections.read().filter(col("raw_text") == "")
            empty_files = empty_files.join(quarantined, "file_id", "left_anti")
        return files.unionByName(empty_files)
