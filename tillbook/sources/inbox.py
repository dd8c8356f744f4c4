"""Streaming readers for landing folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, unix_micros, xxhash64

from tillbook import schemas
from tillbook.functions.times import from_epoch_micros
from tillbook.schemas import TableSchema
from tillbook.sources.storage import Storage

_FILE_NAME_PATTERN = r"/([0-9]+)/([^/_]+)(?:_([0-9]{4}-[0-9]{2}-[0-9]{2}))?[^/]*\.csv\z"


def read_inbox(
    spark: SparkSession,
    folder: str,
    table_schema: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, oldest first."""
    reader = spark.readStream.schema(table_schema.schema).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_drop_folder(
    spark: SparkSession, folder: str, stream: bool = False
) -> DataFrame:
    """Read nightly CSV files as rows of the `drop_files` table, in batch or streaming mode.

    Branches upload to `<folder>/<branch_id>/<kind>_<yyyy-MM-dd>[anything].csv` and never overwrite
    a file. `file_id` is a hash of that name, and `received_at` is the modification time in UTC.
    Spark skips zero-byte files, so streaming callers must add them using `list_empty_uploads`.
    """
    reader = spark.readStream if stream else spark.read
    raw_df = reader.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    micros = unix_micros("_metadata.file_modification_time")
    files_df = raw_df.select(
        _drop_file_columns(col("_metadata.file_path"), micros, col("value"))
    )
    return (
        files_df if stream else files_df.unionByName(list_empty_uploads(spark, folder))
    )


def list_empty_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """List the folder and return its zero-byte CSV files as `drop_files` rows."""
    empty_files = Storage(spark).empty_files(folder)
    csv_files = [
        (path, millis) for path, millis in empty_files.items() if path.endswith(".csv")
    ]
    files_df = spark.createDataFrame(csv_files, "path string, millis long")
    return files_df.select(
        _drop_file_columns(col("path"), col("millis") * 1_000, lit(""))
    )


def _drop_file_columns(
    path: Column, arrival_micros: Column, content: Column
) -> list[Column]:
    def extract_path_part(group: int) -> Column:
        return regexp_extract(path, _FILE_NAME_PATTERN, group)

    return [
        xxhash64(regexp_extract(path, r"[^/]*/[^/]*\z", 0)).alias("file_id"),
        extract_path_part(1).try_cast(schemas.ID).alias("branch_id"),
        extract_path_part(2).alias("kind"),
        extract_path_part(3).try_cast(schemas.DATE).alias("business_date"),
        from_epoch_micros(arrival_micros).alias("received_at"),
        content.alias("content"),
    ]
