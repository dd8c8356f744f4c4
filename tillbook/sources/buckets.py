"""Lake tables that are bucketed and sorted by a key for sort-merge joins.

Spark only reads bucketing metadata from its catalog. To avoid needing a metastore, the bucket spec
is stored in a sidecar file, and each reading session registers the table as an external table.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from tillbook.sources.lake import Lake
from tillbook.sources.lookups import MAX_SCANS, lookup_write_options, filter_by_keys

# Lets Spark rely on the sort order of single-file buckets and skip the sort.
SORTED_BUCKETS_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"

_BUCKET_SPEC_FILE = "_buckets.json"


def write_bucketed(
    draft: Lake, df: DataFrame, layer: str, table: str, key: str, num_buckets: int
) -> None:
    """Write a new table to a draft release, one file per bucket. The key must not be skewed."""
    draft.ensure_writable(layer, [table])
    path = draft.storage.qualified(draft.path(layer, table))
    (
        df.repartition(num_buckets, key)
        .write.bucketBy(num_buckets, key)
        .sortBy(key)
        .options(path=path, **lookup_write_options(key))
        .saveAsTable(_get_catalog_table_name(path), format="parquet")
    )
    draft.storage.create_text(
        f"{path}/{_BUCKET_SPEC_FILE}", json.dumps({"key": key, "count": num_buckets})
    )
    draft.declare(df.schema, layer, table)


def read_bucketed(lake: Lake, layer: str, table: str) -> DataFrame:
    """Read a table with its bucketing metadata. `Lake.read` returns the same rows without it."""
    lake = lake.at()
    schema = lake.schema(layer, table)
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    path = lake.storage.qualified(lake.location(layer, table))
    spec = _read_bucket_spec(lake, layer, table)
    name = _get_catalog_table_name(path)
    buckets_ddl = (
        "CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {count} BUCKETS".format(**spec)
    )
    statement = (
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet {buckets_ddl}"
    )
    lake.spark.sql(f"{statement} LOCATION :path", {"path": path})
    return lake.spark.table(name)


def look_up_bucketed(
    lake: Lake, layer: str, table: str, keys_df: DataFrame
) -> DataFrame:
    """Look up rows by materialized keys, grouping keys by bucket to improve page pruning."""
    lake = lake.at()
    df = read_bucketed(lake, layer, table)
    spec = _read_bucket_spec(lake, layer, table)
    bucket_id = pmod(F.hash(spec["key"]), spec["count"])
    return filter_by_keys(df, keys_df, bucket_id % MAX_SCANS)


def _read_bucket_spec(lake: Lake, layer: str, table: str) -> dict:
    return json.loads(
        lake.storage.read_text(f"{lake.location(layer, table)}/{_BUCKET_SPEC_FILE}")
    )


def _get_catalog_table_name(path: str) -> str:
    """Derive a catalog name from the path. Releases are immutable, so the entry cannot go stale."""
    return f"tillbook_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
