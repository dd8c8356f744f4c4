"""Order headers and lines bucketed by order ID, for full-table joins and point lookups.

Both tables are bucketed and sorted identically, so their sort-merge join needs no shuffle.
A lookup reads only the buckets, row groups and pages that may contain its order IDs.

Each bucket is processed by a single task, which a hot key would overload. Rows with a hot or null
order ID are therefore stored in separate unbucketed tables, which use a salted join.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook import schemas
from tillbook.job_log import logged
from tillbook.operators.skew import (
    find_hot_keys,
    lookup_join,
    many_to_many_join,
    materialize_join_keys,
)
from tillbook.plans.publish import WIDE_TABLE
from tillbook.sales.consolidate import select_wide_columns, with_geography, with_product
from tillbook.sources.buckets import (
    SORTED_BUCKETS_CONF,
    look_up_bucketed,
    read_bucketed,
    write_bucketed,
)
from tillbook.sources.lake import SILVER, Lake, rebalance_partitions
from tillbook.sources.lookups import lookup_write_options, filter_by_keys
from tillbook.sources.scratch import materialize, session_setting
from tillbook.sources.tables import Dimensions
from tillbook.threads import run_concurrently

_BUCKET_KEY = "order_id"
_LOOKUP_KEYS = ["branch_id", _BUCKET_KEY]
_BUCKETED_TABLES = {layout: f"{layout.name}_by_number" for layout in schemas.FACTS}
_UNBUCKETED_TABLES = {layout: f"{layout.name}_kept_apart" for layout in schemas.FACTS}


class OrderStore:
    """Four silver tables updated together: bucketed and unbucketed headers and lines."""

    def __init__(self, lake: Lake):
        self._lake = lake

    def build(
        self, orders: DataFrame, items: DataFrame, buckets: int | None = None
    ) -> None:
        """Overwrite the store with all rows of `orders` and `items`.

        Use about one bucket per 200 MB of lines; the default is `spark.sql.shuffle.partitions`.
        """
        spark = self._lake.spark
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        keyed_dfs = (df.dropna(subset=_BUCKET_KEY) for df in (orders, items))
        hot_header_keys, hot_line_keys = find_hot_keys([_BUCKET_KEY], *keyed_dfs)
        is_null_or_hot = col(_BUCKET_KEY).isNull() | (
            (hot_header_keys | hot_line_keys).pieces() > 1
        )

        def write_tables(schema: schemas.TableSchema, df: DataFrame) -> None:
            bucketed = df.filter(~is_null_or_hot)
            unbucketed = rebalance_partitions(df.filter(is_null_or_hot), [_BUCKET_KEY])
            write_bucketed(
                draft, bucketed, SILVER, _BUCKETED_TABLES[schema], _BUCKET_KEY, buckets
            )
            unbucketed = unbucketed.sortWithinPartitions(_BUCKET_KEY)
            draft.overwrite(
                unbucketed,
                SILVER,
                _UNBUCKETED_TABLES[schema],
                options=lookup_write_options(_BUCKET_KEY),
            )

        with logged("order store"), self._lake.release() as draft:
            tables = zip(schemas.FACTS, (orders, items))
            run_concurrently(
                spark,
                {schema: partial(write_tables, schema, df) for schema, df in tables},
            )

    def is_built(self) -> bool:
        return self._lake.is_complete(SILVER, _BUCKETED_TABLES[schemas.ORDERS])

    def pairs(self) -> DataFrame:
        """Join headers to lines on order ID, dropping `received_at` from both sides."""
        snapshot = self._lake.at()
        orders, items = (
            read_bucketed(snapshot, SILVER, name) for name in _BUCKETED_TABLES.values()
        )
        joined = orders.join(items.hint("merge"), _BUCKET_KEY).drop("received_at")
        hot_key_dfs = [
            snapshot.read(SILVER, name).dropna(subset=_BUCKET_KEY)
            for name in _UNBUCKETED_TABLES.values()
        ]
        if any(df.isEmpty() for df in hot_key_dfs):
            return joined
        join_inputs = (df.drop("received_at") for df in hot_key_dfs)
        return joined.unionByName(many_to_many_join(*join_inputs, [_BUCKET_KEY]))

    def publish_wide_table(self, dimensions: Dimensions) -> DataFrame:
        """Overwrite the wide table from the store. With small dimensions, nothing is shuffled."""
        with session_setting(self._lake.spark, SORTED_BUCKETS_CONF, "true"):
            sales = select_wide_columns(
                with_product(with_geography(self.pairs(), dimensions), dimensions)
            )
            return self._lake.overwrite(sales, SILVER, WIDE_TABLE, ["status"])

    def look_up(self, requests: DataFrame) -> DataFrame:
        """Return all versions of each requested (`branch_id`, `order_id`), joined to order lines.

        Lines match on order ID alone, and a header without lines has null line columns. Unmatched
        requests have `found` set to false. Requests are deduplicated, and null keys are ignored.
        """
        snapshot = self._lake.at()
        requests = materialize_join_keys(_LOOKUP_KEYS, requests)

        def read_by_order_ids(df: DataFrame, schema: schemas.TableSchema) -> DataFrame:
            order_ids = materialize_join_keys([_BUCKET_KEY], df)
            unbucketed = filter_by_keys(
                snapshot.read(SILVER, _UNBUCKETED_TABLES[schema]), order_ids
            )
            return look_up_bucketed(
                snapshot, SILVER, _BUCKETED_TABLES[schema], order_ids
            ).unionByName(unbucketed)

        versions = read_by_order_ids(requests, schemas.ORDERS).select(
            *_LOOKUP_KEYS,
            lit(True).alias("found"),
            "order_date",
            "order_total",
            "status",
            col("received_at").alias("header_received_at"),
        )
        headers = materialize(
            lookup_join(materialize(versions), requests, _LOOKUP_KEYS, "left_semi")
        )
        lines = materialize(
            read_by_order_ids(headers, schemas.ITEMS)
            .drop("note")
            .withColumnRenamed("received_at", "line_received_at")
        )
        headers_without_lines = lookup_join(
            headers, lines.select(_BUCKET_KEY).distinct(), [_BUCKET_KEY], "left_anti"
        )
        unmatched_requests = requests.join(
            headers.select(_LOOKUP_KEYS).distinct(), _LOOKUP_KEYS, "left_anti"
        )
        return (
            many_to_many_join(headers, lines, [_BUCKET_KEY])
            .unionByName(headers_without_lines, allowMissingColumns=True)
            .unionByName(
                unmatched_requests.withColumn("found", lit(False)),
                allowMissingColumns=True,
            )
            .select(*headers.columns, *lines.drop(_BUCKET_KEY).columns)
        )
