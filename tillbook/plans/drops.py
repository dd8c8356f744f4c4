"""Ingest the nightly files, quarantining data that the branches must correct and resend."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.functions.money import MONEY, round_to_cents
from tillbook.job_log import logged
from tillbook.operators.latest import get_last_by_sequence
from tillbook.operators.skew import lookup_join
from tillbook.sales.consolidate import with_geography, with_product
from tillbook.sources import drops
from tillbook.sources.lake import QUARANTINE, SILVER, Lake
from tillbook.sources.repairs import reparse_rejected_records
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.sources.tables import Dimensions, union_with_label
from tillbook.threads import run_concurrently

RECORD_TABLES = {drops.ORDER: "dropped_orders", drops.ITEM: "dropped_items"}
REJECTIONS_TABLE = "drop_rejections"
DROP_SALES_TABLE = "dropped_sales"

# Records are ordered by file arrival, then by line number within a file.
ARRIVAL_ORDER = ("received_at", "file_id", "file_line")


def quarantine_drops(lake: Lake, files: DataFrame) -> DataFrame:
    """Overwrite the table of rejected files and records, and return the stored table."""
    return _write_quarantine(lake, drops.validate_lines(files))


def land_drops(lake: Lake, files: DataFrame) -> dict[str, DataFrame]:
    """Write the valid records and the rejections; return them keyed by kind and `REJECTIONS_TABLE`.

    Parsing costs far more than materializing, so the lines are validated once for all three tables.
    """
    with logged("drop landing"), scratch_scope():
        validated = materialize(drops.validate_lines(files))
        writes = {
            kind: partial(
                lake.overwrite,
                drops.parse_valid_records(validated, kind),
                SILVER,
                table,
            )
            for kind, table in RECORD_TABLES.items()
        }
        writes[REJECTIONS_TABLE] = partial(_write_quarantine, lake, validated)
        return run_concurrently(lake.spark, writes)


def land_with_repairs(lake: Lake, files: DataFrame) -> None:
    """Like `land_drops`, but also load repairable rejected records, flagged as `repaired`.

    The three tables are replaced atomically in one release, so no record is ever duplicated within
    or across them. An entire file stays in quarantine only if it yields no records.
    """
    with logged("drop repair"), scratch_scope():
        validated = materialize(drops.validate_lines(files))
        reparsed = materialize(reparse_rejected_records(files, validated))
        rejected_files = validated.filter(col("fault") == "header").join(
            reparsed.select("file_id").distinct(), "file_id", "left_anti"
        )

        def write_records(kind: str) -> None:
            valid, repaired = (
                drops.parse_valid_records(df, kind) for df in (validated, reparsed)
            )
            records = union_with_label("repaired", {False: valid, True: repaired})
            staging.overwrite(records, SILVER, RECORD_TABLES[kind])

        with lake.release() as staging:
            writes = {kind: partial(write_records, kind) for kind in RECORD_TABLES}
            writes[REJECTIONS_TABLE] = partial(
                _write_quarantine, staging, reparsed.unionByName(rejected_files)
            )
            run_concurrently(lake.spark, writes)


def build_repair_report(lake: Lake) -> DataFrame:
    """Return every stored record that arrived malformed, with its fields if it was repaired."""
    lake = lake.at()
    records = union_with_label(
        "kind", {kind: lake.read(SILVER, name) for kind, name in RECORD_TABLES.items()}
    )
    lineage_cols = ["file_id", "file_line", "kind"]
    unrepairable = lake.read(QUARANTINE, REJECTIONS_TABLE).filter(
        col("reason") != "header"
    )
    field_names = [
        field.name
        for schema in drops.SCHEMAS_BY_KIND.values()
        for field in schema.source_fields
    ]
    return (
        records.filter("repaired")
        .unionByName(
            union_with_label("repaired", {False: unrepairable.select(lineage_cols)}),
            True,
        )
        .select(*lineage_cols, "repaired", *dict.fromkeys(field_names))
    )


def join_by_sender(
    orders: DataFrame, items: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return one sales row per order line, using the latest record of each header and line.

    A line has no branch of its own, but its nightly file identifies the sender. Including the
    sender in the join key prevents fan-out when several branches use the same order number.
    """
    order_key = ["order_id", "sender_id"]
    line_key = [*order_key, "line_no"]

    def get_latest_records(
        df: DataFrame, key_cols: list[str], *value_cols: str
    ) -> DataFrame:
        df = df.dropna(subset=key_cols).select(*key_cols, *ARRIVAL_ORDER, *value_cols)
        return get_last_by_sequence(df, key_cols, ARRIVAL_ORDER).drop(*ARRIVAL_ORDER)

    headers = get_latest_records(
        orders, order_key, "order_date", "status", "order_total"
    )
    lines = get_latest_records(items, line_key, "product_id", "quantity", "item_value")
    joined = lookup_join(lines, headers, order_key, keyed_like=items)
    enriched = with_product(
        joined.withColumnRenamed("sender_id", "branch_id"), dimensions
    )
    return with_geography(enriched, dimensions).select(
        "branch_id",
        "order_id",
        "line_no",
        "order_date",
        "status",
        col("order_total").cast(MONEY),
        "quantity",
        round_to_cents("item_value").alias("item_value"),
        "product",
        "branch",
        "country",
    )


def consolidate_drops(
    lake: Lake, files: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Ingest the files, overwrite their sales table and return the stored table."""
    with logged("drop consolidation"):
        records = land_drops(lake, files)
        sales = join_by_sender(records[drops.ORDER], records[drops.ITEM], dimensions)
        return lake.overwrite(sales, SILVER, DROP_SALES_TABLE)


def _write_quarantine(lake: Lake, judged: DataFrame) -> DataFrame:
    return lake.overwrite(drops.rejections(judged), QUARANTINE, REJECTIONS_TABLE)
