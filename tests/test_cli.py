"""CLI tests, run in-process on the shared test SparkSession."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    item,
    order,
    fetch_sql_rows,
)
from tillbook import catalog, schemas
from tillbook.cli import main
from tillbook.plans.incremental import NightlyLoader
from tillbook.sales.sql import SALES_BY_YEAR_BRANCH
from tillbook.streaming.landing import DropIngestionJob


def test_land_ingests_only_new_files(lake, tmp_path):
    folder = tmp_path / "uploads" / "7"
    folder.mkdir(parents=True)
    for day in (1, 2):
        text = f"{schemas.ITEMS.header_line}\r\n{day},1,5,2,9.50,\r\n"
        (folder / f"item_2026-01-0{day}.csv").write_bytes(text.encode())
        main(["land", "--input", str(folder.parent), "--output", lake.root])
    assert_same_rows(
        DropIngestionJob(lake).read().select("branch_id", "order_id"), [(7, 1), (7, 2)]
    )


def test_empty_upload_is_quarantined_once(lake, tmp_path):
    folder = tmp_path / "uploads" / "7"
    folder.mkdir(parents=True)
    for day in (1, 2):
        (folder / f"order_2026-01-0{day}.csv").touch()
        main(["land", "--input", str(folder.parent), "--output", lake.root])
    rejected_df = DropIngestionJob(lake).rejections.read()
    assert_same_rows(rejected_df.drop("file_id"), [(1, 7, "order", "header", "")] * 2)


def test_nightly_runs_match_full_refresh_of_year_mart(lake, sample_dir):
    for day in ("2025-06-30", "2099-01-01"):
        main(["nightly", "--input", sample_dir, "--output", lake.root, "--day", day])
    expected = [row[:-1] for row in fetch_sql_rows(sample_dir, SALES_BY_YEAR_BRANCH)]
    assert_same_rows(NightlyLoader(lake).year_mart.read(), expected)


@pytest.mark.parametrize(
    "job, rows",
    [
        ("consolidation", 1),
        ("product_mart", 1),
        ("resend_filter", 1),
        ("order_upsert", 1),
        ("daily_sales", 1),
        ("cancellation_alerts", 0),
        ("silence_alerts", 0),
    ],
)
def test_stream_reads_source_table_folders(spark, lake, tmp_path, job, rows):
    source_data = [
        [order()],
        [item()],
        [(1, "Pão")],
        [(1, "B", 1)],
        [(1, "NN", "S")],
        [("NN", "N")],
    ]
    for table_schema, table_rows in zip(schemas.SALES_SCHEMAS, source_data):
        folder = tmp_path / "tables" / f"{table_schema.name}.parquet"
        folder.mkdir(parents=True)
        pq.write_table(
            create_arrow_table(table_schema, table_rows), folder / "first.parquet"
        )

    main(["stream", job, "--input", str(folder.parent), "--output", lake.root])
    sink, _ = catalog.open_stream(spark, job, str(folder.parent), lake.root)
    assert sink.read().count() == rows


def test_run_applies_settings_and_writes_query_result(lake, hostile_dir):
    args = [
        "run",
        "stalled_product_alerts",
        "--input",
        hostile_dir,
        "--output",
        lake.root,
    ]
    main([*args, "--set", "as_of=2001-01-01"])
    assert lake.read(catalog.RESULTS_DIR, "stalled_product_alerts").count() == 0
    main(args)
    assert lake.read(catalog.RESULTS_DIR, "stalled_product_alerts").count() > 0


def test_settings_are_parsed_to_declared_types():
    raw_settings = {"run_starts": "2025-01-01,2025-01-02"}
    assert catalog.parse_settings("nightly_incremental_refresh", raw_settings) == {
        "run_starts": (date(2025, 1, 1), date(2025, 1, 2))
    }
    assert catalog.parse_settings("audit_sample", {"seed": "3"}) == {"seed": 3}
    with pytest.raises(ValueError, match="it has: seed"):
        catalog.parse_settings("audit_sample", {"size": "3"})


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.QUERIES)
