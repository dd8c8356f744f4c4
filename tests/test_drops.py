"""Record-level tests for nightly file ingestion. The malformed records are intentional."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone
from decimal import Decimal

from tests.support import NOON, assert_same_rows, create_df, collect_rows
from tillbook import schemas
from tillbook.plans.drops import (
    RECORD_TABLES,
    REJECTIONS_TABLE,
    land_drops,
    land_with_repairs,
)
from tillbook.sources import drops
from tillbook.sources.inbox import read_drop_folder
from tillbook.sources.lake import QUARANTINE, SILVER

HEADER = schemas.ITEMS.header_line


def create_drop_files_df(spark, *contents: str, kind: str = drops.ITEM):
    rows = [
        (file_id, 7, kind, None, NOON, content)
        for file_id, content in enumerate(contents, start=1)
    ]
    return create_df(spark, schemas.DROP_FILES, rows)


def test_malformed_records_are_quarantined_without_affecting_valid_records(spark, lake):
    lines = [
        "\ufeff" + HEADER.lower(),
        '1,1,5,2,9.5,"a, ""b"""',
        '1,2,5,2,9.5,"unclosed',
        "",
        '"1","3","",-2,0.005, spaced ',
        '1,4,5,2,"9,5",',
        HEADER,
        "TOTAL,19.00",
        ",,,,,",
    ]
    land_drops(
        lake,
        create_drop_files_df(
            spark, "\r\n".join(lines), "", "1,1,5,2,9.5,\n1,2,5,2,9.5,"
        ),
    )

    valid_df = lake.read(SILVER, RECORD_TABLES[drops.ITEM])
    assert_same_rows(
        valid_df.drop("file_id", "sender_id", "received_at"),
        [
            (2, 1, 1, 5, 2, Decimal("9.5"), 'a, "b"'),
            (5, 1, 3, None, -2, Decimal("0.005"), " spaced "),
            (9, None, None, None, None, None, None),
        ],
    )
    assert_same_rows(
        lake.read(QUARANTINE, REJECTIONS_TABLE).drop("branch_id", "kind"),
        [
            (1, 3, "shape", lines[2]),
            (1, 6, "value", lines[5]),
            (1, 7, "value", HEADER),
            (1, 8, "shape", lines[7]),
            (2, 1, "header", ""),
            (3, 1, "header", "1,1,5,2,9.5,"),
        ],
    )


def test_accepts_only_valid_iso_dates_from_1900(spark):
    raw_dates = [
        "2024-02-29",
        "1900-01-01",
        "2023-02-29",
        "1899-12-31",
        "2024-2-9",
        "2024-02-09 ",
    ]
    content = "\n".join(
        [
            schemas.ORDERS.header_line,
            *(f"1,1,,{raw_date},,,," for raw_date in raw_dates),
        ]
    )
    validated_df = drops.validate_lines(
        create_drop_files_df(spark, content, kind=drops.ORDER)
    )
    parsed_df = drops.parse_valid_records(validated_df, drops.ORDER)
    assert_same_rows(
        parsed_df.select("order_date"), [(date(2024, 2, 29),), (date(1900, 1, 1),)]
    )


def test_long_quoted_field_is_not_truncated(spark):
    note = 'x",' * 100_000
    content = HEADER + '\n1,1,1,1,1,"' + note.replace('"', '""') + '"'
    validated_df = drops.validate_lines(create_drop_files_df(spark, content))
    assert collect_rows(
        drops.parse_valid_records(validated_df, drops.ITEM).select("note")
    ) == [(note,)]


def test_read_drop_folder_parses_sender_kind_and_date_from_path(spark, tmp_path):
    received_at = datetime(2026, 1, 3, 1, 2, 3)
    names = ["12/item_2026-01-02.csv", "12/item_2026-01-02 again.csv", "13/order.csv"]
    for name in names:
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(f"\ufeff{HEADER}\r\n".encode())
        os.utime(path, (received_at.replace(tzinfo=timezone.utc).timestamp(),) * 2)

    files_df = read_drop_folder(spark, str(tmp_path))
    assert files_df.select("file_id").distinct().count() == 3
    common_values = (received_at, f"\ufeff{HEADER}\r\n")
    assert_same_rows(
        files_df.drop("file_id"),
        [(12, "item", date(2026, 1, 2), *common_values)] * 2
        + [(13, "order", None, *common_values)],
    )


def test_repaired_and_valid_records_are_loaded_idempotently(spark, lake):
    reversed_header = ";".join(reversed(HEADER.upper().split(",")))
    files_df = create_drop_files_df(
        spark,
        f'{HEADER}\n1,1,5,1,2.50,\n2,1,5,1,"$ 2,5",pizza 12"\n3,1,5,1,2,50,\n4,1,5,1,$,',
        f'{reversed_header}\r\n\r\n"a;b";1,005;1;5;1;5',
        "6,1,5,1,1,no header",
        "",
    )
    for _ in range(2):
        land_with_repairs(lake, files_df)
    silver_df = lake.read(SILVER, RECORD_TABLES[drops.ITEM])
    assert_same_rows(
        silver_df.select(
            "file_id", "file_line", "repaired", "order_id", "item_value", "note"
        ),
        [
            (1, 2, False, 1, Decimal("2.5"), None),
            (1, 3, True, 2, Decimal("2.5"), 'pizza 12"'),
            (2, 3, True, 5, Decimal("1.005"), "a;b"),
            (3, 1, True, 6, 1, "no header"),
        ],
    )
    assert_same_rows(
        lake.read(QUARANTINE, REJECTIONS_TABLE).select("file_id", "reason", "raw_text"),
        [(1, "shape", "3,1,5,1,2,50,"), (1, "value", "4,1,5,1,$,"), (4, "header", "")],
    )
