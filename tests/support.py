"""Helpers for building test tables and comparing results with reference SQL."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook import schemas
from tillbook.schemas import TableSchema

NOON = datetime(2025, 3, 1, 12)


def order(**values) -> tuple:
    """Build an order header row, using defaults for unspecified columns."""
    defaults = {
        "branch_id": 1,
        "order_id": 1,
        "channel": "Balcão",
        "order_date": date(2025, 2, 28),
        "order_total": "10.00",
        "delivery_address": "--",
        "delivery_fee": "0",
        "status": "Finalizado",
        "received_at": NOON,
    }
    return _make_row(schemas.ORDERS, defaults | values)


def item(**values) -> tuple:
    """Build an order line row, using defaults for unspecified columns."""
    defaults = {
        "order_id": 1,
        "line_no": 1,
        "product_id": 1,
        "quantity": 1,
        "item_value": "10.00",
        "note": None,
        "received_at": NOON,
    }
    return _make_row(schemas.ITEMS, defaults | values)


def _make_row(table_schema: TableSchema, values: Mapping) -> tuple:
    assert list(values) == table_schema.columns
    decimal_columns = ("order_total", "delivery_fee", "item_value")
    return tuple(
        Decimal(value) if name in decimal_columns and value is not None else value
        for name, value in values.items()
    )


def create_arrow_table(table_schema: TableSchema, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(table_schema.columns, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(table_schema.schema))


def create_df(
    spark: SparkSession, table_schema: TableSchema, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_schema, rows), table_schema.schema
    )


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every input table to the folder as Parquet. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_schema in schemas.ALL_SCHEMAS:
        table = create_arrow_table(
            table_schema, rows_by_table.get(table_schema.name, [])
        )
        pq.write_table(table, folder / f"{table_schema.name}.parquet")
    return str(folder)


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _run_sql(data_dir, sql)[1]


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows are equal as multisets, with a rounding tolerance for floats only."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that columns, types and rows match the SQL query's result; return the row count."""
    expected_dtypes, expected_rows = _run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, expected_rows)
    return len(expected_rows)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_shuffled_or_written(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Count the rows an action shuffles or writes, using Spark's stage metrics."""
    return sum(
        stage.shuffleWriteRecords() + stage.outputRecords()
        for stage in collect_stage_metrics(spark, action)
    )


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def count_rows_scanned(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> Iterator:
    """Run an action and return Spark's metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark evicts skipped stages from the status store first, and those processed no rows.
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return map(status_store.lastStageAttempt, retained_stage_ids)


def snapshot_files(folder: str | Path) -> dict[str, bytes]:
    return {
        str(path): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    connection = duckdb.connect()
    for table_schema in schemas.ALL_SCHEMAS:
        path = f"{data_dir}/{table_schema.name}.parquet"
        connection.execute(f"CREATE VIEW {table_schema.name} AS SELECT * FROM '{path}'")
    relation = connection.sql(sql)
    dtypes = list(zip(relation.columns, map(_to_spark_type, map(str, relation.types))))
    return dtypes, [tuple(row) for row in relation.fetchall()]


def _to_spark_type(sql_type: str) -> str:
    if sql_type.endswith("[]"):
        return f"array<{_to_spark_type(sql_type[:-2])}>"
    type_mapping = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
    return type_mapping.get(sql_type, sql_type.lower())


def _sort_key(row: tuple) -> tuple:
    """Sort by floats last, so rounding error cannot reorder rows that differ in other columns."""
    exact_key = [
        (True, 0) if v is None or isinstance(v, float) else (False, v) for v in row
    ]
    return exact_key, [v for v in row if isinstance(v, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return got == wanted
