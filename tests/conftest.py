"""Shared pytest fixtures, including the Spark session and the test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.hostile_tables import generate_edge_case_tables
from tests.support import create_df, physical_plan, settings, write_tables
from tillbook import schemas
from tillbook.operators.skew import ROWS_PER_SALT_CONF
from tillbook.sources.lake import Lake
from tillbook.sources.tables import SalesTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session in a zone with DST, to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        f"-Dderby.stream.error.file={temp_dir}/derby.log -XX:TieredStopAtLevel=1"
    )
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Santiago")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{java_options} -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def sales_tables(spark):
    """Return a factory that builds input tables from orders and items, with two-row dimensions."""
    dimensions = {
        schemas.PRODUCTS: [(1, "Pão"), (2, "Café")],
        schemas.BRANCHES: [(1, "Harbour", 1), (2, "Market", 2)],
        schemas.STATES: [(1, "NN", "Coast"), (2, "SS", "Valley")],
        schemas.COUNTRIES: [("NN", "North"), ("SS", "South")],
    }

    def build_tables(orders=(), items=()) -> SalesTables:
        rows = {schemas.ORDERS: orders, schemas.ITEMS: items} | dimensions
        return SalesTables.load(lambda schema: create_df(spark, schema, rows[schema]))

    return build_tables


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each Parquet write, since data read back shows only a scan."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def as_if_large(spark):
    """Force large-input code paths: disable auto-broadcast and lower the salting threshold."""
    overrides = {ROWS_PER_SALT_CONF: "40", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, overrides):
        yield
