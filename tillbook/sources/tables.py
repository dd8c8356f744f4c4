"""Readers that load the input tables as DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook import schemas
from tillbook.schemas import TableSchema
from tillbook.sources.storage import Storage

# Optional partition column for order headers and lines, holding the date of `received_at`.
ARRIVAL_DAY = "received_on"


@dataclass(frozen=True)
class Dimensions:
    """Dimension tables maintained by head office. The first column of each is its primary key."""

    products: DataFrame
    branches: DataFrame
    states: DataFrame
    countries: DataFrame

    @classmethod
    def load(cls, read: Callable[[TableSchema], DataFrame]) -> Dimensions:
        return cls(*map(read, schemas.DIMENSIONS))

    def by_name(self) -> dict[str, DataFrame]:
        return {
            schema.name: getattr(self, schema.name) for schema in schemas.DIMENSIONS
        }


@dataclass(frozen=True)
class SalesTables:
    """Raw order headers and order lines, with the dimensions they reference."""

    orders: DataFrame
    items: DataFrame
    dimensions: Dimensions

    @classmethod
    def load(cls, read: Callable[[TableSchema], DataFrame]) -> SalesTables:
        return cls(read(schemas.ORDERS), read(schemas.ITEMS), Dimensions.load(read))

    def by_name(self) -> dict[str, DataFrame]:
        facts = {schemas.ORDERS.name: self.orders, schemas.ITEMS.name: self.items}
        return facts | self.dimensions.by_name()


def table_path(data_dir: str, table_schema: TableSchema) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_schema.name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_schema: TableSchema
) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, which may be a single file or a folder."""
    return _scan(spark, data_dir, table_schema).select(table_schema.columns)


def read_optional_table(
    spark: SparkSession, data_dir: str, table_schema: TableSchema
) -> DataFrame | None:
    """Read a table that not every chain maintains, or return None if it does not exist."""
    exists = Storage(spark).exists(table_path(data_dir, table_schema))
    return read_table(spark, data_dir, table_schema) if exists else None


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.ORDERS)


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.ITEMS)


def read_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    return Dimensions.load(
        lambda table_schema: read_table(spark, data_dir, table_schema)
    )


def read_sales_tables(spark: SparkSession, data_dir: str) -> SalesTables:
    return SalesTables.load(
        lambda table_schema: read_table(spark, data_dir, table_schema)
    )


def read_received_between(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    before: date | None = None,
) -> SalesTables:
    """Read the order headers and lines received in `[since, before)`, plus all dimensions.

    Spark cannot push filters on a timestamp without a time zone down to Parquet, so large tables
    should be partitioned by `received_on` to allow partition pruning.
    """

    def read(table_schema: TableSchema) -> DataFrame:
        df = _scan(spark, data_dir, table_schema)
        if table_schema in schemas.FACTS:
            arrival_date = col(
                ARRIVAL_DAY if ARRIVAL_DAY in df.columns else "received_at"
            ).cast("date")
            df = df.filter(arrival_date >= since) if since else df
            df = df.filter(arrival_date < before) if before else df
        return df.select(table_schema.columns)

    return SalesTables.load(read)


def union_with_label(
    label_col: str, tables: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union tables by column name, with each table's key in `label_col`. Missing columns are null."""
    labeled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


def _scan(spark: SparkSession, data_dir: str, table_schema: TableSchema) -> DataFrame:
    return spark.read.schema(table_schema.schema).parquet(
        table_path(data_dir, table_schema)
    )
