"""Input table schemas: column names, data types and source headers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(12, 2)
PRECISE_AMOUNT = DecimalType(12, 3)


@dataclass(frozen=True)
class Field:
    """A column definition. `header` is None for columns added at ingestion."""

    name: str
    type: DataType
    header: str | None = None


@dataclass(frozen=True)
class TableSchema:
    """A table's name and its columns in order."""

    name: str
    fields: tuple[Field, ...]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def source_fields(self) -> list[Field]:
        """The columns present in the source CSV file or database table."""
        return [field for field in self.fields if field.header]

    @property
    def header_line(self) -> str:
        return ",".join(field.header for field in self.source_fields)


# Headers match the spelling used in the branch files and the head-office database.
ORDERS = TableSchema(
    "sales_orders",
    (
        Field("branch_id", ID, "Id_Unidade"),
        Field("order_id", ID, "Id_Pedido"),
        Field("channel", TEXT, "Tipo_Pedido"),
        Field("order_date", DATE, "Data_Pedido"),
        Field("order_total", AMOUNT, "Vlr_Pedido"),
        Field("delivery_address", TEXT, "Endereco Entrega"),
        Field("delivery_fee", PRECISE_AMOUNT, "Taxa_Entrega"),
        Field("status", TEXT, "Status"),
        Field("received_at", TIMESTAMP),
    ),
)
ITEMS = TableSchema(
    "sales_items",
    (
        Field("order_id", ID, "Id_Pedido"),
        Field("line_no", COUNT, "Id_Item_Pedido"),
        Field("product_id", ID, "Id_Produto"),
        Field("quantity", COUNT, "Qtd"),
        Field("item_value", PRECISE_AMOUNT, "Vlr_Item"),
        Field("note", TEXT, "Observacao"),
        Field("received_at", TIMESTAMP),
    ),
)
PRODUCTS = TableSchema(
    "products",
    (Field("product_id", ID, "Id_Produto"), Field("product", TEXT, "Nome_Produto")),
)
BRANCHES = TableSchema(
    "branches",
    (
        Field("branch_id", ID, "Id_Unidade"),
        Field("branch", TEXT, "Nome_Unidade"),
        Field("state_id", ID, "Id_Estado"),
    ),
)
STATES = TableSchema(
    "states",
    (
        Field("state_id", ID, "id_estado"),
        Field("country_id", TEXT, "id_pais"),
        Field("state", TEXT, "nome_estado"),
    ),
)
COUNTRIES = TableSchema(
    "countries",
    (Field("country_id", TEXT, "Id_Pais"), Field("country", TEXT, "Nome_Pais")),
)

BRANCH_EXPORTS = TableSchema(
    "branch_exports",
    (
        Field("branch_id", ID),
        Field("branch", TEXT),
        Field("state_id", ID),
        Field("export_date", DATE),
    ),
)
DROP_FILES = TableSchema(
    "drop_files",
    (
        Field("file_id", ID),
        Field("branch_id", ID),
        Field("kind", TEXT),
        Field("business_date", DATE),
        Field("received_at", TIMESTAMP),
        Field("content", TEXT),
    ),
)
EXCHANGE_RATES = TableSchema(
    "exchange_rates",
    (
        Field("country_id", TEXT),
        Field("valid_from", DATE),
        Field("currency", TEXT),
        Field("rate", DecimalType(12, 6)),
    ),
)
STOCK_COUNTS = TableSchema(
    "stock_counts",
    (
        Field("branch_id", ID),
        Field("product_id", ID),
        Field("count_date", DATE),
        Field("on_hand", COUNT),
    ),
)

FACTS = (ORDERS, ITEMS)
DIMENSIONS = (PRODUCTS, BRANCHES, STATES, COUNTRIES)
SALES_SCHEMAS = FACTS + DIMENSIONS
ALL_SCHEMAS = (*SALES_SCHEMAS, BRANCH_EXPORTS, DROP_FILES, EXCHANGE_RATES, STOCK_COUNTS)
