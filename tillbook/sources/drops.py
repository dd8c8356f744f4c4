"""Parse and validate the branches' manually created nightly CSV files, held as one row per file.

Files have an optional byte order mark and LF or CRLF line endings. The first line must match the
header for the file's kind, ignoring case. Each later non-empty line is validated as an independent
record, so an unbalanced quote cannot consume adjacent lines as it would in a general CSV parser.

These functions require no shuffle and also work on streaming DataFrames.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    when,
)

from tillbook import schemas
from tillbook.schemas import Field, TableSchema

ORDER = "order"
ITEM = "item"
SCHEMAS_BY_KIND = {ORDER: schemas.ORDERS, ITEM: schemas.ITEMS}

_BYTE_ORDER_MARK = r"\A\uFEFF"
_LINE_END = r"\r?\n"
# Possessive quantifiers keep a very long field from overflowing the regex engine's stack.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_FIELD_TEXT = r'"?((?<=")(?:[^"]++|"")*+|[^,"]*+)"?,'
# IDs, counts and dates from 1900 onward. Patterns for amounts are derived from the column's scale.
_VALUE_PATTERNS = {
    schemas.ID: "[0-9]{1,18}",
    schemas.COUNT: "-?[0-9]{1,9}",
    schemas.DATE: "(?:19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}",
}


def has_valid_header() -> Column:
    """Check whether a file starts with the expected header for its kind."""
    return check_by_kind(lambda schema: col("content").rlike(_header_pattern(schema)))


def split_lines() -> Column:
    """Split a file into lines without line endings. An empty file yields one empty line."""
    return split(regexp_replace("content", _BYTE_ORDER_MARK, ""), _LINE_END)


def record_count() -> Column:
    """Count the non-empty lines after a file's first line."""
    return regexp_count("content", lit(rf"\n(?!{_LINE_END}|\z)"))


def validate_lines(files_df: DataFrame) -> DataFrame:
    """Validate files in one pass, returning a row per record, or per file if its header is invalid.

    `sender_id` is the file's branch and `file_line` is 1-based, including the header. `fault` is
    `header` for an invalid header, `shape` for a wrong field count or malformed quoting, and
    `value` for a field that is invalid for its column type; these rows keep their `raw_text`.
    A valid record has its typed values in a struct named after its kind. Whitespace is not
    trimmed, and empty fields become null.
    """
    metadata_cols = ["file_id", "sender_id", "kind", "received_at"]
    raw_text = col("raw_text")
    is_header = col("index") == 0
    lines_df = (
        files_df.withColumns(
            {"sender_id": col("branch_id"), "readable": has_valid_header()}
        )
        .select(
            *metadata_cols,
            "readable",
            posexplode(split_lines()).alias("index", "raw_text"),
        )
        .filter(
            when(col("readable"), ~is_header & (raw_text != "")).otherwise(is_header)
        )
    )

    def matches(pattern_fn: Callable[[Field], str]) -> Column:
        return check_by_kind(
            lambda schema: raw_text.rlike(_record_pattern(schema, pattern_fn))
        )

    tokens = when(
        raw_text.contains('"'),
        regexp_extract_all(concat(raw_text, lit(",")), lit(_FIELD_TEXT), 1),
    ).otherwise(split(raw_text, ","))
    # Wrap the split in a generator so it is evaluated once, not in every filter that uses it.
    lines_df = lines_df.withColumn(
        "texts", explode(array(when(matches(_field_pattern), tokens)))
    )

    def get_raw_fields(schema: TableSchema) -> list[tuple[Column, Field]]:
        return [
            (get("texts", i), field) for i, field in enumerate(schema.source_fields)
        ]

    def has_valid_dates(schema: TableSchema) -> Column:
        dates = [
            text for text, field in get_raw_fields(schema) if field.type == schemas.DATE
        ]
        checks = [
            (date == "") | date.try_cast(schemas.DATE).isNotNull() for date in dates
        ]
        return reduce(and_, checks, lit(True))

    def parse_record(schema: TableSchema) -> Column:
        return struct(
            *(
                _cast_value(text, field).alias(field.name)
                for text, field in get_raw_fields(schema)
            )
        )

    is_well_formed = col("texts").isNotNull() & check_by_kind(has_valid_dates)
    record_fault = when(matches(lambda _: _FIELD), "value").otherwise("shape")
    fault = when(is_header, "header").when(~is_well_formed, record_fault)
    return lines_df.withColumn("fault", fault).select(
        *metadata_cols,
        (col("index") + 1).alias("file_line"),
        "fault",
        when(col("fault").isNotNull(), raw_text).alias("raw_text"),
        *(
            when(col("kind") == kind, parse_record(SCHEMAS_BY_KIND[kind])).alias(kind)
            for kind in SCHEMAS_BY_KIND
        ),
    )


def parse_valid_records(validated_df: DataFrame, kind: str) -> DataFrame:
    """Return the valid, typed records of one kind with their source file and line number."""
    valid_df = validated_df.filter((col("kind") == kind) & col("fault").isNull())
    return valid_df.select(
        "file_id", "file_line", "sender_id", "received_at", f"{kind}.*"
    )


def rejections(validated_df: DataFrame) -> DataFrame:
    """Return the rejected files and records, each with its `reason` and raw text."""
    return validated_df.filter(col("fault").isNotNull()).select(
        "file_id",
        "file_line",
        col("sender_id").alias("branch_id"),
        "kind",
        col("fault").alias("reason"),
        "raw_text",
    )


def check_by_kind(predicate: Callable[[TableSchema], Column]) -> Column:
    """Evaluate a predicate using the schema for each row's kind. Unknown kinds yield false."""
    checks = [
        when(col("kind") == kind, predicate(schema))
        for kind, schema in SCHEMAS_BY_KIND.items()
    ]
    return coalesce(*checks, lit(False))


def _header_pattern(schema: TableSchema) -> str:
    return rf"{_BYTE_ORDER_MARK}?(?i:{re.escape(schema.header_line)})(?:{_LINE_END}|\z)"


def _record_pattern(schema: TableSchema, pattern_fn: Callable[[Field], str]) -> str:
    return r"\A" + ",".join(map(pattern_fn, schema.source_fields)) + r"\z"


def value_pattern(field: Field) -> str:
    """Return the regex that values of a non-string field must match."""
    return (
        _VALUE_PATTERNS.get(field.type)
        or rf"-?[0-9]{{1,9}}(?:\.[0-9]{{1,{field.type.scale}}})?"
    )


def _field_pattern(field: Field) -> str:
    """Return the regex for a CSV field: empty or valid for its type, and optionally quoted."""
    if field.type == schemas.TEXT:
        return _FIELD
    pattern = value_pattern(field)
    return f'(?:{pattern}|"(?:{pattern})?")?'


def _cast_value(text: Column, field: Field) -> Column:
    if field.type == schemas.TEXT:
        return when(text != "", replace(text, lit('""'), lit('"')))
    return when(text != "", text.try_cast(field.type))
