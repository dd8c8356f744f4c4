"""Lenient re-parsing of the nightly files and records that `drops.py` rejects.

Only the following deviations, which are typical of manually retyped files, are accepted:

- The header may list the columns in any order, separated by commas or semicolons, and the records
  must match it. Without a header, the default layout applies and the first line is a record.
- An unquoted field may contain quotes, except as its first character.
- Amounts may have a decimal comma and leading spaces or `$`. Dates may be dd/MM/yyyy.
"""

from __future__ import annotations

import string
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from tillbook import schemas
from tillbook.schemas import Field, TableSchema
from tillbook.sources import drops

_LINEAGE_COLUMNS = ["file_id", "sender_id", "kind", "received_at"]
_SEPARATORS = ",;"


def reparse_rejected_records(files: DataFrame, validated_lines: DataFrame) -> DataFrame:
    """Re-parse the records rejected by `validate_lines` and those in files without a valid header.

    The result has the same columns as `validated_lines`. A record that still has a `fault` could
    not be repaired.
    """
    rejected = validated_lines.filter(col("fault") != "header").select(
        *_LINEAGE_COLUMNS, "file_line", "raw_text"
    )
    records = _extract_unreadable_file_records(files).unionByName(
        rejected, allowMissingColumns=True
    )
    separator = coalesce("separator", lit(","))
    cells = coalesce(
        *(when(separator == sep, _split_fields(sep)) for sep in _SEPARATORS)
    )
    ordered_cells = transform("places", lambda position: get("cells", position - 1))

    def normalize_fields(schema: TableSchema) -> list[tuple[Column, Field]]:
        fields = enumerate(schema.source_fields)
        return [
            (_normalize_value(get("texts", i), field), field) for i, field in fields
        ]

    def all_values_valid(schema: TableSchema) -> Column:
        return reduce(
            and_,
            [_is_valid_value(text, field) for text, field in normalize_fields(schema)],
        )

    def cast_values(schema: TableSchema) -> Column:
        typed = [
            (nullif(text, lit("")).try_cast(f.type), f)
            for text, f in normalize_fields(schema)
        ]
        return struct(*(value.alias(field.name) for value, field in typed))

    field_count_matches = drops.check_by_kind(
        lambda schema: size("cells") == len(schema.source_fields)
    )
    return (
        records.withColumn("cells", cells)
        .withColumn("texts", coalesce(ordered_cells, "cells"))
        .withColumn(
            "fault",
            when(~field_count_matches, "shape").when(
                ~drops.check_by_kind(all_values_valid), "value"
            ),
        )
        .select(
            *_LINEAGE_COLUMNS,
            "file_line",
            "fault",
            when(col("fault").isNotNull(), col("raw_text")).alias("raw_text"),
            *(
                when(col("kind") == kind, cast_values(schema)).alias(kind)
                for kind, schema in drops.SCHEMAS_BY_KIND.items()
            ),
        )
    )


def _extract_unreadable_file_records(files: DataFrame) -> DataFrame:
    """Extract the records of files that fail the strict header check.

    If a header is detected, each record gets its `separator` and the 1-based column positions in
    `places`.
    """
    headers = {
        k: schema.header_line.lower().split(",")
        for k, schema in drops.SCHEMAS_BY_KIND.items()
    }
    expected_names = coalesce(
        *(when(col("kind") == k, lit(names)) for k, names in headers.items())
    )
    first_line = translate(
        get("lines", 0), string.ascii_uppercase, string.ascii_lowercase
    )

    def match_header_separator(separator: str) -> Column:
        names = split(first_line, separator)
        return when(sort_array(names) == sort_array(expected_names), separator)

    names = split(first_line, col("separator"))
    positions = transform(
        expected_names, lambda name: array_position(names, name).cast("int")
    )
    has_header = col("separator").isNotNull()
    return (
        files.filter(
            col("kind").isin(*drops.SCHEMAS_BY_KIND) & ~drops.has_valid_header()
        )
        .withColumns({"sender_id": col("branch_id"), "lines": drops.split_lines()})
        .withColumn("separator", coalesce(*map(match_header_separator, _SEPARATORS)))
        .withColumn("places", when(has_header, positions))
        .select(
            *_LINEAGE_COLUMNS,
            "separator",
            "places",
            posexplode("lines").alias("index", "raw_text"),
        )
        .filter((col("raw_text") != "") & ~(has_header & (col("index") == 0)))
        .withColumn("file_line", col("index") + 1)
    )


def _split_fields(separator: str) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    field_pattern = f'("(?:[^"]++|"")*+"|(?!")[^{separator}]*+){separator}'
    record = concat("raw_text", lit(separator))

    def unquote(cell: Column) -> Column:
        inner = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"'), inner).otherwise(cell)

    cells = transform(regexp_extract_all(record, lit(field_pattern), 1), unquote)
    return when(record.rlike(rf"\A(?:{field_pattern})++\z"), cells)


def _normalize_value(text: Column, field: Field) -> Column:
    """Convert the accepted date and amount variants to their canonical format."""
    if field.type == schemas.DATE:
        return regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    if field.type in (schemas.AMOUNT, schemas.PRECISE_AMOUNT):
        return translate(regexp_replace(text, r"\A[ $]++(?=[-0-9])", ""), ",", ".")
    return text


def _is_valid_value(text: Column, field: Field) -> Column:
    if field.type == schemas.TEXT:
        return lit(True)
    matches_pattern = text.rlike(rf"\A{drops.value_pattern(field)}\z")
    return (text == "") | matches_pattern & text.try_cast(field.type).isNotNull()
