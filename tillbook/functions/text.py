"""Column expressions for cleaning free-text fields."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import col, lower, pandas_udf, regexp_replace, trim

# Values that branches enter when a text field is not applicable.
PLACEHOLDERS = ("", "--")


def squeeze(text: Column) -> Column:
    """Collapse consecutive spaces, tabs and line breaks into a single space, then trim."""
    return trim(regexp_replace(text, r"[ \t\r\n]+", " "))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def has_content(text: Column) -> Column:
    """Return whether the text is neither empty nor a placeholder, or null for null input."""
    return ~text.isin(*PLACEHOLDERS)


def clean_address(address: Column | str = "delivery_address") -> Column:
    """Lowercase the address and normalize whitespace. Check it with `has_content` before use."""
    return squeeze(lower(address))


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC with a pandas UDF, since Spark has no built-in for it."""

    @pandas_udf("string")
    def nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return nfc(text)
