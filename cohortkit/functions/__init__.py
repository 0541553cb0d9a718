"""Column expressions shared by the operators. All are built-in Spark expressions."""

from cohortkit.functions.columns import (
    age_band,
    clamp,
    column,
    is_decimal_text,
    is_integer_text,
    nan_to_null,
    parse_date_text,
    row_digest,
    strict_iso_date,
    strict_long_date,
    trim_trailing_space,
)

__all__ = [
    "age_band",
    "clamp",
    "column",
    "is_decimal_text",
    "is_integer_text",
    "nan_to_null",
    "parse_date_text",
    "row_digest",
    "strict_iso_date",
    "strict_long_date",
    "trim_trailing_space",
]
