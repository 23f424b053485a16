"""Column-level helpers: JVM-side expressions shared by the operators."""

from tidemark.functions.columns import (
    date_lit,
    json_number_as_double,
    json_number_as_long,
    json_string,
    md5_of,
    nan_to_null,
    numeric_text_as_double,
    ts_lit,
)

__all__ = [
    "date_lit",
    "json_number_as_double",
    "json_number_as_long",
    "json_string",
    "md5_of",
    "nan_to_null",
    "numeric_text_as_double",
    "ts_lit",
]
