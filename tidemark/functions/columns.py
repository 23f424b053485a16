"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; there is no Python on the row path.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.session import as_date, run_clock

# A plain decimal or scientific number, optionally signed and padded with
# blanks; anything else in a string is not numeric.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def ts_lit(value: _dt.datetime | str | None) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock time (session zone UTC)."""
    ts = run_clock(value)
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp")


def date_lit(value: _dt.date | str) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number otherwise."""
    return F.when(~F.isnan(c), c)


def numeric_text_as_double(c: Column) -> Column:
    """A numeric string as DOUBLE; other strings give NULL."""
    return F.when(c.rlike(NUMERIC_TEXT), F.trim(c).try_cast("double"))


def variant_kind(v: Column) -> Column:
    """The JSON type of a VARIANT value: string, number, null, object, array, boolean."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(t == "STRING", "string")
        .when(t == "VOID", "null")
        .when(t.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"), "number")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "BOOLEAN", "boolean")
        .otherwise(F.lower(t))
    )


def json_string(v: Column, kind: Column) -> Column:
    """The text of a JSON string value; other JSON types give NULL."""
    return F.when(kind == "string", F.try_variant_get(v, "$", "string"))


def json_number_as_double(v: Column, kind: Column) -> Column:
    """DOUBLE from a JSON number or a numeric string; NaN and the rest give NULL."""
    from_number = F.try_variant_get(v, "$", "double")
    from_text = numeric_text_as_double(F.try_variant_get(v, "$", "string"))
    value = F.when(kind == "number", from_number).when(kind == "string", from_text)
    return nan_to_null(value)


def json_number_as_long(v: Column, kind: Column) -> Column:
    """BIGINT from a JSON number, truncated toward zero; anything else is NULL."""
    as_decimal = F.try_variant_get(v, "$", "decimal(38,9)")
    return F.when(kind == "number", as_decimal.try_cast("bigint"))


def md5_of(cols: list[str], sep: str = "|") -> Column:
    """Lower-case hex MD5 of the values joined by ``sep``, NULL as empty text."""
    return F.md5(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]))
