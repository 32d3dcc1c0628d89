"""Coercion of raw JSON values to the column spec's types.

Each function takes a VARIANT column and never raises: a value that does not convert
becomes NULL (booleans excepted, which follow truthiness and are never NULL).
The rules follow Python's ``str``, ``float``, ``int`` and ``bool`` as the loader applies
them, expressed with built-in Spark expressions so they stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoflow.functions.jsonvalue import json_kind

# Text accepted as a decimal number: optional sign, digits with an optional fraction,
# optional exponent, optional surrounding white space.
FLOAT_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Text accepted as a whole number: optional sign and digits, optional surrounding white space.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# Text made only of ASCII digits, read as an integer by the boolean rule.
DIGITS_TEXT = r"^[0-9]+$"
ZEROS_TEXT = r"^0+$"

# Date and time layouts: four-digit year, one- or two-digit other parts.
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
MINUTE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}$"
SECOND_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
DATE_FORMAT = "yyyy-M-d"
MINUTE_FORMAT = "yyyy-M-d H:m"
SECOND_FORMAT = "yyyy-M-d H:m:s"


def _string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def finite_or_null(x: Column) -> Column:
    """NULL for NaN and infinities."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def coerce_string(value: Column, strict: bool = False, kind: Column | None = None) -> Column:
    """Any value as text.  Missing or null gives the text ``None`` (NULL when ``strict``);
    booleans render as ``True``/``False``; objects and arrays as JSON text.  ``kind`` may
    pass a precomputed :func:`json_kind` of ``value``."""
    kind = json_kind(value) if kind is None else kind
    missing = F.lit(None).cast("string") if strict else F.lit("None")
    return (
        F.when(kind.isNull() | (kind == "null"), missing)
        .when(kind == "string", _string(value))
        .when(kind == "boolean", F.when(F.try_variant_get(value, "$", "boolean"), "True").otherwise("False"))
        .when(kind == "number", _string(value))
        .otherwise(F.to_json(value))
    )


def coerce_float(value: Column, kind: Column | None = None) -> Column:
    """Numbers, decimal text and booleans to double; anything else, NaN and infinities to NULL."""
    kind = json_kind(value) if kind is None else kind
    text = _string(value)
    raw = (
        F.when(kind.isin("number", "boolean"), F.try_variant_get(value, "$", "double"))
        .when((kind == "string") & text.rlike(FLOAT_TEXT), F.trim(text).try_cast("double"))
    )
    return finite_or_null(raw)


def coerce_integer(value: Column, sql_type: str = "int", kind: Column | None = None) -> Column:
    """Numbers truncate toward zero, whole-number text converts, booleans give 1 or 0;
    fractional text and every other value give NULL, as do values out of range."""
    kind = json_kind(value) if kind is None else kind
    text = _string(value)
    return (
        F.when(kind == "number", F.try_variant_get(value, "$", sql_type))
        .when(kind == "boolean", F.when(F.try_variant_get(value, "$", "boolean"), 1).otherwise(0).cast(sql_type))
        .when((kind == "string") & text.rlike(INTEGER_TEXT), F.trim(text).try_cast(sql_type))
    )


def coerce_boolean(value: Column, strict: bool = False, kind: Column | None = None) -> Column:
    """Truthiness: ASCII digit text is read as an integer, everything else by Python's
    ``bool``.  False for missing, null, false, numeric zero, empty text, all-zero digits,
    ``[]`` and ``{}``; true otherwise.  With ``strict`` only 0, 1, true and false convert."""
    kind = json_kind(value) if kind is None else kind
    if strict:
        text = F.lower(F.trim(_string(value)))
        number = F.try_variant_get(value, "$", "double")
        return (
            F.when(kind == "boolean", F.try_variant_get(value, "$", "boolean"))
            .when((kind == "number") & number.isin(0.0, 1.0), number == 1.0)
            .when((kind == "string") & text.isin("0", "false"), F.lit(False))
            .when((kind == "string") & text.isin("1", "true"), F.lit(True))
        )
    text = _string(value)
    number = F.try_variant_get(value, "$", "double")
    return (
        F.when(kind.isNull() | (kind == "null"), F.lit(False))
        .when(kind == "boolean", F.try_variant_get(value, "$", "boolean"))
        .when(kind == "number", F.coalesce(number != 0.0, F.lit(True)))
        .when(kind == "string",
              F.when(text.rlike(DIGITS_TEXT), ~text.rlike(ZEROS_TEXT)).otherwise(F.length(text) > 0))
        .when(kind == "object", F.size(F.try_variant_get(value, "$", "map<string,variant>")) > 0)
        .otherwise(F.coalesce(F.size(F.try_variant_get(value, "$", "array<variant>")) > 0, F.lit(False)))
    )


def parse_date_text(text: Column) -> Column:
    """``yyyy-M-d`` text to DATE; anything else (or an impossible date) to NULL."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, DATE_FORMAT))


def _parse_wall_clock(text: Column, pattern: str, fmt: str) -> Column:
    ok = text.rlike(pattern) & F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
    return F.when(ok, F.to_timestamp_ntz(text, F.lit(fmt)))


def parse_minute_text(text: Column) -> Column:
    """``yyyy-M-d H:m`` text to a wall-clock TIMESTAMP_NTZ; text with seconds gives NULL."""
    return _parse_wall_clock(text, MINUTE_TEXT, MINUTE_FORMAT)


def parse_second_text(text: Column) -> Column:
    """``yyyy-M-d H:m:s`` text to a wall-clock TIMESTAMP_NTZ; seconds are required."""
    return _parse_wall_clock(text, SECOND_TEXT, SECOND_FORMAT)


def _text_only(value: Column, kind: Column | None) -> Column:
    kind = json_kind(value) if kind is None else kind
    return F.when(kind == "string", _string(value))


def coerce_date(value: Column, kind: Column | None = None) -> Column:
    return parse_date_text(_text_only(value, kind))


def coerce_datetime(value: Column, kind: Column | None = None) -> Column:
    return parse_minute_text(_text_only(value, kind))


def coerce_timestamp(value: Column, kind: Column | None = None) -> Column:
    return parse_second_text(_text_only(value, kind))


def coerce(value: Column, data_type: str, kind: Column | None = None) -> Column:
    """Dispatch on a spec type name; an unknown name passes the value through as text."""
    name = (data_type or "").upper()
    if name == "STRING":
        return coerce_string(value, kind=kind)
    if name == "FLOAT":
        return coerce_float(value, kind=kind)
    if name == "INTEGER":
        return coerce_integer(value, "int", kind=kind)
    if name == "BIGINT":
        return coerce_integer(value, "bigint", kind=kind)
    if name == "BOOLEAN":
        return coerce_boolean(value, kind=kind)
    if name == "DATE":
        return coerce_date(value, kind=kind)
    if name == "DATETIME":
        return coerce_datetime(value, kind=kind)
    if name == "TIMESTAMP":
        return coerce_timestamp(value, kind=kind)
    return F.try_variant_get(value, "$", "string")


SPARK_TYPES = {
    "STRING": "string",
    "FLOAT": "double",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DATETIME": "timestamp_ntz",
    "TIMESTAMP": "timestamp_ntz",
}
