"""Value validators: each keeps a value or turns it into NULL, and never drops a row.

Bounds are inclusive.  The range validators are presets of :func:`null_outside`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoflow.functions.coerce import coerce_integer, parse_date_text, parse_minute_text
from meteoflow.functions.jsonvalue import json_kind

# Inclusive physical bounds used by the validators.
LATITUDE_RANGE = (-90.0, 90.0)
LONGITUDE_RANGE = (-180.0, 180.0)
CELSIUS_RANGE = (-89.2, 56.7)  # recorded extremes on Earth
FAHRENHEIT_RANGE = (-128.6, 134.0)
HUMIDITY_RANGE = (0, 100)
TIMESTAMP_SPREAD_MINUTES = 15


def null_outside(c: Column, lo, hi) -> Column:
    """Keep ``c`` when ``lo <= c <= hi``; NULL otherwise (NaN is outside every range)."""
    return F.when(c.between(F.lit(lo), F.lit(hi)) & ~F.isnan(c.cast("double")), c)


def valid_latitude(c: Column) -> Column:
    return null_outside(c, *LATITUDE_RANGE)


def valid_longitude(c: Column) -> Column:
    return null_outside(c, *LONGITUDE_RANGE)


def valid_celsius(c: Column) -> Column:
    return null_outside(c, *CELSIUS_RANGE)


def valid_fahrenheit(c: Column) -> Column:
    return null_outside(c, *FAHRENHEIT_RANGE)


def valid_humidity(c: Column) -> Column:
    """Truncate a numeric humidity toward zero, then keep 0 to 100."""
    return null_outside(c.try_cast("int"), *HUMIDITY_RANGE)


def valid_humidity_value(value: Column) -> Column:
    """A raw JSON humidity: coerced as an integer (numbers truncate), then kept within 0 to 100."""
    return null_outside(coerce_integer(value), *HUMIDITY_RANGE)


def valid_timezone(c: Column) -> Column:
    """Keep text with at least one non-white-space character, untrimmed; no zone lookup.
    White space is Unicode-aware, so tabs and no-break spaces do not count."""
    return F.when(c.rlike(r"(?U)\S"), c)


def valid_date_text(c: Column) -> Column:
    """Keep date text that parses as a calendar date (unpadded allowed), unchanged."""
    return F.when(parse_date_text(c).isNotNull(), c)


def valid_timestamp_text(c: Column) -> Column:
    """Keep time text that parses to the minute, unchanged; text with seconds is rejected."""
    return F.when(parse_minute_text(c).isNotNull(), c)


def valid_boolean_value(value: Column) -> Column:
    """A raw JSON value as a strict boolean: JSON true/false or a number equal to 1/0;
    text, other numbers, null and missing give NULL."""
    kind = json_kind(value)
    number = F.try_variant_get(value, "$", "double")
    return (
        F.when(kind == "boolean", F.try_variant_get(value, "$", "boolean"))
        .when((kind == "number") & (number == 1.0), F.lit(True))
        .when((kind == "number") & (number == 0.0), F.lit(False))
    )


def valid_boolean(c: Column) -> Column:
    """On an already typed boolean or number column: 0/1/true/false kept, else NULL."""
    as_double = c.cast("double")
    return F.when(as_double.isin(0.0, 1.0), as_double == 1.0)


def timestamp_spread_minutes(timestamps: Sequence[Column]) -> Column:
    """Whole minutes between the earliest and latest of the given timestamps."""
    if not timestamps:
        return F.lit(0).cast("bigint")
    arr = F.array(*timestamps)
    return F.timestamp_diff("MINUTE", F.array_min(arr), F.array_max(arr)).cast("bigint")


def timestamp_consistency(timestamps: Sequence[Column], max_minutes: int = TIMESTAMP_SPREAD_MINUTES) -> Column:
    """True when the timestamps span under ``max_minutes``.  No timestamps at all passes;
    any NULL fails (the array functions skip NULLs, so NULLs are tested explicitly)."""
    if not timestamps:
        return F.lit(True)
    arr = F.array(*timestamps)
    spread_seconds = F.timestamp_diff("SECOND", F.array_min(arr), F.array_max(arr))
    return F.when(F.exists(arr, lambda t: t.isNull()), F.lit(False)).otherwise(
        F.coalesce(spread_seconds < max_minutes * 60, F.lit(False)))
