"""Scalar helpers used by the marts and reports: rounding, date arithmetic, comparisons,
threshold flags and unit conversions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floor of every high-water mark: a table without rows lets everything after it through.
HIGH_WATER_FLOOR = _dt.date(2000, 1, 1)

# Alert thresholds: extreme heat above 35 °C; storm above 20 mm of rain or 15 kph of wind.
HEAT_MAX_TEMP_C = 35.0
STORM_PRECIP_MM = 20.0
STORM_WIND_KPH = 15.0

# Unit factors: kilometres per mile, millimetres per inch, miles per kilometre.
KPH_PER_MPH = 1.60934
MM_PER_INCH = 25.4
MILES_PER_KM = 0.621371


def extract_date_text(text: Column) -> Column:
    """Text before the first space, or the whole text; NULL for NULL or empty text."""
    return F.substring_index(F.nullif(text, F.lit("")), " ", 1)


def round_half_away(x: Column, places: int = 2) -> Column:
    """Round a double as a relational database does for ``round(x::numeric, places)``:
    the double is first written with 15 significant digits, then that decimal is rounded
    half away from zero.  ``20.005 - 19`` therefore gives 1.01, not binary rounding's 1.00.

    Away from a tie the two readings agree, so most rows take a pure double expression;
    only values within a hair of a tie (or very large) go through the 15-digit decimal
    text.  NaN gives NULL; magnitudes from 1e15 up have no fractional digits left.
    """
    scale = float(10 ** places)
    ax = F.abs(x)
    scaled = ax * F.lit(scale)
    frac = scaled - F.floor(scaled)
    fast = (ax < F.lit(1e7)) & (F.abs(frac - F.lit(0.5)) > F.lit(1e-4))
    fast_value = F.signum(x) * F.floor(scaled + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)
    as_decimal = F.format_string("%.14e", x).try_cast("decimal(38,20)")
    exact = F.round(as_decimal, places).cast("double") + F.lit(0.0)
    return (F.when(x.isNull() | F.isnan(x), F.lit(None).cast("double"))
            .when(fast, fast_value)
            .when(ax >= F.lit(1e15), x)
            .otherwise(exact))


def round_difference(a: Column, b: Column, places: int = 2) -> Column:
    return round_half_away(a - b, places)


def date_span(first: Column, last: Column) -> Column:
    """Inclusive number of days from ``first`` to ``last``."""
    return (F.datediff(last, first) + 1).cast("int")


def week_start(d: Column) -> Column:
    """Monday of the date's week, as a DATE."""
    return F.trunc(d, "week")


def three_way_compare(a: Column, b: Column, strict: bool = False) -> Column:
    """``Higher`` when a > b, ``Lower`` when a < b, otherwise ``Equal`` (a NULL side included,
    unless ``strict``, which labels NULL comparisons NULL)."""
    label = F.when(a > b, "Higher").when(a < b, "Lower")
    if strict:
        return label.when(a == b, "Equal")
    return label.otherwise("Equal")


def heat_flag(maxtemp_c: Column, threshold: float = HEAT_MAX_TEMP_C) -> Column:
    return maxtemp_c > F.lit(threshold)


def storm_flag(precip_mm: Column, wind_kph: Column,
               precip_threshold: float = STORM_PRECIP_MM, wind_threshold: float = STORM_WIND_KPH) -> Column:
    return (precip_mm > F.lit(precip_threshold)) | (wind_kph > F.lit(wind_threshold))


def any_true(*flags: Column) -> Column:
    """True when at least one flag is true; NULL flags count as not true, and are not replaced."""
    cond = F.lit(False)
    for flag in flags:
        cond = cond | F.coalesce(flag, F.lit(False))
    return cond


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def celsius_to_fahrenheit(c: Column) -> Column:
    return c * 9.0 / 5.0 + 32.0


def epoch_seconds(d: Column) -> Column:
    """Seconds from 1970-01-01 to the date at midnight, with no zone applied."""
    return (F.datediff(d, F.lit(_dt.date(1970, 1, 1))).cast("bigint") * 86400)


def derive_units(df, places: int = 2):
    """Unit conversions and means recomputed from the forecast measures, rounded to
    ``places`` decimals the database way; the stored converted columns are ignored."""
    return df.select(
        "location_id",
        "date",
        round_half_away(celsius_to_fahrenheit(F.col("maxtemp_c")), places).alias("maxtemp_f_calc"),
        round_half_away(F.col("maxwind_mph") * KPH_PER_MPH, places).alias("kph_calc"),
        round_half_away(F.col("totalprecip_mm") / MM_PER_INCH, places).alias("precip_in_calc"),
        round_half_away(F.col("avgvis_km") * MILES_PER_KM, places).alias("vis_miles_calc"),
        round_half_away((F.col("maxtemp_c") + F.col("mintemp_c")) / 2.0, places).alias("avgtemp_c_calc"),
        epoch_seconds(F.col("date")).alias("date_epoch_calc"),
    )
