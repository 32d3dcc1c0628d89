"""Typed L1 views over the L0 tables.

Each view casts the columns to their declared types (a plain cast, which fails the job on
a bad value under ANSI mode) and replaces ``load_dt`` with the run time.  They are lazy
projections, so they inline into every mart's plan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURRENT_TYPES = [
    ("location_id", "string"), ("date", "date"), ("last_updated", "timestamp_ntz"), ("temp_c", "double"),
    ("temp_f", "double"), ("is_day", "boolean"), ("condition_text", "string"), ("condition_code", "int"),
    ("batch_id", "string"),
]
FORECAST_TYPES = [
    ("location_id", "string"), ("date", "date"), ("date_epoch", "bigint"), ("maxtemp_c", "double"),
    ("maxtemp_f", "double"), ("mintemp_c", "double"), ("mintemp_f", "double"), ("avgtemp_c", "double"),
    ("avgtemp_f", "double"), ("maxwind_mph", "double"), ("maxwind_kph", "double"), ("totalprecip_mm", "double"),
    ("totalprecip_in", "double"), ("totalsnow_cm", "double"), ("avgvis_km", "double"), ("avgvis_miles", "double"),
    ("avghumidity", "int"), ("daily_will_it_rain", "boolean"), ("daily_chance_of_rain", "int"),
    ("daily_will_it_snow", "boolean"), ("daily_chance_of_snow", "int"), ("condition_text", "string"),
    ("condition_code", "int"), ("uv", "double"), ("batch_id", "string"),
]
LOCATION_TYPES = [
    ("location_id", "string"), ("name", "string"), ("region", "string"), ("country", "string"),
    ("latitude", "double"), ("longitude", "double"), ("timezone_id", "string"), ("localtime_epoch", "bigint"),
]


def typed_cast(c, sql_type: str):
    """A plain cast: valid input converts, NULL stays NULL, anything else fails the job."""
    return F.col(c).cast(sql_type) if isinstance(c, str) else c.cast(sql_type)


def strict_date(name: str) -> Column:
    """A text column as DATE: ``yyyy-MM-dd`` converts, NULL stays NULL, anything else fails the job."""
    text = F.col(name)
    wrong = F.raise_error(F.concat(F.lit(f"{name} holds no date: "), text)).cast("date")
    return F.when(text.isNull() | text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.cast("date")).otherwise(wrong)


def _typed(df: DataFrame, types, as_of: _dt.datetime, extra=()) -> DataFrame:
    cols = [typed_cast(name, t).alias(name) for name, t in types]
    cols += list(extra)
    cols.append(F.lit(as_of).cast("timestamp_ntz").alias("load_dt"))
    return df.select(*cols)


def l1_current(l0_current: DataFrame, as_of: _dt.datetime) -> DataFrame:
    return _typed(l0_current, CURRENT_TYPES, as_of)


def l1_forecast(l0_forecast: DataFrame, as_of: _dt.datetime) -> DataFrame:
    return _typed(l0_forecast, FORECAST_TYPES, as_of)


def l1_location(l0_location: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """The stored local time is carried as ``yyyy-MM-dd HH:mm:ss`` text; the time zone is
    text and never applied."""
    localtime = F.date_format(F.col("localtime"), "yyyy-MM-dd HH:mm:ss").alias("localtime")
    return _typed(l0_location, LOCATION_TYPES, as_of,
                  extra=(localtime, F.col("batch_id").cast("string").alias("batch_id")))
