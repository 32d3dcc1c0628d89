"""Keyed replacement of rows: upserts, ordered batch loads and incremental merges.

All of these are set operations (anti-join plus union), so they run as ordinary
shuffled joins; the key tables they join against hold one row per key.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.coerce import DATE_TEXT, parse_minute_text
from meteoflow.functions.scalars import nan_to_null

DAY_KEYS = ("location_id", "date")
DIMENSION_KEYS = ("location_id",)


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Delete target rows whose key equals a batch key, then insert the whole batch.

    Equality is plain, so a NULL in a key never matches and such rows stay.  Duplicate
    keys inside the batch all survive.  The result has the target's columns and order.
    """
    keys = list(keys)
    batch_keys = batch.where(~_any_null(keys)).select(*keys).distinct()
    survivors = target.join(batch_keys, keys, "left_anti")
    return survivors.unionByName(batch.select(*target.columns))


def newest_rows_per_key(rows: DataFrame, keys: Sequence[str] = DAY_KEYS,
                        order_col: str = "snapshot_date") -> DataFrame:
    """Rows whose ``order_col`` is the newest of their key, all of them when several tie;
    rows with a NULL key part are kept as they are."""
    keys = list(keys)
    keyed = rows.where(~_any_null(keys))
    newest = keyed.groupBy(*keys).agg(F.max(order_col).alias("_newest"))
    kept = (keyed.join(newest, keys, "inner").where(F.col(order_col) == F.col("_newest")).drop("_newest"))
    return kept.unionByName(rows.where(_any_null(keys)))


def merge_incremental(existing: DataFrame | None, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incremental model merge: with no existing table the delta is the table; otherwise
    existing rows whose key equals a delta key are removed and the delta is appended."""
    if existing is None:
        return delta
    keys = list(keys)
    delta_keys = delta.where(~_any_null(keys)).select(*keys).distinct()
    survivors = existing.join(delta_keys, keys, "left_anti")
    return append_newer(survivors, delta)


def append_newer(existing: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Stored rows in the delta's columns, then the delta, which must share no key with them.
    Added columns are NULL in stored rows, dropped ones vanish and retyped ones are cast."""
    if existing is None:
        return delta
    have = set(existing.columns)
    return existing.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in delta.schema.fields
    ]).unionByName(delta)


def high_water_mark(existing: DataFrame | None, column: str, floor=_dt.date(2000, 1, 1)):
    """The largest ``column`` value of a stored table, or ``floor`` when it has no rows.

    One small aggregate reaches the driver, so the mark becomes a literal and the filter
    built from it can be pushed into the scan.
    """
    if existing is None:
        return floor
    value = existing.agg(F.max(column).alias("m")).first()["m"]
    return floor if value is None else value


def _whole_to_int(c: Column) -> Column:
    c = nan_to_null(c)
    return F.when(c == F.floor(c), c.try_cast("int"))


def type_staged_forecast(staged: DataFrame, load_dt: _dt.datetime, keep_snapshot: bool = True) -> DataFrame:
    """Staged forecast text and doubles to the L0 types: date text to DATE (NULL if it does
    not parse), NaN to NULL, whole-number doubles to INT; ``load_dt`` becomes the load time."""
    dbl = ["maxtemp_c", "maxtemp_f", "mintemp_c", "mintemp_f", "avgtemp_c", "avgtemp_f", "maxwind_mph",
           "maxwind_kph", "totalprecip_mm", "totalprecip_in", "totalsnow_cm", "avgvis_km", "avgvis_miles"]
    ints = ["avghumidity", "daily_chance_of_rain", "daily_chance_of_snow", "condition_code"]
    ordered = ["location_id", "date", "date_epoch", "maxtemp_c", "maxtemp_f", "mintemp_c", "mintemp_f",
               "avgtemp_c", "avgtemp_f", "maxwind_mph", "maxwind_kph", "totalprecip_mm", "totalprecip_in",
               "totalsnow_cm", "avgvis_km", "avgvis_miles", "avghumidity", "daily_will_it_rain",
               "daily_chance_of_rain", "daily_will_it_snow", "daily_chance_of_snow", "condition_text",
               "condition_code", "uv", "batch_id", "load_dt"]
    built = {
        "location_id": F.col("location_id").cast("string"),
        "date": _parse_staged_date(F.col("date")),
        "date_epoch": F.col("date_epoch").cast("bigint"),
        "daily_will_it_rain": F.col("daily_will_it_rain").cast("boolean"),
        "daily_will_it_snow": F.col("daily_will_it_snow").cast("boolean"),
        "condition_text": F.col("condition_text").cast("string"),
        "uv": nan_to_null(F.col("uv").cast("double")),
        "batch_id": F.col("batch_id").cast("string"),
        "load_dt": F.lit(load_dt).cast("timestamp_ntz"),
    }
    for c in dbl:
        built[c] = nan_to_null(F.col(c).cast("double"))
    for c in ints:
        built[c] = _whole_to_int(F.col(c).cast("double"))
    out = [built[c].alias(c) for c in ordered]
    if keep_snapshot:
        out.append(F.col("snapshot_date"))
    return staged.select(*out)


def type_staged_current(staged: DataFrame, load_dt: _dt.datetime, keep_snapshot: bool = True) -> DataFrame:
    out = [
        F.col("location_id").cast("string").alias("location_id"),
        _parse_staged_date(F.col("date")).alias("date"),
        parse_minute_text(F.col("last_updated")).alias("last_updated"),
        nan_to_null(F.col("temp_c").cast("double")).alias("temp_c"),
        nan_to_null(F.col("temp_f").cast("double")).alias("temp_f"),
        F.col("is_day").cast("boolean").alias("is_day"),
        F.col("condition_text").cast("string").alias("condition_text"),
        _whole_to_int(F.col("condition_code").cast("double")).alias("condition_code"),
        F.col("batch_id").cast("string").alias("batch_id"),
        F.lit(load_dt).cast("timestamp_ntz").alias("load_dt"),
    ]
    if keep_snapshot:
        out.append(F.col("snapshot_date"))
    return staged.select(*out)


def type_staged_location(staged: DataFrame, load_dt: _dt.datetime, keep_snapshot: bool = True) -> DataFrame:
    out = [
        F.col("location_id").cast("string").alias("location_id"),
        F.col("name").cast("string").alias("name"),
        F.col("region").cast("string").alias("region"),
        F.col("country").cast("string").alias("country"),
        nan_to_null(F.col("latitude").cast("double")).alias("latitude"),
        nan_to_null(F.col("longitude").cast("double")).alias("longitude"),
        F.col("timezone_id").cast("string").alias("timezone_id"),
        F.col("localtime_epoch").cast("bigint").alias("localtime_epoch"),
        parse_minute_text(F.col("localtime")).alias("localtime"),
        F.col("batch_id").cast("string").alias("batch_id"),
        F.lit(load_dt).cast("timestamp_ntz").alias("load_dt"),
    ]
    if keep_snapshot:
        out.append(F.col("snapshot_date"))
    return staged.select(*out)


def _parse_staged_date(c: Column) -> Column:
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-M-d"))


STAGED_TYPERS = {
    "forecast": type_staged_forecast,
    "current": type_staged_current,
    "location": type_staged_location,
}
