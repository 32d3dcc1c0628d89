"""The five marts.  Each takes typed inputs and returns the rows the model publishes.

Incremental marts take ``existing`` (the stored table, or None for a full build).  The
high-water mark is one aggregate collected to the driver, so the delta filter is a
literal the scan can use.  A delta dated after the mark shares no key with stored rows, so it
is appended; only the hottest-day mart has to merge by key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.scalars import (HEAT_MAX_TEMP_C, HIGH_WATER_FLOOR, STORM_PRECIP_MM, STORM_WIND_KPH,
                                         any_true, date_span, heat_flag, round_difference, storm_flag,
                                         three_way_compare)
from meteoflow.operators.joins import salted_join
from meteoflow.operators.merge import append_newer, high_water_mark, merge_incremental

HIGHEST_KEYS = ("location_id", "date")
ALERT_KEYS = ("location_id", "date")


def _run_time(as_of: _dt.datetime):
    return F.lit(as_of).cast("timestamp_ntz")


def after_mark(df: DataFrame, column: str, mark) -> DataFrame:
    """Rows strictly after the mark; NULL never passes."""
    return df.where(F.col(column) > F.lit(mark))


# ---------------------------------------------------------------- temperature statistics

def temperature_statistics_build(forecast: DataFrame, as_of: _dt.datetime,
                                 mark=HIGH_WATER_FLOOR) -> DataFrame:
    """Per location over forecast rows dated after ``mark``: lowest minimum, highest maximum
    and mean average in °C and °F, the date range, its inclusive span and max minus min.
    A grouped aggregate with partial aggregation, so a hot location is combined map-side."""
    rows = after_mark(forecast, "date", mark)
    agg = rows.groupBy("location_id").agg(
        F.min("mintemp_c").alias("min_temp_c"),
        F.max("maxtemp_c").alias("max_temp_c"),
        F.avg("avgtemp_c").alias("avg_temp_c"),
        F.min("mintemp_f").alias("min_temp_f"),
        F.max("maxtemp_f").alias("max_temp_f"),
        F.avg("avgtemp_f").alias("avg_temp_f"),
        F.min("date").alias("date_range_start"),
        F.max("date").alias("date_range_end"),
    )
    return agg.select(
        "location_id", "min_temp_c", "max_temp_c", "avg_temp_c", "min_temp_f", "max_temp_f", "avg_temp_f",
        "date_range_start", "date_range_end",
        date_span(F.col("date_range_start"), F.col("date_range_end")).alias("total_days"),
        (F.col("max_temp_c") - F.col("min_temp_c")).alias("temperature_variation_c"),
        (F.col("max_temp_f") - F.col("min_temp_f")).alias("temperature_variation_f"),
        _run_time(as_of).alias("load_process_dt"),
    )


def temperature_statistics(forecast: DataFrame, as_of: _dt.datetime, existing: DataFrame | None = None) -> DataFrame:
    """Full build (``existing=None``) or incremental run on top of the stored mart: the
    mark is the stored maximum ``date_range_end``; one mark serves every location."""
    mark = high_water_mark(existing, "date_range_end", HIGH_WATER_FLOOR)
    delta = temperature_statistics_build(forecast, as_of, mark)
    return append_newer(existing, delta)


# ---------------------------------------------------------------- highest temperature

def highest_temperature_build(forecast: DataFrame, as_of: _dt.datetime, strict: bool = False) -> DataFrame:
    """Per location the hottest forecast row: ``maxtemp_c`` descending with NULL first (as
    the source database sorts it; ``strict`` puts NULL last), ties to the earliest date
    with a NULL date last.

    Expressed as a max over an ordering struct instead of a ranking window, so the top row
    is found with partial aggregation and a hot location never lands in one sort.
    """
    t = F.col("maxtemp_c")
    d = F.col("date")
    null_rank = t.isNotNull() if strict else t.isNull()
    order = F.struct(
        null_rank.alias("k0"),
        t.alias("k1"),
        d.isNotNull().alias("k2"),
        (-F.datediff(d, F.lit(_dt.date(1970, 1, 1)))).alias("k3"),
    )
    best = forecast.groupBy("location_id").agg(F.max(F.struct(order.alias("o"), d.alias("date"), t.alias("maxtemp_c"))).alias("b"))
    return best.select("location_id", F.col("b.date").alias("date"), F.col("b.maxtemp_c").alias("maxtemp_c"),
                       _run_time(as_of).alias("load_process_dt"))


def highest_temperature(forecast: DataFrame, as_of: _dt.datetime, existing: DataFrame | None = None,
                        strict: bool = False) -> DataFrame:
    """Full build or a later run merged by ``(location_id, date)``: a location whose record
    moved keeps its former record day as well.  The typed view restamps ``load_dt`` with
    the query time, so the load-time filter of a later run lets every row through."""
    delta = highest_temperature_build(forecast, as_of, strict)
    return merge_incremental(existing, delta, HIGHEST_KEYS)


# ---------------------------------------------------------------- temperature comparison

def temperature_comparison_build(current: DataFrame, forecast: DataFrame, as_of: _dt.datetime,
                                 mark=HIGH_WATER_FLOOR, strict: bool = False) -> DataFrame:
    """Every observation paired with every forecast day of its location (dated after
    ``mark`` on both sides): the rounded difference and a label from the unrounded values.

    The pairing is many-to-many on the location alone, so it goes through
    :func:`salted_join`, which splits hot locations across tasks.  ``strict`` also joins
    on the date and labels NULL comparisons NULL.
    """
    cur = after_mark(current, "date", mark).select(
        "location_id", F.col("date").alias("current_date"), F.col("temp_c").alias("current_temp_c"))
    fc = after_mark(forecast, "date", mark).select(
        "location_id", F.col("date").alias("forecast_date"), F.col("avgtemp_c").alias("forecast_temp_c"))
    if strict:
        pairs = salted_join(cur.withColumn("_d", F.col("current_date")),
                            fc.withColumn("_d", F.col("forecast_date")), ["location_id", "_d"]).drop("_d")
    else:
        pairs = salted_join(cur, fc, ["location_id"])
    return pairs.select(
        "location_id", "current_date", "forecast_date", "current_temp_c", "forecast_temp_c",
        round_difference(F.col("current_temp_c"), F.col("forecast_temp_c")).alias("difference_temp_c"),
        three_way_compare(F.col("current_temp_c"), F.col("forecast_temp_c"), strict).alias("comparison"),
        _run_time(as_of).alias("load_process_dt"),
    )


def temperature_comparison(current: DataFrame, forecast: DataFrame, as_of: _dt.datetime,
                           existing: DataFrame | None = None, strict: bool = False) -> DataFrame:
    """Full build or incremental run: the mark is the stored maximum ``forecast_date`` and
    cuts both inputs.  The delta is never de-duplicated."""
    mark = high_water_mark(existing, "forecast_date", HIGH_WATER_FLOOR)
    delta = temperature_comparison_build(current, forecast, as_of, mark, strict)
    return append_newer(existing, delta)


def same_day_comparison(current: DataFrame, forecast: DataFrame) -> DataFrame:
    """Each observation against each forecast of the same location and the same non-NULL
    date, labelled Higher, Lower or Equal (a NULL side counts as Equal)."""
    cur = current.where(F.col("date").isNotNull()).select("location_id", "date", F.col("temp_c").alias("current_temp_c"))
    fc = forecast.where(F.col("date").isNotNull()).select("location_id", "date", F.col("avgtemp_c").alias("forecast_temp_c"))
    pairs = salted_join(cur, fc, ["location_id", "date"])
    return pairs.select("location_id", "date", "current_temp_c", "forecast_temp_c",
                        three_way_compare(F.col("current_temp_c"), F.col("forecast_temp_c")).alias("comparison"))


# ---------------------------------------------------------------- weather alerts

def alert_flags(df: DataFrame, heat_c: float = HEAT_MAX_TEMP_C, precip_mm: float = STORM_PRECIP_MM,
                wind_kph: float = STORM_WIND_KPH) -> DataFrame:
    """Add ``alert_extreme_heat`` and ``alert_storm`` by strict comparisons under
    three-valued logic (never coalesced) and keep rows where either flag is true."""
    flagged = df.withColumns({
        "alert_extreme_heat": heat_flag(F.col("maxtemp_c"), heat_c),
        "alert_storm": storm_flag(F.col("totalprecip_mm"), F.col("maxwind_kph"), precip_mm, wind_kph),
    })
    return flagged.where(any_true(F.col("alert_extreme_heat"), F.col("alert_storm")))


def weather_alerts_build(forecast: DataFrame, as_of: _dt.datetime, mark=None, **thresholds) -> DataFrame:
    rows = forecast if mark is None else after_mark(forecast, "date", mark)
    flagged = alert_flags(rows.select("location_id", "date", "maxtemp_c", "totalprecip_mm", "maxwind_kph"),
                          **thresholds)
    return flagged.withColumn("load_process_dt", _run_time(as_of))


def weather_alerts(forecast: DataFrame, as_of: _dt.datetime, existing: DataFrame | None = None,
                   **thresholds) -> DataFrame:
    """Full build over every forecast row (NULL dates included), or an incremental run
    after the latest stored alert date; stale alerts at or before the mark stay."""
    mark = None if existing is None else high_water_mark(existing, "date", HIGH_WATER_FLOOR)
    delta = weather_alerts_build(forecast, as_of, mark, **thresholds)
    return append_newer(existing, delta)


# ---------------------------------------------------------------- city comparison

def city_temperature_comparison(forecast: DataFrame, current: DataFrame, location: DataFrame,
                                as_of: _dt.datetime) -> DataFrame:
    """All-time means per city *name*: forecast maximum, minimum and average beside the
    observed temperature.  Both sides join the dimension (orphans drop out; a location
    listed twice counts twice) and are aggregated before the final left join, so the
    join sees one row per name on each side."""
    names = location.select("location_id", "name")
    fc = (forecast.select("location_id", "maxtemp_c", "mintemp_c", "avgtemp_c").join(names, "location_id")
          .groupBy("name")
          .agg(F.avg("maxtemp_c").alias("avg_max_temp_c"), F.avg("mintemp_c").alias("avg_min_temp_c"),
               F.avg("avgtemp_c").alias("avg_forecast_temp_c")))
    cur = (current.select("location_id", "temp_c").join(names, "location_id")
           .groupBy("name").agg(F.avg("temp_c").alias("avg_current_temp_c")))
    return fc.join(cur, "name", "left").select(
        "name", "avg_current_temp_c", "avg_max_temp_c", "avg_min_temp_c", "avg_forecast_temp_c",
        _run_time(as_of).alias("load_dt"))
