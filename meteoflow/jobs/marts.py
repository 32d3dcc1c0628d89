"""Jobs building the L1 views, the marts (full and incremental) and their scalar steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions.scalars import HIGH_WATER_FLOOR, date_span as _date_span, derive_units as _derive_units
from meteoflow.functions.scalars import round_difference as _round_difference, week_start as _week_start
from meteoflow.jobs.common import d, table, ts
from meteoflow.operators.merge import high_water_mark, merge_incremental
from meteoflow.plans import marts as M
from meteoflow.plans import views as VW
from meteoflow.plans.reports import ranges_since
from meteoflow.session import run_clock
from meteoflow.sources.warehouse import publish_table

L1_AS_OF = "2025-06-01 10:00:00"
FIRST_RUN_CUTOFF = "2025-03-31"


def _l1(spark, data_dir, name):
    as_of = run_clock()
    l0 = table(spark, data_dir, f"l0_{name}")
    return {"forecast": VW.l1_forecast, "current": VW.l1_current, "location": VW.l1_location}[name](l0, as_of)


def l1_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.l1_forecast(table(spark, data_dir, "l0_forecast"), ts(L1_AS_OF))


def l1_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.l1_current(table(spark, data_dir, "l0_current"), ts(L1_AS_OF))


def l1_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.l1_location(table(spark, data_dir, "l0_location"), ts(L1_AS_OF))


def temperature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_table(M.temperature_statistics(_l1(spark, data_dir, "forecast"), run_clock()), "temperature_statistics")


def temperature_statistics_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run on top of the stored statistics mart."""
    return publish_table(M.temperature_statistics(_l1(spark, data_dir, "forecast"), run_clock(),
                                            existing=table(spark, data_dir, "mart_temperature_stats")), "temperature_statistics")


def highest_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_table(M.highest_temperature(_l1(spark, data_dir, "forecast"), run_clock()), "highest_temperature")


def highest_temperature_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """First run over rows dated up to the cutoff, then a second run over all rows merged
    by (location_id, date)."""
    fc = _l1(spark, data_dir, "forecast")
    first = publish_table(M.highest_temperature(fc.where(F.col("date") <= F.lit(d(FIRST_RUN_CUTOFF))), run_clock()),
                    "highest_temperature")
    return publish_table(M.highest_temperature(fc, run_clock(), existing=first), "highest_temperature")


def temperature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.temperature_comparison(_l1(spark, data_dir, "current"), _l1(spark, data_dir, "forecast"), run_clock())


def temperature_comparison_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """First run over rows dated up to the cutoff, then an incremental run after its
    maximum forecast date."""
    cur, fc = _l1(spark, data_dir, "current"), _l1(spark, data_dir, "forecast")
    cutoff = F.col("date") <= F.lit(d(FIRST_RUN_CUTOFF))
    first = publish_table(M.temperature_comparison(cur.where(cutoff), fc.where(cutoff), run_clock()), "temperature_comparison")
    return M.temperature_comparison(cur, fc, run_clock(), existing=first)


def weather_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_table(M.weather_alerts(_l1(spark, data_dir, "forecast"), run_clock()), "weather_alerts")


def weather_alerts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_table(M.weather_alerts(_l1(spark, data_dir, "forecast"), run_clock(),
                                    existing=table(spark, data_dir, "mart_weather_alerts")), "weather_alerts")


def city_temperature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.city_temperature_comparison(_l1(spark, data_dir, "forecast"), _l1(spark, data_dir, "current"),
                                         _l1(spark, data_dir, "location"), run_clock())


def publish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the city comparison as a table twice and read it back by name."""
    for _ in range(2):
        publish_table(city_temperature_comparison(spark, data_dir), "city_temperature_comparison")
    return spark.table("city_temperature_comparison")


def merge_incremental_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """A changed alerts model (fewer columns) merged into the stored alerts mart."""
    existing = table(spark, data_dir, "mart_weather_alerts")
    mark = high_water_mark(existing, "date", HIGH_WATER_FLOOR)
    delta = (M.weather_alerts_build(_l1(spark, data_dir, "forecast"), run_clock(), mark)
             .select("location_id", "date", "maxtemp_c", "alert_extreme_heat", "alert_storm", "load_process_dt"))
    return publish_table(merge_incremental(existing, delta, M.ALERT_KEYS), "weather_alerts")


def high_water_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows strictly after the statistics mart's latest range end."""
    mark = high_water_mark(table(spark, data_dir, "mart_temperature_stats"), "date_range_end", HIGH_WATER_FLOOR)
    return M.after_mark(table(spark, data_dir, "l0_forecast"), "date", mark)


def three_way_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.same_day_comparison(table(spark, data_dir, "l0_current"), table(spark, data_dir, "l0_forecast"))


def round_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = table(spark, data_dir, "l0_forecast")
    return fc.select("location_id", "date",
                     _round_difference(F.col("maxtemp_c"), F.col("mintemp_c")).alias("diff_c"))


def date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = table(spark, data_dir, "l0_forecast").where(F.col("date").isNotNull())
    return (fc.groupBy("location_id").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
            .withColumn("span_days", _date_span(F.col("first_date"), F.col("last_date"))))


def week_start(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = table(spark, data_dir, "l0_current").select("date").where(F.col("date").isNotNull()).distinct()
    return dates.select("date", _week_start(F.col("date")).alias("week_start"))


def derive_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derive_units(table(spark, data_dir, "l0_forecast"))


def date_floor_filter(spark: SparkSession, data_dir: str, as_of: str = "2025-03-30", days: int = 7) -> DataFrame:
    stats = table(spark, data_dir, "mart_temperature_stats")
    return ranges_since(stats, d(as_of), days).select("location_id", "avg_temp_c", "date_range_start",
                                                      "date_range_end")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Rounding as the source database does it: 15 significant digits, then half away from zero.
_ROUND2 = "round(CAST(printf('%.14e', {x}) AS DECIMAL(38,20)), 2)::DOUBLE"

_FORECAST_STATS = """
SELECT location_id, min(mintemp_c) AS min_temp_c, max(maxtemp_c) AS max_temp_c, avg(avgtemp_c) AS avg_temp_c,
       min(mintemp_f) AS min_temp_f, max(maxtemp_f) AS max_temp_f, avg(avgtemp_f) AS avg_temp_f,
       min(date) AS date_range_start, max(date) AS date_range_end,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS total_days,
       max(maxtemp_c) - min(mintemp_c) AS temperature_variation_c,
       max(maxtemp_f) - min(mintemp_f) AS temperature_variation_f
FROM l0_forecast WHERE date > {mark} GROUP BY location_id"""

TEMPERATURE_STATISTICS_SQL = _FORECAST_STATS.format(mark="DATE '2000-01-01'")

TEMPERATURE_STATISTICS_AFTER_MARK_SQL = f"""
WITH delta AS ({_FORECAST_STATS.format(
    mark="(SELECT coalesce(max(date_range_end), DATE '2000-01-01') FROM mart_temperature_stats)")})
SELECT location_id, min_temp_c, max_temp_c, avg_temp_c, min_temp_f, max_temp_f, avg_temp_f, date_range_start,
       date_range_end, total_days, temperature_variation_c, temperature_variation_f
FROM mart_temperature_stats e
WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.location_id = e.location_id
                  AND d.date_range_start = e.date_range_start AND d.date_range_end = e.date_range_end)
UNION ALL SELECT * FROM delta"""

_HOTTEST = """
SELECT location_id, date, maxtemp_c FROM (
  SELECT location_id, date, maxtemp_c,
         row_number() OVER (PARTITION BY location_id ORDER BY maxtemp_c DESC NULLS FIRST, date ASC NULLS LAST) AS rn
  FROM l0_forecast {where}) WHERE rn = 1"""

HOTTEST_DAY_SQL = _HOTTEST.format(where="")

HOTTEST_DAY_SECOND_RUN_SQL = f"""
WITH first_run AS ({_HOTTEST.format(where="WHERE date <= DATE '2025-03-31'")}),
     delta AS ({_HOTTEST.format(where="")})
SELECT * FROM first_run f
WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.location_id = f.location_id AND d.date = f.date)
UNION ALL SELECT * FROM delta"""

_PAIRS = """
SELECT c.location_id, c.date AS "current_date", f.date AS forecast_date, c.temp_c AS current_temp_c,
       f.avgtemp_c AS forecast_temp_c, """ + _ROUND2.format(x="c.temp_c - f.avgtemp_c") + """ AS difference_temp_c,
       CASE WHEN c.temp_c > f.avgtemp_c THEN 'Higher' WHEN c.temp_c < f.avgtemp_c THEN 'Lower' ELSE 'Equal' END
         AS comparison
FROM l0_current c JOIN l0_forecast f ON c.location_id = f.location_id
WHERE c.date > {lo} AND f.date > {lo} {extra}"""

OBSERVED_VS_FORECAST_SQL = _PAIRS.format(lo="DATE '2000-01-01'", extra="")

OBSERVED_VS_FORECAST_SECOND_RUN_SQL = f"""
WITH first_run AS ({_PAIRS.format(lo="DATE '2000-01-01'",
                                  extra="AND c.date <= DATE '2025-03-31' AND f.date <= DATE '2025-03-31'")}),
     mark AS (SELECT coalesce(max(forecast_date), DATE '2000-01-01') AS m FROM first_run),
     delta AS ({_PAIRS.format(lo="(SELECT m FROM mark)", extra="")})
SELECT * FROM first_run r
WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.location_id = r.location_id AND d.forecast_date = r.forecast_date)
UNION ALL SELECT * FROM delta"""

_ALERTS = """
SELECT * FROM (
  SELECT location_id, date, maxtemp_c, totalprecip_mm, maxwind_kph, maxtemp_c > 35 AS alert_extreme_heat,
         (totalprecip_mm > 20 OR maxwind_kph > 15) AS alert_storm
  FROM l0_forecast {where})
WHERE coalesce(alert_extreme_heat, false) OR coalesce(alert_storm, false)"""

ALERT_DAYS_SQL = _ALERTS.format(where="")

ALERT_DAYS_AFTER_MARK_SQL = f"""
WITH delta AS ({_ALERTS.format(
    where="WHERE date > (SELECT coalesce(max(date), DATE '2000-01-01') FROM mart_weather_alerts)")})
SELECT location_id, date, maxtemp_c, totalprecip_mm, maxwind_kph, alert_extreme_heat, alert_storm
FROM mart_weather_alerts e
WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.location_id = e.location_id AND d.date = e.date)
UNION ALL SELECT * FROM delta"""

NARROWER_ALERTS_MERGE_SQL = f"""
WITH delta AS ({_ALERTS.format(
    where="WHERE date > (SELECT coalesce(max(date), DATE '2000-01-01') FROM mart_weather_alerts)")})
SELECT location_id, date, maxtemp_c, alert_extreme_heat, alert_storm FROM mart_weather_alerts e
WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.location_id = e.location_id AND d.date = e.date)
UNION ALL SELECT location_id, date, maxtemp_c, alert_extreme_heat, alert_storm FROM delta"""

AFTER_STATS_MARK_SQL = """
SELECT location_id, date, maxtemp_c, mintemp_c, avgtemp_c, batch_id FROM l0_forecast
WHERE date > (SELECT coalesce(max(date_range_end), DATE '2000-01-01') FROM mart_temperature_stats)"""

SAME_DAY_LABELS_SQL = """
SELECT c.location_id, c.date, c.temp_c AS current_temp_c, f.avgtemp_c AS forecast_temp_c,
       CASE WHEN c.temp_c > f.avgtemp_c THEN 'Higher' WHEN c.temp_c < f.avgtemp_c THEN 'Lower' ELSE 'Equal' END
         AS comparison
FROM l0_current c JOIN l0_forecast f ON c.location_id = f.location_id AND c.date = f.date"""

ROUNDED_SPREAD_SQL = ("SELECT location_id, date, " + _ROUND2.format(x="maxtemp_c - mintemp_c")
                      + " AS diff_c FROM l0_forecast")

FORECAST_SPAN_SQL = """
SELECT location_id, min(date) AS first_date, max(date) AS last_date,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS span_days
FROM l0_forecast WHERE date IS NOT NULL GROUP BY location_id"""

MONDAYS_SQL = """
SELECT DISTINCT date, CAST(date_trunc('week', date) AS DATE) AS week_start FROM l0_current WHERE date IS NOT NULL"""

UNIT_CONVERSIONS_SQL = ("SELECT location_id, date, "
                        + _ROUND2.format(x="maxtemp_c * 9.0 / 5.0 + 32.0") + " AS maxtemp_f_calc, "
                        + _ROUND2.format(x="maxwind_mph * 1.60934") + " AS kph_calc, "
                        + _ROUND2.format(x="totalprecip_mm / 25.4") + " AS precip_in_calc, "
                        + _ROUND2.format(x="avgvis_km * 0.621371") + " AS vis_miles_calc, "
                        + _ROUND2.format(x="(maxtemp_c + mintemp_c) / 2.0") + " AS avgtemp_c_calc, "
                        + "CAST(datediff('day', DATE '1970-01-01', date) AS BIGINT) * 86400 AS date_epoch_calc "
                        + "FROM l0_forecast")

RECENT_RANGES_SQL = """
SELECT location_id, avg_temp_c, date_range_start, date_range_end FROM mart_temperature_stats
WHERE date_range_start >= DATE '2025-03-30' - INTERVAL 7 DAY"""

L1_FORECAST_SQL = "SELECT * REPLACE (TIMESTAMP '2025-06-01 10:00:00' AS load_dt) FROM l0_forecast"
L1_CURRENT_SQL = "SELECT * REPLACE (TIMESTAMP '2025-06-01 10:00:00' AS load_dt) FROM l0_current"
L1_LOCATION_SQL = """
SELECT location_id, name, region, country, latitude, longitude, timezone_id, localtime_epoch,
       strftime(localtime, '%Y-%m-%d %H:%M:%S') AS localtime, batch_id, TIMESTAMP '2025-06-01 10:00:00' AS load_dt
FROM l0_location"""

# Reference SQL for the jobs above, keyed by job name.
REFERENCE_SQL: dict[str, str] = {
    "temperature_statistics": TEMPERATURE_STATISTICS_SQL,
    "temperature_statistics_incremental": TEMPERATURE_STATISTICS_AFTER_MARK_SQL,
    "highest_temperature": HOTTEST_DAY_SQL,
    "highest_temperature_incremental": HOTTEST_DAY_SECOND_RUN_SQL,
    "temperature_comparison": OBSERVED_VS_FORECAST_SQL,
    "temperature_comparison_incremental": OBSERVED_VS_FORECAST_SECOND_RUN_SQL,
    "weather_alerts": ALERT_DAYS_SQL,
    "weather_alerts_incremental": ALERT_DAYS_AFTER_MARK_SQL,
    "merge_incremental_delta": NARROWER_ALERTS_MERGE_SQL,
    "high_water_filter": AFTER_STATS_MARK_SQL,
    "three_way_compare": SAME_DAY_LABELS_SQL,
    "round_difference": ROUNDED_SPREAD_SQL,
    "date_span": FORECAST_SPAN_SQL,
    "week_start": MONDAYS_SQL,
    "derive_units": UNIT_CONVERSIONS_SQL,
    "date_floor_filter": RECENT_RANGES_SQL,
    "l1_forecast": L1_FORECAST_SQL,
    "l1_current": L1_CURRENT_SQL,
    "l1_location": L1_LOCATION_SQL,
}

# Columns that hold the run's clock and cannot be stated by SQL.
CLOCK_COLUMNS = ("load_process_dt", "load_dt")
