"""Dashboard and alert-report jobs over the stored marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.jobs.common import d, table
from meteoflow.plans import reports as R

ALERTS_EXEC_DATE = "2025-03-24"
DASHBOARD_AS_OF = "2025-03-30"


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.temperature_trend(table(spark, data_dir, "mart_temperature_stats"))


def top_cities_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_cities_recent(table(spark, data_dir, "mart_temperature_stats"), d(DASHBOARD_AS_OF))


def temperature_fluctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.temperature_fluctuation(table(spark, data_dir, "mart_temperature_stats"))


def heat_alert_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.heat_alert_count(table(spark, data_dir, "mart_temperature_stats"))


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.week_over_week(table(spark, data_dir, "mart_temperature_stats"))


def upcoming_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.upcoming_alerts(table(spark, data_dir, "mart_weather_alerts"), d(ALERTS_EXEC_DATE))


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The digest's alert lines for the run date, numbered by date and input order."""
    return R.alert_digest_lines(upcoming_alerts(spark, data_dir))


def alert_digest_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole digest as one text."""
    return R.alert_digest_text(upcoming_alerts(spark, data_dir), d(ALERTS_EXEC_DATE))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ROUND2 = "round(CAST(printf('%.14e', {x}) AS DECIMAL(38,20)), 2)::DOUBLE"

TREND_SERIES_SQL = """
SELECT location_id, avg_temp_c, date_range_start FROM mart_temperature_stats
ORDER BY location_id ASC NULLS LAST, date_range_start ASC NULLS LAST"""

TOP_FIVE_RECENT_SQL = ("SELECT location_id, " + _ROUND2.format(x="avg(avg_temp_c)") + " AS avg_temperature "
                       "FROM mart_temperature_stats WHERE date_range_start >= DATE '2025-03-30' - INTERVAL 7 DAY "
                       "GROUP BY location_id ORDER BY avg_temperature DESC NULLS FIRST, location_id ASC NULLS LAST "
                       "LIMIT 5")

FLUCTUATION_SERIES_SQL = ("SELECT location_id, date_range_start, "
                          + _ROUND2.format(x="max_temp_c - min_temp_c") + " AS fluctuation_c "
                          "FROM mart_temperature_stats ORDER BY location_id ASC NULLS LAST, "
                          "date_range_start ASC NULLS LAST")

HOT_RANGE_COUNTS_SQL = """
SELECT location_id, count(*) AS heat_alert_days FROM mart_temperature_stats WHERE max_temp_c > 35
GROUP BY location_id ORDER BY heat_alert_days DESC"""

ALERTS_FROM_RUN_DATE_SQL = """
SELECT location_id, date, maxtemp_c, totalprecip_mm, maxwind_kph, alert_extreme_heat, alert_storm
FROM mart_weather_alerts WHERE date >= DATE '2025-03-24' ORDER BY location_id, date"""

# Reference SQL for the jobs above, keyed by job name.
REFERENCE_SQL: dict[str, str] = {
    "temperature_trend": TREND_SERIES_SQL,
    "top_cities_recent": TOP_FIVE_RECENT_SQL,
    "temperature_fluctuation": FLUCTUATION_SERIES_SQL,
    "heat_alert_count": HOT_RANGE_COUNTS_SQL,
    "upcoming_alerts": ALERTS_FROM_RUN_DATE_SQL,
}
