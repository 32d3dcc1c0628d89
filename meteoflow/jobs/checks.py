"""Quality-check and gate jobs over the L0 tables and the stored marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.jobs.common import table, ts
from meteoflow.operators import quality as Q
from meteoflow.operators.weather_specs import CONDITION_TEXTS

L0_TABLES = ("l0_current", "l0_forecast", "l0_location")
FRESHNESS_AS_OF = "2025-06-05 12:00:00"


def _l0(spark, data_dir):
    return {name: table(spark, data_dir, name) for name in L0_TABLES}


def check_not_null(spark: SparkSession, data_dir: str, column: str = "date") -> DataFrame:
    return Q.check_not_null(table(spark, data_dir, "l0_forecast"), column).select("location_id", "batch_id", "load_dt")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_unique(table(spark, data_dir, "l0_location"), "location_id")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_accepted_values(table(spark, data_dir, "l0_forecast"), "condition_text", CONDITION_TEXTS)


def check_between(spark: SparkSession, data_dir: str, lo: float = -50, hi: float = 60) -> DataFrame:
    return Q.check_between(table(spark, data_dir, "l0_forecast"), "maxtemp_c", lo, hi).select(
        "location_id", "date", "maxtemp_c")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_relationships(table(spark, data_dir, "l0_current"), "location_id",
                                 table(spark, data_dir, "l0_location"), "location_id").select(
        "location_id", "date", "batch_id")


def l0_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 34 declared L0 checks; a report row per check (a gate raises on any failure)."""
    return Q.run_suite(spark, _l0(spark, data_dir), Q.l0_checks())


def l1_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.run_suite(spark, _l0(spark, data_dir), Q.l1_checks())


def mart_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.run_suite(spark, {"mart_temperature_stats": table(spark, data_dir, "mart_temperature_stats")},
                       Q.mart_checks())


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.source_freshness(_l0(spark, data_dir), ts(FRESHNESS_AS_OF))




# ---------------------------------------------------------------- reference SQL (DuckDB)

NULL_FORECAST_DATES_SQL = "SELECT location_id, batch_id, load_dt FROM l0_forecast WHERE date IS NULL"

REPEATED_LOCATION_IDS_SQL = """
SELECT location_id, count(*) AS n_rows FROM l0_location WHERE location_id IS NOT NULL
GROUP BY location_id HAVING count(*) > 1"""

UNKNOWN_CONDITIONS_SQL = """
SELECT condition_text AS value, count(*) AS n_rows FROM l0_forecast
WHERE condition_text IS NOT NULL AND condition_text NOT IN ('Clear', 'Few clouds', 'Broken clouds', 'Overcast',
  'Mist', 'Light showers', 'Steady rain', 'Downpour', 'Thundery spells', 'Sleet', 'Light snow', 'Heavy snow')
GROUP BY condition_text"""

MAXTEMP_OUT_OF_RANGE_SQL = """
SELECT location_id, date, maxtemp_c FROM l0_forecast
WHERE maxtemp_c IS NOT NULL AND (isnan(maxtemp_c) OR maxtemp_c < -50 OR maxtemp_c > 60)"""

ORPHAN_OBSERVATIONS_SQL = """
SELECT c.location_id, c.date, c.batch_id FROM l0_current c
WHERE c.location_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM l0_location l WHERE l.location_id = c.location_id)"""

L1_GATE_SQL = """
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
  SELECT 'l0_current' AS table_name, 'location_id' AS column_name, 'not_null' AS check_name,
         count(*) FILTER (WHERE location_id IS NULL) AS failures FROM l0_current
  UNION ALL SELECT 'l0_forecast', 'location_id', 'not_null', count(*) FILTER (WHERE location_id IS NULL)
         FROM l0_forecast
  UNION ALL SELECT 'l0_forecast', 'location_id', 'relationships', count(*) FROM l0_forecast f
         WHERE f.location_id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM l0_location l WHERE l.location_id = f.location_id)
  UNION ALL SELECT 'l0_location', 'location_id', 'not_null', count(*) FILTER (WHERE location_id IS NULL)
         FROM l0_location
  UNION ALL SELECT 'l0_location', 'location_id', 'unique', count(*) FROM (
         SELECT location_id FROM l0_location WHERE location_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"""

MART_GATE_SQL = """
SELECT 'mart_temperature_stats' AS table_name, 'location_id' AS column_name, 'not_null' AS check_name,
       count(*) FILTER (WHERE location_id IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE location_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM mart_temperature_stats"""

LOAD_AGE_SQL = """
SELECT table_name, max_load_dt, age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END
         AS status
FROM (SELECT table_name, max_load_dt,
             (epoch_us(TIMESTAMP '2025-06-05 12:00:00') - epoch_us(max_load_dt)) / 3600000000.0 AS age_hours
      FROM (SELECT 'l0_current' AS table_name, max(load_dt) AS max_load_dt FROM l0_current
            UNION ALL SELECT 'l0_forecast', max(load_dt) FROM l0_forecast
            UNION ALL SELECT 'l0_location', max(load_dt) FROM l0_location))"""

# Reference SQL for the jobs above, keyed by job name.
REFERENCE_SQL: dict[str, str] = {
    "check_not_null": NULL_FORECAST_DATES_SQL,
    "check_unique": REPEATED_LOCATION_IDS_SQL,
    "check_accepted_values": UNKNOWN_CONDITIONS_SQL,
    "check_between": MAXTEMP_OUT_OF_RANGE_SQL,
    "check_relationships": ORPHAN_OBSERVATIONS_SQL,
    "l1_quality_gate": L1_GATE_SQL,
    "mart_quality_gate": MART_GATE_SQL,
    "source_freshness": LOAD_AGE_SQL,
}
