"""Jobs over staged batches and L0 tables: typing, keyed loads, schema evolution,
staged reads and writes, backfills, restarts and snapshot writing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions.scalars import nan_to_null
from meteoflow.jobs.common import d, documents, stored_table, table
from meteoflow.operators.merge import (DAY_KEYS, DIMENSION_KEYS, STAGED_TYPERS, newest_rows_per_key,
                                       type_staged_forecast, type_staged_location)
from meteoflow.operators.quality import l0_checks, run_suite
from meteoflow.plans.daily import backfill, flatten_current_documents, replace_in_table, usable_deliveries
from meteoflow.plans.marts import alert_flags
from meteoflow.plans.views import strict_date
from meteoflow.session import new_batch_id, run_clock, scratch_path
from meteoflow.sources import snapshots as S
from meteoflow.sources.staged import read_staged, read_staged_batch as _read_staged_batch, write_staged
from meteoflow.sources.warehouse import evolve_schema, load_batches, schema_rows

log = logging.getLogger(__name__)

STAGE_FORECAST_DDL = (
    "location_id string, date string, date_epoch bigint, maxtemp_c double, maxtemp_f double, mintemp_c double, "
    "mintemp_f double, avgtemp_c double, avgtemp_f double, maxwind_mph double, maxwind_kph double, "
    "totalprecip_mm double, totalprecip_in double, totalsnow_cm double, avgvis_km double, avgvis_miles double, "
    "avghumidity double, daily_will_it_rain boolean, daily_chance_of_rain double, daily_will_it_snow boolean, "
    "daily_chance_of_snow double, condition_text string, condition_code double, uv double, batch_id string, "
    "load_dt string, snapshot_date string")


def _loaded(spark: SparkSession, data_dir: str, name: str, batch: DataFrame, keys) -> DataFrame:
    """The stored L0 table after the keyed replacement; the L0 gate runs afterwards and failures are logged."""
    tables = {t: table(spark, data_dir, t) for t in ("l0_forecast", "l0_current", "l0_location")}
    columns = tables[name].columns
    tables[name] = replace_in_table(spark, stored_table(spark, data_dir, name, "staged_loads"), batch, keys)
    for check in run_suite(spark, tables, l0_checks()).where("status = 'fail'").collect():
        log.warning("%s.%s fails %s: %s", check.table_name, check.column_name, check.check_name, check.failures)
    return tables[name].select(*columns)


def _staged_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Staged rows typed for L0, only those of the newest day of each key; a day staged twice counts once."""
    staged = STAGED_TYPERS[name](table(spark, data_dir, f"stage_{name}").dropDuplicates(), run_clock())
    return newest_rows_per_key(staged, DIMENSION_KEYS if name == "location" else DAY_KEYS).drop("snapshot_date")


def load_forecast_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged forecast day applied to L0 in snapshot order, keyed by (location_id, date)."""
    return _loaded(spark, data_dir, "l0_forecast", _staged_rows(spark, data_dir, "forecast"), DAY_KEYS)


def load_current_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged day of observations applied to L0 in snapshot order, keyed by (location_id, date)."""
    return _loaded(spark, data_dir, "l0_current", _staged_rows(spark, data_dir, "current"), DAY_KEYS)


def load_location_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged location day applied to the dimension in snapshot order, keyed by location_id."""
    return _loaded(spark, data_dir, "l0_location", _staged_rows(spark, data_dir, "location"), DIMENSION_KEYS)


def upsert_by_day(spark: SparkSession, data_dir: str, day: str = "2025-05-31") -> DataFrame:
    """One staged forecast day replacing L0 rows by (location_id, date)."""
    staged = table(spark, data_dir, "stage_forecast")
    batch = type_staged_forecast(_read_staged_batch(staged, day).dropDuplicates(), run_clock(), keep_snapshot=False)
    return replace_in_table(spark, stored_table(spark, data_dir, "l0_forecast", "day_upserts"), batch, DAY_KEYS).select(*batch.columns)


def upsert_dimension(spark: SparkSession, data_dir: str, day: str = "2025-06-14") -> DataFrame:
    """One staged location day replacing dimension rows by location_id."""
    staged = table(spark, data_dir, "stage_location")
    batch = type_staged_location(_read_staged_batch(staged, day).dropDuplicates(), run_clock(), keep_snapshot=False)
    return replace_in_table(spark, stored_table(spark, data_dir, "l0_location", "day_upserts"), batch, DIMENSION_KEYS)


def evolve_table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The L0 forecast schema reconciled with the staged batch's columns."""
    target = table(spark, data_dir, "l0_forecast").schema
    batch = table(spark, data_dir, "stage_forecast").schema
    rows = schema_rows(evolve_schema(target, batch))
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def read_staged_batch(spark: SparkSession, data_dir: str, day: str = "2025-06-01") -> DataFrame:
    """One staged forecast day read with a declared schema; NaN stays NaN until load."""
    staged = spark.read.schema(STAGE_FORECAST_DDL).parquet(f"{data_dir.rstrip('/')}/stage_forecast.parquet")
    return _read_staged_batch(staged, day)


def write_staged_parquet(spark: SparkSession, data_dir: str, day: str = "2025-06-01") -> DataFrame:
    """Write every staged forecast row by snapshot day, write one day again, read all back."""
    staged = table(spark, data_dir, "stage_forecast")
    root = scratch_path(spark, "staged-forecast")
    write_staged(staged, root)
    write_staged(staged.where(F.col("snapshot_date") == day), root)
    return read_staged(spark, root)


def typed_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged date text cast to DATE with a plain cast that fails on bad text."""
    staged = table(spark, data_dir, "stage_forecast")
    return staged.select("location_id", strict_date("snapshot_date").alias("snapshot_date"),
                         strict_date("date").alias("date_value"))


def threshold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged forecast rows flagged for heat or storm, keeping rows with a true flag."""
    staged = table(spark, data_dir, "stage_forecast").select(
        "location_id", "date", "snapshot_date",
        *[nan_to_null(F.col(c)).alias(c) for c in ("maxtemp_c", "totalprecip_mm", "maxwind_kph")])
    return alert_flags(staged)


def _backfill(spark: SparkSession, data_dir: str, name: str, start: str, end: str | None) -> DataFrame:
    columns = table(spark, data_dir, f"l0_{name}").columns
    return backfill(documents(spark, data_dir), stored_table(spark, data_dir, f"l0_{name}", "backfills"), name, d(start),
                    d(end) if end else None, new_batch_id(), run_clock(), scratch_path(spark, "backfill")).select(*columns)


def backfill_snapshot_range(spark: SparkSession, data_dir: str, start: str = "2025-06-15",
                            end: str | None = "2025-06-30") -> DataFrame:
    """Raw documents of every day in the range, applied to L0 forecast as one batch."""
    return _backfill(spark, data_dir, "forecast", start, end)


def backfill_current_range(spark: SparkSession, data_dir: str, start: str = "2025-06-15",
                           end: str | None = "2025-06-30") -> DataFrame:
    """Raw documents of every day in the range, applied to the L0 observations as one batch."""
    return _backfill(spark, data_dir, "current", start, end)


def backfill_location_range(spark: SparkSession, data_dir: str, start: str = "2025-06-15",
                            end: str | None = "2025-06-30") -> DataFrame:
    """Raw documents of every day in the range, applied to the L0 location dimension as one batch."""
    return _backfill(spark, data_dir, "location", start, end)


def resume_staged_load(spark: SparkSession, data_dir: str, stop_after: str = "2025-06-05") -> DataFrame:
    """A staged forecast load stopped after one day and restarted: finished days are listed
    and skipped, so the final table equals one uninterrupted load."""
    name = stored_table(spark, data_dir, "l0_forecast", "resumed_loads")
    staged, load_dt = table(spark, data_dir, "stage_forecast"), run_clock()
    for stop in (stop_after, None):
        load_batches(spark, name, staged, type_staged_forecast, load_dt, stop_after=stop)
    return spark.table(name).select(*table(spark, data_dir, "l0_forecast").columns)


def rejected_city_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """City records that loading rejects, each with the document it came in, for the feed's owner."""
    return S.rejected_city_records(documents(spark, data_dir))


def write_city_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """L0 current rows nested back into city-keyed daily documents."""
    return S.city_snapshot_documents(table(spark, data_dir, "l0_current"))


def snapshot_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations written as raw snapshot files, one per document, and flattened from these files."""
    files = S.write_snapshot_files(write_city_snapshots(spark, data_dir), scratch_path(spark, "snapshot-files"))
    rows = flatten_current_documents(usable_deliveries(files), new_batch_id(), run_clock())
    return rows.drop("object_name", "batch_id", "load_dt")


def quarantine_snapshot_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw documents written aside unchanged, each with the reason."""
    return S.quarantine_documents(documents(spark, data_dir), scratch_path(spark, "quarantine"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FORECAST_DOUBLES = ["maxtemp_c", "maxtemp_f", "mintemp_c", "mintemp_f", "avgtemp_c", "avgtemp_f", "maxwind_mph",
                     "maxwind_kph", "totalprecip_mm", "totalprecip_in", "totalsnow_cm", "avgvis_km", "avgvis_miles"]
_FORECAST_COLUMNS = ["location_id", "date", "date_epoch"] + _FORECAST_DOUBLES + [
    "avghumidity", "daily_will_it_rain", "daily_chance_of_rain", "daily_will_it_snow", "daily_chance_of_snow",
    "condition_text", "condition_code", "uv", "batch_id"]
_CURRENT_COLUMNS = ["location_id", "date", "last_updated", "temp_c", "temp_f", "is_day", "condition_text",
                    "condition_code", "batch_id"]
_LOCATION_COLUMNS = ["location_id", "name", "region", "country", "latitude", "longitude", "timezone_id",
                     "localtime_epoch", "localtime", "batch_id"]
_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END"
_MINUTE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}') "
           "THEN try_strptime({c}, '%Y-%m-%d %H:%M') END")
_NAN = "CASE WHEN isnan(s.{c}) THEN NULL ELSE s.{c} END"
_WHOLE = "CASE WHEN NOT isnan(s.{c}) AND s.{c} = floor(s.{c}) THEN TRY_CAST(s.{c} AS INTEGER) END"


def _typed_forecast(src: str) -> str:
    cols = [f"{_DATE.format(c='date')} AS date", "date_epoch"]
    cols += [f"{_NAN.format(c=c)} AS {c}" for c in _FORECAST_DOUBLES + ["uv"]]
    cols += [f"{_WHOLE.format(c=c)} AS {c}" for c in ("avghumidity", "daily_chance_of_rain",
                                                     "daily_chance_of_snow", "condition_code")]
    cols += ["daily_will_it_rain", "daily_will_it_snow", "condition_text", "batch_id", "snapshot_date"]
    return f"SELECT location_id, {', '.join(cols)} FROM (SELECT DISTINCT * FROM {src}) s"


def _typed_current(src: str) -> str:
    cols = [f"{_DATE.format(c='date')} AS date", f"{_MINUTE.format(c='last_updated')} AS last_updated",
            f"{_NAN.format(c='temp_c')} AS temp_c", f"{_NAN.format(c='temp_f')} AS temp_f", "is_day",
            "condition_text", f"{_WHOLE.format(c='condition_code')} AS condition_code", "batch_id", "snapshot_date"]
    return f"SELECT location_id, {', '.join(cols)} FROM (SELECT DISTINCT * FROM {src}) s"


def _typed_location(src: str) -> str:
    cols = ["name", "region", "country", f"{_NAN.format(c='latitude')} AS latitude",
            f"{_NAN.format(c='longitude')} AS longitude", "timezone_id", "localtime_epoch",
            f"{_MINUTE.format(c='localtime')} AS localtime", "batch_id", "snapshot_date"]
    return f"SELECT location_id, {', '.join(cols)} FROM (SELECT DISTINCT * FROM {src}) s"


def _ordered_loads_sql(target: str, typed: str, cols: list[str], keys: list[str]) -> str:
    """Every staged day applied in snapshot order, stated as one set expression."""
    sel = ", ".join(cols)
    ksel = ", ".join(keys)
    knn = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    kany = " OR ".join(f"{k} IS NULL" for k in keys)
    kx = " AND ".join(f"n.{k} = x.{k}" for k in keys)
    kk = " AND ".join(f"n.{k} = k.{k}" for k in keys)
    ksel_k = ", ".join(f"k.{c}" for c in cols)
    return f"""
WITH t AS ({typed}),
     keyed AS (SELECT * FROM t WHERE {knn}),
     newest AS (SELECT {ksel}, max(snapshot_date) AS s FROM keyed GROUP BY ALL)
SELECT {sel} FROM {target} x WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE {kx})
UNION ALL SELECT {ksel_k} FROM keyed k JOIN newest n ON {kk} AND k.snapshot_date = n.s
UNION ALL SELECT {sel} FROM t WHERE {kany}"""


def _one_batch_sql(target: str, typed: str, cols: list[str], keys: list[str]) -> str:
    sel = ", ".join(cols)
    knn = " AND ".join(f"b.{k} IS NOT NULL" for k in keys)
    kx = " AND ".join(f"b.{k} = x.{k}" for k in keys)
    return f"""
WITH b AS ({typed})
SELECT {sel} FROM {target} x WHERE NOT EXISTS (SELECT 1 FROM b WHERE {knn} AND {kx})
UNION ALL SELECT {sel} FROM b"""


FORECAST_LOADS_SQL = _ordered_loads_sql("l0_forecast", _typed_forecast("stage_forecast"), _FORECAST_COLUMNS,
                                        ["location_id", "date"])
CURRENT_LOADS_SQL = _ordered_loads_sql("l0_current", _typed_current("stage_current"), _CURRENT_COLUMNS,
                                       ["location_id", "date"])
LOCATION_LOADS_SQL = _ordered_loads_sql("l0_location", _typed_location("stage_location"), _LOCATION_COLUMNS,
                                        ["location_id"])
FORECAST_DAY_UPSERT_SQL = _one_batch_sql(
    "l0_forecast", _typed_forecast("(SELECT * FROM stage_forecast WHERE snapshot_date = '2025-05-31')"),
    _FORECAST_COLUMNS, ["location_id", "date"])
LOCATION_DAY_UPSERT_SQL = _one_batch_sql(
    "l0_location", _typed_location("(SELECT * FROM stage_location WHERE snapshot_date = '2025-06-14')"),
    _LOCATION_COLUMNS, ["location_id"])

STAGED_DATES_CAST_SQL = """
SELECT location_id, CAST(snapshot_date AS DATE) AS snapshot_date, CAST(date AS DATE) AS date_value
FROM stage_forecast"""

STAGED_ALERT_FLAGS_SQL = """
SELECT * FROM (
  SELECT location_id, date, snapshot_date, maxtemp_c, totalprecip_mm, maxwind_kph,
         maxtemp_c > 35 AS alert_extreme_heat, (totalprecip_mm > 20 OR maxwind_kph > 15) AS alert_storm
  FROM (SELECT location_id, date, snapshot_date,
               CASE WHEN isnan(maxtemp_c) THEN NULL ELSE maxtemp_c END AS maxtemp_c,
               CASE WHEN isnan(totalprecip_mm) THEN NULL ELSE totalprecip_mm END AS totalprecip_mm,
               CASE WHEN isnan(maxwind_kph) THEN NULL ELSE maxwind_kph END AS maxwind_kph
        FROM stage_forecast))
WHERE coalesce(alert_extreme_heat, false) OR coalesce(alert_storm, false)"""

STAGED_DAY_SQL = "SELECT * FROM stage_forecast WHERE snapshot_date = '2025-06-01'"

STAGED_ROUND_TRIP_SQL = "SELECT * REPLACE (CAST(snapshot_date AS DATE) AS snapshot_date) FROM stage_forecast"

# Reference SQL for the jobs above, keyed by job name.
REFERENCE_SQL: dict[str, str] = {
    "load_forecast_batches": FORECAST_LOADS_SQL,
    "load_current_batches": CURRENT_LOADS_SQL,
    "load_location_batches": LOCATION_LOADS_SQL,
    "resume_staged_load": FORECAST_LOADS_SQL,
    "upsert_by_day": FORECAST_DAY_UPSERT_SQL,
    "upsert_dimension": LOCATION_DAY_UPSERT_SQL,
    "typed_cast": STAGED_DATES_CAST_SQL,
    "threshold_flags": STAGED_ALERT_FLAGS_SQL,
    "read_staged_batch": STAGED_DAY_SQL,
    "write_staged_parquet": STAGED_ROUND_TRIP_SQL,
}
