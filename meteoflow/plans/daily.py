"""Raw documents to staged rows, L0 loads, backfills and the daily run.

The daily run is one Spark application: set rejected documents aside, flatten and stage the
others, replace their keys in L0, check it, build the L1 views and the five marts, check again
and write the alert digest.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators import quality as Q
from meteoflow.operators.flatten import city_records, flatten_with_spec, is_usable, parse_documents
from meteoflow.operators.merge import DAY_KEYS, DIMENSION_KEYS, STAGED_TYPERS, newest_rows_per_key, upsert
from meteoflow.operators.weather_specs import CURRENT_SPEC, FORECAST_SPEC, LOCATION_SPEC, SPECS
from meteoflow.plans import marts as M
from meteoflow.plans import reports as R
from meteoflow.plans.views import l1_current, l1_forecast, l1_location
from meteoflow.session import run_clock, written
from meteoflow.sources.snapshots import latest_deliveries, quarantine_documents, rejected_city_records, snapshot_date_of
from meteoflow.sources.staged import write_staged
from meteoflow.sources.warehouse import create_table_from_spec, load_batches, publish_table, publish_view, replace_days

FORECAST_OUTPUT_HEAD = ["snapshot_date", "object_name", "location_id", "day_index"]
CITY_OUTPUT_HEAD = ["snapshot_date", "object_name", "location_id"]


def usable_deliveries(docs: DataFrame) -> DataFrame:
    """The latest usable delivery of each file, parsed; ``snapshot_date`` comes from the file name."""
    latest = latest_deliveries(docs, usable_first=True)
    return (parse_documents(latest.withColumn("snapshot_date", snapshot_date_of(F.col("object_name"))))
            .where(is_usable(F.col("_entries"))))


def _records(usable: DataFrame) -> DataFrame:
    return city_records(usable, keep=["snapshot_date", "object_name"])


def flatten_forecast_documents(usable: DataFrame, batch_id: str, load_dt: _dt.datetime) -> DataFrame:
    """Staged forecast rows: one per city record and forecast day, already in the L0 types."""
    rows = flatten_with_spec(_records(usable), FORECAST_SPEC, batch_id, load_dt, keep=["snapshot_date", "object_name"])
    return rows.select(*FORECAST_OUTPUT_HEAD, *[c for c in FORECAST_SPEC.column_names if c != "location_id"])


def flatten_current_documents(usable: DataFrame, batch_id: str, load_dt: _dt.datetime) -> DataFrame:
    rows = flatten_with_spec(_records(usable), CURRENT_SPEC, batch_id, load_dt, keep=["snapshot_date", "object_name"])
    return rows.select(*CITY_OUTPUT_HEAD, *[c for c in CURRENT_SPEC.column_names if c != "location_id"])


def flatten_location_documents(usable: DataFrame, batch_id: str, load_dt: _dt.datetime) -> DataFrame:
    rows = flatten_with_spec(_records(usable), LOCATION_SPEC, batch_id, load_dt, keep=["snapshot_date", "object_name"])
    return rows.select(*CITY_OUTPUT_HEAD, *[c for c in LOCATION_SPEC.column_names if c != "location_id"])


def snapshot_range(start: _dt.date, end: _dt.date | None = None) -> tuple[_dt.date, _dt.date] | None:
    """The inclusive day range of a backfill; ``end`` defaults to ``start`` and a reversed
    range is empty (None)."""
    end = start if end is None else end
    return None if start > end else (start, end)


FLATTENERS = {"forecast": flatten_forecast_documents, "current": flatten_current_documents,
              "location": flatten_location_documents}


def stored_or_none(spark: SparkSession, name: str) -> DataFrame | None:
    return spark.table(name) if spark.catalog.tableExists(name) else None


def replace_in_table(spark: SparkSession, name: str, batch: DataFrame, keys=DAY_KEYS) -> DataFrame:
    """Replace the batch's keys in the stored table of this name, and read it.

    Of a table with a date only the touched days are rewritten; a dimension is rewritten whole
    and published in one step.
    """
    if "date" not in keys:
        return publish_table(upsert(spark.table(name), written(batch, "batch"), keys), name)
    replace_days(spark, name, batch, keys)
    return spark.table(name)


def set_aside(parsed: DataFrame, root: str) -> None:
    """Write the documents that can't be used, and the single city records that can't, below ``root``."""
    quarantine_documents(parsed, f"{root}/quarantine")
    rejected_city_records(parsed).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(f"{root}/rejected")


def backfill(docs: DataFrame, target: str, name: str, start: _dt.date, end: _dt.date | None,
             batch_id: str, load_dt: _dt.datetime, root: str) -> DataFrame:
    """Reprocess every snapshot day in ``[start, end]`` into the stored forecast, current or location
    table ``target`` as one job: one scan of the raw documents, the newest snapshot of each key, one
    keyed replacement.  Equals loading the days one by one in date order, lineage aside."""
    spark, days = docs.sparkSession, snapshot_range(start, end)
    if days is None:
        return spark.table(target)
    in_range = docs.where(snapshot_date_of(F.col("object_name")).between(*map(F.lit, days)))
    parsed = written(parse_documents(in_range), "parsed")
    set_aside(parsed, root)
    rows = written(FLATTENERS[name](usable_deliveries(parsed), batch_id, load_dt), "backfill-rows")
    keys = DIMENSION_KEYS if name == "location" else DAY_KEYS
    return replace_in_table(spark, target, newest_rows_per_key(rows, keys).drop("snapshot_date", "object_name", "day_index"), keys)


@dataclass
class DayResult:
    """What a daily run left: ``checks`` of every gate reached, the L0 tables, the marts, and
    the digest's one row with its ``message``.  ``stopped_at`` names the gate that failed."""
    checks: DataFrame
    l0: dict
    marts: dict = field(default_factory=dict)
    message: DataFrame | None = None
    stopped_at: str | None = None


def run_day(spark: SparkSession, docs: DataFrame, database: str, exec_date: _dt.date, as_of: _dt.datetime,
            batch_id: str, root: str, gate_checks: list | None = None, tolerated: float = 0.0) -> DayResult:
    """Take one snapshot day from raw documents to marts and the alert digest.

    All tables are found and replaced by name in the catalog's ``database``: ``l0_forecast``,
    ``l0_current`` and ``l0_location``, which are created when absent, and the marts, whose
    incremental models go on from what the last run stored.  Each document is parsed once.
    Rejected documents and records are written under ``root``, as are the staged rows.  A failed gate
    stops the later layers; loaded rows stay.  ``gate_checks`` replaces the L0 checks.  A check with at
    most the ``tolerated`` share of a table's rows against it warns instead of failing.
    """
    day_docs = docs.where(snapshot_date_of(F.col("object_name")) == F.lit(exec_date))
    parsed = written(parse_documents(day_docs), "parsed")
    set_aside(parsed, root)
    usable, loaded = usable_deliveries(parsed), {}
    for name, flatten in FLATTENERS.items():
        table = f"{database}.l0_{name}"
        create_table_from_spec(spark, table, SPECS[name])
        write_staged(flatten(usable, batch_id, as_of), f"{root}/stage/{name}")
        staged = spark.read.parquet(f"{root}/stage/{name}").where(F.col("snapshot_date") == F.lit(exec_date))
        loaded[f"l0_{name}"] = replace_in_table(spark, table, staged.drop("snapshot_date", "object_name", "day_index"),
                                                DIMENSION_KEYS if name == "location" else DAY_KEYS)
    result = DayResult(Q.run_suite(spark, {}, []), loaded)

    def passes(layer: str, tables: dict, checks: list) -> bool:
        allowed = {t: int(tolerated * tables[t].count()) if tolerated else 0 for t in {c.table for c in checks}}
        limit = F.element_at(F.create_map(*[F.lit(x) for pair in allowed.items() for x in pair]), F.col("table_name"))
        report = written(Q.run_suite(spark, tables, checks).withColumn(
            "status", F.when((F.col("status") == "fail") & (F.col("failures") <= limit), "warn").otherwise(F.col("status"))),
            f"{layer}-checks")
        result.checks = result.checks.unionByName(report)
        if not report.where("status = 'fail'").isEmpty():
            result.stopped_at = layer
        return result.stopped_at is None

    if not passes("l0", loaded, Q.l0_checks() if gate_checks is None else gate_checks) or not passes("l1", loaded, Q.l1_checks()):
        return result
    views = {name: view(loaded[f"l0_{name}"], as_of) for name, view in
             (("forecast", l1_forecast), ("current", l1_current), ("location", l1_location))}
    for name, view in views.items():
        publish_view(view, f"l1_{name}")
    forecast, current, location = views.values()
    for name, build in {
        "mart_temperature_stats": lambda stored: M.temperature_statistics(forecast, as_of, stored),
        "mart_highest_temperature": lambda stored: M.highest_temperature(forecast, as_of, stored),
        "mart_temperature_comparison": lambda stored: M.temperature_comparison(current, forecast, as_of, stored),
        "mart_weather_alerts": lambda stored: M.weather_alerts(forecast, as_of, stored),
        "mart_city_temperature_comparison": lambda stored: M.city_temperature_comparison(forecast, current, location, as_of),
    }.items():
        result.marts[name] = publish_table(build(stored_or_none(spark, f"{database}.{name}")), f"{database}.{name}")
    if passes("marts", result.marts, Q.mart_checks()):
        upcoming = R.upcoming_alerts(result.marts["mart_weather_alerts"], exec_date)
        result.message = R.alert_digest_text(upcoming, exec_date)
    return result


def catch_up(spark: SparkSession, staged: DataFrame, database: str, clock=run_clock, stop_after: str | None = None) -> DataFrame:
    """One daily run for each staged forecast day, in order; returns the alerts mart after the last.

    Each run loads its day into the stored ``l0_forecast`` and then brings ``mart_weather_alerts`` and
    ``mart_temperature_stats`` up to date from what the run before stored.  Marts are built from the
    table as that day left it and list the day when they are done, so a run that stops
    anywhere goes on with the first unfinished day and gives the same rows.
    """
    table, done = f"{database}.l0_forecast", f"{database}.finished_runs"
    finished = {day for day, in spark.table(done).collect()} if spark.catalog.tableExists(done) else set()
    for day in sorted(str(r[0]) for r in staged.select("snapshot_date").distinct().collect()):
        if day not in finished:
            as_of = clock()
            load_batches(spark, table, staged.where(F.col("snapshot_date").cast("string") == day), STAGED_TYPERS["forecast"], as_of)
            forecast = l1_forecast(spark.table(table), as_of)
            for mart, build in (("mart_weather_alerts", M.weather_alerts), ("mart_temperature_stats", M.temperature_statistics)):
                publish_table(build(forecast, as_of, stored_or_none(spark, f"{database}.{mart}")), f"{database}.{mart}")
            finished.add(day)
            publish_table(spark.createDataFrame([(d,) for d in sorted(finished)], "day string").coalesce(1), done)
        if day == stop_after:
            break
    return spark.table(f"{database}.mart_weather_alerts")
