"""Stored tables, restarts, the stream and the daily run, on small rows and documents made up here."""

import datetime as dt
import json

import pytest

from meteoflow.operators.spec import ColumnSpec, TableSpec
from meteoflow.plans.daily import  run_day
from meteoflow.sources import warehouse as W
from meteoflow.sources.snapshots import rejected_city_records, triage_documents
from meteoflow.sources.tables import read_table

DAY = dt.date(2025, 6, 20)
NOW = dt.datetime(2025, 6, 20, 9)
DOCS = "doc_id bigint, object_name string, received_at timestamp_ntz, body string"
ROWS = "location_id string, date date, v int"


def city(high, snapshot="2025-06-20", days=("2025-06-20", "2025-06-21")):
    condition = {"text": "Clear", "code": 2100}
    day = {"maxtemp_c": high, "mintemp_c": 20.0, "avgtemp_c": 25.0, "totalprecip_mm": 1.0, "maxwind_kph": 5.0,
           "avghumidity": 50, "uv": 5.0, "condition": condition}
    return {"location": {"name": "Testville", "country": "Japan", "lat": 35.0, "lon": 139.0, "tz_id": "Asia/Tokyo"},
            "current": {"last_updated": f"{snapshot} 09:00", "temp_c": 24.0, "temp_f": 75.2, "is_day": 1, "condition": condition},
            "forecast": {"forecastday": [{"date": d, "day": day} for d in days]}}


def delivery(number, name, body):
    return number, f"raw/weather_data_{name}.json", NOW + dt.timedelta(minutes=number), body


@pytest.fixture
def database(spark):
    spark.sql("CREATE DATABASE made_up")
    yield "made_up"
    spark.sql("DROP DATABASE made_up CASCADE")


def content(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def files_of(spark, table, where="true"):
    """Path and time of each file that the table reads."""
    return {tuple(r) for r in spark.table(table).where(where).select("_metadata.file_path", "_metadata.file_modification_time").collect()}


def test_a_load_touches_only_its_days_and_keeps_added_columns(spark, database):
    table = f"{database}.t"
    W.create_table_from_spec(spark, table, TableSpec("t", (ColumnSpec("location_id", "city_key", "STRING"), ColumnSpec("date", "x", "DATE"))))
    assert spark.table(table).collect() == []
    W.replace_days(spark, table, spark.createDataFrame([("a", DAY, 1), ("b", None, 2), ("c", DAY - dt.timedelta(1), 4)], ROWS))
    other_days, before = "date IS NULL OR date < '2025-06-20'", files_of(spark, table)
    kept = files_of(spark, table, other_days)
    W.copy_day_table(spark, table, f"{database}.copy")
    W.replace_days(spark, table, spark.createDataFrame([("c", DAY)], "location_id string, date date"))
    assert files_of(spark, table, other_days) == kept and len(kept) == 2
    rows = [("a", 1, DAY), ("b", 2, None), ("c", 4, DAY - dt.timedelta(1))]
    assert content(spark.table(table)) == sorted([*rows, ("c", None, DAY)], key=repr)
    assert content(spark.table(f"{database}.copy")) == sorted(rows, key=repr) and files_of(spark, f"{database}.copy") == before


@pytest.mark.parametrize("stop", ["before", "during", "after"])
def test_stopped_load_is_finished_once(spark, database, monkeypatch, stop):
    table = f"{database}.t"
    W.store_days(spark.createDataFrame([("a", DAY, 0), ("b", DAY, 0), ("a", None, 0)], ROWS), table)
    batch = spark.createDataFrame([("a", DAY, 1), ("a", DAY, 2), ("a", None, 3)], ROWS)

    def load():
        return W.apply_once(spark, table, "day", lambda: W.merged_days(spark, table, batch))

    point = W.point_days

    def stopped(spark, name, days):
        point(spark, name, {day: path for day, path in days.items() if stop == "after" or stop == "during" and day})
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(W, "point_days", stopped)
        with pytest.raises(KeyboardInterrupt):
            load()
    assert load() and not load()
    assert content(spark.table(table), "location_id", "date", "v") == [("a", None, 0), ("a", None, 3), ("a", DAY, 1), ("a", DAY, 2), ("b", DAY, 0)]


def test_published_table_keeps_its_name_when_columns_change(spark, database):
    first = W.publish_table(spark.createDataFrame([(1,)], "a int"), f"{database}.p")
    assert content(W.publish_table(first.selectExpr("a + 1 AS a"), f"{database}.p")) == [(2,)]
    W.publish_table(spark.table(f"{database}.p").selectExpr("cast(a AS string) AS a", "3 AS b"), f"{database}.p")
    assert content(spark.table(f"{database}.p")) == [("2", 3)]


def test_daily_runs_go_on_from_what_the_last_one_stored(spark, database, tmp_path):
    docs = [delivery(1, "2025-06-20_a", json.dumps({"x": city(36.5), "bad": "no data"})), delivery(2, "2025-06-20_b", json.dumps({"y": city(30.0)})),
            delivery(3, "2025-06-20_c", "[]"), delivery(4, "2025-06-22", json.dumps({"x": city(38.5, "2025-06-22", ("2025-06-22",))}))]
    documents = spark.createDataFrame(docs, DOCS)
    first = run_day(spark, documents, database, DAY, NOW, "b", f"{tmp_path}/run")
    assert first.stopped_at is None and {r.status for r in first.checks.collect()} == {"pass"}
    assert {name: mart.count() for name, mart in first.marts.items()} == {
        "mart_temperature_stats": 2, "mart_highest_temperature": 2, "mart_temperature_comparison": 4,
        "mart_weather_alerts": 2, "mart_city_temperature_comparison": 1}
    assert "36.5°C" in first.message.first().message
    assert spark.read.parquet(f"{tmp_path}/run/quarantine").select("doc_id", "reason").orderBy("doc_id").collect() == [(1, "bad_record"), (3, "malformed")]
    assert content(spark.read.parquet(f"{tmp_path}/run/rejected"), "doc_id", "location_id", "kind", "value") == [
        (1, "bad", "string", "no data")]
    kept = files_of(spark, f"{database}.l0_forecast")
    second = run_day(spark, documents, database, DAY + dt.timedelta(2), NOW + dt.timedelta(2), "c", f"{tmp_path}/run")
    assert second.stopped_at is None and kept < files_of(spark, f"{database}.l0_forecast")
    assert content(spark.table(f"{database}.mart_weather_alerts"), "location_id", "date", "load_process_dt") == [
        ("x", DAY, NOW), ("x", DAY + dt.timedelta(1), NOW), ("x", DAY + dt.timedelta(2), NOW + dt.timedelta(2))]
    assert spark.table(f"{database}.mart_temperature_stats").count() == 3


def test_rejected_city_records(spark):
    bodies = ['{"a": "é\\n", "b": null, "c": [1], "d": 2, "e": false, "f": {}, "g": {"x": 1}}', '{"a": 1, "a": {"x": 1}, "A": 3}',
              '{"api_error": 404, "a": 1}', '{"a": 1', "[1]", "{}", None]
    docs = spark.createDataFrame([delivery(i, "2025-06-20", body) for i, body in enumerate(bodies)], DOCS)
    rows = content(rejected_city_records(docs), "doc_id", "snapshot_date", "location_id", "kind", "value")
    assert rows == sorted([(0, DAY, "a", "string", "é\n"), (0, DAY, "b", "null", None), (0, DAY, "c", "array", None), (0, DAY, "d", "number", None),
                           (0, DAY, "e", "boolean", None), (0, DAY, "f", "object", None), (1, DAY, "A", "number", None)], key=repr)
    labels = {r.doc_id: r.status for r in triage_documents(docs).collect()}
    assert labels == {0: "bad_record", 1: "bad_record", 2: "api_error", 3: "malformed", 4: "malformed", 5: "empty", 6: "missing"}


@pytest.mark.parametrize("body, status", [
    ('{"a": {"x": 1, "x": 2}}', "ok"), ('{"a": {"x": 1}, "a": {"x": 2}}', "ok"), ('{"a": {"x": 1}}] junk', "malformed"), ("{'a': {'x': 1}}", "malformed"),
    ('{"a": {"x": 1}} {"b": {"x": 1}}', "malformed"), ('{"a": {"x": 1}}, {"b": {"x": 1}}', "malformed"), ('{"a": {"x": 1}}}', "malformed")])
def test_only_one_complete_object_is_accepted(spark, body, status):
    assert triage_documents(spark.createDataFrame([delivery(1, "2025-06-20", body)], DOCS)).first().status == status


def test_daily_run_stops_at_the_gate(spark, database, tmp_path):
    docs = spark.createDataFrame([delivery(1, "2025-06-20", json.dumps({"x": city(61.0) | {"current": {}}}))], DOCS)
    strict = run_day(spark, docs, database, DAY, NOW, "b", f"{tmp_path}/strict")
    assert strict.stopped_at == "l0" and not strict.marts and strict.l0["l0_current"].count() == 1
