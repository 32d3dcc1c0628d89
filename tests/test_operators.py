"""Operators and jobs without reference SQL, checked against brute-force Python versions,
exact round trips and small inputs built here (including odd rows)."""

import datetime as dt
import math
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meteoflow.jobs import checks, loads, raw, reports
from meteoflow.operators.spec import ColumnSpec, TableSpec, apply_column_spec
from meteoflow.sources.snapshots import write_snapshot_files

ODD_AND_SMALL = ["small", "odd"]


def _dir(which, sf_small, odd_dir):
    return sf_small if which == "small" else odd_dir


def test_snapshot_files_of_a_day_share_folders(spark, tmp_path):
    # Made-up documents: five copies on one day, two on the next.
    want = {(f"2025-02-0{day}", f'{{"city {copy}": {{}}}}') for day, copies in ((1, 5), (2, 2)) for copy in range(copies)}
    documents = spark.createDataFrame([(day, int(body[7]), body) for day, body in want], "snapshot_date string, copy_index int, body string")
    files = write_snapshot_files(documents, str(tmp_path / "files")).collect()
    assert {(str(day), f.body.strip()) for f in files for day in [f.object_name.split("weather_data_")[1][:10]]} == want
    assert len({f.object_name for f in files}) == len(files) == 7
    assert len(list((tmp_path / "files").glob("file=*"))) == 2


def _fixed(x, digits):
    return "n/a" if x is None or (isinstance(x, float) and math.isnan(x)) else f"{x:.{digits}f}"


def _digest_brute(alerts: pd.DataFrame, exec_date: dt.date):
    rows = []
    for r in alerts.itertuples(index=False):
        if r.date is None or pd.isna(r.date) or r.date < exec_date:
            continue
        heat = r.maxtemp_c is not None and not pd.isna(r.maxtemp_c) and r.maxtemp_c > 35
        rain = r.totalprecip_mm is not None and not pd.isna(r.totalprecip_mm) and r.totalprecip_mm > 20
        wind = r.maxwind_kph is not None and not pd.isna(r.maxwind_kph) and r.maxwind_kph > 15
        storm = rain or wind
        if not (heat or storm):
            continue
        parts = []
        if heat:
            parts.append(f"🔥 Heat ({_fixed(r.maxtemp_c, 1)}°C)")
        if storm:
            parts.append(f"🌪️ Storm (🌧️ {_fixed(r.totalprecip_mm, 2)}mm, 💨 {_fixed(r.maxwind_kph, 2)} kph)")
        loc = "None" if r.location_id is None else r.location_id
        rows.append((r.date, loc, f"• *{loc}* → " + ", ".join(parts)))
    return rows


@pytest.mark.parametrize("which", ODD_AND_SMALL)
def test_alert_digest_lines_match_brute_force(spark, sf_small, odd_dir, which):
    data_dir = _dir(which, sf_small, odd_dir)
    alerts = pd.read_parquet(os.path.join(data_dir, "mart_weather_alerts.parquet"))
    alerts["date"] = pd.to_datetime(alerts["date"]).dt.date
    alerts = alerts.astype(object).where(alerts.notna(), None)
    exec_date = dt.date.fromisoformat(reports.ALERTS_EXEC_DATE)
    want = _digest_brute(alerts, exec_date)
    got = reports.alert_digest(spark, data_dir).collect()
    assert Counter((r["date"], r["location_id"] or "None", r["line"]) for r in got) == Counter(want)
    # Lines are numbered 1..n, by date first.
    seqs = [r["seq"] for r in got]
    assert seqs == list(range(1, len(got) + 1))
    dates = [r["date"] for r in got]
    assert dates == sorted(dates)


@pytest.mark.parametrize("which", ODD_AND_SMALL)
def test_digest_message_is_one_text(spark, sf_small, odd_dir, which):
    data_dir = _dir(which, sf_small, odd_dir)
    lines = reports.alert_digest(spark, data_dir).collect()
    [message] = reports.alert_digest_message(spark, data_dir).collect()
    texts = message["message"].split("\n")
    assert texts[0] == "Heat and storm outlook from 2025-03-24"
    assert [t for t in texts if t.startswith("• ")] == [line["line"] for line in lines]
    headers = [t for t in texts if t.startswith("📅 *")]
    assert len(headers) == len({r["date"] for r in lines})


@pytest.mark.parametrize("which", ODD_AND_SMALL)
def test_city_snapshots_round_trip(spark, sf_small, odd_dir, which):
    """Nesting L0 current rows into documents and reading the documents back gives the
    same rows (dated rows only; times are written to the minute)."""
    data_dir = _dir(which, sf_small, odd_dir)
    docs = loads.write_city_snapshots(spark, data_dir)
    back = (docs.select("snapshot_date", F.explode(F.from_json("body", "map<string,string>")).alias("k", "v"))
            .select("snapshot_date", "k",
                    F.get_json_object("v", "$.current.temp_c").cast("double").alias("temp_c"),
                    F.get_json_object("v", "$.current.condition.text").alias("text")))
    got = Counter((r[0], r[1], r[2], r[3]) for r in back.collect())
    src = (spark.read.parquet(os.path.join(data_dir, "l0_current.parquet"))
           .where(F.col("date").isNotNull()).select("date", "location_id", "temp_c", "condition_text"))
    want = Counter((r[0], r[1], None if r[2] is None or math.isnan(r[2]) else r[2], r[3]) for r in src.collect())
    got = Counter({(a, b, None if c is None or (isinstance(c, float) and math.isnan(c)) else c, d): n
                   for (a, b, c, d), n in got.items()})
    assert got == want
    # One document per day and copy; a key never repeats inside a document.
    per_doc = docs.select("city_count", F.size(F.from_json("body", "map<string,string>")).alias("n")).collect()
    assert all(r[0] == r[1] for r in per_doc)


@pytest.mark.parametrize("which", ODD_AND_SMALL)
def test_evolve_table_schema_keeps_and_adds(spark, sf_small, odd_dir, which):
    data_dir = _dir(which, sf_small, odd_dir)
    rows = loads.evolve_table_schema(spark, data_dir).orderBy("position").collect()
    names = [r["column_name"] for r in rows]
    target = spark.read.parquet(os.path.join(data_dir, "l0_forecast.parquet")).columns
    batch = spark.read.parquet(os.path.join(data_dir, "stage_forecast.parquet")).columns
    assert names[:len(target)] == target
    assert set(names) == set(target) | set(batch)
    assert len(names) == len(set(names))


@pytest.mark.parametrize("which", ODD_AND_SMALL)
def test_custom_column_rule(spark, sf_small, odd_dir, which):
    data_dir = _dir(which, sf_small, odd_dir)
    rows = raw.custom_column_rule(spark, data_dir).collect()
    assert rows
    for r in rows:
        text = r["raw_condition_text"]
        want = None if text is None else " ".join(text.split()).title()
        if text is not None and not text.isascii():
            continue
        assert r["condition_text"] == want


def test_l0_gate_not_null_counts_match_brute_force(spark, sf_small, odd_dir):
    import pyarrow.parquet as pq
    for data_dir in (sf_small, odd_dir):
        report = checks.l0_quality_gate(spark, data_dir).collect()
        assert len(report) == 34
        for r in report:
            if r["check_name"] != "not_null":
                continue
            column = pq.read_table(os.path.join(data_dir, f"{r['table_name']}.parquet"), columns=[r["column_name"]])
            assert r["failures"] == column.column(0).null_count, (r["table_name"], r["column_name"])


def test_spec_reads_values_of_one_object_together(spark):
    """Keys that differ only in case, a missing value, a JSON null and objects of another kind, with made-up records."""
    records = spark.createDataFrame([("a", '{"o": {"x": 1, "Y": "2", "y": 3}, "z": {"k": null, "m": [1]}}'), ("b", '{"o": [1], "z": 5}'), ("c", "{}")],
                                    "location_id string, text string").selectExpr("location_id", "parse_json(text) AS record")
    paths = {"x": "o.x", "again": "o.x", "upper": "o.Y", "lower": "o.y", "missing": "o.w", "k": "z.k", "m": "z.m"}
    spec = TableSpec("t", tuple(ColumnSpec(name, path, "STRING") for name, path in paths.items()))
    found = apply_column_spec(records, spec, keep=["location_id"])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_variant_get(record") == 4  # o and z as a whole, and the two keys alike but for their case
    nothing = ("None",) * 7
    assert sorted(tuple(r) for r in found.collect()) == [("a", "1", "1", "2", "3", "None", "None", "[1]"), ("b", *nothing), ("c", *nothing)]
