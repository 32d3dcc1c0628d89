"""Raw-document jobs against plain-Python statements of the same rules."""

import datetime as dt
import json

import pytest

from meteoflow.jobs import loads, raw
from meteoflow.operators.flatten import city_records, parse_documents
from tests import brute as B
from tests.helpers import key, norm

DATASETS = ["small", "odd"]


def _dir(which, sf_small, odd_dir):
    return sf_small if which == "small" else odd_dir


def assert_rows(df, expected, cols):
    got = sorted([tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()], key=key)
    want = sorted([tuple(norm(e[c]) for c in cols) for e in expected], key=key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"


CITY_LEAF_JOBS = {
    "coerce_boolean": ("current.is_day", B.c_bool),
    "coerce_datetime": ("current.last_updated", B.c_minute),
    "coerce_timestamp": ("current.last_updated", B.c_second),
    "extract_date": ("current.last_updated", B.extract_date),
    "valid_latitude": ("location.lat", lambda v: B.between(B.c_float(v), -90, 90)),
    "valid_longitude": ("location.lon", lambda v: B.between(B.c_float(v), -180, 180)),
    "valid_timestamp": ("current.last_updated", lambda v: v if B.c_minute(v) else None),
    "valid_boolean": ("current.is_day", lambda v: v if isinstance(v, bool) else
                      (True if B.is_num(v) and v == 1 else False if B.is_num(v) and v == 0 else None)),
    "valid_timezone": ("location.tz_id", lambda v: B.c_string(v) if any(not ch.isspace() for ch in B.c_string(v))
                       else None),
}
DAY_LEAF_JOBS = {
    "coerce_float": ("day.maxtemp_c", B.c_float),
    "coerce_integer": ("day.avghumidity", B.c_int),
    "coerce_date": ("date", B.c_date),
    "valid_celsius": ("day.maxtemp_c", lambda v: B.between(B.c_float(v), -89.2, 56.7)),
    "valid_fahrenheit": ("day.maxtemp_f", lambda v: B.between(B.c_float(v), -128.6, 134.0)),
    "valid_humidity": ("day.avghumidity", lambda v: B.between(B.c_int(v), 0, 100)),
    "valid_date": ("date", lambda v: v if B.c_date(v) else None),
}


@pytest.mark.parametrize("which", DATASETS)
@pytest.mark.parametrize("name", sorted(CITY_LEAF_JOBS))
def test_city_leaf_jobs(spark, sf_small, odd_dir, which, name):
    d = _dir(which, sf_small, odd_dir)
    path, fn = CITY_LEAF_JOBS[name]
    expected = [{"doc_id": doc["doc_id"], "location_id": k, "value": fn(B.get(rec, path))}
                for doc, k, rec in B.every_delivery_records(d)]
    assert_rows(getattr(raw, name)(spark, d), expected, ["doc_id", "location_id", "value"])


@pytest.mark.parametrize("which", DATASETS)
@pytest.mark.parametrize("name", sorted(DAY_LEAF_JOBS))
def test_day_leaf_jobs(spark, sf_small, odd_dir, which, name):
    d = _dir(which, sf_small, odd_dir)
    path, fn = DAY_LEAF_JOBS[name]
    expected = [{"doc_id": doc["doc_id"], "location_id": k, "day_index": i, "value": fn(B.get(el, path))}
                for doc, k, i, el in B.every_delivery_days(d)]
    assert_rows(getattr(raw, name)(spark, d), expected, ["doc_id", "location_id", "day_index", "value"])


@pytest.mark.parametrize("which", DATASETS)
def test_coerce_string_on_non_float_values(spark, sf_small, odd_dir, which):
    d = _dir(which, sf_small, odd_dir)
    expected = [{"doc_id": doc["doc_id"], "location_id": k, "value": B.c_string(B.get(rec, "current.is_day"))}
                for doc, k, rec in B.every_delivery_records(d)
                if not isinstance(B.get(rec, "current.is_day"), float)]
    keep = {(e["doc_id"], e["location_id"]) for e in expected}
    df = raw.coerce_string(spark, d)
    rows = [r for r in df.collect() if (r["doc_id"], r["location_id"]) in keep]
    assert sorted((r["doc_id"], r["location_id"], r["value"]) for r in rows) == \
        sorted((e["doc_id"], e["location_id"], e["value"]) for e in expected)


@pytest.mark.parametrize("which", DATASETS)
def test_explode_entities_and_days(spark, sf_small, odd_dir, which):
    d = _dir(which, sf_small, odd_dir)
    ents = []
    for doc in B.documents(d):
        obj = B.parse(doc["body"])
        if isinstance(obj, dict):
            for i, (k, v) in enumerate(obj.items()):
                ents.append({"doc_id": doc["doc_id"], "position": i, "location_id": k, "value_kind": B.kind(v)})
    assert_rows(raw.explode_entities(spark, d), ents, ["doc_id", "position", "location_id", "value_kind"])
    days = [{"doc_id": doc["doc_id"], "location_id": k, "day_index": i,
             "date_text": B.get(el, "date") if isinstance(B.get(el, "date"), str) else None}
            for doc, k, i, el in B.every_delivery_days(d)]
    assert_rows(raw.explode_forecast_days(spark, d), days, ["doc_id", "location_id", "day_index", "date_text"])


@pytest.mark.parametrize("which", DATASETS)
def test_extract_path(spark, sf_small, odd_dir, which):
    d = _dir(which, sf_small, odd_dir)
    exp = []
    for doc, k, rec in B.every_delivery_records(d):
        v = B.get(rec, "current.is_day")
        kd = B.kind(v)
        text = v if kd == "string" else ("true" if v is True else "false" if v is False else
                                        json.dumps(v) if kd == "number" else None)
        exp.append({"doc_id": doc["doc_id"], "location_id": k, "found": v is not B.MISSING, "value_kind": kd,
                    "value_text": text})
    assert_rows(raw.extract_path(spark, d), exp, ["doc_id", "location_id", "found", "value_kind", "value_text"])


@pytest.mark.parametrize("which", DATASETS)
def test_batch_date(spark, sf_small, odd_dir, which):
    d = _dir(which, sf_small, odd_dir)
    exp = []
    for doc in B.documents(d):
        obj = B.parse(doc["body"])
        if not isinstance(obj, dict) or not obj:
            continue
        first = next(iter(obj.values()))
        lu = B.get(first, "current.last_updated") if isinstance(first, dict) else None
        day = None
        if isinstance(lu, str):
            for p in (B.c_second(lu), B.c_minute(lu)):
                if p:
                    day = p.date()
                    break
            else:
                day = B.c_date(lu)
        exp.append({"doc_id": doc["doc_id"], "batch_date": day})
    assert_rows(raw.batch_date(spark, d), exp, ["doc_id", "batch_date"])


@pytest.mark.parametrize("which", DATASETS)
def test_nested_to_json_round_trips(spark, sf_small, odd_dir, which):
    d = _dir(which, sf_small, odd_dir)
    got = {(r["doc_id"], r["location_id"]): r["condition_json"] for r in raw.nested_to_json(spark, d).collect()}
    n = 0
    for doc, k, rec in B.every_delivery_records(d):
        v = B.get(rec, "current.condition")
        text = got[(doc["doc_id"], k)]
        if v is B.MISSING:
            assert text is None
        else:
            parsed = json.loads(text)
            assert parsed == v
            if isinstance(v, dict):
                assert list(parsed) == list(v)
        n += 1
    assert n == len(got)


@pytest.mark.parametrize("which", DATASETS)
def test_timestamp_consistency(spark, sf_small, odd_dir, which):
    d = _dir(which, sf_small, odd_dir)
    exp = []
    for doc in B.documents(d):
        obj = B.parse(doc["body"])
        if not isinstance(obj, dict) or not obj or "api_error" in obj:
            continue
        for k, rec in obj.items():
            if not isinstance(rec, dict):
                continue
            a, b = B.c_minute(B.get(rec, "location.localtime")), B.c_minute(B.get(rec, "current.last_updated"))
            span = int(abs((a - b).total_seconds()) // 60) if a and b else None
            exp.append({"doc_id": doc["doc_id"], "location_id": k, "span_minutes": span,
                        "consistent": span is not None and span < 15})
    assert_rows(raw.timestamp_consistency(spark, d), exp, ["doc_id", "location_id", "span_minutes", "consistent"])


@pytest.mark.parametrize("which", DATASETS)
def test_flatten_jobs(spark, sf_small, odd_dir, which):
    d = _dir(which, sf_small, odd_dir)
    fc = B.forecast_rows(d)
    assert_rows(raw.flatten_forecast_snapshots(spark, d), fc, list(fc[0]))
    cur = B.current_rows(d)
    assert_rows(raw.flatten_current_snapshots(spark, d), cur, list(cur[0]))
    loc = B.location_rows(d)
    assert_rows(raw.flatten_location_snapshots(spark, d), loc, list(loc[0]))


@pytest.mark.parametrize("which", DATASETS)
def test_triage_and_read(spark, sf_small, odd_dir, which):
    d = _dir(which, sf_small, odd_dir)
    exp = B.triage(d)
    assert_rows(raw.triage_snapshot_documents(spark, d), exp, list(exp[0]))
    latest = [{"object_name": doc["object_name"], "snapshot_date": B.snapshot_day(doc["object_name"]),
               "received_at": doc["received_at"], "body": doc["body"]} for doc in B.latest_deliveries(d)]
    assert_rows(raw.read_snapshot_documents(spark, d), latest, ["object_name", "snapshot_date", "received_at", "body"])


@pytest.mark.parametrize("which", DATASETS)
def test_add_lineage_one_batch_and_clock(spark, sf_small, odd_dir, which):
    d = _dir(which, sf_small, odd_dir)
    df = raw.add_lineage_job(spark, d)
    rows = df.collect()
    exp = {(doc["doc_id"], k) for doc, k, rec in B.every_delivery_records(d) if rec}
    assert {(r["doc_id"], r["location_id"]) for r in rows} == exp
    assert len({r["batch_id"] for r in rows}) == 1 and len({r["load_dt"] for r in rows}) == 1
    assert all(r["city_key"] == r["location_id"] for r in rows)
    assert rows[0]["load_dt"].microsecond == 0


def test_backfill_equals_day_by_day_loads(spark, sf_small):
    """Loading the days one at a time in date order gives the same table."""
    from meteoflow.operators.merge import upsert
    from meteoflow.plans.daily import flatten_forecast_documents, usable_deliveries
    from meteoflow.jobs.common import documents
    from pyspark.sql import functions as F
    target = spark.read.parquet(f"{sf_small}/l0_forecast.parquet")
    rows = flatten_forecast_documents(usable_deliveries(documents(spark, sf_small)), "b", dt.datetime(2025, 7, 1))
    days = sorted(r[0] for r in rows.select("snapshot_date").distinct().collect())
    for day in days:
        target = upsert(target, rows.where(F.col("snapshot_date") == day).select(*target.columns))
    cols = ["location_id", "date", "maxtemp_c", "mintemp_c", "avgtemp_c", "condition_text"]
    back = loads.backfill_snapshot_range(spark, sf_small)
    assert sorted(map(tuple, back.select(cols).collect()), key=key) == \
        sorted(map(tuple, target.select(cols).collect()), key=key)


def test_city_records_are_told_apart_without_reading_them_whole(spark):
    body = '{"a": {"current": {}}, "b": {}, "c": [1], "d": null, "e": "x", "f": 1, "g": {"current": null}}'
    parsed = parse_documents(spark.createDataFrame([(1, body)], "doc_id long, body string"))
    for nonempty, expected in ((False, ["a", "b", "g"]), (True, ["a", "g"])):
        records = city_records(parsed, ["doc_id"], require_nonempty=nonempty)
        assert [r.location_id for r in records.orderBy("position").collect()] == expected
        # a record's schema is only known after a walk through all of its forecast
        assert "schema_of_variant" not in records._jdf.queryExecution().toString().lower()
