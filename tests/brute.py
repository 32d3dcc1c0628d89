"""Plain-Python statements of the raw-document rules, row by row, used as brute-force
references for the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

MISSING = object()
FLOAT_RE = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
INT_RE = re.compile(r"^\s*[+-]?[0-9]+\s*$")
DATE_RE = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
MIN_RE = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}$")
SEC_RE = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$")


def documents(data_dir):
    t = pq.read_table(f"{data_dir}/weather_documents.parquet").to_pylist()
    return t


def parse(body):
    if body is None:
        return MISSING
    try:
        return json.loads(body)
    except ValueError:
        return MISSING


def get(obj, path):
    cur = obj
    for step in path.split("."):
        if not isinstance(cur, dict) or step not in cur:
            return MISSING
        cur = cur[step]
    return cur


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def kind(v):
    if v is MISSING:
        return None
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    return "number"


def c_float(v):
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if is_num(v):
        x = float(v)
    elif isinstance(v, str) and FLOAT_RE.match(v):
        x = float(v.strip())
    else:
        return None
    return None if (math.isnan(x) or math.isinf(x)) else x


def c_int(v, bits=32):
    if isinstance(v, bool):
        x = int(v)
    elif is_num(v):
        if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
            return None
        x = math.trunc(v)
    elif isinstance(v, str) and INT_RE.match(v):
        x = int(v.strip())
    else:
        return None
    lim = 2 ** (bits - 1)
    return x if -lim <= x < lim else None


def c_bool(v):
    if v is MISSING or v is None:
        return False
    if isinstance(v, bool):
        return v
    if is_num(v):
        return v != 0
    if isinstance(v, str):
        if re.fullmatch(r"[0-9]+", v):
            return int(v) != 0
        return len(v) > 0
    return len(v) > 0


def c_string(v):
    if v is MISSING or v is None:
        return "None"
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":")) if isinstance(v, (dict, list)) else None


def _parse(v, rx, fmt):
    if not isinstance(v, str) or not rx.match(v):
        return None
    try:
        return dt.datetime.strptime(v, fmt)
    except ValueError:
        return None


def c_date(v):
    r = _parse(v, DATE_RE, "%Y-%m-%d")
    return r.date() if r else None


def c_minute(v):
    return _parse(v, MIN_RE, "%Y-%m-%d %H:%M")


def c_second(v):
    return _parse(v, SEC_RE, "%Y-%m-%d %H:%M:%S")


def extract_date(v):
    return v.split(" ")[0] if isinstance(v, str) and v else None


def between(x, lo, hi):
    return x if x is not None and lo <= x <= hi else None


def every_delivery_records(data_dir):
    """(doc, key, record) for top-level object values of JSON-object bodies."""
    for doc in documents(data_dir):
        obj = parse(doc["body"])
        if not isinstance(obj, dict):
            continue
        for key, rec in obj.items():
            if isinstance(rec, dict):
                yield doc, key, rec


def every_delivery_days(data_dir):
    for doc, key, rec in every_delivery_records(data_dir):
        days = get(rec, "forecast.forecastday")
        if isinstance(days, list):
            for i, el in enumerate(days):
                yield doc, key, i, el


def latest_deliveries(data_dir):
    best = {}
    for doc in documents(data_dir):
        k = doc["object_name"]
        if k not in best or (doc["received_at"], doc["doc_id"]) > (best[k]["received_at"], best[k]["doc_id"]):
            best[k] = doc
    return list(best.values())


def snapshot_day(name):
    m = re.search(r"weather_data_([0-9]{4}-[0-9]{2}-[0-9]{2})", name)
    return dt.date.fromisoformat(m.group(1)) if m else None


def usable_records(data_dir):
    for doc in latest_deliveries(data_dir):
        obj = parse(doc["body"])
        if not isinstance(obj, dict) or not obj or "api_error" in obj:
            continue
        for key, rec in obj.items():
            if isinstance(rec, dict):
                yield doc, key, rec


TEMP_C = (-89.2, 56.7)
TEMP_F = (-128.6, 134.0)
FORECAST_MEASURES = ["maxtemp_c", "maxtemp_f", "mintemp_c", "mintemp_f", "avgtemp_c", "avgtemp_f", "maxwind_mph",
                     "maxwind_kph", "totalprecip_mm", "totalprecip_in", "totalsnow_cm", "avgvis_km", "avgvis_miles"]


def forecast_rows(data_dir):
    out = []
    for doc, key, rec in usable_records(data_dir):
        days = get(rec, "forecast.forecastday")
        if not isinstance(days, list):
            continue
        for i, el in enumerate(days):
            row = {"snapshot_date": snapshot_day(doc["object_name"]), "object_name": doc["object_name"],
                   "location_id": key, "day_index": i, "date": c_date(get(el, "date")),
                   "date_epoch": c_int(get(el, "date_epoch"), 64)}
            for m in FORECAST_MEASURES:
                x = c_float(get(el, "day." + m))
                if m.endswith("temp_c"):
                    x = between(x, *TEMP_C)
                elif m.endswith("temp_f"):
                    x = between(x, *TEMP_F)
                row[m] = x
            row["avghumidity"] = between(c_int(get(el, "day.avghumidity")), 0, 100)
            row["daily_will_it_rain"] = c_bool(get(el, "day.daily_will_it_rain"))
            row["daily_chance_of_rain"] = c_int(get(el, "day.daily_chance_of_rain"))
            row["daily_will_it_snow"] = c_bool(get(el, "day.daily_will_it_snow"))
            row["daily_chance_of_snow"] = c_int(get(el, "day.daily_chance_of_snow"))
            row["condition_text"] = c_string(get(el, "day.condition.text"))
            row["condition_code"] = c_int(get(el, "day.condition.code"))
            row["uv"] = c_float(get(el, "day.uv"))
            out.append(row)
    return out


def current_rows(data_dir):
    out = []
    for doc, key, rec in usable_records(data_dir):
        lu = get(rec, "current.last_updated")
        out.append({
            "snapshot_date": snapshot_day(doc["object_name"]), "object_name": doc["object_name"],
            "location_id": key, "date": c_date(extract_date(lu) if isinstance(lu, str) else None),
            "last_updated": c_minute(lu),
            "temp_c": between(c_float(get(rec, "current.temp_c")), *TEMP_C),
            "temp_f": between(c_float(get(rec, "current.temp_f")), *TEMP_F),
            "is_day": c_bool(get(rec, "current.is_day")),
            "condition_text": c_string(get(rec, "current.condition.text")),
            "condition_code": c_int(get(rec, "current.condition.code")),
        })
    return out


def location_rows(data_dir):
    out = []
    for doc, key, rec in usable_records(data_dir):
        tz = c_string(get(rec, "location.tz_id"))
        out.append({
            "snapshot_date": snapshot_day(doc["object_name"]), "object_name": doc["object_name"],
            "location_id": key,
            "name": c_string(get(rec, "location.name")),
            "region": c_string(get(rec, "location.region")),
            "country": c_string(get(rec, "location.country")),
            "latitude": between(c_float(get(rec, "location.lat")), -90, 90),
            "longitude": between(c_float(get(rec, "location.lon")), -180, 180),
            "timezone_id": tz if re.search(r"\S", tz) else None,
            "localtime_epoch": c_int(get(rec, "location.localtime_epoch"), 64),
            "localtime": c_minute(get(rec, "location.localtime")),
        })
    return out


def triage(data_dir):
    out = []
    for doc in documents(data_dir):
        body = doc["body"]
        obj = parse(body)
        if body is None:
            status, n = "missing", None
        elif not isinstance(obj, dict):
            status, n = "malformed", None
        elif not obj:
            status, n = "empty", 0
        elif "api_error" in obj:
            status, n = "api_error", len(obj)
        elif any(not isinstance(v, dict) or not v for v in obj.values()):
            status, n = "bad_record", len(obj)
        else:
            status, n = "ok", len(obj)
        if n is None and isinstance(obj, dict):
            n = len(obj)
        day = snapshot_day(doc["object_name"])
        late = doc["received_at"] >= dt.datetime.combine(day + dt.timedelta(days=2), dt.time()) if day else None
        out.append({"doc_id": doc["doc_id"], "object_name": doc["object_name"], "snapshot_date": day,
                    "status": status, "city_count": n, "is_late": late})
    return out
