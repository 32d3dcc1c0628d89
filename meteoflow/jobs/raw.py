"""Jobs over raw snapshot documents: reading, triage, path extraction, coercion,
validation and flattening."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions import coerce as C
from meteoflow.functions import validate as V
from meteoflow.functions.jsonvalue import get_path, json_kind, literal_text, text_of
from meteoflow.functions.scalars import extract_date_text
from meteoflow.jobs.common import documents, every_delivery_days, every_delivery_records
from meteoflow.operators.flatten import (add_lineage, city_records, entries_of, explode_entities as _explode_entities,
                                         parse_documents, rejected_records)
from meteoflow.operators.spec import TableSpec, apply_column_spec, register_rule
from meteoflow.operators.weather_specs import CURRENT_SPEC
from meteoflow.plans.daily import (flatten_current_documents, flatten_forecast_documents,
                                   flatten_location_documents, usable_deliveries)
from meteoflow.session import new_batch_id, run_clock
from meteoflow.sources import snapshots as S

log = logging.getLogger(__name__)


def _rec(path: str):
    return get_path(F.col("record"), path)


def _el(path: str):
    return get_path(F.col("element"), path)


def _city_value(spark, data_dir, fn, path: str) -> DataFrame:
    return every_delivery_records(spark, data_dir).select("doc_id", "location_id", fn(_rec(path)).alias("value"))


def _day_value(spark, data_dir, fn, path: str) -> DataFrame:
    return every_delivery_days(spark, data_dir).select("doc_id", "location_id", "day_index",
                                                       fn(_el(path)).alias("value"))


# ---------------------------------------------------------------- reading and triage

def read_snapshot_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw file set: one row per file (latest delivery), whole text, day from the name."""
    return S.read_snapshot_documents(documents(spark, data_dir))


def triage_snapshot_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery labelled ok, missing, malformed, empty, api_error or bad_record."""
    return S.triage_documents(documents(spark, data_dir))


def explode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per top-level key of each JSON-object body, in text order, with its kind."""
    parsed = parse_documents(documents(spark, data_dir))
    return _explode_entities(parsed, keep=["doc_id"]).select("doc_id", "position", "location_id", "value_kind")


def explode_forecast_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per forecast-day element of each city record, with its date text."""
    return every_delivery_days(spark, data_dir).select("doc_id", "location_id", "day_index",
                                                       text_of(_el("date")).alias("date_text"))


def extract_path(spark: SparkSession, data_dir: str, path: str = "current.is_day") -> DataFrame:
    """Resolve a dotted path in each city record: found, JSON kind and literal text."""
    v = _rec(path)
    return every_delivery_records(spark, data_dir).select(
        "doc_id", "location_id", v.isNotNull().alias("found"), json_kind(v).alias("value_kind"),
        literal_text(v).alias("value_text"))


def add_lineage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """City records stamped with one batch id and load time for the run."""
    parsed = parse_documents(documents(spark, data_dir))
    records = city_records(parsed, keep=["doc_id"], require_nonempty=True)
    rejected = rejected_records(parsed, keep=["doc_id"])
    log.info("records rejected by lineage stamping are reported by rejected_records(); %s", rejected.columns)
    stamped = add_lineage(records, new_batch_id(), run_clock())
    return stamped.select("doc_id", "location_id", "city_key", "batch_id", "load_dt")


def batch_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """A document's batch day from its first city record's ``current.last_updated``,
    trying second, minute and day precision in turn."""
    parsed = parse_documents(documents(spark, data_dir)).where(F.col("_is_object") & (F.size("_entries") > 0))
    first = F.element_at(F.map_values("_entries"), 1)
    text = text_of(get_path(first, "current.last_updated"))
    day = F.coalesce(F.to_date(C.parse_second_text(text)), F.to_date(C.parse_minute_text(text)),
                     C.parse_date_text(text))
    return parsed.select("doc_id", day.alias("batch_date"))


def nested_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """``current.condition`` of each city record as JSON text, in its original key order."""
    docs = documents(spark, data_dir)
    parsed = parse_documents(docs).withColumn(
        "_texts", entries_of(F.col("body"), "string"))
    ents = parsed.where(F.col("_is_object")).select(
        "doc_id", "_texts", F.posexplode("_entries").alias("position", "location_id", "record"))
    ents = ents.where(json_kind(F.col("record")) == "object")
    raw = F.element_at(F.map_values("_texts"), F.col("position") + 1)
    value = _rec("current.condition")
    text = (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(F.is_variant_null(value), F.lit("null"))
            .when(json_kind(value).isin("object", "array"), F.get_json_object(raw, "$.current.condition"))
            .otherwise(F.to_json(value)))
    return ents.select("doc_id", "location_id", text.alias("condition_json"))


def timestamp_consistency(spark: SparkSession, data_dir: str, max_minutes: int = V.TIMESTAMP_SPREAD_MINUTES) -> DataFrame:
    """City records whose local time and observation time are 15 minutes or more apart,
    or missing, are flagged inconsistent."""
    parsed = parse_documents(documents(spark, data_dir)).where(
        F.col("_is_object") & (F.size("_entries") > 0)
        & ~F.array_contains(F.map_keys("_entries"), F.lit("api_error")))
    recs = city_records(parsed, keep=["doc_id"])
    a = C.coerce_datetime(_rec("location.localtime"))
    b = C.coerce_datetime(_rec("current.last_updated"))
    seconds = F.abs(F.timestamp_diff("SECOND", a, b))
    return recs.select(
        "doc_id", "location_id",
        F.floor(seconds / 60).cast("bigint").alias("span_minutes"),
        F.coalesce(seconds < max_minutes * 60, F.lit(False)).alias("consistent"))


# ---------------------------------------------------------------- coercion

def coerce_string(spark, data_dir):
    return _city_value(spark, data_dir, C.coerce_string, "current.is_day")


def coerce_float(spark, data_dir):
    return _day_value(spark, data_dir, C.coerce_float, "day.maxtemp_c")


def coerce_integer(spark, data_dir):
    return _day_value(spark, data_dir, C.coerce_integer, "day.avghumidity")


def coerce_boolean(spark, data_dir):
    return _city_value(spark, data_dir, C.coerce_boolean, "current.is_day")


def coerce_date(spark, data_dir):
    return _day_value(spark, data_dir, C.coerce_date, "date")


def coerce_datetime(spark, data_dir):
    return _city_value(spark, data_dir, C.coerce_datetime, "current.last_updated")


def coerce_timestamp(spark, data_dir):
    return _city_value(spark, data_dir, C.coerce_timestamp, "current.last_updated")


def extract_date(spark, data_dir):
    return _city_value(spark, data_dir, lambda v: extract_date_text(text_of(v)), "current.last_updated")


# ---------------------------------------------------------------- validation

def valid_latitude(spark, data_dir):
    return _city_value(spark, data_dir, lambda v: V.valid_latitude(C.coerce_float(v)), "location.lat")


def valid_longitude(spark, data_dir):
    return _city_value(spark, data_dir, lambda v: V.valid_longitude(C.coerce_float(v)), "location.lon")


def valid_celsius(spark, data_dir):
    return _day_value(spark, data_dir, lambda v: V.valid_celsius(C.coerce_float(v)), "day.maxtemp_c")


def valid_fahrenheit(spark, data_dir):
    return _day_value(spark, data_dir, lambda v: V.valid_fahrenheit(C.coerce_float(v)), "day.maxtemp_f")


def valid_humidity(spark, data_dir):
    return _day_value(spark, data_dir, V.valid_humidity_value, "day.avghumidity")


def valid_timezone(spark, data_dir):
    return _city_value(spark, data_dir, lambda v: V.valid_timezone(C.coerce_string(v)), "location.tz_id")


def valid_date(spark, data_dir):
    return _day_value(spark, data_dir, lambda v: V.valid_date_text(text_of(v)), "date")


def valid_timestamp(spark, data_dir):
    return _city_value(spark, data_dir, lambda v: V.valid_timestamp_text(text_of(v)), "current.last_updated")


def valid_boolean(spark, data_dir):
    return _city_value(spark, data_dir, V.valid_boolean_value, "current.is_day")


# ---------------------------------------------------------------- specs and flattening

def flatten_forecast_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    usable = usable_deliveries(documents(spark, data_dir))
    return flatten_forecast_documents(usable, new_batch_id(), run_clock())


def flatten_current_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    usable = usable_deliveries(documents(spark, data_dir))
    return flatten_current_documents(usable, new_batch_id(), run_clock())


def flatten_location_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    usable = usable_deliveries(documents(spark, data_dir))
    return flatten_location_documents(usable, new_batch_id(), run_clock())


def apply_column_spec_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-conditions spec given as configuration, applied to every usable record."""
    records = city_records(usable_deliveries(documents(spark, data_dir)), keep=["snapshot_date", "object_name"])
    return apply_column_spec(records, CURRENT_SPEC, batch_id=new_batch_id(), load_dt=run_clock(),
                             keep=["snapshot_date", "object_name"])


def normalize_condition_text(c):
    """Condition text with runs of white space collapsed, trimmed and in title case."""
    return F.initcap(F.trim(F.regexp_replace(c, r"\s+", " ")))


def custom_column_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """A spec naming a user-registered validator (condition text normalisation) and an
    unknown one (left unchanged, with a warning)."""
    register_rule("normalize_condition_text", normalize_condition_text)
    config = {
        "location_id": {"mapping": "city_key", "data_type": "STRING"},
        "condition_text": {"mapping": "current.condition.text", "data_type": "STRING",
                           "validation": "normalize_condition_text"},
        "raw_condition_text": {"mapping": "current.condition.text", "data_type": "STRING"},
        "temp_c": {"mapping": "current.temp_c", "data_type": "FLOAT", "validation": "no_such_rule"},
    }
    spec = TableSpec.from_mapping("current_custom", config)
    records = city_records(usable_deliveries(documents(spark, data_dir)), keep=["snapshot_date", "object_name"])
    return apply_column_spec(records, spec, keep=["snapshot_date", "object_name"])




# Reference SQL for the jobs above, keyed by job name.
REFERENCE_SQL: dict[str, str] = {}
