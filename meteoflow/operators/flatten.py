"""Flattening raw snapshot documents into city records and spec-shaped rows.

A document is one JSON object from city key to ``{location, current, forecast}``.  Its
top-level entries are read as a map from key to VARIANT, which keeps the order of the
keys in the text.  Everything here is narrow: no shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.jsonvalue import array_elements, get_path, is_nonempty_object, is_object, json_kind
from meteoflow.operators.spec import TableSpec, apply_column_spec

API_ERROR_KEY = "api_error"
MARKER = "end of document"


def entries_of(body: Column, value_type: str = "variant") -> Column:
    """The top-level entries of a body that is one complete JSON object, in text order, else NULL.

    The body is read as the first of two elements of an array, the second being a marker.  Only a
    complete object leaves exactly these two: behind a cut one, a second one or a stray bracket
    the marker is missing or stands elsewhere.  Of a repeated key the last value counts.  Each
    entry is a value of its own, so a document may be larger than one VARIANT can be.
    """
    read = F.from_json(F.concat(F.lit("["), body, F.lit(f',{{"{MARKER}":0}}]')), f"array<map<string,{value_type}>>",
                       {"allowSingleQuotes": "false"})
    whole = F.filter(F.array(read), lambda found: (F.size(found) == 2) & F.array_contains(F.map_keys(F.get(found, F.lit(1))), F.lit(MARKER)))
    return F.get(F.transform(whole, lambda found: _last_values(F.get(found, F.lit(0)))), F.lit(0))


def _last_values(entries: Column) -> Column:
    keys = F.map_keys(entries)
    last = F.filter(F.map_entries(entries), lambda entry, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), entry["key"]))
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(last)).otherwise(entries)


def parse_documents(docs: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``_entries`` (top-level entries in document order) and ``_is_object`` (whether there are any to read).

    Documents that were parsed before are returned as they are.  The entries leave a generator, below which Spark can't move a later filter, so each body is parsed once.
    """
    if "_entries" in docs.columns:
        return docs
    return (docs.select("*", F.explode_outer(F.array(entries_of(F.col(body_col)))).alias("_entries"))
            .withColumn("_is_object", F.col("_entries").isNotNull()))


def is_usable(entries: Column) -> Column:
    """Whether a document has entries and none of them reports an error of the feed."""
    return F.coalesce((F.size(entries) > 0) & ~F.array_contains(F.map_keys(entries), F.lit(API_ERROR_KEY)), F.lit(False))


def explode_entities(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per top-level key: ``position`` from 0 in text order, the key as
    ``location_id``, the value as VARIANT ``record`` and its JSON ``value_kind``."""
    rows = parsed.where(F.col("_is_object")).select(
        *keep, F.posexplode("_entries").alias("position", "location_id", "record"))
    return rows.withColumn("value_kind", json_kind(F.col("record")))


def city_records(parsed: DataFrame, keep: list[str], require_nonempty: bool = False) -> DataFrame:
    """Top-level values that are JSON objects (non-empty ones only, if asked): city records."""
    ents = parsed.where(F.col("_is_object")).select(
        *keep, F.posexplode("_entries").alias("position", "location_id", "record"))
    return ents.where((is_nonempty_object if require_nonempty else is_object)(F.col("record")))


def rejected_records(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Top-level values that are not non-empty objects, reported with their document."""
    ents = parsed.where(F.col("_is_object")).select(
        *keep, F.posexplode("_entries").alias("position", "location_id", "record"))
    return (ents.where(~is_nonempty_object(F.col("record")))
            .select(*keep, "position", "location_id", json_kind(F.col("record")).alias("value_kind")))


def forecast_days(records: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of ``forecast.forecastday`` in array order (``day_index`` from 0);
    a missing, empty or non-array value gives no rows."""
    return records.select(
        *keep, "location_id", "record",
        F.posexplode(array_elements(get_path(F.col("record"), "forecast.forecastday"))).alias("day_index", "element"))


def add_lineage(records: DataFrame, batch_id: str, load_dt: _dt.datetime) -> DataFrame:
    """Stamp records with the run's ``batch_id``, ``load_dt`` and their ``city_key``."""
    return records.withColumns({
        "city_key": F.col("location_id"),
        "batch_id": F.lit(batch_id).cast("string"),
        "load_dt": F.lit(load_dt).cast("timestamp_ntz"),
    })


def flatten_with_spec(records: DataFrame, spec: TableSpec, batch_id: str, load_dt: _dt.datetime,
                      keep: list[str], rules=None) -> DataFrame:
    """Apply a table spec to city records (``location_id`` and VARIANT ``record``)."""
    return apply_column_spec(records, spec, record_col="record", city_key_col="location_id",
                             batch_id=batch_id, load_dt=load_dt, keep=keep, rules=rules)


def leaf(path: str) -> Column:
    """The VARIANT at ``path`` inside the ``record`` column."""
    return get_path(F.col("record"), path)
