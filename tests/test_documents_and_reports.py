"""Which bodies count as one JSON object, and reports against values worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from meteoflow.jobs import raw
from meteoflow.operators.flatten import explode_entities, parse_documents
from meteoflow.plans import marts
from meteoflow.plans.views import strict_date


def test_only_one_complete_object_is_read(spark):
    # made-up bodies: what a document may look like after a faulty delivery
    bodies = ['{"a":{"x":1},"b":null}', '{"a":{"x":1}}{"b":{"x":2}}', '{"a":{"x":1}} junk', '{"a":{"x":1}},{"b":{}}', '{"a":{"x":1}',
              '[{"a":{}}]', '3', '', ' {} ', None, '{"a":{"x":1},"b":{"x":2},"a":{"x":3}}']
    docs = parse_documents(spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string"))
    assert {r.doc_id for r in docs.where("_is_object").collect()} == {0, 8, 10}
    rows = explode_entities(docs, ["doc_id"]).withColumn("record", F.to_json("record")).orderBy("doc_id", "position").collect()
    assert [(r.doc_id, r.location_id, r.record) for r in rows] == [
        (0, "a", '{"x":1}'), (0, "b", "null"), (10, "b", '{"x":2}'), (10, "a", '{"x":3}')]


def test_text_condition_stays_json(spark, tmp_path):
    records = {"a": '"Mist"', "b": '{"text":"Mist","code":7}', "c": "null", "d": '["x",1]', "e": "2.5"}
    body = "{" + ",".join(f'"{k}":{{"current":{{"condition":{v}}}}}' for k, v in records.items()) + ',"f":{"current":{}}}'
    row = (1, "raw/weather/2025/06/15/weather_data_2025-06-15_feed1.json", dt.datetime(2025, 6, 15), body)
    spark.createDataFrame([row], "doc_id long, object_name string, received_at timestamp, body string").write.parquet(
        str(tmp_path / "weather_documents.parquet"))
    found = {r.location_id: r.condition_json for r in raw.nested_to_json(spark, str(tmp_path)).collect()}
    assert found.pop("f") is None
    assert {k: json.loads(v) for k, v in found.items()} == {k: json.loads(v) for k, v in records.items()}


def test_strict_date(spark):
    good = spark.createDataFrame([("2025-06-03",), (None,)], "day string").select(strict_date("day").alias("d"))
    assert [r.d for r in good.collect()] == [dt.date(2025, 6, 3), None]
    for text in ("2025", "2025-6", "2025-06-31", ""):
        with pytest.raises(Exception):
            spark.createDataFrame([(text,)], "day string").select(strict_date("day").alias("d")).collect()


def test_city_means(spark):
    forecast = spark.createDataFrame([("x1", 10.0, 2.0, 6.0), ("x2", 20.0, 4.0, 12.0), ("y", 5.0, 1.0, 3.0), ("gone", 9.0, 9.0, 9.0)],
                                     "location_id string, maxtemp_c double, mintemp_c double, avgtemp_c double")
    current = spark.createDataFrame([("x1", 7.0), ("x2", 9.0), ("x2", 11.0)], "location_id string, temp_c double")
    places = spark.createDataFrame([("x1", "X"), ("x2", "X"), ("y", "Y")], "location_id string, name string")
    found = marts.city_temperature_comparison(forecast, current, places, dt.datetime(2025, 6, 1))
    assert {(r.name, r.avg_current_temp_c, r.avg_max_temp_c, r.avg_min_temp_c, r.avg_forecast_temp_c) for r in found.collect()} == {
        ("X", 9.0, 15.0, 3.0, 9.0), ("Y", None, 5.0, 1.0, 3.0)}
