"""Table loading shared by the jobs."""

from __future__ import annotations

import datetime as _dt
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators.flatten import city_records, forecast_days, parse_documents
from meteoflow.session import apply_runtime_conf
from meteoflow.sources.tables import read_table
from meteoflow.sources.warehouse import copy_day_table, publish_table, store_days

DOCUMENTS = "weather_documents"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_runtime_conf(spark)
    return read_table(spark, data_dir, name)


def stored_table(spark: SparkSession, data_dir: str, name: str, database: str) -> str:
    """The folder's table as a catalog table of ``database``, which a job may change; returns its name.

    A table with dates is stored by day once for each folder, and the job's table starts on the same files.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    rows, own = table(spark, data_dir, name), f"{database}.{name}"
    if name in ("l0_forecast", "l0_current"):
        kept = f"{name}_{crc32(data_dir.encode())}"
        store_days(rows, kept)
        copy_day_table(spark, kept, own)
    else:
        publish_table(rows, own)
    return own


def documents(spark: SparkSession, data_dir: str, deal_out: bool = True) -> DataFrame:
    """The raw documents, dealt out to as many tasks as shuffles have, as parsing costs far more than moving them.

    Turn ``deal_out`` off for documents that already lie in many files of like size.
    """
    docs = table(spark, data_dir, DOCUMENTS).select("doc_id", "object_name", "received_at", "body")
    return docs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))) if deal_out else docs


def every_delivery_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """City records of every delivery: top-level object values of bodies that are JSON
    objects, with ``doc_id``, ``location_id`` and VARIANT ``record``."""
    parsed = parse_documents(documents(spark, data_dir))
    return city_records(parsed, keep=["doc_id"])


def every_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast-day elements of every delivery's city records (``element`` VARIANT)."""
    return forecast_days(every_delivery_records(spark, data_dir), keep=["doc_id"])


def d(text: str) -> _dt.date:
    return _dt.date.fromisoformat(text)


def ts(text: str) -> _dt.datetime:
    return _dt.datetime.fromisoformat(text)


def ordered(df: DataFrame, *cols: str) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])
