"""Relational database export and read-back over JDBC.

The URL, table and driver are the caller's; the database's JDBC driver jar must be on
the classpath.  Writes are batched by Spark's JDBC writer, one transaction per partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "overwrite", batch_size: int = 10_000, partitions: int | None = None) -> None:
    out = df.repartition(partitions) if partitions else df
    props = {"batchsize": str(batch_size), **(properties or {})}
    out.write.jdbc(url, table, mode=mode, properties=props)


def read_alerts_since(spark: SparkSession, url: str, table: str, exec_date: _dt.date,
                      properties: dict | None = None) -> DataFrame:
    """Alerts dated on or after the run date; the filter is pushed into the database query."""
    df = spark.read.jdbc(url, table, properties=properties or {})
    return df.where(F.col("date") >= F.lit(exec_date)).orderBy("location_id", "date")
