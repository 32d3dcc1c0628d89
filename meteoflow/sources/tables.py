"""Reading named Parquet tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``; with a schema, no inference happens."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
