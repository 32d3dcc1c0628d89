"""Warehouse tables in Spark's catalog: schema, keyed replacement of days, and publishing.

A table kept by day has one partition per ``date``.  Parquet has no MERGE, so the new content of
the days that a batch touches is written to a fresh folder, and then the catalog's partitions of
just these days are pointed at it.  Files of other days stay as they are, readers see a day's old
or its new content, and repeating the last step changes nothing.

The finished batches of a table are listed in another one, ``<table>_batches``.  A batch is
listed before the table changes, so a load that stops in the middle goes on from the written days.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.operators.merge import DAY_KEYS, upsert
from meteoflow.operators.spec import TableSpec
from meteoflow.session import scratch_path, written

Days = dict[_dt.date | None, str]


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _partition(day: _dt.date | None, column: str = "date") -> str:
    value = "null" if day is None else f"DATE'{day}'"
    return f"PARTITION ({column} = {value})"


def forget_table(spark: SparkSession, name: str) -> None:
    """Take a table's name out of the catalog, if it is there; its files stay.

    A managed table is refused, as Spark would delete its files along with the name.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table, which is not replaced")
        spark.sql(f"DROP TABLE {name}")


def create_day_table(spark: SparkSession, name: str, schema: T.StructType, column: str = "date") -> None:
    """Create an empty table kept by day, if there is none of this name."""
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} ({_columns(schema)}) USING parquet PARTITIONED BY ({column}) LOCATION '{scratch_path(spark, name)}'")


def create_table_from_spec(spark: SparkSession, name: str, spec: TableSpec) -> None:
    """Create an empty table with the spec's columns and types, if absent: kept by day if it has a date."""
    schema = spark.createDataFrame([], spec.schema_ddl()).schema
    if "date" in schema.names:
        create_day_table(spark, name, schema)
    elif not spark.catalog.tableExists(name):
        publish_table(spark.createDataFrame([], schema), name)


def evolve_schema(target: T.StructType, batch: T.StructType) -> T.StructType:
    """Target columns keep their position and (spec) type; batch-only columns are appended
    in batch order with the batch type; nothing is dropped."""
    names = {f.name for f in target.fields}
    return T.StructType(list(target.fields) + [f for f in batch.fields if f.name not in names])


def schema_rows(schema: T.StructType) -> list[tuple[int, str, str]]:
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast ``df`` to ``schema``: missing columns become NULL, extra ones are dropped."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_days(rows: DataFrame, column: str = "date") -> Days:
    """Write rows with one folder per day below a fresh one, and return the folders.

    Rebalancing gives a day few files and splits a day that is too large for one task.  The list
    of days that reaches the driver is bounded by the calendar.
    """
    spark, folder = rows.sparkSession, scratch_path(rows.sparkSession, "days")
    rows.hint("rebalance", F.col(column)).write.partitionBy(column).parquet(folder)
    days = spark.read.schema(rows.schema).parquet(folder).select(column).distinct().collect()
    return {day: f"{folder}/{column}={'__HIVE_DEFAULT_PARTITION__' if day is None else day}" for day, in days}


def point_days(spark: SparkSession, name: str, days: Days) -> None:
    """Let the table read these days from their folders, whatever it had for them."""
    if days:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(f"{_partition(day)} LOCATION '{path}'" for day, path in days.items()))
        for day, path in days.items():
            spark.sql(f"ALTER TABLE {name} {_partition(day)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)


def store_days(rows: DataFrame, name: str) -> None:
    """Store rows as a new table kept by day, if there is none of this name."""
    if not rows.sparkSession.catalog.tableExists(name):
        days = write_days(rows)
        create_day_table(rows.sparkSession, name, rows.schema)
        point_days(rows.sparkSession, name, days)


def copy_day_table(spark: SparkSession, source: str, name: str) -> None:
    """Make ``name`` a table of its own over the files that ``source`` has now; no row is copied."""
    forget_table(spark, name)
    forget_table(spark, f"{name}_batches")
    create_day_table(spark, name, spark.table(source).schema)
    folders = spark.table(source).groupBy("date").agg(F.min("_metadata.file_path")).collect()
    point_days(spark, name, {day: path.rsplit("/", 1)[0] for day, path in folders})


def merged_days(spark: SparkSession, name: str, batch: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame] = upsert) -> Days:
    """Write the new content of every day that ``batch`` touches and return the folders.

    Only those days are read (the NULL day too if the batch has such rows).  ``merge`` takes
    the stored rows of these days and the batch.  Columns that only the batch has are added.
    """
    batch = written(batch, "batch")
    added = [f for f in batch.schema.fields if f.name not in spark.table(name).columns]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_columns(T.StructType(added))})")
    table = spark.table(name)
    days = [day for day, in batch.select("date").distinct().collect()]
    touched = F.col("date").isin([day for day in days if day is not None])
    stored = table.where(touched | F.col("date").isNull() if None in days else touched)
    return write_days(merge(stored, conform(batch, table.schema)).select(*table.columns))


def replace_days(spark: SparkSession, name: str, batch: DataFrame, keys: Sequence[str] = DAY_KEYS) -> None:
    """Keyed delete-and-insert of ``batch`` that rewrites only the days it touches."""
    point_days(spark, name, merged_days(spark, name, batch, lambda old, new: upsert(old, new, keys)))


def apply_once(spark: SparkSession, name: str, label: str, merged: Callable[[], Days]) -> bool:
    """Apply one labelled batch exactly once, whatever run stopped where.  False for a finished batch.

    ``merged`` writes the touched days.  Their folders are listed before the table changes; a
    later run then points the table at them again instead of merging the batch a second time.
    """
    log = f"{name}_batches"
    if not spark.catalog.tableExists(log):
        spark.sql(f"CREATE TABLE {log} (label string, done boolean, days array<struct<day: date, path: string>>) USING parquet "
                  f"LOCATION '{scratch_path(spark, log)}'")

    def note(done: bool, days: Days) -> None:
        spark.createDataFrame([(label, done, [*days.items()])], spark.table(log).schema).coalesce(1).write.insertInto(log)

    noted = {row["done"]: {x["day"]: x["path"] for x in row["days"]} for row in spark.table(log).where(F.col("label") == label).collect()}
    if True in noted:
        return False
    if not noted:
        noted[False] = merged()
        note(False, noted[False])
    point_days(spark, name, noted[False])
    note(True, {})
    return True


def load_batches(spark: SparkSession, name: str, staged: DataFrame, typer, load_dt: _dt.datetime,
                 keys: Sequence[str] = DAY_KEYS, order_col: str = "snapshot_date", stop_after=None) -> list[str]:
    """Apply staged batches one snapshot day at a time, in ascending order.  A finished day
    is never replayed, so a restarted load continues where it stopped.

    ``stop_after`` ends the run after that day.  Returns the days applied.
    """
    applied = []
    for day in sorted(str(r[0]) for r in staged.select(order_col).distinct().collect()):
        rows = typer(staged.where(F.col(order_col).cast("string") == day).dropDuplicates(), load_dt, keep_snapshot=False)
        if apply_once(spark, name, day, lambda: merged_days(spark, name, rows, lambda old, new: upsert(old, new, keys))):
            applied.append(day)
        if day == str(stop_after):
            break
    return applied


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """Publish a fully rebuilt table under a catalog name and read it.

    The rows are written to a fresh folder first, then the name is pointed at it, so readers
    see the old or the new content, never a partial write, and ``df`` may read the old one.
    """
    spark, folder = df.sparkSession, scratch_path(df.sparkSession, name)
    df.write.parquet(folder)
    if spark.catalog.tableExists(name) and _columns(spark.table(name).schema) == _columns(df.schema):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:  # the columns changed; the files of the old table stay
        forget_table(spark, name)
        spark.sql(f"CREATE TABLE {name} ({_columns(df.schema)}) USING parquet LOCATION '{folder}'")
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> None:
    """Publish a model as a named (session) view that other models read by name."""
    df.createOrReplaceTempView(name)
