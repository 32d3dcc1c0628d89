"""Spark session defaults, the run clock and the shared scratch location."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: wall-clock timestamps are interpreted in UTC,
# ANSI mode makes plain casts fail loudly, and AQE re-plans joins and splits skew at runtime.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "meteoflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Pin the settings that change results (time zone, ANSI, repeated JSON keys) on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # the last value counts


def run_clock(as_of: _dt.datetime | str | None = None) -> _dt.datetime:
    """One clock reading per run, to the second, so every row of a run shares it."""
    if as_of is None:
        return _dt.datetime.now().replace(microsecond=0)
    if isinstance(as_of, str):
        return _dt.datetime.fromisoformat(as_of)
    return as_of


def new_batch_id() -> str:
    """A version-4 UUID made once on the driver and shared by every row of a run."""
    return str(uuid.uuid4())


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without one gets a
    private folder of its own, which is also registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="meteoflow-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the scratch root."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the scratch folder and read back.

    It is computed once however often it is used, a lost executor doesn't recompute it, and
    Spark knows its size in bytes when it chooses between a broadcast and a shuffle join.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
