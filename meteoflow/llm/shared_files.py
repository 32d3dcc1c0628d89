"""Binary files that executors write to, and read from, the cluster's shared folder.

A task names each file afresh and returns the name as a row.  Only names that reach the
written list of files are ever read, so a task that is repeated after a lost executor
leaves at most an unused file behind.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from meteoflow.session import scratch_path


def new_folder(spark: SparkSession, label: str) -> str:
    """Make a fresh folder below ``spark.checkpoint.dir``."""
    folder = scratch_path(spark, label)
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    return folder


def new_name(folder: str, suffix: str) -> str:
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def open_output(uri: str):
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_output_stream(path, compression=None)


def open_input(uri: str):
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_stream(path, compression=None)


def map_array(uri: str, dtype: str) -> np.ndarray:
    """The file as an array: memory-mapped where the store is a mounted folder."""
    store, path = fs.FileSystem.from_uri(uri)
    if store.get_file_info(path).size == 0:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read(), dtype=dtype)


def written(frame: DataFrame, folder: str) -> DataFrame:
    """Run the frame once, keep its rows as Parquet in the folder, and read them back."""
    spark = frame.sparkSession
    frame.write.parquet(f"{folder}/rows")
    return spark.read.schema(frame.schema).parquet(f"{folder}/rows")
