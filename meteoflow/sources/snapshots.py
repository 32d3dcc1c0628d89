"""Raw snapshot documents: reading, delivery de-duplication, triage and writing.

Raw files are JSON objects named ``.../weather_data_<yyyy-MM-dd>[_<feed>].json``.  A
document cannot be split, so parallelism comes from the number of files; several files
per day are allowed.  A table of deliveries (``doc_id, object_name, received_at, body``)
and a folder of files are interchangeable inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflow.functions.jsonvalue import is_nonempty_object, json_kind, text_of
from meteoflow.operators.flatten import API_ERROR_KEY, entries_of, is_usable, parse_documents
from meteoflow.session import written

SNAPSHOT_DAY_IN_NAME = r"weather_data_([0-9]{4}-[0-9]{2}-[0-9]{2})"

# Files of one day that share a folder.
FILES_PER_FOLDER = 500

QUARANTINE_DDL = ("doc_id bigint, object_name string, snapshot_date date, received_at timestamp_ntz, reason string, "
                  "body string")

# Document labels, in the order the rules are tried.
STATUS_MISSING = "missing"
STATUS_MALFORMED = "malformed"
STATUS_EMPTY = "empty"
STATUS_API_ERROR = "api_error"
STATUS_BAD_RECORD = "bad_record"
STATUS_OK = "ok"


def snapshot_date_of(object_name) -> F.Column:
    """The ``yyyy-MM-dd`` day embedded in a file name after ``weather_data_``."""
    return F.try_to_date(F.regexp_extract(object_name, SNAPSHOT_DAY_IN_NAME, 1), "yyyy-MM-dd")


def read_snapshot_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw files whole (one row per file, never split), from any Hadoop URI or glob.

    ``received_at`` is the file's modification time and ``doc_id`` a hash of path and time.
    """
    return _as_deliveries(spark.read.text(paths, wholetext=True))


def stream_snapshot_files(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Raw files as a stream, each read whole and once, while they land in ``folder``."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files) if max_files else spark.readStream
    return _as_deliveries(reader.text(folder, wholetext=True, recursiveFileLookup=True))


def _as_deliveries(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.file_modification_time")).alias("doc_id"),
        F.col("_metadata.file_path").alias("object_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("body"),
    )


def latest_deliveries(docs: DataFrame, usable_first: bool = False) -> DataFrame:
    """One delivery per ``object_name``: the latest ``received_at``, then the larger ``doc_id``.
    With ``usable_first`` an unusable delivery counts only if the file has no usable one.

    Only files delivered again are looked at closely.  They are few, and the list of the
    deliveries to leave out is written first, so Spark can broadcast it by its real size.
    """
    again = written(docs.groupBy("object_name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("object_name"),
                    "repeated-files")
    entries = F.col("_entries") if "_entries" in docs.columns else entries_of(F.col("body"), "string")
    usable = is_usable(entries) if usable_first else F.lit(True)
    judged = docs.join(again, "object_name", "left_semi").select("doc_id", "object_name", "received_at", usable.alias("usable"))
    best_first = Window.partitionBy("object_name").orderBy(F.desc("usable"), F.desc("received_at"), F.desc("doc_id"))
    superseded = judged.withColumn("kept", F.first("doc_id").over(best_first)).where("doc_id != kept").select("doc_id")
    return docs.join(written(superseded, "superseded"), "doc_id", "left_anti")


def read_snapshot_documents(docs: DataFrame) -> DataFrame:
    """The raw file set as read from storage: one row per file, whole text, snapshot day
    from the name.  Bodies are never parsed or rejected here."""
    latest = latest_deliveries(docs)
    return latest.select("object_name", snapshot_date_of(F.col("object_name")).alias("snapshot_date"),
                         F.col("received_at").cast("timestamp_ntz").alias("received_at"), "body")


def triage_documents(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Label every delivery: missing, malformed, empty, api_error, bad_record or ok.

    ``city_count`` is the number of top-level keys (NULL when missing or malformed) and
    ``is_late`` says the file arrived after the end of the day after its snapshot day.  ``keep`` names
    further columns to carry along.
    """
    parsed = parse_documents(docs)
    has_bad_value = F.exists(F.map_values("_entries"), lambda v: ~is_nonempty_object(v))
    status = (F.when(F.col("body").isNull(), STATUS_MISSING)
              .when(~F.col("_is_object"), STATUS_MALFORMED)
              .when(F.size("_entries") == 0, STATUS_EMPTY)
              .when(F.array_contains(F.map_keys("_entries"), F.lit(API_ERROR_KEY)), STATUS_API_ERROR)
              .when(has_bad_value, STATUS_BAD_RECORD)
              .otherwise(STATUS_OK))
    snapshot_date = snapshot_date_of(F.col("object_name"))
    late_after = F.date_add(snapshot_date, 2).cast("timestamp_ntz")
    return parsed.select(
        "doc_id", "object_name", snapshot_date.alias("snapshot_date"), status.alias("status"),
        F.when(F.col("_is_object"), F.size("_entries")).cast("int").alias("city_count"),
        (F.col("received_at").cast("timestamp_ntz") >= late_after).alias("is_late"),
        *keep,
    )


def rejected_city_records(docs: DataFrame) -> DataFrame:
    """The city records that loading rejects, with the document that each came in.

    These are the values of usable documents that aren't objects or are empty ones: ``doc_id,
    object_name, snapshot_date, location_id, kind, value``, with the value of a text only.  The
    document's other cities are loaded.  Every delivery counts.
    """
    records = parse_documents(docs).where(is_usable(F.col("_entries"))).select(
        "doc_id", "object_name", snapshot_date_of(F.col("object_name")).alias("snapshot_date"), F.explode("_entries").alias("location_id", "record"))
    return (records.where(~is_nonempty_object(F.col("record")))
            .select("doc_id", "object_name", "snapshot_date", "location_id", json_kind(F.col("record")).alias("kind"),
                    text_of(F.col("record")).alias("value")))


def quarantine_documents(docs: DataFrame, path: str, fail_on_bad: bool = False) -> DataFrame:
    """Write every document that isn't ok under ``path``, unchanged and with the reason; return what was written.

    ``path`` has a folder for each snapshot day.  Running a day again replaces its folder, so
    each document is there once.  With ``fail_on_bad`` any such document then fails the run.
    """
    reasons = triage_documents(docs, keep=["received_at", "body"]).where(F.col("status") != STATUS_OK)
    (reasons.select("doc_id", "object_name", "snapshot_date", "received_at", F.col("status").alias("reason"), "body")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(path))
    aside = (docs.sparkSession.read.schema(QUARANTINE_DDL).parquet(path)
             .select("doc_id", "object_name", "snapshot_date", "received_at", "reason", "body"))
    if fail_on_bad and not aside.isEmpty():
        raise ValueError(f"some raw documents are not usable; see {path}")
    return aside


def city_snapshot_documents(current_rows: DataFrame) -> DataFrame:
    """Nest current-conditions rows back into city-keyed daily documents.

    Rows of one ``(location_id, date)`` get ``copy_index`` 0, 1, ... and there is one
    document per ``(date, copy_index)``: a JSON object from city key to
    ``{current: {last_updated, temp_c, temp_f, is_day, condition: {text, code}}}``.
    """
    rows = current_rows.where(F.col("date").isNotNull())
    w = Window.partitionBy("location_id", "date").orderBy("last_updated", "temp_c", "condition_text")
    record = F.struct(F.struct(
        F.date_format("last_updated", "yyyy-MM-dd HH:mm").alias("last_updated"),
        F.col("temp_c").alias("temp_c"),
        F.col("temp_f").alias("temp_f"),
        F.when(F.col("is_day").isNull(), None).when(F.col("is_day"), 1).otherwise(0).alias("is_day"),
        F.struct(F.col("condition_text").alias("text"), F.col("condition_code").alias("code")).alias("condition"),
    ).alias("current"))
    indexed = rows.select("location_id", F.col("date").alias("snapshot_date"),
                          (F.row_number().over(w) - 1).cast("int").alias("copy_index"),
                          record.alias("record"))
    docs = (indexed.groupBy("snapshot_date", "copy_index")
            .agg(F.map_from_entries(F.collect_list(F.struct("location_id", "record"))).alias("_m")))
    return docs.select("snapshot_date", "copy_index", F.size("_m").cast("int").alias("city_count"),
                       F.to_json("_m", {"ignoreNullFields": "false"}).alias("body"))


def write_snapshot_files(documents: DataFrame, root: str) -> DataFrame:
    """Write each document of :func:`city_snapshot_documents` as one file and read the files back.

    The files are ``<root>/file=weather_data_<day>_<n>.json/part-*``: Spark names the file itself,
    so its snapshot day stands in the name of its folder, and ``object_name`` is the whole path.  A
    folder holds up to ``FILES_PER_FOLDER`` files of its day, all from one task, since making,
    moving and listing a folder for each file takes much of the time.  The files are opened once.
    """
    folder = F.format_string("weather_data_%s_%s.json", F.col("snapshot_date").cast("string"),
                             F.floor(F.col("copy_index") / FILES_PER_FOLDER).cast("string"))
    (documents.select(folder.alias("file"), "body").repartition("file")
     .write.mode("errorifexists").option("maxRecordsPerFile", 1).partitionBy("file").text(root))
    return written(read_snapshot_files(documents.sparkSession, root), "snapshot-bodies")
