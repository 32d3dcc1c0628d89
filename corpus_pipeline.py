"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes ``(spark, docs, data_dir)``.  Its result is written as Parquet and read back
as the next stage's ``docs``.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import decontaminate, line_dedup, near_dedup, quality, sentencepiece_codec
from meteoflow.llm.queries import fitted_quality, table, tokenizer
from meteoflow.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality model scores below one half."""
    rows = docs.select("text", F.struct("*").alias("row"))  # so that a column named score stays as it is
    return quality.score(rows, fitted_quality(spark, docs, data_dir)).where("score >= 0.5").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that many documents share from all but one of them."""
    return (line_dedup.drop_shared_lines(docs)
            .withColumn("n_chars", F.expr("CASE WHEN n_dropped > 0 THEN cast(length(text) as bigint) ELSE n_chars END"))
            .select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of the document with the smallest id of each group of near-duplicates, and rows without an id."""
    copies = near_dedup.near_duplicate_groups(docs).where("doc_id != group_id").select("doc_id")
    kept = docs.where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).union(docs.where("doc_id IS NULL"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    leaks = decontaminate.leaked_items(docs, table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, as binary with four bytes an id, and their count."""
    return (sentencepiece_codec.encode_and_decode(docs, tokenizer("piece_bpe_32k.model"), keep_ids=True)
            .select("doc_id", "n_tokens", "ids", "ids_sha256"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs, folder = table(spark, data_dir, "documents"), scratch_path(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
