"""Ready-to-run queries over a folder of Parquet tables, one for each operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import (decontaminate, forest_search, kd_search, line_dedup, near_dedup, phrases, pii, quality, sentencepiece_codec,
                           token_counts, token_files, warc)

#: A third of the documents, whose labels are never learned from.
HELD_OUT = "pmod(crc32(cast(doc_id as string)), 3) = 1"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best other vectors for each fiftieth one: ``query_id, rank, vec_id, score``."""
    return kd_search.top_k(kd_search.quantised(table(spark, data_dir, "embeddings")), "vec_id % 50 = 0", 5)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text's SentencePiece ids and their decoding, as counts and digests."""
    return sentencepiece_codec.encode_and_decode(table(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def shared_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that many share: ``doc_id, n_lines, n_dropped, kept_sha256``."""
    return (line_dedup.drop_shared_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")))


def token_counts_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token and byte counts, and whether a text is longer than 512 tokens."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), 512)


def token_file_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read each document's place and checksum from them."""
    return token_files.read_token_files(
        token_files.write_token_files(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as web archives and read one row per record back."""
    return warc.read_archives(warc.write_archives(table(spark, data_dir, "pages")))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontaminate.leaked_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def fitted_quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> quality.AttentionModel:
    """The quality model, learned from the labels outside the held-out third."""
    return quality.fit(documents, table(spark, data_dir, "labels").where(f"NOT {HELD_OUT}"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality: ``doc_id, held_out, score, predicted``."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return (quality.score(documents, fitted_quality(spark, documents, data_dir))
            .select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", F.expr("cast(score >= 0.5 as int)").alias("predicted")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of e-mail and IP addresses, card and phone numbers in each document."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.find_personal_data(documents, pii.fit(documents))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the smallest doc_id of its near-duplicate group."""
    return near_dedup.near_duplicate_groups(table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's strongest phrases of two to four words."""
    return phrases.collocations(table(spark, data_dir, "documents"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest other vectors found for each twentieth one: ``query_id, rank, vec_id, score``."""
    return forest_search.nearest(table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", 20)
