"""Token counts per document, without moving any word between tasks."""

from __future__ import annotations

import json
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.byte_bpe import WordEncoder
from meteoflow.llm.workers import kept


def frequent_word_lengths(tokenizer_json: str) -> dict[str, int]:
    """Token counts of the words that the vocabulary holds, alone and before a comma or stop.

    BPE gives a word an entry of its own when it is frequent, so the vocabulary is a list of
    frequent words whose size is fixed by the tokenizer and not by the corpus.
    """
    encoder = WordEncoder(tokenizer_json, len)
    if not encoder.by_word:
        return {}
    words = [w[1:] for w in json.loads(tokenizer_json)["model"]["vocab"] if w[0] == "Ġ" and w[1:].isascii() and w[1:].isalpha()]
    return {w + end: len(encoder.ids_of(f" {w}{end}")) for w in words for end in ("", ",", ".")}


def count_tokens(documents: DataFrame, tokenizer_path: str, token_limit: int = 512) -> DataFrame:
    """Per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    Two tiers: a broadcast table of frequent words' lengths, then a cache in each Python
    worker that the tokenizer fills on a miss.  A null text counts as empty (0 tokens);
    repeated rows each get a row; other columns are ignored.
    """
    spark: SparkSession = documents.sparkSession
    source = Path(tokenizer_path).read_text(encoding="utf-8")
    key = sha256(source.encode()).hexdigest()
    shared = spark.sparkContext.broadcast((source, frequent_word_lengths(source)))

    def count(batches):
        encoder = kept(f"token lengths {key}", lambda: WordEncoder(shared.value[0], len, shared.value[1]))
        for batch in batches:
            tokens = [sum(encoder.values_of(text.as_py())) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    id_kind = documents.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"doc_id {id_kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > token_limit))
