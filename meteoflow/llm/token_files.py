"""Token ids of a corpus as flat binary files, in ascending document order.

Each task writes one pair of files: ``.ids`` holds the ids of its documents one after the
other, as little-endian unsigned integers of the narrowest width for the vocabulary;
``.index`` holds 64-bit pairs (document id, offset of its first token), closed by a pair
(0, number of ids).  The list of files gives each file's base, the count of all ids in
the files before it, so a global position is base plus offset.
"""

from __future__ import annotations

import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.byte_bpe import BatchEncoder, id_type
from meteoflow.llm.shared_files import map_array, new_folder, new_name, open_output, written
from meteoflow.llm.workers import kept

#: Texts that are encoded together.
GROUP = 4096


def write_token_files(documents: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Encode every text, append ``end_id``, write the files, and return their list.

    Columns: ``part, file, id_type, n_docs, n_ids, base``.  A null text counts as empty and
    has the end id alone.  Rows that repeat a doc_id are all kept, ordered by text.  Rows without
    a doc_id are left out, as the index can't name them.
    """
    spark = documents.sparkSession
    folder = new_folder(spark, "token-files")
    source = Path(tokenizer_path).read_text(encoding="utf-8")
    dtype = id_type(source)
    key = sha256(source.encode()).hexdigest()
    shared = spark.sparkContext.broadcast(source)

    def write(batches):
        encoder = kept(f"token ids {key}", lambda: BatchEncoder(shared.value, dtype))
        name, at, doc_ids, starts = new_name(folder, ""), 0, [], []
        with open_output(name + ".ids") as out:
            for batch in (part for whole in batches for part in (whole.slice(i, GROUP) for i in range(0, len(whole), GROUP))):
                ids, sizes = encoder.encode(batch.column(1).to_pylist(), [end_id])
                doc_ids.append(batch.column(0).to_numpy())
                starts.append(at + np.cumsum(sizes) - sizes)
                at += len(ids)
                out.write(ids.tobytes())
        with open_output(name + ".index") as out:
            index = np.column_stack((np.concatenate([*doc_ids, [0]]), np.concatenate([*starts, [at]])))
            out.write(index.astype("<i8").tobytes())
        if len(index) > 1:
            row = [TaskContext.get().partitionId()], [name], [dtype], [len(index) - 1], [at]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], ["part", "file", "id_type", "n_docs", "n_ids"])

    ordered = (documents.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = written(ordered.mapInArrow(write, "part long, file string, id_type string, n_docs long, n_ids long"), folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document, from the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is over the ids as
    little-endian unsigned 32-bit integers.
    """
    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = map_array(row["file"] + ".ids", row["id_type"])
                index = map_array(row["file"] + ".index", "<i8").reshape(-1, 2)
                starts = index[:, 1]
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts[:-1], starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(index[:-1, 0]), pa.array(starts[:-1] + row["base"]), pa.array(np.diff(starts)), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = files.sparkSession.sparkContext.defaultParallelism * 4
    return files.repartition(tasks, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
