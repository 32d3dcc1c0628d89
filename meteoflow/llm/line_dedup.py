"""Removal of lines that many documents share, by DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A document's lines; a null or empty text is one empty line.
LINES = r"split(coalesce(text, ''), '\n', -1)"
#: Tells texts of one doc_id apart.
VERSION = "xxhash64(text)"
#: Stripped of ASCII white space, with A-Z in lower case.
KEY = r"translate(trim(BOTH ' \t\n\u000B\u000C\r' FROM line), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
#: Whether line i's bit is unset in the map from i div 64 to 64 bits.
KEPT = "(shiftright(coalesce(element_at(b.dropped, i div 64), 0L), cast(i % 64 as int)) & 1L) = 0"


def dropped_line_bitmaps(documents: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """Per text that loses lines: ``doc_id, version, dropped``, a compressed bitmap of their positions.

    Lines whose key has ``min_length`` code points or more and stands in at least
    ``min_documents`` documents are dropped from all but the largest doc_id that holds it.
    ``dropped`` maps position div 64 to 64 bits and leaves out words without a set bit.

    Key hashes of 128 bits are range-partitioned and sorted by document and position, and a
    running window takes each key's first occurrence from that order.  A slice number from
    the document stands behind the hash, so a key that many documents hold spreads over
    partitions; the slices' first occurrences are then combined.  Rows with a null doc_id
    count as no document and lose nothing.  Rows that repeat a doc_id count as one document; where
    their texts differ, ``version``, a hash of the text, tells them apart.
    """
    lines = (documents.where("doc_id IS NOT NULL").selectExpr("doc_id", f"{VERSION} AS version", f"posexplode({LINES}) AS (position, line)")
             .where(F.length("line") >= min_length).selectExpr("doc_id", "version", "position", f"{KEY} AS key")
             .where(F.length("key") >= min_length)
             .selectExpr("version", "xxhash64(key) AS high", "xxhash64(1, key) AS low", "pmod(xxhash64(doc_id), 1024) AS slice",
                         "doc_id", "position"))
    ordered = lines.repartitionByRange("high", "low", "slice")
    stream = Window.partitionBy("high", "low", "slice").orderBy(F.desc("doc_id"), "version", "position")  # all columns, so that both uses share one shuffle
    firsts = (ordered.select("high", "low", F.first("doc_id").over(stream).alias("keeper"),
                             F.lag("doc_id").over(stream).eqNullSafe(F.col("doc_id")).alias("again"))
              .groupBy("high", "low").agg(F.max("keeper").alias("keeper"), F.count_if(~F.col("again")).alias("n")))
    # dealt anew, so that the join below can split the partition of a key with many lines
    shared = firsts.where(F.col("n") >= min_documents).drop("n").hint("rebalance")
    return (ordered.join(shared, ["high", "low"]).where("doc_id < keeper")
            .groupBy("doc_id", "version", F.expr("position div 64").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, position % 64))").alias("bits"))
            .groupBy("doc_id", "version").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped")))


def drop_shared_lines(documents: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """The documents, all columns kept, with ``text`` cut to its kept lines.

    Adds ``n_lines`` (before) and ``n_dropped``, in place of columns of these names.  A document
    that loses nothing keeps its text as it is, null included.
    """
    bitmaps = dropped_line_bitmaps(documents, min_length, min_documents).alias("b")
    kept = f"array_join(filter({LINES}, (line, i) -> {KEPT}), '\\n')"
    changed = {"text": F.expr(f"CASE WHEN b.dropped IS NULL THEN text ELSE {kept} END"),
               "n_lines": F.expr(f"cast(size({LINES}) as bigint)"),
               "n_dropped": F.expr("coalesce(aggregate(map_values(b.dropped), 0L, (n, bits) -> n + bit_count(bits)), 0L)")}
    order = [c for c in documents.columns if c not in ("n_lines", "n_dropped")] + ["n_lines", "n_dropped"]
    columns = [F.col(f"d.`{c}`") for c in documents.columns if c not in changed or c == "text"]
    return (documents.alias("d").join(bitmaps, F.expr(f"d.doc_id = b.doc_id AND {VERSION} = b.version"), "left")
            .select(*columns, *[value.alias(f"new {name}") for name, value in changed.items()])
            .drop("text").withColumnsRenamed({f"new {name}": name for name in changed}).select(*order))
