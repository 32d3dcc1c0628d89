"""Near-duplicate documents by Order MinHash, which follows edits and not only shared words.

Each of several sketches takes the few smallest hashes of a text's five-word runs, where the
second occurrence of a run counts as another run, and keeps them in text order.  Texts that
share a sketch are candidates, and a banded alignment of their words decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.components import components
from meteoflow.llm.shared_files import new_folder, written
from meteoflow.llm.word_codes import PUNCTUATION, WordCodes, mixed, windows
from meteoflow.llm.workers import kept

#: Words in a run, sketches of a text, and runs in a sketch.  Of texts with 19 words in 100 changed,
#: just within the default similarity, nine pairs in ten then share a sketch; of closer ones more.
#: A set of sketches is kept in the bits of a long, so there can be 64 at most.
RUN, SKETCHES, MINIMA = 5, 64, 2
#: Texts of a block; two blocks of a bucket are compared by one task.
BLOCK = 512
SEEDS = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64))[:, None]
FACTORS, LARGEST = SEEDS | np.uint64(1), np.uint64(0xFFFFFFFFFFFFFFFF)


def words_of(text: str, codes: WordCodes) -> np.ndarray:
    """Codes of the words, whatever their case and outer punctuation."""
    return codes.of(text.split()) & ~np.uint64(7)


def order_sketches(words: np.ndarray) -> np.ndarray:
    """One hash for each sketch; a text below five words is one run."""
    runs = windows(words, RUN) if len(words) >= RUN else windows(words, len(words)) if len(words) else np.zeros(1, np.uint64)
    order = np.argsort(runs, kind="stable")
    same = np.concatenate(([False], runs[order][1:] == runs[order][:-1]))
    if same.any():
        place = np.arange(len(runs))
        count = place - np.maximum.accumulate(np.where(same, 0, place))
        runs[order] += count.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes = runs[None, :] * FACTORS  # the runs are well mixed, so an odd factor orders them anew
    if len(runs) > MINIMA:
        rows, left, at = np.arange(len(hashes)), hashes.copy(), []
        for _ in range(MINIMA):
            at.append(left.argmin(axis=1))
            left[rows, at[-1]] = LARGEST
        hashes = np.take_along_axis(hashes, np.sort(np.column_stack(at), axis=1), 1)
    out = SEEDS[:, 0].copy()
    for column in hashes.T:
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + column)
    return out


def edit_distance(a: np.ndarray, b: np.ndarray, limit: int) -> int:
    """Words to insert, delete or replace to turn a into b; ``limit + 1`` if there are more than ``limit``.

    Only cells within ``limit`` of the diagonal are looked at, a column of them at a time as
    the bits of one integer.
    """
    if abs(len(a) - len(b)) > limit:
        return limit + 1
    for _ in range(2):  # equal ends cost nothing
        n = min(len(a), len(b))
        differs = np.flatnonzero(a[:n] != b[:n])
        n = int(differs[0]) if len(differs) else n
        a, b = a[n:][::-1], b[n:][::-1]
    if not len(a) or not len(b):
        return len(a) + len(b)
    where: dict[int, int] = {}
    for at, word in enumerate(a.tolist()):
        where[word] = where.get(word, 0) | 1 << at
    band, last = (1 << 2 * limit + 1) - 1, len(a) - 1
    up, down, distance = band >> limit << limit, 0, min(limit, len(a))
    for column, word in enumerate(b.tolist()):
        match = where.get(word, 0)
        match = (match >> column - limit if column > limit else match << limit - column) & band
        free = (((match & up) + up) ^ up | match | down) & band
        right, left = down | band & ~(free | up), free & up
        bit = last - column + limit
        if bit >= 2 * limit:  # the band's lowest cell goes down the diagonal until the last row
            distance += not free >> 2 * limit & 1
        else:
            distance += (right >> bit & 1) - (left >> bit & 1)
        free >>= 1
        up, down = left | band & ~(free | right), free & right
    return min(distance, limit + 1)


def alike(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether the edits are at most ``1 - similarity`` of the longer text's words."""
    limit = int((1 - similarity) * max(len(a), len(b)) + 1e-9)
    return edit_distance(a, b, limit) <= limit


def _codes(text: str) -> np.ndarray:
    return words_of(text, kept("words", lambda: WordCodes(PUNCTUATION, typed=False)))


def sketched(documents: DataFrame) -> DataFrame:
    """``doc_id, digest, sketches``: the text's hash and its Order MinHash sketches."""
    def run(batches):
        for batch in batches:
            rows = [order_sketches(_codes(text.as_py())).view(np.int64) for text in batch.column(2)]
            flat = pa.array(np.concatenate(rows) if rows else np.zeros(0, np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * SKETCHES, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], lists], ["doc_id", "digest", "sketches"])

    text = F.coalesce("text", F.lit(""))
    return (documents.where("doc_id IS NOT NULL").select("doc_id", F.unhex(F.md5(text)).alias("digest"), text.alias("text"))
            .mapInArrow(run, "doc_id long, digest binary, sketches array<long>"))


def word_arrays(documents: DataFrame, members: DataFrame) -> DataFrame:
    """``doc_id, words, hubs, is_hub`` for the members and their hubs: four bytes for each word, and the text's hubs."""
    def run(batches):
        for batch in batches:
            words = [(_codes(text.as_py()) >> np.uint64(32)).astype("<u4").tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary()), *batch.columns[2:]], ["doc_id", "words", "hubs", "is_hub"])

    wanted = (members.select("doc_id", "hub").union(members.select("hub", F.lit(None)))
              .groupBy("doc_id").agg(F.collect_set("hub").alias("hubs"), F.expr("bool_or(hub IS NULL)").alias("is_hub")))
    return (documents.join(wanted, "doc_id").dropDuplicates(["doc_id"])
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "hubs", "is_hub")
            .mapInArrow(run, "doc_id long, words binary, hubs array<long>, is_hub boolean"))


def aligned(words: DataFrame, similarity: float) -> DataFrame:
    """``doc_id, hub`` pairs with ``alike``, from the alignment of their words."""
    def run(batches):
        for batch in batches:
            a, b = ([np.frombuffer(x.as_py(), "<u4") for x in batch.column(i)] for i in (2, 3))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([alike(x, y, similarity) for x, y in zip(a, b)], pa.bool_())],
                                             ["doc_id", "hub", "alike"])

    hubs = words.where("is_hub").select(F.col("doc_id").alias("hub"), F.col("words").alias("hub_words"))
    return (words.select("doc_id", F.explode("hubs").alias("hub"), "words").join(hubs, "hub").select("doc_id", "hub", "words", "hub_words")
            .mapInArrow(run, "doc_id long, hub long, alike boolean"))


def missing_links(words: list[np.ndarray], parts: np.ndarray, sides: np.ndarray, sketches: np.ndarray, met: np.ndarray,
                  similarity: float) -> list[tuple[int, int]]:
    """Pairs of places whose texts are alike, as many as it takes to join all parts that such pairs join.

    Texts are compared if their ``sides`` differ or are both 2, and the first sketch that they
    share is one of those in the bits of ``met``.  How often the words occur, counted in 256 bins,
    bounds the edits from below, so only texts within the limit by these counts are aligned, the
    closest first.
    """
    links, parts, lengths = [], parts.copy(), np.array([len(x) for x in words])
    bags = np.stack([np.bincount(x & 255, minlength=256) for x in words]).astype(np.int32)
    for i in range(len(words) - 1):
        rest = slice(i + 1, None)
        limits = ((1 - similarity) * np.maximum(lengths[rest], lengths[i]) + 1e-9).astype(int)
        wanted = (parts[rest] != parts[i]) & ((sides[rest] != sides[i]) | (sides[i] == 2)) & (abs(lengths[rest] - lengths[i]) <= limits)
        at = np.flatnonzero(wanted)
        same = sketches[rest][at] == sketches[i]
        first = same.argmax(axis=1)
        at = at[same[np.arange(len(at)), first] & (met[i] >> first & 1 == 1)]
        more = bags[rest][at] - bags[i]
        edits = np.maximum(np.maximum(more, 0).sum(axis=1), np.maximum(-more, 0).sum(axis=1))
        close = edits <= limits[at]
        for j in at[close][np.argsort(edits[close], kind="stable")] + i + 1:
            if parts[j] != parts[i] and alike(words[i], words[j], similarity):
                links.append((i, int(j)))
                parts[parts == parts[j]] = parts[i]
    return links


def comparison_cells(members: DataFrame, tied: DataFrame) -> DataFrame:
    """``cell, side, doc_id, part, met``: the texts that meet in one task, for hubs whose texts ``tied`` leaves in different groups.

    The texts of the hub's largest group and the others are dealt into blocks.  Each block of
    others meets every block, so a large group with few others takes few rows, and no task
    gets all texts of a hub.
    """
    parts = members.join(tied.select(F.col("a").alias("doc_id"), F.col("b").alias("least")), "doc_id", "left").select(
        "hub", "doc_id", "met", F.coalesce("least", "doc_id").alias("part"))
    hubs = (parts.groupBy("hub", "part").agg(F.count("*").alias("n"))
            .groupBy("hub").agg(F.max(F.struct("n", "part")).alias("most"), F.sum("n").alias("n")).where("n > most.n")
            .selectExpr("hub", "most.part AS largest", f"int(ceil(most.n / {BLOCK})) AS blocks", f"int(ceil((n - most.n) / {BLOCK})) AS others"))
    return (parts.join(hubs, "hub")
            .withColumn("block", F.expr("int(pmod(xxhash64(doc_id), IF(part = largest, blocks, others)))"))
            .withColumn("cell", F.explode(F.expr("""
                 CASE WHEN part = largest THEN transform(sequence(0, others - 1), x -> struct(x AS row, -1 - block AS column, 0 AS side))
                 ELSE concat(transform(sequence(0, blocks - 1), x -> struct(block AS row, -1 - x AS column, IF(x = 0, 2, 1) AS side)),
                             transform(filter(sequence(0, others - 1), x -> x != block),
                                       x -> struct(least(x, block) AS row, greatest(x, block) AS column, IF(x < block, 0, 1) AS side))) END""")))
            .select(F.struct("hub", "cell.row", "cell.column").alias("cell"), "cell.side", "doc_id", "part", "met"))


def links_beside_hubs(members: DataFrame, tied: DataFrame, texts: DataFrame, words: DataFrame, similarity: float) -> DataFrame:
    """``a, b``: links between texts that share a sketch with each other and a hub, where ``tied`` leaves them in different groups."""
    def run(cell: pa.Table) -> pa.Table:
        ids, parts, sides, met = (cell.column(x).to_numpy() for x in ("doc_id", "part", "side", "met"))
        sketches = cell.column("sketches").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = missing_links([np.frombuffer(x.as_py(), "<u4") for x in cell.column("words")], parts, sides, sketches, met, similarity)
        return pa.table({"a": pa.array([ids[i] for i, _ in found], pa.int64()), "b": pa.array([ids[j] for _, j in found], pa.int64())})

    known = texts.select("doc_id", "sketches").dropDuplicates(["doc_id"]).join(words.select("doc_id", "words"), "doc_id")
    return comparison_cells(members, tied).join(known, "doc_id").groupBy("cell").applyInArrow(run, "a long, b long")


def near_duplicate_groups(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row for each document: ``doc_id, group_id``, the smallest doc_id of its group.

    Documents are grouped when their texts are equal, or linked by pairs that share a sketch and
    whose words align with at most ``1 - similarity`` edits.  A null text counts as empty, and all
    empty texts are equal.  Rows without a doc_id are left out; rows that repeat one are one document.

    Equal texts are first reduced to one.  In each bucket of texts that share a sketch, all
    are aligned with the one of the smallest id, the hub, which links most of a group with one
    pair for each member.  Where texts with one hub are then still in several groups, those of
    different groups that share a bucket are compared with each other too, so every pair is
    settled.  Texts with a common passage meet in many buckets, most of which have the same few
    hubs, so a text is sent once for each hub and not for each bucket.
    """
    spark = documents.sparkSession
    folder = new_folder(spark, "near-duplicates")
    all_texts = written(sketched(documents), f"{folder}/sketches")
    firsts = all_texts.groupBy("digest").agg(F.min(F.struct("doc_id", "sketches")).alias("one"))
    rows = firsts.select("one.doc_id", F.posexplode("one.sketches").alias("last", "value")).select(
        "doc_id", "last", F.xxhash64("last", "value").alias("bucket")).repartition("bucket")
    hubs = rows.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("other")).where("other > hub")
    members = written(rows.join(hubs.drop("other"), "bucket").where("doc_id != hub")
                      .groupBy("doc_id", "hub").agg(F.expr("bit_or(shiftleft(1L, last))").alias("met")), f"{folder}/members")
    groups = firsts.select("digest", F.col("one.doc_id").alias("first"))
    if members.isEmpty():
        groups = groups.withColumnRenamed("first", "group_id")
    else:
        words = written(word_arrays(documents.select("doc_id", "text"), members), f"{folder}/words")
        tied = components(aligned(words, similarity).where("alike").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
        tied = components(tied.union(links_beside_hubs(members, tied, all_texts, words, similarity)))
        tied = tied.select(F.col("a").alias("first"), F.col("b").alias("least"))
        groups = groups.join(tied, "first", "left").select("digest", F.coalesce("least", "first").alias("group_id"))
    # dealt anew, so that the join can split the partition of a text with many copies
    return all_texts.join(groups.hint("rebalance"), "digest").select("doc_id", "group_id").distinct()
