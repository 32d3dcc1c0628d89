"""Phrases whose words stand together more often than apart, found by SON partitioning.

The corpus is dealt into a few shards.  A phrase with ``min_count`` occurrences in all has its
proportional part of them in at least one shard, so each shard is mined completely at that lower
support, longer phrases only where the shorter ones inside them are frequent.  The union of the
shards' frequent phrases is then counted exactly over the whole corpus.

A shard is a fixed part of the corpus, however large, and not what one task can hold: many
tasks count it together, each one slice of the phrases' hashes.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.shared_files import new_folder, written
from meteoflow.llm.word_codes import mixed, windows

LONGEST = 4
#: Shards that are mined apart.
SHARDS = 2
#: Frequent phrases are passed on as bits set by their hashes, in a map of this fixed size.
MAP_BITS = 26
#: Bytes of text hashed at a time, and held before its phrases are counted and sent on.
CHUNK, HELD = 1 << 20, 5 << 20
#: Distinct hashes that a task counts together before it sends them on.
COUNTED = 1 << 20

ENDS_PIECE = re.compile(rb"[.,;:!?\x0A-\x0D]")
KIND = np.array([1 if b in b" \t" else 2 if ENDS_PIECE.match(bytes([b])) else 0 for b in range(256)], np.int8)
VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
VALUES[65:91] = VALUES[97:123]  # A-Z count as a-z
BASE = 0x9E3779B97F4A7C15


@lru_cache(2)
def powers(n: int, base: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Words:
    """The words of a text: their places, the piece of text they stand in, and 64-bit codes."""

    def __init__(self, text: bytes, lang: str):
        data, size = np.frombuffer(text, np.uint8), max(CHUNK * 2, len(text) + 1)
        kind = KIND[data]
        edges = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False))
        self.start, self.end = edges[::2], edges[1::2]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(VALUES[data] * powers(size, BASE)[:len(data)], dtype=np.uint64)))
        hashes = (sums[self.end] - sums[self.start]) * powers(size, pow(BASE, -1, 1 << 64))[self.start]
        self.codes = mixed(hashes ^ np.uint64(int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little")))
        self.piece = np.cumsum(kind == 2, dtype=np.int64)[self.start] if len(data) else self.start

    def phrases(self, n: int, bits: np.ndarray | None = None, known: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the phrases of n words and the place of their first word.

        With ``known`` only those whose contiguous phrases of that many words all have their bit set.
        """
        hashes = windows(self.codes, n)
        keep = self.piece[n - 1:] == self.piece[:len(hashes)] if len(hashes) else np.zeros(0, bool)
        if known and len(hashes):
            frequent = is_set(bits, hashes if known == n else windows(self.codes, known))
            for at in range(n - known + 1):
                keep = keep & frequent[at:at + len(hashes)]
        first = np.flatnonzero(keep)
        return hashes[first], first


def is_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - MAP_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def cut(text: bytes):
    """Parts of a text that end behind a piece, so that no phrase is cut."""
    at = 0
    while at < len(text):
        found = ENDS_PIECE.search(text, at + CHUNK)
        stop = found.end() if found else len(text)
        yield text[at:stop]
        at = stop


def held_texts(batches):
    """Lists of (lang, text) parts that together have about ``HELD`` bytes."""
    held, size = [], 0
    for batch in (part for whole in batches for part in (whole.slice(at, 500) for at in range(0, len(whole), 500))):
        by_lang: dict[str, list[str]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            for part in cut("\n".join(texts).encode()):
                held.append((lang, part))
                size += len(part)
                if size >= HELD:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def added(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    starts = np.flatnonzero(np.concatenate((np.ones(min(len(hashes), 1), bool), hashes[1:] != hashes[:-1])))
    return hashes[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def summed(parts, most: int):
    """Adds up (hashes, counts) pairs until they hold ``most`` distinct hashes, so that fewer are sent on."""
    hashes, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for more, times in parts:
        hashes, counts = added(np.concatenate((hashes, more)), np.concatenate((counts, times)))
        if len(hashes) >= most:
            yield hashes, counts
            hashes, counts = hashes[:0], counts[:0]
    if len(hashes):
        yield hashes, counts


def packed(hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """Ascending 32-bit hashes and their 16-bit counts in about half their bytes.

    Steps between the hashes are small and most counts are 1, so the high bytes, stored together, compress well.
    """
    steps = np.diff(hashes.astype("<u4"), prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4)
    return zlib.compress(steps.T.tobytes() + counts.astype("<u2").view(np.uint8).reshape(-1, 2).T.tobytes(), 1)


def unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    columns = np.frombuffer(zlib.decompress(data), np.uint8).reshape(6, -1)
    steps, counts = (np.ascontiguousarray(part.T).view(kind).ravel() for part, kind in ((columns[:4], "<u4"), (columns[4:], "<u2")))
    return np.cumsum(steps, dtype=np.uint32), counts


def mined(texts: DataFrame, lengths: tuple[int, ...], bits: np.ndarray, known: int, support: int, slice_bits: int) -> np.ndarray:
    """``bits`` with those set of all phrases of these lengths that some shard holds ``support`` times.

    Within a slice 32 bits tell hashes apart, and a task's counts end at 65535.  Phrases that share
    them are taken for one, which can only set more bits.
    """
    support = min(support, 65_535)
    shared = texts.sparkSession.sparkContext.broadcast(bits)
    width = 1 << MAP_BITS - slice_bits

    def counted_apart(batches):
        for held in held_texts(batches):
            found = [words.phrases(n, shared.value, known)[0] for words in (Words(text, lang) for lang, text in held) for n in lengths]
            yield np.unique(np.concatenate(found) >> np.uint64(32 - slice_bits), return_counts=True)

    def count(batches):
        for hashes, counts in summed(counted_apart(batches), COUNTED):
            ends = np.searchsorted(hashes >> np.uint64(32), np.arange(1 << slice_bits), "right")
            hashes, counts = hashes.astype("<u4"), np.minimum(counts, 65_535)  # the low 32 bits stay
            rows = [(s, a, b) for s, (a, b) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())) if b > a]
            yield pa.RecordBatch.from_arrays([
                pa.array([TaskContext.get().partitionId() % SHARDS] * len(rows), pa.int32()), pa.array([s for s, _, _ in rows], pa.int32()),
                pa.array([packed(hashes[a:b], counts[a:b]) for _, a, b in rows], pa.binary())], ["shard", "slice", "counts"])

    def frequent(group: pa.Table) -> pa.Table:
        hashes, counts = map(np.concatenate, zip(*map(unpacked, group.column("counts").to_pylist())))
        hashes, counts = added(hashes, counts.astype(np.int64))
        piece = np.zeros(width, np.uint8)
        piece[hashes[counts >= support] >> np.uint32(32 - MAP_BITS + slice_bits)] = 1
        packed = zlib.compress(np.packbits(piece, bitorder="little").tobytes(), 1)
        return pa.table({"slice": group.column("slice")[:1], "bits": pa.array([packed], pa.binary())})

    found = (texts.mapInArrow(count, "shard int, slice int, counts binary")
             .groupBy("shard", "slice").applyInArrow(frequent, "slice int, bits binary"))
    bits = bits.copy()
    for row in found.toLocalIterator():  # at most SHARDS maps of fixed size
        at = row["slice"] * width // 8
        bits[at:at + width // 8] |= np.frombuffer(zlib.decompress(row["bits"]), np.uint8)
    shared.unpersist()
    return bits


def counted(texts: DataFrame, bits: np.ndarray) -> DataFrame:
    """Exact counts of all phrases with their bit set: ``lang, phrase, size, n``; a null phrase counts all words."""
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def count(batches):
        for held in held_texts(batches):
            found, words_in = [], {}
            for part, (lang, text) in enumerate(held):
                words = Words(text, lang)
                words_in[lang] = words_in.get(lang, 0) + len(words.codes)
                for n in range(1, LONGEST + 1):
                    hashes, first = words.phrases(n, shared.value, n)
                    found.append((hashes, np.full(len(first), part, np.int32),
                                  words.start[first].astype(np.int32), words.end[first + n - 1].astype(np.int32)))
            hashes, part, start, end = map(np.concatenate, zip(*found))
            _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            langs, phrases = [*words_in], [None] * len(words_in)
            for p, a, b in zip(part[first].tolist(), start[first].tolist(), end[first].tolist()):
                langs.append(held[p][0])
                phrases.append(b" ".join(held[p][1][a:b].lower().split()))
            yield pa.RecordBatch.from_arrays([
                pa.array(langs, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                pa.array([*words_in.values(), *counts.tolist()], pa.int64())], ["lang", "phrase", "n"]).sort_by("phrase")  # like phrases compress well

    return (texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .select("lang", "phrase", F.expr("IF(phrase IS NULL, 0, size(split(phrase, ' ')))").alias("size"), "n"))


def collocations(documents: DataFrame, min_count: int = 30, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to 4 words: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are split into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at spaces
    and tabs; only A-Z are lower-cased.  ``a`` is the phrase's count, at least ``min_count``, and
    ``n`` that of all words of the language.  Cut into two parts with counts l and r, a phrase
    scores ``2000000 * a / (l + r)``, rounded down; its weakest cut counts, and of equal ones the first.
    A phrase is left out if a longer one that holds it has at least 80% of its count.

    A null lang is ``und`` and a null text is empty.  Every row counts, repeated ones too.  Phrases
    are counted by their text over all tasks, and within 5 MB of text by a 64-bit hash.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text != ''")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slice_bits = min(max((size // SHARDS // (8 << 20)).bit_length(), 3), MAP_BITS - 3)
    bits, support = np.zeros(1 << MAP_BITS - 3, np.uint8), -(-min_count // SHARDS)
    for lengths, known in (((1,), 0), ((2,), 1), (range(3, LONGEST + 1), 2)):
        bits = mined(texts, lengths, bits, known, support, slice_bits)
    counts = written(counted(texts, bits).where(f"size = 0 OR n >= {min_count}"), new_folder(documents.sparkSession, "phrases"))

    words = "split(phrase, ' ')"
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")
    longer = (phrases.where("size > 2").select("lang", "a", F.explode(F.expr(
        f"flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice({words}, i, k), ' '))))")).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("longest")))
    cuts = phrases.select("lang", "phrase", "a", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).selectExpr(
        "lang", "phrase", "a", "k", f"array_join(slice({words}, 1, k), ' ') AS first", f"array_join(slice({words}, k + 1, size), ' ') AS rest")
    part = counts.where("size > 0")
    weakest = (cuts.join(part.selectExpr("lang", "phrase AS first", "n AS l"), ["lang", "first"])
               .join(part.selectExpr("lang", "phrase AS rest", "n AS r"), ["lang", "rest"])
               .withColumn("score", F.expr("(cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))"))
               .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (weakest.join(longer, ["lang", "phrase"], "left")
            .where("longest IS NULL OR cast(longest as decimal(20,0)) * 100 < cast(a as decimal(20,0)) * 80")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(counts.where("size = 0").select("lang", "n"), "lang")
            .selectExpr("lang", "cast(rank as bigint) rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
