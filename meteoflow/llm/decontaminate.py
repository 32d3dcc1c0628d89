"""Benchmark decontamination by templates, which also finds questions with changed values.

Numbers, names and units become typed placeholders.  Windows of such templates are joined by
hash, and the values behind the placeholders must agree: wherever the item has one value, the
document has one value too, be it the same or another.

Short questions, sums and lists of names have no window with enough plain words.  They are
looked for word by word instead, with their real values.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.word_codes import EDGES, NAME, NUMBER, PUNCTUATION, UNIT, WordCodes, windows
from meteoflow.llm.workers import kept

#: Words in a window, and how many of them must be plain words for it to tell texts apart.
WIDTH, PLAIN = 8, 4
#: Words in the shortest item that is looked for.
SHORTEST = 4


def both_codes() -> tuple[WordCodes, WordCodes]:
    """Codes with typed placeholders, and codes of the real words."""
    return WordCodes(), WordCodes(PUNCTUATION, typed=False)


def real_words(text: str, codes: WordCodes) -> np.ndarray:
    """Codes of the text's words with their values, without punctuation that stands alone."""
    found = codes.of(text.split())
    return found[(found & np.uint64(4)) == 0] & ~np.uint64(7)


def template(text: str, codes: WordCodes) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The text's words, their codes with placeholders, and which of them are placeholders.

    A capitalised word inside a sentence is a name; tokens of punctuation alone are left out.
    """
    words = text.split()
    raw = codes.of(words)
    capital, ends, empty = ((raw & np.uint64(bit)) > 0 for bit in (1, 2, 4))
    plain = raw & ~np.uint64(7)
    first = np.concatenate(([True], ends[:-1])) if len(words) else ends
    name = capital & ~first & (plain != NUMBER) & (plain != UNIT)
    plain[name] = NAME
    if empty.any():
        words, plain = [w for w, e in zip(words, empty) if not e], plain[~empty]
    return words, plain, (plain == NUMBER) | (plain == NAME) | (plain == UNIT)


def slots(words: list[str], marked: np.ndarray, at: int) -> list[str]:
    """The values behind a window's placeholders."""
    return [EDGES.sub("", words[at + i]).lower() for i in np.flatnonzero(marked[at:at + WIDTH])]


def template_windows(items: DataFrame) -> DataFrame:
    """Each item's windows: ``item_id, n, at, window, item_slots, width``, with ``n`` windows in the item.

    Windows of eight words with fewer than four plain ones are left out.  An item that has no
    other gets windows of its real words, without slots and as wide as the item, eight at most.
    Items below four words have none: they are too short to be told from ordinary text.
    """
    def run(batches):
        codes, real_codes = kept("template words", both_codes)
        for batch in batches:
            rows = []
            for item_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, plain, marked = template(text, codes)
                found = [(at, w, slots(words, marked, at), 0) for at, w in enumerate(windows(plain, WIDTH).view(np.int64).tolist())
                         if WIDTH - marked[at:at + WIDTH].sum() >= PLAIN]
                if not found:
                    real = real_words(text, real_codes)
                    width = min(len(real), WIDTH)
                    found = [(at, w, [], width) for at, w in enumerate(windows(real, width).view(np.int64).tolist()) if width >= SHORTEST]
                rows += [(item_id, len(found), *window) for window in found]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 6, kinds)],
                                             ["item_id", "n", "at", "window", "item_slots", "width"])

    return (items.where("item_id IS NOT NULL AND text IS NOT NULL").selectExpr("cast(item_id as bigint) AS item_id", "text")
            .distinct().mapInArrow(run, "item_id long, n long, at long, window long, item_slots array<string>, width int"))


def matching_windows(documents: DataFrame, wanted: np.ndarray, widths: list[int]) -> DataFrame:
    """Windows of the documents whose hash is among ``wanted`` (sorted): ``doc_id, doc_at, window, doc_slots, width``.

    ``widths`` are those of windows of real words that are wanted too.
    """
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def run(batches):
        (codes, real_codes), wanted = kept("template words", both_codes), shared.value
        low = np.uint64((1 << 22) - 1)
        seen = np.zeros(int(low) + 1, bool)  # a quick test by the low bits before the search
        seen[wanted & low] = True

        def hits(found: np.ndarray) -> list[tuple[int, int]]:
            maybe = np.flatnonzero(seen[found & low])
            spots = np.minimum(np.searchsorted(wanted, found[maybe]), len(wanted) - 1)
            at = maybe[wanted[spots] == found[maybe]]
            return list(zip(at.tolist(), found[at].view(np.int64).tolist()))

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, plain, marked = template(text, codes)
                rows += [(doc_id, at, w, slots(words, marked, at), 0) for at, w in hits(windows(plain, WIDTH))]
                real = real_words(text, real_codes) if widths else None
                rows += [(doc_id, at, w, [], width) for width in widths for at, w in hits(windows(real, width))]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)],
                                             ["doc_id", "doc_at", "window", "doc_slots", "width"])

    return (documents.where("doc_id IS NOT NULL AND text IS NOT NULL").selectExpr("cast(doc_id as bigint) AS doc_id", "text")
            .mapInArrow(run, "doc_id long, doc_at long, window long, doc_slots array<string>, width int"))


def leaked_items(documents: DataFrame, items: DataFrame, least: float = 0.5, block: int = 1_000_000) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: ``doc_id, item_id, coverage, changed``.

    ``documents`` has ``doc_id, text`` and ``items`` has ``item_id, text``.  ``coverage`` is the
    share of the item's windows found with consistent values, at least ``least``; ``changed``
    says that some value differs from the item's.  Null ids and texts match nothing.  Rows that
    repeat a doc_id count as one document.

    Where an item's value has become several in the document, windows that hold it count only if
    all their values are the item's own.

    The items' window hashes go to the workers in blocks of about ``block``, with one pass
    over the documents for each, so a benchmark of any size fits.
    """
    index = template_windows(items)
    hashes = index.select("window").distinct()
    widths = [w for w, in index.where("width > 0").select("width").distinct().collect()]  # at most five
    blocks = -(-hashes.count() // block) or 1
    parts = []
    for n in range(blocks):
        part = hashes.where(F.expr(f"pmod(window, {blocks}) = {n}")).toArrow()["window"].to_numpy().view(np.uint64)
        if len(part) or not n:
            parts.append(matching_windows(documents, np.sort(part) if len(part) else np.zeros(1, np.uint64), widths))
    hits = parts[0]
    for part in parts[1:]:
        hits = hits.union(part)
    runs = (hits.join(index, ["window", "width"])
            .select("doc_id", "item_id", "n", "width", (F.col("doc_at") - F.col("at")).alias("shift"),
                    F.struct("at", F.arrays_zip("item_slots", "doc_slots").alias("pairs")).alias("found"))
            .groupBy("doc_id", "item_id", "n", "width", "shift").agg(F.collect_set("found").alias("found"))
            .withColumn("pairs", F.expr("array_distinct(flatten(found.pairs))"))
            .withColumn("torn", F.expr("""CASE WHEN size(pairs) > size(array_distinct(pairs.item_slots)) THEN array_distinct(
                filter(pairs, p -> size(filter(pairs, q -> q.item_slots = p.item_slots)) > 1).item_slots) ELSE array() END"""))
            .withColumn("found", F.expr("""filter(found, w -> forall(w.pairs, p -> p.item_slots = p.doc_slots)
                OR NOT exists(w.pairs, p -> array_contains(torn, p.item_slots)))""")))
    return (runs.groupBy("doc_id", "item_id", "n")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("found.at")))).alias("found"),
                 F.max(F.expr("exists(flatten(found.pairs), p -> p.item_slots != p.doc_slots)")).alias("changed"))
            .select("doc_id", "item_id", (F.col("found") / F.col("n")).alias("coverage"), "changed")
            .where(F.col("coverage") >= least))
