"""Spelling variants: words one edit apart, grouped under the form that is written most often.

One edit takes at most one letter from a word and adds at most one.  So words are arranged in a
trie by how often successive groups of letters occur in them, and a search goes down all
branches that it can reach with one letter more in some group and one fewer in some other.
The words at the leaves are then compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.shared_files import new_folder, written

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(65, 91)}
#: Letters by frequency are dealt to the groups in turn, so that each group has a frequent one.
GROUPS = 10
GROUP_OF = np.array([("etaoinsrhldcumfpgwybvkxjqz".find(chr(c)) if c < 128 else c) % GROUPS for c in range(256)])
#: Words below one branch of the trie that a task takes, and pairs that are compared at once.
BRANCH, PAIRS = 16_384, 1 << 14


def word_counts(documents: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: runs of the letters A-Z, a-z and U+00C0 to U+00FF in all texts, with A-Z in lower case.

    Only words of ``min_length`` letters and ``min_count`` occurrences are returned.  Null texts have none.
    """
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                for run, n in Counter(WORD.findall(text.as_py())).items():
                    if len(run) >= min_length:
                        counts[run.lower() if run.isascii() else run.translate(LOWER)] += n
                if len(counts) > 500_000:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return (documents.where("text IS NOT NULL").select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def group_counts(words: list[bytes]) -> np.ndarray:
    """How often each group's letters occur in each word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer(b"".join(words), np.uint8)
    return np.bincount(np.repeat(np.arange(len(words)), lengths) * GROUPS + GROUP_OF[letters], minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def reached(depth: int) -> np.ndarray:
    """What one edit can do to a word's length and its first ``depth`` counts."""
    unit = np.vstack([np.zeros(depth + 1, int), np.c_[np.ones(depth + 1, int), np.eye(depth + 1, depth, dtype=int)]])
    return np.unique([more - less for more in unit for less in unit], axis=0)


def branches(words: DataFrame, depth: int, searching: bool) -> DataFrame:
    """``branch, searching, word, n``: a word's own branch, or all branches that it searches."""
    steps = reached(depth) if searching else np.zeros((1, depth + 1), int)

    def place(batches):
        for batch in batches:
            encoded = [w.encode("latin-1") for w in batch.column(0).to_pylist()]
            counts = group_counts(encoded)
            keys = np.c_[counts.sum(axis=1), counts[:, :depth]][:, None, :] + steps
            row, step = np.nonzero((keys >= 0).all(axis=2))
            keys = keys[row, step].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(row) + 1) * (depth + 1), pa.int32()), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([lists, pa.array(np.full(len(row), searching)), *(c.take(pa.array(row)) for c in batch.columns)],
                                             ["branch", "searching", "word", "n"])

    return words.select("word", "n").mapInArrow(place, "branch array<int>, searching boolean, word string, n long")


def letters_of(words: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)


def one_edit(a: np.ndarray, b: np.ndarray, longer: int) -> np.ndarray:
    """Whether each row of a becomes that of b by one edit; b's words have ``longer`` letters more (-1, 0 or 1)."""
    if not longer:
        return np.count_nonzero(a != b, axis=1) == 1
    a, b = (a, b) if longer > 0 else (b, a)
    stay = np.ones((len(a), 1), bool)
    head = np.argmin(np.c_[a == b[:, :-1], ~stay], axis=1)
    tail = np.argmin(np.c_[(a == b[:, 1:])[:, ::-1], ~stay], axis=1)
    return head + tail >= a.shape[1]


def near_words(words: list[bytes], asked: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``asked`` and ``words`` that are one edit apart; ``words`` all have one length."""
    length = len(words[0])
    counts, asked_counts = group_counts(words), group_counts(asked)
    letters, asked_letters = letters_of(words, length), letters_of(asked, length + 1)
    longer = length - asked_counts.sum(axis=1)
    found = [(np.zeros(0, int), np.zeros(0, int))]
    budget = np.ones(len(asked), bool)
    todo = [(0, np.arange(len(words)), np.arange(len(asked)), budget, budget)]
    while todo:
        level, leaf, who, surplus, deficit = todo.pop()
        if level < GROUPS and len(leaf) * len(who) > 256:
            here, theirs = counts[leaf, level], asked_counts[who, level]
            for count in np.unique(here):
                more = count - theirs
                go = (more == 0) | (more == 1) & surplus | (more == -1) & deficit
                if go.any():
                    todo.append((level + 1, leaf[here == count], who[go], surplus[go] & (more[go] != 1), deficit[go] & (more[go] != -1)))
            continue
        for by in (-1, 0, 1):
            some = who[longer[who] == by]
            for at in range(0, len(some), max(PAIRS // len(leaf), 1)):
                part = some[at:at + max(PAIRS // len(leaf), 1)]
                i, j = np.repeat(part, len(leaf)), np.tile(leaf, len(part))
                near = one_edit(asked_letters[i, :length - by], letters[j], by)
                found.append((i[near], j[near]))
    return tuple(map(np.concatenate, zip(*found)))


def near_counts(words: DataFrame) -> DataFrame:
    """``word, n_near, best``: how many words are one edit away, and the most frequent of them."""
    depth = 2
    while depth < GROUPS and branches(words, depth, False).groupBy("branch").count().where(F.col("count") > BRANCH).count():
        depth += 1

    def search(group: pa.Table) -> pa.Table:
        asks = group.column("searching").to_numpy()
        texts, n = np.array(group.column("word").to_pylist(), object), group.column("n").to_numpy()
        asked, stored = texts[asks], np.flatnonzero(~asks)
        i = j = np.zeros(0, int)
        if len(asked) and len(stored):
            stored = stored[np.lexsort((texts[stored].astype(str), -n[stored]))]  # the best first
            i, j = near_words([w.encode("latin-1") for w in texts[stored]], [w.encode("latin-1") for w in asked])
            order = np.lexsort((j, i))
            i, j = i[order], j[order]
        who, first, count = np.unique(i, return_index=True, return_counts=True)
        best = stored[j[first]]
        return pa.table({"word": pa.array(asked[who], pa.string()), "n_near": pa.array(count, pa.int64()),
                         "form": pa.array(texts[best], pa.string()), "form_n": pa.array(n[best], pa.int64())})

    found = (branches(words, depth, False).union(branches(words, depth, True))
             .groupBy("branch").applyInArrow(search, "word string, n_near long, form string, form_n long"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))


def spelling_variants(documents: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Each word with the form it is a variant of: ``word, form, root, n, n_near, form_n``.

    ``n_near`` counts the words that differ by one inserted, deleted or replaced letter.  The
    most frequent of them (of equal ones the first in code-point order) is the word's ``form`` if it
    has at least ``times`` the word's own ``n`` occurrences, else that is null.  ``root`` is the last
    form that the forms' forms lead to, or the word itself.  Null texts and an empty table give no
    words; rows that repeat count each time.
    """
    folder = new_folder(documents.sparkSession, "spelling")
    words = written(word_counts(documents, min_length, min_count), f"{folder}/words")
    variants = written(words.join(near_counts(words), "word", "left").selectExpr(
        "word", "n", "coalesce(n_near, 0L) AS n_near", f"CASE WHEN -best.less >= {times} * n THEN best END AS best")
        .selectExpr("word", "best.form", "n", "n_near", "-best.less AS form_n"), f"{folder}/variants")
    roots, step = variants.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 0
    while True:  # each pass doubles the forms followed; they grow by ``times`` each, so there are few
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                        f"{folder}/roots-{(step := step + 1)}")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return variants.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
