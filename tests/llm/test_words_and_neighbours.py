"""Phrases, spelling variants and approximate neighbours against brute force, on small made-up rows."""

import collections
import random
import re

import numpy as np

from meteoflow.llm import forest_search, phrases, spelling

LOWER = {c: c + 32 for c in range(65, 91)}


def counted_plainly(rows, min_count, top):
    total, counts = collections.Counter(), collections.Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {x: a for x, a in counts.items() if a >= min_count and len(x[1]) > 1}
    found = collections.defaultdict(list)
    for (lang, words), a in frequent.items():
        inside = [n for (other, longer), n in frequent.items() if other == lang and len(longer) > len(words)
                  and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
        if not any(100 * n >= 80 * a for n in inside):
            parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(parts))
            found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for lang, rows in found.items() for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])}


def test_phrases(small_table, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK", 500)  # so that texts are cut and sent on in parts
    monkeypatch.setattr(phrases, "HELD", 5000)
    rng, words = random.Random(1), ["New", "york", "a", "É", "é", "of", "x y", "(b)", "𝒳", "the"]
    rows = [(None, None), ("en", ""), (None, "."), ("en", "the the the the the " * 3000), ("xx", "one two three")]
    rows += [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" "] * 9 + ["\t ", ". ", ",", "\n", "\r\v\f;"]) for _ in range(rng.randint(1, 200))))
             for _ in range(150)]
    rows += rows[-9:]
    documents = small_table(rows, "lang string, text string").withColumnRenamed("n", "phrase")
    for min_count, top in ((30, 40), (3, 2000)):
        assert set(map(tuple, phrases.collocations(documents, min_count, top).collect())) == counted_plainly(rows, min_count, top)
    assert phrases.collocations(documents.limit(0)).count() == 0


def test_phrase_counts_are_sent_packed():
    hashes = np.unique(np.random.default_rng(1).integers(0, 1 << 32, 8000, dtype=np.uint32))
    counts = np.where(np.arange(len(hashes)) % 20, 1, np.arange(len(hashes)) * 9 % 65_536)
    packed = phrases.packed(hashes, counts)
    assert len(packed) < 4 * len(hashes)  # six bytes each as they are
    for found, expected in zip(phrases.unpacked(packed), (hashes, counts)):
        assert np.array_equal(found, expected)
    parts = [(np.array([1, 5], np.uint64), np.array([2, 1])), (np.array([5, 9], np.uint64), np.array([4, 1])), (np.array([1], np.uint64), np.array([1]))]
    assert [dict(zip(h.tolist(), n.tolist())) for h, n in phrases.summed(parts, 3)] == [{1: 2, 5: 5, 9: 1}, {1: 1}]


def test_spelling_variants(small_table, monkeypatch):
    monkeypatch.setattr(spelling, "BRANCH", 40)  # so that the trie is divided further
    rng, letters = random.Random(2), "etaoxé"
    stems = ["".join(rng.choice(letters) for _ in range(rng.randint(5, 9))) for _ in range(60)]
    words = set(stems)
    for w in [*stems, *stems]:
        at, new = rng.randrange(len(w)), rng.choice(letters)
        words |= {w[:at] + w[at + 1:], w[:at] + new + w[at:], w[:at] + new + w[at + 1:]}
    counts = {w: 5 ** rng.randint(0, 4) for w in sorted(words)} | {"longword" * 4000: 5, "longword" * 4000 + "s": 30, "rareword": 4}
    texts = [None, "", "12 ÷÷÷÷÷÷÷ - " * 6] + ["-".join([w.upper() if w.isascii() and n % 2 else w] * n) for w, n in counts.items()]
    documents = small_table([(t,) for t in texts], "text string").withColumnRenamed("n", "word")
    counts = {w: n for w, n in (counts | {"÷" * 7: 6}).items() if len(w) > 5 and n >= 5}
    rows = {r.word: r for r in spelling.spelling_variants(documents).collect()}
    assert {w: r.n for w, r in rows.items()} == counts

    def near(a, b):
        a, b = sorted((a, b), key=len)
        return a != b and (sum(x != y for x, y in zip(a, b)) == 1 if len(a) == len(b) else
                           len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)) if i < 40 or i > len(b) - 3))

    for w, r in rows.items():
        around = [(-counts[x], x) for x in counts if abs(len(x) - len(w)) < 2 and near(w, x)]
        best = min(around, default=(0, None))
        best = best if -best[0] >= 5 * counts[w] else (None, None)
        assert (r.n_near, r.form, r.form_n) == (len(around), best[1], best[0] and -best[0])
        root = w
        while rows[root].form:
            root = rows[root].form
        assert r.root == root
    assert any(r.root not in (r.form, r.word) for r in rows.values())
    assert spelling.spelling_variants(documents.limit(0)).count() == 0


def test_neighbours(small_table):
    rng = np.random.default_rng(3)
    points = {i: rng.normal(size=24).tolist() for i in range(9000)} | {20_000 + i: [1.0] * 24 for i in range(300)}
    odd = [(30_000, None), (30_020, [0.0] * 24), (30_040, [1.0, None]), (30_060, [float("nan")] * 24), (30_080, [1.0, 2.0]), (None, [1.0] * 24)]
    vectors = small_table([*points.items(), *odd, (0, points[0])], "vec_id long, embedding array<double>").withColumnRenamed("n", "score")
    found = collections.defaultdict(list)
    for r in forest_search.nearest(vectors, "vec_id % 100 = 0", 20, shard_rows=5000, block_rows=40).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    ids, matrix, hits = np.array([*points]), np.array([*points.values()]), 0
    for i in (i for i in points if i % 100 == 0):
        scores = np.where(ids == i, -np.inf, matrix @ np.array(points[i]))
        best = ids[np.lexsort((ids, -scores.round(9)))[:20]].tolist()
        hits += len(set(best) & {j for j, _ in found[i]})
        assert len(found[i]) == 20 and all(abs(s - np.dot(points[i], points[j])) < 1e-9 for j, s in found[i])
        if i >= 20_000:  # equal vectors: ties go to the smaller id
            assert [j for j, _ in found[i]] == best
    assert set(found) == {i for i in points if i % 100 == 0} and hits >= 0.9 * 20 * len(found)
    assert forest_search.nearest(vectors.limit(0), "vec_id % 100 = 0").count() == 0
