"""Deduplication, archives, search, quality, personal data and leaks, on small made-up rows."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from corpus_pipeline import keep_one_of_each_group
from meteoflow.llm import decontaminate, kd_search, line_dedup, near_dedup, pii, quality, warc
from meteoflow.llm.components import components

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru") for b in ("ta", "ne", "so", "vi") for c in ("n", "r", "s", "x", "l")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_shared_lines(small_table):
    rng = random.Random(2)
    common = [prose(rng, 8), "  " + prose(rng, 9).upper() + "\t", "short line", "é" * 40, "f" + "o" * 39, "\f" + "of" * 20 + "\v\f"]
    texts = [None, "", "\n", "\n\n"] + ["\n".join(rng.choice([*common, prose(rng, 8), common[0].title()]) for _ in range(rng.randint(1, 150)))
                                         for _ in range(40)]
    documents = small_table([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = collections.defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    rows = {r.doc_id: r for r in line_dedup.drop_shared_lines(documents).collect()}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert (rows[i].n_lines, rows[i].n_dropped, rows[i].text or "") == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert line_dedup.drop_shared_lines(documents.limit(0)).count() == 0


def test_shared_lines_of_odd_rows(spark):
    """Texts that share a doc_id lose their own lines only, and columns with working names stay as they are."""
    line = "a line that is long enough to be looked for in all documents"
    rows = [(1, f"x\n{line}\ny", 1, "a", 7), (1, f"{line}\nz\nw", 2, "b", 7), (None, line, 3, "c", 7), (9, "\n".join([line] * 20_000), 4, "d", 7)]
    rows += [(i, line, 5, "e", 7) for i in range(2, 6)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, dropped int, version string, n_lines int")
    found = line_dedup.drop_shared_lines(documents)
    assert found.columns == ["doc_id", "text", "dropped", "version", "n_lines", "n_dropped"]
    texts = {r.dropped: (r.text, r.version, r.n_lines, r.n_dropped) for r in found.collect()}
    assert texts == {1: ("x\ny", "a", 3, 1), 2: ("z\nw", "b", 3, 1), 3: (line, "c", 1, 0), 4: (rows[3][1], "d", 20_000, 0), 5: ("", "e", 1, 1)}


def test_archives(small_table):
    pages = [(i, None if i == 3 else f"http://h/{i}\r\nx", h) for i, h in enumerate(
        [None, "", "x" * 99, "x" * 99, "y" * 100, "é\r\n\r\n" * 60, "y" * 100, "y" * 100, "z" * 3_000_000])]
    rows = {r.page_id: r for r in warc.read_archives(warc.write_archives(small_table(pages, "page_id long, url string, html string")), True).collect()}
    for i, _, html in pages:
        body = (html or "").encode()
        assert rows[i].payload_digest == hashlib.sha256(body).hexdigest() and rows[i].payload_bytes == len(body)
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", 4) if i in (6, 7) else ("response", None))
        assert rows[i].payload == (None if i in (6, 7) else body)
    same, other = "s" * 200, "t" * 200
    twice = small_table([(1, None, same), (2, None, same), (2, None, other), (None, None, same)], "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(twice), True).select("page_id", "record_type", "refers_to", "payload").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(1, "response", None, same.encode()), (2, "revisit", 1, None), (2, "response", None, other.encode())], key=str)
    assert warc.read_archives(warc.write_archives(twice.limit(0))).count() == 0
    with pytest.raises(ValueError):
        warc.parse(next(warc.members(__import__("io").BytesIO(warc.record(1, "u", "d", b"body", "0" * 64, None)))))


def test_vector_search(small_table):
    rng = np.random.default_rng(3)
    points = [(int(i), [int(x) for x in rng.integers(-9, 9, 6)]) for i in range(700)] + [(1000 + i, [5] * 6) for i in range(300)]
    vectors = small_table([*points, (5000, None), (5001, []), (5002, [1, 2])], "vec_id long, vector array<long>")
    found = collections.defaultdict(list)
    for r in kd_search.top_k(vectors, "vec_id % 50 = 0", 5, shard_rows=200, block_rows=7).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for i, v in points:
        if i % 50 == 0:
            assert found[i] == [(j, s) for s, j in sorted((-int(np.dot(v, w)), j) for j, w in points if j != i)[:5] for s in [-s]]
    assert set(found) == {i for i, _ in points if i % 50 == 0}
    odd = small_table([(1, [0.5, float("nan")]), (2, None), (3, [0.5, -0.001]), (4, [None, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in kd_search.quantised(odd).collect()] == [(3, [128, -1])]


def test_components(spark):
    rng, parent = random.Random(4), list(range(300))
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(200, 260)]

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: root(i) for i in range(300) if root(i) != i}


def test_near_duplicates(small_table):
    rng, rows = random.Random(5), [(9000, None), (9001, ""), (9002, "one two"), (9003, "One two.")]
    passage = prose(rng, 60)  # stands in many texts that are no copies
    for i in range(60):
        text = (prose(rng, 60) + " " + passage + " " + prose(rng, 60)).split() if i % 2 else prose(rng, rng.randint(80, 200)).split()
        rows += [(100 * i, " ".join(text)), (100 * i + 1, " ".join(text))]
        for k in range(2, 5):
            changed = list(text)
            for _ in range(3):
                changed[rng.randrange(len(changed))] = "new" + rng.choice(WORDS)
            rows.append((100 * i + k, " ".join(changed)))
    groups = dict(map(tuple, near_dedup.near_duplicate_groups(small_table(rows, "doc_id long, text string")).collect()))
    assert groups == {i: (i // 100 * 100 if i < 9000 else 9000 if i < 9002 else 9002) for i, _ in rows}


def test_near_duplicates_are_found_up_to_the_limit(small_table):
    """Of pairs with up to 19 words in 100 changed, at least nine in ten are found; others stay apart."""
    rng, rows = random.Random(11), []
    for share in (5, 10, 15, 19, 30):
        for i in range(100):
            text = [f"w{rng.randrange(10 ** 6)}" for _ in range(200)]
            changed = list(text)
            for at in rng.sample(range(200), 2 * share):
                changed[at] = f"new{rng.randrange(10 ** 6)}"
            rows += [(share * 1000 + 2 * i, " ".join(text)), (share * 1000 + 2 * i + 1, " ".join(changed))]
    groups = dict(map(tuple, near_dedup.near_duplicate_groups(small_table(rows, "doc_id long, text string")).collect()))
    found = {share: sum(groups[share * 1000 + 2 * i] == groups[share * 1000 + 2 * i + 1] for i in range(100)) for share in (5, 10, 15, 19, 30)}
    assert min(found[share] for share in (5, 10, 15)) >= 95 and found[19] >= 87 and found[30] == 0
    assert near_dedup.near_duplicate_groups(small_table([], "doc_id long, text string")).count() == 0


def test_near_duplicates_with_a_common_passage(small_table, monkeypatch):
    """Texts that share any sketch and are alike end in one group, however many unlike texts share it."""
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    rng, texts = random.Random(7), []
    passage = prose(rng, 100).split()
    for _ in range(40):
        own = prose(rng, 50).split()
        for _ in range(3):
            text = own + passage
            for at in rng.sample(range(150), 14):
                text[at] = f"new{rng.random()}"
            texts.append(" ".join(text))
    rng.shuffle(texts)
    words = [near_dedup.words_of(t, near_dedup.WordCodes(near_dedup.PUNCTUATION, typed=False)) for t in texts]
    sketches, group = [near_dedup.order_sketches(w) for w in words], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and (sketches[i] == sketches[j]).any() and near_dedup.alike(words[i], words[j], 0.8):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_dedup.near_duplicate_groups(small_table(list(enumerate(texts)), "doc_id long, text string"))
    assert dict(map(tuple, found.collect())) == dict(enumerate(group))


def test_near_duplicates_meet_once_for_each_hub(small_table, monkeypatch):
    """Texts with a common passage share many buckets, but a text is sent once for all buckets with the same smallest id."""
    seen, cells = [], near_dedup.comparison_cells
    monkeypatch.setattr(near_dedup, "comparison_cells", lambda *given: seen.append(cells(*given)) or seen[0])
    rng = random.Random(3)
    passage = prose(rng, 150)
    near_dedup.near_duplicate_groups(small_table([(i, f"{prose(rng, 60)} {passage}") for i in range(20)], "doc_id long, text string"))
    sent = seen[0].select("doc_id", "cell.hub").collect()
    assert len({doc for doc, _ in sent}) > 10 and len(sent) == len(set(sent))


def test_near_duplicates_unlike_the_smallest_ids(small_table):
    """A text that is like one member of a group joins it, though it is unlike all members of smaller ids."""
    base = [f"word{i}" for i in range(200)]
    changed = lambda start, n: " ".join(base[:start] + [f"new{i}" for i in range(start, start + n)] + base[start + n:])
    rows = [(i, changed(11 * i, 11)) for i in range(15)] + [(50, " ".join(base)), (60, changed(170, 30))]
    groups = near_dedup.near_duplicate_groups(small_table(rows, "doc_id long, text string"))
    assert dict(map(tuple, groups.collect())) == {i: 0 for i, _ in rows}


def test_one_row_of_each_group_stays(spark, small_table):
    text = "one two three four five six seven"
    rows = [(1, text), (1, text), (1, text), (2, text), (3, "another text"), (None, text), (None, "x")]
    kept = keep_one_of_each_group(spark, small_table(rows, "doc_id long, text string"), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, text), (0, "x"), (1, text), (3, "another text")]


def test_edit_distance():
    rng = random.Random(6)
    for _ in range(3000):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(12))] for _ in range(2))
        row, limit = list(range(len(b) + 1)), rng.randrange(13)
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        assert near_dedup.edit_distance(np.array(a, int), np.array(b, int), limit) == min(row[-1], limit + 1)


def test_leaks_with_changed_values(small_table):
    item = "yesterday at the market old Alice bought 12 apples for 3 dollars and then Alice gave 5 apples to Bob on the way home"
    swapped = item.replace("Alice", "Mary").replace("12", "30").replace("Bob", "John")
    texts = ["So: " + item + ". End", swapped, swapped.replace("Mary gave", "Tom gave").replace("3 dollars", "30 dollars"), None, "", prose(random.Random(7), 300)]
    items = small_table([(7, item), (8, "too short"), (None, item), (9, None)], "item_id long, text string")
    found = decontaminate.leaked_items(small_table(list(enumerate(texts)), "doc_id long, text string"), items, block=5)
    rows = {(r.doc_id, r.item_id): r.changed for r in found.collect()}
    assert rows[0, 7] is False and rows[1, 7] is True and set(rows) == {(0, 7), (1, 7)}


def test_leaks_of_short_items_and_lists(small_table):
    """Items without a window of plain words are found with their own values only."""
    items = [(1, "What is 5 plus 7?"), (2, "1 + 2 = 3, 4 + 5 = 9, 6 + 1 = 7, 2 + 2 = 4"), (3, "Who was Ada?"), (4, "name the largest inland sea")]
    filler = prose(random.Random(12), 40)
    texts = [f"{filler} What is 5 plus 7? {filler}", f"{filler} What is 5 plus 8? {filler}", f"{filler}\n{items[1][1]}", "Who was Ada?",
             "Name the largest inland sea!", "name the largest sea", items[1][1].replace("+", "-"), None, " ".join([filler] * 2_000) + " what is 5 plus 7"]
    documents = small_table(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.leaked_items(documents, small_table(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.changed) for r in found.collect()} == {(0, 1, False), (2, 2, False), (4, 4, False), (8, 1, False)}
    for empty in (found.limit(0).selectExpr("item_id", "'' AS text"), found.limit(0).selectExpr("doc_id", "'' AS text")):
        docs, wanted = (documents, empty) if "item_id" in empty.columns else (empty, small_table(items, "item_id long, text string"))
        assert decontaminate.leaked_items(docs, wanted).count() == 0


def test_leaks_with_one_torn_value(small_table):
    """One value that became two costs only the changed windows that hold it: by brute force over all windows."""
    rng = random.Random(13)
    words = [rng.choice(WORDS) if i % 5 else str(i % 3) for i in range(60)]
    item, rows = " ".join(words), []
    for i in range(40):
        changed = list(words)
        for at in rng.sample(range(0, 60, 5), rng.randint(0, 5)):
            changed[at] = str(rng.randrange(4))
        rows.append((i, " ".join(changed)))
    want = {}
    for i, text in rows:
        pairs = [(a, b) for a, b in zip(words, text.split()) if a.isdigit()]
        torn = {a for a, _ in pairs if len({b for x, b in pairs if x == a}) > 1}
        good = [all(a == b for a, b in w) or not any(a in torn for a, _ in w if a.isdigit())
                for w in (list(zip(words, text.split()))[at:at + 8] for at in range(53))]
        if sum(good) >= 53 / 2:
            want[i] = sum(good) / 53
    found = decontaminate.leaked_items(small_table(rows, "doc_id long, text string"), small_table([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.coverage for r in found.collect()} == want and 0 < len(want) < 40


def test_quality_on_held_out_texts(small_table, spark):
    rng = random.Random(8)
    good = lambda: prose(rng, rng.randint(30, 500))
    bad = lambda: " ".join(w + rng.choice(["###", "$$$"]) for w in prose(rng, rng.randint(30, 400)).split())  # made-up junk
    rows = [(i, good() if i % 3 else bad()) for i in range(400)]
    documents = small_table([*rows, (1000, None), (1001, ""), (1002, "x" * 300_000)], "doc_id long, text string")
    model = quality.fit(documents, spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5, None)], "doc_id long, quality int"))
    scores = {r.doc_id: r.score for r in quality.score(documents, model).collect()}
    assert len(scores) == 403 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 400)) >= 196
    assert quality.fit(documents, spark.createDataFrame([], "doc_id long, quality int")).score(["a"]) .shape == (1,)


def test_quality_gradient():
    rng = np.random.default_rng(9)
    bags, labels = [rng.normal(size=(n, 5)) for n in (1, 3, 2)], np.array([1.0, 0.0, 1.0])
    model, starts = quality.train(bags, labels, steps=3, width=4), np.array([0, 1, 4])
    x = np.concatenate(bags)

    def loss():
        p = model.forward(x, starts)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradient(x, starts, labels).items():
        if np.ndim(gradient):
            at = (0,) * np.ndim(gradient)
            before = loss()
            model.weights[name][at] += 1e-6
            assert abs((loss() - before) / 1e-6 - gradient[at]) < 1e-4


def test_personal_data(small_table):
    digits = lambda s: re.sub("[^0-9]", "", s)

    def plain(text):  # the rules as they are stated, for short texts
        out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
        out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 14 <= len(digits(m[0])) <= 19 and pii.luhn(digits(m[0]))]
        out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 10 <= len(digits(m[0])) <= 15]
        return [(a, pii.KINDS[k], b) for a, k, b in sorted(out)]

    rng = random.Random(10)
    parts = ["a@b.c", "+1 (2", "1.2", ".", " ", "0049", "7-", "@", "4111 1111 1111 1111", "x", "é"]  # no real addresses or cards
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
        assert pii.pattern_spans(text) == plain(text)
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")

    made_up = [f"write to {prose(rng, 1)}.{i}@mail{i % 9}.example.com or call +1 (555) 010-{1000 + i} from 10.0.{i % 250}.7 now" for i in range(150)]
    hidden = "write to kate (at) mail.example.com or call (555) 010-2345 now"
    documents = small_table([*enumerate(made_up), (900, hidden), (901, None), (902, "1" * 100_000)], "doc_id long, text string")
    rows = {r.doc_id: r for r in pii.find_personal_data(documents, pii.fit(documents)).collect()}
    assert len(rows) == 153 and (rows[7].n_email, rows[7].n_ip, rows[7].n_phone, rows[901].spans) == (1, 1, 1, "")
    assert rows[900].n_email == 0 and rows[900].spans == "email:9:35,phone:44:58"


def test_segments_by_enumeration():
    """The best path and the gradient are those of all segmentations, listed one by one."""
    rng = np.random.default_rng(14)
    shape = pii.SegmentModel().weights.shape
    for text in ("ab 555 010-2345 x", "k at m dot example", "(555) 010 2345", "a @ b"):  # made-up numbers and names
        model = pii.SegmentModel(rng.normal(size=shape))
        edges, spans, rows = model.lattice(text)
        size, scores = len(edges), rows @ model.weights

        def paths(at):
            if at == size - 1:
                yield 0.0, ()
                return
            for score, rest in paths(at + 1):
                yield score, rest
            for n, (i, j) in enumerate(spans):
                if i == at:
                    for score, rest in paths(j):
                        for kind in range(len(pii.KINDS)):
                            yield score + scores[n, kind], ((n, kind), *rest)

        every = list(paths(0))
        best = max(every)[1]
        assert model.best(text) == [(edges[spans[n][0]], pii.KINDS[k], edges[spans[n][1]]) for n, k in best]
        weights = np.exp([score for score, _ in every])
        share = np.zeros(scores.shape)
        for weight, (_, path) in zip(weights / weights.sum(), every):
            for n, kind in path:
                share[n, kind] += weight
        truth = np.zeros(scores.shape)
        assert np.allclose(model.gradient((size, spans, rows, truth)), rows.T @ (truth - share))


def test_longest_rewritten_form_is_a_candidate():
    for form in ("kate.lo (at) mail (dot) example (dot) com", "kate at mail dot example dot com"):  # made-up addresses
        edges, spans, _ = pii.SegmentModel.lattice(form)
        assert (0, len(edges) - 1) in spans
