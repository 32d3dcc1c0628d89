"""Personal data in texts: fixed patterns, and a semi-Markov CRF for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers in their
plain forms.  The CRF then looks at the text between them for rewritten forms, such as
``name (at) host [dot] org`` or a phone number without its plus.  It scores whole candidate
segments, and dynamic programming over segments of bounded length chooses boundaries and
types together.
"""

from __future__ import annotations

import math
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: What a rewritten form has: a long number, an at sign, a bracketed "at" or "dot", or a word between "at" and "dot".
CUE = re.compile(r"[0-9][0-9 ()./-]{5,}[0-9]|@|[\[(] ?(?:at|dot|\.) ?[\])]| at [A-Za-z0-9-]+ dot ")
TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|\s+|.", re.S)
#: Code points around a cue that are searched, and tokens in the longest segment.
MARGIN, LONGEST = 40, 28
DOT, AT = r"(?: ?[\[(] ?(?:dot|\.) ?[\])] ?|\.| dot )", r"(?: ?[\[(] ?(?:at|@) ?[\])] ?|@| at )"
LIKE_EMAIL = re.compile(rf"[A-Za-z0-9._%+-]+{AT}[A-Za-z0-9-]+(?:{DOT}[A-Za-z0-9-]+)+")
LIKE_IP = re.compile(rf"[0-9]{{1,3}}(?:{DOT}[0-9]{{1,3}}){{3}}")
LIKE_NUMBER = re.compile(r"[+(]?[0-9](?:[ ()./-]{0,2}[0-9])+")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str):
    """An address starts where the run of local characters before its @ starts."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        else:
            end = max(end, at)  # no address reaches over an @
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of the plain forms, in order of start and then of ``KINDS``."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    spans = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m[0].split("."))]
    spans += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 14 <= len(d := digits(m)) <= 19 and luhn(d)]
    spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15] if "+" in text else []
    return [(a, KINDS[k], b) for a, k, b in sorted(spans)]


def segment_features(text: str, start: int, end: int) -> list[float]:
    """Of a whole candidate segment and its edges."""
    part = text[start:end]
    digits = re.sub("[^0-9]", "", part)
    n, number = len(digits), bool(LIKE_NUMBER.fullmatch(part))
    cut = (text[start - 1:start].isalnum() or text[start - 1:start] in ("@", ".", "-", "+", "/") and start > 0) \
        or text[end:end + 1].isalnum() or bool(re.match(r"[@./-][A-Za-z0-9]", text[end:end + 2]))
    return [1.0, bool(LIKE_EMAIL.fullmatch(part)), bool(LIKE_IP.fullmatch(part)), number, number and 10 <= n <= 13,
            number and 14 <= n <= 19 and luhn(digits), number and (n < 10 or n > 19), number and part[0] in "+(",
            number and len(re.findall("[0-9]+", part)) in (3, 4, 5), cut, (end - start) / 40]


class SegmentModel:
    """A semi-Markov CRF whose segments are single unmarked tokens or typed candidates."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.zeros((len(segment_features("0", 0, 1)), len(KINDS))) if weights is None else weights

    @staticmethod
    def lattice(text: str):
        """Token edges, and the candidate segments as pairs of token numbers with their features."""
        edges = [m.start() for m in TOKEN.finditer(text)] + [len(text)]
        spans, rows = [], []
        for i in range(len(edges) - 1):
            if text[edges[i]].isalnum() or text[edges[i]] in "+(":
                for j in range(i + 1, min(i + LONGEST, len(edges) - 1) + 1):
                    if text[edges[j] - 1].isalnum() and CUE.search(text, edges[i], edges[j]):
                        spans.append((i, j))
                        rows.append(segment_features(text, edges[i], edges[j]))
        return edges, spans, np.array(rows, float)

    def best(self, text: str) -> list[tuple[int, str, int]]:
        """The segments of the best path through the text."""
        edges, spans, rows = self.lattice(text)
        if not spans:
            return []
        scores = rows @ self.weights
        ending: dict[int, list] = {}
        for (i, j), score, kind in zip(spans, scores.max(1), scores.argmax(1)):
            ending.setdefault(j, []).append((score, i, kind))
        top, back = [0.0], [None]
        for j in range(1, len(edges)):
            score, i, kind = max([(top[j - 1], j - 1, -1), *((top[i] + s, i, k) for s, i, k in ending.get(j, ()))])
            top.append(score), back.append((i, kind))
        found, j = [], len(edges) - 1
        while j:
            i, kind = back[j]
            if kind >= 0:
                found.append((edges[i], KINDS[kind], edges[j]))
            j = i
        return found[::-1]

    def gradient(self, example) -> np.ndarray:
        """Of one text's log likelihood: features of its true segments less the expected ones."""
        size, spans, rows, truth = example
        scores = rows @ self.weights
        segment = np.logaddexp.reduce(scores, 1)
        forward, backward = np.zeros(size), np.zeros(size)
        ending, starting = ({} for _ in range(2))
        for (i, j), s in zip(spans, segment):
            ending.setdefault(j, []).append((i, s))
            starting.setdefault(i, []).append((j, s))
        total = lambda terms: (m := max(terms)) + math.log(sum(math.exp(t - m) for t in terms))
        for j in range(1, size):
            forward[j] = total([forward[j - 1], *(forward[i] + s for i, s in ending.get(j, ()))])
        for i in range(size - 2, -1, -1):
            backward[i] = total([backward[i + 1], *(backward[j] + s for j, s in starting.get(i, ()))])
        i, j = np.array(spans).T
        share = np.exp(forward[i] + segment + backward[j] - forward[-1])[:, None] * np.exp(scores - segment[:, None])
        return rows.T @ (truth - share)

    def fit(self, texts: list[tuple[str, list]], steps: int = 60, rate: float = 0.8, decay: float = 1e-3) -> SegmentModel:
        """``texts``: each with its true ``(start, kind, end)`` spans."""
        examples = []
        for text, marked in texts:
            edges, spans, rows = self.lattice(text)
            if spans:
                at = {(a, b): KINDS.index(k) for a, k, b in marked}
                truth = np.zeros((len(spans), len(KINDS)))
                for n, (i, j) in enumerate(spans):
                    if (kind := at.get((edges[i], edges[j]))) is not None:
                        truth[n, kind] = 1
                examples.append((len(edges), spans, rows, truth))
        squares = np.full(self.weights.shape, 1e-6)
        for _ in range(steps if examples else 0):
            step = sum(map(self.gradient, examples)) / len(examples) - decay * self.weights
            squares += step ** 2
            self.weights = self.weights + rate * step / np.sqrt(squares)
        return self


def rewritten(kind: str, value: str, turn: int) -> str:
    """The value in a form that the patterns miss, for the CRF to learn from."""
    if kind == "email":
        at, dot = ((" (at) ", "."), ("[at]", "[dot]"), (" (at) ", " (dot) "), ("(at)", "."), (" at ", " dot "))[turn % 5]
        local, _, domain = value.partition("@")
        return local + at + domain.replace(".", dot)
    if kind == "ip":
        return value.replace(".", ("[.]", " [dot] ", "(.)", "[dot]")[turn % 4])
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        return ("/", ".", " / ", "--")[turn % 4].join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return (f"({digits[-10:-7]}) {digits[-7:-4]}-{digits[-4:]}", f"{digits[-10:-7]}-{digits[-7:-4]}-{digits[-4:]}",
            f"{digits[-10:-7]}.{digits[-7:-4]}.{digits[-4:]}", f"{digits[-10:-7]} {digits[-7:-4]} {digits[-4:]}")[turn % 4]


def training_texts(text: str) -> list[tuple[str, list]]:
    """Surroundings of each plain span with the span rewritten, and of cues that are no span."""
    spans, out = pattern_spans(text), []
    edges = [0, *(b for _, _, b in spans)], [*(a for a, _, _ in spans[1:]), len(text)]
    for turn, ((a, kind, b), before, after) in enumerate(zip(spans, *edges)):
        left, value, right = text[max(before, a - MARGIN):a], rewritten(kind, text[a:b], turn + a), text[b:min(after, b + MARGIN)]
        if not pattern_spans(left + value + right):
            out.append((left + value + right, [(len(left), kind, len(left) + len(value))]))
    for m in CUE.finditer(text):
        part = text[max(0, m.start() - MARGIN):m.end() + MARGIN]
        if not pattern_spans(part):
            out.append((part, []))
    return out


def fit(documents: DataFrame, max_documents: int = 4_000, max_texts: int = 300) -> SegmentModel:
    """Train on what the patterns find in at most ``max_documents`` documents, those with the smallest id hashes."""
    chosen = documents.where("doc_id IS NOT NULL").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)

    def examples(batches):
        for batch in batches:
            found = [x for text in batch.column(0).to_pylist() for x in training_texts(text)]
            rows = [(t, *(s[0] if s else (None, None, None))) for t, s in found]
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))],
                                             ["text", "start", "kind", "stop"])

    rows = (documents.join(F.broadcast(chosen.distinct()), "doc_id").where("text IS NOT NULL").select("text")
            .mapInArrow(examples, "text string, start long, kind string, stop long").distinct()
            .orderBy(F.xxhash64("text"), "text", "start").limit(max_texts).collect())
    return SegmentModel().fit([(r.text, [(r.start, r.kind, r.stop)] if r.kind else []) for r in rows])


def added_spans(text: str, base: list[tuple[int, str, int]], model: SegmentModel) -> list[tuple[int, str, int]]:
    """The CRF's segments near cues in the text between the base spans."""
    found, edge = [], 0
    busy = sorted((a, b) for a, _, b in base)
    for a, b in [*busy, (len(text), len(text))]:
        start = stop = None
        for m in CUE.finditer(text, edge, max(a, edge)) if a - edge > 6 else ():
            if stop is not None and m.start() - MARGIN > stop:
                found += [(start + s, k, start + e) for s, k, e in model.best(text[start:stop])]
                start = None
            start = max(edge, m.start() - MARGIN) if start is None else start
            stop = min(a, m.end() + MARGIN)
        if start is not None:
            found += [(start + s, k, start + e) for s, k, e in model.best(text[start:stop])]
        edge = max(edge, b)
    return found


def listed(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for a, k, b in spans)


def find_personal_data(documents: DataFrame, model: SegmentModel) -> DataFrame:
    """Per document: ``doc_id``, a count for each kind of plain span, ``base_sha256`` and ``spans``.

    ``spans`` lists ``kind:start:end`` of all spans by start, in code points with the end
    left out; ``base_sha256`` is the digest of that list for the plain spans alone.  A null
    text counts as empty; repeated rows each get a row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model.weights)
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def run(batches):
        model = SegmentModel(shared.value)
        for batch in batches:
            counts, digests, lists = [], [], []
            for text in batch.column(1).to_pylist():
                base = pattern_spans(text)
                both = sorted(base + added_spans(text, base, model), key=lambda s: (s[0], KINDS.index(s[1]), s[2]))
                kinds = [k for _, k, _ in base]
                counts.append([kinds.count(k) for k in KINDS])
                digests.append(sha256(listed(base).encode()).hexdigest())
                lists.append(listed(both))
            per_kind = [pa.array(c, pa.int64()) for c in (zip(*counts) if counts else [()] * len(KINDS))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *per_kind, pa.array(digests, pa.string()), pa.array(lists, pa.string())], names)

    id_kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_kind}, " + "".join(f"n_{k} long, " for k in KINDS) + "base_sha256 string, spans string"
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)
