"""SentencePiece BPE encoding by a table of each prefix's last token, and decoding.

In BPE the tokens of a prefix are fixed by its last token and the tokens of what stands
before that token, and a row of tokens is an encoding exactly when each pair of neighbours
is compatible: merging the pair's text gives the same two tokens.  So one pass over the
automaton's matches finds each prefix's one last token, and the ids are read off backwards.
No piece has a space after another character, so texts are cut before their spaces and the
ids of words are cached.
"""

from __future__ import annotations

import hashlib
import re
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meteoflow.llm.workers import kept

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")


class PrefixTableCodec(dict):
    """Encodes and decodes with a BPE model that marks spaces at the front of words.

    As a mapping it holds the packed ids of words, each with one space before it; at most
    ``limit`` words stay in memory.
    """

    def __init__(self, model: bytes, limit: int = 300_000):
        super().__init__()
        sp = SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        plain = [i for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i))]
        self.limit, self.begin, self.end = limit, sp.bos_id(), sp.eos_id()
        self.pieces = {sp.id_to_piece(i): i for i in plain}
        self.text = {i: piece for piece, i in self.pieces.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("the model has pieces that cross into a following word")
        self.scores = {piece: sp.get_score(i) for piece, i in self.pieces.items()}
        self.bytes = {int(sp.id_to_piece(i)[1:-1], 16): i for i in ids if sp.is_byte(i)}
        self.unknown = sp.unk_id()
        self.surface = [b"" if sp.is_control(i) else sp.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.surface[self.unknown] = " ⁇ ".encode()
        for byte, i in self.bytes.items():
            self.surface[i] = bytes([byte])
        self.pairs: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            if len(self.merged(piece)) == 1:  # others never come out of merging
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()

    def merged(self, text: str) -> list[str]:
        """BPE by its definition, for short texts: join the best pair until none is left."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            found = [(-scores[x], at) for at, x in enumerate(map(str.__add__, parts, parts[1:])) if x in scores]
            if not found:
                break
            at = min(found)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        found = self.pairs.get((left, right))
        if found is None:
            a, b = self.text[left], self.text[right]
            found = self.merged(a + b) == [a, b]
            if len(self.pairs) < self.limit:
                self.pairs[left, right] = found
        return found

    def ids_of(self, word: str) -> list[int]:
        last: list = [None] * (len(word) + 1)  # stays None behind a character without a piece
        for at, (token, length) in self.automaton.iter(word):
            if last[at + 1] is None:
                before = last[at + 1 - length]
                if before is None or self.compatible(before[0], token):
                    last[at + 1] = (token, length)
        ids, at = [], len(word)
        while at:
            if last[at]:
                ids.append(last[at][0])
                at -= last[at][1]
            else:
                at -= 1
                ids += [self.bytes.get(b, self.unknown) for b in reversed(word[at].encode())] if self.bytes else [self.unknown]
        return ids[::-1]

    def __missing__(self, word: str) -> bytes:
        packed = b"".join(np.array(self.ids_of(x), "<u4").tobytes() for x in re.split("(\n+)", SPACE + word) if x) \
            if self.bytes and "\n" not in self.pieces else np.array(self.ids_of(SPACE + word), "<u4").tobytes()
        if len(self) < self.limit:
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers, with the begin and end ids."""
        ends = np.array([self.begin, self.end], "<u4").tobytes()
        if not text:
            return ends
        text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = WORD.findall((" " + text).replace(" ", SPACE))
            body = b"".join(self[w[1:]] for w in words)
        else:
            body = b"".join(map(self.__getitem__, text.split(" ")))
        return ends[:4] + body + ends[4:]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; the space that encoding puts in front is taken off."""
        data = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return data.removeprefix(b" ").decode("utf-8", "replace")


def encode_and_decode(documents: DataFrame, model_path: str, keep_ids: bool = False) -> DataFrame:
    """Per document: ``doc_id, n_tokens, ids_sha256, decoded_sha256`` (and ``ids, decoded``).

    ``ids`` is binary, four bytes for each id with the begin and end ids; ``decoded`` is the
    text that the ids decode to.  A null text counts as empty and has two ids.
    """
    model = Path(model_path).read_bytes()
    key, shared = hashlib.sha256(model).hexdigest(), documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        codec = kept(f"sentencepiece {key}", lambda: PrefixTableCodec(shared.value))
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = codec.encode(text.as_py())
                decoded = codec.decode(ids)
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest(),
                             *((ids, decoded) if keep_ids else ())))
            columns = zip(*rows) if rows else [()] * len(names[1:])
            kinds = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *(["ids", "decoded"] if keep_ids else [])]
    id_kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary, decoded string" * keep_ids
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)
