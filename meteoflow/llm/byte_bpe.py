"""Byte-level BPE encoding that looks words up before it asks the tokenizer.

With the usual byte-level split pattern no pre-token crosses from a character into a
following space, so a text can be encoded word by word and repeated words cost one
dictionary lookup.  Texts for which this doesn't hold (a space before other white space,
special strings, a tokenizer with a normalizer) are encoded whole by the library.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

SPACE_RUN = re.compile(r" (?!\S)")


class WordEncoder(dict):
    """Maps a word to ``pack(ids)`` of the word with one space before it.

    ``known`` holds ready values; others are encoded when first seen and kept, up to
    ``limit`` words in memory.
    """

    def __init__(self, tokenizer_json: str, pack, known=(), limit: int = 300_000):
        super().__init__(known)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pack, self.limit = pack, limit + len(self)
        spec = json.loads(tokenizer_json)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (spec.get("normalizer") is None and split.get("type") == "ByteLevel"
                        and split.get("use_regex", True) and not split.get("add_prefix_space")
                        and spec["model"].get("type") == "BPE" and not spec["model"].get("dropout"))
        added = [re.escape(x["content"]) for x in spec.get("added_tokens") or ()]
        self.added = re.compile("|".join(added)) if added else None

    def ids_of(self, piece: str) -> list[int]:
        tokenize = self.tokenizer.model.tokenize
        return [t.id for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(piece) for t in tokenize(part)]

    def is_by_word(self, text: str) -> bool:
        return self.by_word and not SPACE_RUN.search(text) and not (self.added and self.added.search(text))

    def __missing__(self, word: str):
        value = self.pack(self.ids_of(" " + word))
        if len(self) < self.limit:
            self[word] = value
        return value

    def values_of(self, text: str):
        """Packed values whose concatenation (or sum) is that of the whole text."""
        if not text:
            return ()
        if not self.is_by_word(text):
            return (self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids),)
        first, *words = text.split(" ")
        return (self.pack(self.ids_of(first)), *map(self.__getitem__, words))


class CharacterForms(dict):
    """Maps a letter's code point to the characters that stand for its bytes in the vocabulary."""

    def __init__(self, tokenizer: Tokenizer):
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = self.split(chr(code))[0][0]
        return self[code]


class BatchEncoder:
    """Encodes many texts into one array of ids, each distinct word among them once.

    Words have numbers, behind which their ids stand in one flat array.  A word of Latin letters is
    one pre-token and goes straight to the BPE model; punctuation behind it is another one, whose
    ids are added.  A word at the start of a line is apart from the line before it and keeps its line
    feed in place of a space.  All else is left to the library.  Beyond ``limit`` words all are
    forgotten and learned again as they come.
    """

    LINE_START = re.compile(r"\n(?=\S)")

    def __init__(self, tokenizer_json: str, dtype: str, limit: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.whole, self.dtype, self.limit = WordEncoder(tokenizer_json, list, limit=0), dtype, limit
        self.forms = CharacterForms(self.whole.tokenizer)
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.marks: dict[str, list[int]] = {}
        self.ids, self.ends = array({"<u2": "H", "<u4": "I"}[self.dtype]), array("q", [0])

    def add(self, ids) -> int:
        self.ids.extend(ids)
        self.ends.append(len(self.ids))
        return len(self.ends) - 2

    def learn(self, words: list[str]) -> None:
        """Give new words their numbers."""
        numbers, marks, forms, ids, ends = self.numbers, self.marks, self.forms, self.ids, self.ends
        tokenize, line_feed, other = self.whole.tokenizer.model.tokenize, self.whole.ids_of("\n"), []
        for word in words:
            core = word.rstrip(punctuation)
            starts_line = core[:1] == "\n"
            letters = core[1:] if starts_line else core
            if not letters.isalpha() or not (letters.isascii() or max(letters) < "\u0250"):
                other.append(word)
                continue
            known = numbers.get(core)
            if known is None:
                form = letters if letters.isascii() else letters.translate(forms)
                found = [token.id for token in tokenize(form if starts_line else "Ġ" + form)]
                ids.extend(line_feed + found if starts_line else found)
                ends.append(len(ids))
                known = numbers[core] = len(ends) - 2
            if len(core) < len(word):
                mark = word[len(core):]
                if mark not in marks:
                    marks[mark] = self.whole.ids_of(mark)
                ids.extend(ids[ends[known]:ends[known + 1]])
                ids.extend(marks[mark])
                ends.append(len(ids))
                numbers[word] = len(ends) - 2
        pieces = [w if w[:1] == "\n" else " " + w for w in other]
        for word, found in zip(other, self.whole.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)):
            numbers[word] = self.add(found.ids)

    def numbers_of(self, words: list[str]) -> np.ndarray:
        """The words' numbers, after the new ones were encoded."""
        if len(self.ends) > self.limit:
            self.forget()
        self.learn([w for w in words if w not in self.numbers])
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def encode(self, texts: list[str], end: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and how many each has."""
        by_word = [self.whole.is_by_word(t) for t in texts]
        texts = [self.LINE_START.sub(" \n", t) if ok else t for t, ok in zip(texts, by_word)]
        split = pc.split_pattern(pa.array([f"{t} " if ok else " " for t, ok in zip(texts, by_word)], pa.string()), " ")
        words = split.flatten().dictionary_encode()
        numbers = self.numbers_of(words.dictionary.to_pylist())[words.indices.to_numpy()]
        stops = split.offsets.to_numpy()[1:]
        starts = np.concatenate((np.zeros(min(len(texts), 1), stops.dtype), stops[:-1]))
        # a text's first word has no space before it, and behind its last one is an empty word
        numbers[starts] = [self.add(self.whole.ids_of(t[:t.find(" ")] if " " in t else t) if ok else
                                    self.whole.tokenizer.encode(t, add_special_tokens=False).ids) for t, ok in zip(texts, by_word)]
        numbers[stops - 1] = self.add(end)
        ends = np.array(self.ends)
        sizes = ends[numbers + 1] - ends[numbers]
        before = np.cumsum(sizes) - sizes
        ids = np.array(self.ids, self.dtype)[np.repeat(ends[numbers] - before, sizes) + np.arange(sizes.sum())]
        return ids, np.add.reduceat(sizes, starts) if len(texts) else sizes


def id_type(tokenizer_json: str) -> str:
    """The narrowest little-endian unsigned type that holds every id of the tokenizer."""
    return "<u2" if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else "<u4"
