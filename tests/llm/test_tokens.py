"""Token operators against the tokenizer libraries, on texts made up to be awkward."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meteoflow.llm.byte_bpe import BatchEncoder, WordEncoder
from meteoflow.llm.sentencepiece_codec import PrefixTableCodec, encode_and_decode
from meteoflow.llm.token_counts import count_tokens
from meteoflow.llm.token_files import read_token_files, write_token_files


def odd_texts():
    rng = random.Random(1)
    fixed = ["", " ", "  ", "a ", " a", "  a b   c  ", "\n\n a\n \n b", "▁x ▁", "a" * 50, "日本語 😀 né", "<s> </s> <0x0A> <unk>",
             "\x00\x01\t\tx", "<|endoftext|> a <|endoftext|>b", "a \n b \n\n c\r\n", "don't I'll", "1234567890 000", "long word " * 20_000]
    return fixed + ["".join(rng.choice("ab \n\n  eéthing.,'s1日▁\t") for _ in range(rng.randint(1, 60))) for _ in range(400)]


@pytest.fixture(scope="module")
def documents(small_table):
    texts = odd_texts()
    return small_table([(3 * i - 50, t) for i, t in enumerate(texts)] + [(10 ** 12, None)], "doc_id long, text string")


def test_word_encoder_gives_the_library_s_ids(tokenizer_dir):
    source = open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8").read()
    library, encoder = Tokenizer.from_str(source), WordEncoder(source, tuple, limit=20)
    for text in odd_texts():
        assert sum(encoder.values_of(text), ()) == tuple(library.encode(text, add_special_tokens=False).ids)


def test_batch_encoder_gives_the_library_s_ids(tokenizer_dir):
    source = open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8").read()
    library, texts = Tokenizer.from_str(source), odd_texts() + ["a word, word. word.. ½, ². né; x1, don't, it: word"] * 3
    for limit, size in ((20, 3), (10_000, 256)):
        encoder = BatchEncoder(source, "<u4", limit)
        for at in range(0, len(texts), size):
            ids, sizes = encoder.encode(texts[at:at + size], [7])
            expected = [[*library.encode(t, add_special_tokens=False).ids, 7] for t in texts[at:at + size]]
            assert ids.tolist() == [x for one in expected for x in one] and sizes.tolist() == [*map(len, expected)]


def test_rows_without_an_id_have_no_place_in_the_files(small_table, tokenizer_dir):
    rows = small_table([(None, "a b"), (2, "c"), (2, "c"), (None, None)], "doc_id long, text string")
    found = read_token_files(write_token_files(rows, os.path.join(tokenizer_dir, "byte_bpe_50k.json")))
    assert sorted((r.doc_id, r.start, r.n_tokens) for r in found.collect()) == [(2, 0, 2), (2, 2, 2)]


def test_prefix_table_gives_the_library_s_ids_and_text(tokenizer_dir):
    model = open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb").read()
    library, codec = SentencePieceProcessor(model_proto=model), PrefixTableCodec(model, limit=20)
    for text in odd_texts():
        ids = library.encode(text, add_bos=True, add_eos=True)
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert codec.decode(packed) == library.decode(ids)


def test_counts(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = {r.doc_id: r for r in count_tokens(documents, path, token_limit=20).collect()}
    for doc_id, text, _ in documents.collect():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert rows[doc_id][1:] == (len((text or "").encode()), n, n > 20)


def test_files_round_trip(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library, start = Tokenizer.from_file(path), 0
    rows = {r.doc_id: r for r in read_token_files(write_token_files(documents, path)).collect()}
    for doc_id, text, _ in sorted(documents.collect()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert rows[doc_id][1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_codec_on_a_table(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    for r in encode_and_decode(documents, path, keep_ids=True).join(documents.drop("n"), "doc_id").collect():
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert r.n_tokens == len(ids) and np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_empty_tables(documents, tokenizer_dir):
    none, path = documents.limit(0), os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    assert count_tokens(none, path).count() == 0
    assert read_token_files(write_token_files(none, path)).count() == 0
    assert encode_and_decode(none, os.path.join(tokenizer_dir, "piece_bpe_32k.model")).count() == 0
