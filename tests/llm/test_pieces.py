"""Suffix-array encoding against the SentencePiece library."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.llm import pieces
from gridcast.llm.pieces import PieceCoder, decode_pieces, encode_pieces, suffix_array
from gridcast.llm.tokenization import default_tokenizer_file


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=default_tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def coder():
    return PieceCoder(default_tokenizer_file("piece_bpe_32k.model"), cache_chunks=100)


# Made up for the test.
TEXTS = ["", "Hello world", "  two  spaces   and more ", "line\nbreaks\t\ttabs\n", "naïve café 中文字符 😀 \u0001", "internationalization of counterrevolutionaries", "aaaaaaaaaaaaaaaaaaa", "x = foo(bar)[0]; // done!!", "<s> </s> <0x41>", "1234567890 3.14159"]


def test_known_texts_encode_and_decode_like_the_library(library, coder):
    found = [np.frombuffer(x, "<u4").tolist() for x in coder.encode(TEXTS)]
    assert found == library.encode(TEXTS)
    assert [coder.decode(x) for x in coder.encode(TEXTS)] == TEXTS
    assert coder.encode([None]) == [b""] and coder.decode(None) == ""


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(alphabet="aeinorst thE.,\nüß中", max_size=40), max_size=6))
def test_any_text_encodes_like_the_library(library, coder, texts):
    assert [np.frombuffer(x, "<u4").tolist() for x in coder.encode(texts)] == library.encode(texts)


def test_a_known_word_is_not_indexed_again_beside_other_punctuation(library, monkeypatch):
    coder, indexed = PieceCoder(default_tokenizer_file("piece_bpe_32k.model")), []
    monkeypatch.setattr(pieces, "suffix_array", lambda codes, depth: indexed.append(len(codes)) or suffix_array(codes, depth))
    coder.encode(["two stones. one, stone!\nstones"])
    assert len(indexed) == 1
    texts = ["one two stones! one, stone.\nstones", "two stones,"]
    assert [np.frombuffer(x, "<u4").tolist() for x in coder.encode(texts)] == library.encode(texts)
    assert len(indexed) == 1


def test_suffixes_are_in_order():
    text = "banana\0bandana\0an"
    order = suffix_array(np.array([ord(c) for c in text]), 16)
    assert [text[i:] for i in order] == sorted(text[i:] for i in range(len(text)))


def test_columns_keep_odd_rows(spark):
    rows = [(1, None, "a"), (None, "some text", None), (1, "some text", "b"), (2, "", "c")]
    table = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    model = default_tokenizer_file("piece_bpe_32k.model")
    found = decode_pieces(encode_pieces(table, model), model)
    assert [(r.doc_id, r.decoded) for r in found.collect()] == [(1, ""), (None, "some text"), (1, "some text"), (2, "")]
    assert encode_pieces(table.limit(0), model).count() == 0
