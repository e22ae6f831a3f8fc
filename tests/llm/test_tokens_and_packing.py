"""Token files and packing against the tokenizer itself."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.llm.packing import pack_documents, pack_lengths
from gridcast.llm.token_files import read_sequence, read_token_files, write_token_files
from gridcast.llm.tokenization import TextEncoder, cut_chunks, default_tokenizer_file
from gridcast.session import run_dir

# Made up for the test: odd white space, other scripts, a special token's text.
TEXTS = [None, "", " ", "a  b", "a \n  b \n", "tail  ", "x  y\x1c z", "été  ü\t\n ß", "<|endoftext|> not  an end", "don't stop, it's 3 o'clock!", "word " * 5000, "same text", "same text", " mark here"]
SCHEMA = "doc_id long, text string, start string, file string"


@pytest.fixture(scope="module")
def plain():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(100 - i, text, "other", None) for i, text in enumerate(TEXTS)] + [(None, "no id", None, None), (100, "repeated id", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=" \n\t\x1c\x85ab1.,'éß中²s", max_size=25), max_size=4))
def test_cut_texts_encode_like_whole_texts(encoder, plain, texts):
    assert ["".join(cut_chunks(t)) for t in texts] == texts
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [plain(t) for t in texts]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(default_tokenizer_file(), cache_chunks=50)


def test_repeated_chunks_are_looked_up_once():
    encoder, asked = TextEncoder(default_tokenizer_file()), []

    class Watched(type(encoder.cache)):
        def __getitem__(self, chunk):
            asked.append(chunk)
            return super().__getitem__(chunk)

    encoder.cache = Watched(encoder._find, {})
    assert len(set(encoder.encode(["one two two one"] * 50))) == 1
    assert sorted(asked) == [" one", " two", "one"]


def test_token_files_hold_every_document_in_order(spark, documents, plain):
    index = write_token_files(documents, run_dir(spark, "token_files"), default_tokenizer_file(), 2, sequence_length=16, rows_per_batch=4)
    rows = sorted(read_token_files(spark, index).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in documents.collect()), key=lambda x: (x is not None, x))
    start = 0
    texts = defaultdict(list)
    for row in documents.collect():
        texts[row.doc_id].append([*plain(row.text), 2])
    for row in rows:
        ids = np.frombuffer(row.tokens, "<u4").tolist()
        assert ids in texts[row.doc_id] and row.start == start and row.n_tokens == len(ids)
        start += len(ids)
    first = index.orderBy("shard").first()
    tokens, valid = read_sequence(first.file, 5, first.rows_per_batch)
    stream = [x for r in rows for x in np.frombuffer(r.tokens, "<u4").tolist()]
    assert len(tokens) == 16 and tokens[valid].tolist() == stream[80 : 80 + valid.sum()]


def test_empty_table_gives_no_tokens_or_pieces(spark):
    none = spark.createDataFrame([], SCHEMA)
    index = write_token_files(none, run_dir(spark, "token_files"), default_tokenizer_file(), 2)
    assert read_token_files(spark, index).count() == 0
    assert pack_documents(none, default_tokenizer_file(), 0).count() == 0


def test_packed_pieces_restore_every_document(documents, plain):
    rows = pack_documents(documents, default_tokenizer_file(), 0, window=64, block_tokens=2000).collect()
    sequences = defaultdict(int)
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sequences[row.sequence_id]
        sequences[row.sequence_id] += row.length
    assert max(sequences.values()) <= 64
    total = sum(len(plain(r.text)) + 1 for r in documents.collect())
    assert sum(sequences.values()) == total
    for row in documents.where("doc_id < 100").collect():
        pieces = sorted((r for r in rows if r.doc_id == row.doc_id), key=lambda r: r.start)
        tokens = b"".join(r.tokens for r in pieces)
        assert np.frombuffer(tokens, "<u4").tolist() == [*plain(row.text), 0]
        assert all(zlib.crc32(r.tokens) and r.doc_tokens == len(tokens) // 4 for r in pieces)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 300), max_size=120))
def test_lengths_are_packed_whole_with_one_unfilled_sequence(lengths):
    sequences = pack_lengths(lengths, 100)
    used = sorted(piece for s in sequences for piece in s)
    ends = [0] * len(lengths)
    for document, start, length in used:
        assert start == ends[document] and length > 0
        ends[document] += length
    assert ends == lengths
    assert sum(sum(p[2] for p in s) < 100 for s in sequences) <= 1
