"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from gridcast.llm import lexical
from gridcast.session import run_dir

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score long, term string"


def terms(text):
    return Counter(TERMS.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


def score_all(rows, queries, limit):
    counted = [(i, c) for i, text in rows if (c := terms(text))]
    total = sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in queries:
        found = []
        for doc_id, c in counted:
            m = 75 + 25 * sum(c.values()) * len(counted) // total
            weight = lambda t: math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * held[t] + 1)))
            score = sum(n * weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, n in terms(text).items() if t in c)
            found.append((-score, -1 if doc_id is None else doc_id))
        out += [(item, k, None if i < 0 else i, -s) for k, (s, i) in enumerate(sorted(f for f in found if f[0] < 0)[:limit], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(300)])
    common = rng.zipf(1.3, (900, 40)) % 300
    out = [(i, " ".join(words[common[i, : 3 + i % 37]])) for i in range(900)]
    out += [(900 + i, "Same, WORDS again. " * 3) for i in range(40)]
    out += [(950, None), (951, ""), (952, " .,; "), (953, "Größe ÄÖ 東京 w1"), (954, "größe äö"), (955, "w7 " * 50_000), (None, "w7 w9"), (3, "w7 w9 w11"), (3, "w7 w9 w11")]
    return out


QUERIES = [
    (1, "w1 w2 w250 w7"), (2, "again"), (3, "Größe GRÖßE 東京"), (4, "unknown"), (5, None), (6, ""),
    (7, "w1 w1 w1 w2 w3 w4 w5 w6 w8 w200 w201"), (8, "w7 w9 w11"), (8, "w9"), (None, "w299"),
]


@pytest.mark.parametrize("segment", [400, 2_000_000])
def test_search_equals_scoring_every_document(spark, rows, monkeypatch, segment):
    # One partition and small segments let the best documents so far rule out lists and blocks.
    monkeypatch.setattr(lexical, "SEGMENT_TERMS", segment)
    documents = spark.createDataFrame([(*r, None, "x") for r in rows], SCHEMA).coalesce(1)
    index = lexical.build_index(documents, run_dir(spark, "test_index"))
    for bytes_at_once in (9, 4_000_000):
        found = lexical.search(index, spark.createDataFrame(QUERIES, "item_id long, text string"), limit=15, bytes_at_once=bytes_at_once)
        assert sorted(map(tuple, found.collect()), key=str) == score_all(rows, QUERIES, 15)


def test_blocks_that_cannot_matter_are_not_decoded():
    builder = lexical.SegmentBuilder(0)
    for i in range(5000):
        builder.add(i, b"common" if i % 50 else b"common rare")
    rows = {r["term"]: r for r in builder.rows().to_pylist()}
    statistics = lexical.Statistics(5000, 5100, {"common": 5000, "rare": 100})
    norms = statistics.norms(lexical.unpack_numbers(np.frombuffer(rows[""]["postings"], np.uint8)))
    lists = {t: lexical.PostingList(rows[t], statistics, norms) for t in ("common", "rare")}
    best = lexical.Best(5)
    best.add(np.full(5, 10**12), np.arange(5))
    lexical.search_segment([(1, lists["common"]), (3000, lists["rare"])], np.arange(5000), best)
    assert not lists["common"].blocks and not lists["rare"].blocks
    best = lexical.Best(5)
    best.add(np.full(5, 3000 * lists["rare"].highest + lists["common"].highest // 2), np.arange(5))
    lexical.search_segment([(1, lists["common"]), (3000, lists["rare"])], np.arange(5000), best)
    assert 0 < len(lists["common"].blocks) <= len(lists["common"].ends) and len(lists["rare"].blocks) == 1


def test_numbers_survive_packing():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**31, 2**40, 2**62])
    assert lexical.unpack_numbers(lexical.pack_numbers(values)[0]).tolist() == values.tolist()


def test_long_texts_are_read_in_parts_without_cutting_terms(monkeypatch):
    monkeypatch.setattr(lexical, "PART_BYTES", 7)
    text = b"abcdefghij k lmn,opq  rstuvwxyzabc d"
    assert [w for part in lexical.words_of(text) for w in part] == text.replace(b",", b" ").split()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    index = lexical.build_index(none, run_dir(spark, "test_index"))
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    assert lexical.search(index, queries).count() == 0
    assert lexical.search(index, queries.limit(0)).count() == 0
