"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.simhash import anchors_within, fingerprint, near_fingerprint_links, simhash_components


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (3, 1), (1, 3), (2, 3)]
    found = connected_components(spark.createDataFrame([*links, (None, 4)], "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == components({n for link in links for n in link}, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_takes_the_majority_of_shingle_hashes(spark):
    text = "The cat\tSat on\nthe MAT the cat sat"
    words = text.lower().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    hashes = [r[0] for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) == expected
    assert fingerprint("") == fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("One two") == fingerprint("one  two ") != fingerprint("one two three")


def test_near_points_share_an_anchor():
    rng = random.Random(1)
    points = np.array([rng.getrandbits(64) for _ in range(50)], dtype=np.uint64)
    for flips in ([], [3], [63], [0, 62], [5, 63]):
        other = points ^ np.uint64(sum(1 << f for f in flips))
        sets = []
        for p in (points, other):
            owners, anchors = anchors_within(p, 2)
            assert (np.bitwise_count(anchors ^ p[owners]) <= 2).all()
            sets.append([set(anchors[owners == i].tolist()) for i in range(len(p))])
        assert all(a & b for a, b in zip(*sets, strict=True))


def test_links_join_what_comparing_all_pairs_joins(spark):
    rng = random.Random(2)
    points = [rng.getrandbits(64) for _ in range(40)]
    points += [points[i % 40] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for i in range(300)]
    points += [points[-1] ^ (1 << i) for i in range(64)]
    points = sorted({p - (1 << 64) if p >> 63 else p for p in points})
    links = near_fingerprint_links(spark.createDataFrame([(p,) for p in points], "fingerprint long"), 2).collect()
    near = [(a, b) for a in points for b in points if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2]
    assert components(points, links) == components(points, near)


def test_odd_rows_have_a_group(spark):
    base = "one two three four five six seven eight nine ten " * 20
    rows = [(5, None), (9, ""), (3, base), (8, base), (4, base + "extra"), (None, base), (None, "no id at all"), (7, "alone here now")]
    found = simhash_components(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string"))
    rows = {(r.doc_id, r.component_id) for r in found.collect()}
    assert found.count() == 8
    assert {(5, 5), (9, 5), (3, 3), (8, 3), (None, 3), (None, None), (7, 7)} <= rows
    assert simhash_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
