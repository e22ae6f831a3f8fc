"""Embedding groups and nearest neighbours against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from gridcast.llm import embedding_groups as groups_module
from gridcast.llm.embedding_groups import count_links, embedding_groups
from gridcast.llm.nearest import nearest_neighbours

from .test_simhash import components

SCHEMA = "vec_id long, embedding array<float>, label int, component string, length string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    base = rng.standard_normal((150, 16)).astype(np.float32)
    near = base[np.arange(300) % 20] + 0.04 * rng.standard_normal((300, 16)).astype(np.float32)
    vectors = np.concatenate([base, near, near[:30], 2 * near[:10]])
    out = [(i, v.tolist(), int(i % 3 == 0), "x", None) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, base[0].tolist()[:8]]
    out += [(1000 + i, v, 0, None, None) for i, v in enumerate(odd)] + [(1010, base[0].tolist(), None, None, None)]
    return out


def test_groups_and_link_counts_equal_comparing_all_pairs(spark, rows):
    found = {r.vec_id: r for r in embedding_groups(spark.createDataFrame(rows, SCHEMA), 0.98).collect()}
    assert len(found) == len(rows)
    fit = [r for r in rows if r[0] < 1000]
    vectors = np.array([r[1] for r in fit], dtype=float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in fit])
    near = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    expected = components(range(len(fit)), zip(*np.nonzero(near), strict=True))
    assert {i: found[i].component_id for i in range(len(fit))} == expected
    assert [found[i].n_links for i in range(len(fit))] == near.sum(axis=1).tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept for r in rows if r[0] >= 1000)


def test_large_groups_are_counted_in_blocks(spark):
    rng = np.random.default_rng(4)
    vectors = np.array([1.0] * 8) + 0.12 * rng.standard_normal((90, 8))
    data = spark.createDataFrame([(1, i, 1 + i % 2, v.tolist()) for i, v in enumerate(vectors)], "component long, class_id long, copies long, embedding array<float>")
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    np.fill_diagonal(near, False)
    found = {r.class_id: r.links for r in count_links(data, 0.98, block=20).collect()}
    assert [found[i] for i in range(90)] == (near @ (1 + np.arange(90) % 2)).tolist()


def test_passes_grow_slowly_with_the_table():
    needed = [groups_module.search_plan(10**k, np.zeros((1, 1)), 0.98)[2] for k in (2, 4, 6, 9)]
    assert needed == sorted(needed) and needed[0] == 1 and needed[-1] < 100
    # Even in a dense label no vector is moved hundreds of times.
    assert groups_module.search_plan(300_000, np.full((2, 2), 0.94), 0.98)[2] < 100


def dense_label(vectors, pairs):
    """Vectors with cosines near 0.94 to each other, the first ``pairs`` of which have one partner just within 0.98."""
    rng = np.random.default_rng(6)
    sideways = lambda n: rng.standard_normal((n, 64)) / 8
    base = np.eye(64)[0] + sideways(vectors) / 4
    partners = base[:pairs] + 0.2 * sideways(pairs)
    return np.concatenate([base, partners]).astype(np.float32)


def near_pairs(vectors):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    found = [(at + a, b) for at in range(0, len(unit), 2000) for a, b in zip(*np.nonzero(unit[at : at + 2000] @ unit.T >= 0.98), strict=True)]
    return {(int(a), int(b)) for a, b in found if a < b}


def test_a_dense_label_loses_no_pair(spark):
    vectors = dense_label(20_000, 2000)
    near = near_pairs(vectors)
    assert len(near) > 1400
    found = embedding_groups(spark.createDataFrame([(i, v.tolist(), 1, None, None) for i, v in enumerate(vectors)], SCHEMA)).collect()
    expected = components(range(len(vectors)), near)
    assert {r.vec_id: r.component_id for r in found} == expected
    assert sum(r.n_links for r in found) == 2 * len(near)


def test_windows_of_all_passes_hold_every_near_pair_of_a_dense_label(spark, monkeypatch):
    monkeypatch.setattr(groups_module, "WINDOWS", (256,))
    vectors = dense_label(3000, 300)
    unit = vectors[:400] / np.linalg.norm(vectors[:400], axis=1, keepdims=True)
    window, depth, passes = groups_module.search_plan(len(vectors), unit @ unit.T - 2 * np.eye(400), 0.98)
    assert window == 256 and depth > 5 and passes > 10
    schema = "class_id long, label long, length int, embedding array<float>, window int, depth int, passes int"
    planned = spark.createDataFrame([(i, 1, 64, v.tolist(), window, depth, passes) for i, v in enumerate(vectors)], schema)
    links = {(min(r), max(r)) for r in groups_module.sorted_links(planned, 0.98).collect()}
    assert components(range(len(vectors)), links) == components(range(len(vectors)), near_pairs(vectors))


def test_pairs_that_all_passes_miss_are_linked(spark, monkeypatch):
    monkeypatch.setattr(groups_module, "sorted_links", lambda planned, min_cosine: planned.where("class_id % 2 = 0").selectExpr("class_id AS a", "class_id AS b"))
    vectors = dense_label(1500, 300)
    near = near_pairs(vectors)
    found = embedding_groups(spark.createDataFrame([(i, v.tolist(), 1, None, None) for i, v in enumerate(vectors)], SCHEMA)).collect()
    assert {r.vec_id: r.component_id for r in found} == components(range(len(vectors)), near)
    assert sum(r.n_links for r in found) == 2 * len(near) > 0


def test_exact_check_compares_all_blocks_and_only_different_components(spark):
    vectors = dense_label(1500, 300)
    near = near_pairs(vectors)
    rows = [(i, i // 2, 1, 64, v.tolist()) for i, v in enumerate(vectors)]
    members = spark.createDataFrame(rows, "class_id long, component long, label long, length int, embedding array<float>")
    found = {(min(r), max(r)) for r in groups_module.missed_links(members, 0.98, block_numbers=64 * 400).collect()}
    assert found == {(a // 2, b // 2) for a, b in near if a // 2 != b // 2}


def test_repeated_and_missing_ids_keep_their_own_rows(spark):
    # Ids that repeat or are missing are made up for the test.
    a, b, c = [1.0, 0.0, 0.0], [1.0, 0.05, 0.0], [0.0, 1.0, 0.0]
    rows = [(5, a), (5, b), (7, b), (None, a), (5, c), (None, [0.0, 0.0, 1.0]), (None, [0.0, 0.0, 2.0])]
    found = embedding_groups(spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, label int")).collect()
    expected = [(5, 3, 5, True), (5, 3, 5, True), (7, 3, 5, False), (None, 3, 5, False), (5, 0, 5, True), (None, 1, None, True), (None, 1, None, True)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert embedding_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def brute_force(rows, queries, neighbours):
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=np.float32).astype(float)
    best = {}
    for query_id, query, *_ in queries:
        scores = (vectors * np.array(query, dtype=np.float32).astype(float)).sum(axis=1)
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != query_id][:neighbours]
        best[query_id] = [(int(ids[k]), scores[k]) for k in order]
    return best


def test_neighbours_reach_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((3000, 24)).astype(np.float32)
    vectors[200:260] = vectors[200]
    rows = [(i, v.tolist(), 0, None, None) for i, v in enumerate(vectors)]
    queries = rows[::20]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(queries, SCHEMA), 20, sample_rows=2000, block_bytes=20_000)
    by_query = {}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        by_query.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    true = brute_force(rows, queries, 20)
    assert all([r for r, _, _ in v] == list(range(1, 21)) for v in by_query.values()) and len(by_query) == len(queries)
    hits = sum(len({i for _, i, _ in by_query[q]} & {i for i, _ in best}) for q, best in true.items())
    assert hits / (20 * len(queries)) >= 0.9
    assert [i for _, i, _ in by_query[200]] == list(range(201, 221))
    scores = {(q, i): s for q, best in true.items() for i, s in best}
    assert all(scores.get((q, i), s) == pytest.approx(s, abs=1e-12) for q, v in by_query.items() for _, i, s in v)


def test_queries_that_share_an_id_get_their_own_neighbours(spark):
    # Rows without an id, and two queries and several rows with one id, are made up for the test.
    rows = [(None if i % 7 == 0 else i // 2, [float(i % 5), 1.0, float(i)]) for i in range(60)]
    schema = "vec_id long, embedding array<double>"
    found = nearest_neighbours(spark.createDataFrame(rows, schema), spark.createDataFrame([(3, [1.0, 0.0, 0.0]), (3, [0.0, 0.0, 1.0]), (None, [0.0, 0.0, 1.0])], schema), 5).collect()
    last = sorted((-x[2], -1 if i is None else i) for i, x in rows)
    for query_id, count in ((3, 10), (None, 5)):
        mine = [r for r in found if r.query_id == query_id]
        assert len(mine) == count and sorted(r["rank"] for r in mine) == sorted(list(range(1, 6)) * (count // 5))
    assert [(r.score, r.vec_id) for r in sorted((r for r in found if r.query_id is None), key=lambda r: r["rank"])] == [(-s, None if i < 0 else i) for s, i in last[:5]]


def test_odd_vectors_take_no_part_in_the_search(spark, rows):
    table = spark.createDataFrame([r for r in rows if r[0] >= 998], SCHEMA)
    assert nearest_neighbours(table, table, 20).count() == 0  # one usable vector of each length
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), table).count() == 0
