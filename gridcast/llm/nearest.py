"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample and indexes every vector.  Vectors get
one more coordinate that gives all of them the same norm; the largest inner
product is then the smallest distance.  A query visits leaves best bin first:
a priority queue always opens the node whose centre is nearest.  How many
leaves a query visits is calibrated: on the sample, the number is widened until
the true neighbours found reach the wanted recall.  The sample is sparser than
the table, so its neighbours lie further away and the recall on the whole table
is higher rather than lower.

Queries are searched in blocks of bounded size, which reach every task.  A task
goes through its vectors leaf by leaf, compares each leaf with the queries that
visit it, and hands on only the best rows of each query over all its leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridcast.llm.vectors import by_length, matrix, usable
from gridcast.session import run_dir, ship_package, write_and_reload

SCORES_AT_ONCE = 4_000_000
PAIRS_AT_ONCE = 65_536
#: Stand for missing ids of rows and of queries, which are equal to none.
NO_ROW, NO_QUERY = np.iinfo(np.int64).min, np.iinfo(np.int64).max


@dataclass
class Tree:
    """Centres of all nodes, each node's children (none for leaves) and the leaves a query visits."""

    centres: np.ndarray
    children: list[list[int]] = field(default_factory=list)
    norm: float = 1.0
    visits: int = 1

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """Rows with the coordinate that brings them to the common norm."""
        rest = np.maximum(self.norm**2 - (rows**2).sum(axis=1), 0)
        return np.column_stack([rows, np.sqrt(rest)])

    def leaves_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row, going down to the nearest child."""
        at = np.zeros(len(rows), dtype=np.int32)
        lifted, open_nodes = self.lifted(rows), [0]
        while open_nodes:
            node = open_nodes.pop()
            here = np.flatnonzero(at == node)
            if self.children[node] and len(here):
                options = np.array(self.children[node])
                at[here] = options[_nearest(lifted[here], self.centres[options])]
                open_nodes += self.children[node]
        return at

    def search_order(self, distances: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a query with these distances to all centres opens them."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (distances[child], child))

    def visited(self, queries: np.ndarray) -> list[list[int]]:
        """Leaves that each query visits."""
        distances = _distances(np.column_stack([queries, np.zeros(len(queries))]), self.centres)
        return [[leaf for _, leaf in zip(range(self.visits), self.search_order(row), strict=False)] for row in distances.tolist()]


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, without the rows' own norms, which don't change an order."""
    return (centres**2).sum(axis=1) - 2 * rows @ centres.T


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _distances(rows, centres).argmin(axis=1)


def _split(rows: np.ndarray, parts: int, rng: np.random.Generator, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """K-means centres and the part of each row; parts may stay empty."""
    centres = rows[rng.choice(len(rows), parts, replace=False)]
    for _ in range(rounds):
        part = _nearest(rows, centres)
        counts = np.bincount(part, minlength=parts)
        sums = np.zeros_like(centres)
        np.add.at(sums, part, rows)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres, _nearest(rows, centres)


def fit_tree(sample: np.ndarray, norm: float, branches: int = 8, leaf_rows: int = 256, neighbours: int = 20, recall: float = 0.97, tests: int = 400) -> Tree:
    """Hierarchical k-means tree of ``sample``, calibrated to ``recall`` of the ``neighbours`` nearest.

    ``norm`` is the largest norm of the vectors to be indexed.
    """
    rng = np.random.default_rng(11)
    tree = Tree(np.zeros((1, sample.shape[1] + 1)), [[]], norm)
    rows = tree.lifted(sample)
    centres, waiting = [rows.mean(axis=0)], [(0, np.arange(len(rows)))]
    while waiting:
        node, members = waiting.pop()
        if len(members) <= leaf_rows:
            continue
        found, part = _split(rows[members], branches, rng)
        if len(np.unique(part)) == 1:
            continue
        for k in np.unique(part):
            tree.children[node].append(len(centres))
            waiting.append((len(centres), members[part == k]))
            centres.append(found[k])
            tree.children.append([])
    tree.centres = np.array(centres)
    tree.visits = _calibrated_visits(tree, sample, rng.choice(len(sample), min(tests, len(sample)), replace=False), neighbours, recall)
    return tree


def _calibrated_visits(tree: Tree, sample: np.ndarray, tests: np.ndarray, neighbours: int, recall: float) -> int:
    """Fewest leaf visits at which the test rows find the wanted share of their true neighbours in the sample."""
    leaves = tree.leaves_of(sample)
    scores = sample[tests] @ sample.T
    scores[np.arange(len(tests)), tests] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, : min(neighbours, len(sample) - 1)]
    if not nearest.size:
        return 1
    distances = _distances(np.column_stack([sample[tests], np.zeros(len(tests))]), tree.centres).tolist()
    needed = []
    for row, found in zip(distances, nearest, strict=True):
        place = {leaf: k for k, leaf in enumerate(tree.search_order(row), 1)}
        needed += [place[leaf] for leaf in leaves[found]]
    return int(np.quantile(needed, recall, method="higher"))


class BestRows:
    """The best rows for each of a block of queries so far, with ties to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, neighbours: int):
        self.own, self.queries, self.limit = ids, queries, neighbours
        self.least = np.full(len(queries), -np.inf)
        self.kept = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        self.waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def compare(self, asking: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Score ``rows`` for the queries numbered ``asking``.

        The matrix product only screens: its rounding depends on a row's place,
        so all rows that may enter are scored again one by one, and equal vectors
        get equal scores.
        """
        step = max(1, SCORES_AT_ONCE // len(rows))
        for at in range(0, len(asking), step):
            part = asking[at : at + step]
            screened = self.queries[part] @ rows.T
            screened[self.own[part][:, None] == ids[None, :]] = -np.inf
            least = self.least[part]
            new = np.flatnonzero(np.isneginf(least))
            if len(new) and len(rows) > self.limit:
                least[new] = np.partition(screened[new], len(rows) - self.limit, axis=1)[:, len(rows) - self.limit]
            slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
            who, which = np.nonzero((screened >= (least - slack)[:, None]) & (screened > -np.inf))
            for start in range(0, len(who), PAIRS_AT_ONCE):
                query, row = part[who[start : start + PAIRS_AT_ONCE]], which[start : start + PAIRS_AT_ONCE]
                self.waiting.append((query, ids[row], (rows[row] * self.queries[query]).sum(axis=1)))
                self.size += len(query)
                if self.size >= max(PAIRS_AT_ONCE, self.limit * len(self.queries)):
                    self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep the best of all scores so far; returns query number, id and score."""
        query, ids, scores = (np.concatenate(x) for x in zip(self.kept, *self.waiting, strict=True))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        first = np.searchsorted(query, query)
        place = np.arange(len(query)) - first
        last = place == self.limit - 1
        self.least[query[last]] = scores[last]
        best = place < self.limit
        self.kept, self.waiting, self.size = (query[best], ids[best], scores[best]), [], 0
        return self.kept


def _ids(column: pa.ChunkedArray | pa.Array, missing: int) -> np.ndarray:
    return column.fill_null(missing).to_numpy()


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, neighbours: int = 20, sample_rows: int = 20_000, block_bytes: int = 64_000_000, recall: float = 0.97
) -> DataFrame:
    """The rows of ``embeddings`` with the largest inner products with each of ``queries`` (both vec_id, embedding).

    Returns query_id, rank from 1, vec_id and score (in double precision);
    ties go to the smaller vec_id, and a row is no neighbour of its own id.
    Vectors that are NULL, empty, zero or hold NULL or non-finite numbers take
    no part, nor do vectors of another length than most; equal ids are
    separate rows and separate queries, NULL ids equal no other; empty tables
    give no rows; other columns are ignored.  ``sample_rows`` bounds the sample
    on which the tree is fitted, ``block_bytes`` the queries searched at once.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    chosen = lambda df: by_length(df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))).where(usable(F.col("embedding")))
    fit = chosen(embeddings)
    result = "query_id long, rank int, vec_id long, score double"
    lengths = fit.groupBy("length").agg(F.count("*").alias("rows"), F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))).alias("norm"))
    common = lengths.orderBy(F.desc("rows"), "length").first()
    if common is None:
        return spark.createDataFrame([], result)
    fit = fit.where(F.col("length") == common.length)
    # Whole rows decide, so that a repeated id can't fill the sample; copies of one row can't be told apart, and are limited.
    share = min(1.0, sample_rows / common.rows)
    sampled = fit.where(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(1 << 20)) < share * (1 << 20)).select("embedding").limit(2 * sample_rows)
    sample = sampled.toArrow().column(0).combine_chunks()
    rows = matrix(sample) if len(sample) else np.zeros((1, common.length))
    tree = spark.sparkContext.broadcast(fit_tree(rows, common.norm, neighbours=neighbours, recall=recall))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.value.leaves_of(matrix(batch.column(1))) if batch.num_rows else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], ["vec_id", "embedding", "leaf"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                visited = tree.value.visited(matrix(part.column(1)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(visited, pa.list_(pa.int32()))], ["vec_id", "embedding", "leaves"])

    folder = run_dir(spark, "nearest")
    indexed = fit.select("vec_id", "embedding").mapInArrow(index, "vec_id long, embedding array<double>, leaf int")
    indexed = write_and_reload(indexed.sortWithinPartitions("leaf"), f"{folder}/leaves")
    asked = chosen(queries).where(F.col("length") == common.length).select("vec_id", "embedding")
    asked = write_and_reload(asked.mapInArrow(visit, "vec_id long, embedding array<double>, leaves array<int>"), f"{folder}/visits")
    # Queries that begin at one leaf share a block, which then needs few of the leaves.
    blocks = max(1, -(-asked.count() * 8 * (common.length + tree.value.visits) // block_bytes))
    dealt = asked.repartitionByRange(blocks, F.col("leaves")[0], F.xxhash64("vec_id", "embedding")).withColumn("block", F.spark_partition_id())
    dealt = write_and_reload(dealt, f"{folder}/blocks")
    for block in range(blocks):
        _search(indexed, dealt.where(F.col("block") == block).toArrow(), block, neighbours).write.mode("append").parquet(f"{folder}/found")
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_first("vec_id"))
    ranked = spark.read.parquet(f"{folder}/found").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _search(indexed: DataFrame, asked: pa.Table, block: int, neighbours: int) -> DataFrame:
    """Each task's best rows for every query of a block."""
    names = pa.array(asked.column("vec_id").combine_chunks())
    ids = _ids(asked.column("vec_id"), NO_QUERY)
    queries = matrix(asked.column("embedding").combine_chunks())
    leaves = asked.column("leaves").combine_chunks()
    leaf = leaves.flatten().to_numpy()
    order = np.argsort(leaf, kind="stable")
    needed, starts = np.unique(leaf[order], return_index=True)
    visitors = dict(zip(needed.tolist(), np.split(leaves.value_parent_indices().to_numpy()[order], starts[1:]), strict=False))
    shared = indexed.sparkSession.sparkContext.broadcast((ids, queries, visitors, names))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, visitors, names = shared.value
        best = BestRows(ids, queries, neighbours)
        for batch in batches:
            if batch.num_rows:
                rows, row_ids, at = matrix(batch.column(1)), _ids(batch.column(0), NO_ROW), batch.column(2).to_numpy()
                for leaf in np.unique(at).tolist():
                    here = at == leaf
                    best.compare(visitors[leaf], row_ids[here], rows[here])
        query, found, scores = best.settle()
        found = pa.array(found, mask=found == NO_ROW)
        yield pa.record_batch([pa.array(np.full(len(query), block)), pa.array(query), names.take(pa.array(query)), found, pa.array(scores)], ["block", "query", "query_id", "vec_id", "score"])

    held = indexed.where(F.col("leaf").isin(needed.tolist()))
    return held.mapInArrow(search, "block long, query long, query_id long, vec_id long, score double")
