"""Near-duplicate embeddings, found by sorted projection passes.

Equal vectors are collapsed first.  Each pass draws random hyperplanes and
orders the vectors of a label lexicographically by the sides on which they lie.
Vectors in the same direction share long beginnings of their keys, so near ones
meet in a bounded window of neighbours, where their cosine is checked.

A hyperplane separates a pair with chance angle / pi whatever the other vectors
are.  How long the shared beginnings are that fit into a window depends on how
close a label's vectors lie, which is measured on a sample of each label.  From
both follows the number of passes that miss a pair at the threshold about once
in a million.

An exact check follows for labels of every size: vectors of different groups are
compared between blocks of bounded size, and groups with a near pair are joined.
So the groups depend neither on chance nor on how many vectors a label has.  How
many vectors each one is linked to is then counted within its group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.vectors import by_length, matrix, unit_rows, usable
from gridcast.session import run_dir, ship_package, write_and_reload

#: Most hyperplanes of a pass; their sides fit into one long.
HASHES = 62
WINDOWS = (1024, 2048, 4096, 8192, 16384, 32768)
#: Vectors compared with a window, and with each other, at once.
BLOCK = 1024
TILE = 256
#: Numbers in a block of vectors of the exact check; a task holds two blocks.
BLOCK_NUMBERS = 1 << 21
#: More than single precision can change a cosine.
ROUNDING = 1e-4
#: Moving a vector to another task, disk included, counts as much as comparing it with this many others.
MOVE_COST = 20_000


def search_plan(vectors: int, cosines: np.ndarray, min_cosine: float, missed: float = 1e-6) -> tuple[int, int, int]:
    """Cheapest (window, depth, passes) with which a pair at ``min_cosine`` meets with chance ``1 - missed``.

    ``cosines`` are those between sampled vectors, one row for each.  ``depth``
    is the number of hyperplanes after which the vectors on one side of all of
    them fill half a window at most, around any of the sampled vectors.
    """
    together = 1 - math.acos(min_cosine) / math.pi
    agree = 1 - np.arccos(np.clip(cosines, -1, 1)) / math.pi
    plans = []
    for window in WINDOWS:
        depth, shared = 0, agree**0
        while depth < HASHES and vectors * shared.mean(axis=1).max(initial=0) > window / 2:
            depth, shared = depth + 1, shared * agree
        share = together**depth
        passes = 1 if share == 1 else math.ceil(math.log(missed) / math.log1p(-share))
        plans.append((passes * (MOVE_COST + min(window, vectors)), window, depth, passes))
    return min(plans)[1:]


def search_plans(classes: DataFrame, min_cosine: float, sample: int = 500) -> DataFrame:
    """The search plan (window, depth, passes) of each label and length in ``classes``."""
    same = ["label", "length"]
    sizes = classes.groupBy(*same).agg(F.count("*").alias("vectors"))
    drawn = classes.join(sizes, same).where(F.pmod(F.xxhash64("class_id"), F.col("vectors")) < sample)
    samples = sizes.join(drawn.groupBy(*same).agg(F.collect_list("embedding").alias("rows")), same, "left")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plans = []
            for vectors, rows in zip(batch.column("vectors").to_pylist(), batch.column("rows"), strict=True):
                unit = unit_rows(matrix(rows.values)) if rows.is_valid and len(rows) else np.ones((1, 1))
                cosines = unit @ unit.T
                np.fill_diagonal(cosines, -1)
                plans.append(search_plan(vectors, cosines, min_cosine))
            columns = [pa.array([p[k] for p in plans], pa.int32()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("length"), *columns], [*same, "window", "depth", "passes"])

    return samples.select(*same, "vectors", "rows").mapInArrow(plan, "label long, length int, window int, depth int, passes int")


def _keys(rows: np.ndarray, number: int) -> np.ndarray:
    """Sides of the hyperplanes of pass ``number`` as one integer, the first hyperplane in the highest bit."""
    planes = np.random.default_rng([7, number, rows.shape[1]]).standard_normal((rows.shape[1], HASHES))
    return (rows @ planes > 0) @ (1 << np.arange(HASHES, dtype=np.int64)[::-1])


def sorted_links(planned: DataFrame, min_cosine: float) -> DataFrame:
    """Links (a, b) that span the groups of ``planned`` (class_id, label, length, embedding, window, depth, passes).

    Vectors are dealt to tasks by half of the hyperplanes that a pair must agree
    on to meet, so no pair that would share a window is torn apart.
    """
    ship_package(planned.sparkSession)
    names = ["pass", "label", "length", "section", "key", "class_id", "window", "embedding"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                rows, passes = matrix(part.column("embedding")), part.column("passes").to_numpy()
                unused = HASHES - part.column("depth").to_numpy().astype(np.int64) // 2
                for number in range(passes.max()):
                    on = np.flatnonzero(passes > number)
                    chosen, keys = part.take(pa.array(on)), _keys(rows[on], number)
                    columns = [pa.array(np.full(len(on), number, np.int32)), chosen.column("label"), chosen.column("length"), pa.array(keys >> unused[on]), pa.array(keys)]
                    yield pa.RecordBatch.from_arrays([*columns, *(chosen.column(c) for c in names[5:])], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        section, ids, rows = None, None, None
        for batch in batches:
            groups = np.stack([batch.column(k).to_numpy().astype(np.int64) for k in range(4)], axis=1)
            starts = np.flatnonzero(np.r_[True, (groups[1:] != groups[:-1]).any(axis=1)]) if len(groups) else []
            for start, end in zip(starts, [*starts[1:], len(groups)], strict=False):
                for at in range(start, end, TILE):
                    part = batch.slice(at, min(TILE, end - at))
                    new_ids, new = part.column("class_id").to_numpy(), unit_rows(matrix(part.column("embedding")))
                    if section == groups[at].tolist():
                        ids, rows = np.append(ids, new_ids), np.concatenate([rows, new])
                    else:
                        section, ids, rows = groups[at].tolist(), new_ids, new
                    if len(ids) > 1:
                        yield _spanning(ids, rows, len(new), min_cosine)
                    window = part.column("window")[0].as_py()
                    ids, rows = ids[-window:], rows[-window:]

    columns = ["class_id", "label", "length", "embedding", "window", "depth", "passes"]
    keyed = planned.select(*columns).mapInArrow(project, "pass int, label long, length int, section long, key long, class_id long, window int, embedding array<float>")
    return keyed.repartition(*names[:4]).sortWithinPartitions(*names[:6]).mapInArrow(compare, "a long, b long").distinct()


def _spanning(ids: np.ndarray, rows: np.ndarray, new: int, min_cosine: float) -> pa.RecordBatch:
    """Links (a, b) that join what the last ``new`` unit vectors join, to each other and to those before."""
    near = rows[-new:] @ rows.T >= min_cosine
    near[np.arange(new), np.arange(len(rows) - new, len(rows))] = False
    one, other = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    near, one = near[np.ix_(one, other)], one + len(rows) - new
    least = np.arange(len(rows))
    while len(one):
        before = least.copy()
        least[one] = np.minimum(least[one], np.where(near, least[other], len(rows)).min(axis=1))
        least[other] = np.minimum(least[other], np.where(near, least[one][:, None], len(rows)).min(axis=0))
        if (least == before).all():
            break
    moved = np.flatnonzero(least != np.arange(len(rows)))
    return pa.RecordBatch.from_arrays([pa.array(ids[moved], pa.int64()), pa.array(ids[least[moved]], pa.int64())], ["a", "b"])


def near_links(classes: DataFrame, min_cosine: float) -> DataFrame:
    """Links (a, b) that span the groups of ``classes`` (class_id, label, length, embedding)."""
    ship_package(classes.sparkSession)
    plans = write_and_reload(search_plans(classes, min_cosine), run_dir(classes.sparkSession, "search_plans"))
    return sorted_links(classes.join(plans, ["label", "length"]), min_cosine)


def _near(vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    unit = unit_rows(vectors)
    near = unit @ unit.T >= min_cosine
    np.fill_diagonal(near, False)
    return near


def dealt_blocks(members: DataFrame, group: list[str], blocks: Column) -> DataFrame:
    """``members`` (class_id) once for each pair ``first``, ``second`` of blocks of their group that their ``own`` block is in."""
    sizes = members.groupBy(*group).agg(F.ceil(blocks).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    dealt = members.join(sizes, group).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")})


def missed_links(members: DataFrame, min_cosine: float, block_numbers: int = BLOCK_NUMBERS) -> DataFrame:
    """Pairs (a, b) of components of ``members`` (class_id, component, label, length, embedding) that hold a near pair.

    Every vector is compared with all of its label that are in other components.
    """
    ship_package(members.sparkSession)

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("component")
        first, second = rows["first"][0].as_py(), rows["second"][0].as_py()
        own, component = rows["own"].to_numpy(), rows["component"].to_numpy()
        unit = unit_rows(matrix(rows["embedding"].combine_chunks()))
        rough, found = unit.astype(np.float32), set()
        one, other = ([side[at : at + BLOCK] for at in range(0, len(side), BLOCK)] for side in (np.flatnonzero(own == first), np.flatnonzero(own == second)))
        for number, a in enumerate(one):
            for b in other[number if first == second else 0 :]:
                if component[a[0]] == component[a[-1]] == component[b[0]] == component[b[-1]]:
                    continue
                near = rough[a] @ rough[b].T >= min_cosine - ROUNDING
                if near.any():
                    near &= component[a][:, None] != component[b]
                if near.any():
                    x, y = np.nonzero(near & (unit[a] @ unit[b].T >= min_cosine))
                    found.update(zip(component[a[x]].tolist(), component[b[y]].tolist(), strict=True))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    group = ["label", "length"]
    dealt = dealt_blocks(members, group, F.count("*") * F.col("length") / block_numbers)
    return dealt.select(*group, "first", "second", "own", "component", "embedding").groupBy(*group, "first", "second").applyInArrow(compare, "a long, b long")


def block_pairs(members: DataFrame, group: list[str], block: int) -> DataFrame:
    """All pairs of blocks of each group of ``members`` (class_id, copies, embedding): first, second and their rows."""
    pairs = dealt_blocks(members, group, F.count("*") / block).groupBy(*group, "first", "second")
    return pairs.agg(F.collect_list(F.struct("own", "class_id", "copies", "embedding")).alias("rows")).select("first", "second", "rows")


def count_links(members: DataFrame, min_cosine: float, block: int = BLOCK) -> DataFrame:
    """Copies of other classes linked to each of ``members`` (component, class_id, copies, embedding).

    A component's classes are dealt into blocks, and each pair of blocks is
    compared by one task at a time; only the counts leave it.
    """
    ship_package(members.sparkSession)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                rows = batch.column("rows")[number].values
                sides, ids, copies = (rows.field(k).to_numpy() for k in range(3))
                near = _near(matrix(rows.field(3)), min_cosine)
                if batch.column("first")[number] != batch.column("second")[number]:
                    near &= sides[:, None] != sides[None, :]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near @ copies)], ["class_id", "links"])

    return block_pairs(members, ["component"], block).mapInArrow(compare, "class_id long, links long").groupBy("class_id").agg(F.sum("links").alias("links"))


def embedding_groups(embeddings: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """Groups of near vectors among ``embeddings`` (vec_id, embedding, label).

    Vectors are linked when their labels are equal and their cosine is at
    least ``min_cosine``.  Returns one row per input row: vec_id, n_links
    (vectors linked to it), component_id (smallest vec_id that links reach)
    and kept (true for that one).  Vectors with a NULL label, of another
    length, or that are NULL, zero or hold NULL or non-finite numbers link with
    nothing; rows that repeat an id count and link like any others; rows with a
    NULL id belong to their group but never name it, and are kept only if it
    has no other; an empty table gives no rows; other columns are ignored.
    """
    folder = run_dir(embeddings.sparkSession, "embedding_groups")
    every = by_length(embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<float>")))
    fit = every.where(usable(F.col("embedding")) & F.col("label").isNotNull())
    same = ["label", "length", "embedding"]
    distinct = fit.groupBy(*same).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    classes = write_and_reload(distinct.withColumn("class_id", F.monotonically_increasing_id()), f"{folder}/classes")
    parts = connected_components(near_links(classes, min_cosine)).toDF("class_id", "part")
    parted = classes.join(parts, "class_id", "left").withColumn("component", F.coalesce("part", "class_id"))
    parted = write_and_reload(parted, f"{folder}/parts")
    joined = connected_components(missed_links(parted, min_cosine)).toDF("component", "whole")
    linked = parted.join(joined, "component", "left").where("part IS NOT NULL OR whole IS NOT NULL")
    members = write_and_reload(linked.withColumn("component", F.coalesce("whole", "component")).drop("part", "whole"), f"{folder}/members")
    named = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    counts = members.select("class_id", "component").join(count_links(members, min_cosine), "class_id").join(named, "component")
    grouped = classes.join(counts, "class_id", "left").select(
        *same,
        F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    found = fit.join(grouped, same).select("vec_id", "n_links", "component_id")
    alone = every.where(~usable(F.col("embedding")) | F.col("label").isNull()).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return found.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
