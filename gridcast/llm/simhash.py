"""SimHash near-duplicates, found with a covering code of anchor points.

A document's 64-bit fingerprint takes each bit from the majority of its word
shingles' hashes.  To find fingerprints that differ in at most ``max_bits``
bits without comparing all of them, the space of fingerprints is covered by
anchors: the words of the [63, 57] Hamming code, with either value of the last
bit.  Every fingerprint lies within distance 1 of an anchor.  Two fingerprints
at distance d have a point half way between them, and so an anchor within
1 + ceil(d / 2) of both.  Each fingerprint is therefore sent to all anchors
within that distance, and fingerprints are compared per anchor only.

The fingerprints at one anchor fill at most a ball of that radius (2,017 plus
64 points for two bits), whatever the size of the table: exact copies have
been collapsed before.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridcast.llm.components import connected_components
from gridcast.session import run_dir, ship_package, write_and_reload

SEED = 42


def fingerprint(text: str | None, words: int = 3) -> int:
    """Majority bits of the XXH64 hashes of all runs of ``words`` words, repeats included.

    Words are runs without ASCII white space, with A-Z in lower case; a text
    with fewer words is one shingle, and one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(words, len(parts)) - 1
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[span:].tolist(), strict=False)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int = 3, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, fingerprint (as a signed long) and the columns ``keep`` of each row of ``documents`` (doc_id, text)."""
    ship_package(documents.sparkSession)
    schema = StructType([StructField("doc_id", LongType()), StructField("fingerprint", LongType()), *documents.select(*keep).schema])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), words) for text in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64)), *batch.columns[2:]], schema.names)

    return documents.select(F.col("doc_id").cast("long"), "text", *keep).mapInArrow(compute, schema)


@lru_cache(maxsize=4)
def _flips_by_syndrome(radius: int) -> list[np.ndarray]:
    """For each syndrome of the Hamming code, all bit patterns of up to ``radius`` flips that lead to a code word.

    Bit ``i`` (0 to 62) stands for place ``i + 1`` of the code; bit 63 is free,
    so flipping it never leaves the code.
    """
    found: list[list[int]] = [[] for _ in range(64)]
    for weight in range(radius + 1):
        for places in combinations(range(64), weight):
            syndrome = 0
            for p in places:
                syndrome ^= (p + 1) % 64
            found[syndrome].append(sum(1 << p for p in places))
    return [np.array(f, dtype=np.uint64) for f in found]


def anchors_within(points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All anchors within ``radius`` of each point: the point's number and the anchor."""
    syndrome = np.zeros(len(points), dtype=np.int64)
    for bit in range(63):
        syndrome ^= np.where(points >> np.uint64(bit) & np.uint64(1), bit + 1, 0)
    flips = _flips_by_syndrome(radius)
    owners, anchors = [], []
    for value in np.unique(syndrome):
        rows = np.flatnonzero(syndrome == value)
        owners.append(np.repeat(rows, len(flips[value])))
        anchors.append((points[rows, None] ^ flips[value][None, :]).ravel())
    return (np.concatenate(owners), np.concatenate(anchors)) if owners else (np.empty(0, np.int64), np.empty(0, np.uint64))


def spanning_links(near: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest reachable row of each row."""
    labels = np.arange(len(near))
    while True:
        least = np.where(near, labels[None, :], len(near)).min(axis=1, initial=len(near))
        least = np.minimum(labels, least)
        if (least == labels).all():
            return labels
        labels = least


def near_fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints at ``max_bits`` or fewer differing bits, directly or by way of others."""
    ship_package(distinct.sparkSession)
    radius = 1 + -(-max_bits // 2)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(points), 20_000):
                part = points[at : at + 20_000]
                owners, anchors = anchors_within(part, radius)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(part[owners].view(np.int64))], ["anchor", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links: list[tuple[int, int]] = []
            for members in batch.column(0):
                points = np.sort(np.array(members.as_py(), dtype=np.int64))
                near = np.bitwise_count((points[:, None] ^ points[None, :]).view(np.uint64)) <= max_bits
                roots = spanning_links(near)
                links += [(int(points[i]), int(points[r])) for i, r in enumerate(roots) if r != i]
            a, b = zip(*links, strict=True) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    at_anchors = distinct.select("fingerprint").mapInArrow(spread, "anchor long, fingerprint long")
    groups = at_anchors.groupBy("anchor").agg(F.collect_list("fingerprint").alias("members")).where("size(members) > 1")
    return groups.select("members").mapInArrow(compare, "a long, b long")


def simhash_components(documents: DataFrame, words: int = 3, max_bits: int = 2, keep: Sequence[str] = ()) -> DataFrame:
    """Groups of near-duplicates among ``documents`` (doc_id, text).

    Returns one row per input row: doc_id, fingerprint (long), component_id,
    the smallest doc_id that links of at most ``max_bits`` differing bits
    reach, ``component``, a number that all rows of a group and no others
    have, and the columns ``keep``.  NULL and empty texts have fingerprint 0 and link
    like any other; rows with a NULL doc_id belong to their group but never
    name it, unless it has no other; an empty table gives no rows; other
    columns are ignored.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "simhash")
    found = write_and_reload(fingerprints(documents, words, keep), f"{folder}/fingerprints")
    classes = write_and_reload(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), f"{folder}/classes")
    links = near_fingerprint_links(classes, max_bits)
    parts = connected_components(links).withColumnRenamed("node", "fingerprint")
    linked = classes.join(parts, "fingerprint")
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = write_and_reload(linked.join(least, "component").select("fingerprint", "component", "component_id"), f"{folder}/groups")
    named = classes.join(groups, "fingerprint", "left").select(
        "fingerprint",
        F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("component", "fingerprint").alias("component"),
    )
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "component", *keep)
