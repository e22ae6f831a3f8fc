"""Ranked lexical search over block-compressed posting lists, by Block-Max MaxScore.

``build_index`` cuts the documents into segments of bounded size and writes a
posting list for each term of a segment, in blocks with the highest count and
the shortest document of each.  ``search`` takes the segments in turn and
keeps the best documents of each query so far:

1. The highest possible score of each list splits a query's lists.  Documents
   found only in the weakest lists, which together stay below the worst of the
   best, can't enter, so only the other, essential, lists are read whole.
2. For the candidates from these, the block maxima of the remaining lists
   bound what those could add; blocks that can't lift one are never decoded.
3. The best documents of all tasks are merged per query.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import ship_package, write_and_reload

#: Terms are runs of ASCII letters and digits and of all other non-ASCII characters; A-Z count as a-z.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
BLOCK = 128
SEGMENT_TERMS = 2_000_000
PART_BYTES = 4_000_000
#: The row of each segment that holds its documents has the empty term, which no text has.
DOCUMENTS = ""
INDEX_SCHEMA = (
    "segment long, term string, documents long, occurrences long, doc_ids array<long>, postings binary, "
    "block_bytes array<int>, block_last array<int>, block_count array<long>, block_length array<long>"
)
NO_ID = np.iinfo(np.int64).min


def words_of(text: bytes | None) -> Iterator[list[bytes]]:
    """Terms of a UTF-8 text in order, a part of the text at a time."""
    clean = (text or b"").translate(LETTERS)
    at = 0
    while at < len(clean):
        end = clean.find(b" ", at + PART_BYTES)
        end = len(clean) if end < 0 else end
        yield clean[at:end].split()
        at = end


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers below 2^63 as bytes of seven bits each, the last one below 128, and the size of each number."""
    sizes = np.ones(len(values), np.int64)
    for bits in range(7, 63, 7):
        larger = values >= 1 << bits
        if not larger.any():
            break
        sizes += larger
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
    data = (np.repeat(values, sizes) >> 7 * place & 127) | 128
    data[ends - 1] &= 127
    return data.astype(np.uint8), sizes


def unpack_numbers(data: np.ndarray) -> np.ndarray:
    """The numbers that ``pack_numbers`` turned into ``data``."""
    ends = np.flatnonzero(data < 128) + 1
    starts = np.append(0, ends[:-1])
    place = np.arange(len(data)) - np.repeat(starts, ends - starts)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts)


@dataclass
class SegmentBuilder:
    """Counts the terms of documents, then gives their posting lists as index rows."""

    number: int
    doc_ids: list[int | None] = field(default_factory=list)
    lengths: list[int] = field(default_factory=list)
    terms: defaultdict = field(default_factory=defaultdict)
    waiting: list[np.ndarray] = field(default_factory=list)
    counted: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    size: int = 0

    def __post_init__(self):
        self.terms.default_factory = self.terms.__len__

    def add(self, doc_id: int | None, text: bytes | None) -> None:
        document, length = len(self.lengths), 0
        for words in words_of(text):
            found = np.fromiter(map(self.terms.__getitem__, words), np.int64, len(words))
            self.waiting.append(found << 32 | document)
            length += len(words)
            self.size += len(words)
            if self.size >= SEGMENT_TERMS:
                self._count()
        if length:
            self.doc_ids.append(doc_id)
            self.lengths.append(length)

    def full(self) -> bool:
        return self.size + sum(len(keys) for keys, _ in self.counted) >= SEGMENT_TERMS

    def _count(self) -> None:
        if self.waiting:
            self.counted.append(np.unique(np.concatenate(self.waiting), return_counts=True))
        self.waiting, self.size = [], 0

    def rows(self) -> pa.RecordBatch:
        self._count()
        keys, counts = (np.concatenate(x) for x in zip(*self.counted, strict=True))
        if len(self.counted) > 1:
            keys, place = np.unique(keys, return_inverse=True)
            counts = np.bincount(place, counts).astype(np.int64)
        lengths = np.array(self.lengths, np.int64)
        term, document = keys >> 32, keys & 0xFFFFFFFF
        first = np.flatnonzero(np.diff(term, prepend=-1))
        listed = np.diff(np.append(first, len(term)))
        in_list = np.arange(len(term)) - np.repeat(first, listed)
        starts = np.flatnonzero(in_list % BLOCK == 0)
        steps = np.diff(document, prepend=0)
        steps[starts] = document[starts]
        data, sizes = pack_numbers(np.stack([steps, counts], axis=1).ravel())
        sizes = sizes.reshape(-1, 2).sum(axis=1)
        list_at = np.append(0, np.cumsum(np.add.reduceat(sizes, first))).astype(np.int32)
        block_at = pa.array(np.append(0, np.cumsum(-(-listed // BLOCK))).astype(np.int32))
        per_block = lambda values, kind: pa.ListArray.from_arrays(block_at, pa.array(values, kind))
        names = pa.array(list(self.terms), pa.binary()).cast(pa.string())
        lists = [
            pa.array(np.full(len(first), self.number)),
            names.take(pa.array(term[first])),
            pa.array(listed),
            pa.array(np.add.reduceat(counts, first)),
            pa.nulls(len(first), pa.list_(pa.int64())),
            pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(list_at), pa.py_buffer(data)]),
            per_block(np.add.reduceat(sizes, starts), pa.int32()),
            per_block(document[np.append(starts[1:], len(document)) - 1], pa.int32()),
            per_block(np.maximum.reduceat(counts, starts), pa.int64()),
            per_block(np.minimum.reduceat(lengths[document], starts), pa.int64()),
        ]
        packed = pack_numbers(lengths)[0].tobytes()
        own = [[self.number], [DOCUMENTS], [len(lengths)], [int(lengths.sum())], [self.doc_ids], [packed], [None], [None], [None], [None]]
        both = [pa.concat_arrays([pa.array(a, b.type), b]) for a, b in zip(own, lists, strict=True)]
        return pa.record_batch(both, [c.split()[0] for c in INDEX_SCHEMA.split(", ")])


def build_index(documents: DataFrame, path: str) -> DataFrame:
    """Write the index of ``documents`` (doc_id, text) to the new folder ``path`` and read it back.

    There is one row for each term of a segment and one, with the empty term,
    for its documents.  Documents without terms aren't listed.
    """
    ship_package(documents.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        segment = SegmentBuilder(number)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                segment.add(doc_id, text.as_py())
                if segment.full():
                    yield segment.rows()
                    number += 1
                    segment = SegmentBuilder(number)
        if segment.lengths:
            yield segment.rows()

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return write_and_reload(texts.mapInArrow(index, INDEX_SCHEMA), path)


@dataclass
class Statistics:
    """Counts of the whole index that scores need."""

    documents: int
    occurrences: int
    holding: dict[str, int]  # documents that hold each term

    def weight(self, term: str) -> int:
        held = self.holding.get(term, 0)
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * held + 1))) if held else 0

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """What a document's length takes from the worth of its terms."""
        return 12 * (75 + 25 * lengths * self.documents // self.occurrences)


def worth(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Score of a term of weight 1 by its count in documents; grows with the count and falls with the norm."""
    return 1_000_000_000 * counts // (1000 * counts + norms)


class PostingList:
    """One term's documents in a segment, decoded block by block when first needed."""

    def __init__(self, row: dict, statistics: Statistics, norms: np.ndarray):
        self.data = np.frombuffer(row["postings"], np.uint8)
        self.ends = np.cumsum(row["block_bytes"])
        self.last = np.array(row["block_last"])
        self.most = worth(np.array(row["block_count"]), statistics.norms(np.array(row["block_length"])))
        self.highest = int(self.most.max())
        self.norms = norms
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.whole: tuple[np.ndarray, np.ndarray] | None = None

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of block ``i`` and the term's worth in them."""
        if i not in self.blocks:
            steps, counts = unpack_numbers(self.data[self.ends[i - 1] if i else 0 : self.ends[i]]).reshape(-1, 2).T
            documents = np.cumsum(steps)
            self.blocks[i] = documents, worth(counts, self.norms[documents])
        return self.blocks[i]

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        if self.whole is None:
            parts = [self.block(i) for i in range(len(self.ends))]
            self.whole = parts[0] if len(parts) == 1 else tuple(np.concatenate(x) for x in zip(*parts, strict=True))
        return self.whole


@dataclass
class Best:
    """The best documents of one query so far, best first."""

    limit: int
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    doc_ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def needed(self) -> int:
        """The lowest score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.limit else 1

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        scores, doc_ids = np.append(self.scores, scores), np.append(self.doc_ids, doc_ids)
        order = np.lexsort((doc_ids, -scores))[: self.limit]
        self.scores, self.doc_ids = scores[order], doc_ids[order]


def search_segment(lists: list[tuple[int, PostingList]], doc_ids: np.ndarray, best: Best) -> None:
    """Add a segment's best documents for one query, given its lists with their weights."""
    lists = sorted(lists, key=lambda x: x[0] * x[1].highest)
    reach = np.cumsum([weight * found.highest for weight, found in lists])
    needed = best.needed()
    essential = int(np.searchsorted(reach, needed))
    if essential == len(lists):
        return
    scores = np.zeros(len(doc_ids), np.int64)
    for weight, found in lists[essential:]:
        documents, worths = found.all()
        scores[documents] += weight * worths
    candidates = np.flatnonzero(scores)
    for i in range(essential - 1, -1, -1):
        weight, found = lists[i]
        candidates = candidates[scores[candidates] + reach[i] >= needed]
        blocks = np.searchsorted(found.last, candidates)
        most = np.append(found.most, 0)[blocks] * weight
        hopeful = scores[candidates] + most + (reach[i - 1] if i else 0) >= needed
        candidates, blocks = candidates[hopeful], blocks[hopeful]
        for block in np.unique(blocks[blocks < len(found.last)]).tolist():
            documents, worths = found.block(block)
            scores[documents] += weight * worths
    candidates = candidates[scores[candidates] >= needed]
    best.add(scores[candidates], doc_ids[candidates])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, dict]]:
    """Index rows by term, one segment at a time; rows must come in the order of segments."""
    current, rows = None, {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["segment"] != current and rows:
                yield rows
                rows = {}
            current = row["segment"]
            rows[row["term"]] = row
    if rows:
        yield rows


def _search_block(index: DataFrame, queries: list[tuple[int, int | None, dict[str, int]]], limit: int) -> DataFrame:
    spark = index.sparkSession
    asked = spark.createDataFrame([(t,) for t in {DOCUMENTS}.union(*(terms for _, _, terms in queries))], "term string")
    # The terms of one block have a bounded size, so the index needn't be shuffled to find them.
    found = index.join(F.broadcast(asked), "term", "left_semi")
    totals = {r.term: r for r in found.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences")).collect()}
    whole = totals.pop(DOCUMENTS, None)
    statistics = Statistics(whole.documents, whole.occurrences, {t: r.documents for t, r in totals.items()}) if whole else Statistics(0, 0, {})
    weighted = [(number, item, {t: n * w for t, n in terms.items() if (w := statistics.weight(t))}) for number, item, terms in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(limit) for _ in weighted]
        for rows in _segments(batches):
            own = rows.pop(DOCUMENTS)
            doc_ids = np.array([NO_ID if i is None else i for i in own["doc_ids"]], np.int64)
            norms = statistics.norms(unpack_numbers(np.frombuffer(own["postings"], np.uint8)))
            lists = {term: PostingList(row, statistics, norms) for term, row in rows.items()}
            for heap, (_, _, terms) in zip(best, weighted, strict=True):
                if held := [(weight, lists[term]) for term, weight in terms.items() if term in lists]:
                    search_segment(held, doc_ids, heap)
        for heap, (number, item, _) in zip(best, weighted, strict=True):
            size = len(heap.scores)
            doc_ids = pa.array(heap.doc_ids, mask=heap.doc_ids == NO_ID)
            yield pa.record_batch([pa.array([number] * size, pa.int64()), pa.array([item] * size, pa.int64()), doc_ids, pa.array(heap.scores)], ["number", "item_id", "doc_id", "score"])

    return found.repartition("segment").sortWithinPartitions("segment").mapInArrow(search, "number long, item_id long, doc_id long, score long")


def _blocks(queries: DataFrame, bytes_at_once: int) -> Iterator[list[tuple[int, int | None, dict[str, int]]]]:
    """Queries with their number and counted terms, in blocks with a bounded size of terms."""
    block, size = [], 0
    for number, row in enumerate(queries.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).toLocalIterator()):
        terms: dict[str, int] = defaultdict(int)
        for words in words_of(bytes(row.text) if row.text is not None else None):
            for word in words:
                terms[word.decode()] += 1
        if terms:
            block.append((number, row.item_id, dict(terms)))
            size += sum(map(len, terms))
        if size >= bytes_at_once:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(index: DataFrame, queries: DataFrame, limit: int = 20, bytes_at_once: int = 4_000_000) -> DataFrame:
    """The ``limit`` best documents of ``index`` for each row of ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, which is above 0; equal
    scores rank by ascending doc_id, NULL first.  A document's score adds up,
    over the query's terms with their repeats, the term's rarity times its
    saturated count, lowered for long documents, in whole numbers.

    NULL, empty and unknown texts find nothing.  Rows that repeat an ``item_id``
    each get their own results, and so do repeated documents.  Queries reach
    the tasks in blocks with about ``bytes_at_once`` bytes of terms, which bounds memory.
    """
    ship_package(index.sparkSession)
    found = index.sparkSession.createDataFrame([], "number long, item_id long, doc_id long, score long")
    for block in _blocks(queries, bytes_at_once):
        found = found.unionByName(_search_block(index, block, limit))
    best = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit).select("item_id", "rank", "doc_id", "score")
