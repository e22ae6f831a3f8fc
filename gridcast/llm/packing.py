"""Packing of documents into sequences of a fixed window with next to no padding.

Each task packs the documents it reads, a block at a time, so nothing is
shuffled and memory is bounded by the block.  Within a block:

1. Documents longer than the window give whole windows and a remainder.
2. All combinations of two or three remainder lengths that exactly fill the
   window are enumerated; non-negative least squares finds how often to use
   each so that the histogram of lengths is used up.
3. The counts are rounded and dealt out while pieces of those lengths last.
4. The residual pieces are packed greedily, largest fitting piece first; a
   piece is cut only when none fits the space that is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.tokenization import encoder
from gridcast.session import ship_package

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
TEXTS_AT_ONCE = 512

Piece = tuple[int, int, int]  # document's number in the block, start, length


@lru_cache(maxsize=4)
def filling_combinations(window: int) -> np.ndarray:
    """Rows of up to three ascending lengths that add up to ``window``; 0 stands for no third length."""
    pairs = [(0, a, window - a) for a in range(1, window // 2 + 1)]
    a, b = np.meshgrid(np.arange(1, window // 3 + 1), np.arange(1, window // 2 + 1), indexing="ij")
    c = window - a - b
    triples = np.stack([a, b, c], axis=-1)[(a <= b) & (b <= c)]
    return np.concatenate([np.array(pairs).reshape(-1, 3), triples])


def repeat_counts(histogram: np.ndarray, combinations: np.ndarray, rounds: int = 40) -> np.ndarray:
    """Non-negative least squares: how often to use each combination to use up ``histogram``.

    Multiplicative updates keep the counts non-negative and lower the squared
    error in every round.  ``histogram[0]`` must be 0 and is ignored.
    """
    gathered = lambda v: v[combinations].sum(axis=1)
    flat, size = combinations.T.ravel(), len(histogram)
    target = gathered(histogram)
    counts = np.where((histogram[combinations] > 0).sum(axis=1) == (combinations > 0).sum(axis=1), 1.0, 0.0)
    counts *= histogram.sum() / max(1.0, 3 * counts.sum())
    for _ in range(rounds):
        used = np.bincount(flat, np.tile(counts, 3), minlength=size)
        used[0] = 0
        counts *= target / np.maximum(gathered(used), 1e-12)
    return counts


def pack_lengths(lengths: list[int], window: int) -> list[list[Piece]]:
    """Pieces of each sequence, for documents of the given lengths (0 gives no piece)."""
    sequences: list[list[Piece]] = []
    waiting: list[list[Piece]] = [[] for _ in range(window)]
    for document, length in enumerate(lengths):
        whole = length // window * window
        sequences += [[(document, start, window)] for start in range(0, whole, window)]
        if length > whole:
            waiting[length - whole].append((document, whole, length - whole))
    histogram = np.array([len(x) for x in waiting], dtype=float)
    if np.count_nonzero(histogram) > 1:
        combinations = filling_combinations(window)
        combinations = combinations[((histogram[combinations] > 0) | (combinations == 0)).all(axis=1)]
        if len(combinations):
            # Rounding the running total keeps the number of sequences while most counts are fractions.
            total = np.floor(np.cumsum(repeat_counts(histogram, combinations)) + 0.5).astype(int)
            for row in np.repeat(combinations, np.diff(total, prepend=0), axis=0).tolist():
                row = [x for x in row if x]
                if all(len(waiting[x]) >= row.count(x) for x in row):
                    sequences.append([waiting[x].pop() for x in row])
    return sequences + _pack_greedily(waiting, window)


def _pack_greedily(waiting: list[list[Piece]], window: int) -> list[list[Piece]]:
    left = np.array([len(x) for x in waiting])
    sequences: list[list[Piece]] = []

    def take(length: int) -> Piece:
        left[length] -= 1
        return waiting[length].pop()

    while left.any():
        sequence, space = [], window
        while space and left.any():
            fitting = np.flatnonzero(left[: space + 1])
            if len(fitting):
                piece = take(int(fitting[-1]))
            else:
                document, start, length = take(int(np.flatnonzero(left)[0]))
                piece, rest = (document, start, space), (document, start + space, length - space)
                waiting[rest[2]].append(rest)
                left[rest[2]] += 1
            sequence.append(piece)
            space -= piece[2]
        sequences.append(sequence)
    return sequences


def _packed(doc_ids: list[int | None], ids: list[bytes], window: int, first: int) -> tuple[pa.RecordBatch, int]:
    sequences = pack_lengths([len(x) // 4 for x in ids], window)
    rows = []
    for number, sequence in enumerate(sequences, first):
        offset = 0
        for document, start, length in sequence:
            tokens = ids[document][4 * start : 4 * (start + length)]
            rows.append((doc_ids[document], start, length, len(ids[document]) // 4, number, offset, tokens))
            offset += length
    kinds = [pa.int64()] * 6 + [pa.binary()]
    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names), first + len(sequences)


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, window: int = 1024, block_tokens: int = 2_000_000, cache_chunks: int = 1_500_000) -> DataFrame:
    """Encode ``documents`` (doc_id, text) and pack their ids; one row per piece.

    ``end_id`` closes each document; NULL and empty texts are documents of that
    one id.  ``tokens`` holds a piece's ids as little-endian unsigned 32-bit
    integers, ``start`` its place in the document, ``offset`` its place in the
    sequence.  Sequences are full but for the last of each block of about
    ``block_tokens`` ids.  Rows with equal or NULL ``doc_id`` stay separate
    documents; an empty table gives no rows; other columns are ignored.
    ``cache_chunks`` bounds the encoder's memory in each worker.
    """
    ship_package(documents.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file, cache_chunks), np.array([end_id], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 33
        doc_ids, ids, size = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                found = [x + end for x in encode.encode(part.column(1).to_pylist())]
                doc_ids += part.column(0).to_pylist()
                ids += found
                size += sum(map(len, found)) // 4
                if size >= block_tokens:
                    packed, number = _packed(doc_ids, ids, window, number)
                    yield packed
                    doc_ids, ids, size = [], [], 0
        if ids:
            yield _packed(doc_ids, ids, window, number)[0]

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECE_SCHEMA)
