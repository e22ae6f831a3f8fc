"""Token ids in Arrow files of equal-length sequences, for memory-mapped random access.

Documents are written in ascending ``doc_id`` order as one stream of ids.
Each file holds a run of that order, cut into rows of ``sequence_length`` ids:

``tokens``   fixed-size list of unsigned ids (16 bits when the vocabulary fits, else 32)
``valid``    fixed-size list of booleans, false only for the padding of a file's last row
``ends``     fixed-size list of booleans, true at each document's last id
``doc_ids``  the documents that end in the row

All batches but a file's last have ``rows_per_batch`` rows, so sequence ``k``
is row ``k % rows_per_batch`` of batch ``k // rows_per_batch``.

A task that is run again writes another file; only files named in the index
belong to the result, so lost executors and speculative copies do no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridcast.llm.tokenization import encoder
from gridcast.session import ship_package, write_and_reload

INDEX_SCHEMA = "shard int, file string, rows_per_batch int, documents long, tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, tokens binary"
TEXTS_AT_ONCE = 4096


def _open(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


class _SequenceWriter:
    """Cuts appended documents into rows and writes them batch by batch."""

    def __init__(self, sink, width: int, length: int, rows: int):
        kind = pa.uint16() if width == 2 else pa.uint32()
        self.dtype, self.length, self.rows = np.dtype(f"<u{width}"), length, rows
        self.schema = pa.schema(
            [("tokens", pa.list_(kind, length)), ("valid", pa.list_(pa.bool_(), length)), ("ends", pa.list_(pa.bool_(), length)), ("doc_ids", pa.list_(pa.int64()))]
        )
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.parts: list[np.ndarray] = []
        self.held = self.tokens = self.documents = 0
        self.ends: list[int] = []
        self.doc_ids: list[int | None] = []

    def append(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.parts.append(ids.astype(self.dtype))
        self.held += len(ids)
        self.tokens += len(ids)
        self.documents += 1
        self.ends.append(self.held - 1)
        self.doc_ids.append(doc_id)
        if self.held >= self.rows * self.length:
            self._flush(self.held // (self.rows * self.length) * self.rows)

    def _flush(self, rows: int) -> None:
        """Write the first ``rows`` rows of what is held, padding if it is shorter."""
        size = rows * self.length
        held = np.concatenate(self.parts) if self.parts else np.empty(0, self.dtype)
        now, rest = held[:size], held[size:]
        valid = np.arange(size) < len(now)
        now = np.concatenate([now, np.zeros(size - len(now), self.dtype)])
        done = int(np.searchsorted(self.ends, size))
        ends = np.zeros(size, bool)
        ends[self.ends[:done]] = True
        borders = np.searchsorted(self.ends[:done], np.arange(rows + 1) * self.length).astype(np.int32)
        lists = lambda values: pa.FixedSizeListArray.from_arrays(pa.array(values), self.length)
        docs = pa.ListArray.from_arrays(pa.array(borders), pa.array(self.doc_ids[:done], pa.int64()))
        table = pa.Table.from_arrays([lists(now), lists(valid), lists(ends), docs], schema=self.schema)
        self.writer.write_table(table, max_chunksize=self.rows)
        self.parts, self.held = [rest.copy()], len(rest)
        self.ends = [e - size for e in self.ends[done:]]
        self.doc_ids = self.doc_ids[done:]

    def close(self) -> None:
        if self.held:
            self._flush(-(-self.held // self.length))
        self.writer.close()


def write_token_files(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int, sequence_length: int = 2048, rows_per_batch: int = 256
) -> DataFrame:
    """Encode ``documents`` (doc_id, text) below ``path``; return the index, one row per file.

    ``end_id`` closes each document.  NULL and empty texts are documents of
    that one id; rows with equal ``doc_id`` stay separate documents; NULL
    ids come first.  An empty table gives an empty index.  Other columns
    are ignored.
    """
    ship_package(documents.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        width = 2 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], "<u4").tobytes()
        file = out = None
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                if out is None:
                    file = f"{path}/tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.arrow"
                    system, name = _open(file)
                    system.create_dir(name.rpartition("/")[0], recursive=True)
                    sink = system.open_output_stream(name)
                    out = _SequenceWriter(sink, width, sequence_length, rows_per_batch)
                for doc_id, ids in zip(part.column(0).to_pylist(), encode.encode(part.column(1).to_pylist()), strict=True):
                    out.append(doc_id, np.frombuffer(ids + end, "<u4"))
        if out is not None:
            out.close()
            sink.close()
            row = [[TaskContext.get().partitionId()], [file], [rows_per_batch], [out.documents], [out.tokens]]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, (pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True)], ["shard", "file", "rows_per_batch", "documents", "tokens"])

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return write_and_reload(ordered.mapInArrow(write, INDEX_SCHEMA), f"{path}/index")


def read_sequence(file: str, number: int, rows_per_batch: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and validity mask of one sequence of a file; a local file is mapped, not read."""
    system, name = _open(file)
    source = pa.memory_map(name) if system.type_name == "local" else system.open_input_file(name)
    batch = pa.ipc.open_file(source).get_batch(number // rows_per_batch)
    row = number % rows_per_batch
    return batch.column(0)[row].values.to_numpy(), batch.column(1)[row].values.to_numpy(zero_copy_only=False)


def _documents_of(file: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document of a file with its ids, in the file's order."""
    system, name = _open(file)
    source = pa.memory_map(name) if system.type_name == "local" else system.open_input_file(name)
    reader = pa.ipc.open_file(source)
    begun: list[np.ndarray] = []
    for number in range(reader.num_record_batches):
        batch = reader.get_batch(number)
        tokens, ends = batch.column(0).flatten().to_numpy(), np.flatnonzero(batch.column(2).flatten().to_numpy(zero_copy_only=False))
        at = 0
        for doc_id, end in zip(batch.column(3).flatten().to_pylist(), ends, strict=True):
            ids = tokens[at : end + 1]
            yield doc_id, np.concatenate([*begun, ids]) if begun else ids
            begun, at = [], end + 1
        if at < len(tokens):
            begun.append(tokens[at:])


def read_token_files(spark: SparkSession, index: DataFrame) -> DataFrame:
    """Documents of the indexed files: doc_id, start, n_tokens, tokens.

    ``start`` counts the ids of all documents before it; ``tokens`` holds the
    ids as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = index.select("file", "shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                rows, size = [], 0
                for doc_id, ids in _documents_of(file):
                    rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                    start, size = start + len(ids), size + len(ids)
                    if size > 4_000_000:
                        yield _document_batch(rows)
                        rows, size = [], 0
                yield _document_batch(rows)

    count = max(1, index.count())
    return files.repartitionByRange(count, "shard").mapInArrow(read, DOCUMENT_SCHEMA)


def _document_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[], [], [], []]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["doc_id", "start", "n_tokens", "tokens"])
