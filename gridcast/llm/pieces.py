"""SentencePiece BPE encoding and decoding by suffix-array matching.

Texts are cut between letters that no piece holds side by side.  The chunks that
were not met before are joined into one text and indexed by a suffix array.
Every piece of the vocabulary is found in it by binary search; its occurrences
are edges between two positions.  The edges are sorted by position, and the text
is relaxed along them: starting from single characters, the best edge over two
neighbouring tokens joins them, as byte-pair encoding asks, until none is left.
Positions that no edge crosses part the text into segments, which are relaxed
side by side.

Characters without a piece become byte pieces.  Decoding joins the pieces again.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import ship_package

SPACE = "▁"

#: Texts are encoded together up to this length, which bounds the memory for their chunks.
CHARACTERS_AT_ONCE = 16_000_000

#: Ids of new chunks are found together up to this length.
NEW_CHARACTERS_AT_ONCE = 200_000


def letter_ranks(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different codes in order, and the place of each code among them."""
    present = np.bincount(codes) > 0
    return np.flatnonzero(present), (np.cumsum(present) - 1)[codes]


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the texts that start there, compared up to at least ``depth`` characters."""
    letters, rank = letter_ranks(codes)
    bits = int(len(letters)).bit_length()
    span = min(62 // bits, depth)
    padded = np.r_[rank + 1, np.zeros(span, np.int64)]
    key = np.zeros(len(codes), np.int64)
    for ahead in range(span):
        key = key << bits | padded[ahead : ahead + len(codes)]
    while True:
        order = np.argsort(key)
        if span >= depth:
            return order
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(np.r_[1, np.diff(key[order]) != 0])
        after = np.r_[rank[span:], np.zeros(min(span, len(rank)), np.int64)]
        key = rank * (len(rank) + 1) + after
        span *= 2


class PieceCoder:
    """Encodes and decodes with a SentencePiece BPE model file whose text is used as it is.

    ``cache_chunks`` bounds the number of remembered chunks (about 40 bytes
    each): when there are more, only those of the last texts are kept.
    """

    def __init__(self, model_file: str, cache_chunks: int = 1_000_000):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        count = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(count)]
        spelled = [b"" if model.is_control(i) else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)]
        self.byte_ids = {}
        for i in filter(model.is_byte, range(count)):
            value = int(pieces[i][1:-1], 16)
            self.byte_ids[value], spelled[i] = i, bytes([value])
        self.bytes_of = pa.array(spelled, pa.large_binary())
        plain = [i for i in range(count) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = np.array(plain)
        self.lengths = np.array([len(pieces[i]) for i in plain])
        self.longest = int(self.lengths.max())
        self.letters = np.zeros((len(plain), self.longest), dtype=np.int64)
        for row, i in enumerate(plain):
            self.letters[row, : len(pieces[i])] = [ord(c) for c in pieces[i]]
        # Equal scores share a place, so that the leftmost pair goes first.
        self.places = np.unique([-model.get_score(i) for i in plain], return_inverse=True)[1]
        # Two bytes of UTF-8 that no piece holds side by side part a text, unless they are within a character.
        self.parted = np.ones((256, 256), dtype=bool)
        self.parted[:, 0x80:0xC0] = False
        for i in plain:
            letters = np.frombuffer(pieces[i].replace(SPACE, " ").encode(), np.uint8)
            self.parted[letters[:-1], letters[1:]] = False
        self.cache_chunks = cache_chunks
        self.known, self.known_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edges of all pieces in the text: start position and row of the piece."""
        order = suffix_array(codes, self.longest)
        padded = np.r_[codes, np.zeros(self.longest, dtype=codes.dtype)]
        alphabet, rank = letter_ranks(padded)
        # Only pieces whose letters are all in the text can occur.
        likely = np.flatnonzero(np.isin(self.letters[:, 0], alphabet))
        letters, columns = self.letters[likely], np.arange(self.longest)
        inside = columns < self.lengths[likely, None]
        ranks = np.minimum(np.searchsorted(alphabet, letters), len(alphabet) - 1)
        whole = ((alphabet[ranks] == letters) | ~inside).all(axis=1)
        likely, letters, inside, ranks = likely[whole], letters[whole], inside[whole], ranks[whole]

        # The first letters of suffixes and pieces fit into one number, which finds short pieces at once.
        bits = int(len(alphabet)).bit_length()
        span = min(62 // bits, self.longest)
        starts, low, high = (np.zeros(n, np.int64) for n in (len(order), len(likely), len(likely)))
        for ahead in range(span):
            starts = starts << bits | rank[order + ahead]
            low, high = (x << bits | np.where(inside[:, ahead], ranks[:, ahead], rest) for x, rest in ((low, 0), (high, (1 << bits) - 1)))
        first, last = np.searchsorted(starts, low), np.searchsorted(starts, high, "right")
        long = np.flatnonzero((self.lengths[likely] > span) & (first < last))
        letters, inside = letters[long], inside[long]

        def bound(after_equal: bool) -> np.ndarray:
            low, high = first[long], last[long]
            while (open_ := low < high).any():
                middle = np.minimum((low + high) // 2, len(order) - 1)
                differ = np.where(inside, padded[order[middle][:, None] + columns] - letters, 0)
                unequal = differ[np.arange(len(differ)), (differ != 0).argmax(axis=1)]
                right = (unequal <= 0 if after_equal else unequal < 0) & open_
                low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
            return low

        first[long], last[long] = bound(False), bound(True)
        counts = last - first
        rows = np.repeat(likely, counts)
        starts = order[np.repeat(first - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())]
        return starts, rows

    def _relax(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start of each token, and the row of its piece (-1: no piece)."""
        size = len(codes)
        starts, rows = self.occurrences(codes)
        lengths = self.lengths[rows]
        # A bucket sort: all edges of a position, by their length.
        edge = np.full((size, self.longest + 1), -1, dtype=np.int32)
        edge[starts, lengths] = rows
        crossed = np.bincount(starts + 1, minlength=size + 2) - np.bincount(starts + lengths, minlength=size + 2)
        heads = np.flatnonzero(np.cumsum(crossed)[:size] == 0)
        # Each token's end and the start of the one before it, by its own start; nothing joins the end of the text.
        end, before = np.arange(1, size + 2), np.arange(-1, size)
        end[size] += self.longest
        whole = np.ones(size, dtype=bool)
        none = np.iinfo(np.int64).max

        def keys(begin: np.ndarray) -> np.ndarray:
            """Place and start of the edge over each token and the next one."""
            span = end[end[begin]] - begin
            row = edge[begin, np.where(span <= self.longest, span, 0)]
            return np.where(row >= 0, self.places[row] * (size + 1) + begin, none)

        key, firsts = keys(np.arange(size)), heads
        while len(key):
            best = np.minimum.reduceat(key, firsts)
            open_ = best < none
            if 2 * np.count_nonzero(open_) <= len(open_):  # go on without the segments that are done
                counts = np.diff(np.r_[firsts, len(key)])
                key, heads, best = key[np.repeat(open_, counts)], heads[open_], best[open_]
                firsts, open_ = np.cumsum(counts[open_]) - counts[open_], open_[open_]
            head, left = heads[open_], best[open_] % (size + 1)
            shift = firsts[open_] - head
            right = end[left]
            end[left] = end[right]
            before[end[left]] = left
            whole[right], key[right + shift] = False, none
            key[left + shift] = keys(left)
            inner = before[left] >= head
            previous = before[left[inner]]
            key[previous + shift[inner]] = keys(previous)
        tokens = np.flatnonzero(whole)
        return tokens, edge[tokens, end[tokens] - tokens]

    def _find(self, chunks: list[str]) -> pa.LargeBinaryArray:
        """Ids of each chunk."""
        codes = np.frombuffer("\0".join([*chunks, ""]).encode("utf-32-le"), dtype="<u4").astype(np.int64)
        codes[codes == ord(" ")] = ord(SPACE)
        starts, rows = self._relax(codes)
        ids = np.where(rows >= 0, self.ids[rows], -1)
        # Characters without a piece become one id for each of their bytes.
        values = codes[starts]
        spelled = {v: [self.byte_ids[b] for b in chr(v).encode()] for v in np.unique(values[ids < 0]).tolist()}
        widths = np.ones(len(ids), dtype=np.int64)
        ends = np.searchsorted(starts, np.cumsum([len(c) + 1 for c in chunks]) - 1)
        ids[ends], widths[ends] = 0, 0  # the marks between chunks have no ids
        missing = np.flatnonzero(ids < 0)
        widths[missing] = [len(spelled[v]) for v in values[missing].tolist()]
        out = np.repeat(ids, widths)
        if len(missing):
            out[out < 0] = np.concatenate([spelled[v] for v in values[missing].tolist()])
        borders = 4 * np.r_[0, np.cumsum(widths)[ends]]
        return pa.Array.from_buffers(pa.large_binary(), len(chunks), [None, pa.py_buffer(borders), pa.py_buffer(out.astype("<u4"))])

    def _chunks(self, texts: list[str | None]) -> tuple[pa.LargeStringArray, np.ndarray]:
        """The chunks of all texts in order, and the number of each text's first chunk, with their count at the end."""
        whole = pa.array([" " + text.replace(SPACE, " ") if text else "" for text in texts], pa.large_string())
        _, starts, data = whole.buffers()
        starts = np.frombuffer(starts, np.int64, len(texts) + 1)
        letters = np.frombuffer(data or b"", np.uint8, starts[-1])
        cut = np.ones(len(letters), dtype=bool)
        for at in range(1, len(letters), 1 << 18):  # small parts, since NumPy widens the bytes to use them as an index
            after = letters[at : at + (1 << 18)]
            cut[at : at + len(after)] = self.parted[letters[at - 1 : at - 1 + len(after)], after]
        cut[starts[:-1][starts[:-1] < starts[1:]]] = True
        borders = np.flatnonzero(cut)
        ends = pa.py_buffer(np.append(borders, len(letters)))
        return pa.LargeStringArray.from_buffers(len(borders), ends, data), np.searchsorted(borders, starts)

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a chunk that these texts repeat is looked up once."""
        chunks, first = self._chunks(texts)
        numbered = chunks.dictionary_encode()
        distinct = numbered.dictionary
        places = pc.index_in(distinct, self.known)
        new = distinct.filter(places.is_null())
        if len(new):
            part = np.cumsum(pc.utf8_length(new).to_numpy()) // NEW_CHARACTERS_AT_ONCE
            borders = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(new)]
            self.known = pa.concat_arrays([self.known, new])
            self.known_ids = pa.concat_arrays([self.known_ids, *(self._find(new[a:b].to_numpy(zero_copy_only=False).tolist()) for a, b in zip(borders, borders[1:]))])
            places = pc.index_in(distinct, self.known)
        ids = self.known_ids.take(places)
        if len(self.known) > self.cache_chunks:
            self.known, self.known_ids = distinct, ids
        _, ends, data = ids.take(numbered.indices).buffers()
        at = np.frombuffer(ends, np.int64)[first].tolist() if len(chunks) else [0] * len(first)
        data = memoryview(data or b"")
        return [bytes(data[start:end]) for start, end in zip(at, at[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for NULL and empty texts."""
        found, begun, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text or "")
            if size >= CHARACTERS_AT_ONCE or end == len(texts):
                found += self._encode(texts[begun:end])
                begun, size = end, 0
        return found

    def decode(self, ids: bytes | None) -> str:
        """The text of such ids; bytes that are no UTF-8 become U+FFFD."""
        spelled = self.bytes_of.take(pa.array(np.frombuffer(ids or b"", "<u4")))
        text = bytes(spelled.buffers()[2] or b"")
        return text.removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=2)
def coder(model_file: str) -> PieceCoder:
    """This worker's coder for the file, loaded once."""
    return PieceCoder(model_file)


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """``documents`` with piece_ids: the ids of ``text`` as little-endian unsigned 32-bit integers.

    NULL and empty texts have no ids.  All rows and other columns stay; a
    column piece_ids is replaced.
    """
    ship_package(documents.sparkSession)

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series(coder(model_file).encode(texts.tolist()), dtype=object)

    return documents.withColumn("piece_ids", encoded("text"))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with decoded: the text of ``piece_ids`` (empty for NULL)."""
    ship_package(encoded.sparkSession)

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        return ids.map(coder(model_file).decode)

    return encoded.withColumn("decoded", decoded("piece_ids"))
