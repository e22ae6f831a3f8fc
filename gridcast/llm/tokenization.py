"""Encoding of whole texts with a ``tokenizers`` file, one tokenizer call per distinct chunk.

Byte-level BPE never merges across the border before a space that stands next
to a visible character, so a text can be cut there without changing its ids.
The chunks of natural text repeat a lot; each distinct one is encoded once
and kept in a bounded cache that lives as long as the Python worker.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import regex

#: How byte-level BPE splits a text before merging.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Texts are encoded together up to this length, which bounds the memory for their chunks.
CHARACTERS_AT_ONCE = 16_000_000

_ENCODERS: dict[str, TextEncoder] = {}


def default_tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """``name`` in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def chunk_texts(texts: list[str | None]) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The chunks of all texts in order, and the number of each text's first chunk, with their count at the end.

    Texts are cut before a space that follows or precedes a visible ASCII character.
    """
    whole = pa.array([text or "" for text in texts], pa.large_string())
    _, starts, data = whole.buffers()
    starts = np.frombuffer(starts, np.int64, len(texts) + 1) if texts else np.zeros(1, np.int64)
    letters = np.frombuffer(data or b"", np.uint8, starts[-1])
    visible = (letters > 32) & (letters < 127)
    beside = np.zeros(len(letters) + 1, bool)
    beside[: len(visible)][:-1] = visible[1:]
    beside[starts[1:] - 1] = False  # the next text's first character doesn't count
    beside[1:] |= visible
    cut = (letters == 32) & beside[:-1]
    cut[starts[:-1][starts[:-1] < starts[1:]]] = True
    borders = np.flatnonzero(cut)
    ends = pa.py_buffer(np.append(borders, len(letters)).astype(np.int64))
    return pa.LargeStringArray.from_buffers(len(borders), ends, data), np.searchsorted(borders, starts)


def cut_chunks(text: str) -> list[str]:
    """The chunks of one text; joined, they are the text."""
    return chunk_texts([text])[0].to_pylist()


def _byte_letters() -> dict[int, str]:
    """The visible character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + hidden.index(b)) for b in hidden}


class _ChunkIds(dict):
    """Ids of chunks, found when first asked for; ``older`` holds those that may soon be forgotten."""

    def __init__(self, find, older: dict[str, bytes]):
        super().__init__()
        self.find, self.older = find, older

    def __missing__(self, chunk: str) -> bytes:
        ids = self[chunk] = self.older.get(chunk) or self.find(chunk)
        return ids


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids without adding special tokens.

    New chunks are split into words by the pattern of byte-level BPE, and each
    word goes straight to the tokenizer's model.
    ``cache_chunks`` bounds the number of remembered chunks (about 200 bytes
    each): when half as many are new, those not used since are forgotten.
    """

    def __init__(self, tokenizer_file: str, cache_chunks: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.generation = cache_chunks // 2
        self.cache = _ChunkIds(self._find, {})
        spec = json.loads(self.tokenizer.to_str())
        self.added = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"])) if spec["added_tokens"] else None
        before = spec.get("pre_tokenizer") or {}
        self.cuttable = (
            spec.get("normalizer") is None
            and before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not any(" " in t["content"] or t["content"].isalpha() or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"])
        )

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _find(self, chunk: str) -> bytes:
        """Ids of a chunk that the cache lacks."""
        if not (chunk[1:].isalpha() and (chunk[0] == " " or chunk[0].isalpha())):
            if self.added and self.added.search(chunk):
                return self._encode([chunk])[0]
            words = _WORDS.findall(chunk)
            if len(words) != 1:
                return b"".join([self.cache[word] for word in words])
        if chunk.isascii() and chunk.isprintable():
            letters = chunk.replace(" ", self.letters[32])
        else:
            letters = chunk.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; NULL counts as empty."""
        if not self.cuttable:
            return self._encode([text or "" for text in texts])
        found, begun, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text or "")
            if size >= CHARACTERS_AT_ONCE or end == len(texts):
                found += self._encode_chunks(texts[begun:end])
                begun, size = end, 0
        return found

    def _encode_chunks(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a chunk that these texts repeat is looked up once."""
        if len(self.cache) > self.generation:
            self.cache.older = {}
            self.cache = _ChunkIds(self._find, self.cache)
        chunks, first = chunk_texts(texts)
        numbered = chunks.dictionary_encode()
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False)
        found = pa.array(list(map(self.cache.__getitem__, distinct)), pa.large_binary()).take(numbered.indices)
        _, ends, ids = found.buffers()
        at = np.frombuffer(ends, np.int64)[first].tolist() if len(found) else [0] * len(first)
        ids = memoryview(ids or b"")
        return [bytes(ids[start:end]) for start, end in zip(at, at[1:])]


def encoder(tokenizer_file: str, cache_chunks: int = 1_500_000) -> TextEncoder:
    """This worker's encoder for the file, loaded once; the first call sets its cache."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = TextEncoder(tokenizer_file, cache_chunks)
    return _ENCODERS[tokenizer_file]
