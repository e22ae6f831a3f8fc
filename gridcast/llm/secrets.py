"""Secret scans: known forms of credentials, and random-looking strings found by statistical tests.

Three patterns find assigned, access-key and hexadecimal secrets.  Beside
them, every long run of encoding characters is tested:

* Its encoding (hexadecimal, letters of one case, base 32, 36 or 64) is
  inferred from its characters.  A chi-squared test of the alphabet's classes and of its
  symbols, a runs test about the alphabet's middle and the serial correlation
  of neighbouring symbols must all agree with uniformly drawn symbols.
* Ordinary text also holds long strings (paths, names, compounds).  A p-value
  asks how likely its use of letters and its changes between upper case, lower
  case and digits would speak as much for drawn symbols as the string's do; it
  gets sharper with the length.  For hexadecimal strings it asks how likely no
  letter after F would occur.  Hyphens between hexadecimal groups don't count.
  A document's strings form one family: the Benjamini-Hochberg
  procedure, weighted by length, holds the share of false discoveries down.

A string that ordinary text does not explain and random symbols do is a secret.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import ship_package

SPAN_SCHEMA = "doc_id long, spans array<struct<kind:string,start:int,end:int>>"
TEXTS_AT_ONCE = 256

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_HEX_GROUPS = re.compile(r"[0-9a-f]{4,}(?:-[0-9a-f]{4,})+|[0-9A-F]{4,}(?:-[0-9A-F]{4,})+")
_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Each encoding's alphabet, by classes.
ENCODINGS = {
    "hex": (_DIGITS, "abcdef"),
    "HEX": (_DIGITS, "ABCDEF"),
    "lower": (_LOWER,),
    "upper": (_UPPER,),
    "base32": (_UPPER, "234567"),
    "base32lower": (_LOWER, "234567"),
    "base36": (_LOWER, _DIGITS),
    "BASE36": (_UPPER, _DIGITS),
    "base64": (_UPPER, _LOWER, _DIGITS, "+/"),
    "base64url": (_UPPER, _LOWER, _DIGITS, "-_"),
}
_SYMBOLS = {name: {c: i for i, c in enumerate("".join(classes))} for name, classes in ENCODINGS.items()}
_CLASS_OF = {name: {c: k for k, part in enumerate(classes) for c in part} for name, classes in ENCODINGS.items()}

#: How often neighbouring characters of names, paths and compounds change class, with letters of both cases and of one.
ORDINARY_CHANGE, ORDINARY_DIGIT_CHANGE = 0.25, 0.15
#: Percentage of each letter from a to z in English prose.
_PROSE = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.07)
#: How much likelier a letter is when drawn than in ordinary text (logarithm); a share of evenly used letters stands for names and other languages.
_DRAWN = {c: -math.log(0.85 * 26 * share / sum(_PROSE) + 0.15) for letters in (_LOWER, _UPPER) for c, share in zip(letters, _PROSE, strict=True)}
_DRAWN_MEAN = sum(math.exp(-_DRAWN[c]) / 26 * _DRAWN[c] for c in _LOWER)
_DRAWN_VARIANCE = sum(math.exp(-_DRAWN[c]) / 26 * (_DRAWN[c] - _DRAWN_MEAN) ** 2 for c in _LOWER)
#: Share of the letters a to f in ordinary text.
_ORDINARY_HEX = sum(math.exp(-_DRAWN[c]) / 26 for c in "abcdef")


def _upper_tail(z: float) -> float:
    """Chance that a standard normal value exceeds ``z``."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def symbols_of(text: str) -> str:
    """The part of a string that carries its value: no padding, and no hyphens between hexadecimal groups (as in UUIDs)."""
    body = text.rstrip("=")
    return body.replace("-", "") if _HEX_GROUPS.fullmatch(body) else body


def infer_encoding(text: str) -> str | None:
    """The smallest alphabet that holds all symbols of ``text``; None if none does or only one of its classes occurs."""
    body = symbols_of(text)
    for name, symbols in _SYMBOLS.items():
        if all(c in symbols for c in body):
            return name if len({_CLASS_OF[name][c] for c in body}) >= min(2, len(ENCODINGS[name])) else None
    return None


def _chi_squared_z(counts: list[int], shares: list[float], n: int) -> float:
    """Chi-squared statistic, standardised with its exact mean and variance for small samples."""
    statistic = sum((c - n * p) ** 2 / (n * p) for c, p in zip(counts, shares, strict=True))
    k = len(shares)
    variance = 2 * (k - 1) + (sum(1 / p for p in shares) - k * k - 2 * (k - 1)) / n
    return (statistic - (k - 1)) / math.sqrt(max(variance, 1e-9))


def randomness_tests(text: str, encoding: str) -> dict[str, float]:
    """Standard scores of the battery; all are near 0 to a few units for uniformly drawn symbols."""
    body = symbols_of(text)
    codes, size, n = [_SYMBOLS[encoding][c] for c in body], len(_SYMBOLS[encoding]), len(body)
    classes = ENCODINGS[encoding]
    members = [_CLASS_OF[encoding][c] for c in body]
    high = [c >= size // 2 for c in codes]
    changes = sum(a != b for a, b in zip(high, high[1:], strict=False))
    mean = (size - 1) / 2
    lagged = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:], strict=False))
    return {
        "classes": _chi_squared_z([members.count(k) for k in range(len(classes))], [len(c) / size for c in classes], n),
        "symbols": _chi_squared_z([codes.count(i) for i in range(size)], [1 / size] * size, n),
        "runs": (changes - (n - 1) / 2) / math.sqrt((n - 1) / 4),
        "serial": lagged / ((size * size - 1) / 12 * math.sqrt(n - 1)),
    }


def ordinary_text_p(text: str, encoding: str) -> float:
    """Chance that the letters and changes of class of ordinary text speak as much for drawn symbols as those of ``text``."""
    body = symbols_of(text)
    pairs, members = len(body) - 1, [_CLASS_OF[encoding][c] for c in body]
    changes = sum(a != b for a, b in zip(members, members[1:], strict=False))
    letters = [_DRAWN[c] for c in body if c in _DRAWN]
    both_cases = _CLASS_OF[encoding].keys() >= {"a", "A"}
    usual = ORDINARY_CHANGE if both_cases else ORDINARY_DIGIT_CHANGE
    if encoding in ("hex", "HEX"):
        by_change = _upper_tail((changes - pairs * usual) / math.sqrt(pairs * usual * (1 - usual)))
        both = max(_ORDINARY_HEX ** len(letters) * by_change, 1e-300)
        return both * (1 - math.log(both))  # Fisher's combination of two p-values
    score, mean, variance = sum(letters), len(letters) * _DRAWN_MEAN, len(letters) * _DRAWN_VARIANCE
    if len(ENCODINGS[encoding]) > 1:
        change = 1 - sum((len(part) / len(_SYMBOLS[encoding])) ** 2 for part in ENCODINGS[encoding])
        yes, no = math.log(change / usual), math.log((1 - change) / (1 - usual))
        score += changes * yes + (pairs - changes) * no
        mean += pairs * (usual * yes + (1 - usual) * no)
        variance += pairs * usual * (1 - usual) * (yes - no) ** 2
    return _upper_tail((score - mean) / math.sqrt(variance))


def random_strings(text: str, false_share: float = 0.001, most_z: float = 4.0) -> list[tuple[int, int]]:
    """Spans of strings that look randomly drawn, with false discoveries held to about ``false_share``."""
    family = []
    for found in _RUN.finditer(text):
        encoding = infer_encoding(found[0])
        family.append((found, encoding, ordinary_text_p(found[0], encoding) if encoding else 1.0))
    if not family:
        return []
    mean = sum(len(f[0]) for f, _, _ in family) / len(family)
    weighted = sorted((p * mean / len(f[0]), f.span(), f[0], e) for f, e, p in family)
    last = max((k for k, (q, *_) in enumerate(weighted, 1) if q <= false_share * k / len(weighted)), default=0)
    return sorted(span for _, span, string, e in weighted[:last] if e and max(map(abs, randomness_tests(string, e).values())) <= most_z)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of a text by start, then kind; positions count code points."""
    text = text or ""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    known = sorted(span[1:] for span in spans)
    spans += [("random", a, b) for a, b in random_strings(text) if not any(s <= a and b <= e for s, e in known)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def span_text(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Secrets of each row of ``documents`` (doc_id, text), NULL or empty texts included.

    Returns doc_id, n_assign, n_access, n_hex, n_random, base_sha256 (of the
    spans found by patterns) and spans (all of them, ``kind:start:end``,
    comma-joined).  Each row is scanned by itself, so repeated rows, repeated
    or NULL ids and other columns make no difference.
    """
    ship_package(documents.sparkSession)
    schema = "doc_id long, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(text.as_py()) for text in batch.column(1)]
            base = [span_text([s for s in spans if s[0] != "random"]) for spans in found]
            counts = [pa.array([sum(s[0] == kind for s in spans) for spans in found], pa.int64()) for kind in KINDS]
            digests = pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, digests, pa.array(map(span_text, found), pa.string())], [f.split()[0] for f in schema.split(", ")])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


def redact(text: str | None, mask: str = "[SECRET]") -> str | None:
    """``text`` with every secret replaced by ``mask``; overlapping spans are replaced as one."""
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def redact_secrets(documents: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``documents`` with the secrets in ``text`` replaced by ``mask``.

    All rows and columns stay; NULL texts stay NULL.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.chunked_array([pa.array([redact(text.as_py(), mask) for text in texts.slice(at, TEXTS_AT_ONCE)], pa.string()) for at in range(0, len(texts), TEXTS_AT_ONCE)], pa.string()).combine_chunks()

    return documents.withColumn("text", redacted("text"))
