"""Parsing of the text and floating-point values found in landed data.

All parsers are built-in Spark expressions (``try_*`` variants), so bad input
becomes NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_number(text: Column | str) -> Column:
    """Decimal text to double: trims white space; anything else (``NaN``, ``Infinity``, ``12d``, ``0x1p3``) gives NULL."""
    c = F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(" \t\n\r\x0b\x0c"))
    return F.when(c.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"), c.try_cast("double"))


def _instant(text: Column, form: str, rest: str = "") -> Column:
    """``text`` of the given form, completed by ``rest``, as an instant.

    A cast reads a full time with its offset faster than a parser with a
    pattern, and landed tables have one in every row.
    """
    return F.when(text.rlike(rf"^{form}\z"), F.concat(text, F.lit(rest)).try_cast("timestamp"))


def parse_hour_period(text: Column | str) -> Column:
    """``YYYY-MM-DDTHH`` naming a real UTC hour; any other text gives NULL."""
    return _instant(F.col(text) if isinstance(text, str) else text, r"\d{4}-\d{2}-\d{2}T\d{2}", ":00:00Z")


def parse_minute_time(text: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM`` in UTC; any other text gives NULL."""
    return _instant(F.col(text) if isinstance(text, str) else text, r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}", ":00Z")


def parse_offset_time(text: Column | str) -> Column:
    """A date-time carrying a UTC offset (``2024-03-10 03:00:00-04:00``, or ``Z`` for none) to a UTC instant."""
    form = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?([+-]\d{2}:\d{2}|Z)"
    return _instant(F.col(text) if isinstance(text, str) else text, form)


def parse_bundle_time(text: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` with a space or ``T``; an offset is honoured, none means UTC."""
    c = F.col(text) if isinstance(text, str) else text
    norm = F.regexp_replace(F.trim(c), "T", " ")
    with_offset = F.when(
        norm.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2}|Z)$"),
        F.try_to_timestamp(norm, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX")),
    )
    naive = F.when(
        norm.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"),
        F.try_to_timestamp(F.concat(norm, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX")),
    )
    return F.coalesce(with_offset, naive)


def utc_ts(text: str) -> Column:
    """A timestamp literal read as UTC whatever the session time zone."""
    return F.to_timestamp(F.lit(text + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
