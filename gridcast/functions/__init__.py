"""Column-level helpers: parsing, calendar parts and explanation text."""

from gridcast.functions.calendar import calendar_parts, cyclical, local_time
from gridcast.functions.values import (
    nan_to_null,
    parse_hour_period,
    parse_minute_time,
    parse_number,
    parse_offset_time,
    parse_bundle_time,
    utc_ts,
)

__all__ = [
    "calendar_parts",
    "cyclical",
    "local_time",
    "nan_to_null",
    "parse_bundle_time",
    "parse_hour_period",
    "parse_minute_time",
    "parse_number",
    "parse_offset_time",
    "utc_ts",
]
