"""Local-time calendar parts and their cyclical encodings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.schemas import LOCAL_TZ


def local_time(ts: Column | str, tz: str = LOCAL_TZ) -> Column:
    """Wall-clock time in ``tz`` of a UTC instant (read it with a UTC session)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.from_utc_timestamp(c, tz)


def calendar_parts(ts: Column | str, tz: str = LOCAL_TZ) -> dict[str, Column]:
    """Local hour 0-23, weekday with Monday = 0, month 1-12 and a 0/1 weekend flag."""
    local = local_time(ts, tz)
    dow = F.weekday(local)
    return {
        "hour": F.hour(local),
        "dayofweek": dow,
        "month": F.month(local),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0).cast("int"),
    }


def cyclical(x: Column, period: int) -> tuple[Column, Column]:
    """``sin`` and ``cos`` of ``2*pi*x/period``; the value is not shifted to start at 0."""
    angle = F.lit(2.0 * math.pi) * x.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)
