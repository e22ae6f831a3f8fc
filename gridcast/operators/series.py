"""Keyed hourly series: cleaning and row-offset window features.

Every series operator uses one window specification,
``partitionBy(keys).orderBy(timestamp)``.  After copies are collapsed,
Catalyst plans one exchange on the keys and one sort, and every lag, lead
and rolling statistic of a frame is
computed in that same stage.  Offsets count rows, not hours: across a gap in
the data ``lag 24`` is 24 rows back, not 24 hours; training and serving use
the same definition.

Size bound of a window partition: :func:`clean_snapshot` keeps at most one row
per ``(zone, hour)``, so a partition holds at most the number of hours in the
series span (17,544 rows for two years), however many rows or copies the
table has.  Data volume grows with the number of series, which hash
partitioning spreads over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridcast.schemas import KEY, TS
from gridcast.sources.tables import without_nan


def series_window(keys: Sequence[str] = (KEY,), ts: str = TS) -> WindowSpec:
    """The window of a series: partitioned by its keys, ordered by time."""
    return Window.partitionBy(*keys).orderBy(ts)


def clean_snapshot(df: DataFrame, keys: Sequence[str] = (KEY,), ts: str = TS) -> DataFrame:
    """NaN as NULL, exact repeated rows once, and series with a conflicting repeat removed.

    A series where two different rows share a timestamp has no trustworthy
    order, so it yields no rows.  All rows of a series and hour, copies or in
    conflict, are reduced to one first, with map-side partial aggregation: they
    agree if each column is NULL in all of them or has one value in all.  So
    at most one row per hour reaches the partitioning by series, which every
    later series window reuses.
    """
    values = [c for c in df.columns if c not in (*keys, ts)]
    rows, conflict = F.count(F.lit(1)), F.lit(False)
    for c in values:
        conflict |= (F.count(c) > 0) & ((F.count(c) < rows) | (F.min(c) < F.max(c)))
    hours = without_nan(df).groupBy(*keys, ts).agg(*[F.min(c).alias(c) for c in values], conflict.alias("_conflict"))
    spoilt = F.max("_conflict").over(Window.partitionBy(*keys))
    return hours.withColumn("_spoilt", spoilt).where(~F.col("_spoilt")).select(*df.columns)


def conflicting_keys(df: DataFrame, keys: Sequence[str] = (KEY,), ts: str = TS) -> DataFrame:
    """Series that hold two different rows for one timestamp (after NaN as NULL)."""
    d = without_nan(df).dropDuplicates()
    return (
        d.groupBy(*keys, ts)
        .count()
        .where(F.col("count") > 1)
        .select(*keys)
        .distinct()
    )


def lag_col(c: str, k: int, w: WindowSpec) -> Column:
    """Value ``k`` rows back."""
    return F.lag(c, k).over(w)


def rolling_mean(c: str, n: int, w: WindowSpec) -> Column:
    """Mean of this row and the ``n - 1`` before it; NULL unless all ``n`` exist and are non-NULL."""
    f = w.rowsBetween(1 - n, 0)
    return F.when(F.count(c).over(f) == n, F.avg(c).over(f))


def rolling_std(c: str, n: int, w: WindowSpec) -> Column:
    """Sample standard deviation over the same frame and guard as :func:`rolling_mean`."""
    f = w.rowsBetween(1 - n, 0)
    return F.when(F.count(c).over(f) == n, F.stddev_samp(c).over(f))


def trailing_mean(c: str, n: int, w: WindowSpec) -> Column:
    """Mean of the ``n`` rows before this one, excluding it; NULL unless all ``n`` are present."""
    f = w.rowsBetween(-n, -1)
    return F.when(F.count(c).over(f) == n, F.avg(c).over(f))


def edge_rows(
    df: DataFrame,
    n: int,
    last: bool = True,
    keys: Sequence[str] = (KEY,),
    ts: str = TS,
) -> DataFrame:
    """The last (or first) ``n`` rows of every series by time.

    Planned as a per-key ``WindowGroupLimit``, so each task keeps at most ``n``
    rows per key before the exchange.
    """
    order = F.col(ts).desc() if last else F.col(ts).asc()
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def first_days(df: DataFrame, days: int = 7, keys: Sequence[str] = (KEY,), ts: str = TS) -> DataFrame:
    """Rows within the first ``days`` days of each series (from its first timestamp, inclusive)."""
    d = df.withColumn("_start", F.min(ts).over(Window.partitionBy(*keys)))
    return d.where(F.col(ts) <= F.col("_start") + F.expr(f"INTERVAL {days} DAYS")).drop("_start")
