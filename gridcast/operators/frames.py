"""Training and feature frames built from the hourly snapshot.

The chain is lazy: ``demand_training_frame -> calendar_features ->
demand_features`` and ``demand_training_frame -> price_training_frame ->
price_features`` each compile to one exchange on the zone and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.calendar import calendar_parts, cyclical
from gridcast.operators.series import (
    lag_col,
    rolling_mean,
    rolling_std,
    series_window,
    trailing_mean,
)
from gridcast.schemas import (
    DEMAND_FEATURES,
    DEMAND_LAGS,
    DEMAND_TARGET,
    DEMAND_WINDOWS,
    KEY,
    LOCAL_TZ,
    PRICE_FEATURES,
    PRICE_LAGS,
    PRICE_MEAN_WINDOWS,
    PRICE_STD_WINDOWS,
    PRICE_TARGET,
    TS,
)


def zero_as_missing(df: DataFrame, col: str = "demand_mw") -> DataFrame:
    """Demand of exactly 0 is a meter outage, not a reading: it becomes NULL; the row stays."""
    return df.withColumn(col, F.nullif(F.col(col), F.lit(0.0)))


def demand_training_frame(
    clean: DataFrame,
    horizon: int = 24,
    keep_unlabelled: bool = False,
    keys: Sequence[str] = (KEY,),
    ts: str = TS,
) -> DataFrame:
    """Label each row with demand ``horizon`` rows ahead.

    Zero demand is NULL first.  Rows without a target are dropped, rows whose
    own demand is NULL are kept (the label is what training needs).
    """
    w = series_window(keys, ts)
    d = zero_as_missing(clean).withColumn(DEMAND_TARGET, F.lead("demand_mw", horizon).over(w))
    return d if keep_unlabelled else d.where(F.col(DEMAND_TARGET).isNotNull())


def price_training_frame(
    demand_frame: DataFrame,
    keep_unlabelled: bool = False,
    keys: Sequence[str] = (KEY,),
    ts: str = TS,
) -> DataFrame:
    """Add next row's price as the target; keep rows with both a price and a target."""
    w = series_window(keys, ts)
    d = demand_frame.withColumn(PRICE_TARGET, F.lead("price_per_mwh", 1).over(w))
    cond = F.col("price_per_mwh").isNotNull()
    if not keep_unlabelled:
        cond = cond & F.col(PRICE_TARGET).isNotNull()
    return d.where(cond)


def with_calendar(df: DataFrame, ts: str = TS, tz: str = LOCAL_TZ) -> DataFrame:
    """Cyclical hour, weekday and month of local time, plus the weekend flag."""
    parts = calendar_parts(ts, tz)
    hs, hc = cyclical(parts["hour"], 24)
    ds, dc = cyclical(parts["dayofweek"], 7)
    ms, mc = cyclical(parts["month"], 12)
    return df.select(
        "*",
        hs.alias("hour_sin"),
        hc.alias("hour_cos"),
        ds.alias("dow_sin"),
        dc.alias("dow_cos"),
        ms.alias("month_sin"),
        mc.alias("month_cos"),
        parts["is_weekend"].alias("is_weekend"),
    )


def calendar_features(demand_frame: DataFrame, ts: str = TS) -> DataFrame:
    """Time, key, target, demand and the seven calendar features; no shuffle."""
    return with_calendar(demand_frame.select(ts, KEY, DEMAND_TARGET, "demand_mw"), ts)


def demand_features(
    demand_frame: DataFrame,
    keep_incomplete: bool = False,
    keys: Sequence[str] = (KEY,),
    ts: str = TS,
) -> DataFrame:
    """The 15-feature demand frame: calendar features, demand lags and guarded rolling statistics.

    Rows missing any feature or the target are dropped, then ``demand_mw``.
    """
    w = series_window(keys, ts)
    cal = calendar_features(demand_frame, ts)
    cols = [F.col(c) for c in cal.columns]
    cols += [lag_col("demand_mw", k, w).alias(f"demand_lag_{k}") for k in DEMAND_LAGS]
    cols += [rolling_mean("demand_mw", n, w).alias(f"demand_roll_mean_{n}") for n in DEMAND_WINDOWS]
    cols += [rolling_std("demand_mw", n, w).alias(f"demand_roll_std_{n}") for n in DEMAND_WINDOWS]
    out = cal.select(*cols)
    if not keep_incomplete:
        out = out.dropna(subset=[DEMAND_TARGET, *DEMAND_FEATURES])
    return out.select(ts, KEY, DEMAND_TARGET, *DEMAND_FEATURES)


def price_features(
    price_frame: DataFrame,
    keys: Sequence[str] = (KEY,),
    ts: str = TS,
) -> DataFrame:
    """Price lags and guarded rolling statistics; all input columns are kept.

    Rows with a NULL new feature are dropped; NULLs elsewhere (e.g. demand) stay.
    """
    w = series_window(keys, ts)
    c = "price_per_mwh"
    cols = [F.col(x) for x in price_frame.columns]
    cols += [lag_col(c, k, w).alias(f"price_lag_{k}") for k in PRICE_LAGS]
    cols += [rolling_mean(c, n, w).alias(f"price_roll_mean_{n}") for n in PRICE_MEAN_WINDOWS]
    cols += [rolling_std(c, n, w).alias(f"price_roll_std_{n}") for n in PRICE_STD_WINDOWS]
    return price_frame.select(*cols).dropna(subset=list(PRICE_FEATURES))


def hourly_features(
    grid: DataFrame,
    keys: Sequence[str] = (KEY,),
    ts: str = TS,
    tz: str = LOCAL_TZ,
) -> DataFrame:
    """Stored hourly feature table from grid demand.

    Local calendar parts, demand lags 1, 2, 24, 48, 168 and trailing means of
    the 3, 6 and 24 rows before the current one (excluding it).  Zero demand
    stays 0 here.  Rows lacking lag 24 or the 24-row mean are dropped.
    """
    w = series_window(keys, ts)
    parts = calendar_parts(ts, tz)
    out = grid.select(
        ts,
        *keys,
        "demand_mw",
        parts["hour"].alias("hour"),
        parts["dayofweek"].alias("dayofweek"),
        parts["month"].alias("month"),
        *[lag_col("demand_mw", k, w).alias(f"demand_lag_{k}") for k in (1, 2, 24, 48, 168)],
        *[trailing_mean("demand_mw", n, w).alias(f"demand_rollmean_{n}") for n in (3, 6, 24)],
    )
    return out.where(F.col("demand_lag_24").isNotNull() & F.col("demand_rollmean_24").isNotNull())


__all__ = [
    "calendar_features",
    "demand_features",
    "demand_training_frame",
    "hourly_features",
    "price_features",
    "price_training_frame",
    "with_calendar",
    "zero_as_missing",
]
