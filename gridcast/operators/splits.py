"""Train/validation/test splits and expanding monthly backtest folds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampType

from gridcast.functions.values import utc_ts
from gridcast.schemas import KEY, TS

HOUR = dt.timedelta(hours=1)


def split_label(ts: Column | str, train_end: str, val_end: str, test_end: str | None = None) -> Column:
    """'train' up to ``train_end``, 'val' up to ``val_end``, then 'test' (open-ended unless ``test_end``)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    test = F.lit("test") if test_end is None else F.when(c <= utc_ts(test_end), "test")
    return F.when(c <= utc_ts(train_end), "train").when(c <= utc_ts(val_end), "val").otherwise(test)


def split_by_cutoff(
    df: DataFrame, train_end: str, val_end: str, test_end: str | None = None, ts: str = TS
) -> DataFrame:
    """Add a ``split`` column by two time cutoffs."""
    return df.withColumn("split", split_label(ts, train_end, val_end, test_end))


def python_round_count(x: Column) -> Column:
    """Python's ``round`` of a double (half to even), as an integer count."""
    return F.bround(x, 0).cast("long")


def split_by_fraction(
    df: DataFrame,
    test_fraction: float = 0.2,
    val_fraction: float = 0.1,
    keys: Sequence[str] = (KEY,),
    ts: str = TS,
) -> DataFrame:
    """Label rows by position within each series.

    The last ``round(test_fraction * n)`` rows are 'test'; of the ``m`` rows
    before them the last ``round(val_fraction * m)`` are 'val'; the rest
    'train'.  Sizes use half-to-even rounding of the double product.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    d = df.withColumn("_rn", F.row_number().over(w)).withColumn("_n", n)
    n_test = python_round_count(F.col("_n").cast("double") * F.lit(float(test_fraction)))
    d = d.withColumn("_m", F.col("_n") - n_test)
    n_val = python_round_count(F.col("_m").cast("double") * F.lit(float(val_fraction)))
    label = (
        F.when(F.col("_rn") > F.col("_m"), "test")
        .when(F.col("_rn") > F.col("_m") - n_val, "val")
        .otherwise("train")
    )
    return d.withColumn("split", label).drop("_rn", "_n", "_m")


def _month_start(t: dt.datetime) -> dt.datetime:
    return t.replace(day=1, hour=0, minute=0, second=0, microsecond=0)


def _add_month(t: dt.datetime) -> dt.datetime:
    return t.replace(year=t.year + 1, month=1) if t.month == 12 else t.replace(month=t.month + 1)


def monthly_fold_bounds(first_train_end: dt.datetime, last_test_month: dt.datetime | None) -> list[tuple]:
    """Expanding UTC folds ``(fold_no, train_end, test_start, test_end)``.

    The first test month follows ``first_train_end``'s month; each test month
    ends one hour before the next month starts and its end is the next fold's
    training end.  The last test month is included even if it is partial.
    """
    if last_test_month is None:
        return []
    start = _add_month(_month_start(first_train_end))
    last = _month_start(last_test_month)
    out = []
    k = 1
    while start <= last:
        nxt = _add_month(start)
        out.append((k, start - HOUR, start, nxt - HOUR))
        start = nxt
        k += 1
    return out


FOLD_SCHEMA = StructType(
    [
        StructField("fold_no", IntegerType(), False),
        StructField("train_end", TimestampType(), False),
        StructField("test_start", TimestampType(), False),
        StructField("test_end", TimestampType(), False),
    ]
)


def last_timestamp(df: DataFrame, ts: str = TS) -> dt.datetime | None:
    """Greatest timestamp of a table as a UTC datetime (one scalar reaches the driver)."""
    v = df.agg(F.max(ts).alias("m")).select(F.date_format("m", "yyyy-MM-dd HH:mm:ss").alias("m")).first()[0]
    return None if v is None else dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")


def folds_frame(spark: SparkSession, bounds: list[tuple]) -> DataFrame:
    """The fold table; at most one row per month of the span, so it is safe to broadcast."""
    rows = [
        (k, a.strftime("%Y-%m-%d %H:%M:%S"), b.strftime("%Y-%m-%d %H:%M:%S"), c.strftime("%Y-%m-%d %H:%M:%S"))
        for k, a, b, c in bounds
    ]
    raw = spark.createDataFrame(rows, "fold_no int, train_end string, test_start string, test_end string")
    return raw.select(
        F.col("fold_no").cast("int").alias("fold_no"),
        *[
            F.to_timestamp(F.concat(F.col(c), F.lit("+00:00")), "yyyy-MM-dd HH:mm:ssXXX").alias(c)
            for c in ("train_end", "test_start", "test_end")
        ],
    )


def folds_array(bounds: list[tuple]) -> Column:
    """The folds as a literal array of structs, to explode per series without a join."""
    if not bounds:
        return F.array().cast("array<struct<fold_no:int,train_end:timestamp,test_start:timestamp,test_end:timestamp>>")
    return F.array(
        *[
            F.struct(
                F.lit(k).cast("int").alias("fold_no"),
                utc_ts(a.strftime("%Y-%m-%d %H:%M:%S")).alias("train_end"),
                utc_ts(b.strftime("%Y-%m-%d %H:%M:%S")).alias("test_start"),
                utc_ts(c.strftime("%Y-%m-%d %H:%M:%S")).alias("test_end"),
            )
            for k, a, b, c in bounds
        ]
    )


def fold_months(monthly: DataFrame, bounds: list[tuple], keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Every series paired with every fold, from one row per series and month.

    ``monthly`` holds the keys, ``month`` (its first hour), ``rows`` and any
    other sums.  Returns train_end, test_start, test_end, train_rows (rows of
    all earlier months) and ``test`` (the test month's row as a struct; NULL if
    the series has none).  A series has one entry per month of the span, so
    its months fit into one array and no join is needed.
    """
    months = F.collect_list(F.struct(*[c for c in monthly.columns if c not in keys]))
    paired = monthly.groupBy(*keys).agg(months.alias("_months")).withColumn("_fold", F.explode(folds_array(bounds)))
    start = F.col("_fold.test_start")
    earlier = F.filter("_months", lambda m: m["month"] < start)
    return paired.select(
        *keys,
        "_fold.train_end",
        "_fold.test_start",
        "_fold.test_end",
        F.aggregate(earlier, F.lit(0).cast("long"), lambda n, m: n + m["rows"]).alias("train_rows"),
        F.get(F.filter("_months", lambda m: m["month"] == start), F.lit(0)).alias("test"),
    )


def parse_utc(text: str) -> dt.datetime:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a naive UTC datetime."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
