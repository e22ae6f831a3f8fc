"""Small made-up cases for readers and series operators (NULL windows, daylight saving, chunks)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from gridcast.functions.calendar import calendar_parts
from gridcast.operators import frames
from gridcast.operators.series import first_days, rolling_mean, rolling_std, series_window, trailing_mean
from gridcast.operators.splits import monthly_fold_bounds, split_by_fraction
from gridcast.plans.ingest import day_chunks
from gridcast.sources.tables import read_csv


def _series(spark, values):
    rows = [(dt.datetime(2024, 1, 1, h), "Z", v) for h, v in enumerate(values)]
    return spark.createDataFrame(rows, "timestamp timestamp, zone_id string, demand_mw double")


def test_guarded_rolling_windows(spark):
    df = _series(spark, [1.0, 2.0, None, 4.0, 5.0, 6.0])
    w = series_window()
    got = df.select(rolling_mean("demand_mw", 3, w).alias("m"), rolling_std("demand_mw", 3, w).alias("s")).collect()
    assert [r["m"] for r in got] == [None] * 5 + [5.0]
    assert [r["s"] for r in got][-1] == 1.0


def test_trailing_mean_excludes_current_row(spark):
    df = _series(spark, [1.0, 2.0, 3.0, 4.0])
    got = [r["m"] for r in df.select(trailing_mean("demand_mw", 2, series_window()).alias("m")).collect()]
    assert got == [None, None, 1.5, 2.5]


def test_zero_demand_is_missing_and_target_counts_rows(spark):
    df = _series(spark, [10.0, 0.0, 30.0, 40.0, 50.0])
    got = frames.demand_training_frame(df, horizon=1).orderBy("timestamp").collect()
    assert [(r["demand_mw"], r["target_demand_mw_t_plus_24h"]) for r in got] == [(None, 30.0), (30.0, 40.0), (40.0, 50.0)]


def test_calendar_parts_across_both_clock_changes(spark):
    ts = ["2024-03-10 06:00:00", "2024-03-10 07:00:00", "2024-11-03 05:00:00", "2024-11-03 06:00:00"]
    df = spark.createDataFrame([(t,) for t in ts], "t string").select(F.to_timestamp("t").alias("t"))
    p = calendar_parts("t")
    got = df.select(p["hour"].alias("h"), p["dayofweek"].alias("d"), p["is_weekend"].alias("w")).collect()
    assert [r["h"] for r in got] == [1, 3, 1, 1]
    assert all(r["d"] == 6 and r["w"] == 1 for r in got)


def test_fraction_split_rounds_half_to_even(spark):
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), "Z") for i in range(31)]
    d = spark.createDataFrame(rows, "timestamp timestamp, zone_id string")
    counts = {r["split"]: r["count"] for r in split_by_fraction(d).groupBy("split").count().collect()}
    assert counts == {"test": 6, "val": 2, "train": 23}


def test_monthly_folds_match_published_count():
    b = monthly_fold_bounds(dt.datetime(2024, 6, 30, 23), dt.datetime(2025, 11, 1))
    assert len(b) == 17
    assert b[0][2] == dt.datetime(2024, 7, 1) and b[-1][2] == dt.datetime(2025, 11, 1)
    assert all(b[i][3] == b[i + 1][1] for i in range(len(b) - 1))


def test_first_days_per_series(spark):
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(days=i), z, 1.0) for z in "AB" for i in range(10)]
    df = spark.createDataFrame(rows, "timestamp timestamp, zone_id string, demand_mw double")
    assert first_days(df, 7).groupBy("zone_id").count().orderBy("zone_id").collect()[0]["count"] == 8


def test_day_chunks_reversed_is_empty():
    assert day_chunks(dt.date(2024, 1, 3), dt.date(2024, 1, 1)) == []
    assert [c[1].day for c in day_chunks(dt.date(2024, 1, 1), dt.date(2024, 1, 3))] == [1, 2, 3]


def test_read_csv_binds_columns_by_header_name(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    # Made-up report rows, columns in a different order than the schema.
    with open(os.path.join(d, "frame.csv"), "w") as fh:
        fh.write("demand_mw,zone_id,timestamp\n12.5,Z,2024-01-01 00:00:00\nbad,Z,not a time\n")
    schema = StructType(
        [StructField("timestamp", TimestampType()), StructField("zone_id", StringType()), StructField("demand_mw", DoubleType())]
    )
    got = read_csv(spark, d, schema).collect()
    assert got[0]["demand_mw"] == 12.5 and got[0]["zone_id"] == "Z"
    assert got[1]["demand_mw"] is None and got[1]["timestamp"] is None
