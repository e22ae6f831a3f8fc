"""Values, documents and stored tables at the edge of what is accepted, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.functions.values import parse_number, parse_offset_time
from gridcast.operators.quality import duplicate_counts
from gridcast.session import maybe_read_parquet
from gridcast.sources.bundles import is_valid_json


def test_only_decimal_text_is_a_number(spark):
    texts = {" 12.5 ": 12.5, "\t12\r\n": 12.0, "-3": -3.0, "1e3": 1000.0, ".5": 0.5, "12d": None, "7F": None, "0x1p3": None, "Infinity": None, "NaN": None, "": None, "1 2": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_number("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == texts


def test_utc_may_be_written_as_z(spark):
    texts = ["2024-03-10T03:00:00Z", "2024-03-10 03:00:00-04:00", "2024-03-10 03:00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.date_format(parse_offset_time("t"), "dd HH").alias("h")).collect()
    assert [r.h for r in rows] == ["10 03", "10 07", None]


def test_times_must_be_real_and_complete(spark):
    texts = {
        "2024-02-29 01:00:00.5+18:00": "28 07", "2024-02-30 01:00:00Z": None, "2024-02-29 24:00:00Z": None,
        "2024-02-29 01:00:00+18:01": None, "2024-02-29 01:00:00.1234567Z": None, "2024-02-29 01:00:00Z\n": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.date_format(parse_offset_time("t"), "dd HH").alias("h")).collect()
    assert {r.t: r.h for r in rows} == texts


def test_json_must_be_one_complete_value(spark):
    texts = {'{"a":1}': True, "[1]": True, '{"a":1} trailing': False, "{'a':1}": False, '{"a":': False, "": False, '{"a":1},{"b":2}': False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_valid_json("t").alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == texts


def test_nan_and_null_are_different_measures(spark):
    hour = dt.datetime(2024, 1, 1)
    rows = [("Z", hour, float("nan")), ("Z", hour, None), ("Z", hour, None)]
    found = duplicate_counts(spark.createDataFrame(rows, "zone_id string, timestamp timestamp, demand_mw double")).collect()
    assert [(r["rows"], r.repeated_keys, r.exact_repeats) for r in found] == [(3, 2, 1)]


def test_unreadable_table_is_an_error_and_a_missing_one_is_not(spark, tmp_path):
    assert maybe_read_parquet(spark, f"{tmp_path}/missing") is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"no parquet, made up for the test")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        maybe_read_parquet(spark, f"{tmp_path}/broken")
