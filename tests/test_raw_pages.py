"""Raw landed pages, arrival order and zone aliases on made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from gridcast.operators.quality import order_breaks
from gridcast.operators.upsert import hourly_base
from gridcast.sources import raw


def test_grid_pages_flatten_with_positions_and_empty_pages(spark):
    # Made-up API pages: one with two records, one empty, one truncated.
    p0 = {"response": {"total": "2", "data": [
        {"period": "2024-01-01T05", "type": "D", "value": "100"},
        {"period": "2024-01-01T05", "type": "DF", "value": " 98 "},
    ]}}
    rows = [
        (7, dt.datetime(2024, 1, 2), "ABCD", "ABCD-1", 0, json.dumps(p0)),
        (7, dt.datetime(2024, 1, 2), "ABCD", "ABCD-1", 1, json.dumps({"response": {"total": "2", "data": []}})),
        (7, dt.datetime(2024, 1, 2), "ABCD", "ABCD-1", 2, json.dumps(p0)[:30]),
    ]
    pages = spark.createDataFrame(rows, "batch_id long, fetched_at timestamp, respondent string, zone_id string, page_no int, body string")
    recs = raw.grid_pages_to_records(pages).collect()
    assert [(r["page_offset"], r["position"], r["type"]) for r in recs] == [(0, 0, "D"), (0, 1, "DF")]
    parsed = raw.parse_grid_records(raw.grid_pages_to_records(pages).withColumn("obs_id", F.lit(1))).collect()
    assert sorted(r["value"] for r in parsed) == [98.0, 100.0]


def test_weather_json_pages_unpack(spark):
    # A made-up weather response with one measure array absent.
    body = {"timezone": "GMT", "hourly": {"time": ["2024-01-01T00:00", "2024-01-01T01:00"], "temperature_2m": [1.5, None],
                                          "relative_humidity_2m": [90.0, 91.0], "wind_speed_10m": [3.0, 4.0]}}
    df = spark.createDataFrame([(1, "Z", dt.datetime(2024, 1, 2), json.dumps(body))], "page_id long, zone_id string, fetched_at timestamp, body string")
    got = raw.parse_weather_pages(raw.weather_json_to_pages(df)).orderBy("timestamp").collect()
    assert [(r["temp_c"], r["humidity"], r["precipitation"]) for r in got] == [(1.5, 90.0, None), (None, 91.0, None)]


def test_order_breaks_count_decreasing_timestamps(spark):
    rows = [(1, "Z", dt.datetime(2024, 1, 1, 0)), (2, "Z", dt.datetime(2024, 1, 1, 2)), (3, "Z", dt.datetime(2024, 1, 1, 1)),
            (1, "Y", dt.datetime(2024, 1, 1, 0))]
    df = spark.createDataFrame(rows, "arrival long, zone_id string, timestamp timestamp")
    got = {r["zone_id"]: (r["decreases"], r["ordered"]) for r in order_breaks(df, "arrival").collect()}
    assert got == {"Z": (1, False), "Y": (0, True)}


def test_zone_alias_joins_differently_named_series(spark):
    t = dt.datetime(2024, 1, 1)
    grid = spark.createDataFrame([(t, "NYISO", 10.0, 11.0, 30.0)], "timestamp timestamp, zone_id string, demand_mw double, demand_forecast_mw double, price_per_mwh double")
    weather = spark.createDataFrame([(t, "ALL", 1.0, 2.0, 3.0, 4.0)], "timestamp timestamp, zone_id string, temp_c double, humidity double, wind_speed double, precipitation double")
    assert hourly_base(grid, weather).count() == 2
    joined = hourly_base(grid, weather, {"NYISO": "ALL"}).collect()
    assert len(joined) == 1 and joined[0]["demand_mw"] == 10.0 and joined[0]["temp_c"] == 1.0
