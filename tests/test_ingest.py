"""Ingestion jobs against reference SQL, plus replay and chunking rules."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from gridcast.operators import upsert as up
from gridcast.plans import ingest as ig
from gridcast.sources import raw
from tests.oracle import assert_same


def test_month_chunks_keep_a_clamped_day():
    got = ig.month_chunks(dt.date(2024, 1, 31), dt.date(2024, 4, 10))
    assert [(s.isoformat(), e.isoformat()) for _, s, e in got] == [
        ("2024-01-31", "2024-02-28"),
        ("2024-02-29", "2024-03-28"),
        ("2024-03-29", "2024-04-10"),
    ]
    with pytest.raises(ValueError):
        ig.month_chunks(dt.date(2024, 2, 1), dt.date(2024, 1, 1))


def test_replaying_grid_records_changes_nothing(spark, root_dir):
    d = os.path.join(root_dir, "odd")
    recs = raw.demand_records(raw.parse_grid_records(spark.read.parquet(f"{d}/grid_obs.parquet"), keep_respondent=True))
    inc = up.latest_grid_values(recs)
    once = up.merge_grid(spark.read.parquet(f"{d}/grid_load.parquet"), inc)
    twice = up.merge_grid(once, inc)
    assert_same(twice.toPandas(), once.toPandas(), keys=["timestamp", "zone_id"])


def test_small_upsert_policies(spark):
    # Stored demand 100 and price 30; the grid upsert keeps the price, the price upsert keeps demand.
    stored = spark.createDataFrame(
        [("2024-01-01 00:00:00", "R", "Z", 100.0, 90.0, 30.0, "grid_backfill")],
        "timestamp string, region string, zone_id string, demand_mw double, demand_forecast_mw double, "
        "price_per_mwh double, source string",
    ).selectExpr("to_timestamp(timestamp) AS timestamp", "region", "zone_id", "demand_mw", "demand_forecast_mw",
                 "price_per_mwh", "source")
    grid_new = stored.selectExpr("zone_id", "timestamp", "region", "CAST(NULL AS DOUBLE) AS demand_mw",
                                 "CAST(NULL AS DOUBLE) AS demand_forecast_mw")
    g = up.merge_grid(stored, grid_new).first()
    assert g["demand_mw"] is None and g["price_per_mwh"] == 30.0
    price_new = stored.selectExpr("zone_id", "timestamp", "35.0 AS price_per_mwh")
    p = up.merge_prices(stored, price_new).first()
    assert p["demand_mw"] == 100.0 and p["price_per_mwh"] == 35.0


def test_grid_ingest_logs_one_row_per_step_with_drop_counts(spark, root_dir):
    import duckdb

    d = os.path.join(root_dir, "sf0.01")
    out = ig.grid_ingest(spark, d)
    base = out.inputFiles()[0].rsplit("/grid_load/", 1)[0]
    log = {r["step_name"]: r for r in spark.read.parquet(f"{base}/ingestion_runs").collect()}
    assert set(log) == {"parse", "upsert"} and all(r["status"] == "success" for r in log.values())
    bad = duckdb.sql(
        f"SELECT count(*) FROM read_parquet('{d}/grid_obs.parquet') WHERE period IS NULL "
        "OR NOT regexp_full_match(period, '\\d{4}-\\d{2}-\\d{2}T\\d{2}') OR try_strptime(period, '%Y-%m-%dT%H') IS NULL"
    ).fetchall()[0][0]
    assert f"dropped for period {bad}," in log["parse"]["message"]


def test_price_ingest_logs_filter_and_parse_drops(spark, root_dir):
    d = os.path.join(root_dir, "sf0.01")
    out = ig.price_ingest(spark, d)
    base = out.inputFiles()[0].rsplit("/grid_load/", 1)[0]
    msg = {r["step_name"]: r["message"] for r in spark.read.parquet(f"{base}/ingestion_runs").collect()}["filter"]
    prices = spark.read.parquet(os.path.join(d, "zonal_prices.parquet"))
    not_zone = prices.where("lower(location_type) <> 'zone'").count()
    assert f"not zone rows {not_zone}," in msg and "unparseable times" in msg
