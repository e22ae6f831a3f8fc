"""Refresh, backfill and summary jobs against reference SQL, and forecast scores worked out by hand."""

from __future__ import annotations

import json

import pytest

from gridcast.plans import refresh
from tests.conftest import data_dirs
from tests.oracle import check

CASES = {
    "daily_summary": (refresh.daily_summary, refresh.DAILY_SUMMARY_SQL, ["zone_id", "day"]),
    "backfill_plan": (refresh.backfill_plan, refresh.BACKFILL_PLAN_SQL, ["zone_id", "month"]),
    "late_grid_upsert": (refresh.late_grid_upsert, refresh.LATE_GRID_UPSERT_SQL, ["timestamp", "zone_id"]),
    "snapshot_refresh": (refresh.snapshot_refresh, refresh.SNAPSHOT_REFRESH_SQL, ["timestamp", "zone_id"]),
}


@pytest.mark.parametrize("data_dir", data_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, data_dir):
    job, sql, keys = CASES[name]
    check(job(spark, data_dir), sql, data_dir, keys=keys)


def test_scores_by_lead_time(spark, tmp_path):
    # A document made up for the test: made at 10:40, so 12:00 is two hours ahead of 10:00.
    points = [{"forecast_ts": f"2024-01-01 {h}:00:00", "yhat_demand_mw": y} for h, y in ((12, 110), (12, 80), (13, 50))]
    body = json.dumps({"generated_at_utc": "2024-01-01 10:40:00", "forecasts": {"demand_24h": points}})
    spark.createDataFrame([(1, "A", body), (2, "A", "{")], "bundle_id long, zone_id string, body string").write.parquet(f"{tmp_path}/bundles.parquet")
    grid = spark.sql("SELECT timestamp'2024-01-01 12:00:00' AS timestamp, 'A' AS zone_id, 100D AS demand_mw, 97D AS demand_forecast_mw, 'x' AS source")
    grid.union(grid).write.parquet(f"{tmp_path}/grid_load.parquet")
    got = {r.lead_hours: tuple(r)[2:] for r in refresh.forecast_scorecard(spark, str(tmp_path)).collect()}
    assert got == {2: (2, 2, 15.0, pytest.approx(250**0.5), -5.0, 3.0), 3: (1, 0, None, None, None, None)}


def test_upsert_leaves_files_of_other_months(spark, tmp_path):
    table = str(tmp_path / "grid")
    row = "timestamp'{}' AS timestamp, 'r' AS region, 'A' AS zone_id, {} AS demand_mw, 5D AS demand_forecast_mw"
    stored = "SELECT {}, 30D AS price_per_mwh, 'x' AS source, date'{}' AS month"
    spark.sql(" UNION ALL ".join(stored.format(row.format(f"2024-0{m}-03 00:00:00", "1D"), f"2024-0{m}-01") for m in (1, 2))).write.partitionBy("month").parquet(table)
    files = lambda month: {p.name for p in (tmp_path / "grid" / f"month=2024-0{month}-01").glob("*.parquet")}
    january, february = files(1), files(2)
    months = refresh.upsert_grid_months(table, spark.sql("SELECT " + row.format("2024-02-03 00:00:00", "2D")), str(tmp_path / "scratch"))
    assert [str(m) for m in months] == ["2024-02-01"]
    assert files(1) == january and not files(2) & february
    assert [(r.demand_mw, r.price_per_mwh) for r in spark.read.parquet(table).orderBy("timestamp").collect()] == [(1.0, 30.0), (2.0, 30.0)]
