"""Jobs over landed records against reference SQL and plain loops."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridcast.operators.quality import order_break_rows
from gridcast.plans import ingest, landings
from tests.conftest import data_dirs, store_in_folders
from tests.oracle import check

CASES = {
    "order_breaks": (landings.grid_order_breaks, landings.GRID_ORDER_BREAKS_SQL, ["obs_id"]),
    "rejected_records": (landings.rejected_records, landings.REJECTED_RECORDS_SQL, ["table_name", "record_id", "element"]),
    "revision_report": (landings.revision_report, landings.REVISION_REPORT_SQL, ["zone_id", "type", "month"]),
    "stream_winners": (landings.stream_winners, landings.STREAM_WINNERS_SQL, ["source", "zone_id", "timestamp"]),
}


@pytest.mark.parametrize("data_dir", data_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, data_dir):
    job, sql, keys = CASES[name]
    check(job(spark, data_dir), sql, data_dir, keys=keys)


@pytest.mark.parametrize("bits", [0, 2, 5, 20])
def test_order_breaks_on_block_borders_are_found(spark, bits):
    hours = [5, 6, 4, 4, 7, 2, 9, 9, 1, 3, 8, 0, 6, 6, 5]
    rows = [(10 + 3 * i, "AB"[i % 2 if i < 6 else 0], h) for i, h in enumerate(hours)]
    data = spark.createDataFrame(rows, "n long, zone_id string, h int").withColumn("timestamp", F.timestamp_seconds(F.col("h") * 3600)).repartition(4)
    expected, before = set(), {}
    for n, zone, h in rows:
        if zone in before and h < before[zone][1]:
            expected.add((n, *before[zone][:1], before[zone][1] - h))
        before[zone] = n, h
    assert {(r["n"], r["prev_n"], r["hours_back"]) for r in order_break_rows(data, "n", block_bits=bits).collect()} == expected


def test_every_grid_record_is_rejected_or_usable(spark, root_dir):
    data = os.path.join(root_dir, "odd")
    meant = spark.read.parquet(f"{data}/grid_obs.parquet").where("type IN ('D', 'DF')").count()
    usable = ingest.grid_records(spark, data).where("type IN ('D', 'DF') AND timestamp IS NOT NULL AND value IS NOT NULL").count()
    assert usable + landings.rejected_records(spark, data).where("table_name = 'grid_obs'").count() == meant


def test_stream_winners_hold_after_restart_replay_and_reversed_arrival(spark, root_dir, tmp_path):
    source, landing = os.path.join(root_dir, "sf0.001"), tmp_path / "landing"
    landing.mkdir()
    for name in ("zonal_prices", "weather_pages", "grid_late"):
        os.symlink(f"{source}/{name}.parquet", landing / f"{name}.parquet")
    grid = pq.read_table(f"{source}/grid_obs.parquet")
    half = grid.num_rows // 2
    root = f"{tmp_path}/streams"
    # The second half arrives first; the first half lands under another name before a restart.
    pq.write_table(grid.slice(half), landing / "grid_obs.parquet")
    landings.stream_winners(spark, str(landing), root)
    os.rename(landing / "grid_late.parquet", tmp_path / "held.parquet")
    pq.write_table(grid.slice(0, half), landing / "grid_late.parquet")
    found = landings.stream_winners(spark, str(landing), root)
    check(found, landings.STREAM_WINNERS_SQL, source, keys=["source", "zone_id", "timestamp"])
    check(landings.stream_winners(spark, str(landing), root), landings.STREAM_WINNERS_SQL, source, keys=["source", "zone_id", "timestamp"])


def test_stream_winners_cover_all_files_of_table_folders(spark, root_dir, tmp_path):
    source = os.path.join(root_dir, "sf0.001")
    store_in_folders(source, tmp_path, ["grid_obs", "zonal_prices", "weather_pages"])
    os.symlink(f"{source}/grid_late.parquet", tmp_path / "grid_late.parquet")  # tables of both kinds match one pattern
    check(landings.stream_winners(spark, str(tmp_path)), landings.STREAM_WINNERS_SQL, source, keys=["source", "zone_id", "timestamp"])
