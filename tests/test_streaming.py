"""Streaming ingestion equals the batch fold, whatever the arrival order, and survives a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gridcast.plans import ingest as ig
from gridcast.streaming import ingest as st
from tests.conftest import store_in_folders
from tests.oracle import check


def _split(src: str, dst: str, name: str, parts: int, reverse: bool = False) -> list[str]:
    """Cut one landed table into ``parts`` files in a landing folder, in arrival order or reversed."""
    t = pq.read_table(src)
    n = t.num_rows
    step = (n + parts - 1) // parts
    chunks = [t.slice(i, step) for i in range(0, n, step)]
    if reverse:
        chunks = chunks[::-1]
    paths = []
    for i, c in enumerate(chunks):
        p = os.path.join(dst, f"{name}-{i:03d}.parquet")
        pq.write_table(c, p)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(p)
    return paths


def _landing(data_dir: str, parts: int, reverse: bool) -> str:
    d = tempfile.mkdtemp(prefix="landing-")
    for name in ("grid_obs", "zonal_prices", "weather_pages"):
        _split(os.path.join(data_dir, f"{name}.parquet"), d, name, parts, reverse)
    return d


def _landing_map(d: str) -> dict:
    return {"grid": (d, "grid_obs-*.parquet"), "price": (d, "zonal_prices-*.parquet"), "weather": (d, "weather_pages-*.parquet")}


def test_stream_equals_batch_in_reverse_order_and_after_restart(spark, root_dir):
    data_dir = os.path.join(root_dir, "odd")
    stored_grid = spark.read.parquet(os.path.join(data_dir, "grid_load.parquet"))
    stored_weather = spark.read.parquet(os.path.join(data_dir, "weather.parquet"))

    landing = _landing(data_dir, parts=4, reverse=True)
    root = tempfile.mkdtemp(prefix="stream-state-")
    first = {k: v for k, v in _landing_map(landing).items()}
    st.run_streams(spark, first, root, max_files=1)
    # A second run with the same checkpoints must not reprocess anything.
    st.run_streams(spark, first, root, max_files=1)
    grid, weather = st.materialize(spark, root, stored_grid, stored_weather)

    check(grid, ig.GRID_THEN_PRICE_SQL, data_dir, keys=["timestamp", "zone_id"])
    check(weather, ig.WEATHER_INGEST_SQL, data_dir, keys=["timestamp", "zone_id"])
    batches = st.run_log(spark, root).where("source = 'grid'").select("epoch").distinct().count()
    assert batches == 4


def test_stream_resumes_when_more_files_land(spark, root_dir):
    data_dir = os.path.join(root_dir, "sf0.001")
    stored_grid = spark.read.parquet(os.path.join(data_dir, "grid_load.parquet"))
    stored_weather = spark.read.parquet(os.path.join(data_dir, "weather.parquet"))
    full = _landing(data_dir, parts=3, reverse=False)
    partial = tempfile.mkdtemp(prefix="landing-part-")
    files = sorted(os.listdir(full))
    first_batch = [f for f in files if f.endswith("-000.parquet")]
    for f in first_batch:
        os.link(os.path.join(full, f), os.path.join(partial, f))
    root = tempfile.mkdtemp(prefix="stream-state-")
    st.run_streams(spark, _landing_map(partial), root)
    assert set(st.compact(spark, root)) == {"grid", "price", "weather"}
    for f in files:
        if f not in first_batch:
            os.link(os.path.join(full, f), os.path.join(partial, f))
    st.run_streams(spark, _landing_map(partial), root)
    grid, _ = st.materialize(spark, root, stored_grid, stored_weather)
    check(grid, ig.GRID_THEN_PRICE_SQL, data_dir, keys=["timestamp", "zone_id"])


def test_query_wrapper_equals_batch(spark, root_dir):
    data_dir = os.path.join(root_dir, "sf0.001")
    got = ig.hourly_ingest_stream(spark, data_dir)
    check(got, ig.GRID_THEN_PRICE_SQL, data_dir, keys=["timestamp", "zone_id"])


def test_tables_stored_as_folders_of_files_are_streamed_whole(spark, root_dir, tmp_path):
    data_dir = os.path.join(root_dir, "sf0.001")
    store_in_folders(data_dir, tmp_path, ["grid_obs", "zonal_prices", "weather_pages", "grid_load", "weather"])
    check(ig.hourly_ingest_stream(spark, str(tmp_path)), ig.GRID_THEN_PRICE_SQL, data_dir, keys=["timestamp", "zone_id"])


def test_continuous_streams_start_drain_and_stop(spark, root_dir):
    data_dir = os.path.join(root_dir, "sf0.001")
    landing = _landing(data_dir, parts=2, reverse=False)
    root = tempfile.mkdtemp(prefix="stream-state-")
    queries = st.start_streams(spark, _landing_map(landing), root, every="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    grid, _ = st.materialize(
        spark, root,
        spark.read.parquet(os.path.join(data_dir, "grid_load.parquet")),
        spark.read.parquet(os.path.join(data_dir, "weather.parquet")),
    )
    check(grid, ig.GRID_THEN_PRICE_SQL, data_dir, keys=["timestamp", "zone_id"])


def test_folding_batch_winners_in_any_order_equals_one_pass(spark):
    import datetime as dt
    import random

    from gridcast.operators import upsert as up
    from gridcast.sources import raw as rw

    for seed in (1, 2, 3):
        rnd = random.Random(seed)
        rows = []
        for obs in range(200):
            batch = rnd.randint(1, 6)
            rows.append((
                obs, batch, dt.datetime(2024, 1, 1 + batch % 3), "R", f"Z{rnd.randint(1, 2)}",
                rnd.randint(0, 1) * 5000, obs, f"2024-01-01T{rnd.randint(0, 3):02d}",
                rnd.choice(["D", "DF", "NG"]), rnd.choice([str(rnd.randint(1, 999)), "", "NaN", " 12 "]), "MWh",
            ))
        schema = ("obs_id long, batch_id long, fetched_at timestamp, respondent string, zone_id string, page_offset int, "
                  "position int, period string, type string, value string, value_units string")
        obs_df = spark.createDataFrame(rows, schema)
        one_pass = up.latest_grid_values(rw.demand_records(rw.parse_grid_records(obs_df, keep_respondent=True)))
        batches = sorted({r[1] for r in rows})
        rnd.shuffle(batches)
        cands = None
        for b in batches:
            c = st.grid_candidates(obs_df.where(f"batch_id = {b}"))
            cands = c if cands is None else st._grid_winners(cands.unionByName(c))
        folded = st._grid_winners(cands).groupBy("zone_id", "timestamp").agg(
            F.max_by("respondent", up.arrival_order()).alias("region")
        )
        assert folded.count() == one_pass.count()
        g = st._grid_winners(cands)
        for t in ("D", "DF"):
            a = {(r["zone_id"], r["timestamp"]): r["value"] for r in g.where(f"type = '{t}'").collect()}
            col = "demand_mw" if t == "D" else "demand_forecast_mw"
            b = {(r["zone_id"], r["timestamp"]): r[col] for r in one_pass.where(f"{col} IS NOT NULL").collect()}
            assert a == b, (seed, t)


def test_incremental_apply_to_month_tables_equals_batch(spark, root_dir):
    from gridcast.operators import upsert as up
    from gridcast.sources.sinks import store_by_month

    data_dir = os.path.join(root_dir, "sf0.01")
    full = _landing(data_dir, parts=3, reverse=True)
    partial = tempfile.mkdtemp(prefix="landing-part-")
    files = sorted(os.listdir(full))
    first = [f for f in files if f.endswith("-000.parquet")]
    for f in first:
        os.link(os.path.join(full, f), os.path.join(partial, f))
    root = tempfile.mkdtemp(prefix="stream-state-")
    grid_t, weather_t = f"{root}/grid_load", f"{root}/weather"
    store_by_month(spark.read.parquet(os.path.join(data_dir, "grid_load.parquet")).select(*up.GRID_COLUMNS), grid_t)
    store_by_month(spark.read.parquet(os.path.join(data_dir, "weather.parquet")).select(*up.WEATHER_COLUMNS), weather_t)

    st.run_streams(spark, _landing_map(partial), root)
    st.apply_to_tables(spark, root, grid_t, weather_t)
    for f in files:
        if f not in first:
            os.link(os.path.join(full, f), os.path.join(partial, f))
    st.run_streams(spark, _landing_map(partial), root)
    applied = st.apply_to_tables(spark, root, grid_t, weather_t)
    assert set(applied) == {"grid", "price", "weather"}
    assert st.apply_to_tables(spark, root, grid_t, weather_t) == {}

    check(spark.read.parquet(grid_t).select(*up.GRID_COLUMNS), ig.GRID_THEN_PRICE_SQL, data_dir, keys=["timestamp", "zone_id"])
    check(spark.read.parquet(weather_t).select(*up.WEATHER_COLUMNS), ig.WEATHER_INGEST_SQL, data_dir, keys=["timestamp", "zone_id"])


def test_materialize_with_a_source_that_never_landed(spark, root_dir):
    data_dir = os.path.join(root_dir, "sf0.001")
    landing = _landing(data_dir, parts=1, reverse=False)
    root = tempfile.mkdtemp(prefix="stream-state-")
    st.run_streams(spark, {"grid": (landing, "grid_obs-*.parquet")}, root)
    stored_weather = spark.read.parquet(os.path.join(data_dir, "weather.parquet"))
    grid, weather = st.materialize(spark, root, spark.read.parquet(os.path.join(data_dir, "grid_load.parquet")), stored_weather)
    check(grid, ig.GRID_INGEST_SQL, data_dir, keys=["timestamp", "zone_id"])
    assert weather.count() == stored_weather.dropDuplicates(["zone_id", "timestamp"]).count()
