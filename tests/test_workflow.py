"""The hourly workflow adds to one log and to tables kept by month."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from gridcast.plans import ingest, refresh, workflow
from gridcast.schemas import GRID_COLUMNS, WEATHER_COLUMNS
from tests.conftest import data_dirs
from tests.oracle import assert_same, check, duck


@pytest.mark.parametrize("data_dir", data_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_runs_add_to_the_log_and_repeat_the_tables(spark, data_dir, tmp_path):
    stored = duck(data_dir).execute("SELECT * FROM ingestion_runs").fetchdf()
    store = str(tmp_path / "store")
    first = workflow.hourly_ingest_run(spark, data_dir, store).orderBy("id").toPandas()
    assert_same(first.iloc[: len(stored)], stored, keys=["id"])
    new = first.iloc[len(stored) :]
    top = int(stored["id"].max())
    assert new["id"].tolist() == [top + 1, top + 2, top + 3] and new["run_ts"].is_monotonic_increasing
    assert new["step_name"].tolist() == ["weather_latest", "grid_latest", "price_latest"]
    count = lambda sql: duck(data_dir).execute(f"SELECT count(*) FROM (SELECT DISTINCT zone_id, timestamp FROM ({sql}))").fetchall()[0][0]
    usable = f"SELECT * FROM ({ingest.GRID_RECORDS_SQL}) WHERE timestamp IS NOT NULL AND value IS NOT NULL AND type IN ('D', 'DF')"
    assert new["message"].tolist()[:2] == [f"upserted {count(sql)} rows" for sql in (ingest.WEATHER_HOURS_SQL, usable)]

    check(spark.read.parquet(f"{store}/weather").select(*WEATHER_COLUMNS), ingest.WEATHER_INGEST_SQL, data_dir, keys=["timestamp", "zone_id"])
    second = workflow.hourly_ingest_run(spark, data_dir, store).orderBy("id").toPandas()
    assert_same(second.iloc[: len(first)], first, keys=["id"])
    assert len(second) == len(first) + 3 and second["message"].tolist()[-3:] == new["message"].tolist()
    check(spark.read.parquet(f"{store}/grid_load").select(*GRID_COLUMNS), ingest.GRID_THEN_PRICE_SQL, data_dir, keys=["timestamp", "zone_id"])


def test_failed_step_is_logged_with_its_error(spark, root_dir, tmp_path):
    source = os.path.join(root_dir, "sf0.001")
    for table in ("grid_load", "weather", "ingestion_runs", "weather_pages"):
        os.symlink(f"{source}/{table}.parquet", tmp_path / f"{table}.parquet")
    with pytest.raises(AnalysisException):
        workflow.hourly_ingest_run(spark, str(tmp_path), f"{tmp_path}/store")
    last = spark.read.parquet(f"{tmp_path}/store/ingestion_runs").orderBy("id").collect()[-2:]
    assert [(r["step_name"], r["status"]) for r in last] == [("weather_latest", "success"), ("grid_latest", "error")]
    assert last[1]["message"] is None and "grid_obs" in last[1]["error_text"]


def test_second_build_replaces_what_readers_of_the_feature_table_see(spark, root_dir):
    counts = []
    for name in ("sf0.01", "sf0.001"):
        counts.append((ingest.hourly_feature_table(spark, os.path.join(root_dir, name)).count(), spark.table(ingest.FEATURE_TABLE).count()))
    assert counts[0][0] == counts[0][1] != counts[1][1] == counts[1][0]


@pytest.mark.parametrize("data_dir", data_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_refreshed_features_say_what_changed(spark, data_dir):
    found = refresh.feature_refresh(spark, data_dir)
    check(found, refresh.FEATURE_REFRESH_SQL, data_dir, keys=["zone_id", "timestamp"])
    assert found.where("change <> 'removed'").count() == spark.table(ingest.FEATURE_TABLE).count()
    assert found.where("change <> 'same'").count() > 0
    new = spark.table(ingest.FEATURE_TABLE)
    assert refresh.feature_changes(new, new).where("change <> 'same'").count() == 0
