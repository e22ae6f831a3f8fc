"""Stored bundle readers against reference SQL, and the three layouts on made-up bodies."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from gridcast.plans import bundles as bp
from gridcast.sources import bundles as bd
from tests.conftest import data_dirs
from tests.oracle import check

CASES = {
    "latest": (bp.latest_bundle, bp.LATEST_BUNDLE_SQL, ["zone_id"]),
    "flatten": (bp.flattened_demand, bp.FLATTENED_DEMAND_SQL, ["bundle_id", "ts_utc", "demand_mw"]),
    "headlines": (bp.headlines, bp.HEADLINES_SQL, ["bundle_id"]),
    "kpis": (bp.dashboard_kpis, bp.DASHBOARD_KPIS_SQL, ["zone_id"]),
}


@pytest.mark.parametrize("data_dir", data_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, data_dir):
    job, sql, keys = CASES[name]
    check(job(spark, data_dir), sql, data_dir, keys=keys)


def test_three_layouts_and_bad_points(spark):
    # Made-up bundle bodies, one per layout, plus a truncated one.
    full = {
        "forecasts": {
            "demand_24h": [
                {"forecast_ts": "2024-01-01 05:00:00", "yhat_demand_mw": 10.5},
                {"forecast_ts": "2024-01-01T06:00:00+01:00", "yhat_demand_mw": "n/a"},
            ],
            "price_1h": [{"yhat_price_per_mwh": 42.0}],
        },
        "recommendations": [{"message": "Load normal"}, {"message": "PRICE high"}],
    }
    older = {"forecasts": {"demand_24h": {"points": [{"forecast_ts": "2024-01-01T07:00:00+01:00", "yhat_demand_mw": 7}]},
                           "price_1h": {"yhat_price_per_mwh": 30}}}
    only = {"demand_forecast": {"forecast_ts": ["2024-01-01 08:00:00", "bad"], "yhat_demand_mw": [8.0, 9.0]},
            "price_forecast": [{"yhat_price_per_mwh": 20.0}]}
    rows = [(1, json.dumps(full)), (2, json.dumps(older)), (3, json.dumps(only)), (4, json.dumps(full)[:40])]
    df = spark.createDataFrame(rows, "bundle_id long, body string")
    docs = bd.parse_documents(df)
    got = {
        r["bundle_id"]: r
        for r in docs.select(
            "bundle_id", bd.demand_points(F.col("doc")).alias("pts"), bd.next_price(F.col("doc")).alias("p"),
            bd.headline(F.col("doc")).alias("h"),
        ).collect()
    }
    assert set(got) == {1, 2, 3}
    assert [(str(p["ts_utc"]), p["demand_mw"]) for p in got[1]["pts"]] == [("2024-01-01 05:00:00", 10.5)]
    assert [(str(p["ts_utc"]), p["demand_mw"]) for p in got[2]["pts"]] == [("2024-01-01 06:00:00", 7.0)]
    assert [(str(p["ts_utc"]), p["demand_mw"]) for p in got[3]["pts"]] == [("2024-01-01 08:00:00", 8.0)]
    assert [got[i]["p"] for i in (1, 2, 3)] == [42.0, 30.0, 20.0]
    assert got[1]["h"] == "PRICE high"
    assert got[2]["h"] == "No recommendation available"


def test_bundle_files_pick_newest_by_modification_time(spark):
    import os
    import tempfile

    d = tempfile.mkdtemp(prefix="bundles-")
    # Made-up bundle files: the older stamp in the name is the newer file.
    docs = {
        "bundle_20240102T000000Z.json": ({"zone_id": "Z", "generated_at_utc": "2024-01-02T00:00:00+00:00"}, 1_700_000_000),
        "bundle_20240101T000000Z.json": ({"zone_id": "Z", "generated_at_utc": "2024-01-01T00:00:00+00:00"}, 1_700_000_500),
        "forecasts_only_20240103T000000Z.json": ({"zone_id": "Z"}, 1_700_001_000),
    }
    for name, (body, mtime) in docs.items():
        path = os.path.join(d, name)
        with open(path, "w") as fh:
            json.dump(body, fh, indent=2)
        os.utime(path, (mtime, mtime))
    files = bd.bundle_files(spark, d)
    assert files.count() == 3
    latest = bd.latest_per_zone(files).collect()
    assert [r["file_name"] for r in latest] == ["bundle_20240101T000000Z.json"]


def test_written_decision_bundles_read_back_for_the_dashboard(spark, root_dir):
    import os

    from gridcast.plans import decisions as dp

    d = os.path.join(root_dir, "sf0.01")
    written = dp.decision_bundle(spark, d)
    folder = written.inputFiles()[0].rsplit("/", 1)[0]
    files = bd.bundle_files(spark, folder, glob="part-*.json", one_per_line=True).withColumn(
        "file_name", F.lit("bundle_20240101T000000Z.json")
    )
    latest = bd.latest_per_zone(files)
    assert latest.count() == written.count()
    docs = bd.parse_documents(latest)
    got = {
        r["zone_id"]: r
        for r in docs.select(
            "zone_id",
            F.array_max(F.transform(bd.demand_points(F.col("doc")), lambda p: p["demand_mw"])).alias("peak"),
            bd.next_price(F.col("doc")).alias("price"),
            bd.headline(F.col("doc")).alias("headline"),
        ).collect()
    }
    for r in written.collect():
        z = got[r["zone_id"]]
        assert z["peak"] == max(p["yhat_demand_mw"] for p in r["forecasts"]["demand_24h"])
        price = r["forecasts"]["price_1h"]
        assert z["price"] == (price[0]["yhat_price_per_mwh"] if price else None)
        if r["recommendations"]:
            assert "price" in z["headline"].lower()
