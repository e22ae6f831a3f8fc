"""Decision jobs: fixed columns against reference SQL, wording rules, bundle layout."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gridcast.plans import decisions as dp
from tests.conftest import data_dirs
from tests.oracle import check

CASES = {
    "thresholds": (dp.zone_thresholds, dp.ZONE_THRESHOLDS_SQL, ["zone_id"], []),
    "insights": (dp.peak_hours, dp.PEAK_HOURS_SQL, ["zone_id"], ["explanation"]),
    "top_peaks": (dp.forecast_top_peaks, dp.FORECAST_TOP_PEAKS_SQL, ["zone_id", "rank"], []),
    "regime": (dp.next_hour_regime, dp.NEXT_HOUR_REGIME_SQL, ["zone_id"], ["regime_reason"]),
    "volatility": (dp.volatility_report, dp.VOLATILITY_REPORT_SQL, ["zone_id"], ["volatility_reason"]),
    "recommendations": (dp.zone_recommendations, dp.ZONE_RECOMMENDATIONS_SQL, ["zone_id", "slot"], ["message", "why"]),
    "price_hours": (dp.price_hour_profile, dp.PRICE_HOUR_PROFILE_SQL, ["zone_id", "local_hour"], []),
}


@pytest.fixture(scope="module")
def sf01(root_dir):
    return os.path.join(root_dir, "sf0.01")


@pytest.mark.parametrize("data_dir", data_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
@pytest.mark.parametrize("name", sorted(CASES))
def test_fixed_columns_match_reference_sql(spark, name, data_dir):
    job, sql, keys, text = CASES[name]
    check(job(spark, data_dir).drop(*text), sql, data_dir, keys=keys)


def test_price_messages_mention_price_and_demand_ones_do_not(spark, sf01):
    rows = dp.zone_recommendations(spark, sf01).collect()
    assert rows
    for r in rows:
        has_price = "price" in r["message"].lower()
        assert has_price == r["type"].startswith("price"), r


def test_volatility_reason_says_unavailable_without_spread(spark, sf01):
    for r in dp.volatility_report(spark, sf01).collect():
        if r["std"] is None or r["std"] == 0:
            assert "unavailable" in r["volatility_reason"]
            assert r["volatility_flag"] is False


def test_forecast_bundle_is_ordered_and_written(spark, sf01):
    df = dp.forecast_bundle(spark, sf01)
    rows = df.collect()
    assert rows
    for r in rows:
        ts = [p["forecast_ts"] for p in r["demand_24h"]]
        assert ts == sorted(ts) and len(ts) <= 24
        assert len(r["price_1h"]) <= 1
    assert "forecasts_only_" in df.inputFiles()[0]


def test_decision_bundle_has_one_document_per_zone(spark, sf01):
    df = dp.decision_bundle(spark, sf01)
    n = df.count()
    assert n == df.select("zone_id").distinct().count() > 0
    first = df.where(F.size("recommendations") > 0).first()
    assert first is not None
    assert first["recommendations"][0]["type"] in ("demand_peak", "demand_normal")
    assert "/bundle_" in df.inputFiles()[0]


def test_decision_document_agrees_with_the_standalone_jobs(spark, sf01):
    docs = {r["zone_id"]: r for r in dp.decision_bundle_frame(spark, sf01).collect()}
    th = {r["zone_id"]: r for r in dp.zone_thresholds(spark, sf01).collect()}
    ins = {r["zone_id"]: r for r in dp.peak_hours(spark, sf01).collect()}
    reg = {r["zone_id"]: r for r in dp.next_hour_regime(spark, sf01).collect()}
    vol = {r["zone_id"]: r for r in dp.volatility_report(spark, sf01).collect()}
    recs = {}
    for r in dp.zone_recommendations(spark, sf01).orderBy("zone_id", "slot").collect():
        recs.setdefault(r["zone_id"], []).append(r["type"])
    assert th and set(th) <= set(docs)
    for z, d in docs.items():
        if z in th:
            assert d["thresholds"]["price_p99"] == th[z]["price_p99"]
            assert list(d["insights"]["demand"]["peak_hours"]) == list(ins[z]["peak_hours"])
        if z in reg:
            assert d["insights"]["price"]["regime"] == reg[z]["regime"]
            assert d["insights"]["price"]["volatility_flag"] == vol[z]["volatility_flag"]
        assert [x["type"] for x in d["recommendations"]] == recs.get(z, [])


def test_decision_fields_equal_the_separate_jobs(spark, root_dir):
    data = os.path.join(root_dir, "sf0.01")
    fields = {r.zone_id: r for r in dp.decision_fields(spark, data).collect()}
    regimes = {r.zone_id: r.regime for r in dp.next_hour_regime(spark, data).collect()}
    peaks = {}
    for row in dp.forecast_top_peaks(spark, data).orderBy("rank").collect():
        peaks.setdefault(row.zone_id, []).append(row.forecast_ts)
    assert fields
    for zone, row in fields.items():
        assert row.regime == regimes[zone]
        assert row.top_peaks == peaks.get(zone, [])
        assert len(row.recommendation_types) == len(row.severities) > 0
        assert row.peak_hours == [p.forecast_ts for p in row.demand_24h if p.yhat_demand_mw >= row.demand_p95]
