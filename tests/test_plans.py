"""Physical plan shape of key jobs: shuffles, joins and filters pushed to the scan."""

from __future__ import annotations

import os

import pytest

from gridcast.plans import decisions, ingest, modelling, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf01(root_dir):
    return os.path.join(root_dir, "sf0.01")


@pytest.mark.parametrize(
    "job, exchanges",
    [
        (modelling.demand_feature_frame, 2),
        (modelling.price_feature_frame, 2),
        (decisions.decision_bundle_frame, 2),
        (decisions.zone_thresholds, 2),
        (quality.gap_report, 2),
        (ingest.merged_grid, 2),
        (ingest.merged_weather, 2),
    ],
    ids=lambda v: getattr(v, "__name__", str(v)),
)
def test_shuffle_count(spark, sf01, job, exchanges):
    p = _plan(job(spark, sf01))
    assert p.count("Exchange hashpartitioning") == exchanges, p


def test_decisions_need_no_join(spark, sf01):
    assert "Join" not in _plan(decisions.decision_bundle_frame(spark, sf01))


def test_time_window_filter_reaches_the_scan(spark, sf01):
    p = _plan(modelling.snapshot_window(spark, sf01))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in p, p
    assert "Exchange" not in p


def test_naive_backtest_cleans_the_snapshot_once(spark, sf01):
    p = _plan(modelling.naive_fold_metrics(spark, sf01))
    assert p.count("FileScan") == 1 and p.count("Exchange hashpartitioning") == 2 and "Join" not in p, p
