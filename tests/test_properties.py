"""Properties of the feature frames on made-up series: no look-ahead, series independence."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd

from gridcast.operators import frames
from gridcast.operators.series import clean_snapshot
from gridcast.schemas import DEMAND_FEATURES, SNAPSHOT_COLUMNS

START = dt.datetime(2024, 3, 1)


def _snapshot(spark, zones: dict[str, list[float]]):
    """Made-up hourly snapshot rows; every zone starts at the same hour."""
    rows = []
    for z, values in zones.items():
        for i, v in enumerate(values):
            rows.append((START + dt.timedelta(hours=i), z, v, v, 40.0 + (i % 7), 5.0, 50.0, 3.0, 0.0))
    schema = ", ".join(f"{c} {'timestamp' if c == 'timestamp' else 'string' if c == 'zone_id' else 'double'}" for c in SNAPSHOT_COLUMNS)
    return spark.createDataFrame(rows, schema)


def _demand_features(df):
    return frames.demand_features(frames.demand_training_frame(clean_snapshot(df))).toPandas()


def _series(n: int, seed: int) -> list[float]:
    rnd = random.Random(seed)
    return [round(1000 + 200 * math.sin(i / 24 * 2 * math.pi) + rnd.uniform(-50, 50), 1) for i in range(n)]


def test_changing_a_later_row_leaves_earlier_features_alone(spark):
    base = _series(420, 1)
    changed = list(base)
    changed[400] = base[400] + 500.0
    a = _demand_features(_snapshot(spark, {"Z": base})).set_index("timestamp")
    b = _demand_features(_snapshot(spark, {"Z": changed})).set_index("timestamp")
    cut = START + dt.timedelta(hours=400)
    cols = list(DEMAND_FEATURES)
    pd.testing.assert_frame_equal(a.loc[a.index < cut, cols], b.loc[b.index < cut, cols])


def test_adding_a_series_or_repartitioning_changes_nothing_else(spark):
    alone = _demand_features(_snapshot(spark, {"A": _series(300, 2)}))
    both_df = _snapshot(spark, {"A": _series(300, 2), "B": _series(300, 3)}).repartition(5)
    both = _demand_features(both_df)
    got = both[both["zone_id"] == "A"].sort_values("timestamp").reset_index(drop=True)
    pd.testing.assert_frame_equal(alone.sort_values("timestamp").reset_index(drop=True), got)
