"""CSV records with faults are kept apart, not lost."""

from __future__ import annotations

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from gridcast.sources.tables import read_csv_records

SCHEMA = StructType([StructField("timestamp", TimestampType()), StructField("zone_id", StringType()), StructField("mw", DoubleType())])


def test_good_and_bad_records_together_are_all_lines(spark, tmp_path):
    lines = [
        "mw,zone_id,timestamp", "1.5,A,2024-01-31 23:00:00+00:00", ",B,2024-02-01 00:00:00+01:00", "3,C", "4,D,2024-01-01 00:00:00+00:00,x",
        "5,E,unknown", '6,"F, ""x""\n y ",2024-01-01 00:00:00+00:00', "x7,G,2024-01-01 00:00:00+00:00", "8,H,",
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines) + "\n")
    found = read_csv_records(spark, f"{tmp_path}/in.csv", SCHEMA, f"{tmp_path}/bad")
    rows = sorted(((r["zone_id"], r["timestamp"] and r["timestamp"].isoformat(), r["mw"], r["error"]) for r in found.collect()), key=str)
    assert rows == sorted(
        [
            ("A", "2024-01-31T23:00:00", 1.5, None), ("B", "2024-01-31T23:00:00", None, None), (None, None, None, "fields"),
            (None, None, None, "fields"), (None, None, None, "timestamp"), ('F, "x"\n y ', "2024-01-01T00:00:00", 6.0, None),
            ("G", "2024-01-01T00:00:00", None, None), ("H", None, 8.0, None),
        ],
        key=str,
    )
    assert sorted(r["value"] for r in spark.read.text(f"{tmp_path}/bad").collect()) == ["3,C", "4,D,2024-01-01 00:00:00+00:00,x", "5,E,unknown"]


def test_missing_column_is_an_error(spark, tmp_path):
    (tmp_path / "in.csv").write_text("mw,zone\n1,A\n")
    with pytest.raises(ValueError, match="zone_id"):
        read_csv_records(spark, f"{tmp_path}/in.csv", SCHEMA)
