"""Validation and profiling jobs against reference SQL."""

from __future__ import annotations

import pytest

from gridcast.plans import quality as qp
from tests.oracle import check


def test_strict_model_inputs_refuse(spark, root_dir):
    import os

    with pytest.raises(ValueError, match="missing values"):
        qp.model_input_report(spark, os.path.join(root_dir, "sf0.01"), strict=True)


def test_checksum_is_sha256_of_file(spark, root_dir):
    import hashlib
    import os

    d = os.path.join(root_dir, "sf0.001")
    row = qp.snapshot_checksums(spark, d).first()
    with open(os.path.join(d, "hourly_snapshot.parquet"), "rb") as fh:
        assert row["sha256"] == hashlib.sha256(fh.read()).hexdigest()


def test_validation_summary_has_verdict_shape_and_checksums(spark, root_dir):
    import os

    d = os.path.join(root_dir, "sf0.01")
    findings = qp.snapshot_validation(spark, d)
    base = findings.inputFiles()[0].rsplit("/findings/", 1)[0]
    s = spark.read.parquet(f"{base}/summary").first()
    failing = findings.where("severity = 'fail' AND NOT passed").count()
    assert s["verdict"] == ("fail" if failing else "pass")
    assert s["rows"] == spark.read.parquet(os.path.join(d, "hourly_snapshot.parquet")).count()
    assert s["zones"] > 0
    assert [len(r["sha256"]) for r in spark.read.parquet(f"{base}/checksums").collect()] == [64]


def test_missing_column_fails_after_findings_are_written(spark, tmp_path):
    import glob

    from gridcast.session import shared_dir

    spark.sql("SELECT timestamp'2024-01-01 00:00:00' AS timestamp, 'A' AS zone_id, -1D AS demand_mw").write.parquet(f"{tmp_path}/hourly_snapshot.parquet")
    folders = f"{shared_dir(spark)}/gridcast/validate_snapshot/*/summary"
    before = set(glob.glob(folders))
    with pytest.raises(ValueError, match="humidity"):
        qp.snapshot_validation(spark, str(tmp_path))
    (written,) = set(glob.glob(folders)) - before
    row = spark.read.parquet(written).first()
    assert row.verdict == "fail" and "humidity" in row.missing_columns
    findings = spark.read.parquet(written.replace("summary", "findings"))
    assert findings.where("check = 'negative_demand'").first().violations == 1
