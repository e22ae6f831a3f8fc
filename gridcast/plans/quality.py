"""Validation and profiling jobs over the snapshot and the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import quality as qc
from gridcast.plans import oracle_sql as q
from gridcast.plans.common import SNAPSHOT
from gridcast.schemas import KEY, SNAPSHOT_MEASURES, TS
from gridcast.session import run_dir, use_utc, write_and_reload
from gridcast.sources.tables import file_checksums, read_table, table_path, without_nan


def _snap(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, SNAPSHOT)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated zone-hours after the first occurrence, and exact repeated rows, per zone."""
    return qc.duplicate_counts(_snap(spark, data_dir))


def continuity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every break in a zone's hourly sequence."""
    return qc.continuity_breaks(_snap(spark, data_dir))


def missingness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL (or NaN) count and percent per snapshot measure and zone."""
    return qc.missingness(_snap(spark, data_dir))


def price_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone price profile: size, time range, missing percent, moments and exact quantiles."""
    return qc.price_profile(_snap(spark, data_dir))


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest step between consecutive snapshot rows and the number of steps over 1.01 hours, per zone."""
    return qc.gap_stats(_snap(spark, data_dir))


def spike_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per zone whose absolute price exceeds 100, 200, 500 and 1000."""
    return qc.spike_counts(_snap(spark, data_dir))


def target_feasibility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per zone that cannot get a next-row price target, and their percent."""
    return qc.target_feasibility(without_nan(_snap(spark, data_dir)))


def quality_flag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raised price data quality flags per zone: duplicates, missing over 1%, gaps, wide upper tail."""
    return qc.quality_flags(_snap(spark, data_dir))


def model_input_report(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Model input columns holding missing values per zone; ``strict`` refuses to go on if any."""
    found = qc.model_input_gaps(_snap(spark, data_dir), SNAPSHOT_MEASURES)
    return qc.require_complete_inputs(found) if strict else found


def timestamp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparseable time texts in the raw grid records and price rows, per source and location."""
    use_utc(spark)
    return qc.grid_period_quality(read_table(spark, data_dir, "grid_obs")).unionByName(
        qc.price_time_quality(read_table(spark, data_dir, "zonal_prices"))
    )


def freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and first and latest hour per stored table and zone."""
    use_utc(spark)
    parts = [qc.freshness(read_table(spark, data_dir, t), t) for t in ("hourly_snapshot", "grid_load", "weather")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly coverage per stored table and zone: present hours against the hours between first and last."""
    use_utc(spark)
    parts = [qc.hourly_coverage(read_table(spark, data_dir, t), t) for t in ("hourly_snapshot", "grid_load", "weather")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 of each frozen snapshot file."""
    path = table_path(data_dir, SNAPSHOT)
    return file_checksums(spark, path)


def snapshot_validation(spark: SparkSession, data_dir: str, write_reports: bool = True) -> DataFrame:
    """Validate the snapshot per zone; all findings are reported, not only the first.

    Alongside the per-zone findings, a one-row summary is written with the
    overall verdict (fail if any fail-severity check has violations or an
    expected column is missing), rows, time range and zone count, and a table
    with the checksum of each file.  A missing column is an error, raised once all findings are
    written; without zone or time there are none to write.
    """
    snap = _snap(spark, data_dir)
    columns = qc.check_columns(snap)
    missing = [c for _, severity, c in columns if severity == "fail"]
    error = ValueError(f"snapshot lacks expected columns {missing}")
    if {KEY, TS} & set(missing):
        raise error
    findings = qc.validate_snapshot(snap.withColumns({c: F.lit(None).cast("double") for c in missing}) if missing else snap)
    if not write_reports:
        if missing:
            raise error
        return findings
    base = run_dir(spark, "validate_snapshot")
    findings = write_and_reload(findings, f"{base}/findings")
    snapshot_checksums(spark, data_dir).write.mode("overwrite").parquet(f"{base}/checksums")
    verdict = findings.agg(
        F.when(F.lit(bool(missing)) | (F.max(F.when((F.col("severity") == "fail") & ~F.col("passed"), 1)) == 1), "fail")
        .otherwise("pass")
        .alias("verdict")
    )
    shape = snap.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(TS).alias("first_ts"),
        F.max(TS).alias("last_ts"),
        F.count_distinct(KEY).alias("zones"),
    )
    extra = [c for kind, sev, c in columns if kind == "extra_column"]
    summary = (
        verdict.crossJoin(shape)
        .withColumn("extra_columns", F.array(*[F.lit(c) for c in extra]).cast("array<string>"))
        .withColumn("missing_columns", F.array(*[F.lit(c) for c in missing]).cast("array<string>"))
    )
    summary.write.mode("overwrite").parquet(f"{base}/summary")
    if missing:
        raise error
    return findings


# Reference SQL (DuckDB over the stored tables) stating what each job returns.

DUPLICATE_REPORT_SQL = q.with_ctes(
    q.SNAPSHOT_NO_NAN,
    """SELECT zone_id, count(*) AS rows, count(*) - count(DISTINCT timestamp) AS repeated_keys,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM snap s2 WHERE s2.zone_id = s.zone_id)) AS exact_repeats,
  count(*) = count(DISTINCT timestamp) AS unique_key
FROM snap s GROUP BY zone_id""",
)

CONTINUITY_REPORT_SQL = """WITH d AS (SELECT DISTINCT zone_id, timestamp FROM hourly_snapshot),
l AS (SELECT zone_id, lag(timestamp) OVER (PARTITION BY zone_id ORDER BY timestamp) AS prev_timestamp, timestamp FROM d)
SELECT zone_id, prev_timestamp, timestamp,
  (epoch_us(timestamp) - epoch_us(prev_timestamp)) / 3600000000.0 AS step_hours
FROM l WHERE prev_timestamp IS NOT NULL AND timestamp - prev_timestamp <> INTERVAL 1 HOUR"""

MISSINGNESS_REPORT_SQL = q.with_ctes(
    q.SNAPSHOT_NO_NAN
    + ",\nlong AS (UNPIVOT (SELECT zone_id, "
    + ", ".join(f"CASE WHEN {m} IS NULL THEN 1 ELSE 0 END AS {m}" for m in q.MEASURES)
    + " FROM snap) ON "
    + ", ".join(q.MEASURES)
    + " INTO NAME column_name VALUE is_missing)",
    """SELECT zone_id, column_name, count(*) AS rows, sum(is_missing) AS nulls,
  round_even(100.0 * sum(is_missing) / count(*), 3) AS null_pct
FROM long GROUP BY zone_id, column_name""",
)

PRICE_PROFILE_REPORT_SQL = q.with_ctes(
    q.SNAPSHOT_NO_NAN,
    """SELECT zone_id, count(*) AS rows, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
  100.0 * count(*) FILTER (WHERE price_per_mwh IS NULL) / count(*) AS missing_pct,
  min(price_per_mwh) AS min, max(price_per_mwh) AS max, avg(price_per_mwh) AS mean,
  stddev_samp(price_per_mwh) AS std,
  quantile_cont(price_per_mwh, 0.0) AS p00, quantile_cont(price_per_mwh, 0.01) AS p01,
  quantile_cont(price_per_mwh, 0.05) AS p05, quantile_cont(price_per_mwh, 0.25) AS p25,
  quantile_cont(price_per_mwh, 0.5) AS p50, quantile_cont(price_per_mwh, 0.75) AS p75,
  quantile_cont(price_per_mwh, 0.95) AS p95, quantile_cont(price_per_mwh, 0.99) AS p99,
  quantile_cont(price_per_mwh, 1.0) AS p100
FROM snap GROUP BY zone_id HAVING count(price_per_mwh) > 0""",
)

GAP_REPORT_SQL = """WITH s AS (
  SELECT zone_id, (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY zone_id ORDER BY timestamp)))
         / 3600000000.0 AS step
  FROM hourly_snapshot
)
SELECT zone_id, coalesce(max(step), 0.0) AS max_gap_hours, count(*) FILTER (WHERE step > 1.01) AS gaps
FROM s GROUP BY zone_id"""

SPIKE_REPORT_SQL = q.with_ctes(
    q.SNAPSHOT_NO_NAN,
    "SELECT zone_id, "
    + ", ".join(f"count(*) FILTER (WHERE abs(price_per_mwh) > {t}) AS abs_gt_{t}" for t in (100, 200, 500, 1000))
    + " FROM snap GROUP BY zone_id",
)

TARGET_FEASIBILITY_REPORT_SQL = q.with_ctes(
    q.SNAPSHOT_NO_NAN
    + """,
conflict AS (SELECT zone_id FROM (SELECT DISTINCT * FROM snap) GROUP BY zone_id, timestamp HAVING count(*) > 1),
kept AS (SELECT * FROM snap WHERE zone_id NOT IN (SELECT zone_id FROM conflict)),
nxt AS (SELECT zone_id, lead(price_per_mwh) OVER (PARTITION BY zone_id ORDER BY timestamp) AS next_price FROM kept)""",
    """SELECT zone_id, count(*) AS rows, count(*) FILTER (WHERE next_price IS NULL) AS missing_target,
  100.0 * count(*) FILTER (WHERE next_price IS NULL) / count(*) AS missing_pct
FROM nxt GROUP BY zone_id""",
)

QUALITY_FLAG_REPORT_SQL = q.with_ctes(
    q.SNAPSHOT_NO_NAN
    + """,
st AS (
  SELECT *, (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY zone_id ORDER BY timestamp)))
         / 3600000000.0 AS step
  FROM snap
),
z AS (
  SELECT zone_id, count(*) > count(DISTINCT timestamp) AS duplicates,
    100.0 * count(*) FILTER (WHERE price_per_mwh IS NULL) / count(*) > 1 AS missing_gt_1pct,
    coalesce(max(step) > 1.01, false) AS gaps,
    coalesce(quantile_cont(price_per_mwh, 0.99) - quantile_cont(price_per_mwh, 0.5) > 200, false) AS tail_gt_200
  FROM st GROUP BY zone_id
)""",
    """SELECT zone_id, flag FROM (
  SELECT zone_id, 'duplicates' AS flag FROM z WHERE duplicates
  UNION ALL SELECT zone_id, 'missing_gt_1pct' FROM z WHERE missing_gt_1pct
  UNION ALL SELECT zone_id, 'gaps' FROM z WHERE gaps
  UNION ALL SELECT zone_id, 'tail_gt_200' FROM z WHERE tail_gt_200
)""",
)

MODEL_INPUT_REPORT_SQL = q.with_ctes(
    q.SNAPSHOT_NO_NAN
    + ",\nlong AS (UNPIVOT (SELECT zone_id, "
    + ", ".join(f"CASE WHEN {m} IS NULL THEN 1 ELSE 0 END AS {m}" for m in q.MEASURES)
    + " FROM snap) ON "
    + ", ".join(q.MEASURES)
    + " INTO NAME column_name VALUE is_missing)",
    "SELECT zone_id, column_name, sum(is_missing) AS bad FROM long GROUP BY zone_id, column_name HAVING sum(is_missing) > 0",
)

TIMESTAMP_REPORT_SQL = """SELECT 'grid' AS source, zone_id AS location, count(*) AS rows,
  count(*) FILTER (WHERE period IS NULL OR NOT regexp_full_match(period, '\\d{4}-\\d{2}-\\d{2}T\\d{2}')
                   OR try_strptime(period, '%Y-%m-%dT%H') IS NULL) AS bad
FROM grid_obs GROUP BY zone_id
UNION ALL
SELECT 'price', location_name, count(*),
  count(*) FILTER (WHERE time_text IS NULL
                   OR NOT regexp_full_match(time_text, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?[+-]\\d{2}:\\d{2}')
                   OR try_strptime(replace(time_text, 'T', ' '), '%Y-%m-%d %H:%M:%S%z') IS NULL)
FROM zonal_prices GROUP BY location_name"""

FRESHNESS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, zone_id, count(*) AS rows, min(timestamp) AS first_ts, max(timestamp) AS last_ts "
    f"FROM {t} GROUP BY zone_id"
    for t in ("hourly_snapshot", "grid_load", "weather")
)

_VALIDATION_VALUES = """z AS (
  SELECT zone_id, count(*) AS rows, count(*) - count(DISTINCT timestamp) AS duplicates,
    count(*) FILTER (WHERE demand_mw < 0) AS negative_demand,
    count(*) FILTER (WHERE demand_mw = 0) AS zero_demand,
    count(*) FILTER (WHERE temp_c < -60 OR temp_c > 60) AS temperature_range,
    count(*) FILTER (WHERE humidity < 0 OR humidity > 100) AS humidity_range
  FROM snap GROUP BY zone_id
),
d AS (SELECT DISTINCT zone_id, timestamp FROM snap),
br AS (
  SELECT zone_id, count(*) FILTER (WHERE prev IS NOT NULL AND timestamp - prev <> INTERVAL 1 HOUR) AS continuity
  FROM (SELECT zone_id, timestamp, lag(timestamp) OVER (PARTITION BY zone_id ORDER BY timestamp) AS prev FROM d)
  GROUP BY zone_id
),
allc AS (
  SELECT z.*, br.continuity, CAST(CASE WHEN rows < 15000 OR rows > 20000 THEN 1 ELSE 0 END AS BIGINT) AS row_count
  FROM z JOIN br USING (zone_id)
)"""

SNAPSHOT_VALIDATION_SQL = q.with_ctes(
    q.SNAPSHOT_NO_NAN + ",\n" + _VALIDATION_VALUES,
    " UNION ALL ".join(
        f"SELECT zone_id, '{c}' AS check, '{s}' AS severity, CAST({c} AS BIGINT) AS violations, {c} = 0 AS passed FROM allc"
        for c, s in qc.VALIDATION_CHECKS
    ),
)

COVERAGE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, zone_id, min(h) AS first_ts, max(h) AS last_ts,
  CAST((epoch(max(h)) - epoch(min(h))) / 3600 + 1 AS BIGINT) AS expected_hours, count(*) AS present_hours,
  100.0 * count(*) / ((epoch(max(h)) - epoch(min(h))) / 3600 + 1) AS coverage_pct
FROM (SELECT DISTINCT zone_id, date_trunc('hour', timestamp) AS h FROM {t}) GROUP BY zone_id"""
    for t in ("hourly_snapshot", "grid_load", "weather")
)
