"""Data validation and profiling.

Each check returns a table of findings (one row per zone and check) rather
than stopping at the first failure; ``strict`` variants raise on demand.
All checks are grouped aggregates (partial aggregation before the shuffle)
or one window over a zone's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.values import nan_to_null, parse_hour_period, parse_offset_time
from gridcast.schemas import KEY, SNAPSHOT_COLUMNS, SNAPSHOT_MEASURES, TS

PRICE = "price_per_mwh"
PROFILE_QUANTILES = (0.0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0)
SPIKE_THRESHOLDS = (100, 200, 500, 1000)


def hours_between(a: Column, b: Column) -> Column:
    """``b - a`` in hours, as a double."""
    return (F.unix_micros(b) - F.unix_micros(a)).cast("double") / F.lit(3.6e9)


def duplicate_counts(df: DataFrame, keys: Sequence[str] = (KEY,), ts: str = TS) -> DataFrame:
    """Rows, repeated keys and exact repeated rows per series (NULLs and NaNs compare equal)."""
    cols = [c for c in df.columns]
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct(F.col(ts))).alias("repeated_keys"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(c) for c in cols]))).alias("exact_repeats"),
    ).withColumn("unique_key", F.col("repeated_keys") == 0)


def continuity_breaks(df: DataFrame, keys: Sequence[str] = (KEY,), ts: str = TS) -> DataFrame:
    """Consecutive distinct timestamps of a series whose step is not exactly one hour."""
    d = df.select(*keys, ts).distinct()
    w = Window.partitionBy(*keys).orderBy(ts)
    d = d.withColumn("prev_timestamp", F.lag(ts).over(w))
    d = d.where(F.col("prev_timestamp").isNotNull()).withColumn(
        "step_hours", hours_between(F.col("prev_timestamp"), F.col(ts))
    )
    return d.where(F.col("step_hours") != 1.0).select(*keys, "prev_timestamp", ts, "step_hours")


def missingness(df: DataFrame, measures: Sequence[str] = SNAPSHOT_MEASURES, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """NULL (or NaN) count and percent per series and column, percent rounded half-even to 3 places."""
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(nan_to_null(F.col(m)).isNull()).alias(m) for m in measures],
    )
    long = agg.unpivot([*keys, "rows"], list(measures), "column_name", "nulls")
    return long.select(
        *keys,
        "column_name",
        "rows",
        "nulls",
        F.bround(F.lit(100.0) * F.col("nulls") / F.col("rows"), 3).alias("null_pct"),
    )


def price_profile(df: DataFrame, col: str = PRICE, keys: Sequence[str] = (KEY,), ts: str = TS) -> DataFrame:
    """Size, time range, missing percent, moments and exact quantiles of a price series.

    Series without a single price are left out (profiling them is an error).
    Exact ``percentile`` buffers one value per row of a series, bounded by
    the hours in its span.
    """
    v = nan_to_null(F.col(col))
    qs = F.percentile(v, F.array(*[F.lit(q) for q in PROFILE_QUANTILES]))
    names = ["p00", "p01", "p05", "p25", "p50", "p75", "p95", "p99", "p100"]
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.count(v).alias("_present"),
        (F.lit(100.0) * F.count_if(v.isNull()) / F.count(F.lit(1))).alias("missing_pct"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        qs.alias("_q"),
    )
    return out.where(F.col("_present") > 0).select(
        *keys,
        "rows",
        "first_ts",
        "last_ts",
        "missing_pct",
        "min",
        "max",
        "mean",
        "std",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(names)],
    )


def _distinct_steps(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Distinct timestamps per series with their row count and the step (hours) from the previous one.

    Repeated rows are counted first, with partial aggregation, so the window
    only ever sees one row per (series, timestamp).
    """
    d = df.groupBy(*keys, ts).agg(F.count(F.lit(1)).alias("_copies"))
    w = Window.partitionBy(*keys).orderBy(ts)
    return d.withColumn("_step", hours_between(F.lag(ts).over(w), F.col(ts)))


def gap_stats(df: DataFrame, keys: Sequence[str] = (KEY,), ts: str = TS, tolerance_hours: float = 1.01) -> DataFrame:
    """Largest step in hours (0 for a single row) and the number of steps above ``tolerance_hours``.

    Repeated timestamps count as 0-hour steps, which never raise the maximum
    above 0 or count as gaps.
    """
    return _distinct_steps(df, keys, ts).groupBy(*keys).agg(
        F.coalesce(F.max("_step"), F.lit(0.0)).alias("max_gap_hours"),
        F.count_if(F.col("_step") > tolerance_hours).alias("gaps"),
    )


def spike_counts(df: DataFrame, col: str = PRICE, keys: Sequence[str] = (KEY,), thresholds=SPIKE_THRESHOLDS) -> DataFrame:
    """Rows whose absolute price exceeds each threshold, strictly; NULL and NaN count in none."""
    v = F.abs(nan_to_null(F.col(col)))
    return df.groupBy(*keys).agg(*[F.count_if(v > t).alias(f"abs_gt_{t}") for t in thresholds])


def target_feasibility(df: DataFrame, col: str = PRICE, keys: Sequence[str] = (KEY,), ts: str = TS) -> DataFrame:
    """Rows whose next row's price is missing (the last row always is), count and percent per series.

    Series where two different rows share a timestamp give no row; identical
    repeats stay rows.  Per (series, timestamp) the copies are counted first:
    all but the last copy have an identical next row, and the last copy's
    next row is the next timestamp's.
    """
    measures = [c for c in df.columns if c not in (*keys, ts)]
    per_ts = df.groupBy(*keys, ts).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.count_distinct(F.struct(*[F.col(c) for c in measures])).alias("_versions"),
        F.first(col).alias("_p"),
    )
    w = Window.partitionBy(*keys).orderBy(ts)
    per_ts = per_ts.withColumn("_next", F.lead("_p").over(w))
    missing = F.when(F.col("_p").isNull(), F.col("_copies") - 1).otherwise(F.lit(0)) + F.when(
        F.col("_next").isNull(), 1
    ).otherwise(0)
    g = per_ts.groupBy(*keys).agg(
        F.sum("_copies").alias("rows"),
        F.sum(missing).alias("missing_target"),
        F.max("_versions").alias("_v"),
    )
    return g.where(F.col("_v") == 1).select(
        *keys,
        F.col("rows").cast("long").alias("rows"),
        F.col("missing_target").cast("long").alias("missing_target"),
        (F.lit(100.0) * F.col("missing_target") / F.col("rows")).alias("missing_pct"),
    )


def quality_flags(
    df: DataFrame,
    col: str = PRICE,
    keys: Sequence[str] = (KEY,),
    ts: str = TS,
    missing_pct_limit: float = 1.0,
    gap_hours: float = 1.01,
    tail_limit: float = 200.0,
) -> DataFrame:
    """Raised flags per series: duplicates, missing_gt_1pct, gaps, tail_gt_200."""
    v = nan_to_null(F.col(col))
    values = df.groupBy(*keys).agg(
        (F.count(F.lit(1)) > F.count_distinct(ts)).alias("duplicates"),
        (F.lit(100.0) * F.count_if(v.isNull()) / F.count(F.lit(1)) > missing_pct_limit).alias("missing_gt_1pct"),
        F.coalesce((F.percentile(v, 0.99) - F.percentile(v, 0.5)) > tail_limit, F.lit(False)).alias("tail_gt_200"),
    )
    steps = _distinct_steps(df, keys, ts).groupBy(*keys).agg(
        F.coalesce(F.max(F.col("_step") > gap_hours), F.lit(False)).alias("gaps")
    )
    agg = values.join(steps, list(keys))
    flags = ["duplicates", "missing_gt_1pct", "gaps", "tail_gt_200"]
    raised = F.array_compact(F.array(*[F.when(F.col(f), F.lit(f)) for f in flags]))
    return agg.select(*keys, F.explode(raised).alias("flag"))


def model_input_gaps(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Per series and input column, the number of missing (NULL or NaN) values; clean columns give no row."""
    agg = df.groupBy(*keys).agg(*[F.count_if(nan_to_null(F.col(c)).isNull()).alias(c) for c in columns])
    long = agg.unpivot(list(keys), list(columns), "column_name", "bad")
    return long.where(F.col("bad") > 0)


def require_complete_inputs(findings: DataFrame) -> DataFrame:
    """Strict mode: refuse to continue when any input column holds a missing value."""
    bad = findings.limit(5).collect()
    if bad:
        listed = ", ".join(f"{r['zone_id']}.{r['column_name']}={r['bad']}" for r in bad)
        raise ValueError(f"model inputs hold missing values: {listed}")
    return findings


VALIDATION_CHECKS = (
    ("duplicates", "fail"),
    ("continuity", "fail"),
    ("row_count", "warn"),
    ("negative_demand", "fail"),
    ("zero_demand", "warn"),
    ("temperature_range", "fail"),
    ("humidity_range", "fail"),
)


def check_columns(df: DataFrame, expected: Sequence[str] = SNAPSHOT_COLUMNS) -> list[tuple[str, str, str]]:
    """Missing expected columns fail, extra columns warn (schema only, no job)."""
    have = set(df.columns)
    out = [("missing_column", "fail", c) for c in expected if c not in have]
    out += [("extra_column", "warn", c) for c in df.columns if c not in set(expected)]
    return out


def validate_snapshot(
    df: DataFrame,
    keys: Sequence[str] = (KEY,),
    ts: str = TS,
    min_rows: int = 15000,
    max_rows: int = 20000,
) -> DataFrame:
    """Every value and structure check per series as ``(check, severity, violations, passed)`` rows.

    NULL passes every value rule.  One aggregate computes all value rules;
    continuity adds one window over the series' distinct timestamps.
    """
    d = df.select(*keys, ts, *[nan_to_null(F.col(c)).alias(c) for c in ("demand_mw", "temp_c", "humidity")])
    base = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        (F.count(F.lit(1)) - F.count_distinct(ts)).alias("duplicates"),
        F.count_if(F.col("demand_mw") < 0).alias("negative_demand"),
        F.count_if(F.col("demand_mw") == 0).alias("zero_demand"),
        F.count_if((F.col("temp_c") < -60) | (F.col("temp_c") > 60)).alias("temperature_range"),
        F.count_if((F.col("humidity") < 0) | (F.col("humidity") > 100)).alias("humidity_range"),
    ).withColumn(
        "row_count",
        F.when((F.col("_rows") < min_rows) | (F.col("_rows") > max_rows), 1).otherwise(0).cast("long"),
    )
    breaks = continuity_breaks(df, keys, ts).groupBy(*keys).agg(F.count(F.lit(1)).alias("continuity"))
    allc = base.join(breaks, list(keys), "left").fillna(0, subset=["continuity"])
    checks = [c for c, _ in VALIDATION_CHECKS]
    long = allc.select(*keys, *[F.col(c).cast("long").alias(c) for c in checks]).unpivot(
        list(keys), checks, "check", "violations"
    )
    sev = F.create_map(*[x for c, s in VALIDATION_CHECKS for x in (F.lit(c), F.lit(s))])
    return long.select(
        *keys,
        "check",
        sev[F.col("check")].alias("severity"),
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )


def grid_period_quality(grid_obs: DataFrame) -> DataFrame:
    """Raw grid records per zone: rows and unparseable periods."""
    bad = parse_hour_period("period").isNull()
    return grid_obs.groupBy(F.col("zone_id").alias("location")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad")
    ).select(F.lit("grid").alias("source"), "location", "rows", "bad")


def price_time_quality(prices: DataFrame) -> DataFrame:
    """Raw price rows per location: rows and time texts without a parseable UTC offset."""
    bad = parse_offset_time("time_text").isNull()
    return prices.groupBy(F.col("location_name").alias("location")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad")
    ).select(F.lit("price").alias("source"), "location", "rows", "bad")


def freshness(df: DataFrame, table_name: str, keys: Sequence[str] = (KEY,), ts: str = TS) -> DataFrame:
    """Row count and first and latest timestamp per series of one table."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")
    ).select(F.lit(table_name).alias("table_name"), *keys, "rows", "first_ts", "last_ts")


def hourly_coverage(df: DataFrame, table_name: str, keys: Sequence[str] = (KEY,), ts: str = TS) -> DataFrame:
    """Share of the hours between a series' first and last hour that are present in a table.

    ``expected_hours`` counts every hour from first to last inclusive;
    ``present_hours`` the distinct hours stored; repeats count once.
    """
    d = df.select(*keys, F.date_trunc("hour", ts).alias("_h")).distinct()
    g = d.groupBy(*keys).agg(
        F.min("_h").alias("first_ts"), F.max("_h").alias("last_ts"), F.count(F.lit(1)).alias("present_hours")
    )
    expected = (hours_between(F.col("first_ts"), F.col("last_ts")) + 1).cast("long")
    return g.select(
        F.lit(table_name).alias("table_name"),
        *keys,
        "first_ts",
        "last_ts",
        expected.alias("expected_hours"),
        "present_hours",
        (F.lit(100.0) * F.col("present_hours") / expected).alias("coverage_pct"),
    )


def order_breaks(df: DataFrame, order_col: str, keys: Sequence[str] = (KEY,), ts: str = TS) -> DataFrame:
    """Per series, the number of rows whose timestamp is earlier than the previous row's in stored order.

    ``order_col`` is the stored (arrival) order, e.g. a landing id; Spark has
    no row order of its own.
    """
    w = Window.partitionBy(*keys).orderBy(order_col)
    d = df.withColumn("_prev", F.lag(ts).over(w))
    return d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(ts) < F.col("_prev")).alias("decreases")
    ).withColumn("ordered", F.col("decreases") == 0)


def order_break_rows(df: DataFrame, order_col: str, keys: Sequence[str] = (KEY,), ts: str = TS, block_bits: int = 20) -> DataFrame:
    """Rows whose timestamp is earlier than that of the series' row before, with that row and the hours between.

    ``order_col`` holds distinct whole numbers in order of arrival.  Rows are
    compared within blocks of 2 to the power ``block_bits`` numbers, and the
    first of each block with the last of the block before, so a series of any
    length is spread over tasks.
    """
    block = [*keys, "_block"]
    rows = df.select(*keys, order_col, ts, F.shiftright(order_col, block_bits).alias("_block"))
    this = F.struct(F.col(order_col).alias("number"), F.col(ts).alias("time"))
    borders = rows.groupBy(*block).agg(F.max_by(this, order_col).alias("_last"))
    borders = borders.select(*block, F.lag("_last").over(Window.partitionBy(*keys).orderBy("_block")).alias("_before"))
    inside = F.lag(this).over(Window.partitionBy(*block).orderBy(order_col))
    found = rows.withColumn("_inside", inside).join(borders, block).withColumn("_previous", F.coalesce("_inside", "_before"))
    return found.where(F.col(ts) < F.col("_previous.time")).select(
        order_col,
        *keys,
        ts,
        F.col("_previous.number").alias(f"prev_{order_col}"),
        F.col("_previous.time").alias(f"prev_{ts}"),
        hours_between(F.col(ts), F.col("_previous.time")).cast("long").alias("hours_back"),
    )
