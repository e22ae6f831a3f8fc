"""Modelling-input jobs: training frames, feature frames, splits and baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.values import utc_ts
from gridcast.operators import frames
from gridcast.operators.metrics import error_aggs, error_sums, metrics_from_sums
from gridcast.operators.series import edge_rows, rolling_mean, series_window
from gridcast.operators.splits import (
    fold_months,
    last_timestamp,
    monthly_fold_bounds,
    parse_utc,
    python_round_count,
    split_by_cutoff,
    split_by_fraction,
)
from gridcast.plans import oracle_sql as q
from gridcast.plans.common import clean, demand_frame, price_frame, snapshot
from gridcast.schemas import DEMAND_TARGET, KEY, PRICE_TARGET, SNAPSHOT_COLUMNS, TS
from gridcast.session import run_dir, write_and_reload

FIRST_TRAIN_END = "2024-01-31 23:00:00"
TRAIN_END = "2024-01-20 23:00:00"
VAL_END = "2024-01-25 23:00:00"

DEMAND_FRAME_COLUMNS = list(SNAPSHOT_COLUMNS) + [DEMAND_TARGET]


def demand_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone-hour labelled with demand 24 rows ahead (zero demand as missing)."""
    return demand_frame(spark, data_dir).select(*DEMAND_FRAME_COLUMNS)


def price_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand training frame plus the next row's price, rows with price and target only."""
    return price_frame(spark, data_dir).select(*DEMAND_FRAME_COLUMNS, PRICE_TARGET)


def calendar_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand frame with New York calendar parts as sin/cos and a weekend flag."""
    return frames.calendar_features(demand_frame(spark, data_dir))


def demand_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-feature demand frame: calendar, demand lags and guarded rolling statistics, complete rows only."""
    return frames.demand_features(demand_frame(spark, data_dir))


def price_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price frame with price lags and guarded rolling statistics; rows lacking a new feature dropped."""
    return frames.price_features(price_training(spark, data_dir))


def cutoff_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean zone-hour labelled train, val or test by the two time cutoffs."""
    d = clean(spark, data_dir).select(KEY, TS)
    return split_by_cutoff(d, TRAIN_END, VAL_END).select(KEY, TS, "split")


def fraction_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's rows labelled by position: last 20% test, last 10% of the rest val."""
    d = clean(spark, data_dir).select(KEY, TS)
    return split_by_fraction(d).select(KEY, TS, "split")


def snapshot_window(
    spark: SparkSession, data_dir: str, start: str = "2024-01-08 00:00:00", end: str = "2024-01-14 23:00:00"
) -> DataFrame:
    """Snapshot rows in a closed time window, repeats kept; the filter reaches the Parquet scan."""
    d = snapshot(spark, data_dir)
    return d.where(F.col(TS).between(utc_ts(start), utc_ts(end))).select(*SNAPSHOT_COLUMNS)


def last_rows(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    """The last ``n`` rows of each zone's clean series."""
    return edge_rows(clean(spark, data_dir), n).select(*SNAPSHOT_COLUMNS)


def seasonal_naive_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Demand in 24 rows equals demand now', scored per zone against the 24-row target."""
    d = demand_frame(spark, data_dir)
    return d.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("demand_mw").isNull()).alias("null_pred"),
        *error_aggs(DEMAND_TARGET, "demand_mw"),
    )


def _last_fifth(d: DataFrame) -> DataFrame:
    """Rows in the last ``round(0.2 n)`` of each zone's frame (half to even)."""
    w = series_window()
    n = F.count(F.lit(1)).over(Window.partitionBy(KEY))
    d = d.withColumn("_rn", F.row_number().over(w)).withColumn("_n", n)
    k = python_round_count(F.col("_n").cast("double") * F.lit(0.2))
    return d.where(F.col("_rn") > F.col("_n") - k).drop("_rn", "_n")


def persistence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour price = this hour's price, on the last 20% of each zone's price frame."""
    t = _last_fifth(price_frame(spark, data_dir))
    aggs = error_aggs(PRICE_TARGET, "price_per_mwh")
    return t.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(TS).alias("start_ts"),
        F.max(TS).alias("end_ts"),
        aggs[1],
        aggs[2],
    )


def rolling_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour price = mean of the last 24 prices (computed before the split), last 20% scored."""
    p = price_frame(spark, data_dir)
    p = p.withColumn("pred_rollmean_24", rolling_mean("price_per_mwh", 24, series_window()))
    t = _last_fifth(p)
    return t.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"), *error_aggs(PRICE_TARGET, "pred_rollmean_24"))


def naive_split_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal naive error per zone and time-cutoff split."""
    d = split_by_cutoff(demand_frame(spark, data_dir), TRAIN_END, VAL_END)
    a = error_aggs(DEMAND_TARGET, "demand_mw")
    return d.groupBy(KEY, "split").agg(
        F.count(F.lit(1)).alias("total"),
        a[0].alias("evaluated"),
        a[1],
        a[2],
    ).select(KEY, "split", "total", "evaluated", (F.col("total") - F.col("evaluated")).alias("dropped"), "mae", "rmse")


def fold_bounds(spark: SparkSession, data_dir: str, first_train_end: str = FIRST_TRAIN_END) -> list[tuple]:
    """Monthly folds from ``first_train_end`` to the month of the snapshot's last hour."""
    last = last_timestamp(snapshot(spark, data_dir).select(TS))
    return monthly_fold_bounds(parse_utc(first_train_end), last)


def monthly_folds(spark: SparkSession, data_dir: str, first_train_end: str = FIRST_TRAIN_END) -> DataFrame:
    """The expanding monthly fold table."""
    from gridcast.operators.splits import folds_frame

    return folds_frame(spark, fold_bounds(spark, data_dir, first_train_end))


def naive_fold_metrics(spark: SparkSession, data_dir: str, first_train_end: str = FIRST_TRAIN_END) -> DataFrame:
    """Per zone and fold: train/test/eval row counts and the seasonal naive MAE and RMSE.

    The snapshot is cleaned once and reduced to sums per zone and month; folds
    only combine those (test = one month, train = all earlier months), so the
    cost does not grow with the number of folds.  Rows without a target count
    nowhere, but keep their zone in the report.
    """
    d = frames.demand_training_frame(clean(spark, data_dir), keep_unlabelled=True)
    per_month = d.groupBy(KEY, F.date_trunc("month", TS).alias("month")).agg(
        F.count(DEMAND_TARGET).alias("rows"), *error_sums(DEMAND_TARGET, "demand_mw")
    )
    folds = fold_months(per_month, fold_bounds(spark, data_dir, first_train_end))
    counts = {name: F.coalesce(F.col(f"test.{name}"), F.lit(0)).cast("long") for name in ("rows", "eval_rows")}
    return folds.select(
        KEY,
        "train_end",
        "test_start",
        "test_end",
        "train_rows",
        counts["rows"].alias("test_rows"),
        counts["eval_rows"].alias("eval_rows"),
        (counts["rows"] - counts["eval_rows"]).alias("dropped_eval_rows"),
        *metrics_from_sums("test.eval_rows", "test.sum_abs_err", "test.sum_sq_err"),
    )


def naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly expanding backtest of the seasonal naive forecast; the fold report is written."""
    out = naive_fold_metrics(spark, data_dir)
    return write_and_reload(out, f"{run_dir(spark, 'backtest_naive')}/folds")


def summarise_folds(folds: DataFrame) -> DataFrame:
    """Mean, median and max of per-fold MAE and RMSE over folds with metrics (unweighted)."""
    f = folds.where(F.col("mae").isNotNull())
    return f.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("folds"),
        F.avg("mae").alias("mae_mean"),
        F.median("mae").alias("mae_median"),
        F.max("mae").alias("mae_max"),
        F.avg("rmse").alias("rmse_mean"),
        F.median("rmse").alias("rmse_median"),
        F.max("rmse").alias("rmse_max"),
    )


def naive_backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and max of the per-fold seasonal-naive MAE and RMSE per zone."""
    return summarise_folds(naive_fold_metrics(spark, data_dir))




def feature_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole modelling-input job: validate, then write every frame as a table and report sizes.

    Validation findings are written first.  Each frame is written and the
    next one is built from the written table, so lineage stays short.  Rows
    dropped by each step are written as a report; the job returns the row
    count per frame and zone.
    """
    from gridcast.operators.quality import validate_snapshot

    base = out_dir or run_dir(spark, "feature_build")
    raw = snapshot(spark, data_dir)
    validate_snapshot(raw).write.mode("overwrite").parquet(f"{base}/validation")
    demand = write_and_reload(frames.demand_training_frame(clean(spark, data_dir)), f"{base}/demand_training")
    written = {
        "demand_training": demand,
        "calendar": write_and_reload(frames.calendar_features(demand), f"{base}/calendar"),
        "demand_features": write_and_reload(frames.demand_features(demand), f"{base}/demand_features"),
    }
    price = write_and_reload(frames.price_training_frame(demand), f"{base}/price_training")
    written["price_features"] = write_and_reload(frames.price_features(price), f"{base}/price_features")
    sizes = None
    for name, df in written.items():
        part = df.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("frame"), KEY, "rows")
        sizes = part if sizes is None else sizes.unionByName(part)
    counts = {"snapshot": raw.count(), "price_training": price.count()}
    counts.update({k: v.count() for k, v in written.items()})
    steps = [
        ("demand target", "snapshot", "demand_training"),
        ("calendar", "demand_training", "calendar"),
        ("demand lags and rolling", "demand_training", "demand_features"),
        ("price target", "demand_training", "price_training"),
        ("price lags and rolling", "price_training", "price_features"),
    ]
    drops = [(st, counts[a], counts[b], counts[a] - counts[b]) for st, a, b in steps]
    spark.createDataFrame(drops, "step string, rows_in long, rows_out long, dropped long").write.mode(
        "overwrite"
    ).parquet(f"{base}/dropped_rows")
    return write_and_reload(sizes, f"{base}/sizes")


# Reference SQL (DuckDB over the stored tables) stating what each job returns.

DEMAND_TRAINING_SQL = q.with_ctes(
    q.DEMAND_FRAME,
    "SELECT timestamp, zone_id, demand_mw, demand_forecast_mw, price_per_mwh, temp_c, humidity, wind_speed, "
    "precipitation, target_demand_mw_t_plus_24h FROM demand",
)

PRICE_TRAINING_SQL = q.with_ctes(
    q.PRICE_FRAME,
    "SELECT timestamp, zone_id, demand_mw, demand_forecast_mw, price_per_mwh, temp_c, humidity, wind_speed, "
    "precipitation, target_demand_mw_t_plus_24h, target_price_per_mwh_t_plus_1 FROM price",
)

CALENDAR_FEATURES_SQL = q.with_ctes(
    q.DEMAND_FRAME,
    f"SELECT timestamp, zone_id, target_demand_mw_t_plus_24h, demand_mw,\n  {q.calendar()}\nFROM demand",
)

DEMAND_FEATURES_SQL = q.with_ctes(q.DEMAND_FEATURES, "SELECT * FROM feat")

_PRICE_NEW = {
    **{f"price_lag_{k}": f"lag(price_per_mwh, {k}) {q.over()}" for k in (1, 2, 3, 6, 24)},
    **{f"price_roll_mean_{n}": q.rolling("price_per_mwh", n) for n in (3, 6, 24)},
    **{f"price_roll_std_{n}": q.rolling("price_per_mwh", n, "stddev_samp") for n in (6, 24)},
}

PRICE_FEATURES_SQL = q.with_ctes(
    q.PRICE_FRAME
    + ",\npf AS (SELECT *, "
    + ", ".join(f"{e} AS {c}" for c, e in _PRICE_NEW.items())
    + " FROM price)",
    "SELECT * FROM pf WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in _PRICE_NEW),
)

CUTOFF_SPLITS_SQL = q.with_ctes(
    q.CLEAN_SNAPSHOT,
    """SELECT zone_id, timestamp,
  CASE WHEN timestamp <= TIMESTAMPTZ '2024-01-20 23:00:00+00' THEN 'train'
       WHEN timestamp <= TIMESTAMPTZ '2024-01-25 23:00:00+00' THEN 'val' ELSE 'test' END AS split
FROM clean""",
)

FRACTION_SPLITS_SQL = q.with_ctes(
    q.CLEAN_SNAPSHOT
    + """,
numbered AS (
  SELECT zone_id, timestamp, row_number() OVER (PARTITION BY zone_id ORDER BY timestamp) AS rn,
         count(*) OVER (PARTITION BY zone_id) AS n
  FROM clean
),
sized AS (SELECT *, n - CAST(round_even(CAST(n AS DOUBLE) * 0.2, 0) AS BIGINT) AS m FROM numbered)""",
    """SELECT zone_id, timestamp,
  CASE WHEN rn > m THEN 'test'
       WHEN rn > m - CAST(round_even(CAST(m AS DOUBLE) * 0.1, 0) AS BIGINT) THEN 'val' ELSE 'train' END AS split
FROM sized""",
)

SNAPSHOT_WINDOW_SQL = q.with_ctes(
    q.SNAPSHOT_NO_NAN,
    "SELECT * FROM snap WHERE timestamp BETWEEN TIMESTAMPTZ '2024-01-08 00:00:00+00' "
    "AND TIMESTAMPTZ '2024-01-14 23:00:00+00'",
)

LAST_ROWS_SQL = q.with_ctes(
    q.CLEAN_SNAPSHOT,
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY timestamp DESC) AS rn "
    "FROM clean) WHERE rn <= 24",
)

SEASONAL_NAIVE_SQL = q.with_ctes(
    q.DEMAND_FRAME,
    """SELECT zone_id, count(*) AS rows, count(*) FILTER (WHERE demand_mw IS NULL) AS null_pred,
  count(demand_mw - target_demand_mw_t_plus_24h) AS eval_rows,
  avg(abs(demand_mw - target_demand_mw_t_plus_24h)) AS mae,
  sqrt(avg((demand_mw - target_demand_mw_t_plus_24h) ^ 2)) AS rmse
FROM demand GROUP BY zone_id""",
)

_LAST_FIFTH = """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY timestamp) AS rn,
         count(*) OVER (PARTITION BY zone_id) AS n
  FROM priced
),
test AS (SELECT * FROM numbered WHERE rn > n - CAST(round_even(CAST(n AS DOUBLE) * 0.2, 0) AS BIGINT))"""

PERSISTENCE_SCORES_SQL = q.with_ctes(
    q.PRICE_FRAME + ",\npriced AS (SELECT * FROM price)" + _LAST_FIFTH,
    """SELECT zone_id, count(*) AS rows, min(timestamp) AS start_ts, max(timestamp) AS end_ts,
  avg(abs(price_per_mwh - target_price_per_mwh_t_plus_1)) AS mae,
  sqrt(avg((price_per_mwh - target_price_per_mwh_t_plus_1) ^ 2)) AS rmse
FROM test GROUP BY zone_id""",
)

ROLLING_MEAN_SCORES_SQL = q.with_ctes(
    q.PRICE_FRAME
    + f",\npriced AS (SELECT *, {q.rolling('price_per_mwh', 24)} AS pred FROM price)"
    + _LAST_FIFTH,
    """SELECT zone_id, count(*) AS rows, count(pred - target_price_per_mwh_t_plus_1) AS eval_rows,
  avg(abs(pred - target_price_per_mwh_t_plus_1)) AS mae,
  sqrt(avg((pred - target_price_per_mwh_t_plus_1) ^ 2)) AS rmse
FROM test GROUP BY zone_id""",
)

NAIVE_SPLIT_SCORES_SQL = q.with_ctes(
    q.DEMAND_FRAME
    + """,
labelled AS (
  SELECT *, CASE WHEN timestamp <= TIMESTAMPTZ '2024-01-20 23:00:00+00' THEN 'train'
                 WHEN timestamp <= TIMESTAMPTZ '2024-01-25 23:00:00+00' THEN 'val' ELSE 'test' END AS split
  FROM demand
)""",
    """SELECT zone_id, split, count(*) AS total, count(demand_mw - target_demand_mw_t_plus_24h) AS evaluated,
  count(*) - count(demand_mw - target_demand_mw_t_plus_24h) AS dropped,
  avg(abs(demand_mw - target_demand_mw_t_plus_24h)) AS mae,
  sqrt(avg((demand_mw - target_demand_mw_t_plus_24h) ^ 2)) AS rmse
FROM labelled GROUP BY zone_id, split""",
)

MONTHLY_FOLDS_SQL = """WITH last AS (SELECT date_trunc('month', max(timestamp)) AS last_month FROM hourly_snapshot),
months AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2024-02-01 00:00:00+00', last_month, INTERVAL 1 MONTH)) AS test_start
  FROM last
)
SELECT CAST(row_number() OVER (ORDER BY test_start) AS INTEGER) AS fold_no,
  test_start - INTERVAL 1 HOUR AS train_end, test_start,
  test_start + INTERVAL 1 MONTH - INTERVAL 1 HOUR AS test_end
FROM months"""

_NAIVE_FOLD_CTES = (
    q.DEMAND_FRAME
    + """,
folds AS (
  SELECT test_start, test_start - INTERVAL 1 HOUR AS train_end, test_start + INTERVAL 1 MONTH - INTERVAL 1 HOUR AS test_end
  FROM (SELECT unnest(generate_series(TIMESTAMPTZ '2024-02-01 00:00:00+00',
         (SELECT date_trunc('month', max(timestamp)) FROM hourly_snapshot), INTERVAL 1 MONTH)) AS test_start)
),
zones AS (SELECT DISTINCT zone_id FROM clean),
grid AS (SELECT * FROM zones CROSS JOIN folds)"""
)

_NAIVE_FOLD_BODY = """SELECT g.zone_id, g.train_end, g.test_start, g.test_end,
  (SELECT count(*) FROM demand d WHERE d.zone_id = g.zone_id AND d.timestamp <= g.train_end) AS train_rows,
  (SELECT count(*) FROM demand d WHERE d.zone_id = g.zone_id AND d.timestamp BETWEEN g.test_start AND g.test_end) AS test_rows,
  (SELECT count(demand_mw - target_demand_mw_t_plus_24h) FROM demand d
    WHERE d.zone_id = g.zone_id AND d.timestamp BETWEEN g.test_start AND g.test_end) AS eval_rows,
  (SELECT count(*) - count(demand_mw - target_demand_mw_t_plus_24h) FROM demand d
    WHERE d.zone_id = g.zone_id AND d.timestamp BETWEEN g.test_start AND g.test_end) AS dropped_eval_rows,
  (SELECT avg(abs(demand_mw - target_demand_mw_t_plus_24h)) FROM demand d
    WHERE d.zone_id = g.zone_id AND d.timestamp BETWEEN g.test_start AND g.test_end) AS mae,
  (SELECT sqrt(avg((demand_mw - target_demand_mw_t_plus_24h) ^ 2)) FROM demand d
    WHERE d.zone_id = g.zone_id AND d.timestamp BETWEEN g.test_start AND g.test_end) AS rmse
FROM grid g"""

NAIVE_FOLD_METRICS_SQL = q.with_ctes(_NAIVE_FOLD_CTES, _NAIVE_FOLD_BODY)

NAIVE_BACKTEST_SUMMARY_SQL = q.with_ctes(
    _NAIVE_FOLD_CTES + ",\nfm AS (" + _NAIVE_FOLD_BODY + ")",
    """SELECT zone_id, count(*) AS folds, avg(mae) AS mae_mean, median(mae) AS mae_median, max(mae) AS mae_max,
  avg(rmse) AS rmse_mean, median(rmse) AS rmse_median, max(rmse) AS rmse_max
FROM fm WHERE mae IS NOT NULL GROUP BY zone_id""",
)

_FRAME_SIZES = ",\n".join(
    [
        q.DEMAND_FEATURES.replace("WITH ", ""),
        """plab AS (
  SELECT *, lead(price_per_mwh, 1) OVER (PARTITION BY zone_id ORDER BY timestamp) AS target_price_per_mwh_t_plus_1
  FROM demand
),
price AS (SELECT * FROM plab WHERE price_per_mwh IS NOT NULL AND target_price_per_mwh_t_plus_1 IS NOT NULL)""",
        "pf AS (SELECT *, " + ", ".join(f"{e} AS {c}" for c, e in _PRICE_NEW.items()) + " FROM price)",
        "pfk AS (SELECT * FROM pf WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in _PRICE_NEW) + ")",
    ]
)

FEATURE_BUILD_SQL = q.with_ctes(
    _FRAME_SIZES,
    """SELECT 'demand_training' AS frame, zone_id, count(*) AS rows FROM demand GROUP BY zone_id
UNION ALL SELECT 'calendar', zone_id, count(*) FROM demand GROUP BY zone_id
UNION ALL SELECT 'demand_features', zone_id, count(*) FROM feat GROUP BY zone_id
UNION ALL SELECT 'price_features', zone_id, count(*) FROM pfk GROUP BY zone_id""",
)
