"""Decision jobs: thresholds, insights, recommendations and the per-zone bundles.

The forecasts here are the baseline ones the decision layer is specified
with: demand for the next 24 hours equals each of the last 24 hours, and the
next hour's price is the mean of the last 24 prices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import decisions as dc
from gridcast.plans import oracle_sql as q
from gridcast.plans.common import clean
from gridcast.schemas import KEY
from gridcast.session import run_dir

FORECAST_POINT = "struct<feature_ts:timestamp,forecast_ts:timestamp,yhat_demand_mw:double>"
PRICE_POINT = "struct<feature_ts:timestamp,forecast_ts:timestamp,yhat_price_per_mwh:double>"


def zone_insights(spark: SparkSession, data_dir: str, vol_k: float = 2.0, peak_level: str = "p95") -> DataFrame:
    """The per-zone summary with every insight column; one exchange on the zone."""
    return dc.with_insights(dc.zone_summary(clean(spark, data_dir), vol_k=vol_k), peak_level)


def zone_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone demand p90/p95 and price p95/p99 with the volatility multiplier."""
    return dc.thresholds(dc.zone_summary(clean(spark, data_dir)))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hours reaching each zone's demand p95, in time order, with an explanation."""
    return dc.demand_insights(zone_insights(spark, data_dir))


def forecast_top_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest hours of each zone's 24-hour demand forecast."""
    return dc.top_peaks(dc.zone_summary(clean(spark, data_dir)))


def next_hour_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's next-hour price forecast classified as spike, high or normal."""
    return dc.price_regime(zone_insights(spark, data_dir))


def volatility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each zone's next-hour price jumps more than vol_k recent standard deviations."""
    return dc.volatility(zone_insights(spark, data_dir))


def zone_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three ordered recommendations per zone from peaks, regime and volatility."""
    return dc.recommendations(zone_insights(spark, data_dir))


def price_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical daily price shape per zone: mean and exact median price per local hour of day.

    Hours are New York local time, the clock that flexible load follows.
    ``rank_cheapest`` orders a zone's hours by mean price (1 = cheapest,
    ties by hour), the shape price advice points to when it suggests moving
    flexible use.
    """
    from pyspark.sql import Window

    from gridcast.functions.calendar import calendar_parts

    c = clean(spark, data_dir).where(F.col("price_per_mwh").isNotNull())
    hour = calendar_parts("timestamp")["hour"]
    g = c.groupBy(KEY, hour.alias("local_hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("price_per_mwh").alias("mean_price"),
        F.median("price_per_mwh").alias("median_price"),
    )
    w = Window.partitionBy(KEY).orderBy(F.col("mean_price").asc(), F.col("local_hour").asc())
    return g.withColumn("rank_cheapest", F.row_number().over(w))


def _stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def write_bundles(df: DataFrame, spark: SparkSession, job: str, prefix: str) -> DataFrame:
    """Write one JSON document per zone (one per line) under a UTC-stamped name; NULL fields are kept.

    Documents share part files rather than getting a folder per zone, which
    would mean millions of small files for millions of meters.
    """
    path = f"{run_dir(spark, job)}/{prefix}_{_stamp()}.json"
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(df.schema).json(path)


def _price_list(z: DataFrame) -> Column:
    item = F.struct(F.col("last_ts").alias("feature_ts"), F.col("forecast_ts"), F.col("recent_mean").alias("yhat_price_per_mwh"))
    return F.when(F.col("recent_mean").isNotNull(), F.array(item)).otherwise(F.array().cast(f"array<{PRICE_POINT}>"))


def forecast_bundle_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per zone: generation time, the ordered 24-hour demand forecast and the next-hour price."""
    z = dc.zone_summary(clean(spark, data_dir)).withColumn("forecast_ts", F.col("last_ts") + F.expr("INTERVAL 1 HOURS"))
    return z.select(KEY, F.current_timestamp().alias("generated_at_utc"), "demand_24h", _price_list(z).alias("price_1h"))


def forecast_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast bundle, written as JSON under a stamped name and read back."""
    return write_bundles(forecast_bundle_frame(spark, data_dir), spark, "forecast_bundle", "forecasts_only")


def decision_bundle_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole decision document per zone as nested columns, from one summary row per zone."""
    z = zone_insights(spark, data_dir)
    evidence = F.struct(
        "peak_level", "threshold_mw", "peak_hours", "forecast_ts", "predicted_price", "regime",
        "volatility_flag", "last_observed_ts", "last_observed_price",
    )
    recs = F.when(
        F.col("has_thresholds") & F.col("recent_mean").isNotNull(),
        F.transform(dc.rules(), lambda r: F.struct(r["type"].alias("type"), r["severity"].alias("severity"),
                                                     r["message"].alias("message"), r["why"].alias("why"),
                                                     evidence.alias("evidence"))),
    )
    tops = F.slice(
        F.array_sort(
            F.transform("demand_24h", lambda p: F.struct((-p["yhat_demand_mw"]).alias("k"), p["forecast_ts"].alias("ts"),
                                                         p["yhat_demand_mw"].alias("yhat_demand_mw")))
        ),
        1,
        3,
    )
    has_price = F.col("recent_mean").isNotNull()
    return z.select(
        KEY,
        F.current_timestamp().alias("generated_at_utc"),
        F.struct(
            F.col("last_ts").alias("demand_feature_ts_max_utc"),
            F.col("last_ts").alias("price_feature_ts_max_utc"),
            F.array(F.array_min(F.transform("demand_24h", lambda p: p["forecast_ts"])),
                    F.array_max(F.transform("demand_24h", lambda p: p["forecast_ts"]))).alias("demand_forecast_window_utc"),
            F.when(has_price, F.col("forecast_ts")).alias("price_forecast_ts_utc"),
        ).alias("as_of"),
        F.struct(
            F.lit(True).alias("frozen_snapshot"),
            F.lit("Forecasts are made from a frozen snapshot; the forecast hours may already be in it.").alias("statement"),
            F.lit("Feature times are the last stored hours; forecast times are feature times plus the horizon.").alias(
                "note_on_alignment"
            ),
        ).alias("limitations"),
        F.when(F.col("has_thresholds"), F.struct("demand_p90", "demand_p95", "price_p95", "price_p99", "vol_k")).alias("thresholds"),
        F.struct(F.col("demand_24h").alias("demand_24h"), _price_list(z).alias("price_1h")).alias("forecasts"),
        F.struct(
            F.when(
                F.col("has_thresholds"),
                F.struct(
                    "threshold_mw", "peak_level", "peak_hours",
                    F.transform(tops, lambda t: F.struct(t["ts"].alias("ts"), t["yhat_demand_mw"].alias("yhat_demand_mw"))).alias("top_peaks"),
                    "explanation",
                ),
            ).alias("demand"),
            F.when(
                F.col("has_thresholds") & has_price,
                F.struct(
                    "forecast_ts", "predicted_price", "regime", "regime_reason", "volatility_flag", "volatility_reason",
                    "last_observed_ts", "last_observed_price",
                    F.concat_ws(" ", "regime_reason", "volatility_reason").alias("explanation"),
                ),
            ).alias("price"),
        ).alias("insights"),
        F.coalesce(recs, F.array().cast(
            "array<struct<type:string,severity:string,message:string,why:string,evidence:"
            "struct<peak_level:string,threshold_mw:double,peak_hours:array<timestamp>,forecast_ts:timestamp,"
            "predicted_price:double,regime:string,volatility_flag:boolean,last_observed_ts:timestamp,last_observed_price:double>>>"
        )).alias("recommendations"),
    )


def decision_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision document's values per zone as flat columns, without texts, for zones with thresholds and a price forecast."""
    documents = decision_bundle_frame(spark, data_dir).where("thresholds IS NOT NULL AND insights.price IS NOT NULL")
    return documents.select(
        KEY,
        "thresholds.*",
        F.coalesce("forecasts.demand_24h", F.array()).alias("demand_24h"),
        F.col("insights.price.forecast_ts").alias("price_forecast_ts"),
        "insights.price.predicted_price",
        F.coalesce("insights.demand.peak_hours", F.array()).alias("peak_hours"),
        F.coalesce("insights.demand.top_peaks.ts", F.array()).alias("top_peaks"),
        "insights.price.regime",
        "insights.price.volatility_flag",
        F.col("recommendations.type").alias("recommendation_types"),
        F.col("recommendations.severity").alias("severities"),
    )


def decision_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole decision job: one nested document per zone, written under a stamped name."""
    return write_bundles(decision_bundle_frame(spark, data_dir), spark, "decision_bundle", "bundle")


# Reference SQL (DuckDB over the stored tables) for the fixed columns of each job.

_DECISION_BASE = q.CLEAN_SNAPSHOT + """,
th AS (
  SELECT zone_id,
    quantile_cont(CASE WHEN demand_mw = 0 THEN NULL ELSE demand_mw END, 0.9) AS demand_p90,
    quantile_cont(CASE WHEN demand_mw = 0 THEN NULL ELSE demand_mw END, 0.95) AS demand_p95,
    quantile_cont(price_per_mwh, 0.95) AS price_p95, quantile_cont(price_per_mwh, 0.99) AS price_p99, 2.0 AS vol_k
  FROM clean GROUP BY zone_id
  HAVING count(CASE WHEN demand_mw = 0 THEN NULL ELSE demand_mw END) >= 1000 AND count(price_per_mwh) >= 1000
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY timestamp DESC) AS rn FROM clean),
df AS (
  SELECT zone_id, timestamp AS feature_ts, timestamp + INTERVAL 24 HOUR AS forecast_ts, demand_mw AS yhat_demand_mw
  FROM ranked WHERE rn <= 24 AND demand_mw IS NOT NULL
),
ps AS (
  SELECT zone_id, max(timestamp) AS last_ts,
    avg(price_per_mwh) FILTER (WHERE rn <= 24) AS yhat,
    CASE WHEN count(price_per_mwh) FILTER (WHERE rn <= 24) >= 12 THEN stddev_samp(price_per_mwh) FILTER (WHERE rn <= 24) END AS std,
    max(timestamp) FILTER (WHERE price_per_mwh IS NOT NULL) AS last_observed_ts,
    arg_max(price_per_mwh, timestamp) FILTER (WHERE price_per_mwh IS NOT NULL) AS last_observed_price
  FROM ranked GROUP BY zone_id
),
pf AS (SELECT zone_id, last_ts + INTERVAL 1 HOUR AS forecast_ts, yhat FROM ps WHERE yhat IS NOT NULL)"""

ZONE_THRESHOLDS_SQL = q.with_ctes(_DECISION_BASE, "SELECT * FROM th")

PEAK_HOURS_SQL = q.with_ctes(
    _DECISION_BASE,
    """SELECT th.zone_id, th.demand_p95 AS threshold_mw, 'p95' AS peak_level,
  coalesce(list_sort(list(df.forecast_ts) FILTER (WHERE df.yhat_demand_mw >= th.demand_p95)), []) AS peak_hours,
  CAST(count(df.forecast_ts) FILTER (WHERE df.yhat_demand_mw >= th.demand_p95) AS INTEGER) AS peak_count
FROM th LEFT JOIN df USING (zone_id) GROUP BY th.zone_id, th.demand_p95""",
)

FORECAST_TOP_PEAKS_SQL = q.with_ctes(
    _DECISION_BASE,
    """SELECT * FROM (
  SELECT zone_id, CAST(row_number() OVER (PARTITION BY zone_id ORDER BY yhat_demand_mw DESC, forecast_ts) AS INTEGER) AS rank,
    forecast_ts, yhat_demand_mw FROM df
) WHERE rank <= 3""",
)

NEXT_HOUR_REGIME_SQL = q.with_ctes(
    _DECISION_BASE,
    """SELECT zone_id, forecast_ts, yhat AS predicted_price,
  CASE WHEN yhat > price_p99 THEN 'spike' WHEN yhat > price_p95 THEN 'high' ELSE 'normal' END AS regime
FROM pf JOIN th USING (zone_id)""",
)

VOLATILITY_REPORT_SQL = q.with_ctes(
    _DECISION_BASE,
    """SELECT zone_id, last_observed_ts, last_observed_price, std, abs(yhat - last_observed_price) AS jump,
  CASE WHEN std IS NOT NULL AND std <> 0 THEN abs(yhat - last_observed_price) > 2.0 * std ELSE false END AS volatility_flag
FROM ps WHERE yhat IS NOT NULL""",
)

ZONE_RECOMMENDATIONS_SQL = q.with_ctes(
    _DECISION_BASE
    + """,
di AS (
  SELECT th.zone_id, count(df.forecast_ts) FILTER (WHERE df.yhat_demand_mw >= th.demand_p95) AS peaks
  FROM th LEFT JOIN df USING (zone_id) GROUP BY th.zone_id
),
rg AS (SELECT zone_id, CASE WHEN yhat > price_p99 THEN 'spike' WHEN yhat > price_p95 THEN 'high' ELSE 'normal' END AS regime
       FROM pf JOIN th USING (zone_id)),
vf AS (SELECT zone_id, CASE WHEN std IS NOT NULL AND std <> 0 THEN abs(yhat - last_observed_price) > 2.0 * std ELSE false END AS flag
       FROM ps WHERE yhat IS NOT NULL),
z AS (SELECT * FROM di JOIN rg USING (zone_id) JOIN vf USING (zone_id))""",
    """SELECT zone_id, 1 AS slot, CASE WHEN peaks > 0 THEN 'demand_peak' ELSE 'demand_normal' END AS type,
  CASE WHEN peaks > 0 THEN 'high' ELSE 'info' END AS severity FROM z
UNION ALL
SELECT zone_id, 2, CASE regime WHEN 'spike' THEN 'price_spike' WHEN 'high' THEN 'price_high' ELSE 'price_normal' END,
  CASE regime WHEN 'spike' THEN 'high' WHEN 'high' THEN 'watch' ELSE 'info' END FROM z
UNION ALL
SELECT zone_id, 3, 'price_volatility', 'watch' FROM z WHERE flag""",
)

PRICE_HOUR_PROFILE_SQL = q.with_ctes(
    q.CLEAN_SNAPSHOT
    + """,
h AS (
  SELECT zone_id, CAST(hour(timezone('America/New_York', timestamp)) AS INTEGER) AS local_hour, count(*) AS rows,
    avg(price_per_mwh) AS mean_price, median(price_per_mwh) AS median_price
  FROM clean WHERE price_per_mwh IS NOT NULL GROUP BY ALL
)""",
    "SELECT *, CAST(row_number() OVER (PARTITION BY zone_id ORDER BY mean_price, local_hour) AS INTEGER) AS rank_cheapest FROM h",
)
