"""Thresholds, insights, rule-based recommendations and decision bundles.

Every decision of a zone derives from one summary row per zone, built by a
single grouped aggregate over the zone's clean series: exact percentiles,
statistics of the last 24 prices, the last observed price, and the (at most
24) baseline demand forecast points.  The aggregate shares the series'
partitioning, so the whole decision job needs the one exchange on the zone
and no joins; ``collect_list`` only ever gathers a zone's last 24 hours.

Baseline forecasts: demand 24 hours ahead equals each of the zone's last 24
hours (where demand is present); the next hour's price is the mean of the
prices among the last 24 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.schemas import KEY, TS

PEAK_LEVELS = ("p90", "p95")
POINT = "struct<feature_ts:timestamp,forecast_ts:timestamp,yhat_demand_mw:double>"


def _num(c: Column | str, digits: int = 2) -> Column:
    """A number as text with ``digits`` decimals and no thousands separator."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.format_number(col, digits), ",", "")


def _iso(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ssXXX")


def zone_summary(
    clean: DataFrame,
    vol_k: float = 2.0,
    min_values: int = 1000,
    recent_rows: int = 24,
    min_std_rows: int = 12,
    horizon_hours: int = 24,
) -> DataFrame:
    """One row per zone with everything the decisions need.

    Thresholds (demand p90/p95 with zero demand as missing, price p95/p99,
    exact with linear interpolation) are NULL when either series has fewer
    than ``min_values`` values.  ``std`` is the sample std of the recent
    prices when at least ``min_std_rows`` are present.
    """
    w = Window.partitionBy(KEY).orderBy(F.col(TS).desc())
    d = clean.withColumn("_rn", F.row_number().over(w))
    demand = F.nullif(F.col("demand_mw"), F.lit(0.0))
    price = F.col("price_per_mwh")
    recent = F.col("_rn") <= recent_rows
    recent_price = F.when(recent, price)
    has_price = price.isNotNull()
    point = F.when(
        recent & F.col("demand_mw").isNotNull(),
        F.struct(
            F.col(TS).alias("feature_ts"),
            (F.col(TS) + F.expr(f"INTERVAL {horizon_hours} HOURS")).alias("forecast_ts"),
            F.col("demand_mw").alias("yhat_demand_mw"),
        ),
    )
    g = d.groupBy(KEY).agg(
        F.count(demand).alias("_nd"),
        F.count(price).alias("_np"),
        F.percentile(demand, F.array(F.lit(0.9), F.lit(0.95))).alias("_dq"),
        F.percentile(price, F.array(F.lit(0.95), F.lit(0.99))).alias("_pq"),
        F.max(TS).alias("last_ts"),
        F.avg(recent_price).alias("recent_mean"),
        F.count(recent_price).alias("recent_n"),
        F.stddev_samp(recent_price).alias("_recent_std"),
        F.max(F.when(has_price, F.col(TS))).alias("last_observed_ts"),
        F.max_by(price, F.when(has_price, F.col(TS))).alias("last_observed_price"),
        F.sort_array(F.collect_list(point)).alias("demand_24h"),
    )
    has_th = (F.col("_nd") >= min_values) & (F.col("_np") >= min_values)
    return g.select(
        KEY,
        has_th.alias("has_thresholds"),
        F.when(has_th, F.col("_dq")[0]).alias("demand_p90"),
        F.when(has_th, F.col("_dq")[1]).alias("demand_p95"),
        F.when(has_th, F.col("_pq")[0]).alias("price_p95"),
        F.when(has_th, F.col("_pq")[1]).alias("price_p99"),
        F.lit(float(vol_k)).alias("vol_k"),
        "last_ts",
        "recent_mean",
        "recent_n",
        F.when(F.col("recent_n") >= min_std_rows, F.col("_recent_std")).alias("std"),
        "last_observed_ts",
        "last_observed_price",
        F.coalesce("demand_24h", F.array().cast(f"array<{POINT}>")).alias("demand_24h"),
    )


def with_insights(summary: DataFrame, peak_level: str = "p95") -> DataFrame:
    """Add peak hours, price regime and volatility columns to the zone summary."""
    if peak_level not in PEAK_LEVELS:
        raise ValueError(f"peak_level must be one of {PEAK_LEVELS}, not {peak_level!r}")
    th = F.col(f"demand_{peak_level}")
    peaks = F.transform(F.filter("demand_24h", lambda p: p["yhat_demand_mw"] >= th), lambda p: p["forecast_ts"])
    n = F.size(peaks)
    top = F.array_max(F.transform("demand_24h", lambda p: p["yhat_demand_mw"]))
    explanation = F.when(
        n > 0,
        F.concat(
            F.lit("Forecast demand reaches the "), F.lit(peak_level), F.lit(" threshold of "), _num(th, 1),
            F.lit(" MW in "), n.cast("string"), F.lit(" of the next 24 hours; first at "),
            _iso(F.try_element_at(peaks, F.lit(1))), F.lit("."),
        ),
    ).otherwise(
        F.concat(
            F.lit("No forecast hour reaches the "), F.lit(peak_level), F.lit(" threshold of "), _num(th, 1),
            F.lit(" MW; the highest forecast is "), F.coalesce(_num(top, 1), F.lit("unavailable")), F.lit(" MW."),
        )
    )
    y = F.col("recent_mean")
    regime = F.when(y > F.col("price_p99"), "spike").when(y > F.col("price_p95"), "high").otherwise("normal")
    reason = (
        F.when(y > F.col("price_p99"), F.concat(F.lit("Forecast price "), _num(y), F.lit(" $/MWh is above the 99th percentile "), _num("price_p99"), F.lit(".")))
        .when(y > F.col("price_p95"), F.concat(F.lit("Forecast price "), _num(y), F.lit(" $/MWh is above the 95th percentile "), _num("price_p95"), F.lit(".")))
        .otherwise(F.concat(F.lit("Forecast price "), _num(y), F.lit(" $/MWh is at or below the 95th percentile "), _num("price_p95"), F.lit(".")))
    )
    jump = F.abs(y - F.col("last_observed_price"))
    usable = F.col("std").isNotNull() & (F.col("std") != 0)
    limit = F.col("vol_k") * F.col("std")
    flag = F.when(usable, jump > limit).otherwise(F.lit(False))
    vol_reason = F.when(
        ~usable, F.lit("Recent price spread unavailable (too few prices or no variation); no volatility flag.")
    ).otherwise(
        F.concat(
            F.lit("Jump of "), _num(jump), F.lit(" $/MWh from the last observed price against a limit of "), _num(limit),
            F.lit(" ("), F.col("vol_k").cast("string"), F.lit(" x std "), _num("std"), F.lit(")."),
        )
    )
    return summary.select(
        "*",
        th.alias("threshold_mw"),
        F.lit(peak_level).alias("peak_level"),
        peaks.alias("peak_hours"),
        n.cast("int").alias("peak_count"),
        explanation.alias("explanation"),
        (F.col("last_ts") + F.expr("INTERVAL 1 HOURS")).alias("forecast_ts"),
        y.alias("predicted_price"),
        regime.alias("regime"),
        reason.alias("regime_reason"),
        jump.alias("jump"),
        flag.alias("volatility_flag"),
        vol_reason.alias("volatility_reason"),
    )


def thresholds(summary: DataFrame) -> DataFrame:
    """The threshold columns of zones that have thresholds."""
    return summary.where("has_thresholds").select(KEY, "demand_p90", "demand_p95", "price_p95", "price_p99", "vol_k")


def demand_forecast(summary: DataFrame) -> DataFrame:
    """The baseline 24-hour demand forecast as rows."""
    return summary.select(KEY, F.explode("demand_24h").alias("p")).select(KEY, "p.*")


def price_forecast(summary: DataFrame) -> DataFrame:
    """The baseline next-hour price; zones without a recent price get none."""
    return summary.where(F.col("recent_mean").isNotNull()).select(
        KEY,
        F.col("last_ts").alias("feature_ts"),
        (F.col("last_ts") + F.expr("INTERVAL 1 HOURS")).alias("forecast_ts"),
        F.col("recent_mean").alias("yhat_price_per_mwh"),
    )


def demand_insights(insights: DataFrame) -> DataFrame:
    """Forecast hours at or above the demand threshold (ties are peaks), in time order."""
    return insights.where("has_thresholds").select(
        KEY, "threshold_mw", "peak_level", "peak_hours", "peak_count", "explanation"
    )


def top_peaks(summary: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest forecast hours, ties by earlier hour; rank 1 is the highest."""
    w = Window.partitionBy(KEY).orderBy(F.col("yhat_demand_mw").desc(), F.col("forecast_ts").asc())
    return (
        demand_forecast(summary)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(KEY, "rank", "forecast_ts", "yhat_demand_mw")
    )


def price_regime(insights: DataFrame) -> DataFrame:
    """'spike' above p99, 'high' above p95, else 'normal'; equality is not above."""
    return insights.where(F.col("has_thresholds") & F.col("recent_mean").isNotNull()).select(
        KEY, "forecast_ts", "predicted_price", "regime", "regime_reason"
    )


def volatility(insights: DataFrame) -> DataFrame:
    """A jump of the forecast from the last observed price above ``vol_k`` recent standard deviations."""
    return insights.where(F.col("recent_mean").isNotNull()).select(
        KEY, "last_observed_ts", "last_observed_price", "std", "jump", "volatility_flag", "volatility_reason"
    )


RULE = "struct<type:string,severity:string,message:string,why:string>"


def rules(include_normal_notes: bool = True) -> Column:
    """The ordered recommendation rules of one zone as an array (up to three)."""
    peak_sev = F.when(F.col("peak_level") == "p90", "watch").otherwise("high")

    def rule(t, sev, msg, why):
        return F.struct(F.lit(t).alias("type"), (sev if isinstance(sev, Column) else F.lit(sev)).alias("severity"),
                        (msg if isinstance(msg, Column) else F.lit(msg)).alias("message"), F.col(why).alias("why"))

    slot1 = F.when(
        F.col("peak_count") > 0,
        rule("demand_peak", peak_sev,
             F.concat(F.lit("Prepare for peak load: "), F.col("peak_count").cast("string"),
                      F.lit(" forecast hours reach the demand threshold.")), "explanation"),
    )
    if include_normal_notes:
        slot1 = slot1.otherwise(rule("demand_normal", "info", "Load looks normal for the next 24 hours; no peak action needed.", "explanation"))
    r = F.col("regime")
    slot2 = F.when(r == "spike", rule("price_spike", "high", "Price spike expected next hour: shift flexible use away from it.", "regime_reason")).when(
        r == "high", rule("price_high", "watch", "High price expected next hour: defer flexible use if possible.", "regime_reason")
    )
    if include_normal_notes:
        slot2 = slot2.otherwise(rule("price_normal", "info", "Price looks normal next hour.", "regime_reason"))
    slot3 = F.when(
        F.col("volatility_flag"),
        rule("price_volatility", "watch", "Price is moving sharply from the last observed price: expect volatility.", "volatility_reason"),
    )
    return F.array_compact(F.array(slot1.cast(RULE), slot2.cast(RULE), slot3.cast(RULE)))


def recommendations(insights: DataFrame, include_normal_notes: bool = True) -> DataFrame:
    """Up to three ordered rules per zone: demand peak or normal, price regime, volatility.

    Price messages mention "price"; demand messages never do, so a reader
    preferring price advice picks the right one.  Zones need thresholds and
    a price forecast.
    """
    z = insights.where(F.col("has_thresholds") & F.col("recent_mean").isNotNull())
    return z.select(KEY, F.posexplode(rules(include_normal_notes)).alias("_pos", "_r")).select(
        KEY, (F.col("_pos") + 1).cast("int").alias("slot"), "_r.type", "_r.severity", "_r.message", "_r.why"
    )
