"""Forecast error metrics and diagnostics.

Everything is a grouped aggregate with map-side partial aggregation.  Where
rows are compared with a figure of their group (a percentile, the range), the
figures are aggregated first and joined back, so no task needs a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def error(truth: str, pred: str) -> Column:
    """``pred - truth``; NULL if either is NULL."""
    return F.col(pred) - F.col(truth)


def error_aggs(truth: str, pred: str, prefix: str = "") -> list[Column]:
    """Evaluated rows, MAE and RMSE over rows where both values are present (NULL if none)."""
    e = error(truth, pred)
    return [
        F.count(e).alias(f"{prefix}eval_rows"),
        F.avg(F.abs(e)).alias(f"{prefix}mae"),
        F.sqrt(F.avg(e * e)).alias(f"{prefix}rmse"),
    ]


def error_sums(truth: str, pred: str) -> list[Column]:
    """Additive pieces of MAE and RMSE, to merge across months or folds before dividing."""
    e = error(truth, pred)
    return [
        F.count(e).alias("eval_rows"),
        F.sum(F.abs(e)).alias("sum_abs_err"),
        F.sum(e * e).alias("sum_sq_err"),
    ]


def metrics_from_sums(n: str = "eval_rows", sae: str = "sum_abs_err", sse: str = "sum_sq_err") -> list[Column]:
    """MAE and RMSE from summed absolute and squared errors; NULL without rows."""
    ok = F.col(n) > 0
    return [
        F.when(ok, F.col(sae) / F.col(n)).alias("mae"),
        F.when(ok, F.sqrt(F.col(sse) / F.col(n))).alias("rmse"),
    ]


def with_residuals(df: DataFrame, truth: str = "y_true", pred: str = "y_pred") -> DataFrame:
    """``err = pred - true``, ``abs_err``, and ``resid = true - pred``: both sign conventions are in use."""
    e = F.col(pred) - F.col(truth)
    return df.withColumns({"err": e, "abs_err": F.abs(e), "resid": F.col(truth) - F.col(pred)})


def with_group_figures(df: DataFrame, keys: Sequence[str], *figures: Column) -> DataFrame:
    """Each row with the aggregates ``figures`` of its group; NULL keys form groups too."""
    groups = df.groupBy(*[F.col(k).alias(f"_group_{k}") for k in keys]).agg(*figures)
    same = [F.col(k).eqNullSafe(F.col(f"_group_{k}")) for k in keys]
    return df.join(groups, same).drop(*[f"_group_{k}" for k in keys])


def metrics_by_regime(
    df: DataFrame, keys: Sequence[str] = ("zone_id", "model"), truth: str = "y_true"
) -> DataFrame:
    """Error by regime, cutting each group's own truth at its exact p95 and p99."""
    d = with_group_figures(df, keys, F.percentile(truth, F.array(F.lit(0.95), F.lit(0.99))).alias("_cuts"))
    regime = (
        F.when(F.col(truth) <= F.col("_cuts")[0], "normal")
        .when(F.col(truth) <= F.col("_cuts")[1], "high")
        .otherwise("spike")
    )
    return (
        d.withColumn("regime", regime)
        .groupBy(*keys, "regime")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("abs_err").alias("mae"),
            F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
            F.median("abs_err").alias("median_abs_err"),
        )
    )


def describe_measures(
    df: DataFrame, measures: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Exact count, mean, sample std, min, quartiles and max per group and measure."""
    long = df.unpivot(list(keys), list(measures), "measure", "value")
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        long.where(F.col("value").isNotNull())
        .groupBy(*keys, "measure")
        .agg(
            F.count("value").alias("count"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"),
            q.alias("_q"),
            F.max("value").alias("max"),
        )
        .select(
            *keys,
            "measure",
            "count",
            "mean",
            "std",
            "min",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
            "max",
        )
    )


def equal_width_histogram(
    df: DataFrame, measures: Sequence[str], keys: Sequence[str], bins: int = 80
) -> DataFrame:
    """Bin counts between each group's min and max; the maximum lands in the last bin."""
    long = df.unpivot(list(keys), list(measures), "measure", "value").where(F.col("value").isNotNull())
    gk = [*keys, "measure"]
    d = with_group_figures(long, gk, F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    d = d.withColumn("_w", width)
    b = F.when(
        F.col("_hi") == F.col("_lo"), F.lit(1)
    ).otherwise(F.least(F.floor((F.col("value") - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins)))
    return (
        d.withColumn("bin", b.cast("int"))
        .groupBy(*gk, "bin")
        .agg(F.first("_lo").alias("_lo"), F.first("_w").alias("_w"), F.count(F.lit(1)).alias("count"))
        .select(
            *gk,
            "bin",
            (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_lo"),
            (F.col("_lo") + (F.col("bin") - 1) * F.col("_w") + F.col("_w")).alias("bin_hi"),
            "count",
        )
    )


def top_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per group in ``order``, numbered from 1 (a per-key group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
