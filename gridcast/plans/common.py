"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators.frames import demand_training_frame, price_training_frame
from gridcast.operators.series import clean_snapshot
from gridcast.session import use_utc
from gridcast.sources.tables import read_table, without_nan

SNAPSHOT = "hourly_snapshot"


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frozen hourly snapshot as stored, NaN read as NULL."""
    use_utc(spark)
    return without_nan(read_table(spark, data_dir, SNAPSHOT))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot with exact repeats once and conflicting series removed."""
    use_utc(spark)
    return clean_snapshot(read_table(spark, data_dir, SNAPSHOT))


def demand_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean snapshot labelled with demand 24 rows ahead (zero demand as missing)."""
    return demand_training_frame(clean(spark, data_dir))


def price_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand frame plus the next row's price, rows with both price and target."""
    return price_training_frame(demand_frame(spark, data_dir))
