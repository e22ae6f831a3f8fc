"""Demand peak alerts kept current while grid records arrive.

Each micro-batch of records only leaves its demand readings, in a folder of its
own that a replay overwrites.  The list of alerts is a fold over all readings,
so it depends neither on the order of arrival nor on where one batch ends, and
a restart neither loses an alert nor raises it twice.  Thresholds follow the
stored table, so each new list judges all hours again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.schemas import KEY, TS
from gridcast.sources import raw
from gridcast.streaming.ingest import landed_stream


def _first_of_each_batch(rows: DataFrame) -> DataFrame:
    """One reading per landed batch, zone and hour: the first in page order."""
    fields = ["value", "fetched_at", "page_offset", "position"]
    pick = F.min_by(F.struct(*fields), F.struct("page_offset", "position"))
    return rows.groupBy("batch_id", KEY, TS).agg(pick.alias("first")).select("batch_id", KEY, TS, *[f"first.{f}" for f in fields])


def collect_readings(spark: SparkSession, folder: str, glob: str, root: str, max_files: int | None = None) -> None:
    """Read the grid records that have landed since the last call and store their demand readings below ``root``."""

    def store(batch: DataFrame, epoch: int) -> None:
        demand = raw.demand_records(raw.parse_grid_records(batch)).where("type = 'D'")
        _first_of_each_batch(demand).write.mode("overwrite").parquet(f"{root}/readings/epoch={epoch}")

    stream = landed_stream(spark, folder, glob, max_files).writeStream.foreachBatch(store)
    stream.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def stored_readings(spark: SparkSession, root: str) -> DataFrame:
    """All readings so far; a landed batch that was split between two micro-batches counts once."""
    return _first_of_each_batch(spark.read.parquet(f"{root}/readings"))


def alert_list(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Every hour with a reading at or above its zone's ``threshold_mw``.

    ``raised_at`` is when the first such reading was fetched.  ``demand_mw`` is
    the latest reading of all; if it is lower, the alert stays in the list but
    isn't ``active``.  Zones without a threshold get no alerts.
    """
    raised = F.min(F.when(F.col("value") >= F.col("threshold_mw"), F.col("fetched_at")))
    hours = readings.join(thresholds, KEY).groupBy(KEY, TS).agg(
        F.max("threshold_mw").alias("threshold_mw"),
        raised.alias("raised_at"),
        F.max_by("value", F.struct("fetched_at", "batch_id")).alias("demand_mw"),
    )
    return hours.where("raised_at IS NOT NULL").withColumn("active", F.col("demand_mw") >= F.col("threshold_mw"))
