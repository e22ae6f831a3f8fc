"""Writers: tables published under a name, tables stored by month, and the log of ingestion runs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.schemas import TS
from gridcast.session import maybe_read_parquet, shared_dir, write_and_reload

RUN_LOG_SCHEMA = "id long, run_ts timestamp, workflow_name string, step_name string, status string, message string, error_text string"


def run_log_path(spark: SparkSession) -> str:
    """The shared run-log table of the ingestion jobs."""
    return f"{shared_dir(spark)}/gridcast/ingestion_runs"


def log_steps(spark: SparkSession, workflow: str, steps: list[tuple[str, str, str | None, str | None]], path: str | None = None) -> None:
    """Append one audit row per step: ``(step_name, status, message, error_text)``.

    Ids go on from the greatest one in the log; earlier rows stay as they are.
    One workflow writes to a log at a time.
    """
    path = path or run_log_path(spark)
    log = maybe_read_parquet(spark, path)
    last = (log.agg(F.max("id")).first()[0] if log is not None else None) or 0
    now = dt.datetime.now(dt.timezone.utc).timestamp()
    rows = [(last + i, now, workflow, *step) for i, step in enumerate(steps, 1)]
    new = spark.createDataFrame(rows, RUN_LOG_SCHEMA.replace("timestamp", "double"))
    new.withColumn("run_ts", F.timestamp_micros((F.col("run_ts") * 1_000_000).cast("long"))).coalesce(1).write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Drop and rewrite a derived table at ``path``; returns the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and let ``name`` in Spark's catalog stand for it from now on.

    Readers of ``name`` see the old table or the new one, never a mixture, and
    readers that began with the old one can finish.
    """
    written = write_and_reload(df, path, mode="error")
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return written


def month_of(ts: str = TS) -> Column:
    """First day of the UTC month."""
    return F.trunc(ts, "month")


def store_by_month(df: DataFrame, table: str) -> None:
    """Write ``df`` as a new table with a folder for each month."""
    df.withColumn("month", month_of()).hint("rebalance", F.col("month")).write.partitionBy("month").parquet(table)


def upsert_months(table: str, incoming: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], scratch: str) -> tuple[list[dt.date], int]:
    """Merge ``incoming`` into the table stored by month; returns the months rewritten and the incoming rows.

    Only the months that ``incoming`` touches are read and overwritten; the
    files of all others stay.  The merged months are first written to
    ``scratch``, since a table can't be overwritten while it is read.
    """
    spark = incoming.sparkSession
    incoming = write_and_reload(incoming, f"{scratch}/incoming")
    counts = incoming.groupBy(month_of().alias("month")).count().collect()
    months = [row["month"] for row in counts]
    touched = spark.read.parquet(table).where(F.col("month").isin(months)).drop("month")
    merged = write_and_reload(merge(touched, incoming).withColumn("month", month_of()), f"{scratch}/merged")
    by_month = merged.hint("rebalance", F.col("month"))
    by_month.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(table)
    return months, sum(row["count"] for row in counts)
