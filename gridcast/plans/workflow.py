"""The hourly workflow: weather, grid, then price records into lasting tables, each step in a lasting log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import upsert as up
from gridcast.schemas import GRID_COLUMNS, KEY, TS, WEATHER_COLUMNS
from gridcast.session import maybe_read_parquet, run_dir, use_utc
from gridcast.sources import raw
from gridcast.sources.sinks import RUN_LOG_SCHEMA, log_steps, store_by_month, upsert_months
from gridcast.sources.tables import read_table

WORKFLOW = "hourly_ingest"


def incoming_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landed measures of each zone and hour."""
    return up.latest_weather(raw.parse_weather_pages(read_table(spark, data_dir, "weather_pages")))


def incoming_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landed demand and forecast of each zone and hour."""
    return up.latest_grid_values(raw.demand_records(raw.parse_grid_records(read_table(spark, data_dir, "grid_obs"), keep_respondent=True)))


def incoming_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest market price of each zone and hour."""
    return up.latest_prices(raw.zone_price_rows(read_table(spark, data_dir, "zonal_prices")))


STEPS: tuple[tuple[str, str, Callable, Callable], ...] = (
    ("weather_latest", "weather", incoming_weather, up.merge_weather),
    ("grid_latest", "grid_load", incoming_grid, up.merge_grid),
    ("price_latest", "grid_load", incoming_prices, up.merge_prices),
)


def open_store(spark: SparkSession, data_dir: str, store: str) -> None:
    """Begin the tables and log that ``store`` lacks with those in ``data_dir``."""
    for table, columns in (("grid_load", GRID_COLUMNS), ("weather", WEATHER_COLUMNS)):
        if maybe_read_parquet(spark, f"{store}/{table}") is None:
            store_by_month(read_table(spark, data_dir, table).select(*columns).dropDuplicates([KEY, TS]), f"{store}/{table}")
    if maybe_read_parquet(spark, f"{store}/ingestion_runs") is None:
        log = read_table(spark, data_dir, "ingestion_runs")
        log.select(*[c.split()[0] for c in RUN_LOG_SCHEMA.split(", ")]).write.parquet(f"{store}/ingestion_runs")


def hourly_ingest_run(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Fold all landed records into the tables in ``store`` and return its audit log, with a new row for each step.

    ``store`` is the lasting folder of the hourly tables, kept by month, and of
    the log: further runs add to both.  Without one, a new store begins with
    the tables in ``data_dir``.  A step that fails is logged with its error, and
    ends the run.
    """
    use_utc(spark)
    scratch = run_dir(spark, "hourly_ingest_run")
    store = store or f"{scratch}/store"
    open_store(spark, data_dir, store)
    for step, table, incoming, merge in STEPS:
        try:
            _, rows = upsert_months(f"{store}/{table}", incoming(spark, data_dir), merge, f"{scratch}/{step}")
        except Exception as error:
            log_steps(spark, WORKFLOW, [(step, "error", None, str(error))], f"{store}/ingestion_runs")
            raise
        log_steps(spark, WORKFLOW, [(step, "success", f"upserted {rows} rows", None)], f"{store}/ingestion_runs")
    return spark.read.parquet(f"{store}/ingestion_runs")
