"""Latest-wins selection of landed values and upserts into the stored tables.

Parquet has no ``MERGE``; an upsert here is a pure DataFrame function (a full
outer join on the table key with a per-column policy) whose result is
written as a new table version.  Selection of the winning record per key is
a grouped ``max_by`` / ``min_by`` on an ordering struct, which aggregates
partially before the shuffle: a series polled 48 times an hour (the system
series) is spread over its hours, not gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.schemas import GRID_COLUMNS, KEY, TS, WEATHER_COLUMNS, WEATHER_MEASURES

GRID_SOURCE = "grid_ingest"
PRICE_SOURCE = "price_ingest"


def _when_type(t: str, order: Column) -> Column:
    return F.when(F.col("type") == t, order)


def pivot_batches(records: DataFrame) -> DataFrame:
    """Per (batch, zone, hour): first D and first DF value in page order, and the region."""
    page = F.struct("page_offset", "position")
    return records.groupBy("batch_id", KEY, TS).agg(
        F.min_by("respondent", page).alias("region"),
        F.min_by("value", _when_type("D", page)).alias("demand_mw"),
        F.min_by("value", _when_type("DF", page)).alias("demand_forecast_mw"),
    )


def arrival_order() -> Column:
    """Latest batch first (fetch time, then batch id); within a batch, page order first."""
    return F.struct("fetched_at", "batch_id", (-F.col("page_offset")).alias("po"), (-F.col("position")).alias("ps"))


def latest_grid_values(records: DataFrame) -> DataFrame:
    """Per (zone, hour) the D and DF values of the latest batch holding each, and its region."""
    order = arrival_order()
    return records.groupBy(KEY, TS).agg(
        F.max_by("respondent", order).alias("region"),
        F.max_by("value", _when_type("D", order)).alias("demand_mw"),
        F.max_by("value", _when_type("DF", order)).alias("demand_forecast_mw"),
    )


def latest_prices(rows: DataFrame) -> DataFrame:
    """Per (zone, hour) the price of the latest file (ties: larger row id), NULL kept."""
    return rows.groupBy(KEY, TS).agg(F.max_by("lmp", F.struct("file_date", "row_id")).alias("price_per_mwh"))


def latest_weather(hours: DataFrame) -> DataFrame:
    """Per (zone, hour) the measures of the latest fetched page (ties: larger page id)."""
    pick = F.max_by(F.struct(*WEATHER_MEASURES), F.struct("fetched_at", "page_id"))
    return hours.groupBy(KEY, TS).agg(pick.alias("w")).select(KEY, TS, *[F.col(f"w.{m}").alias(m) for m in WEATHER_MEASURES])


def merge_grid(stored: DataFrame, incoming: DataFrame, source: str = GRID_SOURCE) -> DataFrame:
    """Upsert demand and forecast: incoming hours overwrite region, demand and forecast (even with NULL).

    The stored price is kept (NULL on insert); other stored rows stay as they
    are.  Applying the same incoming rows twice gives the same table.  Stored
    rows sharing a key are copies, so they are collapsed on the key, which
    is also the join's partitioning: one exchange per side.
    """
    s = stored.select(*GRID_COLUMNS).dropDuplicates([KEY, TS])
    i = incoming.select(
        KEY, TS, F.col("region").alias("_r"), F.col("demand_mw").alias("_d"),
        F.col("demand_forecast_mw").alias("_f"), F.lit(True).alias("_in"),
    )
    j = s.join(i, [KEY, TS], "full_outer")
    inc = F.coalesce(F.col("_in"), F.lit(False))
    return j.select(
        TS,
        F.when(inc, F.col("_r")).otherwise(F.col("region")).alias("region"),
        KEY,
        F.when(inc, F.col("_d")).otherwise(F.col("demand_mw")).alias("demand_mw"),
        F.when(inc, F.col("_f")).otherwise(F.col("demand_forecast_mw")).alias("demand_forecast_mw"),
        F.col("price_per_mwh"),
        F.when(inc, F.lit(source)).otherwise(F.col("source")).alias("source"),
    )


def merge_prices(stored: DataFrame, incoming: DataFrame, source: str = PRICE_SOURCE) -> DataFrame:
    """Upsert prices only: matched hours take the new price, even NULL; new hours are inserted.

    Region, demand and forecast are kept on matched rows and NULL on inserted ones.
    """
    s = stored.select(*GRID_COLUMNS).dropDuplicates([KEY, TS]).withColumn("_st", F.lit(True))
    i = incoming.select(KEY, TS, F.col("price_per_mwh").alias("_p"), F.lit(True).alias("_in"))
    j = s.join(i, [KEY, TS], "full_outer")
    inc = F.coalesce(F.col("_in"), F.lit(False))
    return j.select(
        TS,
        "region",
        KEY,
        "demand_mw",
        "demand_forecast_mw",
        F.when(inc, F.col("_p")).otherwise(F.col("price_per_mwh")).alias("price_per_mwh"),
        F.when(F.col("_st").isNull(), F.lit(source)).otherwise(F.col("source")).alias("source"),
    )


def merge_weather(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert weather: an incoming hour replaces all four measures, even with NULL."""
    s = stored.select(*WEATHER_COLUMNS).dropDuplicates([KEY, TS])
    i = incoming.select(KEY, TS, *[F.col(m).alias(f"_{m}") for m in WEATHER_MEASURES], F.lit(True).alias("_in"))
    j = s.join(i, [KEY, TS], "full_outer")
    inc = F.coalesce(F.col("_in"), F.lit(False))
    return j.select(TS, KEY, *[F.when(inc, F.col(f"_{m}")).otherwise(F.col(m)).alias(m) for m in WEATHER_MEASURES])


def hourly_base(grid: DataFrame, weather: DataFrame, zone_aliases: dict[str, str] | None = None) -> DataFrame:
    """Demand, price and weather side by side per zone-hour; partial rows are kept.

    ``zone_aliases`` maps grid zone ids to the ids the weather table uses
    (e.g. when a system-wide series is stored under two names); zones not in
    the map are kept as they are.
    """
    g = grid.select(TS, KEY, "demand_mw", "demand_forecast_mw", "price_per_mwh")
    if zone_aliases:
        m = F.create_map(*[x for k, v in zone_aliases.items() for x in (F.lit(k), F.lit(v))])
        g = g.withColumn(KEY, F.coalesce(m[F.col(KEY)], F.col(KEY)))
    g = g.dropDuplicates([KEY, TS])
    w = weather.select(*WEATHER_COLUMNS).dropDuplicates([KEY, TS])
    return g.join(w, [KEY, TS], "full_outer").select(
        TS, KEY, "demand_mw", "demand_forecast_mw", "price_per_mwh", *WEATHER_MEASURES
    )
