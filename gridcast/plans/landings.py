"""Jobs over landed records as they arrive: winners of the streams, records out of order, records that can't be used, and revisions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.values import parse_hour_period, parse_minute_time, parse_number, parse_offset_time
from gridcast.operators import upsert as up
from gridcast.operators.quality import order_break_rows
from gridcast.plans import ingest
from gridcast.schemas import KEY, TS
from gridcast.session import run_dir, use_utc, write_and_reload
from gridcast.sources import raw
from gridcast.sources.sinks import month_of
from gridcast.sources.tables import read_table
from gridcast.streaming import ingest as streams

GRID_TABLES = ("grid_obs", "grid_late")


def stream_winners(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Read all landings as streams, compact them, and return the winning record per source, zone and hour.

    ``root`` is the lasting folder of the streams' checkpoints and winners; a
    further run with it reads only what has landed since.
    """
    use_utc(spark)
    root = root or run_dir(spark, "stream_winners")
    files = {"grid": "grid_{obs,late}.parquet", "price": "zonal_prices.parquet", "weather": "weather_pages.parquet"}
    streams.run_streams(spark, {source: (data_dir.rstrip("/"), name) for source, name in files.items()}, root)
    streams.compact(spark, root)

    def winners(stream: str, source: Column, version_ts: Column, version_id: str, record_id: str, value: Column) -> DataFrame:
        columns = [version_ts.alias("version_ts"), F.col(version_id).alias("version_id"), F.col(record_id).alias("record_id"), value.alias("value")]
        return streams.current_winners(spark, root, stream).select(source.alias("source"), KEY, TS, *columns)

    demand = F.when(F.col("type") == "D", "demand").otherwise("demand_forecast")
    parts = [
        winners("grid", demand, F.col("fetched_at"), "batch_id", "obs_id", F.col("value")),
        winners("price", F.lit("price"), F.col("file_date").cast("timestamp"), "row_id", "row_id", F.col("lmp")),
        winners("weather", F.lit("weather"), F.col("fetched_at"), "page_id", "page_id", F.lit(None).cast("double")),
    ]
    return reduce(DataFrame.unionByName, parts)


def grid_order_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid record whose hour is earlier than that of its zone's record before it, in order of arrival."""
    use_utc(spark)
    records = read_table(spark, data_dir, "grid_obs").select("obs_id", KEY, parse_hour_period("period").alias(TS))
    return order_break_rows(records.where(F.col(TS).isNotNull()), "obs_id")


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write landed records that were meant for ingestion but can't be used to a quarantine table, and return it.

    ``raw`` is the text at fault and ``reason`` the field it comes from.
    ``element`` is its place in a weather page, 0 elsewhere.
    """
    use_utc(spark)

    def rejected(table: str, rows: DataFrame, record_id: str, zone: str, reason: Column, text: Column, element: Column) -> DataFrame:
        found = rows.select(
            F.lit(table).alias("table_name"), F.col(record_id).alias("record_id"), element.cast("int").alias("element"),
            F.col(zone).alias(KEY), reason.alias("reason"), text.alias("raw"),
        )
        return found.where("reason IS NOT NULL")

    parts = []
    for table in GRID_TABLES:
        meant = read_table(spark, data_dir, table).where(F.col("type").isin(*raw.DEMAND_TYPES))
        bad_time = parse_hour_period("period").isNull()
        reason = F.when(bad_time, "time").when(parse_number("value").isNull(), "value")
        parts.append(rejected(table, meant, "obs_id", KEY, reason, F.when(bad_time, F.col("period")).otherwise(F.col("value")), F.lit(0)))
    prices = read_table(spark, data_dir, "zonal_prices").where(F.col("location_type").rlike(r"(?i)^\s*zone\s*\z"))
    padded = F.lower("location_type") != "zone"
    reason = F.when(padded, "location_type").when(parse_offset_time("time_text").isNull(), "time")
    text = F.when(padded, F.col("location_type")).otherwise(F.col("time_text"))
    parts.append(rejected("zonal_prices", prices, "row_id", "location_name", reason, text, F.lit(0)))
    pages = read_table(spark, data_dir, "weather_pages").select("page_id", KEY, F.posexplode("hourly.time").alias("place", "time"))
    parts.append(rejected("weather_pages", pages, "page_id", KEY, F.when(parse_minute_time("time").isNull(), "time"), F.col("time"), F.col("place")))
    return write_and_reload(reduce(DataFrame.unionByName, parts), f"{run_dir(spark, 'rejected_records')}/quarantine")


def revision_report(spark: SparkSession, data_dir: str, window_hours: int = 48) -> DataFrame:
    """How often landed demand and forecast values are revised, per zone, type and month.

    ``late`` counts hours without any value fetched by ``window_hours`` after
    the hour, ``missed`` also those revised since, so it says how many hours a
    refresh of that length would leave wrong.
    """
    use_utc(spark)
    landed = reduce(DataFrame.unionByName, [read_table(spark, data_dir, table) for table in GRID_TABLES])
    records = raw.demand_records(raw.parse_grid_records(landed))
    earliest, latest = F.struct("fetched_at", "batch_id", "page_offset", "position"), up.arrival_order()
    in_time = F.col("fetched_at") <= F.col(TS) + F.expr(f"INTERVAL {window_hours} HOURS")
    hours = records.groupBy(KEY, "type", TS).agg(
        F.min_by("value", earliest).alias("first"), F.max_by("value", latest).alias("last"), F.max_by("value", F.when(in_time, latest)).alias("seen")
    )
    change = F.abs(F.col("last") - F.col("first"))
    return hours.groupBy(KEY, "type", month_of().alias("month")).agg(
        F.count("*").alias("hours"),
        F.count_if(change > 0).alias("revised"),
        F.avg(F.when(change > 0, change)).alias("mean_abs_change"),
        F.count_if(F.col("seen").isNull()).alias("late"),
        F.count_if(~F.col("seen").eqNullSafe(F.col("last"))).alias("missed"),
    )


# Reference SQL (DuckDB over the stored tables) stating what each job returns.

GRID_ORDER_BREAKS_SQL = f"""WITH r AS (
  SELECT obs_id, zone_id, timestamp, lag(obs_id) OVER w AS prev_obs_id, lag(timestamp) OVER w AS prev_timestamp
  FROM ({ingest.GRID_RECORDS_SQL}) WHERE timestamp IS NOT NULL WINDOW w AS (PARTITION BY zone_id ORDER BY obs_id)
)
SELECT *, date_diff('hour', timestamp, prev_timestamp) AS hours_back FROM r WHERE timestamp < prev_timestamp"""

_GRID_REJECTS = """SELECT '{0}' AS table_name, obs_id AS record_id, 0 AS element, zone_id,
  CASE WHEN timestamp IS NULL THEN 'time' ELSE 'value' END AS reason, CASE WHEN timestamp IS NULL THEN period ELSE text END AS raw
FROM ({1}) JOIN (SELECT obs_id, period, value AS text FROM {0}) USING (obs_id)
WHERE type IN ('D', 'DF') AND (timestamp IS NULL OR value IS NULL)"""

REJECTED_RECORDS_SQL = f"""{_GRID_REJECTS.format("grid_obs", ingest.GRID_RECORDS_SQL)}
UNION ALL
{_GRID_REJECTS.format("grid_late", ingest.GRID_RECORDS_SQL.replace("FROM grid_obs", "FROM grid_late"))}
UNION ALL
SELECT 'zonal_prices', row_id, 0, location_name, CASE WHEN lower(location_type) <> 'zone' THEN 'location_type' ELSE 'time' END,
  CASE WHEN lower(location_type) <> 'zone' THEN location_type ELSE time_text END
FROM zonal_prices WHERE lower(trim(location_type)) = 'zone'
  AND (lower(location_type) <> 'zone' OR time_text IS NULL OR try_strptime(replace(time_text, 'T', ' '), '%Y-%m-%d %H:%M:%S%z') IS NULL)
UNION ALL
SELECT 'weather_pages', page_id, i, zone_id, 'time', hourly.time[i + 1]
FROM (SELECT *, CAST(unnest(range(len(hourly.time))) AS INTEGER) AS i FROM weather_pages)
WHERE hourly.time[i + 1] IS NULL OR try_strptime(hourly.time[i + 1], '%Y-%m-%dT%H:%M') IS NULL"""

_GRID_WINNERS = """SELECT '{0}' AS source, zone_id, timestamp, max(fetched_at) AS version_ts, arg_max(batch_id, k) AS version_id,
  arg_max(obs_id, k) AS record_id, arg_max(value, k) AS value
FROM (SELECT *, (fetched_at, batch_id, -page_offset, -position) AS k FROM ({2}) WHERE type = '{1}' AND timestamp IS NOT NULL AND value IS NOT NULL)
GROUP BY zone_id, timestamp"""
_LANDED = ingest.GRID_RECORDS_SQL.replace("FROM grid_obs", "FROM (SELECT * FROM grid_obs UNION ALL BY NAME SELECT * FROM grid_late)")

STREAM_WINNERS_SQL = f"""WITH {ingest.PRICE_ROWS_CTES}
{_GRID_WINNERS.format("demand", "D", _LANDED)}
UNION ALL
{_GRID_WINNERS.format("demand_forecast", "DF", _LANDED)}
UNION ALL
SELECT 'price', zone_id, timestamp, timezone('UTC', CAST(max(file_date) AS TIMESTAMP)), arg_max(row_id, (file_date, row_id)),
  arg_max(row_id, (file_date, row_id)), arg_max_null(lmp, (file_date, row_id))
FROM zp WHERE timestamp IS NOT NULL GROUP BY zone_id, timestamp
UNION ALL
SELECT 'weather', zone_id, timestamp, max(fetched_at), arg_max(page_id, (fetched_at, page_id)), arg_max(page_id, (fetched_at, page_id)), NULL
FROM ({ingest.WEATHER_HOURS_SQL}) GROUP BY zone_id, timestamp"""

REVISION_REPORT_SQL = f"""WITH v AS (
  SELECT zone_id, type, timestamp, batch_id, arg_min(value, (page_offset, position)) AS value, min(fetched_at) AS fetched_at
  FROM ({_LANDED}) WHERE type IN ('D', 'DF') AND timestamp IS NOT NULL AND value IS NOT NULL GROUP BY ALL
),
h AS (
  SELECT zone_id, type, timestamp, arg_min(value, (fetched_at, batch_id)) AS a, arg_max(value, (fetched_at, batch_id)) AS z,
    arg_max(value, (fetched_at, batch_id)) FILTER (WHERE fetched_at <= timestamp + INTERVAL 48 HOUR) AS s
  FROM v GROUP BY ALL
)
SELECT zone_id, type, CAST(date_trunc('month', timestamp) AS DATE) AS month, count(*) AS hours, count(*) FILTER (WHERE a <> z) AS revised,
  avg(abs(z - a)) FILTER (WHERE a <> z) AS mean_abs_change, count(*) FILTER (WHERE s IS NULL) AS late, count(*) FILTER (WHERE s IS DISTINCT FROM z) AS missed
FROM h GROUP BY ALL"""
