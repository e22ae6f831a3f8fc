"""Ingestion jobs: landed grid records, weather pages and market prices into the stored tables.

Each upsert job writes the merged table as a new version below the session's
shared folder, appends one run-log row per step and returns the written
table.  The merge functions are pure, so replaying the same landed data
gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.values import parse_offset_time, utc_ts
from gridcast.operators import upsert as up
from gridcast.operators.frames import hourly_features
from gridcast.session import run_dir, use_utc
from gridcast.sources import raw
from gridcast.sources.sinks import log_steps, publish_table, replace_table, store_by_month, upsert_months
from gridcast.sources.tables import read_table
from gridcast.schemas import GRID_COLUMNS, KEY, TS, WEATHER_COLUMNS

LOOKBACK_NOW = "2024-01-20 10:37:00"
FEATURE_TABLE = "features_hourly"
BACKFILL_START = "2024-01-31"
BACKFILL_END = "2024-12-31"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def grid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed grid record as a typed row (UTC hour, type, numeric value, arrival position)."""
    return raw.parse_grid_records(_t(spark, data_dir, "grid_obs"))


def grid_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed batch pivoted to one row per zone-hour with demand and day-ahead forecast."""
    recs = raw.demand_records(raw.parse_grid_records(_t(spark, data_dir, "grid_obs"), keep_respondent=True))
    return up.pivot_batches(recs).select("batch_id", KEY, TS, "region", "demand_mw", "demand_forecast_mw")


def weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed weather page unpacked to one row per page and hour."""
    return raw.parse_weather_pages(_t(spark, data_dir, "weather_pages"))


def merged_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored grid table with all landed grid records folded in (not written)."""
    recs = raw.demand_records(raw.parse_grid_records(_t(spark, data_dir, "grid_obs"), keep_respondent=True))
    return up.merge_grid(_t(spark, data_dir, "grid_load"), up.latest_grid_values(recs))


def merged_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored weather table with all landed pages folded in (not written)."""
    hours = raw.parse_weather_pages(_t(spark, data_dir, "weather_pages"))
    return up.merge_weather(_t(spark, data_dir, "weather"), up.latest_weather(hours))


def hourly_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly feature table from stored grid demand (not written)."""
    grid = _t(spark, data_dir, "grid_load").select(*GRID_COLUMNS).dropDuplicates([KEY, TS])
    return hourly_features(grid)


def grid_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold all landed grid records into the stored grid table and write the merged version."""
    out_dir = out_dir or run_dir(spark, "grid_ingest")
    seen = Observation("grid_parse")
    parsed = raw.parse_grid_records(_t(spark, data_dir, "grid_obs"), keep_respondent=True).observe(
        seen,
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("timestamp").isNull()).alias("bad_period"),
        F.count_if(F.col("timestamp").isNotNull() & F.col("type").isin(*raw.DEMAND_TYPES) & F.col("value").isNull()).alias(
            "no_value"
        ),
    )
    merged = up.merge_grid(_t(spark, data_dir, "grid_load"), up.latest_grid_values(raw.demand_records(parsed)))
    out = replace_table(merged, f"{out_dir}/grid_load")
    m = seen.get
    log_steps(
        spark,
        "grid_ingest",
        [
            ("parse", "success", f"records {m['records']}, dropped for period {m['bad_period']}, without value {m['no_value']}", None),
            ("upsert", "success", f"wrote {out_dir}/grid_load", None),
        ],
        f"{out_dir}/ingestion_runs",
    )
    return out


def weather_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold all landed weather pages into the weather table stored by month, newest fetch winning."""
    out_dir = out_dir or run_dir(spark, "weather_ingest")
    hours = up.latest_weather(raw.parse_weather_pages(_t(spark, data_dir, "weather_pages")))
    store_by_month(_t(spark, data_dir, "weather").select(*WEATHER_COLUMNS).dropDuplicates([KEY, TS]), f"{out_dir}/weather")
    months, rows = upsert_months(f"{out_dir}/weather", hours, up.merge_weather, out_dir)
    log_steps(spark, "weather_ingest", [("upsert", "success", f"upserted {rows} rows in {len(months)} months", None)], f"{out_dir}/ingestion_runs")
    return spark.read.parquet(f"{out_dir}/weather").select(*WEATHER_COLUMNS)


def price_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold zonal market prices into the price column of the grid table stored by month."""
    out_dir = out_dir or run_dir(spark, "price_ingest")
    prices = _t(spark, data_dir, "zonal_prices")
    seen = Observation("price_parse")
    zone = F.lower("location_type") == "zone"
    prices = prices.observe(
        seen,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~zone).alias("not_zone"),
        F.count_if(zone & parse_offset_time("time_text").isNull()).alias("bad_time"),
    )
    rows = raw.zone_price_rows(prices)
    store_by_month(_t(spark, data_dir, "grid_load").select(*GRID_COLUMNS).dropDuplicates([KEY, TS]), f"{out_dir}/grid_load")
    months, upserted = upsert_months(f"{out_dir}/grid_load", up.latest_prices(rows), up.merge_prices, out_dir)
    m = seen.get
    log_steps(
        spark,
        "price_ingest",
        [
            ("filter", "success", f"rows {m['rows']}, not zone rows {m['not_zone']}, unparseable times {m['bad_time']}", None),
            ("upsert", "success", f"upserted {upserted} rows in {len(months)} months", None),
        ],
        f"{out_dir}/ingestion_runs",
    )
    return spark.read.parquet(f"{out_dir}/grid_load").select(*GRID_COLUMNS)


def system_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """System price per UTC hour: the unweighted mean of the latest zonal prices, zone 'ALL'."""
    latest = up.latest_prices(raw.zone_price_rows(_t(spark, data_dir, "zonal_prices")))
    return latest.groupBy(TS).agg(
        F.avg("price_per_mwh").alias("price_per_mwh"), F.count("price_per_mwh").alias("zones")
    ).select(TS, F.lit("ALL").alias("zone_id"), "price_per_mwh", "zones")


def hourly_base_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored grid and weather side by side per zone-hour (full outer join), partial rows kept."""
    return up.hourly_base(_t(spark, data_dir, "grid_load"), _t(spark, data_dir, "weather"))


def hourly_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the hourly feature table from grid demand and replace what ``features_hourly`` in Spark's catalog stands for."""
    out_dir = out_dir or run_dir(spark, "hourly_features")
    return publish_table(hourly_feature_frame(spark, data_dir), FEATURE_TABLE, f"{out_dir}/features_hourly")


def refresh_windows(now: dt.datetime) -> dict[str, tuple[dt.datetime, dt.datetime]]:
    """Rows due for refresh at ``now`` (UTC): grid 48 h back from the hour, weather from two days back, prices yesterday and today."""
    hour = now.replace(minute=0, second=0, microsecond=0)
    midnight = now.replace(hour=0, minute=0, second=0, microsecond=0)
    return {
        "grid": (hour - dt.timedelta(hours=48), hour),
        "weather": (midnight - dt.timedelta(days=2), now),
        "price": (midnight - dt.timedelta(days=1), now),
    }


def lookback_rows(spark: SparkSession, data_dir: str, now: str = LOOKBACK_NOW) -> DataFrame:
    """Stored rows due for refresh at ``now``; each window is a range filter pushed to the scan."""
    wins = refresh_windows(dt.datetime.strptime(now, "%Y-%m-%d %H:%M:%S"))
    fmt = "%Y-%m-%d %H:%M:%S"
    src = {"grid": "grid_load", "weather": "weather", "price": "grid_load"}
    out = None
    for name, (lo, hi) in wins.items():
        t = _t(spark, data_dir, src[name]).select(KEY, TS)
        part = t.where(F.col(TS).between(utc_ts(lo.strftime(fmt)), utc_ts(hi.strftime(fmt)))).select(
            F.lit(name).alias("refresh"), KEY, TS
        )
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def month_chunks(start: dt.date, end: dt.date) -> list[tuple[int, dt.date, dt.date]]:
    """Month-long chunks of ``[start, end]``; each start is one month after the previous start.

    The day stays clamped once clamped (Jan 31, Feb 29, Mar 29, ...); the last
    chunk is clipped at ``end``.  Reversed dates are an error.
    """
    if end < start:
        raise ValueError(f"backfill end {end} is before start {start}")
    import calendar

    starts = [start]
    while True:
        s = starts[-1]
        y, m = (s.year + 1, 1) if s.month == 12 else (s.year, s.month + 1)
        nxt = dt.date(y, m, min(s.day, calendar.monthrange(y, m)[1]))
        if nxt > end:
            break
        starts.append(nxt)
    out = []
    for i, s in enumerate(starts):
        e = starts[i + 1] - dt.timedelta(days=1) if i + 1 < len(starts) else end
        out.append((i + 1, s, min(e, end)))
    return out


def day_chunks(start: dt.date, end: dt.date) -> list[tuple[int, dt.date, dt.date]]:
    """One chunk per day of ``[start, end]``; a reversed range gives no chunks (nothing to fetch)."""
    n = (end - start).days + 1
    return [(i + 1, start + dt.timedelta(days=i), start + dt.timedelta(days=i)) for i in range(max(n, 0))]


def backfill_chunk_counts(
    spark: SparkSession, data_dir: str, start: str = BACKFILL_START, end: str = BACKFILL_END
) -> DataFrame:
    """Stored weather rows per month-long backfill chunk (0 for an empty chunk).

    Weather is reduced to counts per UTC date first; dates map to chunks by an
    equi-join on the date, so no range join touches the table itself.
    """
    chunks = month_chunks(dt.date.fromisoformat(start), dt.date.fromisoformat(end))
    ch = spark.createDataFrame(
        [(k, s.isoformat(), e.isoformat()) for k, s, e in chunks], "chunk_no int, chunk_start string, chunk_end string"
    ).select("chunk_no", F.to_date("chunk_start").alias("chunk_start"), F.to_date("chunk_end").alias("chunk_end"))
    days = ch.select("chunk_no", F.explode(F.sequence("chunk_start", "chunk_end")).alias("day"))
    after = (dt.date.fromisoformat(end) + dt.timedelta(days=1)).isoformat()
    in_range = (F.col(TS) >= utc_ts(f"{start} 00:00:00")) & (F.col(TS) < utc_ts(f"{after} 00:00:00"))
    per_day = _t(spark, data_dir, "weather").where(in_range).groupBy(F.to_date(TS).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    counts = days.join(per_day, "day", "inner").groupBy("chunk_no").agg(F.sum("n").alias("rows"))
    return ch.join(counts, "chunk_no", "left").select(
        "chunk_no", "chunk_start", "chunk_end", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def ingestion_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workflow step: runs, errors, skips, and the latest status and error from the audit log."""
    log = _t(spark, data_dir, "ingestion_runs")
    order = F.struct("run_ts", "id")
    err = F.col("status") == "error"
    return log.groupBy("workflow_name", "step_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(err).alias("errors"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.max("run_ts").alias("last_run_ts"),
        F.max_by("status", order).alias("last_status"),
        F.max_by("run_ts", F.when(err, order)).alias("last_error_ts"),
        F.max_by("error_text", F.when(err, order)).alias("last_error_text"),
    )


# Reference SQL (DuckDB over the stored tables) stating what each job returns.

_PERIOD = (
    "CASE WHEN regexp_full_match(period, '\\d{4}-\\d{2}-\\d{2}T\\d{2}') "
    "THEN try_cast(try_strptime(period, '%Y-%m-%dT%H') AS TIMESTAMP) AT TIME ZONE 'UTC' END"
)
_VALUE = "CASE WHEN isnan(try_cast(trim(value) AS DOUBLE)) THEN NULL ELSE try_cast(trim(value) AS DOUBLE) END"

GRID_RECORDS_SQL = f"""SELECT obs_id, batch_id, fetched_at, zone_id, page_offset, position, {_PERIOD} AS timestamp, type,
  {_VALUE} AS value
FROM grid_obs"""

_RECS = f"""recs AS (
  SELECT * FROM (
    SELECT batch_id, fetched_at, respondent, zone_id, page_offset, position, {_PERIOD} AS timestamp, type, {_VALUE} AS value
    FROM grid_obs
  ) WHERE timestamp IS NOT NULL AND type IN ('D', 'DF') AND value IS NOT NULL
)"""

GRID_BATCHES_SQL = f"""WITH {_RECS}
SELECT batch_id, zone_id, timestamp, arg_min(respondent, (page_offset, position)) AS region,
  arg_min(value, (page_offset, position)) FILTER (WHERE type = 'D') AS demand_mw,
  arg_min(value, (page_offset, position)) FILTER (WHERE type = 'DF') AS demand_forecast_mw
FROM recs GROUP BY batch_id, zone_id, timestamp"""

GRID_MERGED_CTES = f"""{_RECS},
inc AS (
  SELECT zone_id, timestamp,
    arg_max(respondent, (fetched_at, batch_id, -page_offset, -position)) AS region,
    arg_max(value, (fetched_at, batch_id, -page_offset, -position)) FILTER (WHERE type = 'D') AS demand_mw,
    arg_max(value, (fetched_at, batch_id, -page_offset, -position)) FILTER (WHERE type = 'DF') AS demand_forecast_mw
  FROM recs GROUP BY zone_id, timestamp
),
st AS (SELECT DISTINCT timestamp, region, zone_id, demand_mw, demand_forecast_mw, price_per_mwh, source FROM grid_load),
gm AS (
  SELECT coalesce(st.timestamp, inc.timestamp) AS timestamp,
    CASE WHEN inc.zone_id IS NOT NULL THEN inc.region ELSE st.region END AS region,
    coalesce(st.zone_id, inc.zone_id) AS zone_id,
    CASE WHEN inc.zone_id IS NOT NULL THEN inc.demand_mw ELSE st.demand_mw END AS demand_mw,
    CASE WHEN inc.zone_id IS NOT NULL THEN inc.demand_forecast_mw ELSE st.demand_forecast_mw END AS demand_forecast_mw,
    st.price_per_mwh,
    CASE WHEN inc.zone_id IS NOT NULL THEN 'grid_ingest' ELSE st.source END AS source
  FROM st FULL OUTER JOIN inc ON st.timestamp = inc.timestamp AND st.zone_id = inc.zone_id
)"""

GRID_INGEST_SQL = f"WITH {GRID_MERGED_CTES}\nSELECT * FROM gm"

WEATHER_HOURS_SQL = """WITH e AS (
  SELECT page_id, zone_id, fetched_at, hourly, unnest(range(len(hourly.time))) AS i FROM weather_pages
),
v AS (
  SELECT page_id, zone_id, fetched_at,
    CASE WHEN regexp_full_match(hourly.time[i + 1], '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}')
         THEN try_strptime(hourly.time[i + 1], '%Y-%m-%dT%H:%M') AT TIME ZONE 'UTC' END AS timestamp,
    hourly.temperature_2m[i + 1] AS temp_c, hourly.relative_humidity_2m[i + 1] AS humidity,
    hourly.wind_speed_10m[i + 1] AS wind_speed, hourly.precipitation[i + 1] AS precipitation
  FROM e
)
SELECT page_id, zone_id, fetched_at, timestamp,
  CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS temp_c,
  CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
  CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
  CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation
FROM v WHERE timestamp IS NOT NULL"""

WEATHER_INGEST_SQL = f"""WITH h AS ({WEATHER_HOURS_SQL}),
inc AS (
  SELECT zone_id, timestamp, arg_max((temp_c, humidity, wind_speed, precipitation), (fetched_at, page_id)) AS w
  FROM h GROUP BY zone_id, timestamp
),
st AS (SELECT DISTINCT * FROM weather)
SELECT coalesce(st.timestamp, inc.timestamp) AS timestamp, coalesce(st.zone_id, inc.zone_id) AS zone_id,
  CASE WHEN inc.zone_id IS NOT NULL THEN inc.w[1] ELSE st.temp_c END AS temp_c,
  CASE WHEN inc.zone_id IS NOT NULL THEN inc.w[2] ELSE st.humidity END AS humidity,
  CASE WHEN inc.zone_id IS NOT NULL THEN inc.w[3] ELSE st.wind_speed END AS wind_speed,
  CASE WHEN inc.zone_id IS NOT NULL THEN inc.w[4] ELSE st.precipitation END AS precipitation
FROM st FULL OUTER JOIN inc ON st.timestamp = inc.timestamp AND st.zone_id = inc.zone_id"""

PRICE_ROWS_CTES = """zp AS (
  SELECT row_id, file_date, location_name AS zone_id,
    date_trunc('hour', CASE WHEN regexp_full_match(time_text, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?[+-]\\d{2}:\\d{2}')
      THEN try_strptime(replace(time_text, 'T', ' '), '%Y-%m-%d %H:%M:%S%z') END) AS timestamp,
    CASE WHEN isnan(lmp) THEN NULL ELSE lmp END AS lmp
  FROM zonal_prices WHERE lower(location_type) = 'zone'
),
lp AS (
  SELECT zone_id, timestamp, arg_max_null(lmp, (file_date, row_id)) AS price_per_mwh
  FROM zp WHERE timestamp IS NOT NULL GROUP BY zone_id, timestamp
)"""

SYSTEM_PRICE_SQL = f"""WITH {PRICE_ROWS_CTES}
SELECT timestamp, 'ALL' AS zone_id, avg(price_per_mwh) AS price_per_mwh, count(price_per_mwh) AS zones
FROM lp GROUP BY timestamp"""

_PRICE_MERGE = """SELECT coalesce(g.timestamp, lp.timestamp) AS timestamp, g.region, coalesce(g.zone_id, lp.zone_id) AS zone_id,
  g.demand_mw, g.demand_forecast_mw,
  CASE WHEN lp.zone_id IS NOT NULL THEN lp.price_per_mwh ELSE g.price_per_mwh END AS price_per_mwh,
  CASE WHEN g.zone_id IS NULL THEN 'price_ingest' ELSE g.source END AS source
FROM {grid} g FULL OUTER JOIN lp ON g.timestamp = lp.timestamp AND g.zone_id = lp.zone_id"""

PRICE_INGEST_SQL = (
    f"WITH {PRICE_ROWS_CTES},\nst AS (SELECT DISTINCT timestamp, region, zone_id, demand_mw, demand_forecast_mw, "
    "price_per_mwh, source FROM grid_load)\n" + _PRICE_MERGE.format(grid="st")
)

GRID_THEN_PRICE_SQL = f"WITH {GRID_MERGED_CTES},\n{PRICE_ROWS_CTES}\n" + _PRICE_MERGE.format(grid="gm")

HOURLY_BASE_SQL = """WITH g AS (SELECT DISTINCT timestamp, zone_id, demand_mw, demand_forecast_mw, price_per_mwh FROM grid_load),
w AS (SELECT DISTINCT * FROM weather)
SELECT coalesce(g.timestamp, w.timestamp) AS timestamp, coalesce(g.zone_id, w.zone_id) AS zone_id,
  g.demand_mw, g.demand_forecast_mw, g.price_per_mwh, w.temp_c, w.humidity, w.wind_speed, w.precipitation
FROM g FULL OUTER JOIN w ON g.timestamp = w.timestamp AND g.zone_id = w.zone_id"""


def _trail(n: int) -> str:
    f = f"OVER (PARTITION BY zone_id ORDER BY timestamp ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count(demand_mw) {f} = {n} THEN avg(demand_mw) {f} END"


_LOCAL = "timezone('America/New_York', timestamp)"
HOURLY_FEATURE_TABLE_SQL = f"""WITH g AS (SELECT DISTINCT * FROM grid_load),
f AS (
  SELECT timestamp, zone_id, demand_mw, CAST(hour({_LOCAL}) AS INTEGER) AS hour,
    CAST(isodow({_LOCAL}) - 1 AS INTEGER) AS dayofweek, CAST(month({_LOCAL}) AS INTEGER) AS month,
    {', '.join(f'lag(demand_mw, {k}) OVER (PARTITION BY zone_id ORDER BY timestamp) AS demand_lag_{k}' for k in (1, 2, 24, 48, 168))},
    {', '.join(f'{_trail(n)} AS demand_rollmean_{n}' for n in (3, 6, 24))}
  FROM g
)
SELECT * FROM f WHERE demand_lag_24 IS NOT NULL AND demand_rollmean_24 IS NOT NULL"""

LOOKBACK_ROWS_SQL = """SELECT DISTINCT 'grid' AS refresh, zone_id, timestamp FROM grid_load
  WHERE timestamp BETWEEN TIMESTAMPTZ '2024-01-18 10:00:00+00' AND TIMESTAMPTZ '2024-01-20 10:00:00+00'
UNION
SELECT DISTINCT 'weather', zone_id, timestamp FROM weather
  WHERE timestamp BETWEEN TIMESTAMPTZ '2024-01-18 00:00:00+00' AND TIMESTAMPTZ '2024-01-20 10:37:00+00'
UNION
SELECT DISTINCT 'price', zone_id, timestamp FROM grid_load
  WHERE timestamp BETWEEN TIMESTAMPTZ '2024-01-19 00:00:00+00' AND TIMESTAMPTZ '2024-01-20 10:37:00+00'"""

BACKFILL_CHUNK_COUNTS_SQL = """WITH RECURSIVE starts(k, s) AS (
  SELECT 1, DATE '2024-01-31'
  UNION ALL
  SELECT k + 1, CAST(least(date_trunc('month', s) + INTERVAL 1 MONTH + (day(s) - 1) * INTERVAL 1 DAY,
                           last_day(date_trunc('month', s) + INTERVAL 1 MONTH)) AS DATE)
  FROM starts WHERE CAST(least(date_trunc('month', s) + INTERVAL 1 MONTH + (day(s) - 1) * INTERVAL 1 DAY,
                           last_day(date_trunc('month', s) + INTERVAL 1 MONTH)) AS DATE) <= DATE '2024-12-31'
),
chunks AS (
  SELECT CAST(k AS INTEGER) AS chunk_no, s AS chunk_start,
    least(coalesce(CAST(lead(s) OVER (ORDER BY k) - INTERVAL 1 DAY AS DATE), DATE '2024-12-31'), DATE '2024-12-31') AS chunk_end
  FROM starts
)
SELECT chunk_no, chunk_start, chunk_end,
  (SELECT count(*) FROM weather w WHERE CAST(w.timestamp AS DATE) BETWEEN chunk_start AND chunk_end) AS rows
FROM chunks"""

INGESTION_HEALTH_SQL = """SELECT workflow_name, step_name, count(*) AS runs,
  count(*) FILTER (WHERE status = 'error') AS errors, count(*) FILTER (WHERE status = 'skipped') AS skipped,
  max(run_ts) AS last_run_ts, arg_max(status, (run_ts, id)) AS last_status,
  arg_max(run_ts, (run_ts, id)) FILTER (WHERE status = 'error') AS last_error_ts,
  arg_max_null(error_text, (run_ts, id)) FILTER (WHERE status = 'error') AS last_error_text
FROM ingestion_runs GROUP BY workflow_name, step_name"""


def hourly_ingest_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streaming hourly ingestion of landed grid, price and weather files into the stored tables.

    Returns the final grid table; the merged weather table is written next to
    it as a side output.  Rerunning with the same ``root`` resumes from the
    checkpoints.
    """
    from gridcast.streaming import ingest as st

    use_utc(spark)
    root = root or run_dir(spark, "hourly_ingest_stream")
    folder = data_dir.rstrip("/")
    st.run_streams(
        spark,
        {"grid": (folder, "grid_obs.parquet"), "price": (folder, "zonal_prices.parquet"), "weather": (folder, "weather_pages.parquet")},
        root,
    )
    st.compact(spark, root)
    grid, weather = st.materialize(spark, root, _t(spark, data_dir, "grid_load"), _t(spark, data_dir, "weather"))
    weather = replace_table(weather, f"{root}/tables/weather")
    grid = replace_table(grid, f"{root}/tables/grid_load")
    st.log_merge(spark, root, grid.count() + weather.count())
    return grid
