"""Jobs over the stored hourly tables and late landings: refreshed snapshot, monthly upsert, backfill plan, daily summary, forecast scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.calendar import local_time
from gridcast.functions.values import nan_to_null, parse_bundle_time
from gridcast.operators import upsert as up
from gridcast.operators.frames import hourly_features
from gridcast.operators.quality import validate_snapshot
from gridcast.plans import ingest
from gridcast.schemas import GRID_COLUMNS, KEY, LOCAL_TZ, TS
from gridcast.session import run_dir, use_utc, write_and_reload
from gridcast.sources import bundles as bd
from gridcast.sources import raw
from gridcast.sources.sinks import month_of, publish_table, store_by_month, upsert_months
from gridcast.sources.tables import file_checksums, read_table, without_nan


def _landed_grid(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """Region, demand and forecast per landed zone-hour, from all ``tables`` taken as one landing."""
    use_utc(spark)
    records = read_table(spark, data_dir, tables[0])
    for table in tables[1:]:
        records = records.unionByName(read_table(spark, data_dir, table))
    return up.latest_grid_values(raw.demand_records(raw.parse_grid_records(records, keep_respondent=True)))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy, peak, prices, temperature and completeness per zone and local day."""
    demand, price = F.nullif("demand_mw", F.lit(0.0)), F.col("price_per_mwh")
    hours = without_nan(ingest.hourly_base_view(spark, data_dir)).withColumn("demand_mw", demand)
    demand, both = F.col("demand_mw"), F.col("demand_mw").isNotNull() & price.isNotNull()
    days = hours.groupBy(KEY, F.to_date(local_time(TS)).alias("day")).agg(
        F.count(demand).alias("demand_hours"),
        F.sum(demand).alias("energy_mwh"),
        F.max(demand).alias("peak_mw"),
        F.min_by(TS, F.when(demand.isNotNull(), F.struct(-demand, TS))).alias("peak_ts"),
        F.avg(price).alias("mean_price"),
        F.try_divide(F.sum(F.when(both, demand * price)), F.sum(F.when(both, demand))).alias("load_weighted_price"),
        F.avg("temp_c").alias("mean_temp_c"),
    )
    midnight = lambda day: F.unix_timestamp(F.to_utc_timestamp(day.cast("timestamp"), LOCAL_TZ))
    expected = ((midnight(F.date_add("day", 1)) - midnight(F.col("day"))) / 3600).cast("int")
    return days.withColumn("expected_hours", expected).select(
        KEY, "day", "expected_hours", "demand_hours", (F.col("demand_hours") == F.col("expected_hours")).alias("complete"),
        "energy_mwh", "peak_mw", "peak_ts", "mean_price", "load_weighted_price", "mean_temp_c",
    )


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored against landed grid hours per zone and month, and the dates that need a backfill."""
    landed = _landed_grid(spark, data_dir, "grid_obs", "grid_late").select(
        KEY, TS, F.col("demand_mw").alias("new_demand"), F.col("demand_forecast_mw").alias("new_forecast"), F.lit(True).alias("landed")
    )
    stored = read_table(spark, data_dir, "grid_load").dropDuplicates([KEY, TS]).select(
        KEY, TS, nan_to_null("demand_mw").alias("demand"), nan_to_null("demand_forecast_mw").alias("forecast"), F.lit(True).alias("stored")
    )
    same = F.col("demand").eqNullSafe(F.col("new_demand")) & F.col("forecast").eqNullSafe(F.col("new_forecast"))
    missing, stale = F.col("stored").isNull(), F.col("stored").isNotNull() & F.col("landed").isNotNull() & ~same
    due = F.when(missing | stale, F.to_date(TS))
    return stored.join(landed, [KEY, TS], "full_outer").groupBy(KEY, month_of().alias("month")).agg(
        F.count("stored").alias("stored_hours"),
        F.count("landed").alias("landed_hours"),
        F.count_if(missing).alias("missing_hours"),
        F.count_if(stale).alias("stale_hours"),
        F.count_if(F.col("landed").isNull()).alias("unlanded_hours"),
        F.min(due).alias("backfill_start"),
        F.max(due).alias("backfill_end"),
    )


def forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of all stored demand forecasts by zone and lead time, beside the operator's day-ahead forecast."""
    use_utc(spark)
    documents = bd.parse_documents(read_table(spark, data_dir, "bundles")).withColumn("made", parse_bundle_time(F.col("doc.generated_at_utc")))
    points = documents.where("made IS NOT NULL").select(KEY, "made", F.inline(bd.demand_points(F.col("doc"))).alias(TS, "forecast"))
    lead = F.floor((F.unix_micros(TS) - F.unix_micros(F.date_trunc("hour", "made"))) / 3_600_000_000).cast("int")
    actual = without_nan(read_table(spark, data_dir, "grid_load")).where("demand_mw <> 0 AND demand_forecast_mw IS NOT NULL")
    actual = actual.dropDuplicates([KEY, TS]).select(KEY, TS, "demand_mw", "demand_forecast_mw")
    error = F.col("forecast") - F.col("demand_mw")
    return points.withColumn("lead_hours", lead).join(actual, [KEY, TS], "left").groupBy(KEY, "lead_hours").agg(
        F.count("*").alias("points"),
        F.count("demand_mw").alias("scored"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(F.col("demand_forecast_mw") - F.col("demand_mw"))).alias("day_ahead_mae"),
    )


def upsert_grid_months(table: str, incoming: DataFrame, scratch: str) -> list:
    """Upsert landed grid hours into the table stored by month at ``table``; returns the months rewritten."""
    return upsert_months(table, incoming, up.merge_grid, scratch)[0]


def late_grid_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the grid table by month, upsert the late landing, and return all rows with the months rewritten marked."""
    late = _landed_grid(spark, data_dir, "grid_late")
    folder = run_dir(spark, "late_grid_upsert")
    store_by_month(read_table(spark, data_dir, "grid_load").select(*GRID_COLUMNS).dropDuplicates([KEY, TS]), f"{folder}/grid_load")
    months = upsert_grid_months(f"{folder}/grid_load", late, folder)
    return spark.read.parquet(f"{folder}/grid_load").select(*GRID_COLUMNS, "month", F.col("month").isin(months).alias("rewritten"))


def snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold all landings into the stored tables and freeze the result as a new hourly snapshot.

    Validation findings, file checksums and the snapshot's size and time range
    are written beside it.  Earlier snapshots stay as they are.
    """
    grid = up.merge_grid(read_table(spark, data_dir, "grid_load"), _landed_grid(spark, data_dir, "grid_obs", "grid_late"))
    prices = up.latest_prices(raw.zone_price_rows(read_table(spark, data_dir, "zonal_prices")))
    hours = up.hourly_base(up.merge_prices(grid, prices), ingest.merged_weather(spark, data_dir))
    folder = run_dir(spark, "snapshot")
    snapshot = write_and_reload(without_nan(hours), f"{folder}/hourly_snapshot")
    validate_snapshot(snapshot).write.parquet(f"{folder}/findings")
    file_checksums(spark, f"{folder}/hourly_snapshot").write.parquet(f"{folder}/checksums")
    snapshot.agg(F.count("*").alias("rows"), F.min(TS).alias("first_ts"), F.max(TS).alias("last_ts")).write.parquet(f"{folder}/summary")
    return snapshot


def feature_changes(old: DataFrame, new: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Every row of two hourly feature tables with ``change``: added, removed, changed or same.

    Values are those of ``new``, NULL for removed rows.  NULL equals NULL only;
    numbers within ``tolerance`` of their size are equal, since sums of equal
    numbers may differ in their last digits.
    """
    values = [c for c in new.columns if c not in (KEY, TS)]
    pairs = old.select(KEY, TS, F.struct(*values).alias("old")).join(new.select(KEY, TS, F.struct(*values).alias("new")), [KEY, TS], "full_outer")

    def differs(column: str) -> Column:
        a, b = F.col(f"old.{column}"), F.col(f"new.{column}")
        return F.coalesce(F.abs(a - b) > tolerance * F.greatest(F.abs(a), F.abs(b)), a.isNull() != b.isNull())

    any_change = F.exists(F.array(*[differs(c) for c in values]), lambda x: x)
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(any_change, "changed").otherwise("same")
    return pairs.select(KEY, TS, change.alias("change"), *[F.col(f"new.{c}").alias(c) for c in values])


def feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the hourly feature table after the late landing, publish it, and return every row with what changed."""
    stored = read_table(spark, data_dir, "grid_load").select(*GRID_COLUMNS).dropDuplicates([KEY, TS])
    merged = up.merge_grid(stored, _landed_grid(spark, data_dir, "grid_late"))
    old, new = (hourly_features(without_nan(grid)) for grid in (stored, merged))
    folder = run_dir(spark, "feature_refresh")
    new = publish_table(new, ingest.FEATURE_TABLE, f"{folder}/features_hourly")
    return write_and_reload(feature_changes(old, new), f"{folder}/changes")


# Reference SQL (DuckDB over the stored tables) stating what each job returns.

DAILY_SUMMARY_SQL = f"""WITH base AS ({ingest.HOURLY_BASE_SQL}),
h AS (
  SELECT zone_id, timestamp, CAST(timezone('America/New_York', timestamp) AS DATE) AS day,
    CASE WHEN isnan(demand_mw) OR demand_mw = 0 THEN NULL ELSE demand_mw END AS d,
    CASE WHEN isnan(price_per_mwh) THEN NULL ELSE price_per_mwh END AS p,
    CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS t
  FROM base
),
e AS (
  SELECT *, CAST(date_diff('hour', timezone('America/New_York', CAST(day AS TIMESTAMP)),
    timezone('America/New_York', CAST(day + 1 AS TIMESTAMP))) AS INTEGER) AS expected_hours
  FROM h
)
SELECT zone_id, day, expected_hours, count(d) AS demand_hours, count(d) = expected_hours AS complete,
  sum(d) AS energy_mwh, max(d) AS peak_mw, arg_min(timestamp, (-d, timestamp)) FILTER (WHERE d IS NOT NULL) AS peak_ts,
  avg(p) AS mean_price, sum(d * p) / nullif(sum(d) FILTER (WHERE p IS NOT NULL), 0) AS load_weighted_price, avg(t) AS mean_temp_c
FROM e GROUP BY zone_id, day, expected_hours"""

_BOTH_LANDINGS = "FROM (SELECT * FROM grid_obs UNION ALL BY NAME SELECT * FROM grid_late)"

BACKFILL_PLAN_SQL = f"""WITH {ingest.GRID_MERGED_CTES.replace("FROM grid_obs", _BOTH_LANDINGS)},
j AS (
  SELECT coalesce(s.zone_id, i.zone_id) AS zone_id, coalesce(s.timestamp, i.timestamp) AS ts, s.zone_id IS NOT NULL AS s, i.zone_id IS NOT NULL AS i,
    CASE WHEN isnan(s.demand_mw) THEN NULL ELSE s.demand_mw END IS DISTINCT FROM i.demand_mw
      OR CASE WHEN isnan(s.demand_forecast_mw) THEN NULL ELSE s.demand_forecast_mw END IS DISTINCT FROM i.demand_forecast_mw AS differs
  FROM st s FULL OUTER JOIN inc i ON s.zone_id = i.zone_id AND s.timestamp = i.timestamp
)
SELECT zone_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) FILTER (WHERE s) AS stored_hours, count(*) FILTER (WHERE i) AS landed_hours,
  count(*) FILTER (WHERE NOT s) AS missing_hours, count(*) FILTER (WHERE s AND i AND differs) AS stale_hours,
  count(*) FILTER (WHERE NOT i) AS unlanded_hours,
  min(CAST(ts AS DATE)) FILTER (WHERE i AND (NOT s OR differs)) AS backfill_start,
  max(CAST(ts AS DATE)) FILTER (WHERE i AND (NOT s OR differs)) AS backfill_end
FROM j GROUP BY ALL"""

LATE_GRID_UPSERT_SQL = f"""WITH {ingest.GRID_MERGED_CTES.replace("FROM grid_obs", "FROM grid_late")}
SELECT *, CAST(date_trunc('month', timestamp) AS DATE) AS month,
  date_trunc('month', timestamp) IN (SELECT date_trunc('month', timestamp) FROM inc) AS rewritten
FROM gm"""

_NUMBERS = ("demand_mw", "demand_forecast_mw", "price_per_mwh", "temp_c", "humidity", "wind_speed", "precipitation")
SNAPSHOT_REFRESH_SQL = f"""WITH g AS ({ingest.GRID_THEN_PRICE_SQL.replace("FROM grid_obs", _BOTH_LANDINGS)}),
w AS ({ingest.WEATHER_INGEST_SQL})
SELECT coalesce(g.timestamp, w.timestamp) AS timestamp, coalesce(g.zone_id, w.zone_id) AS zone_id,
  {", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _NUMBERS)}
FROM g FULL OUTER JOIN w ON g.timestamp = w.timestamp AND g.zone_id = w.zone_id"""

_STORED_FEATURES = ingest.HOURLY_FEATURE_TABLE_SQL.replace("SELECT DISTINCT * FROM grid_load", "SELECT * REPLACE (CASE WHEN isnan(demand_mw) THEN NULL ELSE demand_mw END AS demand_mw) FROM {}")
_FEATURE_VALUES = ["demand_mw", "hour", "dayofweek", "month", *(f"demand_lag_{k}" for k in (1, 2, 24, 48, 168)), *(f"demand_rollmean_{n}" for n in (3, 6, 24))]
FEATURE_REFRESH_SQL = f"""WITH {ingest.GRID_MERGED_CTES.replace("FROM grid_obs", "FROM grid_late")},
o AS ({_STORED_FEATURES.format("st")}),
n AS ({_STORED_FEATURES.format("gm")})
SELECT coalesce(o.zone_id, n.zone_id) AS zone_id, coalesce(o.timestamp, n.timestamp) AS timestamp,
  CASE WHEN o.zone_id IS NULL THEN 'added' WHEN n.zone_id IS NULL THEN 'removed'
    WHEN {" OR ".join(f"coalesce(abs(o.{c} - n.{c}) > 1e-9 * greatest(abs(o.{c}), abs(n.{c})), (o.{c} IS NULL) <> (n.{c} IS NULL))" for c in _FEATURE_VALUES)}
    THEN 'changed' ELSE 'same' END AS change,
  {", ".join(f"n.{c}" for c in _FEATURE_VALUES)}
FROM o FULL OUTER JOIN n ON o.zone_id = n.zone_id AND o.timestamp = n.timestamp"""
