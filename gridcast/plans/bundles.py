"""Jobs over stored decision bundles: latest bundle, flattened forecasts, headline, dashboard figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.values import parse_bundle_time
from gridcast.session import use_utc
from gridcast.sources import bundles as bd
from gridcast.sources.tables import read_table


def _bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "bundles")


def latest_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's newest ``bundle_*.json`` and its generation time (NULL if unreadable)."""
    latest = bd.latest_per_zone(_bundles(spark, data_dir))
    gen = F.when(
        bd.is_valid_json("body"), parse_bundle_time(F.get_json_object("body", "$.generated_at_utc"))
    )
    return latest.select("zone_id", "bundle_id", "file_name", "modified_at", gen.alias("generated_at_utc"))


def flattened_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored bundle's demand forecast, whatever its layout, as (time, demand) rows."""
    docs = bd.parse_documents(_bundles(spark, data_dir))
    return docs.select("bundle_id", "zone_id", F.explode(bd.demand_points(F.col("doc"))).alias("p")).select(
        "bundle_id", "zone_id", "p.ts_utc", "p.demand_mw"
    )


def headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One headline recommendation per readable bundle, preferring one about price."""
    docs = bd.parse_documents(_bundles(spark, data_dir))
    return docs.select("bundle_id", "zone_id", bd.headline(F.col("doc")).alias("headline"))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak and mean forecast demand and next-hour price per kWh from each zone's latest bundle."""
    latest = bd.parse_documents(bd.latest_per_zone(_bundles(spark, data_dir)))
    pts = bd.demand_points(F.col("doc"))
    values = F.transform(pts, lambda p: p["demand_mw"])
    n = F.size(values)
    mean = F.when(n > 0, F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / n)
    return latest.select(
        "zone_id",
        "bundle_id",
        F.array_max(values).alias("peak_demand_mw"),
        mean.alias("mean_demand_mw"),
        (bd.next_price(F.col("doc")) / F.lit(1000.0)).alias("next_price_per_kwh"),
    )


# Reference SQL (DuckDB over the stored tables) stating what each job returns.

TIME_SQL = """CASE
  WHEN regexp_full_match(replace(trim({t}), 'T', ' '), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?([+-]\\d{{2}}:\\d{{2}}|Z)')
    THEN try_cast(replace(trim({t}), 'T', ' ') AS TIMESTAMPTZ)
  WHEN regexp_full_match(replace(trim({t}), 'T', ' '), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?')
    THEN try_cast(replace(trim({t}), 'T', ' ') || '+00:00' AS TIMESTAMPTZ) END"""

NUMBER_SQL = "CASE WHEN isnan(try_cast(trim({v}) AS DOUBLE)) THEN NULL ELSE try_cast(trim({v}) AS DOUBLE) END"

POINTS_CTES = f"""v AS (SELECT * FROM bundles WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
pa AS (
  SELECT bundle_id, zone_id, unnest(json_extract(body, '$.forecasts.demand_24h[*]')) AS p FROM v
  WHERE json_type(body, '$.forecasts.demand_24h') = 'ARRAY'
),
pb AS (
  SELECT bundle_id, zone_id, unnest(json_extract(body, '$.forecasts.demand_24h.points[*]')) AS p FROM v
  WHERE json_type(body, '$.forecasts.demand_24h.points') = 'ARRAY'
),
raw AS (
  SELECT bundle_id, zone_id, json_extract_string(p, '$.forecast_ts') AS t, json_extract_string(p, '$.yhat_demand_mw') AS y FROM pa
  UNION ALL
  SELECT bundle_id, zone_id, json_extract_string(p, '$.forecast_ts'), json_extract_string(p, '$.yhat_demand_mw') FROM pb
  UNION ALL
  SELECT bundle_id, zone_id, json_extract_string(body, '$.demand_forecast.forecast_ts[' || i || ']'),
         json_extract_string(body, '$.demand_forecast.yhat_demand_mw[' || i || ']')
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.demand_forecast.forecast_ts') AS BIGINT))) AS i FROM v
        WHERE json_type(body, '$.demand_forecast.forecast_ts') = 'ARRAY')
),
pts AS (
  SELECT bundle_id, zone_id, {TIME_SQL.format(t='t')} AS ts_utc, {NUMBER_SQL.format(v='y')} AS demand_mw FROM raw
)"""

FLATTENED_DEMAND_SQL = f"WITH {POINTS_CTES}\nSELECT * FROM pts WHERE ts_utc IS NOT NULL AND demand_mw IS NOT NULL"

_LATEST = """latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY modified_at DESC, bundle_id DESC) AS rn
    FROM bundles WHERE regexp_full_match(file_name, 'bundle_.*\\.json')
  ) WHERE rn = 1
)"""

LATEST_BUNDLE_SQL = f"""WITH {_LATEST}
SELECT zone_id, bundle_id, file_name, modified_at,
  CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
       THEN {TIME_SQL.format(t="json_extract_string(body, '$.generated_at_utc')")} END AS generated_at_utc
FROM latest"""

HEADLINES_SQL = """WITH v AS (SELECT * FROM bundles WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
m AS (
  SELECT bundle_id, zone_id,
    CASE WHEN json_type(body, '$.recommendations') = 'ARRAY'
         THEN json_extract_string(body, '$.recommendations[*].message') ELSE [] END AS msgs
  FROM v
)
SELECT bundle_id, zone_id,
  coalesce(list_filter(msgs, lambda x: lower(x) LIKE '%price%')[1], msgs[1], 'No recommendation available') AS headline
FROM m"""

DASHBOARD_KPIS_SQL = (
    "WITH "
    + _LATEST
    + ",\n"
    + POINTS_CTES.replace("FROM bundles WHERE json_valid", "FROM latest WHERE json_valid", 1)
    + f""",
good AS (SELECT * FROM pts WHERE ts_utc IS NOT NULL AND demand_mw IS NOT NULL),
agg AS (SELECT bundle_id, max(demand_mw) AS peak_demand_mw, avg(demand_mw) AS mean_demand_mw FROM good GROUP BY bundle_id),
price AS (
  SELECT bundle_id, zone_id, {NUMBER_SQL.format(v='''coalesce(
      CASE WHEN json_type(body, '$.forecasts.price_1h') = 'ARRAY' THEN json_extract_string(body, '$.forecasts.price_1h[0].yhat_price_per_mwh') END,
      CASE WHEN json_type(body, '$.forecasts.price_1h') = 'OBJECT' THEN json_extract_string(body, '$.forecasts.price_1h.yhat_price_per_mwh') END,
      CASE WHEN json_type(body, '$.price_forecast') = 'ARRAY' THEN json_extract_string(body, '$.price_forecast[0].yhat_price_per_mwh') END)''')} AS p
  FROM v
)
SELECT price.zone_id, price.bundle_id, agg.peak_demand_mw, agg.mean_demand_mw, price.p / 1000.0 AS next_price_per_kwh
FROM price LEFT JOIN agg USING (bundle_id)"""
)
