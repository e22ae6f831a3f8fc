"""Building blocks of the DuckDB reference SQL that tests compare the jobs against.

The SQL reads the stored tables as views named after them and states what a
job returns without Spark.  Shared pieces (the cleaned snapshot, the demand
and price frames) are common table expressions composed here.
"""

from __future__ import annotations

MEASURES = ("demand_mw", "demand_forecast_mw", "price_per_mwh", "temp_c", "humidity", "wind_speed", "precipitation")

_NO_NAN = ",\n       ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASURES)

SNAPSHOT_NO_NAN = f"""snap AS (
  SELECT timestamp, zone_id,
       {_NO_NAN}
  FROM hourly_snapshot
)"""

CLEAN_SNAPSHOT = SNAPSHOT_NO_NAN + """,
dedup AS (SELECT DISTINCT * FROM snap),
conflict AS (SELECT zone_id FROM dedup GROUP BY zone_id, timestamp HAVING count(*) > 1),
clean AS (SELECT * FROM dedup WHERE zone_id NOT IN (SELECT zone_id FROM conflict))"""

DEMAND_FRAME = CLEAN_SNAPSHOT + """,
dz AS (SELECT * REPLACE (CASE WHEN demand_mw = 0 THEN NULL ELSE demand_mw END AS demand_mw) FROM clean),
dlab AS (
  SELECT *, lead(demand_mw, 24) OVER (PARTITION BY zone_id ORDER BY timestamp) AS target_demand_mw_t_plus_24h
  FROM dz
),
demand AS (SELECT * FROM dlab WHERE target_demand_mw_t_plus_24h IS NOT NULL)"""

PRICE_FRAME = DEMAND_FRAME + """,
plab AS (
  SELECT *, lead(price_per_mwh, 1) OVER (PARTITION BY zone_id ORDER BY timestamp) AS target_price_per_mwh_t_plus_1
  FROM demand
),
price AS (SELECT * FROM plab WHERE price_per_mwh IS NOT NULL AND target_price_per_mwh_t_plus_1 IS NOT NULL)"""


def over(frame: str = "", order: str = "timestamp") -> str:
    """Window clause per zone ordered by time, with an optional frame."""
    return f"OVER (PARTITION BY zone_id ORDER BY {order}{' ' + frame if frame else ''})"


def rolling(col: str, n: int, stat: str = "avg", trailing: bool = False) -> str:
    """Guarded rolling statistic: NULL unless all n rows exist and are non-NULL."""
    frame = f"ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING" if trailing else f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW"
    return f"CASE WHEN count({col}) {over(frame)} = {n} THEN {stat}({col}) {over(frame)} END"


def calendar(ts: str = "timestamp") -> str:
    """New York calendar features as SQL select items."""
    local = f"timezone('America/New_York', {ts})"
    return ",\n  ".join(
        [
            f"sin(2 * pi() * hour({local}) / 24) AS hour_sin",
            f"cos(2 * pi() * hour({local}) / 24) AS hour_cos",
            f"sin(2 * pi() * (isodow({local}) - 1) / 7) AS dow_sin",
            f"cos(2 * pi() * (isodow({local}) - 1) / 7) AS dow_cos",
            f"sin(2 * pi() * month({local}) / 12) AS month_sin",
            f"cos(2 * pi() * month({local}) / 12) AS month_cos",
            f"CAST(CASE WHEN isodow({local}) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend",
        ]
    )


DEMAND_FEATURE_COLUMNS = (
    "hour_sin, hour_cos, dow_sin, dow_cos, month_sin, month_cos, is_weekend, "
    "demand_lag_1, demand_lag_24, demand_lag_48, demand_lag_168, "
    "demand_roll_mean_24, demand_roll_mean_168, demand_roll_std_24, demand_roll_std_168"
)

DEMAND_FEATURES = DEMAND_FRAME + f""",
featall AS (
  SELECT timestamp, zone_id, target_demand_mw_t_plus_24h,
  {calendar()},
  lag(demand_mw, 1) {over()} AS demand_lag_1,
  lag(demand_mw, 24) {over()} AS demand_lag_24,
  lag(demand_mw, 48) {over()} AS demand_lag_48,
  lag(demand_mw, 168) {over()} AS demand_lag_168,
  {rolling('demand_mw', 24)} AS demand_roll_mean_24,
  {rolling('demand_mw', 168)} AS demand_roll_mean_168,
  {rolling('demand_mw', 24, 'stddev_samp')} AS demand_roll_std_24,
  {rolling('demand_mw', 168, 'stddev_samp')} AS demand_roll_std_168
  FROM demand
),
feat AS (
  SELECT timestamp, zone_id, target_demand_mw_t_plus_24h, {DEMAND_FEATURE_COLUMNS}
  FROM featall
  WHERE COLUMNS(*) IS NOT NULL
)"""


def with_ctes(ctes: str, body: str) -> str:
    """Prefix a query with common table expressions."""
    return f"WITH {ctes}\n{body}"
