"""Column names shared by the stored tables and the derived frames."""

KEY = "zone_id"
TS = "timestamp"

# Measures of the hourly base view, in the snapshot's column order.
SNAPSHOT_MEASURES = (
    "demand_mw",
    "demand_forecast_mw",
    "price_per_mwh",
    "temp_c",
    "humidity",
    "wind_speed",
    "precipitation",
)
SNAPSHOT_COLUMNS = (TS, KEY) + SNAPSHOT_MEASURES

GRID_COLUMNS = (
    TS,
    "region",
    KEY,
    "demand_mw",
    "demand_forecast_mw",
    "price_per_mwh",
    "source",
)
WEATHER_MEASURES = ("temp_c", "humidity", "wind_speed", "precipitation")
WEATHER_COLUMNS = (TS, KEY) + WEATHER_MEASURES

DEMAND_TARGET = "target_demand_mw_t_plus_24h"
PRICE_TARGET = "target_price_per_mwh_t_plus_1"

CALENDAR_FEATURES = (
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "month_sin",
    "month_cos",
    "is_weekend",
)
DEMAND_LAGS = (1, 24, 48, 168)
DEMAND_WINDOWS = (24, 168)
DEMAND_FEATURES = (
    CALENDAR_FEATURES
    + tuple(f"demand_lag_{k}" for k in DEMAND_LAGS)
    + tuple(f"demand_roll_mean_{n}" for n in DEMAND_WINDOWS)
    + tuple(f"demand_roll_std_{n}" for n in DEMAND_WINDOWS)
)

PRICE_LAGS = (1, 2, 3, 6, 24)
PRICE_MEAN_WINDOWS = (3, 6, 24)
PRICE_STD_WINDOWS = (6, 24)
PRICE_FEATURES = (
    tuple(f"price_lag_{k}" for k in PRICE_LAGS)
    + tuple(f"price_roll_mean_{n}" for n in PRICE_MEAN_WINDOWS)
    + tuple(f"price_roll_std_{n}" for n in PRICE_STD_WINDOWS)
)

LOCAL_TZ = "America/New_York"
