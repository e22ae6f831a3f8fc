"""Landed raw inputs: grid service records, weather pages and market price rows.

Parsing never fails a job: unparseable text becomes NULL and the record is
dropped where the consumer needs a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.values import nan_to_null, parse_hour_period, parse_minute_time, parse_number, parse_offset_time

DEMAND_TYPES = ("D", "DF")
WEATHER_ARRAYS = (
    ("temperature_2m", "temp_c"),
    ("relative_humidity_2m", "humidity"),
    ("wind_speed_10m", "wind_speed"),
    ("precipitation", "precipitation"),
)


def parse_grid_records(obs: DataFrame, keep_respondent: bool = False) -> DataFrame:
    """One typed row per landed grid record: UTC hour, type (case kept) and numeric value.

    ``period`` must be exactly ``YYYY-MM-DDTHH`` naming a real hour; value
    text is trimmed and read as a number, ``NaN``/``n/a``/empty give NULL.
    """
    extra = ["respondent"] if keep_respondent else []
    return obs.select(
        "obs_id",
        "batch_id",
        "fetched_at",
        "zone_id",
        "page_offset",
        "position",
        parse_hour_period("period").alias("timestamp"),
        "type",
        parse_number("value").alias("value"),
        *extra,
    )


def demand_records(parsed: DataFrame) -> DataFrame:
    """Records the demand jobs use: a parsed hour, type D or DF (exact case) and a value."""
    return parsed.where(
        F.col("timestamp").isNotNull() & F.col("type").isin(*DEMAND_TYPES) & F.col("value").isNotNull()
    )


def parse_weather_pages(pages: DataFrame) -> DataFrame:
    """One row per page and hour from the parallel ``hourly`` arrays.

    Element ``i`` of ``time`` pairs with element ``i`` of each measure; an
    absent array or element gives NULL for that measure only.  Elements with
    a NULL or malformed time are dropped.
    """
    e = pages.select("page_id", "zone_id", "fetched_at", "hourly", F.posexplode("hourly.time").alias("_i", "_t"))
    measures = [
        nan_to_null(F.try_element_at(F.col(f"hourly.{src}"), F.col("_i") + 1)).alias(dst) for src, dst in WEATHER_ARRAYS
    ]
    return e.select(
        "page_id", "zone_id", "fetched_at", parse_minute_time("_t").alias("timestamp"), *measures
    ).where(F.col("timestamp").isNotNull())


def zone_price_rows(prices: DataFrame) -> DataFrame:
    """Zone rows of the market price files with a UTC hour; generator and proxy rows are left out.

    ``location_type`` must equal ``zone`` ignoring case (white space is not
    trimmed); ``time_text`` must carry an offset.  NaN prices read as NULL.
    """
    z = prices.where(F.lower("location_type") == "zone")
    return z.select(
        "row_id",
        "file_date",
        F.col("location_name").alias("zone_id"),
        F.date_trunc("hour", parse_offset_time("time_text")).alias("timestamp"),
        nan_to_null(F.col("lmp")).alias("lmp"),
    ).where(F.col("timestamp").isNotNull())


GRID_PAGE_SCHEMA = "struct<response:struct<total:string,data:array<struct<period:string,type:string,value:string>>>>"
WEATHER_PAGE_SCHEMA = (
    "struct<timezone:string,hourly:struct<time:array<string>,temperature_2m:array<double>,"
    "relative_humidity_2m:array<double>,wind_speed_10m:array<double>,precipitation:array<double>>>"
)


def grid_pages_to_records(pages: DataFrame, page_size: int = 5000) -> DataFrame:
    """Landed grid API pages (JSON text in ``body``) to one record per ``response.data`` element.

    ``pages`` carries ``batch_id``, ``fetched_at``, ``respondent``,
    ``zone_id``, ``page_no`` and ``body``.  Each record keeps its place
    (``page_offset`` = page number times the page size, ``position`` within
    the page) so latest-wins selection can prefer the first record of a
    batch.  An empty or unreadable page gives no records.
    """
    doc = F.from_json("body", GRID_PAGE_SCHEMA)
    return pages.select(
        "batch_id", "fetched_at", "respondent", "zone_id",
        (F.col("page_no") * F.lit(page_size)).cast("int").alias("page_offset"),
        F.posexplode(doc["response"]["data"]).alias("position", "r"),
    ).select(
        "batch_id", "fetched_at", "respondent", "zone_id", "page_offset", F.col("position").cast("int").alias("position"),
        F.col("r.period").alias("period"), F.col("r.type").alias("type"), F.col("r.value").alias("value"),
    )


def weather_json_to_pages(raw: DataFrame) -> DataFrame:
    """Weather API responses (JSON text in ``body``) to the page layout :func:`parse_weather_pages` reads."""
    doc = F.from_json("body", WEATHER_PAGE_SCHEMA)
    return raw.select("page_id", "zone_id", "fetched_at", doc["timezone"].alias("timezone"), doc["hourly"].alias("hourly"))
