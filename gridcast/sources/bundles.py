"""Stored decision bundles: validity, the three document layouts, and the latest per zone.

A bundle body is parsed once with a schema whose layout-dependent parts are
read as raw JSON text, then only those parts are parsed again by shape:

* full bundle: ``forecasts.demand_24h`` is a list of points, ``forecasts.price_1h`` a list;
* older bundle: ``forecasts.demand_24h.points`` and a single ``forecasts.price_1h`` object;
* forecasts-only: ``demand_forecast`` holds parallel arrays, ``price_forecast`` a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.values import parse_bundle_time, parse_number

BODY_SCHEMA = (
    "struct<generated_at_utc:string,"
    "forecasts:struct<demand_24h:string,price_1h:string>,"
    "demand_forecast:struct<forecast_ts:array<string>,yhat_demand_mw:array<string>>,"
    "price_forecast:array<struct<yhat_price_per_mwh:string>>,"
    "recommendations:array<struct<message:string>>>"
)
POINTS = "array<struct<forecast_ts:string,yhat_demand_mw:string>>"
PRICE_ITEM = "struct<yhat_price_per_mwh:string>"
BUNDLE_NAME = r"^bundle_.*\.json$"


def is_valid_json(body: Column | str) -> Column:
    """True for one complete JSON value; truncated or malformed text, or text after the value, is false."""
    c = F.col(body) if isinstance(body, str) else body
    in_list = F.concat(F.lit("["), c, F.lit("]"))  # the parser ignores what follows a value, but not within a list
    return F.try_parse_json(c).isNotNull() & F.try_parse_json(in_list).isNotNull() & (F.json_array_length(in_list) == 1)


def parse_documents(bundles: DataFrame) -> DataFrame:
    """Valid bundles with the parsed document in ``doc``; invalid bodies are skipped."""
    return bundles.where(is_valid_json("body")).withColumn("doc", F.from_json("body", BODY_SCHEMA))


def _starts(c: Column, ch: str) -> Column:
    return F.ltrim(c).startswith(ch)


def demand_points(doc: Column) -> Column:
    """All demand points of a document as ``array<struct<ts_utc, demand_mw>>``; bad points dropped."""
    d24 = doc["forecasts"]["demand_24h"]
    as_list = F.when(_starts(d24, "["), F.from_json(d24, POINTS))
    as_points = F.when(_starts(d24, "{"), F.from_json(d24, f"struct<points:{POINTS}>")["points"])
    cols = doc["demand_forecast"]
    zipped = F.transform(
        cols["forecast_ts"],
        lambda t, i: F.struct(
            t.alias("forecast_ts"), F.try_element_at(cols["yhat_demand_mw"], i + 1).alias("yhat_demand_mw")
        ),
    )
    empty = F.array().cast(POINTS)
    raw = F.concat(F.coalesce(as_list, empty), F.coalesce(as_points, empty), F.coalesce(zipped, empty))
    typed = F.transform(
        raw,
        lambda p: F.struct(
            parse_bundle_time(p["forecast_ts"]).alias("ts_utc"), parse_number(p["yhat_demand_mw"]).alias("demand_mw")
        ),
    )
    return F.filter(typed, lambda p: p["ts_utc"].isNotNull() & p["demand_mw"].isNotNull())


def next_price(doc: Column) -> Column:
    """Next-hour price in $/MWh: first of ``forecasts.price_1h``, that object, or first of ``price_forecast``."""
    p1h = doc["forecasts"]["price_1h"]
    from_list = F.when(
        _starts(p1h, "["), F.try_element_at(F.from_json(p1h, f"array<{PRICE_ITEM}>"), F.lit(1))["yhat_price_per_mwh"]
    )
    from_obj = F.when(_starts(p1h, "{"), F.from_json(p1h, PRICE_ITEM)["yhat_price_per_mwh"])
    from_old = F.try_element_at(doc["price_forecast"], F.lit(1))["yhat_price_per_mwh"]
    return parse_number(F.coalesce(from_list, from_obj, from_old))


def latest_per_zone(bundles: DataFrame, name_pattern: str = BUNDLE_NAME) -> DataFrame:
    """Each zone's newest bundle by file modification time (ties: larger id).

    A grouped ``max_by`` with partial aggregation, so no zone's files are
    sorted or gathered in one place.
    """
    named = bundles.where(F.col("file_name").rlike(name_pattern))
    pick = F.max_by(
        F.struct("bundle_id", "file_name", "modified_at", "body"), F.struct("modified_at", "bundle_id")
    )
    return named.groupBy("zone_id").agg(pick.alias("b")).select("zone_id", "b.*")


def headline(doc: Column, fallback: str = "No recommendation available") -> Column:
    """The first message mentioning price (any case), else the first message, else ``fallback``."""
    msgs = F.transform(F.coalesce(doc["recommendations"], F.array().cast("array<struct<message:string>>")), lambda r: r["message"])
    pricey = F.filter(msgs, lambda m: F.lower(m).contains("price"))
    return F.coalesce(F.try_element_at(pricey, F.lit(1)), F.try_element_at(msgs, F.lit(1)), F.lit(fallback))


def bundle_files(spark, folder: str, glob: str = "*.json", one_per_line: bool = False) -> DataFrame:
    """Bundle documents stored as JSON files in ``folder``, one row per document.

    Columns match the bundles table: ``bundle_id`` (a hash of the path, and
    of the line for JSON-lines files), ``zone_id`` (from the document),
    ``file_name``, ``modified_at`` (file modification time) and ``body``.
    By default each file is one (possibly pretty-printed) document read
    whole; ``one_per_line`` reads JSON-lines files such as those this
    library writes, one document per line.
    """
    reader = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True)
    raw = reader.text(folder) if one_per_line else reader.text(folder, wholetext=True)
    ident = F.xxhash64(F.col("_metadata.file_path"), F.col("value")) if one_per_line else F.xxhash64(F.col("_metadata.file_path"))
    raw = raw.where(F.length(F.trim("value")) > 0)
    return raw.select(
        ident.alias("bundle_id"),
        F.get_json_object("value", "$.zone_id").alias("zone_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("body"),
    )
