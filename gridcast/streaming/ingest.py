"""Hourly ingestion as Structured Streaming over landed files.

Grid records, market price rows and weather pages arrive as Parquet files.
Each source is a file stream; every micro-batch reduces its rows to the
winning record per key (latest batch / file / fetch) and writes those
candidates under ``candidates/<source>/epoch=<batch id>``, overwriting that
folder if the batch is replayed after a failure.  Nothing else is mutated.

Because "latest wins" is a maximum over an ordering, folding candidates is
commutative and idempotent: the stored tables obtained from all candidates
equal the batch fold of all records whatever the arrival order, and a
restart from the checkpoint neither loses nor double-counts a batch.  Late
rows of any age update in place, so there is no watermark.  Each batch costs
only its own rows; :func:`materialize` (or a compaction job) folds the
candidates into new versions of the stored tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import upsert as up
from gridcast.schemas import KEY, TS, WEATHER_MEASURES
from gridcast.session import maybe_read_parquet
from gridcast.sources import raw
from gridcast.sources.sinks import upsert_months

SOURCES = ("grid", "price", "weather")
GRID_ORDER = ("fetched_at", "batch_id", "page_offset", "position")


def grid_candidates(batch: DataFrame) -> DataFrame:
    """Per (zone, hour, type) the winning D/DF record of this batch, with its ordering fields."""
    recs = raw.demand_records(raw.parse_grid_records(batch, keep_respondent=True))
    return _grid_winners(recs.select(KEY, TS, "type", "value", "respondent", "obs_id", *GRID_ORDER))


def _grid_winners(recs: DataFrame) -> DataFrame:
    fields = ["value", "respondent", "obs_id", *GRID_ORDER]
    pick = F.max_by(F.struct(*fields), up.arrival_order())
    return recs.groupBy(KEY, TS, "type").agg(pick.alias("w")).select(KEY, TS, "type", *[F.col(f"w.{f}").alias(f) for f in fields])


def price_candidates(batch: DataFrame) -> DataFrame:
    """Per (zone, hour) the latest price row of this batch (NULL price kept)."""
    rows = raw.zone_price_rows(batch)
    return _price_winners(rows)


def _price_winners(rows: DataFrame) -> DataFrame:
    pick = F.max_by(F.struct("lmp", "file_date", "row_id"), F.struct("file_date", "row_id"))
    return rows.groupBy(KEY, TS).agg(pick.alias("w")).select(KEY, TS, "w.lmp", "w.file_date", "w.row_id")


def weather_candidates(batch: DataFrame) -> DataFrame:
    """Per (zone, hour) the measures of this batch's latest fetched page."""
    return _weather_winners(raw.parse_weather_pages(batch))


def _weather_winners(hours: DataFrame) -> DataFrame:
    fields = [*WEATHER_MEASURES, "fetched_at", "page_id"]
    pick = F.max_by(F.struct(*fields), F.struct("fetched_at", "page_id"))
    return hours.groupBy(KEY, TS).agg(pick.alias("w")).select(KEY, TS, *[F.col(f"w.{f}").alias(f) for f in fields])


CANDIDATES = {"grid": grid_candidates, "price": price_candidates, "weather": weather_candidates}


def _run_log_row(spark: SparkSession, source: str, epoch: int, rows: int) -> DataFrame:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    df = spark.createDataFrame(
        [(now, "hourly_ingest_stream", f"{source}_batch", "success", f"batch {epoch}: {rows} candidate keys", None, epoch)],
        "run_ts string, workflow_name string, step_name string, status string, message string, error_text string, batch_id long",
    )
    return df.withColumn("run_ts", F.to_timestamp(F.concat("run_ts", F.lit("+00:00")), "yyyy-MM-dd HH:mm:ssXXX"))


def log_merge(spark: SparkSession, root: str, rows: int) -> None:
    """Log that the winners so far were merged into the stored tables, which now hold ``rows`` rows."""
    now = dt.datetime.now(dt.timezone.utc)
    row = _run_log_row(spark, "tables", 0, rows).withColumns({"step_name": F.lit("merge"), "message": F.lit(f"stored tables hold {rows} rows")})
    row.write.parquet(f"{root}/run_log/source=tables/epoch={int(now.timestamp() * 1_000_000)}")


def fold_batch(root: str, source: str):
    """The ``foreachBatch`` handler of one source: write this batch's candidates and one run-log row."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{root}/candidates/{source}/epoch={epoch_id}"
        CANDIDATES[source](batch).write.mode("overwrite").parquet(path)
        n = spark.read.parquet(path).count()
        _run_log_row(spark, source, epoch_id, n).write.mode("overwrite").parquet(
            f"{root}/run_log/source={source}/epoch={epoch_id}"
        )

    return handle


def landed_stream(spark: SparkSession, folder: str, glob: str, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` that match ``glob``, and of all files in the table folders that match it."""
    # Spark streams from a path that names a single file only if it is a pattern.
    path = f"{folder}/{{{glob}}}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_streams(
    spark: SparkSession,
    landing: dict[str, tuple[str, str]],
    root: str,
    max_files: int | None = None,
) -> None:
    """Process every landed file not yet seen, one source after the other, then stop.

    ``landing`` maps ``grid``, ``price`` and ``weather`` to ``(folder, glob)``.
    Checkpoints live in ``<root>/checkpoints/<source>``; running again with
    the same ``root`` resumes where the last run stopped.
    """
    for source in SOURCES:
        if source not in landing:
            continue
        folder, glob = landing[source]
        q = (
            landed_stream(spark, folder, glob, max_files)
            .writeStream.foreachBatch(fold_batch(root, source))
            .option("checkpointLocation", f"{root}/checkpoints/{source}")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()


def start_streams(
    spark: SparkSession,
    landing: dict[str, tuple[str, str]],
    root: str,
    every: str = "1 hour",
    max_files: int | None = None,
) -> list:
    """Start the three source streams concurrently on a processing-time trigger (e.g. hourly polling).

    Returns the running ``StreamingQuery`` handles; stop them with ``stop()``.
    The same checkpoints as :func:`run_streams` are used, so both modes can
    be mixed on one ``root``.
    """
    queries = []
    for source in SOURCES:
        if source not in landing:
            continue
        folder, glob = landing[source]
        queries.append(
            landed_stream(spark, folder, glob, max_files)
            .writeStream.queryName(f"gridcast_{source}_ingest")
            .foreachBatch(fold_batch(root, source))
            .option("checkpointLocation", f"{root}/checkpoints/{source}")
            .trigger(processingTime=every)
            .start()
        )
    return queries


WINNERS = {"grid": _grid_winners, "price": _price_winners, "weather": _weather_winners}
CANDIDATE_SCHEMAS = {
    "grid": "zone_id string, timestamp timestamp, type string, value double, respondent string, obs_id long, "
    "fetched_at timestamp, batch_id long, page_offset int, position int",
    "price": "zone_id string, timestamp timestamp, lmp double, file_date date, row_id long",
    "weather": "zone_id string, timestamp timestamp, temp_c double, humidity double, wind_speed double, "
    "precipitation double, fetched_at timestamp, page_id long",
}


def _latest_compaction(spark: SparkSession, root: str, source: str) -> tuple[DataFrame | None, int]:
    comp = maybe_read_parquet(spark, f"{root}/compacted/{source}")
    if comp is None:
        return None, -1
    upto = comp.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return comp.where(F.col("upto") == upto).drop("upto"), int(upto)


def current_winners(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Winning record per key: the latest compaction plus the candidates of later batches.

    Only candidate folders newer than the compaction are read (partition
    pruning on ``epoch``).
    """
    base, upto = _latest_compaction(spark, root, source)
    cand = maybe_read_parquet(spark, f"{root}/candidates/{source}")
    if cand is None:
        newer = spark.createDataFrame([], CANDIDATE_SCHEMAS[source])
    else:
        newer = cand.where(F.col("epoch") > upto).drop("epoch")
    rows = newer if base is None else base.unionByName(newer)
    return WINNERS[source](rows)


def compact(spark: SparkSession, root: str) -> dict[str, int]:
    """Fold every source's candidates into a new winners table ``compacted/<source>/upto=<epoch>``.

    Winners keep their ordering fields, so a batch that arrives later with
    older data still loses to them.  Existing folders are left in place;
    readers use the newest compaction.  Returns the last folded epoch per source.
    """
    done = {}
    for source in SOURCES:
        cand = maybe_read_parquet(spark, f"{root}/candidates/{source}")
        if cand is None:
            continue
        last = cand.agg(F.max("epoch")).first()[0]
        if last is None:
            continue
        _, upto = _latest_compaction(spark, root, source)
        if int(last) <= upto:
            done[source] = upto
            continue
        winners = current_winners(spark, root, source)
        winners.write.mode("overwrite").parquet(f"{root}/compacted/{source}/upto={int(last)}")
        done[source] = int(last)
    return done


def incoming_grid(spark: SparkSession, root: str) -> DataFrame:
    """Region, demand and forecast of each zone and hour by the current winners."""
    return up.latest_grid_values(current_winners(spark, root, "grid"))


def incoming_price(spark: SparkSession, root: str) -> DataFrame:
    """Price of each zone and hour by the current winners."""
    return current_winners(spark, root, "price").select(KEY, TS, F.col("lmp").alias("price_per_mwh"))


def materialize(spark: SparkSession, root: str, stored_grid: DataFrame, stored_weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold the current winners into the stored tables; the same merges as the batch jobs."""
    grid = up.merge_prices(up.merge_grid(stored_grid, incoming_grid(spark, root)), incoming_price(spark, root))
    weather = up.merge_weather(stored_weather, current_winners(spark, root, "weather").drop("fetched_at", "page_id"))
    return grid, weather


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """The per-batch run-log rows written by the streams."""
    return spark.read.parquet(f"{root}/run_log")


def _applied(spark: SparkSession, root: str, source: str) -> int:
    done = maybe_read_parquet(spark, f"{root}/applied/{source}")
    return -1 if done is None else int(done.agg(F.max("upto")).first()[0])


def _newer_keys(spark: SparkSession, root: str, source: str, after: int) -> tuple[DataFrame | None, int]:
    cand = maybe_read_parquet(spark, f"{root}/candidates/{source}")
    if cand is None:
        return None, after
    last = cand.agg(F.max("epoch")).first()[0]
    if last is None or int(last) <= after:
        return None, after
    return cand.where(F.col("epoch") > after).select(KEY, TS).distinct(), int(last)


def apply_to_tables(spark: SparkSession, root: str, grid_table: str, weather_table: str) -> dict[str, int]:
    """Upsert the zone-hours touched by batches not yet applied into the tables stored by month at the given paths.

    For every touched key the winners over all batches are used (not just the
    new one), so an old record arriving late still loses; only the months of
    touched keys are rewritten.  The applied epoch per source is recorded
    afterwards, so a failed run is simply repeated.
    """
    scratch = f"{root}/scratch/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    done = {}
    grid_keys, g_upto = _newer_keys(spark, root, "grid", _applied(spark, root, "grid"))
    price_keys, p_upto = _newer_keys(spark, root, "price", _applied(spark, root, "price"))
    keys = [k for k in (grid_keys, price_keys) if k is not None]
    if keys:
        touched = keys[0] if len(keys) == 1 else keys[0].unionByName(keys[1]).distinct()

        def merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            grid = incoming_grid(spark, root).join(incoming, [KEY, TS], "left_semi")
            return up.merge_prices(up.merge_grid(stored, grid), incoming_price(spark, root).join(incoming, [KEY, TS], "left_semi"))

        upsert_months(grid_table, touched, merge, f"{scratch}/grid")
        done.update({"grid": g_upto, "price": p_upto})
    weather_keys, w_upto = _newer_keys(spark, root, "weather", _applied(spark, root, "weather"))
    if weather_keys is not None:
        winners = current_winners(spark, root, "weather").join(weather_keys, [KEY, TS], "left_semi")
        upsert_months(weather_table, winners, up.merge_weather, f"{scratch}/weather")
        done["weather"] = w_upto
    for source, upto in done.items():
        spark.createDataFrame([(upto,)], "upto long").write.mode("append").parquet(f"{root}/applied/{source}")
    return done
