"""Streaming jobs run to completion over a data folder.

Each job reads its table as a stream (the topic stand-in or the landed table),
drains it with an ``availableNow`` trigger, and returns the result read back
from the job's sink.  In production the same functions run with a 30-second
processing-time trigger against the live topic.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.config import run_folder
from cabflow.operators import messages as M
from cabflow.operators.rollups import MINUTE_DIMENSIONS
from cabflow.sources import tables
from cabflow.streaming import ingest, live, once, silence, sinks, watermarked
from cabflow.streaming.sources import parquet_stream

log = logging.getLogger(__name__)


def _landed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return parquet_stream(spark, tables.table_path(folder, tables.LANDED_TRIPS))


def _topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    return parquet_stream(spark, tables.table_path(folder, tables.TRIP_MESSAGES))


def ingest_trip_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Land every accepted message of the topic; return the landed table."""
    out = run_folder(spark, "ingest_trip_stream")
    ingest.ingest(spark, _topic_stream(spark, folder), f"{out}/landed", f"{out}/rejects", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/landed")


def ingest_trips_once(spark: SparkSession, folder: str, window: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Land every accepted message of the topic once, however often it was delivered; return the landed table."""
    out = run_folder(spark, "ingest_trips_once")
    messages = once.first_deliveries(_topic_stream(spark, folder), window)
    sinks.drain(sinks.append_files(ingest.landed_rows(messages), f"{out}/landed", f"{out}/checkpoint", sinks.trigger_options()))
    return spark.read.parquet(f"{out}/landed")


def silent_vendors(spark: SparkSession, folder: str, limit: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Silences of vendors on the topic longer than ``limit``, with the message that ended each."""
    out = run_folder(spark, "silent_vendors")
    kept = {"spells": silence.sending_spells(_topic_stream(spark, folder), limit), "latest": _topic_stream(spark, folder).agg(F.max("timestamp").alias("timestamp"))}
    sinks.drain(*[live.keep_complete(rows, f"{out}/{name}", f"{out}/checkpoint-{name}") for name, rows in kept.items()])
    spells, latest = (spark.read.schema(rows.schema).parquet(f"{out}/{name}") for name, rows in kept.items())
    return silence.silences(spells, latest, limit)


def ingest_stream_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Messages read, accepted and rejected by one ingest run, with its duration and rate."""
    out = run_folder(spark, "ingest_stream_metrics")
    run = ingest.ingest(spark, _topic_stream(spark, folder), f"{out}/landed", f"{out}/rejects",
                        f"{out}/checkpoint")
    return spark.createDataFrame(
        [(run.messages, run.accepted, run.rejected, float(run.seconds), float(run.rows_per_second))],
        "messages bigint, accepted bigint, rejected bigint, seconds double, rows_per_second double")


def _complete(spark, folder, name, build) -> DataFrame:
    out = run_folder(spark, name)
    result = build(_landed_stream(spark, folder))
    sinks.drain(live.keep_complete(result, f"{out}/result", f"{out}/checkpoint"))
    return spark.read.schema(result.schema).parquet(f"{out}/result")


def live_summary_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The landed table's headline summary, kept by a stream."""
    return _complete(spark, folder, "live_summary_stream", live.summary_stream)


def live_payment_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per stored payment text, kept by a stream."""
    return _complete(spark, folder, "live_payment_stream", live.payment_stream)


def live_hourly_profile_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and mean total per hour of day, kept by a stream."""
    return _complete(spark, folder, "live_hourly_profile_stream", live.hourly_profile_stream)


def _upserted(spark, folder, name, build, keys, time_column, by_hour=False) -> DataFrame:
    out = run_folder(spark, name)
    result = build(_landed_stream(spark, folder))
    sinks.drain(live.keep_upserted(result, f"{out}/result", f"{out}/checkpoint", keys, time_column,
                                   by_hour=by_hour))
    return spark.read.parquet(f"{out}/result").select(*result.columns)


def live_timeseries_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per clock hour, upserted per pickup date as rows stream in."""
    return _upserted(spark, folder, "live_timeseries_stream", live.timeseries_stream,
                     ["hour_start"], "hour_start")


def stream_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly rollup per hour and borough, upserted per pickup date."""
    return _upserted(spark, folder, "stream_hourly_stats", live.hourly_stats_stream,
                     ["hour_start", "borough"], "hour_start")


def stream_minute_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The per-minute rollup by six dimensions, stored in hourly segments."""
    return _upserted(spark, folder, "stream_minute_rollup", live.minute_rollup_stream,
                     ["minute_start"] + MINUTE_DIMENSIONS, "minute_start", by_hour=True)


def stream_gate_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The gate's counts and score over accepted topic messages, kept by a stream."""
    out = run_folder(spark, "stream_gate_metrics")
    accepted = M.conform_ingest(M.accepted_messages(_topic_stream(spark, folder)))
    result = live.gate_stream(accepted)
    sinks.drain(live.keep_complete(result, f"{out}/result", f"{out}/checkpoint"))
    return spark.read.schema(result.schema).parquet(f"{out}/result")


def watermarked_minute_rollup(spark: SparkSession, folder: str, lateness: str = "10 minutes") -> DataFrame:
    """Minutes of accepted topic messages, finalised after ``lateness``; later rows dropped.

    Messages whose pickup lies well after they were sent go to a table of their own.
    """
    out = run_folder(spark, "watermarked_minute_rollup")
    trips, early = watermarked.split_future_pickups(M.decode_messages(_topic_stream(spark, folder)))
    sinks.drain(sinks.append_files(early, f"{out}/future", f"{out}/future-checkpoint", sinks.trigger_options()))
    log.info("set aside %d messages with a future pickup", spark.read.schema(early.schema).parquet(f"{out}/future").count())
    result = watermarked.watermarked_minute_rollup(trips, lateness)
    query = sinks.append_files(result.withColumn("segment", live.hour_segment("minute_start")),
                               f"{out}/result", f"{out}/checkpoint", sinks.trigger_options())
    sinks.drain(query)
    return spark.read.parquet(f"{out}/result").select(*result.columns)


def paced_replay_publish(spark: SparkSession, folder: str, files_per_batch: int = 1,
                         interval: str = "1 second") -> DataFrame:
    """Replay trip files onto a topic stand-in: ``files_per_batch`` files every ``interval``.

    The rows of each batch are dealt to all cores: a file is often read by one
    task, which alone would encode its messages too slowly to keep the pace.
    """
    out = run_folder(spark, "paced_replay_publish")
    rows = parquet_stream(spark, tables.table_path(folder, tables.TRIP_RECORDS),
                          max_files_per_trigger=files_per_batch).repartition(spark.sparkContext.defaultParallelism)
    published = M.encode_messages(M.normalize_messages(rows, full=True, whole_seconds=True), keyed=True)
    query = sinks.append_files(published, f"{out}/topic", f"{out}/checkpoint",
                               sinks.trigger_options(available_now=False, every=interval))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    sent = spark.read.parquet(f"{out}/topic")
    skipped = tables.trip_records(spark, folder).filter(M.reject_reason().isNotNull()).count()
    log.info("replayed %d messages, skipped %d rows", sent.count(), skipped)
    return sent


# The same results stated as batch SQL over the whole tables.

LANDED_SUMMARY_SQL = """
SELECT COUNT(*) AS total_trips,
       COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE), 0.0) AS total_revenue,
       COALESCE(CAST(SUM(CAST(trip_distance AS DECIMAL(28,8))) AS DOUBLE) / COUNT(trip_distance), 0.0) AS avg_distance,
       COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) / COUNT(total_amount), 0.0) AS avg_fare,
       COALESCE(CAST(SUM(CAST(tip_amount AS DECIMAL(28,8))) AS DOUBLE) / COUNT(tip_amount), 0.0) AS avg_tip,
       MIN(pickup_datetime) AS first_trip, MAX(pickup_datetime) AS last_trip
FROM landed_trips
"""

LANDED_HOURLY_PROFILE_SQL = """
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) AS revenue,
       CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) / COUNT(total_amount) AS avg_fare
FROM landed_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""

LANDED_HOURLY_SERIES_SQL = """
SELECT date_trunc('hour', pickup_datetime) AS hour_start, COUNT(*) AS trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) AS revenue
FROM landed_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""
