"""A per-minute rollup over the trip stream that finalises minutes after a lateness bound.

Unlike the upserted rollups, this one emits each minute once, in append mode,
after the stream's event time has passed the minute's end by ``lateness``;
rows arriving later than that are dropped and the state for finished minutes
is freed.  Event time is the zone-less pickup read as UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.money import exact_sum
from cabflow.functions.timefn import EPOCH_NTZ, epoch_micros, parse_iso
from cabflow.operators.messages import conform_typed
from cabflow.operators.rollups import MINUTE_DIMENSIONS


def split_future_pickups(decoded: DataFrame, ahead: str = "1 hour") -> tuple[DataFrame, DataFrame]:
    """Accepted messages as typed trips, and those whose pickup lies more than ``ahead`` after the record's timestamp.

    One such pickup would move the watermark past every real trip to come.
    """
    accepted = decoded.filter("accepted").select("partition", "offset", "timestamp", "msg.*")
    pickup = F.timestamp_micros(epoch_micros(parse_iso("pickup_datetime")))
    future = F.coalesce(pickup > F.col("timestamp") + F.expr(f"INTERVAL {ahead}"), F.lit(False))
    return conform_typed(accepted.filter(~future)), accepted.filter(future)


def watermarked_minute_rollup(trips: DataFrame, lateness: str = "10 minutes",
                              dims: list[str] | None = None) -> DataFrame:
    """Minute rollup of a trip stream, finalised once the watermark passes each minute."""
    dims = list(MINUTE_DIMENSIONS if dims is None else dims)
    event = F.timestamp_micros(epoch_micros("pickup_datetime"))
    minute = F.window("event_time", "1 minute")
    agg = (trips.filter(F.col("pickup_datetime").isNotNull())
           .withColumn("event_time", event)
           .withWatermark("event_time", lateness)
           .groupBy(minute.alias("w"), *dims)
           .agg(F.count(F.lit(1)).alias("trip_count"),
                exact_sum("fare_amount").alias("total_fare"),
                exact_sum("tip_amount").alias("total_tips"),
                exact_sum("total_amount").alias("total_amount_sum"),
                exact_sum("trip_distance").alias("total_distance"),
                F.min("fare_amount").alias("min_fare"), F.max("fare_amount").alias("max_fare")))
    start_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(F.col("w.start")), F.expr(EPOCH_NTZ))
    return agg.select(start_ntz.alias("minute_start"), *dims, "trip_count", "total_fare", "total_tips",
                      "total_amount_sum", "total_distance", "min_fare", "max_fare")
