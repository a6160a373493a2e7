"""Trips under way per hour, unusual fares per route, and a forecast of pickups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.timefn import EPOCH_NTZ, epoch_micros

HOUR = 3_600_000_000  # microseconds
ROUTE = ["pickup_location_id", "dropoff_location_id"]


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Per clock hour: trips begun, the most under way at one moment, its first moment, and the mean number.

    A trip counts from its pickup up to, not including, its dropoff.  Starts and
    ends are summed per moment first, and each hour is then worked out on its own
    from the number carried into it.
    """
    timed = trips.filter("dropoff_datetime > pickup_datetime")
    moments = (timed.select(F.explode(F.array(
                   F.struct(epoch_micros("pickup_datetime").alias("t"), F.lit(1).alias("d"), F.lit(1).alias("s")),
                   F.struct(epoch_micros("dropoff_datetime").alias("t"), F.lit(-1).alias("d"), F.lit(0).alias("s")))).alias("e"))
               .groupBy("e.t").agg(F.sum("e.d").alias("change"), F.sum("e.s").alias("started"))
               .withColumn("hour", F.col("t") - F.pmod("t", F.lit(HOUR))))
    in_order = Window.orderBy("hour")  # one row per clock hour that has a start or an end
    hours = (moments.groupBy("hour").agg(F.sum("change").alias("net"))
             .withColumn("after", F.sum("net").over(in_order))
             .withColumn("next", F.lead("hour").over(in_order)))
    quiet = (hours.filter((F.col("after") > 0) & (F.col("next") > F.col("hour") + HOUR))
             .select(F.explode(F.sequence(F.col("hour") + HOUR, F.col("next") - HOUR, F.lit(HOUR))).alias("hour"), F.col("after").alias("carried")))
    carried = hours.select("hour", (F.col("after") - F.col("net")).alias("carried")).union(quiet)
    levels = (moments.select("hour", "t", "change", "started")
              .union(carried.select("hour", "hour", "carried", F.lit(0)))
              .groupBy("hour", "t").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
              .withColumn("level", F.sum("change").over(Window.partitionBy("hour").orderBy("t"))))
    busy = (levels.groupBy("hour")
            .agg(F.sum("started").alias("started_trips"), F.max(F.struct("level", -F.col("t"))).alias("peak"),
                 F.sum(F.col("change") * (F.col("hour") + HOUR - F.col("t"))).alias("busy"))
            .filter("busy > 0"))
    moment = lambda c: F.timestamp_add("MICROSECOND", c, F.expr(EPOCH_NTZ))
    return busy.select(moment(F.col("hour")).alias("hour_start"), "started_trips", F.col("peak.level").alias("peak_trips"),
                       moment(-F.col("peak.col2")).alias("peak_time"), (F.col("busy") / F.lit(float(HOUR))).alias("avg_trips"))


def route_fare_outliers(trips: DataFrame, ratio: int = 3) -> DataFrame:
    """Trips that cost more than ``ratio`` times their route's median fare, or less than the median over ``ratio``.

    The median comes from its two middle fares, and amounts are compared as decimals.
    """
    known = trips.filter(F.col(ROUTE[0]).isNotNull() & F.col(ROUTE[1]).isNotNull())
    routes = known.groupBy(*ROUTE).agg(
        F.count("*").alias("route_trips"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY fare_amount)").alias("_low"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY fare_amount DESC)").alias("_high"))
    exact = lambda c: F.col(c).cast("decimal(26,8)")
    twice, fare = exact("_low") + exact("_high"), exact("fare_amount") * 2
    unusual = (fare > twice * ratio) | (fare * ratio < twice)
    return (known.join(routes, ROUTE).filter(unusual)
            .withColumn("route_median_fare", (twice / 2).cast("double"))
            .select(*ROUTE, "vendor_id", "pickup_datetime", "dropoff_datetime", "trip_distance", "fare_amount", "route_trips",
                    "route_median_fare", (F.col("fare_amount") / F.col("route_median_fare")).alias("fare_ratio")))


def zone_demand_forecast(trips: DataFrame, zones: DataFrame, train_start: dt.date, cutoff: dt.date, days: int = 7) -> DataFrame:
    """Predicted and actual pickups per zone and clock hour of the ``days`` from ``cutoff``.

    The forecast is the zone's mean for that hour of day over the training days.
    """
    start, split, end = (F.to_timestamp_ntz(F.lit(f"{d} 00:00:00")) for d in (train_start, cutoff, cutoff + dt.timedelta(days=days)))
    pickup = F.col("pickup_datetime")
    hourly = (trips.filter((pickup >= start) & (pickup < end)).withColumn("t", epoch_micros("pickup_datetime"))
              .groupBy(F.col("pickup_location_id").alias("location_id"), (F.col("t") - F.pmod("t", F.lit(HOUR))).alias("hour"))
              .agg(F.count("*").alias("trips")))
    first = epoch_micros(split)
    of_day = F.pmod(F.col("hour") / HOUR, F.lit(24)).cast("int").alias("of_day")
    usual = (hourly.filter(F.col("hour") < first).groupBy("location_id", of_day)
             .agg((F.sum("trips") / float((cutoff - train_start).days)).alias("mean")))
    actual = hourly.filter(F.col("hour") >= first).select("location_id", "hour", "trips")
    slots = (zones.select("location_id").distinct()
             .select("location_id", F.explode(F.sequence(first, epoch_micros(end) - HOUR, F.lit(HOUR))).alias("hour"))
             .select("location_id", "hour", of_day))
    return (slots.join(usual, ["location_id", "of_day"], "left").join(actual, ["location_id", "hour"], "left")
            .select("location_id", F.timestamp_add("MICROSECOND", F.col("hour"), F.expr(EPOCH_NTZ)).alias("hour_start"),
                    F.coalesce("mean", F.lit(0.0)).alias("predicted_trips"), F.coalesce("trips", F.lit(0)).cast("bigint").alias("actual_trips")))
