"""Time-series rollups: hourly stats, daily summary and the per-minute rollup.

These are the stored aggregate tables.  Each is one grouping by a zone-less
time bucket and dimensions; rows without a pickup time are left out, as they
have no bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.money import exact_mean, exact_sum
from cabflow.functions.timefn import hour_start, minute_start
from cabflow.operators.cleaning import with_known_pickup
from cabflow.operators.rankings import tip_percentage

# Dimensions of the per-minute rollup; trip_id can be added as a seventh.
MINUTE_DIMENSIONS = ["vendor_id", "payment_type", "borough", "pickup_location_id",
                     "dropoff_location_id", "passenger_count"]


def hourly_stats(landed: DataFrame) -> DataFrame:
    """Per clock hour and borough: trips, fare, tips, distance and fare per mile.

    ``avg_fare_per_mile`` is a ratio of sums, 0 unless the distance sum is > 0.
    """
    agg = (with_known_pickup(landed)
           .groupBy(hour_start("pickup_datetime").alias("hour_start"), "borough")
           .agg(F.count(F.lit(1)).alias("trip_count"),
                exact_sum("fare_amount").alias("total_fare"),
                exact_sum("tip_amount").alias("total_tips"),
                exact_sum("trip_distance").alias("total_distance")))
    return finish_hourly_stats(agg)


def finish_hourly_stats(agg: DataFrame) -> DataFrame:
    """Add the fare-per-mile ratio to summed hourly rows."""
    return agg.withColumn(
        "avg_fare_per_mile",
        F.when(F.col("total_distance") > 0, F.col("total_fare") / F.col("total_distance"))
        .otherwise(F.lit(0.0)))


def daily_summary(landed: DataFrame) -> DataFrame:
    """Per pickup date and borough: trips, revenue, mean distance, mean tip percent.

    The tip percent is a mean of per-row ratios (0 for a non-positive fare).
    """
    return (with_known_pickup(landed)
            .groupBy(F.to_date("pickup_datetime").alias("trip_date"), "borough")
            .agg(F.count(F.lit(1)).alias("total_trips"),
                 exact_sum("total_amount").alias("total_revenue"),
                 exact_mean("trip_distance").alias("avg_trip_distance"),
                 exact_mean(tip_percentage()).alias("avg_tip_percentage")))


def minute_rollup(landed: DataFrame, dims: list[str] | None = None) -> DataFrame:
    """Per pickup minute and dimension values: counts, money sums and fare extremes."""
    dims = list(MINUTE_DIMENSIONS if dims is None else dims)
    return (with_known_pickup(landed)
            .groupBy(minute_start("pickup_datetime").alias("minute_start"), *dims)
            .agg(*minute_measures()))


def minute_measures():
    """The seven measures of the per-minute rollup."""
    return [F.count(F.lit(1)).alias("trip_count"),
            exact_sum("fare_amount").alias("total_fare"),
            exact_sum("tip_amount").alias("total_tips"),
            exact_sum("total_amount").alias("total_amount_sum"),
            exact_sum("trip_distance").alias("total_distance"),
            F.min("fare_amount").alias("min_fare"),
            F.max("fare_amount").alias("max_fare")]
