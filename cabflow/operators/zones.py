"""Zone lookups: naming pickup zones from the zone table.

Reports aggregate by zone id first and join the names afterwards, so the join
sees one row per group rather than one per trip.  Spark picks the join by the
lookup's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.money import exact_sum
from cabflow.functions.timefn import hour_start
from cabflow.operators.cleaning import with_known_pickup


def lookup_join(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left-join ``lookup`` on a unique key."""
    joined = df.join(lookup, df[left_key] == lookup[right_key], "left")
    return joined.drop(lookup[right_key]) if left_key != right_key else joined


def with_zone_names(df: DataFrame, zones: DataFrame, on: str = "pickup_location_id") -> DataFrame:
    """Add the lookup's ``zone`` and ``borough`` for the location id in column ``on``."""
    return lookup_join(df, zone_names(zones), on, "zone_location_id")


def zone_names(zones: DataFrame) -> DataFrame:
    """The lookup reduced to the columns reports use."""
    return zones.select(F.col("location_id").alias("zone_location_id"),
                        F.col("zone"), F.col("borough"))


def pickups_with_zone_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone id, with the zone's name and borough."""
    per_zone = (trips.groupBy(F.col("pickup_location_id").alias("location_id"))
                .agg(F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("revenue")))
    return (lookup_join(per_zone, zone_names(zones), "location_id", "zone_location_id")
            .select("location_id", "zone", "borough", "trips", "revenue"))


def zone_hourly_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups and revenue per clock hour and pickup zone, with the zone's name."""
    per_cell = (with_known_pickup(trips)
                .groupBy(hour_start("pickup_datetime").alias("hour_start"),
                         F.col("pickup_location_id").alias("location_id"))
                .agg(F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("revenue")))
    return (lookup_join(per_cell, zone_names(zones).drop("borough"), "location_id", "zone_location_id")
            .select("hour_start", "location_id", "zone", "trips", "revenue"))


def borough_hourly_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups and revenue per pickup borough (from the zone lookup) and hour of day.

    Trips are first reduced to one row per (zone, hour) so the lookup join sees
    at most a few thousand rows; zones missing from the lookup, or without a
    borough, count under a NULL borough.
    """
    per_zone = (with_known_pickup(trips)
                .groupBy(F.col("pickup_location_id").alias("location_id"),
                         F.hour("pickup_datetime").cast("int").alias("hour"))
                .agg(F.count(F.lit(1)).alias("trips"),
                     F.sum(F.col("total_amount").try_cast("decimal(28,8)")).alias("revenue_exact")))
    named = lookup_join(per_zone, zone_names(zones).drop("zone"), "location_id", "zone_location_id")
    return (named.groupBy("borough", "hour")
            .agg(F.sum("trips").cast("bigint").alias("trips"),
                 F.sum("revenue_exact").cast("double").alias("revenue"))
            .orderBy(F.asc_nulls_first("borough"), "hour"))
