"""Estimate jobs over the simulated geo feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators import estimates as E
from cabflow.sources import tables

# Average speed used by the duration job when none is given.
DEFAULT_MPH = 12.0


def planar_trip_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Flat-map miles from each geo trip's coordinates."""
    return E.with_planar_distance(tables.geo_trips(spark, folder))


GEO_PLANAR_MILES_SQL = """
SELECT trip_id, trip_distance,
       CASE WHEN pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL
             AND dropoff_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL
            THEN greatest(floor(69.0 * sqrt((dropoff_latitude - pickup_latitude) * (dropoff_latitude - pickup_latitude)
                 + (dropoff_longitude - pickup_longitude) * (dropoff_longitude - pickup_longitude)) * 100.0 + 0.5) / 100.0, 0.1)
       END AS planar_miles
FROM geo_trips
"""


def estimated_trip_duration(spark: SparkSession, folder: str, mph: float = DEFAULT_MPH) -> DataFrame:
    """Duration and dropoff of each geo trip at ``mph``."""
    return E.with_estimated_duration(tables.geo_trips(spark, folder), mph)


GEO_DURATION_AT_12_MPH_SQL = """
WITH m AS (
  SELECT trip_id, pickup_datetime, CAST(floor(50 * CAST(trip_distance AS DECIMAL(16,6)) + 0.5) AS BIGINT) AS tenths FROM geo_trips)
SELECT trip_id, tenths / 10.0 AS est_minutes, tenths * 6 AS est_seconds,
       TRY_CAST(pickup_datetime AS TIMESTAMP) + to_seconds(tenths * 6) AS est_dropoff
FROM m
"""


def estimated_trip_fare(spark: SparkSession, folder: str, surge: float = 1.0,
                        tip_rate: float = 0.0) -> DataFrame:
    """Model fare, card tip and total of each geo trip."""
    return E.with_estimated_fare(tables.geo_trips(spark, folder), surge, tip_rate)


GEO_MODEL_FARE_SQL = """
WITH f AS (
  SELECT trip_id, payment_type, extra, tolls_amount,
         floor((1500 + 1500 * CAST(trip_distance AS DECIMAL(16,6)) + 5 * trip_duration_seconds + 3) / 6) / 100.0 AS est_fare
  FROM geo_trips),
t AS (SELECT *, CASE WHEN payment_type = 'Credit card' THEN floor(est_fare * 0.0 * 100.0 + 0.5) / 100.0 ELSE 0.0 END AS est_tip FROM f)
SELECT trip_id, est_fare, est_tip, est_fare + extra + tolls_amount + est_tip + 0.5 + 0.3 AS est_total FROM t
"""


def trip_tip_percentage(spark: SparkSession, folder: str) -> DataFrame:
    """Tip percent of fare for each geo trip."""
    return E.trip_tip_percentage(tables.geo_trips(spark, folder))


GEO_TIP_PERCENT_SQL = """
SELECT trip_id, fare_amount, tip_amount,
       CASE WHEN fare_amount > 0 THEN 100.0 * tip_amount / fare_amount ELSE 0.0 END AS tip_percentage
FROM geo_trips
"""


def geo_borough_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean distance and duration per borough pair of the geo feed."""
    return E.geo_borough_flows(tables.geo_trips(spark, folder))


GEO_BOROUGH_PAIR_FLOWS_SQL = """
SELECT pickup_borough, dropoff_borough, COUNT(*) AS trips,
       CAST(SUM(CAST(trip_distance AS DECIMAL(28,8))) AS DOUBLE) / COUNT(trip_distance) AS avg_distance,
       CAST(SUM(CAST(trip_duration_seconds AS DECIMAL(28,8))) AS DOUBLE) / COUNT(trip_duration_seconds) AS avg_duration_seconds
FROM geo_trips GROUP BY 1, 2
"""
