"""Rollup, zone and landed-table analysis jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cabflow.config import run_folder
from cabflow.operators import landed as L
from cabflow.operators import rollups, summaries, zones
from cabflow.operators.cleaning import loaded_trips
from cabflow.plans import storage
from cabflow.sources import tables


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.landed_trips(spark, folder)


def _loaded(spark: SparkSession, folder: str) -> DataFrame:
    return loaded_trips(tables.trip_records(spark, folder))


def _stored(spark: SparkSession, name: str, result: DataFrame, target: str | None) -> DataFrame:
    """Replace the table at ``target`` (by default one in a new run folder) and read it back."""
    path = target or f"{run_folder(spark, name)}/{name}"
    storage.overwrite(result, path)
    return spark.read.schema(result.schema).parquet(path)


def hourly_stats(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Hourly rollup of the landed table per clock hour and borough, stored as a table."""
    return _stored(spark, "hourly_stats", rollups.hourly_stats(_landed(spark, folder)), target)


LANDED_HOURLY_STATS_SQL = """
WITH g AS (
  SELECT date_trunc('hour', pickup_datetime) AS hour_start, borough, COUNT(*) AS trip_count,
         CAST(SUM(CAST(fare_amount AS DECIMAL(28,8))) AS DOUBLE) AS total_fare,
         CAST(SUM(CAST(tip_amount AS DECIMAL(28,8))) AS DOUBLE) AS total_tips,
         CAST(SUM(CAST(trip_distance AS DECIMAL(28,8))) AS DOUBLE) AS total_distance
  FROM landed_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN total_distance > 0 THEN total_fare / total_distance ELSE 0.0 END AS avg_fare_per_mile FROM g
"""


def daily_summary(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Daily rollup of the landed table per pickup date and borough, stored as a table."""
    return _stored(spark, "daily_summary", rollups.daily_summary(_landed(spark, folder)), target)


LANDED_DAILY_SUMMARY_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS trip_date, borough, COUNT(*) AS total_trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) AS total_revenue,
       CAST(SUM(CAST(trip_distance AS DECIMAL(28,8))) AS DOUBLE) / COUNT(trip_distance) AS avg_trip_distance,
       CAST(SUM(CAST(CASE WHEN fare_amount > 0 THEN 100.0 * tip_amount / fare_amount ELSE 0.0 END AS DECIMAL(28,8))) AS DOUBLE)
         / COUNT(CASE WHEN fare_amount > 0 THEN 100.0 * tip_amount / fare_amount ELSE 0.0 END) AS avg_tip_percentage
FROM landed_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
"""


def minute_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute rollup of the landed table by six dimensions."""
    return rollups.minute_rollup(_landed(spark, folder))


def minute_rollup_by_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute rollup with trip id as a seventh dimension."""
    return rollups.minute_rollup(_landed(spark, folder), ["trip_id"] + rollups.MINUTE_DIMENSIONS)


_MINUTE_MEASURES_SQL = """COUNT(*) AS trip_count,
       CAST(SUM(CAST(fare_amount AS DECIMAL(28,8))) AS DOUBLE) AS total_fare,
       CAST(SUM(CAST(tip_amount AS DECIMAL(28,8))) AS DOUBLE) AS total_tips,
       CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) AS total_amount_sum,
       CAST(SUM(CAST(trip_distance AS DECIMAL(28,8))) AS DOUBLE) AS total_distance,
       MIN(fare_amount) AS min_fare, MAX(fare_amount) AS max_fare"""

LANDED_MINUTE_ROLLUP_SQL = f"""
SELECT date_trunc('minute', pickup_datetime) AS minute_start, vendor_id, payment_type, borough,
       pickup_location_id, dropoff_location_id, passenger_count, {_MINUTE_MEASURES_SQL}
FROM landed_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

LANDED_MINUTE_ROLLUP_BY_TRIP_SQL = f"""
SELECT date_trunc('minute', pickup_datetime) AS minute_start, trip_id, vendor_id, payment_type, borough,
       pickup_location_id, dropoff_location_id, passenger_count, {_MINUTE_MEASURES_SQL}
FROM landed_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
"""


def pickups_with_zone_names(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded trips per pickup zone with the zone's name and borough."""
    return zones.pickups_with_zone_names(_loaded(spark, folder), tables.taxi_zones(spark, folder))


LOADED_PICKUPS_BY_NAMED_ZONE_SQL = """
WITH g AS (
  SELECT PULocationID AS location_id, COUNT(*) AS trips,
         CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) AS revenue
  FROM trip_records WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0 GROUP BY 1)
SELECT g.location_id, z.zone, z.borough, g.trips, g.revenue
FROM g LEFT JOIN taxi_zones z ON z.location_id = g.location_id
"""


def zone_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded pickups and revenue per clock hour and named pickup zone."""
    return zones.zone_hourly_demand(_loaded(spark, folder), tables.taxi_zones(spark, folder))


LOADED_ZONE_HOURLY_DEMAND_SQL = """
WITH g AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, PULocationID AS location_id, COUNT(*) AS trips,
         CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) AS revenue
  FROM trip_records
  WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0 AND tpep_pickup_datetime IS NOT NULL
  GROUP BY 1, 2)
SELECT g.hour_start, g.location_id, z.zone, g.trips, g.revenue
FROM g LEFT JOIN taxi_zones z ON z.location_id = g.location_id
"""


def trip_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Trip ids of the landed table shared by different trips."""
    return L.trip_id_collisions(_landed(spark, folder))


LANDED_SHARED_TRIP_IDS_SQL = """
WITH t AS (
  SELECT trip_id, COUNT(*) AS n FROM landed_trips WHERE trip_id IS NOT NULL AND trip_id <> ''
  GROUP BY trip_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
           trip_distance, fare_amount, total_amount)
SELECT trip_id, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_trips FROM t GROUP BY 1 HAVING COUNT(*) >= 2
"""


def ingestion_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How late landed trips arrived, per pickup date."""
    return L.ingestion_lag_profile(_landed(spark, folder))


LANDED_INGESTION_LAG_SQL = """
WITH l AS (
  SELECT CAST(pickup_datetime AS DATE) AS trip_date,
         CAST(floor(epoch_us(ingestion_time - pickup_datetime) / 1000000.0) AS BIGINT) AS lag
  FROM landed_trips WHERE pickup_datetime IS NOT NULL AND ingestion_time IS NOT NULL)
SELECT trip_date, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lag > 3600) AS late_rows,
       MAX(lag) AS max_lag_seconds, MIN(lag) AS min_lag_seconds
FROM l GROUP BY 1
"""


def approx_distinct_trip_ids_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct message ids per pickup date of the landed table."""
    return L.approx_distinct_trip_ids_daily(_landed(spark, folder))


def approx_fare_quantiles_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of loaded totals per hour of day."""
    return L.approx_fare_quantiles_by_hour(_loaded(spark, folder))


def fit_fare_model(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fare rates learnt from the loaded trips."""
    return L.fit_fare_model(_loaded(spark, folder))


def borough_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded pickups and revenue per pickup borough and hour of day."""
    return zones.borough_hourly_demand(_loaded(spark, folder), tables.taxi_zones(spark, folder))


LOADED_BOROUGH_HOURLY_DEMAND_SQL = """
SELECT z.borough, CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS trips,
       CAST(SUM(CAST(t.total_amount AS DECIMAL(28,8))) AS DOUBLE) AS revenue
FROM trip_records t LEFT JOIN taxi_zones z ON z.location_id = t.PULocationID
WHERE t.total_amount > 0 AND t.trip_distance > 0 AND t.fare_amount > 0 AND t.tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2
"""


def landed_trips_once(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The landed table with repeated deliveries merged, stored as a table."""
    return _stored(spark, "landed_trips_once", L.landed_trips_once(_landed(spark, folder)), target)


LANDED_TRIPS_ONCE_SQL = """
SELECT trip_id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pickup_location_id,
       dropoff_location_id, payment_type, fare_amount, tip_amount, total_amount, borough,
       MIN(ingestion_time) AS ingestion_time, COUNT(*) AS deliveries
FROM landed_trips GROUP BY ALL
"""


PERIODS = [(dt.date(2024, 1, 1), dt.date(2024, 1, 31)), (dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
           (dt.date(2024, 3, 1), dt.date(2024, 3, 31)), (dt.date(2024, 1, 15), dt.date(2024, 3, 10))]


def any_period_report(spark: SparkSession, folder: str, periods: list[tuple[dt.date, dt.date]] = PERIODS) -> DataFrame:
    """Trips, median and high totals and distinct routes per period and borough, from stored daily summaries."""
    return summaries.period_report(_stored(spark, "daily_summaries", summaries.daily_summaries(_landed(spark, folder)), None), periods)
