"""Jobs on fleet use, unusual fares and expected demand over the loaded trip files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators import demand as D
from cabflow.operators import durations, sequences, zone_patterns
from cabflow.operators.cleaning import loaded_trips
from cabflow.sources import tables


def trips_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """How many trips are under way at once, hour by hour."""
    return D.trips_in_progress(loaded_trips(tables.trip_records(spark, folder)))


def route_fare_outliers(spark: SparkSession, folder: str, ratio: int = 3) -> DataFrame:
    """Trips charged far more or far less than usual for their route."""
    return D.route_fare_outliers(loaded_trips(tables.trip_records(spark, folder)), ratio)


LOADED_ROUTE_FARE_OUTLIERS_SQL = """
WITH t AS (
  SELECT *, CAST(fare_amount AS DECIMAL(18,4)) AS fare,
         row_number() OVER (PARTITION BY PULocationID, DOLocationID ORDER BY fare_amount) AS place,
         count(*) OVER (PARTITION BY PULocationID, DOLocationID) AS n
  FROM trip_records
  WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0 AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
m AS (
  SELECT PULocationID, DOLocationID, min(fare) + max(fare) AS twice
  FROM t WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY 1, 2)
SELECT CAST(t.PULocationID AS INTEGER) AS pickup_location_id, CAST(t.DOLocationID AS INTEGER) AS dropoff_location_id,
       CAST(VendorID AS INTEGER) AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       trip_distance, fare_amount, n AS route_trips, CAST(twice AS DOUBLE) / 2 AS route_median_fare,
       fare_amount / (CAST(twice AS DOUBLE) / 2) AS fare_ratio
FROM t JOIN m ON t.PULocationID = m.PULocationID AND t.DOLocationID = m.DOLocationID
WHERE 2 * fare > 3 * twice OR 6 * fare < twice
"""


def zone_demand_forecast(spark: SparkSession, folder: str, train_start: dt.date = dt.date(2024, 1, 1),
                         cutoff: dt.date = dt.date(2024, 3, 25), days: int = 7) -> DataFrame:
    """Expected and actual pickups per zone and hour of the week after ``cutoff``."""
    return D.zone_demand_forecast(loaded_trips(tables.trip_records(spark, folder)), tables.taxi_zones(spark, folder), train_start, cutoff, days)


def pickup_bursts(spark: SparkSession, folder: str, pause: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Spells in which a zone's pickups follow each other with less than ``pause`` between them."""
    return sequences.pickup_bursts(loaded_trips(tables.trip_records(spark, folder)), int(pause.total_seconds()))


LOADED_PICKUP_BURSTS_SQL = """
WITH p AS (
  SELECT CAST(PULocationID AS INTEGER) AS location_id, tpep_pickup_datetime AS t,
         CASE WHEN t - lag(t) OVER (PARTITION BY PULocationID ORDER BY t) < INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS new
  FROM trip_records
  WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0 AND PULocationID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL),
b AS (SELECT *, sum(new) OVER (PARTITION BY location_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS burst FROM p)
SELECT location_id, min(t) AS first_pickup, max(t) AS last_pickup, count(*) AS pickups FROM b GROUP BY location_id, burst
"""


def last_fare_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip's fare next to that of the last trip that had ended on its route."""
    return sequences.last_fare_quotes(loaded_trips(tables.trip_records(spark, folder)))


LOADED_LAST_FARE_QUOTES_SQL = """
WITH t AS (
  SELECT CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
         tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, fare_amount
  FROM trip_records
  WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
e AS (SELECT pickup_location_id AS a, dropoff_location_id AS b, dropoff_datetime AS ended, max(fare_amount) AS fare FROM t GROUP BY 1, 2, 3)
SELECT t.*, e.fare AS quoted_fare, e.ended AS quote_time
FROM t ASOF LEFT JOIN e ON t.pickup_location_id = e.a AND t.dropoff_location_id = e.b AND t.pickup_datetime >= e.ended
"""


def zone_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of zones that trade many trips with each other."""
    return zone_patterns.zone_groups(loaded_trips(tables.trip_records(spark, folder)))


def trip_time_prediction(spark: SparkSession, folder: str, train_start: dt.date = dt.date(2024, 1, 1),
                         cutoff: dt.date = dt.date(2024, 3, 25), days: int = 7) -> DataFrame:
    """How long each trip of the week after ``cutoff`` should take, learnt from trips that ended before."""
    return durations.trip_time_prediction(loaded_trips(tables.trip_records(spark, folder)), train_start, cutoff, days)
