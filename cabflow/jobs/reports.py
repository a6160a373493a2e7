"""Report jobs over the trip files, loaded trips and the landed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators import rankings, reports
from cabflow.operators.cleaning import clean_trips, conform_raw, loaded_trips
from cabflow.sources import tables


def _loaded(spark: SparkSession, folder: str) -> DataFrame:
    return loaded_trips(tables.trip_records(spark, folder))


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.landed_trips(spark, folder)


def clean_trip_records(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-file rows with positive total, distance and fare, source columns unchanged."""
    return clean_trips(tables.trip_records(spark, folder))


CLEAN_TRIP_RECORDS_SQL = """
SELECT * FROM trip_records
WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0
"""


def conform_raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-file rows renamed and typed by position into warehouse columns, unfiltered."""
    return conform_raw(tables.trip_records(spark, folder))


CONFORMED_TRIP_RECORDS_SQL = """
SELECT CAST(VendorID AS INTEGER) AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, CAST(passenger_count AS BIGINT) AS passenger_count,
       CAST(trip_distance AS DOUBLE) AS trip_distance, CAST(RatecodeID AS BIGINT) AS ratecode_id,
       CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, Airport_fee AS airport_fee
FROM trip_records
"""


def trip_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the landed table."""
    return reports.trip_count(_landed(spark, folder))


LANDED_TRIP_COUNT_SQL = "SELECT COUNT(*) AS trips FROM landed_trips"


def trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the loaded trips."""
    return reports.trip_summary(_loaded(spark, folder))


LOADED_TRIP_SUMMARY_SQL = """
SELECT COUNT(*) AS total_trips,
       COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE), 0.0) AS total_revenue,
       COALESCE(CAST(SUM(CAST(trip_distance AS DECIMAL(28,8))) AS DOUBLE) / COUNT(trip_distance), 0.0) AS avg_distance,
       COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) / COUNT(total_amount), 0.0) AS avg_fare,
       COALESCE(CAST(SUM(CAST(tip_amount AS DECIMAL(28,8))) AS DOUBLE) / COUNT(tip_amount), 0.0) AS avg_tip,
       MIN(tpep_pickup_datetime) AS first_trip, MAX(tpep_pickup_datetime) AS last_trip
FROM trip_records
WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0
"""


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and mean total per hour of day over the loaded trips."""
    return reports.hourly_profile(_loaded(spark, folder))


LOADED_HOURLY_PROFILE_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) AS revenue,
       CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) / COUNT(total_amount) AS avg_fare
FROM trip_records
WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0 AND tpep_pickup_datetime IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def hourly_counts_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per hour read from the geo feed's text pickup times."""
    return reports.hourly_counts_from_text(tables.geo_trips(spark, folder))


GEO_TEXT_HOUR_COUNTS_SQL = """
SELECT CAST(substr(pickup_datetime, 12, 2) AS INTEGER) AS hour,
       lpad(CAST(CAST(substr(pickup_datetime, 12, 2) AS INTEGER) AS VARCHAR), 2, '0') || ':00' AS label,
       COUNT(*) AS trips
FROM geo_trips
WHERE pickup_datetime IS NOT NULL AND regexp_matches(substr(pickup_datetime, 12, 2), '^[0-9]{2}$')
GROUP BY 1, 2 ORDER BY 1
"""


def payment_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and mean tip per payment code over the loaded trips."""
    return reports.payment_breakdown(_loaded(spark, folder))


LOADED_PAYMENT_BREAKDOWN_SQL = """
SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
                         WHEN 4 THEN 'Dispute' ELSE 'Unknown' END AS payment_label,
       COUNT(*) AS trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) AS revenue,
       CAST(SUM(CAST(tip_amount AS DECIMAL(28,8))) AS DOUBLE) / COUNT(tip_amount) AS avg_tip
FROM trip_records
WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0
GROUP BY payment_type
"""


def payment_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment code of the trip files with its label in all four styles."""
    return reports.payment_labels(tables.trip_records(spark, folder))


PAYMENT_CODE_LABELS_SQL = """
SELECT payment_type,
       CASE WHEN payment_type IS NULL THEN 'Unknown' WHEN payment_type = 1 THEN 'Credit Card'
            WHEN payment_type = 2 THEN 'Cash' WHEN payment_type = 3 THEN 'No Charge'
            WHEN payment_type = 4 THEN 'Dispute' ELSE 'Unknown' END AS label_a,
       CASE WHEN payment_type IS NULL THEN 'Unknown' WHEN payment_type = 1 THEN 'Credit Card'
            WHEN payment_type = 2 THEN 'Cash' WHEN payment_type = 3 THEN 'No Charge'
            WHEN payment_type = 4 THEN 'Dispute' WHEN payment_type = 5 THEN 'Unknown'
            ELSE 'Type ' || CAST(payment_type AS VARCHAR) END AS label_b,
       CASE WHEN payment_type IS NULL THEN 'Unknown' WHEN payment_type = 1 THEN 'Credit Card'
            WHEN payment_type = 2 THEN 'Cash' WHEN payment_type = 3 THEN 'No Charge'
            WHEN payment_type = 4 THEN 'Dispute' ELSE 'Type ' || CAST(payment_type AS VARCHAR) END AS label_c,
       COALESCE(CAST(payment_type AS VARCHAR), 'Unknown') AS label_d,
       COUNT(*) AS trips
FROM trip_records GROUP BY payment_type
"""


def payment_breakdown_api(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per stored payment text of the landed table."""
    return reports.payment_breakdown_api(_landed(spark, folder))


LANDED_PAYMENT_TEXT_BREAKDOWN_SQL = """
SELECT COALESCE(payment_type, 'Unknown') AS payment_type, COUNT(*) AS trips,
       COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE), 0.0) AS revenue
FROM landed_trips GROUP BY 1
"""


def borough_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and mean distance per pickup borough of the landed table."""
    return reports.borough_breakdown(_landed(spark, folder))


LANDED_BOROUGH_BREAKDOWN_SQL = """
SELECT COALESCE(borough, 'Unknown') AS borough, COUNT(*) AS trips,
       COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE), 0.0) AS revenue,
       COALESCE(CAST(SUM(CAST(trip_distance AS DECIMAL(28,8))) AS DOUBLE) / COUNT(trip_distance), 0.0) AS avg_distance
FROM landed_trips GROUP BY 1
"""


def revenue_timeseries(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per clock hour of pickup in the landed table."""
    return reports.revenue_timeseries(_landed(spark, folder))


LANDED_HOURLY_REVENUE_SERIES_SQL = """
SELECT date_trunc('hour', pickup_datetime) AS time, COUNT(*) AS trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) AS revenue
FROM landed_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def raw_quick_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quick look at the uncleaned trip files."""
    return reports.raw_quick_stats(tables.trip_records(spark, folder))


RAW_TRIP_QUICK_STATS_SQL = """
SELECT COUNT(*) AS rows, MIN(tpep_pickup_datetime) AS first_pickup, MAX(tpep_pickup_datetime) AS last_pickup,
       CAST(SUM(CAST(fare_amount AS DECIMAL(28,8))) AS DOUBLE) / COUNT(fare_amount) AS avg_fare_amount,
       CAST(SUM(CAST(trip_distance AS DECIMAL(28,8))) AS DOUBLE) / COUNT(trip_distance) AS avg_distance,
       CAST(SUM(CAST(tip_amount AS DECIMAL(28,8))) AS DOUBLE) / COUNT(tip_amount) AS avg_tip,
       CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) AS total_revenue
FROM trip_records
"""


def monthly_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, revenue and pickup range per pickup month of the loaded trips."""
    return reports.monthly_partition_summary(_loaded(spark, folder))


LOADED_MONTHLY_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month, COUNT(*) AS trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) AS revenue,
       MIN(tpep_pickup_datetime) AS first_pickup, MAX(tpep_pickup_datetime) AS last_pickup
FROM trip_records
WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0
GROUP BY 1
"""


def stray_date_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded trips whose pickup month lies outside January to March 2024."""
    return reports.stray_date_rows(_loaded(spark, folder))


LOADED_STRAY_MONTHS_SQL = """
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month, COUNT(*) AS trips,
       MIN(tpep_pickup_datetime) AS first_pickup, MAX(tpep_pickup_datetime) AS last_pickup
FROM trip_records
WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0
  AND (tpep_pickup_datetime IS NULL OR tpep_pickup_datetime < TIMESTAMP '2024-01-01'
       OR tpep_pickup_datetime >= TIMESTAMP '2024-04-01')
GROUP BY 1
"""


def vendor_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and mean tip per pickup date and vendor over the loaded trips."""
    return reports.vendor_daily_revenue(_loaded(spark, folder))


LOADED_VENDOR_DAILY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, VendorID AS vendor_id, COUNT(*) AS trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) AS revenue,
       CAST(SUM(CAST(tip_amount AS DECIMAL(28,8))) AS DOUBLE) / COUNT(tip_amount) AS avg_tip
FROM trip_records
WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0
GROUP BY 1, 2
"""


def pickup_dropoff_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and mean distance per pickup-to-dropoff zone pair."""
    return reports.pickup_dropoff_flows(_loaded(spark, folder))


LOADED_ZONE_PAIR_FLOWS_SQL = """
SELECT PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, COUNT(*) AS trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) AS revenue,
       CAST(SUM(CAST(trip_distance AS DECIMAL(28,8))) AS DOUBLE) / COUNT(trip_distance) AS avg_distance
FROM trip_records
WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0
GROUP BY 1, 2
"""


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of loaded trips and revenue by card, cash and other payments."""
    return reports.payment_mix(_loaded(spark, folder))


LOADED_PAYMENT_MIX_SQL = """
WITH loaded AS (
  SELECT * FROM trip_records WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0),
cats AS (SELECT * FROM (VALUES ('Credit Card', 1), ('Cash', 2), ('Other', 3)) AS t(category, ord)),
tagged AS (
  SELECT CASE WHEN payment_type = 1 THEN 'Credit Card' WHEN payment_type = 2 THEN 'Cash' ELSE 'Other' END AS category,
         total_amount FROM loaded),
agg AS (SELECT category, COUNT(*) AS trips,
               CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) AS revenue
        FROM tagged GROUP BY category)
SELECT c.category, COALESCE(a.trips, 0) AS trips, COALESCE(a.revenue, 0.0) AS revenue,
       CASE WHEN (SELECT COUNT(*) FROM loaded) > 0
            THEN 100.0 * CAST(COALESCE(a.trips, 0) AS DOUBLE) / CAST((SELECT COUNT(*) FROM loaded) AS DOUBLE)
            ELSE 0.0 END AS share_pct
FROM cats c LEFT JOIN agg a ON a.category = c.category ORDER BY c.ord
"""


def airport_share(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of loaded pickups at the airport zones 132 and 138."""
    return reports.airport_share(_loaded(spark, folder))


LOADED_AIRPORT_SHARE_SQL = """
SELECT COUNT(*) AS trips, COUNT(*) FILTER (WHERE PULocationID IN (132, 138)) AS airport_trips,
       CASE WHEN COUNT(*) > 0
            THEN 100.0 * CAST(COUNT(*) FILTER (WHERE PULocationID IN (132, 138)) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE)
            ELSE 0.0 END AS airport_share_pct
FROM trip_records WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0
"""


def card_tip_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tip on card-paid loaded trips."""
    return reports.card_tip_average(_loaded(spark, folder))


LOADED_CARD_TIP_AVERAGE_SQL = """
SELECT COUNT(*) AS card_trips,
       CAST(SUM(CAST(tip_amount AS DECIMAL(28,8))) AS DOUBLE) / COUNT(tip_amount) AS avg_card_tip
FROM trip_records
WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0 AND payment_type = 1
"""


def top_pickup_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The five pickup zones with the most landed trips."""
    return rankings.top_pickup_locations(_landed(spark, folder), 5)


LANDED_TOP_PICKUP_ZONES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_location_id ASC NULLS LAST) AS INTEGER) AS rank,
       pickup_location_id, trips
FROM (SELECT pickup_location_id, COUNT(*) AS trips FROM landed_trips GROUP BY 1)
ORDER BY trips DESC, pickup_location_id ASC NULLS LAST LIMIT 5
"""


def top_boroughs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten boroughs with the most landed revenue."""
    return rankings.top_boroughs(_landed(spark, folder), 10)


LANDED_TOP_BOROUGHS_SQL = """
WITH g AS (
  SELECT COALESCE(borough, 'Unknown') AS borough, COUNT(*) AS trips,
         CAST(SUM(CAST(total_amount AS DECIMAL(28,8))) AS DOUBLE) AS revenue,
         CAST(SUM(CAST(trip_distance AS DECIMAL(28,8))) AS DOUBLE) / COUNT(trip_distance) AS avg_distance,
         CAST(SUM(CAST(CASE WHEN fare_amount > 0 THEN 100.0 * tip_amount / fare_amount ELSE 0.0 END
                       AS DECIMAL(28,8))) AS DOUBLE)
           / COUNT(CASE WHEN fare_amount > 0 THEN 100.0 * tip_amount / fare_amount ELSE 0.0 END) AS avg_tip_pct
  FROM landed_trips GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, borough ASC) AS INTEGER) AS rank,
       borough, trips, revenue, avg_distance, avg_tip_pct
FROM g ORDER BY revenue DESC NULLS LAST, borough ASC LIMIT 10
"""


def recent_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The ten latest landed trips by ingestion time."""
    return rankings.recent_trips(_landed(spark, folder), 10)


LANDED_RECENT_TRIPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingestion_time DESC NULLS LAST, trip_id ASC NULLS FIRST,
         pickup_datetime ASC NULLS FIRST, borough ASC NULLS FIRST, trip_distance ASC NULLS FIRST,
         total_amount ASC NULLS FIRST, payment_type ASC NULLS FIRST) AS INTEGER) AS position,
       trip_id, pickup_datetime, borough, COALESCE(trip_distance, 0.0) AS trip_distance,
       COALESCE(total_amount, 0.0) AS total_amount, payment_type
FROM landed_trips
ORDER BY ingestion_time DESC NULLS LAST, trip_id ASC NULLS FIRST, pickup_datetime ASC NULLS FIRST,
         borough ASC NULLS FIRST, trip_distance ASC NULLS FIRST, total_amount ASC NULLS FIRST,
         payment_type ASC NULLS FIRST
LIMIT 10
"""


def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The five busiest hours of day and the quietest one over the loaded trips."""
    return rankings.peak_hours(_loaded(spark, folder), 5)


LOADED_PEAK_HOURS_SQL = """
WITH h AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS trips
  FROM trip_records
  WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0 AND tpep_pickup_datetime IS NOT NULL
  GROUP BY 1)
SELECT 'peak' AS kind, CAST(rank AS INTEGER) AS rank, hour, trips FROM (
  SELECT row_number() OVER (ORDER BY trips DESC, hour ASC) AS rank, hour, trips FROM h) WHERE rank <= 5
UNION ALL
SELECT 'quietest' AS kind, CAST(rank AS INTEGER) AS rank, hour, trips FROM (
  SELECT row_number() OVER (ORDER BY trips ASC, hour ASC) AS rank, hour, trips FROM h) WHERE rank = 1
"""


def hourly_ratio_to_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Each hour of day's loaded pickups relative to the busiest hour."""
    return rankings.hourly_ratio_to_peak(_loaded(spark, folder))


LOADED_HOURLY_RATIO_TO_PEAK_SQL = """
WITH h AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS trips
  FROM trip_records
  WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0 AND tpep_pickup_datetime IS NOT NULL
  GROUP BY 1)
SELECT hour, trips, CAST(trips AS DOUBLE) / CAST(MAX(trips) OVER () AS DOUBLE) AS ratio_to_peak FROM h ORDER BY hour
"""


def pickup_location_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each pickup zone's percent of all loaded trips."""
    return rankings.pickup_location_share(_loaded(spark, folder))


LOADED_PICKUP_ZONE_SHARE_SQL = """
WITH z AS (
  SELECT PULocationID AS location_id, COUNT(*) AS trips
  FROM trip_records WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0 GROUP BY 1)
SELECT location_id, trips, 100.0 * trips / SUM(trips) OVER () AS share_pct FROM z
"""


def refund_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Refund rows and refunded dollars per pickup date and vendor in the trip files."""
    return reports.refund_summary(conform_raw(tables.trip_records(spark, folder)))


TRIP_FILE_REFUNDS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, VendorID AS vendor_id, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE total_amount < 0) AS refunds,
       COALESCE(-CAST(SUM(CAST(CASE WHEN total_amount < 0 THEN total_amount END AS DECIMAL(28,8))) AS DOUBLE), 0.0)
         AS refunded_amount,
       CASE WHEN COUNT(*) > 0 THEN 100.0 * CAST(COUNT(*) FILTER (WHERE total_amount < 0) AS DOUBLE)
            / CAST(COUNT(*) AS DOUBLE) ELSE 0.0 END AS refund_pct
FROM trip_records GROUP BY 1, 2
"""


def trip_duration_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of metered trip durations per pickup zone, to spot meter faults."""
    return reports.trip_duration_profile(tables.trip_records(spark, folder))


TRIP_FILE_DURATIONS_SQL = """
WITH t AS (SELECT PULocationID AS location_id, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6 AS s
           FROM trip_records)
SELECT location_id, COUNT(*) AS trips, COUNT(*) - COUNT(s) AS untimed_trips, COUNT(*) FILTER (s = 0) AS zero_length_trips,
       COUNT(*) FILTER (s < 0) AS backward_trips, COUNT(*) FILTER (s >= 86400) AS day_long_trips, MIN(s) AS min_seconds,
       quantile_disc(s, 0.5) AS p50_seconds, quantile_disc(s, 0.9) AS p90_seconds, quantile_disc(s, 0.99) AS p99_seconds, MAX(s) AS max_seconds
FROM t GROUP BY location_id
"""
