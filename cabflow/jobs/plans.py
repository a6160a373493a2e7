"""Batch jobs that write tables: loads, the quality command and chart exports.

Each writes under a fresh run folder below the session's checkpoint folder and
returns what it wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.config import run_folder
from cabflow.operators import quality
from cabflow.plans import load, quality_job, storage
from cabflow.sources import tables


def batch_load_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Load the trip files into a trips table partitioned by pickup month; return the table."""
    out = run_folder(spark, "batch_load_trips")
    result = load.batch_load(spark, tables.table_path(folder, tables.TRIP_RECORDS), f"{out}/trips",
                             report_dir=f"{out}/reports")
    return result.table


def legacy_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the landed files to a trips table and rebuild its rollups; return the appended rows."""
    out = run_folder(spark, "legacy_batch_load")
    result = load.legacy_append_load(spark, tables.table_path(folder, tables.LANDED_TRIPS),
                                     f"{out}/trips", f"{out}/rollups", report_dir=f"{out}/reports")
    return result.table


def quality_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the quality command over the whole geo feed; return its fifteen check rows."""
    out = run_folder(spark, "quality_check_job")
    run = quality_job.run_quality_check(spark, tables.table_path(folder, tables.GEO_TRIPS), out)
    return run.metrics


def export_hourly_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Write the geo feed's hour-of-day counts as chart arrays in JSON; return them."""
    out = run_folder(spark, "export_hourly_chart")
    chart = quality_job.hourly_chart(tables.geo_trips(spark, folder))
    quality_job.export_report(chart, out)
    return spark.read.schema(chart.schema).json(out)


def quarantine_geo_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Write the geo feed's bad and accepted rows to a table each; return the bad ones with the checks they fail."""
    out = run_folder(spark, "quarantine_geo_trips")
    checked = quality.with_failed_checks(tables.geo_trips(spark, folder))
    bad = checked.filter(F.size("failed_checks") > 0)
    storage.overwrite(bad, f"{out}/quarantined")
    storage.overwrite(checked.filter(F.size("failed_checks") == 0).drop("failed_checks"), f"{out}/accepted")
    return spark.read.schema(bad.schema).parquet(f"{out}/quarantined")


LOADED_TRIPS_TABLE_SQL = """
SELECT CAST(VendorID AS INTEGER) AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, CAST(passenger_count AS BIGINT) AS passenger_count,
       trip_distance, CAST(RatecodeID AS BIGINT) AS ratecode_id, store_and_fwd_flag,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, Airport_fee AS airport_fee,
       CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month
FROM trip_records WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0
"""

GEO_HOURLY_CHART_SQL = """
WITH h AS (
  SELECT CAST(substr(pickup_datetime, 12, 2) AS INTEGER) AS hour, COUNT(*) AS trips FROM geo_trips
  WHERE pickup_datetime IS NOT NULL AND regexp_matches(substr(pickup_datetime, 12, 2), '^[0-9]{2}$') GROUP BY 1)
SELECT list(lpad(CAST(hour AS VARCHAR), 2, '0') || ':00' ORDER BY hour) AS labels,
       list(trips ORDER BY hour) AS values FROM h
"""
