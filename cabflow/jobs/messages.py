"""Message jobs: building trip messages from files and decoding topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.config import run_folder
from cabflow.operators import combine
from cabflow.operators import messages as M
from cabflow.plans import publish
from cabflow.sources import files, tables


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return tables.trip_messages(spark, folder)


def trip_id_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip-file row with its (non-unique) message id."""
    return M.trip_id_keys(tables.trip_records(spark, folder))


TRIP_FILE_MESSAGE_IDS_SQL = """
SELECT CAST(VendorID AS VARCHAR) || '_' || CAST(epoch_us(tpep_pickup_datetime) // 1000000 AS VARCHAR) || '.'
       || CASE WHEN epoch_us(tpep_pickup_datetime) % 1000000 = 0 THEN '0'
               ELSE rtrim(lpad(CAST(epoch_us(tpep_pickup_datetime) % 1000000 AS VARCHAR), 6, '0'), '0') END
       || '_' || CAST(PULocationID AS VARCHAR) AS trip_id,
       VendorID, tpep_pickup_datetime, PULocationID
FROM trip_records
"""


def normalize_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Convertible trip-file rows in the sixteen-field message layout."""
    return M.normalize_messages(tables.trip_records(spark, folder), full=True)


def unconvertible_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-file rows that cannot become messages, with the reason."""
    return M.unconvertible_rows(tables.trip_records(spark, folder))


UNCONVERTIBLE_TRIP_ROWS_SQL = """
SELECT CASE WHEN VendorID IS NULL THEN 'missing vendor'
            WHEN tpep_pickup_datetime IS NULL THEN 'missing pickup time'
            WHEN PULocationID IS NULL THEN 'missing pickup location'
            WHEN DOLocationID IS NULL THEN 'missing dropoff location'
            ELSE 'missing payment type' END AS reject_reason, *
FROM trip_records
WHERE VendorID IS NULL OR tpep_pickup_datetime IS NULL OR PULocationID IS NULL
   OR DOLocationID IS NULL OR payment_type IS NULL
"""


def decode_trip_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record marked accepted or rejected, with the reason."""
    return M.decode_summary(_topic(spark, folder))


def conform_messages_texttime(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages in the thirteen-column layout with text times."""
    return M.conform_texttime(M.accepted_messages(_topic(spark, folder)))


def conform_messages_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages in the fourteen-column layout with typed times and borough."""
    return M.conform_typed(M.accepted_messages(_topic(spark, folder)))


def message_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected topic records counted per reason."""
    return M.message_rejects_by_reason(_topic(spark, folder))


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records delivered more than once with identical key and value."""
    return M.redelivered_messages(tables.trip_messages(spark, folder))


def inspect_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records with coordinates, key text and a value preview."""
    return M.inspect_messages(tables.trip_messages(spark, folder))


def message_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every convertible trip-file row and compare the fields."""
    return M.message_round_trip(tables.trip_records(spark, folder))


def stream_batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per pickup date in the trip files against accepted messages."""
    return combine.stream_batch_reconciliation(tables.trip_records(spark, folder),
                                               _topic(spark, folder))


def union_trip_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Trip files and landed trips in one table of shared columns."""
    return combine.union_trip_sources(tables.trip_records(spark, folder),
                                      tables.landed_trips(spark, folder))


FILES_AND_STREAM_TRIPS_SQL = """
SELECT 'files' AS source, CAST(NULL AS VARCHAR) AS trip_id, CAST(VendorID AS INTEGER) AS vendor_id,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, Airport_fee AS airport_fee,
       CAST(NULL AS VARCHAR) AS pickup_borough, CAST(NULL AS TIMESTAMP) AS ingestion_time
FROM trip_records
UNION ALL
SELECT 'stream', NULLIF(trip_id, ''), TRY_CAST(vendor_id AS INTEGER), pickup_datetime, dropoff_datetime,
       CAST(passenger_count AS BIGINT), trip_distance, pickup_location_id, dropoff_location_id,
       TRY_CAST(payment_type AS BIGINT), fare_amount, NULL, NULL, tip_amount, NULL, NULL, total_amount,
       NULL, NULL, NULLIF(borough, ''), ingestion_time
FROM landed_trips
"""


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and bytes per trip file, with a totals row."""
    return files.file_inventory(spark, tables.table_path(folder, tables.TRIP_RECORDS))


def first_rows_in_file_order(spark: SparkSession, folder: str, n: int = 10000) -> DataFrame:
    """The first ``n`` trip records in file order, with their position."""
    return files.first_rows_in_file_order(spark, tables.table_path(folder, tables.TRIP_RECORDS), n)


def publish_trip_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish keyed full messages for every convertible trip-file row; return what was sent."""
    topic = f"{run_folder(spark, 'publish_trip_messages')}/topic"
    publish.publish_trips(tables.trip_records(spark, folder), topic_path=topic)
    return spark.read.parquet(topic)


def publish_sample_messages(spark: SparkSession, folder: str, n: int = 10000) -> DataFrame:
    """Unkeyed short messages for the first ``n`` convertible January 2024 trip records."""
    rows = files.with_file_position(spark, tables.table_path(folder, tables.TRIP_RECORDS))
    january = F.col("tpep_pickup_datetime").between(
        F.to_timestamp_ntz(F.lit("2024-01-01 00:00:00")),
        F.to_timestamp_ntz(F.lit("2024-01-31 23:59:59.999999")))
    sample = M.convertible_rows(rows.filter(january)).select("row_number").orderBy("row_number").limit(n)
    last = sample.agg(F.max("row_number")).first()[0] or 0
    picked = rows.filter(january & (F.col("row_number") <= last))  # with the rows to skip, so that they are counted
    topic = f"{run_folder(spark, 'publish_sample_messages')}/topic"
    publish.publish_trips(picked.drop("row_number"), topic_path=topic, keyed=False, full=False)
    return spark.read.parquet(topic)
