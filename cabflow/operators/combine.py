"""Combining the batch and stream sides of the warehouse.

Trip files and stream-landed trips describe the same trips in two layouts.
``union_trip_sources`` brings both into the shared warehouse columns;
``stream_batch_reconciliation`` compares them per pickup date to expose loss or
duplication on the streaming path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.money import exact_sum
from cabflow.operators.cleaning import conform_raw
from cabflow.operators.messages import accepted_messages
from cabflow.functions.timefn import parse_iso

# Shared trip columns of the combined table, with their types.
UNION_COLUMNS = [
    ("source", "string"), ("trip_id", "string"), ("vendor_id", "int"),
    ("pickup_datetime", "timestamp_ntz"), ("dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"), ("trip_distance", "double"), ("pickup_location_id", "int"),
    ("dropoff_location_id", "int"), ("payment_type", "bigint"), ("fare_amount", "double"),
    ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"),
    ("tolls_amount", "double"), ("improvement_surcharge", "double"), ("total_amount", "double"),
    ("congestion_surcharge", "double"), ("airport_fee", "double"),
    ("pickup_borough", "string"), ("ingestion_time", "timestamp_ntz"),
]


def _blank_to_null(col: str):
    return F.when(F.col(col) != "", F.col(col))


def union_trip_sources(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Trip files (source ``files``) and landed trips (source ``stream``), every row kept.

    Landed text codes become numbers (empty or non-numeric text gives NULL) and
    empty ids and boroughs become NULL.  Columns a side lacks are NULL.
    """
    files = conform_raw(raw).withColumn("source", F.lit("files"))
    stream = landed.select(
        F.lit("stream").alias("source"), _blank_to_null("trip_id").alias("trip_id"),
        F.col("vendor_id").try_cast("int").alias("vendor_id"),
        "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
        "pickup_location_id", "dropoff_location_id",
        F.col("payment_type").try_cast("bigint").alias("payment_type"),
        "fare_amount", "tip_amount", "total_amount",
        _blank_to_null("borough").alias("pickup_borough"), "ingestion_time")
    both = files.unionByName(stream, allowMissingColumns=True)
    return both.select(*[F.col(c).cast(t).alias(c) for c, t in UNION_COLUMNS])


def stream_batch_reconciliation(raw: DataFrame, records: DataFrame) -> DataFrame:
    """Per pickup date: trips and revenue in the files against accepted messages.

    Both sides are aggregated to one row per date before they meet, so the
    join only ever sees a few rows per day.
    """
    files = (raw.filter(F.col("tpep_pickup_datetime").isNotNull())
             .groupBy(F.to_date("tpep_pickup_datetime").alias("trip_date"))
             .agg(F.count(F.lit(1)).alias("file_trips"),
                  exact_sum(F.nanvl("total_amount", F.lit(None).cast("double"))).alias("file_revenue")))
    stream = (accepted_messages(records)
              .select(F.to_date(parse_iso("pickup_datetime")).alias("trip_date"), "total_amount")
              .filter(F.col("trip_date").isNotNull())
              .groupBy("trip_date")
              .agg(F.count(F.lit(1)).alias("stream_trips"),
                   exact_sum("total_amount").alias("stream_revenue")))
    both = files.join(stream, "trip_date", "full_outer")
    ft = F.coalesce("file_trips", F.lit(0))
    st = F.coalesce("stream_trips", F.lit(0))
    return (both.select("trip_date", ft.alias("file_trips"), st.alias("stream_trips"),
                        (st - ft).alias("trip_gap"),
                        F.coalesce("file_revenue", F.lit(0.0)).alias("file_revenue"),
                        F.coalesce("stream_revenue", F.lit(0.0)).alias("stream_revenue"))
            .orderBy("trip_date"))
