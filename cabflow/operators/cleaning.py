"""Conforming and cleaning trip records.

Trip files arrive with their publisher's column names (``VendorID``,
``tpep_pickup_datetime``, ``PULocationID`` ...).  The warehouse loads them by
position into its own names and types, then keeps only rows with positive
amounts.  Every report over "loaded trips" starts from these two steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.timefn import month_start

# Warehouse trip columns in load order, with their Spark types.  Trip files map
# onto them by position.
WAREHOUSE_COLUMNS = [
    ("vendor_id", "int"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("ratecode_id", "bigint"),
    ("store_and_fwd_flag", "string"),
    ("pickup_location_id", "int"),
    ("dropoff_location_id", "int"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
]

WAREHOUSE_NAMES = [name for name, _ in WAREHOUSE_COLUMNS]

# The three amounts that must all be positive for a row to be loaded.
POSITIVE_AMOUNTS = ("total_amount", "trip_distance", "fare_amount")


class SchemaMismatch(ValueError):
    """The input does not have the layout a load expects."""


def conform_raw(raw: DataFrame) -> DataFrame:
    """Rename and type the 19 trip-file columns by position into warehouse names.

    Source names do not matter, only their order.  Raises :class:`SchemaMismatch`
    when the input does not have exactly 19 columns.  Nothing is filtered.
    """
    if len(raw.columns) != len(WAREHOUSE_COLUMNS):
        raise SchemaMismatch(
            f"trip files must have {len(WAREHOUSE_COLUMNS)} columns, found "
            f"{len(raw.columns)}: {raw.columns}")
    return raw.select(*[
        F.col(f"`{src}`").cast(dtype).alias(name)
        for src, (name, dtype) in zip(raw.columns, WAREHOUSE_COLUMNS)
    ])


def clean_trips(trips: DataFrame) -> DataFrame:
    """Keep rows whose total, distance and fare are all > 0; a NULL drops the row.

    Works on trip files and on conformed trips alike, since the three amount
    columns share their names.  Dates are not bounded and repeated rows stay.
    """
    cond = None
    for name in POSITIVE_AMOUNTS:
        term = F.col(name) > 0
        cond = term if cond is None else cond & term
    return trips.filter(cond)


def loaded_trips(raw: DataFrame) -> DataFrame:
    """The rows a batch load writes: conformed, then cleaned."""
    return clean_trips(conform_raw(raw))


def with_known_pickup(trips: DataFrame, column: str = "pickup_datetime") -> DataFrame:
    """Drop rows without a pickup time, ahead of grouping by time."""
    return trips.filter(F.col(column).isNotNull())


def with_pickup_month(trips: DataFrame) -> DataFrame:
    """Add ``pickup_month``, the first day of the pickup's month (the load's partition)."""
    return trips.withColumn("pickup_month", month_start("pickup_datetime"))
