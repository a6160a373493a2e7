"""Replacing one month of the trips table by its republished file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.config import run_folder
from cabflow.operators.cleaning import WAREHOUSE_NAMES, conform_raw, with_pickup_month
from cabflow.plans import storage
from cabflow.plans.load import TRIPS_SCHEMA
from cabflow.sources.tables import scan_trips


def changed_copies(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that two tables hold in different numbers, with ``copies_before`` and ``copies_after``.

    NULL equals NULL and NaN equals NaN.  Equal rows are counted before they are
    exchanged, so a row repeated very often is no burden.
    """
    columns = before.columns
    both = before.select("*", F.lit(1).alias("_old")).unionByName(after.select("*", F.lit(0).alias("_old")))
    counted = both.groupBy(*columns).agg(F.sum("_old").alias("copies_before"), F.sum(1 - F.col("_old")).alias("copies_after"))
    return counted.filter("copies_before != copies_after")


def load_corrected_month(spark: SparkSession, source: str, target: str, month: dt.date) -> DataFrame:
    """Put the trips of the file at ``source`` in place of those of ``month`` in the table at ``target``.

    The table is partitioned by pickup month, and other months' files are not
    touched.  The file is checked for its columns, written to a work folder and
    checked for trips of other months before anything is replaced; an error until
    then leaves the old month.  Returns the rows whose number of copies changed.
    An equal file changes nothing, and then the month isn't written again.
    """
    month = month.replace(day=1)
    work = run_folder(spark, "corrected-month")
    storage.overwrite(with_pickup_month(conform_raw(scan_trips(spark, source))), f"{work}/trips")
    corrected = spark.read.schema(TRIPS_SCHEMA).parquet(f"{work}/trips")
    inside = F.col("pickup_month") == F.lit(month)
    strays = corrected.filter(~F.coalesce(inside, F.lit(False))).count()
    if strays:
        raise ValueError(f"{source} holds {strays} trips without a pickup in {month:%Y-%m}")
    stored = spark.read.schema(TRIPS_SCHEMA).parquet(target).filter(inside)
    changes = changed_copies(stored.select(*WAREHOUSE_NAMES), corrected.select(*WAREHOUSE_NAMES))
    storage.overwrite(changes, f"{work}/changes")
    changes = spark.read.schema(changes.schema).parquet(f"{work}/changes")
    if not changes.isEmpty():
        if corrected.isEmpty():
            storage.empty_partition(corrected, target, "pickup_month", month)
        else:
            storage.overwrite_partitions(corrected, target, ["pickup_month"])
    return changes
