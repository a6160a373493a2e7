"""Named tables of a trip data folder.

A data folder holds one Parquet file (or folder of files) per table, named
``<table>.parquet``: ``trip_records`` (monthly trip files as published),
``trip_messages`` (records read from the trip topic), ``landed_trips`` (the
table the stream consumer appends to), ``geo_trips`` (simulated trips with
coordinates) and ``taxi_zones`` (zone lookup).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

TRIP_RECORDS = "trip_records"
TRIP_MESSAGES = "trip_messages"
LANDED_TRIPS = "landed_trips"
GEO_TRIPS = "geo_trips"
TAXI_ZONES = "taxi_zones"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def trip_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRIP_RECORDS)


def trip_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRIP_MESSAGES)


def landed_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDED_TRIPS)


def geo_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, GEO_TRIPS)


def taxi_zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TAXI_ZONES)


def scan_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``*.parquet`` file of a folder, or one file."""
    return spark.read.option("pathGlobFilter", "*.parquet").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def scan_trips_recursive(spark: SparkSession, root: str, columns: list[str],
                         schema: T.StructType) -> DataFrame:
    """Read all Parquet files under ``root``, at any depth, projecting ``columns``.

    A missing ``root`` only logs a warning and gives an empty frame of
    ``schema``, so a scheduled load with nothing to read carries on.
    """
    if not path_exists(spark, root):
        log.warning("input folder %s does not exist; nothing to load", root)
        return spark.createDataFrame([], schema)
    df = (spark.read.option("recursiveFileLookup", "true")
          .option("pathGlobFilter", "*.parquet").parquet(root))
    return df.select(*columns)
