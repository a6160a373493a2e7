"""Warehouse loads.

``batch_load`` replaces the trips table with the cleaned trip files, partitioned
by pickup month.  ``legacy_append_load`` appends landed files unfiltered,
stamps them with the load time and rebuilds the stored hourly and daily
rollups over the whole table.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabflow.operators import rankings, reports, rollups
from cabflow.operators.cleaning import WAREHOUSE_COLUMNS, conform_raw, clean_trips, with_pickup_month
from cabflow.plans import storage
from cabflow.sources.schemas import struct_of
from cabflow.sources.tables import scan_trips, scan_trips_recursive

log = logging.getLogger(__name__)

TRIPS_SCHEMA = struct_of(WAREHOUSE_COLUMNS + [("pickup_month", "date")])


@dataclass
class LoadResult:
    """What a load wrote: the table, its row count and the reports run after it."""

    table: DataFrame
    rows: int
    reports: dict[str, DataFrame] = field(default_factory=dict)


def write_reports(reports_by_name: dict[str, DataFrame], report_dir: str | None) -> None:
    """Save each small report as JSON under ``report_dir`` (nothing when it is None)."""
    if report_dir:
        for name, df in reports_by_name.items():
            df.coalesce(1).write.mode("overwrite").json(f"{report_dir}/{name}")


def batch_load(spark: SparkSession, source: str, target: str, report_dir: str | None = None) -> LoadResult:
    """Load trip files at ``source`` into the trips table at ``target``.

    The input is checked for its 19 columns before anything is written, so a
    bad input leaves the target untouched.  Rows are conformed by position and
    cleaned, then the table is overwritten, partitioned by pickup month; a rerun
    gives the same table.  The loaded row count is observed during the write,
    not by a second scan.  Errors propagate and fail the job.
    """
    trips = with_pickup_month(clean_trips(conform_raw(scan_trips(spark, source))))
    observed = Observation("load")
    storage.overwrite(trips.observe(observed, F.count(F.lit(1)).alias("rows")), target, ["pickup_month"])
    rows = int(observed.get["rows"])
    log.info("loaded %d trips into %s", rows, target)
    table = spark.read.schema(TRIPS_SCHEMA).parquet(target)
    after = {"trip_summary": reports.trip_summary(table),
             "hourly_profile": reports.hourly_profile(table),
             "payment_breakdown": reports.payment_breakdown(table)}
    write_reports(after, report_dir)
    return LoadResult(table, rows, after)


# Names of the trip-file columns, in the order of WAREHOUSE_COLUMNS.
TRIP_FILE_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "Airport_fee",
]


def _fitted(name: str, source: str, target: str) -> Column:
    """Column ``name`` as ``target``; a value that would change fails the job."""
    value = F.col(f"`{name}`")
    if source == target:
        return value
    fitted = value.try_cast(target)
    lost = fitted.isNull()
    if target in ("int", "bigint"):
        lost = lost | (fitted.cast(source) != value)
    return F.when(value.isNotNull() & lost, F.raise_error(F.concat(F.lit(f"{name} does not fit {target}: "), value.cast("string"))).cast(target)).otherwise(fitted)


def conform_by_name(raw: DataFrame) -> DataFrame:
    """Trip-file columns found by name, whatever their case, order and types; a missing one is NULL."""
    found = {f.name.lower(): f for f in raw.schema}
    columns = []
    for source, (name, target) in zip(TRIP_FILE_COLUMNS, WAREHOUSE_COLUMNS):
        field_ = found.get(source.lower())
        column = _fitted(field_.name, field_.dataType.simpleString(), target) if field_ else F.lit(None).cast(target)
        columns.append(column.alias(name))
    return raw.select(*columns)


def load_mixed_months(spark: SparkSession, source: str, table: str, target: str) -> DataFrame:
    """Load every trip file under ``source`` into the table named ``table``, though their column types differ.

    Files with equal columns are read together.  All rows are first written to
    the new folder ``target``, and only then does the name point there, so a
    failed load leaves the old table as it was.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(source)
    layouts: dict[str, list[str]] = {}
    for row in listing.select("path").orderBy("path").toLocalIterator():  # one file per month
        layouts.setdefault(spark.read.parquet(row["path"]).schema.json(), []).append(row["path"])
    months = [conform_by_name(spark.read.parquet(*paths)) for paths in layouts.values()]
    if not months:
        raise FileNotFoundError(f"no trip files under {source}")
    trips = with_pickup_month(reduce(DataFrame.unionByName, months))
    storage.overwrite(storage.dealt_evenly(trips, "pickup_month"), target, ["pickup_month"])
    storage.create_table(spark, table, TRIPS_SCHEMA, target, replace=True, partition_by=["pickup_month"])
    return spark.table(table)


# Columns the legacy load copies from landed files.
LANDED_COLUMNS = [
    ("trip_id", "string"), ("vendor_id", "string"), ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"), ("passenger_count", "int"), ("trip_distance", "double"),
    ("pickup_location_id", "int"), ("dropoff_location_id", "int"), ("payment_type", "string"),
    ("fare_amount", "double"), ("tip_amount", "double"), ("total_amount", "double"),
    ("borough", "string"),
]

LANDED_SCHEMA = struct_of(LANDED_COLUMNS + [("ingestion_time", "timestamp_ntz")])


def legacy_append_load(spark: SparkSession, source_root: str, target: str, rollup_dir: str,
                       loaded_at: dt.datetime | None = None, report_dir: str | None = None) -> LoadResult:
    """Append every landed file under ``source_root`` to ``target``, then rebuild rollups.

    Rows are copied unfiltered and stamped with one load time for the whole
    run; a rerun appends them again.  A missing input folder only warns.  The
    stored ``hourly_stats`` and ``daily_summary`` tables under ``rollup_dir``
    are replaced by those rollups over the whole target table.
    """
    stamp = (loaded_at or dt.datetime.now()).replace(tzinfo=None)
    source_schema = struct_of(LANDED_COLUMNS)
    rows = scan_trips_recursive(spark, source_root, [n for n, _ in LANDED_COLUMNS], source_schema)
    stamped = rows.select(*[F.col(n).cast(t) for n, t in LANDED_COLUMNS],
                          F.lit(stamp).cast("timestamp_ntz").alias("ingestion_time"))
    observed = Observation("append")
    storage.append(stamped.observe(observed, F.count(F.lit(1)).alias("rows")), target)
    appended = int(observed.get["rows"])
    table = storage.read_or_empty(spark, target, LANDED_SCHEMA)
    storage.overwrite(rollups.hourly_stats(table), f"{rollup_dir}/hourly_stats")
    storage.overwrite(rollups.daily_summary(table), f"{rollup_dir}/daily_summary")
    this_run = table.filter(F.col("ingestion_time") == F.lit(stamp).cast("timestamp_ntz"))
    after = {"top_boroughs": rankings.top_boroughs(table, 10)}
    write_reports(after, report_dir)
    return LoadResult(this_run, appended, after)
