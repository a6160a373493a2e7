"""Stored rollup tables and their refresh for chosen pickup dates.

The stored ``daily_summary`` and ``hourly_stats`` tables are partitioned by
pickup date.  A refresh recomputes only the chosen dates: the date filter is a
set of time ranges on the pickup column, so it reaches the Parquet scan, and
the results replace just those date partitions (dynamic partition overwrite).
Other dates keep their stored rows, and running a refresh twice leaves the same
tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators import rollups
from cabflow.plans import storage

DAILY = "daily_summary"
HOURLY = "hourly_stats"


def _stored_hourly(trips: DataFrame) -> DataFrame:
    hourly = rollups.hourly_stats(trips)
    return hourly.withColumn("trip_date", F.to_date("hour_start"))


def store_rollups(trips: DataFrame, stored_dir: str) -> None:
    """Replace both stored rollup tables with the rollups of ``trips``."""
    storage.overwrite(rollups.daily_summary(trips), f"{stored_dir}/{DAILY}", ["trip_date"])
    storage.overwrite(_stored_hourly(trips), f"{stored_dir}/{HOURLY}", ["trip_date"])


def on_dates(trips: DataFrame, dates: list[dt.date], column: str = "pickup_datetime") -> DataFrame:
    """Rows whose pickup falls on one of ``dates``, as pushable time-range filters."""
    cond = F.lit(False)
    for d in sorted(set(dates)):
        start = dt.datetime.combine(d, dt.time())
        end = start + dt.timedelta(days=1)
        lo = F.to_timestamp_ntz(F.lit(start.strftime("%Y-%m-%d %H:%M:%S")))
        hi = F.to_timestamp_ntz(F.lit(end.strftime("%Y-%m-%d %H:%M:%S")))
        cond = cond | ((F.col(column) >= lo) & (F.col(column) < hi))
    return trips.filter(cond)


def refresh_rollups(spark: SparkSession, trips: DataFrame, stored_dir: str,
                    dates: list[dt.date]) -> DataFrame:
    """Recompute the stored rollups for ``dates`` only; return their daily rows afterwards.

    A chosen date that no longer has any trips has no stored rows afterwards.
    """
    chosen = on_dates(trips, dates)
    with_trips = {r[0] for r in chosen.select(F.to_date("pickup_datetime")).distinct().collect()}  # chosen dates at most
    for name, rows in ((DAILY, rollups.daily_summary(chosen)), (HOURLY, _stored_hourly(chosen))):
        storage.overwrite_partitions(rows.repartition("trip_date"), f"{stored_dir}/{name}", ["trip_date"])
        for date in sorted(set(dates) - with_trips):
            storage.empty_partition(rows, f"{stored_dir}/{name}", "trip_date", date)
    daily = spark.read.parquet(f"{stored_dir}/{DAILY}")
    return (daily.filter(F.col("trip_date").isin(sorted(set(dates))))
            .select("trip_date", "borough", "total_trips", "total_revenue", "avg_trip_distance",
                    "avg_tip_percentage"))
