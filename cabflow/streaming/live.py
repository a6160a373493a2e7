"""Live reports and rollups kept current while landed rows stream in.

The headline summary, payment breakdown and hour-of-day profile have a fixed,
small number of groups, so they run in complete mode and replace their result
table each refresh.  The hourly series, hourly stats and minute rollup grow
with time, so they run in update mode and upsert only the partitions a
refresh touched.  No watermark is used: every row counts however late it
arrives, and the state keeps one entry per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.money import exact_mean, exact_sum
from cabflow.functions.timefn import hour_start
from cabflow.operators import quality, reports, rollups
from cabflow.streaming import sinks


def summary_stream(landed: DataFrame) -> DataFrame:
    """The headline summary over every row read."""
    return reports.trip_summary(landed)


def payment_stream(landed: DataFrame) -> DataFrame:
    """Trips and revenue per stored payment text."""
    return (landed.groupBy(F.coalesce("payment_type", F.lit("Unknown")).alias("payment_type"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.coalesce(exact_sum("total_amount"), F.lit(0.0)).alias("revenue")))


def hourly_profile_stream(landed: DataFrame) -> DataFrame:
    """Trips, revenue and mean total per hour of day."""
    return (landed.filter(F.col("pickup_datetime").isNotNull())
            .groupBy(F.hour("pickup_datetime").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("revenue"),
                 exact_mean("total_amount").alias("avg_fare")))


def timeseries_stream(landed: DataFrame) -> DataFrame:
    """Trips and revenue per clock hour of pickup."""
    return (landed.filter(F.col("pickup_datetime").isNotNull())
            .groupBy(hour_start("pickup_datetime").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("revenue")))


def hourly_stats_stream(landed: DataFrame) -> DataFrame:
    """The hourly rollup per clock hour and borough."""
    return rollups.hourly_stats(landed)


def minute_rollup_stream(landed: DataFrame, dims: list[str] | None = None) -> DataFrame:
    """The per-minute rollup by the given dimensions."""
    return rollups.minute_rollup(landed, dims)


def gate_stream(landed: DataFrame) -> DataFrame:
    """The run gate's counts and score over every accepted row."""
    return quality.gate_metrics(landed)


def date_segment(column: str) -> F.Column:
    """Partition value of a row: its time's date, as ``yyyy-MM-dd``."""
    return F.to_date(column).cast("string")


def hour_segment(column: str) -> F.Column:
    """Partition value of a row: its time's clock hour, as ``yyyy-MM-dd-HH``."""
    return F.concat(F.to_date(column).cast("string"), F.lit("-"),
                    F.lpad(F.hour(column).cast("string"), 2, "0"))


def keep_complete(result: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                  every: str = "30 seconds"):
    """Run a small aggregation in complete mode, replacing ``path`` each refresh."""
    return sinks.replace_table(result, path, checkpoint, sinks.trigger_options(available_now, every))


def keep_upserted(result: DataFrame, path: str, checkpoint: str, keys: list[str], time_column: str,
                  by_hour: bool = False, available_now: bool = True, every: str = "30 seconds"):
    """Run a growing aggregation in update mode, upserting the touched time partitions."""
    segment = hour_segment(time_column) if by_hour else date_segment(time_column)
    return sinks.upsert_partitions(result, path, checkpoint, sinks.trigger_options(available_now, every),
                                   keys, "segment", segment, f"{checkpoint}/staging")
