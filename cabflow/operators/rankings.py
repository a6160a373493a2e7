"""Top-k lists, ranks, shares and ratios over report results.

Top-k uses ``orderBy().limit(k)``, which Spark plans as a distributed
take-ordered: each task keeps its own best k and only those are merged.  Ties
are broken by the group key so results are the same on every run.  Ranks,
shares and ratios are computed over already aggregated results whose size is
bounded by the number of groups (hours, zones, boroughs), so a window over the
whole result is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.money import exact_mean, exact_sum
from cabflow.operators.reports import hourly_profile


def with_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number an already small, sorted result from 1 in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_ratio_to_peak(df: DataFrame, column: str, name: str = "ratio_to_peak") -> DataFrame:
    """Each row's ``column`` divided by the largest value of any row."""
    peak = F.max(column).over(Window.partitionBy())
    return df.withColumn(name, F.col(column).cast("double") / peak.cast("double"))


def with_share(df: DataFrame, column: str, name: str = "share_pct") -> DataFrame:
    """Each row's percent of the grand total of ``column``; apply before any limit."""
    total = F.sum(column).over(Window.partitionBy())
    return df.withColumn(name, F.when(total > 0, F.lit(100.0) * F.col(column) / total)
                         .otherwise(F.lit(0.0)))


def top_pickup_locations(trips: DataFrame, k: int = 5) -> DataFrame:
    """The k pickup zones with most trips, ties by zone id (NULL last), ranked from 1."""
    order = [F.desc("trips"), F.asc_nulls_last("pickup_location_id")]
    top = (trips.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("trips"))
           .orderBy(*order).limit(k))
    return with_rank(top, order).select("rank", "pickup_location_id", "trips").orderBy("rank")


def tip_percentage(tip: str = "tip_amount", fare: str = "fare_amount") -> Column:
    """100 * tip / fare when fare > 0, else 0 (a NULL fare too); NULL tip gives NULL."""
    return (F.when(F.col(fare) > 0, F.lit(100.0) * F.col(tip) / F.col(fare))
            .otherwise(F.lit(0.0)))


def top_boroughs(landed: DataFrame, k: int = 10) -> DataFrame:
    """The k boroughs with most revenue, with trips, mean distance and mean tip percent."""
    order = [F.desc_nulls_last("revenue"), F.asc("borough")]
    top = (landed.groupBy(F.coalesce("borough", F.lit("Unknown")).alias("borough"))
           .agg(F.count(F.lit(1)).alias("trips"),
                exact_sum("total_amount").alias("revenue"),
                exact_mean("trip_distance").alias("avg_distance"),
                exact_mean(tip_percentage()).alias("avg_tip_pct"))
           .orderBy(*order).limit(k))
    return (with_rank(top, order)
            .select("rank", "borough", "trips", "revenue", "avg_distance", "avg_tip_pct")
            .orderBy("rank"))


# Tie-break order of the recent-trips feed after ingestion time.
RECENT_TIE_BREAK = ["trip_id", "pickup_datetime", "borough", "trip_distance",
                    "total_amount", "payment_type"]


def recent_trips(landed: DataFrame, limit: int = 10) -> DataFrame:
    """Latest rows by ingestion time (NULL last), ties by the shown columns; NULL amounts as 0."""
    order = [F.desc_nulls_last("ingestion_time")] + [F.asc_nulls_first(c) for c in RECENT_TIE_BREAK]
    top = landed.select("ingestion_time", *RECENT_TIE_BREAK).orderBy(*order).limit(limit)
    return (with_rank(top, order, "position")
            .select("position", "trip_id", "pickup_datetime", "borough",
                    F.coalesce("trip_distance", F.lit(0.0)).alias("trip_distance"),
                    F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
                    "payment_type")
            .orderBy("position"))


def peak_hours(trips: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest hours of day (kind ``peak``) and the quietest one (kind ``quietest``)."""
    hours = hourly_profile(trips).select("hour", "trips")
    busiest = [F.desc("trips"), F.asc("hour")]
    quietest = [F.asc("trips"), F.asc("hour")]
    peak = with_rank(hours.orderBy(*busiest).limit(k), busiest).withColumn("kind", F.lit("peak"))
    low = with_rank(hours.orderBy(*quietest).limit(1), quietest).withColumn("kind", F.lit("quietest"))
    return (peak.unionByName(low).select("kind", "rank", "hour", "trips")
            .orderBy("kind", "rank"))


def hourly_ratio_to_peak(trips: DataFrame) -> DataFrame:
    """Each hour of day's trips relative to the busiest hour."""
    hours = hourly_profile(trips).select("hour", "trips")
    return with_ratio_to_peak(hours, "trips").orderBy("hour")


def pickup_location_share(trips: DataFrame) -> DataFrame:
    """Each pickup zone's percent of all trips (NULL its own row), before any top-k cut."""
    counts = (trips.groupBy(F.col("pickup_location_id").alias("location_id"))
              .agg(F.count(F.lit(1)).alias("trips")))
    return with_share(counts, "trips").orderBy(F.desc("trips"), F.asc_nulls_last("location_id"))
