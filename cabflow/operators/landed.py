"""Analyses of the landed table: id collisions, ingestion lag and approximate counts.

Message trip ids are built from vendor, pickup second and zone, so different
trips can share one, and redelivered messages land twice.  These jobs measure
both effects without ever deduplicating the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.operators.cleaning import with_known_pickup

# Columns that together identify a trip when comparing rows under one id.
TRIP_IDENTITY = ["pickup_datetime", "dropoff_datetime", "pickup_location_id",
                 "dropoff_location_id", "trip_distance", "fare_amount", "total_amount"]

# Registers of the distinct-id sketch, as a power of two: an error of about 0.8%.
DISTINCT_ID_LOG2_REGISTERS = 14


def trip_id_collisions(landed: DataFrame) -> DataFrame:
    """Trip ids carried by more than one distinct trip, with rows and distinct trips.

    Two aggregations: rows are first counted per (id, trip) with a map-side
    partial aggregate, then per id.  A hot id never gathers its rows in one
    task, only its distinct trips.
    """
    per_trip = (landed.filter(F.col("trip_id").isNotNull() & (F.col("trip_id") != ""))
                .groupBy("trip_id", *TRIP_IDENTITY).agg(F.count(F.lit(1)).alias("n")))
    return (per_trip.groupBy("trip_id")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_trips"))
            .filter(F.col("distinct_trips") >= 2))


def ingestion_lag_profile(landed: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per pickup date: rows, rows ingested over ``late_after_seconds`` late, lag extremes."""
    micros = F.timestamp_diff("MICROSECOND", F.col("pickup_datetime"), F.col("ingestion_time"))
    lag = F.floor(micros / F.lit(1000000)).cast("bigint")
    return (landed.filter(F.col("pickup_datetime").isNotNull() & F.col("ingestion_time").isNotNull())
            .select(F.to_date("pickup_datetime").alias("trip_date"), lag.alias("lag"))
            .groupBy("trip_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("lag") > late_after_seconds).alias("late_rows"),
                 F.max("lag").alias("max_lag_seconds"), F.min("lag").alias("min_lag_seconds")))


def approx_distinct_trip_ids_daily(landed: DataFrame, log2_registers: int = DISTINCT_ID_LOG2_REGISTERS) -> DataFrame:
    """Per pickup date: exact rows and an estimate of distinct non-empty ids, from one sketch a day."""
    tid = F.when(F.col("trip_id") != "", F.col("trip_id"))
    return (with_known_pickup(landed)
            .select(F.to_date("pickup_datetime").alias("trip_date"), tid.alias("tid"))
            .groupBy("trip_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("tid", log2_registers)), F.lit(0))
                 .cast("bigint").alias("distinct_ids")))


def landed_trips_once(landed: DataFrame) -> DataFrame:
    """Every landed trip once, with its earliest ``ingestion_time`` and its number of ``deliveries``.

    Rows are deliveries of one trip when all other columns agree; a shared trip
    id alone merges nothing.
    """
    trip = [c for c in landed.columns if c != "ingestion_time"]
    return landed.groupBy(*trip).agg(F.min("ingestion_time").alias("ingestion_time"), F.count(F.lit(1)).alias("deliveries"))


def approx_fare_quantiles_by_hour(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per hour of day: exact trips and approximate median and 90th percentile of totals.

    ``percentile_approx`` keeps a bounded summary per group and task, so the
    cost does not grow with the number of trips per hour; its rank error is
    at most 1/accuracy of the hour's rows.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return (with_known_pickup(trips)
            .groupBy(F.hour("pickup_datetime").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("hour", "trips", F.col("q")[0].alias("p50_total"), F.col("q")[1].alias("p90_total"))
            .orderBy("hour"))


def fit_fare_model(trips: DataFrame, max_hours: float = 3.0) -> DataFrame:
    """Least-squares fit of fare = base + per_mile * miles + per_minute * minutes.

    Training rows have a dropoff after pickup by at most ``max_hours``.  One
    aggregate collects means, variances and covariances with Spark's numerically
    stable online formulas; the 2x2 normal equations of the centred problem are
    then solved as column expressions on that single row.
    """
    minutes = (F.timestamp_diff("MICROSECOND", F.col("pickup_datetime"), F.col("dropoff_datetime"))
               .cast("double") / F.lit(60000000.0))
    rows = (trips.select(F.col("trip_distance").alias("x1"), minutes.alias("x2"),
                         F.col("fare_amount").alias("y"))
            .filter((F.col("x2") > 0) & (F.col("x2") <= F.lit(max_hours * 60.0))))
    m = rows.agg(F.count(F.lit(1)).alias("n"),
                 F.avg("x1").alias("m1"), F.avg("x2").alias("m2"), F.avg("y").alias("my"),
                 F.var_pop("x1").alias("s11"), F.var_pop("x2").alias("s22"),
                 F.covar_pop("x1", "x2").alias("s12"), F.covar_pop("x1", "y").alias("s1y"),
                 F.covar_pop("x2", "y").alias("s2y"), F.var_pop("y").alias("syy"))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    b1 = F.try_divide(F.col("s1y") * F.col("s22") - F.col("s2y") * F.col("s12"), det)
    b2 = F.try_divide(F.col("s2y") * F.col("s11") - F.col("s1y") * F.col("s12"), det)
    solved = m.select("*", b1.alias("per_mile"), b2.alias("per_minute"))
    base = F.col("my") - F.col("per_mile") * F.col("m1") - F.col("per_minute") * F.col("m2")
    r2 = F.try_divide(F.col("per_mile") * F.col("s1y") + F.col("per_minute") * F.col("s2y"), F.col("syy"))
    return solved.select(base.alias("base_fare"), "per_mile", "per_minute",
                         F.col("n").alias("rows_used"), r2.alias("r_squared"))
