"""Trip reports: counts, revenue, demand by time, payments, boroughs and zones.

Each report is one ``groupBy().agg()``, which Spark plans as a partial
aggregation before the shuffle and a final one after it, so a hot key (a busy
zone, card payments) is reduced to one row per task before it moves.  Money is
summed exactly (see :mod:`cabflow.functions.money`).  Reports take warehouse
column names; trip files go through :func:`cabflow.operators.cleaning.loaded_trips`
first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.labels import STYLES, payment_label
from cabflow.functions.money import exact_mean, exact_sum, pct
from cabflow.functions.timefn import hour_start, month_start
from cabflow.operators.cleaning import with_known_pickup


def trip_count(trips: DataFrame) -> DataFrame:
    """One row: ``trips``, every row counted, 0 on an empty table."""
    return trips.agg(F.count(F.lit(1)).alias("trips"))


def trip_summary(trips: DataFrame) -> DataFrame:
    """Headline figures: count, revenue, mean distance, mean total, mean tip, time range.

    ``avg_fare`` is the mean of ``total_amount``.  NULL sums and means become 0;
    the time range stays NULL on empty input.
    """
    return trips.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.coalesce(exact_sum("total_amount"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(exact_mean("trip_distance"), F.lit(0.0)).alias("avg_distance"),
        F.coalesce(exact_mean("total_amount"), F.lit(0.0)).alias("avg_fare"),
        F.coalesce(exact_mean("tip_amount"), F.lit(0.0)).alias("avg_tip"),
        F.min("pickup_datetime").alias("first_trip"),
        F.max("pickup_datetime").alias("last_trip"),
    )


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Per hour of day (0-23, wall clock): trips, revenue and mean total; empty hours absent."""
    return (with_known_pickup(trips)
            .groupBy(F.hour("pickup_datetime").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 exact_sum("total_amount").alias("revenue"),
                 exact_mean("total_amount").alias("avg_fare"))
            .orderBy("hour"))


def text_hour(column: str = "pickup_datetime"):
    """Hour read from characters 12-13 of an ISO text time; NULL unless two digits."""
    digits = F.substring(F.col(column), 12, 2)
    return F.when(digits.rlike("^[0-9]{2}$"), digits.cast("int"))


def hourly_counts_from_text(df: DataFrame, column: str = "pickup_datetime") -> DataFrame:
    """Trips per hour taken from the text time's characters 12-13, labelled ``07:00``.

    The text is not otherwise parsed, so an impossible hour such as 25 is kept.
    """
    hour = text_hour(column)
    return (df.select(hour.alias("hour"))
            .filter(F.col("hour").isNotNull())
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("trips"))
            .select("hour", F.format_string("%02d:00", "hour").alias("label"), "trips")
            .orderBy("hour"))


def payment_breakdown(trips: DataFrame, style: str = "a") -> DataFrame:
    """Per payment code (NULL its own row): label, trips, revenue and mean tip.

    Grouping is by code, so several codes can share the label ``Unknown``.
    """
    return (trips.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("trips"),
                 exact_sum("total_amount").alias("revenue"),
                 exact_mean("tip_amount").alias("avg_tip"))
            .select("payment_type", payment_label("payment_type", style).alias("payment_label"),
                    "trips", "revenue", "avg_tip")
            .orderBy(F.desc("trips"), F.asc_nulls_first("payment_type")))


def payment_labels(trips: DataFrame, column: str = "payment_type") -> DataFrame:
    """Each payment code present with its label in all four styles, and its row count."""
    counts = trips.groupBy(F.col(column).alias("payment_type")).agg(F.count(F.lit(1)).alias("trips"))
    return (counts.select("payment_type",
                          *[payment_label("payment_type", s).alias(f"label_{s}") for s in STYLES],
                          "trips")
            .orderBy(F.asc_nulls_first("payment_type")))


def payment_breakdown_api(landed: DataFrame) -> DataFrame:
    """Per stored payment text (NULL shown as ``Unknown``): trips and revenue (0 if none)."""
    return (landed.groupBy(F.coalesce("payment_type", F.lit("Unknown")).alias("payment_type"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.coalesce(exact_sum("total_amount"), F.lit(0.0)).alias("revenue"))
            .orderBy(F.desc("trips"), "payment_type"))


def borough_breakdown(landed: DataFrame) -> DataFrame:
    """Per pickup borough (NULL shown as ``Unknown``): trips, revenue, mean distance; NULL measures 0."""
    return (landed.groupBy(F.coalesce("borough", F.lit("Unknown")).alias("borough"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.coalesce(exact_sum("total_amount"), F.lit(0.0)).alias("revenue"),
                 F.coalesce(exact_mean("trip_distance"), F.lit(0.0)).alias("avg_distance"))
            .orderBy(F.desc("revenue"), "borough"))


def revenue_timeseries(landed: DataFrame) -> DataFrame:
    """Per clock hour with a pickup: ``time``, trips and revenue; no gap filling."""
    return (with_known_pickup(landed)
            .groupBy(hour_start("pickup_datetime").alias("time"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 exact_sum("total_amount").alias("revenue"))
            .orderBy("time"))


def raw_quick_stats(raw: DataFrame) -> DataFrame:
    """Uncleaned trip files at a glance: rows, pickup range, mean fare, distance, tip, revenue."""
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
        exact_mean("fare_amount").alias("avg_fare_amount"),
        exact_mean("trip_distance").alias("avg_distance"),
        exact_mean("tip_amount").alias("avg_tip"),
        exact_sum("total_amount").alias("total_revenue"),
    )


def monthly_partition_summary(trips: DataFrame) -> DataFrame:
    """Per pickup month (the load's partitions; NULL pickups form a NULL month)."""
    return (trips.groupBy(month_start("pickup_datetime").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 exact_sum("total_amount").alias("revenue"),
                 F.min("pickup_datetime").alias("first_pickup"),
                 F.max("pickup_datetime").alias("last_pickup"))
            .orderBy(F.asc_nulls_first("pickup_month")))


def stray_date_rows(trips: DataFrame, start: str = "2024-01", end: str = "2024-03") -> DataFrame:
    """Trips whose pickup month lies outside ``start``..``end`` (``YYYY-MM``), per month.

    The bound is applied to the pickup time before grouping, so it reaches the
    Parquet scan as a pushed filter.
    """
    lo = F.to_timestamp_ntz(F.lit(f"{start}-01 00:00:00"))
    hi = F.timestamp_add("MONTH", F.lit(1), F.to_timestamp_ntz(F.lit(f"{end}-01 00:00:00")))
    p = F.col("pickup_datetime")
    return (trips.filter(p.isNull() | (p < lo) | (p >= hi))
            .groupBy(month_start("pickup_datetime").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.min("pickup_datetime").alias("first_pickup"),
                 F.max("pickup_datetime").alias("last_pickup"))
            .orderBy(F.asc_nulls_first("pickup_month")))


def vendor_daily_revenue(trips: DataFrame) -> DataFrame:
    """Per pickup date and vendor: trips, revenue and mean tip."""
    return (trips.groupBy(F.to_date("pickup_datetime").alias("trip_date"), "vendor_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 exact_sum("total_amount").alias("revenue"),
                 exact_mean("tip_amount").alias("avg_tip"))
            .orderBy(F.asc_nulls_first("trip_date"), F.asc_nulls_first("vendor_id")))


def pickup_dropoff_flows(trips: DataFrame) -> DataFrame:
    """Per (pickup zone, dropoff zone) pair: trips, revenue and mean distance."""
    return (trips.groupBy("pickup_location_id", "dropoff_location_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 exact_sum("total_amount").alias("revenue"),
                 exact_mean("trip_distance").alias("avg_distance")))


def payment_mix(trips: DataFrame) -> DataFrame:
    """Trips, revenue and share for Credit Card (1), Cash (2) and Other; always three rows.

    One pass computes all three with conditional aggregates, so no category can
    go missing and the hot card category never sits in one shuffle partition.
    """
    code = F.col("payment_type")
    cats = [("Credit Card", code == 1), ("Cash", code == 2),
            ("Other", code.isNull() | ~code.isin(1, 2))]
    aggs = [F.count(F.lit(1)).alias("all_trips")]
    for i, (_, cond) in enumerate(cats):
        aggs.append(F.count_if(cond).alias(f"t{i}"))
        aggs.append(F.coalesce(exact_sum(F.when(cond, F.col("total_amount"))), F.lit(0.0)).alias(f"r{i}"))
    one = trips.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("category"), F.col(f"t{i}").alias("trips"),
                 F.col(f"r{i}").alias("revenue"), pct(f"t{i}", "all_trips").alias("share_pct"))
        for i, (name, _) in enumerate(cats)
    ])
    return one.select(F.inline(rows))


def airport_share(trips: DataFrame, ids: tuple[int, ...] = (132, 138)) -> DataFrame:
    """Percent of pickups at the airport zones ``ids``."""
    return (trips.agg(F.count(F.lit(1)).alias("trips"),
                      F.count_if(F.col("pickup_location_id").isin(*ids)).alias("airport_trips"))
            .select("trips", "airport_trips", pct("airport_trips", "trips").alias("airport_share_pct")))


def card_tip_average(trips: DataFrame) -> DataFrame:
    """Mean tip over card-paid trips (code 1), with their count."""
    return (trips.filter(F.col("payment_type") == 1)
            .agg(F.count(F.lit(1)).alias("card_trips"),
                 exact_mean("tip_amount").alias("avg_card_tip")))


def refund_summary(trips: DataFrame) -> DataFrame:
    """Per pickup date and vendor: all rows, refund rows (negative total) and refunded dollars.

    A refund repeats a trip with every money column negated, so the refunded
    amount is minus the sum of the negative totals.
    """
    refund = F.col("total_amount") < 0
    return (trips.groupBy(F.to_date("pickup_datetime").alias("trip_date"), "vendor_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(refund).alias("refunds"),
                 F.coalesce(-exact_sum(F.when(refund, F.col("total_amount"))), F.lit(0.0))
                 .alias("refunded_amount"))
            .withColumn("refund_pct", pct("refunds", "trips"))
            .orderBy(F.asc_nulls_first("trip_date"), F.asc_nulls_first("vendor_id")))


def trip_duration_profile(trips: DataFrame) -> DataFrame:
    """Per pickup zone: metered durations in seconds, with counts of untimed, empty, backward and day-long trips.

    The quantiles are durations that occur; faulty ones count as well.
    """
    seconds = F.timestamp_diff("MICROSECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")) / 1e6
    quantiles = [F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY seconds)").alias(f"p{round(100 * q)}_seconds") for q in (0.5, 0.9, 0.99)]
    return (trips.select(F.col("PULocationID").cast("int").alias("location_id"), seconds.alias("seconds"))
            .groupBy("location_id")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("seconds").isNull()).alias("untimed_trips"),
                 F.count_if(F.col("seconds") == 0).alias("zero_length_trips"), F.count_if(F.col("seconds") < 0).alias("backward_trips"),
                 F.count_if(F.col("seconds") >= 86400).alias("day_long_trips"), F.min("seconds").alias("min_seconds"),
                 *quantiles, F.max("seconds").alias("max_seconds")))
