"""Daily summaries that merge, so that any range of dates is answered without the trips.

A summary holds the exact number of trips and two sketches: one of the totals, for
quantiles, and one of the routes, for their number.  Sketches of several days merge
into the sketch of all of them, which averages or distinct counts don't.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_SIZE = 1000  # ranks are right to about a third of a percent
DISTINCT_SIZE = 14  # 2^14 registers: counts are right to about one percent


def daily_summaries(landed: DataFrame) -> DataFrame:
    """One row per pickup date and borough; rows without a pickup are left out."""
    total = F.when(~F.isnan("total_amount"), F.col("total_amount"))
    route = F.col("pickup_location_id").cast("bigint") * F.lit(1 << 32) + F.col("dropoff_location_id")  # NULL if either is
    return (landed.filter(F.col("pickup_datetime").isNotNull())
            .groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "borough")
            .agg(F.count(F.lit(1)).alias("trips"), F.count(total).alias("totals"),
                 F.kll_sketch_agg_double(total, QUANTILE_SIZE).alias("total_sketch"),
                 F.hll_sketch_agg(route, DISTINCT_SIZE).alias("route_sketch")))


def period_report(summaries: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Trips, median and 90th percentile of the totals, and distinct routes per period and borough.

    A period is its first and last date, both included; periods may overlap.
    The quantiles are NULL where no trip has a total.
    """
    asked = F.array(*[F.struct(F.lit(a).alias("first_date"), F.lit(b).alias("last_date")) for a, b in periods])
    holding = F.filter(asked, lambda p: F.col("pickup_date").between(p["first_date"], p["last_date"]))
    merged = (summaries.select("*", F.inline(holding)).groupBy("first_date", "last_date", "borough")
              .agg(F.sum("trips").alias("trips"), F.sum("totals").alias("totals"),
                   F.kll_merge_agg_double("total_sketch", QUANTILE_SIZE).alias("total_sketch"),
                   F.hll_union_agg("route_sketch").alias("route_sketch")))
    quantile = lambda q: F.when(F.col("totals") > 0, F.kll_sketch_get_quantile_double("total_sketch", F.lit(q)))
    return merged.select("first_date", "last_date", "borough", "trips", quantile(0.5).alias("median_total"), quantile(0.9).alias("p90_total"),
                         F.hll_sketch_estimate("route_sketch").alias("distinct_routes"))
