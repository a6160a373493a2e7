"""Expected trip times from what is known at pickup.

The prediction starts from the least-squares line of duration on distance.  What
the line misses is added for the hour of the week (traffic) and then for the route
(bridges, motorways).  Either mean is drawn towards zero when few trips support
it, so a rarely driven route keeps close to the line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.timefn import epoch_micros

ROUTE = ["pickup_location_id", "dropoff_location_id"]
LONGEST_MILES = 100
LONGEST_SECONDS = 3 * 3600
PRIOR_TRIPS = 20  # a group of this many trips has half of its mean deviation applied
SECONDS_PER_MILE = 300.0  # 12 miles an hour, used when there is nothing to learn from


def _midnight(day: dt.date) -> Column:
    return F.to_timestamp_ntz(F.lit(f"{day} 00:00:00"))


def _with_deviation(trips: DataFrame, past: str, keys: list[str]) -> DataFrame:
    """``trips`` with the usual error of ``expected`` among past trips of equal ``keys`` added to it."""
    missed = F.sum(F.col("seconds") - F.col("expected")) / (F.count("*") + PRIOR_TRIPS)
    usual = trips.filter(past).groupBy(*keys).agg(missed.alias("_missed"))
    return trips.join(usual, keys, "left").withColumn("expected", F.col("expected") + F.coalesce("_missed", F.lit(0.0))).drop("_missed")


def trip_time_prediction(trips: DataFrame, train_start: dt.date, cutoff: dt.date, days: int = 7) -> DataFrame:
    """Predicted and actual seconds of every trip picked up in the ``days`` from ``cutoff``.

    Only trips that ended before ``cutoff`` are learnt from.  Trips without zones,
    over 100 miles, or lasting no time or over 3 hours are left out of both sides.
    """
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    ended = (pickup >= _midnight(train_start)) & (dropoff < _midnight(cutoff))
    ahead = (pickup >= _midnight(cutoff)) & (pickup < _midnight(cutoff + dt.timedelta(days=days)))
    usable = (trips.withColumn("seconds", (epoch_micros("dropoff_datetime") - epoch_micros("pickup_datetime")) / 1e6)
              .filter((F.col("trip_distance") <= LONGEST_MILES) & (F.col("seconds") > 0) & (F.col("seconds") <= LONGEST_SECONDS))
              .dropna(subset=ROUTE)
              .select("vendor_id", "pickup_datetime", *ROUTE, "trip_distance", "seconds", ended.alias("past"), ahead.alias("ahead"),
                      (F.dayofweek(pickup) * 24 + F.hour(pickup)).alias("week_hour"))
              .filter("past OR ahead"))
    slope, start = usable.filter("past").agg(F.regr_slope("seconds", "trip_distance"), F.regr_intercept("seconds", "trip_distance")).first()
    if slope is None:  # no past trips, or all of one length
        slope, start = SECONDS_PER_MILE, 0.0
    expected = usable.withColumn("expected", F.col("trip_distance") * slope + start)
    for keys in (["week_hour"], ROUTE):
        expected = _with_deviation(expected, "past", keys)
    return expected.filter("ahead").select("vendor_id", "pickup_datetime", *ROUTE, "trip_distance", F.col("seconds").alias("actual_seconds"),
                                           F.greatest("expected", F.lit(1.0)).alias("predicted_seconds"))
