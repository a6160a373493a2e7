"""Trip estimates from coordinates, distance and duration.

These are the simulator's formulas, applied as column expressions to recorded
or simulated trips: a flat-map distance from coordinates, a duration from
distance at an average speed, and a metered fare.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.money import exact_mean, round_half_up
from cabflow.functions.timefn import add_seconds, parse_iso
from cabflow.operators.rankings import tip_percentage

# Miles per degree on the flat map, and the shortest distance reported.
MILES_PER_DEGREE = 69.0
MIN_MILES = 0.1

# Fare model: flag drop, per mile and per minute (dollars), and fixed surcharges.
BASE_FARE = 2.50
PER_MILE = 2.50
PER_MINUTE = 0.50
MTA_TAX = 0.50
IMPROVEMENT_SURCHARGE = 0.30
CARD_PAYMENT = "Credit card"

# Distances as written, for exact rounding.
MILES = "decimal(16,6)"


def planar_miles() -> "F.Column":
    """69 x the straight-line distance in degrees, 2 decimals, at least 0.1.

    NULL when any coordinate is NULL.  Deliberately not a great-circle distance.
    """
    dlat = F.col("dropoff_latitude") - F.col("pickup_latitude")
    dlon = F.col("dropoff_longitude") - F.col("pickup_longitude")
    miles = round_half_up(F.lit(MILES_PER_DEGREE) * F.sqrt(dlat * dlat + dlon * dlon), 2)
    known = (F.col("pickup_latitude").isNotNull() & F.col("pickup_longitude").isNotNull()
             & F.col("dropoff_latitude").isNotNull() & F.col("dropoff_longitude").isNotNull())
    return F.when(known, F.greatest(miles, F.lit(MIN_MILES)))


def with_planar_distance(trips: DataFrame) -> DataFrame:
    """trip_id, trip_distance and the flat-map estimate ``planar_miles``."""
    return trips.select("trip_id", "trip_distance", planar_miles().alias("planar_miles"))


def _factor(value: float) -> "F.Column":
    return F.lit(str(value)).cast("decimal(10,4)")


def _rounded(exact: "F.Column", otherwise: "F.Column") -> "F.Column":
    """Nearest whole number, halves upward, from decimals as written; from doubles where those don't fit."""
    return F.coalesce(F.floor(exact + F.lit(Decimal("0.5"))).cast("bigint"), F.floor(otherwise + 0.5).try_cast("bigint"))


def with_estimated_duration(trips: DataFrame, mph: float) -> DataFrame:
    """Minutes at ``mph`` (1 decimal, half up), whole seconds, and the implied dropoff."""
    if mph <= 0:
        raise ValueError("mph must be positive")
    tenths = _rounded(600 * F.col("trip_distance").try_cast(MILES) / _factor(mph), 600 * F.col("trip_distance") / float(mph))
    return (trips.select("trip_id", "pickup_datetime", tenths.alias("tenths"))
            .select("trip_id", "pickup_datetime", (F.col("tenths") / 10.0).alias("est_minutes"),
                    (F.col("tenths") * 6).alias("est_seconds"))
            .select("trip_id", "est_minutes", "est_seconds",
                    add_seconds(parse_iso("pickup_datetime"), "est_seconds").alias("est_dropoff")))


def with_estimated_fare(trips: DataFrame, surge: float = 1.0, tip_rate: float = 0.0) -> DataFrame:
    """Metered fare, card tip and total under the fare model.

    fare = (2.50 + 2.50 per mile + 0.50 per minute) x surge; the tip applies to
    card payments only; total adds extra, tolls, tip, tax and surcharge.
    """
    # sixtieths of cents, so that seconds stay whole
    miles, seconds = F.col("trip_distance"), F.col("trip_duration_seconds")
    base, per_mile, per_minute = (int(100 * x) for x in (BASE_FARE, PER_MILE, PER_MINUTE))
    metered = 60 * base + 60 * per_mile * miles.try_cast(MILES) + per_minute * seconds.cast("decimal(12,0)")
    cents = _rounded(metered * _factor(surge) / 60, (60 * base + 60 * per_mile * miles + per_minute * seconds) * float(surge) / 60)
    with_fare = (trips.select("trip_id", "payment_type", "extra", "tolls_amount", cents.alias("cents"))
                 .withColumn("est_fare", F.col("cents") / 100.0))
    tip = (F.when(F.col("payment_type") == CARD_PAYMENT,
                  _rounded(F.col("cents").cast("decimal(18,0)") * _factor(tip_rate), F.col("cents") * float(tip_rate)) / 100.0)
           .otherwise(F.lit(0.0)))
    total = (F.col("est_fare") + F.col("extra") + F.col("tolls_amount") + F.col("est_tip")
             + F.lit(MTA_TAX) + F.lit(IMPROVEMENT_SURCHARGE))
    return (with_fare.withColumn("est_tip", tip)
            .select("trip_id", "est_fare", "est_tip", total.alias("est_total")))


def trip_tip_percentage(trips: DataFrame) -> DataFrame:
    """Tip as a percent of fare per trip; 0 when the fare is not positive."""
    return trips.select("trip_id", "fare_amount", "tip_amount",
                        tip_percentage().alias("tip_percentage"))


def geo_borough_flows(trips: DataFrame) -> DataFrame:
    """Per (pickup borough, dropoff borough): trips, mean distance, mean duration."""
    return (trips.groupBy("pickup_borough", "dropoff_borough")
            .agg(F.count(F.lit(1)).alias("trips"),
                 exact_mean("trip_distance").alias("avg_distance"),
                 exact_mean(F.col("trip_duration_seconds").cast("double")).alias("avg_duration_seconds")))
