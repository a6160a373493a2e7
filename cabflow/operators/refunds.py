"""Cancelling refunds against the charges they reverse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
         "total_amount", "congestion_surcharge", "Airport_fee"]
COPIES_AT_ONCE = 10_000  # copies of one row that are written out from one array


@dataclass
class Settlement:
    """What is left after cancelling, and the cancelled pairs."""

    remaining: DataFrame
    cancelled: DataFrame


def settle_refunds(trips: DataFrame, money: list[str] | None = None, total: str = "total_amount",
                   payment: str = "payment_type") -> Settlement:
    """Cancel each refund (negative ``total``) against one charge that it reverses.

    A refund reverses a charge when every money column is the other's negative
    and all other columns but ``payment`` are equal; NULL equals NULL, NaN
    equals NaN and -0 is 0.  Each row is cancelled at most once, and as many as
    possible are: of three equal charges and one refund, two charges remain.
    Rows without a positive or negative total always remain.

    ``cancelled`` has the refund's columns, ``charge_payment_type`` and ``pairs``,
    the number of equal pairs.  Equal rows are counted before anything is
    matched, so a row repeated very often costs no more than a rare one.
    """
    money = MONEY if money is None else money
    columns = trips.columns
    sign = F.when(F.isnan(total), None).when(F.col(total) < 0, -1).when(F.col(total) > 0, 1)
    counted = trips.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_sign", sign)
    # the charge that a row is or reverses
    charge = F.struct(*[(F.col(c) * F.col("_sign") + F.lit(0.0)).alias(c) if c in money else F.col(f"`{c}`")
                        for c in columns if c != payment])
    sided = counted.filter("_sign IS NOT NULL").withColumn("_charge", charge)
    same = Window.partitionBy("_charge")
    in_order = same.partitionBy("_charge", "_sign").orderBy(payment)
    side_rows = lambda s: F.sum(F.when(F.col("_sign") == s, F.col("_rows")).otherwise(0)).over(same)
    placed = (sided.withColumn("_pairs", F.least(side_rows(-1), side_rows(1)))
              .withColumn("_to", F.sum("_rows").over(in_order))
              .withColumn("_from", F.col("_to") - F.col("_rows"))
              .withColumn("_gone", F.greatest(F.lit(0), F.least("_to", "_pairs") - F.col("_from"))))
    left = (placed.select(*columns, (F.col("_rows") - F.col("_gone")).alias("_rows"))
            .unionByName(counted.filter("_sign IS NULL").select(*columns, "_rows")).filter("_rows > 0"))
    step = F.lit(COPIES_AT_ONCE)
    remaining = (left.withColumn("_done", F.explode(F.sequence(F.lit(0), F.col("_rows") - 1, step)))
                 .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least(step, F.col("_rows") - F.col("_done")))))
                 .select(*columns))
    matched = placed.filter("_gone > 0")
    refunds = matched.filter("_sign < 0").select(*columns, "_charge", "_from", (F.col("_from") + F.col("_gone")).alias("_to"))
    charges = matched.filter("_sign > 0").select("_charge", F.col(payment).alias("charge_payment_type"), F.col("_from").alias("_start"),
                                                 (F.col("_from") + F.col("_gone")).alias("_end"))
    pairs = F.least("_to", "_end") - F.greatest("_from", "_start")
    cancelled = refunds.join(charges, "_charge").withColumn("pairs", pairs).filter("pairs > 0").select(*columns, "charge_payment_type", "pairs")
    return Settlement(remaining, cancelled)
