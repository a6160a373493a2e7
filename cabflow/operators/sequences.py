"""Rows in order of time or offset: missing offsets, bursts of pickups and the last earlier trip.

A busy topic partition, zone or route can hold a large part of all rows, so none
is ever sorted as a whole.  Rows are put in order within short spans (of offsets or
days), and what must pass from one span to the next comes from one row per span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.timefn import EPOCH_NTZ, epoch_micros

DAY = 86_400_000_000  # microseconds
OFFSET_SPAN = 1_000_000
ROUTE = ["pickup_location_id", "dropoff_location_id"]


def _moment(micros: Column | str) -> Column:
    return F.timestamp_add("MICROSECOND", F.col(micros) if isinstance(micros, str) else micros, F.expr(EPOCH_NTZ))


def lost_messages(records: DataFrame, span: int = OFFSET_SPAN) -> DataFrame:
    """Unbroken ranges of offsets missing between two records of a topic's partition.

    ``sent_before`` and ``sent_after`` are the timestamps of the records around a
    range.  Offsets below the first record or above the last are not missing.
    """
    here = ["topic", "partition"]
    spans = Window.partitionBy(*here, "span").orderBy("offset")
    record = F.struct("offset", "timestamp")
    rows = (records.select(*here, "offset", "timestamp", F.floor(F.col("offset") / F.lit(span)).alias("span"))
            .withColumns({"next": F.lead(record).over(spans), "first": F.first(record).over(spans)}))
    across = F.lead("first").over(Window.partitionBy(*here).orderBy("span"))
    followed = (rows.filter("next IS NOT NULL").drop("first")
                .unionByName(rows.filter("next IS NULL").withColumn("next", across).drop("first")))
    return (followed.filter(F.col("next.offset") > F.col("offset") + 1)
            .select(*here, (F.col("offset") + 1).alias("first_missing"), (F.col("next.offset") - 1).alias("last_missing"),
                    (F.col("next.offset") - F.col("offset") - 1).alias("missing_messages"),
                    F.col("timestamp").alias("sent_before"), F.col("next.timestamp").alias("sent_after")))


def _merged(spells: DataFrame, keys: list[str], pause: int) -> DataFrame:
    """Spells (``first``, ``last``, ``pickups``) of a key joined where less than ``pause`` lies between them."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    new = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= pause, F.lit(True))
    return (spells.withColumn("new", new).withColumn("burst", F.count_if("new").over(in_order))
            .groupBy(*keys, "burst").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("pickups").alias("pickups")))


def pickup_bursts(trips: DataFrame, pause_seconds: int = 600) -> DataFrame:
    """Spells in which each of a zone's pickups comes less than the pause after the one before.

    Pickups are first counted by moment, then joined within each day, then
    across days, where a zone has at most one row for each pause that fits into its time.
    """
    pause = pause_seconds * 1_000_000
    known = trips.filter(F.col("pickup_location_id").isNotNull() & F.col("pickup_datetime").isNotNull())
    moments = (known.groupBy(F.col("pickup_location_id").alias("location_id"), epoch_micros("pickup_datetime").alias("first"))
               .agg(F.count(F.lit(1)).alias("pickups"))
               .withColumn("last", F.col("first")).withColumn("day", F.floor(F.col("first") / F.lit(DAY))))
    bursts = _merged(_merged(moments, ["location_id", "day"], pause), ["location_id"], pause)
    return bursts.select("location_id", _moment("first").alias("first_pickup"), _moment("last").alias("last_pickup"), "pickups")


def last_fare_quotes(trips: DataFrame) -> DataFrame:
    """Each trip with the fare of the last trip that had ended on its route when it began.

    Of several that ended at that moment the greatest fare counts.  Trips with an
    unknown zone, or a dropoff that isn't after the pickup, take no part.
    """
    known = trips.filter((F.col("dropoff_datetime") > F.col("pickup_datetime")) & F.col(ROUTE[0]).isNotNull() & F.col(ROUTE[1]).isNotNull())
    day = lambda t: F.floor(t / F.lit(DAY)).alias("day")
    begun, ended = epoch_micros("pickup_datetime"), epoch_micros("dropoff_datetime")
    quote = F.struct(ended.alias("time"), F.col("fare_amount").alias("fare"))
    none = F.lit(None).cast("struct<time:bigint,fare:double>")
    starts = known.select(*ROUTE, day(begun), begun.alias("time"), F.lit(1).alias("begins"), "pickup_datetime", "dropoff_datetime", "fare_amount", none.alias("quote"))
    ends = known.select(*ROUTE, day(ended), quote.alias("quote"))
    # the last quote of earlier days, for every day on which a route has trips
    earlier = Window.partitionBy(*ROUTE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ends.unionByName(known.select(*ROUTE, day(begun), none.alias("quote")))
               .groupBy(*ROUTE, "day").agg(F.max("quote").alias("quote"))
               .withColumn("quote", F.max("quote").over(earlier)).filter("quote IS NOT NULL"))
    events = starts.unionByName(ends.unionByName(carried).withColumns({"time": F.col("quote.time"), "begins": F.lit(0)}), allowMissingColumns=True)
    so_far = Window.partitionBy(*ROUTE, "day").orderBy("time", "begins").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (events.withColumn("quote", F.max("quote").over(so_far)).filter("begins = 1")
            .select(*ROUTE, "pickup_datetime", "dropoff_datetime", "fare_amount", F.col("quote.fare").alias("quoted_fare"),
                    _moment(F.col("quote.time")).alias("quote_time")))
