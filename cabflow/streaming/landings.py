"""Trip messages that reach the landed table late or never.

One stream takes the topic's records and the log of landings, in any order and with
either ahead.  A message is kept only until both have come, so what is stored
between micro-batches is what is under way or lost, not the whole topic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabflow.operators.messages import decode_messages
from cabflow.plans import storage

KEY = ["topic", "partition", "offset"]
WATCHED = "topic string, partition int, offset bigint, sent_at timestamp, landed_at timestamp, batch bigint, state string"
CLOCK = "latest bigint, batch bigint"


def _micros(limit: dt.timedelta) -> int:
    return limit // dt.timedelta(microseconds=1)


def _apart(start: str, end: str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def watch_landings(records: DataFrame, landings: DataFrame, path: str, checkpoint: str, trigger: dict,
                   limit: dt.timedelta = dt.timedelta(hours=1)) -> StreamingQuery:
    """Match topic ``records`` with ``landings`` (topic, partition, offset, landed_at); keep late and open ones at ``path``.

    Every micro-batch writes partitions of its own from those of the one before,
    so a batch that runs again gives the same tables.
    """
    sent = decode_messages(records).select(*KEY, F.col("timestamp").alias("sent_at"), F.lit(None).cast("timestamp").alias("landed_at"), "accepted")
    landed = landings.select(*KEY, F.lit(None).cast("timestamp").alias("sent_at"), "landed_at", F.lit(True).alias("accepted"))
    own = set()

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, clock = batch.sparkSession, Observation(f"landings-{batch_id}")
        new = batch.observe(clock, F.max(F.unix_micros("sent_at")).alias("latest")).filter("accepted").drop("accepted")
        waiting = storage.read_or_empty(spark, f"{path}/messages", WATCHED).filter((F.col("batch") == batch_id - 1) & (F.col("state") == "open"))
        state = F.when(F.col("sent_at").isNull() | F.col("landed_at").isNull(), "open").when(_apart("sent_at", "landed_at") > _micros(limit), "late")
        matched = (waiting.select(*new.columns).union(new).groupBy(*KEY).agg(F.min("sent_at").alias("sent_at"), F.min("landed_at").alias("landed_at"))
                   .select("*", F.lit(batch_id).cast("bigint").alias("batch"), state.alias("state")).filter("state IS NOT NULL"))
        storage.overwrite_partitions(matched, f"{path}/messages", ["batch", "state"])
        storage.overwrite_partitions(spark.createDataFrame([(clock.get["latest"], batch_id)], CLOCK).coalesce(1), f"{path}/clock", ["batch"])
        own.add(batch_id)
        if batch_id - 2 in own:
            storage.delete_own(spark, f"{path}/messages/batch={batch_id - 2}/state=open")

    return sent.union(landed).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def unlanded_messages(spark: SparkSession, path: str, limit: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Accepted messages that hadn't landed within ``limit`` of being sent, with the time at which they did after all.

    Messages sent less than ``limit`` before the topic's latest record aren't due yet.
    """
    batch, latest = storage.read_or_empty(spark, f"{path}/clock", CLOCK).agg(F.max("batch"), F.max("latest")).first()
    due = F.unix_micros("sent_at") <= F.lit(None if latest is None else latest - _micros(limit)).cast("bigint")
    missed = (F.col("state") == "late") | (F.col("batch") == F.lit(batch).cast("bigint"))
    return storage.read_or_empty(spark, f"{path}/messages", WATCHED).filter(missed & due).select(*KEY, "sent_at", "landed_at")
