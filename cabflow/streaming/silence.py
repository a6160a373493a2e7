"""Vendors that stop sending trip messages.

A vendor's messages form spells without a longer pause than the limit.  The stream
keeps one row per spell, whatever the number of messages, and a late message joins
the spells around it, so the order of arrival doesn't matter.  Silences lie between spells.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.operators.messages import decode_messages


def sending_spells(records: DataFrame, limit: dt.timedelta) -> DataFrame:
    """``vendor_id`` and the first and last message of each spell, over accepted records that name a vendor."""
    sent = decode_messages(records).filter("accepted").select(F.col("msg.vendor_id").cast("int").alias("vendor_id"), "timestamp").filter("vendor_id IS NOT NULL")
    spell = F.session_window("timestamp", f"{int(limit.total_seconds() * 1_000_000)} microseconds")  # a pause of just the limit doesn't end it
    return (sent.groupBy("vendor_id", spell).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
            .select("vendor_id", "first", "last"))


def silences(spells: DataFrame, now: DataFrame, limit: dt.timedelta) -> DataFrame:
    """One row per silence longer than ``limit``; ``now`` holds the stream's latest ``timestamp``, up to which the last spell is judged."""
    following = F.lead("first").over(Window.partitionBy("vendor_id").orderBy("first"))
    alert = F.col("last") + F.expr(f"INTERVAL '{limit.total_seconds():.6f}' SECOND")
    latest = now.first()[0]
    return (spells.select("vendor_id", F.col("last").alias("silent_from"), alert.alias("alert_at"), following.alias("resumed_at"))
            .filter(F.coalesce("resumed_at", F.lit(latest).cast("timestamp")) > F.col("alert_at")))
