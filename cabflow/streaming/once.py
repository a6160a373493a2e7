"""Landing every message of the topic once, however often it was delivered.

Producers send a message again when they miss its confirmation, so one message
can have several records with the same key and value.  State is kept for each
message: when its deliveries began and when the last one was sent.  A message is
forgotten some time after its last delivery, which bounds the state.  Messages
share ``GROUPS`` groups by their hash, so that Python is called once for a group
and not for each message.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

FIRST_DELIVERY = "partition int, offset bigint, value binary"
GROUPS = 2048
# a message's hash, when its first and last delivery were sent, and until when it is remembered
KEPT = np.dtype([("message", "V32"), ("first", "<i8"), ("last", "<i8"), ("until", "<i8")])


def first_deliveries(records: DataFrame, window: dt.timedelta = dt.timedelta(hours=1),
                     slack: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """The first record of every message in a stream with Kafka's columns.

    Records of one topic with equal bytes in key and value are deliveries of
    one message while each was sent at most ``window`` after the one before; a
    later one begins a new message.  A NULL key equals only a NULL key.

    State is dropped once no delivery has come for ``window`` and ``slack`` by the
    clock, where ``slack`` is how far the stream may lag behind.  No record is
    ever dropped for being late: out of send order, a copy may stay, but no
    message is lost.
    """
    width = int(window.total_seconds() * 1_000_000)
    keep = int((window + slack).total_seconds() * 1000)

    def pick(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        clock, until = state.getCurrentWatermarkMs(), state.getCurrentProcessingTimeMs() + keep
        stored = np.frombuffer(state.get[0], KEPT) if state.exists else np.zeros(0, KEPT)
        known = {bytes(message): (first, last, end) for message, first, last, end in stored[stored["until"] > clock].tolist()}
        rows = pd.concat(list(frames)).sort_values("sent")
        new = []
        for message, sent in zip(map(bytes, rows["message"]), rows["sent"].tolist()):
            if pd.isna(sent):  # without a time it can't be told from a new message
                new.append(True)
                continue
            first, last, _ = known.get(message, (None, None, None))
            again = first is not None and first - width <= sent <= last + width
            new.append(not again)
            if again:
                first, last = min(first, sent), max(last, sent)
            elif last is None or sent > last:
                first = last = sent
            known[message] = first, last, until
        state.update((np.array([(message, *times) for message, times in known.items()], KEPT).tobytes(),))
        state.setTimeoutTimestamp(until)
        yield rows.loc[new, ["partition", "offset", "value"]]

    part = lambda c: F.coalesce(F.sha2(c, 256), F.lit(""))
    message = F.unhex(F.sha2(F.concat("topic", part("key"), F.lit(" "), part("value")), 256))
    return (records.select(message.alias("message"), F.pmod(F.xxhash64(message), F.lit(GROUPS)).alias("group"),
                           "partition", "offset", "value", F.unix_micros("timestamp").alias("sent"), F.current_timestamp().alias("taken"))
            .withWatermark("taken", "1 minute")  # the clock: records are never late for it, however old they are
            .groupBy("group")
            .applyInPandasWithState(pick, FIRST_DELIVERY, "messages binary", "append", GroupStateTimeout.EventTimeTimeout))
