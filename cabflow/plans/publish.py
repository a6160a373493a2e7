"""Publishing trip files as messages onto the trip topic.

Rows missing a column a message needs are skipped and counted; every other row,
repeated rows included, becomes one message.  The counts are observed on the
scan that feeds the write, so publishing reads the files once.  The topic is
Kafka when servers are given, otherwise Parquet files with Kafka's columns.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cabflow.operators.messages import encode_messages, normalize_messages, reject_reason
from cabflow.streaming.sinks import publish_kafka

log = logging.getLogger(__name__)


@dataclass
class PublishRun:
    """What one publishing run sent."""

    sent: int
    skipped: int
    seconds: float

    @property
    def rate(self) -> float:
        return self.sent / self.seconds if self.seconds > 0 else 0.0


def publish_trips(raw: DataFrame, topic_path: str | None = None, servers: str | None = None,
                  topic: str = "taxi-trips", keyed: bool = True, full: bool = True) -> PublishRun:
    """Send every convertible trip row as a JSON message; count the skipped ones."""
    observed = Observation("publish")
    counted = raw.observe(observed, F.count(F.lit(1)).alias("rows"),
                          F.count_if(reject_reason().isNotNull()).alias("skipped"))
    messages = encode_messages(normalize_messages(counted, full=full, whole_seconds=True), keyed=keyed)
    start = time.perf_counter()
    if servers:
        publish_kafka(messages, servers, topic)
    else:
        messages.write.mode("append").parquet(topic_path)
    seconds = time.perf_counter() - start
    stats = observed.get
    run = PublishRun(int(stats["rows"]) - int(stats["skipped"]), int(stats["skipped"]), seconds)
    log.info("sent %d messages, skipped %d rows, %.1f messages/s", run.sent, run.skipped, run.rate)
    return run
