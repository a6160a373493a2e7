"""Topic ingest: decode trip messages and land them, with rejects kept aside.

Two queries read the topic: one appends accepted messages to the landed
table, the other appends rejected records with their reason to a rejects
table.  Each has its own checkpoint and uses the exactly-once file sink, so a
restart neither loses nor repeats a message, and the target is never dropped.
Per-batch counts of messages and accepted messages are observed on the landed
query and summed by :class:`IngestCounter`.
"""

from __future__ import annotations

import threading
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from cabflow.operators.messages import conform_ingest, decode_messages
from cabflow.streaming import sinks

OBSERVATION = "ingest_counts"


def landed_rows(records: DataFrame, now: Column | None = None) -> DataFrame:
    """Accepted records in the ingest layout, counting every record on the way."""
    decoded = decode_messages(records).observe(
        OBSERVATION, F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("accepted")).alias("accepted"))
    flat = decoded.filter(F.col("accepted")).select("partition", "offset", "msg.*")
    return conform_ingest(flat, now)


def rejected_rows(records: DataFrame, now: Column | None = None) -> DataFrame:
    """Rejected records with their Kafka coordinates, raw bytes and reason."""
    return (decode_messages(records).filter(~F.col("accepted"))
            .select("topic", "partition", "offset", "timestamp", "key", "value", "reject_reason",
                    (now if now is not None else F.localtimestamp()).alias("ingestion_time")))


class IngestCounter(StreamingQueryListener):
    """Sums the observed per-batch counts of one query, once per batch id."""

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._batches: dict[tuple[str, int], tuple[int, int]] = {}

    def add_progress(self, progress) -> None:
        row = (progress.observedMetrics or {}).get(OBSERVATION)
        if row is None:
            return
        with self._lock:
            self._batches[(str(progress.runId), progress.batchId)] = (int(row["messages"]),
                                                                     int(row["accepted"]))

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.add_progress(event.progress)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def totals(self) -> tuple[int, int]:
        with self._lock:
            messages = sum(m for m, _ in self._batches.values())
            accepted = sum(a for _, a in self._batches.values())
        return messages, accepted


@dataclass
class IngestRun:
    """Counts and timing of one ingest run."""

    messages: int
    accepted: int
    seconds: float

    @property
    def rejected(self) -> int:
        return self.messages - self.accepted

    @property
    def rows_per_second(self) -> float:
        return self.accepted / self.seconds if self.seconds > 0 else 0.0


def ingest(spark: SparkSession, records: DataFrame, landed_path: str, rejects_path: str,
           checkpoint: str, available_now: bool = True, every: str = "30 seconds",
           landed: DataFrame | None = None) -> IngestRun:
    """Run the two ingest queries until the backlog is drained (``available_now``).

    ``landed`` overrides the accepted-row layout (for example the typed landed
    table); it must be built from ``records`` with :func:`landed_rows`-style
    observation if counts are wanted.
    """
    trigger = sinks.trigger_options(available_now, every)
    counter = IngestCounter()
    spark.streams.addListener(counter)
    start = time.perf_counter()
    try:
        q1 = sinks.append_files(landed if landed is not None else landed_rows(records),
                                landed_path, f"{checkpoint}/landed", trigger)
        q2 = sinks.append_files(rejected_rows(records), rejects_path, f"{checkpoint}/rejects", trigger)
        if not available_now:
            return IngestRun(0, 0, 0.0)
        sinks.drain(q1, q2)
        seconds = time.perf_counter() - start
        for progress in q1.recentProgress:
            counter.add_progress(progress)
    finally:
        if available_now:
            spark.streams.removeListener(counter)
    messages, accepted = counter.totals()
    return IngestRun(messages, accepted, seconds)
