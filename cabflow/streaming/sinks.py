"""Stream sinks: appended files, whole-result tables and partition-wise upserts.

* Appends use Spark's file sink, whose commit log makes each micro-batch land
  exactly once across restarts.
* Small complete-mode results (a summary, per-hour-of-day rows) replace a table
  each micro-batch; replacing is idempotent, so a replayed batch does no harm.
* Rollups use update mode: each micro-batch carries the full current values of
  the groups it changed.  Those replace their rows in the partitions they touch
  (read, drop the changed keys, add the new rows, overwrite those partitions).
  Re-running a batch gives the same table, so a restart repeats nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabflow.plans import storage
from cabflow.sources.tables import path_exists


def trigger_options(available_now: bool = True, every: str = "30 seconds") -> dict:
    """``availableNow`` drains what is there and stops; otherwise refresh ``every``."""
    return {"availableNow": True} if available_now else {"processingTime": every}


def append_files(df: DataFrame, path: str, checkpoint: str, trigger: dict,
                 partition_by: list[str] | None = None, name: str | None = None) -> StreamingQuery:
    """Append each micro-batch to Parquet files at ``path`` (exactly once)."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint).trigger(**trigger))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def replace_table(df: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep the complete result of an aggregation at ``path``, replaced each micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        storage.overwrite(batch, path)
    return (df.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def upsert_partitions(df: DataFrame, path: str, checkpoint: str, trigger: dict, keys: list[str],
                      partition_col: str, partition_of: Column, staging: str) -> StreamingQuery:
    """Keep an update-mode aggregation at ``path``, partitioned by ``partition_col``.

    ``partition_of`` derives the partition value from a result row.  Each batch
    is staged as a written table under ``staging`` before the partitions it
    touches are overwritten, so the overwrite never reads the files it replaces,
    and a run that restarts with the same ``staging`` repeats a broken overwrite
    from the staged rows.
    Staged rows are shuffled by partition value into the session's shuffle
    partition count (a fixed count, so adaptive execution does not fold them
    into one writer), and each touched partition is written by one task as one
    file.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.withColumn(partition_col, partition_of)
        writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
        if not path_exists(spark, path):
            storage.overwrite_partitions(changed.repartition(writers, partition_col), path, [partition_col])
            return
        stage = f"{staging}/batch-{batch_id}"
        if path_exists(spark, f"{stage}/_SUCCESS"):
            # An earlier run stopped while it replaced partitions, so the table may lack rows that the stage has.
            # The batch itself still has to run, since that commits the stream's state.
            changed.write.format("noop").mode("overwrite").save()
            staged = spark.read.schema(changed.schema).parquet(stage).repartition(writers, partition_col)
            storage.overwrite_partitions(staged, path, [partition_col])
            return
        parts = [r[0] for r in changed.select(partition_col).distinct().collect()]
        if not parts:
            return
        current = spark.read.schema(changed.schema).parquet(path)
        current = current.filter(F.col(partition_col).isin(parts))
        cond = [current[k].eqNullSafe(changed[k]) for k in keys]
        merged = current.join(changed, cond, "left_anti").unionByName(changed)
        merged.write.mode("overwrite").parquet(stage)
        staged = spark.read.schema(changed.schema).parquet(stage).repartition(writers, partition_col)
        storage.overwrite_partitions(staged, path, [partition_col])
        storage.delete_own(spark, stage)

    return (df.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def append_by_batch(df: DataFrame, path: str, checkpoint: str, trigger: dict,
                    partition_col: str = "ingest_batch") -> StreamingQuery:
    """Append micro-batches to a plain partitioned Parquet table, exactly once.

    Each batch overwrites its own partition ``partition_col=<run>-<batch id>``,
    so a replayed batch rewrites the same rows instead of adding them again.
    Unlike the file sink, the table needs no commit log, so it can also hold
    rows written by batch jobs (in partitions of their own).
    """
    run = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex[:12]

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn(partition_col, F.lit(f"{run}-{batch_id:08d}"))
        storage.overwrite_partitions(tagged, path, [partition_col])
    return (df.writeStream.outputMode("append").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def drain(*queries: StreamingQuery) -> None:
    """Wait for queries started with ``availableNow`` to finish; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str | None = None,
                  trigger: dict | None = None, **options: str):
    """Send ``key``/``value`` rows to a Kafka topic (batch write, or a stream when streaming).

    Kafka delivery is at least once: a retried task can send a record again,
    which consumers see as a redelivery.
    """
    if messages.isStreaming:
        writer = (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("topic", topic).option("checkpointLocation", checkpoint)
                  .trigger(**(trigger or trigger_options())))
        for k, v in options.items():
            writer = writer.option(k, v)
        return writer.start()
    writer = (messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
    return None
