"""Stream sources: the trip topic (Kafka) or Parquet files standing in for it.

Both give Kafka's record layout (key, value, topic, partition, offset,
timestamp, timestampType), so everything downstream is the same.  Offsets (or
the files already read) are kept in the query's checkpoint, and a query without
a checkpoint starts from the earliest record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _split(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file path becomes (its folder, its name); a folder stays as it is."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def parquet_stream(spark: SparkSession, path: str, schema: StructType | None = None,
                   max_files_per_trigger: int | None = None, glob: str = "*.parquet") -> DataFrame:
    """Stream the Parquet files of a folder (or one file), oldest first.

    ``max_files_per_trigger`` paces the stream: each micro-batch takes at most
    that many new files.
    """
    folder, name = _split(spark, path)
    schema = schema or spark.read.parquet(path).schema
    reader = (spark.readStream.schema(schema).option("pathGlobFilter", name or glob)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 max_offsets_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Subscribe to ``topic``, from the earliest offset when no checkpoint exists."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
