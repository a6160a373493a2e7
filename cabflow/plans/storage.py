"""Small helpers for writing and replacing Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.sources.tables import path_exists

STRETCH_ROWS = 1 << 18


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def dealt_evenly(df: DataFrame, by: str) -> DataFrame:
    """The same rows with those of one ``by`` together, a large value over several tasks.

    A write partitioned by ``by`` sorts the rows of each task, so this bounds its
    memory.  What one task reads is dealt in stretches of rows, since Spark can't
    split what a single task sends for one value.
    """
    stretch = "_stretch"
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # within its task
    return df.withColumn(stretch, F.floor(row / STRETCH_ROWS)).hint("rebalance", by, stretch).drop(stretch)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def empty_partition(like: DataFrame, path: str, column: str, value: object) -> None:
    """Replace one partition of the table at ``path`` by no rows, if it exists."""
    partition = f"{path}/{column}={value}"
    if path_exists(like.sparkSession, partition):
        overwrite(like.drop(column).limit(0), partition)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add rows to the table at ``path``, creating it when absent."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path`` read with ``schema``, or an empty frame when it does not exist."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def create_table(spark: SparkSession, name: str, schema, path: str, replace: bool = False,
                 partition_by: list[str] | None = None) -> None:
    """Register an external Parquet table at ``path``; create it if absent, or recreate it.

    With ``replace`` the catalog entry is dropped and created again (an
    external table's files are left alone); otherwise an existing table is kept.
    """
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    if spark.catalog.tableExists(name):
        return
    if not partition_by:
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    keys = ", ".join(f"`{c}`" for c in partition_by)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({keys}) LOCATION '{path}'")
    spark.sql(f"MSCK REPAIR TABLE {name}")
