"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.config import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back: later steps neither repeat its work nor depend on lost executors."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    """Shuffle partitions the session was sized for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
