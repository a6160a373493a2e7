"""A rollup stream that stops while it replaces partitions loses nothing when it starts again."""

import pytest
from pyspark.sql import functions as F

from cabflow.plans import storage
from cabflow.streaming import sinks


def test_broken_overwrite_is_repeated_from_the_staged_rows(spark, tmp_path, monkeypatch):
    source, path = tmp_path / "source", str(tmp_path / "table")
    schema = "day int, borough string, fare double"

    def upsert():
        counts = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(source))
                  .groupBy("day", "borough").agg(F.count("*").alias("trips")))
        sinks.drain(sinks.upsert_partitions(counts, path, str(tmp_path / "checkpoint"), sinks.trigger_options(), ["day", "borough"],
                                            "part", F.col("day"), str(tmp_path / "stage")))

    def add(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(source))

    add([(1, "a", 1.0), (1, "b", 1.0), (2, "a", 1.0)])
    upsert()
    write = storage.overwrite_partitions

    def breaks(df, target, partition_by):
        write(df.where("borough = 'none'"), target, partition_by)  # touches nothing
        hidden = (spark.read.parquet(target).where("part != 1")).collect()
        storage.overwrite(spark.createDataFrame(hidden, "day int, borough string, trips long, part int"), target, partition_by)  # day 1 is gone
        raise RuntimeError("stopped between removing and writing")

    add([(1, "a", 1.0)])
    monkeypatch.setattr(storage, "overwrite_partitions", breaks)
    with pytest.raises(Exception):
        upsert()
    monkeypatch.setattr(storage, "overwrite_partitions", write)
    upsert()
    found = {(r["day"], r["borough"]): r["trips"] for r in spark.read.parquet(path).collect()}
    assert found == {(1, "a"): 2, (1, "b"): 1, (2, "a"): 1}
