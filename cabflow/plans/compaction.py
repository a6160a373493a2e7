"""Merging the small files that streams leave in a partitioned table.

A folder needs merging while two of its files together are smaller than the target
size.  Its files are then dealt to fewer, larger ones.  Other folders aren't read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabflow.config import run_folder
from cabflow.plans import storage
from cabflow.sources.tables import path_exists

log = logging.getLogger(__name__)

TARGET_BYTES = 128 << 20


def _files(spark: SparkSession, path: str, schema: StructType, column: str) -> DataFrame:
    """``file``, its ``folder`` and size, and the folder's value of ``column``; no content is read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
            .select(F.col("_metadata.file_path").alias("file"), F.regexp_extract("path", "^(.*)/", 1).alias("folder"),
                    F.col("length").alias("bytes"), F.col(column).cast(schema[column].dataType).alias(column)))


def merge_plan(files: DataFrame, target: int = TARGET_BYTES) -> DataFrame:
    """``file``, ``folder`` and ``slot``, the number of the new file it goes to, for all files of folders that need merging.

    A folder always gets fewer files than it had.
    """
    by_size = Window.partitionBy("folder").orderBy("bytes", "file")
    whole = Window.partitionBy("folder")
    sized = files.select("file", "folder", "bytes", (F.col("bytes") + F.lag("bytes").over(by_size)).alias("pair"),
                         (F.sum("bytes").over(by_size.rowsBetween(Window.unboundedPreceding, 0)) - F.col("bytes")).alias("before"))
    judged = sized.select("*", F.min("pair").over(whole).alias("least_pair"), F.sum("bytes").over(whole).alias("total"), F.count("*").over(whole).alias("n"))
    new_files = F.greatest(F.lit(1), F.least(F.floor(F.col("total") / target), F.col("n") - 1))
    return judged.filter(F.col("least_pair") < target).select("file", "folder", F.floor(F.col("before") * new_files / F.col("total")).cast("int").alias("slot"))


def _check_same_rows(old: DataFrame, new: DataFrame, column: str) -> None:
    """Raise unless both hold the same number of rows with the same hashes for every value of ``column``."""
    hashed = [rows.select(column, F.lit(sign).alias("n"), (F.xxhash64(*old.columns).cast("decimal(20,0)") * sign).alias("h")) for rows, sign in ((old, 1), (new, -1))]
    wrong = hashed[0].union(hashed[1]).groupBy(column).agg(F.sum("n").alias("n"), F.sum("h").alias("h")).filter("n != 0 OR h != 0").first()
    if wrong:
        raise RuntimeError(f"merged files differ from the old ones: {wrong}")


def compact_table(spark: SparkSession, path: str, schema: StructType, column: str, target: int = TARGET_BYTES) -> DataFrame:
    """Merge small files of the table at ``path``, partitioned by ``column``, and report rows and files per folder.

    Merged rows are first written to a work folder and compared with the old ones;
    a failure until then leaves the table as it was.  A second run finds nothing to
    merge.  Nothing else may write to the table meanwhile.
    """
    if path_exists(spark, f"{path}/_spark_metadata"):
        raise ValueError(f"{path} is read by its stream's commit log, which would not list merged files")
    work = run_folder(spark, "compaction")
    storage.overwrite(_files(spark, path, schema, column), f"{work}/files-before")
    turn = 0
    while True:
        plan_path = f"{work}/plan-{turn}"
        storage.overwrite(merge_plan(_files(spark, path, schema, column), target), plan_path)
        plan = spark.read.schema("file string, folder string, slot int").parquet(plan_path)
        folders = [r["folder"] for r in plan.select("folder").distinct().collect()]  # one for each partition value
        if not folders:
            break
        log.info("merging the files of %d folders of %s", len(folders), path)
        old = spark.read.schema(schema).option("basePath", path).parquet(*folders)
        writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
        dealt = old.select("*", F.col("_metadata.file_path").alias("file")).join(plan.select("file", "slot"), "file").drop("file")
        storage.overwrite(dealt.repartition(writers, column, "slot"), f"{work}/merged-{turn}")
        merged = spark.read.schema(dealt.schema).parquet(f"{work}/merged-{turn}")
        _check_same_rows(old, merged.select(*old.columns), column)
        storage.overwrite_partitions(merged.repartition(writers, column, "slot").drop("slot"), path, [column])
        turn += 1
    before = spark.read.parquet(f"{work}/files-before").groupBy(column).agg(F.count("*").alias("files_before"))
    after = _files(spark, path, schema, column).groupBy(column).agg(F.count("*").alias("files_after"))
    rows = spark.read.schema(schema).parquet(path).groupBy(column).agg(F.count("*").alias("row_count"))
    counts = ["row_count", "files_before", "files_after"]
    each = [t.select(column, *(F.col(c) if c in t.columns else F.lit(0).cast("bigint").alias(c) for c in counts)) for t in (before, after, rows)]
    return each[0].union(each[1]).union(each[2]).groupBy(column).agg(*(F.sum(c).alias(c) for c in counts))
