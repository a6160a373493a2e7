"""File-level views of a Parquet input: inventory and rows in file order.

Both use Spark's hidden ``_metadata`` column (file name, size and the row's
position in its file) instead of listing or opening files on the driver, so
they scale with the number of files like any other scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

def _reader(spark: SparkSession, glob: str):
    return spark.read.option("pathGlobFilter", glob)


def file_inventory(spark: SparkSession, path: str, glob: str = "*.parquet") -> DataFrame:
    """Rows and bytes per Parquet file under ``path``, plus a totals row (file_name NULL).

    The file list comes from a binary-file listing (content is never read), so
    files with no rows still appear; row counts come from a metadata-only scan.
    """
    listing = (_reader(spark, glob).format("binaryFile").load(path)
               .select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
                       F.col("path").alias("file_path"), F.col("length").alias("bytes")))
    counts = (_reader(spark, glob).parquet(path)
              .select(F.col("_metadata.file_path").alias("file_path"))
              .groupBy("file_path").agg(F.count(F.lit(1)).alias("rows")))
    per_file = (listing.join(counts, "file_path", "left")
                .select("file_path", "file_name", F.coalesce("rows", F.lit(0)).alias("rows"), "bytes"))
    return (per_file.rollup("file_path")
            .agg(F.when(F.grouping("file_path") == 0, F.first("file_name")).alias("file_name"),
                 F.sum("rows").cast("bigint").alias("rows"), F.sum("bytes").cast("bigint").alias("bytes"))
            .orderBy(F.asc_nulls_last("file_name"), "file_path").select("file_name", "rows", "bytes"))


def with_file_position(spark: SparkSession, path: str, glob: str = "*.parquet",
                       first: int | None = None) -> DataFrame:
    """Every row with ``row_number``: its 1-based position when files are read in name order.

    Rows keep their stored order inside a file.  The position is the file's
    starting offset (a running sum of the row counts of earlier files, computed
    over the small per-file table) plus the row's index in its file, so no
    global sort of the rows is needed.  The per-file table has one row per
    file; adaptive execution broadcasts it when it is small.  With ``first``,
    only that many rows are returned, and only the files that hold them are read.
    """
    df = _reader(spark, glob).parquet(path)
    data_cols = [F.col(f"`{c}`") for c in df.columns]
    file = F.struct("_metadata.file_name", "_metadata.file_path").alias("_file")
    per_file = df.select(file).groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_file.select("_file", F.coalesce(before, F.lit(0)).alias("_start"))
    if first is not None:
        # every file counted holds a row, so there are at most ``first`` of these
        held = offsets.filter(F.col("_start") < first).collect()
        df = df.filter(F.col("_metadata.file_path").isin([r["_file"]["file_path"] for r in held]))
        offsets = spark.createDataFrame(held, offsets.schema)
    rows = df.select(*data_cols, file, F.col("_metadata.row_index").alias("_idx"))
    numbered = (rows.join(offsets, "_file")
                .select((F.col("_start") + F.col("_idx") + 1).alias("row_number"), *data_cols))
    return numbered if first is None else numbered.filter(F.col("row_number") <= first)


def first_rows_in_file_order(spark: SparkSession, path: str, n: int = 10000,
                             glob: str = "*.parquet") -> DataFrame:
    """The first ``n`` rows with files taken in name order, with their position."""
    return with_file_position(spark, path, glob, first=n).orderBy("row_number")
