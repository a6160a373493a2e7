"""The quality command and report exports.

The command reads the geo feed (optionally only its first N rows in file
order), evaluates every completeness, validity and consistency check in one
scan, and saves a JSON report named by its run time.  A poor score is
reported, never raised.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators import quality as Q
from cabflow.operators.reports import hourly_counts_from_text
from cabflow.sources import files


@dataclass
class QualityRun:
    """Outputs of one quality command run."""

    metrics: DataFrame
    score: DataFrame
    profile: DataFrame
    distribution: DataFrame
    report_path: str


def report_document(metrics: DataFrame, score: DataFrame, run_time: dt.datetime) -> DataFrame:
    """One row: total_records, overall_score, timestamp and the metrics by category.

    Metric lists hold one entry per check, so they stay as small as the rule list.
    """
    entry = F.struct("check_name", "total_records", "bad_count", "good_count", "pct", "status")
    lists = metrics.agg(*[
        F.collect_list(F.when(F.col("category") == cat, entry)).alias(cat)
        for cat in ("completeness", "validity", "consistency")])
    return (score.join(lists, how="inner", on=F.lit(True))
            .select("total_records", "overall_score", "grade",
                    F.lit(run_time.isoformat()).alias("timestamp"),
                    F.struct("completeness", "validity", "consistency").alias("metrics")))


def run_quality_check(spark: SparkSession, geo_path: str, report_dir: str,
                      limit: int | None = None, run_time: dt.datetime | None = None) -> QualityRun:
    """Score the geo feed at ``geo_path`` and save the report under ``report_dir``."""
    run_time = run_time or dt.datetime.now()
    if limit is None:
        geo = spark.read.parquet(geo_path)
    else:
        geo = files.with_file_position(spark, geo_path, first=limit).drop("row_number")
    metrics = Q.quality_metrics(geo)
    score = Q.score_from_metrics(metrics)
    path = f"{report_dir.rstrip('/')}/quality_report_{run_time.strftime('%Y%m%d_%H%M%S')}"
    report_document(metrics, score, run_time).coalesce(1).write.mode("overwrite").json(path)
    profile, distribution = Q.numeric_profile(geo), Q.value_distribution(geo)
    export_report(profile, f"{path}_numeric_profile")
    export_report(distribution, f"{path}_value_counts")
    return QualityRun(metrics, score, profile, distribution, path)


def hourly_chart(df: DataFrame, column: str = "pickup_datetime") -> DataFrame:
    """Hour-of-day counts as one row of parallel ``labels`` and ``values`` arrays.

    At most one entry per hour found, so the arrays are small whatever the input.
    """
    counts = hourly_counts_from_text(df, column)
    pairs = F.array_sort(F.collect_list(F.struct("hour", "label", "trips")))
    return (counts.agg(pairs.alias("p"))
            .select(F.transform("p", lambda x: x["label"]).alias("labels"),
                    F.transform("p", lambda x: x["trips"]).alias("values")))


def as_arrays(df: DataFrame, label: str, value: str, order: str | None = None) -> DataFrame:
    """A small report as one row of parallel ``labels`` and ``values`` arrays, in ``order``."""
    key = order or label
    pairs = F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"), F.col(label).alias("l"),
                                                 F.col(value).alias("v"))))
    return (df.agg(pairs.alias("p"))
            .select(F.transform("p", lambda x: x["l"]).alias("labels"),
                    F.transform("p", lambda x: x["v"]).alias("values")))


def export_report(df: DataFrame, path: str, shape: str = "records", label: str | None = None,
                  value: str | None = None) -> None:
    """Write a small report as JSON: one object per row (``records``) or parallel arrays."""
    if shape == "arrays":
        df = as_arrays(df, label, value)
    elif shape != "records":
        raise ValueError("shape must be 'records' or 'arrays'")
    df.coalesce(1).write.mode("overwrite").json(path)
