"""The gated daily run: drain new messages into the landed table, gate on quality, report.

The landed table is a Parquet table partitioned by ingest batch; the run
appends accepted messages to it exactly once (see
:func:`cabflow.streaming.sinks.append_by_batch`), then scores the whole table.
Below the threshold the run fails before any report is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators import quality, rankings, reports
from cabflow.operators.messages import accepted_messages, conform_typed
from cabflow.plans.quality_job import export_report
from cabflow.streaming import sinks

BATCH_COLUMN = "ingest_batch"


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The landed table without its ingest-batch partition column."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def gate_reports(landed: DataFrame) -> dict[str, DataFrame]:
    """The reports of a passed run: count, summary, payments, top zones, hourly counts."""
    text_times = landed.withColumn("pickup_datetime", F.col("pickup_datetime").cast("string"))
    return {
        "trip_count": reports.trip_count(landed),
        "trip_summary": reports.trip_summary(landed),
        "payment_breakdown": reports.payment_breakdown_api(landed),
        "top_pickup_locations": rankings.top_pickup_locations(landed, 5),
        "hourly_counts": reports.hourly_counts_from_text(text_times),
    }


@dataclass
class GatedRun:
    decision: DataFrame
    report_dir: str


def gated_run(spark: SparkSession, records: DataFrame, landed_path: str, checkpoint: str,
              report_dir: str, threshold: float = 95.0) -> GatedRun:
    """Ingest what the topic holds, stop, gate the landed table, and report on a pass.

    Raises :class:`cabflow.operators.quality.GateFailed` when the score is below
    ``threshold``; no report is written then.
    """
    typed = conform_typed(accepted_messages(records))
    sinks.drain(sinks.append_by_batch(typed, landed_path, checkpoint, sinks.trigger_options(),
                                      BATCH_COLUMN))
    landed = read_landed(spark, landed_path)
    metrics = quality.gate_metrics(landed)
    decision = metrics.withColumn("passed", F.col("quality_score") >= F.lit(float(threshold)))
    row = decision.first()
    if not row["passed"]:
        raise quality.GateFailed(
            f"quality score {row['quality_score']:.2f} is below the threshold {threshold}")
    for name, df in gate_reports(landed).items():
        export_report(df, f"{report_dir}/{name}")
    return GatedRun(spark.createDataFrame([row], decision.schema), report_dir)
