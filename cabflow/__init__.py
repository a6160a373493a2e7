"""cabflow: trip-record analytics on Apache Spark.

Loads and cleans taxi trip records from Parquet files or JSON message streams,
computes revenue, demand, payment and location reports, maintains minute, hourly
and daily rollups, and scores and gates data quality.  Every operator is a
DataFrame-to-DataFrame function built from Spark's own column expressions, so
the same code runs on a laptop and on a large cluster.
"""

__all__ = ["config"]
