"""Session-level settings shared by jobs that write tables or keep stream state.

Jobs that materialise intermediate tables or keep streaming checkpoints write
under the folder named by ``spark.checkpoint.dir``, which a cluster points at
shared storage.  When it is unset, the SQL warehouse folder is used instead.
Each run takes a fresh sub-folder, so concurrent runs never share files.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for this library's tables and stream checkpoints."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get(WAREHOUSE_CONF)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under :func:`work_root` for one run of ``name``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/cabflow/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are designed for; apply them when building a session.

    AQE coalesces small shuffle partitions toward the advisory size and splits
    skewed ones at run time, so the static shuffle partition count only needs
    to be large enough for the biggest stage.  Scan splits of 256 MB keep task
    counts manageable on very large trip tables.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.parquet.filterPushdown": "true",
        # a vendor that sends most messages is reduced to its spells before the shuffle
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(app_name: str = "cabflow", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :func:`recommended_conf` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(), **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
