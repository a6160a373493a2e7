"""Streaming jobs against the batch results, including late rows and restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from cabflow.jobs import landed as L
from cabflow.jobs import reports as R
from cabflow.jobs import streams as S
from cabflow.operators import messages as M
from cabflow.operators import quality as QO
from cabflow.streaming import live, sinks
from cabflow.streaming.sources import parquet_stream
from tests.helpers import compare, duck

CASES = [
    (S.live_summary_stream, S.LANDED_SUMMARY_SQL),
    (S.live_payment_stream, R.LANDED_PAYMENT_TEXT_BREAKDOWN_SQL),
    (S.live_hourly_profile_stream, S.LANDED_HOURLY_PROFILE_SQL),
    (S.live_timeseries_stream, S.LANDED_HOURLY_SERIES_SQL),
    (S.stream_hourly_stats, L.LANDED_HOURLY_STATS_SQL),
    (S.stream_minute_rollup, L.LANDED_MINUTE_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch(spark, odd_dir, job, sql):
    compare(job(spark, odd_dir), duck(odd_dir), sql)


def test_ingest_lands_every_accepted_message(spark, odd_dir):
    got = S.ingest_trip_stream(spark, odd_dir).drop("ingestion_time")
    want = M.conform_ingest(M.accepted_messages(spark.read.parquet(f"{odd_dir}/trip_messages.parquet")))
    want = want.drop("ingestion_time")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ingest_metrics_account_for_every_record(spark, odd_dir):
    row = S.ingest_stream_metrics(spark, odd_dir).first()
    total = spark.read.parquet(f"{odd_dir}/trip_messages.parquet").count()
    decided = M.decode_summary(spark.read.parquet(f"{odd_dir}/trip_messages.parquet"))
    assert row["messages"] == total
    assert row["accepted"] == decided.filter("accepted").count()
    assert row["accepted"] + row["rejected"] == total


def test_stream_gate_equals_batch_gate(spark, odd_dir):
    got = S.stream_gate_metrics(spark, odd_dir).first().asDict()
    accepted = M.conform_ingest(M.accepted_messages(spark.read.parquet(f"{odd_dir}/trip_messages.parquet")))
    want = QO.gate_metrics(accepted).first().asDict()
    assert got == want


def _split_by_ingestion(folder, parts):
    """Write the landed table as ``parts`` files in ingestion-time order, oldest first."""
    import pyarrow.compute as pc
    table = pq.read_table(os.path.join(folder, "landed_trips.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("ingestion_time", "ascending")],
                                       null_placement="at_end"))
    out = tempfile.mkdtemp(prefix="cabflow-landed-")
    size = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return out


def test_late_rows_update_their_hours_across_a_restart(spark, odd_dir):
    import time
    src = _split_by_ingestion(odd_dir, 6)
    out = tempfile.mkdtemp(prefix="cabflow-stream-")
    schema = spark.read.parquet(os.path.join(odd_dir, "landed_trips.parquet")).schema

    def start(available_now):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        result = live.hourly_stats_stream(stream)
        return live.keep_upserted(result, f"{out}/result", f"{out}/ck", ["hour_start", "borough"],
                                  "hour_start", available_now=available_now, every="1 second")

    first = start(False)
    deadline = time.time() + 120
    while len([p for p in first.recentProgress if p.numInputRows > 0]) < 2 and time.time() < deadline:
        time.sleep(0.5)
    first.stop()
    partial = spark.read.parquet(f"{out}/result").count()
    sinks.drain(start(True))
    got = spark.read.parquet(f"{out}/result").drop("segment")
    assert 0 < partial <= got.count()
    compare(got.select("hour_start", "borough", "trip_count", "total_fare", "total_tips", "total_distance",
                       "avg_fare_per_mile"), duck(odd_dir), L.LANDED_HOURLY_STATS_SQL)


def test_ingest_restart_neither_loses_nor_repeats(spark, odd_dir):
    msgs = pq.read_table(os.path.join(odd_dir, "trip_messages.parquet"))
    src = tempfile.mkdtemp(prefix="cabflow-topic-")
    half = msgs.num_rows // 2
    pq.write_table(msgs.slice(0, half), os.path.join(src, "a.parquet"))
    out = tempfile.mkdtemp(prefix="cabflow-ingest-")
    from cabflow.streaming import ingest as I
    I.ingest(spark, parquet_stream(spark, src), f"{out}/landed", f"{out}/rejects", f"{out}/ck")
    pq.write_table(msgs.slice(half), os.path.join(src, "b.parquet"))
    I.ingest(spark, parquet_stream(spark, src), f"{out}/landed", f"{out}/rejects", f"{out}/ck")
    I.ingest(spark, parquet_stream(spark, src), f"{out}/landed", f"{out}/rejects", f"{out}/ck")
    landed = spark.read.parquet(f"{out}/landed")
    rejects = spark.read.parquet(f"{out}/rejects")
    assert landed.count() + rejects.count() == msgs.num_rows
    assert landed.select("source_partition", "source_offset").distinct().count() == landed.count()


def test_replay_encodes_one_file_in_several_tasks(spark, small_dir):
    sent = S.paced_replay_publish(spark, small_dir)
    assert len(sent.inputFiles()) > 1
