"""Table-writing jobs: loads, rollup refresh, the gated run and the quality command."""

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabflow.jobs import landed as L
from cabflow.jobs import plans as P
from cabflow.jobs import quality as Q
from cabflow.operators import quality as QO
from cabflow.operators.cleaning import SchemaMismatch
from cabflow.plans import gated, load, quality_job, rollup_refresh
from cabflow.streaming.sources import parquet_stream
from tests.helpers import compare, duck


def _tmp():
    return tempfile.mkdtemp(prefix="cabflow-plan-")


def test_batch_load_matches_sql_and_reruns_idempotently(spark, odd_dir):
    target = f"{_tmp()}/trips"
    src = f"{odd_dir}/trip_records.parquet"
    first = load.batch_load(spark, src, target)
    assert first.rows == first.table.count()
    compare(first.table, duck(odd_dir), P.LOADED_TRIPS_TABLE_SQL)
    second = load.batch_load(spark, src, target)
    assert second.rows == first.rows and second.table.count() == first.rows
    assert second.reports["trip_summary"].first()["total_trips"] == first.rows


def test_batch_load_rejects_wrong_layout_and_leaves_target(spark, odd_dir):
    target = f"{_tmp()}/trips"
    load.batch_load(spark, f"{odd_dir}/trip_records.parquet", target)
    before = spark.read.parquet(target).count()
    bad = f"{_tmp()}/bad"
    spark.read.parquet(f"{odd_dir}/trip_records.parquet").drop("Airport_fee").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        load.batch_load(spark, bad, target)
    assert spark.read.parquet(target).count() == before


def test_legacy_load_appends_each_run_and_rebuilds_rollups(spark, odd_dir):
    out = _tmp()
    src = f"{odd_dir}/landed_trips.parquet"
    n = spark.read.parquet(src).count()
    r1 = load.legacy_append_load(spark, src, f"{out}/trips", f"{out}/rollups", dt.datetime(2024, 5, 1))
    r2 = load.legacy_append_load(spark, src, f"{out}/trips", f"{out}/rollups", dt.datetime(2024, 5, 2))
    assert r1.rows == n and r2.rows == n and r2.table.count() == n
    assert spark.read.parquet(f"{out}/trips").count() == 2 * n
    daily = spark.read.parquet(f"{out}/rollups/daily_summary")
    assert daily.agg(F.sum("total_trips")).first()[0] == 2 * spark.read.parquet(src).filter(
        "pickup_datetime IS NOT NULL").count()
    missing = load.legacy_append_load(spark, f"{out}/does-not-exist", f"{out}/trips", f"{out}/rollups")
    assert missing.rows == 0 and spark.read.parquet(f"{out}/trips").count() == 2 * n


def test_refresh_touches_only_chosen_dates(spark, odd_dir):
    out = _tmp()
    landed = spark.read.parquet(f"{odd_dir}/landed_trips.parquet")
    # Stored tables start from a half-sized copy so that a refresh visibly changes them.
    rollup_refresh.store_rollups(landed.filter("pickup_location_id % 2 = 0"), f"{out}/stored")
    before = spark.read.parquet(f"{out}/stored/daily_summary").collect()
    dates = [dt.date(2024, 1, 15), dt.date(2024, 3, 10)]
    got = rollup_refresh.refresh_rollups(spark, landed, f"{out}/stored", dates)
    sql = L.LANDED_DAILY_SUMMARY_SQL.replace(
        "GROUP BY 1, 2", "AND CAST(pickup_datetime AS DATE) IN (DATE '2024-01-15', DATE '2024-03-10') GROUP BY 1, 2")
    compare(got, duck(odd_dir), sql)
    after = spark.read.parquet(f"{out}/stored/daily_summary")
    untouched = [r for r in before if r["trip_date"] not in dates]
    kept = after.filter(~F.col("trip_date").isin(dates)).collect()
    key = lambda r: (str(r["trip_date"]), str(r["borough"]))
    assert sorted(untouched, key=key) == sorted(kept, key=key)
    got_rows = got.collect()
    again = rollup_refresh.refresh_rollups(spark, landed, f"{out}/stored", dates)
    assert sorted(again.collect(), key=key) == sorted(got_rows, key=key)
    hourly = spark.read.parquet(f"{out}/stored/hourly_stats").filter(F.col("trip_date").isin(dates))
    assert hourly.agg(F.sum("trip_count")).first()[0] == sum(r["total_trips"] for r in got_rows)


def test_gated_run_passes_appends_and_reports(spark, odd_dir):
    out = _tmp()
    spark.read.parquet(f"{odd_dir}/landed_trips.parquet").write.parquet(f"{out}/landed/ingest_batch=initial")
    topic = parquet_stream(spark, f"{odd_dir}/trip_messages.parquet")
    run = gated.gated_run(spark, topic, f"{out}/landed", f"{out}/ck", f"{out}/reports", threshold=90)
    row = run.decision.first()
    assert row["passed"] is True
    landed = gated.read_landed(spark, f"{out}/landed")
    assert row["total_records"] == landed.count()
    assert os.path.isdir(f"{out}/reports/top_pickup_locations")
    # Rerunning on the same checkpoint ingests nothing new.
    again = gated.gated_run(spark, parquet_stream(spark, f"{odd_dir}/trip_messages.parquet"), f"{out}/landed",
                            f"{out}/ck", f"{out}/reports2", threshold=90)
    assert again.decision.first()["total_records"] == row["total_records"]


def test_gated_run_fails_below_threshold_without_reports(spark, odd_dir):
    out = _tmp()
    topic = parquet_stream(spark, f"{odd_dir}/trip_messages.parquet")
    with pytest.raises(QO.GateFailed):
        gated.gated_run(spark, topic, f"{out}/landed", f"{out}/ck", f"{out}/reports", threshold=100.0)
    assert not os.path.exists(f"{out}/reports")


def test_quality_command_writes_report(spark, odd_dir):
    out = _tmp()
    stamp = dt.datetime(2024, 4, 1, 6, 0, 0)
    run = quality_job.run_quality_check(spark, f"{odd_dir}/geo_trips.parquet", out, run_time=stamp)
    compare(run.metrics, duck(odd_dir), Q.GEO_QUALITY_CHECKS_SQL)
    files = [f for f in os.listdir(run.report_path) if f.endswith(".json")]
    doc = json.loads(open(os.path.join(run.report_path, files[0])).read())
    assert run.report_path.endswith("quality_report_20240401_060000")
    assert set(doc) == {"total_records", "overall_score", "grade", "timestamp", "metrics"}
    assert [len(doc["metrics"][c]) for c in ("completeness", "validity", "consistency")] == [9, 5, 1]
    assert doc["overall_score"] == run.score.first()["overall_score"]


def test_quality_command_on_first_rows(spark, odd_dir):
    run = quality_job.run_quality_check(spark, f"{odd_dir}/geo_trips.parquet", _tmp(), limit=100)
    assert {r["total_records"] for r in run.metrics.collect()} == {100}
    first = pq.read_table(f"{odd_dir}/geo_trips.parquet").slice(0, 100).to_pylist()
    nulls = sum(1 for r in first if r["pickup_latitude"] is None)
    got = {r["check_name"]: r["bad_count"] for r in run.metrics.collect()}
    assert got["pickup_latitude"] == nulls


def test_hourly_chart_export(spark, odd_dir):
    compare(P.export_hourly_chart(spark, odd_dir), duck(odd_dir), P.GEO_HOURLY_CHART_SQL)


def test_report_export_shapes(spark, odd_dir):
    from cabflow.operators.reports import hourly_profile
    from cabflow.operators.cleaning import loaded_trips
    out = _tmp()
    hours = hourly_profile(loaded_trips(spark.read.parquet(f"{odd_dir}/trip_records.parquet")))
    quality_job.export_report(hours, f"{out}/records")
    quality_job.export_report(hours, f"{out}/arrays", "arrays", "hour", "trips")
    records = spark.read.json(f"{out}/records").orderBy("hour").collect()
    arrays = spark.read.json(f"{out}/arrays").first()
    assert arrays["labels"] == [r["hour"] for r in records]
    assert arrays["values"] == [r["trips"] for r in records]


def test_create_table_keeps_or_replaces(spark, odd_dir):
    from cabflow.plans import storage
    path = f"{_tmp()}/zones"
    spark.read.parquet(f"{odd_dir}/taxi_zones.parquet").write.parquet(path)
    schema = spark.read.parquet(path).schema
    storage.create_table(spark, "zones_lookup_test", schema, path)
    storage.create_table(spark, "zones_lookup_test", schema, path)
    assert spark.table("zones_lookup_test").count() == 265
    storage.create_table(spark, "zones_lookup_test", schema, path, replace=True)
    assert spark.table("zones_lookup_test").count() == 265
    spark.sql("DROP TABLE zones_lookup_test")


def test_publish_counts_sent_and_skipped(spark, odd_dir):
    from cabflow.plans import publish
    from cabflow.operators import messages as M
    raw = spark.read.parquet(f"{odd_dir}/trip_records.parquet")
    topic = f"{_tmp()}/topic"
    run = publish.publish_trips(raw, topic_path=topic)
    assert run.sent == M.normalize_messages(raw).count()
    assert run.skipped == M.unconvertible_rows(raw).count()
    assert spark.read.parquet(topic).count() == run.sent
