"""Fleet use, unusual fares, forecasts, quarantine and loads of months with differing types."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabflow.jobs import demand, plans
from cabflow.operators.cleaning import loaded_trips
from cabflow.operators.messages import decode_messages
from cabflow.operators.quality import check_counts, checks_for
from cabflow.plans import load, rollup_refresh, storage
from cabflow.sources import files
from cabflow.streaming import watermarked
from tests.helpers import compare, duck


def test_trips_in_progress_match_a_sweep_in_python(spark, odd_dir):
    trips = [(r[0], r[1]) for r in loaded_trips(spark.read.parquet(f"{odd_dir}/trip_records.parquet"))
             .select("pickup_datetime", "dropoff_datetime").filter("dropoff_datetime > pickup_datetime").collect()]
    hour, one = lambda t: t.replace(minute=0, second=0, microsecond=0), dt.timedelta(hours=1)
    change, started, busy, peak = Counter(), Counter(), Counter(), {}
    for a, b in trips:
        change[a] += 1
        change[b] -= 1
        started[hour(a)] += 1
        h = hour(a)
        while h < b:
            change[h] += 0
            busy[h] += (min(b, h + one) - max(a, h)) / one
            h += one
    level = 0
    for t in sorted(change):
        level += change[t]
        if hour(t) in busy and level > peak.get(hour(t), (-1, None))[0]:
            peak[hour(t)] = (level, t)
    got = {r["hour_start"]: r for r in demand.trips_in_progress(spark, odd_dir).collect()}
    assert got.keys() == busy.keys()
    for h, r in got.items():
        assert (r["started_trips"], r["peak_trips"], r["peak_time"]) == (started[h], *peak[h])
        assert r["avg_trips"] == pytest.approx(busy[h])


def test_route_fare_outliers_match_sql(spark, odd_dir, data_root):
    for folder in (odd_dir, os.path.join(data_root, "sf0.01")):
        compare(demand.route_fare_outliers(spark, folder), duck(folder), demand.LOADED_ROUTE_FARE_OUTLIERS_SQL)


def test_forecast_covers_every_zone_and_hour(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = demand.zone_demand_forecast(spark, folder)
    zones = spark.read.parquet(f"{folder}/taxi_zones.parquet")
    loaded = loaded_trips(spark.read.parquet(f"{folder}/trip_records.parquet")).join(
        zones.select(F.col("location_id").alias("pickup_location_id")), "pickup_location_id")
    assert rows.count() == rows.select("location_id", "hour_start").distinct().count() == zones.count() * 7 * 24
    sums = rows.agg(F.sum("actual_trips"), F.sum("predicted_trips")).first()
    count = lambda a, b: loaded.filter(f"pickup_datetime >= '{a}' AND pickup_datetime < '{b}'").count()
    assert sums[0] == count("2024-03-25", "2024-04-01")
    assert sums[1] == pytest.approx(count("2024-01-01", "2024-03-25") / 84 * 7)


def test_quarantine_lists_each_failed_check(spark, odd_dir):
    bad = plans.quarantine_geo_trips(spark, odd_dir)
    found = {r[0]: r[1] for r in bad.select(F.explode("failed_checks")).groupBy("col").count().collect()}
    want = check_counts(spark.read.parquet(f"{odd_dir}/geo_trips.parquet"), checks_for()).filter("bad_count > 0").collect()
    assert found == {r["check_name"]: r["bad_count"] for r in want}


def test_months_of_differing_types_load_into_one_named_table(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="cabflow-months-")
    trips = spark.read.parquet(f"{odd_dir}/trip_records.parquet")
    half = F.coalesce(F.month("tpep_pickup_datetime") == 1, F.lit(False))
    trips.filter(~half).write.parquet(f"{out}/in/a")
    wide = trips.filter(half).withColumns({"VendorID": F.col("VendorID").cast("bigint"), "passenger_count": F.col("passenger_count").cast("double")})
    wide.select(*reversed(wide.columns)).write.parquet(f"{out}/in/b")
    sql = plans.LOADED_TRIPS_TABLE_SQL.split("WHERE")[0]
    for run in (1, 2):
        compare(load.load_mixed_months(spark, f"{out}/in", "months_test", f"{out}/{run}"), duck(odd_dir), sql)
    wide.limit(1).withColumn("passenger_count", F.lit(1.5)).write.parquet(f"{out}/in/c")
    with pytest.raises(Exception, match="does not fit"):
        load.load_mixed_months(spark, f"{out}/in", "months_test", f"{out}/3")
    compare(spark.table("months_test"), duck(odd_dir), sql)
    spark.sql("DROP TABLE months_test")


def test_a_month_read_by_one_task_is_written_by_several(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "STRETCH_ROWS", 100)
    trips = spark.read.parquet(f"{odd_dir}/trip_records.parquet")
    trips.coalesce(1).write.parquet(f"{tmp_path}/in")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would put so few rows together again
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        loaded = load.load_mixed_months(spark, f"{tmp_path}/in", "even_months_test", f"{tmp_path}/out")
    finally:
        spark.conf.set(merging, before)
    files = loaded.groupBy("pickup_month", F.input_file_name().alias("file")).count().groupBy("pickup_month").agg(F.count("*").alias("files"))
    assert files.agg(F.max("files")).first()[0] > 1
    assert loaded.count() == trips.count()
    spark.sql("DROP TABLE even_months_test")


def test_a_date_without_trips_loses_its_stored_rollups(spark, odd_dir):
    out, date = tempfile.mkdtemp(prefix="cabflow-dates-"), dt.date(2024, 1, 15)
    landed = spark.read.parquet(f"{odd_dir}/landed_trips.parquet")
    rollup_refresh.store_rollups(landed, out)
    before = spark.read.parquet(f"{out}/daily_summary").filter(F.col("trip_date") != date).count()
    assert spark.read.parquet(f"{out}/hourly_stats").filter(F.col("trip_date") == date).count() > 0
    left = landed.filter(F.to_date("pickup_datetime") != date)
    assert rollup_refresh.refresh_rollups(spark, left, out, [date]).count() == 0
    assert spark.read.parquet(f"{out}/hourly_stats").filter(F.col("trip_date") == date).count() == 0
    assert spark.read.parquet(f"{out}/daily_summary").count() == before


def test_first_rows_read_only_the_files_that_hold_them(spark):
    out = tempfile.mkdtemp(prefix="cabflow-files-")
    for month in range(4):
        spark.range(month * 10, month * 10 + 10).coalesce(1).write.parquet(f"{out}/month={month}")
    first = files.with_file_position(spark, out, first=15)
    assert sorted(r["row_number"] for r in first.collect()) == list(range(1, 16))
    assert first.select("id").distinct().count() == 15
    assert len({r[0] for r in first.select("month").collect()}) == 2


def test_future_pickups_are_set_aside(spark):
    # made-up messages: one on time, one dated a year ahead
    sent = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    body = '{{"trip_id": "{}", "pickup_datetime": "{}T11:50:00"}}'
    rows = [(0, k, sent, None, body.format(k, day).encode()) for k, day in enumerate(("2024-01-01", "2025-01-01"))]
    records = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, key binary, value binary")
    trips, early = watermarked.split_future_pickups(decode_messages(records))
    assert [r["trip_id"] for r in trips.collect()] == ["0"] and [r["offset"] for r in early.collect()] == [1]
