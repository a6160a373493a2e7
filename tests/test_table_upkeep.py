"""Merged files, corrected months, late landings and trip times on made-up rows."""

import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from cabflow.operators.cleaning import WAREHOUSE_COLUMNS, SchemaMismatch, with_pickup_month
from cabflow.operators.durations import trip_time_prediction
from cabflow.plans import corrections
from cabflow.plans.compaction import compact_table
from cabflow.streaming import landings, sinks
from cabflow.streaming.sources import parquet_stream

NOON = dt.datetime(2024, 2, 10, 12)


def sizes(path):
    """Bytes of every data file, by folder."""
    found = {}
    for file in glob.glob(f"{path}/*/*.parquet"):
        found.setdefault(os.path.basename(os.path.dirname(file)), {})[os.path.basename(file)] = os.path.getsize(file)
    return found


def test_small_files_are_merged_and_large_ones_kept(spark, tmp_path):
    path, target = str(tmp_path / "t"), 20_000
    many = spark.range(12_000).select("id", F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.lit("a b")).alias("note"),
                                      F.when(F.col("id") < 6000, dt.date(2024, 1, 1)).when(F.col("id") < 6300, dt.date(2024, 1, 2)).alias("day"))
    rows = many.union(many.filter("id % 50 = 0"))
    rows.repartition(12, "id").write.partitionBy("day").parquet(path)
    spark.range(20_000, 30_000).select("id", F.lit("c").alias("note"), F.lit(dt.date(2024, 1, 3)).alias("day")).coalesce(1).write.mode("append").partitionBy("day").parquet(path)
    before, counts = sizes(path), {r["day"]: r["count"] for r in spark.read.schema(rows.schema).parquet(path).groupBy("day").count().collect()}
    report = {r["day"]: r for r in compact_table(spark, path, rows.schema, "day", target).collect()}
    after = sizes(path)
    assert {day: r["row_count"] for day, r in report.items()} == counts
    assert sorted(r["files_before"] for r in report.values()) == sorted(map(len, before.values()))
    assert sorted(r["files_after"] for r in report.values()) == sorted(map(len, after.values()))
    for files in after.values():
        assert len(files) == 1 or sum(sorted(files.values())[:2]) >= target
    assert after["day=2024-01-03"] == before["day=2024-01-03"] and len(after["day=2024-01-02"]) == 1
    kept = spark.read.schema(rows.schema).parquet(path).filter("id < 20000")
    assert kept.exceptAll(rows).isEmpty() and rows.exceptAll(kept).isEmpty()
    again = compact_table(spark, path, rows.schema, "day", target).collect()
    assert sizes(path) == after and all(r["files_before"] == r["files_after"] for r in again)


def test_a_stream_sinks_table_is_refused(spark, tmp_path):
    rows = spark.range(3).select("id", F.lit(1).alias("p"))
    rows.write.partitionBy("p").parquet(str(tmp_path / "t"))
    (tmp_path / "t" / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="commit log"):
        compact_table(spark, str(tmp_path / "t"), rows.schema, "p")


def trip(pickup, vendor=1, total=9.0):
    known = {"vendor_id": vendor, "pickup_datetime": pickup, "total_amount": total, "fare_amount": float("nan")}
    return tuple(known.get(name) for name, _ in WAREHOUSE_COLUMNS)


def trips(spark, *rows):
    return spark.createDataFrame(list(rows), ", ".join(f"{n} {t}" for n, t in WAREHOUSE_COLUMNS))


def test_a_corrected_month_replaces_only_its_own_rows(spark, tmp_path):
    table, file = str(tmp_path / "trips"), str(tmp_path / "file")
    january, february = trip(dt.datetime(2024, 1, 31, 23, 59)), trip(NOON)
    with_pickup_month(trips(spark, january, trip(None), february, february, trip(NOON, 2))).write.partitionBy("pickup_month").parquet(table)
    others = {k: v for k, v in sizes(table).items() if "2024-02" not in k}
    trips(spark, february, trip(NOON, 2), trip(NOON, None)).write.parquet(file)
    changed = corrections.load_corrected_month(spark, file, table, dt.date(2024, 2, 1))
    assert {(r["vendor_id"], r["copies_before"], r["copies_after"]) for r in changed.collect()} == {(1, 2, 1), (None, 0, 1)}
    assert {k: v for k, v in sizes(table).items() if "2024-02" not in k} == others
    assert spark.read.parquet(table).count() == 5
    stored = sizes(table)
    assert corrections.load_corrected_month(spark, file, table, dt.date(2024, 2, 29)).isEmpty() and sizes(table) == stored
    trips(spark).write.mode("overwrite").parquet(file)
    assert corrections.load_corrected_month(spark, file, table, dt.date(2024, 2, 1)).count() == 3
    assert spark.read.parquet(table).count() == 2


def test_a_wrong_file_leaves_the_month(spark, tmp_path):
    table, file = str(tmp_path / "trips"), str(tmp_path / "file")
    with_pickup_month(trips(spark, trip(NOON))).write.partitionBy("pickup_month").parquet(table)
    stored = sizes(table)
    for rows, error in ((trips(spark, trip(NOON), trip(dt.datetime(2024, 3, 1))), ValueError), (trips(spark, trip(NOON)).drop("extra"), SchemaMismatch)):
        rows.write.mode("overwrite").parquet(file)
        with pytest.raises(error):
            corrections.load_corrected_month(spark, file, table, dt.date(2024, 2, 1))
        assert sizes(table) == stored


@pytest.mark.parametrize("seed", [1, 2])
def test_late_landings_in_any_order_of_arrival(spark, tmp_path, seed):
    """Records and landings come mixed, in several files, and the stream restarts after some of them."""
    random.seed(seed)
    sent = {o: NOON + dt.timedelta(minutes=10 * o) for o in range(40)}
    delay = {o: random.choice([None, 1, 60, 61, 500]) for o in sent}
    bad = {3, 17}
    records = [(None, b"[]" if o in bad else b'{"vendor_id": 1}', "t", 0, o, at, 0) for o, at in sent.items()]
    landed = [("t", 0, o, sent[o] + dt.timedelta(minutes=delay[o])) for o in sent if delay[o] and o not in bad]
    schemas = {"records": "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
               "landed": "topic string, partition int, offset bigint, landed_at timestamp"}
    chunks = []
    for name, rows in (("records", records), ("landed", landed)):
        random.shuffle(rows)
        chunks += [(name, rows[k::3]) for k in range(3)]
        (tmp_path / name).mkdir()
    random.shuffle(chunks)
    for name, rows in chunks:
        spark.createDataFrame(rows, schemas[name]).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        streams = [parquet_stream(spark, str(tmp_path / n), spark.createDataFrame([], s).schema) for n, s in schemas.items()]
        sinks.drain(landings.watch_landings(*streams, str(tmp_path / "watched"), str(tmp_path / "checkpoint"), sinks.trigger_options()))
    found = {(r["offset"], r["landed_at"]) for r in landings.unlanded_messages(spark, str(tmp_path / "watched")).collect()}
    assert found == {(o, sent[o] + dt.timedelta(minutes=delay[o]) if delay[o] else None)
                     for o in sent if o not in bad and o <= 33 and (delay[o] is None or delay[o] > 60)}


def test_trip_times_learn_from_the_past_alone(spark):
    """Routes from zone 2 take ten minutes more than distance tells."""
    columns = "vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id int, dropoff_location_id int, trip_distance double"

    def ride(day, zone, miles):
        start = dt.datetime(2024, 1, day, 12)
        return 1, start, start + dt.timedelta(seconds=200 * miles + 100 + 600 * (zone == 2)), zone, 7, miles / 1.0

    past = [ride(day, zone, miles) for day in range(1, 21) for zone in (1, 2) for miles in range(1, 16)]
    ahead = [ride(22, 1, 1), ride(23, 2, 12), ride(23, 9, 4)]
    odd = [(1, dt.datetime(2024, 1, 22), None, 1, 7, 2.0), (1, dt.datetime(2024, 1, 22), dt.datetime(2024, 1, 22, 9), 1, 7, 2.0), (1, None, None, None, None, float("nan"))]
    predict = lambda rows: sorted(tuple(r)[2:] for r in trip_time_prediction(spark.createDataFrame(rows, columns), dt.date(2024, 1, 1), dt.date(2024, 1, 21)).collect())
    found = predict(past + ahead + odd)
    assert len(found) == 3 and all(abs(actual - predicted) < 60 for zone, _, _, actual, predicted in found if zone != 9)
    later = [(v, a, b + dt.timedelta(minutes=50), *rest) for v, a, b, *rest in ahead]
    assert [r[-1] for r in predict(past + later)] == pytest.approx([r[-1] for r in found])
    assert all(r[-1] > 0 for r in predict(ahead)) and predict(odd) == []
