"""Refunds, missing offsets, bursts, quotes and single landing against plain Python on made-up rows."""

import datetime as dt
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cabflow.jobs import demand, streams
from cabflow.operators import sequences
from cabflow.operators.refunds import settle_refunds
from cabflow.streaming import once, sinks
from cabflow.streaming.once import first_deliveries
from cabflow.streaming.sources import parquet_stream
from tests.helpers import compare, duck

NOON = dt.datetime(2024, 1, 31, 12)


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(demand.pickup_bursts, demand.LOADED_PICKUP_BURSTS_SQL), (demand.last_fare_quotes, demand.LOADED_LAST_FARE_QUOTES_SQL)])
def test_matches_sql(spark, data_root, folder_name, job, sql):
    compare(job(spark, f"{data_root}/{folder_name}"), duck(f"{data_root}/{folder_name}"), sql)


def test_each_refund_cancels_one_charge(spark):
    rows = [(1, 5.0, 1), (1, 5.0, 1), (1, 5.0, 2), (1, -5.0, 4), (2, -3.0, 1), (2, -3.0, 1), (2, 3.0, 2), (3, 0.0, 1), (3, None, 1), (3, float("nan"), 1),
            (None, 8.0, 1), (None, -8.0, None), (4, -1.0, 3)]
    trips = spark.createDataFrame([(z, -0.0 if t and t < 0 else 0.0, t, p) for z, t, p in rows], "zone int, tip double, total_amount double, payment_type int")
    settled = settle_refunds(trips, ["tip", "total_amount"])
    left = Counter((r["zone"], str(r["total_amount"])) for r in settled.remaining.collect())
    assert left == Counter({(1, "5.0"): 2, (2, "-3.0"): 1, (3, "0.0"): 1, (3, "None"): 1, (3, "nan"): 1, (4, "-1.0"): 1})
    pairs = {(r["zone"], r["payment_type"], r["charge_payment_type"]): r["pairs"] for r in settled.cancelled.collect()}
    assert pairs == {(1, 4, 1): 1, (2, 1, 2): 1, (None, None, 1): 1}


def test_many_equal_refunds_and_charges(spark):
    trips = spark.range(25_000).select(F.when(F.col("id") < 12_000, -2.0).otherwise(2.0).alias("total_amount"), (F.col("id") % 2).alias("payment_type"))
    settled = settle_refunds(trips, ["total_amount"])
    assert [tuple(r) for r in settled.remaining.groupBy("total_amount").count().collect()] == [(2.0, 1000)]
    assert settled.cancelled.agg(F.sum("pairs")).first()[0] == 12_000


@pytest.mark.parametrize("span", [1, 7, 1_000_000])
def test_lost_messages_at_any_span(spark, span):
    random.seed(span)
    kept = {p: sorted(random.sample(range(10, 10 + 60 * (p + 1)), 25)) for p in range(3)} | {7: [5]}
    rows = [("t", p, o, NOON + dt.timedelta(seconds=o)) for p, offsets in kept.items() for o in offsets]
    random.shuffle(rows)
    found = sequences.lost_messages(spark.createDataFrame(rows + rows[:3], "topic string, partition int, offset long, timestamp timestamp"), span).collect()
    want = {(p, a + 1, b - 1, b - a - 1, NOON + dt.timedelta(seconds=a), NOON + dt.timedelta(seconds=b))
            for p, offsets in kept.items() for a, b in zip(offsets, offsets[1:]) if b > a + 1}
    assert {tuple(r)[1:] for r in found} == want and len(found) == len(want)


def test_a_burst_runs_over_midnight_and_ends_at_a_full_pause(spark):
    minutes = [0, 9, 18, 28, 700, 709, 718, 727, 727, 737]
    trips = spark.createDataFrame([(1, NOON + dt.timedelta(minutes=m)) for m in minutes] + [(None, NOON), (2, None)], "pickup_location_id int, pickup_datetime timestamp_ntz")
    at = lambda m: NOON + dt.timedelta(minutes=m)
    assert sorted(tuple(r) for r in sequences.pickup_bursts(trips).collect()) == [
        (1, at(0), at(18), 3), (1, at(28), at(28), 1), (1, at(700), at(727), 5), (1, at(737), at(737), 1)]


def plain_first_deliveries(rows, window):
    """Per message, in order of sending: a record begins a new message after more than ``window`` without one."""
    sent = defaultdict(list)
    for key, value, offset, at in rows:
        sent[key, value].append((at, offset))
    for message, times in sent.items():
        last = None
        for at, offset in sorted(times):
            if last is None or at - last > window:
                yield message, at
            last = at


def test_each_message_lands_once_across_restarts(spark):
    """The stream stops and starts again after every file; keys and values are made up."""
    random.seed(4)
    hour, folder = dt.timedelta(hours=1), tempfile.mkdtemp(prefix="cabflow-once-")
    sent, rows = NOON, []
    for offset in range(240):
        sent += dt.timedelta(minutes=random.choice([0, 1, 5, 30, 60]))
        rows.append((random.choice([None, b"", b"k"]), random.choice([None, b"", b"a", b"b"]), offset, sent))
    rows += [(b"x", b"edge", 240, sent), (b"x", b"edge", 241, sent + hour), (b"x", b"edge", 242, sent + 2 * hour + dt.timedelta(microseconds=1))]
    kind = "key binary, value binary, offset long, timestamp timestamp"
    for k in range(0, len(rows), 81):
        part = spark.createDataFrame(rows[k:k + 81], kind).withColumns({"topic": F.lit("t"), "partition": F.lit(0)})
        part.coalesce(1).write.mode("append").parquet(f"{folder}/topic")
        first = first_deliveries(parquet_stream(spark, f"{folder}/topic"), hour)
        sinks.drain(sinks.append_files(first, f"{folder}/landed", f"{folder}/checkpoint", sinks.trigger_options()))
    landed = {r["offset"] for r in spark.read.parquet(f"{folder}/landed").collect()}
    by_offset = {o: ((k, v), at) for k, v, o, at in rows}
    assert Counter(by_offset[o] for o in landed) == Counter(plain_first_deliveries(rows, hour))


def test_ingest_keeps_one_delivery_of_each_message(spark, odd_dir):
    landed = streams.ingest_trips_once(spark, odd_dir)
    every = streams.ingest_trip_stream(spark, odd_dir)
    assert landed.columns == every.columns
    records = spark.read.parquet(f"{odd_dir}/trip_messages.parquet").select("topic", "key", "value", F.col("offset").alias("source_offset"), F.col("partition").alias("source_partition"), "timestamp")
    rows = [((r["topic"], r["key"] and bytes(r["key"])), r["value"] and bytes(r["value"]), (r["source_partition"], r["source_offset"]), r["timestamp"])
            for r in records.join(every.select("source_partition", "source_offset"), ["source_partition", "source_offset"]).collect()]
    assert landed.count() == len(list(plain_first_deliveries(rows, dt.timedelta(hours=1)))) < every.count()


def test_messages_share_groups_of_state(spark, monkeypatch):
    """One call to Python serves many messages; the messages are made up."""
    monkeypatch.setattr(once, "GROUPS", 4)
    folder = tempfile.mkdtemp(prefix="cabflow-groups-")
    part = spark.range(200).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(None).cast("binary").alias("key"),
                                   F.encode((F.col("id") % 100).cast("string"), "UTF-8").alias("value"),
                                   F.when(F.col("id") % 100 != 7, F.lit(NOON)).cast("timestamp").alias("timestamp"))
    part.write.parquet(f"{folder}/topic")
    query = sinks.append_files(once.first_deliveries(parquet_stream(spark, f"{folder}/topic")), f"{folder}/landed", f"{folder}/checkpoint", sinks.trigger_options())
    sinks.drain(query)
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= 4
    assert spark.read.parquet(f"{folder}/landed").count() == 101  # both records without a time stay
