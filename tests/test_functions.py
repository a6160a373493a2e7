"""Column helpers against plain Python on generated inputs, odd values included."""

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabflow.functions.labels import payment_label
from cabflow.functions.money import exact_mean, exact_sum, mean_half_up, pct_half_up
from cabflow.functions.timefn import (epoch_seconds_text, hour_start, iso_text, minute_start, month_start,
                                      truncate)
from cabflow.operators.messages import message_trip_id

EPOCH = dt.datetime(1970, 1, 1)


def _epoch_text(ts):
    micros = (ts - EPOCH) // dt.timedelta(microseconds=1)
    sign = "-" if micros < 0 else ""
    whole, rest = divmod(abs(micros), 1_000_000)
    frac = f"{rest:06d}".rstrip("0") or "0"
    return f"{sign}{whole}.{frac}"


times = st.datetimes(min_value=dt.datetime(1960, 1, 1), max_value=dt.datetime(2040, 12, 31))


@settings(max_examples=20, deadline=None)
@given(st.lists(times, min_size=1, max_size=30))
def test_epoch_text_and_buckets(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ts timestamp_ntz")
    got = df.select("ts", epoch_seconds_text("ts").alias("e"), iso_text("ts").alias("iso"),
                    hour_start("ts").alias("h"), truncate("ts", 60_000_000).alias("m"),
                    month_start("ts").alias("mo")).collect()
    minutes = [r[0] for r in df.select(minute_start("ts")).collect()]
    assert minutes == [r["m"] for r in got]
    for r in got:
        v = r["ts"]
        assert r["e"] == _epoch_text(v)
        assert r["iso"][10] == "T" and dt.datetime.fromisoformat(r["iso"]) == v
        assert r["h"] == v.replace(minute=0, second=0, microsecond=0)
        assert r["m"] == v.replace(second=0, microsecond=0)
        assert r["mo"] == v.date().replace(day=1)


def test_trip_id_examples(spark):
    rows = [(2, dt.datetime(2024, 1, 1, 0, 0, 0), 132), (1, dt.datetime(2024, 1, 1, 0, 0, 0, 500000), 7),
            (None, dt.datetime(2024, 1, 1), 1), (2, None, 1), (2, dt.datetime(2024, 1, 1), None)]
    df = spark.createDataFrame(rows, "VendorID int, tpep_pickup_datetime timestamp_ntz, PULocationID int")
    got = [r[0] for r in df.select(message_trip_id()).collect()]
    assert got == ["2_1704067200.0_132", "1_1704067200.5_7", None, None, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 10**6)), min_size=1, max_size=20))
def test_pct_half_up_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "part long, whole long")
    got = [r[0] for r in df.select(pct_half_up("part", "whole")).collect()]
    for (p, w), g in zip(pairs, got):
        if w == 0:
            assert g == 0.0
        else:
            hundredths = Fraction(100 * 100 * p, w) + Fraction(1, 2)
            assert g == (hundredths.numerator // hundredths.denominator) / 100.0


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-10**7, 10**7).map(lambda c: c / 100)), min_size=0, max_size=40))
def test_exact_sum_and_mean(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = df.agg(exact_sum("x").alias("s"), exact_mean("x").alias("m")).first()
    present = [Fraction(round(v * 100), 100) for v in values if v is not None]
    if not present:
        assert row["s"] is None and row["m"] is None
    else:
        assert row["s"] == float(sum(present))
        assert row["m"] == float(sum(present)) / len(present)


def test_payment_label_styles(spark):
    df = spark.createDataFrame([(c,) for c in [None, 0, 1, 2, 3, 4, 5, 6]], "c long")
    got = df.select(*[payment_label("c", s).alias(s) for s in "abcd"]).collect()
    assert [tuple(r) for r in got] == [
        ("Unknown",) * 4,
        ("Unknown", "Type 0", "Type 0", "0"),
        ("Credit Card", "Credit Card", "Credit Card", "1"),
        ("Cash", "Cash", "Cash", "2"),
        ("No Charge", "No Charge", "No Charge", "3"),
        ("Dispute", "Dispute", "Dispute", "4"),
        ("Unknown", "Unknown", "Type 5", "5"),
        ("Unknown", "Type 6", "Type 6", "6"),
    ]


def test_buckets_ignore_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00' AS ts")
        r = df.select(hour_start("ts").alias("h"), F.hour("ts").alias("hr"), F.to_date("ts").alias("d")).first()
        assert r["h"] == dt.datetime(2024, 3, 10, 2, 0) and r["hr"] == 2 and r["d"] == dt.date(2024, 3, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.decimals(-1000, 1000, places=2)), max_size=12))
def test_mean_rounds_exact_halves_up(spark, values):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
    known = [Fraction(v) for v in values if v is not None]
    want = float(Fraction((sum(known) / len(known) * 200 + 1) // 2, 100)) if known else None
    assert df.select(mean_half_up("x")).first()[0] == want


def test_mean_of_a_half_cent(spark):
    df = spark.createDataFrame([(1.0,), (1.01,)], "x double")
    assert df.select(mean_half_up("x")).first()[0] == 1.01
