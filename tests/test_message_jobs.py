"""Message jobs against SQL, Python brute-force decoders and exact round trips."""

import collections
import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from cabflow.jobs import messages as J
from cabflow.operators import messages as M
from tests.helpers import compare, duck

CASES = [
    (J.trip_id_keys, J.TRIP_FILE_MESSAGE_IDS_SQL),
    (J.unconvertible_rows, J.UNCONVERTIBLE_TRIP_ROWS_SQL),
    (J.union_trip_sources, J.FILES_AND_STREAM_TRIPS_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    compare(job(spark, folder), duck(folder), sql)


INTS = {"vendor_id", "passenger_count", "pickup_location_id", "dropoff_location_id", "payment_type"}
FLOATS = {"trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount",
          "congestion_surcharge", "airport_fee"}
STRINGS = {"trip_id", "pickup_datetime", "dropoff_datetime", "ingestion_timestamp", "borough"}


def _parse_time(text):
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def classify(value):
    """Plain decoder written with the standard library, record by record."""
    if value is None:
        return "null value", None
    if len(value) == 0:
        return "empty value", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not utf-8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "not json", None
    if not isinstance(obj, dict):
        return "not an object", None
    for k, v in obj.items():
        if v is None:
            continue
        if k in INTS | FLOATS and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return "bad field type", None
        if k in STRINGS and not isinstance(v, str):
            return "bad field type", None
    for k in ("pickup_datetime", "dropoff_datetime"):
        if obj.get(k) is not None and _parse_time(obj[k]) is None:
            return "bad time", None
    return None, obj


def _records(folder):
    return pq.read_table(os.path.join(folder, "trip_messages.parquet")).to_pylist()


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_decode_matches_plain_decoder(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    want = {(r["partition"], r["offset"]): classify(r["value"])[0] for r in _records(folder)}
    got = {(r["partition"], r["offset"]): (r["accepted"], r["reject_reason"])
           for r in J.decode_trip_messages(spark, folder).collect()}
    assert set(got) == set(want)
    for k, reason in want.items():
        assert got[k] == (reason is None, reason), (k, got[k], reason)
    counts = collections.Counter(r for r in want.values() if r is not None)
    by_reason = {r["reason"]: r["messages"] for r in J.message_rejects_by_reason(spark, folder).collect()}
    assert by_reason == dict(counts)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_conformed_values_match_plain_decoder(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    want = []
    for r in _records(folder):
        reason, obj = classify(r["value"])
        if reason is None:
            row = []
            for f in ("trip_id", "vendor_id", "pickup_datetime", "passenger_count", "fare_amount",
                      "total_amount"):
                v = obj.get(f)
                if isinstance(v, float) and math.isnan(v):
                    v = None
                if f in INTS and v is not None:
                    v = int(v)
                if f == "pickup_datetime" and v is not None:
                    v = _parse_time(v)
                row.append(v)
            want.append(tuple(row))
    got = [(r["trip_id"], r["vendor_id"], r["pickup_datetime"], r["passenger_count"], r["fare_amount"],
            r["total_amount"])
           for r in J.conform_messages_typed(spark, folder).collect()]
    got = [(a, None if b is None else int(b), c, d, e, f) for a, b, c, d, e, f in got]
    key = lambda t: tuple(str(x) for x in t)
    assert sorted(got, key=key) == sorted(want, key=key)
    text = J.conform_messages_texttime(spark, folder)
    assert text.count() == len(want)
    assert text.columns[-1] == "ingestion_timestamp" and len(text.columns) == 13


def test_only_one_complete_object_is_accepted(spark):
    # Made-up texts that a lenient parser takes for an object.
    cases = {b'{"trip_id":"a"} garbage': "not json", b'{"trip_id":"a"} "b"}': "not json", b'{"vendor_id":1}{"vendor_id":2}': "not json",
             b'{"vendor_id":1},{"vendor_id":2}': "not json", b"{'trip_id':'a'}": "not json", b'{"fare_amount": Infinity}': "bad field type",
             b'{"vendor_id": 3e12}': "bad field type", b'{"pickup_datetime":"2024"}': "bad time",
             b'{"extra": {"a": {}}, "trip_id": "a}{", "fare_amount": NaN} ': None,
             b'{"vendor_id": 2, "x": {"fare_amount": "5"}, "tip_amount": NaN}': None, b'{"fare_amount": "NaN", "tip_amount": NaN}': "bad field type"}
    records = spark.createDataFrame([(i, 0, v) for i, v in enumerate(cases)], "offset long, partition int, value binary")
    assert [r["reject_reason"] for r in M.decode_messages(records).orderBy("offset").collect()] == list(cases.values())
    assert M.conform_typed(M.accepted_messages(records)).count() == 2


def test_decode_edge_cases(spark):
    # Made-up records for the test, one per acceptance rule.
    values = [None, b"", b"\xff\xfe{}", b'{"trip_id": "a"', b"null", b"[1]", b"{}",
              b'{"trip_id": 5}', b'{"vendor_id": "2"}', b'{"pickup_datetime": "2024-02-30T25:61:00"}',
              b'{"fare_amount": NaN, "note": "x NaN y", "extra_key": [1, 2]}',
              b'{"pickup_datetime": "2024-01-01 10:00:00", "vendor_id": 2.0, "payment_type": null}']
    df = spark.createDataFrame([(i, 0, v) for i, v in enumerate(values)],
                               "offset long, partition int, value binary")
    got = [(r["offset"], r["reject_reason"]) for r in M.decode_messages(df).orderBy("offset").collect()]
    assert [g[1] for g in got] == ["null value", "empty value", "not utf-8", "not json", "not an object",
                                   "not an object", None, "bad field type", "bad field type", "bad time",
                                   None, None]
    msg = M.decode_messages(df).filter("offset = 10").select("msg.fare_amount").first()[0]
    assert msg is None


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_round_trip_is_exact(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    rt = J.message_round_trip(spark, folder)
    assert rt.count() == J.normalize_messages(spark, folder).count()
    assert rt.filter("NOT matches").count() == 0


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_convertible_and_unconvertible_partition_the_input(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    total = duck(folder).execute("SELECT COUNT(*) FROM trip_records").fetchone()[0]
    assert J.normalize_messages(spark, folder).count() + J.unconvertible_rows(spark, folder).count() == total


def test_normalized_message_fields(spark, small_dir):
    df = J.normalize_messages(spark, small_dir)
    assert df.columns == ["trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
                          "trip_distance", "pickup_location_id", "dropoff_location_id", "payment_type",
                          "fare_amount", "tip_amount", "tolls_amount", "total_amount",
                          "congestion_surcharge", "airport_fee", "ingestion_timestamp"]
    assert df.filter("passenger_count IS NULL OR congestion_surcharge IS NULL OR airport_fee IS NULL").count() == 0
    assert df.filter("pickup_datetime NOT RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}'").count() == 0


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_published_values_parse_back(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    rows = J.publish_trip_messages(spark, folder).collect()
    assert len(rows) == J.normalize_messages(spark, folder).count()
    for r in rows[:500]:
        obj = json.loads(bytes(r["value"]).decode("utf-8"))
        assert bytes(r["key"]).decode("utf-8") == obj["trip_id"]
        assert len(obj) == 16


def test_sample_messages_are_short_and_unkeyed(spark, sf_dir):
    rows = J.publish_sample_messages(spark, sf_dir, 100).collect()
    assert len(rows) == 100
    for r in rows:
        assert r["key"] is None
        obj = json.loads(bytes(r["value"]).decode("utf-8"))
        assert len(obj) == 12 and obj["pickup_datetime"].startswith("2024-01")


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_inspect_and_redelivered(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    recs = _records(folder)
    got = {(r["partition"], r["offset"]): r for r in J.inspect_messages(spark, folder).collect()}
    assert len(got) == len(recs)
    for rec in recs:
        g = got[(rec["partition"], rec["offset"])]
        v = rec["value"]
        assert g["value_bytes"] == (None if v is None else len(v))
        if v is not None:
            try:
                assert g["preview"] == v.decode("utf-8")[:200]
            except UnicodeDecodeError:
                pass
        if rec["key"] is not None:
            assert g["key_text"] == rec["key"].decode("utf-8")
    groups = collections.Counter((r["key"], r["value"]) for r in recs if r["value"] is not None)
    want = sorted(n for n in groups.values() if n >= 2)
    got_copies = sorted(r["copies"] for r in J.redelivered_messages(spark, folder).collect())
    assert got_copies == want


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_reconciliation_by_brute_force(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    files = collections.defaultdict(lambda: [0, 0.0])
    for r in pq.read_table(os.path.join(folder, "trip_records.parquet")).to_pylist():
        if r["tpep_pickup_datetime"] is not None:
            d = files[r["tpep_pickup_datetime"].date()]
            d[0] += 1
            if r["total_amount"] is not None and not math.isnan(r["total_amount"]):
                d[1] += r["total_amount"]
    stream = collections.defaultdict(lambda: [0, 0.0])
    for rec in _records(folder):
        reason, obj = classify(rec["value"])
        if reason is None and obj.get("pickup_datetime") is not None:
            d = stream[_parse_time(obj["pickup_datetime"]).date()]
            d[0] += 1
            t = obj.get("total_amount")
            if t is not None and not math.isnan(t):
                d[1] += t
    got = {r["trip_date"]: r for r in J.stream_batch_reconciliation(spark, folder).collect()}
    assert set(got) == set(files) | set(stream)
    for day, r in got.items():
        f, s = files.get(day, [0, 0.0]), stream.get(day, [0, 0.0])
        assert (r["file_trips"], r["stream_trips"], r["trip_gap"]) == (f[0], s[0], s[0] - f[0])
        assert r["file_revenue"] == pytest.approx(f[1], abs=1e-6)
        assert r["stream_revenue"] == pytest.approx(s[1], abs=1e-6)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_file_inventory_and_first_rows(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    path = os.path.join(folder, "trip_records.parquet")
    table = pq.read_table(path)
    inv = J.file_inventory(spark, folder).collect()
    assert [(r["file_name"], r["rows"], r["bytes"]) for r in inv] == [
        ("trip_records.parquet", table.num_rows, os.path.getsize(path)),
        (None, table.num_rows, os.path.getsize(path))]
    first = J.first_rows_in_file_order(spark, folder, 50).collect()
    want = table.slice(0, 50).to_pylist()
    assert [r["row_number"] for r in first] == list(range(1, 51))
    for g, w in zip(first, want):
        assert g["VendorID"] == w["VendorID"] and g["tpep_pickup_datetime"] == w["tpep_pickup_datetime"]
        assert g["total_amount"] == w["total_amount"] or (g["total_amount"] is None and w["total_amount"] is None)
