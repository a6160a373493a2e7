"""Quality jobs against the same checks stated in SQL and run in DuckDB."""

import pytest
from pyspark.sql import functions as F

from cabflow.jobs import quality as J
from cabflow.operators import quality as Q
from tests.helpers import compare, duck

CASES = [
    (J.check_fare_range, J.FARE_RANGE_CHECK_SQL),
    (J.check_distance_range, J.DISTANCE_RANGE_CHECK_SQL),
    (J.check_passenger_range, J.PASSENGER_RANGE_CHECK_SQL),
    (J.check_time_order, J.TIME_ORDER_CHECK_SQL),
    (J.check_pickup_bounds, J.PICKUP_BOUNDS_CHECK_SQL),
    (J.check_total_consistency, J.TOTAL_CONSISTENCY_CHECK_SQL),
    (J.rule_metrics, J.GEO_RULE_METRICS_SQL),
    (J.completeness, J.GEO_COMPLETENESS_SQL),
    (J.quality_report, J.GEO_QUALITY_SCORE_SQL),
    (J.numeric_profile, J.GEO_NUMERIC_PROFILE_SQL),
    (J.value_distribution, J.GEO_VALUE_COUNTS_SQL),
    (J.daily_rule_metrics, J.GEO_DAILY_RULE_METRICS_SQL),
    (J.column_profile, J.TRIP_FILE_COLUMN_PROFILE_SQL),
    (J.gate_metrics, J.LANDED_GATE_METRICS_SQL),
    (J.duplicate_trip_rows, J.REPEATED_TRIP_FILE_ROWS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    compare(job(spark, folder), duck(folder), sql)


def _geo_rows(spark, rows):
    schema = ("trip_id string, pickup_datetime string, dropoff_datetime string, passenger_count int, "
              "trip_distance double, pickup_latitude double, pickup_longitude double, "
              "dropoff_latitude double, dropoff_longitude double, "
              "fare_amount double, extra double, mta_tax double, tip_amount double, "
              "tolls_amount double, improvement_surcharge double, total_amount double")
    return spark.createDataFrame(rows, schema)


def test_rule_edges(spark):
    base = ("t", "2024-01-01T10:00:00", "2024-01-01T10:10:00", 1, 1.0, 40.7, -74.0, 40.7, -74.0,
            10.0, 0.0, 0.5, 0.0, 0.0, 0.3, 10.8)
    def row(**kw):
        names = ["trip_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
                 "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude", "fare_amount", "extra", "mta_tax", "tip_amount",
                 "tolls_amount", "improvement_surcharge", "total_amount"]
        vals = dict(zip(names, base))
        vals.update(kw)
        return tuple(vals[n] for n in names)
    rows = [
        row(),                                   # all valid
        row(fare_amount=1000.0, total_amount=1000.8),   # fare bound valid
        row(fare_amount=1000.01, total_amount=1000.81),  # fare invalid
        row(fare_amount=0.0, total_amount=0.8),          # zero fare valid
        row(trip_distance=100.0), row(trip_distance=100.01), row(trip_distance=0.0),
        row(passenger_count=None), row(passenger_count=0), row(passenger_count=7),
        row(dropoff_datetime="2024-01-01 10:00:00"),     # equal times, space separator: invalid
        row(pickup_datetime="not a time"),               # unparseable: valid
        row(pickup_latitude=None, pickup_longitude=-75.0),  # longitude out: invalid
        row(pickup_latitude=None),                        # NULL alone: valid
        row(total_amount=10.9), row(total_amount=10.91), row(extra=None, total_amount=99.0),
    ]
    df = _geo_rows(spark, rows)
    got = {r["check_name"]: r["invalid_count"] for r in Q.rule_metrics(df).collect()}
    assert got == {"Fare Amount Range": 1, "Trip Distance Range": 2, "Passenger Count Range": 2,
                   "Datetime Logic": 1, "GPS Coordinates": 1, "Total Amount Calculation": 1}


def test_status_bands_and_empty_input(spark):
    df = _geo_rows(spark, [])
    rows = Q.rule_metrics(df).collect()
    assert all(r["validity_pct"] == 0.0 and r["status"] == "FAIL" for r in rows)
    report = Q.quality_report(df).first()
    assert report["overall_score"] == 0.0 and report["grade"] == "POOR"
    counts = spark.createDataFrame([(100, 98), (100, 97), (100, 95), (100, 94), (3, 2)],
                                   "t long, g long")
    got = [r[0] for r in counts.select(Q.status(F.col("g"), F.col("t"))).collect()]
    assert got == ["PASS", "WARN", "WARN", "FAIL", "FAIL"]


def test_gate_counts_each_defect(spark):
    schema = "trip_id string, total_amount double, pickup_datetime timestamp_ntz, fare_amount double"
    df = spark.createDataFrame([(None, 1.0, None, -1.0), ("", None, None, 2.0), ("a", 1.0, None, 1.0),
                                ("b", 1.0, None, 1.0)], schema)
    r = Q.gate_metrics(df).first()
    assert (r["null_trip_ids"], r["null_amounts"], r["null_datetimes"], r["negative_fares"]) == (1, 1, 4, 1)
    assert r["quality_score"] == 25.0
    with pytest.raises(Q.GateFailed):
        Q.enforce_gate(df, 95)
    assert Q.enforce_gate(df, 25).first()["passed"] is True
    empty = spark.createDataFrame([], schema)
    with pytest.raises(Q.GateFailed):
        Q.enforce_gate(empty)
