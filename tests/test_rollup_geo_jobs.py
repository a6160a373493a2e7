"""Rollup, zone, estimate and landed-table jobs against SQL and brute-force answers."""

import math
from decimal import Decimal

import numpy as np
import pytest

from cabflow.functions.money import exact_mean, exact_sum
from cabflow.jobs import geo as G
from cabflow.jobs import landed as L
from cabflow.operators.estimates import with_estimated_duration, with_estimated_fare
from tests.helpers import compare, duck

CASES = [
    (G.planar_trip_distance, G.GEO_PLANAR_MILES_SQL),
    (G.estimated_trip_duration, G.GEO_DURATION_AT_12_MPH_SQL),
    (G.estimated_trip_fare, G.GEO_MODEL_FARE_SQL),
    (G.trip_tip_percentage, G.GEO_TIP_PERCENT_SQL),
    (G.geo_borough_flows, G.GEO_BOROUGH_PAIR_FLOWS_SQL),
    (L.hourly_stats, L.LANDED_HOURLY_STATS_SQL),
    (L.daily_summary, L.LANDED_DAILY_SUMMARY_SQL),
    (L.minute_rollup, L.LANDED_MINUTE_ROLLUP_SQL),
    (L.minute_rollup_by_trip, L.LANDED_MINUTE_ROLLUP_BY_TRIP_SQL),
    (L.pickups_with_zone_names, L.LOADED_PICKUPS_BY_NAMED_ZONE_SQL),
    (L.zone_hourly_demand, L.LOADED_ZONE_HOURLY_DEMAND_SQL),
    (L.trip_id_collisions, L.LANDED_SHARED_TRIP_IDS_SQL),
    (L.ingestion_lag_profile, L.LANDED_INGESTION_LAG_SQL),
    (L.borough_hourly_demand, L.LOADED_BOROUGH_HOURLY_DEMAND_SQL),
    (L.landed_trips_once, L.LANDED_TRIPS_ONCE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    compare(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_distinct_ids_within_five_percent(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    exact = dict(duck(folder).execute(
        "SELECT CAST(pickup_datetime AS DATE), COUNT(DISTINCT NULLIF(trip_id, '')) FROM landed_trips "
        "WHERE pickup_datetime IS NOT NULL GROUP BY 1").fetchall())
    rows = {r["trip_date"]: (r["rows"], r["distinct_ids"])
            for r in L.approx_distinct_trip_ids_daily(spark, folder).collect()}
    assert set(rows) == set(exact)
    for day, want in exact.items():
        assert abs(rows[day][1] - want) <= 0.05 * want, (day, rows[day], want)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_bound(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    totals = duck(folder).execute(
        "SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER), total_amount FROM trip_records "
        "WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0 "
        "AND tpep_pickup_datetime IS NOT NULL").fetchall()
    by_hour = {}
    for h, t in totals:
        by_hour.setdefault(h, []).append(t)
    got = L.approx_fare_quantiles_by_hour(spark, folder).collect()
    assert {r["hour"] for r in got} == set(by_hour)
    for r in got:
        vals = sorted(by_hour[r["hour"]])
        n = len(vals)
        assert r["trips"] == n
        for q, v in ((0.5, r["p50_total"]), (0.9, r["p90_total"])):
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r, q, lo, hi, n)


def test_fare_model_matches_least_squares(spark, sf_dir):
    con = duck(sf_dir)
    data = np.array(con.execute(
        "SELECT trip_distance, epoch_us(tpep_dropoff_datetime - tpep_pickup_datetime) / 60000000.0, fare_amount "
        "FROM trip_records WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0 "
        "AND tpep_dropoff_datetime > tpep_pickup_datetime "
        "AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 3 HOUR").fetchall(), dtype=float)
    x = np.column_stack([np.ones(len(data)), data[:, 0], data[:, 1]])
    coef, *_ = np.linalg.lstsq(x, data[:, 2], rcond=None)
    resid = data[:, 2] - x @ coef
    r2 = 1 - (resid @ resid) / ((data[:, 2] - data[:, 2].mean()) @ (data[:, 2] - data[:, 2].mean()))
    got = L.fit_fare_model(spark, sf_dir).first()
    assert got["rows_used"] == len(data)
    assert got["base_fare"] == pytest.approx(coef[0], rel=1e-6, abs=1e-6)
    assert got["per_mile"] == pytest.approx(coef[1], rel=1e-6, abs=1e-9)
    assert got["per_minute"] == pytest.approx(coef[2], rel=1e-6, abs=1e-9)
    assert got["r_squared"] == pytest.approx(r2, rel=1e-6)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_estimates_round_as_written(spark, data_root, folder_name):
    def half_up(x):
        return None if x is None else math.floor(x + Decimal("0.5"))

    trips = spark.read.parquet(f"{data_root}/{folder_name}/geo_trips.parquet").where("trip_distance IS NULL OR NOT isnan(trip_distance)")
    miles = {r["trip_id"]: (None if r["trip_distance"] is None else Decimal(repr(r["trip_distance"])), r["trip_duration_seconds"]) for r in trips.collect()}
    for row in with_estimated_duration(trips, 12).collect():
        tenths = half_up(miles[row["trip_id"]][0] * 50 if miles[row["trip_id"]][0] is not None else None)
        assert (row["est_minutes"], row["est_seconds"]) == ((None, None) if tenths is None else (tenths / 10, tenths * 6))
    for row in with_estimated_fare(trips, surge=1.5).collect():
        far, seconds = miles[row["trip_id"]]
        cents = None if far is None or seconds is None else half_up((250 + 250 * far + Decimal(50 * seconds) / 60) * Decimal("1.5"))
        assert row["est_fare"] == (None if cents is None else cents / 100)


def test_sums_count_every_amount(spark):
    rows = spark.createDataFrame([(1, 10.0), (1, 1e21), (2, 10.0), (2, float("nan")), (3, 0.1), (3, 0.2), (4, None)], "k int, x double")
    found = {r["k"]: (r["s"], r["m"]) for r in rows.groupBy("k").agg(exact_sum("x").alias("s"), exact_mean("x").alias("m")).collect()}
    assert found[1] == (1e21 + 10, (1e21 + 10) / 2) and all(math.isnan(v) for v in found[2])
    assert found[3] == (0.3, 0.15) and found[4] == (None, None)
