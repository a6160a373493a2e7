"""Plan shape: filters reach the scan, columns are pruned, checks share one scan, no Python UDFs."""

import re

import pytest

from cabflow.jobs import geo, landed, messages, quality, reports


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_cleaning_filters_are_pushed_to_the_scan(spark, sf_dir):
    plan = _plan(reports.trip_summary(spark, sf_dir))
    pushed = plan[plan.index("PushedFilters:"):].split("\n")[0]
    for name in ("total_amount", "trip_distance", "fare_amount"):
        assert f"GreaterThan({name},0.0)" in pushed


def test_report_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(reports.hourly_profile(spark, sf_dir))
    schema = plan[plan.index("ReadSchema: struct<"):].split(">")[0]
    assert "tpep_pickup_datetime" in schema and "total_amount" in schema
    assert "passenger_count" not in schema and "Airport_fee" not in schema


def test_stray_date_bound_reaches_the_scan(spark, sf_dir):
    plan = _plan(reports.stray_date_rows(spark, sf_dir))
    assert "LessThan(tpep_pickup_datetime" in plan


@pytest.mark.parametrize("job", [quality.quality_report, quality.rule_metrics, quality.completeness,
                                 reports.payment_mix])
def test_all_checks_share_one_scan(spark, sf_dir, job):
    assert len(re.findall(r"^\(\d+\) Scan parquet", _plan(job(spark, sf_dir)), re.M)) == 1


JOBS = [reports.hourly_profile, reports.payment_breakdown, reports.top_boroughs, landed.minute_rollup,
        landed.zone_hourly_demand, quality.quality_report, geo.estimated_trip_fare,
        messages.decode_trip_messages, messages.message_round_trip, messages.stream_batch_reconciliation]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_zone_lookup_is_broadcast(spark, sf_dir):
    plan = _plan(landed.pickups_with_zone_names(spark, sf_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
