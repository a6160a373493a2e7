"""Report jobs against the same reports stated in SQL and run in DuckDB."""

import pytest

from cabflow.jobs import reports as R
from tests.helpers import compare, duck

CASES = [
    (R.clean_trip_records, R.CLEAN_TRIP_RECORDS_SQL),
    (R.conform_raw_trips, R.CONFORMED_TRIP_RECORDS_SQL),
    (R.trip_count, R.LANDED_TRIP_COUNT_SQL),
    (R.trip_summary, R.LOADED_TRIP_SUMMARY_SQL),
    (R.hourly_profile, R.LOADED_HOURLY_PROFILE_SQL),
    (R.hourly_counts_from_text, R.GEO_TEXT_HOUR_COUNTS_SQL),
    (R.payment_breakdown, R.LOADED_PAYMENT_BREAKDOWN_SQL),
    (R.payment_labels, R.PAYMENT_CODE_LABELS_SQL),
    (R.payment_breakdown_api, R.LANDED_PAYMENT_TEXT_BREAKDOWN_SQL),
    (R.borough_breakdown, R.LANDED_BOROUGH_BREAKDOWN_SQL),
    (R.revenue_timeseries, R.LANDED_HOURLY_REVENUE_SERIES_SQL),
    (R.raw_quick_stats, R.RAW_TRIP_QUICK_STATS_SQL),
    (R.monthly_partition_summary, R.LOADED_MONTHLY_SUMMARY_SQL),
    (R.stray_date_rows, R.LOADED_STRAY_MONTHS_SQL),
    (R.vendor_daily_revenue, R.LOADED_VENDOR_DAILY_SQL),
    (R.pickup_dropoff_flows, R.LOADED_ZONE_PAIR_FLOWS_SQL),
    (R.payment_mix, R.LOADED_PAYMENT_MIX_SQL),
    (R.airport_share, R.LOADED_AIRPORT_SHARE_SQL),
    (R.card_tip_average, R.LOADED_CARD_TIP_AVERAGE_SQL),
    (R.top_pickup_locations, R.LANDED_TOP_PICKUP_ZONES_SQL),
    (R.top_boroughs, R.LANDED_TOP_BOROUGHS_SQL),
    (R.recent_trips, R.LANDED_RECENT_TRIPS_SQL),
    (R.peak_hours, R.LOADED_PEAK_HOURS_SQL),
    (R.hourly_ratio_to_peak, R.LOADED_HOURLY_RATIO_TO_PEAK_SQL),
    (R.pickup_location_share, R.LOADED_PICKUP_ZONE_SHARE_SQL),
    (R.refund_summary, R.TRIP_FILE_REFUNDS_SQL),
    (R.trip_duration_profile, R.TRIP_FILE_DURATIONS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    compare(job(spark, folder), duck(folder), sql)
