"""Quality jobs over the geo feed, the trip files and the landed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators import quality as Q
from cabflow.sources import tables


def _geo(spark: SparkSession, folder: str) -> DataFrame:
    return tables.geo_trips(spark, folder)


def check_fare_range(spark: SparkSession, folder: str) -> DataFrame:
    """Fare Amount Range check of the geo feed: fares below 0 or above 1000 are invalid."""
    return Q.check_one(_geo(spark, folder), Q.rule_named("Fare Amount Range"))


def check_distance_range(spark: SparkSession, folder: str) -> DataFrame:
    """Trip Distance Range check: distances of 0 or less, or above 100 miles, are invalid."""
    return Q.check_one(_geo(spark, folder), Q.rule_named("Trip Distance Range"))


def check_passenger_range(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger Count Range check: fewer than 1 or more than 6 passengers is invalid."""
    return Q.check_one(_geo(spark, folder), Q.rule_named("Passenger Count Range"))


def check_time_order(spark: SparkSession, folder: str) -> DataFrame:
    """Datetime Logic check: a pickup at or after its dropoff is invalid."""
    return Q.check_one(_geo(spark, folder), Q.rule_named("Datetime Logic"))


def check_pickup_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """GPS Coordinates check: pickups outside the service area bounds are invalid."""
    return Q.check_one(_geo(spark, folder), Q.rule_named("GPS Coordinates"))


def check_total_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Total Amount Calculation check: a total over 10 cents off its parts is invalid."""
    return Q.check_one(_geo(spark, folder), Q.rule_named("Total Amount Calculation"))


def rule_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The six default rules over the geo feed in one pass."""
    return Q.rule_metrics(_geo(spark, folder))


def completeness(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the geo feed's critical fields."""
    return Q.completeness(_geo(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Overall quality score and grade of the geo feed."""
    return Q.quality_report(_geo(spark, folder))


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Least, greatest and mean of the geo feed's main numeric fields."""
    return Q.numeric_profile(_geo(spark, folder))


def value_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per pickup borough and per payment label of the geo feed."""
    return Q.value_distribution(_geo(spark, folder))


def daily_rule_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The six rules of the geo feed per pickup date, unrounded."""
    return Q.daily_rule_metrics(_geo(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Name, type and filled count of every trip-file column."""
    return Q.column_profile(tables.trip_records(spark, folder))


def gate_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The run gate's counts and score over the landed table."""
    return Q.gate_metrics(tables.landed_trips(spark, folder))


def enforce_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Fail when the landed table's gate score is below 95; else its decision row."""
    return Q.enforce_gate(tables.landed_trips(spark, folder), 95.0)


# SQL statements of the same checks, for cross-checking in another engine.

_RULE_SQL = {
    "Fare Amount Range": "fare_amount < 0 OR fare_amount > 1000",
    "Trip Distance Range": "trip_distance <= 0 OR trip_distance > 100",
    "Passenger Count Range": "passenger_count < 1 OR passenger_count > 6",
    "Datetime Logic": "TRY_CAST(pickup_datetime AS TIMESTAMP) >= TRY_CAST(dropoff_datetime AS TIMESTAMP)",
    "GPS Coordinates": ("pickup_latitude < 40.4 OR pickup_latitude > 41.0 "
                        "OR pickup_longitude < -74.3 OR pickup_longitude > -73.7"),
    "Total Amount Calculation": (
        "abs(CAST(round(total_amount * 100) AS BIGINT) - (CAST(round(fare_amount * 100) AS BIGINT)"
        " + CAST(round(extra * 100) AS BIGINT) + CAST(round(mta_tax * 100) AS BIGINT)"
        " + CAST(round(tip_amount * 100) AS BIGINT) + CAST(round(tolls_amount * 100) AS BIGINT)"
        " + CAST(round(improvement_surcharge * 100) AS BIGINT))) > 10"),
}

_PCT = "CASE WHEN t > 0 THEN floor(((t - bad) * 20000 + t) / (2 * t)) / 100.0 ELSE 0.0 END"
_STATUS = ("CASE WHEN t > 0 AND (t - bad) * 100 >= t * 98 THEN 'PASS' "
           "WHEN t > 0 AND (t - bad) * 100 >= t * 95 THEN 'WARN' ELSE 'FAIL' END")


def _check_sql(name: str) -> str:
    return (f"WITH c AS (SELECT COUNT(*) AS t, COUNT(*) FILTER (WHERE {_RULE_SQL[name]}) AS bad "
            f"FROM geo_trips) SELECT '{name}' AS check_name, t AS total_records, bad AS invalid_count, "
            f"t - bad AS valid_count, CAST({_PCT} AS DOUBLE) AS validity_pct, {_STATUS} AS status FROM c")


FARE_RANGE_CHECK_SQL = _check_sql("Fare Amount Range")
DISTANCE_RANGE_CHECK_SQL = _check_sql("Trip Distance Range")
PASSENGER_RANGE_CHECK_SQL = _check_sql("Passenger Count Range")
TIME_ORDER_CHECK_SQL = _check_sql("Datetime Logic")
PICKUP_BOUNDS_CHECK_SQL = _check_sql("GPS Coordinates")
TOTAL_CONSISTENCY_CHECK_SQL = _check_sql("Total Amount Calculation")

GEO_RULE_METRICS_SQL = " UNION ALL ".join(
    f"SELECT *, '{Q.rule_named(n).description}' AS rule FROM ({_check_sql(n)})" for n in _RULE_SQL)

_FIELD_SQL = [(f, f"{f} IS NULL") for f in Q.CRITICAL_FIELDS]

GEO_COMPLETENESS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS field, t AS total_records, bad AS null_count, t - bad AS valid_count, "
    f"CAST({_PCT} AS DOUBLE) AS completeness_pct, {_STATUS} AS status FROM "
    f"(SELECT COUNT(*) AS t, COUNT(*) FILTER (WHERE {cond}) AS bad FROM geo_trips)"
    for f, cond in _FIELD_SQL)

GEO_QUALITY_SCORE_SQL = f"""
WITH p AS (
  {" UNION ALL ".join(
      f"SELECT t, CAST(round(({_PCT}) * 100) AS BIGINT) AS h FROM "
      f"(SELECT COUNT(*) AS t, COUNT(*) FILTER (WHERE {cond}) AS bad FROM geo_trips)"
      for cond in [c for _, c in _FIELD_SQL] + list(_RULE_SQL.values()))})
SELECT CAST(MAX(t) AS BIGINT) AS total_records,
       floor((SUM(h) * 2 + COUNT(*)) / (COUNT(*) * 2)) / 100.0 AS overall_score,
       CASE WHEN SUM(h) >= COUNT(*) * 9800 THEN 'EXCELLENT'
            WHEN SUM(h) >= COUNT(*) * 9500 THEN 'GOOD' ELSE 'POOR' END AS grade
FROM p
"""

GEO_NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS field, CAST(MIN({f}) AS DOUBLE) AS min_value, CAST(MAX({f}) AS DOUBLE) AS max_value, "
    f"floor((SUM(CAST(CAST({f} AS DECIMAL(28,8)) * 100000000 AS HUGEINT)) * 2 + COUNT({f}) * 1000000)::DOUBLE / (COUNT({f}) * 2000000)) / 100 AS avg_value "
    f"FROM geo_trips" for f in Q.PROFILE_FIELDS)

GEO_VALUE_COUNTS_SQL = """
SELECT 'pickup_borough' AS column_name, pickup_borough AS value, COUNT(*) AS count FROM geo_trips GROUP BY 2
UNION ALL
SELECT 'payment_type' AS column_name, payment_type AS value, COUNT(*) AS count FROM geo_trips GROUP BY 2
"""

GEO_DAILY_RULE_METRICS_SQL = " UNION ALL ".join(
    f"SELECT CAST(TRY_CAST(pickup_datetime AS TIMESTAMP) AS DATE) AS trip_date, '{n}' AS check_name, "
    f"COUNT(*) AS total_records, COUNT(*) FILTER (WHERE {cond}) AS invalid_count, "
    f"100.0 * CAST(COUNT(*) - COUNT(*) FILTER (WHERE {cond}) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS validity_pct "
    f"FROM geo_trips GROUP BY 1" for n, cond in _RULE_SQL.items())

# Column names and Spark type names of the trip files, in file order.
_TRIP_FILE_TYPES = [
    ("VendorID", "int"), ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"), ("passenger_count", "bigint"),
    ("trip_distance", "double"), ("RatecodeID", "bigint"), ("store_and_fwd_flag", "string"),
    ("PULocationID", "int"), ("DOLocationID", "int"), ("payment_type", "bigint"),
    ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"),
    ("tolls_amount", "double"), ("improvement_surcharge", "double"), ("total_amount", "double"),
    ("congestion_surcharge", "double"), ("Airport_fee", "double"),
]

TRIP_FILE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{n}' AS column_name, '{t}' AS data_type, "
    f"COUNT(\"{n}\") AS non_null_count FROM trip_records" for i, (n, t) in enumerate(_TRIP_FILE_TYPES))

LANDED_GATE_METRICS_SQL = """
SELECT COUNT(*) AS total_records,
       COUNT(*) FILTER (WHERE trip_id IS NULL) AS null_trip_ids,
       COUNT(*) FILTER (WHERE total_amount IS NULL) AS null_amounts,
       COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS null_datetimes,
       COUNT(*) FILTER (WHERE fare_amount < 0) AS negative_fares,
       CASE WHEN COUNT(*) > 0 THEN 100.0 * CAST(COUNT(*) - COUNT(*) FILTER (WHERE trip_id IS NULL)
            - COUNT(*) FILTER (WHERE total_amount IS NULL) - COUNT(*) FILTER (WHERE fare_amount < 0) AS DOUBLE)
            / CAST(COUNT(*) AS DOUBLE) ELSE 0.0 END AS quality_score
FROM landed_trips
"""

LANDED_GATE_DECISION_SQL = f"""
SELECT quality_score, 95.0::DOUBLE AS threshold, quality_score >= 95.0 AS passed
FROM ({LANDED_GATE_METRICS_SQL})
"""

GEO_QUALITY_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT '{cat}' AS category, '{name}' AS check_name, t AS total_records, bad AS bad_count, "
    f"t - bad AS good_count, CAST({_PCT} AS DOUBLE) AS pct, {_STATUS} AS status FROM "
    f"(SELECT COUNT(*) AS t, COUNT(*) FILTER (WHERE {cond}) AS bad FROM geo_trips)"
    for cat, name, cond in
    [("completeness", f, c) for f, c in _FIELD_SQL]
    + [(Q.rule_named(n).category, n, c) for n, c in _RULE_SQL.items()])


def duplicate_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-file rows repeated exactly, with how many copies there are."""
    return Q.duplicate_rows(tables.trip_records(spark, folder))


REPEATED_TRIP_FILE_ROWS_SQL = """
SELECT *, COUNT(*) AS copies FROM trip_records GROUP BY ALL HAVING COUNT(*) >= 2
"""
