"""Data-quality checks, scores and the run gate.

Rules are data: a name, a predicate that marks a row *invalid*, a category and
a description.  A row counts as invalid only when its predicate is true, so a
NULL result passes.  All rules (and all completeness fields) are evaluated in
one aggregate, so a report costs one scan however many checks it holds; the
per-rule rows are produced afterwards from that single result row.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.money import mean_half_up, pct_half_up
from cabflow.functions.timefn import parse_iso


@dataclass(frozen=True)
class Rule:
    """A check: ``invalid`` builds the predicate that marks a row invalid."""

    name: str
    invalid: Callable[[], Column]
    description: str
    category: str = "validity"


def _cents(c: str) -> Column:
    return F.round(F.col(c) * F.lit(100.0)).cast("bigint")


# Parts that should add up to total_amount in the consistency check.
TOTAL_PARTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
               "improvement_surcharge")


def total_consistency_rule(parts: tuple[str, ...] = TOTAL_PARTS) -> Rule:
    """Total more than 10 cents away from the sum of ``parts``, in whole cents."""
    def invalid() -> Column:
        total = None
        for p in parts:
            total = _cents(p) if total is None else total + _cents(p)
        return F.abs(_cents("total_amount") - total) > 10
    return Rule("Total Amount Calculation", invalid,
                f"abs(total_amount - ({' + '.join(parts)})) > 0.10", "consistency")


# Service-area bounds of the pickup coordinates.
LATITUDE_RANGE = (40.4, 41.0)
LONGITUDE_RANGE = (-74.3, -73.7)

VALIDITY_RULES = [
    Rule("Fare Amount Range",
         lambda: (F.col("fare_amount") < 0) | (F.col("fare_amount") > 1000),
         "fare_amount < 0 or fare_amount > 1000"),
    Rule("Trip Distance Range",
         lambda: (F.col("trip_distance") <= 0) | (F.col("trip_distance") > 100),
         "trip_distance <= 0 or trip_distance > 100"),
    Rule("Passenger Count Range",
         lambda: (F.col("passenger_count") < 1) | (F.col("passenger_count") > 6),
         "passenger_count < 1 or passenger_count > 6"),
    Rule("Datetime Logic",
         lambda: parse_iso("pickup_datetime") >= parse_iso("dropoff_datetime"),
         "pickup_datetime >= dropoff_datetime"),
    Rule("GPS Coordinates",
         lambda: ((F.col("pickup_latitude") < LATITUDE_RANGE[0])
                  | (F.col("pickup_latitude") > LATITUDE_RANGE[1])
                  | (F.col("pickup_longitude") < LONGITUDE_RANGE[0])
                  | (F.col("pickup_longitude") > LONGITUDE_RANGE[1])),
         "pickup latitude outside [40.4, 41.0] or longitude outside [-74.3, -73.7]"),
]

DEFAULT_RULES = VALIDITY_RULES + [total_consistency_rule()]

# Fields whose NULLs the completeness check counts.
CRITICAL_FIELDS = ["trip_id", "pickup_datetime", "dropoff_datetime", "pickup_latitude",
                   "pickup_longitude", "dropoff_latitude", "dropoff_longitude",
                   "fare_amount", "total_amount"]


def status(good: Column, total: Column) -> Column:
    """PASS at 98 percent or more, WARN at 95 or more, else FAIL (0 rows: FAIL).

    Compared in integers, so the unrounded percent decides exactly.
    """
    g = good.cast("bigint")
    t = total.cast("bigint")
    return (F.when((t > 0) & (g * 100 >= t * 98), F.lit("PASS"))
            .when((t > 0) & (g * 100 >= t * 95), F.lit("WARN"))
            .otherwise(F.lit("FAIL")))


@dataclass(frozen=True)
class Check:
    """One row of a quality report: a count of bad rows under a name."""

    category: str
    name: str
    bad: Callable[[], Column]
    description: str


def checks_for(fields: list[str] | None = None, rules: list[Rule] | None = None) -> list[Check]:
    """Completeness checks for ``fields`` followed by the ``rules``."""
    fields = CRITICAL_FIELDS if fields is None else fields
    rules = DEFAULT_RULES if rules is None else rules
    out = [Check("completeness", f, (lambda f=f: F.col(f).isNull()), f"{f} is NULL") for f in fields]
    out += [Check(r.category, r.name, r.invalid, r.description) for r in rules]
    return out


def check_counts(df: DataFrame, checks: list[Check]) -> DataFrame:
    """One scan: rows and bad rows per check, as one row per check.

    Columns: ``ord``, ``category``, ``check_name``, ``description``,
    ``total_records``, ``bad_count``.
    """
    aggs = [F.count(F.lit(1)).alias("total_records")]
    aggs += [F.count_if(c.bad()).alias(f"bad_{i}") for i, c in enumerate(checks)]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(i).alias("ord"), F.lit(c.category).alias("category"),
                 F.lit(c.name).alias("check_name"), F.lit(c.description).alias("description"),
                 F.col("total_records").alias("total_records"),
                 F.col(f"bad_{i}").alias("bad_count"))
        for i, c in enumerate(checks)
    ])
    return one.select(F.inline(rows))


def completeness(df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Per field: rows, NULLs, filled rows, percent complete and status."""
    counts = check_counts(df, checks_for(fields, rules=[]))
    valid = F.col("total_records") - F.col("bad_count")
    return (counts.select(
        F.col("check_name").alias("field"), "total_records",
        F.col("bad_count").alias("null_count"), valid.alias("valid_count"),
        pct_half_up(valid, F.col("total_records")).alias("completeness_pct"),
        status(valid, F.col("total_records")).alias("status"), "ord")
        .orderBy("ord").drop("ord"))


def rule_metrics(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Per rule, in one pass: rows, invalid, valid, percent valid, status and description."""
    counts = check_counts(df, checks_for([], rules))
    valid = F.col("total_records") - F.col("bad_count")
    return (counts.select(
        "check_name", "total_records", F.col("bad_count").alias("invalid_count"),
        valid.alias("valid_count"),
        pct_half_up(valid, F.col("total_records")).alias("validity_pct"),
        status(valid, F.col("total_records")).alias("status"),
        F.col("description").alias("rule"), "ord")
        .orderBy("ord").drop("ord"))


def check_one(df: DataFrame, rule: Rule) -> DataFrame:
    """A single rule's metric row, without the description."""
    return rule_metrics(df, [rule]).drop("rule")


def rule_named(name: str) -> Rule:
    for r in DEFAULT_RULES:
        if r.name == name:
            return r
    raise KeyError(name)


def quality_metrics(df: DataFrame, fields: list[str] | None = None,
                    rules: list[Rule] | None = None) -> DataFrame:
    """Every completeness, validity and consistency check in one scan, one row each."""
    counts = check_counts(df, checks_for(fields, rules))
    good = F.col("total_records") - F.col("bad_count")
    return (counts.select(
        "category", "check_name", "total_records", "bad_count", good.alias("good_count"),
        pct_half_up(good, F.col("total_records")).alias("pct"),
        status(good, F.col("total_records")).alias("status"), "ord")
        .orderBy("ord").drop("ord"))


def score_from_metrics(metrics: DataFrame) -> DataFrame:
    """Overall score: mean of the checks' rounded percents, rounded half up; a grade.

    Percents are whole hundredths, so the mean and its grade are computed exactly
    in integers.  The grade uses the unrounded mean: EXCELLENT at 98 or more,
    GOOD at 95 or more, else POOR.
    """
    hundredths = F.round(F.col("pct") * 100).cast("bigint")
    agg = metrics.agg(F.max("total_records").alias("total_records"),
                      F.sum(hundredths).alias("s"), F.count(F.lit(1)).alias("n"))
    s, n = F.col("s"), F.col("n")
    score = F.floor((s * 2 + n) / (n * 2)).cast("double") / F.lit(100.0)
    grade = (F.when(s >= n * 9800, F.lit("EXCELLENT"))
             .when(s >= n * 9500, F.lit("GOOD")).otherwise(F.lit("POOR")))
    return agg.select(F.coalesce("total_records", F.lit(0)).cast("bigint").alias("total_records"),
                      F.when(n > 0, score).otherwise(F.lit(0.0)).alias("overall_score"),
                      F.when(n > 0, grade).otherwise(F.lit("POOR")).alias("grade"))


def quality_report(df: DataFrame) -> DataFrame:
    """One row: rows, the overall score of the fifteen default checks, and a grade."""
    return score_from_metrics(quality_metrics(df))


# Numeric fields of the geo feed's profile.
PROFILE_FIELDS = ["trip_distance", "fare_amount", "total_amount", "passenger_count",
                  "trip_duration_seconds"]


def numeric_profile(df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Per field: least, greatest and mean (2 decimals, half up) of non-NULL values."""
    fields = PROFILE_FIELDS if fields is None else fields
    aggs = []
    for i, f in enumerate(fields):
        aggs += [F.min(F.col(f).cast("double")).alias(f"mn{i}"),
                 F.max(F.col(f).cast("double")).alias(f"mx{i}"),
                 mean_half_up(F.col(f).cast("double")).alias(f"av{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"mn{i}").alias("min_value"),
                 F.col(f"mx{i}").alias("max_value"), F.col(f"av{i}").alias("avg_value"))
        for i, f in enumerate(fields)
    ])
    return one.select(F.inline(rows))


def value_distribution(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Row counts per distinct value of each column (NULL a value of its own), most common first.

    The columns are unpivoted into (name, value) pairs and counted in one
    grouping, so the input is scanned once.
    """
    columns = ["pickup_borough", "payment_type"] if columns is None else columns
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return (df.select(F.inline(pairs))
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("column_name", F.desc("count"), F.asc_nulls_first("value")))


def column_profile(df: DataFrame) -> DataFrame:
    """Position, stored name, SQL type name and filled count of every column, in one scan."""
    fields = df.schema.fields
    one = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}").alias("non_null_count"))
        for i, f in enumerate(fields)
    ])
    return one.select(F.inline(rows))


def gate_metrics(df: DataFrame) -> DataFrame:
    """The run gate's counts and score.

    Score = 100 * (rows - NULL ids - NULL totals - negative fares) / rows, 0 when
    empty.  A row with several defects is subtracted once per defect; NULL pickups
    are counted but not subtracted.
    """
    agg = df.agg(F.count(F.lit(1)).alias("total_records"),
                 F.count_if(F.col("trip_id").isNull()).alias("null_trip_ids"),
                 F.count_if(F.col("total_amount").isNull()).alias("null_amounts"),
                 F.count_if(F.col("pickup_datetime").isNull()).alias("null_datetimes"),
                 F.count_if(F.col("fare_amount") < 0).alias("negative_fares"))
    return with_gate_score(agg)


def with_gate_score(agg: DataFrame) -> DataFrame:
    """Add ``quality_score`` to a row of gate counts."""
    t = F.col("total_records")
    kept = t - F.col("null_trip_ids") - F.col("null_amounts") - F.col("negative_fares")
    return agg.withColumn("quality_score",
                          F.when(t > 0, F.lit(100.0) * kept.cast("double") / t.cast("double"))
                          .otherwise(F.lit(0.0)))


class GateFailed(RuntimeError):
    """The quality score fell below the gate's threshold."""


def gate_decision(metrics: DataFrame, threshold: float = 95.0) -> DataFrame:
    """One row: score, threshold and whether the score reaches the threshold."""
    return metrics.select("quality_score", F.lit(float(threshold)).alias("threshold"),
                          (F.col("quality_score") >= F.lit(float(threshold))).alias("passed"))


def enforce_gate(df: DataFrame, threshold: float = 95.0) -> DataFrame:
    """Raise :class:`GateFailed` when the gate score is below ``threshold``.

    Returns the one-row decision when the gate passes.  Only that single row
    is brought to the driver.
    """
    decision = gate_decision(gate_metrics(df), threshold)
    row = decision.first()
    if not row["passed"]:
        raise GateFailed(f"quality score {row['quality_score']:.2f} is below the threshold {threshold}")
    return decision


def daily_rule_metrics(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Each rule per pickup date (ISO text; unparseable dates form a NULL date), unrounded."""
    rules = DEFAULT_RULES if rules is None else rules
    agg = (df.groupBy(F.to_date(parse_iso("pickup_datetime")).alias("trip_date"))
           .agg(F.count(F.lit(1)).alias("total_records"),
                *[F.count_if(r.invalid()).alias(f"bad_{i}") for i, r in enumerate(rules)]))
    rows = F.array(*[
        F.struct(F.lit(r.name).alias("check_name"), F.col(f"bad_{i}").alias("invalid_count"))
        for i, r in enumerate(rules)
    ])
    t = F.col("total_records")
    return (agg.select("trip_date", "total_records", F.inline(rows))
            .select("trip_date", "check_name", "total_records", "invalid_count",
                    (F.lit(100.0) * (t - F.col("invalid_count")).cast("double") / t.cast("double"))
                    .alias("validity_pct")))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows that occur more than once with every column equal (NULLs equal), with their count.

    One grouping over all columns; the map-side partial aggregate collapses
    copies inside each task before anything is shuffled.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def with_failed_checks(df: DataFrame, fields: list[str] | None = None, rules: list[Rule] | None = None) -> DataFrame:
    """Add ``failed_checks``: the names of all checks a row fails, in report order."""
    failed = [F.when(F.coalesce(c.bad(), F.lit(False)), F.lit(c.name)) for c in checks_for(fields, rules)]
    return df.withColumn("failed_checks", F.array_compact(F.array(*failed)))
