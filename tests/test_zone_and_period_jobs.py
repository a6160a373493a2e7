"""Demand shifts, zone groups, silences and period reports against plain Python."""

import bisect
import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from cabflow.jobs import demand, landed, streams
from cabflow.operators.messages import decode_messages
from cabflow.operators.zone_patterns import best_runs, demand_shifts
from tests.helpers import duck


def _all_cuts(days, shortest):
    for number in range(days // shortest):
        for cut in combinations(range(shortest, days), number):
            ends = [0, *cut, days]
            if all(b - a >= shortest for a, b in zip(ends, ends[1:])):
                yield [0, *cut]


def test_best_runs_against_all_cuts():
    rng = np.random.default_rng(1)
    for _ in range(30):
        counts = np.repeat(rng.integers(0, 9, 4), 4) + rng.integers(0, 3, 16)
        price = 0.1 * ((counts - counts.mean()) ** 2).sum()
        cost = lambda starts: sum(((run - run.mean()) ** 2).sum() + price for run in np.split(counts, starts[1:]))
        assert cost(best_runs(counts, 3, 0.1)) == pytest.approx(min(cost(s) for s in _all_cuts(16, 3)))
    assert best_runs(np.full(30, 4), 7, 0.1) == [0]


def test_a_zone_that_doubles(spark):
    first = dt.date(2024, 1, 1)
    rows = [(3, dt.datetime(2024, 1, 1, 23) + dt.timedelta(days=d)) for d in range(30) for _ in range(2 if d < 10 else 4)] + [(None, dt.datetime(2024, 1, 5)), (4, None), (5, dt.datetime(2023, 12, 31))]
    got = demand_shifts(spark.createDataFrame(rows, "pickup_location_id int, pickup_datetime timestamp_ntz"), first, dt.date(2024, 1, 30)).orderBy("first_date").collect()
    assert [tuple(r) for r in got] == [(3, first, dt.date(2024, 1, 10), 2.0, None), (3, dt.date(2024, 1, 11), dt.date(2024, 1, 30), 4.0, 2.0)]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_zone_groups_reach_the_score_of_greedy_merging(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    pairs = duck(folder).execute("""SELECT least(PULocationID, DOLocationID), greatest(PULocationID, DOLocationID), count(*) FROM trip_records
        WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0 AND PULocationID <> DOLocationID GROUP BY 1, 2""").fetchall()
    ties, strength = {(a, b): n for a, b, n in pairs}, Counter()
    for (a, b), n in ties.items():
        strength.update({a: n, b: n})
    everything = sum(strength.values())

    def score(groups):
        inside, size = Counter(), Counter()
        for (a, b), n in ties.items():
            inside[groups[a]] += n * (groups[a] == groups[b])
        for zone, n in strength.items():
            size[groups[zone]] += n
        return sum(2 * inside[g] / everything - (size[g] / everything) ** 2 for g in size)

    between, size, groups = Counter(ties), dict(strength), {z: z for z in strength}
    while True:
        gain, a, b = max(((n * everything - size[a] * size[b], -a, -b) for (a, b), n in between.items()), default=(0, 0, 0))
        if gain <= 0:
            break
        a, b = -a, -b
        groups = {z: a if g == b else g for z, g in groups.items()}
        size[a] += size.pop(b)
        moved = Counter()
        for (x, y), n in between.items():
            x, y = sorted((a if x == b else x, a if y == b else y))
            if x != y:
                moved[x, y] += n
        between = moved
    found = {r["location_id"]: r["group_id"] for r in demand.zone_groups(spark, folder).collect()}
    assert set(found) == set(strength) and all(found[g] == g <= z for z, g in found.items())
    assert score(found) >= 0.99 * score(groups)


def test_silences_against_sorted_messages(spark, odd_dir):
    limit = dt.timedelta(minutes=10)
    records = spark.read.parquet(f"{odd_dir}/trip_messages.parquet")
    sent = defaultdict(set)
    for vendor, at in decode_messages(records).filter("accepted AND msg.vendor_id IS NOT NULL").selectExpr("int(msg.vendor_id)", "timestamp").collect():
        sent[vendor].add(at)
    end = records.agg({"timestamp": "max"}).first()[0]
    want = set()
    for vendor, times in sent.items():
        times = sorted(times)
        want |= {(vendor, a, a + limit, b) for a, b in zip(times, times[1:]) if b - a > limit}
        want |= {(vendor, times[-1], times[-1] + limit, None)} if end - times[-1] > limit else set()
    got = [tuple(r) for r in streams.silent_vendors(spark, odd_dir, limit).collect()]
    assert set(got) == want and len(got) == len(want) > 0


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_period_report_within_its_bounds(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    rows = duck(folder).execute("SELECT CAST(pickup_datetime AS DATE), borough, total_amount, pickup_location_id, dropoff_location_id FROM landed_trips WHERE pickup_datetime IS NOT NULL").fetchall()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in landed.any_period_report(spark, folder).collect()}
    groups = defaultdict(list)
    for row in rows:
        for first, last in landed.PERIODS:
            if first <= row[0] <= last:
                groups[first, last, row[1]].append(row[2:])
    assert set(got) == set(groups)
    for key, members in groups.items():
        trips, median, high, routes = got[key]
        totals = sorted(t for t, _, _ in members if t is not None and t == t)
        distinct = len({(a, b) for _, a, b in members if a is not None and b is not None})
        assert trips == len(members) and abs(routes - distinct) <= 0.05 * distinct
        for value, below, above in ((median, 0.49, 0.49), (high, 0.89, 0.09)):
            assert (value is None) == (not totals)
            if totals:
                assert bisect.bisect_right(totals, value) >= below * len(totals) and len(totals) - bisect.bisect_left(totals, value) >= above * len(totals)
