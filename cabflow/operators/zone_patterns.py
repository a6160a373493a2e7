"""Patterns of whole zones: dates on which demand moved to a new level, and zones that trade trips.

Trips are reduced in Spark to counts per zone and date, or per pair of zones.  What
is left has a fixed size (dates of one zone; pairs of the zones on the map) and is
worked out in one piece.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_runs(counts: np.ndarray, shortest: int, price: float) -> list[int]:
    """Where to cut ``counts`` so that the squared errors of all runs plus a price for each are least.

    The price is a share of the error of all counts in one run.  Gives the start of
    every run; of equally good cuts, one with the fewest runs.
    """
    sums, squares = (np.append(0, np.cumsum(c)) for c in (counts, counts ** 2))
    error = lambda a, b: squares[b] - squares[a] - (sums[b] - sums[a]) ** 2 / (b - a)
    days = len(counts)
    whole = error(0, days)
    near = 1e-9 * max(whole, 1.0)  # closer sums count as equal
    best: list[tuple[float, int, int]] = [(0.0, 0, -1)] + [(np.inf, 0, -1)] * days  # cost, runs and start of the last run, by end
    for end in range(shortest, days + 1):
        for start in range(end - shortest + 1):
            cost, runs = best[start][0] + error(start, end) + price * whole, best[start][1] + 1
            if cost < best[end][0] - near or (cost <= best[end][0] + near and runs < best[end][1]):
                best[end] = cost, runs, start
    starts, end = [], days
    while end > 0:
        end = best[end][2]
        starts.append(end)
    return starts[::-1]


def demand_shifts(trips: DataFrame, first: dt.date, last: dt.date, shortest: int = 7, price: float = 0.1) -> DataFrame:
    """Runs of dates with a steady number of daily pickups, per zone with pickups between ``first`` and ``last``.

    ``shift`` is how far a run's mean lies from that of the run before.  Dates
    without pickups count as 0.  A period shorter than ``shortest`` days has no runs.
    """
    date, days = F.to_date("pickup_datetime"), (last - first).days + 1
    daily = (trips.filter(F.col("pickup_location_id").isNotNull() & date.between(F.lit(first), F.lit(last)))
             .groupBy(F.col("pickup_location_id").alias("location_id"), F.date_diff(date, F.lit(first)).alias("day"))
             .agg(F.count(F.lit(1)).alias("pickups")))

    def runs(zone: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days)
        counts[zone["day"]] = zone["pickups"]
        starts = best_runs(counts, shortest, price) if days >= shortest else []
        ends = [*starts[1:], days]
        means = pd.Series([counts[a:b].mean() for a, b in zip(starts, ends)], dtype=float)
        at = lambda day: first + dt.timedelta(days=day)
        return pd.DataFrame({"location_id": zone["location_id"].iloc[0], "first_date": [at(a) for a in starts],
                             "last_date": [at(b - 1) for _, b in zip(starts, ends)], "mean_pickups": means, "shift": means.diff()})

    found = daily.groupBy("location_id").applyInPandas(runs, "location_id int, first_date date, last_date date, mean_pickups double, shift double")
    return found.withColumn("shift", F.nanvl("shift", F.lit(None).cast("double")))


def merge_groups(ties: np.ndarray) -> np.ndarray:
    """Group of each place, named by its first member, after merging whichever two groups raise the score most.

    ``ties`` is symmetric with an empty diagonal.  A group scores by how far the
    trips within it exceed those expected from the strengths of its members.
    """
    ties = ties.astype(float)
    strength, everything = ties.sum(1), ties.sum()
    group, alive = np.arange(len(ties)), np.triu(np.ones(ties.shape, bool), 1)
    while alive.any():
        gain = np.where(alive, ties * everything - np.outer(strength, strength), -np.inf)
        a, b = np.unravel_index(np.argmax(gain), gain.shape)
        if gain[a, b] <= 0:
            break
        group[group == b] = a
        ties[a] += ties[b]
        ties[:, a] += ties[:, b]
        strength[a] += strength[b]
        alive[b] = alive[:, b] = False
    return group


def zone_groups(trips: DataFrame) -> DataFrame:
    """Groups of zones with more trips between them than their sizes explain; ``group_id`` is the lowest zone.

    Only the counts per pair of zones leave Spark's tasks: the map has a few hundred zones.
    """
    a, b = F.col("pickup_location_id"), F.col("dropoff_location_id")
    pairs = (trips.filter(a != b).groupBy(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
             .agg(F.count(F.lit(1)).alias("trips")).toPandas())
    zones = np.unique(pairs[["a", "b"]].to_numpy(dtype=int))
    ties = np.zeros((len(zones), len(zones)))
    ties[np.searchsorted(zones, pairs["a"]), np.searchsorted(zones, pairs["b"])] = pairs["trips"]
    groups = zones[merge_groups(ties + ties.T)] if len(zones) else zones
    return trips.sparkSession.createDataFrame(list(zip(zones.tolist(), groups.tolist())), "location_id int, group_id int")
