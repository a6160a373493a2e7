"""Shards of nearly equal size by sampled splitters.

Records are ordered by a hash of their key.  A sample drawn in proportion to
size gives boundaries that cut this order into ranges of like size; ranges that
turn out overfull get further boundaries.  Running sums inside the ranges then
place every record exactly, so shard sizes differ by about one record at most.
Records with equal keys are neighbours in the order; a large group of them is
cut like any other stretch, since each record also has a number of its own.

Null keys are a key like any other, a null size counts as 0, and an empty table
gives an empty result.  ``shard`` and ``slot`` replace input columns of those names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.tables import saved

SAMPLES_PER_RANGE = 32
OVERFULL = 2.0


def _hex(value: Column) -> Column:
    return F.lpad(F.hex(value), 16, "0")


def _range_number(place: Column, splitters: list[str]) -> Column:
    """How many splitters are at or before ``place``; first among every so many, then among those between."""
    if not splitters:
        return F.lit(0)
    step = max(1, int(len(splitters) ** 0.5))
    groups = [splitters[k:k + step] for k in range(0, len(splitters), step)]
    before = F.size(F.filter(F.split(F.lit(",".join(g[0] for g in groups)), ","), lambda s: s <= place))
    group = F.element_at(F.split(F.lit(";".join(",".join(g) for g in groups)), ";"), F.greatest(before, F.lit(1)))
    return F.greatest((before - 1) * step, F.lit(0)) + F.size(F.filter(F.split(group, ","), lambda s: s <= place))


def _by_number(values: list[int], number: Column) -> Column:
    return F.element_at(F.split(F.lit(",".join(map(str, values))), ","), number + 1).cast("long")


def _draw(records: DataFrame, total: int, wanted: int, seed: int) -> list[tuple[str, float]]:
    """About ``wanted`` places with the bytes each stands for; the chance of a record is its share of the bytes."""
    chance = F.abs(F.xxhash64("_place", F.lit(seed)) % 1_000_003) / 1_000_003
    rows = records.where(chance < F.col("_size") * wanted / total).select("_place", "_size").collect()
    return sorted((r[0], max(r[1], total / wanted)) for r in rows)


def _quantiles(sample: list[tuple[str, float]], parts: int) -> list[str]:
    whole, run, cuts = sum(w for _, w in sample), 0.0, []
    for place, weight in sample:
        if run >= (len(cuts) + 1) * whole / parts:
            cuts.append(place)
        run += weight
    return cuts


def shard_by_size(records: DataFrame, key: list[str], size: str, shards: int = 8, ranges: int = 128) -> DataFrame:
    """``records`` plus ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    ``ranges`` bounds the rows one task sorts; raise it with the table, to about
    one for every million records.
    """
    kept = [c for c in records.columns if c not in ("shard", "slot")]
    placed = saved(records.select(*kept, F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_size"),
                                  F.concat(_hex(F.xxhash64(*key)), _hex(F.monotonically_increasing_id())).alias("_place")), "sharding")
    total = placed.agg(F.sum("_size")).first()[0] or 0
    cuts = _quantiles(_draw(placed, total, ranges * SAMPLES_PER_RANGE, 1), ranges) if total else []
    for seed in range(2, 6):
        numbered = placed.withColumn("_range", _range_number(F.col("_place"), cuts))
        found = {r["_range"]: r for r in numbered.groupBy("_range").agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows")).collect()}
        limit = OVERFULL * total / ranges
        full = {k: r["bytes"] for k, r in found.items() if r["bytes"] > limit and r["rows"] > 1}
        if not full:
            break
        inside = numbered.where(F.col("_range").isin(list(full)))
        edges = ["", *cuts, "~"]
        sample = _draw(inside, sum(full.values()), len(full) * SAMPLES_PER_RANGE, seed)
        more = [c for k, held in full.items()
                for c in _quantiles([s for s in sample if edges[k] <= s[0] < edges[k + 1]], int(2 * held / limit) + 1)]
        if not set(more) - set(cuts):
            break
        cuts = sorted({*cuts, *more})
    numbered = placed.withColumn("_range", _range_number(F.col("_place"), cuts))
    found = {r[0]: (r[1], r[2]) for r in numbered.groupBy("_range").agg(F.sum("_size"), F.count("*")).collect()}
    bytes_before, rows_before = [0], [0]
    for k in range(len(cuts)):
        held, rows = found.get(k, (0, 0))
        bytes_before.append(bytes_before[-1] + held)
        rows_before.append(rows_before[-1] + rows)

    inside = Window.partitionBy("_range").orderBy("_place")
    middle = _by_number(bytes_before, F.col("_range")) + F.sum("_size").over(inside) - F.col("_size") / 2
    row = _by_number(rows_before, F.col("_range")) + F.row_number().over(inside) - 1
    sharded = numbered.withColumns({"_row": row, "shard": F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int")})
    begins = sharded.groupBy("shard").agg(F.min("_row").alias("_begin"))
    return (sharded.join(F.broadcast(begins), "shard")  # as many rows as shards
            .select(*kept, "shard", (F.col("_row") - F.col("_begin")).alias("slot")))
