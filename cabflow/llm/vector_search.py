"""Nearest vectors by inner product, over balanced posting lists.

Centroids come from a bounded sample that is halved again and again, so that the
posting lists hold about equally many vectors.  Every vector is indexed, those
near a boundary in several lists.  A graph that links neighbouring centroids
finds the lists of a vector.  How many lists a query reads follows from the table
at hand: some queries are compared with all vectors, and all queries read as many
lists as those need to find the share ``RECALL`` of their true neighbours.

Vectors get one more component that gives all the same length, so the largest
inner product is the smallest distance.  Scores are computed on the original
vectors in double precision.  Vectors that are null, zero, of unusual length or
hold null or non-finite components take no part.  Of equal vectors only the
``k`` + 1 with the smallest ids are indexed: ties go to smaller ids, so no others
can be in a result.

A query is first compared with the sampled vectors in the lists that it reads.
What scores less than the ``k`` + 1 best of them can't be in its result, so the
lists return only what scores more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.tables import saved

SAMPLE = 16_384
LIST_SIZE = 256
REPLICAS = 4
REPLICA_RATIO = 1.15
REPLICA_SPREAD = 0.6
RECALL = 0.96
MEASURED = 128
DEGREE = 16
PIECE = 4096


def usable(vector: str, size: int | None = None) -> Column:
    """Whether a vector can take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    good = F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    return F.coalesce(good & (F.size(vector) == size) if size else good, F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(-1, width)


class CentroidGraph:
    """Centroids of balanced clusters with links between neighbours."""

    def __init__(self, sample: np.ndarray, lists: int, square: float):
        self.square = square
        points = self.extended(sample)
        parts = [np.arange(len(points))]
        while 2 * len(parts) <= lists and len(points) >= 4 * len(parts):
            parts = [half for part in parts for half in self._halves(points, part)]
        self.centroids = self._settled(points, parts)
        self.norms = (self.centroids ** 2).sum(1)
        count = len(parts)
        near = []
        for first in range(0, count, 1024):
            apart = self._apart(self.centroids[first:first + 1024], self.centroids, self.norms)
            near.append(np.argsort(apart, axis=1, kind="stable")[:, :DEGREE + 1])
        far = np.random.default_rng(3).integers(0, count, (count, 4))
        self.links = np.concatenate([np.concatenate(near), far], 1)
        self.entries = np.unique(np.linspace(0, count - 1, max(1, int(count ** 0.5))).astype(int))

    def extended(self, vectors: np.ndarray) -> np.ndarray:
        """One more component, so that all have the length of the longest."""
        rest = np.sqrt(np.maximum(self.square - (vectors ** 2).sum(1), 0))
        return np.column_stack([vectors, rest]).astype(np.float32)

    @staticmethod
    def _apart(a: np.ndarray, b: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return np.maximum((a ** 2).sum(1)[:, None] - 2 * a @ b.T + norms, 0)

    @classmethod
    def _settled(cls, points: np.ndarray, parts: list[np.ndarray], turns: int = 6) -> np.ndarray:
        """Centres of the parts after points moved to closer centres; full clusters count as further away."""
        centres, full = np.array([points[p].mean(0) for p in parts]), np.ones(len(parts))
        for _ in range(turns):
            home = np.empty(len(points), np.int64)
            for first in range(0, len(points), 2048):
                apart = cls._apart(points[first:first + 2048], centres, (centres ** 2).sum(1))
                home[first:first + 2048] = (apart * full).argmin(1)
            counts = np.bincount(home, minlength=len(centres))
            sums = np.zeros_like(centres)
            np.add.at(sums, home, points)
            centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
            full = full * np.clip(counts * len(centres) / len(points), 0.5, 2) ** 0.1
        return centres

    @staticmethod
    def _halves(points: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two equally large halves along the line between two centres."""
        own = points[part]
        a = own[((own - own.mean(0)) ** 2).sum(1).argmax()]
        b = own[((own - a) ** 2).sum(1).argmax()]
        for _ in range(4):
            order = np.argsort(own @ (b - a), kind="stable")
            a, b = own[order[:len(order) // 2]].mean(0), own[order[len(order) // 2:]].mean(0)
        return part[order[:len(order) // 2]], part[order[len(order) // 2:]]

    def nearest(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``k`` closest centroids of each vector and their distances, by walking along the links."""
        rows, count = len(vectors), len(self.centroids)
        k = min(k, count)
        line = np.arange(rows)[:, None]
        square = (vectors ** 2).sum(1)[:, None]
        distance = np.full((rows, count), np.inf, np.float32)
        opened = np.zeros((rows, count), bool)
        distance[:, self.entries] = self._apart(vectors, self.centroids[self.entries], self.norms[self.entries])
        while True:
            beam = np.argpartition(distance, k - 1, axis=1)[:, :k]
            waits = np.where(opened[line, beam], np.inf, distance[line, beam])
            some = np.argsort(waits, axis=1)[:, :4]
            go = np.isfinite(np.take_along_axis(waits, some, 1))
            if not go.any():
                break
            some = np.take_along_axis(beam, some, 1)
            at, which = np.nonzero(go)
            opened[at, some[at, which]] = True
            to = self.links[some[at, which]]
            at = np.repeat(at, to.shape[1])
            to = to.ravel()
            new = ~np.isfinite(distance[at, to])
            at, to = at[new], to[new]
            distance[at, to] = np.maximum(square[at, 0] + self.norms[to] - 2 * np.einsum("ij,ij->i", vectors[at], self.centroids[to]), 0)
        own = distance[line, beam]
        order = np.argsort(own, axis=1, kind="stable")
        return np.take_along_axis(beam, order, 1), np.sqrt(np.take_along_axis(own, order, 1))

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Which of the closest lists hold each vector, as (row, list) pairs.

        A further list must be nearly as close, and not too close to the lists that hold the vector already.
        """
        found, apart = self.nearest(vectors, 2 * REPLICAS)
        chosen = np.zeros(found.shape, bool)
        chosen[:, 0] = True
        for j in range(1, found.shape[1]):
            between = np.sqrt(((self.centroids[found[:, :j]] - self.centroids[found[:, j]][:, None]) ** 2).sum(2))
            apartness = np.where(chosen[:, :j], between, np.inf).min(1)
            chosen[:, j] = (apart[:, j] <= REPLICA_RATIO * apart[:, 0]) & (apartness > REPLICA_SPREAD * apart[:, j]) & (chosen.sum(1) < REPLICAS)
        row, at = np.nonzero(chosen)
        return np.stack([row, found[row, at]])

    def probes(self, queries: np.ndarray, lists: int) -> np.ndarray:
        """The closest ``lists`` lists of each query, as (row, list) pairs."""
        found, _ = self.nearest(self.flat(queries), lists)
        return np.stack([np.repeat(np.arange(len(found)), found.shape[1]), found.ravel()])

    def places(self, queries: np.ndarray) -> np.ndarray:
        """For each query and list, how many lists are closer."""
        order = np.argsort(self._apart(self.flat(queries), self.centroids, self.norms), axis=1, kind="stable")
        return np.argsort(order, axis=1).astype(np.int32)

    @staticmethod
    def flat(queries: np.ndarray) -> np.ndarray:
        """Queries have nothing in the added component."""
        return np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)


def _lists_to_read(placed: DataFrame, asking: DataFrame, graph: CentroidGraph, width: int, k: int) -> int:
    """How many lists queries must read to find the share ``RECALL`` of their ``k`` nearest, by comparing some with all vectors."""
    drawn = asking.orderBy(F.xxhash64("id", F.lit(7)), "id").limit(MEASURED).select("id", "vector").toArrow()
    if not drawn.num_rows:
        return 1
    asked, wanted = drawn["id"].to_numpy(), _matrix(drawn["vector"], width)
    places, most = graph.places(wanted), REPLICAS * k  # a vector stands in so many lists at most

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, ids, place = np.zeros((len(asked), 0)), np.zeros((len(asked), 0), np.int64), np.zeros((len(asked), 0), np.int32)
        for batch in batches:
            own = np.broadcast_to(batch.column(0).to_numpy(), (len(asked), batch.num_rows))
            now = np.where(own == asked[:, None], -np.inf, wanted @ _matrix(batch.column(1), width).T)
            score, ids, place = np.hstack([score, now]), np.hstack([ids, own]), np.hstack([place, places[:, batch.column(2).to_numpy()]])
            if score.shape[1] > most:
                best = np.argpartition(-score, most - 1, axis=1)[:, :most]
                score, ids, place = (np.take_along_axis(x, best, 1) for x in (score, ids, place))
        ends = pa.array(np.arange(len(asked) + 1) * score.shape[1], pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(asked), dtype=np.int32)), *(pa.ListArray.from_arrays(ends, pa.array(x.ravel())) for x in (score, ids, place))],
                                         names=["query", "scores", "ids", "places"])

    def needed(table: pa.Table) -> pa.Table:
        score, ids, place = (np.concatenate([c.flatten().to_numpy() for c in table[name].chunks]) for name in ("scores", "ids", "places"))
        order = np.lexsort((place, ids))
        order = order[np.isfinite(score[order])]
        order = order[np.unique(ids[order], return_index=True)[1]]  # the closest list of each vector
        return pa.table({"lists": pa.array(place[order[np.lexsort((ids[order], -score[order]))[:k]]] + 1, pa.int32())})

    rows = (placed.select("id", "vector", "list").mapInArrow(compare, "query int, scores array<double>, ids array<long>, places array<int>")
            .groupBy("query").applyInArrow(needed, "lists int").toArrow())
    return int(np.quantile(rows["lists"].to_numpy(), RECALL, method="higher")) if rows.num_rows else 1


def _listed(vectors: DataFrame, graph: CentroidGraph, width: int) -> DataFrame:
    """``id``, ``vector`` and ``list`` for each list that holds a vector."""
    kind = vectors.schema["vector"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                part = batch.slice(first, 1024)
                row, home = graph.homes(graph.extended(_matrix(part.column(1), width)))
                part = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(home.astype(np.int32))], names=["id", "vector", "list"])

    return vectors.select("id", "vector").mapInArrow(run, f"id long, vector {kind}, list int")


def _with_floors(queries: DataFrame, graph: CentroidGraph, width: int, probes: int, sample: pa.Table, k: int) -> DataFrame:
    """``queries`` with their ``lists`` and a ``floor``: the ``k``-th best score among sampled rows of those lists.

    ``sample`` has ``vector`` and ``list``, each vector once.
    """
    kind = queries.schema["vector"].dataType.simpleString()
    points, home = _matrix(sample["vector"], width), sample["list"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 128):
                part = batch.slice(first, 128)
                own = _matrix(part.column(1), width)
                row, lists = graph.probes(own, probes)
                reads = np.zeros((len(own), len(graph.centroids)), bool)
                reads[row, lists] = True
                floor = np.full(len(own), -np.inf)
                if len(points) >= k:
                    floor = np.partition(np.where(reads[:, home], own @ points.T, -np.inf), -k, axis=1)[:, -k]
                ends = pa.array(np.searchsorted(row, np.arange(len(own) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, pa.array(lists.astype(np.int32))), pa.array(floor)],
                                                 names=["id", "vector", "lists", "floor"])

    return queries.select("id", "vector").mapInArrow(run, f"id long, vector {kind}, lists array<int>, floor double")


def _best(vectors: pa.Table, queries: pa.Table, width: int, k: int) -> pa.Table:
    """The ``k`` best of a piece of a list for each query, ties to smaller ids, without those below the query's floor."""
    names, found = ["query", "id", "score"], []
    if vectors.num_rows and queries.num_rows:
        vectors = vectors.sort_by("id")
        ids, own = vectors["id"].to_numpy(), _matrix(vectors["vector"], width)
        asked = queries["id"].to_numpy()
        for first in range(0, len(asked), 512):
            wanted = _matrix(queries["vector"].slice(first, 512), width)
            rough = wanted @ own.T
            limit = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            limit = np.maximum(limit, queries["floor"].slice(first, 512).to_numpy())
            row, at = np.nonzero(rough >= limit[:, None] - 1e-9 * (1 + np.abs(limit[:, None])))
            score = (wanted[row] * own[at]).sum(1)  # in one order for all, so that equal vectors score equal
            order = np.lexsort((at, -score, row))
            row, at, score = row[order], at[order], score[order]
            keep = np.arange(len(row)) - np.searchsorted(row, row) < k
            found.append((asked[first + row[keep]], ids[at[keep]], score[keep]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table([pa.array(c) for c in columns], names=names)


def nearest_vectors(vectors: DataFrame, queries: Column, id: str = "vec_id", vector: str = "embedding", k: int = 20,
                    sample: int = SAMPLE, list_size: int = LIST_SIZE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest found for every row where ``queries`` is true."""
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & usable("vector"))
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths[0] if widths else 1
    rows = rows.where(F.size("vector") == width)
    equal = Window.partitionBy("vector").orderBy("id")
    indexed = saved(rows.select("id", "vector").distinct().withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    count, longest = indexed.agg(F.count("*"), F.max(square)).first()
    drawn = indexed.orderBy(F.xxhash64("id", F.lit(5)), "id").limit(sample).select("vector").toArrow()
    points = _matrix(drawn["vector"], width) if count else np.zeros((1, width))
    graph = CentroidGraph(points, min(max(count // list_size, 1), max(sample // 16, 1)), longest or 0.0)

    placed = saved(_listed(indexed, graph, width), "posting-lists")
    pieces = placed.groupBy("list").agg(F.ceil(F.count("*") / PIECE).cast("int").alias("pieces"))  # one row for each centroid
    held = placed.join(F.broadcast(pieces), "list").select("id", "vector", "list", F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int").alias("piece"))
    asking = saved(rows.where("asks").groupBy("vector").agg(F.min("id").alias("id")), "queries")
    known = placed.orderBy(F.xxhash64("id", F.lit(5)), "id", "list").limit(sample).select("id", "vector", "list").toArrow()
    known = known.take(np.unique(known["id"].to_numpy(), return_index=True)[1])
    probing = (_with_floors(asking, graph, width, _lists_to_read(placed, asking, graph, width, k), known, k + 1)
               .select("id", "vector", "floor", F.explode("lists").alias("list")).join(F.broadcast(pieces), "list")
               .select("id", "vector", "floor", "list", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece")))
    found = (held.groupBy("list", "piece").cogroup(probing.groupBy("list", "piece"))
             .applyInArrow(lambda a, b: _best(a, b, width, k + 1), "query long, id long, score double").distinct())
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    # equal queries share one search; each leaves itself out
    members = rows.where("asks").select("vector", F.col("id").alias("query_id")).distinct().join(asking.withColumnRenamed("id", "query"), "vector").select("query_id", "query")
    own = best.join(members, "query").where("id != query_id").withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("place")))
    return own.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
