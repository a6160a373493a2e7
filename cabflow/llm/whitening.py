"""Whitening of embedding vectors with an exact covariance.

Vectors are first put on a grid of whole numbers.  Covariances then come from
variances alone: every task adds up the squares of each dimension and of each sum
of two dimensions, and var(a + b) - var(a) - var(b) is twice their covariance.
All sums are exact, so neither the order of the rows nor their number costs
precision.  Values are centred before they are squared: by the whole part of the
mean in the tasks, and by its exact remainder in the end.

Only sums leave the tasks, one for each pair of dimensions, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.tables import saved

GRID = 256  # steps in a unit
COMPONENTS = 4
LARGEST = 1 << 52  # of a grid value
SAFE = 1 << 23  # sums of up to 2^14 squared pair sums of such values fit 64 bits


def grid_values(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and their grid values, one row for each."""
    usable = pc.fill_null(pc.equal(pc.list_value_length(column), width), False).to_numpy(zero_copy_only=False).copy()
    entries = column.filter(pa.array(usable)).flatten()
    entries = pc.fill_null(entries.cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False).reshape(-1, width)
    scaled = np.floor(GRID * entries)
    good = (np.abs(scaled) < LARGEST).all(1)  # false for NaN
    usable[usable] = good
    return usable, scaled[good].astype(np.int64)


def _exact(values: np.ndarray) -> np.ndarray:
    """The values as they are, or as Python's unbounded integers where their squares might not fit 64 bits."""
    return values.astype(object) if np.abs(values).max(initial=0) >= SAFE else values


def _totals(fit: DataFrame, width: int, shape: tuple[int, ...], add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``add(rows)`` over all grid vectors, as Python integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, object)
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, width)
            for first in range(0, len(rows), 1 << 14):
                total = total + add(rows[first:first + (1 << 14)]).astype(object)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array([Decimal(int(t)) for t in total.ravel()], pa.decimal128(38, 0))], names=["place", "total"])

    found = fit.mapInArrow(run, "place long, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total")).collect()
    total = np.zeros(int(np.prod(shape)), object)
    for place, value in found:
        total[place] = int(value)
    return total.reshape(shape)


def pair_squares(rows: np.ndarray) -> np.ndarray:
    """Sums of squares: of each dimension on the diagonal, of each sum of two dimensions above it."""
    rows, width = _exact(rows), rows.shape[1]
    sums = np.zeros((width, width), rows.dtype)
    for k in range(width):
        sums[k, k] = (rows[:, k] ** 2).sum()
        sums[k, k + 1:] = ((rows[:, k + 1:] + rows[:, k:k + 1]) ** 2).sum(0)
    return sums


def exact_covariance(squares: np.ndarray, rest: np.ndarray, n: int) -> np.ndarray:
    """Covariance matrix, each entry rounded once, from :func:`pair_squares` of values whose sums are ``rest``."""
    width = len(rest)
    own = [n * squares[k, k] - rest[k] ** 2 for k in range(width)]  # n^2 times the variance
    found = np.zeros((width, width))
    for a in range(width):
        found[a, a] = own[a] / n ** 2
        for b in range(a + 1, width):
            found[a, b] = found[b, a] = (n * squares[a, b] - (rest[a] + rest[b]) ** 2 - own[a] - own[b]) / (2 * n ** 2)
    return found


def whiten(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each vector's whitened coordinates along the components of largest variance, a row for each.

    Entries c become floor(256 c).  Mean and covariance are those of the distinct vectors, so
    copies don't weigh more.  Gives ``id``, ``component`` (from 1), ``n`` (distinct vectors),
    ``deviation`` (sum over dimensions of (n x - S)^2, exact, where S is the sum of the distinct
    vectors), ``whitened``, ``explained`` (share of the whole variance) and ``identity_error``:
    how far the covariance of the whitened distinct vectors is from the identity at most.

    Vectors that are null, hold null, non-finite or huge entries (from 1.7e13) or don't have the
    most common length (of several, the largest) take no part.  A component without variance has
    no rows, so a table with fewer than two distinct vectors gives none.  Repeated rows are each
    returned; other columns don't matter.
    """
    source = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector"))
    result = f"{id} {vectors.schema[id].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    nothing = vectors.sparkSession.createDataFrame([], result)
    length = source.where("size(vector) > 0").groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return nothing
    width = length["length"]

    def to_grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = grid_values(batch.column(0), width)[1]
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], names=["grid"])

    fit = saved(source.select("vector").mapInArrow(to_grid, "grid binary").distinct(), "distinct-vectors")
    n = fit.count()
    if n < 2:
        return nothing
    sums = _totals(fit, width, (width,), lambda rows: _exact(rows).sum(0))
    middle = np.array([int(s) // n for s in sums], np.int64)
    rest = np.array([int(s) - n * int(m) for s, m in zip(sums, middle)], object)
    covariance = exact_covariance(_totals(fit, width, (width, width), lambda rows: pair_squares(rows - middle)), rest, n)
    variances, directions = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-variances)[:components] if variances[k] > width * np.finfo(float).eps * variances.max()]
    if not order:
        return nothing
    scaled, offset = directions[:, order] / np.sqrt(variances[order]), (rest / n).astype(float)
    explained = variances[order] / np.trace(covariance)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(order), len(order)))
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, width)
            white = (rows - middle - offset) @ scaled
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

    spread = np.zeros(len(order) ** 2)
    for place, value in fit.mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total")).collect():
        spread[place] = value / n
    error = float(np.abs(spread.reshape(len(order), -1) - np.eye(len(order))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, rows = grid_values(batch.column(1), width)
            rows = rows - middle
            squares, mixed = (_exact(rows) ** 2).sum(1).astype(object), (rows * rest).sum(1)  # rest holds Python integers
            deviation = n * n * squares - 2 * n * mixed + int((rest ** 2).sum())
            white = (rows - offset) @ scaled
            times, count = len(order), len(rows)
            ids = batch.column(0).filter(pa.array(usable)).take(pa.array(np.repeat(np.arange(count), times)))
            columns = [ids, pa.array(np.tile(np.arange(1, times + 1, dtype=np.int32), count)), pa.array(np.full(count * times, n)),
                       pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(count), times))),
                       pa.array(white.ravel()), pa.array(np.tile(explained, count)), pa.array(np.full(count * times, error))]
            yield pa.RecordBatch.from_arrays(columns, names=[id, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return source.mapInArrow(project, result)
