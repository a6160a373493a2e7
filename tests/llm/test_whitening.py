"""Whitened vectors against exact fractions and NumPy on made-up rows."""

from fractions import Fraction
from math import floor, inf, nan

import numpy as np
import pytest

from cabflow.llm.whitening import whiten


def plain(rows, components=4):
    """Usable ids, grid vectors, exact deviation of each, variances and directions."""
    usable = [(i, [floor(256 * c) for c in v]) for i, v in rows if v and len(v) == 3 and all(c is not None and abs(c) < 1e13 for c in v)]
    fit = sorted({tuple(x) for _, x in usable})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = [[Fraction(x) - Fraction(s, n) for x, s in zip(row, sums)] for row in fit]
    covariance = np.array([[float(sum(r[a] * r[b] for r in centred) / n) for b in range(3)] for a in range(3)])
    values, directions = np.linalg.eigh(covariance)
    deviation = [sum((n * x - s) ** 2 for x, s in zip(row, sums)) for _, row in usable]
    white = np.array([[float(x - Fraction(s, n)) for x, s in zip(row, sums)] for _, row in usable]) @ directions / np.sqrt(values)
    return [i for i, _ in usable], n, deviation, values[::-1], white[:, ::-1]


@pytest.mark.parametrize("scale", [1.0, 3e5])
def test_matches_exact_fractions(spark, scale):
    random = np.random.default_rng(5)
    rows = [(k, (random.normal(size=3) * [1, 2, 5] * scale + 7).tolist()) for k in range(60)]
    rows += [(60, rows[0][1]), (61, None), (62, [1.0, None, 2.0]), (63, [1.0, nan, 2.0]), (64, [inf, 0.0, 0.0]), (65, []), (66, [1.0, 2.0]), (67, [1e30, 0.0, 0.0]), (0, rows[0][1]), (None, rows[3][1])]
    got = whiten(spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, n int")).collect()
    ids, n, deviation, values, white = plain(rows)
    assert {(r["n"]) for r in got} == {n} and n == 60
    key = lambda t: (t[0] is None, t[0] or 0, t[1])
    found = sorted(((r["vec_id"], r["component"], int(r["deviation"]), r["whitened"], r["explained"]) for r in got), key=key)
    want = sorted(((i, c + 1, d, w[c], values[c] / values.sum()) for i, d, w in zip(ids, deviation, white) for c in range(3)), key=key)
    assert [f[:3] for f in found] == [w[:3] for w in want]
    for component in (1, 2, 3):
        a, b = (np.array([r[3] for r in rows if r[1] == component]) for rows in (found, want))
        assert np.allclose(a, b, rtol=1e-9) or np.allclose(a, -b, rtol=1e-9)
    assert [f[4] for f in found] == pytest.approx([w[4] for w in want], rel=1e-9)
    assert max(r["identity_error"] for r in got) < 1e-9


def test_too_little_variance_gives_no_rows(spark):
    kind = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], kind)).count() == 0
    assert whiten(spark.createDataFrame([(1, None), (2, [])], kind)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], kind)).count() == 0
    flat = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], kind)).collect()
    assert sorted((r["vec_id"], r["component"], abs(r["whitened"])) for r in flat) == [(1, 1, 1.0), (2, 1, 1.0)]
