"""Exact money arithmetic on top of double columns.

Trip amounts are stored as doubles.  Summing doubles gives results that depend
on the order rows meet in a task, so two runs of one job could disagree in the
last digits.  Sums here go through a wide decimal, which is exact and order-free,
and means divide that exact sum by the count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision and scale used for exact sums: 20 integer digits, 8 fractional.
SUM_TYPE = "decimal(28,8)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column as a double; NULL if all NULL.

    Amounts that fit the decimal are summed exactly.  NaN, infinities and
    amounts beyond it are added as doubles, so every value counts.
    """
    x = _col(c)
    fits = x.try_cast(SUM_TYPE)
    exact, rest = F.sum(fits).cast("double"), F.sum(F.when(fits.isNull(), x.cast("double")))
    return F.when(rest.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + rest)


def exact_mean(c: Column | str) -> Column:
    """Mean over non-NULL values, from the exact sum; NULL if all NULL."""
    x = _col(c)
    return F.try_divide(exact_sum(x), F.count(x).cast("double"))


def mean_half_up(c: Column | str, digits: int = 2) -> Column:
    """Mean of the non-NULL values, rounded half up to ``digits`` decimals without passing through a double.

    1.00 and 1.01 give 1.01, though no double equals their mean.  If a value
    lies beyond the exact sum's range (NaN too), the mean stays as it is.
    """
    x = _col(c)
    fits = x.try_cast(SUM_TYPE)
    unit = 10 ** (8 - digits)  # one step of the result, in the sum's last digit
    total = (F.sum(fits) * F.lit(10 ** 8)).cast("decimal(38,0)")
    count = F.count(fits).cast("decimal(20,0)")
    raised, step = total * 2 + count * unit, count * (2 * unit)
    steps = F.floor((raised - F.pmod(raised, step)) / step)
    exact = F.when(count > 0, steps.cast("double") / F.lit(float(10 ** digits)))
    return F.when(F.count(x) == F.count(fits), exact).otherwise(exact_mean(x))


def round_half_up(c: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves upward: floor(x * 10^d + 0.5) / 10^d."""
    scale = float(10 ** digits)
    return F.floor(_col(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def pct_half_up(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole rounded half up to 2 decimals, in integer arithmetic.

    Both arguments are counts.  The result is 0 when ``whole`` is 0.
    """
    p = _col(part).cast("bigint")
    w = _col(whole).cast("bigint")
    hundredths = F.floor((p * F.lit(20000) + w) / (w * F.lit(2)))
    return F.when(w > 0, hundredths.cast("double") / F.lit(100.0)).otherwise(F.lit(0.0))


def pct(part: Column | str, whole: Column | str) -> Column:
    """Unrounded 100 * part / whole as a double; 0 when ``whole`` is 0."""
    w = _col(whole).cast("double")
    return F.when(w > 0, F.lit(100.0) * _col(part).cast("double") / w).otherwise(F.lit(0.0))
