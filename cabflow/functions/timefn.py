"""Zone-less time helpers.

Trip times are ``timestamp_ntz``: wall-clock readings with no zone.  Spark's
``date_trunc`` and ``date_format`` pass through the session time zone, so under a
daylight-saving zone 02:30 on a spring-forward day would move to 03:00.  The
helpers here use ``window``, microsecond arithmetic from a zone-less epoch,
``hour``, ``to_date`` and ``make_date``, which read the wall clock as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate(c: Column | str, micros: int) -> Column:
    """The time rounded down to a multiple of ``micros`` since the epoch (wall clock)."""
    x = _col(c)
    return F.timestamp_add("MICROSECOND", -F.pmod(epoch_micros(x), F.lit(micros)), x)


def hour_start(c: Column | str) -> Column:
    """The clock hour containing the time; NULL for a NULL time.

    A tumbling ``window`` start: zone-less and the fastest form, but Spark
    allows one window per projection; use :func:`truncate` for a second bucket.
    """
    return F.window(_col(c), "1 hour").start


def minute_start(c: Column | str) -> Column:
    """The minute containing the time; NULL for a NULL time (see :func:`hour_start`)."""
    return F.window(_col(c), "1 minute").start


def month_start(c: Column | str) -> Column:
    """First day of the time's month as a date."""
    x = _col(c)
    return F.make_date(F.year(x), F.month(x), F.lit(1))


def parse_iso(c: Column | str) -> Column:
    """ISO text (``T`` or space separator) to ``timestamp_ntz``; NULL if unparseable."""
    return _col(c).try_cast("timestamp_ntz")


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00, reading the zone-less time as UTC."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), _col(c))


def epoch_seconds_text(c: Column | str) -> Column:
    """Epoch seconds as decimal text with at least one fractional digit.

    ``1704067200.0`` for a whole second, ``1704067200.5`` for half past; trailing
    fractional zeros are dropped and no exponent is ever used.
    """
    micros = epoch_micros(c)
    mag = F.abs(micros)
    whole = F.floor(mag / F.lit(1000000)).cast("bigint").cast("string")
    rest = mag % F.lit(1000000)
    frac = F.when(rest == 0, F.lit("0")).otherwise(
        F.rtrim(F.lpad(rest.cast("string"), 6, "0"), F.lit("0")))
    sign = F.when(micros < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(micros.isNotNull(), F.concat(sign, whole, F.lit("."), frac))


def iso_text(c: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` with fractional seconds only when non-zero."""
    return F.translate(_col(c).cast("string"), " ", "T")


def add_seconds(c: Column | str, seconds: Column | str) -> Column:
    """Zone-less time plus a whole number of seconds."""
    return F.timestamp_add("SECOND", _col(seconds), _col(c))
