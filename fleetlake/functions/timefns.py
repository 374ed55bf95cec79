"""UTC calendar arithmetic that does not depend on the session time zone.

Spark's date and hour functions follow ``spark.sql.session.timeZone``. The
jobs report UTC days and hours whatever the session says, so they truncate
the epoch count of microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_truncate(ts: Column | str, micros: int) -> Column:
    """The instant ``ts`` rounded down to a whole multiple of ``micros`` since the epoch."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(micros)))


def utc_hour(ts: Column | str) -> Column:
    """The start of the UTC hour holding ``ts``."""
    return utc_truncate(ts, MICROS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts`` (NULL for NULL)."""
    m = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, fractional."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def bucket_of(ts: Column | str, micros: int) -> Column:
    """Index of the epoch-aligned bucket of width ``micros`` holding ``ts``."""
    m = F.unix_micros(_col(ts))
    return ((m - F.pmod(m, F.lit(micros))) / F.lit(micros)).cast("long")


def utc_wall_clock(ntz: Column | str) -> Column:
    """A zone-less timestamp read as UTC wall-clock time, as an instant."""
    c = _col(ntz)
    micros = F.second(c).cast("long") * F.lit(1_000_000) + F.date_format(c, "SSSSSS").cast("long")
    sec = (micros.cast("decimal(10,0)") / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), sec, F.lit("UTC"))
