"""Calendar labels of instants that never depend on the session time zone.

Feature times are instants (Spark ``timestamp``).  ``date_format`` on such a
column follows ``spark.sql.session.timeZone``, so a job's days would move with
the cluster's setting.  These helpers go through the epoch instead: the UTC
day is ``floor(micros / 86_400_000_000)`` as a ``date``, and other zones go
through ``convert_timezone`` on the UTC wall clock, which is exact across
daylight-saving changes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, as a ``date``."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(float(MICROS_PER_DAY)))
    # floor of the double quotient is exact for any instant within +-140,000 years
    exact = F.when(
        micros < days * F.lit(MICROS_PER_DAY), days - 1
    ).otherwise(days)
    return F.date_from_unix_date(exact.cast("int"))


def utc_wallclock(ts) -> Column:
    """The UTC wall-clock reading of an instant as a ``timestamp_ntz``."""
    t = _col(ts)
    day = utc_date(t)
    micros_of_day = F.unix_micros(t) - F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)
    midnight = day.cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros_of_day, midnight)


def local_date(ts, tz: str) -> Column:
    """The calendar date of an instant in the named time zone, as a ``date``."""
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return utc_date(ts)
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wallclock(ts))
    return F.to_date(local)


def day_text(ts, tz: str = "UTC") -> Column:
    """The calendar day of an instant as ``yyyyMMdd`` text in the zone ``tz``."""
    return F.date_format(local_date(ts, tz), "yyyyMMdd")


def month_text(ts, tz: str = "UTC") -> Column:
    """The calendar month of an instant as ``yyyyMM`` text in the zone ``tz``."""
    return F.date_format(local_date(ts, tz), "yyyyMM")


def instant(value: datetime | str) -> Column:
    """A timestamp literal for an aware ``datetime`` or an ISO-8601 text with
    an offset; the value folds to a constant, so comparisons with it reach the
    Parquet scan."""
    if isinstance(value, datetime):
        if value.tzinfo is None:
            raise ValueError("instants must carry a time zone")
        text = value.isoformat()
    else:
        text = value
    return F.lit(text).cast("timestamp")


def micros_between(later, earlier) -> Column:
    """``later - earlier`` in microseconds, as a long."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
