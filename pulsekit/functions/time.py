"""Calendar and fifteen-minute bucket expressions on ``timestamp_ntz`` event times."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_MINUTES = 15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(ts="time") -> Column:
    """Calendar day of an event time."""
    return F.to_date(_col(ts))


def ntz_literal(ts: datetime) -> Column:
    """``ts`` as a ``timestamp_ntz`` literal, whatever the session or process time zone.

    ``F.lit(datetime)`` makes a session-zone ``TIMESTAMP``; compared with a
    ``timestamp_ntz`` column it shifts by the session's offset.  The cast of
    the ISO text is folded to a literal, so range filters still reach the scan.
    """
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def literal(value) -> Column:
    """A literal column; datetimes become ``timestamp_ntz`` (see ``ntz_literal``), other values ``F.lit``."""
    return ntz_literal(value) if isinstance(value, datetime) else F.lit(value)


EPOCH = datetime(1970, 1, 1)


def epoch_micros(ts="time") -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz``, with no time zone involved.

    Built from the date and the clock fields, which a ``timestamp_ntz`` holds
    as written; ``timestamp_diff`` would first cast to a session-zone
    ``TIMESTAMP``, which reorders times inside a daylight-saving gap.
    """
    c = _col(ts)
    return (
        F.unix_date(F.to_date(c)).cast("long") * F.lit(86_400_000_000)
        + (F.hour(c) * 3600 + F.minute(c) * 60).cast("long") * F.lit(1_000_000)
        + (F.extract(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
    )


def bucket_start(ts="time", minutes: int = BUCKET_MINUTES) -> Column:
    """Start of the ``minutes``-long bucket holding ``ts``, as ``timestamp_ntz``.

    Buckets are aligned to the epoch, so 15-minute buckets start at :00, :15,
    :30 and :45; the arithmetic stays in microseconds, so no time zone enters.
    """
    offset = F.pmod(epoch_micros(ts), F.lit(minutes * 60 * 1_000_000))
    return F.timestamp_add("MICROSECOND", -offset, _col(ts))


def time_label(ts="ts") -> Column:
    """``HH:mm`` label of a bucket start, from its clock fields (``date_format`` would pass
    through the session zone and relabel a time inside a daylight-saving gap)."""
    c = _col(ts)
    return F.format_string("%02d:%02d", F.hour(c), F.minute(c))


def minute_label(ts="ts") -> Column:
    """``yyyy-MM-dd HH:mm`` label of a time, free of the session zone like ``time_label``."""
    c = _col(ts)
    return F.concat(F.to_date(c).cast("string"), F.lit(" "), time_label(c))


def report_day(as_of: datetime) -> date:
    """The report day of a daily run: the calendar day before ``as_of``."""
    return as_of.date() - timedelta(days=1)


def day_start(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def floor_to_bucket(ts: datetime, minutes: int = BUCKET_MINUTES) -> datetime:
    """Start of the bucket holding ``ts`` (driver-side, for run parameters)."""
    width = timedelta(minutes=minutes)
    return EPOCH + ((ts - EPOCH) // width) * width


def alert_window(as_of: datetime, minutes: int = BUCKET_MINUTES) -> tuple[datetime, datetime]:
    """The alert run's window: midnight of the day before ``as_of`` up to the open bucket."""
    return day_start(report_day(as_of)), floor_to_bucket(as_of, minutes)


def time_between(start: datetime, end: datetime, ts="time") -> Column:
    """``start <= ts < end``: a range predicate Parquet can push down and prune on."""
    c = _col(ts)
    return (c >= ntz_literal(start)) & (c < ntz_literal(end))


def on_days(days, ts="time") -> Column:
    """Events on any of ``days``, as an OR of half-open ranges (each pushed to the scan)."""
    pred = None
    for d in sorted(set(days)):
        p = time_between(day_start(d), day_start(d) + timedelta(days=1), ts)
        pred = p if pred is None else (pred | p)
    return pred
