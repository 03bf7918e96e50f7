"""Time text used by the reports and by the range filter's bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report time layout: seconds precision with a literal ".000".
REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss'.000'"


def parse_minute_bound(text: str) -> dt.datetime:
    """Parse a ``yyyy-MM-dd-HH-mm`` bound as a UTC instant (unpadded fields allowed)."""
    parts = [int(p) for p in text.strip().split("-")]
    if len(parts) != 5:
        raise ValueError(f"expected yyyy-MM-dd-HH-mm, got {text!r}")
    year, month, day, hour, minute = parts
    return dt.datetime(year, month, day, hour, minute, tzinfo=dt.timezone.utc)


def utc_literal(instant: dt.datetime) -> Column:
    """A TIMESTAMP literal for a timezone-aware instant, independent of session zone."""
    if instant.tzinfo is None:
        raise ValueError("instant must be timezone-aware")
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (instant - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def report_time(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.000`` text of ``ts`` in the session zone (UTC for jobs)."""
    return F.date_format(ts, REPORT_TIME_FORMAT)
