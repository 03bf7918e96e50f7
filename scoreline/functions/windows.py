"""Epoch-aligned tumbling windows computed as plain arithmetic on microseconds.

``window_start(ts, minutes)`` is the start of the half-open window
``[s, s + minutes)`` holding ``ts``. It is a projection (no Expand, no filter),
works for times before 1970 and far in the future, and does not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def window_start(ts: Column, minutes: int) -> Column:
    """Start of the epoch-aligned window of ``minutes`` holding ``ts``."""
    width = int(minutes) * MICROS_PER_MINUTE
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)))


def window_id(ts: Column) -> Column:
    """Colon-free folder name for a window start, ``yyyyMMdd'T'HHmmss`` in UTC."""
    return F.date_format(ts, "yyyyMMdd'T'HHmmss")
