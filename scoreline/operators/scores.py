"""Score sums by a key, over all time or per epoch-aligned window.

Sums use Spark's two-phase hash aggregation: each task pre-sums its rows per key
before the shuffle, so a hot user or team sends one row per task, not one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions.windows import window_start


def with_window(events: DataFrame, minutes: int, ts: str = "event_time") -> DataFrame:
    """Add ``window_start`` of the epoch-aligned ``minutes`` window holding ``ts``."""
    return events.withColumn("window_start", window_start(F.col(ts), minutes))


def total_by(events: DataFrame, keys: list[str], value: str = "score", name: str = "total_score") -> DataFrame:
    """``keys..., name`` = sum of ``value`` per key."""
    return events.groupBy(*keys).agg(F.sum(value).alias(name))


def user_totals(events: DataFrame) -> DataFrame:
    """All-time total score per user (exact text), across teams: ``user, total_score``."""
    return total_by(events, ["user"])


def team_totals(events: DataFrame) -> DataFrame:
    """All-time total score per team: ``team, total_score``."""
    return total_by(events, ["team"])


def windowed_totals(events: DataFrame, key: str, minutes: int) -> DataFrame:
    """Total score per ``key`` and window: ``key, window_start, total_score``."""
    return (
        with_window(events, minutes)
        .groupBy(key, "window_start")
        .agg(F.sum("score").alias("total_score"))
        .select(key, "window_start", "total_score")
    )


def team_window_totals(events: DataFrame, minutes: int = 60) -> DataFrame:
    """``team, window_start, total_score`` per epoch-aligned window."""
    return windowed_totals(events, "team", minutes)


def user_window_totals(events: DataFrame, minutes: int = 60) -> DataFrame:
    """``user, window_start, total_score`` per epoch-aligned window, across teams."""
    return windowed_totals(events, "user", minutes)
