"""Play sessions: per user, events closer than a gap belong to one session.

A new session starts when an event comes ``gap`` or more after the previous event
of the same user (events exactly one gap apart are in separate sessions; events
at the same instant share one). A session spans from its first event to its last
event plus the gap; its length is whole seconds, rounded down.

Skew: one user may own a large share of all events. Sessions are therefore built
in two passes. Pass one splits each user's timeline into fixed time buckets and
finds the sessions inside each (user, bucket) with a sorted window scan, so a hot
user is spread over many tasks. Pass two merges the per-bucket pieces whose gap
across a bucket boundary is shorter than ``gap``; it sorts pieces, not events, and
a user has at most one piece per session per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions.windows import MICROS_PER_MINUTE, window_start


def sessionize(
    events: DataFrame,
    gap_minutes: float = 5,
    key: str = "user",
    ts: str = "event_time",
    bucket_minutes: int = 15,
    collect: str | None = None,
) -> DataFrame:
    """``key, session_start, session_end, duration_s, events`` for each session and, with
    ``collect``, the distinct values of that column among its events, in an array named
    like it.

    ``bucket_minutes`` (at least the gap) sets the first pass's time buckets: a
    hot user's events are sorted in pieces of that length, and the second pass
    sorts at most one piece per session and bucket.
    """
    gap = int(round(gap_minutes * MICROS_PER_MINUTE))
    bucket = int(bucket_minutes) * MICROS_PER_MINUTE
    if bucket < gap:
        raise ValueError("bucket_minutes must be at least the session gap")

    points = events.select(
        F.col(key).alias("__key"), F.unix_micros(F.col(ts)).alias("__us"), *([F.col(collect).alias("__value")] if collect else [])
    ).withColumn("__bucket", F.floor(F.col("__us") / F.lit(bucket)))

    # Pass one: sessions inside each (user, bucket).
    in_bucket = Window.partitionBy("__key", "__bucket").orderBy("__us")
    prev = F.lag("__us").over(in_bucket)
    starts = F.when(prev.isNull() | (F.col("__us") - prev >= gap), 1).otherwise(0)
    pieces = (
        points.withColumn("__start", starts)
        .withColumn(
            "__sid",
            F.sum("__start").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        .groupBy("__key", "__bucket", "__sid")
        .agg(
            F.min("__us").alias("__first"),
            F.max("__us").alias("__last"),
            F.count("*").alias("__n"),
            *([F.collect_set("__value").alias("__values")] if collect else []),
        )
    )

    # Pass two: join pieces across bucket boundaries.
    by_user = Window.partitionBy("__key").orderBy("__first", "__bucket")
    prev_last = F.lag("__last").over(by_user)
    new_session = F.when(prev_last.isNull() | (F.col("__first") - prev_last >= gap), 1).otherwise(0)
    merged = (
        pieces.withColumn("__new", new_session)
        .withColumn(
            "__gsid",
            F.sum("__new").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        .groupBy("__key", "__gsid")
        .agg(
            F.min("__first").alias("__first"),
            F.max("__last").alias("__last"),
            F.sum("__n").alias("events"),
            *([F.array_distinct(F.flatten(F.collect_list("__values"))).alias("__values")] if collect else []),
        )
    )
    end_us = F.col("__last") + F.lit(gap)
    return merged.select(
        F.col("__key").alias(key),
        F.timestamp_micros("__first").alias("session_start"),
        F.timestamp_micros(end_us).alias("session_end"),
        F.expr(f"(__last + {gap} - __first) div 1000000").alias("duration_s"),
        F.col("events").cast("bigint").alias("events"),
        *([F.col("__values").alias(collect)] if collect else []),
    )


def session_window_of_end(sessions: DataFrame, minutes: int = 30) -> DataFrame:
    """Add ``window_start``: the window holding the instant 1 µs before ``session_end``,
    so a session ending exactly on a boundary belongs to the window that ends there."""
    last_instant = F.timestamp_micros(F.unix_micros("session_end") - 1)
    return sessions.withColumn("window_start", window_start(last_instant, minutes))


def mean_session_length(sessions: DataFrame, minutes: int = 30) -> DataFrame:
    """``window_start, sessions, mean_duration`` per window of session end."""
    return (
        session_window_of_end(sessions, minutes)
        .groupBy("window_start")
        .agg(F.count("*").alias("sessions"), F.avg("duration_s").alias("mean_duration"))
    )


def session_length_by_team(events: DataFrame, gap_minutes: float = 5, minutes: int = 60) -> DataFrame:
    """``window_start, team, sessions, mean_duration`` per window of session end. A session
    counts once for each team that its events name."""
    sessions = session_window_of_end(sessionize(events, gap_minutes, collect="team"), minutes)
    return sessions.select("window_start", F.explode("team").alias("team"), "duration_s").groupBy("window_start", "team").agg(
        F.count("*").alias("sessions"), F.avg("duration_s").alias("mean_duration"))
