"""Leaderboards in batch: running totals at every Nth event, and lateness measures.

Arrival order is ``(publish_time, message_id)``. Because arrival follows publish
time, the broker time at an event (the largest publish time seen so far) is the
event's own publish time, so whether an event is on time, late or dropped is a
property of the row alone.

Running totals per user need each user's events in arrival order. A single sorted
window per user would put a hot user's whole history in one task, so the order is
split into time buckets of arrival: counts and sums per (user, bucket) give each
bucket's offset, and each bucket is numbered on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions.windows import MICROS_PER_MINUTE, window_start


def running_totals_every(
    events: DataFrame,
    key: str | list[str] = "user",
    every: int = 10,
    order: tuple[str, ...] = ("publish_time", "message_id"),
    value: str = "score",
    bucket_minutes: int = 1,
) -> DataFrame:
    """``key..., event_count, total_score`` at each key's ``every``-th, 2×``every``-th …
    event in ``order``; ``total_score`` sums ``value`` up to and including that event.

    The first ``order`` column (a timestamp) splits each key's history into buckets
    of ``bucket_minutes``; events are numbered inside (key, bucket) and shifted by
    the counts and sums of the key's earlier buckets.
    """
    keys = [key] if isinstance(key, str) else list(key)
    width = int(bucket_minutes) * MICROS_PER_MINUTE
    first = order[0]
    staged = events.select(*keys, *order, value).withColumn(
        "__bucket", F.floor(F.unix_micros(F.col(first)) / F.lit(width))
    )
    per_bucket = staged.groupBy(*keys, "__bucket").agg(
        F.count("*").alias("__bn"), F.sum(value).alias("__bs")
    )
    before = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys,
        "__bucket",
        F.coalesce(F.sum("__bn").over(before), F.lit(0)).alias("__off_n"),
        F.coalesce(F.sum("__bs").over(before), F.lit(0)).alias("__off_s"),
    )
    in_bucket = Window.partitionBy(*keys, "__bucket").orderBy(*order)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = staged.select(
        *keys,
        "__bucket",
        F.row_number().over(in_bucket).alias("__rn"),
        F.sum(value).over(upto).alias("__rs"),
    )
    joined = numbered.join(offsets, [*keys, "__bucket"])
    count = F.col("__off_n") + F.col("__rn")
    return joined.where(count % every == 0).select(
        *keys,
        count.cast("bigint").alias("event_count"),
        (F.col("__off_s") + F.col("__rs")).cast("bigint").alias("total_score"),
    )


def team_leaderboard_replay(
    events: DataFrame,
    broker_end: DataFrame,
    window_minutes: int = 60,
    lateness_minutes: int = 0,
    disorder_minutes: int = 2,
) -> DataFrame:
    """The live team leaderboard recomputed in batch from the message events.

    ``events``: ``message_id, publish_time, team, score, event_time`` (one row per
    message). ``broker_end``: one row with ``end_time``, the largest publish time
    of the input. Output: ``team, window_start, pane_index, timing, total_score``
    with EARLY rows at every 10th on-time event, ON_TIME for windows closed by
    ``end_time``, and LATE rows at every 20th late event.
    """
    width = int(window_minutes) * MICROS_PER_MINUTE
    close_us = F.unix_micros("window_start") + width + int(disorder_minutes) * MICROS_PER_MINUTE
    expire_us = close_us + int(lateness_minutes) * MICROS_PER_MINUTE
    pub = F.unix_micros("publish_time")
    staged = events.withColumn("window_start", window_start(F.col("event_time"), window_minutes))
    on_time = staged.where(pub < close_us)
    late = staged.where((pub >= close_us) & (pub < expire_us))
    keys = ["team", "window_start"]

    early = running_totals_every(on_time, keys, 10).select(
        *keys, (F.col("event_count") / 10 - 1).cast("int").alias("pane_index"),
        F.lit("EARLY").alias("timing"), "total_score",
    )
    opened = on_time.groupBy(*keys).agg(F.count("*").alias("n_open"), F.sum("score").alias("open_total"))
    # The input's final broker time is a single row, so broadcasting it is bounded.
    closed = opened.join(F.broadcast(broker_end), F.unix_micros(F.col("end_time")) >= close_us)
    on_time_rows = closed.select(
        *keys, (F.col("n_open") / 10).cast("int").alias("pane_index"),
        F.lit("ON_TIME").alias("timing"), F.col("open_total").alias("total_score"),
    )
    late_rows = (
        running_totals_every(late, keys, 20)
        .join(opened, keys, "left")
        .select(
            *keys,
            (F.coalesce(F.floor(F.col("n_open") / 10), F.lit(0))
             + F.when(F.col("n_open") > 0, 1).otherwise(0)
             + F.col("event_count") / 20 - 1).cast("int").alias("pane_index"),
            F.lit("LATE").alias("timing"),
            (F.coalesce(F.col("open_total"), F.lit(0)) + F.col("total_score")).alias("total_score"),
        )
    )
    return early.unionByName(on_time_rows).unionByName(late_rows).select(
        "team", "window_start", "pane_index", "timing", F.col("total_score").cast("bigint").alias("total_score")
    )


def event_lateness_by_hour(events: DataFrame, minutes: int = 60, allowances: tuple[int, ...] = (2, 122)) -> DataFrame:
    """Per event-time window: ``window_start, events, max_delay_s, late_<m>m...``.

    ``max_delay_s`` is the largest publish-minus-event delay in whole seconds,
    rounded down (negative when published before the event time); ``late_<m>m``
    counts events published at or after window end + m minutes.
    """
    win = window_start(F.col("event_time"), minutes)
    end_us = F.unix_micros(win) + int(minutes) * MICROS_PER_MINUTE
    pub_us = F.unix_micros("publish_time")
    staged = events.select(
        win.alias("window_start"),
        (pub_us - F.unix_micros("event_time")).alias("__delay"),
        (pub_us - end_us).alias("__after_end"),
    )
    return staged.groupBy("window_start").agg(
        F.count("*").alias("events"),
        F.floor(F.max("__delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
        *[
            F.count_if(F.col("__after_end") >= m * MICROS_PER_MINUTE).cast("bigint").alias(f"late_{m}m")
            for m in allowances
        ],
    )


def dropped_late_events(events: DataFrame, minutes: int = 60, disorder_minutes: int = 2) -> DataFrame:
    """Events a live windowed job drops: published at or after window end + disorder.

    ``window_start, dropped, dropped_score`` for windows with a dropped event.
    """
    win = window_start(F.col("event_time"), minutes)
    close_us = F.unix_micros(win) + (int(minutes) + int(disorder_minutes)) * MICROS_PER_MINUTE
    late = events.where(F.unix_micros("publish_time") >= close_us)
    return (
        late.groupBy(win.alias("window_start"))
        .agg(F.count("*").alias("dropped"), F.sum("score").alias("dropped_score"))
    )
