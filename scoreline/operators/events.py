"""Ingest: raw game lines and broker messages to typed score events, with rejects.

Score event schema: ``user STRING, team STRING, score BIGINT, event_time TIMESTAMP``.
The parse is one projection of built-in expressions (see ``functions.parsing``),
so it stays inside whole-stage code generation and runs where the data is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions.parsing import csv_fields, event_columns
from scoreline.functions.timefmt import parse_minute_bound, utc_literal

EVENT_COLUMNS = ["user", "team", "score", "event_time"]


def _require(df: DataFrame, *columns: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}; has {df.columns}")


def classify_text(df: DataFrame, text_col: str = "line") -> DataFrame:
    """Add the parsed event columns, a ``valid`` flag and a reject ``reason`` to every row."""
    _require(df, text_col)
    # Split once per row. The one-element explode is a barrier: filters on the
    # parsed columns cannot be pushed below it, so the split is never repeated.
    staged = df.select("*", F.explode(F.array(csv_fields(F.col(text_col)))).alias("__fields"))
    cols = event_columns(fields=F.col("__fields"))
    return staged.select(*df.columns, *[expr.alias(name) for name, expr in cols.items()])


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every game log line with ``user, team, score, event_time, valid, reason`` added."""
    _require(lines, "line_id", "line")
    return classify_text(lines, "line")


def parse_game_lines(lines: DataFrame) -> DataFrame:
    """Valid game log lines as events: ``line_id, user, team, score, event_time``.

    Every copy of a repeated line is its own event.
    """
    return classify_lines(lines).where("valid").select("line_id", *EVENT_COLUMNS)


def reject_reasons_per_file(lines: DataFrame) -> DataFrame:
    """``file_name, reason, lines``: rejected lines per source file and reason
    (``no_text``, ``too_few_fields``, ``bad_score``, ``bad_time``)."""
    return (
        classify_lines(lines)
        .where(~F.col("valid"))
        .groupBy("file_name", "reason")
        .agg(F.count("*").alias("lines"))
    )


def game_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not valid events, unchanged: ``line_id, file_name, line``."""
    return classify_lines(lines).where(~F.col("valid")).select("line_id", "file_name", "line")


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per broker ``message_id``; redelivered copies are identical, so any copy.

    Map-side partial aggregation collapses copies before the shuffle, so a
    message redelivered many times costs one row per input partition.
    """
    _require(messages, "message_id", "publish_time", "data")
    return messages.dropDuplicates(["message_id"])


def decode_messages(messages: DataFrame) -> DataFrame:
    """``message_id, publish_time, line``: the payload as strict UTF-8, NULL if invalid.

    Nothing is trimmed; a byte-order mark and trailing CR stay; '' for an empty payload.
    A bad payload yields NULL instead of failing the job.
    """
    _require(messages, "message_id", "publish_time", "data")
    return messages.select(
        "message_id",
        "publish_time",
        F.try_validate_utf8(F.col("data").cast("string")).alias("line"),
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with raw ``data``, decoded ``line``, event columns and ``valid``."""
    decoded = messages.select(
        "message_id",
        "publish_time",
        "data",
        F.try_validate_utf8(F.col("data").cast("string")).alias("line"),
    )
    return classify_text(decoded, "line")


def parse_game_messages(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid messages as events, once per ``message_id``:
    ``message_id, publish_time, user, team, score, event_time``.

    Redelivered copies are identical, so they are told apart from other messages after
    parsing: the shuffle then carries small typed rows, not payloads, and needs no sort.
    """
    events = classify_messages(messages).where("valid").select("message_id", "publish_time", *EVENT_COLUMNS)
    return events.distinct() if dedupe else events


def game_message_rejects(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct messages that are not valid events, with raw bytes and a reason:
    ``not_utf8`` when the payload does not decode, else ``bad_line``."""
    rejects = (
        classify_messages(messages)
        .where(~F.col("valid"))
        .select(
            "message_id",
            "publish_time",
            "data",
            F.when(F.col("line").isNull(), F.lit("not_utf8")).otherwise(F.lit("bad_line")).alias("reason"),
        )
    )
    return rejects.distinct() if dedupe else rejects


def time_range_filter(events: DataFrame, start: str | dt.datetime, stop: str | dt.datetime) -> DataFrame:
    """Events with ``start < event_time < stop``; both bounds exclusive.

    Bounds are UTC instants or ``yyyy-MM-dd-HH-mm`` strings.
    """
    lo = parse_minute_bound(start) if isinstance(start, str) else start
    hi = parse_minute_bound(stop) if isinstance(stop, str) else stop
    t = F.col("event_time")
    return events.where((t > utc_literal(lo)) & (t < utc_literal(hi)))
