"""Report rendering: the text and JSON-lines layouts of the score service.

Layouts:
    word     ``<word>: <count>``
    user     ``user: <user>, total_score: <n>``
    team     ``team: <team>, total_score: <n>, window_start: <time>, processing_time: <time>``
    session  ``mean_duration: <double>``
Times are ``yyyy-MM-dd HH:mm:ss.000`` in UTC, cut to whole seconds. Team JSON lines
hold the keys team, total_score, window_start and processing_time in that order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.functions.timefmt import report_time, utc_literal
from scoreline.session import use_utc


def run_time_column(run_time: dt.datetime | None) -> Column:
    """The job's processing time cut to whole seconds (now when ``run_time`` is None)."""
    ts = F.current_timestamp() if run_time is None else utc_literal(run_time)
    return F.date_trunc("second", ts)


def double_text(value: Column) -> Column:
    """Decimal text of a double: whole values end in ``.0`` and are never written
    in exponent form; other values use the shortest round-trip form."""
    whole = F.concat(value.cast("decimal(38,0)").cast("string"), F.lit(".0"))
    is_whole = (value == F.floor(value)) & (F.abs(value) < F.lit(1e37))
    return F.when(is_whole, whole).otherwise(value.cast("string"))


def word_report_lines(counts: DataFrame) -> DataFrame:
    """``word, line`` with ``line = '<word>: <count>'``."""
    return counts.select(
        "word", F.concat(F.col("word"), F.lit(": "), F.col("count").cast("string")).alias("line")
    )


def user_report_lines(totals: DataFrame) -> DataFrame:
    """``user, line`` with ``line = 'user: <user>, total_score: <n>'``."""
    return totals.select(
        "user",
        F.concat(F.lit("user: "), F.col("user"), F.lit(", total_score: "), F.col("total_score").cast("string")).alias("line"),
    )


def team_report_rows(totals: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Team totals with ``processing_time`` (TIMESTAMP) added. Report times are
    UTC, so the session time zone is pinned to UTC."""
    use_utc(totals.sparkSession)
    return totals.withColumn("processing_time", run_time_column(run_time))


def team_report_lines(totals: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """``team, window_start, line`` in the team text layout."""
    rows = team_report_rows(totals, run_time)
    line = F.concat(
        F.lit("team: "), F.col("team"),
        F.lit(", total_score: "), F.col("total_score").cast("string"),
        F.lit(", window_start: "), report_time(F.col("window_start")),
        F.lit(", processing_time: "), report_time(F.col("processing_time")),
    )
    return rows.select("team", "window_start", line.alias("line"))


def team_report_json(totals: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """``team, window_start, line`` with ``line`` one JSON object per team and window."""
    rows = team_report_rows(totals, run_time)
    record = F.struct(
        F.col("team"),
        F.col("total_score"),
        report_time(F.col("window_start")).alias("window_start"),
        report_time(F.col("processing_time")).alias("processing_time"),
    )
    return rows.select("team", "window_start", F.to_json(record).alias("line"))


def session_report_lines(means: DataFrame) -> DataFrame:
    """``window_start, line`` with ``line = 'mean_duration: <double>'``."""
    return means.select(
        "window_start", F.concat(F.lit("mean_duration: "), double_text(F.col("mean_duration"))).alias("line")
    )
