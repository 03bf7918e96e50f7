"""Stop-and-restart runs of two streaming jobs.

The message table is landed in two parts: messages published before the cut
first, the rest after run 1 has stopped. Run 2 resumes from run 1's checkpoint.
The rows written by both runs are returned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from scoreline.session import new_run_dir, use_utc
from scoreline.sources.streams import MESSAGE_SCHEMA
from scoreline.sources.tables import table_path
from scoreline.streaming import jobs
from scoreline.streaming import reference_sql
from scoreline.streaming.queries import REPLAY_BATCH_BYTES, publish_order, read_batches, stored_bytes

CUT = dt.datetime(2026, 3, 9, 0, 0, tzinfo=dt.timezone.utc)
AVAILABLE_NOW = {"availableNow": True}

# Both runs together must equal one uninterrupted run.
LEADERBOARD_RESTART_RESUME_SQL = reference_sql.USER_LEADERBOARD_STREAM_SQL
GAME_STATS_RESTART_RESUME_SQL = reference_sql.TEAM_SCORES_WITHOUT_SPAMMERS_STREAM_SQL


def _two_runs(spark, sf_dir, label, start, rows_path, schema):
    use_utc(spark)
    run = new_run_dir(spark, label)
    inbox = f"{run}/inbox"
    path = table_path(sf_dir, "game_messages")
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    slices = -(-stored_bytes(spark, path) // (2 * REPLAY_BATCH_BYTES))  # of each part
    cut = F.lit(CUT.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    parts = [messages.where(F.col("publish_time") < cut), messages.where(F.col("publish_time") >= cut)]
    for part in parts:
        for source in publish_order(part, inbox, slices):
            query = start(source, run)
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()
    return read_batches(spark, f"{run}/{rows_path}", schema).drop("batch_id")


def leaderboard_restart_resume(spark, sf_dir):
    """User leaderboard rows written by a run stopped at the cut and its restart."""
    return _two_runs(
        spark, sf_dir, "leaderboard-restart",
        lambda src, run: jobs.user_leaderboard(src, f"{run}/out", f"{run}/checkpoint", 10, AVAILABLE_NOW),
        "out/rows", "user string, event_count long, total_score long",
    )


def game_stats_restart_resume(spark, sf_dir):
    """Spam-filtered team totals written by a run stopped at the cut and its restart."""
    return _two_runs(
        spark, sf_dir, "game-stats-restart",
        lambda src, run: jobs.team_scores_without_spammers_closing(
            src, f"{run}/out", f"{run}/checkpoint", 60, 2, None, AVAILABLE_NOW),
        "out/rows", "team string, window_start timestamp, total_score long",
    )
