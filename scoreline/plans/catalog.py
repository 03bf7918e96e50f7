"""Named queries over a folder of raw tables.

Each function takes ``(spark, tables_dir)``, reads the raw tables it needs from
``tables_dir`` and returns a DataFrame. They are thin compositions of the
operators; the jobs that write reports live in ``plans.jobs``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators import events as ev
from scoreline.operators import leaderboard as lb
from scoreline.operators import players, reports, scores, sessions, sketches, spam, text
from scoreline.plans import jobs
from scoreline.session import new_run_dir, use_utc
from scoreline.sources import tables

# Range of the windowed team report used by the in-range queries (UTC, exclusive).
RANGE_START = "2026-03-05-06-00"
RANGE_STOP = "2026-03-09-18-30"
# Fixed processing time for the rendered team reports, so their text is reproducible.
REPORT_RUN_TIME = dt.datetime(2026, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# Players active before this time are forecast to return or not.
FORECAST_FROM = dt.datetime(2026, 3, 12, tzinfo=dt.timezone.utc)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.game_log_lines(spark, tables_dir)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.game_messages(spark, tables_dir)


def _line_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.parse_game_lines(_lines(spark, tables_dir))


def _message_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.parse_game_messages(_messages(spark, tables_dir))


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.corpus_lines(spark, tables_dir)


# ---- ingest -------------------------------------------------------------------


def parse_game_lines(spark, tables_dir):
    """Typed events from valid game log lines."""
    return _line_events(spark, tables_dir)


def game_line_rejects(spark, tables_dir):
    """Game log lines that are not valid events, unchanged."""
    return ev.game_line_rejects(_lines(spark, tables_dir))


def decode_game_messages(spark, tables_dir):
    """Every message with its payload decoded as strict UTF-8 (NULL when invalid)."""
    return ev.decode_messages(_messages(spark, tables_dir))


def parse_game_messages(spark, tables_dir):
    """Typed events from valid messages, once per message id."""
    return _message_events(spark, tables_dir)


def game_message_rejects(spark, tables_dir):
    """Distinct invalid messages with raw bytes and reason."""
    return ev.game_message_rejects(_messages(spark, tables_dir))


def dedupe_redelivered_messages(spark, tables_dir):
    """One row per broker message id."""
    return ev.dedupe_messages(_messages(spark, tables_dir)).select("message_id", "publish_time", "data")


def reject_counts(spark, tables_dir):
    """Inputs, valid and rejected counts for the line table and the message table."""
    lines = ev.classify_lines(_lines(spark, tables_dir)).agg(
        F.count("*").alias("inputs"), F.count_if("valid").alias("valid")
    ).select(F.lit("game_log_lines").alias("source"), "*")
    msgs = ev.classify_messages(_messages(spark, tables_dir)).select("message_id", "valid").distinct().agg(
        F.count("*").alias("inputs"), F.count_if("valid").alias("valid")
    ).select(F.lit("game_messages").alias("source"), "*")
    both = lines.unionByName(msgs)
    return both.select(
        "source", "inputs", F.col("valid").cast("bigint").alias("valid"),
        (F.col("inputs") - F.col("valid")).alias("rejected"),
    )


def reject_counts_per_file(spark, tables_dir):
    """Lines, valid and rejected lines per source file."""
    return (
        ev.classify_lines(_lines(spark, tables_dir))
        .groupBy("file_name")
        .agg(F.count("*").alias("lines"), F.count_if("valid").cast("bigint").alias("valid"))
        .withColumn("rejected", F.col("lines") - F.col("valid"))
    )


def reject_reasons_per_file(spark, tables_dir):
    """Rejected log lines per source file and reason, to direct log-format fixes."""
    return ev.reject_reasons_per_file(_lines(spark, tables_dir))


def time_range_filter(spark, tables_dir):
    """Events strictly inside the report range."""
    return ev.time_range_filter(_line_events(spark, tables_dir), RANGE_START, RANGE_STOP).select(
        "line_id", "user", "team", "score", "event_time"
    )


# ---- totals -------------------------------------------------------------------


def team_totals(spark, tables_dir):
    """Total score of each team over all time, every valid line counted."""
    return scores.team_totals(_line_events(spark, tables_dir))


def team_totals_hourly(spark, tables_dir):
    """Total score of each team per hourly event-time window."""
    return scores.team_window_totals(_line_events(spark, tables_dir), 60)


def team_scores_by_daily_load(spark, tables_dir):
    """The lasting table of hourly team totals after the loads of all days, added one by one."""
    run = new_run_dir(spark, "daily-loads")
    lines = _lines(spark, tables_dir).withColumn("load", jobs.load_of(F.col("file_name")))
    lines.repartition("load", F.pmod("line_id", F.lit(8))).write.partitionBy("load").parquet(f"{run}/arrived")
    schema = "line_id long, file_name string, line string, load string"
    arrived = spark.read.schema(schema).parquet(f"{run}/arrived")
    for row in arrived.select(F.coalesce("load", F.lit("")).alias("load")).distinct().sort("load").collect():  # one a day
        mine = F.col("load") == row.load if row.load else F.col("load").isNull()  # '' makes a null folder
        jobs.add_team_scores(arrived.where(mine), row.load, f"{run}/table")
    return jobs.read_team_scores(spark, f"{run}/table")


def team_totals_daily(spark, tables_dir):
    """Total score of each team per UTC day."""
    return scores.team_window_totals(_line_events(spark, tables_dir), 1440)


def team_totals_10min(spark, tables_dir):
    """Total score of each team per ten-minute window."""
    return scores.team_window_totals(_line_events(spark, tables_dir), 10)


def team_totals_in_range(spark, tables_dir):
    """Hourly team totals over events strictly inside the report range."""
    kept = ev.time_range_filter(_line_events(spark, tables_dir), RANGE_START, RANGE_STOP)
    return scores.team_window_totals(kept, 60)


def user_totals_hourly(spark, tables_dir):
    """Total score of each user per hourly window, across the teams they played for."""
    return scores.user_window_totals(_line_events(spark, tables_dir), 60).select(
        "user", "window_start", "total_score"
    )


def user_totals_from_messages(spark, tables_dir):
    """All-time user totals over the message table (each message once)."""
    return scores.user_totals(_message_events(spark, tables_dir))


def team_totals_hourly_from_messages(spark, tables_dir):
    """Hourly team totals over all messages, late ones included (backfill of the live totals)."""
    return scores.team_window_totals(_message_events(spark, tables_dir), 60)


# ---- spam ---------------------------------------------------------------------


def window_mean_user_total(spark, tables_dir):
    """Per hourly window: distinct users and the mean user total, the spam baseline."""
    return spam.window_mean_user_total(_line_events(spark, tables_dir), 60)


def spam_users_unwindowed(spark, tables_dir):
    """Users whose all-time total exceeds 2.5 times the mean user total."""
    return spam.spammers(_line_events(spark, tables_dir), None)


def spam_users_hourly(spark, tables_dir):
    """Per hourly window, users whose total exceeds 2.5 times the window's mean."""
    return spam.spammers(_line_events(spark, tables_dir), 60)


def spam_users_daily(spark, tables_dir):
    """Per UTC day, users whose total exceeds 2.5 times the day's mean."""
    return spam.spammers(_line_events(spark, tables_dir), 1440)


def spam_lookup_per_window(spark, tables_dir):
    """Per hourly window, a map from each flagged user to their total."""
    return spam.spam_lookup(_line_events(spark, tables_dir), 60)


def events_without_spammers(spark, tables_dir):
    """Events, minus those of users flagged in the event's own hourly window."""
    return spam.events_without_spammers(_line_events(spark, tables_dir), 60).select(
        "line_id", "window_start", "user", "team", "score", "event_time"
    )


def team_scores_without_spammers(spark, tables_dir):
    """Hourly team totals after removing each window's spammers."""
    return spam.team_totals_without_spammers(_line_events(spark, tables_dir), 60)


def team_scores_without_spammers_daily(spark, tables_dir):
    """Daily team totals after removing each day's spammers."""
    return spam.team_totals_without_spammers(_line_events(spark, tables_dir), 1440)


def team_scores_without_spammers_from_messages(spark, tables_dir):
    """Hourly spam-filtered team totals over all messages (backfill)."""
    return spam.team_totals_without_spammers(_message_events(spark, tables_dir), 60)


# ---- sessions -----------------------------------------------------------------


def user_sessions(spark, tables_dir):
    """Play sessions per user (five-minute gap), with span, length and event count."""
    return sessions.sessionize(_line_events(spark, tables_dir), 5)


def mean_session_length(spark, tables_dir):
    """Number and mean length of sessions per 30-minute window of session end."""
    return sessions.mean_session_length(sessions.sessionize(_line_events(spark, tables_dir), 5), 30)


def mean_session_length_from_messages(spark, tables_dir):
    """Mean session length per 30-minute window over all messages (backfill)."""
    return sessions.mean_session_length(sessions.sessionize(_message_events(spark, tables_dir), 5), 30)


def session_report_lines(spark, tables_dir):
    """The session report's ``mean_duration: <value>`` line per window."""
    return reports.session_report_lines(mean_session_length(spark, tables_dir))


# ---- leaderboards and lateness ----------------------------------------------


def user_running_totals(spark, tables_dir):
    """Each user's cumulative score at every tenth event in arrival order."""
    return lb.running_totals_every(_message_events(spark, tables_dir), "user", 10)


def team_leaderboard_replay(spark, tables_dir):
    """The live team leaderboard (60-minute windows, no late panes) recomputed in batch."""
    messages = _messages(spark, tables_dir)
    broker_end = messages.agg(F.max("publish_time").alias("end_time"))
    return lb.team_leaderboard_replay(ev.parse_game_messages(messages), broker_end, 60, 0, 2)


def team_leaderboard_late_replay(spark, tables_dir):
    """The live team leaderboard with a two-hour late allowance, recomputed in batch."""
    messages = _messages(spark, tables_dir)
    broker_end = messages.agg(F.max("publish_time").alias("end_time"))
    return lb.team_leaderboard_replay(ev.parse_game_messages(messages), broker_end, 60, 120, 2)


def event_lateness_by_hour(spark, tables_dir):
    """Per hourly window: events, largest publish delay, and events 2 and 122 minutes late."""
    return lb.event_lateness_by_hour(_message_events(spark, tables_dir), 60, (2, 122))


def dropped_late_events(spark, tables_dir):
    """Per hourly window, events a live windowed job drops as too late, and their score."""
    return lb.dropped_late_events(_message_events(spark, tables_dir), 60, 2)


def approx_heavy_users(spark, tables_dir):
    """Users producing at least 1% of valid events, with bounded count error."""
    return sketches.frequent_items(_line_events(spark, tables_dir), "user", 0.01, 0.001, "est_events")


# ---- words --------------------------------------------------------------------


def tokenize_lines(spark, tables_dir):
    """One row per word token of each corpus line, lower-cased, with its position."""
    return text.tokenize_lines(_corpus(spark, tables_dir))


def word_counts(spark, tables_dir):
    """Occurrences of each lower-cased word over the whole corpus."""
    return text.word_counts(_corpus(spark, tables_dir))


def word_report_lines(spark, tables_dir):
    """The word report's ``<word>: <count>`` line per word."""
    return reports.word_report_lines(word_counts(spark, tables_dir))


def approx_frequent_words(spark, tables_dir):
    """Words making up at least 0.1% of all tokens, with bounded count error."""
    words = text.tokenize_lines(_corpus(spark, tables_dir)).select("word")
    return sketches.frequent_items(words, "word", 0.001, 0.0001, "est_count")


# ---- reports ------------------------------------------------------------------


def user_totals(spark, tables_dir):
    """All-time total score of each user over the log lines."""
    return scores.user_totals(_line_events(spark, tables_dir))


def user_report_lines(spark, tables_dir):
    """The user report's ``user: <user>, total_score: <n>`` line per user."""
    return reports.user_report_lines(user_totals(spark, tables_dir))


def team_report_lines(spark, tables_dir):
    """The team report's text line per team and hourly window (fixed processing time)."""
    return reports.team_report_lines(team_totals_hourly(spark, tables_dir), REPORT_RUN_TIME)


def team_report_json(spark, tables_dir):
    """The team report's JSON line per team and hourly window (fixed processing time)."""
    return reports.team_report_json(team_totals_hourly(spark, tables_dir), REPORT_RUN_TIME)


# ---- jobs that write ----------------------------------------------------------


def user_score_report(spark, tables_dir):
    """Runs the user report job into a fresh folder; returns the user totals."""
    return jobs.user_score_report(_lines(spark, tables_dir), new_run_dir(spark, "user-report")).rows


def hourly_team_score_report(spark, tables_dir):
    """Runs the hourly JSON team report job (default range, 60-minute windows)."""
    return jobs.hourly_team_score_report(_lines(spark, tables_dir), new_run_dir(spark, "team-report")).rows


def word_count_report(spark, tables_dir):
    """Runs the word report job into a fresh folder; returns the word counts."""
    return jobs.word_count_report(_corpus(spark, tables_dir), new_run_dir(spark, "word-report")).rows


def game_log_ingest(spark, tables_dir):
    """Runs the ingest job into a fresh folder; returns the typed events table."""
    return jobs.game_log_ingest(_lines(spark, tables_dir), new_run_dir(spark, "ingest")).rows


def sharded_text_export(spark, tables_dir):
    """User report lines written as text shards and read back."""
    return jobs.export_text_shards(user_report_lines(spark, tables_dir), new_run_dir(spark, "user-shards"))


def per_window_export(spark, tables_dir):
    """Hourly team JSON lines written one folder per window and read back."""
    return jobs.export_per_window(team_report_json(spark, tables_dir), new_run_dir(spark, "team-windows"))


# ---- players, teams and words over time --------------------------------------------------


def player_profiles(spark, tables_dir):
    """Activity, teams, play time and robot hours of every player."""
    return jobs.player_profiles(_lines(spark, tables_dir), new_run_dir(spark, "player-profiles"))


def merged_player_scores(spark, tables_dir):
    """Score of each player over all spellings of the user name."""
    return players.merged_scores(jobs.player_spellings(_lines(spark, tables_dir), new_run_dir(spark, "spellings")))


def return_forecast(spark, tables_dir):
    """How likely each active player was to play again within three days, and who did."""
    return jobs.return_forecast(_lines(spark, tables_dir), new_run_dir(spark, "return-forecast"), FORECAST_FROM).rows


def player_retention_daily(spark, tables_dir):
    """Share of the players who started on a day that were active on each later day."""
    return players.player_retention(_line_events(spark, tables_dir))


def active_players(spark, tables_dir):
    """Distinct players of each day and of the 7 and 28 days ending with it, and newcomers."""
    return players.active_players(_line_events(spark, tables_dir))


def team_league_table(spark, tables_dir):
    """Places of all teams on each day by score without robots, and how far each climbed."""
    return players.league_table(spam.team_totals_without_spammers(_line_events(spark, tables_dir), 1440))


def session_length_by_team(spark, tables_dir):
    """Mean session length per hour of session end and team played for."""
    return sessions.session_length_by_team(_line_events(spark, tables_dir))


def word_weights_per_file(spark, tables_dir):
    """How strongly each word marks each text file within the corpus."""
    return jobs.word_weights(_corpus(spark, tables_dir))


def player_team_history(spark, tables_dir):
    """The team each player played for at any time."""
    return jobs.player_team_history(_lines(spark, tables_dir), new_run_dir(spark, "team-history"))


def text_search_index(spark, tables_dir):
    """For each word and text file, the lines that hold it."""
    return jobs.text_search_index(_corpus(spark, tables_dir), new_run_dir(spark, "search-index"))
