"""Each named batch query equals its reference SQL on the small and odd tables."""

from __future__ import annotations

import pytest

from scoreline.plans import catalog
from scoreline.plans import reference_sql as ref
from tests.compare import assert_same, duckdb_rows, spark_rows

CASES = {
    "parse_game_lines": ref.PARSE_GAME_LINES_SQL,
    "game_line_rejects": ref.GAME_LINE_REJECTS_SQL,
    "decode_game_messages": ref.DECODE_GAME_MESSAGES_SQL,
    "parse_game_messages": ref.PARSE_GAME_MESSAGES_SQL,
    "game_message_rejects": ref.GAME_MESSAGE_REJECTS_SQL,
    "dedupe_redelivered_messages": ref.DEDUPE_REDELIVERED_MESSAGES_SQL,
    "reject_counts": ref.REJECT_COUNTS_SQL,
    "reject_counts_per_file": ref.REJECT_COUNTS_PER_FILE_SQL,
    "time_range_filter": ref.TIME_RANGE_FILTER_SQL,
    "team_totals": ref.TEAM_TOTALS_SQL,
    "team_totals_hourly": ref.TEAM_TOTALS_HOURLY_SQL,
    "team_totals_daily": ref.TEAM_TOTALS_DAILY_SQL,
    "team_totals_10min": ref.TEAM_TOTALS_10MIN_SQL,
    "team_totals_in_range": ref.TEAM_TOTALS_IN_RANGE_SQL,
    "user_totals_hourly": ref.USER_TOTALS_HOURLY_SQL,
    "user_totals_from_messages": ref.USER_TOTALS_FROM_MESSAGES_SQL,
    "team_totals_hourly_from_messages": ref.TEAM_TOTALS_HOURLY_FROM_MESSAGES_SQL,
    "window_mean_user_total": ref.WINDOW_MEAN_USER_TOTAL_SQL,
    "spam_users_unwindowed": ref.SPAM_USERS_UNWINDOWED_SQL,
    "spam_users_hourly": ref.SPAM_USERS_HOURLY_SQL,
    "spam_users_daily": ref.SPAM_USERS_DAILY_SQL,
    "spam_lookup_per_window": ref.SPAM_LOOKUP_PER_WINDOW_SQL,
    "events_without_spammers": ref.EVENTS_WITHOUT_SPAMMERS_SQL,
    "team_scores_without_spammers": ref.TEAM_SCORES_WITHOUT_SPAMMERS_SQL,
    "team_scores_without_spammers_daily": ref.TEAM_SCORES_WITHOUT_SPAMMERS_DAILY_SQL,
    "team_scores_without_spammers_from_messages": ref.TEAM_SCORES_WITHOUT_SPAMMERS_FROM_MESSAGES_SQL,
    "user_sessions": ref.USER_SESSIONS_SQL,
    "mean_session_length": ref.MEAN_SESSION_LENGTH_SQL,
    "mean_session_length_from_messages": ref.MEAN_SESSION_LENGTH_FROM_MESSAGES_SQL,
    "session_report_lines": ref.SESSION_REPORT_LINES_SQL,
    "user_running_totals": ref.USER_RUNNING_TOTALS_SQL,
    "event_lateness_by_hour": ref.EVENT_LATENESS_BY_HOUR_SQL,
    "dropped_late_events": ref.DROPPED_LATE_EVENTS_SQL,
    "player_team_history": ref.PLAYER_TEAM_HISTORY_SQL,
    "player_profiles": ref.PLAYER_PROFILES_SQL,
    "player_retention_daily": ref.PLAYER_RETENTION_DAILY_SQL,
    "active_players": ref.ACTIVE_PLAYERS_SQL,
    "team_league_table": ref.TEAM_LEAGUE_TABLE_SQL,
    "session_length_by_team": ref.SESSION_LENGTH_BY_TEAM_SQL,
    "team_scores_by_daily_load": ref.TEAM_SCORES_BY_DAILY_LOAD_SQL,
    "user_totals": ref.USER_TOTALS_SQL,
    "user_report_lines": ref.USER_REPORT_LINES_SQL,
    "team_report_lines": ref.TEAM_REPORT_LINES_SQL,
    "game_log_ingest": ref.GAME_LOG_INGEST_SQL,
    "sharded_text_export": ref.SHARDED_TEXT_EXPORT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_query_matches_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    got = spark_rows(getattr(catalog, name)(spark, tables_dir))
    want = duckdb_rows(tables_dir, CASES[name])
    assert_same(got, want, f"{name} on {which}")


@pytest.mark.parametrize("name, sql_name", [
    ("team_leaderboard_replay", "TEAM_LEADERBOARD_STREAM_SQL"),
    ("team_leaderboard_late_replay", "TEAM_LEADERBOARD_LATE_SQL"),
])
@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_leaderboard_replay_matches_stream_sql(spark, request, name, sql_name, which):
    from scoreline.streaming import reference_sql as stream_ref

    tables_dir = request.getfixturevalue(which)
    got = spark_rows(getattr(catalog, name)(spark, tables_dir))
    want = duckdb_rows(tables_dir, getattr(stream_ref, sql_name))
    assert_same(got, want, f"{name} on {which}")
