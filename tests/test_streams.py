"""Streaming jobs replayed over a table equal their batch restatements in SQL."""

from __future__ import annotations

import pytest

from scoreline.streaming import queries
from scoreline.streaming import reference_sql as ref
from tests.compare import assert_same, duckdb_rows, spark_rows

CASES = {
    "raw_message_tap": ref.RAW_MESSAGE_TAP_SQL,
    "game_message_ingest_stream": ref.GAME_MESSAGE_INGEST_STREAM_SQL,
    "user_totals_stream": ref.USER_TOTALS_STREAM_SQL,
    "team_totals_hourly_stream": ref.TEAM_TOTALS_HOURLY_STREAM_SQL,
    "spam_users_stream": ref.SPAM_USERS_STREAM_SQL,
    "team_scores_without_spammers_stream": ref.TEAM_SCORES_WITHOUT_SPAMMERS_STREAM_SQL,
    "team_leaderboard_stream": ref.TEAM_LEADERBOARD_STREAM_SQL,
    "team_leaderboard_late": ref.TEAM_LEADERBOARD_LATE_SQL,
    "user_leaderboard_stream": ref.USER_LEADERBOARD_STREAM_SQL,
    "user_sessions_stream": ref.USER_SESSIONS_STREAM_SQL,
    "mean_session_length_stream": ref.MEAN_SESSION_LENGTH_STREAM_SQL,
}

NAMES = ("game_log_lines", "game_messages", "corpus_lines", "ride_messages")


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_stream_matches_reference_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    got = spark_rows(getattr(queries, name)(spark, tables_dir))
    want = duckdb_rows(tables_dir, CASES[name], NAMES)
    assert_same(got, want, f"{name} on {which}")


def test_word_count_stream_equals_batch(spark, tables_small):
    from scoreline.plans import catalog

    got = {r.word: r["count"] for r in queries.word_count_stream(spark, tables_small).collect()}
    want = {r.word: r["count"] for r in catalog.word_counts(spark, tables_small).collect()}
    assert got == want


def test_routed_export_lines(spark, tables_small):
    from collections import Counter

    rows = queries.routed_stream_export(spark, tables_small).collect()
    by_dest = {d: Counter() for d in ("team_scores", "user_scores", "sessions")}
    for r in rows:
        line = r.line
        if r.destination == "team_scores":
            line = line.split(", processing_time: ")[0]
        by_dest[r.destination][line] += 1
    teams = queries.team_leaderboard_stream(spark, tables_small).collect()
    assert by_dest["team_scores"] == Counter(
        f"team: {t.team}, total_score: {t.total_score}, window_start: {t.window_start:%Y-%m-%d %H:%M:%S}.000"
        for t in teams)
    users = queries.user_leaderboard_stream(spark, tables_small).collect()
    assert by_dest["user_scores"] == Counter(f"user: {u.user}, total_score: {u.total_score}" for u in users)
    means = queries.mean_session_length_stream(spark, tables_small).collect()
    assert by_dest["sessions"] == Counter(f"mean_duration: {m.mean_duration!r}" for m in means)
