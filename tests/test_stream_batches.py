"""Streaming jobs over many micro-batches, and across a stop and restart, give
the same rows as their batch restatements."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from scoreline.sources.streams import MESSAGE_SCHEMA, stream_parquet
from scoreline.streaming import jobs, queries
from scoreline.streaming import reference_sql as ref
from tests.compare import assert_same, duckdb_rows, spark_rows
from tests.landing import land_in_files

NAMES = ("game_log_lines", "game_messages", "corpus_lines", "ride_messages")


@pytest.fixture(scope="module")
def landed(tables_small):
    """A tables folder whose game_messages are six arrival-ordered files."""
    folder = tempfile.mkdtemp(prefix="landed-")
    land_in_files(os.path.join(tables_small, "game_messages.parquet"),
                  os.path.join(folder, "game_messages.parquet"), 6)
    for name in ("game_log_lines", "corpus_lines", "ride_messages"):
        shutil.copy(os.path.join(tables_small, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


MULTI = {
    "team_totals_hourly_stream": ref.TEAM_TOTALS_HOURLY_STREAM_SQL,
    "team_scores_without_spammers_stream": ref.TEAM_SCORES_WITHOUT_SPAMMERS_STREAM_SQL,
    "team_leaderboard_late": ref.TEAM_LEADERBOARD_LATE_SQL,
    "user_leaderboard_stream": ref.USER_LEADERBOARD_STREAM_SQL,
    "user_totals_stream": ref.USER_TOTALS_STREAM_SQL,
    "mean_session_length_stream": ref.MEAN_SESSION_LENGTH_STREAM_SQL,
    "user_sessions_stream": ref.USER_SESSIONS_STREAM_SQL,
}


@pytest.mark.parametrize("name", sorted(MULTI))
def test_one_file_per_batch(spark, landed, name):
    got = spark_rows(getattr(queries, name)(spark, landed, max_files_per_trigger=1))
    want = duckdb_rows(landed, MULTI[name], NAMES)
    assert_same(got, want, name)


def _two_runs(spark, tables_small, start, out_rows):
    """Run a job over the first half of the files, stop, add the rest, restart."""
    work = tempfile.mkdtemp(prefix="restart-")
    staged = os.path.join(work, "staged")
    paths = land_in_files(os.path.join(tables_small, "game_messages.parquet"), staged, 6)
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    for path in paths[:3]:
        shutil.copy2(path, inbox)
    for _ in range(2):
        source = stream_parquet(spark, inbox, MESSAGE_SCHEMA, 1)
        query = start(source, work)
        query.awaitTermination()
        assert query.exception() is None
        for path in paths[3:]:
            if not os.path.exists(os.path.join(inbox, os.path.basename(path))):
                shutil.copy2(path, inbox)
    return queries.read_batches(spark, os.path.join(work, out_rows), "x int").drop("batch_id")


def test_user_leaderboard_restart(spark, tables_small):
    rows = _two_runs(
        spark, tables_small,
        lambda src, work: jobs.user_leaderboard(src, f"{work}/out", f"{work}/checkpoint", 10, {"availableNow": True}),
        "out/rows",
    )
    assert_same(spark_rows(rows), duckdb_rows(tables_small, ref.USER_LEADERBOARD_STREAM_SQL, NAMES), "restart")


def test_team_scores_without_spammers_restart(spark, tables_small):
    rows = _two_runs(
        spark, tables_small,
        lambda src, work: jobs.team_scores_without_spammers_closing(
            src, f"{work}/out", f"{work}/checkpoint", 60, 2, None, {"availableNow": True}),
        "out/rows",
    )
    want = duckdb_rows(tables_small, ref.TEAM_SCORES_WITHOUT_SPAMMERS_STREAM_SQL, NAMES)
    assert_same(spark_rows(rows), want, "restart")


def test_word_count_stream_restart(spark, tables_small):
    from scoreline.plans import catalog
    from scoreline.sources.streams import read_corpus

    work = tempfile.mkdtemp(prefix="words-restart-")
    staged = os.path.join(work, "staged")
    paths = land_in_files(os.path.join(tables_small, "corpus_lines.parquet"), staged, 4, order=("line_id",))
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    for batch in (paths[:2], paths[2:]):
        for path in batch:
            shutil.copy2(path, inbox)
        query = jobs.word_count_updates(read_corpus(spark, inbox, 1), f"{work}/out", f"{work}/ck",
                                        {"availableNow": True})
        query.awaitTermination()
        assert query.exception() is None
    changes = queries.read_batches(spark, f"{work}/out", "word string, count long")
    got = {r.word: r["count"] for r in queries.latest_per_key(changes, "word", "count").collect()}
    want = {r.word: r["count"] for r in catalog.word_counts(spark, tables_small).collect()}
    assert got == want


def _land_two_runs(spark, src, start):
    work = tempfile.mkdtemp(prefix="two-runs-")
    paths = land_in_files(src, os.path.join(work, "staged"), 4)
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    for batch in (paths[:2], paths[2:]):
        for path in batch:
            shutil.copy2(path, inbox)
        query = start(stream_parquet(spark, inbox, MESSAGE_SCHEMA, 1), work)
        query.awaitTermination()
        assert query.exception() is None
    return work


def test_raw_tap_restart_lands_each_row_once(spark, tables_small):
    import pyarrow.parquet as pq
    from collections import Counter

    src = os.path.join(tables_small, "ride_messages.parquet")
    work = _land_two_runs(spark, src, lambda s, w: jobs.raw_message_tap(s, f"{w}/out", f"{w}/ck", {"availableNow": True}))
    got = Counter((r.message_id, r.publish_time, bytes(r.data)) for r in spark.read.parquet(f"{work}/out").collect())
    table = pq.read_table(src)
    want = Counter(zip(table.column("message_id").to_pylist(),
                       [t.replace(tzinfo=None) for t in table.column("publish_time").to_pylist()],
                       table.column("data").to_pylist()))
    assert got == want


def test_ingest_stream_restart_covers_each_message_once(spark, tables_small):
    src = os.path.join(tables_small, "game_messages.parquet")
    work = _land_two_runs(spark, src, lambda s, w: jobs.ingest_game_messages(
        s, f"{w}/events", f"{w}/quarantine", f"{w}/ck", {"availableNow": True}))
    events = queries.read_batches(spark, f"{work}/events", "x int").select("message_id")
    quarantine = queries.read_batches(spark, f"{work}/quarantine", "x int").select("message_id")
    ids = events.unionAll(quarantine)
    distinct = spark.read.parquet(src).select("message_id").distinct().count()
    assert ids.count() == ids.distinct().count() == distinct


def test_mean_session_length_restart(spark, tables_small):
    rows = _two_runs(
        spark, tables_small,
        lambda src, work: jobs.mean_session_length(src, f"{work}/out", f"{work}/checkpoint", 5, 30,
                                                   {"availableNow": True}),
        "out/rows",
    ).select("window_start", "mean_duration")
    want = duckdb_rows(tables_small, ref.MEAN_SESSION_LENGTH_STREAM_SQL, NAMES)
    assert_same(spark_rows(rows), want, "restart")


def test_team_leaderboard_late_restart(spark, tables_small):
    rows = _two_runs(
        spark, tables_small,
        lambda src, work: jobs.team_leaderboard(src, f"{work}/out", f"{work}/checkpoint", 60, 120, 2,
                                                {"availableNow": True}, 4),
        "out/rows",
    ).select("team", "window_start", "pane_index", "timing", "total_score")
    want = duckdb_rows(tables_small, ref.TEAM_LEADERBOARD_LATE_SQL, NAMES)
    assert_same(spark_rows(rows), want, "restart")
