"""Live leaderboards across micro-batches: early, on-time and late panes, and a
burst of identical events. Messages are invented for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scoreline.sources.streams import MESSAGE_SCHEMA, stream_parquet
from scoreline.streaming import jobs
from scoreline.streaming.queries import read_batches

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def minute(m: float) -> dt.datetime:
    return BASE + dt.timedelta(minutes=m)


def land(batches, score: int = 1) -> str:
    """Write each batch of (team, event_minute, publish_minute) as its own file."""
    folder = tempfile.mkdtemp(prefix="inbox-")
    next_id = 1
    start = time.time() - 100
    for i, batch in enumerate(batches):
        ids, pubs, data = [], [], []
        for team, event_min, pub_min in batch:
            ms = int(minute(event_min).timestamp() * 1000)
            ids.append(next_id)
            pubs.append(minute(pub_min))
            data.append(f"user_{team},{team},{score},{ms}".encode())
            next_id += 1
        table = pa.table({"message_id": pa.array(ids, pa.int64()),
                          "publish_time": pa.array(pubs, pa.timestamp("us", tz="UTC")),
                          "data": pa.array(data, pa.binary())})
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (start + i, start + i))
    return folder


SCRIPT = [
    [("a", 5, 5)] * 25,
    [("z", 70, 70)],
    [("z", 71, 71)],
    [("a", 6, 72)] * 23,
    [("z", 200, 200)],
    [("z", 201, 201)],
    [("a", 59, 202)] * 20,
]


@pytest.mark.parametrize("lateness, expected", [
    (0, [(0, "EARLY", 10), (1, "EARLY", 20), (2, "ON_TIME", 25)]),
    (120, [(0, "EARLY", 10), (1, "EARLY", 20), (2, "ON_TIME", 25), (3, "LATE", 45)]),
])
def test_team_panes(spark, lateness, expected):
    inbox = land(SCRIPT)
    work = tempfile.mkdtemp(prefix="panes-")
    source = stream_parquet(spark, inbox, MESSAGE_SCHEMA, 1)
    query = jobs.team_leaderboard(source, f"{work}/out", f"{work}/ck", 60, lateness, 2, {"availableNow": True}, 2)
    query.awaitTermination()
    rows = read_batches(spark, f"{work}/out/rows", "x int").where("team = 'a'").collect()
    assert sorted((r.pane_index, r.timing, r.total_score) for r in rows) == expected
    lines = spark.read.text(f"{work}/out/lines").collect()
    assert any(line.value.startswith("team: a, total_score: 25, window_start: 2024-01-01 00:00:00.000") for line in lines)


def test_a_closed_window_has_one_final_row(spark):
    # The hour closes at minute 62; a message of minute 61.5 then comes out of order.
    inbox = land([[("a", 5, 5)] * 3, [("z", 62, 62)], [("z", 63, 63)], [("a", 59, 61.5)], [("z", 200, 200)]])
    work = tempfile.mkdtemp(prefix="final-")
    source = stream_parquet(spark, inbox, MESSAGE_SCHEMA, 1)
    query = jobs.team_totals_closing(source, f"{work}/out", f"{work}/ck", 60, 2, {"availableNow": True}, 2)
    query.awaitTermination()
    rows = read_batches(spark, f"{work}/out", "x int").where("window_start < '2024-01-01 01:00:00'").collect()
    assert [(r.team, r.total_score) for r in rows] == [("a", 3)]


def test_burst_of_identical_events(spark):
    # 500 identical events of one user, then a later event to close the window.
    inbox = land([[("teamA", 1, 1)] * 500, [("teamB", 200, 200)]], score=10)
    work = tempfile.mkdtemp(prefix="burst-")
    source = stream_parquet(spark, inbox, MESSAGE_SCHEMA, 1)
    q1 = jobs.team_leaderboard(source, f"{work}/teams", f"{work}/ck1", 1, 0, 2, {"availableNow": True})
    q2 = jobs.user_leaderboard(source, f"{work}/users", f"{work}/ck2", 10, {"availableNow": True})
    q3 = jobs.mean_session_length(source, f"{work}/sessions", f"{work}/ck3", 5, 1, {"availableNow": True})
    for q in (q1, q2, q3):
        q.awaitTermination()
    teams = read_batches(spark, f"{work}/teams/rows", "x int").where("team = 'teamA'").collect()
    assert max(r.total_score for r in teams) == 5000
    assert {r.timing for r in teams} == {"EARLY", "ON_TIME"}
    users = read_batches(spark, f"{work}/users/rows", "x int").collect()
    assert max((r.event_count, r.total_score) for r in users) == (500, 5000)
    means = read_batches(spark, f"{work}/sessions/rows", "x int").collect()
    assert [r.mean_duration for r in means] == [300.0]


def test_running_within_matches_loop():
    import numpy as np

    from scoreline.streaming.stateful import running_within

    rng = np.random.default_rng(7)
    codes = rng.integers(0, 5, 200)
    values = rng.integers(-3, 50, 200).astype(np.int64)
    counts, sums = running_within(codes, values)
    seen, acc = {}, {}
    for i, (c, v) in enumerate(zip(codes.tolist(), values.tolist())):
        seen[c] = seen.get(c, 0) + 1
        acc[c] = acc.get(c, 0) + v
        assert (counts[i], sums[i]) == (seen[c], acc[c])


def test_rejects_are_kept_and_counted(spark):
    import pyarrow as pa

    folder = tempfile.mkdtemp(prefix="inbox-")
    publish = [minute(1)] * 4
    # Made-up payloads: two valid events, one bad line, one invalid UTF-8 payload.
    data = [b"u1,a,5,1704067260000", b"u2,a,7,1704067260000", b"not an event", b"\xc3,a,1,1704067260000"]
    table = pa.table({"message_id": pa.array([1, 2, 3, 4], pa.int64()),
                      "publish_time": pa.array(publish, pa.timestamp("us", tz="UTC")),
                      "data": pa.array(data, pa.binary())})
    pq.write_table(table, os.path.join(folder, "part-000.parquet"))
    work = tempfile.mkdtemp(prefix="rejects-")
    source = stream_parquet(spark, folder, MESSAGE_SCHEMA)
    kept = jobs.keep_rejects(source, f"{work}/rejects", f"{work}/ck-rejects", {"availableNow": True})
    board = jobs.user_leaderboard(source, f"{work}/users", f"{work}/ck-users", 1, {"availableNow": True})
    kept.awaitTermination()
    board.awaitTermination()
    rejects = {r.message_id: r.reason for r in read_batches(spark, f"{work}/rejects", "x int").collect()}
    assert rejects == {3: "bad_line", 4: "not_utf8"}
    metrics = [p["observedMetrics"].get("parse") for p in board.recentProgress if p["observedMetrics"]]
    assert sum(m["valid"] for m in metrics) == 2 and sum(m["rejected"] for m in metrics) == 2
