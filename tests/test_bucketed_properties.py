"""Properties of the skew-splitting plans: sessions built per (user, time bucket)
and merged, and running totals numbered per (key, bucket) with offsets, equal a
straightforward single-pass computation in Python."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scoreline.operators import leaderboard, sessions

GAP_MS = 300_000
BASE = dt.datetime(2026, 3, 2)

events_strategy = st.lists(
    st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.integers(0, 4 * 3_600_000).map(lambda x: x - x % 1000)),
    min_size=1, max_size=120,
)


def python_sessions(events):
    out = []
    by_user = {}
    for user, ms in events:
        by_user.setdefault(user, []).append(ms)
    for user, times in by_user.items():
        times.sort()
        first = last = times[0]
        n = 1
        for t in times[1:]:
            if t - last >= GAP_MS:
                out.append((user, first, last + GAP_MS, (last + GAP_MS - first) // 1000, n))
                first, n = t, 0
            last = t
            n += 1
        out.append((user, first, last + GAP_MS, (last + GAP_MS - first) // 1000, n))
    return sorted(out)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events_strategy, st.sampled_from([5, 10, 60]))
def test_sessions_match_single_pass(spark, events, bucket_minutes):
    rows = [(u, BASE + dt.timedelta(milliseconds=ms)) for u, ms in events]
    df = spark.createDataFrame(rows, "user string, event_time timestamp")
    got = sorted(
        (r.user, int((r.session_start - BASE).total_seconds() * 1000), int((r.session_end - BASE).total_seconds() * 1000),
         r.duration_s, r.events)
        for r in sessions.sessionize(df, 5, bucket_minutes=bucket_minutes).collect()
    )
    assert got == python_sessions(events)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 600_000), st.integers(-5, 50)),
                min_size=1, max_size=150),
       st.sampled_from([1, 3, 10]))
def test_running_totals_match_single_pass(spark, events, every):
    rows = [(i, BASE + dt.timedelta(milliseconds=ms), key, score) for i, (key, ms, score) in enumerate(events)]
    df = spark.createDataFrame(rows, "message_id long, publish_time timestamp, user string, score long")
    got = sorted(tuple(r) for r in leaderboard.running_totals_every(df, "user", every).collect())
    want = []
    state = {}
    for i, (key, ms, score) in sorted(enumerate(events), key=lambda e: (e[1][1], e[0])):
        n, total = state.get(key, (0, 0))
        n, total = n + 1, total + score
        state[key] = (n, total)
        if n % every == 0:
            want.append((key, n, total))
    assert got == sorted(want)
