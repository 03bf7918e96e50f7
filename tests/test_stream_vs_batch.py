"""Live team leaderboard over random micro-batch boundaries equals its batch replay.

Messages are generated for the test: three teams, small delays with some hours-late
and far-future events, adjacent redeliveries and a few invalid payloads.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scoreline.operators import events as ev
from scoreline.operators import leaderboard
from scoreline.sources.streams import MESSAGE_SCHEMA, stream_parquet
from scoreline.streaming import jobs
from scoreline.streaming.queries import read_batches

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def make_messages(seed: int):
    rng = random.Random(seed)
    rows = []
    for i in range(600):
        event = BASE + dt.timedelta(seconds=rng.randrange(0, 5 * 3600))
        delay = rng.choice([rng.randrange(0, 90)] * 8 + [rng.randrange(3600, 4 * 3600)])
        publish = event + dt.timedelta(seconds=delay)
        if rng.random() < 0.01:
            event = event + dt.timedelta(days=400)
        payload = f"u{rng.randrange(20)},{rng.choice('abc')},{rng.randrange(1, 20)},{int(event.timestamp() * 1000)}"
        if rng.random() < 0.02:
            payload = "not,a,valid,line"
        rows.append((i + 1, publish, payload.encode()))
        if rng.random() < 0.02:
            rows.append((i + 1, publish, payload.encode()))
    # A burst of late events for one team's first hour, published an hour after it closed.
    for j in range(45):
        event = BASE + dt.timedelta(minutes=10, seconds=j)
        publish = BASE + dt.timedelta(hours=2, seconds=j)
        rows.append((10_000 + j, publish, f"late{j},a,1,{int(event.timestamp() * 1000)}".encode()))
    rows.sort(key=lambda r: (r[1], r[0]))
    return rows, rng


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_live_leaderboard_equals_batch_replay(spark, seed):
    rows, rng = make_messages(seed)
    inbox = tempfile.mkdtemp(prefix="inbox-")
    cuts = sorted(rng.sample(range(1, len(rows)), 5))
    start = time.time() - 100
    for i, (lo, hi) in enumerate(zip([0] + cuts, cuts + [len(rows)])):
        part = rows[lo:hi]
        table = pa.table({"message_id": pa.array([r[0] for r in part], pa.int64()),
                          "publish_time": pa.array([r[1] for r in part], pa.timestamp("us", tz="UTC")),
                          "data": pa.array([r[2] for r in part], pa.binary())})
        path = os.path.join(inbox, f"part-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (start + i, start + i))
    work = tempfile.mkdtemp(prefix="live-")
    source = stream_parquet(spark, inbox, MESSAGE_SCHEMA, 1)
    query = jobs.team_leaderboard(source, f"{work}/out", f"{work}/ck", 60, 120, 2, {"availableNow": True}, 2)
    query.awaitTermination()
    live = sorted(tuple(r) for r in read_batches(spark, f"{work}/out/rows", "x int").drop("batch_id").select(
        "team", "window_start", "pane_index", "timing", "total_score").collect())

    messages = spark.read.parquet(inbox)
    broker_end = messages.agg(F.max("publish_time").alias("end_time"))
    batch = leaderboard.team_leaderboard_replay(ev.parse_game_messages(messages), broker_end, 60, 120, 2)
    assert live == sorted(tuple(r) for r in batch.collect())
    assert {r[3] for r in live} == {"EARLY", "ON_TIME", "LATE"}
