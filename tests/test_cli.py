"""The command line runs a batch job from raw text files. The log lines are
invented for the test."""

from __future__ import annotations

import os
import tempfile

from scoreline.__main__ import main


def test_user_score_from_text_files(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    with open(os.path.join(folder, "events-00000.csv"), "w", encoding="utf-8") as f:
        f.write("user,team,score,timestamp\n")
        f.write("eve_Larks,Larks,4,1620121200000\n")
        f.write('"fay,x",Moles,9,1620124800000,2021-05-04 10:40\n')
        f.write("eve_Larks,Larks,6,1620132000000\n")
        f.write("broken line\n")
    out = os.path.join(tempfile.mkdtemp(prefix="out-"), "users")
    main(["user-score", "--text", os.path.join(folder, "*.csv"), "--output", out])
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["user: eve_Larks, total_score: 10", "user: fay,x, total_score: 9"]


def test_leaderboard_command_writes_panes_and_rejects(spark):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    from scoreline.streaming.queries import read_batches

    inbox = tempfile.mkdtemp(prefix="inbox-")
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up messages: twelve events of team a at minute 5, a bad payload, and a
    # later event that closes the first hour.
    rows = [(i, base + dt.timedelta(minutes=5), f"u{i},a,1,{int((base + dt.timedelta(minutes=5)).timestamp() * 1000)}")
            for i in range(1, 13)]
    rows.append((13, base + dt.timedelta(minutes=6), "garbage"))
    rows.append((14, base + dt.timedelta(minutes=90), f"z,z,1,{int((base + dt.timedelta(minutes=90)).timestamp() * 1000)}"))
    table = pa.table({"message_id": pa.array([r[0] for r in rows], pa.int64()),
                      "publish_time": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
                      "data": pa.array([r[2].encode() for r in rows], pa.binary())})
    pq.write_table(table, os.path.join(inbox, "part-000.parquet"))
    work = tempfile.mkdtemp(prefix="lb-")
    main(["leaderboard", "--subscription", inbox, "--output", f"{work}/out", "--checkpoint", f"{work}/ck",
          "--available-now", "--key-buckets", "2"])
    panes = read_batches(spark, f"{work}/out/team_scores/rows", "x int").where("team = 'a'").collect()
    assert sorted((p.pane_index, p.timing, p.total_score) for p in panes) == [(0, "EARLY", 10), (1, "ON_TIME", 12)]
    rejects = read_batches(spark, f"{work}/out/rejects", "x int").collect()
    assert [(r.message_id, r.reason) for r in rejects] == [(13, "bad_line")]


def test_player_commands(spark, capsys):
    folder = tempfile.mkdtemp(prefix="players-")
    with open(os.path.join(folder, "events.csv"), "w", encoding="utf-8") as f:
        f.write("Eve,Larks,4,1620121200000\neve ,Larks,6,1620132000000\nEve,Larks,1,1620300000000\n")
    logs = ["--text", os.path.join(folder, "*.csv")]
    main(["player-names", *logs, "--output", f"{folder}/names"])
    assert {(r.user, r.player) for r in spark.read.parquet(f"{folder}/names/version=1").collect()} == {("Eve", "Eve"), ("eve ", "Eve")}
    main(["return-forecast", "--cutoff", "2021-05-05T00:00", *logs, "--output", f"{folder}/forecast"])
    assert '"players": 2, "error": 0.25' in capsys.readouterr().out
    assert {(r.user, r.returned) for r in spark.read.parquet(f"{folder}/forecast").collect()} == {("Eve", True), ("eve ", False)}


def test_ride_demand_command(spark):
    from tests.test_late_and_repeated import PLACES, deliver

    work = tempfile.mkdtemp(prefix="demand-")
    deliver(spark, f"{work}/inbox", PLACES)
    main(["ride-demand", "--topic", f"{work}/inbox", "--output", f"{work}/out", "--checkpoint", f"{work}/ck", "--available-now",
          "--window-minutes", "1440"])
    found = {(r.lat_cell, r.lon_cell): (r.rides, r.pickups) for r in spark.read.parquet(f"{work}/out/demand").collect()}
    assert found == {(115, -323): (2, 1), (-9000, 18000): (1, 0), (9000, -18000): (1, 0)}
