"""Loads of log lines, made up for the test, are added to a lasting table of team totals."""

from __future__ import annotations

import tempfile

import pytest

from scoreline.plans import jobs

HOUR = 3_600_000


def lines(spark, *texts):
    return spark.createDataFrame([(i, "logs/x.csv", text) for i, text in enumerate(texts)], "line_id long, file_name string, line string")


def totals(spark, table):
    return {(r.team, r.window_start.hour): (r.first_score, r.total_score, r.loads, r.last_load)
            for r in jobs.read_team_scores(spark, table).collect()}


def test_loads_are_added_once_and_survive_a_stop(spark, monkeypatch):
    table = tempfile.mkdtemp(prefix="team-scores-")
    first = lines(spark, "kim,red,5,0", "kim,red,5,0", f"lou,blue,1,{HOUR}", "broken")
    assert jobs.add_team_scores(first, "2024-01-01", table) == {"inputs": 4, "valid": 3, "rejected": 1}
    after_first = {("red", 0): (10, 10, 1, "2024-01-01"), ("blue", 1): (1, 1, 1, "2024-01-01")}
    assert totals(spark, table) == after_first

    late = lines(spark, "kim,red,-3,60000", f"kim,red,2,{HOUR}", "no score")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(jobs, "read_ingested_rejects", stop)  # the run ends half-way
        jobs.add_team_scores(late, "2024-01-02", table)
    assert totals(spark, table) == after_first
    for _ in range(2):
        jobs.add_team_scores(late, "2024-01-02", table)
        jobs.add_team_scores(first, "2024-01-01", table)
    assert totals(spark, table) == after_first | {("red", 0): (10, 7, 2, "2024-01-02"), ("red", 1): (2, 2, 1, "2024-01-02")}
    rejects = spark.read.option("recursiveFileLookup", "true").parquet(f"{table}/rejects").collect()
    assert sorted((r.load, r.line) for r in rejects) == [("2024-01-01", "broken"), ("2024-01-02", "no score")]


def test_load_of_a_file(spark):
    names = ["logs/2024-01-02/03/x-2024-01-03.csv", "x12345-67-890", "٢٠٢٤-01-02", ""]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(jobs.load_of(df.n)).collect()] == ["2024-01-02", "2345-67-89", "", ""]
