"""Replays don't depend on how the message table is stored, and outputs read back whole."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from scoreline.plans import jobs
from scoreline.sources.streams import as_messages
from scoreline.streaming import queries
from tests.compare import assert_same, spark_rows


@pytest.fixture(scope="module")
def scattered(spark, tables_small, tmp_path_factory):
    """The messages in 40 files, dealt out by a hash of their id."""
    folder = str(tmp_path_factory.mktemp("scattered"))
    messages = spark.read.parquet(f"{tables_small}/game_messages.parquet")
    messages.repartition(40, "message_id").write.parquet(f"{folder}/game_messages.parquet")
    return folder


@pytest.mark.parametrize("name", ["game_message_ingest_stream", "user_totals_stream", "user_leaderboard_stream",
                                  "team_totals_hourly_stream", "team_leaderboard_stream", "user_sessions_stream",
                                  "spam_users_stream", "mean_session_length_stream"])
def test_forty_files_give_the_rows_of_one(spark, tables_small, scattered, name):
    query = getattr(queries, name)
    got = query(spark, scattered, max_files_per_trigger=16)
    assert_same(spark_rows(got), spark_rows(query(spark, tables_small)), name)


def test_forty_files_give_the_report_lines_of_one(spark, tables_small, scattered):
    def lines(rows):  # without the time of writing
        return spark_rows(rows.withColumn("line", F.regexp_replace("line", "processing_time: .*", "")))

    got = queries.routed_stream_export(spark, scattered, max_files_per_trigger=16)
    assert_same(lines(got), lines(queries.routed_stream_export(spark, tables_small)), "routed_stream_export")


def lines_of(spark, *lines):
    return spark.createDataFrame([(i, "f", x) for i, x in enumerate(lines)], "line_id long, file_name string, line string")


def test_ingest_without_rejects_or_events(spark, tmp_path):
    jobs.game_log_ingest(lines_of(spark, "u,t,5,1000"), str(tmp_path / "a"))
    assert jobs.read_ingested_rejects(spark, str(tmp_path / "a")).count() == 0
    assert jobs.game_log_ingest(lines_of(spark, "broken"), str(tmp_path / "b")).rows.count() == 0
    assert jobs.read_ingested_rejects(spark, str(tmp_path / "b")).count() == 1


def test_carriage_return_in_a_user_name(spark, tmp_path):
    lines = spark.createDataFrame([("user: a\rb, total_score: 5",)], "line string")
    assert [r.line for r in jobs.export_text_shards(lines, str(tmp_path / "a"))
            .collect()] == ["user: a\rb, total_score: 5"]


def test_broker_columns_become_messages(spark):
    rows = spark.createDataFrame([(0, 7, dt.datetime(2024, 1, 1), bytearray(b"u,t,1,2"))],
                                 "partition int, offset long, timestamp timestamp, value binary")
    got = as_messages(rows, {"message_id": "offset * 1000 + partition", "publish_time": "timestamp", "data": "value"})
    assert got.select("message_id", F.decode("data", "UTF-8")).first()[:] == (7000, "u,t,1,2")
