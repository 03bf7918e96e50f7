"""Batch jobs that write: outputs read back equal the computed rows, folders that
hold anything stay as they are, and valid plus rejected lines equal the input."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import Counter

from scoreline.operators import events as ev
from scoreline.operators import reports, scores, text
from scoreline.plans import catalog, jobs
from scoreline.sources import tables

RUN_TIME = dt.datetime(2026, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def lines_of(spark, folder):
    return Counter(r.value for r in spark.read.text(folder).collect())


def test_user_score_report(spark, tables_small):
    lines = tables.game_log_lines(spark, tables_small)
    out = tempfile.mkdtemp(prefix="user-report-")
    result = jobs.user_score_report(lines, out)
    expected = reports.user_report_lines(scores.user_totals(ev.parse_game_lines(lines)))
    assert lines_of(spark, out) == Counter(r.line for r in expected.collect())
    m = result.metrics
    assert m["inputs"] == lines.count() == m["valid"] + m["rejected"]
    assert m["rejected"] == ev.game_line_rejects(lines).count()
    assert sum(r.total_score for r in result.rows.collect()) == sum(
        r.score for r in ev.parse_game_lines(lines).collect())


def test_hourly_team_score_report(spark, tables_small):
    lines = tables.game_log_lines(spark, tables_small)
    out = tempfile.mkdtemp(prefix="team-report-")
    result = jobs.hourly_team_score_report(lines, out, "2026-03-05-06-00", "2026-03-09-18-30", 60, RUN_TIME)
    rows = result.rows.collect()
    assert {r.processing_time for r in rows} == {dt.datetime(2026, 4, 1)}
    back = spark.read.option("basePath", out).text(out).collect()
    assert len(back) == len(rows)
    by_window = Counter()
    for r in back:
        record = json.loads(r.value)
        assert list(record) == ["team", "total_score", "window_start", "processing_time"]
        assert r.window_id == record["window_start"].replace("-", "").replace(":", "").replace(" ", "T")[:15]
        assert record["processing_time"] == "2026-04-01 00:00:00.000"
        by_window[(record["window_start"], record["team"], record["total_score"])] += 1
    want = Counter((r.window_start.strftime("%Y-%m-%d %H:%M:%S.000"), r.team, r.total_score) for r in rows)
    assert by_window == want
    folders = [d for d in os.listdir(out) if d.startswith("window_id=")]
    assert len(folders) == len({r.window_start for r in rows})
    assert all(":" not in d for d in folders)


def test_word_count_report(spark, tables_small):
    corpus = tables.corpus_lines(spark, tables_small)
    out = tempfile.mkdtemp(prefix="words-")
    result = jobs.word_count_report(corpus, out)
    counts = {r.word: r["count"] for r in result.rows.collect()}
    assert lines_of(spark, out) == Counter(f"{w}: {c}" for w, c in counts.items())
    assert sum(counts.values()) == text.tokenize_lines(corpus).count()


def test_game_log_ingest(spark, tables_small):
    lines = tables.game_log_lines(spark, tables_small)
    out = tempfile.mkdtemp(prefix="ingest-")
    result = jobs.game_log_ingest(lines, out)
    events = result.rows
    rejects = jobs.read_ingested_rejects(spark, out)
    assert events.count() + rejects.count() == lines.count()
    assert events.select("line_id").distinct().count() == events.count()
    assert events.join(rejects, "line_id").count() == 0
    assert result.metrics["valid"] == events.count()
    stored = Counter(tuple(r) for r in rejects.collect())
    assert stored == Counter(tuple(r) for r in ev.game_line_rejects(lines).collect())


def test_sharded_text_export(spark, tables_small):
    got = Counter(r.line for r in catalog.sharded_text_export(spark, tables_small).collect())
    want = Counter(r.line for r in catalog.user_report_lines(spark, tables_small).collect())
    assert got == want


def test_per_window_export(spark, tables_small):
    got = catalog.per_window_export(spark, tables_small).collect()
    want = catalog.team_report_json(spark, tables_small).collect()
    grouped = Counter((r.window_id, json.dumps(json.loads(r.line), sort_keys=True)) for r in got)
    expected = Counter(
        (r.window_start.strftime("%Y%m%dT%H%M%S"), json.dumps(json.loads(r.line), sort_keys=True)) for r in want
    )
    assert grouped == expected


def test_team_report_layouts(spark, tables_small):
    totals = catalog.team_totals_hourly(spark, tables_small)
    lines = reports.team_report_lines(totals, RUN_TIME).collect()
    records = reports.team_report_json(totals, RUN_TIME).collect()
    for r in lines:
        assert r.line == (f"team: {r.team}, total_score: {r.line.split('total_score: ')[1].split(',')[0]}, "
                          f"window_start: {r.window_start:%Y-%m-%d %H:%M:%S}.000, "
                          f"processing_time: 2026-04-01 00:00:00.000")
    for r in records:
        record = json.loads(r.line)
        assert record["team"] == r.team and isinstance(record["total_score"], int)


def test_reports_are_utc_in_any_session_zone(spark, tables_small):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        lines = catalog.team_report_lines(spark, tables_small).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert all(r.line.endswith("processing_time: 2026-04-01 00:00:00.000") for r in lines)


def test_outputs_never_replace_anything(spark, tables_small):
    import pytest

    folder = tempfile.mkdtemp(prefix="foreign-")
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as f:
        f.write("not written by the jobs\n")
    lines = tables.game_log_lines(spark, tables_small)
    with pytest.raises(FileExistsError):
        jobs.user_score_report(lines, folder)
    assert os.path.exists(os.path.join(folder, "notes.txt"))
    out = os.path.join(tempfile.mkdtemp(prefix="own-"), "report")
    jobs.user_score_report(lines, out)
    written = sorted(os.listdir(out))
    for job in (jobs.user_score_report, jobs.hourly_team_score_report, jobs.game_log_ingest):
        with pytest.raises(FileExistsError):
            job(lines, out)
    assert sorted(os.listdir(out)) == written
