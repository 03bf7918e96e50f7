"""Rules of ingest, totals, spam detection and sessions, each on a few lines made up for it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scoreline.operators import events as ev
from scoreline.operators import scores, sessions

HOUR = 3_600_000


def lines_df(spark, lines):
    rows = [(i + 1, "logs/test.csv", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line string")


def events_of(spark, *rows):
    """Events given as (user, team, score, epoch_ms)."""
    return ev.parse_game_lines(lines_df(spark, [",".join(map(str, row)) for row in rows]))


def utc(*args):
    return dt.datetime(*args)


def test_user_total_spans_teams_and_time(spark):
    events = events_of(spark, ("kim", "red", 4, 0), ("kim", "blue", -1, 900 * HOUR), ("lou", "red", 0, 0))
    assert {r.user: r.total_score for r in scores.user_totals(events).collect()} == {"kim": 3, "lou": 0}


def test_windows_are_half_open(spark):
    events = events_of(spark, ("kim", "red", 1, HOUR - 1), ("kim", "red", 10, HOUR), ("lou", "red", 100, -1))
    got = scores.team_window_totals(events, 60).collect()
    assert {r.window_start: r.total_score for r in got} == {
        utc(1969, 12, 31, 23): 100, utc(1970, 1, 1, 0): 1, utc(1970, 1, 1, 1): 10}


@pytest.mark.parametrize("start, stop", [("1970-01-01-01-00", "1970-01-01-02-00"), ("1970-1-1-1-0", "1970-1-1-2-0")])
def test_range_bounds_are_excluded(spark, start, stop):
    times = [HOUR - 1, HOUR, HOUR + 1, 2 * HOUR - 1, 2 * HOUR]
    events = events_of(spark, *[("kim", "red", i, ms) for i, ms in enumerate(times)])
    assert sorted(r.score for r in ev.time_range_filter(events, start, stop).collect()) == [2, 3]


def test_mean_session_length_per_window_of_the_end(spark):
    # Kim plays 60 s and then once more; Lou plays through the half hour's end.
    events = events_of(spark, ("kim", "red", 1, 0), ("kim", "red", 1, 60_000), ("kim", "red", 1, 600_000),
                       ("lou", "red", 1, 1_600_000))
    got = sessions.mean_session_length(sessions.sessionize(events, 5), 30).collect()
    assert {r.window_start.minute: (r.sessions, r.mean_duration) for r in got} == {0: (2, 330.0), 30: (1, 300.0)}


@pytest.mark.parametrize(
    "times, expected",
    [
        ([0, 300_000], [(0, 300, 1), (300_000, 300, 1)]),
        ([0, 299_999], [(0, 599, 2)]),
        ([0, 0, 0], [(0, 300, 3)]),
        ([1_500_000], [(1_500_000, 300, 1)]),
    ],
)
def test_session_gaps(spark, times, expected):
    lines = [f"u,t,1,{ms}" for ms in times]
    got = sessions.sessionize(ev.parse_game_lines(lines_df(spark, lines)), 5).collect()
    assert sorted((int(r.session_start.timestamp() * 1000), r.duration_s, r.events) for r in got) == expected


def test_session_ending_on_boundary_counts_in_earlier_window(spark):
    events = ev.parse_game_lines(lines_df(spark, ["u,t,1,1500000"]))
    got = sessions.mean_session_length(sessions.sessionize(events, 5), 30).collect()
    assert [(r.window_start, r.sessions) for r in got] == [(utc(1970, 1, 1, 0, 0), 1)]


def test_sessions_split_across_buckets_are_merged(spark):
    # One event per 4 minutes over three hours: one long session across hourly buckets.
    lines = [f"u,t,1,{i * 240_000}" for i in range(45)]
    got = sessions.sessionize(ev.parse_game_lines(lines_df(spark, lines)), 5, bucket_minutes=60).collect()
    assert [(r.events, r.duration_s) for r in got] == [(45, 44 * 240 + 300)]


ACCEPTED = {
    "u,t,5,1000": ("u", "t", 5),
    "u,t,5,1000,x,y": ("u", "t", 5),
    "u,t, 5 ,1000": ("u", "t", 5),
    "u,t,+5,1000": ("u", "t", 5),
    "u,t,-5,-1000": ("u", "t", -5),
    "u,t,5,1000\r": ("u", "t", 5),
    "u,t,\t7\t,1000": ("u", "t", 7),
    '"u,1",t,5,1000': ("u,1", "t", 5),
    '"u""1",t,5,1000': ('u"1', "t", 5),
    ",,5,1000": ("", "", 5),
    " u,t,5,1000": (" u", "t", 5),
    "﻿u,t,5,1000": ("﻿u", "t", 5),
    "USER1_X,T,5,1000": ("USER1_X", "T", 5),
    'u,t,"5",1000': ("u", "t", 5),
    'u,t,5,1000,"x': ("u", "t", 5),
    'u,t,5,"1000': ("u", "t", 5),
    '"u"x,t,5,1000': ("ux", "t", 5),
    '"u"x"y""z,t"t",5,1000': ('ux"y""z', 't"t"', 5),
    "u,t,5,-62135596800000": ("u", "t", 5),
    "u,t,5,253402300799999": ("u", "t", 5),
}
REJECTED = [
    "",
    "u,t,5",
    "u,t,,1000",
    '"u,t,5,1000',
    'u,t,5,"10,00',
    "u,t,5.0,1000",
    "u,t,1e3,1000",
    "user,team,score,timestamp,readable_time",
    "u,t,1_000,1000",
    "u,t,٥,1000",
    "u,t,99999999999999999999,1000",
    "u,t,5,9223372036854775807",
    "u,t,5,253402300800000",
    "u\tt\t5\t1000",
]


def test_line_validity(spark):
    lines = list(ACCEPTED) + REJECTED
    got = ev.classify_lines(lines_df(spark, lines)).select("line", "valid", "user", "team", "score").collect()
    by_line = {r.line: r for r in got}
    for line, (user, team, score) in ACCEPTED.items():
        row = by_line[line]
        assert row.valid, line
        assert (row.user, row.team, row.score) == (user, team, score), line
    for line in REJECTED:
        assert not by_line[line].valid, repr(line)


@pytest.mark.parametrize(
    "line, reason",
    [
        ("", "too_few_fields"),
        ("u,t,5", "too_few_fields"),
        ('"u",t,5', "too_few_fields"),
        (None, "no_text"),
        ('"u,t,5,1000', "too_few_fields"),
        ('u,t,"5,', "too_few_fields"),
        ("u,t,5.0,1000", "bad_score"),
        ("user,team,score,timestamp", "bad_score"),
        ("u,t,5,", "bad_time"),
        ('"u",t,5,', "bad_time"),
        ("u,t,5,9223372036854775807", "bad_time"),
        ("u,t,5,1000", None),
    ],
)
def test_reject_reason(spark, line, reason):
    row = ev.classify_lines(lines_df(spark, [line])).select("valid", "reason").first()
    assert row.reason == reason and row.valid == (reason is None)


def test_quoted_field_count(spark):
    from scoreline.functions.parsing import csv_fields

    df = spark.createDataFrame([('"a",b',), ('"a",b,',), ('"a"',), ('x,"a,b"',), ('x,"a,',), ('"',)], "line string")
    got = [r.f for r in df.select(csv_fields(F.col("line")).alias("f")).collect()]
    assert got == [["a", "b"], ["a", "b", ""], ["a"], ["x", "a,b"], ["x", "a,"], [""]]


def test_every_line_is_valid_or_rejected(spark):
    lines = lines_df(spark, list(ACCEPTED) + REJECTED + [None])
    valid = ev.parse_game_lines(lines).select("line_id")
    rejected = ev.game_line_rejects(lines).select("line_id")
    assert valid.count() + rejected.count() == lines.count()
    assert valid.intersect(rejected).count() == 0


def test_event_time_is_utc_instant(spark):
    row = ev.parse_game_lines(lines_df(spark, ["u,t,1,1620121200123"])).first()
    assert row.event_time == utc(2021, 5, 4, 9, 40, 0, 123000)


def test_message_decoding_and_rejects(spark):
    publish = utc(2026, 3, 2, 0, 0)
    rows = [
        (1, publish, b"u,t,5,1000"),
        (1, publish, b"u,t,5,1000"),
        (2, publish, b"\xed\xa0\x80,t,5,1000"),
        (3, publish, b"u,t,x,1000"),
        (4, publish, b"u,t,5,1000"),
        (5, publish, b""),
    ]
    msgs = spark.createDataFrame(rows, "message_id long, publish_time timestamp, data binary")
    assert sorted(r.message_id for r in ev.parse_game_messages(msgs).collect()) == [1, 4]
    reasons = {r.message_id: r.reason for r in ev.game_message_rejects(msgs).collect()}
    assert reasons == {2: "not_utf8", 3: "bad_line", 5: "bad_line"}
    decoded = {r.message_id: r.line for r in ev.decode_messages(msgs).collect()}
    assert decoded[2] is None and decoded[5] == ""


def test_long_quoted_field(spark):
    quoted = '"' + '""' * 100_000 + '",t,5,1000'
    got = ev.parse_game_lines(lines_df(spark, [quoted])).collect()
    assert [(r.user, r.score) for r in got] == [('"' * 100_000, 5)]
