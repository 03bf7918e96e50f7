"""Profiles, returns, league places, sessions by team and word weights on a few rows made up
for each rule."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile

import pytest

from scoreline.operators import players, sessions, text
from scoreline.plans import jobs
from scoreline.sinks.files import latest_version
from tests.test_game_rules import HOUR, events_of, lines_df

DAY = 24 * HOUR


def day(n: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=n)


def test_profiles_join_all_grains_and_replace_the_table(spark):
    table = tempfile.mkdtemp(prefix="profiles-")
    crowd = [f"p{i},red,1,0" for i in range(9)]
    kim = ["kim,red,1,0", "kim,blue,2,60000", f"kim,Blue,3,{DAY}", "kim,red,0,60000", f"kim,blue,5,{DAY}", ",,7,0", "bot,red,900,0", "broken"]
    jobs.player_profiles(lines_df(spark, crowd), table)
    found = {r.user: r for r in jobs.player_profiles(lines_df(spark, crowd + kim), table).collect()}
    assert latest_version(spark, table) == 2 and len(found) == 12
    assert tuple(found["kim"])[1:] == (5, 11, dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 2), 2, 3, "blue", 2, 660, 0)
    assert found["bot"].spam_hours == 1 and found[""].main_team == ""


def test_retention_and_active_players(spark):
    plays = {"kim": [0, 1, 1, 8], "lou": [0, 7], "mia": [1], "far": [40000]}
    events = events_of(spark, *[(user, "red", 1, n * DAY + k) for user, days in plays.items() for k, n in enumerate(days)])
    found = sorted(tuple(r) for r in players.player_retention(events).collect())
    assert found == [(day(0), 0, 2, 2, 1.0), (day(0), 1, 1, 2, 0.5), (day(0), 7, 1, 2, 0.5), (day(0), 8, 1, 2, 0.5),
                     (day(1), 0, 1, 1, 1.0), (day(40000), 0, 1, 1, 1.0)]
    found = sorted(tuple(r) for r in players.active_players(events).collect())
    assert found == [(day(0), 2, 2, 2, 2), (day(1), 2, 3, 3, 1), (day(7), 1, 3, 3, 0), (day(8), 1, 2, 3, 0), (day(40000), 1, 1, 1, 1)]


@pytest.mark.parametrize("ranges", [1, 3, 256])
def test_league_places(spark, ranges):
    rng = random.Random(ranges)
    rows = [(f"t{t}", dt.datetime(2024, 1, n), rng.choice([-5, 0, 0, 3, 10**12, rng.randint(0, 50)]))
            for n in (1, 2, 4) for t in range(40) if rng.random() < 0.8]
    place = {(team, at.day): 1 + sum(at == b and other > score for _, b, other in rows) for team, at, score in rows}
    found = players.league_table(spark.createDataFrame(rows, "team string, window_start timestamp, total_score long"), ranges).collect()
    assert len(found) == len(rows)
    for r in found:
        before = place.get((r.team, r.day.day - 1))
        assert r.place == place[r.team, r.day.day]
        assert r.climbed == (None if before is None else before - r.place)


def test_session_counts_once_for_each_of_its_teams(spark):
    # Kim plays for two teams in one session that crosses the bounds of time slices, then for a third.
    events = events_of(spark, *[("kim", "red" if n % 2 else "blue", 1, n * 240_000) for n in range(10)], ("kim", "red", 1, 240_000),
                       ("kim", "", 1, HOUR), ("lou", "red", 1, HOUR - 300_000))
    found = {(r.window_start.hour, r.team): (r.sessions, r.mean_duration) for r in sessions.session_length_by_team(events).collect()}
    assert found == {(0, "red"): (2, (9 * 240 + 300 + 300) / 2), (0, "blue"): (1, 9 * 240 + 300.0), (1, ""): (1, 300.0)}


def test_word_weights(spark):
    lines = [("a", "The the cat"), ("a", ""), ("b", "the dog"), ("c", "...")]
    corpus = spark.createDataFrame(lines, "file_name string, text string")
    found = {(r.file_name, r.word): (r["count"], r.files, r.weight) for r in jobs.word_weights(corpus).collect()}
    assert found == {("a", "the"): (2, 2, pytest.approx(2 / 3 * math.log(3 / 2))), ("a", "cat"): (1, 1, pytest.approx(math.log(3) / 3)),
                     ("b", "the"): (1, 2, pytest.approx(math.log(3 / 2) / 2)), ("b", "dog"): (1, 1, pytest.approx(math.log(3) / 2))}
    total = {r.word: r["count"] for r in text.word_counts(corpus).collect()}
    assert total == {"the": 3, "cat": 1, "dog": 1}


def test_team_history(spark):
    plays = [("red", 0), ("red", 5 * HOUR), ("blue", 5 * HOUR), ("", 5 * HOUR), ("", 6 * HOUR), ("red", 9 * HOUR)]
    found = sorted(tuple(r) for r in players.team_history(events_of(spark, *[("kim", team, 2, ms) for team, ms in plays])).collect())
    at = lambda hour: dt.datetime(1970, 1, 1, hour)
    assert found == [("kim", 1, "red", at(0), at(5), 2, 4), ("kim", 2, "blue", at(5), at(5), 1, 2),
                     ("kim", 3, "", at(5), at(9), 2, 4), ("kim", 4, "red", at(9), None, 1, 2)]


def test_search_index(spark):
    lines = [("a", 2, "The cat the"), ("a", 1, "the dog"), ("a", 1, "THE end"), ("b", 1, "cat dog"), ("b", 2, "")]
    index = jobs.text_search_index(spark.createDataFrame(lines, "file_name string, line_no int, text string"), tempfile.mkdtemp(prefix="index-"))
    assert {(r.word, r.file_name): r.lines for r in index.collect()} == {
        ("the", "a"): [1, 2], ("cat", "a"): [2], ("dog", "a"): [1], ("end", "a"): [1], ("cat", "b"): [1], ("dog", "b"): [1]}
    search = lambda *words: sorted(tuple(r) for r in text.lines_holding(index, list(words)).collect())
    assert search("CAT", "the", "cat") == [("a", 2)] and search("dog") == [("a", 1), ("b", 1)] and search("dog", "no") == []


def test_spellings_of_one_player(spark):
    same = [["Kim", "KIM", "\u3000kim\ufeff", "kim "], ["stra\u00dfe", "STRASSE"], ["caf\u00e9", "CAFE\u0301"], ["cafe"], ["k im"],
            ["", " ", "\u2003"], ["\u03a3\u03af\u03c2", "\u03c3\u03b9\u0301\u03c3"], ["\x1cx"], ["x"]]
    counts = {name: 1 + (name == "KIM") for names in same for name in names}
    lines = [f"{name},red,{3 * n},0" for name, n in counts.items() for _ in range(n)]
    table = jobs.player_spellings(lines_df(spark, lines), tempfile.mkdtemp(prefix="spellings-"))
    player = {name: min(names, key=lambda n: (-counts[n], n.encode())) for names in same for name in names}
    assert {r.user: r.player for r in table.collect()} == player
    merged = {tuple(r) for r in players.merged_scores(table).collect()}
    assert merged == {(player[names[0]], len(names), sum(counts[n] for n in names), sum(3 * counts[n] ** 2 for n in names)) for names in same}


def test_forecast_learns_from_earlier_days_only(spark):
    cutoff = dt.datetime(1970, 2, 1, tzinfo=dt.timezone.utc)
    end = 31 * DAY
    # Regulars play daily and come back; guests played once, a week before each date, and don't.
    regulars = [(f"r{i}", "red", 1, end - n * DAY) for i in range(40) for n in range(-2, 12)]
    guests = [(f"g{i}-{n}", "red", 1, end - n * DAY) for i in range(40) for n in range(1, 12)]
    edges = [("first", "red", 1, end - 7 * DAY), ("gone", "red", 1, end - 7 * DAY - 1), ("late", "red", 1, end - 1), ("late", "red", 1, end + 3 * DAY),
             ("back", "red", 1, end - 1), ("back", "red", 1, end + 3 * DAY - 1), ("new", "red", 1, end), ("far", "red", 1, 400 * DAY)]
    found = {r.user: r for r in players.return_forecast(events_of(spark, *regulars, *guests, *edges), cutoff).collect()}
    assert {u for u in found if u[0] not in "rg"} == {"first", "late", "back"}
    assert [found[u].returned for u in ("r0", "g0-1", "first", "late", "back")] == [True, False, False, False, True]
    assert found["r0"].p_return > 0.8 and found["g0-1"].p_return < 0.2
    before = [e for e in [*regulars, *guests, *edges] if e[3] < end]
    again = {r.user: r for r in players.return_forecast(events_of(spark, *before, ("g0-1", "red", 1, end)), cutoff).collect()}
    assert {u: r.p_return for u, r in again.items()} == {u: r.p_return for u, r in found.items()}
    assert [u for u, r in again.items() if r.returned] == ["g0-1"]
    assert [r.p_return for r in players.return_forecast(events_of(spark, ("kim", "red", 1, end - 1)), cutoff).collect()] == [0.5]


def test_forecast_reports_its_error(spark):
    cutoff = dt.datetime(1970, 1, 8, tzinfo=dt.timezone.utc)
    lines = lines_df(spark, [f"kim,red,1,{6 * DAY}", f"lou,red,1,{6 * DAY}", f"lou,red,1,{7 * DAY}"])
    found = jobs.return_forecast(lines, tempfile.mkdtemp(prefix="forecast-"), cutoff)
    assert found.metrics == {"players": 2, "error": 0.25, "plain_error": 0.25} and found.rows.count() == 2
    none = jobs.return_forecast(lines.limit(0), tempfile.mkdtemp(prefix="forecast-"), cutoff)
    assert none.metrics == {"players": 0, "error": None, "plain_error": None}
