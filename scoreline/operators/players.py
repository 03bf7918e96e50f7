"""What players did over all their events: profiles, returns after the first day, how many
were active, who is likely to play again, and who goes by several spellings of a name.

Days are UTC dates of the event time. Every operator first reduces the events to a row per
user and day (or hour and team), so a user with a large share of all events is as cheap as
others from there on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions.text import caseless_key
from scoreline.functions.windows import MICROS_PER_MINUTE, window_start
from scoreline.operators import spam
from scoreline.session import ship_package


def hourly_play(events: DataFrame) -> DataFrame:
    """``user, team, window_start, events, score, first_event, last_event`` per hour."""
    return events.groupBy("user", "team", window_start(F.col("event_time"), 60).alias("window_start")).agg(
        F.count("*").alias("events"), F.sum("score").alias("score"),
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"))


def player_profiles(hourly: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per user, from the user's hours (``hourly_play``, read three times) and sessions.

    ``main_team`` is the team of most events, then the first in byte order. ``spam_hours``
    counts the hours in which the user's score is far above the mean of all users.
    """
    activity = hourly.groupBy("user").agg(
        F.sum("events").alias("events"), F.sum("score").alias("total_score"), F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"), F.count_distinct(F.to_date("window_start")).alias("active_days"))
    teams = hourly.groupBy("user", "team").agg(F.sum("events").alias("n")).groupBy("user").agg(
        F.count("*").alias("teams"), F.min(F.struct(-F.col("n"), "team"))["team"].alias("main_team"))
    play = sessions.groupBy("user").agg(F.count("*").alias("sessions"), F.sum("duration_s").alias("play_s"))
    totals = hourly.groupBy("window_start", "user").agg(F.sum("score").alias("total_score"))
    flagged = spam.flag_spammers(totals, ["window_start"]).groupBy("user").agg(F.count("*").alias("spam_hours"))
    return activity.join(teams, "user").join(play, "user").join(flagged, "user", "left").fillna(0, ["spam_hours"])


def active_days(events: DataFrame) -> DataFrame:
    """``user, day``: each day on which a user has an event, once."""
    return events.select("user", F.to_date("event_time").alias("day")).distinct()


def player_retention(events: DataFrame) -> DataFrame:
    """``cohort_day, day_number, players, cohort_size, retention``: how many of the users whose
    first day is ``cohort_day`` were active ``day_number`` days later."""
    by_user = Window.partitionBy("user")
    days = active_days(events).withColumn("cohort_day", F.min("day").over(by_user))
    players = days.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number")).agg(F.count("*").alias("players"))
    size = F.max(F.when(F.col("day_number") == 0, F.col("players"))).over(Window.partitionBy("cohort_day"))
    return players.withColumn("cohort_size", size).withColumn("retention", F.col("players") / F.col("cohort_size"))


def active_players(events: DataFrame, spans: tuple[int, ...] = (7, 28)) -> DataFrame:
    """``day, players, players_<n>d..., new_players`` for each day with an event: the distinct
    users of the day, of the ``n`` days ending with it, and those new on it.

    A user counts from an active day until ``n`` days later or the next active day, when the
    count starts again; so summing these starts and ends by day gives exact distinct counts.
    """
    order = Window.partitionBy("user").orderBy("day")
    days = active_days(events).select("day", F.lead("day").over(order).alias("next"), (F.row_number().over(order) == 1).cast("long").alias("new"))
    names = [f"players_{n}d" for n in spans]
    zero = [F.lit(0).cast("long").alias(n) for n in names]
    one = F.lit(1).cast("long")
    moves = [F.struct("day", one.alias("players"), "new", *[one.alias(n) for n in names])]
    for i, n in enumerate(spans):
        end = F.least(F.date_add("day", n), "next")  # least skips a missing next day
        moves.append(F.struct(end.alias("day"), (one * 0).alias("players"), (one * 0).alias("new"),
                              *[*zero[:i], (-one).alias(names[i]), *zero[i + 1 :]]))
    daily = days.select(F.explode(F.array(*moves)).alias("m")).select("m.*").groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("players", "new", *names)])
    so_far = Window.orderBy("day")  # a row for each day
    return daily.select("day", "players", *[F.sum(n).over(so_far).alias(n) for n in names], F.col("new").alias("new_players")).filter("players > 0")


def league_table(daily_totals: DataFrame, ranges: int = 256) -> DataFrame:
    """``day, team, total_score, place, climbed`` from ``team, window_start, total_score`` of days.

    Equal scores share a place. Places are counted by score range: teams in higher ranges,
    plus those ahead within the range, so that no task sorts all teams of a day.
    ``climbed`` is the place of the calendar day before less that of the day.
    """
    rows = daily_totals.select(F.to_date("window_start").alias("day"), "team", "total_score")
    span = rows.groupBy("day").agg(F.min("total_score").cast("double").alias("low"), F.max("total_score").cast("double").alias("high"))
    share = (F.col("total_score") - F.col("low")) / F.greatest(F.col("high") - F.col("low"), F.lit(1.0))
    rows = rows.join(span, "day").withColumn("range", F.floor(share * ranges)).drop("low", "high")
    within = F.rank().over(Window.partitionBy("day", "range").orderBy(F.desc("total_score")))
    rows = rows.withColumn("within", within)
    above = Window.partitionBy("day").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    higher = rows.groupBy("day", "range").agg(F.count("*").alias("n")).select("day", "range", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("higher"))
    placed = rows.join(higher, ["day", "range"]).select("day", "team", "total_score", (F.col("within") + F.col("higher")).alias("place"))
    before = Window.partitionBy("team").orderBy("day")
    climbed = F.when(F.lag("day").over(before) == F.date_sub("day", 1), F.lag("place").over(before) - F.col("place"))
    return placed.withColumn("climbed", climbed)


def team_history(events: DataFrame, order_col: str = "line_id", bucket_minutes: int = 15) -> DataFrame:
    """``user, stint, team, valid_from, valid_to, events, total_score``: each unbroken run of a
    user's events for one team, in order of event time and then ``order_col``. ``valid_to`` is
    the start of the next run, null for the last.

    Runs are found within slices of time and then joined, so that a user with a large share
    of all events is spread over many tasks.
    """
    at = F.unix_micros("event_time")
    rows = events.select("user", "team", "score", at.alias("us"), F.col(order_col).alias("n"),
                         F.floor(at / (bucket_minutes * MICROS_PER_MINUTE)).alias("bucket"))

    def runs(rows: DataFrame, within: list[str], order: list[str]) -> DataFrame:
        window = Window.partitionBy(*within).orderBy(*order)
        starts = (~F.lag("team").over(window).eqNullSafe(F.col("team"))).cast("long")
        so_far = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.withColumn("starts", starts).withColumn("run", F.sum("starts").over(so_far))

    pieces = runs(rows, ["user", "bucket"], ["us", "n"]).groupBy("user", "bucket", "run").agg(
        F.first("team").alias("team"), F.min("us").alias("us"), F.count("*").alias("events"), F.sum("score").alias("total_score"))
    stints = runs(pieces.withColumnRenamed("run", "part"), ["user"], ["bucket", "part"]).groupBy("user", F.col("run").alias("stint")).agg(
        F.first("team").alias("team"), F.timestamp_micros(F.min("us")).alias("valid_from"), F.sum("events").alias("events"),
        F.sum("total_score").alias("total_score"))
    ends = F.lead("valid_from").over(Window.partitionBy("user").orderBy("stint"))
    return stints.select("user", "stint", "team", "valid_from", ends.alias("valid_to"), "events", "total_score")


def return_forecast(events: DataFrame, cutoff: dt.datetime, back_days: int = 7, ahead_days: int = 3, learn_dates: int = 3,
                    doubt: int = 20) -> DataFrame:
    """``user, returned, p_return`` of each user active in the ``back_days`` before ``cutoff``:
    whether the user has an event in the ``ahead_days`` from then on, and how likely that was.

    The forecast is the share of returning users among those who were as active, in days and
    in hours (to the power of two), before one of ``learn_dates`` earlier dates; the last of
    these lies ``ahead_days`` before ``cutoff``, so nothing from ``cutoff`` on is learned from.
    ``doubt`` users with the overall share are added to each group, so small groups stay near
    it. Without earlier events the forecast is one half.
    """
    start, hour = int(cutoff.timestamp()) * 1_000_000, 60 * MICROS_PER_MINUTE
    since = F.unix_micros("event_time") - F.lit(start)
    first = back_days + ahead_days + learn_dates - 1
    near = events.where((since >= -first * 24 * hour) & (since < ahead_days * 24 * hour))
    hours = near.select("user", F.floor(since / hour).alias("h")).distinct()
    # Hours count from each date: negative ones are before it.
    dates = [F.struct(F.lit(d).alias("ago"), (F.col("h") + 24 * d).alias("h")) for d in (0, *range(ahead_days, ahead_days + learn_dates))]
    seen = hours.select("user", F.explode(F.array(*dates)).alias("at")).select("user", "at.*").where(
        F.col("h").between(-24 * back_days, 24 * ahead_days - 1))
    before = F.col("h") < 0
    users = seen.groupBy("user", "ago").agg(
        F.size(F.collect_set(F.when(before, F.floor(F.col("h") / 24)))).alias("days"), F.floor(F.log2(F.count_if(before))).alias("hours"),
        F.max(~before).alias("returned")).where("days > 0")
    groups = users.where("ago > 0").groupBy("days", "hours").agg(F.count("*").alias("n"), F.count_if("returned").alias("back"))
    everyone = groups.agg(F.coalesce((F.sum("back") + 1) / (F.sum("n") + 2), F.lit(0.5))).scalar()
    # A row for each number of days and power of two of hours: a few dozen.
    rated = users.where("ago = 0").join(F.broadcast(groups), ["days", "hours"], "left")
    n, back = (F.coalesce(c, F.lit(0)) for c in ("n", "back"))
    return rated.select("user", "returned", ((back + doubt * everyone) / (n + doubt)).alias("p_return"))


def with_caseless_key(events: DataFrame) -> DataFrame:
    """``user, events, total_score, key`` for each exact spelling of a user name; spellings of
    one player have the same ``key``."""
    ship_package(events.sparkSession)
    totals = events.groupBy("user").agg(F.count("*").alias("events"), F.sum("score").alias("total_score"))
    return totals.withColumn("key", caseless_key(F.col("user")))


def name_players(spellings: DataFrame) -> DataFrame:
    """``user, player, events, total_score`` from the rows of ``with_caseless_key``, read twice:
    ``player`` is the spelling with the most events, then the first in byte order."""
    names = spellings.groupBy("key").agg(F.min(F.struct(-F.col("events"), "user"))["user"].alias("player"))
    return spellings.join(names, "key").select("user", "player", "events", "total_score")


def merged_scores(named: DataFrame) -> DataFrame:
    """``player, spellings, events, total_score`` from the rows of ``name_players``."""
    return named.groupBy("player").agg(F.count("*").alias("spellings"), F.sum("events").alias("events"), F.sum("total_score").alias("total_score"))
