"""Streaming jobs. Each builder takes a message (or text) stream and output and
checkpoint locations, starts one streaming query, and returns it.

Redelivered messages count once. Jobs over windows forget message ids once the
publish-time watermark has passed them, because what comes later is too late for them
anyway. Jobs without a lateness rule forget none: the ingest job looks ids up in what
it has written for the same days, others keep them in their state, unless they follow
the table of the ingest job, which holds each event once. Results go through
``foreachBatch`` into ``<out>/batch_id=<n>/`` so that a retried micro-batch overwrites
its own output (the tap uses the file sink's commit log). Restarting from the same
checkpoint resumes without loss or repeats.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from scoreline.functions.windows import MICROS_PER_MINUTE, window_id
from scoreline.operators import rides, spam
from scoreline.operators.events import classify_messages
from scoreline.operators.reports import (
    double_text,
    team_report_lines,
    user_report_lines,
)
from scoreline.operators.text import word_counts
from scoreline.session import ship_package, use_utc
from scoreline.sinks.files import day_folder, hadoop_path, land_by_day, write_batch
from scoreline.sources.streams import EVENT_SCHEMA, read_landed
from scoreline.streaming import stateful as st

DEFAULT_DISORDER_MINUTES = 2
# Name of the observed metric with per-batch counts of valid and rejected messages.
PARSE_METRIC = "parse"
# Keys of a window are spread over this many state groups; the rows of a group are
# handled in one call, its keys are stored one by one. A live stream touches few
# windows per micro-batch, so more buckets give more parallel tasks per window. A
# replay of a stored table touches every window at once and needs fewer.
KEY_BUCKETS = 16
# State groups of jobs that follow users over all time. A call handles a group's users.
USER_BUCKETS = 256
USER_SLOTS = 256  # of a group's users in the state of running totals
# State with an entry for each key needs the RocksDB store, which also keeps state out
# of the executors' heap; batches then save what they changed, not the whole state.
KEYED_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Apply SQL settings while a query starts; they are kept in its checkpoint."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _start(df: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: dict | None, output_mode: str = "append", name: str | None = None,
           settings: dict[str, str] | None = None) -> StreamingQuery:
    if settings:
        with session_settings(df.sparkSession, settings):
            return _start(df, on_batch, checkpoint, trigger, output_mode, name)
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.foreachBatch(on_batch).start()


def parsed_messages(source: DataFrame, disorder_minutes: int | None = DEFAULT_DISORDER_MINUTES) -> DataFrame:
    """Distinct messages of the stream, decoded and parsed, with ``valid``,
    ``pub_us`` (publish time in µs) and ``event_ms``.

    The watermark trails the largest publish time by the allowed disorder. With None
    there is no watermark: no message is too late, and the state keeps every id. A stream
    over the table of the ingest job is taken as it is: its events are distinct already.
    """
    # Workers must import this package before any per-key function is defined.
    ship_package(source.sparkSession)
    use_utc(source.sparkSession)
    if disorder_minutes is not None:
        source = source.withWatermark("publish_time", f"{int(disorder_minutes)} minutes")
    if "event_time" in source.columns:
        parsed = source.withColumn("valid", F.lit(True))
    else:
        key = ["message_id"] if disorder_minutes is None else ["message_id", "publish_time"]
        parsed = with_parse_metric(classify_messages(source.dropDuplicates(key)))
    return parsed.withColumn("pub_us", F.unix_micros("publish_time")).withColumn("event_ms", F.unix_millis("event_time"))


def with_parse_metric(parsed: DataFrame) -> DataFrame:
    """``parsed`` with the observed metric ``parse``: valid and rejected messages per batch."""
    return parsed.observe(PARSE_METRIC, F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("rejected"))


def reject_reason() -> Column:
    """Why a message is not an event."""
    return F.when(F.col("line").isNull(), "not_utf8").otherwise("bad_line").alias("reason")


def keep_rejects(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Quarantine of a message stream: each distinct invalid message once, however late, as
    ``message_id, publish_time, data, reason`` (``not_utf8`` or ``bad_line``). For jobs that
    read messages themselves; the ingest job keeps its own."""
    rejects = parsed_messages(source, None).where(~F.col("valid")).select("message_id", "publish_time", "data", reject_reason())
    return _start(rejects, lambda df, bid: write_batch(df, out, bid), checkpoint, trigger, settings=KEYED_STATE_SETTINGS)


def _window_ms(minutes: int):
    width = int(minutes) * 60_000
    ms = F.col("event_ms")
    return ms - F.pmod(ms, F.lit(width))


def _counted(events: DataFrame, minutes: int, allowance_minutes: int) -> DataFrame:
    """Events arriving while broker time < window end + allowance, with ``window_ms``."""
    staged = events.withColumn("window_ms", _window_ms(minutes))
    limit_us = (F.col("window_ms") + int(minutes) * 60_000) * 1000 + int(allowance_minutes) * MICROS_PER_MINUTE
    return staged.where(F.col("pub_us") < limit_us)


def _ms_to_ts(col: str):
    return F.timestamp_millis(F.col(col))


# ---- raw tap and ingest --------------------------------------------------------


def raw_message_tap(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land every delivery unchanged (``message_id, publish_time, data``) in a Parquet
    table. The file sink's commit log makes each input row land exactly once."""
    writer = (
        source.select("message_id", "publish_time", "data")
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
    )
    return writer.start(out)


def land_messages(parsed: DataFrame, columns: list[str], good_out: str, quarantine_out: str, checkpoint: str,
                  trigger: dict | None = None, settings: dict[str, str] | None = None) -> StreamingQuery:
    """Write each message of a stream once, however late or often it is delivered: the
    ``columns`` of ``valid`` ones to ``good_out``, the others as ``message_id, publish_time,
    data, reason`` to ``quarantine_out``. Other jobs may follow both with ``read_landed``.

    Both tables are kept by day of publishing. A copy has the publish time of its original,
    so a micro-batch is compared with the ids of its own days only, and nothing has to be
    remembered. The query's observed metric ``parse`` reports ``valid`` and ``rejected``
    deliveries per batch.
    """
    spark = parsed.sparkSession
    for path in (good_out, quarantine_out):
        fs, hpath = hadoop_path(spark, path)
        fs.mkdirs(hpath)  # so that others can follow before the first batch
    bad = ["message_id", "publish_time", "data", "reason"]
    parsed = with_parse_metric(parsed).withColumn("data", F.when(~F.col("valid"), F.col("data")))

    def written(session, days: list, batch_id: int) -> DataFrame:
        """Ids that earlier batches wrote for these days."""
        ids = session.createDataFrame([], "message_id long")
        for path in (good_out, quarantine_out):
            folders = [f"{path}/{day_folder(day)}" for day in days]
            folders = [f for f in folders if (at := hadoop_path(session, f))[0].exists(at[1])]
            if folders:
                known = session.read.schema("message_id long, batch_id int").option("basePath", path).parquet(*folders)
                ids = ids.unionByName(known.where(F.col("batch_id") != batch_id).select("message_id"))
        return ids

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*dict.fromkeys([*columns, *bad]), "valid").dropDuplicates(["message_id"]).persist()
        days = [row[0] for row in batch.select(F.to_date("publish_time")).distinct().collect()]
        fresh = batch.join(written(batch.sparkSession, days, batch_id), "message_id", "left_anti")
        land_by_day(fresh.where("valid").select(*columns), good_out, batch_id)
        land_by_day(fresh.where(~F.col("valid")).select(*bad), quarantine_out, batch_id)
        batch.unpersist()

    return _start(parsed, on_batch, checkpoint, trigger, settings=settings)


def ingest_game_messages(source: DataFrame, events_out: str, quarantine_out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Typed events (``message_id, publish_time, user, team, score, event_time``) and
    quarantined messages, as ``land_messages`` writes them. Jobs that follow the events
    read and parse no message again."""
    use_utc(source.sparkSession)
    parsed = classify_messages(source).withColumn("reason", reject_reason())
    return land_messages(parsed, EVENT_SCHEMA.names, events_out, quarantine_out, checkpoint, trigger)


def ingest_ride_messages(source: DataFrame, points_out: str, quarantine_out: str, checkpoint: str,
                         trigger: dict | None = None, squares: bool = False) -> StreamingQuery:
    """Typed ride points and quarantined messages, as ``land_messages`` writes them. With
    ``squares``, points have their map square, and those off the map are quarantined."""
    use_utc(source.sparkSession)
    parsed = rides.classify_rides(source, squares).withColumn("reason", F.lit("not_a_ride_point"))
    columns = rides.POINT_COLUMNS + (rides.SQUARE_COLUMNS if squares else [])
    return land_messages(parsed, columns, points_out, quarantine_out, checkpoint, trigger, rides.RIDE_SETTINGS)


def live_ride_board(points: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The latest state of every ride, over a stream of ride points (``read_landed``); each
    micro-batch writes the rides that changed. State is one row per ride."""
    use_utc(points.sparkSession)
    return _start(rides.latest_rides(points), lambda df, bid: write_batch(df, out, bid), checkpoint, trigger, "update",
                  settings=KEYED_STATE_SETTINGS)


def live_ride_demand(points: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, window_minutes: int = 60) -> StreamingQuery:
    """Rides and pickups per map square and window, over a stream of ride points with squares;
    each micro-batch writes the counts that changed. No point is too late, so the state keeps
    which rides were seen where."""
    use_utc(points.sparkSession)
    return _start(rides.ride_demand(points, window_minutes), lambda df, bid: write_batch(df, out, bid), checkpoint, trigger, "update",
                  settings=KEYED_STATE_SETTINGS)


# ---- running totals in update mode ----------------------------------------------


def user_totals_updates(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """All-time user totals; each micro-batch writes the users whose total changed,
    with their cumulative total (``user, total_score``)."""
    totals = (
        parsed_messages(source, None).where("valid").groupBy("user").agg(F.sum("score").alias("total_score"))
    )
    return _start(totals, lambda df, bid: write_batch(df, out, bid), checkpoint, trigger, "update",
                  settings=KEYED_STATE_SETTINGS)


def broker_user_scores(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """All-time user totals of a broker's messages (``Broker.read``), kept up to date under
    ``<out>/user_scores``, with the events and rejected messages beside them."""
    landing = ingest_game_messages(source, f"{out}/events", f"{out}/rejects", f"{checkpoint}/events", trigger)
    if trigger:  # what is there is landed before the totals look for it
        landing.awaitTermination()
    events = read_landed(source.sparkSession, f"{out}/events", EVENT_SCHEMA)
    return [landing, user_totals_updates(events, f"{out}/user_scores", f"{checkpoint}/user_scores", trigger)]


def word_count_updates(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Word counts over a stream of text lines; each micro-batch writes the words
    whose count changed, with their cumulative count (``word, count``)."""
    counts = word_counts(source)
    return _start(counts, lambda df, bid: write_batch(df, out, bid), checkpoint, trigger, "update")


# ---- windowed totals emitted at close ---------------------------------------------


def _bucket(cols: list[str], buckets: int):
    """Hash bucket of the key columns; state groups are (window, bucket)."""
    return F.pmod(F.xxhash64(*cols), F.lit(int(buckets))).cast("int").alias("bucket")


def _closing_sums(source: DataFrame, keys: list[str], minutes: int, disorder_minutes: int,
                  key_buckets: int = KEY_BUCKETS) -> DataFrame:
    """``keys, window_start, total_score`` of windows as they close, in parts to be added up."""
    counted = _counted(parsed_messages(source, disorder_minutes).where("valid"), minutes, disorder_minutes)
    out_schema = ", ".join(["window_ms long"] + [f"{k} string" for k in keys] + ["total_score long"])
    return (
        counted.select("window_ms", _bucket(keys, key_buckets), *keys, "score", "publish_time")
        .groupBy("window_ms", "bucket")
        .transformWithStateInPandas(st.ClosingSums(keys, minutes, disorder_minutes), out_schema, "Append", "EventTime")
        .withColumn("window_start", _ms_to_ts("window_ms"))
        .drop("window_ms")
    )


def team_totals_closing(source: DataFrame, out: str, checkpoint: str, window_minutes: int = 60,
                        disorder_minutes: int = DEFAULT_DISORDER_MINUTES,
                        trigger: dict | None = None, key_buckets: int = KEY_BUCKETS) -> StreamingQuery:
    """One final ``team, window_start, total_score`` per team and window, written
    when broker time reaches window end + disorder; later events are dropped."""
    sums = _closing_sums(source, ["team"], window_minutes, disorder_minutes, key_buckets)
    return _start(
        sums,
        lambda df, bid: write_batch(df.groupBy("team", "window_start").agg(F.sum("total_score").alias("total_score")), out, bid), checkpoint, trigger, settings=KEYED_STATE_SETTINGS,
    )


def spam_users_closing(source: DataFrame, out: str, checkpoint: str, window_minutes: int = 60,
                       disorder_minutes: int = DEFAULT_DISORDER_MINUTES,
                       trigger: dict | None = None, key_buckets: int = KEY_BUCKETS) -> StreamingQuery:
    """Flagged users (``window_start, user, total_score``) of each window at close.

    All user totals of a window close in the same micro-batch, so the batch
    spammer rule runs on complete windows."""
    sums = _closing_sums(source, ["user"], window_minutes, disorder_minutes, key_buckets)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("window_start", "user").agg(F.sum("total_score").alias("total_score"))
        write_batch(spam.flag_spammers(totals, ["window_start"]), out, batch_id)

    return _start(sums, on_batch, checkpoint, trigger, settings=KEYED_STATE_SETTINGS)


def team_scores_without_spammers_closing(source: DataFrame, out: str, checkpoint: str,
                                         window_minutes: int = 60,
                                         disorder_minutes: int = DEFAULT_DISORDER_MINUTES,
                                         run_time=None, trigger: dict | None = None,
                                         key_buckets: int = KEY_BUCKETS) -> StreamingQuery:
    """Team totals without each window's spammers, one row per team and window at close.

    Writes ``<out>/rows`` (``team, window_start, total_score``) and team text lines
    per window under ``<out>/lines``."""
    sums = _closing_sums(source, ["user", "team"], window_minutes, disorder_minutes, key_buckets)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        totals = batch.groupBy("window_start", "user").agg(F.sum("total_score").alias("total_score"))
        flagged = spam.flag_spammers(totals, ["window_start"]).select("window_start", "user")
        kept = batch.join(flagged, ["window_start", "user"], "left_anti")
        teams = kept.groupBy("team", "window_start").agg(F.sum("total_score").alias("total_score")).persist()
        write_batch(teams, f"{out}/rows", batch_id)
        lines = team_report_lines(teams, run_time).withColumn("window_id", window_id(F.col("window_start")))
        write_batch(lines.select("line", "window_id"), f"{out}/lines", batch_id, "text", ["window_id"])
        teams.unpersist()
        batch.unpersist()

    return _start(sums, on_batch, checkpoint, trigger, settings=KEYED_STATE_SETTINGS)


# ---- leaderboards -------------------------------------------------------------------


def team_leaderboard_panes(source: DataFrame, window_minutes: int = 60, lateness_minutes: int = 0,
                           disorder_minutes: int = DEFAULT_DISORDER_MINUTES,
                           key_buckets: int = KEY_BUCKETS) -> DataFrame:
    """Streaming panes ``team, window_start, pane_index, timing, total_score``."""
    counted = _counted(
        parsed_messages(source, disorder_minutes).where("valid"), window_minutes,
        disorder_minutes + lateness_minutes,
    )
    return (
        counted.select("window_ms", _bucket(["team"], key_buckets), "team", "score", "pub_us", "message_id",
                       "publish_time")
        .groupBy("window_ms", "bucket")
        .transformWithStateInPandas(
            st.TeamPanes(window_minutes, disorder_minutes, lateness_minutes),
            st.TEAM_PANES_OUTPUT, "Append", "EventTime",
        )
        .select("team", _ms_to_ts("window_ms").alias("window_start"), "pane_index", "timing", "total_score")
    )


def team_leaderboard(source: DataFrame, out: str, checkpoint: str, window_minutes: int = 60,
                     lateness_minutes: int = 0, disorder_minutes: int = DEFAULT_DISORDER_MINUTES,
                     trigger: dict | None = None, key_buckets: int = KEY_BUCKETS) -> StreamingQuery:
    """Live team leaderboard: early, on-time and late cumulative totals.

    Writes ``<out>/rows`` and team text lines per window under ``<out>/lines``
    (processing time = time of writing)."""
    panes = team_leaderboard_panes(source, window_minutes, lateness_minutes, disorder_minutes, key_buckets)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch, f"{out}/rows", batch_id)
        lines = team_report_lines(batch).withColumn("window_id", window_id(F.col("window_start")))
        write_batch(lines.select("line", "window_id"), f"{out}/lines", batch_id, "text", ["window_id"])
        batch.unpersist()

    return _start(panes, on_batch, checkpoint, trigger, settings=KEYED_STATE_SETTINGS)


def user_leaderboard_rows(source: DataFrame, every: int = 10) -> DataFrame:
    """Streaming ``user, event_count, total_score`` at every ``every``-th event of a user."""
    slot = F.pmod(F.hash("user"), F.lit(USER_SLOTS)).alias("slot")
    events = parsed_messages(source, None).where("valid").select(_bucket(["user"], USER_BUCKETS), slot, "user", "score", "pub_us", "message_id")
    return events.groupBy("bucket").transformWithStateInPandas(st.EveryNthTotal(every), st.EVERY_NTH_OUTPUT, "Append", "None")


def user_leaderboard(source: DataFrame, out: str, checkpoint: str, every: int = 10,
                     trigger: dict | None = None) -> StreamingQuery:
    """All-time user totals at every tenth event; rows to ``<out>/rows``, user text
    lines to ``<out>/lines``."""
    rows = user_leaderboard_rows(source, every)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch, f"{out}/rows", batch_id)
        write_batch(user_report_lines(batch).select("line"), f"{out}/lines", batch_id, "text")
        batch.unpersist()

    return _start(rows, on_batch, checkpoint, trigger, settings=KEYED_STATE_SETTINGS)


# ---- sessions ------------------------------------------------------------------------


def closed_sessions(source: DataFrame, gap_minutes: float = 5,
                    disorder_minutes: int = DEFAULT_DISORDER_MINUTES) -> DataFrame:
    """Streaming sessions (``user, first_ms, end_ms, duration_s, events``), each
    emitted once when the watermark reaches its end. Events whose event time is
    below the watermark at arrival (publish time − disorder) are dropped."""
    events = parsed_messages(source, disorder_minutes).where("valid")
    counted = events.where(
        F.col("event_ms") * 1000 >= F.col("pub_us") - int(disorder_minutes) * MICROS_PER_MINUTE
    )
    return counted.select(_bucket(["user"], USER_BUCKETS), "user", "event_ms", "publish_time").groupBy("bucket").applyInPandasWithState(
        st.user_sessions(gap_minutes), st.USER_SESSIONS_OUTPUT, st.USER_SESSIONS_STATE, "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def _session_rows(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "user",
        _ms_to_ts("first_ms").alias("session_start"),
        _ms_to_ts("end_ms").alias("session_end"),
        "duration_s",
        "events",
    )


def user_sessions_closing(source: DataFrame, out: str, checkpoint: str, gap_minutes: float = 5,
                          trigger: dict | None = None) -> StreamingQuery:
    """Closed sessions ``user, session_start, session_end, duration_s, events``."""
    rows = _session_rows(closed_sessions(source, gap_minutes))
    return _start(rows, lambda df, bid: write_batch(df, out, bid), checkpoint, trigger)


# Chaining the session operator into a windowed aggregation: the global watermark
# is the larger of the publish-time and session-end watermarks (the latter never
# runs ahead), and the downstream late-row filter uses the previous batch's
# watermark, which lies below every session end emitted in the current batch,
# so Spark's conservative check for chained operators is switched off here.
SESSION_MEAN_SETTINGS = {
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


def session_means(source: DataFrame, gap_minutes: float = 5, window_minutes: int = 30) -> DataFrame:
    """Streaming ``window_start, sessions, mean_duration`` per window of session end,
    each window emitted once when the watermark reaches its end.

    Closed sessions feed Spark's windowed aggregation, watermarked on the
    session's last instant (1 µs before its end, so a session ending on a
    boundary belongs to the window that ends there). Sessions close only once
    the publish-time watermark passes their end, so with the ``max`` policy the
    global watermark stays the publish-time one.
    """
    sessions = closed_sessions(source, gap_minutes).select(
        F.timestamp_micros(F.col("end_ms") * 1000 - 1).alias("last_instant"), "duration_s"
    )
    return (
        sessions.withWatermark("last_instant", "0 seconds")
        .groupBy(F.window("last_instant", f"{int(window_minutes)} minutes"))
        .agg(F.count("*").alias("sessions"), F.avg("duration_s").alias("mean_duration"))
        .select(F.col("window.start").alias("window_start"), "sessions", "mean_duration")
    )


def mean_session_length(source: DataFrame, out: str, checkpoint: str, gap_minutes: float = 5,
                        window_minutes: int = 30, trigger: dict | None = None) -> StreamingQuery:
    """Mean session length per window of session end; rows to ``<out>/rows`` and
    ``mean_duration: <value>`` lines per window to ``<out>/lines``."""
    means = session_means(source, gap_minutes, window_minutes)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch, f"{out}/rows", batch_id)
        lines = batch.select(
            F.concat(F.lit("mean_duration: "), double_text(F.col("mean_duration"))).alias("line"),
            window_id(F.col("window_start")).alias("window_id"),
        )
        write_batch(lines, f"{out}/lines", batch_id, "text", ["window_id"])
        batch.unpersist()

    return _start(means, on_batch, checkpoint, trigger, settings=SESSION_MEAN_SETTINGS)
