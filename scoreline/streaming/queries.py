"""Named queries that replay a stored table through a streaming job.

Each function streams the table through the job (``availableNow``), waits for the
query to finish, and returns what the job wrote, read back from its output folder. A
large table is streamed in several micro-batches; game messages are then landed again
in the order in which they were published, because a live job drops what comes much
later than its neighbours. Windows still open when the input ends are not emitted, as
in a live run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators import rides
from scoreline.session import new_run_dir, use_utc
from scoreline.sources.streams import CORPUS_SCHEMA, EVENT_SCHEMA, MESSAGE_SCHEMA, read_landed, stream_parquet
from scoreline.sources.tables import table_path
from scoreline.streaming import jobs

AVAILABLE_NOW = {"availableNow": True}
RIDE_BOARD = ("ride_id string, points long, first_seen timestamp, last_seen timestamp, latitude double, longitude double, "
              "meter_reading double, ride_status string, passenger_count long")
# A replay closes every window of the table in one run, so a few key buckets per
# window already give one task per core.
REPLAY_KEY_BUCKETS = 4
# Stored bytes per micro-batch when a replay does not say how many files: state functions
# sort a key's rows of one micro-batch in memory, so a hot key's share of a batch must
# stay bounded however large the table and its files are.
REPLAY_BATCH_BYTES = 256 << 20
REPLAY_FILES_PER_TRIGGER = 16  # of the other tables, whose jobs hold no key's rows


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files of a folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(hpath).getLength()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_batches(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Everything written under ``path/batch_id=<n>/`` (with ``batch_id``), or an
    empty frame with ``schema`` when nothing was written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch_id int")
    reader = spark.read.option("basePath", path)
    if fmt == "text":
        return reader.text(path, lineSep="\n")
    return reader.parquet(path)


def latest_per_key(changes: DataFrame, key: str, value: str) -> DataFrame:
    """The last written value per key of an update-mode change log."""
    return changes.groupBy(key).agg(F.max_by(value, "batch_id").alias(value))


def replay(spark: SparkSession, tables_dir: str, table: str, label: str,
           start: Callable[[DataFrame, str], object], max_files_per_trigger: int | None = None) -> str:
    """Stream ``table`` through the job started by ``start(source, run_dir)``; return the run folder."""
    use_utc(spark)
    schema = CORPUS_SCHEMA if table == "corpus_lines" else MESSAGE_SCHEMA
    run = new_run_dir(spark, label)
    path = table_path(tables_dir, table)
    # State partitions are fixed when a query first starts; a replay sizes them to
    # the cluster's cores rather than to the session's shuffle default.
    state_partitions = str(spark.sparkContext.defaultParallelism)
    if table != "game_messages":
        sources = [stream_parquet(spark, path, schema, max_files_per_trigger or REPLAY_FILES_PER_TRIGGER)]
    else:
        messages = spark.read.schema(schema).parquet(path)
        if max_files_per_trigger:
            slices = -(-len(messages.inputFiles()) // max_files_per_trigger)
        else:
            slices = -(-stored_bytes(spark, path) // REPLAY_BATCH_BYTES)
        sources = publish_order(messages, f"{run}/inbox", slices) if slices > 1 else [stream_parquet(spark, path, schema)]
    for source in sources:
        with jobs.session_settings(spark, {"spark.sql.shuffle.partitions": state_partitions}):
            started = start(source, run)
        for query in started if isinstance(started, (list, tuple)) else [started]:
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()
    return run


def publish_order(messages: DataFrame, inbox: str, slices: int) -> Iterator[DataFrame]:
    """Land ``messages`` in ``inbox``, one range of publish times after the other; after
    each, give a stream over the folder for a job to go on with."""
    at, bounds = F.unix_micros("publish_time"), []
    if slices > 1:
        shares = [i / slices for i in range(1, slices)]
        bounds = sorted(set(messages.agg(F.percentile_approx(at, shares, 100 * slices)).first()[0] or []))
    since = lambda bound: F.col("publish_time") >= F.timestamp_micros(F.lit(bound))  # lets files skip what is out of range
    for low, high in zip([None, *bounds], [*bounds, None]):
        part = messages if low is None else messages.where(since(low))
        (part if high is None else part.where(~since(high))).write.mode("append").parquet(inbox)
        yield stream_parquet(messages.sparkSession, inbox, MESSAGE_SCHEMA)


def raw_message_tap(spark, tables_dir, max_files_per_trigger: int | None = None):
    """Ride messages landed unchanged by the tap job."""
    run = replay(spark, tables_dir, "ride_messages", "raw-tap", max_files_per_trigger=max_files_per_trigger,
                 start=lambda src, run: jobs.raw_message_tap(src, f"{run}/out", f"{run}/checkpoint", AVAILABLE_NOW))
    return spark.read.parquet(f"{run}/out")


def game_message_ingest_stream(spark, tables_dir, max_files_per_trigger: int | None = None):
    """Typed events written by the streaming ingest job."""
    run = replay(spark, tables_dir, "game_messages", "ingest", max_files_per_trigger=max_files_per_trigger,
                 start=lambda src, run: jobs.ingest_game_messages(
                     src, f"{run}/events", f"{run}/quarantine", f"{run}/checkpoint", AVAILABLE_NOW))
    return spark.read.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{run}/events")


def live_ride_board(spark, tables_dir, max_files_per_trigger: int | None = None):
    """The latest position, status and fare of every ride on the ride topic."""

    def start(messages, run):
        jobs.ingest_ride_messages(messages, f"{run}/points", f"{run}/quarantine", f"{run}/checkpoints/points",
                                  AVAILABLE_NOW).awaitTermination()
        points = read_landed(spark, f"{run}/points", rides.POINT_SCHEMA)
        return jobs.live_ride_board(points, f"{run}/board", f"{run}/checkpoints/board", AVAILABLE_NOW)

    run = replay(spark, tables_dir, "ride_messages", "ride-board", max_files_per_trigger=max_files_per_trigger, start=start)
    changes = read_batches(spark, f"{run}/board", RIDE_BOARD)
    columns = [c for c in changes.columns if c not in ("ride_id", "batch_id")]
    return changes.groupBy("ride_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("now")).select("ride_id", "now.*")


def live_ride_demand(spark, tables_dir, max_files_per_trigger: int | None = None):
    """Rides and pickups per map square and hour on the ride topic."""

    def start(messages, run):
        jobs.ingest_ride_messages(messages, f"{run}/points", f"{run}/quarantine", f"{run}/checkpoints/points",
                                  AVAILABLE_NOW, squares=True).awaitTermination()
        points = read_landed(spark, f"{run}/points", rides.SQUARE_SCHEMA)
        return jobs.live_ride_demand(points, f"{run}/demand", f"{run}/checkpoints/demand", AVAILABLE_NOW)

    run = replay(spark, tables_dir, "ride_messages", "ride-demand", max_files_per_trigger=max_files_per_trigger, start=start)
    changes = read_batches(spark, f"{run}/demand", "window_start timestamp, lat_cell int, lon_cell int, rides long, pickups long")
    counts = F.max_by(F.struct("rides", "pickups"), "batch_id").alias("now")
    return changes.groupBy("window_start", "lat_cell", "lon_cell").agg(counts).select("window_start", "lat_cell", "lon_cell", "now.*")


def user_totals_stream(spark, tables_dir, max_files_per_trigger: int | None = None):
    """Final all-time user totals of the update-mode stream."""
    run = replay(spark, tables_dir, "game_messages", "user-totals", max_files_per_trigger=max_files_per_trigger,
                 start=lambda src, run: jobs.user_totals_updates(src, f"{run}/out", f"{run}/checkpoint", AVAILABLE_NOW))
    changes = read_batches(spark, f"{run}/out", "user string, total_score long")
    return latest_per_key(changes, "user", "total_score")


def word_count_stream(spark, tables_dir, max_files_per_trigger: int | None = None):
    """Final word counts of the update-mode stream over the corpus."""
    run = replay(spark, tables_dir, "corpus_lines", "word-count", max_files_per_trigger=max_files_per_trigger,
                 start=lambda src, run: jobs.word_count_updates(src, f"{run}/out", f"{run}/checkpoint", AVAILABLE_NOW))
    changes = read_batches(spark, f"{run}/out", "word string, count long")
    return latest_per_key(changes, "word", "count")


def team_totals_hourly_stream(spark, tables_dir, max_files_per_trigger: int | None = None):
    """Final hourly team totals of the live job, one row per team and closed window."""
    run = replay(spark, tables_dir, "game_messages", "team-totals", max_files_per_trigger=max_files_per_trigger,
                 start=lambda src, run: jobs.team_totals_closing(src, f"{run}/out", f"{run}/checkpoint", 60, 2,
                                                                 AVAILABLE_NOW, REPLAY_KEY_BUCKETS))
    return read_batches(spark, f"{run}/out", "team string, window_start timestamp, total_score long").drop("batch_id")


def spam_users_stream(spark, tables_dir, max_files_per_trigger: int | None = None):
    """Users flagged by the live spam job in each closed hourly window."""
    run = replay(spark, tables_dir, "game_messages", "spam-users", max_files_per_trigger=max_files_per_trigger,
                 start=lambda src, run: jobs.spam_users_closing(src, f"{run}/out", f"{run}/checkpoint", 60, 2,
                                                                AVAILABLE_NOW, REPLAY_KEY_BUCKETS))
    return read_batches(spark, f"{run}/out", "window_start timestamp, user string, total_score long").drop("batch_id")


def team_scores_without_spammers_stream(spark, tables_dir, max_files_per_trigger: int | None = None):
    """Final spam-filtered hourly team totals of the live job."""
    run = replay(spark, tables_dir, "game_messages", "game-stats", max_files_per_trigger=max_files_per_trigger,
                 start=lambda src, run: jobs.team_scores_without_spammers_closing(
                     src, f"{run}/out", f"{run}/checkpoint", 60, 2, None, AVAILABLE_NOW, REPLAY_KEY_BUCKETS))
    return read_batches(spark, f"{run}/out/rows", "team string, window_start timestamp, total_score long").drop(
        "batch_id")


_PANES = "team string, window_start timestamp, pane_index int, timing string, total_score long"


def team_leaderboard_stream(spark, tables_dir, lateness_minutes: int = 0, max_files_per_trigger: int | None = None):
    """Early, on-time and (with ``lateness_minutes``) late panes of the live team leaderboard."""
    run = replay(spark, tables_dir, "game_messages", "team-leaderboard", max_files_per_trigger=max_files_per_trigger,
                 start=lambda src, run: jobs.team_leaderboard(src, f"{run}/out", f"{run}/checkpoint", 60,
                                                              lateness_minutes, 2, AVAILABLE_NOW,
                                                              REPLAY_KEY_BUCKETS))
    return read_batches(spark, f"{run}/out/rows", _PANES).drop("batch_id")


def team_leaderboard_late(spark, tables_dir, max_files_per_trigger: int | None = None):
    """The live team leaderboard with a two-hour late allowance."""
    return team_leaderboard_stream(spark, tables_dir, lateness_minutes=120,
                                   max_files_per_trigger=max_files_per_trigger)


def user_leaderboard_stream(spark, tables_dir, max_files_per_trigger: int | None = None):
    """The live user leaderboard: cumulative totals at every tenth event of a user."""
    run = replay(spark, tables_dir, "game_messages", "user-leaderboard", max_files_per_trigger=max_files_per_trigger,
                 start=lambda src, run: jobs.user_leaderboard(src, f"{run}/out", f"{run}/checkpoint", 10, AVAILABLE_NOW))
    return read_batches(spark, f"{run}/out/rows", "user string, event_count long, total_score long").drop("batch_id")


def user_sessions_stream(spark, tables_dir, max_files_per_trigger: int | None = None):
    """Sessions closed by the live sessionisation job."""
    run = replay(spark, tables_dir, "game_messages", "user-sessions", max_files_per_trigger=max_files_per_trigger,
                 start=lambda src, run: jobs.user_sessions_closing(src, f"{run}/out", f"{run}/checkpoint", 5,
                                                             AVAILABLE_NOW))
    return read_batches(
        spark, f"{run}/out",
        "user string, session_start timestamp, session_end timestamp, duration_s long, events long",
    ).drop("batch_id")


def mean_session_length_stream(spark, tables_dir, max_files_per_trigger: int | None = None):
    """Mean session length per 30-minute window as emitted by the live job."""
    run = replay(spark, tables_dir, "game_messages", "session-means", max_files_per_trigger=max_files_per_trigger,
                 start=lambda src, run: jobs.mean_session_length(src, f"{run}/out", f"{run}/checkpoint", 5, 30,
                                                           AVAILABLE_NOW))
    rows = read_batches(spark, f"{run}/out/rows", "window_start timestamp, sessions long, mean_duration double")
    return rows.select("window_start", "mean_duration")


def routed_stream_export(spark, tables_dir, max_files_per_trigger: int | None = None):
    """One message stream, read and parsed once, feeding team scores, user scores and
    sessions, each written as text lines to its own destination; returns ``destination, line``."""

    def start(messages, run):
        landed = jobs.ingest_game_messages(messages, f"{run}/events", f"{run}/quarantine", f"{run}/checkpoints/events", AVAILABLE_NOW)
        landed.awaitTermination()
        src = read_landed(spark, f"{run}/events", EVENT_SCHEMA)
        return [
            jobs.team_leaderboard(src, f"{run}/team_scores", f"{run}/checkpoints/team_scores", 60, 0, 2,
                                  AVAILABLE_NOW, REPLAY_KEY_BUCKETS),
            jobs.user_leaderboard(src, f"{run}/user_scores", f"{run}/checkpoints/user_scores", 10, AVAILABLE_NOW),
            jobs.mean_session_length(src, f"{run}/sessions", f"{run}/checkpoints/sessions", 5, 30, AVAILABLE_NOW),
        ]

    run = replay(spark, tables_dir, "game_messages", "routed", max_files_per_trigger=max_files_per_trigger, start=start)
    parts = []
    for dest in ("team_scores", "user_scores", "sessions"):
        lines = read_batches(spark, f"{run}/{dest}/lines", "value string", "text")
        parts.append(lines.select(F.lit(dest).alias("destination"), F.col("value").alias("line")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
