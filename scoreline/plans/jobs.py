"""Batch jobs that read raw input and write reports or tables.

Each job takes DataFrames and output locations, writes its outputs, and returns
a small result object with the rows it computed (lazy) and the parse metrics
observed while writing. Output folders must be new or empty.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scoreline.functions.windows import window_id
from scoreline.operators import events as ev
from scoreline.operators import players, reports, scores, sessions, text
from scoreline.session import new_run_dir, use_utc
from scoreline.sinks.files import hadoop_path, read_replaced, replace_table, require_new, write_table, write_text


@dataclass
class JobResult:
    rows: DataFrame
    metrics: dict = field(default_factory=dict)


def _parse_with_metrics(lines: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Classified lines with an observation counting inputs, valid and rejected lines."""
    observation = Observation(name)
    classified = ev.classify_lines(lines).observe(
        observation,
        F.count(F.lit(1)).alias("inputs"),
        F.count_if("valid").alias("valid"),
        F.count_if(~F.col("valid")).alias("rejected"),
    )
    return classified, observation


def _stored(totals: DataFrame, label: str) -> DataFrame:
    """``totals`` written to the working folder and read back, so that the report and the
    returned rows come from one pass over the input."""
    path = new_run_dir(totals.sparkSession, label)
    totals.write.parquet(path)
    return totals.sparkSession.read.schema(totals.schema).parquet(path)


def user_score_report(lines: DataFrame, output_dir: str) -> JobResult:
    """All-time user totals written as ``user: <user>, total_score: <n>`` text lines.

    ``metrics`` holds ``inputs``, ``valid`` and ``rejected`` line counts.
    """
    require_new(lines.sparkSession, output_dir)
    classified, observation = _parse_with_metrics(lines, "user_score_parse")
    events = classified.where("valid").select(*ev.EVENT_COLUMNS)
    totals = _stored(scores.user_totals(events), "user-totals")
    write_text(reports.user_report_lines(totals).select("line"), output_dir)
    return JobResult(totals, dict(observation.get))


def hourly_team_score_report(
    lines: DataFrame,
    output_dir: str,
    start_min: str = "1970-01-01-00-00",
    stop_min: str = "2100-01-01-00-00",
    window_minutes: int = 60,
    run_time: dt.datetime | None = None,
) -> JobResult:
    """Team totals per window for events strictly inside (start_min, stop_min),
    written as one folder of JSON lines per window (``window_id=yyyyMMddTHHmmss``).

    ``rows``: ``team, total_score, window_start, processing_time``.
    """
    use_utc(lines.sparkSession)
    require_new(lines.sparkSession, output_dir)
    if run_time is None:
        run_time = dt.datetime.now(dt.timezone.utc)
    classified, observation = _parse_with_metrics(lines, "hourly_team_parse")
    events = ev.time_range_filter(classified.where("valid").select(*ev.EVENT_COLUMNS), start_min, stop_min)
    totals = _stored(scores.team_window_totals(events, window_minutes), "team-totals")
    json_lines = reports.team_report_json(totals, run_time).withColumn("window_id", window_id(F.col("window_start")))
    write_text(json_lines.select("line", "window_id"), output_dir, ["window_id"])
    rows = reports.team_report_rows(totals, run_time)
    return JobResult(rows.select("team", "total_score", "window_start", "processing_time"), dict(observation.get))


def word_count_report(corpus: DataFrame, output_dir: str) -> JobResult:
    """Word counts written as ``<word>: <count>`` text lines; ``rows``: ``word, count``."""
    require_new(corpus.sparkSession, output_dir)
    counts = _stored(text.word_counts(corpus), "word-counts")
    write_text(reports.word_report_lines(counts).select("line"), output_dir)
    return JobResult(counts)


def game_log_ingest(lines: DataFrame, output_dir: str) -> JobResult:
    """Typed events and rejected lines, written in one pass over the input.

    Layout: ``<output_dir>/kind=events`` (``line_id, file_name, user, team, score,
    event_time``) and ``<output_dir>/kind=rejects`` (``line_id, file_name, line``),
    each a Parquet table of its own.
    """
    classified, observation = _parse_with_metrics(lines, "ingest_parse")
    valid = F.col("valid")
    out = classified.select(
        "line_id",
        "file_name",
        F.when(valid, F.col("user")).alias("user"),
        F.when(valid, F.col("team")).alias("team"),
        F.when(valid, F.col("score")).alias("score"),
        F.when(valid, F.col("event_time")).alias("event_time"),
        F.when(~valid, F.col("line")).alias("line"),
        F.when(valid, F.lit("events")).otherwise(F.lit("rejects")).alias("kind"),
    )
    write_table(out, output_dir, ["kind"])
    spark = lines.sparkSession
    return JobResult(read_ingested_events(spark, output_dir), dict(observation.get))


INGESTED = ("line_id long, file_name string, user string, team string, score long, event_time timestamp, "
            "line string, kind string")


def read_ingested_events(spark, output_dir: str) -> DataFrame:
    """The events of an ingest folder; an empty table when no line was valid."""
    return spark.read.schema(INGESTED).parquet(output_dir).where("kind = 'events'").select(
        "line_id", "file_name", "user", "team", "score", "event_time"
    )


def read_ingested_rejects(spark, output_dir: str) -> DataFrame:
    """The rejected lines of an ingest folder; an empty table when there were none."""
    return spark.read.schema(INGESTED).parquet(output_dir).where("kind = 'rejects'").select("line_id", "file_name", "line")


def export_text_shards(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write a ``line`` column as text shards and read the folder back (``line``)."""
    write_text(lines.select("line"), output_dir)
    return lines.sparkSession.read.text(output_dir, lineSep="\n").select(F.col("value").alias("line"))


def export_per_window(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write ``line`` grouped into one folder per ``window_start`` (colon-free
    ``window_id``) and read it back as ``window_id, line``."""
    use_utc(lines.sparkSession)
    staged = lines.withColumn("window_id", window_id(F.col("window_start")))
    write_text(staged.select("line", "window_id"), output_dir, ["window_id"])
    spark = lines.sparkSession
    back = spark.read.option("basePath", output_dir).text(output_dir, lineSep="\n")
    return back.select(F.col("window_id").cast("string").alias("window_id"), F.col("value").alias("line"))


# ---- a lasting table of hourly team totals, fed load by load ---------------------------


def load_of(file_name: Column) -> Column:
    """The load that a log file arrived with: the first date (yyyy-mm-dd) in its name, or ''."""
    return F.regexp_extract(file_name, "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)


def add_team_scores(lines: DataFrame, load: str, table: str) -> dict:
    """Add the log lines of one load to the team totals kept in the folder ``table``.

    Only the load's own lines are read. Its hourly sums become a part of the table in a
    single step at the end, so that a stopped run leaves the table as it was and can be
    repeated; a load that is there already is left alone. Rejected lines are kept beside
    it. Returns ``inputs``, ``valid`` and ``rejected`` line counts, empty for a known load.
    """
    spark = lines.sparkSession
    use_utc(spark)
    name = f"load-{load}"
    fs, done = hadoop_path(spark, f"{table}/totals/{name}")
    if fs.exists(done):
        return {}
    _, staging = hadoop_path(spark, f"{table}/_staging/{uuid.uuid4().hex}")
    ingested = game_log_ingest(lines, f"{staging}/lines")
    totals = scores.team_window_totals(ingested.rows, 60).withColumnRenamed("total_score", "score")
    totals.withColumn("load", F.lit(load)).write.parquet(f"{staging}/totals")
    read_ingested_rejects(spark, f"{staging}/lines").withColumn("load", F.lit(load)).write.parquet(f"{staging}/rejects")
    for kind in ("rejects", "totals"):  # the totals last: they say that the load is complete
        _, target = hadoop_path(spark, f"{table}/{kind}/{name}")
        fs.mkdirs(target.getParent())
        if not fs.exists(target) and not fs.rename(hadoop_path(spark, f"{staging}/{kind}")[1], target):
            raise OSError(f"could not move the load to {target}")
    fs.delete(staging, True)  # made in this run
    return ingested.metrics


def read_team_scores(spark: SparkSession, table: str) -> DataFrame:
    """The totals after all loads so far: ``team, window_start, first_score, total_score, loads,
    last_load``. ``first_score`` is what the first load with an event for a row gave."""
    parts = spark.read.schema("team string, window_start timestamp, score long, load string").option(
        "recursiveFileLookup", "true").parquet(f"{table}/totals")
    return parts.groupBy("team", "window_start").agg(
        F.min_by("score", "load").alias("first_score"), F.sum("score").alias("total_score"),
        F.count("*").alias("loads"), F.max("load").alias("last_load"))


# ---- players ---------------------------------------------------------------------------


def player_profiles(lines: DataFrame, table: str) -> DataFrame:
    """Write a profile of every player over all log lines; a rerun replaces the ``table``."""
    use_utc(lines.sparkSession)
    events = ev.parse_game_lines(lines)
    hourly = _stored(players.hourly_play(events), "hourly-play")
    replace_table(players.player_profiles(hourly, sessions.sessionize(events)), table)
    return read_replaced(lines.sparkSession, table)


def player_spellings(lines: DataFrame, table: str) -> DataFrame:
    """Write which player each spelling of a user name stands for, with its events and score;
    a rerun replaces the ``table``."""
    use_utc(lines.sparkSession)
    spellings = _stored(players.with_caseless_key(ev.parse_game_lines(lines)), "spellings")
    replace_table(players.name_players(spellings), table)
    return read_replaced(lines.sparkSession, table)


def return_forecast(lines: DataFrame, output_dir: str, cutoff: dt.datetime) -> JobResult:
    """Write how likely each active player was to play again after ``cutoff``, beside whether
    it came true.

    ``metrics``: ``players``, ``error`` (the mean squared difference between the two) and
    ``plain_error``, that of giving every player the true share of returns. They are None
    when no player was active.
    """
    use_utc(lines.sparkSession)
    write_table(players.return_forecast(ev.parse_game_lines(lines), cutoff), output_dir)
    rows = lines.sparkSession.read.schema("user string, returned boolean, p_return double").parquet(output_dir)
    came = F.col("returned").cast("int")
    found = rows.agg(F.count("*").alias("players"), F.avg((F.col("p_return") - came) ** 2).alias("error"), F.var_pop(came).alias("plain_error"))
    return JobResult(rows, found.first().asDict())


def word_weights(corpus: DataFrame) -> DataFrame:
    """``file_name, word, count, files, weight`` of every word of every text file."""
    counts = _stored(text.word_counts_per_file(corpus), "words-per-file")
    return text.word_weights(counts, corpus.select("file_name").distinct().count())


def player_team_history(lines: DataFrame, table: str) -> DataFrame:
    """Write which team each player played for at any time; a rerun replaces the ``table``."""
    use_utc(lines.sparkSession)
    replace_table(players.team_history(ev.parse_game_lines(lines)), table)
    return read_replaced(lines.sparkSession, table)


def text_search_index(corpus: DataFrame, table: str) -> DataFrame:
    """Write the search index of all text files, sorted by word so that a search reads few
    files of it; a rerun replaces the ``table``. Search it with ``lines_holding``."""
    index = text.search_index(corpus).repartitionByRange("word", "file_name").sortWithinPartitions("word", "file_name")
    replace_table(index, table)
    return read_replaced(corpus.sparkSession, table)
