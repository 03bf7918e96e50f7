"""Command line for the batch and streaming jobs (run with ``spark-submit`` or
``python -m scoreline``).

Inputs are either a Parquet table (``--table``) or raw text files (``--text``,
a path, folder or glob). Examples::

    python -m scoreline user-score --text 'logs/*/*.csv' --output out/user_scores
    python -m scoreline hourly-team-score --table data/game_log_lines.parquet --output out/hourly \\
        --start-min 2026-03-05-06-00 --stop-min 2026-03-09-18-30 --window-minutes 60
    python -m scoreline word-count --text 'books/*.txt' --output out/words
    python -m scoreline leaderboard --subscription landing/game --output out/lb \\
        --checkpoint ck/lb --window-minutes 60 --lateness-minutes 120
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
from dataclasses import replace

from pyspark.sql import functions as F

from scoreline.operators.rides import POINT_SCHEMA, SQUARE_SCHEMA
from scoreline.plans import jobs
from scoreline.session import build_session
from scoreline.sources.streams import EVENT_SCHEMA, KAFKA, read_corpus, read_landed, read_messages
from scoreline.sources.tables import read_text_lines
from scoreline.streaming import jobs as live


def _lines(spark, args):
    if args.text:
        return read_text_lines(spark, args.text).withColumn("line_id", F.monotonically_increasing_id())
    return spark.read.parquet(args.table)


def _corpus(spark, args):
    if args.text:
        return read_text_lines(spark, args.text).withColumnRenamed("line", "text")
    return spark.read.parquet(args.table)


def _source(spark, args):
    """Messages of the subscription, else of the topic: names at a broker when its settings
    are given, otherwise folders of landed messages."""
    if args.job in ("tap", "ride-board", "ride-demand") and args.topic and args.subscription:
        raise ValueError("give exactly one of topic or subscription")
    if args.kafka:
        broker = replace(KAFKA, options={"kafka.bootstrap.servers": args.kafka, **dict(o.split("=", 1) for o in args.kafka_option)})
        return broker.read(spark, args.topic, args.subscription)
    return read_messages(spark, topic=args.topic, subscription=args.subscription,
                         max_files_per_trigger=args.max_files_per_trigger)


def _live(spark, args, trigger) -> list:
    """Start the streams of a live command. Messages are read and parsed by one of them,
    which keeps the rejects; the others follow the table it writes."""
    source, out, checkpoint = _source(spark, args), args.output, args.checkpoint
    if args.job == "tap":
        return [live.raw_message_tap(source, out, checkpoint, trigger)]
    if args.job == "user-scores":
        return live.broker_user_scores(source, out, checkpoint, trigger)
    if args.job in ("ride-board", "ride-demand"):
        squares = args.job == "ride-demand"
        landing = live.ingest_ride_messages(source, f"{out}/points", f"{out}/rejects", f"{checkpoint}/points", trigger, squares)
        table, schema = f"{out}/points", SQUARE_SCHEMA if squares else POINT_SCHEMA
    else:
        landing = live.ingest_game_messages(source, f"{out}/events", f"{out}/rejects", f"{checkpoint}/events", trigger)
        table, schema = f"{out}/events", EVENT_SCHEMA
    if trigger:  # what is there is landed before others look for it
        landing.awaitTermination()
    rows = read_landed(spark, table, schema, args.max_files_per_trigger)
    at = lambda name: (f"{out}/{name}", f"{checkpoint}/{name}")
    if args.job == "ride-board":
        return [landing, live.live_ride_board(rows, *at("board"), trigger)]
    if args.job == "ride-demand":
        return [landing, live.live_ride_demand(rows, *at("demand"), trigger, args.window_minutes)]
    if args.job == "leaderboard":
        return [landing, live.user_leaderboard(rows, *at("user_scores"), trigger=trigger),
                live.team_leaderboard(rows, *at("team_scores"), args.window_minutes, args.lateness_minutes, trigger=trigger,
                                      key_buckets=args.key_buckets)]
    if args.job == "game-stats":
        return [landing, live.mean_session_length(rows, *at("sessions"), args.session_gap, args.session_window_minutes, trigger=trigger),
                live.team_scores_without_spammers_closing(rows, *at("team_scores"), args.window_minutes, trigger=trigger,
                                                          key_buckets=args.key_buckets)]
    return [landing]


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="scoreline")
    sub = parser.add_subparsers(dest="job", required=True)

    def batch(name):
        p = sub.add_parser(name)
        src = p.add_mutually_exclusive_group(required=True)
        src.add_argument("--table")
        src.add_argument("--text")
        p.add_argument("--output", required=True)
        return p

    batch("user-score")
    p = batch("hourly-team-score")
    p.add_argument("--start-min", default="1970-01-01-00-00")
    p.add_argument("--stop-min", default="2100-01-01-00-00")
    p.add_argument("--window-minutes", type=int, default=60)
    p = batch("team-scores-load")
    p.add_argument("--load", required=True, help="name of the load, such as its day; each is added once")
    p = batch("return-forecast")
    p.add_argument("--cutoff", required=True, help="UTC time to forecast from, such as 2026-03-12T00:00")
    batch("player-names")
    batch("word-count")
    batch("ingest")

    def stream(name):
        p = sub.add_parser(name)
        p.add_argument("--topic")
        p.add_argument("--subscription", help="preferred when both are named")
        p.add_argument("--kafka", metavar="SERVERS", help="read from this Kafka cluster instead of landed files")
        p.add_argument("--kafka-option", action="append", default=[], metavar="KEY=VALUE", help="connection setting")
        p.add_argument("--output", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--max-files-per-trigger", type=int, default=None)
        p.add_argument("--key-buckets", type=int, default=live.KEY_BUCKETS,
                       help="state groups per window for windowed totals and panes")
        p.add_argument("--available-now", action="store_true", help="process what is there, then stop")
        return p

    p = stream("leaderboard")
    p.add_argument("--window-minutes", type=int, default=60)
    p.add_argument("--lateness-minutes", type=int, default=0)
    p = stream("game-stats")
    p.add_argument("--window-minutes", type=int, default=60)
    p.add_argument("--session-gap", type=float, default=5)
    p.add_argument("--session-window-minutes", type=int, default=30)
    stream("user-scores")
    stream("ride-board")
    p = stream("ride-demand")
    p.add_argument("--window-minutes", type=int, default=60)
    stream("tap")
    stream("ingest-stream")
    p = sub.add_parser("word-count-stream")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--available-now", action="store_true")

    args = parser.parse_args(argv)
    spark = build_session()
    trigger = {"availableNow": True} if getattr(args, "available_now", False) else None

    if args.job == "user-score":
        print(json.dumps(jobs.user_score_report(_lines(spark, args), args.output).metrics))
    elif args.job == "hourly-team-score":
        result = jobs.hourly_team_score_report(_lines(spark, args), args.output, args.start_min, args.stop_min,
                                               args.window_minutes)
        print(json.dumps(result.metrics))
    elif args.job == "team-scores-load":
        print(json.dumps(jobs.add_team_scores(_lines(spark, args), args.load, args.output)))
    elif args.job == "return-forecast":
        cutoff = dt.datetime.fromisoformat(args.cutoff).replace(tzinfo=dt.timezone.utc)
        print(json.dumps(jobs.return_forecast(_lines(spark, args), args.output, cutoff).metrics))
    elif args.job == "player-names":
        jobs.player_spellings(_lines(spark, args), args.output)
    elif args.job == "word-count":
        jobs.word_count_report(_corpus(spark, args), args.output)
    elif args.job == "ingest":
        print(json.dumps(jobs.game_log_ingest(_lines(spark, args), args.output).metrics))
    else:
        if args.job == "word-count-stream":
            queries = [live.word_count_updates(read_corpus(spark, args.input), args.output, args.checkpoint, trigger)]
        else:
            queries = _live(spark, args, trigger)
        for query in queries:
            query.awaitTermination()


if __name__ == "__main__":
    main()
