"""Jobs without a lateness rule: neither the order in which messages arrive nor repeated
deliveries change their results. All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from scoreline.operators import rides
from scoreline.sources.streams import EVENT_SCHEMA, MESSAGE_SCHEMA, Broker, read_landed, stream_parquet
from scoreline.streaming import jobs
from scoreline.streaming.queries import latest_per_key, live_ride_demand, read_batches

NOW = {"availableNow": True}
BASE = dt.datetime(2024, 1, 1, 12)


def deliver(spark, inbox: str, messages: list[tuple]) -> None:
    """Land messages given as (id, minutes after the base time, payload)."""
    rows = [(i, BASE + dt.timedelta(minutes=m), bytearray(data.encode() if isinstance(data, str) else data)) for i, m, data in messages]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)


def batches() -> list[list[tuple]]:
    first = [(i, 30, "kim,red,1,1704110400000") for i in range(11)] + [(50, 30, "no event")]
    earlier = [(100 + i, 25, "kim,blue,1,1704110400000") for i in range(10)] + [(51, 25, b"\xff")]
    yesterday = [(200, -1000, "lou,red,5,1704110400000"), (3, 30, "kim,red,1,1704110400000"), (50, 30, "no event")]
    return [first, earlier, [*yesterday, *yesterday, *earlier[:2]]]


def ingest(source, work):
    return jobs.ingest_game_messages(source, f"{work}/events", f"{work}/bad", f"{work}/ck-events", NOW)


def follow(source, work):
    ingest(source, work).awaitTermination()
    return jobs.user_totals_updates(read_landed(source.sparkSession, f"{work}/events", EVENT_SCHEMA), f"{work}/out", f"{work}/ck", NOW)


STARTS = {
    "ingest": ingest,
    "rejects": lambda source, work: jobs.keep_rejects(source, f"{work}/bad", f"{work}/ck", NOW),
    "user totals": lambda source, work: jobs.user_totals_updates(source, f"{work}/out", f"{work}/ck", NOW),
    "totals over landed events": follow,
    "user leaderboard": lambda source, work: jobs.user_leaderboard(source, f"{work}/out", f"{work}/ck", 10, NOW),
}


@pytest.mark.parametrize("job", STARTS)
def test_each_message_counts_once_however_late(spark, job):
    work = tempfile.mkdtemp(prefix="late-")
    for messages in batches():  # a run for each, going on from the last one's checkpoint
        deliver(spark, f"{work}/inbox", messages)
        query = STARTS[job](stream_parquet(spark, f"{work}/inbox", MESSAGE_SCHEMA), work)
        query.awaitTermination()
        assert query.exception() is None
    if job == "ingest":
        events = spark.read.option("basePath", f"{work}/events").parquet(f"{work}/events")
        assert sorted(r.message_id for r in events.collect()) == [*range(11), *range(100, 110), 200]
    if job in ("ingest", "rejects"):
        assert sorted((r.message_id, r.reason) for r in spark.read.parquet(f"{work}/bad").collect()) == [(50, "bad_line"), (51, "not_utf8")]
    elif "totals" in job:
        totals = latest_per_key(read_batches(spark, f"{work}/out", "x int"), "user", "total_score")
        assert {r.user: r.total_score for r in totals.collect()} == {"kim": 21, "lou": 5}
    else:
        rows = read_batches(spark, f"{work}/out/rows", "x int").collect()
        assert sorted((r.user, r.event_count, r.total_score) for r in rows) == [("kim", 10, 10), ("kim", 20, 20)]


def test_repeated_batch_leaves_what_was_landed(spark):
    from scoreline.sinks.files import land_by_day

    path = tempfile.mkdtemp(prefix="landed-")
    rows = spark.createDataFrame([(1, BASE), (2, BASE + dt.timedelta(days=1)), (3, None)], "message_id long, publish_time timestamp")
    for _ in range(2):
        land_by_day(rows, path, 0)
    land_by_day(rows.limit(0), path, 1)
    assert sorted(r.message_id for r in spark.read.parquet(path).collect()) == [1, 2, 3]


def point(ride: str, time, **fields) -> str:
    return json.dumps({"ride_id": ride, "timestamp": time, **fields})


RIDES = [
    (1, 0, point("r1", "2024-01-01T12:00:00Z", latitude=1.5, passenger_count=2, ride_status="pickup")),
    (2, 1, point("r1", "2024-01-01T08:05:00.25-04:00", latitude="1.6", passenger_count=2.0, meter_reading=None)),  # 12:05 UTC
    (3, 2, point("r1", "2024-01-01T12:04:59.999999Z", latitude=9, ride_status="enroute")),
    (4, 2, point("r2", "2024-01-01T12:00:00Z", ride_status=5, passenger_count=1.5)),
    (5, 3, point("r2", "2024-01-01T12:00:00Z", longitude=-3, ride_status="dropoff")),  # same time, greater id
    (6, 3, point("", "2024-01-01T12:00:00Z")),
    (7, 3, point("r3", "2024-02-30T12:00:00Z")),
    (8, 3, point("r3", "2024-01-01 12:00:00")),
    (9, 3, point("r3", 5)),
    (10, 3, point("r3", "2024-01-01T12:00:00Z") * 2),
    (11, 3, point("r3", "2024-01-01T12:00:00Z") + "],[" + point("r3", "2024-01-01T12:00:00Z")),
    (12, 3, "[" + point("r3", "2024-01-01T12:00:00Z") + "]"),
    (13, 3, b"\xff{}"), (14, 3, ""), (15, 3, "{"), (16, 3, json.dumps({"ride_id": 7, "timestamp": "2024-01-01T12:00:00Z"})),
]
BOARD = [
    ("r1", 3, dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 1, 12, 5, 0, 250000), None, None, None, None, 2),
    ("r2", 2, dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 1, 12), None, -3.0, None, "dropoff", None),
]


@pytest.mark.parametrize("order", [1, -1])
def test_ride_board_in_any_order(spark, order):
    work = tempfile.mkdtemp(prefix="rides-")
    messages = RIDES[::order]
    for part in (messages[:5], messages[3:9], messages[8:]):  # some are delivered twice
        deliver(spark, f"{work}/inbox", part)
        source = stream_parquet(spark, f"{work}/inbox", MESSAGE_SCHEMA)
        jobs.ingest_ride_messages(source, f"{work}/points", f"{work}/bad", f"{work}/ck-points", NOW).awaitTermination()
        board = jobs.live_ride_board(read_landed(spark, f"{work}/points", rides.POINT_SCHEMA), f"{work}/out", f"{work}/ck", NOW)
        board.awaitTermination()
        assert board.exception() is None
    changes = read_batches(spark, f"{work}/out", "x int")
    last = changes.groupBy("ride_id").agg(F.max("batch_id").alias("batch_id"))
    assert sorted(tuple(r) for r in changes.join(last, ["ride_id", "batch_id"]).drop("batch_id").collect()) == BOARD
    assert sorted(r.message_id for r in spark.read.parquet(f"{work}/bad").collect()) == list(range(6, 17))


def at_place(latitude: str, longitude: str, ride="r1", time="2024-01-01T12:00:00Z", status="enroute") -> str:
    return f'{{"ride_id": "{ride}", "timestamp": "{time}", "latitude": {latitude}, "longitude": {longitude}, "ride_status": "{status}"}}'


PLACES = [
    (1, 0, at_place("1.15", "-3.227901")), (2, 0, at_place("1.1599999999999999999999999999999999", "-323e-2")),
    (3, 0, at_place("115e-2", "-3.22000000000000000000000000001", "r2", status="pickup")),
    (4, 1, at_place("1.15", "-3.23", "r2", "2024-01-01T12:59:59.999999Z", "pickup")), (5, 1, at_place("1.15", "-3.23", time="2024-01-01T13:00:00Z")),
    (6, 2, at_place("-90", "180", status="Pickup")), (7, 2, at_place("90", "-180.0")),
    (8, 2, at_place("90.00000000000000000001", "0")), (9, 2, at_place("0", "-181")), (10, 2, at_place('"1"', "0")), (11, 2, at_place("null", "0")),
    (12, 2, at_place("12345678901", "0")), (13, 2, at_place("1e300", "0")), (14, 2, at_place("0", "0", ride="")), (15, 2, b"\xff"),
]
DEMAND = {(12, 115, -323): (2, 1), (13, 115, -323): (1, 0), (12, -9000, 18000): (1, 0), (12, 9000, -18000): (1, 0)}


@pytest.mark.parametrize("order", [1, -1])
def test_ride_demand_in_any_order(spark, order):
    work = tempfile.mkdtemp(prefix="demand-")
    messages = PLACES[::order]
    for part in (messages[:4], messages[2:9], messages[8:]):  # some are delivered twice
        deliver(spark, f"{work}/inbox", part)
        source = stream_parquet(spark, f"{work}/inbox", MESSAGE_SCHEMA)
        jobs.ingest_ride_messages(source, f"{work}/points", f"{work}/bad", f"{work}/ck-points", NOW, squares=True).awaitTermination()
        demand = jobs.live_ride_demand(read_landed(spark, f"{work}/points", rides.SQUARE_SCHEMA), f"{work}/out", f"{work}/ck", NOW)
        demand.awaitTermination()
        assert demand.exception() is None
    changes = sorted(read_batches(spark, f"{work}/out", "x int").collect(), key=lambda r: r.batch_id)
    assert {(r.window_start.hour, r.lat_cell, r.lon_cell): (r.rides, r.pickups) for r in changes} == DEMAND
    assert sorted(r.message_id for r in spark.read.parquet(f"{work}/bad").collect()) == list(range(8, 16))


def test_ride_demand_of_the_stored_messages(spark, tables_small):
    """The live counts equal those of plain Python with decimal numbers."""
    seen = {}
    for row in spark.read.parquet(f"{tables_small}/ride_messages.parquet").collect():
        try:
            ride = json.loads(bytes(row.data).decode(), parse_float=Decimal)
            time = dt.datetime.fromisoformat(ride["timestamp"]).astimezone(dt.timezone.utc)
            square = tuple(math.floor(ride[name] * 100) for name in ("latitude", "longitude"))
        except (ValueError, KeyError, TypeError):
            continue
        rides_here = seen.setdefault((time.replace(minute=0, second=0, microsecond=0, tzinfo=None), *square), {})
        rides_here[ride["ride_id"]] = rides_here.get(ride["ride_id"], False) or ride["ride_status"] == "pickup"
    found = live_ride_demand(spark, tables_small).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == {key: (len(r), sum(r.values())) for key, r in seen.items()}


def test_broker_prefers_the_subscription(spark):
    work = tempfile.mkdtemp(prefix="broker-")
    rows = spark.createDataFrame([(1, "kim,red,4,0"), (2, "lou,red,5,0")], "id long, payload string")
    rows.write.parquet(f"{work}/sub")
    rows.limit(1).write.parquet(f"{work}/top")
    broker = Broker("parquet", {"path": work + "/{name}"}, {"path": work + "/{name}"}, schema="id long, payload string",
                    columns={"message_id": "id", "publish_time": "timestamp_seconds(id)", "data": "payload"})
    for topic, subscription, total in (("top", None, 4), (None, "sub", 9), ("top", "sub", 9)):
        out = f"{work}/out-{topic}-{subscription}"
        jobs.user_totals_updates(broker.read(spark, topic, subscription), out, f"{out}-ck", NOW).awaitTermination()
        assert read_batches(spark, out, "x int").agg(F.sum("total_score")).first()[0] == total
    with pytest.raises(ValueError):
        broker.read(spark, None, None)
