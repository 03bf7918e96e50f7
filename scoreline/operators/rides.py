"""Ride points from the messages of the ride topic, the latest state of each ride, and the
demand per map square and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.functions.windows import window_start

POINT_COLUMNS = ["message_id", "publish_time", "ride_id", "time", "latitude", "longitude", "meter_reading",
                 "ride_status", "passenger_count"]
POINT_SCHEMA = ("message_id long, publish_time timestamp, ride_id string, time timestamp, latitude double, longitude double, "
                "meter_reading double, ride_status string, passenger_count long")
SQUARE_COLUMNS = ["lat_cell", "lon_cell"]
SQUARE_SCHEMA = f"{POINT_SCHEMA}, lat_cell int, lon_cell int"
# yyyy-MM-ddTHH:mm:ss, a fraction of up to six digits, and Z or an offset.
INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
# Of JSON objects that name a field twice, the last value counts.
RIDE_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def classify_rides(messages: DataFrame, squares: bool = False) -> DataFrame:
    """Every message with the columns of a ride point and ``valid``.

    A point is the UTF-8 text of exactly one JSON object with a ``ride_id`` (a string,
    not empty) and a ``timestamp`` (a string that names a real time). Other fields are
    null where they are absent, null or of another JSON type.

    With ``squares`` a point must also lie on the map, and gets ``lat_cell`` and ``lon_cell``,
    its hundredths of a degree rounded down. They are exact for the decimals as written; only
    numbers of more than 38 digits or with an exponent are rounded to a double first.
    """
    text = F.try_validate_utf8(F.col("data").cast("string"))
    # The parser stops at the end of a value. In a list that goes on with a number known
    # only here, the text must be a whole value for that number to come second.
    mark = F.xxhash64(text)
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")))
    rows = messages.select("message_id", "publish_time", "data", F.explode(F.array(F.struct(parsed.alias("v"), mark.alias("mark")))).alias("p"))

    def kind(path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get("p.v", path, "variant"))

    def number(name: str, to: str = "double") -> Column:
        is_number = kind(f"$[0].{name}").rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$")
        return F.when(is_number, F.try_variant_get("p.v", f"$[0].{name}", to))

    def cell(name: str, bound: int) -> Column:
        degrees = number(name, "decimal(38,35)")  # null where it has four digits before the point
        return F.when(F.abs(degrees) <= bound, F.floor(degrees, F.lit(2)) * 100).cast("int").alias(name[:3] + "_cell")

    def string(name: str) -> Column:
        return F.when(kind(f"$[0].{name}") == "STRING", F.try_variant_get("p.v", f"$[0].{name}", "string"))

    one_object = kind("$[0]").startswith("OBJECT") & (F.try_variant_get("p.v", "$[1]", "long") == F.col("p.mark"))
    time = string("timestamp")
    whole = number("passenger_count") == F.floor(number("passenger_count"))
    found = rows.select(
        "message_id", "publish_time", "data", one_object.alias("one"), string("ride_id").alias("ride_id"),
        F.when(time.rlike(INSTANT), time.try_cast("timestamp")).alias("time"),
        number("latitude").alias("latitude"), number("longitude").alias("longitude"), number("meter_reading").alias("meter_reading"),
        string("ride_status").alias("ride_status"), F.when(whole, number("passenger_count", "long")).alias("passenger_count"),
        *([cell("latitude", 90), cell("longitude", 180)] if squares else []))
    valid = F.coalesce(F.col("one") & (F.col("ride_id") != "") & F.col("time").isNotNull(), F.lit(False))
    if squares:
        valid &= F.col("lat_cell").isNotNull() & F.col("lon_cell").isNotNull()
    return found.withColumn("valid", valid).drop("one")


def latest_rides(points: DataFrame) -> DataFrame:
    """The board: ``ride_id, points, first_seen, last_seen`` and the other columns of each
    ride's latest point, by time and then message id. The order of the rows, and how they
    are split into batches, makes no difference."""
    last = F.max(F.struct("time", "message_id", "latitude", "longitude", "meter_reading", "ride_status", "passenger_count"))
    board = points.groupBy("ride_id").agg(F.count("*").alias("points"), F.min("time").alias("first_seen"), last.alias("last"))
    return board.select("ride_id", "points", "first_seen", F.col("last.time").alias("last_seen"), "last.latitude", "last.longitude",
                        "last.meter_reading", "last.ride_status", "last.passenger_count")


def ride_demand(points: DataFrame, minutes: int = 60) -> DataFrame:
    """``window_start, lat_cell, lon_cell, rides, pickups``: the distinct rides with a point in
    a map square and window, and those picked up there.

    A ride is first reduced to a mark for each square and window, and a second one for its
    pickup, so a busy square is spread over many tasks until its marks are counted.
    """
    marks = F.when(F.col("ride_status") == "pickup", F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    square = ["window_start", *SQUARE_COLUMNS]
    seen = points.select(window_start(F.col("time"), minutes).alias("window_start"), *SQUARE_COLUMNS, "ride_id", F.explode(marks).alias("pickup"))
    return seen.dropDuplicates([*square, "ride_id", "pickup"]).groupBy(*square).agg(
        F.count_if(~F.col("pickup")).alias("rides"), F.count_if("pickup").alias("pickups"))
