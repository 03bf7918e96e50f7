"""Streaming readers.

Messages arrive as files landed from the broker (one row per delivery with
``message_id, publish_time, data``); corpus text arrives as files of lines. A
source is a folder; a table stored as a single Parquet file is streamed through
its parent folder with a file-name filter. ``max_files_per_trigger`` bounds the
size of each micro-batch, which bounds per-key state work for hot keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("data", T.BinaryType()),
    ]
)

# Distinct, parsed messages.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("user", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

CORPUS_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``path`` (a folder or one file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    path = path.rstrip("/")
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def read_landed(spark: SparkSession, path: str, schema: T.StructType | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a table that an ingest job writes to ``path``; it holds each message once."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(path)


@dataclass(frozen=True)
class Broker:
    """How to reach a message broker through a streaming source of Spark.

    ``options`` hold the connection settings. ``topic`` and ``subscription`` are the options
    that name what to read, with ``{name}`` for its name. ``columns`` give the SQL expression
    of ``message_id``, ``publish_time`` and ``data`` over the source's record fields.
    ``schema`` is for sources that don't know their fields.
    """

    source: str
    topic: dict[str, str]
    subscription: dict[str, str]
    columns: dict[str, str]
    options: dict[str, str] = field(default_factory=dict)
    schema: str | None = None

    def read(self, spark: SparkSession, topic: str | None, subscription: str | None) -> DataFrame:
        """The messages of the subscription or, where none is named, of the topic."""
        if not (topic or subscription):
            raise ValueError("give a topic or a subscription")
        chosen = self.subscription if subscription else self.topic
        reader = spark.readStream.format(self.source).options(**self.options)
        reader = reader.options(**{key: value.format(name=subscription or topic) for key, value in chosen.items()})
        return as_messages((reader.schema(self.schema) if self.schema else reader).load(), self.columns)


# Kafka keeps no subscriptions: one is read from the oldest record, a topic from now on. A
# record's place is its identity, so copies that a producer sends twice are messages of their own.
KAFKA = Broker("kafka", {"subscribe": "{name}", "startingOffsets": "latest"}, {"subscribe": "{name}", "startingOffsets": "earliest"},
               {"message_id": "shiftleft(CAST(partition AS BIGINT), 44) + offset", "publish_time": "timestamp", "data": "value"})


def read_messages(
    spark: SparkSession,
    topic: str | None = None,
    subscription: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Message stream from the landing path of a topic or of a subscription, which is
    preferred when both are given."""
    if topic is None and subscription is None:
        raise ValueError("give a topic or a subscription")
    return stream_parquet(spark, subscription or topic, MESSAGE_SCHEMA, max_files_per_trigger)


def as_messages(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``rows`` of any source as messages, by an SQL expression for each column."""
    return rows.select(*[F.expr(columns[f.name]).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA])


def read_corpus(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of corpus lines (``line_id, file_name, line_no, text``)."""
    return stream_parquet(spark, path, CORPUS_SCHEMA, max_files_per_trigger)
