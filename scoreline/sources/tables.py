"""Batch readers for the raw tables of the score service.

A tables folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``
(a single file or a folder of parts). Readers select only the columns a job
needs so the scan reads no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of the raw tables, in stored order.
GAME_LOG_LINES = ["line_id", "file_name", "line"]
GAME_MESSAGES = ["message_id", "publish_time", "data"]
CORPUS_LINES = ["line_id", "file_name", "line_no", "text"]
RIDE_MESSAGES = ["message_id", "publish_time", "data"]

TABLE_COLUMNS = {
    "game_log_lines": GAME_LOG_LINES,
    "game_messages": GAME_MESSAGES,
    "corpus_lines": CORPUS_LINES,
    "ride_messages": RIDE_MESSAGES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Deal rows round-robin over at least ``min_partitions`` partitions (default:
    the session's default parallelism) when the input arrives in fewer, e.g. a
    small file with one row group, so that CPU-heavy parsing uses every core.
    Inputs already split that finely are returned unchanged (no shuffle)."""
    try:
        wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) read the input as it is.
        return df
    if current >= wanted:
        return df
    return df.repartition(wanted)


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None,
               spread_input: bool = True) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, keeping ``columns`` (default: all known).

    With ``spread_input`` a table read in fewer partitions than the session's
    default parallelism is spread over that many (see ``spread``).
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    wanted = columns or TABLE_COLUMNS.get(name)
    if wanted:
        missing = [c for c in wanted if c not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
        df = df.select(*wanted)
    return spread(df) if spread_input else df


def game_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "game_log_lines")


def game_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "game_messages")


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def ride_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ride_messages")


def read_text_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Raw text files (a path, folder or glob) as ``file_name, line``: one row per
    physical line, without its newline. Lines of log files and corpus files are
    read this way when they have not been landed as a table."""
    from pyspark.sql import functions as F

    return spark.read.text(pattern, lineSep="\n").select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))
