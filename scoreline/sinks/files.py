"""File writers for reports and for streaming micro-batches.

Micro-batch outputs go to ``<path>/batch_id=<n>/`` with overwrite, so a retried
batch replaces its own files and never duplicates rows. Per-window text reports
are partitioned by a colon-free ``window_id``. Batch outputs go to new or empty
folders only; a run that was stopped half-way is repeated into another folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path there."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def require_new(spark: SparkSession, path: str) -> None:
    """Raise an error unless ``path`` is absent or an empty folder, so that no job
    deletes, replaces or mixes with what is there."""
    fs, hpath = hadoop_path(spark, path)
    if fs.exists(hpath) and len(fs.listStatus(hpath)):
        raise FileExistsError(f"{path} is not empty; choose a new output folder")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet into the new or empty folder ``path``."""
    require_new(df.sparkSession, path)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch idempotently under ``path/batch_id=<batch_id>``.

    With ``partition_by``, rows are first routed so that each output folder is
    written by one task (one file per folder and batch).
    """
    if partition_by:
        df = df.repartition(*partition_by)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{path.rstrip('/')}/batch_id={int(batch_id)}")


def write_text(lines: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a ``line`` column (plus partition columns) as UTF-8 text files into the new
    or empty folder ``path``; with ``partition_by`` each folder is written by one task."""
    require_new(lines.sparkSession, path)
    if partition_by:
        lines = lines.repartition(*partition_by)
    writer = lines.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def day_folder(day) -> str:
    """Folder of the rows of a ``publish_date``."""
    return f"publish_date={day if day is not None else '__HIVE_DEFAULT_PARTITION__'}"


def land_by_day(df: DataFrame, path: str, batch_id: int) -> None:
    """Add a micro-batch with a ``publish_time`` to a table kept by day of publishing, as
    ``<path>/publish_date=<day>/batch_id=<n>``.

    Each folder appears at once with all its files and never changes again: a repeated
    batch leaves what it finds. So other streams may follow the table.
    """
    spark = df.sparkSession
    fs, staging = hadoop_path(spark, f"{path}/_landing/{uuid.uuid4().hex}")
    df.withColumn("publish_date", F.to_date("publish_time")).write.partitionBy("publish_date").parquet(str(staging))
    for status in fs.listStatus(staging):
        if status.isDirectory():
            _, target = hadoop_path(spark, f"{path}/{status.getPath().getName()}/batch_id={int(batch_id)}")
            if not fs.exists(target):
                fs.mkdirs(target.getParent())
                if not fs.rename(status.getPath(), target):
                    raise OSError(f"could not move {status.getPath()} to {target}")


def replace_table(df: DataFrame, path: str) -> None:
    """Make ``df`` the content of the table in the folder ``path`` in a single step. It becomes
    the next ``version=<n>``; readers that have begun keep theirs, and nothing is deleted."""
    fs, staging = hadoop_path(df.sparkSession, f"{path}/_staging/{uuid.uuid4().hex}")
    df.write.parquet(str(staging))
    _, target = hadoop_path(df.sparkSession, f"{path}/version={latest_version(df.sparkSession, path) + 1}")
    if fs.exists(target) or not fs.rename(staging, target):
        raise OSError(f"another run has written {target}")


def latest_version(spark: SparkSession, path: str) -> int:
    """The newest version of a table that ``replace_table`` writes; 0 when there is none."""
    fs, hpath = hadoop_path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return max((int(name[8:]) for name in names if name.startswith("version=")), default=0)


def read_replaced(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table that ``replace_table`` writes."""
    return spark.read.parquet(f"{path}/version={latest_version(spark, path)}")
