"""Frequent items with bounded count error (Misra–Gries summaries).

Each task keeps at most ``k = ceil(1/error)`` counters over the items it reads:
Arrow batches are pre-counted with pandas, added to the counters, and when more
than ``k`` counters exist the (k+1)-th largest count is subtracted from all and
non-positive counters are dropped. A task's counts then under-estimate true
counts by at most ``n_task / (k + 1)``. Summaries of all tasks are added with a
shuffle aggregation (their errors add up to at most ``error * N``), and items with
estimate ``>= (support - error) * N`` are reported. Hence every item with true
count ``>= support * N`` is reported, none below ``(support - error) * N`` is, and
each estimate lies in ``[true - error * N, true]``.

Memory per task is bounded by ``k`` counters plus one Arrow batch, whatever the
number of distinct items.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.session import ship_package

_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("est", T.LongType()),
        T.StructField("is_total", T.BooleanType()),
    ]
)


def _summarize(k: int, column: str):
    import pandas as pd

    def run(batches):
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch[column].dropna()
            seen += len(values)
            if values.empty:
                continue
            counters = counters.add(values.value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        out = pd.DataFrame(
            {"item": counters.index.astype(object), "est": counters.values.astype("int64"), "is_total": False}
        )
        total = pd.DataFrame({"item": [None], "est": [seen], "is_total": [True]})
        yield pd.concat([out, total], ignore_index=True)

    return run


def frequent_items(df: DataFrame, column: str, support: float, error: float, est_name: str = "est_count") -> DataFrame:
    """``<column>, <est_name>`` for items occurring at least ``support`` of the time,
    with estimates under-counting by at most ``error * N`` (N = non-null rows)."""
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    ship_package(df.sparkSession)
    k = math.ceil(1 / error)
    threshold = Fraction(str(support)) - Fraction(str(error))
    summaries = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _summarize(k, column), _SUMMARY_SCHEMA
    )
    # The flag is aggregated rather than grouped on, so the two filters below stay
    # above the shared aggregation and its shuffle is computed once.
    merged = summaries.groupBy("item").agg(F.sum("est").alias("est"), F.max("is_total").alias("is_total"))
    items = merged.where(~F.col("is_total")).select("item", "est")
    total = merged.where(F.col("is_total")).select(F.col("est").alias("__n"), F.lit(0).alias("__k"))
    # The total is a single row, so broadcasting it is bounded.
    joined = items.withColumn("__k", F.lit(0)).join(F.broadcast(total), "__k")
    keep = F.col("est").cast("decimal(38,0)") * F.lit(threshold.denominator) >= F.col("__n").cast(
        "decimal(38,0)"
    ) * F.lit(threshold.numerator)
    return joined.where(keep).select(F.col("item").alias(column), F.col("est").cast("bigint").alias(est_name))
