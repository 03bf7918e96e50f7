"""A training corpus from raw documents: toxic and unreadable ones go, one of each group
of near duplicates stays, and the rest is packed into training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and returns a
DataFrame; ``run`` writes each result as Parquet and reads it again for the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm import language_id, near_dedup, packing, toxicity
from scoreline.llm.queries import table, tokenizer
from scoreline.session import new_run_dir

TOXIC = 0.5  # documents of this score or more are dropped


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose restored text scores below ``TOXIC``, with all their columns."""
    model = toxicity.learn(docs, table(spark, tables_dir, "labels"))
    score = unused(docs, "toxicity")
    return toxicity.add_toxicity(docs, model, into=score).filter(F.col(score) < TOXIC).drop(score)


def drop_unreadable(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with an identifiable language, with all their columns. Where no document
    names its language, none can be learned, and all with a letter stay."""
    model = language_id.learn(docs)
    if model.families is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    names = unused(docs, "language"), unused(docs, "score")
    return language_id.add_language(docs, model, into=names).filter(F.col(names[0]) != language_id.UNKNOWN).drop(*names)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group with similar five-word shingles.
    Rows are told apart by their id: those without one stay, and those that share one stay or go together."""
    groups = near_dedup.near_duplicate_groups(docs)
    dropped = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of 1,024 ids."""
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unreadable),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``tables_dir``."""
    folder, docs = new_run_dir(spark, "corpus"), table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
