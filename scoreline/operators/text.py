"""Word tokens and word counts over text lines (see ``functions.text`` for tokens)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions.text import word_tokens


def tokenize_lines(lines: DataFrame, text_col: str = "text", id_col: str = "line_id") -> DataFrame:
    """``line_id, position, word``: one row per token occurrence, lower-cased,
    ``position`` the 0-based index of the token in its line."""
    return lines.select(
        F.col(id_col), F.posexplode(word_tokens(F.col(text_col))).alias("position", "token")
    ).select(id_col, F.col("position").cast("int"), F.lower("token").alias("word"))


def word_counts(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, count``: occurrences of each lower-cased token over all lines.

    Counting is a two-phase aggregation, so frequent words are pre-counted per
    task before the shuffle.
    """
    return (
        lines.select(F.explode(word_tokens(F.col(text_col))).alias("token"))
        .groupBy(F.lower("token").alias("word"))
        .agg(F.count("*").alias("count"))
    )


def word_weights(counts: DataFrame, files: int) -> DataFrame:
    """``file_name, word, count, files, weight`` from ``file_name, word, count`` of ``files``
    files: the word's share of its file's words times the logarithm of ``files`` by the
    number of files that hold it. Reads ``counts`` three times."""
    length = counts.groupBy("file_name").agg(F.sum("count").alias("tokens"))
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    weight = F.col("count") / F.col("tokens") * F.ln(F.lit(files) / F.col("files"))
    return counts.join(length, "file_name").join(spread, "word").select("file_name", "word", "count", "files", weight.alias("weight"))


def word_counts_per_file(lines: DataFrame) -> DataFrame:
    """``file_name, word, count``: occurrences of each lower-cased token in each file."""
    return lines.select("file_name", F.explode(word_tokens(F.col("text"))).alias("token")).groupBy(
        "file_name", F.lower("token").alias("word")).agg(F.count("*").alias("count"))


def search_index(lines: DataFrame) -> DataFrame:
    """``word, file_name, lines``: the numbers of the lines of each file that hold a word."""
    tokens = lines.select("file_name", "line_no", F.explode(F.array_distinct(word_tokens(F.col("text")))).alias("token"))
    return tokens.groupBy(F.lower("token").alias("word"), "file_name").agg(F.sort_array(F.collect_set("line_no")).alias("lines"))


def lines_holding(index: DataFrame, words: list[str]) -> DataFrame:
    """``file_name, line_no`` of the lines that hold all ``words``, from a search index alone."""
    asked = F.array_distinct(F.array(*[F.lower(F.lit(w)) for w in words]))  # lower-cased as the index is
    wanted = index.sparkSession.range(1).select(asked).first()[0]
    found = index.where(F.col("word").isin(wanted)).select("file_name", F.explode("lines").alias("line_no"))
    return found.groupBy("file_name", "line_no").agg(F.count("*").alias("n")).where(F.col("n") == len(wanted)).drop("n")
