"""Column expressions shared by the operators. All are built-in Spark SQL
expressions, so they run inside whole-stage code generation."""

from scoreline.functions.parsing import csv_fields, event_columns, strict_bigint
from scoreline.functions.text import WORD_PATTERN, word_tokens
from scoreline.functions.timefmt import parse_minute_bound, report_time
from scoreline.functions.windows import window_start

__all__ = [
    "csv_fields",
    "event_columns",
    "strict_bigint",
    "WORD_PATTERN",
    "word_tokens",
    "parse_minute_bound",
    "report_time",
    "window_start",
]
