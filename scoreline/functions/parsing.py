"""Parsing a game event line: ``user,team,score,epoch_ms[,anything...]``.

A line is read as CSV: fields are split on commas. A double quote is special only
as a field's first character: it opens quoted text, which keeps its commas and in
which a doubled quote stands for one. What follows the closing quote belongs to the
field as it is; without a closing quote the text runs to the end of the line. A line
is a valid event when it has at least four fields and the third and
fourth are strict integers, the fourth (epoch milliseconds) within years 1 to
9999 UTC. User and team are kept exactly as written (no trimming, case folding or
normalisation); an empty field gives ''.

Everything here is a Spark SQL expression. Lines without any quote take a fast
``split`` path; quoted lines are split by a regular expression anchored with
``\\G`` so the matcher walks the line field by field without deep recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: quoted (inner quotes doubled) or plain (not starting with a quote).
# Possessive repeats keep the matcher's stack flat however long a quoted field is.
QUOTED_TEXT = r'"([^"]*+(?:""[^"]*+)*+)'
QUOTED_FIELD = QUOTED_TEXT.replace("([", "(?:[") + r'(?:"[^,]*+|\z)'
PLAIN_FIELD = r'[^,"][^,]*'
# One step of a left-to-right walk: a field and its delimiter (a comma or the end).
FIELD_STEP = rf'\G((?:{QUOTED_FIELD}|{PLAIN_FIELD})?)(?:,|\z)'
# Strict integer: optional spaces, tabs or CR around an optional sign and ASCII digits.
STRICT_INTEGER = r'^[ \t\r]*([+-]?[0-9]+)[ \t\r]*\z'
# Epoch milliseconds of 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line as an array, quotes removed from quoted fields; NULL for NULL.

    Lines without quotes take a plain ``split`` that stops after four fields (the last
    element then holds the rest of the line, which is all a four-field event needs).
    Quoted lines are walked field by field; that rare branch is a lambda over the line
    so its code stays small.
    """

    def walk(text: Column) -> Column:
        steps = F.regexp_extract_all(text, F.lit(FIELD_STEP), 0)
        fields = F.regexp_extract_all(text, F.lit(FIELD_STEP), 1)
        # The walk ends with an empty match at the end of the line; it is a real
        # (empty) field only when the step before it ended with a delimiter.
        ended = F.element_at(steps, -2) == F.element_at(fields, -2)
        return F.transform(F.when(ended, F.slice(fields, 1, F.size(fields) - 1)).otherwise(fields), unquote)

    quoted_path = F.transform(F.array(line), walk)[0]
    return (
        F.when(line.isNull(), F.lit(None).cast("array<string>"))
        .when(F.instr(line, '"') == 0, F.split(line, ",", 5))
        .otherwise(quoted_path)
    )


def unquote(field: Column) -> Column:
    """The text of a field: the quoted part with its inner quotes undoubled, then the rest."""
    quoted = F.regexp_replace(F.regexp_extract(field, f"^{QUOTED_TEXT}", 1), '""', '"')
    rest = F.regexp_extract(field, rf'^{QUOTED_TEXT}"([^,]*+)\z', 2)
    return F.when(field.startswith('"'), F.concat(quoted, rest)).otherwise(field)


def strict_bigint(text: Column) -> Column:
    """BIGINT value of a strict integer string, NULL for anything else.

    Accepts optional surrounding spaces, tabs or CR and an optional sign; rejects
    decimals, exponents, underscores, non-ASCII digits, empty strings and values
    outside signed 64 bits.
    """
    return F.regexp_extract(text, STRICT_INTEGER, 1).try_cast("bigint")


def event_columns(line: Column | None = None, fields: Column | None = None) -> dict[str, Column]:
    """Typed event columns parsed from a line, plus a ``valid`` flag.

    Pass ``fields`` (an array from ``csv_fields``) to reuse a split already made.
    ``user``/``team`` are '' for empty fields; ``score`` is NULL when not a strict
    integer; ``event_time`` is NULL unless ``epoch_ms`` is a strict integer in
    range. ``valid`` is never NULL. ``reason`` names why an invalid line fails, in
    this order: ``no_text`` (NULL), ``too_few_fields``,
    ``bad_score``, ``bad_time``; it is NULL for valid lines.
    """
    if fields is None:
        fields = csv_fields(line)
    user = F.coalesce(F.try_element_at(fields, F.lit(1)), F.lit(""))
    team = F.coalesce(F.try_element_at(fields, F.lit(2)), F.lit(""))
    score = strict_bigint(F.try_element_at(fields, F.lit(3)))
    epoch_ms = strict_bigint(F.try_element_at(fields, F.lit(4)))
    in_range = epoch_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS)
    event_time = F.timestamp_millis(F.when(in_range, epoch_ms))
    valid = F.coalesce(in_range & score.isNotNull(), F.lit(False))
    reason = (
        F.when(valid, F.lit(None).cast("string"))
        .when(fields.isNull(), F.lit("no_text"))
        .when(F.size(fields) < 4, F.lit("too_few_fields"))
        .when(score.isNull(), F.lit("bad_score"))
        .otherwise(F.lit("bad_time"))
    )
    return {
        "user": user,
        "team": team,
        "score": score,
        "event_time": event_time,
        "valid": valid,
        "reason": reason,
    }
