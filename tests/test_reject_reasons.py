"""Reject reasons per file against a plain-Python line classifier."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from scoreline.plans import catalog

INTEGER = re.compile(r"[ \t\r]*([+-]?[0-9]+)[ \t\r]*")


def split_csv(line: str) -> list[str]:
    """Fields of a CSV line, read character by character."""
    fields, i, n = [], 0, len(line)
    while True:
        text, quoted = [], i < n and line[i] == '"'
        i += quoted
        while i < n and (quoted or line[i] != ","):
            if quoted and line[i] == '"':
                i += 1
                if line[i : i + 1] != '"':
                    quoted = False
                    continue
            text.append(line[i])
            i += 1
        fields.append("".join(text))
        if i >= n:
            return fields
        i += 1


def strict_int(text: str):
    m = INTEGER.fullmatch(text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2 ** 63) <= value < 2 ** 63 else None


def reason(line):
    if line is None:
        return "no_text"
    fields = split_csv(line)
    if len(fields) < 4:
        return "too_few_fields"
    if strict_int(fields[2]) is None:
        return "bad_score"
    ms = strict_int(fields[3])
    if ms is None or not -62135596800000 <= ms <= 253402300799999:
        return "bad_time"
    return None


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_reject_reasons_match_python(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    table = pq.read_table(os.path.join(tables_dir, "game_log_lines.parquet"), columns=["file_name", "line"])
    want = Counter()
    for file_name, line in zip(table.column("file_name").to_pylist(), table.column("line").to_pylist()):
        r = reason(line)
        if r is not None:
            want[(file_name, r)] += 1
    got = Counter({(r.file_name, r.reason): r.lines for r in catalog.reject_reasons_per_file(spark, tables_dir).collect()})
    assert got == want
