"""Property: on random lines, the Spark parse agrees with a plain-Python scanner.

Lines are generated from a small alphabet of the characters that matter to the
parse (quotes, commas, signs, digits, spaces, tabs, CR, letters, a non-ASCII
digit); each example is one Spark job over a few hundred lines.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreline.operators import events as ev
from tests.test_reject_reasons import reason, split_csv, strict_int

ALPHABET = 'ab,"" ,1234567890-+\t\r_é٥.'

line_strategy = st.one_of(
    st.text(alphabet=ALPHABET, max_size=24),
    st.builds(
        lambda u, t, s, e, rest: f"{u},{t},{s},{e}{rest}",
        st.text(alphabet='ab"", ', max_size=6),
        st.text(alphabet='ab"", ', max_size=6),
        st.one_of(st.integers(-10**20, 10**20).map(str), st.text(alphabet=" +-12.e_", max_size=5)),
        st.one_of(st.integers(-10**15, 10**15).map(str), st.text(alphabet=" +-19\r", max_size=6)),
        st.text(alphabet=',ab"x', max_size=6),
    ),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line_strategy, min_size=50, max_size=300))
def test_parse_agrees_with_python(spark, lines):
    rows = [(i, "f", line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line string")
    got = {
        r.line_id: r
        for r in ev.classify_lines(df)
        .select("line_id", "valid", "reason", "user", "team", "score", F.unix_millis("event_time").alias("ms"))
        .collect()
    }
    for i, line in enumerate(lines):
        want_reason = reason(line)
        row = got[i]
        assert row.reason == want_reason, (line, row)
        if want_reason is None:
            fields = split_csv(line)
            assert (row.user, row.team, row.score, row.ms) == (
                fields[0], fields[1], strict_int(fields[2]), strict_int(fields[3])), line
