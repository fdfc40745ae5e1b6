"""Random lines in the log grammar split the same way as the plain-Python statement."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loglayers.schemas import LOG_FIELDS
from loglayers.sources.logs import parse_access_lines
from tests import brute

# Characters for unquoted fields: no space, quote or backslash.
BARE = st.text(alphabet=st.characters(blacklist_characters=' "\\\n\r', blacklist_categories=("Cs",)), max_size=6)
# Quoted content: spaces allowed; a quote only as \" (a backslash only before a quote).
QUOTED_PIECE = st.one_of(
    st.text(alphabet=st.characters(blacklist_characters='"\\\n\r', blacklist_categories=("Cs",)), min_size=1, max_size=6),
    st.just('\\"'),
)
QUOTED = st.lists(QUOTED_PIECE, max_size=4).map("".join)


@st.composite
def log_line(draw):
    fields = []
    for _ in range(draw(st.integers(min_value=1, max_value=12))):
        if draw(st.booleans()):
            fields.append('"' + draw(QUOTED) + '"')
        else:
            fields.append(draw(BARE))
    line = " ".join(fields)
    if draw(st.integers(min_value=0, max_value=9)) == 0:
        line += ' "' + draw(QUOTED)  # a quote left open to the end of the line
    return line


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(lines=st.lists(log_line(), min_size=40, max_size=80))
def test_random_lines_split_like_the_grammar(spark, lines):
    df = spark.createDataFrame(
        [("f.log", i + 1, line, dt.datetime(2024, 1, 1)) for i, line in enumerate(lines)],
        "log_file string, line_no long, line string, shipped_at timestamp_ntz",
    )
    got = {r.line_no: tuple(r[f] for f in LOG_FIELDS) for r in parse_access_lines(df).collect()}
    want = {}
    for i, line in enumerate(lines):
        parsed = brute.parse(line)
        if parsed is not None:
            want[i + 1] = tuple(parsed[f] for f in LOG_FIELDS)
    assert got == want
