"""Line splitting, validation and line-timing reports against plain-Python statements."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from loglayers.functions import logline
from loglayers.sources.logs import parse_access_lines
from loglayers.sources.tables import load_table
from tests import brute
from tests.conftest import tables_dir

# Lines made up for the test: quoting, escapes, short and long lines, blanks.
EDGE_LINES = [
    '192.0.2.1 - - [31/Dec/2023:23:05:00 +0000] "GET /a-b?q=x%20y+z HTTP/1.1" 200 2500 "-" "Mozilla/5.0 (Windows NT 10.0)"',
    '192.0.2.1 - - [01/Jan/2024:00:00:00 +0000] "PUT /up HTTP/1.1" 200 500 "" "Bot \\"x\\" y"',
    '192.0.2.1 - - [01/Jan/2024:00:00:01 +0000] "GET /big HTTP/1.1" 200 3000000000 "Null" "a b" "extra"',
    '"" - - [01/Jan/2024:00:50:00 +0000] "get /lower HTTP/1.1" 200 1500 "-" "a b"',
    "192.0.2.6 - -",
    'a  b "open quote runs to the end',
    "   ",
    "",
    " 10.0.0.1 - - [01/Jan/2024:00:00:00 +0000] \"GET / HTTP/1.1\" 200 1",
    '10.0.0.2 - - [01/Jan/2024:00:00:00 +0000] "GET /' + "x" * 3000 + ' HTTP/1.1" 200 1 "-" "' + "y " * 700 + '"',
    '10.0.0.3 - - [-01/Jan/2024:00:00:00 +0000] "GET / HTTP/1.1" 2OO - "-" "ä 中文"',
    '10.0.0.4 - - [01/Jan/2024:00:00:00 -0800] "GET / HTTP/1.1" 200 12.7 "-" "a"',
]


def _lines_frame(spark, lines):
    return spark.createDataFrame(
        [("f.log", i + 1, line, dt.datetime(2024, 1, 2)) for i, line in enumerate(lines)],
        "log_file string, line_no long, line string, shipped_at timestamp_ntz",
    )


def _expected_fields(rows):
    out = []
    for r in rows:
        f = brute.parse(r["line"])
        if f is not None:
            out.append((r["log_file"], r["line_no"], *[f[k] for k in brute.FIELDS]))
    return sorted(out, key=repr)


def _got_fields(df):
    return sorted(
        (tuple(r) for r in df.select("log_file", "line_no", *brute.FIELDS).collect()),
        key=repr,
    )


def test_edge_lines_split_like_the_grammar(spark):
    df = _lines_frame(spark, EDGE_LINES)
    rows = [r.asDict() for r in df.collect()]
    assert _got_fields(parse_access_lines(df)) == _expected_fields(rows)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_whole_table_splits_like_the_grammar(spark, table_set):
    lines = load_table(spark, tables_dir(table_set), "access_lines")
    rows = [r.asDict() for r in lines.collect()]
    assert _got_fields(parse_access_lines(lines)) == _expected_fields(rows)


def test_open_quote_is_found_at_every_line_end(spark):
    # Lines made up for the test: a quote left open before each kind of line end, and near misses.
    starts, ends = ["", "a ", 'a "b c" ', "abc", 'é "x" '], ["", "\n", "\r\n", "\r", "\u0085", " ", "\n\n", " "]
    lines = [(f'{start}"{end}',) for start in starts for end in ends] + [("",), ("a b",), (None,)]
    df = spark.createDataFrame(lines, "line string")
    whole = F.when(F.col("line").rlike(r'(^| )"$'), F.regexp_replace("line", logline._QUOTED_FIELD_PARTS, '$1"$2"')).otherwise(F.col("line"))
    for row in df.select("line", logline.close_open_quote(F.col("line")).alias("got"), whole.alias("want")).collect():
        assert row.got == row.want, repr(row.line)
