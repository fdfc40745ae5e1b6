"""A hand-written log with awkward lines, run through every layer and both reports.

The lines are made up for the test: brackets and zones, escaped quotes, a
size above 2^31, an extra field, an uncounted method, a missing request, an
empty address, a bad time and a short line.
"""

from __future__ import annotations

import datetime as dt

import pytest

from loglayers.operators import layers, reports
from loglayers.sources.logs import parse_access_lines

LINES = [
    '192.0.2.1 - - [31/Dec/2023:23:05:00 +0000] "GET /a-b?q=x%20y+z HTTP/1.1" 200 2500 "-" "Mozilla/5.0 (Windows NT 10.0)"',
    '192.0.2.1 - - [31/Dec/2023:23:59:59 +0330] "POST /@+#$%^!-,ok_= HTTP/1.1" 201 499 "https://my-shop.example.org/" "Mozilla/5.0 (Linux; Android 13)"',
    '192.0.2.255 - - [31/Dec/2023:23:10:00 +0000] "HEAD / HTTP/1.1" 304 - "https://example.com/" "curl/8.0"',
    '192.0.2.1 - - [01/Jan/2024:00:00:00 +0000] "PUT /up HTTP/1.1" 200 500 "" "Bot \\"x\\" y"',
    '192.0.2.1 - - [01/Jan/2024:00:00:01 +0000] "GET /big HTTP/1.1" 200 3000000000 "Null" "a b" "extra"',
    '192.0.2.3 - - [01/Jan/2024:00:30:00 +0000] "OPTIONS * HTTP/1.1" 204 0 "-" "-"',
    '192.0.2.4 - - [01/Jan/2024:00:45:00 +0000] "-" abc 1499 "-" "-"',
    '"" - - [01/Jan/2024:00:50:00 +0000] "get /lower HTTP/1.1" 200 1500 "-" "a b"',
    '192.0.2.5 - - [not-a-date +0000] "GET /bad HTTP/1.1" 200 1000 "-" "a b"',
    "192.0.2.6 - -",
]

CLEANSED = [
    ("192.0.2.1", "12-31-2023:23:05:00", "PUT", "/ab?q=x20yz", 200, 3.0, "Null", "(Windows", "N"),
    ("192.0.2.1", "12-31-2023:23:59:59", "POST", "/ok_=", 201, 0.0, "https://myNullshop.example.org/", "(Linux;", "Y"),
    ("192.0.2.255", "12-31-2023:23:10:00", "HEAD", "/", 304, None, "https://example.com/", None, "Y"),
    ("192.0.2.1", "01-01-2024:00:00:00", "PUT", "/up", 200, 1.0, None, '"x"', "Y"),
    ("192.0.2.1", "01-01-2024:00:00:01", "PUT", "/big", 200, None, "Null", "b", "N"),
    ("192.0.2.3", "01-01-2024:00:30:00", "OPTIONS", "*", 204, 0.0, "Null", None, "N"),
    ("192.0.2.4", "01-01-2024:00:45:00", "-", None, None, 1.0, "Null", None, "N"),
    (None, "01-01-2024:00:50:00", "get", "/lower", 200, 2.0, "Null", "b", "N"),
    ("192.0.2.5", None, "PUT", "/bad", 200, 1.0, "Null", "b", "N"),
    ("192.0.2.6", None, None, None, None, None, None, None, "Y"),
]

PER_DEVICE = [
    (0, "01-01-2024 00", "192.0.2.1", 2, 0, 0),
    (1, "01-01-2024 00", "192.0.2.3", 0, 0, 0),
    (2, "01-01-2024 00", "192.0.2.4", 0, 0, 0),
    (3, "01-01-2024 00", "Na", 0, 0, 0),
    (4, "12-31-2023 23", "192.0.2.1", 1, 1, 0),
    (5, "12-31-2023 23", "192.0.2.255", 0, 0, 1),
    (6, "Na", "192.0.2.5", 1, 0, 0),
    (7, "Na", "192.0.2.6", 0, 0, 0),
]

ACROSS = [
    (0, "01-01-2024 00", 4, 2, 0, 0),
    (1, "12-31-2023 23", 2, 1, 1, 1),
    (2, "Na", 2, 1, 0, 0),
]


@pytest.fixture()
def cleansed(spark):
    lines = spark.createDataFrame(
        [("edge.log", i + 1, line, dt.datetime(2024, 1, 2)) for i, line in enumerate(LINES)],
        "log_file string, line_no long, line string, shipped_at timestamp_ntz",
    )
    raw = layers.raw_layer(parse_access_lines(lines), id_col="line_no")
    return layers.cleansed_layer(raw)


def test_cleansed_rows(cleansed):
    got = [tuple(r)[1:] for r in cleansed.orderBy("row_id").collect()]
    assert got == CLEANSED


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_reports_under_any_partitioning(spark, cleansed, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        data = cleansed.repartition(partitions)
        assert [tuple(r) for r in reports.per_device_hourly(data).orderBy("row_id").collect()] == PER_DEVICE
        assert [tuple(r) for r in reports.across_devices_hourly(data).orderBy("row_id").collect()] == ACROSS
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_chronological_numbering(cleansed):
    got = [(r.row_id, r.day_hour) for r in reports.across_devices_hourly(cleansed, chronological=True).orderBy("row_id").collect()]
    assert got == [(0, "12-31-2023 23"), (1, "01-01-2024 00"), (2, "Na")]


def test_strict_referrer_rule(spark, cleansed):
    raw = cleansed.sparkSession.createDataFrame(
        [(1, "my-shop", None), (2, "-", None), (3, None, None)], "row_id long, referrer string, x string"
    ).selectExpr("row_id", "'1.2.3.4' as ip", "null as datetime", "null as method", "null as request",
                 "null as status_code", "null as size", "referrer", "null as user_agent")
    got = [(r.referrer, r.referrer_present) for r in layers.cleansed_layer(raw, strict_referrer_rule=True).orderBy("row_id").collect()]
    assert got == [("my-shop", "Y"), ("Null", "N"), (None, "N")]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_same_rows_under_either_ansi_setting(spark, cleansed, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert [tuple(r)[1:] for r in cleansed.orderBy("row_id").collect()] == CLEANSED
        assert [tuple(r) for r in reports.per_device_hourly(cleansed).orderBy("row_id").collect()] == PER_DEVICE
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
