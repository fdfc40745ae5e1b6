"""Response-time reports and bot-free reports over small tables made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from loglayers.operators import latency
from loglayers.plans import pipeline
from loglayers.sources.tables import load_table
from tests.conftest import tables_dir


def line(time: str, target: str, took: str) -> str:
    return f'10.0.0.1 - - [{time} +0000] "GET {target} HTTP/1.1" 200 5 "-" "a b"{took}'


def timed(spark, lines):
    return spark.createDataFrame([("edge01/a", k, text) for k, text in enumerate(lines)], "log_file string, line_no long, line string")


def test_percentiles_are_known_times(spark):
    hour = [line("01/Jan/2024:05:00:00", "/", f" {k}") for k in range(1, 101)]
    odd = [line("01/Jan/2024:06:00:00", "/", took) for took in (" -", "", " 0.048", " 99999999999999999999")]
    df = timed(spark, [*hour, *odd, "", line("-", "/", " 7 more")])
    rows = {tuple(r) for r in latency.request_latency_hourly(df.union(df)).collect()}
    assert rows == {
        ("01-01-2024 05", 100, 100, 50, 95, 99, 100),
        ("01-01-2024 06", 4, 0, None, None, None, None),
        ("Na", 1, 1, 7, 7, 7, 7),
    }


def test_slower_routes_need_two_neighbouring_weeks(spark):
    def week(day: str, target: str, took: int, count: int = 30) -> list[str]:
        return [line(f"{day}/Jan/2024:05:00:00", target, f" {took}")] * count

    lines = week("07", "/item/42?x", 10) + week("08", "/item/7#y", 15) + week("15", "/item/7/", 99)
    lines += week("01", "/a1", 10) + week("15", "/a1", 90) + week("02", "/b", 0) + week("09", "/b", 5) + week("03", "/c", 2) + week("10", "/c", 9, 29)
    rows = latency.route_latency_regressions(timed(spark, lines)).collect()
    assert [tuple(r) for r in rows] == [("/item/{id}", date(2024, 1, 8), 30, 15, 10, 1.5)]


def test_latest_review_decides_who_is_removed(spark, tmp_path):
    at = [datetime(2024, 1, day) for day in (1, 2)]
    reviews = [("a", " BOT", at[0]), ("a", "human", at[1]), ("b", "human", at[1]), ("b", "bot", at[1]), ("c", "bot", at[0]), ("c", "unsure", at[1])]
    rows = [(ip, f"01-01-2024:0{hour}:00:00", "PUT") for ip in ("a", "b", "c") for hour in (1, 2)]
    rows += [("b", "01-01-2024:03:00:00", "PUT"), (None, None, "HEAD")]
    out = pipeline.publish_without_bots(
        spark.createDataFrame(rows, "ip string, datetime string, method string"),
        spark.createDataFrame(reviews, "ip string, verdict string, reviewed_at timestamp"),
        pipeline.Publisher(root=str(tmp_path)),
    )
    assert {tuple(r) for r in out.collect()} == {
        ("01-01-2024 01", 1, 1, 0, 0, 2), ("01-01-2024 02", 1, 1, 0, 0, 2), ("01-01-2024 03", 0, 0, 0, 0, 1), ("Na", 1, 0, 0, 1, 0),
    }


def in_flight(requests):
    """Plain count at every start and at each hour's start; ``requests`` hold server, time and microseconds taken."""
    hours, spans = defaultdict(list), defaultdict(list)
    for server, time, took in requests:
        hours[server, time.replace(minute=0, second=0)].append(time)
        spans[server].append((time, datetime.max if took > 10**16 else time + timedelta(microseconds=took)))
    for (server, hour), starts in hours.items():
        end = hour + timedelta(hours=1)
        near = [(a, b) for a, b in spans[server] if a < end and b > hour]
        peak = max(sum(a <= moment < b for a, b in near) for moment in {hour, *starts})
        busy = sum((min(b, end) - max(a, hour)).total_seconds() for a, b in near)
        yield server, hour, len(starts), peak, pytest.approx(busy / 3600, abs=1e-9)


def test_requests_in_flight_cross_hours(spark):
    took = [("05:00:00", 3_600_000_000), ("05:59:59", 1_000_000), ("05:59:59", 1_000_001), ("06:00:00", 0), ("06:30:00", 9_000_000_000),
            ("06:30:00", 5), ("08:59:59", 2), ("10:00:00", 2**63 - 1), ("12:00:00", 7)]
    df = timed(spark, [line(f"01/Jan/2024:{time}", "/", f" {us}") for time, us in took] + [line("01/Jan/2024:07:00:00", "/", " -"), line("-", "/", " 5"), ""])
    want = in_flight([("edge01", datetime.fromisoformat(f"2024-01-01 {time}"), us) for time, us in took])
    assert sorted(map(tuple, latency.peak_requests_in_flight(df.union(df)).collect())) == sorted(want, key=lambda row: row[:2])


def test_requests_in_flight_match_a_plain_count(spark):
    lines = load_table(spark, tables_dir("odd"), "timed_lines")
    known = [(r.log_file.split("/")[0], r.time, r.time_us) for r in latency.timed_requests(lines).collect() if None not in (r.time, r.time_us)]
    assert known
    assert sorted(map(tuple, latency.peak_requests_in_flight(lines).collect())) == sorted(in_flight(known), key=lambda row: row[:2])
