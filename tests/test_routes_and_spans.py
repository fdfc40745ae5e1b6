"""Routes, click paths and distinct clients of any span, against plain Python over the small tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loglayers.operators import routes
from loglayers.plans import client_hours
from loglayers.sources.tables import load_table
from tests.conftest import tables_dir


def timed(rows):
    """Rows with an address and a readable time, with that time."""
    for row in rows:
        try:
            time = dt.datetime.strptime(row.datetime or "", "%m-%d-%Y:%H:%M:%S")
        except ValueError:
            continue
        if row.ip is not None:
            yield row, time


def plain_routes(paths, most=30):
    done = {path: path.split("/") for path in paths}
    for level in range(max(map(len, done.values()))):
        texts = defaultdict(set)
        for parts in done.values():
            if len(parts) > level:
                texts[tuple(parts[:level])].add(parts[level])
        wide = {group for group, found in texts.items() if len(found) > most}
        for parts in done.values():
            if len(parts) > level and tuple(parts[:level]) in wide:
                parts[level] = "{*}"
    return {path: "/".join(parts) for path, parts in done.items()}


def before_query(request):
    return request.split("?")[0].split("#")[0]


def plain_click_paths(rows, route, least_share):
    clients, visits = defaultdict(list), []
    for row, time in timed(rows):
        clients[row.ip].append((time, row.row_id, row.request))
    for steps in clients.values():
        last = None
        for time, _, request in sorted(steps, key=lambda step: step[:2]):
            if last is None or (time - last).total_seconds() > 1800:
                visits.append([])
            last = time
            if request is not None:
                visits[-1].append(route[before_query(request)])
    found = Counter()
    for steps in visits:
        found.update({tuple(steps[a:b]) for a in range(len(steps)) for b in range(a + 1, len(steps) + 1)})
    return {(path, len(path), n, n / len(visits)) for path, n in found.items() if n >= 2 and n / len(visits) >= least_share}


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_routes_and_click_paths_match_plain_python(spark, table_set):
    cleansed = load_table(spark, tables_dir(table_set), "cleansed_rows")
    rows = cleansed.collect()
    asked = Counter(before_query(row.request) for row in rows if row.request is not None)
    want = plain_routes(asked)
    learned = routes.learn_routes(cleansed).checkpoint()
    assert sorted(map(tuple, learned.collect())) == sorted((path, n, want[path]) for path, n in asked.items())
    found = [(tuple(r.path), r.steps, r.visits, r.share) for r in routes.common_click_paths(cleansed, learned).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_click_paths(rows, want, 0.0005)


def requests(spark, rows):
    return spark.createDataFrame(rows, "row_id long, ip string, datetime string, request string")


def test_routes_of_odd_paths(spark):
    paths = [f"/blog/{k}/edit" for k in range(31)] + [f"/shop/{k}" for k in range(30)] + ["", "/", "//", "/blog", "/blog/", "x" * 9, "/blog/{*}/edit", "*"]
    rows = [(k, None, None, path + end) for k, path in enumerate(paths) for end in ("", "?q=/a/b", "#/c")]
    learned = routes.learn_routes(requests(spark, [*rows, (-1, None, None, None)]))
    want = plain_routes(paths)
    assert {(r.path, r.requests, r.route) for r in learned.collect()} == {(path, 3, want[path]) for path in paths}
    assert want["/blog/7/edit"] == "/blog/{*}/edit" and want["/blog/"] == "/blog/{*}" and want["/shop/7"] == "/shop/7"
    assert {r.route: r.paths for r in routes.site_routes(learned).collect()}["/blog/{*}/edit"] == 32


def test_long_visits_and_repeated_routes(spark):
    def visit(ip, steps, first=0):
        return [(first + k, ip, f"01-01-2024:00:{k // 2:02}:00", step) for k, step in enumerate(steps)]

    rows = visit("a", "xyxyxyxz") + visit("b", ["x", None, "y", "x", "y", "x"], 50) + visit("c", [None], 90) + visit(None, "xy", 95)
    cleansed = requests(spark, rows)
    found = routes.common_click_paths(cleansed, routes.learn_routes(cleansed)).collect()
    assert {(tuple(r.path), r.steps, r.visits, r.share) for r in found} == plain_click_paths(cleansed.collect(), {c: c for c in "xyz"}, 0.0005)
    assert max(r.steps for r in found) == 5


def test_nothing_requested(spark):
    none = requests(spark, [])
    learned = routes.learn_routes(none)
    assert learned.count() == routes.common_click_paths(none, learned).count() == 0


def test_clients_of_any_span_match_a_recount(spark, tmp_path):
    cleansed, root = load_table(spark, tables_dir("odd"), "cleansed_rows"), f"{tmp_path}/hours"
    hours = defaultdict(set)
    for row, time in timed(cleansed.collect()):
        hours[time.replace(minute=0, second=0)].add(row.ip)

    def recount(first, last):
        return len(set().union(*[clients for hour, clients in hours.items() if first <= hour <= last]))

    for part in (cleansed.where("row_id % 3 = 0"), cleansed.where("row_id % 2 = 0"), cleansed, cleansed.limit(0)):
        client_hours.store_client_hours(part, root)
    start, hour = min(hours), dt.timedelta(hours=1)
    spans = [(start + a * hour, start + b * hour) for a, b in [(0, 0), (5, 5), (3, 70), (0, 500), (30, 31), (9, 8), (-900, -800), (-99, 9999)]]
    counted = client_hours.count_clients(spark.createDataFrame(spans * 2, "first_hour timestamp_ntz, last_hour timestamp_ntz"), root)
    assert sorted(map(tuple, counted.collect())) == sorted((a, b, recount(a, b)) for a, b in spans)

    days = {time.date() for time in hours}
    want = set()
    for day in days:
        end = dt.datetime.combine(day, dt.time(23))
        want |= {(day, n, recount(end - dt.timedelta(days=n) + hour, end)) for n in (1, 7, 28)}
    assert {tuple(row) for row in client_hours.clients_up_to_each_day(spark, root).collect()} == want


def test_counts_read_only_stored_hours(spark, tmp_path):
    cleansed = load_table(spark, tables_dir("odd"), "cleansed_rows")
    client_hours.store_client_hours(cleansed, str(tmp_path))
    files = client_hours.clients_up_to_each_day(spark, str(tmp_path)).select(F.lit(1)).inputFiles()
    assert files and all("/client_hours/" in name for name in files)
