"""Approximate answers stay within their stated error bounds of the exact ones."""

from __future__ import annotations

import collections
import math

import pytest

from loglayers.operators import sketches
from loglayers.sources.tables import load_table
from tests.conftest import tables_dir


def _cleansed_rows(spark, table_set):
    return [r.asDict() for r in load_table(spark, tables_dir(table_set), "cleansed_rows").collect()]


def _day_hour(dt):
    if dt is None:
        return "Na"
    parts = dt.split(":")
    return f"{parts[0]} {parts[1]}" if len(parts) >= 2 else "Na"


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_clients_per_hour_within_five_percent(spark, table_set):
    rows = _cleansed_rows(spark, table_set)
    exact = collections.defaultdict(set)
    reqs = collections.Counter()
    for r in rows:
        h = _day_hour(r["datetime"])
        exact[h].add(r["ip"] if r["ip"] is not None else "Na")
        reqs[h] += 1
    got = {r.day_hour: (r.clients_estimate, r.requests) for r in sketches.approx_clients_per_hour(load_table(spark, tables_dir(table_set), "cleansed_rows")).collect()}
    assert set(got) == set(exact)
    for h, (est, n) in got.items():
        assert n == reqs[h]
        assert abs(est - len(exact[h])) <= 0.05 * len(exact[h])


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_heavy_hitters(spark, table_set):
    rows = _cleansed_rows(spark, table_set)
    n = len(rows)
    hits = collections.Counter(r["request"] for r in rows if r["request"] is not None)
    got = {r.request: (r.hits_estimate, r.share_estimate) for r in sketches.approx_top_paths(load_table(spark, tables_dir(table_set), "cleansed_rows")).collect()}
    for req, c in hits.items():
        if c >= 0.01 * n:
            assert req in got
    for req, (est, share) in got.items():
        assert hits[req] >= 0.005 * n
        assert abs(est - hits[req]) <= 0.001 * n
        assert math.isclose(share, est / n)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_size_quantiles_rank_error(spark, table_set):
    rows = _cleansed_rows(spark, table_set)
    by_day = collections.defaultdict(list)
    for r in rows:
        if r["size_into_KB"] is not None:
            by_day[(r["datetime"] or "Na")[:10] if r["datetime"] else "Na"].append(r["size_into_KB"])
    got = {r.day: (r.p50, r.p90, r.p99) for r in sketches.approx_size_quantiles(load_table(spark, tables_dir(table_set), "cleansed_rows")).collect()}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        m = len(values)
        slack = max(1, 0.01 * m)
        for q, v in zip((0.5, 0.9, 0.99), got[day]):
            lo = values.index(v)
            hi = m - 1 - values[::-1].index(v)
            target = q * m
            assert lo - slack <= target <= hi + 1 + slack, (day, q, v)


def test_sampled_counts_within_band_and_repeatable(spark):
    cleansed = load_table(spark, tables_dir("sf0.1"), "cleansed_rows")
    rows = [r.asDict() for r in cleansed.select("datetime", "method").collect()]
    exact = collections.defaultdict(collections.Counter)
    for r in rows:
        exact[(r["datetime"] or "Na")[:10] if r["datetime"] else "Na"][r["method"]] += 1
    got = sketches.sampled_method_counts(cleansed)
    again = sketches.sampled_method_counts(cleansed.repartition(7))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, again.collect()))
    for r in got.collect():
        for method, est in (("PUT", r.put_estimate), ("POST", r.post_estimate), ("HEAD", r.head_estimate)):
            c = exact[r.day][method]
            assert abs(est - c) <= 12 * math.sqrt(c) + 30
