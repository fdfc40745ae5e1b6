"""Client and traffic models: held-out scoring, clusters, anomalies, forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loglayers.operators import models
from loglayers.sources.logs import parse_access_lines
from loglayers.sources.tables import load_table
from tests.conftest import tables_dir


def test_labeled_scores_do_not_see_their_own_label(spark):
    folder = tables_dir("sf0.1")
    features = models.client_features(parse_access_lines(load_table(spark, folder, "access_lines"))).checkpoint()
    labels = models.review_labels(load_table(spark, folder, "client_verdicts")).checkpoint()
    scores = {r.ip: r for r in models.bot_client_scores(features, labels).collect()}
    all_ips = {r.ip for r in features.select("ip").collect()}
    assert set(scores) == all_ips
    labeled = {r.ip: r.label for r in labels.collect()}
    assert {ip for ip, r in scores.items() if r.labeled} == set(labeled) & all_ips
    assert all(0.0 <= r.bot_score <= 1.0 and r.is_bot == (r.bot_score >= 0.5) for r in scores.values())
    # Over half of the bot labels are wrong, so even a perfect detector stays below 0.7.
    bots, humans = ([scores[ip].bot_score for ip, label in labeled.items() if label == kind and ip in scores] for kind in (1.0, 0.0))
    assert len(bots) >= 20
    assert sum((b > h) + (b == h) / 2 for b in bots for h in humans) / (len(bots) * len(humans)) >= 0.62
    # flip one labeled client's label: its own held-out score must not move
    target = sorted(set(labeled) & all_ips)[0]
    flipped = labels.withColumn("label", F.when(F.col("ip") == target, 1.0 - F.col("label")).otherwise(F.col("label")))
    again = {r.ip: r.bot_score for r in models.bot_client_scores(features, flipped).collect()}
    assert abs(again[target] - scores[target].bot_score) < 1e-9


def test_review_labels_take_the_latest_review(spark):
    # Reviews made up for the test.
    rows = [
        ("10.0.0.1", "human", dt.datetime(2024, 1, 1)),
        ("10.0.0.1", " BOT", dt.datetime(2024, 1, 2)),
        ("10.0.0.2", "bot", dt.datetime(2024, 1, 1)),
        ("10.0.0.2", "unsure", dt.datetime(2024, 1, 3)),
        ("10.0.0.3", "Human", dt.datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "ip string, verdict string, reviewed_at timestamp_ntz")
    assert {r.ip: r.label for r in models.review_labels(df).collect()} == {"10.0.0.1": 1.0, "10.0.0.3": 0.0}


def test_clusters_cover_every_client_once(spark):
    cleansed = load_table(spark, tables_dir("sf0.01"), "cleansed_rows")
    out = models.client_method_clusters(cleansed, k=4)
    rows = out.collect()
    ips = [r.ip for r in rows]
    assert len(ips) == len(set(ips)) == cleansed.where("ip is not null").select("ip").distinct().count()
    assert {r.cluster for r in rows} <= set(range(4))
    assert all(r.distance >= 0 for r in rows)


def _synthetic_cleansed(spark, spike_hour=None, spike=0):
    # Made-up traffic: a steady daily pattern over three weeks, plus one spike.
    rows, rid = [], 0
    start = dt.datetime(2024, 1, 1)
    for h in range(21 * 24):
        t = start + dt.timedelta(hours=h)
        n = 5 + (t.hour % 12)
        if spike_hour is not None and h == spike_hour:
            n += spike
        for i in range(n):
            rid += 1
            rows.append((rid, f"10.0.{i % 7}.{t.hour}", t.strftime("%m-%d-%Y:%H:%M:%S"), "PUT"))
    return spark.createDataFrame(rows, "row_id long, ip string, datetime string, method string")


def test_anomalies_flag_an_injected_spike(spark):
    out = models.hourly_traffic_anomalies(_synthetic_cleansed(spark, spike_hour=300, spike=200))
    flagged = [r.hour for r in out.where("is_anomaly").collect()]
    assert flagged == [dt.datetime(2024, 1, 1) + dt.timedelta(hours=300)]
    calm = models.hourly_traffic_anomalies(_synthetic_cleansed(spark))
    assert calm.where("is_anomaly").count() == 0


def test_forecast_covers_the_next_day_and_beats_a_flat_mean(spark):
    cleansed = load_table(spark, tables_dir("sf0.1"), "cleansed_rows")
    series = {r.hour: r.requests for r in models.hourly_series(cleansed).collect()}
    last_day = max(series).replace(hour=0)
    out = models.request_rate_forecast(cleansed, until=last_day).collect()
    assert [r.hour for r in sorted(out, key=lambda r: r.hour)] == [last_day + dt.timedelta(hours=h) for h in range(24)]
    history = [v for k, v in series.items() if k < last_day]
    flat = sum(history) / len(history)
    actual = {h: series.get(h, 0) for h in (r.hour for r in out)}
    err = sum(abs(r.forecast_requests - actual[r.hour]) for r in out)
    flat_err = sum(abs(flat - v) for v in actual.values())
    assert err < flat_err
