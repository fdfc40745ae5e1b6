"""Ready-to-run jobs over a folder of stored tables.

Each job takes a session and the folder holding the input tables as
Parquet (``access_lines``, ``raw_rows``, ``cleansed_rows`` ...), runs one
piece of the log flow or one report, and returns the result as a DataFrame.
Published tables go to the lasting folder for tables and intermediate results
to the session's checkpoint folder; on a cluster both must be shared storage.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglayers.operators import amplify, clients, latency, layers, merge, merge_logs, models, quality, reports, routes, sharing, sketches, topk, traffic
from loglayers.plans import checks, pipeline
from loglayers.schemas import LOG_FIELDS
from loglayers.session import checkpoint_root, new_run_dir, table_root, use_utc
from loglayers.sources import csv, logs, sinks
from loglayers.sources.tables import load_table
from loglayers.sources.versions import new_version


def _load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, tables_dir, name)


def warehouse(spark: SparkSession) -> pipeline.Publisher:
    """Publisher for the layer tables, in the lasting folder for tables."""
    return pipeline.Publisher(root=table_root(spark))


# ---------------------------------------------------------------- layers


def parse_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipped lines split into the ten combined-log fields."""
    return logs.parse_access_lines(_load(spark, tables_dir, "access_lines"))


def raw_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse shipped lines into the raw table, publish it, return it."""
    return pipeline.publish_raw(_load(spark, tables_dir, "access_lines"), warehouse(spark))


def cleansed_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleanse the raw rows, publish the cleansed table, return it."""
    return pipeline.publish_cleansed(_load(spark, tables_dir, "raw_rows"), warehouse(spark))


def strict_referrer_cleansing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleanse raw rows where only a lone dash means no referrer."""
    return layers.cleansed_layer(_load(spark, tables_dir, "raw_rows"), strict_referrer_rule=True)


def curated_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish curated detail and both hourly reports; return the detail."""
    tables = pipeline.publish_curated(_load(spark, tables_dir, "cleansed_rows"), warehouse(spark))
    return tables["curated_log_details"]


def logs_to_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run shipped lines through all layers; return the all-client report."""
    tables = pipeline.logs_to_reports(_load(spark, tables_dir, "access_lines"), warehouse(spark))
    return tables["log_across_device_log_details"]


# ---------------------------------------------------------------- reports


def per_device_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PUT, POST and HEAD requests per hour and client, numbered."""
    return reports.per_device_hourly(_load(spark, tables_dir, "cleansed_rows"))


def across_devices_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clients and method counts per hour, numbered in text order."""
    return reports.across_devices_hourly(_load(spark, tables_dir, "cleansed_rows"))


def chronological_across_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-client report numbered in true time order."""
    return reports.across_devices_hourly(_load(spark, tables_dir, "cleansed_rows"), chronological=True)


def hourly_method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per hour and method as logged, from the raw rows."""
    return reports.hourly_method_counts(_load(spark, tables_dir, "raw_rows"))


# ---------------------------------------------------------------- traffic analytics


def hourly_status_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per hour and status class."""
    return traffic.hourly_status_classes(_load(spark, tables_dir, "cleansed_rows"))


def hourly_bytes_served(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilobytes served per hour, with how many requests had a known size."""
    return traffic.hourly_bytes_served(_load(spark, tables_dir, "cleansed_rows"))


def referrer_presence_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per hour and how many came with a referrer."""
    return traffic.referrer_presence_hourly(_load(spark, tables_dir, "cleansed_rows"))


def daily_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and exact distinct clients per day."""
    return traffic.daily_distinct_clients(_load(spark, tables_dir, "cleansed_rows"))


def agent_token_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct clients per day and user-agent token."""
    return traffic.agent_token_daily(_load(spark, tables_dir, "cleansed_rows"))


def client_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-client method counts and requests per day."""
    return traffic.client_daily_activity(_load(spark, tables_dir, "cleansed_rows"))


def subnet_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily requests and clients per IPv4 /24 block."""
    return traffic.subnet_daily_traffic(_load(spark, tables_dir, "cleansed_rows"))


def error_prone_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets with 20 or more requests and their server-error share."""
    return traffic.error_prone_paths(_load(spark, tables_dir, "cleansed_rows"))


def referrer_hosts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct clients per day and referring host."""
    return traffic.referrer_hosts_daily(_load(spark, tables_dir, "raw_rows"))


def dense_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free hourly series of requests, clients and methods."""
    return traffic.dense_hourly_series(_load(spark, tables_dir, "cleansed_rows"))


def top_paths_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested targets of each day."""
    return topk.top_paths_per_day(_load(spark, tables_dir, "cleansed_rows"))


def top_clients_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five busiest clients of each hour."""
    return topk.top_clients_per_hour(_load(spark, tables_dir, "cleansed_rows"))


def busiest_hour_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's busiest hour and its share of the client's traffic."""
    return clients.busiest_hour_per_client(_load(spark, tables_dir, "cleansed_rows"))


def new_clients_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, clients seen for the first time and returning ones."""
    return clients.new_clients_per_day(_load(spark, tables_dir, "cleansed_rows"))


def client_traffic_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client hours far above the client's median hour."""
    return clients.client_traffic_spikes(_load(spark, tables_dir, "cleansed_rows"))


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client visits separated by more than thirty minutes of silence."""
    return clients.client_sessions(_load(spark, tables_dir, "cleansed_rows"))


def visit_landing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and target: visits that begin there and how many go no further."""
    return clients.visit_landing_pages(_load(spark, tables_dir, "cleansed_rows"))


def client_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each week's new clients return in every later week."""
    return clients.client_retention_weekly(_load(spark, tables_dir, "cleansed_rows"))


def request_latency_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response-time percentiles per log hour."""
    return latency.request_latency_hourly(_load(spark, tables_dir, "timed_lines"))


def peak_requests_in_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server and hour: how many requests were being served at the same time."""
    return latency.peak_requests_in_flight(_load(spark, tables_dir, "timed_lines"))


def route_latency_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes whose median response time rose by half or more within a week."""
    return latency.route_latency_regressions(_load(spark, tables_dir, "timed_lines"))


def bot_free_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish both hourly reports without clients reviewed as bots; return the hours with the requests removed."""
    cleansed, verdicts = _load(spark, tables_dir, "cleansed_rows"), _load(spark, tables_dir, "client_verdicts")
    return pipeline.publish_without_bots(cleansed, verdicts, warehouse(spark))


# ---------------------------------------------------------------- data quality


def drop_reshipped_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per log-file line with its first arrival and number of copies."""
    return quality.drop_reshipped_lines(_load(spark, tables_dir, "access_lines"))


def file_manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrived lines per file against the shipping manifest."""
    return quality.file_manifest_check(_load(spark, tables_dir, "access_lines"), _load(spark, tables_dir, "log_files"))


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write malformed lines to quarantine and valid ones to the raw table; return quarantine.

    The two writes each scan and validate the lines: parsing twice costs less
    than writing and re-reading a validated copy of the whole input.
    """
    publisher = warehouse(spark)
    validated = quality.validate_lines(_load(spark, tables_dir, "access_lines"))
    publisher.write(quality.quarantined(validated), "quarantined_lines")
    publisher.write(layers.raw_layer(quality.valid_fields(validated)), "raw_log_details_validated")
    return publisher.read(spark, "quarantined_lines")


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log hour: lines, lines shipped over an hour late, largest delay."""
    return quality.late_line_report(logs.parse_access_lines(_load(spark, tables_dir, "access_lines")))


def utc_hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and clients per true UTC hour, applying each line's zone."""
    return quality.utc_hourly_report(logs.parse_access_lines(_load(spark, tables_dir, "access_lines")))


def deduped_per_device_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-client hourly report counting each log-file line once, at its first delivery."""
    keys = ["log_file", "line_no", "shipped_at"]
    raw = layers.raw_layer(logs.parse_access_lines(_load(spark, tables_dir, "access_lines")), keep=keys)
    # Repeats are dropped after parsing, so only the three counted fields are shuffled.
    counted = F.struct("ip", "datetime", "method")
    first = layers.cleansed_layer(raw, keep=keys).groupBy("log_file", "line_no").agg(F.min_by(counted, "shipped_at").alias("first"))
    return reports.per_device_hourly(first.select("first.*"))


# ---------------------------------------------------------------- published reports


def upsert_device_hours(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge fresh per-client hourly counts into the published report, in place by key.

    ``target`` is the published report's folder; without it, a new folder
    holding the latest published row per key is made first.
    """
    checkpoint_root(spark)
    if target is None:
        target = new_run_dir(spark, "log_per_device_details")
        merge.latest_published(_load(spark, tables_dir, "device_hours")).write.parquet(target)
    fresh = reports.per_device_counts(_load(spark, tables_dir, "cleansed_rows"))
    return merge.upsert_table(spark, target, fresh)


def report_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys added, removed or changed between the published report and fresh counts."""
    old = merge.latest_published(_load(spark, tables_dir, "device_hours"))
    new = reports.per_device_counts(_load(spark, tables_dir, "cleansed_rows"))
    return merge.report_diff(old, new)


def report_invariant_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the curated reports against their laws; fail the run if one breaks."""
    cleansed = _load(spark, tables_dir, "cleansed_rows")
    counts = reports.per_device_counts(cleansed)
    per_device = reports.number_per_device(counts)
    across = reports.number_across(reports.across_device_counts(counts))
    return checks.enforce(checks.report_invariants(cleansed, per_device, across))


def merged_utc_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all servers' lines as one text log per UTC day, in time order; return them with their places.

    Lines without a usable time go to the table ``merged_log_without_time``.
    """
    merged, untimed = merge_logs.merge_by_utc_time(_load(spark, tables_dir, "access_lines"))
    warehouse(spark).write(untimed, "merged_log_without_time")
    merge_logs.write_daily_logs(merged, new_version(f"{table_root(spark)}/merged_log_text"))
    return merged


def shareable_log(spark: SparkSession, tables_dir: str, secret: bytes) -> DataFrame:
    """The shipped log for outsiders: clients and accounts under pseudonyms that only ``secret`` can tie to them."""
    return sharing.shareable_log(logs.parse_access_lines(_load(spark, tables_dir, "access_lines")), secret)


# ---------------------------------------------------------------- amplifier

# Seed rows are keyed in this order, so the key is stable from run to run.
SEED_ORDER = ["log_file", "line_no", "shipped_at", "line"]


def _keyed_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amplify.number_seed(_load(spark, tables_dir, "access_lines"), SEED_ORDER, new_run_dir(spark, "log_seed"))


def _amplify_and_write(spark: SparkSession, tables_dir: str, factor: float, seed: int, strip: bool) -> DataFrame:
    seeded = _keyed_seed(spark, tables_dir)
    n = seeded.count()
    out = amplify.amplify_log(seeded, math.ceil(factor * n), seed=seed, strip_referrer=strip)
    publisher = warehouse(spark)
    name = "amplified_log_stripped" if strip else "amplified_log"
    publisher.write(out, name)
    written = publisher.read(spark, name)
    sinks.write_access_log(written, f"{publisher.root}/{name}_text", mode="append", compression="gzip")
    return written


def amplify_access_log(spark: SparkSession, tables_dir: str, factor: float = 3.5, seed: int = 7) -> DataFrame:
    """Grow the shipped log to ``factor`` times its size; append it as gzipped log text."""
    return _amplify_and_write(spark, tables_dir, factor, seed, strip=False)


def amplify_strip_referrer(spark: SparkSession, tables_dir: str, factor: float = 3.5, seed: int = 7) -> DataFrame:
    """Amplify as ``amplify_access_log`` and strip %, -, | and , from picked referrers."""
    return _amplify_and_write(spark, tables_dir, factor, seed, strip=True)


def shuffled_amplified_log(spark: SparkSession, tables_dir: str, factor: float = 3.5, seed: int = 7) -> DataFrame:
    """Amplify the shipped log and put every later generation in a random order of its own.

    The gzipped log text of each run goes to a folder of its own below
    ``shuffled_amplified_log_text``; its files, read by name, give generation
    after generation, each in order.
    """
    seeded = _keyed_seed(spark, tables_dir)
    n = seeded.count()
    out = amplify.shuffle_generations(amplify.amplify_log(seeded, math.ceil(factor * n), seed=seed), n, seed)
    sinks.write_access_log(out, new_version(f"{table_root(spark)}/shuffled_amplified_log_text"), compression="gzip")
    return out


def amplify_generation_profile(spark: SparkSession, tables_dir: str, factor: float = 3.5, seed: int = 7) -> DataFrame:
    """Rows, newly picked rows and accumulated picks per generation of an amplified log."""
    seeded = _keyed_seed(spark, tables_dir)
    n = seeded.count()
    out = amplify.amplify_log(seeded, math.ceil(factor * n), seed=seed)
    return amplify.generation_profile(out, n)


def amplified_logs_to_reports(spark: SparkSession, tables_dir: str, factor: float = 3.5, seed: int = 7) -> DataFrame:
    """Amplify the shipped log and run it through every layer; return the all-client report."""
    seeded = _keyed_seed(spark, tables_dir)
    n = seeded.count()
    out = amplify.amplify_log(seeded, math.ceil(factor * n), seed=seed)
    publisher = pipeline.Publisher(root=f"{table_root(spark)}/amplified")
    tables = pipeline.fields_to_reports(out.select(*LOG_FIELDS), publisher)
    return tables["log_across_device_log_details"]


def _learned_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the site's routes, publish the table from path to route, and return it."""
    target = new_version(f"{table_root(spark)}/path_routes")
    routes.learn_routes(_load(spark, tables_dir, "cleansed_rows")).write.parquet(target)
    return spark.read.parquet(target)


def site_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site's routes with their paths and requests; the table from path to route is published."""
    return routes.site_routes(_learned_routes(spark, tables_dir))


def common_click_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of routes that many visits share."""
    return routes.common_click_paths(_load(spark, tables_dir, "cleansed_rows"), _learned_routes(spark, tables_dir))


# ---------------------------------------------------------------- hand-off and publishing


def write_access_log_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write parsed lines as combined-log text files and read them back field by field."""
    parsed = logs.parse_access_lines(_load(spark, tables_dir, "access_lines")).select(*LOG_FIELDS)
    folder = new_run_dir(spark, "access_log_text")
    sinks.write_access_log(parsed, folder, mode="append")
    return logs.read_log_files(spark, folder).select(*LOG_FIELDS)


def append_raw_csv(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Append the raw table (from the shipped lines) to ``folder`` as CSV with a header."""
    raw = pipeline.publish_raw(_load(spark, tables_dir, "access_lines"), warehouse(spark))
    csv.write_csv(raw, folder, mode="append")


def cleansed_catalog_save(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Save the cleansed rows as a new catalog table (never overwriting one) and read it back.

    Without ``table`` a fresh name is used.  The table's files live below the
    shared checkpoint folder.
    """
    name = table or f"clensed_log_details_{uuid.uuid4().hex[:12]}"
    cleansed = layers.cleansed_layer(_load(spark, tables_dir, "raw_rows"))
    location = f"{checkpoint_root(spark)}/loglayers/catalog/{name}"
    sinks.save_catalog_table(cleansed, name, mode="errorifexists", path=location)
    return spark.table(name)


def publish_curated_by_day(spark: SparkSession, tables_dir: str, target: str, days: list[str] | None = None) -> None:
    """Publish curated rows partitioned by day, replacing only the days written.

    With ``days`` only those days' rows are written (and only those days replaced).
    """
    rows = _load(spark, tables_dir, "cleansed_rows")
    sinks.publish_by_day(rows, target, days)


# ---------------------------------------------------------------- approximate answers


def approx_clients_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clients per hour from a fixed-size sketch, and exact requests."""
    return sketches.approx_clients_per_hour(_load(spark, tables_dir, "cleansed_rows"))


def approx_top_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets taking at least one percent of all requests."""
    return sketches.approx_top_paths(_load(spark, tables_dir, "cleansed_rows"))


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile response size per day."""
    return sketches.approx_size_quantiles(_load(spark, tables_dir, "cleansed_rows"))


def sampled_method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily method counts estimated from a ten percent sample."""
    return sketches.sampled_method_counts(_load(spark, tables_dir, "cleansed_rows"))


# ---------------------------------------------------------------- models


def bot_client_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every client for being automated, learning from manual reviews."""
    checkpoint_root(spark)
    parsed = logs.parse_access_lines(_load(spark, tables_dir, "access_lines"))
    features = models.client_features(parsed).select("ip", *models.BOT_MODEL_FEATURES).checkpoint()
    labels = models.review_labels(_load(spark, tables_dir, "client_verdicts"))
    return models.bot_client_scores(features, labels)


def client_method_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster client addresses by method mix, request rate, errors and agents."""
    checkpoint_root(spark)
    return models.client_method_clusters(_load(spark, tables_dir, "cleansed_rows"))


def hourly_traffic_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score hours against the log's daily and weekly pattern and flag outliers."""
    return models.hourly_traffic_anomalies(_load(spark, tables_dir, "cleansed_rows"))


def request_rate_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per hour forecast for the day after the last logged hour."""
    return models.request_rate_forecast(_load(spark, tables_dir, "cleansed_rows"))


def zone_mismatch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file, lines whose zone differs from the manifest zone of its server."""
    parsed = logs.parse_access_lines(_load(spark, tables_dir, "access_lines"))
    return quality.zone_mismatch_lines(parsed, _load(spark, tables_dir, "log_files"))


def server_health_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server and log hour: requests, server errors, error share and clients."""
    return quality.server_health_hourly(logs.parse_access_lines(_load(spark, tables_dir, "access_lines")))
