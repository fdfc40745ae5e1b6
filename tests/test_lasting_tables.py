"""Releases of several tables, the warehouse model, the merged log and the log for outsiders."""

from __future__ import annotations

import base64
import datetime as dt
import os
import subprocess
import sys
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loglayers.operators import merge_logs, sharing
from loglayers.plans import pipeline, star
from loglayers.schemas import ACROSS_TABLE, CLEANSED_SCHEMA, CURATED_TABLE, PER_DEVICE_TABLE
from loglayers.sources.logs import parse_access_lines
from loglayers.sources.tables import load_table
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def cleansed(spark):
    return load_table(spark, tables_dir("odd"), "cleansed_rows")


def counts(tables) -> dict[str, int]:
    return {name: table.count() for name, table in tables.items()}


@pytest.mark.parametrize("stop_at", [CURATED_TABLE, PER_DEVICE_TABLE, ACROSS_TABLE, "the end"])
def test_a_stopped_release_changes_nothing(spark, cleansed, tmp_path, monkeypatch, stop_at):
    root = f"{tmp_path}/release"
    assert pipeline.read_release(spark, root) == {}
    pipeline.release_curated(cleansed.where("datetime like '12-%'"), root)
    before = counts(pipeline.read_release(spark, root))
    write = pipeline.Publisher.write

    def stopping(self, df, table, *more):
        write(self, df, table, *more)
        if table == stop_at:
            raise KeyboardInterrupt

    def stopping_at_the_end(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(pipeline.Publisher, "write", stopping)
        patch.setattr(pipeline, "finish_version", stopping_at_the_end)
        pipeline.release_curated(cleansed, root)
    assert counts(pipeline.read_release(spark, root)) == before
    after = counts(pipeline.release_curated(cleansed, root))
    assert after[CURATED_TABLE] == cleansed.count() and all(after[name] > before[name] for name in before)


def test_readers_keep_the_release_they_began_with(spark, cleansed, tmp_path):
    first = pipeline.release_curated(cleansed.limit(50), f"{tmp_path}/release")
    pipeline.release_curated(cleansed, f"{tmp_path}/release")
    assert first[CURATED_TABLE].count() == 50


def members(spark, root) -> dict[str, dict]:
    tables = {key: star.read_members(spark, root, key) for key in star.MEMBER_TEXTS}
    return {key: {row[0]: row[1] for row in table.collect()} for key, table in tables.items()}


def test_star_load_keeps_keys_and_gives_back_the_texts(spark, cleansed, tmp_path):
    root, december = f"{tmp_path}/star", F.coalesce(F.col("datetime").startswith("12-"), F.lit(False))
    star.load_requests(cleansed.where(december), root, "2023/12")
    early, first = members(spark, root), star.read_facts(spark, root).collect()
    star.load_requests(cleansed.where(~december), root, "rest")
    late, facts = members(spark, root), star.read_facts(spark, root).collect()
    star.load_requests(cleansed.where(december), root, "2023/12")
    assert members(spark, root) == late and len(star.read_facts(spark, root).collect()) == len(facts) == cleansed.count()
    for key in star.MEMBER_TEXTS:
        assert early[key].items() <= late[key].items() and len(early["client_key"]) < len(late["client_key"])
        assert len(set(late[key].values())) == len(late[key])
    assert set(first) <= set(facts)
    source = {row.row_id: row for row in cleansed.collect()}
    for fact in facts:
        row = source[fact.row_id]
        assert [late[key][fact[key]] for key in star.MEMBER_TEXTS] == [row[text] for text in star.MEMBER_TEXTS.values()]
        assert all(fact[c] == row[c] for c in star.FACT_COLUMNS if c not in star.MEMBER_TEXTS)


def test_a_stopped_load_is_finished_by_the_next(spark, cleansed, tmp_path, monkeypatch):
    root, make = f"{tmp_path}/star", star.add_members

    def stopping(rows, root, key):
        if key == "agent_key":
            raise KeyboardInterrupt
        return make(rows, root, key)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(star, "add_members", stopping)
        star.load_requests(cleansed, root, "all")
    clients = star.read_members(spark, root, "client_key").count()
    star.load_requests(cleansed, root, "all")
    assert star.read_members(spark, root, "client_key").count() == clients == cleansed.select("ip").distinct().count()
    assert star.read_facts(spark, root).count() == cleansed.count()


def test_star_load_of_nothing(spark, tmp_path):
    star.load_requests(spark.createDataFrame([], CLEANSED_SCHEMA), str(tmp_path), "none")
    assert star.read_facts(spark, str(tmp_path)).count() == 0


def test_merged_log_matches_a_plain_sort(spark, tmp_path):
    lines = load_table(spark, tables_dir("odd"), "access_lines")
    merged, untimed = merge_logs.merge_by_utc_time(lines)
    once = {}
    for row in lines.orderBy(F.desc("shipped_at")).collect():
        once[row.log_file, row.line_no] = row.line
    fields = {(r.log_file, r.line_no): (r.time_token, r.zone_token) for r in parse_access_lines(lines).collect()}
    days, without = defaultdict(list), set()
    for key, line in once.items():
        if not line.strip(" "):
            continue
        token, zone = fields[key]
        try:
            local = dt.datetime.strptime((token or "").removeprefix("["), "%d/%b/%Y:%H:%M:%S")
            zone = (zone or "").removesuffix("]")
            assert len(zone) == 5 and zone[0] in "+-" and zone[1:].isdigit()
        except (ValueError, AssertionError):
            without.add((*key, line))
            continue
        shift = dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[3:]))
        utc = local - shift if zone[0] == "+" else local + shift
        days[utc.date()].append((utc, *key, line))
    want = [(day, k, *row) for day, rows in days.items() for k, row in enumerate(sorted(rows), 1)]
    assert sorted(map(tuple, merged.collect())) == sorted(want)
    assert {tuple(row) for row in untimed.collect()} == without and without

    merge_logs.write_daily_logs(merged, f"{tmp_path}/log")
    assert {f"day={day}" for day in days} == {name for name in os.listdir(f"{tmp_path}/log") if name.startswith("day=")}
    for day, rows in days.items():
        folder = f"{tmp_path}/log/day={day}"
        text = "".join(open(f"{folder}/{name}", newline="").read() for name in sorted(os.listdir(folder)) if name.startswith("part-"))
        assert text == "".join(row[-1] + "\n" for row in sorted(rows))


def test_pseudonyms_follow_clients(spark):
    parsed = parse_access_lines(load_table(spark, tables_dir("odd"), "access_lines"))
    rows = sharing.shareable_log(parsed, b"made up for the test").collect()
    again = sharing.shareable_log(parsed, b"made up for the test").collect()
    other = sharing.shareable_log(parsed, b"another one").collect()
    source = parsed.collect()
    assert rows == again and len(rows) == len(source)
    for column, text in (("client", "ip"), ("account", "auth_user")):
        pairs = {(row[text], shared[column]) for row, shared in zip(source, rows)}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
        assert all(a == b if a in (None, "-") else a not in b and len(b) == 32 for a, b in pairs)
    kept = {None, "-"}
    assert not {r.client for r in rows} & {r.client for r in other} - kept
    assert not any(mark in (r.path or "") + (r.referrer or "") for r in rows for mark in "?#")
    with pytest.raises(ValueError):
        sharing.shareable_log(parsed, b"")


SECRET_RUN = """
import sys
from pyspark.sql import SparkSession
from loglayers.plans import jobs
folder, tables = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", "file://" + folder)
         .config("spark.eventLog.compress", "false").config("spark.checkpoint.dir", folder).getOrCreate())
shared = jobs.shareable_log(spark, tables, bytes.fromhex("5ec2e7a1b0c4d9f37788aa11"))
shared.explain("extended")
shared.write.parquet(folder + "/shared")
spark.stop()
"""


def test_the_secret_is_in_no_plan_log_or_output(tmp_path):
    run = subprocess.run([sys.executable, "-c", SECRET_RUN, str(tmp_path), tables_dir("sf0.001")], capture_output=True, timeout=300)
    assert run.returncode == 0, run.stderr
    secret = bytes.fromhex("5ec2e7a1b0c4d9f37788aa11")
    written = [run.stdout] + [open(os.path.join(folder, name), "rb").read() for folder, _, names in os.walk(tmp_path) for name in names]
    assert b"keyed" in run.stdout and any(b"SparkListenerSQLExecutionStart" in data for data in written)
    for form in (secret, secret.hex().encode(), base64.b64encode(secret), repr(secret).encode()):
        assert not any(form in data for data in written)
