"""Round trips through the CSV hand-off, log text files, catalog tables and
by-day publishing, plus run-after-run incremental loading."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loglayers.operators import layers
from loglayers.plans import incremental, jobs
from loglayers.schemas import LOG_FIELDS
from loglayers.sources import csv, logs, sinks
from loglayers.sources.tables import load_table
from tests import brute
from tests.conftest import tables_dir

# Values made up for the test: separators, quotes, escapes, Unicode, long text.
ODD_TEXT = ['a,b', 'say "hi"', "back\\slash", "end\\", "ä 中文 ✓", "x" * 5000, " lead", "trail ", "-", None]


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=f"loglayers-{prefix}-")


def test_csv_round_trip_keeps_text(spark):
    rows = [(i, v, v) for i, v in enumerate(ODD_TEXT)]
    df = spark.createDataFrame(rows, "row_id long, a string, b string")
    folder = _fresh("csv")
    csv.write_csv(df.repartition(3), folder, mode="append")
    back = csv.read_csv_strings(spark, folder, empty_as_null=False)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(((str(i), v, v) for i, v, _ in rows), key=repr)


def test_csv_append_keeps_earlier_files(spark):
    df = spark.createDataFrame([(1, "x")], "row_id long, a string")
    folder = _fresh("csv-append")
    csv.write_csv(df, folder)
    csv.write_csv(df, folder)
    assert csv.read_csv_strings(spark, folder).count() == 2


def test_csv_inferred_types(spark):
    cleansed = load_table(spark, tables_dir("sf0.001"), "cleansed_rows")
    folder = _fresh("csv-inferred")
    csv.write_csv(cleansed, folder)
    back = csv.read_csv_inferred(spark, folder)
    assert back.dtypes == cleansed.dtypes
    assert back.exceptAll(cleansed).count() == 0 and cleansed.exceptAll(back).count() == 0


def test_log_text_round_trip(spark):
    parsed = logs.parse_access_lines(load_table(spark, tables_dir("odd"), "access_lines")).select(*LOG_FIELDS)
    extra = spark.createDataFrame([tuple(ODD_TEXT[i % len(ODD_TEXT)] for i in range(10))], parsed.schema)
    want = parsed.unionByName(extra)
    folder = _fresh("logtext")
    sinks.write_access_log(want, folder)
    back = logs.read_log_files(spark, folder).select(*LOG_FIELDS)
    # "" is not a field value: the grammar reads an empty field as null
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_log_tree_positions_and_relative_names(spark):
    root = _fresh("tree")
    files = {"web01/a.log": ["l1 - - [01/Jan/2024:00:00:00 +0000] \"GET / HTTP/1.1\" 200 1 \"-\" \"a b\"", "", "l3 x"],
             "web02/deep/b.log": ["only"]}
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as handle:
            handle.write("\n".join(lines) + "\n")
    got = sorted((r.log_file, r.line_no, r.ip) for r in logs.read_log_files(spark, root).collect())
    assert got == [("web01/a.log", 1, "l1"), ("web01/a.log", 3, "l3"), ("web02/deep/b.log", 1, "only")]


def test_large_file_is_split_and_still_numbered(spark):
    root = _fresh("bigfile")
    lines = [f"10.0.0.{i % 250} - - [01/Jan/2024:00:00:00 +0000] \"GET /{i} HTTP/1.1\" 200 {i} \"-\" \"a b\"" for i in range(60000)]
    with open(os.path.join(root, "big.log"), "w") as handle:
        handle.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        df = logs.read_log_lines(spark, root)
        assert spark.read.text(root).rdd.getNumPartitions() > 1
        got = {r.line_no: r.line for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i + 1: line for i, line in enumerate(lines)}


def test_catalog_save_refuses_to_overwrite(spark):
    name = "clensed_log_details_test"
    first = jobs.cleansed_catalog_save(spark, tables_dir("sf0.001"), table=name)
    want = layers.cleansed_layer(load_table(spark, tables_dir("sf0.001"), "raw_rows"))
    assert first.dtypes == want.dtypes
    assert first.exceptAll(want).count() == 0 and want.exceptAll(first).count() == 0
    with pytest.raises(Exception):
        jobs.cleansed_catalog_save(spark, tables_dir("sf0.01"), table=name)
    assert spark.table(name).count() == want.count()


def test_by_day_publish_replaces_only_written_days(spark):
    folder = tables_dir("sf0.01")
    target = _fresh("byday")
    jobs.publish_curated_by_day(spark, folder, target)
    jobs.publish_curated_by_day(spark, folder, target, days=["01-01-2024"])
    back = sinks.read_by_day(spark, target)
    cleansed = load_table(spark, folder, "cleansed_rows")
    assert back.count() == cleansed.count()
    assert back.select("row_id").distinct().count() == cleansed.count()
    # a named day without rows any more is emptied; every other day stays
    day = F.coalesce(F.substring("datetime", 1, 10), F.lit("")) == "01-01-2024"
    sinks.publish_by_day(cleansed.where(F.col("row_id") < 0), target, days=["01-01-2024"])
    assert sinks.read_by_day(spark, target).count() == cleansed.where(~day).count()
    one = cleansed.where(F.substring("datetime", 1, 10) == "01-01-2024").limit(3)
    sinks.publish_by_day(one, target)
    assert sinks.read_by_day(spark, target).where("day = '01-01-2024'").count() == 3


def test_incremental_runs_load_each_line_once(spark):
    lines = load_table(spark, tables_dir("odd"), "access_lines")
    table = os.path.join(_fresh("incr"), "raw")
    cuts = [dt.datetime(2023, 12, 25), dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 10)]
    for i, cut in enumerate(cuts):
        arrived = lines.where(F.col("shipped_at") <= F.lit(cut))
        if i == 1:
            incremental.append_new_lines(arrived.where(F.col("log_file") < "web04"), table)
        incremental.append_new_lines(arrived, table)
    incremental.append_new_lines(lines, table)
    assert incremental.append_new_lines(lines, table) == 0
    got = incremental.read_raw_table(spark, table)
    rows = [r.asDict() for r in lines.collect()]
    first = {}
    for r in sorted(rows, key=lambda r: r["shipped_at"]):
        first.setdefault((r["log_file"], r["line_no"]), r["line"])
    want = {k for k, line in first.items() if brute.parse(line) is not None}
    keys = [(r.log_file, r.line_no) for r in got.select("log_file", "line_no").collect()]
    assert len(keys) == len(set(keys)) and set(keys) == want
    assert got.select("row_id").distinct().count() == len(keys)
    sample = {(r.log_file, r.line_no): r.ip for r in got.collect()}
    for key in list(want)[:500]:
        assert sample[key] == brute.parse(first[key])["ip"]


def test_csv_with_declared_schema(spark):
    df = spark.createDataFrame([(1, "a,b", None), (2, "", "x")], "row_id long, a string, b string")
    folder = _fresh("csv-schema")
    csv.write_csv(df, folder)
    back = csv.read_csv_with_schema(spark, folder, "row_id long, a string, b string")
    assert back.dtypes == df.dtypes
    assert sorted(map(tuple, back.collect())) == [(1, "a,b", None), (2, "", "x")]


def test_run_folders_are_fresh_and_below_the_checkpoint_root(spark):
    from loglayers.session import checkpoint_root, new_run_dir

    root = checkpoint_root(spark)
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
