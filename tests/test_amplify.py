"""The amplifier's laws, checked row by row against a plain-Python statement."""

from __future__ import annotations

import collections
import datetime as dt
import gzip
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglayers.operators import numbering
from loglayers.plans import jobs
from loglayers.session import table_root
from loglayers.sources import sinks
from loglayers.sources.versions import current_version
from tests.conftest import tables_dir

METHODS = {"GET", "POST", "HEAD"}


def shift_ip(ip, k):
    if ip is None:
        return None
    head, _, last = ip.rpartition(".")
    try:
        value = int(last)
    except ValueError:
        return ip
    return (head + "." if _ else "") + str(value + k)


def shift_time(token, k):
    if token is None or not token.startswith("["):
        return token
    try:
        t = dt.datetime.strptime(token[1:], "%d/%b/%Y:%H:%M:%S")
    except ValueError:
        return token
    return "[" + (t + dt.timedelta(hours=k)).strftime("%d/%b/%Y:%H:%M:%S")


def strip_referrer(ref):
    return None if ref is None else "".join(c for c in ref if c not in "%-|,")


def _seed(spark, folder):
    seeded = jobs._keyed_seed(spark, folder)
    return seeded, {r["src_row"]: r.asDict() for r in seeded.collect()}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_shuffled_log_text_is_compressed_and_in_order(spark):
    rows = sorted(jobs.shuffled_amplified_log(spark, tables_dir("sf0.001")).collect())
    folder = current_version(spark, f"{table_root(spark)}/shuffled_amplified_log_text").removeprefix("file:")
    names = sorted(name for name in os.listdir(folder) if name.startswith("part-"))
    assert all(name.endswith(".txt.gz") for name in names)
    # Only "\n" ends a line here: other line breaks can stand inside a field.
    text = [line for name in names for line in gzip.open(f"{folder}/{name}", "rt", encoding="utf-8", newline="\n")]
    want = sinks.format_log_line(spark.createDataFrame(rows).coalesce(1)).collect()
    assert [line.removesuffix("\n") for line in text] == [row.line for row in want]


@pytest.mark.parametrize("job, name", [(jobs.amplify_access_log, "amplified_log"), (jobs.amplify_strip_referrer, "amplified_log_stripped")])
def test_amplified_log_is_appended_as_compressed_text(spark, job, name):
    folder = f"{table_root(spark)}/{name}_text".removeprefix("file:")
    earlier = set(os.listdir(folder)) if os.path.exists(folder) else set()
    rows = job(spark, tables_dir("sf0.001"))
    files = [f"{folder}/{f}" for f in set(os.listdir(folder)) - earlier if f.startswith("part-")]
    assert files and all(f.endswith(".txt.gz") for f in files)
    assert sorted(spark.read.text(files, lineSep="\n").collect()) == sorted(sinks.format_log_line(rows).collect())


def test_parts_for_sorting_grow_with_the_text(spark):
    lines = spark.range(1000).select(F.repeat(F.lit("x"), 2**20).alias("line"))
    assert numbering.parts_for_text(lines.limit(1), "line") == 8
    assert numbering.parts_for_text(lines, "line") == 16
