"""Tables replaced as a whole: each write is a new version beside the earlier ones.

Readers take the newest version whose write finished, so a run that fails or
stops half way leaves the table as it was.  A version may hold several tables,
which readers then switch to together.  Tables that only grow are read as all
their finished versions.  Earlier versions stay until the
storage's retention removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def new_version(target: str) -> str:
    """The folder for the next version of the table at ``target``."""
    return f"{target.rstrip('/')}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def finished_versions(spark: SparkSession, target: str) -> list[str]:
    """The folders of all finished versions, oldest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}/version-*/_SUCCESS")
    store = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(status.getPath().getParent().toString() for status in store.globStatus(pattern) or [])


def current_version(spark: SparkSession, target: str) -> str | None:
    """The folder of the newest finished version, or None before the first."""
    return max(finished_versions(spark, target), default=None)


def finish_version(spark: SparkSession, folder: str) -> None:
    """Let readers see a version that several writes made: from now on it is the current one, whole."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark, False).close()
