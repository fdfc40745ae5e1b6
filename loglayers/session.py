"""Session settings the jobs rely on, and where jobs may write scratch data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
TABLES_KEY = "spark.loglayers.tables.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Log times are wall-clock text without a zone.  Parsing and formatting go
    through Spark timestamps, so a session zone with daylight-saving gaps
    would move times that fall into a gap.  UTC has none.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment (HDFS, S3, ...).  Only a
    local-mode session without the setting gets a fresh temporary folder,
    which is then registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_KEY, None)
    if current:
        return current.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; jobs need a shared folder for "
            "checkpoints and published tables"
        )
    folder = tempfile.mkdtemp(prefix="loglayers-ckpt-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def table_root(spark: SparkSession) -> str:
    """The lasting folder for published tables, the same in every application.

    ``spark.loglayers.tables.dir`` names it; by default it lies in the
    session's warehouse folder.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return spark.conf.get(TABLES_KEY, f"{warehouse}/loglayers").rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/loglayers/{purpose}/{uuid.uuid4().hex}"
