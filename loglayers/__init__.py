"""loglayers: web-server access-log analytics on Spark.

Shipped log lines become a raw table of named text fields, a typed and
cleansed table, and a curated detail with hourly per-client and all-client
reports.  Around that flow sit data-quality jobs (quarantine, deduplication,
manifest checks, late-line tracking), traffic analytics, approximate
sketches, a log amplifier for load tests, incremental and streaming loaders,
and client models.

Every operator is a function over DataFrames built from Spark's own
expressions.  Importing the package starts nothing; the caller owns the
session, paths and credentials.
"""

__version__ = "0.1.0"
