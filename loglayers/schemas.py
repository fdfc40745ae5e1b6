"""Declared schemas of the log and of every layer table."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten space-separated fields of a combined-format access-log line, in
# line order.  The unquoted time "[dd/MMM/yyyy:HH:mm:ss +zone]" spans two.
LOG_FIELDS = [
    "ip",
    "ident",
    "auth_user",
    "time_token",
    "zone_token",
    "request_line",
    "status_code",
    "size",
    "referrer",
    "agent",
]

LOG_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in LOG_FIELDS])
LOG_DDL = ", ".join(f"{name} STRING" for name in LOG_FIELDS)

RAW_COLUMNS = [
    "row_id",
    "ip",
    "datetime",
    "method",
    "request",
    "status_code",
    "size",
    "referrer",
    "user_agent",
]

RAW_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in RAW_COLUMNS[1:]]
)

CLEANSED_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("ip", T.StringType(), True),
        T.StructField("datetime", T.StringType(), True),
        T.StructField("method", T.StringType(), True),
        T.StructField("request", T.StringType(), True),
        T.StructField("status_code", T.IntegerType(), True),
        T.StructField("size_into_KB", T.DoubleType(), True),
        T.StructField("referrer", T.StringType(), True),
        T.StructField("user_agent", T.StringType(), True),
        T.StructField("referrer_present", T.StringType(), True),
    ]
)
CLEANSED_COLUMNS = [f.name for f in CLEANSED_SCHEMA.fields]

PER_DEVICE_COLUMNS = ["row_id", "day_hour", "ip", "no_put", "no_post", "no_head"]
ACROSS_COLUMNS = ["row_id", "day_hour", "no_of_clients", "no_put", "no_post", "no_head"]

# Published table names of the layer flow.  "clensed" is the established
# table name that downstream readers query, spelling included.
RAW_TABLE = "raw_log_details"
CLEANSED_TABLE = "clensed_log_details"
CURATED_TABLE = "curated_log_details"
PER_DEVICE_TABLE = "log_per_device_details"
ACROSS_TABLE = "log_across_device_log_details"
