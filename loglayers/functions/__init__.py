"""Column expressions: log-line splitting, field extraction and cleansing rules.

Everything here returns a ``Column`` built from Spark's native functions, so
it runs inside whole-stage code generation with no Python per row.
"""

from loglayers.functions.logline import is_blank, split_log_line
from loglayers.functions.fields import (
    cleansed_time,
    day_bucket,
    extract_log_time,
    extract_method,
    extract_request,
    extract_user_agent,
    format_cleansed_time,
    hour_bucket,
    hour_start,
    log_time,
    normalize_referrer,
    parse_log_time,
    referrer_flag,
    remap_method,
    size_to_kb,
    status_class,
    strict_referrer,
    strip_request_chars,
    subnet_24,
    to_int_or_null,
    utc_time,
    zone_offset_seconds,
)

__all__ = [
    "cleansed_time",
    "day_bucket",
    "extract_log_time",
    "extract_method",
    "extract_request",
    "extract_user_agent",
    "format_cleansed_time",
    "hour_bucket",
    "hour_start",
    "is_blank",
    "log_time",
    "normalize_referrer",
    "parse_log_time",
    "referrer_flag",
    "remap_method",
    "size_to_kb",
    "split_log_line",
    "status_class",
    "strict_referrer",
    "strip_request_chars",
    "subnet_24",
    "to_int_or_null",
    "utc_time",
    "zone_offset_seconds",
]
