"""Field extraction and cleansing rules of the raw, cleansed and report layers.

The raw layer keeps text; the cleansed layer parses it.  Every parse here
turns malformed input into null instead of failing the job, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time layout of the log's time field once its leading "[" is removed.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"
# Time layout of the cleansed layer: month first.
CLEANSED_TIME_FORMAT = "MM-dd-yyyy:HH:mm:ss"
# Characters the cleansed layer deletes from a request target.
REQUEST_STRIP_CHARS = "@+#$%^!-,"
# Characters the amplifier may delete from a referrer.
REFERRER_STRIP_CHARS = "%-|,"

_INT_TEXT = r"^[+-]?[0-9]+$"


def _token(text: Column, index: int) -> Column:
    """Token ``index`` (0 or 1) of ``text`` split on single spaces; null when missing."""
    return F.get(F.split(text, " ", 3), index)


def _delete_chars(text: Column, chars: str) -> Column:
    """``text`` without any of ``chars``.

    Searching for each character is several times as fast as ``translate``,
    which takes the text apart.
    """
    for char in chars:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def extract_log_time(time_token: Column) -> Column:
    """First space-separated token of the time field with every [ and ] removed."""
    return _delete_chars(_token(time_token, 0), "[]")


def extract_method(request_line: Column) -> Column:
    """Token 0 of the request line, as logged."""
    return _token(request_line, 0)


def extract_request(request_line: Column) -> Column:
    """Token 1 of the request line: the target, path and query."""
    return _token(request_line, 1)


def extract_user_agent(agent: Column) -> Column:
    """Token 1 of the user agent, e.g. ``(Windows``; null for one-token agents."""
    return _token(agent, 1)


def parse_log_time(text: Column) -> Column:
    """``dd/MMM/yyyy:HH:mm:ss`` text as a timestamp; null unless it all parses."""
    return F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT))


def log_time(time_token: Column) -> Column:
    """Wall-clock time of a raw time field (``[`` prefix allowed), zone ignored."""
    return F.try_to_timestamp(F.regexp_replace(time_token, r"^\[", ""), F.lit(LOG_TIME_FORMAT)).cast(
        "timestamp_ntz"
    )


def format_cleansed_time(ts: Column) -> Column:
    """A timestamp as month-first ``MM-dd-yyyy:HH:mm:ss`` text."""
    return F.date_format(ts, CLEANSED_TIME_FORMAT)


def cleansed_time(text: Column) -> Column:
    """Cleansed-layer ``MM-dd-yyyy:HH:mm:ss`` text back to a wall-clock timestamp."""
    return F.try_to_timestamp(text, F.lit(CLEANSED_TIME_FORMAT)).cast("timestamp_ntz")


def strip_request_chars(request: Column, chars: str = REQUEST_STRIP_CHARS) -> Column:
    """Delete each of ``chars`` from the target; nothing is URL-decoded."""
    return _delete_chars(request, chars)


def to_int_or_null(text: Column) -> Column:
    """Optionally signed decimal integer text as a 32-bit int; else null."""
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def size_to_kb(size_text: Column) -> Column:
    """Byte count text as kilobytes (1000 bytes), rounded half up, as a double."""
    return F.round(to_int_or_null(size_text) / F.lit(1000.0), 0)


def normalize_referrer(referrer: Column) -> Column:
    """Replace every ``-`` with the text ``Null``, inside URLs too."""
    return F.replace(referrer, F.lit("-"), F.lit("Null"))


def strict_referrer(referrer: Column) -> Column:
    """Only a lone ``-`` means no referrer; it becomes the text ``Null``."""
    return F.when(referrer == F.lit("-"), F.lit("Null")).otherwise(referrer)


def referrer_flag(referrer: Column, null_is_absent: bool = False) -> Column:
    """``N`` when the rewritten referrer is ``Null``, else ``Y``.

    A real null counts as present unless ``null_is_absent``.
    """
    absent = referrer == F.lit("Null")
    if null_is_absent:
        absent = absent | referrer.isNull()
    return F.when(absent, F.lit("N")).otherwise(F.lit("Y"))


def remap_method(method: Column, mapping: dict[str, str] | None = None) -> Column:
    """Replace substrings of the method, case-sensitively; default GET becomes PUT."""
    mapping = {"GET": "PUT"} if mapping is None else mapping
    out = method
    for old, new in mapping.items():
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def hour_bucket(datetime_text: Column, missing: str = "Na") -> Column:
    """``MM-dd-yyyy HH`` from cleansed time text: its first two ``:`` parts.

    Text without a second part, and null, fall into the ``missing`` bucket.
    """
    parts = F.split(datetime_text, ":")
    return F.when(
        F.size(parts) >= 2, F.concat(F.get(parts, 0), F.lit(" "), F.get(parts, 1))
    ).otherwise(F.lit(missing))


def day_bucket(datetime_text: Column, missing: str = "Na") -> Column:
    """``MM-dd-yyyy``: the first ten characters of cleansed time text."""
    return F.coalesce(F.substring(datetime_text, 1, 10), F.lit(missing))


def status_class(status_code: Column) -> Column:
    """``1xx`` .. ``5xx`` for codes 100 to 599, ``other`` for anything else."""
    return F.when(
        status_code.between(100, 599),
        F.concat((status_code / 100).cast("int").cast("string"), F.lit("xx")),
    ).otherwise(F.lit("other"))


_IPV4_LOOSE = r"^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$"


def subnet_24(ip: Column) -> Column:
    """``a.b.c.0/24`` for four dot-separated decimal numbers 0 to 255, else null.

    Numbers keep the digits as written (a leading zero stays).
    """
    parts = F.split(ip, r"\.")
    in_range = F.forall(parts, lambda p: p.try_cast("int").between(0, 255))
    return F.when(
        ip.rlike(_IPV4_LOOSE) & in_range,
        F.concat_ws(".", F.get(parts, 0), F.get(parts, 1), F.get(parts, 2), F.lit("0/24")),
    )


def zone_offset_seconds(zone_token: Column) -> Column:
    """UTC offset of a zone field such as ``+0530]`` in seconds; null if malformed."""
    text = F.regexp_replace(zone_token, r"\]$", "")
    sign = F.when(F.substring(text, 1, 1) == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(text, 2, 2).cast("int")
    minutes = F.substring(text, 4, 2).cast("int")
    return F.when(text.rlike(r"^[+-][0-9]{4}$"), sign * (hours * 3600 + minutes * 60))


def utc_time(time_token: Column, zone_token: Column) -> Column:
    """Local log time minus its zone offset; null when either part does not parse."""
    local, offset = log_time(time_token), zone_offset_seconds(zone_token)
    return F.when(local.isNotNull() & offset.isNotNull(), F.timestamp_add("SECOND", -offset, local))


def hour_start(ts: Column) -> Column:
    """A wall-clock timestamp truncated to its hour, kept without a zone."""
    return F.date_trunc("hour", ts).cast("timestamp_ntz")
