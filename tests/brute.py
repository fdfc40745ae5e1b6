"""Plain-Python statements of the log grammar and reports, for checking Spark results.

They loop over rows one at a time and are only meant for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import re

FIELDS = ["ip", "ident", "auth_user", "time_token", "zone_token", "request_line", "status_code", "size", "referrer", "agent"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def split_fields(line: str) -> list[str | None]:
    """All fields of a line, quoted ones unquoted; empty fields are None."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                if line[i] == "\\" and i + 1 < n and line[i + 1] == '"':
                    buf.append('"')
                    i += 2
                elif line[i] == '"':
                    i += 1
                    break
                else:
                    buf.append(line[i])
                    i += 1
            value = "".join(buf)
            # skip anything up to the next separator
            j = line.find(" ", i)
            i = n if j < 0 else j
        else:
            j = line.find(" ", i)
            value = line[i:] if j < 0 else line[i:j]
            i = n if j < 0 else j
        out.append(value if value != "" else None)
        if i >= n:
            return out
        i += 1  # the separating space


def parse(line: str) -> dict | None:
    if line.strip(" ") == "":
        return None
    values = split_fields(line)
    values = (values + [None] * 10)[:10]
    return dict(zip(FIELDS, values))


def field_count(line: str) -> int:
    return len(split_fields(line))


_TIME = re.compile(r"^(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})$")


def log_time(token: str | None) -> dt.datetime | None:
    if token is None:
        return None
    text = token[1:] if token.startswith("[") else token
    m = _TIME.match(text)
    if not m or m.group(2) not in MONTHS:
        return None
    d, mon, y, hh, mm, ss = m.groups()
    try:
        return dt.datetime(int(y), MONTHS.index(mon) + 1, int(d), int(hh), int(mm), int(ss))
    except ValueError:
        return None


def reason(line: str) -> str | None:
    if line.strip(" ") == "":
        return "blank"
    if field_count(line) < 10:
        return "short"
    f = parse(line)
    if log_time(f["time_token"]) is None:
        return "bad_time"
    s = f["status_code"]
    if not (s and re.fullmatch(r"[1-5]\d\d", s)):
        return "bad_status"
    z = f["size"]
    if not (z and (z == "-" or re.fullmatch(r"\d+", z))):
        return "bad_size"
    return None


def zone_seconds(token: str | None) -> int | None:
    if token is None:
        return None
    text = token[:-1] if token.endswith("]") else token
    m = re.fullmatch(r"([+-])(\d{2})(\d{2})", text)
    if not m:
        return None
    sign = -1 if m.group(1) == "-" else 1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3)) * 60)
