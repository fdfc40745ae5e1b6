"""The raw and cleansed layers.

``parse_lines`` splits shipped lines into the ten log fields; ``raw_layer``
names and trims them into the raw table of text; ``cleansed_layer`` types and
rewrites the raw rows.  Both layers are single projections: no shuffle, and
Catalyst merges them with the scan and with whatever consumes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglayers.functions import (
    extract_log_time,
    extract_method,
    extract_request,
    extract_user_agent,
    format_cleansed_time,
    is_blank,
    normalize_referrer,
    parse_log_time,
    referrer_flag,
    remap_method,
    size_to_kb,
    split_log_line,
    strict_referrer,
    strip_request_chars,
    to_int_or_null,
)
from loglayers.functions.fields import REQUEST_STRIP_CHARS
from loglayers.operators.projection import project_once
from loglayers.schemas import LOG_FIELDS, RAW_COLUMNS


def parse_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per non-blank line: the ``keep`` columns, then the ten log fields.

    Blank lines (empty or only spaces) give no row; copies are kept.

    The split is emitted through a generator over a one-element array (one
    row out per line in).  Later filters on the fields then stop at the
    generator instead of being pushed below it, where the optimizer would
    copy the split into each predicate and parse the line several times.
    """
    keep = [c for c in lines.columns if c != line_col] if keep is None else keep
    non_blank = lines.where(~is_blank(F.col(line_col)))
    split = project_once(non_blank, *[F.col(c) for c in keep], split_log_line(F.col(line_col)).alias("__f"))
    return split.select(*keep, *[F.col("__f")[name].alias(name) for name in LOG_FIELDS])


def raw_fields(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw-layer text fields (all but ``row_id``) from the ten log fields."""
    keep = keep or []
    return log.select(
        *keep,
        F.col("ip"),
        extract_log_time(F.col("time_token")).alias("datetime"),
        extract_method(F.col("request_line")).alias("method"),
        extract_request(F.col("request_line")).alias("request"),
        F.col("status_code"),
        F.col("size"),
        F.col("referrer"),
        extract_user_agent(F.col("agent")).alias("user_agent"),
    )


def raw_layer(log: DataFrame, id_col: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """The raw table: ``row_id`` plus eight named text fields.

    ``row_id`` is unique and increasing within a partition, with gaps; pass
    ``id_col`` to take an existing unique key instead.  Ident, user and zone
    are dropped.  Nothing is trimmed, decoded or case-changed.
    """
    keep = keep or []
    fields = raw_fields(log, keep=keep + ([id_col] if id_col else []))
    row_id = F.col(id_col).cast("long") if id_col else F.monotonically_increasing_id()
    return fields.select(*keep, row_id.alias("row_id"), *RAW_COLUMNS[1:])


def cleansed_layer(
    raw: DataFrame,
    *,
    strict_referrer_rule: bool = False,
    method_map: dict[str, str] | None = None,
    request_chars: str = REQUEST_STRIP_CHARS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Typed, cleansed rows from raw-layer text rows.

    * ``datetime``: parsed as ``dd/MMM/yyyy:HH:mm:ss`` and written month-first,
      wall-clock; null unless the whole text parses.
    * ``request``: ``request_chars`` deleted, nothing decoded.
    * ``status_code``: integer text as int, else null.
    * ``size_into_KB``: bytes / 1000 rounded half up, else null.
    * ``referrer``: every ``-`` becomes ``Null`` (or, with
      ``strict_referrer_rule``, only a lone ``-``), and ``referrer_present``
      flags it (with the strict rule a null referrer is absent too).
    * ``method``: ``GET`` rewritten to ``PUT`` unless ``method_map`` says otherwise.
    """
    keep = keep or []
    ref = strict_referrer(F.col("referrer")) if strict_referrer_rule else normalize_referrer(F.col("referrer"))
    return raw.select(
        *keep,
        F.col("row_id").cast("long").alias("row_id"),
        F.col("ip"),
        format_cleansed_time(parse_log_time(F.col("datetime"))).alias("datetime"),
        remap_method(F.col("method"), method_map).alias("method"),
        strip_request_chars(F.col("request"), request_chars).alias("request"),
        to_int_or_null(F.col("status_code")).alias("status_code"),
        size_to_kb(F.col("size")).alias("size_into_KB"),
        ref.alias("referrer"),
        F.col("user_agent"),
        referrer_flag(ref, null_is_absent=strict_referrer_rule).alias("referrer_present"),
    )


# Reference SQL (DuckDB dialect) over a ``raw_rows`` view: the cleansed rows.
CLEANSED_ROWS_SQL = """
SELECT
  row_id,
  ip,
  strftime(try_strptime(datetime, '%d/%b/%Y:%H:%M:%S'), '%m-%d-%Y:%H:%M:%S') AS datetime,
  replace(method, 'GET', 'PUT') AS method,
  translate(request, '@+#$%^!-,', '') AS request,
  CASE WHEN regexp_full_match(status_code, '[+-]?[0-9]+')
       THEN TRY_CAST(status_code AS INTEGER) END AS status_code,
  round(CASE WHEN regexp_full_match(size, '[+-]?[0-9]+')
             THEN TRY_CAST(size AS INTEGER) END / 1000.0) AS size_into_KB,
  replace(referrer, '-', 'Null') AS referrer,
  user_agent,
  CASE WHEN replace(referrer, '-', 'Null') = 'Null' THEN 'N' ELSE 'Y' END AS referrer_present
FROM raw_rows
"""

# Reference SQL (DuckDB dialect) over ``raw_rows``: cleansing with the strict
# referrer rule (only a lone dash is no referrer; null is absent).
STRICT_CLEANSED_ROWS_SQL = """
SELECT
  row_id,
  ip,
  strftime(try_strptime(datetime, '%d/%b/%Y:%H:%M:%S'), '%m-%d-%Y:%H:%M:%S') AS datetime,
  replace(method, 'GET', 'PUT') AS method,
  translate(request, '@+#$%^!-,', '') AS request,
  CASE WHEN regexp_full_match(status_code, '[+-]?[0-9]+')
       THEN TRY_CAST(status_code AS INTEGER) END AS status_code,
  round(CASE WHEN regexp_full_match(size, '[+-]?[0-9]+')
             THEN TRY_CAST(size AS INTEGER) END / 1000.0) AS size_into_KB,
  CASE WHEN referrer = '-' THEN 'Null' ELSE referrer END AS referrer,
  user_agent,
  CASE WHEN referrer = '-' OR referrer IS NULL THEN 'N' ELSE 'Y' END AS referrer_present
FROM raw_rows
"""
