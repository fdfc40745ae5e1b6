"""Splitting one combined-format log line into its ten positional fields.

Fields are separated by single spaces.  A field that starts with a double
quote runs to its closing quote and may hold spaces; ``\\"`` inside it is a
literal quote, and a quote left open runs to the end of the line.  Empty
fields and fields missing from a short line are null, and anything past the
tenth field is ignored.

Spark's CSV reader implements exactly this grammar with a space separator,
so the split is ``from_csv`` under the declared ten-field schema: native,
vectorised and free of Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglayers.schemas import LOG_DDL

# Reader options for the log grammar: space separated, double-quoted fields,
# backslash escapes a quote, permissive about short and long lines.
LOG_CSV_OPTIONS = {
    "sep": " ",
    "quote": '"',
    "escape": "\\",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


def is_blank(line: Column) -> Column:
    """True for empty lines and lines made only of spaces (or null)."""
    return F.coalesce(F.trim(line) == F.lit(""), F.lit(True))


# A line ending in an opening quote with nothing after it (a line cut right
# after the quote).  The CSV reader would keep the lone quote as the value.
_OPEN_QUOTE_AT_END = r'(^| )"$'
# A quoted field: opening quote after a space or at the start, content with
# \" escapes, then its closing quote or the end of the line.  Possessive
# quantifiers keep the matcher linear on very long values.
_QUOTED_FIELD_PARTS = r'(^| )"((?:[^"\\]++|\\.)*+)(?:"|$)'


def close_open_quote(line: Column) -> Column:
    """Close a quote left open at the very end of the line, so it reads as empty.

    Only lines ending in a space and a quote (or a lone quote) are rewritten,
    and there every quoted field is re-emitted with its closing quote, which
    leaves well-formed fields unchanged.  The last four characters hold all
    that can match (a space, the quote, a line end of up to two characters).
    """
    return F.when(
        F.substring(line, -4, 4).rlike(_OPEN_QUOTE_AT_END), F.regexp_replace(line, _QUOTED_FIELD_PARTS, '$1"$2"')
    ).otherwise(line)


def split_log_line(line: Column, fields: str = LOG_DDL) -> Column:
    """A struct of the log fields (by default the usual ten), each a string or null.

    A quoted empty field (``""``) is null like an unquoted empty one: the
    reader's empty value equals its null marker.  The struct is one
    ``from_csv`` call; select it once and take fields from that column, so
    each line is parsed once.
    """
    return F.from_csv(close_open_quote(line), fields, LOG_CSV_OPTIONS)
