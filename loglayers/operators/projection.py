"""Computing expensive columns once when later steps filter on them.

Catalyst pushes a filter below the projection that defines the filtered
column by copying the column's expression into the predicate.  For a cheap
column that is free; for a parse (a log line, a timestamp) the work is done
again for every predicate that mentions it.  Emitting the projected row
through a generator over a one-element array keeps one evaluation: filters
on generator output cannot move below the generator, and the outer form
adds no inferred filter.  It yields exactly one row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_once(df: DataFrame, *columns: Column) -> DataFrame:
    """``df.select(*columns)``, with each column evaluated once per row."""
    return df.select(F.inline_outer(F.array(F.struct(*columns))))
