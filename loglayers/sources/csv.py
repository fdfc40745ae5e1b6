"""Layer hand-off as CSV files with a header line.

Quotes inside values are doubled (RFC 4180), so backslashes, commas, quotes
and Unicode survive a write and a read unchanged.  Reads split large files
across tasks; pass ``multi_line=True`` only for exports whose values hold
line breaks (each file is then read by one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Writers put null as an unquoted empty field and empty text as "".  Readers
# must not take "" for null, so their null marker is text no value holds and
# only the unquoted empty field reads as null.
_WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000\u0001null", "emptyValue": ""}


def _empty_to_null(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_csv_strings(spark: SparkSession, path: str, empty_as_null: bool = True, multi_line: bool = False) -> DataFrame:
    """A CSV export with a header, every column as text, no type inference.

    With ``empty_as_null`` an empty value reads as null, as in the layer hand-off.
    """
    df = (
        spark.read.options(**_READ_OPTIONS)
        .option("inferSchema", "false")
        .option("multiLine", str(multi_line).lower())
        .csv(path)
    )
    return _empty_to_null(df) if empty_as_null else df


def read_csv_inferred(
    spark: SparkSession, path: str, sampling_ratio: float = 1.0, multi_line: bool = False
) -> DataFrame:
    """A CSV export with a header, column types inferred from the values.

    Inference costs a pass over the data (or ``sampling_ratio`` of it); prefer
    ``read_csv_with_schema`` when the schema is known.
    """
    return (
        spark.read.options(**_READ_OPTIONS)
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .option("preferDate", "false")
        .option("multiLine", str(multi_line).lower())
        .csv(path)
    )


def read_csv_with_schema(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A CSV export with a header under a declared schema."""
    return spark.read.options(**_READ_OPTIONS).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``df`` as CSV files with a header; ``append`` keeps earlier files."""
    df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)
