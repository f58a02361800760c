"""CSV scan and sink with a header line, RFC 4180 quoting and exact round trips.

Spark writes a CSV "file" as a folder of part files, one per task, each with
its own header line; reading the folder back skips every header.  Quotes are
doubled (``escape='"'``), surrounding spaces are written as they are, a null
is an empty field and an empty string is a quoted empty field, so every value
comes back unchanged.  Free text may hold line breaks, so a file with such text
is read by one task; other files are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
}

#: What a quoted empty field is read as, to tell it from a null; no real text holds it.
EMPTY = "\ue000empty\ue000"

READ_OPTIONS = {
    "emptyValue": EMPTY,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV with a header; the default mode replaces earlier output."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType, free_text: bool = True) -> DataFrame:
    """Read a CSV file or folder, matching columns to ``schema`` by header name.

    Every column is first read as text under its header name, so the file's
    column order does not matter; values are then cast to the declared types
    (text that does not parse becomes null instead of failing the scan).  Without
    ``free_text``, no value holds a line break, and several tasks share a large file.
    """
    raw = spark.read.options(**READ_OPTIONS).option("multiLine", free_text).csv(path)
    present = set(raw.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{path}: header lacks columns {missing}")
    return raw.select([
        (F.when(F.col(f.name) == EMPTY, "").otherwise(F.col(f.name))
         if isinstance(f.dataType, T.StringType)
         else F.col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def round_trip_csv(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` to ``path`` and return the file read back by header name."""
    write_csv(df, path)
    return read_csv_by_header(df.sparkSession, path, schema)
