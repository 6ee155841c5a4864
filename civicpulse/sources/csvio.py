"""CSV hand-off files: written with a header and read back under a declared schema.

Text may hold commas, double quotes, tabs and line breaks, and NULL must stay
distinct from the empty string, so both sides use the same options: quote
every field that needs it, escape quotes by doubling, read multi-line records,
and keep no NULL marker (``nullValue`` unset): NULL is written as an unquoted
empty field and the empty string as ``""``, and each reads back as itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

WRITE_OPTIONS = {**{k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"}, "quoteAll": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new CSV folder with a header (an existing folder is an error, never replaced)."""
    df.write.options(**WRITE_OPTIONS).option("nullValue", None).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` (types inferred only without a schema)."""
    reader = spark.read.options(**CSV_OPTIONS).option("nullValue", None)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
