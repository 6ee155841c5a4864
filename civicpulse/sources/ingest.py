"""Typed ingest of the crawled posts and account records.

Rows are read under a declared schema, ``created_at`` text is parsed into a
``created_ts`` instant, and rows whose time cannot be read are kept in the
table and also listed in a quarantine table with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.timeparse import parse_created_at
from civicpulse.sources import tables

BAD_CREATED_AT = "bad_created_at"


def with_created_ts(df: DataFrame) -> DataFrame:
    """Replace ``created_at`` by the parsed ``created_ts``, keeping column order otherwise."""
    cols = [c for c in df.columns if c != "created_at"]
    return df.select(*cols, parse_created_at("created_at").alias("created_ts"))


def quarantine(df: DataFrame) -> DataFrame:
    """Rows whose ``created_at`` cannot be read: id, raw text and reason."""
    return (df.where(parse_created_at("created_at").isNull())
              .select("id", "created_at", F.lit(BAD_CREATED_AT).alias("reason")))


def typed_posts(raw: DataFrame) -> DataFrame:
    cols = [c for c in tables.TWEETS.fieldNames() if c != "created_at"]
    return with_created_ts(raw).select(*cols, "created_ts")


def typed_accounts(raw: DataFrame) -> DataFrame:
    return with_created_ts(raw).select("id", "name", "screen_name", "created_ts", "description")


def ingest(spark: SparkSession, raw: DataFrame, typed: DataFrame, out_dir: str) -> DataFrame:
    """Write the typed table and its quarantine under a new ``out_dir``; return the typed table."""
    typed.write.parquet(f"{out_dir}/table")
    quarantine(raw).write.parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/table")
