"""Exact row numbering without a single-partition window.

A global ``row_number()`` over a whole table runs in one task. Here rows are
placed in ordered buckets first; each bucket is numbered by its own window,
and a bucket's offset is the number of rows in the buckets before it. The
offsets table has one row per bucket (a bound fixed by the caller), so it is
broadcast safely.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.session import staged


def range_buckets(df: DataFrame, order_col: str, n_buckets: int = 1024,
                  relative_error: float = 0.0005) -> DataFrame:
    """Add ``_bucket``, a number that does not decrease along ``order_col``.

    Split points are approximate quantiles, so buckets hold similar row counts;
    only ``n_buckets - 1`` numbers reach the driver, whatever the table size.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    splits = sorted({float(v) for v in df.approxQuantile(order_col, probs, relative_error) if v is not None})
    bucketizer = Bucketizer(splits=[-math.inf, *splits, math.inf], inputCol="_order_value",
                            outputCol="_bucket", handleInvalid="keep")
    out = bucketizer.transform(df.withColumn("_order_value", F.col(order_col).cast("double")))
    return out.withColumn("_bucket", F.col("_bucket").cast("int")).drop("_order_value")


def rank_within(df: DataFrame, group_cols: Sequence[str], order_col: str, tie_col: str,
                bucket_expr: Column | None = None) -> DataFrame:
    """Add ``_rank`` (1..n within ``group_cols``, ordered by ``order_col`` then ``tie_col``) and ``_n``.

    ``bucket_expr`` (or an existing ``_bucket`` column) must not decrease along the order; each (group, bucket) is
    numbered by a window and shifted by the sizes of the buckets before it.
    """
    g = list(group_cols)
    with_bucket = df if bucket_expr is None else df.withColumn("_bucket", bucket_expr)
    local = with_bucket.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*g, "_bucket").orderBy(order_col, tie_col)))
    sizes = with_bucket.groupBy(*g, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = sizes.select(*g, "_bucket",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_size").over(whole).alias("_n"))
    return (local.join(F.broadcast(offsets), [*g, "_bucket"], "inner")
                 .withColumn("_rank", (F.col("_local") + F.col("_offset")).cast("bigint"))
                 .drop("_local", "_offset", "_bucket"))


def assign_ids(df: DataFrame, order_col: str, out: str = "id", n_buckets: int = 256) -> DataFrame:
    """Number rows 1..N by ``order_col`` (unique), with no gaps."""
    bucketed = range_buckets(df, order_col, n_buckets).withColumn("_all", F.lit(0))
    ranked = rank_within(bucketed, ["_all"], order_col, order_col)
    return ranked.withColumnRenamed("_rank", out).drop("_all", "_n")


def first_rows(df: DataFrame, order_col: str, limit: int) -> DataFrame:
    """The ``limit`` rows with the smallest ``order_col`` (unique), in as many tasks as the table has.

    Only the last value that still belongs to them is looked up, from the numbered values, so a filter on it reaches the scan.
    """
    values = staged(df.select(order_col).where(F.col(order_col).isNotNull()), "order-values")
    last = assign_ids(values, order_col, "_number").where(F.col("_number") <= limit).agg(F.max(order_col)).first()[0]
    return df.where(F.col(order_col) <= F.lit(last).cast(df.schema[order_col].dataType))
