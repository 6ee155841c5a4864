"""Intervals for the difference of two means when rows of one group are not independent."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMS = ("sum_a", "n_a", "sum_b", "n_b")


def difference_interval(groups: DataFrame, seed: int, draws: int = 4000, coverage: float = 0.95) -> DataFrame:
    """``difference`` of the means b and a, and ``low`` and ``high`` around the middle of redrawn differences.

    ``groups`` holds one row per independent group, such as an account: its ``key`` (a whole number) and ``sum_a, n_a, sum_b,
    n_b`` (whole numbers). In every draw each group counts as often as a Poisson number with mean 1 says, which stands
    for drawing groups with replacement and needs one pass. The numbers follow from ``seed`` and ``key`` alone, so neither
    partitions nor order matter. Draws without rows on a side are ignored; all three values are null if a side has none.
    """
    def redraw(batches):
        totals = np.zeros((draws, len(SUMS)), np.int64)
        for batch in batches:
            values = np.stack([c.to_numpy() for c in batch.columns[1:]], axis=1)
            for key, own in zip(batch.column(0).to_pylist(), values, strict=True):
                times = np.random.default_rng([seed, key & 2**64 - 1]).poisson(1, draws)
                totals += times[:, None] * own
        yield pa.record_batch([pa.array(range(draws), pa.int32()), *map(pa.array, totals.T)], names=["draw", *SUMS])

    groups = groups.select("key", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in SUMS])
    drawn = groups.mapInArrow(redraw, "draw int, " + ", ".join(f"{c} long" for c in SUMS))
    difference = F.when((F.col("n_a") > 0) & (F.col("n_b") > 0), F.col("sum_b") / F.col("n_b") - F.col("sum_a") / F.col("n_a"))
    tail = (1 - coverage) / 2
    drawn = drawn.groupBy("draw").agg(*[F.sum(c).alias(c) for c in SUMS])
    ends = drawn.agg(F.percentile(difference, F.array(F.lit(tail), F.lit(1 - tail))).alias("ends"))
    whole = groups.agg(*[F.sum(c).alias(c) for c in SUMS], F.count("*").alias("n_groups")).select(difference.alias("difference"), "n_groups")
    return whole.join(F.broadcast(ends)).select("difference", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"), "n_groups")
