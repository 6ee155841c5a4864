"""As-of join: the latest event before a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(queries: DataFrame, events: DataFrame, by: Sequence[str], at: str) -> DataFrame:
    """Add ``last``: the latest row of ``events`` with the same ``by`` and an earlier time ``at``, or null.

    ``last`` is a struct of ``at`` and the other columns of ``events`` in their order, by which ties are broken (the
    greatest wins). Events are compared within each day, and days by their last event, so that no
    task has to sort a busy key's whole history. A null key or time finds nothing.
    """
    by = list(by)
    day = F.floor(F.unix_micros(at) / 86_400_000_000).alias("_day")
    found = events.select(*by, day, F.col(at).alias("_at"), F.struct(at, *[c for c in events.columns if c not in (*by, at)]).alias("_event"))
    asked = queries.select(*by, day, F.col(at).alias("_at"), F.struct("*").alias("_query"))

    # Queries sort before events of the same time, which are not earlier.
    within = Window.partitionBy(*by, "_day").orderBy("_at", F.col("_query").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    same_day = (asked.unionByName(found, allowMissingColumns=True).withColumn("_same", F.max("_event").over(within))
                .where("_query is not null").drop("_event", "_at"))
    days = asked.select(*by, "_day").unionByName(found.select(*by, "_day", "_event"), allowMissingColumns=True)
    earlier = Window.partitionBy(*by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.groupBy(*by, "_day").agg(F.max("_event").alias("_event")).select(*by, "_day", F.max("_event").over(earlier).alias("_before"))
    return same_day.join(days, [*by, "_day"], "left").select("_query.*", F.coalesce("_same", "_before").alias("last"))
