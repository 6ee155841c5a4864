"""Counts of hashed features over a whole table, in an array of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PART = 1 << 12
COUNTS = "part int, counts binary"


def _as_rows(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(parts), pa.int32()), pa.array([c.tobytes() for c in parts.values()], pa.binary())],
                           names=["part", "counts"])


def summed_counts(df: DataFrame, count: Callable[[Iterable[pa.RecordBatch]], np.ndarray], slots: int) -> np.ndarray:
    """The sum over all partitions of the arrays that ``count`` makes of a partition's batches.

    ``slots`` is a multiple of 4,096. Tasks add up whole stretches of the array, so what is shuffled and
    returned has the array's size whatever the number of rows.
    """
    def count_partition(batches):
        parts = count(batches).reshape(-1, PART)
        yield _as_rows({int(i): parts[i] for i in np.flatnonzero(parts.any(axis=1))})

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.int64)
        yield _as_rows(total)

    result = np.zeros((slots // PART, PART), np.int64)
    for part, counts in df.mapInArrow(count_partition, COUNTS).repartition("part").mapInArrow(add, COUNTS).collect():
        result[part] = np.frombuffer(counts, np.int64)
    return result.ravel()
