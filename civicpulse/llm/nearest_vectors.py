"""Exact nearest vectors by inner product, with a table of distances to pivots.

Every vector's distances to the same pivots are computed once. By the triangle inequality, the largest
difference between two vectors' rows of that table is a lower bound of their distance, and so gives an
upper bound of their inner product. A query looks at candidates from the best bound down, and stops when its
worst kept score is above every bound that is left.

Vectors travel in blocks. Query blocks meet candidate blocks by slot, each pair in a task of its own, and the
best of all tasks are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.llm.staging import staged, table

PIVOTS = 32
BLOCK_ROWS = 2048
SLOTS = 64
BLOCK = "width int, ids binary, vectors binary, distances binary"


def _widen(vectors: np.ndarray, width: int) -> np.ndarray:
    """Vectors with zeros for missing components."""
    return np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))


def _whole_vectors(ids: pa.Array, vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and floored integer components of the rows that have only finite components."""
    kept, rows = [], []
    for vec_id, vector in zip(ids.to_pylist(), vectors, strict=True):
        if vector.is_valid and not vector.values.null_count:
            values = vector.values.to_numpy(zero_copy_only=False).astype(float)
            if np.isfinite(values).all():
                kept.append(vec_id)
                rows.append(np.floor(scale * values).astype(np.int64))
    width = max(map(len, rows), default=0)
    return np.array(kept, np.int64), np.array([np.pad(r, (0, width - len(r))) for r in rows], np.int64).reshape(len(rows), width)


def vector_blocks(vectors: DataFrame, pivots: np.ndarray, scale: int) -> DataFrame:
    """Blocks of integer vectors with their distances to the pivots."""
    def pack(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                ids, rows = _whole_vectors(part.column(0), part.column(1), scale)
                if len(ids):
                    width = max(rows.shape[1], pivots.shape[1])
                    apart = _widen(rows, width)[:, None].astype(float) - _widen(pivots, width)
                    distances = np.sqrt((apart ** 2).sum(axis=2))
                    yield pa.record_batch([pa.array([rows.shape[1]], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (ids, rows, distances))],
                                          names=[c.split()[0] for c in BLOCK.split(", ")])

    return vectors.mapInArrow(pack, BLOCK)


def _best(query: np.ndarray, query_id: int, bounds: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of one query's best ``k`` in a block, looked up from the best bound down."""
    order = np.argsort(-bounds)
    order = order[ids[order] != query_id]
    best_ids, best, start, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 64
    while start < len(order) and (len(best) < k or bounds[order[start]] >= best[-1]):
        seen = order[start:start + step]
        best_ids, best = np.concatenate([best_ids, ids[seen]]), np.concatenate([best, rows[seen] @ query])
        top = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[top], best[top]
        start, step = start + step, 2 * step
    return best_ids, best


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product, for each row of ``queries``.

    Components become ``floor(scale * x)``, so scores are exact integers. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; ties go to the smaller id. A row with the query's own id is no candidate. An id that
    several rows of ``queries`` share is asked once, with the least of their vectors; repeated candidates all count.
    Vectors that are null or have null or non-finite components take no part, and missing components of
    shorter ones are 0. Other columns are not used, whatever their names.
    """
    def columns(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))

    vectors, queries = columns(vectors), columns(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    chosen = vectors.where("vector is not null").orderBy(F.xxhash64("vec_id")).limit(PIVOTS).toArrow()
    _, pivots = _whole_vectors(chosen.column(0), chosen.column(1).combine_chunks(), scale)
    if not len(pivots):
        pivots = np.zeros((1, 1), np.int64)
    candidates = staged(vector_blocks(vectors, pivots, scale), "vectors").withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(SLOTS)).cast("int"))
    asked = vector_blocks(queries, pivots, scale).select(*(F.col(c).alias(f"query_{c}") for c in ("width", "ids", "vectors", "distances")),
                                                       F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("slot"))

    def search(batches):
        for batch in batches:
            for pair in range(batch.num_rows):
                row = {n: batch.column(n)[pair].as_py() for n in batch.schema.names}
                ids, own = (np.frombuffer(row[n], np.int64) for n in ("ids", "query_ids"))
                width = max(row["width"], row["query_width"])
                rows = _widen(np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1), width)
                asks = _widen(np.frombuffer(row["query_vectors"], np.int64).reshape(len(own), -1), width)
                far, near = (np.frombuffer(row[n]).reshape(len(x), -1) for n, x in (("distances", ids), ("query_distances", own)))
                norms = (rows.astype(float) ** 2).sum(axis=1)
                found = []
                for query_id, query, distances in zip(own, asks, near, strict=True):
                    apart = np.abs(far - distances).max(axis=1)
                    squares = norms + (query.astype(float) ** 2).sum()
                    bounds = (squares - apart ** 2) / 2 + 1e-9 * squares + 1
                    best_ids, best = _best(query, query_id, bounds, ids, rows, k)
                    found.append((np.full(len(best), query_id), best_ids, best))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])

    # The repeated query blocks are many times larger than Spark expects, too large to broadcast.
    found = candidates.join(asked.hint("merge"), "slot").drop("slot").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest rows of ``embeddings`` for every hundredth vector."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
