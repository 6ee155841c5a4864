"""Tables kept at one row per key by idempotent upserts.

A keyed table is a folder of committed Parquet deltas and snapshots (see
:class:`KeyedTable`). Because the winning row per key is a total order over
the row's columns, merging the same rows again, or in another order or split,
gives the same table, and a re-run of a streaming micro-batch rewrites equal
rows under its own version.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """Keep one row per ``key``: the greatest by ``order`` and then by every column in table order.

    Rows are ranked inside each key by a window sorted descending with NULL
    lowest (false before true, strings by code point), so the choice is total
    and deterministic. The plan is one shuffle by key and one sort; the result
    stays hash-partitioned by the key for later joins, windows and aggregations.
    """
    cols = df.columns
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranking = Window.partitionBy(key).orderBy(*[o.desc_nulls_last() for o in order_cols],
                                              *[F.col(c).desc_nulls_last() for c in cols])
    return (df.withColumn("_rank", F.row_number().over(ranking))
              .where(F.col("_rank") == 1)
              .select(*cols))


class KeyedTable:
    """A Parquet table with one row per key, kept by idempotent upserts.

    Each upsert writes only its own rows, reduced to one per key, as a delta folder, so its cost follows
    the batch, not the table. An upsert with a version, such as a stream's batch number, writes
    ``v=<version>.<attempt>``; attempts of one version hold equal rows and count once. An upsert without
    one writes ``u=<unique name>`` and always counts, so backfills and concurrent writers never hide each
    other's rows or a stream's.

    Every ``compact_every`` deltas the merged table is written as a snapshot ``s=<deltas>.<attempt>``,
    with the names of the deltas that it covers beside its rows. Readers merge the largest snapshot with
    the deltas that it does not cover. A folder counts once its ``_SUCCESS`` marker exists, and no folder
    is ever overwritten or removed.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order: Sequence[str], compact_every: int = 32):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = list(order)
        self.compact_every = compact_every

    def _listing(self) -> tuple[dict[str, str], str | None]:
        """Committed deltas (name that counts once -> folder) and the largest snapshot's folder."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        deltas: dict[str, str] = {}
        snapshots: list[str] = []
        for st in fs.listStatus(root) if fs.exists(root) else []:
            name = st.getPath().getName()
            rows = "rows/_SUCCESS" if name.startswith("s=") else "_SUCCESS"
            if name[:2] not in ("v=", "u=", "s=") or not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), rows)):
                continue
            if name.startswith("s="):
                snapshots.append(name)
            else:
                once = name.split(".")[0]
                deltas[once] = min(deltas.get(once, name), name)
        return deltas, max(snapshots, default=None)

    def committed_versions(self) -> list[int]:
        """Versions given by writers that number their upserts."""
        return sorted(int(name[2:]) for name in self._listing()[0] if name.startswith("v="))

    def _merged(self) -> tuple[DataFrame | None, set[str], int]:
        """The table, the deltas in it, and how many of them no snapshot covers yet."""
        deltas, snapshot = self._listing()
        covered: set[str] = set()
        if snapshot:
            covered = {r[0] for r in self.spark.read.parquet(f"{self.path}/{snapshot}/covers").collect()}
        pending = [deltas[name] for name in sorted(deltas) if name not in covered]
        parts = [f"{snapshot}/rows"] * bool(snapshot) + pending
        if not parts:
            return None, covered, 0
        rows = self.spark.read.parquet(*[f"{self.path}/{name}" for name in parts])
        # A single delta or snapshot already holds one row per key.
        merged = rows if len(parts) == 1 else latest_rows(rows, self.key, self.order)
        return merged, covered | set(deltas), len(pending)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Add ``rows``; a second attempt at the same ``version`` replaces nothing and adds nothing."""
        attempt = uuid.uuid4().hex[:12]
        name = f"u={attempt}" if version is None else f"v={version:010d}.{attempt}"
        latest_rows(rows, self.key, self.order).write.parquet(f"{self.path}/{name}")
        merged, covers, pending = self._merged()
        if pending >= self.compact_every:
            snapshot = f"{self.path}/s={len(covers):010d}.{attempt}"
            self.spark.createDataFrame([(c,) for c in sorted(covers)], "delta string").write.parquet(f"{snapshot}/covers")
            merged.write.parquet(f"{snapshot}/rows")

    def read(self) -> DataFrame | None:
        return self._merged()[0]

    def current(self) -> DataFrame:
        df = self.read()
        if df is None:
            raise FileNotFoundError(f"no committed rows in {self.path}")
        return df
