"""Compare a Spark result with DuckDB running a reference SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("tweets", "accounts", "stance_training", "lexicon_polarity", "lexicon_shifters", "dictionary_words")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(values) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> None:
    """Assert that the Spark rows equal the SQL rows (as multisets unless ``ordered``)."""
    expected_rel = con.sql(sql)
    expected = expected_rel.fetchall()
    assert list(spark_df.columns) == [c for c in expected_rel.columns], (spark_df.columns, expected_rel.columns)
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        g = [tuple(_norm(x) for x in r) for r in got]
        e = [tuple(_norm(x) for x in r) for r in expected]
        assert g == e
    else:
        g, e = rows_of(got), rows_of(expected)
        assert len(g) == len(e), (len(g), len(e))
        assert g == e, next((a, b) for a, b in zip(g, e) if a != b)
