"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return (0, "")
    if isinstance(v, float) and math.isnan(v):
        return (0, "")
    if isinstance(v, (pd.Timestamp,)):
        if v is pd.NaT:
            return (0, "")
        return (1, v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat())
    if isinstance(v, (float, np.floating)):
        return (2, round(float(v), 6))
    if isinstance(v, (bool, np.bool_)):
        return (3, bool(v))
    if isinstance(v, (int, np.integer)):
        return (2, round(float(v), 6))
    if hasattr(v, "isoformat"):
        return (1, pd.Timestamp(v).isoformat())
    return (4, str(v))


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_cell(None if (x is pd.NaT) else x) for x in rec))
    return sorted(out)


def assert_same(spark_df, sql: str, data_dir: str) -> int:
    """Assert equal multisets of rows (floats to 6 places); returns the row count."""
    left = spark_df.toPandas()
    right = duckdb_result(sql, data_dir)
    columns = list(left.columns)
    missing = [c for c in columns if c not in right.columns]
    assert not missing, f"SQL lacks columns {missing}"
    a, b = rows(left, columns), rows(right, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            close = all(
                (p == q) or (p[0] == q[0] == 2 and math.isclose(p[1], q[1], rel_tol=1e-9, abs_tol=2e-6))
                for p, q in zip(x, y)
            )
            assert close, f"row {i} differs:\n spark {x}\n sql   {y}"
    return len(a)
