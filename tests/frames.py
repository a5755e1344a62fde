"""Helpers to compare a Spark result with a DuckDB statement over the same lake."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

LAKE_TABLES = ["feed_actions", "message_actions", "cohort_slices", "notify_outbox"]


def duckdb_over(lake: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LAKE_TABLES:
        path = os.path.join(lake, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(lake: str, sql: str) -> pd.DataFrame:
    con = duckdb_over(lake)
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm_value(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return float(v)
    return v


def normalized_rows(df: pd.DataFrame, columns) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return rows


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:26] == str(b)[:26]
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, columns=None) -> None:
    """Multiset equality of two results, floats compared to 1e-9."""
    got = spark_df.toPandas()
    columns = list(columns or spark_df.columns)
    expected = expected.copy()
    for field in spark_df.schema.fields:
        if field.name in expected.columns and field.dataType.typeName() == "date":
            expected[field.name] = [None if pd.isna(v) else pd.Timestamp(v).date() for v in expected[field.name]]
    assert set(expected.columns) >= set(columns), f"expected lacks {set(columns) - set(expected.columns)}"
    g = sorted(normalized_rows(got, columns), key=_key)
    e = sorted(normalized_rows(expected, columns), key=_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for i, (rg, re_) in enumerate(zip(g, e)):
        for c, a, b in zip(columns, rg, re_):
            assert _close(a, b), f"row {i} column {c}: {a!r} != {b!r}\n got {rg}\n exp {re_}"
