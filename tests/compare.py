"""Comparison of a Spark result with a DuckDB statement of the same answer."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, repr(x) if not isinstance(x, (int, float)) else f"{x:.6e}" if isinstance(x, float) else f"{x:020d}") for x in row)


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_con, sql: str, rel: float = 1e-9) -> None:
    """Spark's rows equal DuckDB's as multisets, floats within ``rel``."""
    spark_rows = rows_of(spark_df.collect())
    duck_rows = rows_of(duck_con.execute(sql).fetchall())
    assert len(spark_rows) == len(duck_rows), f"row count {len(spark_rows)} != {len(duck_rows)}"
    names = spark_df.columns
    spark_sorted = sorted(spark_rows, key=_sort_key)
    duck_sorted = sorted(duck_rows, key=_sort_key)
    for s_row, d_row in zip(spark_sorted, duck_sorted):
        assert len(s_row) == len(d_row), f"width {len(s_row)} != {len(d_row)}"
        for name, a, b in zip(names, s_row, d_row):
            assert close(a, b, rel), f"column {name}: spark {a!r} != duckdb {b!r}\nspark row {s_row}\nduck row  {d_row}"
