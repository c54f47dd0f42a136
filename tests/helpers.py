"""Comparison helpers: DuckDB reference SQL over a data folder, and bag
comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime
import math
from pathlib import Path


def duck(data_dir: str, sql: str):
    """Run reference SQL in DuckDB over the tables of ``data_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW \"{f.stem}\" AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    return v


def rows_of(df_pandas):
    import pandas as pd

    out = []
    for rec in df_pandas.itertuples(index=False):
        out.append(tuple(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else _norm(x) for x in rec))
    return out


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_bag(spark_df, expected_pandas, ordered_by: str | None = None):
    """Compare a Spark result with an expected pandas frame as bags of rows,
    doubles to 9 significant digits; also checks column names and order."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected_pandas.columns)
    g, e = rows_of(got), rows_of(expected_pandas)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if ordered_by:
        i = list(got.columns).index(ordered_by)
        assert [r[i] for r in g] == [r[i] for r in e], "order differs"
    assert sorted(g, key=sort_key) == sorted(e, key=sort_key)
