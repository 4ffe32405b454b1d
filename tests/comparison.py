"""Compares Spark results with DuckDB results over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

TABLES = ["po_staging", "supplier_data", "order_summary", "order_line_details", "invoice_payment"]


def duck_query(data_dir: str, sql: str):
    """Runs ``sql`` in DuckDB over the folder's tables, each a view under its own name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else str(v.normalize())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def assert_same_rows(spark_df, duck_result, label: str = "") -> None:
    """The Spark rows equal the DuckDB rows as multisets, column for column."""
    cols, duck_rows = duck_result
    assert list(spark_df.columns) == list(cols), f"{label}: columns {spark_df.columns} vs {cols}"
    got = rows_of(spark_df)
    want = Counter(tuple(_norm(v) for v in r) for r in duck_rows)
    if got != want:
        only_spark = list((got - want).items())[:5]
        only_duck = list((want - got).items())[:5]
        raise AssertionError(
            f"{label}: {sum(got.values())} Spark rows vs {sum(want.values())} DuckDB rows; "
            f"only in Spark {only_spark}; only in DuckDB {only_duck}"
        )
