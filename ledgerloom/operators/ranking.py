"""Top-k, n-th row and top-k-per-group operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, order: Sequence[Column], k: int, position_col: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must be a total order), numbered from 1.

    ``orderBy(...).limit(k)`` plans as a take-ordered: every partition keeps its
    own first ``k`` and only those meet in one task, so the numbering window
    sees at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def nth_row(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The row at position ``n`` (from 1) by ``order``; no row when there are fewer."""
    return top_rows(df, order, n, "_position").where(F.col("_position") == n).drop("_position")


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, position_col: str = "position"
) -> DataFrame:
    """The first ``k`` rows of every group, positions 1..k with no shared positions.

    A ``row_number <= k`` filter lets Catalyst add a partial group limit before
    the shuffle, so a group holding a third of all rows sends at most ``k`` rows
    per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(w).cast("bigint")).where(F.col(position_col) <= k)
