"""Approximate aggregates: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group: Sequence[str], col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of ``col`` per group (relative standard deviation ``rsd``).

    Sketches merge on the map side, so a group's cost does not depend on its size.
    """
    return df.groupBy(*group).agg(F.approx_count_distinct(col, rsd).cast("double").alias("estimate"))


def approx_quantiles(df: DataFrame, col: str, probabilities: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One row per probability with a value whose rank is within ``n / accuracy`` of it."""
    probs = list(probabilities)
    q = df.agg(F.percentile_approx(col, probs, accuracy).alias("_q"))
    return q.select(
        F.posexplode(F.col("_q")).alias("_i", "value"),
    ).select(F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("percentile"), "value")


def heavy_hitters(df: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    Counting is a partial aggregate (one row per key per map task), so the
    estimate here is the exact count; the only value through the driver is the
    table's row count, which fixes the threshold.
    """
    total = df.count()
    threshold = share * total
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows_estimate"))
        .where(F.col("rows_estimate") >= F.lit(threshold))
    )
