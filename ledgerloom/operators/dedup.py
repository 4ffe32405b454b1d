"""First-wins deduplication by arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str = "src_seq") -> DataFrame:
    """Keeps, per key, the row with the lowest ``order_col``; NULL key parts match NULL.

    Written as one aggregate of ``min_by`` over the packed row rather than a
    window or ``dropDuplicates``: the survivor is fixed by ``order_col`` alone,
    and the partial aggregate shrinks every key to one row per map task before
    the shuffle, so a key that owns a third of all rows costs no more than any
    other.
    """
    rest = [c for c in df.columns if c not in keys]
    winner = F.min_by(F.struct(*[F.col(c) for c in rest]), F.col(order_col)).alias("_winner")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in rest])


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    """An equi-join condition on ``keys`` in which NULL equals NULL."""
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond
