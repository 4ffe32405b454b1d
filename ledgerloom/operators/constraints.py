"""Constraint checks of the normalized schema, returned as violation rows.

Spark's parquet tables enforce neither NOT NULL, CHECK, keys nor widths, so each
rule is a job that returns ``(table_name, rule, row_key)`` rows. Checks over many
columns scan a table once: every row yields the array of rules it breaks, and
``explode`` drops the rows that break none.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.schemas import (
    AMOUNT_COLUMNS,
    AMOUNT_DIGITS,
    COLUMN_WIDTHS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    STATUS_DOMAINS,
)

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]


def key_text(df: DataFrame, table: str) -> Column:
    """The table's primary key as text: decimal digits for ids, the reference itself for orders."""
    return F.col(PRIMARY_KEYS[table]).cast("string")


def _explode_rules(df: DataFrame, table: str, flagged: list[Column]) -> DataFrame:
    rules = F.filter(F.array(*flagged), lambda r: r.isNotNull())
    return (
        df.select(key_text(df, table).alias("row_key"), rules.alias("_rules"))
        .select(F.lit(table).alias("table_name"), F.explode("_rules").alias("rule"), "row_key")
        .select(*VIOLATION_COLUMNS)
    )


def _not_null_flags(cols: Sequence[str]) -> list[Column]:
    return [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in cols]


def _outside(col: str, values: Sequence[str]) -> Column:
    return F.col(col).isNotNull() & ~F.col(col).isin(*values)


def _width_flags(limits: Mapping[str, int], amount_cols: Sequence[str], digits: int) -> list[Column]:
    flagged = [F.when(F.length(c) > n, F.lit(f"width:{c}")) for c, n in limits.items()]
    return flagged + [
        F.when(F.length(F.regexp_replace(F.abs(F.col(c)).cast("string"), r"\..*$", "")) > digits, F.lit(f"width:{c}"))
        for c in amount_cols
    ]


def row_rules(table: str) -> Column:
    """The rules that a row of ``table`` breaks by its own values: everything but keys and references."""
    flagged = _not_null_flags(REQUIRED_COLUMNS[table])
    if table in STATUS_DOMAINS:
        col, values = STATUS_DOMAINS[table]
        flagged.append(F.when(_outside(col, values), F.lit(f"domain:{col}")))
    if table == "supplier_data":
        flagged.append(F.when(~F.col("supp_email").like("%@%.%"), F.lit("email")))
    flagged += _width_flags(COLUMN_WIDTHS[table], AMOUNT_COLUMNS.get(table, []), AMOUNT_DIGITS)
    return F.filter(F.array(*flagged), lambda r: r.isNotNull())


def check_not_null(df: DataFrame, table: str, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per row and required column that is NULL; empty strings are not NULL."""
    return _explode_rules(df, table, _not_null_flags(cols if cols is not None else REQUIRED_COLUMNS[table]))


def check_domain(df: DataFrame, table: str, col: str | None = None, values: Sequence[str] | None = None) -> DataFrame:
    """Rows whose value lies outside the allowed set, compared exactly; NULL is left to not-null."""
    if col is None or values is None:
        col, values = STATUS_DOMAINS[table]
    return df.where(_outside(col, values)).select(
        F.lit(table).alias("table_name"), F.lit(f"domain:{col}").alias("rule"), key_text(df, table).alias("row_key")
    )


def check_email(df: DataFrame, table: str = "supplier_data", col: str = "supp_email") -> DataFrame:
    """Emails without an '@' followed somewhere later by a '.'; NULL is left to not-null."""
    return df.where(~F.col(col).like("%@%.%")).select(
        F.lit(table).alias("table_name"), F.lit("email").alias("rule"), key_text(df, table).alias("row_key")
    )


def check_primary_key(df: DataFrame, table: str, key: str | None = None) -> DataFrame:
    """Key values held by more than one row, and rows whose key is NULL.

    The count is a partial aggregate, so a key repeated a million times is
    counted on the map side before anything is shuffled.
    """
    key = key or PRIMARY_KEYS[table]
    dups = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit("primary_key:duplicate").alias("rule"),
            F.col(key).cast("string").alias("row_key"),
        )
    )
    nulls = df.where(F.col(key).isNull()).select(
        F.lit(table).alias("table_name"),
        F.lit("primary_key:null").alias("rule"),
        F.lit(None).cast("string").alias("row_key"),
    )
    return dups.unionByName(nulls)


def check_foreign_key(
    child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key (an anti-join)."""
    parents = parent.select(F.col(parent_column).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    orphans = child.where(F.col(column).isNotNull()).join(
        parents, child[column] == parents["_parent_key"], "left_anti"
    )
    return orphans.select(
        F.lit(child_table).alias("table_name"),
        F.lit(f"foreign_key:{column}").alias("rule"),
        key_text(child, child_table).alias("row_key"),
    )


def check_width(
    df: DataFrame,
    table: str,
    limits: Mapping[str, int] | None = None,
    amount_cols: Sequence[str] | None = None,
    digits: int = AMOUNT_DIGITS,
) -> DataFrame:
    """Text longer than its width in characters, and amounts with more than ``digits`` digits."""
    limits = limits if limits is not None else COLUMN_WIDTHS[table]
    amount_cols = amount_cols if amount_cols is not None else AMOUNT_COLUMNS.get(table, [])
    return _explode_rules(df, table, _width_flags(limits, amount_cols, digits))


def validate_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every check of the normalized schema over the four tables, as one violation list.

    All rules that need one row only are judged in one pass per table.
    """
    parts = [
        df.select(F.lit(name).alias("table_name"), F.explode(row_rules(name)).alias("rule"), key_text(df, name).alias("row_key"))
        for name, df in tables.items()
    ]
    parts += [check_primary_key(df, name) for name, df in tables.items()]
    parts += [check_foreign_key(tables[child], child, column, tables[parent], key) for child, column, parent, key in FOREIGN_KEYS]
    return functools.reduce(DataFrame.unionByName, parts)
