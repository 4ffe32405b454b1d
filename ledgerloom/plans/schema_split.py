"""Splits loaded tables into rows that satisfy the schema and rows that don't."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.constraints import key_text, row_rules
from ledgerloom.plans.diagnostics import distinct_orders
from ledgerloom.schemas import FOREIGN_KEYS, NORMALIZED_TABLES
from ledgerloom.sources.store import Run
from ledgerloom.sources.tables import ProcurementTables

REJECTED = "rejected_rows"


def enforce_schema(t: ProcurementTables, run: Run) -> DataFrame:
    """Writes clean tables and the rejected rows to ``run``; returns the rejected rows' keys and causes.

    A row is rejected if it breaks a rule itself (cause 'own'), or if the row that it refers to is
    rejected ('parent'). Tables are judged from suppliers down to payments, and each is joined once
    with the keys of the one above: no partner is a broken reference, a rejected one passes its
    rejection on. Repeated order rows are copies and count once. ``rejected_rows`` also lists every
    rule that a row breaks itself.
    """
    spark = t.supplier_data.sparkSession
    parents = {child: (column, parent, key) for child, column, parent, key in FOREIGN_KEYS}
    tables = t.as_dict() | {"order_summary": distinct_orders(t.order_summary)}
    judged: dict[str, DataFrame] = {}
    for name in NORMALIZED_TABLES:
        rows = tables[name].withColumn("_rules", row_rules(name)).withColumn("_parent_kept", F.lit(True))
        if name in parents:
            column, parent, key = parents[name]
            above = judged[parent].where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.max("_kept").alias("_above"))
            missing = F.col(column).isNotNull() & F.col("_above").isNull()
            rows = (
                rows.join(above, F.col(column) == F.col("_key"), "left")
                .withColumn("_rules", F.when(missing, F.concat("_rules", F.array(F.lit(f"foreign_key:{column}")))).otherwise(F.col("_rules")))
                .withColumn("_parent_kept", F.coalesce("_above", F.lit(True)))
                .drop("_key", "_above")
            )
        path = f"{run.folder}/_work/judged_{name}"
        rows.withColumn("_kept", (F.size("_rules") == 0) & F.col("_parent_kept")).write.parquet(path)
        judged[name] = spark.read.parquet(path)
        run.write(name, judged[name].where("_kept").select(*tables[name].columns), mode="replace")
    rejected = [
        rows.where("NOT _kept").select(
            F.lit(name).alias("table_name"), key_text(rows, name).alias("row_key"), F.when(F.size("_rules") > 0, "own").otherwise("parent").alias("cause"), F.col("_rules").alias("rules")
        )
        for name, rows in judged.items()
    ]
    path = run.write(REJECTED, functools.reduce(DataFrame.unionByName, rejected), mode="replace")
    return spark.read.parquet(path).select("table_name", "row_key", "cause")
