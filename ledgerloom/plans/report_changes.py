"""Keeps the stored invoice summary current from what a load added, without a full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.formatting import order_number
from ledgerloom.plans.migration import current_tables, load
from ledgerloom.plans.reports import invoice_summary_report, order_details
from ledgerloom.schemas import TABLE_SCHEMAS
from ledgerloom.sources.store import Run, TableStore
from ledgerloom.sources.tables import ProcurementTables

REPORT = "invoice_summary_report"


def touched_orders(run: Run, t: ProcurementTables) -> DataFrame:
    """Report numbers of all orders whose report rows the load in ``run`` can have changed.

    Besides orders with new rows these are loaded ones whose reference to a supplier led nowhere until
    now. A load adds payments to its own lines only, so their orders are those of the new lines.
    ``t`` holds the tables after the load.
    """
    spark = run.store.spark
    new = {name: spark.read.schema(schema).parquet(f"{run.folder}/{name}") for name, schema in TABLE_SCHEMAS.items()}
    of_suppliers = t.order_summary.join(new["supplier_data"].select("supplier_id"), "supplier_id", "left_semi")
    refs = new["order_summary"].select("order_ref").union(of_suppliers.select("order_ref"))
    refs = refs.union(new["order_line_details"].select("order_parent_ref"))
    return refs.select(order_number("order_ref").alias("order_reference")).distinct()


def difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that only one side has, as often as it has them more: ``change`` is 'added' or 'removed'."""
    signed = before.withColumn("_n", F.lit(-1)).union(after.withColumn("_n", F.lit(1)))
    counts = signed.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    change = F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change")
    return counts.select(change, *before.columns, F.explode(F.array_repeat(F.lit(1), F.abs("_n").cast("int"))).alias("_n")).drop("_n")


def load_and_update_report(prep: DataFrame, store: TableStore) -> DataFrame:
    """Runs the load on ``store``, updates its invoice summary report, and returns the rows that changed.

    Only the report rows of touched orders are computed again; the others are taken over.
    """
    spark = prep.sparkSession
    if REPORT not in store.tables():
        run = store.begin()
        run.write(REPORT, invoice_summary_report(order_details(current_tables(store))), mode="replace")
        run.commit()
    before = spark.read.parquet(*store.paths(REPORT))
    loaded = load(prep, store).run

    run = store.begin()
    t = current_tables(store)
    path = f"{run.folder}/_work/touched"
    touched_orders(loaded, t).write.parquet(path)
    touched = spark.read.parquet(path).withColumnRenamed("order_reference", "_touched")
    orders = t.order_summary.join(touched, order_number("order_ref").eqNullSafe(F.col("_touched")), "left_semi")
    again = invoice_summary_report(order_details(ProcurementTables(t.supplier_data, orders, t.order_line_details, t.invoice_payment)))
    path = f"{run.folder}/_work/report_of_touched"
    again.write.parquet(path)
    again = spark.read.parquet(path)
    same_order = F.col("order_reference").eqNullSafe(F.col("_touched"))
    run.write(REPORT, before.join(touched, same_order, "left_anti").unionByName(again), mode="replace")
    run.commit()
    return difference(before.join(touched, same_order, "left_semi"), again)
