"""The purchase-order details view and the three reports built on it.

``order_details`` is the typed form of the view: the eight view values, already
formatted, plus the numeric order total. The reports read it and format last,
so no report ever parses formatted money back into numbers.
"""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.formatting import (
    long_date,
    mobile_mask,
    money13,
    money14,
    month_period,
    order_number,
    phone_mask,
    title_case,
)
from ledgerloom.operators.aggregates import (
    DETAIL_VALUES,
    collapse_orders,
    invoice_action,
    invoice_groups,
    supplier_order_groups,
)
from ledgerloom.operators.joins import join_order_invoices, join_suppliers_by_name
from ledgerloom.operators.ranking import nth_row, top_rows
from ledgerloom.operators.routing import orders_in_period
from ledgerloom.schemas import REPORT_PERIOD
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import ProcurementTables

def rank_order() -> list:
    """Largest total first, ties by order number."""
    return [F.col("order_total").desc_nulls_last(), F.col("order_reference").asc_nulls_last()]


def joined_order_invoices(t: ProcurementTables) -> DataFrame:
    """Order, supplier, line and payment rows, unformatted and not deduplicated."""
    return join_order_invoices(t.order_summary, t.supplier_data, t.order_line_details, t.invoice_payment)


def order_details(t: ProcurementTables) -> DataFrame:
    """Distinct view rows over the eight formatted values, with the numeric total.

    Repeated order rows and payments equal in all eight values collapse into one
    row; ``joined_rows`` says how many joined rows each absorbed.
    """
    j = joined_order_invoices(t)
    formatted = j.select(
        order_number("order_ref").alias("order_reference"),
        F.col("order_date").alias("order_period"),
        title_case("supplier_name").alias("supplier_name"),
        money13("order_total_amount").alias("order_total_amount"),
        "order_status",
        "invoice_reference",
        "invoice_amount",
        "invoice_status",
        F.col("order_total_amount").alias("_total"),
    )
    return formatted.groupBy(*DETAIL_VALUES).agg(
        F.max("_total").alias("order_total"), F.count(F.lit(1)).alias("joined_rows")
    )


def purchase_order_details(t: ProcurementTables) -> DataFrame:
    """The details view, ordered by order number."""
    return order_details(t).select(*DETAIL_VALUES).orderBy(
        F.col("order_reference").asc_nulls_last(),
        F.col("invoice_reference").asc_nulls_first(),
        F.col("invoice_amount").asc_nulls_first(),
        F.col("invoice_status").asc_nulls_first(),
    )


def distinct_invoice_rows(t: ProcurementTables) -> DataFrame:
    """The join collapsed to distinct unformatted rows, with the rows each absorbs."""
    cols = [
        "order_ref",
        "order_date",
        "supplier_name",
        "order_total_amount",
        "order_status",
        "invoice_reference",
        "invoice_amount",
        "invoice_status",
    ]
    return joined_order_invoices(t).groupBy(*cols).agg(F.count(F.lit(1)).alias("joined_rows"))


def invoice_status_counts(details: DataFrame) -> DataFrame:
    return invoice_groups(details).select(
        "order_reference", "invoice_reference", "rows_total", "rows_paid", "rows_pending"
    )


def invoice_totals(details: DataFrame) -> DataFrame:
    return invoice_groups(details).select(
        "order_reference", "invoice_reference", F.col("invoice_total").cast("decimal(30,0)").alias("invoice_total")
    )


def invoice_actions(details: DataFrame) -> DataFrame:
    return invoice_groups(details).select("order_reference", "invoice_reference", invoice_action().alias("action"))


def invoice_summary_report(details: DataFrame) -> DataFrame:
    """Per order and invoice: month, supplier, order total and status, invoice total, action."""
    return format_invoice_summary(invoice_groups(details))


def format_invoice_summary(groups: DataFrame) -> DataFrame:
    return groups.select(
        "order_reference",
        month_period("order_period").alias("order_period"),
        "supplier_name",
        "order_total_amount",
        "order_status",
        "invoice_reference",
        money13("invoice_total").alias("invoice_total_amount"),
        invoice_action().alias("action"),
    )


def ranked_orders(details: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` largest orders that have payments, by total then order number."""
    return top_rows(collapse_orders(details), rank_order(), top).select(
        "position", "order_reference", "order_total", "supplier_name"
    )


def nth_highest_order(details: DataFrame, n: int = 2) -> DataFrame:
    """The order at position ``n`` by total (ties by order number), formatted; no row if too few.

    The order is picked first. Its number then filters the details, down to the scan of the orders,
    before its invoice references are gathered.
    """
    picked = nth_row(collapse_orders(details), rank_order(), n).select("order_reference").first()
    if picked is None:
        return format_order_with_invoices(details.where(F.lit(False)))
    return format_order_with_invoices(details.where(F.col("order_reference").eqNullSafe(F.lit(picked[0]))))


def format_order_with_invoices(details: DataFrame) -> DataFrame:
    """The order that all rows of ``details`` belong to, with its invoice references, formatted."""
    invoices = F.array_sort(F.collect_set("invoice_reference"))
    order = details.groupBy("order_reference").agg(
        F.max("order_period").alias("order_date"),
        F.max(F.upper("supplier_name")).alias("supplier_name"),
        F.max("order_total").alias("order_total"),
        F.max("order_status").alias("order_status"),
        F.when(F.size(invoices) > 0, F.array_join(invoices, "|")).alias("invoice_references"),
    )
    return order.select(
        "order_reference",
        long_date("order_date").alias("order_period"),
        "supplier_name",
        money13("order_total").alias("order_total_amount"),
        "order_status",
        "invoice_references",
    )


def details_with_suppliers(details: DataFrame, t: ProcurementTables) -> DataFrame:
    """Every details row paired with every supplier whose name matches ignoring case."""
    paired = join_suppliers_by_name(details, t.supplier_data)
    return paired.select(
        "order_reference",
        "order_period",
        "invoice_reference",
        "invoice_amount",
        "invoice_status",
        F.col("supplier_name").alias("details_supplier_name"),
        "supplier_id",
        "supp_contact_name",
    )


def supplier_groups(details: DataFrame, t: ProcurementTables) -> DataFrame:
    return supplier_order_groups(details, t.supplier_data)


def supplier_order_report(
    details: DataFrame,
    t: ProcurementTables,
    start: _dt.date = REPORT_PERIOD[0],
    end: _dt.date = REPORT_PERIOD[1],
) -> DataFrame:
    """Per supplier contact: masked numbers, orders and distinct-total spend in the period."""
    return format_supplier_report(supplier_order_groups(orders_in_period(details, start, end, "order_period"), t.supplier_data))


def format_supplier_report(groups: DataFrame) -> DataFrame:
    return groups.select(
        "supplier_name",
        F.col("supp_contact_name").alias("supplier_contact_name"),
        mobile_mask("supp_mobile_number").alias("supplier_contact1"),
        phone_mask("supp_phone_number").alias("supplier_contact2"),
        "total_orders",
        money14("distinct_total").alias("order_total_amount"),
    ).orderBy(
        F.col("total_orders").desc(),
        F.col("supplier_name").asc_nulls_first(),
        F.col("supplier_contact_name").asc_nulls_first(),
        F.col("supplier_contact1").asc_nulls_first(),
        F.col("supplier_contact2").asc_nulls_first(),
    )


def refresh_reports(t: ProcurementTables, store: TableStore) -> DataFrame:
    """Writes the details view once, derives the three reports from it, and publishes all four together.

    Returns each table's number of rows and a control total: the sum of the amounts behind its
    rows, before any formatting. The totals of the details and of the invoice summary are equal.
    """
    spark = store.spark
    run = store.begin()

    def work(name: str, df: DataFrame) -> DataFrame:
        path = f"{run.folder}/_work/{name}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    details = spark.read.parquet(run.write("purchase_order_details", order_details(t).drop("joined_rows"), mode="replace"))
    invoices = work("invoice_groups", invoice_groups(details).drop("_member"))
    second = work("second_order", nth_row(collapse_orders(details), rank_order(), 2))
    picked = second.select(F.col("order_reference").alias("_picked"))  # one row at most
    suppliers = work("supplier_groups", supplier_order_groups(orders_in_period(details, *REPORT_PERIOD, "order_period"), t.supplier_data))
    run.write("invoice_summary_report", format_invoice_summary(invoices), mode="replace")
    run.write("second_highest_order", format_order_with_invoices(details.join(F.broadcast(picked), F.col("order_reference").eqNullSafe(F.col("_picked")), "left_semi")), mode="replace")
    run.write("supplier_order_report", format_supplier_report(suppliers), mode="replace")
    run.commit()
    behind = {
        "purchase_order_details": (details, "invoice_amount"),
        "invoice_summary_report": (invoices, "invoice_total"),
        "second_highest_order": (second, "order_total"),
        "supplier_order_report": (suppliers, "distinct_total"),
    }
    totals = [
        rows.agg(F.count(F.lit(1)).alias("rows_written"), F.coalesce(F.sum(F.col(amount).cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)").alias("control_total"))
        .select(F.lit(name).alias("table_name"), "rows_written", "control_total")
        for name, (rows, amount) in behind.items()
    ]
    return functools.reduce(DataFrame.unionByName, totals)
