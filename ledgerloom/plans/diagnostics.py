"""Checks and summaries over the loaded tables that the reports rely on.

Order rows that share an ``order_ref`` are copies, so most jobs first keep one
row per order; that is a partial aggregate, cheap even for a hot supplier.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.formatting import (
    long_date,
    mobile_mask,
    money13,
    money14,
    month_period,
    month_start,
    order_number,
    phone_mask,
    title_case,
)
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.ids import running_max_before
from ledgerloom.operators.ranking import top_per_group
from ledgerloom.operators.routing import orders_in_period
from ledgerloom.operators.sketches import approx_distinct_by, approx_quantiles
from ledgerloom.schemas import REPORT_PERIOD
from ledgerloom.sources.tables import ProcurementTables

def _zero_total():
    return F.lit(0).cast("decimal(30,0)")


def distinct_orders(order_summary: DataFrame) -> DataFrame:
    """One row per order_ref (repeated rows are copies of each other)."""
    return order_summary.dropDuplicates(["order_ref"])


def order_numbers(order_summary: DataFrame) -> DataFrame:
    return order_summary.select("order_ref").distinct().select("order_ref", order_number("order_ref").alias("order_reference"))


def case_supplier_names(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(
        "supplier_id", title_case("supplier_name").alias("title_name"), F.upper("supplier_name").alias("upper_name")
    )


def format_amounts(order_summary: DataFrame) -> DataFrame:
    return (
        order_summary.select("order_ref", "order_total_amount")
        .distinct()
        .select("order_ref", money13("order_total_amount").alias("money13"), money14("order_total_amount").alias("money14"))
    )


def format_periods(order_summary: DataFrame) -> DataFrame:
    return (
        order_summary.select("order_ref", "order_date")
        .distinct()
        .select(
            "order_ref",
            "order_date",
            month_period("order_date").alias("month_period"),
            long_date("order_date").alias("long_date"),
        )
    )


def format_contact_numbers(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(
        "supplier_id",
        mobile_mask("supp_mobile_number").alias("contact1"),
        phone_mask("supp_phone_number").alias("contact2"),
    )


def uninvoiced_orders(t: ProcurementTables) -> DataFrame:
    """Orders none of whose lines has a payment, with their line and cancelled-line counts."""
    lines = t.order_line_details.select("order_line_id", "order_parent_ref", "order_status")
    paid_parents = (
        lines.join(t.invoice_payment.select("order_line_id"), "order_line_id", "left_semi")
        .select(F.col("order_parent_ref").alias("order_ref"))
        .distinct()
    )
    counts = lines.groupBy(F.col("order_parent_ref").alias("order_ref")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("order_status") == "Cancelled").alias("cancelled_lines"),
    )
    orders = distinct_orders(t.order_summary).join(paid_parents, "order_ref", "left_anti")
    return orders.join(counts, "order_ref", "left").select(
        "order_ref",
        "order_date",
        "supplier_id",
        "order_total_amount",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("cancelled_lines", F.lit(0)).cast("bigint").alias("cancelled_lines"),
    )


def order_total_mismatches(t: ProcurementTables) -> DataFrame:
    """Orders whose header total differs from the sum of their lines (0 when they have none)."""
    sums = t.order_line_details.groupBy(F.col("order_parent_ref").alias("order_ref")).agg(
        F.sum("order_line_amount").alias("_line_total"), F.count(F.lit(1)).alias("_line_count")
    )
    joined = distinct_orders(t.order_summary).join(sums, "order_ref", "left")
    line_total = F.coalesce(F.col("_line_total"), _zero_total()).cast("decimal(30,0)")
    return (
        joined.select(
            "order_ref",
            "supplier_id",
            "order_total_amount",
            line_total.alias("line_total"),
            F.coalesce("_line_count", F.lit(0)).cast("bigint").alias("line_count"),
        )
        .withColumn("difference", (F.col("order_total_amount") - F.col("line_total")).cast("decimal(31,0)"))
        .where(F.col("order_total_amount") != F.col("line_total"))
    )


def pending_invoices(t: ProcurementTables) -> DataFrame:
    """Pending payments with their line's order, the order's supplier and the hold reason."""
    pending = t.invoice_payment.where(F.col("invoice_status") == "Pending")
    lines = t.order_line_details.select("order_line_id", "order_parent_ref", "order_line_amount")
    orders = distinct_orders(t.order_summary).select(
        F.col("order_ref").alias("order_parent_ref"), "supplier_id"
    )
    return (
        pending.join(lines, "order_line_id", "left")
        .join(orders, "order_parent_ref", "left")
        .select(
            "payment_id",
            "invoice_reference",
            F.col("order_parent_ref").alias("order_ref"),
            "supplier_id",
            "invoice_date",
            "order_line_amount",
            "invoice_amount",
            "invoice_hold_reason",
        )
    )


def partial_payments(t: ProcurementTables) -> DataFrame:
    """Payments below the amount of the line they pay."""
    lines = t.order_line_details.select("order_line_id", "order_ref", "order_line_amount")
    return (
        t.invoice_payment.select("payment_id", "invoice_reference", "order_line_id", "invoice_amount")
        .join(lines, "order_line_id", "inner")
        .where(F.col("invoice_amount") < F.col("order_line_amount"))
        .select(
            "payment_id",
            "invoice_reference",
            "order_line_id",
            "order_ref",
            "order_line_amount",
            "invoice_amount",
            (F.col("order_line_amount") - F.col("invoice_amount")).cast("decimal(21,0)").alias("unpaid"),
        )
    )


def duplicate_invoice_references(t: ProcurementTables) -> DataFrame:
    """Invoice references paid on lines of more than one order, a sign of mis-keyed invoices.

    Two plain aggregates: payments per (reference, order), then orders and
    payments per reference, so no distinct aggregate is needed.
    """
    lines = t.order_line_details.select("order_line_id", "order_parent_ref")
    per_order = (
        t.invoice_payment.where(F.col("invoice_reference").isNotNull())
        .select("invoice_reference", "order_line_id")
        .join(lines, "order_line_id")
        .groupBy("invoice_reference", "order_parent_ref")
        .agg(F.count(F.lit(1)).alias("_payments"))
    )
    return (
        per_order.groupBy("invoice_reference")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("_payments").cast("bigint").alias("payments"))
        .where(F.col("orders") > 1)
    )


def invoice_payment_delays(t: ProcurementTables) -> DataFrame:
    """Days from order date to invoice date per supplier and order month, over payments
    whose line and order are loaded (each order once)."""
    lines = t.order_line_details.select("order_line_id", "order_parent_ref")
    orders = distinct_orders(t.order_summary).select(
        F.col("order_ref").alias("order_parent_ref"), "supplier_id", "order_date"
    )
    days = (
        t.invoice_payment.select("order_line_id", "invoice_date")
        .join(lines, "order_line_id")
        .join(orders, "order_parent_ref")
        .where(F.col("invoice_date").isNotNull() & F.col("order_date").isNotNull())
        .select("supplier_id", month_start("order_date").alias("order_month"),
                F.datediff("invoice_date", "order_date").alias("days"))
    )
    return days.groupBy("supplier_id", "order_month").agg(
        F.count(F.lit(1)).alias("payments"),
        F.avg("days").alias("avg_days"),
        F.max("days").alias("max_days"),
    )


def supplier_monthly_spend(order_summary: DataFrame) -> DataFrame:
    """Orders and amount per supplier and month over all orders, each order once."""
    return (
        distinct_orders(order_summary)
        .groupBy("supplier_id", month_start("order_date").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("order_total_amount").cast("decimal(30,0)").alias("total"),
        )
    )


def top_orders_per_supplier(order_summary: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest orders of every supplier, ties by order_ref."""
    order = [F.col("order_total_amount").desc_nulls_last(), F.col("order_ref").asc()]
    return top_per_group(distinct_orders(order_summary), ["supplier_id"], order, k).select(
        "supplier_id", "position", "order_ref", "order_date", "order_total_amount"
    )


def supplier_period_summary(
    t: ProcurementTables, start: _dt.date = REPORT_PERIOD[0], end: _dt.date = REPORT_PERIOD[1]
) -> DataFrame:
    """Every supplier with its orders and amount in the period (0 when none)."""
    per_supplier = (
        distinct_orders(orders_in_period(t.order_summary, start, end))
        .groupBy("supplier_id")
        .agg(F.count(F.lit(1)).alias("_orders"), F.sum("order_total_amount").alias("_total"))
    )
    return t.supplier_data.join(per_supplier, "supplier_id", "left").select(
        "supplier_id",
        "supplier_name",
        "supp_contact_name",
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("_total").cast("decimal(30,0)"), _zero_total()).alias("order_total_amount"),
    )


def approx_distinct_suppliers_by_month(order_summary: DataFrame, rsd: float = 0.01) -> DataFrame:
    by_month = order_summary.select(month_start("order_date").alias("order_month"), "supplier_id")
    return approx_distinct_by(by_month, ["order_month"], "supplier_id", rsd).select(
        "order_month", F.col("estimate").alias("suppliers_estimate")
    )


def approx_order_total_quantiles(order_summary: DataFrame, probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    q = approx_quantiles(distinct_orders(order_summary.select("order_ref", "order_total_amount")), "order_total_amount", probabilities)
    return q.select(F.col("percentile").cast("double"), F.col("value").cast("decimal(20,0)").alias("order_total"))


def late_rows(stg: DataFrame, hours: int = 24, bounds: list | None = None) -> DataFrame:
    """Rows written more than ``hours`` before the latest earlier-arrived row (by src_seq)."""
    marked = running_max_before(
        stg.select("src_seq", "order_ref", "extracted_at"), "src_seq", "extracted_at", "watermark_at", bounds
    )
    late = marked.where(F.col("watermark_at") > F.col("extracted_at") + F.make_dt_interval(hours=F.lit(hours)))
    return late.select(
        "src_seq",
        "order_ref",
        "extracted_at",
        "watermark_at",
        F.expr("timestampdiff(SECOND, extracted_at, watermark_at)").cast("bigint").alias("lateness_seconds"),
    )



def supplier_link_keys(suppliers: DataFrame) -> DataFrame:
    """(supplier_id, key) for every key a supplier row can share with another.

    Keys: the folded name (trimmed, upper-cased), the folded email (trimmed,
    lower-cased), and the digits of each number when there are at least 7.
    """
    def trimmed(c: str):
        return F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")

    def digits(c: str):
        return F.regexp_replace(F.col(c), "[^0-9]", "")

    keys = F.array(
        F.when(F.col("supplier_name").isNotNull(), F.concat(F.lit("name:"), F.upper(trimmed("supplier_name")))),
        F.when(F.col("supp_email").isNotNull(), F.concat(F.lit("email:"), F.lower(trimmed("supp_email")))),
        F.when(F.length(digits("supp_mobile_number")) >= 7, F.concat(F.lit("number:"), digits("supp_mobile_number"))),
        F.when(F.length(digits("supp_phone_number")) >= 7, F.concat(F.lit("number:"), digits("supp_phone_number"))),
    )
    return (
        suppliers.select("supplier_id", F.explode(keys).alias("key"))
        .where(F.col("key").isNotNull() & F.col("supplier_id").isNotNull())
    )


def supplier_entity_resolution(suppliers: DataFrame) -> DataFrame:
    """Groups of supplier rows linked, directly or through chains, by a shared key.

    Returns every row with its cluster (the smallest supplier_id of its group)
    and the group's size; a row without links is a group of one.
    """
    labels = connected_components(supplier_link_keys(suppliers), "supplier_id", "key")
    ids = suppliers.select("supplier_id").where(F.col("supplier_id").isNotNull())
    clustered = ids.join(labels.withColumnRenamed("node", "supplier_id"), "supplier_id", "left").select(
        "supplier_id", F.coalesce("label", "supplier_id").alias("cluster_id")
    )
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "cluster_id").select("supplier_id", "cluster_id", "cluster_size")
