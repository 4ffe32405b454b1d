"""What has been ordered but not invoiced yet, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.plans.diagnostics import distinct_orders
from ledgerloom.sources.tables import ProcurementTables


def ordered_lines(t: ProcurementTables) -> DataFrame:
    """Order lines that aren't cancelled, with their order's supplier and date and their first invoice date and invoiced amount."""
    lines = t.order_line_details.where(~F.col("order_status").eqNullSafe("Cancelled"))
    orders = distinct_orders(t.order_summary).select(F.col("order_ref").alias("order_parent_ref"), "supplier_id", "order_date")
    invoiced = t.invoice_payment.groupBy("order_line_id").agg(F.min("invoice_date").alias("invoice_date"), F.sum("invoice_amount").alias("invoiced_amount"))
    return (
        lines.select("order_line_id", "order_parent_ref", "order_line_amount")
        .join(orders, "order_parent_ref")
        .join(invoiced, "order_line_id", "left")
        .select("order_line_id", "supplier_id", "order_date", "invoice_date", "order_line_amount", "invoiced_amount")
    )


def open_commitments(t: ProcurementTables) -> DataFrame:
    """Lines and value per supplier that were ordered but not invoiced at each month's end.

    A line counts from the end of its order's month up to, but not including, the end of its first
    invoice's month. Lines are reduced to changes per supplier and month before running totals are
    taken, so no line is repeated for the months it stays open, and a supplier with very many
    lines has as few rows as any other. Months without a change repeat the last total, up to the
    latest month in which anything was ordered or invoiced.
    """
    latest = [df.agg(F.max(c)).first()[0] for df, c in ((t.order_summary, "order_date"), (t.invoice_payment, "invoice_date"))]
    last = F.trunc(F.lit(max((d for d in latest if d), default=None)).cast("date"), "month")
    placed, billed = F.trunc("order_date", "month"), F.trunc("invoice_date", "month")
    lines = ordered_lines(t).where(F.col("order_date").isNotNull() & (F.col("invoice_date").isNull() | (placed < billed)))
    amount = F.coalesce("order_line_amount", F.lit(0)).cast("decimal(30,0)")
    event = lambda month, sign: F.struct(month.alias("month"), F.lit(sign).alias("lines"), (amount * sign).cast("decimal(30,0)").alias("amount"))
    changes = (
        lines.select("supplier_id", F.explode(F.array(event(placed, 1), event(billed, -1))).alias("e"))
        .where("e.month IS NOT NULL")
        .groupBy("supplier_id", "e.month")
        .agg(F.sum("e.lines").alias("lines"), F.sum("e.amount").alias("amount"))
    )
    by_month = Window.partitionBy("supplier_id").orderBy("month")
    totals = changes.select(
        "supplier_id",
        "month",
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last).alias("until"),
        F.sum("lines").over(by_month).alias("open_lines"),
        F.sum("amount").over(by_month).cast("decimal(30,0)").alias("open_amount"),
    ).where("open_lines > 0")
    months = totals.withColumn("month", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    return months.select("supplier_id", F.last_day("month").alias("month_end"), "open_lines", "open_amount")
