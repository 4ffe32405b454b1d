"""Audits over orders and payments: double billing, what invoices cover, and extract against tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.plans.diagnostics import distinct_orders
from ledgerloom.plans.extraction import kept_headers, kept_lines
from ledgerloom.sources.tables import ProcurementTables


def possible_double_billing(t: ProcurementTables, days: int = 30) -> DataFrame:
    """Items that one supplier billed at the same amount on several orders within a short time.

    Payments of one supplier, item and amount belong together if at most ``days`` lie between one
    and the next. Chains are found among the distinct dates of each key, so an item billed a
    million times has no more rows than there are days.
    """
    orders = distinct_orders(t.order_summary).select(F.col("order_ref").alias("order_parent_ref"), "supplier_id")
    lines = t.order_line_details.select("order_line_id", "order_parent_ref", F.upper(F.trim("order_description")).alias("item"))
    key = ["supplier_id", "item", "invoice_amount"]
    billed = (
        t.invoice_payment.select("order_line_id", "invoice_amount", "invoice_date")
        .join(lines, "order_line_id")
        .join(orders, "order_parent_ref")
        .dropna(subset=[*key, "invoice_date"])
        .groupBy(*key, "invoice_date", "order_parent_ref")
        .agg(F.count(F.lit(1)).alias("payments"))
    )
    by_date = Window.partitionBy(*key).orderBy("invoice_date")
    gap = F.datediff("invoice_date", F.lag("invoice_date").over(by_date))
    chains = (
        billed.select(*key, "invoice_date").distinct()
        .withColumn("start", F.when(gap.isNull() | (gap > days), F.col("invoice_date")))
        .withColumn("first_date", F.last("start", ignorenulls=True).over(by_date))
        .drop("start")
    )
    per_order = billed.join(chains, [*key, "invoice_date"]).groupBy(*key, "first_date", "order_parent_ref").agg(
        F.max("invoice_date").alias("last_date"), F.sum("payments").alias("payments")
    )
    return (
        per_order.groupBy(*key, "first_date")
        .agg(F.max("last_date").alias("last_date"), F.sum("payments").alias("payments"), F.count(F.lit(1)).alias("orders"))
        .where("orders > 1")
    )


def load_reconciliation(prep: DataFrame, t: ProcurementTables) -> DataFrame:
    """Compares the extract with the loaded tables, order by order.

    Each side is first reduced to one row per order for its header and one for its lines. A single
    aggregate then lays the four rows side by side, which takes the place of three outer joins and
    keeps orders that only one side has.
    """
    money = "decimal(30,0)"
    total = lambda amount: F.sum(amount).cast(money)
    staged_lines = kept_lines(prep).groupBy(F.col("order_parent_ref").alias("order_ref")).agg(
        F.count(F.lit(1)).alias("lines"),
        total("line_amount").alias("line_total"),
        total(F.when(F.col("invoice_reference").isNotNull(), F.col("invoice_amount_value"))).alias("invoiced"),
    )
    paid = t.invoice_payment.groupBy("order_line_id").agg(total("invoice_amount").alias("paid"))
    loaded_lines = t.order_line_details.join(paid, "order_line_id", "left").groupBy(F.col("order_parent_ref").alias("order_ref")).agg(
        F.count(F.lit(1)).alias("lines"), total("order_line_amount").alias("line_total"), total("paid").alias("invoiced")
    )
    header = lambda date, amount: F.struct(F.col(date).alias("date"), "order_status", F.col(amount).alias("total"))
    staged = kept_headers(prep).select("order_ref", header("order_date_value", "order_total").alias("header"))
    loaded = distinct_orders(t.order_summary).select("order_ref", header("order_date", "order_total_amount").alias("header"))
    sides = [
        rows.withColumn("side", F.lit(side))
        for side, parts in (("staged", (staged, staged_lines)), ("loaded", (loaded, loaded_lines)))
        for rows in parts
    ]
    together = sides[0]
    for rows in sides[1:]:
        together = together.unionByName(rows, allowMissingColumns=True)
    of = lambda side, value: F.when(F.col("side") == side, F.col(value))
    joined = together.groupBy("order_ref").agg(
        *[F.max(of(side, "header")).alias(f"{side}_header") for side in ("staged", "loaded")],
        *[
            F.coalesce(F.sum(of(side, value)), F.lit(0)).cast(kind).alias(f"{side}_{value}")
            for value, kind in (("lines", "long"), ("line_total", money), ("invoiced", money))
            for side in ("staged", "loaded")
        ],
    )
    pairs = ["header", "lines", "line_total", "invoiced"]
    equal = F.lit(True)
    for value in pairs:
        equal = equal & F.col(f"staged_{value}").eqNullSafe(F.col(f"loaded_{value}"))
    outcome = (
        F.when(F.col("loaded_header").isNull(), "not_loaded").when(F.col("staged_header").isNull(), "not_staged").when(equal, "equal").otherwise("different")
    )
    return joined.where("staged_header IS NOT NULL OR loaded_header IS NOT NULL").select(
        "order_ref",
        outcome.alias("outcome"),
        F.col("staged_header.total").alias("staged_total"),
        F.col("loaded_header.total").alias("loaded_total"),
        *[f"{side}_{value}" for value in pairs[1:] for side in ("staged", "loaded")],
    )


def invoice_allocation(t: ProcurementTables) -> DataFrame:
    """Spreads each order's payments, oldest first, over its lines.

    Payments and lines of an order are laid end to end on two scales from 0. Between two
    neighbouring ends on either scale lies one amount, of the payment and the line that reach over
    it. So the work grows with the number of ends, not with payments times lines. What one scale
    has left over is a rest: a payment without a line or a line without a payment.
    """

    def ends(rows: DataFrame, amount: str, order: list[str], key: str) -> DataFrame:
        so_far = Window.partitionBy("order_parent_ref").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        reach = F.sum(F.col(amount).cast("decimal(38,0)")).over(so_far)
        return rows.where(F.col(amount) > 0).select("order_parent_ref", reach.alias("reach"), F.col(key))

    lines = t.order_line_details.select("order_line_id", "order_parent_ref", "order_status", "order_line_amount")
    paid = t.invoice_payment.select("payment_id", "order_line_id", "invoice_date", "invoice_amount").join(lines.select("order_line_id", "order_parent_ref"), "order_line_id")
    filled = ends(lines.where(~F.col("order_status").eqNullSafe("Cancelled")), "order_line_amount", ["order_line_id"], "order_line_id")
    both = ends(paid, "invoice_amount", ["invoice_date", "payment_id"], "payment_id").unionByName(filled, allowMissingColumns=True)

    backwards = Window.partitionBy("order_parent_ref").orderBy(F.desc("reach"))
    # From the far end inwards: the last one seen is the one that reaches over this place. Equal ends count as seen.
    seen = backwards.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    covering: list[Column] = [F.last(key, ignorenulls=True).over(seen).alias(key) for key in ("payment_id", "order_line_id")]
    amount = F.col("reach") - F.lead("reach", 1).over(backwards)
    pieces = both.select("order_parent_ref", *covering, F.coalesce(amount, F.col("reach")).cast("decimal(20,0)").alias("amount"))
    return pieces.where("amount > 0").select(F.col("order_parent_ref").alias("order_ref"), "payment_id", "order_line_id", "amount")
