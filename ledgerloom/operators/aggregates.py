"""Aggregations over the purchase-order details rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DETAIL_VALUES = [
    "order_reference",
    "order_period",
    "supplier_name",
    "order_total_amount",
    "order_status",
    "invoice_reference",
    "invoice_amount",
    "invoice_status",
]

SUPPLIER_GROUP = ["supplier_name", "supp_contact_name", "supp_mobile_number", "supp_phone_number"]


def distinct_rows_with_counts(df: DataFrame, cols: list[str], count_col: str = "joined_rows") -> DataFrame:
    """Distinct rows over ``cols`` (NULLs group together) with how many rows each absorbs."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))


def invoice_member(df: DataFrame) -> Column:
    """Grouping discriminator that makes every NULL-reference row a group of its own.

    Details rows are distinct over their eight values, so the other values of a
    NULL-reference row identify it within its order.
    """
    others = [c for c in DETAIL_VALUES if c not in ("order_reference", "invoice_reference")]
    return F.when(F.col("invoice_reference").isNull(), F.struct(*[F.col(c) for c in others]))


def invoice_groups(details: DataFrame) -> DataFrame:
    """One row per (order_reference, invoice_reference) with counts, sums and the order's values.

    A single aggregate replaces the per-group probes: rows, paid rows, pending
    rows and the invoice sum come out of one partial-then-final aggregation.
    """
    return details.groupBy("order_reference", "invoice_reference", invoice_member(details).alias("_member")).agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(F.col("invoice_status") == "Paid").alias("rows_paid"),
        F.count_if(F.col("invoice_status") == "Pending").alias("rows_pending"),
        F.sum("invoice_amount").alias("invoice_total"),
        F.max("order_period").alias("order_period"),
        F.max("supplier_name").alias("supplier_name"),
        F.max("order_total_amount").alias("order_total_amount"),
        F.max("order_status").alias("order_status"),
    )


def invoice_action(rows_total: str = "rows_total", rows_paid: str = "rows_paid", rows_pending: str = "rows_pending") -> Column:
    """'OK' when every row is paid, else 'To follow up' when any is pending, else 'To verify'.

    A group with a NULL invoice reference is always 'OK'.
    """
    return (
        F.when(F.col("invoice_reference").isNull(), F.lit("OK"))
        .when(F.col(rows_paid) == F.col(rows_total), F.lit("OK"))
        .when(F.col(rows_pending) > 0, F.lit("To follow up"))
        .otherwise(F.lit("To verify"))
    )


def collapse_orders(details: DataFrame) -> DataFrame:
    """One row per order: largest date, upper-cased supplier, numeric total and status."""
    return details.groupBy("order_reference").agg(
        F.max("order_period").alias("order_date"),
        F.max(F.upper("supplier_name")).alias("supplier_name"),
        F.max("order_total").alias("order_total"),
        F.max("order_status").alias("order_status"),
        F.count(F.lit(1)).alias("invoice_rows"),
    )


def list_order_invoices(details: DataFrame, sep: str = "|") -> DataFrame:
    """Each order's distinct non-NULL invoice references, sorted by code point and joined.

    The set per order is bounded by the order's own lines and is built by a
    partial aggregate on the map side.
    """
    refs = details.groupBy("order_reference").agg(F.array_sort(F.collect_set("invoice_reference")).alias("_refs"))
    return refs.select(
        "order_reference",
        F.when(F.size("_refs") > 0, F.array_join("_refs", sep)).alias("invoice_references"),
        F.size("_refs").cast("bigint").alias("invoice_count"),
    )


def supplier_order_groups(details: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Orders and distinct-total spend per (details name, contact, mobile, phone).

    Suppliers join by upper-cased name, so every contact of a name gets all of
    that name's orders. Two distinct aggregates would make Catalyst ``Expand``
    every row; instead the rows are first reduced to one per (name, order), the
    supplier side to distinct keys, and two plain aggregates finish the job:
    orders are counted per distinct total, then counts and totals are summed.
    """
    orders = details.select("supplier_name", "order_reference", "order_total").distinct()
    keys = suppliers.select(
        F.upper("supplier_name").alias("_upper_name"),
        "supp_contact_name",
        "supp_mobile_number",
        "supp_phone_number",
    ).distinct()
    paired = orders.join(keys, F.upper(orders["supplier_name"]) == keys["_upper_name"], "inner")
    per_total = paired.groupBy(*SUPPLIER_GROUP, "order_total").agg(
        F.count_distinct("order_reference").alias("_orders")
    )
    return per_total.groupBy(*SUPPLIER_GROUP).agg(
        F.sum("_orders").cast("bigint").alias("total_orders"),
        F.sum("order_total").cast("decimal(30,0)").alias("distinct_total"),
    )
