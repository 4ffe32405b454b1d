"""An item catalogue from free order line descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.diagnostics import distinct_orders
from ledgerloom.sources.tables import ProcurementTables


def items_of(descriptions: DataFrame, least_items: int = 5) -> DataFrame:
    """(description, item) for each folded text in ``descriptions``, a table of different ones.

    Suppliers add words such as "heavy duty" or "- batch 2" to an item's name. No list of them is
    needed: an ending is such an addition if it follows at least ``least_items`` different texts
    that are also ordered on their own. The item is what stays without it, or the text itself.
    Of several possible items the shortest counts.
    """
    words = F.split("description", " ")
    cuts = F.transform(
        F.when(F.size(words) > 1, F.sequence(F.lit(1), F.size(words) - 1)),
        lambda n: F.struct(F.array_join(F.slice(words, F.lit(1), n), " ").alias("item"), F.array_join(F.slice(words, n + 1, F.size(words)), " ").alias("ending")),
    )
    parts = descriptions.select("description", F.explode(cuts).alias("cut")).select("description", "cut.*")
    known = parts.join(descriptions.select(F.col("description").alias("item")), "item")
    additions = known.groupBy("ending").agg(F.count(F.lit(1)).alias("items")).where(F.col("items") >= least_items)
    shortened = known.join(additions, "ending").groupBy("description").agg(F.min_by("item", F.length("item")).alias("item"))
    return descriptions.join(shortened, "description", "left").select("description", F.coalesce("item", "description").alias("item"))


def item_catalogue(t: ProcurementTables, least_items: int = 5) -> DataFrame:
    """What each supplier charges for each item, over all order lines with a known order.

    Descriptions count as equal up to case and white space. Amounts are those of whole order lines:
    the smallest, the median (within one percent of rank), the largest and the latest by order date.
    """
    folded = F.upper(F.trim(F.regexp_replace("order_description", r"(?U)\s+", " ")))
    lines = t.order_line_details.where("order_description IS NOT NULL").select("order_line_id", "order_parent_ref", folded.alias("description"), "order_line_amount")
    items = items_of(lines.select("description").distinct(), least_items)
    orders = distinct_orders(t.order_summary).select(F.col("order_ref").alias("order_parent_ref"), "supplier_id", "order_date")
    amount = F.col("order_line_amount")
    latest = F.when(amount.isNotNull(), F.struct("order_date", "order_line_id"))
    return (
        lines.join(orders, "order_parent_ref")
        .join(items, "description")
        .groupBy("item", "supplier_id")
        .agg(
            F.count(F.lit(1)).alias("order_lines"),
            F.count_distinct("description").alias("descriptions"),
            F.min(amount).alias("lowest_amount"),
            F.percentile_approx(amount, 0.5, 100).alias("median_amount"),
            F.max(amount).alias("highest_amount"),
            F.max_by(amount, latest).alias("latest_amount"),
        )
    )
