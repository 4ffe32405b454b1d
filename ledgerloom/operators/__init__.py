"""Table-level operators built from Spark's DataFrame API."""

from ledgerloom.operators.aggregates import (
    collapse_orders,
    distinct_rows_with_counts,
    invoice_action,
    invoice_groups,
    list_order_invoices,
    supplier_order_groups,
)
from ledgerloom.operators.constraints import (
    check_domain,
    check_email,
    check_foreign_key,
    check_not_null,
    check_primary_key,
    check_width,
    validate_tables,
)
from ledgerloom.operators.dedup import keep_first
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.joins import (
    join_order_invoices,
    join_suppliers_by_name,
    missing_rows,
    resolve_order_line_ids,
    resolve_supplier_ids,
)
from ledgerloom.operators.ranking import nth_row, top_per_group, top_rows
from ledgerloom.operators.routing import header_rows, invoiced_rows, line_rows, orders_in_period, row_kind
from ledgerloom.operators.sketches import approx_distinct_by, approx_quantiles, heavy_hitters

__all__ = [
    "approx_distinct_by",
    "approx_quantiles",
    "check_domain",
    "check_email",
    "check_foreign_key",
    "check_not_null",
    "check_primary_key",
    "check_width",
    "collapse_orders",
    "connected_components",
    "distinct_rows_with_counts",
    "header_rows",
    "heavy_hitters",
    "invoice_action",
    "invoice_groups",
    "invoiced_rows",
    "join_order_invoices",
    "join_suppliers_by_name",
    "keep_first",
    "line_rows",
    "list_order_invoices",
    "missing_rows",
    "nth_row",
    "orders_in_period",
    "resolve_order_line_ids",
    "resolve_supplier_ids",
    "row_kind",
    "supplier_order_groups",
    "top_per_group",
    "top_rows",
    "validate_tables",
]
