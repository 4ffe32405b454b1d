"""Every query with cross-check SQL gives the same rows in Spark and in DuckDB.

The SQL is an independent formulation (windows and correlated subqueries where
the Spark jobs use aggregates, broadcast offsets and anti-joins), so agreement on
the sample tables and on the table copy with NULLs, repeated rows and repeated
keys checks both.
"""

from __future__ import annotations

import os

import pytest
from comparison import assert_same_rows, duck_query

from ledgerloom.plans import audit_sql as AS
from ledgerloom.plans import extraction_sql as XS
from ledgerloom.plans import jobs
from ledgerloom.plans import reports_sql as RS

CASES = {
    "scan_staging": (jobs.scan_staging_job, XS.SCAN_STAGING),
    "clean_contact_numbers": (jobs.clean_contact_numbers_job, XS.CLEAN_CONTACT_NUMBERS),
    "split_contact_numbers": (jobs.split_contact_numbers_job, XS.SPLIT_CONTACT_NUMBERS),
    "repair_line_amounts": (jobs.repair_line_amounts_job, XS.REPAIR_LINE_AMOUNTS),
    "repair_invoice_amounts": (jobs.repair_invoice_amounts_job, XS.REPAIR_INVOICE_AMOUNTS),
    "parse_amounts": (jobs.parse_amounts_job, XS.PARSE_AMOUNTS),
    "parse_dates": (jobs.parse_dates_job, XS.PARSE_DATES),
    "derive_parent_refs": (jobs.derive_parent_refs_job, XS.DERIVE_PARENT_REFS),
    "header_rows": (jobs.header_rows_job, XS.HEADER_ROWS),
    "line_rows": (jobs.line_rows_job, XS.LINE_ROWS),
    "invoiced_rows": (jobs.invoiced_rows_job, XS.INVOICED_ROWS),
    "extract_suppliers": (jobs.extract_suppliers_job, XS.EXTRACT_SUPPLIERS),
    "extract_orders": (jobs.extract_orders_job, XS.EXTRACT_ORDERS),
    "extract_order_lines": (jobs.extract_order_lines_job, XS.EXTRACT_ORDER_LINES),
    "extract_invoice_payments": (jobs.extract_invoice_payments_job, XS.EXTRACT_INVOICE_PAYMENTS),
    "assign_surrogate_ids": (jobs.assign_surrogate_ids_job, XS.ASSIGN_SURROGATE_IDS),
    "resolve_supplier_ids": (jobs.resolve_supplier_ids_job, XS.RESOLVE_SUPPLIER_IDS),
    "resolve_order_line_ids": (jobs.resolve_order_line_ids_job, XS.RESOLVE_ORDER_LINE_IDS),
    "missing_rows": (jobs.missing_rows_job, XS.MISSING_ROWS),
    "orphan_staging_lines": (jobs.orphan_staging_lines_job, XS.ORPHAN_STAGING_LINES),
    "dropped_repeat_invoices": (jobs.dropped_repeat_invoices_job, XS.DROPPED_REPEAT_INVOICES),
    "repeated_staging_keys": (jobs.repeated_staging_keys_job, XS.REPEATED_STAGING_KEYS),
    "supplier_name_variants": (jobs.supplier_name_variants_job, XS.SUPPLIER_NAME_VARIANTS),
    "late_staging_rows": (jobs.late_staging_rows_job, XS.LATE_STAGING_ROWS),
    "staging_violations": (jobs.staging_violations_job, XS.STAGING_VIOLATIONS),
    "approx_top_suppliers": (jobs.approx_top_suppliers_job, XS.APPROX_TOP_SUPPLIERS),
    "migrate_staging": (jobs.migrate_staging_job, XS.MIGRATE_STAGING),
    "migrate_staging_incremental": (jobs.migrate_staging_incremental_job, XS.MIGRATE_STAGING_INCREMENTAL),
    "migrate_staging_stream": (jobs.migrate_staging_stream_job, XS.MIGRATE_STAGING_STREAM),
    "staging_daily_counts_stream": (jobs.staging_daily_counts_stream_job, XS.STAGING_DAILY_COUNTS),
    "supplier_spend_stream": (jobs.supplier_spend_stream_job, XS.SUPPLIER_SPEND),
    "staging_violations_stream": (jobs.staging_violations_stream_job, XS.STAGING_VIOLATIONS),
    "quarantine_summary": (jobs.quarantine_summary_job, XS.QUARANTINE_SUMMARY),
    "invoice_payment_delays": (jobs.invoice_payment_delays_job, RS.INVOICE_PAYMENT_DELAYS),
    "duplicate_invoice_references": (jobs.duplicate_invoice_references_job, RS.DUPLICATE_INVOICE_REFERENCES),
    "join_order_invoices": (jobs.join_order_invoices_job, RS.JOIN_ORDER_INVOICES),
    "distinct_invoice_rows": (jobs.distinct_invoice_rows_job, RS.DISTINCT_INVOICE_ROWS),
    "purchase_order_details": (jobs.purchase_order_details_job, RS.PURCHASE_ORDER_DETAILS),
    "invoice_status_counts": (jobs.invoice_status_counts_job, RS.INVOICE_STATUS_COUNTS),
    "invoice_totals": (jobs.invoice_totals_job, RS.INVOICE_TOTALS),
    "invoice_actions": (jobs.invoice_actions_job, RS.INVOICE_ACTIONS),
    "invoice_summary_report": (jobs.invoice_summary_report_job, RS.INVOICE_SUMMARY_REPORT),
    "export_report_csv": (jobs.export_report_csv_job, RS.EXPORT_REPORT_CSV),
    "collapse_orders": (jobs.collapse_orders_job, RS.COLLAPSE_ORDERS),
    "list_order_invoices": (jobs.list_order_invoices_job, RS.LIST_ORDER_INVOICES),
    "rank_orders": (jobs.rank_orders_job, RS.RANK_ORDERS),
    "second_highest_order": (jobs.second_highest_order_job, RS.SECOND_HIGHEST_ORDER),
    "join_suppliers_by_name": (jobs.join_suppliers_by_name_job, RS.JOIN_SUPPLIERS_BY_NAME),
    "supplier_order_counts": (jobs.supplier_order_counts_job, RS.SUPPLIER_ORDER_COUNTS),
    "supplier_order_totals": (jobs.supplier_order_totals_job, RS.SUPPLIER_ORDER_TOTALS),
    "supplier_order_report": (jobs.supplier_order_report_job, RS.SUPPLIER_ORDER_REPORT),
    "orders_in_period": (jobs.orders_in_period_job, RS.ORDERS_IN_PERIOD),
    "order_numbers": (jobs.order_numbers_job, RS.ORDER_NUMBERS),
    "case_supplier_names": (jobs.case_supplier_names_job, RS.CASE_SUPPLIER_NAMES),
    "format_amounts": (jobs.format_amounts_job, RS.FORMAT_AMOUNTS),
    "format_periods": (jobs.format_periods_job, RS.FORMAT_PERIODS),
    "format_contact_numbers": (jobs.format_contact_numbers_job, RS.FORMAT_CONTACT_NUMBERS),
    "uninvoiced_orders": (jobs.uninvoiced_orders_job, RS.UNINVOICED_ORDERS),
    "order_total_mismatches": (jobs.order_total_mismatches_job, RS.ORDER_TOTAL_MISMATCHES),
    "pending_invoices": (jobs.pending_invoices_job, RS.PENDING_INVOICES),
    "partial_payments": (jobs.partial_payments_job, RS.PARTIAL_PAYMENTS),
    "supplier_monthly_spend": (jobs.supplier_monthly_spend_job, RS.SUPPLIER_MONTHLY_SPEND),
    "top_orders_per_supplier": (jobs.top_orders_per_supplier_job, RS.TOP_ORDERS_PER_SUPPLIER),
    "supplier_period_summary": (jobs.supplier_period_summary_job, RS.SUPPLIER_PERIOD_SUMMARY),
    "check_not_null": (jobs.check_not_null_job, RS.CHECK_NOT_NULL),
    "check_domain": (jobs.check_domain_job, RS.CHECK_DOMAIN),
    "check_email": (jobs.check_email_job, RS.CHECK_EMAIL),
    "check_primary_key": (jobs.check_primary_key_job, RS.CHECK_PRIMARY_KEY),
    "check_foreign_key": (jobs.check_foreign_key_job, RS.CHECK_FOREIGN_KEY),
    "check_width": (jobs.check_width_job, RS.CHECK_WIDTH),
    "open_commitments": (jobs.open_commitments_job, AS.OPEN_COMMITMENTS),
    "possible_double_billing": (jobs.possible_double_billing_job, AS.POSSIBLE_DOUBLE_BILLING),
    "load_reconciliation": (jobs.load_reconciliation_job, AS.LOAD_RECONCILIATION),
    "invoice_allocation": (jobs.invoice_allocation_job, AS.INVOICE_ALLOCATION),
    "enforce_schema": (jobs.enforce_schema_job, AS.ENFORCE_SCHEMA),
    "supplier_history": (jobs.supplier_history_job, AS.SUPPLIER_HISTORY),
    "profile_staging": (jobs.profile_staging_job, AS.PROFILE_STAGING),
    "refresh_reports": (jobs.refresh_reports_job, AS.REFRESH_REPORTS),
    "load_late_invoices": (jobs.load_late_invoices_job, AS.LOAD_LATE_INVOICES),
    "validate_normalized_tables": (jobs.validate_normalized_tables_job, RS.VALIDATE_NORMALIZED_TABLES),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), duck_query(data_dir, sql), f"{name} on {folder}")
