"""Physical plans: no Python UDFs, no cartesian products, limits and filters where they belong."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerloom.plans import jobs


def formatted(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

JOBS = [
    "staging_violations_job",
    "extract_invoice_payments_job",
    "purchase_order_details_job",
    "invoice_summary_report_job",
    "second_highest_order_job",
    "supplier_order_report_job",
    "validate_normalized_tables_job",
    "late_staging_rows_job",
    "dropped_repeat_invoices_job",
    "top_orders_per_supplier_job",
    "supplier_entity_resolution_job",
]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_or_cartesian_product(spark, sf0001, name):
    plan = formatted(getattr(jobs, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans a {op}"


def test_top_orders_per_supplier_limits_before_the_shuffle(spark, sf0001):
    plan = formatted(jobs.top_orders_per_supplier_job(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_period_filter_reaches_the_scan(spark, sf0001):
    plan = formatted(jobs.orders_in_period_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2022-01-01)" in plan


def test_supplier_report_needs_no_expand(spark, sf0001):
    plan = formatted(jobs.supplier_order_counts_job(spark, sf0001))
    assert "Expand" not in plan


def test_scans_read_only_the_columns_they_need(spark, sf0001):
    plan = formatted(jobs.format_contact_numbers_job(spark, sf0001))
    assert "ReadSchema: struct<supplier_id:bigint,supp_mobile_number:string,supp_phone_number:string>" in plan
