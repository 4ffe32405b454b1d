"""The details view and the reports on hand-made normalized tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import line_row, order_row, payment_row, supplier_row, tables
from pyspark.sql import functions as F

from ledgerloom.operators.aggregates import collapse_orders, list_order_invoices
from ledgerloom.plans import reports as R


def test_equal_payments_collapse_in_the_view(spark):
    t = tables(
        spark,
        suppliers=[supplier_row(1)],
        orders=[order_row(1, 1, 1000)],
        lines=[line_row(1, 1, 1, 500), line_row(2, 1, 2, 500)],
        payments=[payment_row(1, 1, "INV_1", 500), payment_row(2, 2, "INV_1", 500)],
    )
    details = R.order_details(t)
    assert details.count() == 1
    report = R.invoice_summary_report(details).collect()
    assert [(r["invoice_total_amount"], r["action"]) for r in report] == [("       500.00", "OK")]
    counted = R.distinct_invoice_rows(t).first()
    assert counted["joined_rows"] == 2


def test_orders_without_payments_vanish(spark):
    t = tables(
        spark,
        suppliers=[supplier_row(1)],
        orders=[order_row(1, 1, 5000), order_row(2, 1, 100)],
        lines=[line_row(1, 1, 1, 5000), line_row(2, 2, 1, 100)],
        payments=[payment_row(1, 2, "INV_2", 100)],
    )
    details = R.order_details(t)
    assert [r["order_reference"] for r in details.collect()] == [2]
    assert R.ranked_orders(details).count() == 1
    assert R.nth_highest_order(details, 2).count() == 0


def test_actions(spark):
    t = tables(
        spark,
        suppliers=[supplier_row(1)],
        orders=[order_row(1, 1, 1000)],
        lines=[line_row(i, 1, i, 100 + i) for i in range(1, 8)],
        payments=[
            payment_row(1, 1, "A", 101),
            payment_row(2, 2, "A", 102),
            payment_row(3, 3, "B", 103),
            payment_row(4, 4, "B", 104, status="Pending"),
            payment_row(5, 5, "C", 105),
            payment_row(6, 6, "C", 106, status="paid"),
            payment_row(7, 7, None, 107, status="Pending"),
        ],
    )
    actions = {r["invoice_reference"]: r["action"] for r in R.invoice_actions(R.order_details(t)).collect()}
    assert actions == {"A": "OK", "B": "To follow up", "C": "To verify", None: "OK"}


def test_null_invoice_rows_are_groups_of_their_own(spark):
    t = tables(
        spark,
        suppliers=[supplier_row(1)],
        orders=[order_row(1, 1, 1000)],
        lines=[line_row(1, 1, 1, 100), line_row(2, 1, 2, 200)],
        payments=[payment_row(1, 1, None, 100), payment_row(2, 2, None, 200)],
    )
    counts = R.invoice_status_counts(R.order_details(t)).collect()
    assert sorted(r["rows_total"] for r in counts) == [1, 1]


def test_equal_totals_sum_once_and_shared_names_repeat(spark):
    t = tables(
        spark,
        suppliers=[supplier_row(1), supplier_row(2, contact="Ben Test", mobile="59990000", phone=None)],
        orders=[order_row(1, 1, 1000), order_row(2, 1, 1000)],
        lines=[line_row(1, 1, 1, 1000), line_row(2, 2, 1, 1000)],
        payments=[payment_row(1, 1, "I1", 1000), payment_row(2, 2, "I2", 1000)],
    )
    report = R.supplier_order_report(R.order_details(t), t).collect()
    got = sorted((r["supplier_contact_name"], r["supplier_contact1"], r["supplier_contact2"], r["total_orders"], r["order_total_amount"]) for r in report)
    assert got == [
        ("Ana Test", "5123-0000", "212-3000", 2, "      1,000.00"),
        ("Ben Test", "5999-0000", None, 2, "      1,000.00"),
    ]


def test_ties_rank_by_order_number(spark):
    t = tables(
        spark,
        suppliers=[supplier_row(1, name="o'neil-smith co.ltd")],
        orders=[order_row(1, 1, 900), order_row(2, 1, 900), order_row(3, 1, 100)],
        lines=[line_row(i, i, 1, 10) for i in (1, 2, 3)],
        payments=[payment_row(i, i, f"INV_{i}", 10) for i in (1, 2, 3)],
    )
    details = R.order_details(t)
    second = R.nth_highest_order(details, 2).first()
    assert second["order_reference"] == 2
    assert second["supplier_name"] == "O'NEIL-SMITH CO.LTD"
    assert second["order_period"] == "January 3, 2022"
    assert second["order_total_amount"] == "       900.00"
    assert second["invoice_references"] == "INV_2"
    ranked = R.ranked_orders(details).orderBy("position").collect()
    assert [(r["position"], r["order_reference"]) for r in ranked] == [(1, 1), (2, 2), (3, 3)]
    assert {r["supplier_name"] for r in details.collect()} == {"O'Neil-Smith Co.Ltd"}


def test_period_bounds(spark):
    t = tables(
        spark,
        suppliers=[supplier_row(1)],
        orders=[order_row(1, 1, 10, date=dt.date(2022, 8, 31)), order_row(2, 1, 20, date=dt.date(2022, 9, 1))],
        lines=[line_row(1, 1, 1, 10), line_row(2, 2, 1, 20)],
        payments=[payment_row(1, 1, "I1", 10), payment_row(2, 2, "I2", 20)],
    )
    report = R.supplier_order_report(R.order_details(t), t).collect()
    assert [(r["total_orders"], r["order_total_amount"]) for r in report] == [(1, "         10.00")]


def test_repeated_order_rows_double_the_join_only(spark):
    t = tables(
        spark,
        suppliers=[supplier_row(1)],
        orders=[order_row(1, 1, 300), order_row(1, 1, 300)],
        lines=[line_row(1, 1, 1, 300)],
        payments=[payment_row(1, 1, "I1", 300)],
    )
    assert R.joined_order_invoices(t).count() == 2
    assert R.order_details(t).count() == 1
    c = collapse_orders(R.order_details(t)).first()
    assert (c["order_total"], c["invoice_rows"]) == (Decimal(300), 1)


def test_invoice_lists_sorted_by_code_point(spark):
    t = tables(
        spark,
        suppliers=[supplier_row(1)],
        orders=[order_row(1, 1, 300)],
        lines=[line_row(i, 1, i, 100) for i in (1, 2, 3, 4)],
        payments=[
            payment_row(1, 1, "INV_b", 100),
            payment_row(2, 2, "INV_B", 100),
            payment_row(3, 3, "INV_b", 100, status="Pending"),
            payment_row(4, 4, None, 100),
        ],
    )
    row = list_order_invoices(R.order_details(t)).first()
    assert (row["invoice_references"], row["invoice_count"]) == ("INV_B|INV_b", 2)
    assert R.order_details(t).where(F.col("invoice_reference").isNull()).count() == 1
