"""Diagnostics checked against brute-force Python over small hand-made tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from builders import line_row, order_row, payment_row, supplier_row, tables

from ledgerloom.plans import diagnostics as D


def _odd_tables(spark):
    # Odd rows on purpose: a NULL reference, one reference paid twice on one order,
    # one reference spread over three lines of two orders, a payment on an unknown
    # line, a repeated order row, and an order without a date.
    return tables(
        spark,
        suppliers=[supplier_row(1), supplier_row(2, name="BETA SUPPLY LTD")],
        orders=[
            order_row(1, 1, 1000, date=dt.date(2022, 1, 3)),
            order_row(1, 1, 1000, date=dt.date(2022, 1, 3)),
            order_row(2, 2, 800, date=dt.date(2022, 1, 20)),
            order_row(3, 2, 300, date=dt.date(2022, 2, 1)),
            order_row(4, 1, 100, date=None),
        ],
        lines=[
            line_row(1, 1, 1, 500),
            line_row(2, 1, 2, 500),
            line_row(3, 2, 1, 800),
            line_row(4, 3, 1, 300),
            line_row(5, 4, 1, 100),
        ],
        payments=[
            payment_row(1, 1, "INV_A", 500, date=dt.date(2022, 1, 13)),
            payment_row(2, 2, "INV_A", 500, date=dt.date(2022, 1, 23)),
            payment_row(3, 3, "INV_A", 800, date=dt.date(2022, 2, 19)),
            payment_row(4, 4, "INV_B", 300, date=dt.date(2022, 2, 11)),
            payment_row(5, 1, None, 500, date=dt.date(2022, 1, 4)),
            payment_row(6, 3, None, 800, date=dt.date(2022, 1, 30)),
            payment_row(7, 99, "INV_B", 300, date=dt.date(2022, 2, 11)),
            payment_row(8, 5, "INV_C", 100, date=dt.date(2022, 3, 1)),
            payment_row(9, 4, "INV_D", 300, date=None),
        ],
    )


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_duplicate_invoice_references_match_brute_force(spark):
    t = _odd_tables(spark)
    parent = {r["order_line_id"]: r["order_parent_ref"] for r in _rows(t.order_line_details)}
    orders, payments = defaultdict(set), defaultdict(int)
    for p in _rows(t.invoice_payment):
        if p["invoice_reference"] is None or p["order_line_id"] not in parent:
            continue
        orders[p["invoice_reference"]].add(parent[p["order_line_id"]])
        payments[p["invoice_reference"]] += 1
    expected = sorted((k, len(v), payments[k]) for k, v in orders.items() if len(v) > 1)

    got = sorted((r["invoice_reference"], r["orders"], r["payments"]) for r in _rows(D.duplicate_invoice_references(t)))
    assert got == expected == [("INV_A", 2, 3)]


def test_invoice_payment_delays_match_brute_force(spark):
    t = _odd_tables(spark)
    parent = {r["order_line_id"]: r["order_parent_ref"] for r in _rows(t.order_line_details)}
    order = {r["order_ref"]: r for r in _rows(t.order_summary)}
    days = defaultdict(list)
    for p in _rows(t.invoice_payment):
        o = order.get(parent.get(p["order_line_id"]))
        if o is None or o["order_date"] is None or p["invoice_date"] is None:
            continue
        month = o["order_date"].replace(day=1)
        days[(o["supplier_id"], month)].append((p["invoice_date"] - o["order_date"]).days)
    expected = sorted((k[0], k[1], len(v), sum(v) / len(v), max(v)) for k, v in days.items())

    got = sorted(
        (r["supplier_id"], r["order_month"], r["payments"], r["avg_days"], r["max_days"])
        for r in _rows(D.invoice_payment_delays(t))
    )
    assert got == expected
    # Order 1 counts once despite its repeated row (10, 20 and 1 days); the payment on an
    # unknown line, the undated payment and the undated order are left out.
    assert got == [
        (1, dt.date(2022, 1, 1), 3, 31 / 3, 20),
        (2, dt.date(2022, 1, 1), 2, 20.0, 30),
        (2, dt.date(2022, 2, 1), 1, 10.0, 10),
    ]
