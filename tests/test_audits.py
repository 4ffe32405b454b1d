"""Commitments, audits, supplier records, forecast and report updates on hand-made tables."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from builders import header, line, line_row, order_row, payment_row, ref, staging, tables
from pyspark.sql import functions as F

from ledgerloom.operators.constraints import validate_tables
from ledgerloom.plans import audit
from ledgerloom.plans.catalogue import item_catalogue, items_of
from ledgerloom.plans.commitments import open_commitments
from ledgerloom.plans.extraction import prepare_staging
from ledgerloom.plans.forecast import chances_by_month, invoice_forecast
from ledgerloom.plans.reports import invoice_summary_report, order_details
from ledgerloom.plans.supplier_master import misspelled_suppliers
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import read_tables

DAY = dt.date(2022, 1, 10)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def test_commitments_last_from_the_order_month_to_the_invoice_month(spark):
    t = tables(
        spark,
        orders=[order_row(1, 7, 100, DAY), order_row(2, 7, 100, dt.date(2022, 3, 31))],
        lines=[line_row(1, 1, 1, 100), line_row(2, 1, 2, 50), line_row(3, 2, 1, 30), line_row(4, 1, 3, 9, status="Cancelled")],
        payments=[payment_row(1, 1, "INV_1", 100, date=dt.date(2022, 3, 1)), payment_row(2, 2, "INV_2", 50, date=dt.date(2022, 1, 31)), payment_row(3, 99, "INV_3", 1, date=dt.date(2022, 5, 2))],
    )
    got = [(r.month_end, r.open_lines, int(r.open_amount)) for r in open_commitments(t).orderBy("month_end").collect()]
    assert got == [(dt.date(2022, 1, 31), 1, 100), (dt.date(2022, 2, 28), 1, 100), (dt.date(2022, 3, 31), 1, 30), (dt.date(2022, 4, 30), 1, 30), (dt.date(2022, 5, 31), 1, 30)]
    assert open_commitments(tables(spark)).count() == 0


def test_double_billing_follows_chains_of_at_most_thirty_days(spark):
    days = {1: 0, 2: 30, 3: 60, 4: 91, 5: 91, 6: 200}  # between orders 3 and 4 lie 31 days
    t = tables(
        spark,
        orders=[order_row(o, 7, 100) for o in days],
        lines=[line_row(o, o, 1, 100, description=" Paper " if o % 2 else "PAPER") for o in days] + [line_row(9, 6, 2, 100, description="paper")],
        payments=[payment_row(o, o, f"INV_{o}", 100, date=DAY + dt.timedelta(d)) for o, d in days.items()] + [payment_row(9, 9, "INV_9", 100, date=DAY + dt.timedelta(200))],
    )
    got = {(r.first_date - DAY).days: ((r.last_date - DAY).days, r.payments, r.orders, r["item"]) for r in audit.possible_double_billing(t).collect()}
    assert got == {0: (60, 3, 3, "PAPER"), 91: (91, 2, 2, "PAPER")}


def test_reconciliation_knows_four_outcomes(spark):
    # order 1 agrees although neither side has a status, 2 differs in an invoice, 3 is new, 4 isn't in the extract
    rows = [header(1, 1, "500", order_status=None), line(2, 1, 1), header(3, 2, "500"), line(4, 2, 1, invoice="INV_2"), header(5, 3, "500"), line(6, 9, 1)]
    t = tables(spark, orders=[order_row(1, 7, 500, status=None), order_row(2, 7, 500), order_row(2, 7, 500), order_row(4, 7, 500)], lines=[line_row(1, 1, 1, 500), line_row(2, 2, 1, 500), line_row(3, 8, 1, 1)])
    got = {r.order_ref: (r.outcome, r.staged_lines, r.loaded_lines, int(r.staged_invoiced)) for r in audit.load_reconciliation(prepare_staging(staging(spark, rows)), t).collect()}
    assert got == {ref(1): ("equal", 1, 1, 0), ref(2): ("different", 1, 1, 500), ref(3): ("not_loaded", 0, 0, 0), ref(4): ("not_staged", 0, 0, 0)}


def test_allocation_adds_up(spark, sf001):
    t = read_tables(spark, sf001)
    pieces = audit.invoice_allocation(t).cache()
    by_payment = pieces.where("payment_id IS NOT NULL").groupBy("payment_id").agg(F.sum("amount").alias("amount"))
    wrong = by_payment.join(t.invoice_payment, "payment_id").where("amount <> invoice_amount")
    both_rests = pieces.groupBy("order_ref").agg(F.max(F.col("payment_id").isNull()).alias("a"), F.max(F.col("order_line_id").isNull()).alias("b")).where("a AND b")
    assert (wrong.count(), both_rests.count(), pieces.where("amount <= 0").count()) == (0, 0, 0)


def one_error_apart(a: str, b: str) -> bool:
    """Whether one insertion, deletion, replacement or swap of neighbours turns a into b."""
    letters = set(a + b)
    near = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i + k :] for i in range(len(a) + 1) for c in letters for k in (0, 1)}
    near |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return b in near


def test_misspelled_names_equal_a_comparison_of_all_pairs(spark):
    texts = ["".join(p) for n in range(1, 5) for p in itertools.product("AÉ ", repeat=n)]
    staged, loaded = [f"{t}x" for t in texts[::2]] + [" aéx "], [f"{t}X" for t in texts[1::3]]
    rows = staging(spark, [line(i, 1, 1, supplier_name=name) for i, name in enumerate(staged)] + [line(999, 1, 1, supplier_name=None)])
    suppliers = spark.createDataFrame(list(enumerate(loaded)), "supplier_id long, supplier_name string")
    got = {(r.staged_name, r.supplier_name): r.edits for r in misspelled_suppliers(rows, suppliers).collect()}
    want = {}
    for a, b in itertools.product(staged, loaded):
        x, y = a.strip().upper(), b.strip().upper()
        if x == y or one_error_apart(x, y):
            want[a, b] = int(x != y)
    assert got == want and len(set(want.values())) == 2


def test_lines_not_invoiced_yet_are_not_counted_as_never():
    # Of lines ordered two months ago half were billed after one month, half after two; the newer ones wait.
    cohorts = [(2, 1, 50.0, 50.0), (2, 2, 50.0, 50.0), (1, 1, 50.0, 50.0), (1, None, 50.0, 0.0), (0, None, 100.0, 0.0)]
    odds = {(age, ahead): chance for age, ahead, chance in chances_by_month(cohorts, 2)}
    assert (odds[0, 1], odds[0, 2], odds[1, 1], odds[-1, 2], odds[2, 1]) == (0.5, 0.5, 1.0, 0.5, 0.0)


def test_forecast_beats_the_last_month(spark, sf001):
    t = read_tables(spark, sf001)
    billed = {r[0]: float(r[1]) for r in t.invoice_payment.groupBy(F.trunc("invoice_date", "month")).agg(F.sum("invoice_amount")).collect()}
    errors = [0.0, 0.0]
    for month in range(2, 9):
        now, after = dt.date(2022, month, 1), dt.date(2022, month + 1, 1)
        expected = invoice_forecast(t, now, horizon=1).agg(F.sum("expected_amount")).first()[0]
        errors[0] += abs(expected - billed[after])
        errors[1] += abs(billed[now] - billed[after])
    assert errors[0] < 0.8 * errors[1]
    assert invoice_forecast(tables(spark)).count() == 0


def test_endings_that_follow_many_items_are_additions(spark):
    names = ["DRILL", "CHAIR", "PAPER A4", "DESK LAMP", "ROUTER"]
    texts = names + [f"{n} HEAVY DUTY" for n in names] + ["PAPER", "CHAIR LEG", ""]
    found = {r.description: r["item"] for r in items_of(spark.createDataFrame([(t,) for t in texts], "description string")).collect()}
    assert found == {t: t.replace(" HEAVY DUTY", "") for t in texts}


def test_catalogue_counts_every_line_with_an_order(spark, sf001):
    t = read_tables(spark, sf001)
    found = item_catalogue(t).agg(F.sum("order_lines"), F.count_distinct("item"), F.count_if(F.expr("lowest_amount > median_amount OR median_amount > highest_amount"))).first()
    lines = t.order_line_details.where("order_description IS NOT NULL").join(t.order_summary, F.col("order_parent_ref") == t.order_summary["order_ref"], "left_semi")
    assert (found[0], found[2]) == (lines.count(), 0)
    assert found[1] < lines.select("order_description").distinct().count() / 3
