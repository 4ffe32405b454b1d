"""First-wins extraction, routing and quarantine rules on hand-made extracts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import header, line, ref, staging
from pyspark.sql import functions as F

from ledgerloom.plans import extraction as X
from ledgerloom.plans.diagnostics import late_rows
from ledgerloom.sources.staging import SchemaMismatchError, normalize_staging


def prep_of(spark, rows):
    return X.prepare_staging(normalize_staging(staging(spark, rows)))


def test_lowest_src_seq_wins_supplier(spark):
    rows = [
        header(5, 1, supp_email="later@acme.test"),
        header(2, 2, supp_email="first@acme.test"),
    ]
    sup = X.extract_suppliers(prep_of(spark, rows)).collect()
    assert len(sup) == 1
    assert sup[0]["supp_email"] == "first@acme.test" and sup[0]["supplier_id"] == 1


def test_exact_supplier_keys(spark):
    rows = [header(1, 1), header(2, 2, supplier_name="ACME TRADING LTD "), header(3, 3, supplier_name="Acme Trading Ltd")]
    assert X.extract_suppliers(prep_of(spark, rows)).count() == 3


def test_header_without_total_still_names_a_supplier(spark):
    rows = [header(1, 1, total=None, supplier_name="ONLY HERE")]
    prep = prep_of(spark, rows)
    assert X.extract_orders(prep).count() == 0
    assert [r["supplier_name"] for r in X.extract_suppliers(prep).collect()] == ["ONLY HERE"]


def test_dates_and_repeated_header(spark):
    rows = [
        header(1, 1, date="3/1/2022"),
        header(2, 2, date="03-JAN-2022"),
        header(3, 3, date="31/02/2022"),
        header(4, 3, date="bad date, but a repeat"),
    ]
    prep = prep_of(spark, rows)
    orders = {r["order_ref"]: r["order_date"] for r in X.extract_orders(prep).collect()}
    assert orders == {ref(1): dt.date(2022, 1, 3), ref(2): dt.date(2022, 1, 3), ref(3): None}
    rules = {(r["src_seq"], r["rule"]) for r in X.staging_violations(prep).collect()}
    assert (3, "order_date") in rules
    assert not any(seq == 4 for seq, _ in rules)  # discarded repeats are never judged


def test_repeated_line_drops_its_invoice(spark):
    rows = [
        header(1, 1),
        line(2, 1, 1, amount="500"),
        line(3, 1, 1, amount="500", invoice="INV_PO000000001.9"),
    ]
    prep = prep_of(spark, rows)
    assert X.extract_order_lines(prep).count() == 1
    assert X.extract_invoice_payments(prep).count() == 0
    dropped = X.dropped_repeat_invoices(prep).collect()
    assert [(r["src_seq"], r["winner_src_seq"], r["winner_invoice_reference"]) for r in dropped] == [(3, 2, None)]


def test_line_key_includes_parsed_amount_and_null(spark):
    rows = [
        header(1, 1),
        line(2, 1, 1, amount="1,500"),
        line(3, 1, 1, amount="1,S00"),  # same parsed amount: a repeat
        line(4, 1, 1, amount="1,600"),  # another amount: a second line with the same reference
        line(5, 1, 2, amount="x"),
        line(6, 1, 2, amount="y"),  # NULL amounts match each other within the key
    ]
    lines = X.extract_order_lines(prep_of(spark, rows)).orderBy("src_seq").collect()
    assert [(r["src_seq"], r["order_line_id"]) for r in lines] == [(2, 1), (4, 2), (5, 3)]


def test_line_before_header_and_orphans(spark):
    rows = [
        line(1, 1, 1),
        header(2, 1),
        line(3, 2, 1),  # order 2 has no header at all
    ]
    prep = prep_of(spark, rows)
    assert [r["src_seq"] for r in X.orphan_lines(prep).collect()] == [3]
    rules = {(r["src_seq"], r["rule"]) for r in X.staging_violations(prep).collect()}
    assert (3, "orphan") in rules and (1, "orphan") not in rules


def test_quarantine_rules(spark):
    rows = [
        header(1, 1, supp_email="no-at-sign.test", supplier_name="BAD MAIL CO"),
        header(2, 2, order_status="open", supplier_name="OTHER CO"),
        line(3, 2, 1, amount="1,Soo", supplier_name="OTHER CO"),
        line(4, 2, 2, amount="100", invoice="INV_PO000000002.1", invoice_status="PAID", supplier_name="OTHER CO"),
        line(5, 2, 3, amount="100", invoice="INV_PO000000002.1", invoice_date="2022-02-10", supplier_name="OTHER CO"),
    ]
    rules = {(r["src_seq"], r["rule"]) for r in X.staging_violations(prep_of(spark, rows)).collect()}
    assert rules == {
        (1, "email"),
        (2, "order_status"),
        (3, "line_amount"),
        (4, "invoice_status"),
        (5, "invoice_date"),
    }


def test_schema_is_enforced(spark):
    wrong = spark.createDataFrame([(1, "PO000000001")], "src_seq long, order_ref string")
    try:
        normalize_staging(wrong)
    except SchemaMismatchError:
        pass
    else:
        raise AssertionError("a staging frame with the wrong columns was accepted")


def test_empty_strings_become_null_but_spaces_stay(spark):
    rows = [header(1, 1, invoice_hold_reason="", order_description=" ")]
    out = normalize_staging(staging(spark, rows)).first()
    assert out["invoice_hold_reason"] is None and out["order_description"] == " "


def test_parse_amounts_only_on_lines(spark):
    rows = [header(1, 1, order_line_amount="5"), line(2, 1, 1, amount="7,879.6")]
    got = {
        r["src_seq"]: (r["line_amount"], r["order_total"])
        for r in prep_of(spark, rows).select("src_seq", "line_amount", "order_total").collect()
    }
    assert got == {1: (None, Decimal(1000)), 2: (Decimal(7880), None)}


def test_late_rows(spark):
    base = dt.datetime(2022, 1, 10, 12, 0, 0)
    rows = [
        header(1, 1, extracted_at=base),
        header(2, 2, extracted_at=base - dt.timedelta(hours=25)),  # more than a day before its watermark
        header(3, 3, extracted_at=base - dt.timedelta(hours=23)),
    ]
    late = late_rows(normalize_staging(staging(spark, rows))).collect()
    assert [(r["src_seq"], r["lateness_seconds"]) for r in late] == [(2, 25 * 3600)]


def test_row_kind_counts(spark):
    rows = [header(1, 1), line(2, 1, 1), header(3, 4, total=None)]
    kinds = {r["src_seq"]: r["row_kind"] for r in prep_of(spark, rows).select("src_seq", "row_kind").collect()}
    assert kinds == {1: "header", 2: "line", 3: "other"}
    assert prep_of(spark, rows).where(F.col("row_kind") == "other").count() == 1


def test_quarantine_summary_counts_each_row_once_per_rule_and_supplier(spark):
    # The row with src_seq 3 arrives twice (a repeated extract row); it is one quarantined row.
    rows = [
        header(1, 1, supp_email="no-at-sign.test", supplier_name="BAD MAIL CO"),
        header(2, 2, order_status="open", supplier_name="OTHER CO"),
        line(3, 2, 1, amount="1,Soo", supplier_name="OTHER CO"),
        line(3, 2, 1, amount="1,Soo", supplier_name="OTHER CO"),
        line(4, 2, 2, amount="2,Soo", supplier_name="OTHER CO", supp_contact_name="Bo Test"),
        line(5, 2, 3, amount="100", invoice="INV_PO000000002.1", invoice_status="PAID", supplier_name="OTHER CO"),
    ]
    prep = prep_of(spark, rows)
    who = {r["src_seq"]: (r["supplier_name"], r["supp_contact_name"]) for r in prep.collect()}
    seen = {(r["rule"], *who[r["src_seq"]], r["src_seq"]) for r in X.staging_violations(prep).collect()}
    expected = {}
    for rule, name, contact, _ in seen:
        expected[(rule, name, contact)] = expected.get((rule, name, contact), 0) + 1

    got = {(r["rule"], r["supplier_name"], r["supp_contact_name"]): r["rows"] for r in X.quarantine_summary(prep).collect()}
    assert got == expected
    assert got[("line_amount", "OTHER CO", "Ana Test")] == 1
    assert got[("line_amount", "OTHER CO", "Bo Test")] == 1


def test_survivors_carry_only_what_their_kind_reads(spark):
    rows = [header(1, 1), line(2, 1, 1, "500", invoice="INV_1"), line(3, 1, 2, "no amount")]
    found = {(r["kind"], r["src_seq"]): r for r in X.first_rows(prep_of(spark, rows)).collect()}
    supplier, order, item, bad = (found[k] for k in (("supplier", 1), ("header", 1), ("line", 2), ("bad_line_amount", 3)))
    assert supplier["supp_address"] and supplier["supplier_name"] == order["supplier_name"]
    assert item["order_ref"] == item["k1"] and item["line_amount"] == Decimal(500) and item["invoice_reference"] == "INV_1"
    assert bad["order_ref"] == found["line", 3]["order_ref"]
    for row in (order, item, bad):
        assert row["supp_address"] is None and row["supp_email"] is None and row["phone_number"] is None
    assert item["supplier_name"] is None and supplier["order_description"] is None
