"""Small hand-made inputs for tests: staging rows and normalized tables.

All names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import STAGING_SCHEMA, STAGING_TEXT_COLUMNS, TABLE_SCHEMAS
from ledgerloom.sources.tables import ProcurementTables

SUPPLIER = {
    "supplier_name": "ACME TRADING LTD",
    "supp_contact_name": "Ana Test",
    "supp_address": "1 Test Road",
    "supp_contact_number": "51230000, 2123000",
    "supp_email": "ana@acme.test",
}


def ref(n: int) -> str:
    return f"PO{n:09d}"


def header(seq: int, order: int, total: str = "1,000", date: str = "03/01/2022", **kw) -> dict:
    row = dict(SUPPLIER, src_seq=seq, order_ref=ref(order), order_date=date, order_total_amount=total,
               order_description="Office supplies", order_status="Open")
    row.update(kw)
    return row


def line(seq: int, order: int, n: int, amount: str = "500", invoice: str | None = None, **kw) -> dict:
    row = dict(SUPPLIER, src_seq=seq, order_ref=f"{ref(order)}-{n}", order_date=None, order_description=f"Item {n}",
               order_status="Received", order_line_amount=amount)
    if invoice is not None:
        row.update(invoice_reference=invoice, invoice_date="10/02/2022", invoice_status="Paid",
                   invoice_amount=amount, invoice_description="Payment")
    row.update(kw)
    return row


def staging(spark: SparkSession, rows: list[dict]) -> DataFrame:
    base = dt.datetime(2022, 1, 1, 9, 0, 0)
    data = []
    for r in rows:
        extracted = r.get("extracted_at", base + dt.timedelta(minutes=r["src_seq"]))
        data.append((r["src_seq"], extracted, *[r.get(c) for c in STAGING_TEXT_COLUMNS]))
    return spark.createDataFrame(data, STAGING_SCHEMA)


def tables(spark: SparkSession, suppliers=(), orders=(), lines=(), payments=()) -> ProcurementTables:
    def make(name, rows):
        return spark.createDataFrame(list(rows), TABLE_SCHEMAS[name])

    return ProcurementTables(
        supplier_data=make("supplier_data", suppliers),
        order_summary=make("order_summary", orders),
        order_line_details=make("order_line_details", lines),
        invoice_payment=make("invoice_payment", payments),
    )


def supplier_row(sid: int, name: str = "ACME TRADING LTD", contact: str = "Ana Test", mobile="51230000",
                 phone="2123000", email="ana@acme.test"):
    return (sid, name, contact, "1 Test Road", mobile, phone, email)


def order_row(order: int, sid: int, total: int, date=dt.date(2022, 1, 3), status="Open"):
    return (ref(order), date, sid, Decimal(total), "Office supplies", status)


def line_row(lid: int, order: int, n: int, amount: int, status="Received", description=None):
    return (lid, f"{ref(order)}-{n}", ref(order), description or f"Item {n}", status, Decimal(amount))


def payment_row(pid: int, lid: int, invoice: str | None, amount: int, status="Paid", date=dt.date(2022, 2, 10)):
    return (pid, invoice, lid, date, status, None, Decimal(amount), None)
