"""Column expressions on hand-written values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import (
    clean_contact_number,
    long_date,
    mobile_mask,
    money13,
    money14,
    month_period,
    order_number,
    parse_amount,
    parse_day_first_date,
    phone_mask,
    repair_invoice_amount,
    repair_line_amount,
    split_contact_number,
    title_case,
)


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


CONTACTS = [
    ("51230000", "51230000", None),
    ("2123000", None, "2123000"),
    ("2123000, 51230000", "51230000", "2123000"),
    ("5123.0000, 212 3000", "51230000", "212 3000"),  # only the first rule runs: the space survives
    ("S1230000", "51230000", None),
    ("S123oooo", None, "S1230000"),  # 'o' outranks 'S'
    ("2123000,2124000", "2124000", "2123000"),  # a second landline lands in the mobile column
    (",51230000", "51230000", None),
    ("51230000,2123000,2124000", "51230000", "2123000"),
    (None, None, None),
    (".", None, None),
    ("", None, None),
]


def test_contact_numbers(spark):
    df = one_column(spark, [c[0] for c in CONTACTS])
    cleaned = clean_contact_number("v")
    mobile, phone = split_contact_number(cleaned)
    got = {r[0]: (r[1], r[2]) for r in df.select("v", mobile, phone).collect()}
    for raw, want_mobile, want_phone in CONTACTS:
        assert got[raw] == (want_mobile, want_phone), raw


def test_clean_contact_number_examples(spark):
    df = one_column(spark, ["5123.0000, 212 3000", "S123oooo", "2123000, 51230000"])
    got = [r[0] for r in df.select(clean_contact_number("v")).collect()]
    assert got == ["51230000, 212 3000", "S1230000", "2123000,51230000"]


AMOUNTS = [
    # raw line, raw invoice, parsed line, parsed invoice
    ("I,500", "750", 1500, 750),  # partial payment
    ("1,S00", "7S0", 1500, 1500),  # a dirty invoice takes the line amount
    ("1,5oo", "7S0", 1500, None),  # the invoice's rule leaves 'oo' in the line text
    ("1,Soo", "750", None, 750),  # only one rule runs on the line
    ("10.5", "10", 11, 10),  # rounded half away from zero
    ("-2.5", "-0.49999", -3, 0),
    ("99999999999999999999", "99999999999999999999.5", 99999999999999999999, None),
    ("1 000", None, None, None),
    (None, "S", None, None),
]


def test_amount_repair_and_parse(spark):
    df = spark.createDataFrame([(a[0], a[1]) for a in AMOUNTS], "l string, i string")
    rows = df.select(
        parse_amount(repair_line_amount("l")).alias("line"),
        parse_amount(repair_invoice_amount("i", "l")).alias("inv"),
    ).collect()
    for (raw_line, raw_inv, want_line, want_inv), row in zip(AMOUNTS, rows):
        assert row["line"] == (None if want_line is None else Decimal(want_line)), raw_line
        assert row["inv"] == (None if want_inv is None else Decimal(want_inv)), (raw_line, raw_inv)


def test_header_total_gets_no_letter_repair(spark):
    df = one_column(spark, ["1,250", "7,879.6", "1o,000", "12,345,678"])
    got = [r[0] for r in df.select(parse_amount("v")).collect()]
    assert got == [Decimal(1250), Decimal(7880), None, Decimal(12345678)]


@pytest.mark.parametrize(
    "text,want",
    [
        ("03/01/2022", dt.date(2022, 1, 3)),
        ("3/1/2022", dt.date(2022, 1, 3)),
        ("03-JAN-2022", dt.date(2022, 1, 3)),
        ("03-01-2022", dt.date(2022, 1, 3)),
        ("03.01.2022", dt.date(2022, 1, 3)),
        ("3 January 2022", dt.date(2022, 1, 3)),
        (" 3-jan-2022 ", dt.date(2022, 1, 3)),
        ("29/02/2024", dt.date(2024, 2, 29)),
        ("31/04/2022", None),
        ("29/02/2023", None),
        ("2022-01-03", None),
        ("3 Sept 2022", None),
        ("3/1/22", None),
        ("", None),
        (None, None),
    ],
)
def test_day_first_dates(spark, text, want):
    got = one_column(spark, [text]).select(parse_day_first_date("v")).first()[0]
    assert got == want


def test_title_and_upper_case(spark):
    names = ["O'NEIL-SMITH CO.LTD", "CAFÉ ÉTOILE", "3M", "ΑΘΗΝΑ ΕΠΕ", "ООО  ВОСТОК ", None]
    rows = one_column(spark, names).select(title_case("v"), F.upper("v")).collect()
    assert [r[0] for r in rows] == ["O'Neil-Smith Co.Ltd", "Café Étoile", "3m", "Αθηνα Επε", "Ооо  Восток ", None]
    assert rows[1][1] == "CAFÉ ÉTOILE"


def test_money_masks(spark):
    values = [Decimal(10000), Decimal(-600), Decimal(0), Decimal(10000000), Decimal(99999999), Decimal(100000000), None]
    rows = spark.createDataFrame([(v,) for v in values], "v decimal(20,0)").select(money13("v"), money14("v")).collect()
    assert [r[0] for r in rows] == [
        "    10,000.00",
        "      -600.00",
        "          .00",
        "#" * 13,
        "#" * 13,
        "#" * 13,
        None,
    ]
    assert [r[1] for r in rows] == [
        "     10,000.00",
        "       -600.00",
        "          0.00",
        " 10,000,000.00",
        " 99,999,999.00",
        "#" * 14,
        None,
    ]


def test_periods_and_numbers(spark):
    df = spark.createDataFrame([(dt.date(2022, 1, 3), "PO000000204")], "d date, r string")
    row = df.select(month_period("d"), long_date("d"), order_number("r")).first()
    assert tuple(row) == ("JAN-2022", "January 3, 2022", 204)


def test_contact_masks(spark):
    df = spark.createDataFrame(
        [("57412545", "4615841"), ("461 5841", "219 5412"), (None, None)], "m string, p string"
    )
    rows = df.select(mobile_mask("m"), phone_mask("p")).collect()
    assert [tuple(r) for r in rows] == [("5741-2545", "461-5841"), ("461 -5841", "219 5412"), (None, None)]


def test_order_number_rejects_non_numbers(spark):
    got = [r[0] for r in one_column(spark, ["PO12a", "XPO5", "PO"]).select(order_number("v")).collect()]
    assert got == [None, None, None]
