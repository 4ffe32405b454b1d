"""Declared schemas and constraints of the staging extract and the normalized tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(20, 0)

# The 17 text columns of the flat extract, in file order.
STAGING_TEXT_COLUMNS = [
    "order_ref",
    "order_date",
    "supplier_name",
    "supp_contact_name",
    "supp_address",
    "supp_contact_number",
    "supp_email",
    "order_total_amount",
    "order_description",
    "order_status",
    "order_line_amount",
    "invoice_reference",
    "invoice_date",
    "invoice_status",
    "invoice_hold_reason",
    "invoice_amount",
    "invoice_description",
]

STAGING_SCHEMA = StructType(
    [StructField("src_seq", LongType()), StructField("extracted_at", TimestampNTZType())]
    + [StructField(c, StringType()) for c in STAGING_TEXT_COLUMNS]
)

SUPPLIER_DATA_SCHEMA = StructType(
    [
        StructField("supplier_id", LongType()),
        StructField("supplier_name", StringType()),
        StructField("supp_contact_name", StringType()),
        StructField("supp_address", StringType()),
        StructField("supp_mobile_number", StringType()),
        StructField("supp_phone_number", StringType()),
        StructField("supp_email", StringType()),
    ]
)

ORDER_SUMMARY_SCHEMA = StructType(
    [
        StructField("order_ref", StringType()),
        StructField("order_date", DateType()),
        StructField("supplier_id", LongType()),
        StructField("order_total_amount", MONEY),
        StructField("order_description", StringType()),
        StructField("order_status", StringType()),
    ]
)

ORDER_LINE_DETAILS_SCHEMA = StructType(
    [
        StructField("order_line_id", LongType()),
        StructField("order_ref", StringType()),
        StructField("order_parent_ref", StringType()),
        StructField("order_description", StringType()),
        StructField("order_status", StringType()),
        StructField("order_line_amount", MONEY),
    ]
)

INVOICE_PAYMENT_SCHEMA = StructType(
    [
        StructField("payment_id", LongType()),
        StructField("invoice_reference", StringType()),
        StructField("order_line_id", LongType()),
        StructField("invoice_date", DateType()),
        StructField("invoice_status", StringType()),
        StructField("invoice_hold_reason", StringType()),
        StructField("invoice_amount", MONEY),
        StructField("invoice_description", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "supplier_data": SUPPLIER_DATA_SCHEMA,
    "order_summary": ORDER_SUMMARY_SCHEMA,
    "order_line_details": ORDER_LINE_DETAILS_SCHEMA,
    "invoice_payment": INVOICE_PAYMENT_SCHEMA,
}

NORMALIZED_TABLES = list(TABLE_SCHEMAS)

# Primary key of each normalized table.
PRIMARY_KEYS = {
    "supplier_data": "supplier_id",
    "order_summary": "order_ref",
    "order_line_details": "order_line_id",
    "invoice_payment": "payment_id",
}

# Columns declared NOT NULL.
REQUIRED_COLUMNS = {
    "supplier_data": ["supplier_id", "supplier_name", "supp_contact_name", "supp_address", "supp_email"],
    "order_summary": [
        "order_ref",
        "order_date",
        "supplier_id",
        "order_total_amount",
        "order_description",
        "order_status",
    ],
    "order_line_details": [
        "order_line_id",
        "order_ref",
        "order_parent_ref",
        "order_description",
        "order_status",
        "order_line_amount",
    ],
    "invoice_payment": ["payment_id", "order_line_id", "invoice_date", "invoice_status", "invoice_amount"],
}

# Allowed status values, compared exactly.
ORDER_STATUSES = ("Open", "Closed")
LINE_STATUSES = ("Received", "Cancelled")
INVOICE_STATUSES = ("Paid", "Pending")

STATUS_DOMAINS = {
    "order_summary": ("order_status", ORDER_STATUSES),
    "order_line_details": ("order_status", LINE_STATUSES),
    "invoice_payment": ("invoice_status", INVOICE_STATUSES),
}

# (child table, referencing column, parent table, referenced column)
FOREIGN_KEYS = [
    ("order_summary", "supplier_id", "supplier_data", "supplier_id"),
    ("order_line_details", "order_parent_ref", "order_summary", "order_ref"),
    ("invoice_payment", "order_line_id", "order_line_details", "order_line_id"),
]

# Text widths in characters. The widths of order and invoice references fit this extract: headers are
# 'PO' + 9 digits (11 characters), lines add '-' and a line number, and invoice
# references are 'INV_' + the header reference + an optional '.k' suffix.
COLUMN_WIDTHS = {
    "supplier_data": {
        "supplier_name": 100,
        "supp_contact_name": 100,
        "supp_address": 200,
        "supp_mobile_number": 15,
        "supp_phone_number": 15,
        "supp_email": 50,
    },
    "order_summary": {"order_ref": 11, "order_description": 100, "order_status": 10},
    "order_line_details": {
        "order_ref": 14,
        "order_parent_ref": 11,
        "order_description": 100,
        "order_status": 10,
    },
    "invoice_payment": {
        "invoice_reference": 20,
        "invoice_status": 10,
        "invoice_hold_reason": 100,
        "invoice_description": 50,
    },
}

# Whole-unit amount columns and the number of digits they hold.
AMOUNT_COLUMNS = {
    "order_summary": ["order_total_amount"],
    "order_line_details": ["order_line_amount"],
    "invoice_payment": ["invoice_amount"],
}
AMOUNT_DIGITS = 20

# Length of a header reference in this extract; longer references are order lines.
HEADER_REF_LENGTH = 11

# The reports' fixed period: 1 January to 31 August 2022, both days included.
REPORT_PERIOD = (_dt.date(2022, 1, 1), _dt.date(2022, 8, 31))
