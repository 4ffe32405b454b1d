"""Column expressions: cleaning, parsing and report formatting."""

from ledgerloom.functions.cleaning import (
    blank_to_null,
    clean_contact_number,
    parent_ref,
    parse_amount,
    parse_day_first_date,
    repair_invoice_amount,
    repair_line_amount,
    split_contact_number,
)
from ledgerloom.functions.formatting import (
    long_date,
    mobile_mask,
    money13,
    money14,
    month_period,
    month_start,
    order_number,
    phone_mask,
    title_case,
)

__all__ = [
    "blank_to_null",
    "clean_contact_number",
    "long_date",
    "mobile_mask",
    "money13",
    "money14",
    "month_period",
    "month_start",
    "order_number",
    "parent_ref",
    "parse_amount",
    "parse_day_first_date",
    "phone_mask",
    "repair_invoice_amount",
    "repair_line_amount",
    "split_contact_number",
    "title_case",
]
