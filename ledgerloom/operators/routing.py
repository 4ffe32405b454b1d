"""Row routing: which extract rows are order headers, order lines and invoiced lines."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.schemas import HEADER_REF_LENGTH, REPORT_PERIOD


def is_header(header_len: int = HEADER_REF_LENGTH) -> Column:
    """A header carries a total and a reference of exactly ``header_len`` characters."""
    return F.col("order_total_amount").isNotNull() & (F.length("order_ref") == header_len)


def is_line(header_len: int = HEADER_REF_LENGTH) -> Column:
    """A line has a reference longer than a header's, whatever else it holds."""
    return F.length("order_ref") > header_len


def row_kind(header_len: int = HEADER_REF_LENGTH) -> Column:
    """'header', 'line' or 'other' for rows that are neither (they still name a supplier)."""
    return (
        F.when(is_header(header_len), F.lit("header"))
        .when(is_line(header_len), F.lit("line"))
        .otherwise(F.lit("other"))
    )


def header_rows(stg: DataFrame, header_len: int = HEADER_REF_LENGTH) -> DataFrame:
    """Header rows of the extract, repeats included."""
    return stg.where(is_header(header_len))


def line_rows(stg: DataFrame, header_len: int = HEADER_REF_LENGTH) -> DataFrame:
    """Line rows of the extract, repeats included."""
    return stg.where(is_line(header_len))


def invoiced_rows(stg: DataFrame, header_len: int = HEADER_REF_LENGTH) -> DataFrame:
    """Line rows that carry an invoice reference, whatever their status."""
    return line_rows(stg, header_len).where(F.col("invoice_reference").isNotNull())


def orders_in_period(
    df: DataFrame,
    start: _dt.date = REPORT_PERIOD[0],
    end: _dt.date = REPORT_PERIOD[1],
    date_col: str = "order_date",
) -> DataFrame:
    """Rows dated from ``start`` to ``end``, both days included; pushed into the scan."""
    return df.where(F.col(date_col).between(F.lit(start), F.lit(end)))
