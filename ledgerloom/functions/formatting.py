"""Column expressions that render values the way the reports print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and digits; anything else separates words.
_WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
_WORD = r"^[\p{L}\p{N}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_number(order_ref: Column | str, prefix: str = "PO") -> Column:
    """Removes every ``prefix`` and reads the rest as a whole number (PO000000204 gives 204).

    Text that is not a whole number once the prefix is gone gives NULL.
    """
    rest = F.replace(_col(order_ref), F.lit(prefix), F.lit(""))
    return F.when(rest.rlike(r"^[0-9]+\z"), rest.try_cast("bigint"))


def title_case(name: Column | str) -> Column:
    """Lower-cases, then upper-cases the first character of every word.

    Any character other than a letter or digit starts a new word, so
    "O'NEIL-SMITH CO.LTD" gives "O'Neil-Smith Co.Ltd" and '3M' gives '3m'.
    """
    pieces = F.regexp_extract_all(F.lower(_col(name)), F.lit(_WORD_OR_GAP), F.lit(0))
    cased = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(_WORD), F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
        ).otherwise(p),
    )
    return F.when(_col(name).isNotNull(), F.array_join(cased, ""))


def _money(value: Column, width: int, limit: int, zero: str) -> Column:
    text = F.when(value == 0, F.lit(zero)).otherwise(F.format_number(value, 2))
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.abs(value) > F.lit(limit), F.lit("#" * width))
        .otherwise(F.lpad(text, width, " "))
    )


def money13(value: Column | str) -> Column:
    """Money in the 13-wide mask: commas, two decimals, '.00' for zero, '#' beyond 9,999,999."""
    return _money(_col(value), 13, 9_999_999, ".00")


def money14(value: Column | str) -> Column:
    """Money in the 14-wide mask: commas, two decimals, '0.00' for zero, '#' beyond 99,999,999."""
    return _money(_col(value), 14, 99_999_999, "0.00")


def month_period(d: Column | str) -> Column:
    """Upper-case three-letter month, '-', four-digit year: JAN-2022."""
    return F.upper(F.date_format(_col(d), "MMM-yyyy"))


def long_date(d: Column | str) -> Column:
    """Full month name, day without leading zero, four-digit year: January 3, 2022."""
    return F.date_format(_col(d), "MMMM d, yyyy")


def mobile_mask(mobile: Column | str) -> Column:
    """An 8-character mobile becomes NNNN-NNNN; anything else is unchanged."""
    m = _col(mobile)
    return F.when(F.length(m) == 8, F.concat(F.substring(m, 1, 4), F.lit("-"), F.substring(m, 5, 4))).otherwise(m)


def phone_mask(phone: Column | str) -> Column:
    """A 7-character phone becomes NNN-NNNN; anything else is unchanged."""
    p = _col(phone)
    return F.when(F.length(p) == 7, F.concat(F.substring(p, 1, 3), F.lit("-"), F.substring(p, 4, 4))).otherwise(p)


def month_start(d: Column | str) -> Column:
    """The first day of the date's month."""
    return F.trunc(_col(d), "month")
