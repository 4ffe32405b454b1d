"""Column expressions that repair and parse the extract's text values.

Every function takes and returns a ``Column`` built only from Spark built-ins, so
the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.schemas import AMOUNT_DIGITS, HEADER_REF_LENGTH, MONEY

# English month names and their three-letter abbreviations, January first.
MONTH_NAMES = [
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
]
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _swap(c: Column, old: str, new: str) -> Column:
    return F.replace(c, F.lit(old), F.lit(new))


def blank_to_null(c: Column | str) -> Column:
    """An empty string becomes NULL; every other value is kept as it is."""
    return F.nullif(_col(c), F.lit(""))


def clean_contact_number(c: Column | str) -> Column:
    """Repairs a contact number with the first look-alike rule that applies.

    Rules in order: drop every '.'; else 'o' to '0'; else 'S' to '5'; else drop
    every space. Only one rule runs, so '5123.0000, 212 3000' keeps its inner
    space. An empty result is NULL.
    """
    c = _col(c)
    repaired = (
        F.when(c.contains("."), _swap(c, ".", ""))
        .when(c.contains("o"), _swap(c, "o", "0"))
        .when(c.contains("S"), _swap(c, "S", "5"))
        .when(c.contains(" "), _swap(c, " ", ""))
        .otherwise(c)
    )
    return blank_to_null(repaired)


def split_contact_number(cleaned: Column | str, mobile_prefix: str = "5") -> tuple[Column, Column]:
    """Splits a cleaned contact number into (mobile, phone).

    With a comma, the first two runs of non-comma characters are trimmed; the
    first decides: if it starts with the mobile prefix it is the mobile and the
    second the phone, otherwise the reverse. Further runs are dropped. Without a
    comma the whole value is the mobile or the phone by its first character.
    """
    c = _col(cleaned)
    runs = F.regexp_extract_all(c, F.lit("[^,]+"), F.lit(0))
    first = blank_to_null(F.trim(F.get(runs, 0)))
    second = blank_to_null(F.trim(F.get(runs, 1)))
    has_comma = c.contains(",")
    first_is_mobile = first.startswith(mobile_prefix)
    whole_is_mobile = c.startswith(mobile_prefix)
    mobile = F.when(has_comma, F.when(first_is_mobile, first).otherwise(second)).when(whole_is_mobile, c)
    phone = F.when(has_comma, F.when(first_is_mobile, second).otherwise(first)).when(~whole_is_mobile, c)
    return mobile, phone


def repair_line_amount(line: Column | str) -> Column:
    """Fixes look-alike letters in a line amount, first matching rule only.

    'S' to '5'; else 'o' to '0'; else 'I' to '1'. Case matters.
    """
    c = _col(line)
    return (
        F.when(c.contains("S"), _swap(c, "S", "5"))
        .when(c.contains("o"), _swap(c, "o", "0"))
        .when(c.contains("I"), _swap(c, "I", "1"))
        .otherwise(c)
    )


def repair_invoice_amount(invoice: Column | str, line: Column | str) -> Column:
    """Repairs an invoice amount the way the original load does.

    The tests look at the raw invoice amount, but a match returns the raw line
    amount with that letter fixed, so a dirty partial payment takes the line's
    full amount. A clean invoice amount is returned unchanged.
    """
    inv, ln = _col(invoice), _col(line)
    return (
        F.when(inv.contains("S"), _swap(ln, "S", "5"))
        .when(inv.contains("o"), _swap(ln, "o", "0"))
        .when(inv.contains("I"), _swap(ln, "I", "1"))
        .otherwise(inv)
    )


_AMOUNT_PATTERN = r"^(-?)0*([0-9]+)(\.([0-9]+))?\z"


def parse_amount(text: Column | str) -> Column:
    """Parses amount text into a whole-unit ``decimal(20,0)``.

    Thousands commas are removed; what remains must be an optional '-', digits,
    and optionally '.' and digits. The value is rounded half away from zero,
    which only needs the first fractional digit, so no intermediate rounding can
    creep in. Anything else, NULL, or more than 20 digits gives NULL.
    """
    s = F.replace(_col(text), F.lit(","), F.lit(""))
    well_formed = s.rlike(_AMOUNT_PATTERN)
    sign = F.regexp_extract(s, _AMOUNT_PATTERN, 1)
    whole = F.regexp_extract(s, _AMOUNT_PATTERN, 2)
    first_fraction = F.substring(F.regexp_extract(s, _AMOUNT_PATTERN, 4), 1, 1)
    magnitude = whole.try_cast("decimal(38,0)") + F.when(first_fraction >= F.lit("5"), 1).otherwise(0)
    signed = F.when(sign == "-", -magnitude).otherwise(magnitude)
    fits = F.length(whole) <= AMOUNT_DIGITS + 1
    return F.when(well_formed & fits, signed.try_cast(MONEY))


_DATE_PATTERN = r"^ *([0-9]{1,2})[/. -]([0-9]{1,2}|[A-Za-z]+)[/. -]([0-9]{4}) *\z"


def parse_day_first_date(text: Column | str) -> Column:
    """Parses day-first date text into a ``date``.

    Accepts day, separator, month, separator, year with optional spaces around
    the whole: a day of 1 or 2 digits; a month of 1 or 2 digits or an English
    month name or abbreviation in any case; a 4-digit year; separators '/', '-',
    '.' or one space. Impossible dates and anything else give NULL.
    """
    c = _col(text)
    matched = c.rlike(_DATE_PATTERN)
    day = F.regexp_extract(c, _DATE_PATTERN, 1).try_cast("int")
    month_text = F.lower(F.regexp_extract(c, _DATE_PATTERN, 2))
    month_by_name = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), month_text)
    month_by_abbreviation = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month_text)
    month = (
        F.when(month_text.rlike("^[0-9]+$"), month_text.try_cast("int"))
        .when(month_by_name > 0, month_by_name.cast("int"))
        .when(month_by_abbreviation > 0, month_by_abbreviation.cast("int"))
    )
    year = F.regexp_extract(c, _DATE_PATTERN, 3).try_cast("int")
    in_month = day.between(1, F.day(F.last_day(F.make_date(year, month, F.lit(1)))))
    return F.when(
        matched & month.between(1, 12) & year.between(1, 9999),
        F.when(day.between(1, 31) & in_month, F.make_date(year, month, day)),
    )


def parent_ref(order_ref: Column | str, header_len: int = HEADER_REF_LENGTH) -> Column:
    """The parent order of a line reference: its first ``header_len`` characters."""
    return F.substring(_col(order_ref), 1, header_len)
