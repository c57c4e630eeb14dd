"""Scalar column expressions: dates, text clean-up, bands and money sums.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five product categories of the catalogue, in the order the feature
# columns share_books ... share_toys are laid out.
CATEGORIES = ("Books", "Clothing", "Electronics", "Groceries", "Toys")

# Age bands, right-closed on the edges 0, 18, 30, 45, 60, 100: (low, high, label).
AGE_BANDS = (
    (0, 18, "<=18"),
    (18, 30, "19-30"),
    (30, 45, "31-45"),
    (45, 60, "46-60"),
    (60, 100, "60+"),
)

# Invoice dates are written day/month/year with one- or two-digit day and
# month and a four-digit year.
_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# White space in the Unicode sense (space, tab, no-break space...).
_WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_invoice_date(c: str | Column) -> Column:
    """Day-first text to a date; null for null text and for text that is not
    a real calendar date in d/M/yyyy form (``31/02/2025``, ``2025-03-14``)."""
    c = _col(c)
    day, month, year = F.substring_index(c, "/", 1), F.substring_index(F.substring_index(c, "/", 2), "/", -1), F.substring_index(c, "/", -1)
    # Reading year-month-day text takes a fraction of the time that a date pattern takes.
    return F.when(c.rlike(_DATE_TEXT), F.concat_ws("-", year, month, day).try_cast("date"))


def is_bad_invoice_date(c: str | Column) -> Column:
    """True when the text is present but not a valid d/M/yyyy date."""
    c = _col(c)
    return c.isNotNull() & parse_invoice_date(c).isNull()


def strip_white_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space, keep inner text."""
    return F.btrim(_col(c), F.lit(_WHITE_SPACE))


def age_band(c: str | Column) -> Column:
    """Band label for an age; null for ages <= 0, over 100, or null."""
    c = _col(c)
    expr = None
    for low, high, label in AGE_BANDS:
        cond = (c > low) & (c <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_order(c: str | Column) -> Column:
    """1 for the youngest band up to 5 for the oldest."""
    c = _col(c)
    expr = None
    for position, (_, _, label) in enumerate(AGE_BANDS, start=1):
        cond = c == label
        expr = F.when(cond, F.lit(position)) if expr is None else expr.when(cond, F.lit(position))
    return expr


def month_text(d: str | Column) -> Column:
    """Calendar month as ``yyyy-MM`` text, which sorts chronologically."""
    return F.date_format(_col(d), "yyyy-MM")


def weekday_name(d: str | Column) -> Column:
    """Full English day name, Monday ... Sunday."""
    return F.date_format(_col(d), "EEEE")


def day_order(d: str | Column) -> Column:
    """1 for Monday up to 7 for Sunday."""
    return F.weekday(_col(d)) + 1


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def revenue_sum(c: str | Column = "line_amount") -> Column:
    """Sum of money where a null amount counts as 0; 0 for an empty group."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast("decimal(38,2)")


def items_text(c: str | Column) -> Column:
    """An item list as ``'a, b, c'`` text (used for labels and tie-breaks)."""
    return F.array_join(_col(c), ", ")
