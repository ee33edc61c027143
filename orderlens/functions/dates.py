"""Order dates are ``dd.MM.yy`` text; years are always 20yy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly two ASCII digits for day, month and year, nothing around them.
ORDER_DATE_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_date(c: str | Column) -> Column:
    """Calendar date of a ``dd.MM.yy`` text, NULL unless it is a real day.

    The shape is checked first, then the text is rebuilt as ISO
    ``20yy-MM-dd`` and parsed strictly, so ``31.02.23``, ``00.05.24``, ISO
    text, one-digit fields and surrounding blanks all give NULL.
    """
    s = _col(c)
    iso = F.concat(
        F.lit("20"), F.substring(s, 7, 2), F.lit("-"), F.substring(s, 4, 2), F.lit("-"), F.substring(s, 1, 2)
    )
    return F.when(s.rlike(ORDER_DATE_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(d)).cast("date")


def days_late(order_date: str | Column, received_at: str | Column) -> Column:
    """Days from the order date to the calendar day the line arrived."""
    return F.datediff(F.to_date(_col(received_at)), _col(order_date))
